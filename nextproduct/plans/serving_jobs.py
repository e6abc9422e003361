"""Scoring jobs: serve customers from a stored or freshly trained matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextproduct.config import DEFAULT_CONFIG, RecommenderConfig
from nextproduct.operators import ranking as R
from nextproduct.operators.cleaning import clean_subscriptions as clean_rows
from nextproduct.operators.neighbours import predict_next
from nextproduct.operators import sequences as S
from nextproduct.operators import serving as V
from nextproduct.plans.extract_jobs import clean_subscriptions
from nextproduct.plans.history_jobs import histories, pad_history
from nextproduct.session import materialize, work_dir
from nextproduct.sources.export import dated_name, export_recommendations, read_export
from nextproduct.sources.extract import extract_file_rows
from nextproduct.sources.matrix_store import load_matrix, publish_matrix, publish_ranking
from nextproduct.sources.tables import read_table


def stored_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored recommendation matrix table."""
    return read_table(spark, tables_dir, "stored_matrix")


def dated_path(spark: SparkSession, tables_dir: str, stem: str = "recommendations") -> DataFrame:
    """The export name after the latest kept install date."""
    first = S.first_purchases(clean_subscriptions(spark, tables_dir), DEFAULT_CONFIG.history_slots)
    return dated_name(S.as_of_date(first), stem)


def score_subscriptions(
    rows: DataFrame, matrix: DataFrame, out_root: str, config: RecommenderConfig = DEFAULT_CONFIG,
    stem: str = "recommendations",
) -> tuple[DataFrame, str]:
    """The scoring run: clean, build histories, look up, export CSV.

    The served lists are written once under ``out_root``; the export and the
    returned rows both read that copy. Returns the served rows and the export
    folder, named after the latest kept install date.
    """
    first = S.first_purchases(clean_rows(rows, config), config.history_slots)
    first = materialize(first)
    hist = S.histories_from_purchases(first, config)
    V.recommend_wide(hist, matrix).write.mode("overwrite").parquet(f"{out_root}/served")
    wide = rows.sparkSession.read.parquet(f"{out_root}/served")
    name = dated_name(S.as_of_date(first), stem).first()[0] or stem
    export_path = f"{out_root}/{name}"
    export_recommendations(wide, export_path)
    return V.explode_recommendations(wide), export_path


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve customers from the stored matrix, export CSV, return (customer, rank, product)."""
    rows = read_table(spark, tables_dir, "subscription_rows")
    served, _ = score_subscriptions(rows, stored_matrix(spark, tables_dir), work_dir(spark, "score_customers"))
    return served


def recommendation_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring run's CSV export folder read back, one row per served customer."""
    rows = read_table(spark, tables_dir, "subscription_rows")
    _, path = score_subscriptions(rows, stored_matrix(spark, tables_dir), work_dir(spark, "recommendation_export"))
    return read_export(spark, path)


def recommend_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per served customer with the matched stored recommendations."""
    return V.recommend_wide(materialize(histories(spark, tables_dir)), stored_matrix(spark, tables_dir))


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the served export table."""
    return V.table_shape(recommend_wide(spark, tables_dir))


def serving_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: customers and those the stored matrix can serve."""
    return V.serving_coverage(materialize(histories(spark, tables_dir)), stored_matrix(spark, tables_dir))


def train_and_serve(hist: DataFrame, out_root: str, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """Train on ``hist``, publish the matrix, write the served rows and return them.

    The histories are written once and read by both training and serving.
    """
    spark = hist.sparkSession
    hist = materialize(hist)
    counts = materialize(R.transition_counts(R.transition_key(hist, config)))
    trained = publish_ranking(*R.compact_ranking(counts), out_root)
    served_path = f"{out_root}/served"
    V.serve_ranked(hist, trained).write.mode("overwrite").parquet(served_path)
    return spark.read.parquet(served_path)


def next_product_end_to_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: clean, build histories, train on them and serve every trained prefix."""
    return train_and_serve(histories(spark, tables_dir), work_dir(spark, "next_product_end_to_end"))


def legacy_text_key_serving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old text-keyed lookup, for comparison with array-keyed serving."""
    marker = DEFAULT_CONFIG.end_marker
    padded = pad_history(spark, tables_dir)
    slots = [F.col(f"slot_{i}") for i in range(1, DEFAULT_CONFIG.serving_prefix + 1)]
    customers = padded.select(
        "customer_id", F.replace(F.concat(*slots), F.lit(marker), F.lit("")).alias("legacy_key")
    )
    matrix = stored_matrix(spark, tables_dir).select(
        F.col("prefix").alias("matrix_prefix"),
        F.array_join("prefix", "", marker).alias("legacy_key"),
        "recommendations",
    )
    return customers.join(matrix, "legacy_key").select(
        "customer_id", "legacy_key", "matrix_prefix", F.posexplode("recommendations").alias("pos", "product")
    ).select("customer_id", "legacy_key", "matrix_prefix", (F.col("pos") + 1).cast("int").alias("rank"), "product")


def knn_next_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's most likely next product, by the votes of the most similar histories."""
    best = F.get("offers", F.lit(0))
    return predict_next(histories(spark, tables_dir)).select(
        "customer_id", best["product"].alias("product"), best["votes"].alias("votes"), "neighbours"
    )


def train_and_save(rows: DataFrame, matrix_store: str, config: RecommenderConfig = DEFAULT_CONFIG) -> int:
    """Train the matrix on extract rows and publish it in ``matrix_store`` for later scoring runs.

    Returns the number of the new version.
    """
    counts = R.transition_counts(R.transition_key(S.build_histories(clean_rows(rows, config), config), config))
    matrix, tails = R.compact_matrix(*R.compact_ranking(materialize(counts)))
    return publish_matrix(matrix, matrix_store, tails)


def score_files(spark: SparkSession, matrix_store: str, files_path: str, out_root: str, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """Serve the customers of newly delivered CSV extract files from the current matrix of a store.

    The export is written under ``out_root``; the served rows are returned.
    """
    served, _ = score_subscriptions(extract_file_rows(spark, files_path), load_matrix(spark, matrix_store), out_root, config)
    return served
