"""Jobs that train the next-product matrix and inspect its pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextproduct.config import DEFAULT_CONFIG
from nextproduct.operators import ranking as R
from nextproduct.plans.history_jobs import histories
from nextproduct.session import materialize, work_dir
from nextproduct.sources.matrix_store import load_matrix, publish_matrix, publish_ranking


def _counts(spark, tables_dir) -> DataFrame:
    """Transition counts of the histories."""
    return R.transition_counts(R.transition_key(histories(spark, tables_dir), DEFAULT_CONFIG))


def transition_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's (prefix, next product) split at each level."""
    return R.transition_key(histories(spark, tables_dir), DEFAULT_CONFIG).select(
        "customer_id", "level", "prefix", "prefix_key", "next_product"
    )


def transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per level, prefix and next product."""
    return _counts(spark, tables_dir)


def path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per opening path of each length 2 to 11."""
    return R.path_counts(histories(spark, tables_dir), DEFAULT_CONFIG)


def product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level and next product: P, with the level total T."""
    return R.product_popularity(_counts(spark, tables_dir))


def transition_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share within the key and share among all other keys, per transition."""
    return R.transition_shares(_counts(spark, tables_dir))


def transition_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lift of transitions whose product also follows other keys."""
    return R.transition_lift(R.transition_shares(_counts(spark, tables_dir)))


def ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full tiered ranking of every key, one row per key."""
    return R.rank_transitions(_counts(spark, tables_dir))


def backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The popularity backfill (tier 3) of every key with its rank."""
    return R.backfill(ranked(spark, tables_dir))


def train_level(spark: SparkSession, tables_dir: str, level: int = 3) -> DataFrame:
    """Matrix rows of one level; all totals are within a level, so only it is ranked."""
    counts = _counts(spark, tables_dir).where(F.col("level") == level)
    return R.explode_ranked(R.rank_transitions(counts)).drop("level", "p")


def rank_next_products(spark: SparkSession, tables_dir: str, level: int = 2, prefix=("PABX Virtual",)) -> DataFrame:
    """The ranking of one key, with totals over its whole level."""
    counts = _counts(spark, tables_dir).where(F.col("level") == level)
    target = F.array(*[F.lit(p) for p in prefix]) if prefix else F.array().cast("array<string>")
    one = R.rank_transitions(counts).where(F.col("prefix") == target)
    return R.explode_ranked(one).select("rank", "product", "tier", "n", "share", "rest_share", "lift")


def train_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train all levels, publish the matrix, return the long form.

    The ranking is written once, without the backfill, which is added when it
    is read.
    """
    keys, levels = R.compact_ranking(materialize(_counts(spark, tables_dir)))
    return R.explode_ranked(publish_ranking(keys, levels, work_dir(spark, "train_matrix"))).drop("p")


def matrix_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trained matrix in stored form: prefix, level, ranked products."""
    return R.matrix_wide(ranked(spark, tables_dir))


def matrix_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: keys, products, transitions, total and ranked rows per tier."""
    return R.matrix_summary(materialize(_counts(spark, tables_dir)))


def matrix_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the trained matrix twice in one store and read the current version back."""
    store = f"{work_dir(spark, 'matrix_round_trip')}/matrix"
    matrix, tails = R.compact_matrix(*R.compact_ranking(materialize(_counts(spark, tables_dir))))
    for _ in range(2):
        publish_matrix(matrix, store, tails)
    return load_matrix(spark, store)
