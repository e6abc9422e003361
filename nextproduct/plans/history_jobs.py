"""Jobs that build and inspect customer purchase histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextproduct.config import DEFAULT_CONFIG
from nextproduct.functions.text import join_key
from nextproduct.operators import sequences as S
from nextproduct.operators.serving import servable
from nextproduct.plans.extract_jobs import clean_subscriptions
from nextproduct.sources.tables import read_table


def histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer histories built from the cleaned extract."""
    return S.build_histories(clean_subscriptions(spark, tables_dir), DEFAULT_CONFIG)


def number_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned purchase with its zero-based position in its customer's date order."""
    return S.number_purchases(clean_subscriptions(spark, tables_dir))


def first_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's earliest 11 purchases."""
    return S.first_purchases(clean_subscriptions(spark, tables_dir), DEFAULT_CONFIG.history_slots)


def as_of_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest install date among kept purchases."""
    return S.as_of_date(first_purchases(spark, tables_dir))


def history_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's next-purchase level: kept purchases plus one."""
    return S.history_level(first_purchases(spark, tables_dir))


def build_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's history, level, serving prefix and prefix text."""
    return histories(spark, tables_dir)


def history_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's history as eleven numbered slots."""
    return S.history_wide(histories(spark, tables_dir), DEFAULT_CONFIG.history_slots)


def pad_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide history with empty slots filled with the end marker 'fim'."""
    return S.pad_history(history_wide(spark, tables_dir), DEFAULT_CONFIG.end_marker)


def serving_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's serving prefix and its text."""
    return S.serving_key(histories(spark, tables_dir))


def prefix_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct prefixes sharing one concatenated text, across histories and matrix."""
    customers = histories(spark, tables_dir).groupBy("prefix").agg(F.count(F.lit(1)).alias("customers"))
    stored = servable(read_table(spark, tables_dir, "stored_matrix")).select(
        "prefix", F.lit(True).alias("in_matrix")
    )
    prefixes = customers.join(stored, "prefix", "full").select(
        "prefix",
        F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
        F.coalesce("in_matrix", F.lit(False)).alias("in_matrix"),
    ).withColumn("prefix_key", join_key("prefix"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("prefix_key"))
    return prefixes.withColumn("_shared", shared).where(F.col("_shared") >= 2).select(
        "prefix_key", "prefix", "customers", "in_matrix"
    )
