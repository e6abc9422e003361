"""Joins of a large table to one with a single row for each key, safe for hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = 16


def join_copied(rows: DataFrame, single: DataFrame, keys, spread: str, how: str = "inner", copies: int = COPIES) -> DataFrame:
    """Join ``rows`` to ``single`` on ``keys``, with the rows of a key in up to ``copies`` tasks.

    Every row of ``single`` is copied, and ``rows`` are dealt over the copies
    by a hash of their column ``spread``, so each still meets exactly one.
    """
    dealt = rows.withColumn("_copy", F.pmod(F.xxhash64(spread), F.lit(copies)).cast("int"))
    copied = single.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return dealt.join(copied, [*keys, "_copy"], how).drop("_copy")


def frequent_values(rows: DataFrame, key: str) -> list:
    """Values of ``key`` that hold more than one task's share of the rows; at most as many as there are tasks."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return [r[key] for r in counts.where(F.col("_n") > total / parts).collect()]


def join_large(rows: DataFrame, single: DataFrame, key: str, spread: str, frequent=(), copies: int = COPIES) -> DataFrame:
    """Left join of ``rows`` to a ``single`` that may be large too, with one row for each ``key``.

    Only the rows of ``frequent`` keys are copied, and no table is sent whole
    to every task. Rows without a key are dealt over the tasks as well.
    """
    often = F.col(key).isNull() | F.col(key).isin(list(frequent))
    dealt = rows.withColumn("_copy", F.when(often, F.pmod(F.xxhash64(spread), F.lit(copies))).otherwise(0).cast("int"))
    numbers = F.when(often, F.sequence(F.lit(0), F.lit(copies - 1))).otherwise(F.array(F.lit(0)))
    copied = single.where(F.col(key).isNotNull()).withColumn("_copy", F.explode(numbers))
    return dealt.join(copied.hint("merge"), [key, "_copy"], "left").drop("_copy")
