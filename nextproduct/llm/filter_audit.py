"""What each filter of a chain removes, in every order the chain could have.

A document fails a set of filters, and in a given order the first of them
removes it. Orders are numbered as permutations in lexicographic order (their
Lehmer rank), so all orders that start alike lie next to each other: the orders
in which a set of failed filters strikes at a given step form a few intervals of
ranks. Counts are added where an interval starts and taken off where it ends,
and a running sum over the ranks gives the removals of every order at once.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("n", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on a text alone, by letter; each is true where the text fails.

    A: under 50 words. B: fewer than 65 distinct words in a hundred. C: more
    than 5 capital letters A-Z in a hundred characters. D: holds one of
    ``# $ % & * |``. A null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 50,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 5,
        "D": text.rlike("[#$%&*|]"),
    }


def with_copy_failure(docs: DataFrame, name: str = "E") -> DataFrame:
    """Add a filter that fails texts identical to that of any smaller ``doc_id``.

    ``docs`` needs ``doc_id`` and ``digest``, which stands for the text. The
    first id of each text is found with a partial aggregate and joined back on
    both columns, so a text that a third of all rows share spreads over all
    tasks. Rows without an id never fail.
    """
    first = docs.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    return docs.join(first, ["digest", "doc_id"], "left").withColumn(name, F.col("doc_id").isNotNull() & F.col("_first").isNull()).drop("_first")


def removal_intervals(filters: str) -> list[tuple[int, int, int, int]]:
    """(failed set, step, rank, +1 or -1): where removals start and end.

    A failed set has bit k for the k-th filter. It strikes at a step when the
    order starts with filters outside the set and then one inside it.
    """
    n, events = len(filters), []
    for step in range(1, n + 1):
        span = factorial(n - step)
        for place, start in enumerate(permutations(range(n), step)):
            for failed in range(1 << n):
                if failed >> start[-1] & 1 and not any(failed >> k & 1 for k in start[:-1]):
                    events += [(failed, step, place * span, 1), (failed, step, (place + 1) * span, -1)]
    return events


def audit_filters(flagged: DataFrame, filters: str) -> DataFrame:
    """Removals of every filter order and step, for each part of the documents.

    ``flagged`` has a boolean column for each letter of ``filters`` (true where
    the document fails), ``part``, and ``good`` and ``toxic``, both boolean.
    Null flags count as false, a null part as the empty string. Returns one row
    for each part, order and step, zeros included: ``part``, ``filter_order``,
    ``step``, ``kept`` after the step, ``removed`` in it, ``redundant`` (failing
    its filter but removed earlier), ``unique_fails`` (failing that filter
    only), ``good_lost``, ``toxic_lost`` and ``shapley``, what its filter
    removes summed over all orders. An empty table gives no rows.
    """
    spark, n = flagged.sparkSession, len(filters)
    bits = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << k) for k, f in enumerate(filters)), F.lit(0))
    is_true = lambda c: F.count_if(F.coalesce(F.col(c), F.lit(False)))
    sets = flagged.groupBy(F.coalesce("part", F.lit("")).alias("part"), bits.alias("failed")).agg(
        F.count(F.lit(1)).alias("n"), is_true("good").alias("good"), is_true("toxic").alias("toxic")
    )
    orders = [(rank, "".join(order)) for rank, order in enumerate(permutations(filters))]
    order_of = spark.createDataFrame(orders, "rank int, filter_order string")
    events = spark.createDataFrame(removal_intervals(filters), "failed int, step int, rank int, sign int")

    # Zeros at every rank, so that the running sums have a row for each order.
    ranks = F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1)))
    grid = sets.select("part").distinct().withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n)))).withColumn("rank", ranks)
    changes = sets.join(F.broadcast(events), "failed").select("part", "step", "rank", *[(F.col(c) * F.col("sign")).alias(c) for c in COUNTS])
    zeros = grid.select("*", *[F.lit(0).cast("bigint").alias(c) for c in COUNTS])
    along = Window.partitionBy("part", "step").orderBy("rank")
    removed = (
        changes.unionByName(zeros).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTS])
        .select("part", "step", "rank", *[F.sum(c).over(along).alias(c) for c in COUNTS])
        .join(F.broadcast(order_of), "rank")
        .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    )

    failing = [F.struct(F.lit(f).alias("filter"), F.lit(1 << k).alias("bit")) for k, f in enumerate(filters)]
    failures = (
        sets.withColumn("f", F.explode(F.array(*failing)))
        .groupBy("part", F.col("f.filter").alias("filter"))
        .agg(
            F.sum("n").alias("documents"),
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("f.bit")) > 0, F.col("n")).otherwise(0)).alias("fails"),
            F.sum(F.when(F.col("failed") == F.col("f.bit"), F.col("n")).otherwise(0)).alias("unique_fails"),
        )
    )
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return removed.join(failures, ["part", "filter"]).select(
        "part", "filter_order", "step",
        (F.col("documents") - F.sum("n").over(so_far)).alias("kept"),
        F.col("n").alias("removed"),
        (F.col("fails") - F.col("n")).alias("redundant"),
        "unique_fails",
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )
