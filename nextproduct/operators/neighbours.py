"""Nearest-neighbour recommender: what followed the most similar histories.

Every purchase of every customer is an example: the products bought before it,
and the product bought. A customer's history is the closer to an example the
more of their latest products agree, in order; an example whose earlier
products are the whole history is closer still. The nearest examples vote, and
all examples as close as the last one needed vote with them.

Examples that agree in their latest products share a key, so neighbours are
found by grouping and joining on keys, never by comparing pairs of customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextproduct.operators.serving import join_on_prefix
from nextproduct.session import materialize

NEIGHBOURS = 50
# Stands before the first purchase; no product name holds a line feed.
START = "\n"


def _latest_first(products: Column) -> Column:
    return F.concat(F.reverse(products), F.array(F.lit(START)))


def _keys(latest: Column) -> Column:
    """The latest 0, 1, 2, ... products, up to the whole history."""
    return F.transform(F.sequence(F.lit(0), F.size(latest)), lambda n: F.slice(latest, 1, n))


def neighbour_votes(histories: DataFrame, neighbours: int = NEIGHBOURS, top: int = 5) -> DataFrame:
    """What the examples behind each key voted for, for keys of enough examples.

    Returns ``prefix`` (the key, latest product first), ``neighbours`` (its
    examples) and ``offers``, its ``top`` products with their votes, most
    votes first and equal ones by name.
    """
    products = F.col("products")
    example = lambda i: F.struct(
        _latest_first(F.slice(products, 1, i - 1)).alias("latest"), F.get(products, i - 1).alias("product")
    )
    examples = (
        histories.select(F.array_compact("history").alias("products"))
        .where(F.size("products") > 0)
        .select(F.inline(F.transform(F.sequence(F.lit(1), F.size("products")), example)))
        .groupBy("latest", "product").agg(F.count(F.lit(1)).alias("n"))
    )
    votes = examples.select(F.explode(_keys(F.col("latest"))).alias("prefix"), "product", "n").groupBy("prefix", "product").agg(F.sum("n").alias("n"))
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("n"), "product"))), 1, top)
    return (
        votes.groupBy("prefix").agg(F.sum("n").alias("neighbours"), best.alias("best"))
        .where((F.col("neighbours") >= neighbours) | (F.size("prefix") == 0))
        .select("prefix", "neighbours", F.transform("best", lambda b: F.struct(b["product"].alias("product"), (-b["n"]).alias("votes"))).alias("offers"))
    )


def predict_next(histories: DataFrame, neighbours: int = NEIGHBOURS, top: int = 5) -> DataFrame:
    """Each customer's likely next products by the votes of at least ``neighbours`` examples.

    ``histories`` has ``customer_id`` and ``history``. Returns ``customer_id``,
    ``neighbours`` and ``offers``. Equal histories are looked up once.
    """
    histories = materialize(histories.select("customer_id", "history"))
    votes = materialize(neighbour_votes(histories, neighbours, top))
    asked = histories.select("customer_id", _latest_first(F.array_compact("history")).alias("prefix"))
    distinct = asked.groupBy("prefix").agg(F.min("customer_id").alias("customer_id"))
    keys = materialize(distinct.select("customer_id", F.col("prefix").alias("latest"), F.explode(_keys(F.col("prefix"))).alias("prefix")))
    found = (
        join_on_prefix(keys, votes).groupBy("latest")
        .agg(F.max_by(F.struct("neighbours", "offers"), F.size("prefix")).alias("found"))
        .select(F.col("latest").alias("prefix"), "found.*")
    )
    return join_on_prefix(asked, materialize(found)).select("customer_id", "neighbours", "offers")
