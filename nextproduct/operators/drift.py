"""Comparison of two recommendation matrices, prefix by prefix."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kendall_tau(places: list[int]) -> float | None:
    """Pairs in rising order minus pairs in falling order, over all pairs; null below two places."""
    pairs = len(places) * (len(places) - 1) // 2
    if not pairs:
        return None
    before: list[int] = []
    falling = 0
    for place in places:
        falling += len(before) - bisect_left(before, place)
        insort(before, place)
    return (pairs - 2 * falling) / pairs


def _order_agreement(one: pd.Series, other: pd.Series) -> pd.Series:
    """Kendall's tau of two orders of the same products, row by row."""
    taus = []
    for a, b in zip(one, other):
        place = {} if b is None else {product: i for i, product in enumerate(b)}
        taus.append(kendall_tau([place[product] for product in a]) if place else None)
    return pd.Series(taus, dtype="float64")


def matrix_drift(new: DataFrame, old: DataFrame, top: int = 5) -> DataFrame:
    """How far the lists of two matrices agree, for every prefix of either.

    Both have ``prefix`` and ``recommendations``, one row per prefix; nulls in
    a prefix match nulls. Returns ``prefix``, ``in_new``, ``in_old``,
    ``same_first``, ``shared_top5`` (products among the first ``top`` of both),
    ``shared`` and ``tau``, the last four null unless both have the prefix.
    Nulls leave a list and a repeated product keeps its first place; an empty
    list has no first product, so ``same_first`` is false.
    """
    cleaned = F.array_distinct(F.array_compact(F.coalesce("recommendations", F.array().cast("array<string>"))))
    both = new.select("prefix", cleaned.alias("_new")).join(old.select("prefix", cleaned.alias("_old")), "prefix", "full")
    in_new, in_old = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    one, other = F.array_intersect("_new", "_old"), F.array_intersect("_old", "_new")
    tau = F.pandas_udf(_order_agreement, "double")(one, other)
    when_both = lambda value: F.when(in_new & in_old, value)
    return both.select(
        "prefix", in_new.alias("in_new"), in_old.alias("in_old"),
        when_both(F.coalesce(F.get("_new", F.lit(0)) == F.get("_old", F.lit(0)), F.lit(False))).alias("same_first"),
        when_both(F.size(F.array_intersect(F.slice("_new", 1, top), F.slice("_old", 1, top))).cast("bigint")).alias("shared_top5"),
        when_both(F.size(one).cast("bigint")).alias("shared"),
        tau.alias("tau"),
    )
