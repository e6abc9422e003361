"""Approximate counting for inputs too large to count exactly.

Frequent transitions are counted in a table of fixed size in each task. When it
is full, all counts fall together until the rare ones are gone, and only what
makes up more than half of ``epsilon`` of a task's level is shuffled. Each of the two
takes at most epsilon / 2 of a task's rows from a count, so summed over all tasks
an estimate is low by at most epsilon x T, T being the level total, and every
combination with a count above that is listed.
"""

from __future__ import annotations

import math
import sys
from collections import Counter

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-partition pandas functions below run in Python workers; shipping
# this module with them means workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARTIAL_SCHEMA = T.StructType([
    T.StructField("level", T.IntegerType()),
    T.StructField("prefix", T.ArrayType(T.StringType())),
    T.StructField("next_product", T.StringType()),
    T.StructField("n_part", T.LongType()),
])


def drop_rare(held: Counter, capacity: int) -> Counter:
    """At most ``capacity`` combinations of a level: all counts fall by the largest count that has no place.

    Over a whole task this takes at most 1 / (capacity + 1) of its rows from
    any count, however often it happens.
    """
    if len(held) <= capacity:
        return held
    least = sorted(held.values(), reverse=True)[capacity]
    return Counter({key: n - least for key, n in held.items() if n > least})


def _count_partition(epsilon: float):
    capacity = math.ceil(2 / epsilon)

    def run(batches):
        held: dict[int, Counter] = {}
        rows = Counter()
        for batch in batches:
            rows.update(batch["level"].tolist())
            for level, part in batch.groupby("level"):
                counts = held.setdefault(int(level), Counter())
                counts.update(zip(map(tuple, part["prefix"]), part["next_product"]))
                if len(counts) > 2 * capacity:
                    held[int(level)] = drop_rare(counts, capacity)
        kept = [(level, list(prefix), product, n) for level, counts in held.items()
                for (prefix, product), n in drop_rare(counts, capacity).items() if n > epsilon / 2 * rows[level]]
        yield pd.DataFrame(kept, columns=PARTIAL_SCHEMA.fieldNames())

    return run


def approx_transition_counts(keys: DataFrame, epsilon: float = 0.0005) -> DataFrame:
    """Estimated counts of the frequent (level, prefix, next product) combinations."""
    partial = keys.select("level", "prefix", "next_product").mapInPandas(_count_partition(epsilon), PARTIAL_SCHEMA)
    return partial.groupBy("level", "prefix", "next_product").agg(F.sum("n_part").alias("n_est"))


def approx_product_reach(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per product, from HyperLogLog++ sketches."""
    return df.where(F.col("customer_id").isNotNull() & F.col("product").isNotNull()).groupBy("product").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers_est")
    )
