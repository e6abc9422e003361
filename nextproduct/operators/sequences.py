"""Customer purchase sequences and histories.

A customer's purchases are ordered by install date (missing dates last), then
by subscription id. The recommender keeps the earliest purchases as the
customer's history; the products of that history, without gaps, form the key
under which recommendations are looked up.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextproduct.config import DEFAULT_CONFIG, RecommenderConfig
from nextproduct.functions.text import alias_product, join_key
from nextproduct.session import materialize

def purchase_order():
    """Install date ascending with missing dates last, then subscription id."""
    return (F.col("installed_at").asc_nulls_last(), F.col("subscription_id").asc_nulls_last())


def _purchase_window(by=()):
    return Window.partitionBy(*by, "customer_id").orderBy(*purchase_order())


# The per-partition pandas functions below run in Python workers; shipping
# this module with them means workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMBERED_SCHEMA = "customer_id bigint, ordinal int, subscription_id string, product string, installed_at timestamp_ntz"
EDGE_SCHEMA = "part int, first_customer bigint, first_rows bigint, last_customer bigint, last_rows bigint, rows bigint"


def _partition_edges(batches):
    """One summary row per partition: its first and last customer and their row counts."""
    part, first, last = None, None, None
    first_rows = last_rows = rows = 0
    for b in batches:
        if not len(b):
            continue
        part = int(b["_part"].iloc[0])
        cust = b["customer_id"].to_numpy()
        if first is None:
            first = int(cust[0])
        first_rows += int((cust == first).sum())
        tail = int(cust[-1])
        tail_rows = int((cust == tail).sum())
        last_rows = last_rows + tail_rows if tail == last else tail_rows
        last = tail
        rows += len(b)
    if part is not None:
        yield pd.DataFrame([{
            "part": part, "first_customer": first, "first_rows": first_rows,
            "last_customer": last, "last_rows": last_rows, "rows": rows,
        }])


def _carry_offsets(edges: list) -> dict:
    """Rows of each partition's first customer that sit in earlier partitions."""
    offsets, carry_customer, carry_rows = {}, None, 0
    for e in sorted(edges, key=lambda r: r["part"]):
        offset = carry_rows if e["first_customer"] == carry_customer else 0
        offsets[e["part"]] = offset
        if e["first_customer"] == e["last_customer"]:
            carry_customer, carry_rows = e["first_customer"], offset + e["rows"]
        else:
            carry_customer, carry_rows = e["last_customer"], e["last_rows"]
    return offsets


def _number_partition(offsets: dict):
    """Number one sorted partition, continuing across its Arrow batches.

    Only the customer column is read; the others stay in Arrow, which holds
    every date there is.
    """

    def run(batches):
        first, current, count = None, None, 0
        for b in batches:
            if not b.num_rows:
                continue
            part = b.column("_part")[0].as_py()
            cust = b.column("customer_id").to_numpy(zero_copy_only=False)
            if first is None:
                first = int(cust[0])
            local = pd.Series(cust).groupby(cust, sort=False).cumcount().to_numpy()
            if current is not None:
                local = local + np.where(cust == current, count, 0)
            ordinal = local + np.where(cust == first, offsets.get(part, 0), 0)
            current, count = int(cust[-1]), int(local[-1]) + 1
            names = ["customer_id", "ordinal", "subscription_id", "product", "installed_at"]
            columns = [pa.array(ordinal.astype("int32")) if n == "ordinal" else b.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


def number_purchases(clean: DataFrame, partitions: int | None = None) -> DataFrame:
    """Zero-based position of every purchase in its customer's date order.

    A customer may own a large share of all rows, so the numbering does not
    put a customer in one task. Rows are range-partitioned on the full order
    (customer, install date, subscription id), which splits a hot customer
    over several partitions, and sorted within each. Each partition numbers
    its rows locally; only a partition's first customer can continue from
    earlier partitions, so one summary row per partition gives the offset
    to add. The sorted rows are checkpointed, which fixes the partitioning
    for both passes.
    """
    spark = clean.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("customer_id").asc(), *purchase_order()]
    rows = clean.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "subscription_id", "product", "installed_at"
    )
    ordered = materialize(rows.repartitionByRange(n, *order).sortWithinPartitions(*order))
    tagged = ordered.withColumn("_part", F.spark_partition_id())
    edges = [r.asDict() for r in tagged.select("_part", "customer_id").mapInPandas(_partition_edges, EDGE_SCHEMA).collect()]
    return tagged.mapInArrow(_number_partition(_carry_offsets(edges)), NUMBERED_SCHEMA)


def first_purchases(clean: DataFrame, slots: int = DEFAULT_CONFIG.history_slots, by=()) -> DataFrame:
    """The earliest ``slots`` purchases of every customer, numbered from 0.

    The row-number filter is planned as a per-group limit that already runs
    before the shuffle, so a customer with a very large share of the rows
    sends at most ``slots`` rows per map task. ``by`` names extra columns
    that split the input into independent groups (such as evaluation rounds).
    """
    return (
        clean.where(F.col("customer_id").isNotNull())
        .withColumn("_rn", F.row_number().over(_purchase_window(by)))
        .where(F.col("_rn") <= slots)
        .withColumn("ordinal", (F.col("_rn") - 1).cast("int"))
        .select(*by, "customer_id", "ordinal", "subscription_id", "product", "installed_at")
    )


def as_of_date(first: DataFrame) -> DataFrame:
    """Latest install date among kept purchases; one row, null when none."""
    return first.agg(F.max("installed_at").alias("as_of_date"))


def history_level(first: DataFrame) -> DataFrame:
    """Level of each customer's next purchase: kept purchases plus one."""
    return first.groupBy("customer_id").agg((F.max("ordinal") + 2).cast("int").alias("level"))


def histories_from_purchases(first: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG, by=()) -> DataFrame:
    """One row per customer: ordered history, level, serving prefix and its text.

    Products are collected as (ordinal, product) pairs so that null products
    keep their place. ``first`` is already partitioned by customer, so this
    aggregate needs no further shuffle.
    """
    slots = (
        first.withColumn("product", alias_product("product", config.product_aliases))
        .groupBy(*by, "customer_id")
        .agg(F.sort_array(F.collect_list(F.struct("ordinal", "product"))).alias("_slots"))
    )
    history = F.transform("_slots", lambda s: s["product"])
    return (
        slots.withColumn("history", history)
        .withColumn("level", (F.size("history") + 1).cast("int"))
        .withColumn("prefix", F.array_compact(F.slice("history", 1, config.serving_prefix)))
        .withColumn("prefix_key", F.array_join("prefix", ""))
        .select(*by, "customer_id", "history", "level", "prefix", "prefix_key")
    )


def dated_histories(first: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per customer: ``history`` as in :func:`build_histories`, and in ``installed`` the date of each purchase."""
    slots = first.withColumn("product", alias_product("product", config.product_aliases)).groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("ordinal", "product", "installed_at"))).alias("_slots")
    )
    return slots.select("customer_id", F.col("_slots.product").alias("history"), F.col("_slots.installed_at").alias("installed"))


def build_histories(clean: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG, by=()) -> DataFrame:
    """Histories of up to ``history_slots`` earliest purchases per customer."""
    return histories_from_purchases(first_purchases(clean, config.history_slots, by), config, by)


def history_wide(histories: DataFrame, slots: int = DEFAULT_CONFIG.history_slots) -> DataFrame:
    """One column per history slot; always ``slots`` columns, null past the end."""
    return histories.select(
        "customer_id", *[F.get("history", i).alias(f"slot_{i + 1}") for i in range(slots)]
    )


def pad_history(wide: DataFrame, marker: str = DEFAULT_CONFIG.end_marker) -> DataFrame:
    """Fill empty slots of the wide history with the end-of-history marker."""
    slots = [c for c in wide.columns if c.startswith("slot_")]
    return wide.fillna(marker, subset=slots)


def serving_key(histories: DataFrame) -> DataFrame:
    """Each customer's serving prefix and its display text."""
    return histories.select("customer_id", "prefix", "prefix_key")


def prefix_text(prefix) -> "F.Column":
    """Text key of a prefix: its non-null elements joined without separator."""
    return join_key(prefix)
