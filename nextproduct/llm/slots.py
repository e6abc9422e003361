"""Assign documents to shards through fixed virtual slots.

Every document hashes into one of a fixed number of slots, whatever the
number of shards. A small versioned table maps slots to shards; rebalancing
measures the bytes of each slot and edits that table, so only the documents of
slots that move change their shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextproduct.sources.paths import exists

N_SLOTS = 8192

SLOT_MAP = "version int, virtual_slot int, shard int"
#: Shards whose loads differ by less than this share of their mean are left alone.
TOLERANCE = 0.001


def with_slot(docs: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32`` and ``virtual_slot``.

    The slot depends on the id and the text, so rows that share an id (or have
    none) still spread; equal rows share a slot. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    crc = F.crc32(text)
    return docs.withColumns({
        "size": F.octet_length(text).cast("bigint") + 1,
        "text_crc32": crc,
        "virtual_slot": F.pmod(F.xxhash64("doc_id", crc), F.lit(n_slots)).cast("int"),
    })


def first_map(n_slots: int, n_shards: int) -> dict[int, int]:
    """Version 0 of a slot map, before anything is measured: slots in turn."""
    return {slot: slot % n_shards for slot in range(n_slots)}


def rebalance(slot_map: dict[int, int], weights: dict[int, int], n_shards: int) -> dict[int, int]:
    """Edit a slot map until the shards' weights are near equal.

    Shards above the mean give up slots, largest first, until they are below
    it; the freed slots go, largest first, to the lightest shard. Then slots
    move from the heaviest to the lightest shard while that narrows their gap.
    Slots of shards that no longer exist are free from the start.
    """
    held: dict[int, list[int]] = {s: [] for s in range(n_shards)}
    free = []
    for slot, shard in slot_map.items():
        held[shard].append(slot) if shard < n_shards else free.append(slot)
    weight = lambda slot: weights.get(slot, 0)
    load = {s: sum(map(weight, slots)) for s, slots in held.items()}
    mean = (sum(load.values()) + sum(map(weight, free))) / n_shards
    if not free and all(held.values()) and max(load.values()) - min(load.values()) <= TOLERANCE * mean:
        return slot_map
    for s, slots in held.items():
        for slot in sorted(slots, key=lambda x: (-weight(x), x)):
            if load[s] > mean and weight(slot):
                held[s].remove(slot)
                free.append(slot)
                load[s] -= weight(slot)
    heap = [(w, s) for s, w in load.items()]
    heapq.heapify(heap)
    for slot in sorted(free, key=lambda x: (-weight(x), x)):
        w, s = heapq.heappop(heap)
        held[s].append(slot)
        heapq.heappush(heap, (w + weight(slot), s))
    load = {s: w for w, s in heap}
    for _ in range(len(slot_map)):
        top, low = max(load, key=load.get), min(load, key=load.get)
        gap = load[top] - load[low]
        fitting = [x for x in held[top] if 0 < weight(x) < gap]
        if not fitting:
            break
        slot = min(fitting, key=lambda x: (abs(2 * weight(x) - gap), x))
        held[top].remove(slot)
        held[low].append(slot)
        load[top] -= weight(slot)
        load[low] += weight(slot)
    return {slot: s for s, slots in held.items() for slot in slots}


def latest_map(spark: SparkSession, maps: str, n_slots: int) -> tuple[int, dict[int, int]]:
    """The newest stored version of the map and its number; 0 and nothing when there is none for so many slots."""
    if not exists(spark, maps):
        return 0, {}
    stored = spark.read.schema(SLOT_MAP).parquet(maps)
    version = stored.agg(F.max("version")).first()[0] or 0
    slot_map = {r.virtual_slot: r.shard for r in stored.where(F.col("version") == version).collect()}  # one row for each slot
    return version, slot_map if len(slot_map) == n_slots else {}


def store_map(spark: SparkSession, maps: str, slot_map: dict[int, int], version: int) -> None:
    """Add one version of the map to the table of all versions, in one file."""
    rows = [(version, slot, shard) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, SLOT_MAP).coalesce(1).write.mode("append").parquet(maps)


def assign_shards(docs: DataFrame, n_shards: int, maps: str, n_slots: int = N_SLOTS) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``virtual_slot``, ``map_version``, ``shard`` and ``slot``.

    Shards hold near equal bytes. The slot map is the newest one in the folder
    ``maps``, edited where these documents put it out of balance; an edited map
    is stored there as the next version. ``slot`` numbers the documents of a
    shard from 0 without gaps: virtual slots follow each other, and documents
    are numbered inside theirs, so no task sorts a whole shard. Existing columns
    of those names are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "text_crc32", "virtual_slot", "map_version", "shard", "slot")
    slotted = with_slot(docs, n_slots)
    # One row for each virtual slot, whose number is fixed.
    measured = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    version, before = latest_map(spark, maps, n_slots)
    slot_map = rebalance(before or first_map(n_slots, n_shards), {r.virtual_slot: r.bytes for r in measured}, n_shards)
    if slot_map != before:
        version += 1
        store_map(spark, maps, slot_map, version)
    count = {r.virtual_slot: r.n for r in measured}
    rows, filled = [], dict.fromkeys(range(n_shards), 0)
    for slot, shard in sorted(slot_map.items()):
        if slot in count:
            rows.append((slot, version, shard, filled[shard]))
            filled[shard] += count[slot]
    places = spark.createDataFrame(rows, "virtual_slot int, map_version int, shard int, before bigint")
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (
        slotted.withColumn("slot", F.row_number().over(inside) - 1)
        .join(F.broadcast(places), "virtual_slot")
        .withColumn("slot", F.col("slot") + F.col("before"))
        .drop("before")
    )
