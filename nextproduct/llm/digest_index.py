"""Exact duplicates against a growing history of known texts.

The history is an index over its distinct text digests: for every region of
the digest space one row with a minimal perfect hash, and slots that hold the
full digest, the document that stands for it and how many texts had it. A new
delivery is reduced to its distinct digests, each looked up in its region's
row; a slot counts only when its digest is equal byte for byte. Digests that
are not in the history form groups of their own, and the merged result is the
next history.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextproduct.llm.common import lower_ascii, stored

#: Digests one region of the index holds on average.
REGION_SIZE = 50_000

INDEX = "region int, levels array<binary>, digests binary, winners binary, sizes binary"
GROUPS = "digest binary, keep_id bigint, group_size bigint"

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def _level_places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each digest (a row of four 64-bit words) in a level of ``size`` bits."""
    with np.errstate(over="ignore"):
        x = digests[:, level % 4] + _MIX[0] * np.uint64(level + 1)
        x = (x ^ (x >> np.uint64(30))) * _MIX[1]
        return (x ^ (x >> np.uint64(31))) % np.uint64(size)


def build_levels(digests: np.ndarray) -> list[bytes]:
    """Minimal perfect hash of distinct digests, as one bit array for each level.

    A digest that is alone at its place of a level sets that bit; the others
    move to the next level. Its slot is the number of bits set before its own.
    """
    levels, left = [], digests
    while len(left):
        size = 2 * len(left) + 1
        at = _level_places(left, len(levels), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        levels.append(np.int64(size).tobytes() + np.packbits(alone).tobytes())
        left = left[~alone[at]]
    return levels


def find_slots(levels: list[bytes], digests: np.ndarray) -> np.ndarray:
    """The slot of every digest; an unknown digest gets some slot or -1."""
    slots, open_, before = np.full(len(digests), -1, dtype=np.int64), np.arange(len(digests)), 0
    for k, level in enumerate(levels):
        size = int(np.frombuffer(level[:8], np.int64)[0])
        bits = np.unpackbits(np.frombuffer(level[8:], np.uint8), count=size)
        rank = np.cumsum(bits, dtype=np.int64) - bits
        at = _level_places(digests[open_], k, size)
        hit = bits[at] == 1
        slots[open_[hit]] = before + rank[at[hit]]
        open_, before = open_[~hit], before + int(bits.sum())
    return slots


#: Stands for a missing document id inside the index.
NO_ID = np.iinfo(np.int64).min


def _columns(groups: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests as rows of four 64-bit words, document ids and group sizes."""
    digests = np.frombuffer(b"".join(groups["digest"].to_pylist()), "<u8").reshape(-1, 4)
    return digests, pc.fill_null(groups["keep_id"], int(NO_ID)).to_numpy(), groups["group_size"].to_numpy()


def _index_region(key: tuple[pa.Scalar, ...], groups: pa.Table) -> pa.Table:
    digests, ids, sizes = _columns(groups)
    levels = build_levels(digests)
    order = np.empty(len(digests), dtype=np.int64)
    order[find_slots(levels, digests)] = np.arange(len(digests))
    return pa.table({
        "region": pa.array([key[0].as_py()], pa.int32()),
        "levels": pa.array([levels], pa.list_(pa.binary())),
        "digests": [digests[order].tobytes()],
        "winners": [ids[order].tobytes()],
        "sizes": [sizes[order].tobytes()],
    })


def _merge_region(known: pa.Table, new: pa.Table) -> pa.Table:
    """One region's groups: those of its history with the new ones merged in."""
    digests, ids, counts = _columns(new)
    if known.num_rows:
        row = known.to_pylist()[0]
        held = np.frombuffer(row["digests"], "<u8").reshape(-1, 4)
        winners, sizes = (np.frombuffer(row[c], np.int64).copy() for c in ("winners", "sizes"))
        slots = find_slots(row["levels"], digests)
    else:
        held, winners, sizes = digests[:0], ids[:0].copy(), counts[:0].copy()
        slots = np.full(len(digests), -1)
    member = slots >= 0
    member[member] = (held[slots[member]] == digests[member]).all(axis=1)
    at = slots[member]
    winners[at] = np.maximum(winners[at], ids[member])
    sizes[at] += counts[member]
    winners = np.concatenate([winners, ids[~member]])
    raw = np.concatenate([held, digests[~member]]).tobytes()
    return pa.table({
        "digest": [raw[i : i + 32] for i in range(0, len(raw), 32)],
        "keep_id": pa.array(winners, mask=winners == NO_ID),
        "group_size": np.concatenate([sizes, counts[~member]]),
    })


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of every text, A-Z lower-cased."""
    return docs.select("doc_id", F.unhex(F.sha2(lower_ascii(F.col("text")), 256)).alias("digest"))


def _grouped(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _region(regions: int):
    return F.pmod(F.xxhash64("digest"), F.lit(regions)).cast("int").alias("region")


def build_index(groups: DataFrame, regions: int) -> DataFrame:
    """One row for each region with its perfect hash and slots; see ``INDEX``."""
    return groups.select(_region(regions), "*").groupBy("region").applyInArrow(_index_region, INDEX)


def merge_delivery(index: DataFrame, digests: DataFrame, regions: int) -> DataFrame:
    """Look a delivery's digests up in the index; returns all groups, old and new.

    Copies inside the delivery are counted before the lookup, so a text that
    makes up a large part of it is one row here.
    """
    new = _grouped(digests).select(_region(regions), "*")
    return index.groupBy("region").cogroup(new.groupBy("region")).applyInArrow(_merge_region, GROUPS)


def mark_copies(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Group equal texts of a history and a new delivery.

    Both need ``doc_id`` and ``text``. Returns one row for each row of either,
    with ``keep_id`` (the largest id of its group, which stays), ``group_size``
    (rows of the group), ``kept`` and ``text_sha256``. A null text equals the
    empty text. Rows without an id never stay unless no row of their group has
    one; rows that repeat the id that stays are all marked as kept. Other
    columns are ignored.
    """
    old, new = stored(text_digests(history), "digests"), stored(text_digests(delivery), "digests")
    regions = max(1, (old.count() + new.count()) // REGION_SIZE)
    index = stored(build_index(_grouped(old), regions), "digest_index")
    groups = merge_delivery(index, new, regions)
    return old.unionByName(new).join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
