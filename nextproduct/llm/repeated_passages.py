"""Remove passages that an earlier document already holds.

A passage is found level by level. Windows of about half the wanted length are
looked up first, and of those only the ones that a longer window depends on:
the window with the smallest hash inside it. Windows that repeat at one length
alone are extended to about twice that length, until the wanted length is
reached or nothing repeats any more. Most text drops out at the first, thin
level, so few full-length windows are ever shuffled.

Documents are dealt into blocks of a few megabytes. A block reports each of its
windows once, whatever number of its documents hold it, so a passage that
stands in a third of all documents costs one row a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextproduct.llm.text_arrays import mix, span_hashes

WINDOW = 13
#: Windows of at most so many words are looked up without a shorter level before.
SHORTEST = 8
BLOCK_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_NO_ID = np.iinfo(np.int64).max

CUT = "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"


def level_lengths(window: int) -> list[int]:
    """The window lengths of all levels, each about twice the one before."""
    lengths = [window]
    while lengths[0] > SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words."""
    n = max(0, len(words) - length + 1)
    x = np.full(n, length, np.uint64)
    with np.errstate(over="ignore"):
        for j in range(length):
            x = x * np.uint64(0x9E3779B97F4A7C15) + words[j : j + n]
        return mix(x)


def smallest_inside(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive hashes."""
    n = max(0, len(hashes) - width + 1)
    low = hashes[:n].copy()
    for j in range(1, width):
        np.minimum(low, hashes[j : j + n], out=low)
    return low


def is_among(values: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array ``held``."""
    if not len(held):
        return np.zeros(len(values), dtype=bool)
    return held[np.minimum(np.searchsorted(held, values), len(held) - 1)] == values


class Block:
    """The words of a block of documents, in ascending order of their ids."""

    def __init__(self, table: pa.Table):
        ids = np.array([_NO_ID if i is None else i for i in table["doc_id"].to_pylist()], np.int64)
        order = np.argsort(ids, kind="stable")
        texts = table["text"].cast(pa.binary()).to_pylist()
        parts = [texts[k] or b"" for k in order]
        self.ids = ids[order]
        self.data = np.frombuffer(b" ".join([*parts, b""]), np.uint8)
        self.limits = np.cumsum([0] + [len(p) + 1 for p in parts])
        inside = np.concatenate([[False], ~_SPACE[self.data], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.words = span_hashes(self.data, self.starts, self.ends)
        self.owner = np.searchsorted(self.limits, self.starts, side="right") - 1

    def whole(self, length: int) -> np.ndarray:
        """Which windows of ``length`` words lie in one document."""
        n = max(0, len(self.words) - length + 1)
        return self.owner[:n] == self.owner[length - 1 : length - 1 + n]

    def candidates(self, length: int, shorter: int | None, repeated: np.ndarray) -> np.ndarray:
        """Which windows of ``length`` words can repeat, given the shorter ones that do."""
        whole = self.whole(length)
        if shorter:
            whole &= is_among(smallest_inside(window_hashes(self.words, shorter), length - shorter + 1), repeated)
        return whole


def _report(block_no: int, block: Block, length: int, longer: int | None, shorter: int | None, repeated: np.ndarray) -> pa.Table:
    """Each window of a level once, with the smallest and largest id that holds it."""
    alive = block.candidates(length, shorter, repeated)
    hashes = window_hashes(block.words, length)
    if longer:  # only the windows that longer ones depend on
        low, can = smallest_inside(hashes, longer - length + 1), block.whole(longer)
        if shorter:
            can &= is_among(low, np.unique(hashes[alive]))
        hashes, owner = low[can], block.owner[: len(low)][can]
    else:
        hashes, owner = hashes[alive], block.owner[: len(hashes)][alive]
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], block.ids[owner[order]]
    opens = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.empty(0, np.int64)
    closes = np.concatenate([opens[1:], [len(hashes)]])[: len(opens)] - 1
    first, last = ids[opens], ids[closes]
    if longer:  # it only matters whether they differ; small numbers shuffle in less space
        first, last = np.full(len(opens), 2 * block_no), 2 * block_no + (first < last)
    return pa.table({"block": np.full(len(opens), block_no, np.int32), "hash": hashes[opens].view(np.int64), "first_id": first, "last_id": last})


def _cut(block: Block, window: int, marks: pa.Table) -> pa.Table:
    """The documents of a block without the words that marked windows cover."""
    held = marks["hash"].to_numpy().view(np.uint64)
    order = np.argsort(held)
    held, earliest = held[order], marks["earliest"].to_numpy()[order]
    hashes, covered = window_hashes(block.words, window), np.zeros(len(block.words) + 1, np.int64)
    at = np.flatnonzero(block.whole(window) & is_among(hashes, held))
    at = at[block.ids[block.owner[at]] > earliest[np.searchsorted(held, hashes[at])]] if len(at) else at
    covered[at] += 1
    covered[at + window] -= 1
    removed = np.cumsum(covered[:-1]) > 0
    # A kept word keeps its bytes and the one after it, which becomes a space.
    change = np.zeros(len(block.data) + 1, np.int8)
    change[block.starts[~removed]] += 1
    change[block.ends[~removed] + 1] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) > 0
    kept = np.where(_SPACE[block.data], np.uint8(32), block.data)[keep].tobytes()
    cuts = np.concatenate([[0], np.cumsum(keep)])[block.limits].tolist()
    n = len(block.ids)
    return pa.table({
        "doc_id": pa.array(block.ids, mask=block.ids == _NO_ID),
        "n_words": np.bincount(block.owner, minlength=n).astype(np.int64),
        "n_removed": np.bincount(block.owner[removed], minlength=n).astype(np.int64),
        "kept_text": pa.array([kept[a : max(a, b - 1)] for a, b in zip(cuts, cuts[1:])], pa.binary()).cast(pa.string()),
    })


def remove_repeats(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents without the passages that a document with a smaller id holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A word
    goes when it lies in ``window`` consecutive words that also stand, in the
    same order, in a document with a smaller id, whatever is left of that one.
    Words are runs of anything but ASCII white space, compared byte by byte.

    Returns one row for each row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by one space. Null and empty texts
    have no words. Rows without an id count as later than all others, but not
    than each other; rows that share an id take nothing from each other.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, n_bytes // block_bytes)
    dealt = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int").alias("block"), "doc_id", "text").groupBy("block")
    lengths, marks = level_lengths(window), None
    for k, length in enumerate(lengths):
        shorter, longer = lengths[k - 1] if k else None, lengths[k + 1] if k + 1 < len(lengths) else None

        def report(table, repeated=None, length=length, longer=longer, shorter=shorter):
            held = np.sort(repeated["hash"].to_numpy().view(np.uint64)) if shorter else None
            if not table.num_rows:
                return _report(0, Block(table), length, longer, None, None)
            return _report(table["block"][0].as_py(), Block(table), length, longer, shorter, held)

        schema = "block int, hash bigint, first_id bigint, last_id bigint"
        if marks is None:
            found = dealt.applyInArrow(lambda table: report(table), schema)
        else:
            found = dealt.cogroup(marks.groupBy("block")).applyInArrow(lambda a, b: report(a, b), schema)
        everywhere = Window.partitionBy("hash")
        seen = found.withColumns({"earliest": F.min("first_id").over(everywhere), "latest": F.max("last_id").over(everywhere)})
        marks = seen.where("earliest < latest" if longer else "earliest < last_id").select("block", "hash", "earliest")
    return dealt.cogroup(marks.groupBy("block")).applyInArrow(lambda a, b: _cut(Block(a), window, b), CUT)
