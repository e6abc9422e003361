"""How the tokens of two tokenizers line up, text by text and corpus-wide.

Both token sequences of a text cut the same bytes, so they can be laid over each
other: tokens whose bytes overlap are linked, and where both end at once a group
closes. Which ids are linked in how many documents tells which token of the
second vocabulary stands for one of the first.

That count is an external one. Documents are read in runs of a few megabytes. A
run writes its linked pairs sorted by the first id, dealt by that id into
buckets and compressed. The runs of a bucket are merged with a heap, one first
id at a time, which counts every pair. In a second pass over the same runs each
document gets back what its pairs came to. Tasks hold the runs of a
bucket, never more than a fixed number of them, and the pairs of its share of
the vocabulary.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextproduct.llm.common import process_cache, stored

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# How byte-level BPE splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BUCKETS = 32
RUN_BYTES = 4 << 20
#: Runs of a bucket that one task merges.
MERGED_RUNS = 512

ENCODED = (
    "key bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, groups string, "
    "bucket int, pairs binary, places binary"
)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, get the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenPair:
    """Both tokenizers, the bytes of their tokens, and texts for their ids."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, BYTE_FILE), encoding="utf-8") as f:
            held = json.load(f)
        special = {t["content"] for t in held["added_tokens"]}
        symbols = byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        n = self.second.get_piece_size()
        self.piece_bytes = [
            bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace("▁", " ").encode()
            for i in range(n)
        ]
        self.first_size = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.first_size[i] = len(token)
        self.second_size = np.array([len(b) for b in self.piece_bytes])
        self.n = max(len(self.first_size), n)
        # Every id with what may follow it; shorter ones are padded with zero bytes.
        self.labels = np.array([f"{i}{end}".encode() for end in ",|;" for i in range(self.n)])

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of every text; none where the second tokenizer changes the text."""
        first, second, none = [], [], np.empty(0, np.int64)
        for text, ids in zip(texts, self.second.encode([t or "" for t in texts], num_threads=1)):
            if text and b"".join([self.piece_bytes[i] for i in ids]) == b" " + text.encode("utf-8", "replace"):
                first.append(np.array(self.first.encode_ordinary(" " + text), np.int64))
                second.append(np.array(ids, np.int64))
            else:
                first.append(none)
                second.append(none)
        return first, second


class Alignment:
    """Links and groups of the tokens of several texts."""

    def __init__(self, pair: TokenPair, first: list[np.ndarray], second: list[np.ndarray]):
        self.n_a, self.n_b = (np.array([len(x) for x in side], np.int64) for side in (first, second))
        self.a, self.b = np.concatenate([*first, np.empty(0, np.int64)]), np.concatenate([*second, np.empty(0, np.int64)])
        a_ends, b_ends = np.cumsum(pair.first_size[self.a]), np.cumsum(pair.second_size[self.b])
        self.closes_a, self.closes_b = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
        # Between two neighbouring ends lies exactly one overlap of two tokens.
        ends = np.sort(np.concatenate([a_ends, b_ends[~self.closes_b]]))
        self.link_a, self.link_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        self.row_of_a = np.repeat(np.arange(len(first)), self.n_a)
        self.n_links = np.bincount(self.row_of_a[self.link_a], minlength=len(first))
        self.n_groups = np.bincount(self.row_of_a[self.closes_a], minlength=len(first))
        self.labels, self.size = pair.labels, pair.n

    def groups(self) -> list[bytes]:
        """The groups of every text: ids of the first side, ``|``, ids of the second, ``;`` between groups."""
        group_a, group_b = (np.cumsum(c) - c for c in (self.closes_a, self.closes_b))
        b_before = np.concatenate([[0], np.flatnonzero(self.closes_b) + 1])
        a_until = np.flatnonzero(self.closes_a) + 1
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        codes[np.arange(len(self.a)) + b_before[group_a]] = self.a + self.size * self.closes_a
        codes[np.arange(len(self.b)) + a_until[group_b]] = self.b + 2 * self.size * self.closes_b
        out, at = [], 0
        for n in (self.n_a + self.n_b).tolist():
            out.append(self.labels[codes[at : at + n]].tobytes().translate(None, b"\0")[:-1])
            at += n
        return out

    def records(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (pair, text) by ascending pair, and how often each is linked.

        A pair is one number, the first id times 2**32 plus the second.
        """
        rows = max(1, len(self.n_a))
        pair = self.a[self.link_a] * self.size + self.b[self.link_b]
        codes, links = np.unique(pair * rows + self.row_of_a[self.link_a], return_counts=True)
        pair, row = codes // rows, codes % rows
        return (pair // self.size << 32) + pair % self.size, row, links


def pack(*columns: np.ndarray) -> bytes:
    """Equally long columns of non-negative numbers as one compressed block."""
    import zstandard

    return zstandard.compress(b"".join([np.array([len(columns[0])], "<u4").tobytes(), *[c.astype("<u4").tobytes() for c in columns]]), 3)


def unpack(block: bytes) -> list[np.ndarray]:
    import zstandard

    held = np.frombuffer(zstandard.decompress(block), "<u4")
    return [part.astype(np.int64) for part in held[1:].reshape(-1, held[0])] if held[0] else [np.empty(0, np.int64)] * 3


def _runs(rows: Iterator[tuple[int | None, str | None]], run_bytes: int) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for doc_id, text in rows:
        ids.append(doc_id)
        texts.append(text)
        size += len(text or "") + 64
        if size >= run_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _encoder(folder: str, buckets: int, run_bytes: int, keep_groups: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = process_cache()
        if ("token pair", folder) not in cache:
            cache["token pair", folder] = TokenPair(folder)
        tokenizers, key = cache["token pair", folder], TaskContext.get().partitionId() << 40
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        for ids, texts in _runs(rows, run_bytes):
            aligned = Alignment(tokenizers, *tokenizers.encode(texts))
            groups = aligned.groups()
            pair, row, links = aligned.records()
            opens = np.flatnonzero(np.diff(pair, prepend=-1))
            held, holders = pair[opens], np.diff(opens, append=len(pair))
            runs = []
            for bucket in range(buckets):
                mine = (held >> 32) % buckets == bucket
                if mine.any():
                    inside = np.repeat(mine, holders)
                    runs.append((bucket, pack(held[mine] >> 32, held[mine] & 0xFFFFFFFF, holders[mine]), pack(row[inside], links[inside])))
            n, none = len(ids), [None] * len(runs)
            yield pa.RecordBatch.from_arrays([
                pa.array([*range(key, key + n), *[key] * len(runs)], pa.int64()),
                pa.array(ids + none, pa.int64()),
                *[pa.array(x.tolist() + none, pa.int64()) for x in (aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links)],
                pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups] + none, pa.string()),
                pa.array([g.decode() if keep_groups else None for g in groups] + none, pa.string()),
                *[pa.array([None] * n + [r[k] for r in runs], t) for k, t in enumerate((pa.int32(), pa.binary(), pa.binary()))],
            ], [c.split()[0] for c in ENCODED.split(", ")])
            key += n

    return run


def merge_runs(runs: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Count pairs over sorted runs: each first id, its second ids and their documents."""
    opened, heap = [], []
    for k, block in enumerate(runs):
        a, b, n = unpack(block)
        limits = np.flatnonzero(np.diff(a, prepend=-1, append=-1)).tolist()
        opened.append((a, b, n, limits))
        if len(a):
            heap.append((int(a[0]), k, 0))
    heapq.heapify(heap)
    while heap:
        first, parts = heap[0][0], []
        while heap and heap[0][0] == first:
            _, k, at = heap[0]
            a, b, n, limits = opened[k]
            parts.append((b[limits[at] : limits[at + 1]], n[limits[at] : limits[at + 1]]))
            if at + 2 < len(limits):
                heapq.heapreplace(heap, (int(a[limits[at + 1]]), k, at + 1))
            else:
                heapq.heappop(heap)
        seconds, where = np.unique(np.concatenate([b for b, _ in parts]), return_inverse=True)
        yield first, seconds, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def _count(table: pa.Table) -> pa.Table:
    merged = list(merge_runs(table["pairs"].to_pylist()))
    return pa.table({
        "bucket": np.full(sum(len(b) for _, b, _ in merged), table["bucket"][0].as_py(), np.int32),
        "a": np.concatenate([np.full(len(b), a) for a, b, _ in merged]),
        "b": np.concatenate([b for _, b, _ in merged]),
        "n": np.concatenate([n for _, _, n in merged]),
    })


def _give_back(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What the pairs of one bucket add to each document."""
    pair = (counts["a"].to_numpy() << 32) + counts["b"].to_numpy()
    order = np.argsort(pair)
    pair, n = pair[order], counts["n"].to_numpy()[order]
    opens = np.flatnonzero(np.diff(pair >> 32, prepend=-1))
    best = n == np.repeat(np.maximum.reduceat(n, opens), np.diff(opens, append=len(n)))
    keys, sums, bests = [], [], []
    for key, pairs, places in zip(*[runs[c].to_pylist() for c in ("key", "pairs", "places")]):
        a, b, holders = unpack(pairs)
        row, links = unpack(places)
        at = np.repeat(np.searchsorted(pair, (a << 32) + b), holders)
        rows = np.unique(row)
        where = np.searchsorted(rows, row)
        keys.append(rows + key)
        sums.append(np.bincount(where, links * n[at]).astype(np.int64))
        bests.append(np.bincount(where, links * best[at]).astype(np.int64))
    return pa.table({"key": np.concatenate(keys), "count_sum": np.concatenate(sums), "n_best": np.concatenate(bests)})


def align_tokens(docs: DataFrame, tokenizer_dir: str, keep_groups: bool = False, buckets: int = BUCKETS,
                 run_bytes: int = RUN_BYTES, merged_runs: int = MERGED_RUNS) -> DataFrame:
    """How the tokens of every text line up in two tokenizers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A space
    and the text are encoded by both, special tokens' names as plain text.
    Returns one row for each row: ``doc_id``; the tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``; ``count_sum``, over its links, of how many
    documents link the same two ids; ``n_best``, the links whose second id is
    the most widely linked one (ties included) of their first; ``groups_sha256``
    and, if ``keep_groups``, ``groups``. Texts that are null, empty or changed
    by the second tokenizer have no tokens. Rows that repeat, or share an id,
    count as documents of their own.
    """
    encoded = stored(docs.select("doc_id", "text").mapInArrow(_encoder(tokenizer_dir, buckets, run_bytes, keep_groups), ENCODED), "token_runs")
    runs = encoded.where("bucket IS NOT NULL")
    parts = max(1, -(-runs.select("key").distinct().count() // merged_runs))
    runs = runs.select("key", "bucket", F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("part"), "pairs", "places")
    counts = (
        runs.select("bucket", "part", "pairs").groupBy("bucket", "part").applyInArrow(_count, "bucket int, a bigint, b bigint, n bigint")
        .groupBy("bucket", "a", "b").agg(F.sum("n").alias("n"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    )
    totals = (
        runs.groupBy("bucket", "part").cogroup(counts.groupBy("bucket", "part"))
        .applyInArrow(_give_back, "key bigint, count_sum bigint, n_best bigint")
        .groupBy("key").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    )
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return encoded.where("bucket IS NULL").join(totals, "key", "left").select(
        *kept, zero("n_best"), zero("count_sum"), "groups_sha256", *["groups"] * keep_groups
    )
