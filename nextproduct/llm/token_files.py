"""Token ids of a corpus in ORC, in ascending document order.

Documents are range-partitioned and sorted by id before they are tokenised,
so every file and stripe covers one range of ids. ORC stores the ids with its
integer run-length encoding, keeps row indexes, and a Bloom filter on the
document id; readers take stripes in parallel and skip those that cannot hold
an id they ask for.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextproduct.llm.common import process_cache, stored
from nextproduct.llm.text_arrays import slices

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
STRIPE_BYTES = 64 * 1024 * 1024
#: Memory in which a worker keeps the ids of chunks it has met, and what a chunk
#: takes there besides its characters.
REMEMBERED_BYTES = 144 << 20
CHUNK_BYTES = 190
#: New chunks encoded in one piece.
JOINED_CHUNKS = 50

_SPACES = [chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace()]


class ChunkEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct chunk once.

    The tokenizer's split pattern never lets a token run from a non-space
    character into white space, so a text may be cut before every single
    space between two non-space characters and the pieces encoded on their
    own. Texts with any other spacing before a space, and those that hold the
    name of a special token, are encoded whole.
    """

    def __init__(self, path: str, remembered_bytes: int = REMEMBERED_BYTES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered_bytes, self.held_bytes = remembered_bytes, 0
        self.known: dict[str, bytes] = {}

    def can_split(self, text: str) -> bool:
        if not text or text[0].isspace() or text[-1].isspace():
            return False
        if any(space in text and space + " " in text for space in _SPACES):  # one character is found much faster than two
            return False
        return not any(name in text for name in self.special)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        """The ids of chunks not met before, each with the space before it.

        When they no longer fit beside the chunks met earlier, those are forgotten.
        """
        size = sum(map(len, new)) + CHUNK_BYTES * len(new)
        if self.held_bytes + size > self.remembered_bytes:
            self.known, self.held_bytes = {}, 0
        self.held_bytes += size
        learned: dict[str, bytes] = {}
        parts = [new[k : k + JOINED_CHUNKS] for k in range(0, len(new), JOINED_CHUNKS)]
        for part, encoded in zip(parts, self.tokenizer.encode_batch_fast([" " + " ".join(p) for p in parts], add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype="<u4")
            raw, at = ids.tobytes(), np.flatnonzero(self.opens[ids]) * 4
            learned.update(zip(part, (raw[i:j] for i, j in zip(at.tolist(), [*at[1:].tolist(), len(raw)]))))
        self.known.update(learned)
        return learned

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        split = [t.split(" ") if self.can_split(t) else [t] for t in texts]
        first = [self.whole(chunks.pop(0)) for chunks in split]
        found = [list(map(self.known.get, chunks)) for chunks in split]
        gaps = [[k for k, ids in enumerate(held) if ids is None] for held in found]
        learned = self._learn(list({chunks[k] for chunks, at in zip(split, gaps) for k in at}))
        for chunks, held, at in zip(split, found, gaps):
            for k in at:
                held[k] = learned[chunks[k]]
        return [ids + b"".join(held) for ids, held in zip(first, found)]


def _token_lists(raw: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(r) // 4 for r in raw], dtype=np.int64)
    return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(raw), "<i4")))


def _tokenise(path: str, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = process_cache()
        if ("encoder", path) not in cache:
            cache["encoder", path] = ChunkEncoder(path)
        encoder = cache["encoder", path]
        for batch in batches:
            for rows in slices(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(zero_copy_only=False)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                ids = encoder.encode([t or "" for t in part.column(2).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), _token_lists([r + end for r in ids]).cast(pa.list_(pa.int32()))],
                    ["range_no", "doc_id", "ids"],
                )

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the token ids of every document to an ORC folder at ``path``.

    Columns: ``range_no`` (the ascending id range a row belongs to), ``doc_id``
    and ``ids`` (the tokens, then ``end_id``). A null or empty text gives only
    the end id. Rows without an id come first; rows that repeat an id are all
    written, next to each other. Other columns are not written.
    """
    ranged = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.crc32("text"))
        .select(F.spark_partition_id().alias("range_no"), "doc_id", "text")
    )
    tokens = ranged.mapInArrow(_tokenise(tokenizer, end_id), "range_no int, doc_id bigint, ids array<int>")
    (
        tokens.write.option("orc.compress", "zstd")
        .option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.create.index", "true")
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    import zlib

    return ids.map(lambda a: zlib.crc32(np.asarray(a, dtype="<i4").tobytes()))


def token_index(written: DataFrame) -> DataFrame:
    """Where each document's ids start in the whole corpus, from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``. Running totals are taken inside each id
    range and shifted by the totals of the ranges before it.
    """
    measured = written.select("range_no", "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.pandas_udf(ids_crc32, "bigint")("ids").alias("ids_crc32"))
    sizes = stored(measured, "token_sizes")  # so that the ids are read once
    totals = sizes.groupBy("range_no").agg(F.sum("n_tokens").alias("n")).collect()  # one row for each range
    offsets, before = [], 0
    for row in sorted(totals, key=lambda r: r.range_no):
        offsets.append((row.range_no, before))
        before += row.n
    shift = written.sparkSession.createDataFrame(offsets, "range_no int, before bigint")
    inside = Window.partitionBy("range_no").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("start", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(F.broadcast(shift), "range_no")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )
