"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextproduct.session import work_dir

# Maps A-Z to a-z, keeps letters, digits and every byte of a multi-byte
# character, and turns all other bytes into spaces.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; a missing text has none."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


def lower_ascii(column):
    """Lower-case A-Z and nothing else; null counts as the empty text."""
    return F.translate(F.coalesce(column, F.lit("")), ASCII_UPPER, ASCII_UPPER.lower())


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and return the written table.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def process_cache() -> dict:
    """A dictionary that lives as long as the Python worker process.

    Functions reach workers by value, so a module global would be rebuilt for
    every task; models that are slow to load are kept here instead.
    """
    return sys.__dict__.setdefault("_nextproduct_llm_cache", {})


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int, max_chars: int) -> DataFrame:
    """A bounded sample of labelled documents, to fit a model on.

    ``labels`` holds ``doc_id`` and one more column. The sample has at most
    ``max_docs`` of its rows, chosen by a hash of the id, so it is the same in
    every run; texts longer than ``max_chars`` are left out.
    """
    chosen = labels.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= max_chars)
    return texts.join(F.broadcast(chosen), "doc_id")
