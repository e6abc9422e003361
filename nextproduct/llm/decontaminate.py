"""Find passages of test questions and answers inside training documents.

One Aho-Corasick automaton over the normalised benchmark items scans each
text once. It does not hold every window of an item: any ``window``
consecutive words of an item cover at least one whole block when the item is
cut into blocks of half a window, so only those blocks are patterns and the
automaton stays about as large as the benchmark itself. A block that is found
is extended word by word in both directions; runs of at least ``window``
words count. An item shorter than a window counts where it stands whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextproduct.llm.common import WORD_BYTES, process_cache, stored, words_of

WINDOW = 13
#: Benchmark text held by one automaton, which takes about 56 bytes for each
#: character in every worker; a larger benchmark is scanned in several passes,
#: each over items of about this many characters.
AUTOMATON_CHARS = 2_000_000

RUN = "struct<item_id:bigint,first_word:bigint,last_word:bigint,start:bigint,end:bigint>"
FOUND = f"struct<n_words:bigint,runs:array<{RUN}>>"


class ItemMatcher:
    """The automaton over a set of items, and the extension of its matches."""

    def __init__(self, items: list[tuple[int, str]], window: int):
        self.items = [(item_id, words) for item_id, text in items if (words := words_of(text))]
        self.window = window
        block = (window + 1) // 2
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, words) in enumerate(self.items):
            size = block if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size):
                places.setdefault(self._line(words[at : at + size]), []).append((k, at))
        self.automaton = ahocorasick.Automaton()
        for pattern, where in places.items():
            self.automaton.add_word(pattern, (len(pattern), where))
        if places:
            self.automaton.make_automaton()

    @staticmethod
    def _line(words: list[bytes]) -> str:
        return " " + b" ".join(words).decode("latin-1") + " "

    def runs(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """(item id, first word, last word) of every passage of an item in ``words``."""
        if not words or not len(self.automaton):
            return []
        found, starts, covered = [], None, {}
        for end, (length, where) in self.automaton.iter(self._line(words)):
            if starts is None:
                starts = np.cumsum([0] + [len(w) + 1 for w in words])
            here = int(np.searchsorted(starts, end - length + 1))
            for k, at in where:
                if covered.get((k, here - at), -1) >= here:
                    continue  # inside a run that was already extended
                item_id, item = self.items[k]
                a, p = here, at
                while a > 0 and p > 0 and words[a - 1] == item[p - 1]:
                    a, p = a - 1, p - 1
                b, q = here, at
                while b < len(words) and q < len(item) and words[b] == item[q]:
                    b, q = b + 1, q + 1
                covered[k, here - at] = b - 1
                if b - a >= min(self.window, len(item)):
                    found.append((item_id, a, b - 1))
        return found


def _char_spans(text: str, runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Add each run's character offsets in the original text (end exclusive)."""
    if not runs:
        return []
    raw = text.encode("utf-8", "replace")
    spans = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(WORD_BYTES))]
    # Characters before a byte: every byte that does not continue a character.
    before = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    return [(i, a, b, int(before[spans[a][0]]), int(before[spans[b][1]])) for i, a, b in runs]


def _scanner(shared, key: str):
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cache = process_cache()
        if cache.get("matcher_key") != key:
            cache["matcher_key"], cache["matcher"] = key, ItemMatcher(*shared.value)
        matcher = cache["matcher"]
        for texts in batches:
            counts, runs = [], []
            for text in texts:
                words = words_of(text)
                counts.append(len(words))
                runs.append([
                    dict(zip(("item_id", "first_word", "last_word", "start", "end"), run))
                    for run in _char_spans(text, matcher.runs(words))
                ])
            yield pd.DataFrame({"n_words": counts, "runs": runs})

    return F.pandas_udf(scan, FOUND)


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  automaton_chars: int = AUTOMATON_CHARS) -> DataFrame:
    """Add ``n_words`` and ``passages`` to every document.

    ``docs`` needs ``text``, ``items`` needs ``item_id`` and ``text``. A
    passage names the item, its first and last word in the document and the
    character offsets in the original text. A null or empty text has no words
    and no passages; a null or wordless item matches nothing; repeated items
    are reported under each id. Existing columns of those names are replaced.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-chars // automaton_chars))
    docs = docs.drop("n_words", "passages").withColumn("passages", F.array().cast(f"array<{RUN}>"))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        held = [(r.item_id, r.text) for r in part.collect()]
        shared = spark.sparkContext.broadcast((held, window))
        if k:
            docs = stored(docs, "passages")
        docs = (
            docs.withColumn("_found", _scanner(shared, f"{spark.sparkContext.applicationId}/{shared._jbroadcast.id()}")("text"))
            .withColumn("passages", F.concat("passages", "_found.runs"))
            .withColumn("n_words", F.col("_found.n_words"))
            .drop("_found")
        )
    return docs


def words_hit(passages) -> F.Column:
    """How many words lie in at least one passage, overlaps counted once."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p.first_word.alias("a"), (p.last_word + 1).alias("b"))))
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans,
        F.struct(zero.alias("n"), zero.alias("end")),
        lambda acc, s: F.struct(
            (acc.n + F.greatest(zero, s.b - F.greatest(s.a, acc.end))).alias("n"),
            F.greatest(acc.end, s.b).alias("end"),
        ),
        lambda acc: acc.n,
    )


def judge_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """Add ``n_words``, ``passages``, ``n_hit`` and ``contaminated`` to every document.

    A document is contaminated when words of benchmark passages make up at
    least one word in ``one_in``.
    """
    found = find_passages(docs, items, window)
    hit = found.withColumn("n_hit", words_hit(F.col("passages")))
    return hit.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))
