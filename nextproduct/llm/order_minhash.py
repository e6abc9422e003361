"""Near-duplicate documents by Order MinHash.

A document is the sequence of its five-word shingles, each labelled with how
often it occurred before. For each of several hash functions the sketch keeps
the shingles with the smallest hashes, in their order in the text, so two
documents agree in a sketch when they share shingles and their order. Documents
that agree are candidates and are compared by a banded alignment of all their
shingles.

Groups of copies can be large, so a bucket of agreeing documents is not
expanded into pairs at once. Every member is first compared with one anchor,
the member that agrees with most other documents. Links are joined into classes
by repeated joins, not on the driver. Where a bucket then holds several classes,
members outside its largest class become anchors and are compared with those of
the other classes; that settles all buckets but those with many such members.

A large bucket that still holds several classes mostly owes its size to a passage
that unrelated documents share. Its documents are grouped anew by their rarest
shingles. Two similar texts always have one of these in common, while a passage
that many share is never among them, unless it is nearly the whole text.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextproduct.llm.common import stored
from nextproduct.llm.text_arrays import mix, slices, word_hashes

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
SKETCHES = 16
KEPT = 3
#: Shingles hashed at once, to bound the memory a very long text takes.
BLOCK = 1 << 20
#: 64-bit words of a profile; its hash ranges are the top ten bits.
PROFILE_WORDS = 16
#: Counters that tell rare shingles from frequent ones, each for a range of hashes.
COUNTER_BITS = 21
#: Anchors of a bucket in the first round after the classes are known, and how
#: many times more there are after each further round.
FIRST_ANCHORS = 64
MORE_ANCHORS = 32
#: Members of a bucket that meet its anchors in the same task.
BUCKET_PART = 500

_random = np.random.default_rng(20_240_601)
_PLACE = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_HASH = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def labelled_shingles(words: np.ndarray, k: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's k-word shingles, distinct even where the text repeats.

    A text of fewer words is one shingle; one without words has none.
    """
    if not len(words):
        return words
    k = min(k, len(words))
    n = len(words) - k + 1
    with np.errstate(over="ignore"):
        x = mix(sum((words[j : j + n] * _PLACE[j] for j in range(k)), np.full(n, k, np.uint64)))
        order = np.argsort(x, kind="stable")
        same = np.concatenate([[False], x[order][1:] == x[order][:-1]])
        if same.any():
            at = np.arange(n)
            before = at - np.maximum.accumulate(np.where(same, 0, at))
            x[order] = np.where(before > 0, mix(x[order] + before.astype(np.uint64) * _PLACE[63]), x[order])
    return x


def sketch(shingles: np.ndarray, sketches: int = SKETCHES, kept: int = KEPT) -> list[int]:
    """One key for each hash function: its smallest shingles in text order."""
    keys = []
    with np.errstate(over="ignore"):
        for s in range(sketches):
            best = np.empty(0, np.int64)
            for start in range(0, len(shingles), BLOCK):
                at = np.concatenate([best, np.arange(start, min(start + BLOCK, len(shingles)))])
                hashes = shingles[at] * _HASH[s]
                best = at[np.argpartition(hashes, kept - 1)[:kept]] if len(at) > kept else at
            key = np.uint64(s)
            for x in shingles[np.sort(best)]:
                key = key * _PLACE[0] + x
            keys.append(int(mix(np.array([key], np.uint64)).view(np.int64)[0]))
    return keys


def profile(shingles: np.ndarray) -> np.ndarray:
    """The number of shingles, then bits that tell which hash ranges hold an odd number of them.

    Two texts differ in at least as many shingles as their profiles do in bits.
    """
    odd = np.bincount((shingles >> np.uint64(54)).astype(np.int64), minlength=64 * PROFILE_WORDS) & 1
    return np.concatenate([[len(shingles)], np.packbits(odd.astype(np.uint8)).view(np.int64)])


def may_be_close(a: str, b: str, min_similarity: float) -> Column:
    """False where the profiles alone rule out that two texts are similar enough."""
    a, b = F.col(a), F.col(b)
    differ = sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(1, PROFILE_WORDS + 1)), F.lit(0))
    most = (a[0] + b[0]) * ((1 - min_similarity) / (1 + min_similarity)) + 1e-6
    return (F.abs(a[0] - b[0]) <= most) & (differ <= most)


def rarest_shingles(shingles: np.ndarray, counts: np.ndarray, min_similarity: float) -> tuple[np.ndarray, int]:
    """The shingles by which a text finds similar ones, rarest first, and how many of them lead.

    Order the shingles of all texts alike, by ``counts`` of their hash range.
    Similar texts share so many that the first one they share is among those
    returned for the longer text, and among the leading ones of the shorter.
    Shingles that are alone in their range are left out: no other text has them.
    """
    n = len(shingles)
    needed = lambda share: int(np.ceil(share * n - 1e-6))
    common = counts[shingles >> np.uint64(64 - COUNTER_BITS)]
    order = np.lexsort((shingles, common))
    alone = int((common == 1).sum())
    leading = n - needed(2 * min_similarity / (1 + min_similarity)) + 1
    return shingles[order[alone : n - needed(min_similarity) + 1]], max(leading - alone, 0)


def alignment_similarity(a: np.ndarray, b: np.ndarray, min_similarity: float = MIN_SIMILARITY) -> float:
    """Shared shingles in the same order, over all shingles of both.

    Shingles may pair up only inside a band around the diagonal, as wide as
    the insertions that ``min_similarity`` leaves room for.
    """
    short, long_ = sorted((len(a), len(b)))
    if not short or short < min_similarity * long_:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = np.abs(i - j) <= (1 - min_similarity) * long_ + SHINGLE_WORDS
    i, j = i[band], j[band]
    if len(i) < min_similarity * long_:
        return 0.0
    j = j[np.argsort(i)]
    if (np.diff(j) > 0).all():
        matched = len(j)
    else:
        chain: list[int] = []  # last positions of the longest ordered chains
        for x in j.tolist():
            at = bisect_left(chain, x)
            chain[at : at + 1] = [x]
        matched = len(chain)
    return matched / (len(a) + len(b) - matched)


def _sketch_batches(sketches: int, kept: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)):
                part = batch.slice(rows.start, rows.stop - rows.start)
                words = word_hashes(part.column(1).to_pylist())
                shingles = [labelled_shingles(w) for w in words]
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.array([hashlib.blake2b(w.tobytes(), digest_size=16).digest() for w in words]),
                    pa.array([sketch(x, sketches, kept) if len(x) else [] for x in shingles], pa.list_(pa.int64())),
                    pa.array([profile(x) for x in shingles], pa.list_(pa.int64())),
                ], ["doc_id", "digest", "keys", "profile"])

    return run


def _verifier(min_similarity: float):
    """Similarity of the pairs (``a``, ``b``, ``text_a``, ``text_b``), a bounded amount of text at a time."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = sum(pc.fill_null(pc.binary_length(batch.column(k)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for k in (2, 3))
            for rows in slices(lengths):
                part = batch.slice(rows.start, rows.stop - rows.start)
                left, right = part.column(2).to_pylist(), part.column(3).to_pylist()
                texts = list(dict.fromkeys(left + right))  # one text can be in many pairs
                shingles = {t: labelled_shingles(w) for t, w in zip(texts, word_hashes(texts))}
                found = [alignment_similarity(shingles[x], shingles[y], min_similarity) for x, y in zip(left, right)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(found, pa.float64())], ["a", "b", "similarity"])

    return verify


def _verified(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough, written."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    held = stored(texts.join(involved, "doc_id", "left_semi"), "near_texts")
    left = held.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = held.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    judged = both.mapInArrow(_verifier(min_similarity), "a bigint, b bigint, similarity double")
    return stored(judged.where(F.col("similarity") >= min_similarity), "near_links")


def _pairs(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _text_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and labelled shingles of (``doc_id``, ``text``), a bounded amount of text at a time."""
    for batch in batches:
        for rows in slices(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)):
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield part.column(0), [labelled_shingles(w) for w in word_hashes(part.column(1).to_pylist())]


def rare_buckets(texts: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(``doc_id``, ``key``, ``leads``) of the rarest shingles of ``texts``.

    Of two similar texts, one has a key with ``leads`` that the other has too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for _, shingles in _text_shingles(batches):
            for x in shingles:
                np.add.at(counts, (x >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["range", "n"])

    counted = texts.select("doc_id", "text").mapInArrow(count, "range bigint, n bigint").groupBy("range").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNTER_BITS, np.int64)  # all that the driver holds, however many texts there are
    counts[counted["range"].to_numpy()] = counted["n"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, shingles in _text_shingles(batches):
            found = [(k, *rarest_shingles(x, shared.value, min_similarity)) for k, x in enumerate(shingles) if len(x)]
            if found:
                places, rare, leading = zip(*found)
                sizes = [len(x) for x in rare]
                yield pa.RecordBatch.from_arrays([
                    ids.take(pa.array(np.repeat(places, sizes), pa.int64())),
                    pa.array(np.concatenate(rare).view(np.int64)),
                    pa.array(np.concatenate([np.arange(size) < n for size, n in zip(sizes, leading)])),
                ], ["doc_id", "key", "leads"])

    return texts.select("doc_id", "text").mapInArrow(keys, "doc_id bigint, key bigint, leads boolean")


def _shared_keys(agreed: DataFrame, job: str) -> DataFrame:
    """The rows whose ``key`` others have too, with the number of ``members``, written."""
    sizes = agreed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return stored(agreed.join(sizes, "key"), job)


def _with_class(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Add the ``class_id`` of every member; one without links is its own class."""
    return buckets.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))


def _with_places(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """Buckets that hold several classes, and the ``place`` at which a member becomes an anchor.

    Members of a bucket's largest class have none: of two members in different
    classes at least one is outside it, so the others meet every such pair.
    """
    classed = _with_class(buckets, classes)
    largest = classed.groupBy("key", "class_id").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
        F.max(F.struct("n", "class_id")).alias("largest"), F.sum("n").alias("all")
    ).select("key", F.col("largest.class_id").alias("largest"), (F.col("all") - F.col("largest.n")).alias("outside")).where("outside > 0")
    place = F.expr("pmod(xxhash64(doc_id), 1073741824) / 1073741824 * outside")
    return classed.join(largest, "key").select(*buckets.columns, F.when(F.col("class_id") != F.col("largest"), place).alias("place"))


def _unsettled(buckets: DataFrame, classes: DataFrame, met: int) -> DataFrame:
    """Members, with their class, of buckets that hold several classes and anchors from place ``met`` on, written."""
    classed = _with_class(buckets, classes)
    mixed = classed.groupBy("key").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.max("place").alias("last"))
    return stored(classed.join(mixed.where((F.col("low") < F.col("high")) & (F.col("last") >= met)).select("key"), "key"), "near_waiting")


def _met_across_classes(waiting: DataFrame, profiles: DataFrame, met: int, limit: int, min_similarity: float) -> DataFrame:
    """Pairs of the anchors from place ``met`` to ``limit`` and members of other classes that may be close."""
    parts = F.ceil(F.col("members") / BUCKET_PART).cast("int")
    profiled = waiting.join(profiles, "doc_id")
    anchors = profiled.where((F.col("place") >= met) & (F.col("place") < limit)).select(
        "key", *[F.col(c).alias(f"anchor_{c}") for c in ("doc_id", "class_id", "leads", "profile")], F.explode(F.sequence(F.lit(1), parts)).alias("part")
    )
    members = profiled.withColumn("part", F.pmod(F.xxhash64("key", "doc_id"), parts).cast("int") + 1)
    apart = (F.col("class_id") != F.col("anchor_class_id")) & (F.col("leads") | F.col("anchor_leads")) & may_be_close("profile", "anchor_profile", min_similarity)
    return members.join(anchors, ["key", "part"]).where(apart).select(*_pairs("doc_id", "anchor_doc_id")).distinct()


def link_near_copies(sketched: DataFrame, texts: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(``doc_id``, ``class_id``) of every document that has a near copy.

    ``sketched`` has one row (``doc_id``, ``keys``, ``profile``) for each
    distinct text, ``texts`` the text of every document. At the end every two
    documents that agree in a sketch are in one class, or were compared by their
    texts, or have profiles or rarest shingles that rule out a near copy.
    """
    agreed = _shared_keys(sketched.select("doc_id", F.explode("keys").alias("key"), F.lit(True).alias("leads")), "near_buckets")
    reach = agreed.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    anchors = agreed.join(reach, "doc_id").groupBy("key").agg(F.max(F.struct("reach", "doc_id")).alias("best"))
    starred = agreed.join(anchors.select("key", F.col("best.doc_id").alias("anchor")), "key").where("doc_id != anchor")
    profiles = sketched.select("doc_id", "profile").dropDuplicates(["doc_id"])
    starred = starred.select(*_pairs("doc_id", "anchor")).distinct()
    for side in ("a", "b"):
        starred = starred.join(profiles.toDF(side, f"profile_{side}"), side)
    tested = stored(starred.where(may_be_close("profile_a", "profile_b", min_similarity)).select("a", "b"), "near_pairs")
    classes = connected_classes(_verified(tested, texts, min_similarity))

    buckets, by_sketch, met, limit = _with_places(agreed, classes), True, 0, FIRST_ANCHORS
    while True:
        waiting = _unsettled(buckets, classes, met)
        if waiting.isEmpty():
            return classes
        if by_sketch and met > FIRST_ANCHORS:
            held = stored(texts.join(waiting.select("doc_id").distinct(), "doc_id", "left_semi"), "near_texts")
            buckets = _with_places(_shared_keys(rare_buckets(held, min_similarity).distinct(), "near_buckets"), classes)
            by_sketch, met, limit = False, 0, FIRST_ANCHORS
            continue
        pairs = stored(_met_across_classes(waiting, profiles, met, limit, min_similarity).join(tested, ["a", "b"], "left_anti"), "near_pairs")
        links = _verified(pairs, texts, min_similarity).select("a", "b")
        if not links.isEmpty():
            classes = connected_classes(links.unionByName(classes.select(F.col("class_id").alias("a"), F.col("doc_id").alias("b"))))
        tested, buckets = tested.unionByName(pairs), waiting.drop("class_id")
        met, limit = limit, limit * MORE_ANCHORS


def connected_classes(links: DataFrame) -> DataFrame:
    """(``doc_id``, ``class_id``) of every linked document, the class id being its smallest member.

    Each round points every document at the smallest one it knows of, first
    for its larger neighbours, then for its smaller ones, until nothing moves.
    """
    edges, before = stored(links.select("a", "b").distinct(), "near_round"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select("b", F.col("least").alias("a")).where("a != b").distinct()
        down = large.groupBy("b").agg(F.min("a").alias("least"))
        small = large.join(down, "b").select(F.explode(F.array(F.struct("b", "least"), F.struct(F.col("a").alias("b"), "least"))).alias("e"))
        edges = stored(small.select(F.col("e.least").alias("a"), F.col("e.b").alias("b")).where("a != b").distinct(), "near_round")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("b").alias("doc_id"), F.col("a").alias("class_id"))
        before = now


def near_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, sketches: int = SKETCHES, kept: int = KEPT) -> DataFrame:
    """The class of near copies of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row for each row: ``doc_id``, ``class_id`` (the smallest id of the
    class), ``class_size`` and ``kept``, true for the one that stays. Documents
    without words are copies of each other. Rows without an id are never
    linked (null class, kept); rows that repeat an id share its class.
    """
    docs = docs.select("doc_id", "text")
    sketched = stored(
        docs.mapInArrow(_sketch_batches(sketches, kept), "doc_id bigint, digest binary, keys array<bigint>, profile array<bigint>"), "near_sketches"
    )
    known = sketched.where("doc_id IS NOT NULL")
    first = known.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    is_first = F.col("doc_id") == F.col("first_id")
    copies = stored(known.join(first, "digest").select("doc_id", "first_id", *[F.when(is_first, F.col(c)).alias(c) for c in ("keys", "profile")]), "near_copies")
    classes = link_near_copies(copies.where("keys IS NOT NULL").select("doc_id", "keys", "profile"), docs, min_similarity)
    classed = stored(
        copies.select("doc_id", "first_id")
        .join(classes.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
        .select("doc_id", F.coalesce("class_id", "first_id").alias("class_id")),
        "near_classes",
    )
    sizes = classed.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    lone = sketched.where("doc_id IS NULL").select(
        "doc_id", F.lit(None).cast("bigint").alias("class_id"), F.lit(1).cast("bigint").alias("class_size"), F.lit(True).alias("kept")
    )
    return classed.join(sizes, "class_id").select(
        "doc_id", "class_id", "class_size", (F.col("doc_id") == F.col("class_id")).alias("kept")
    ).unionByName(lone)
