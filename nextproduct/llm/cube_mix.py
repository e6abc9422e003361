"""Mix the sources of a corpus to target weights by balanced sampling.

Every document of a source should enter the mix the same number of times on
average: its source's target divided by the source's size. The whole part of
that number is copies that all documents get; the fraction is an inclusion
probability. The cube method turns the probabilities into zeros and ones while
it keeps two totals of each source in balance, documents and words: three open
documents at a time move along the direction that changes neither total, until
one of them is settled. The few that stay open at the end are a small landing
problem, solved by trying all of their combinations.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextproduct.llm.common import stored

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one task settles at a time, and those it may leave open.
BLOCK_ROWS = 20_000
LANDING = 18

UNITS = "doc_id bigint, source string, size bigint, row bigint, extra int, chance double"


def source_targets(sizes: list[tuple[str | None, int]], weights=WEIGHTS, epochs: int = MAX_EPOCHS) -> dict:
    """Target words of every source.

    Sources in code point order, null last, take the weights in turn. Together
    they get as many words as there are; no source gets more than ``epochs``
    times its own, and what it would get beyond that is shared by the others.
    """
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    open_ = {name: (weights[k % len(weights)], size) for k, (name, size) in enumerate(order)}
    left, targets = sum(size for _, size in order), {}
    while open_:
        unit = left / sum(w for w, _ in open_.values())
        full = {name: epochs * size for name, (w, size) in open_.items() if w * unit >= epochs * size}
        if not full:
            targets |= {name: w * unit for name, (w, _) in open_.items()}
            break
        targets |= full
        left -= sum(full.values())
        open_ = {name: x for name, x in open_.items() if name not in full}
    return {name: float(t) for name, t in targets.items()}


def fly(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Settle chances to 0 or 1 without changing their sum or the sum of
    chance times size; at most two stay open."""
    chance = chance.astype(float).copy()
    draws = iter(rng.random(len(chance) + 1))
    queue = iter(np.flatnonzero((chance > 0) & (chance < 1)).tolist())
    now = list(itertools.islice(queue, 3))
    while len(now) == 3:
        p, x = [chance[i] for i in now], [float(size[i]) for i in now]
        move = [x[2] - x[1], x[0] - x[2], x[1] - x[0]]
        if not any(move):
            move = [1.0, -1.0, 0.0]
        ahead = min((1 - q) / m if m > 0 else q / -m for q, m in zip(p, move) if m)
        back = min(q / m if m > 0 else (1 - q) / -m for q, m in zip(p, move) if m)
        step = ahead if next(draws) * (ahead + back) < back else -back
        still = []
        for i, q, m in zip(now, p, move):
            q += step * m
            q = 0.0 if q < 1e-9 else 1.0 if q > 1 - 1e-9 else q
            chance[i] = q
            if 0 < q < 1:
                still.append(i)
        now = still + list(itertools.islice(queue, 3 - len(still)))
    return chance


def land(chance: np.ndarray, size: np.ndarray, missing: float) -> np.ndarray:
    """The zeros and ones that bring the words taken closest to ``missing``."""
    picks = (np.arange(2 ** len(chance))[:, None] >> np.arange(len(chance))) & 1
    off = np.abs(picks @ size - missing)
    return picks[np.lexsort((np.abs(picks.sum(1) - chance.sum()), off))[0]]


def settle(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator, last: bool) -> np.ndarray:
    """Settle documents given by falling size; a few of all sizes stay open
    for the landing, which only happens when this is the ``last`` time."""
    held = np.unique(np.geomspace(2, len(chance) + 1, LANDING - 2).astype(int)) - 2
    now = chance.copy()
    now[held] = 0
    now = fly(now, size, rng)
    now[held] = chance[held]
    if last:
        open_ = (now > 0) & (now < 1)
        now[open_] = land(now[open_], size[open_], chance @ size - now[~open_] @ size[~open_])
    return now


def _settle_group(last: bool):
    def run(key: tuple[pa.Scalar, ...], units: pa.Table) -> pa.Table:
        units = units.sort_by([("size", "descending"), ("doc_id", "ascending"), ("row", "ascending")])
        rng = np.random.default_rng(zlib.crc32(repr([k.as_py() for k in key]).encode()))
        chance = settle(units["chance"].to_numpy(), units["size"].to_numpy().astype(float), rng, last)
        return units.select(["doc_id", "source", "size", "row", "extra"]).append_column("chance", pa.array(chance))

    return run


def mix_sources(docs: DataFrame, weights=WEIGHTS, epochs: int = MAX_EPOCHS, row_key: str | None = None) -> DataFrame:
    """How often every document enters the mix.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored. Returns ``doc_id``, ``source``, ``size`` (words of the text, 0 for
    null), ``source_size``, ``target``, ``copies`` (0 to ``epochs``) and
    ``taken`` (copies times size). A null source is a source of its own;
    documents without words take part in the balance of documents. The
    choice depends on ids and sizes alone, so reruns agree. ``row_key`` names a
    bigint column that is returned too, to find rows without an id of their own.
    """
    spark = docs.sparkSession
    row = F.col(row_key) if row_key else F.lit(None).cast("bigint")
    sized = stored(
        docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("bigint").alias("n"), row.alias("row"))
        .select("doc_id", "source", F.coalesce("n", F.lit(0)).alias("size"), "row"),
        "mix_sizes",
    )
    # One row for each source.
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    targets = source_targets([(r.source, r.size) for r in sources], weights, epochs)
    rows = []
    for r in sources:
        share = targets[r.source] / r.size if r.size else 0.0
        whole = int(share + 1e-9)
        rows.append((r.source, r.size, targets[r.source], max(0.0, share - whole) if share - whole > 1e-9 else 0.0, whole,
                     max(1, -(-r.n // BLOCK_ROWS))))
    plan = spark.createDataFrame(rows, "source string, source_size bigint, target double, chance double, extra int, blocks int")
    plan = F.broadcast(plan)
    same = sized["source"].eqNullSafe(plan["source"])
    units = sized.join(plan, same).select(sized["*"], "chance", "extra", "blocks")
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    mixed, units = units.where(~is_open).drop("blocks"), units.where(is_open)
    blocks = max((r[5] for r in rows), default=1)
    while blocks > 1:
        # Large sources settle in blocks, each of which leaves a few documents
        # open for the next round.
        large = units.where("blocks > 1").withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), "blocks"))
        large = stored(large.groupBy("source", "block").applyInArrow(_settle_group(False), UNITS), "mix_round")
        mixed = mixed.unionByName(large.where(~is_open))
        blocks = -(-LANDING * blocks // BLOCK_ROWS)
        units = units.where("blocks = 1").unionByName(large.where(is_open).withColumn("blocks", F.lit(blocks)))
    mixed = mixed.unionByName(units.groupBy("source").applyInArrow(_settle_group(True), UNITS))
    copies = (F.col("extra") + F.col("chance")).cast("int")
    return (
        mixed.withColumnRenamed("source", "_source")
        .join(plan.select("source", "source_size", "target"), F.col("_source").eqNullSafe(F.col("source")))
        .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"),
                *([F.col("row").alias(row_key)] if row_key else []))
    )
