"""Publishing matrices: complete versions only, and small ones for trained matrices."""

import os

import pytest
from pyspark.sql import functions as F

from nextproduct.operators import ranking as R
from nextproduct.operators.approx import drop_rare


def rows_of(df):
    return sorted(map(repr, df.collect()))


def _first(compact, root):
    return compact[0], root, compact[1]


def test_stored_size_grows_with_transitions(spark):
    """200 made-up keys that each led to one product of a catalogue of 200."""
    rows = [(2, [f"k{k}"], f"p{k}", 1) for k in range(200)] + [(2, [f"k{k}"], "common", 1) for k in range(200)]
    counts = spark.createDataFrame(rows, "level int, prefix array<string>, next_product string, n bigint")
    matrix, tails = R.compact_matrix(*R.compact_ranking(counts))
    held = matrix.agg(F.sum(F.size("recommendations"))).first()[0] + tails.agg(F.sum(F.size("tail"))).first()[0]
    assert held <= 2 * len(rows)
    assert R.matrix_wide(R.rank_transitions(counts)).where(F.size("recommendations") == 201).count() == 200


def test_counters_keep_what_is_frequent():
    """Made-up counts; no estimate may lose more than its share of all rows."""
    counts, capacity = {f"x{k}": 1000 // (k + 1) for k in range(300)}, 20
    kept = drop_rare(counts, capacity)
    assert len(kept) <= capacity
    assert all(0 <= n - kept.get(key, 0) <= sum(counts.values()) / (capacity + 1) for key, n in counts.items())
