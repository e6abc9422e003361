"""Properties of the ranking and numbering on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from nextproduct.operators import ranking as R
from nextproduct.operators import sequences as S

PRODUCTS = ["A", "B", "C", "D", None]
histories_strategy = st.lists(
    st.lists(st.sampled_from(PRODUCTS), min_size=1, max_size=6), min_size=1, max_size=40
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _hist_df(spark, histories, partitions=3):
    rows = [(i, h) for i, h in enumerate(histories)]
    return spark.createDataFrame(rows, "customer_id bigint, history array<string>").repartition(partitions)


@SETTINGS
@given(histories_strategy)
def test_ranking_is_complete_and_ordered(spark, histories):
    long = R.train_matrix(_hist_df(spark, histories), checkpoint=False).collect()
    by_key = {}
    for r in long:
        by_key.setdefault((r["level"], tuple(r["prefix"])), []).append(r)
    products_of_level = {}
    for r in long:
        products_of_level.setdefault(r["level"], set()).add(r["product"])
    for (level, _), rows in by_key.items():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert {r["product"] for r in rows} == products_of_level[level]
        assert len({r["product"] for r in rows}) == len(rows)
        tiers = [r["tier"] for r in rows]
        assert tiers == sorted(tiers)
        scored = [r for r in rows if r["tier"] < 3]
        assert all(r["share"] is not None and r["lift"] is not None for r in scored)
        assert all(r["share"] is None for r in rows if r["tier"] == 3)
        for a, b in zip(scored, scored[1:]):
            if a["tier"] == b["tier"] == 1:
                assert a["lift"] >= b["lift"] - 1e-12
            if a["tier"] == b["tier"] == 2:
                assert a["share"] >= b["share"] - 1e-12


@SETTINGS
@given(histories_strategy)
def test_shares_sum_to_100(spark, histories):
    counts = R.transition_counts(R.transition_key(_hist_df(spark, histories).withColumn("level", F.size("history") + 1)))
    sums = R.transition_shares(counts).groupBy("level", "prefix").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 100.0) < 1e-9 for r in sums)


@SETTINGS
@given(histories_strategy, st.integers(min_value=1, max_value=7))
def test_partitioning_changes_nothing(spark, histories, partitions):
    one = sorted(map(tuple, R.train_matrix(_hist_df(spark, histories, 1), checkpoint=False).collect()), key=repr)
    many = sorted(map(tuple, R.train_matrix(_hist_df(spark, histories, partitions), checkpoint=False).collect()), key=repr)
    assert one == many


@SETTINGS
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 1, 1, 2, 3]), st.integers(0, 20), st.integers(0, 9), st.booleans()),
        min_size=1, max_size=120,
    ),
    st.integers(min_value=1, max_value=9),
)
def test_distributed_numbering_equals_a_window(spark, rows, partitions):
    data = [(c, f"s{i:03d}", "P", None if missing else dt.datetime(2017, 1, 1 + day)) for i, (c, day, _, missing) in enumerate(rows)]
    clean = spark.createDataFrame(data, "customer_id bigint, subscription_id string, product string, installed_at timestamp_ntz")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = sorted(map(tuple, S.number_purchases(clean, partitions).collect()), key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    w = Window.partitionBy("customer_id").orderBy(*S.purchase_order())
    want = clean.select("customer_id", (F.row_number().over(w) - 1).cast("int").alias("ordinal"),
                        "subscription_id", "product", "installed_at")
    assert got == sorted(map(tuple, want.collect()), key=repr)
