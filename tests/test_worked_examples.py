"""Small hand-checked cases of every rule, on rows built here."""

import datetime as dt

from pyspark.sql import functions as F
from nextproduct.functions.calendar import billing_months, month_diff, parse_date, shift_months
from nextproduct.functions.text import parse_price, status_class
from nextproduct.operators import cleaning as C
from nextproduct.operators import features as X
from nextproduct.operators import ranking as R
from nextproduct.operators import sequences as S

# A made-up extract: one customer per rule, in the file's own Latin-1.
EXTRACT = """cd_ChaveCliente;Provisioning;Servico;Status;nr_PrecoMensal;Instalacao
1;p1;Email;Ativo;10,00;2017-01-10
1;p2;Site;Em ativação;19,90;2017-02-01
1;p1;Email;Atendido;12,00;2017-03-05
2;p3;Site;Ativo;19,90;2017-01-15
2;p3;Site;Cancelado;19,90;2017-04-01
2;p4;Parcerias;Ativo;5,00;2017-02-01
2;p5;PABX Virtual ;Aguardando ativação;50,00;2017-02-20
3;p6;Email;Ativo;0,00;2017-01-01
4;p7;Site;Ativo;19,90;2017-02-02
5;p8;Email;Ativo;10,00;2017-01-03
5;p9;Site;Ativo;19,90;
6;p10;Email;Ativo;10,00;2017-01-04;extra"""


def _raw_lines(spark, text, name="extract_1.csv"):
    rows = [(name, i + 1, bytearray(line.encode("latin-1"))) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, raw binary")


RANKING_COUNTS = [
    ("A", "C", 2), ("A", "B", 6), ("A", "D", 4), ("A", "E", 1), ("A", "F", 3),
    ("B", "D", 12), ("B", "E", 2), ("B", "B", 4), ("B", "C", 1), ("B", "A", 5),
]


def _counts(spark, rows, level=2):
    data = [(level, [k], p, n) for k, p, n in rows]
    return spark.createDataFrame(data, "level int, prefix array<string>, next_product string, n bigint")


def _ranking(spark, rows):
    long = R.explode_ranked(R.rank_transitions(_counts(spark, rows)))
    return {(r["prefix"][0], r["rank"]): r for r in long.collect()}


def test_ranking_tiers_and_scores(spark):
    got = _ranking(spark, RANKING_COUNTS)
    expected = [
        ("A", 1, "C", 2, 12.5, 4.167, 3.0, 1), ("A", 2, "B", 6, 37.5, 16.667, 2.25, 1),
        ("A", 3, "D", 4, 25.0, 50.0, 0.5, 2), ("A", 4, "E", 1, 6.25, 8.333, 0.75, 2),
        ("A", 5, "A", 0, None, None, None, 3), ("A", 6, "F", 3, None, None, None, 3),
        ("B", 1, "D", 12, 50.0, 25.0, 2.0, 1), ("B", 2, "E", 2, 8.333, 6.25, 1.333, 1),
        ("B", 3, "B", 4, 16.667, 37.5, 0.444, 2), ("B", 4, "C", 1, 4.167, 12.5, 0.333, 2),
        ("B", 5, "A", 5, None, None, None, 3), ("B", 6, "F", 0, None, None, None, 3),
    ]
    assert len(got) == len(expected)
    for key, rank, product, n, share, rest, lift, tier in expected:
        r = got[(key, rank)]
        assert (r["product"], r["n"], r["tier"]) == (product, n, tier)
        for value, want in ((r["share"], share), (r["rest_share"], rest), (r["lift"], lift)):
            assert (value is None and want is None) or abs(value - want) < 1e-3


def test_lift_of_exactly_one_is_tier_one(spark):
    got = _ranking(spark, [("X", "U", 1), ("X", "V", 2), ("Y", "U", 2), ("Y", "V", 4)])
    for key in ("X", "Y"):
        assert [(got[(key, i)]["product"], got[(key, i)]["tier"]) for i in (1, 2)] == [("V", 1), ("U", 1)]


def test_single_key_level_is_all_backfill(spark):
    got = _ranking(spark, [("X", "U", 1), ("X", "V", 2)])
    assert [(got[("X", i)]["product"], got[("X", i)]["tier"]) for i in (1, 2)] == [("V", 3), ("U", 3)]


def _hist(spark, rows):
    return spark.createDataFrame(rows, "customer_id bigint, history array<string>").select(
        "customer_id", "history",
        (F.size("history") + 1).alias("level"),
        F.array_compact(F.slice("history", 1, 10)).alias("prefix"),
    )


def test_keys_keep_element_boundaries_and_nulls(spark):
    hist = _hist(spark, [(1, ["AB", "C"]), (2, ["A", "BC"]), (3, ["marfim"]), (4, ["A", None, "B"])])
    prefixes = {r["customer_id"]: r["prefix"] for r in hist.collect()}
    assert prefixes[1] != prefixes[2]
    assert prefixes[3] == ["marfim"] and prefixes[4] == ["A", "B"]
    keys = {(r["level"], tuple(r["prefix"]), r["next_product"]) for r in R.transition_key(hist).collect()}
    assert (3, ("A", None), "B") in keys
    assert not any(k[0] == 2 and k[1] == ("A",) and k[2] is None for k in keys)


def test_history_cap_and_serving_prefix(spark):
    rows = [(1, f"s{i:02d}", f"P{i:02d}", dt.datetime(2017, 1, 1 + i)) for i in range(13)]
    clean = spark.createDataFrame(rows, "customer_id bigint, subscription_id string, product string, installed_at timestamp_ntz")
    h = S.build_histories(clean).first()
    assert len(h["history"]) == 11 and h["level"] == 12
    assert h["prefix"] == [f"P{i:02d}" for i in range(10)]


def test_purchase_order_ties_and_missing_dates(spark):
    rows = [(1, "b", "X", dt.datetime(2017, 1, 1)), (1, "a", "Y", dt.datetime(2017, 1, 1)),
            (1, "c", "Z", None), (1, None, "W", dt.datetime(2017, 1, 1))]
    clean = spark.createDataFrame(rows, "customer_id bigint, subscription_id string, product string, installed_at timestamp_ntz")
    assert S.build_histories(clean).first()["history"] == ["Y", "X", "W", "Z"]


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [("19,90", "Ativo", "2017-02-30"), ("1.234,56", "Ativo ", "2016-13-01"), (" 12,50", "ATIVO", "2017-01-31"),
         ("-5,00", "Em ativação", "31/12/2016"), ("NaN", None, "0000-00-00"), ("R$ 19,90", "Em ativação", "")],
        "p string, s string, d string",
    )
    out = df.select(parse_price("p").alias("price"), status_class("s").alias("cls"), parse_date("d").alias("day")).collect()
    assert [r["price"] for r in out] == [19.9, None, 12.5, -5.0, None, None]
    assert [r["cls"] for r in out] == ["ativo", "inativo", "inativo", "ativo", "inativo", "ativo"]
    assert [r["day"] for r in out] == [None, None, dt.datetime(2017, 1, 31), None, None, None]


def test_decomposed_status_is_inactive(spark):
    decomposed = "Em ativac\u0327a\u0303o"
    df = spark.createDataFrame([(decomposed,)], "s string")
    assert df.select(status_class("s")).first()[0] == "inativo"


def test_calendar_rules(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2017, 2, 1), dt.datetime(2017, 1, 31)), (dt.datetime(2016, 12, 31), dt.datetime(2017, 2, 1))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(month_diff("a", "b")).collect()] == [1, -2]
    periods = spark.createDataFrame([("Trienal",), ("Anual",), ("Semestral",), ("Trimestral",), ("Mensal",), (None,), ("ANUAL",)], "p string")
    assert [r[0] for r in periods.select(billing_months("p")).collect()] == [36, 12, 6, 3, 1, 1, 1]
    ts = spark.createDataFrame([(dt.datetime(2017, 1, 31, 10, 30),), (dt.datetime(2016, 2, 29),)], "t timestamp_ntz")
    assert [r[0] for r in ts.select(shift_months("t", 1)).collect()] == [dt.datetime(2017, 2, 28, 10, 30), dt.datetime(2016, 3, 29)]
    assert ts.select(shift_months("t", 12)).collect()[1][0] == dt.datetime(2017, 2, 28)


def test_percentile_curve_and_bands(spark):
    vals = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (40.0,), (None,), (float("nan"),)], "v double")
    curve = {r["percentile"]: r["cut"] for r in X.percentile_curve(vals, "v", (25, 50, 75)).collect()}
    assert curve == {25: 17.5, 50: 25.0, 75: 32.5}
    prices = spark.createDataFrame([(v,) for v in (10.0, 17.5, 25.0, 32.5, 40.0, float("nan"))], "v double")
    bands = [r["band"] for r in X.with_band(prices, "v", [17.5, 25.0, 32.5]).collect()]
    assert bands == [1, 2, 3, 4, 4, None]
    empty = X.percentile_curve(vals.where("v > 100"), "v", (25, 50)).collect()
    assert [(r["percentile"], r["cut"]) for r in empty] == [(25, None), (50, None)]


def test_purchase_labels_count_purchases(spark):
    rows = [("s1", 1, "A", dt.datetime(2017, 1, 5)), ("s2", 1, "A", dt.datetime(2017, 2, 7)),
            ("s3", 1, "B", dt.datetime(2017, 3, 1)), ("s4", 2, "B", dt.datetime(2017, 1, 9)),
            ("s5", 3, None, dt.datetime(2017, 1, 9))]
    clean = spark.createDataFrame(rows, "subscription_id string, customer_id bigint, product string, installed_at timestamp_ntz")
    labels = X.purchase_labels(clean, dt.date(2017, 1, 1), 2)
    assert sorted(tuple(r) for r in labels.collect()) == [(1, "A", 2), (2, "B", 1)]
    wide = {r["customer_id"]: r["bought"] for r in X.purchase_labels_wide(labels, spark.createDataFrame([("A",), ("B",)], "product string")).collect()}
    assert wide == {1: {"A": 2, "B": 0}, 2: {"A": 0, "B": 1}}


def test_status_filter_runs_before_deduplication(spark):
    rows = [("f1", 1, 1, "s1", "X", "Ativo", "10,00", "2017-01-01", None),
            ("f1", 2, 1, "s1", "X", "Cancelado", "10,00", "2017-01-01", None),
            ("f1", 3, 2, "s2", "X", "Ativo", "10,00", "2017-01-01", None),
            ("f2", 1, 2, "s2", "WR", "Ativo", "10,00", "2017-01-01", None),
            ("f2", 2, 3, "s3", "X", "Ativo", "10,00", "2017-01-01", "")]
    cols = "source_file string, line_no bigint, customer_id bigint, subscription_id string, product string, status string, monthly_price string, installed_at string, spare_field string"
    df = spark.createDataFrame(rows, cols)
    for c in ("deactivated_at", "ended_at", "reactivated_at", "first_service_at", "billing_period"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    clean = C.clean_subscriptions(df)
    assert [(r["subscription_id"], r["line_no"]) for r in clean.collect()] == [("s1", 1)]


def test_label_columns_pivot(spark):
    labels = spark.createDataFrame([(1, "A", 2), (2, "B", 1)], "customer_id bigint, product string, purchases bigint")
    wide = X.purchase_label_columns(labels, ["A", "B", "C"])
    assert wide.columns == ["customer_id", "bought_A", "bought_B", "bought_C"]
    assert sorted(tuple(r) for r in wide.collect()) == [(1, 2, 0, 0), (2, 0, 1, 0)]


def test_export_round_trip(spark, small_dir):
    from nextproduct.plans import serving_jobs

    exported = serving_jobs.recommendation_export(spark, small_dir)
    recs = [c for c in exported.columns if c.startswith("rec_")]
    assert exported.columns == recs + ["prefix_key", "customer_id"]
    assert recs == [f"rec_{i}" for i in range(1, len(recs) + 1)]
    got = {r["customer_id"]: ([r[c] for c in recs if r[c] is not None], r["prefix_key"]) for r in exported.collect()}
    want = {r["customer_id"]: (r["recommendations"], r["prefix_key"]) for r in serving_jobs.recommend_wide(spark, small_dir).collect()}
    assert got == want and len(recs) == max(len(v[0]) for v in want.values())


def test_label_columns_refuse_case_collisions(spark):
    import pytest

    labels = spark.createDataFrame([(1, "Email", 1), (1, "email", 2)], "customer_id bigint, product string, purchases bigint")
    with pytest.raises(ValueError):
        X.purchase_label_columns(labels, ["Email", "email"])


def test_equal_lifts_rank_by_count_at_any_size(spark):
    """A and B have the same lift after key K, though doubles would tell them apart."""
    total, key_total = 400_000_000, 33_784_435
    a, b = (2_757_474, 3_983_018), (31_025_961, 44_815_277)
    assert a[0] * (b[1] - b[0]) == b[0] * (a[1] - a[0])
    rows = [("K", "A", a[0]), ("K", "B", b[0]), ("K", "C", key_total - a[0] - b[0]), ("L", "A", a[1] - a[0]), ("L", "B", b[1] - b[0])]
    rows.append(("L", "D", total - sum(r[2] for r in rows)))
    counts = spark.createDataFrame([(2, [k], p, n) for k, p, n in rows], "level int, prefix array<string>, next_product string, n bigint")
    ranked = R.rank_transitions(counts).where("prefix[0] = 'K'").first()["ranked"]
    assert [r["product"] for r in ranked] == ["B", "A", "D", "C"]


def test_purchases_of_any_real_date_are_numbered(spark):
    clean = spark.sql("""SELECT 1L AS customer_id, s AS subscription_id, 'P' AS product, CAST(d AS timestamp_ntz) AS installed_at
        FROM VALUES ('a', '9999-12-31'), ('b', '0001-01-01'), ('c', NULL) AS v(s, d)""")
    got = {r["subscription_id"]: r["ordinal"] for r in S.number_purchases(clean).select("subscription_id", "ordinal").collect()}
    assert got == {"b": 0, "a": 1, "c": 2}


def test_exact_cuts_equal_the_built_in_percentile(spark):
    """Groups of many values, of one value and of repeated ones, over several partitions."""
    vals = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN 'a' WHEN id = 1 THEN 'b' ELSE 'c' END AS g", "(id * 7919 % 1000) / 8D AS v")
    expected = vals.groupBy("g").agg(F.percentile("v", F.array(F.lit(0.1), F.lit(0.25), F.lit(0.99))))
    assert sorted(X.exact_cuts(vals, "v", (10, 25, 99), ("g",)).collect()) == sorted(expected.collect())
