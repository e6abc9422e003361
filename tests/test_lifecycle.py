"""Revenue, retention, churn, spellings and bundles on small made-up rows."""

import datetime as dt
import random
from itertools import combinations

from pyspark.sql import functions as F

from nextproduct.operators import catalogue as C
from nextproduct.operators import lifecycle as L
from nextproduct.plans import lifecycle_jobs
from nextproduct.plans.lifecycle_sql import PRODUCT_PAIRS_SQL
from tests.compare import diff, duckdb_over

ROW = ("source_file string, line_no bigint, subscription_id string, status string, monthly_price string, spare_field string, "
       "extracted_at timestamp_ntz, customer_id bigint, product string, installed_at string, deactivated_at string, billing_period string")


def row(day, line, sub, status="Ativo", price="10,00", spare=None, product="Email", installed="2017-01-05", ended=None):
    return (f"f{day}", line, sub, status, price, spare, dt.datetime(2017, 5, day), 1, product, installed, ended, "Mensal")


def test_revenue_movements_by_hand(spark):
    rows = [row(1, 2, "a"), row(1, 2, "a"), row(2, 2, "a", price="12,00"), row(3, 2, "a", "Cancelado"), row(4, 2, "a", price="x"), row(5, 2, "a", price="11,00"),
            row(2, 3, "b", "Cancelado"), row(3, 3, "b", price="5,00"), row(3, 4, "b", price="4,00"), row(4, 5, None), row(4, 6, "c", spare="y")]
    got = {(r.day.day, r.kind): (r.movements, r.amount) for r in L.revenue_movements(spark.createDataFrame(rows, ROW)).collect()}
    assert got == {(1, "new"): (1, 10.0), (2, "raised"): (1, 2.0), (3, "lost"): (1, -12.0), (5, "returned"): (1, 11.0),
                   (3, "new"): (1, 5.0), (3, "lowered"): (1, -1.0)}


def test_retention_by_hand(spark):
    """Four subscriptions: lost after 1 and 3 months, two still running after 4."""
    rows = [row(1, 1, "a", ended="2017-02-01"), row(1, 2, "b", ended="2017-04-30"), row(1, 3, "c"), row(1, 4, "d", ended="2017-06-01"),
            row(1, 5, "e", ended="2016-12-31"), row(1, 6, "f", installed="2017-06-01"), row(1, 7, "g", product=None)]
    got = sorted(map(tuple, L.product_retention(L.last_states(spark.createDataFrame(rows, ROW))).collect()))
    assert got == [("Email", 0, 4, 0, 1.0), ("Email", 1, 4, 1, 0.75), ("Email", 2, 3, 0, 0.75), ("Email", 3, 3, 1, 0.75 * (1 - 1 / 3)), ("Email", 4, 2, 0, 0.75 * (1 - 1 / 3))]


def churn_table(spark, later):
    """One made-up product is left after about five months, the other kept; ``later`` changes what follows the cutoff."""
    rng, rows = random.Random(3), []
    for k in range(1500):
        start = dt.date(2016, 1, 1) + dt.timedelta(days=rng.randrange(540))
        end = start + dt.timedelta(days=rng.randrange(120, 200)) if k % 2 else None
        if end and end >= dt.date(2017, 7, 1) and later:
            end = None
        rows.append(row(1, k, f"s{k}", product="Trial" if k % 2 else "Email", installed=str(start), ended=end and str(end)))
    return L.last_states(spark.createDataFrame(rows, ROW))


def test_churn_is_ranked_without_looking_ahead(spark):
    scored = L.churn_scores(churn_table(spark, False), dt.date(2017, 7, 1)).collect()
    left, stayed = ([r.chance for r in scored if r.churned == c] for c in (True, False))
    assert len(left) > 50 and sum((a > b) + (a == b) / 2 for a in left for b in stayed) > 0.75 * len(left) * len(stayed)
    blind = {r.subscription_id: r.chance for r in L.churn_scores(churn_table(spark, True), dt.date(2017, 7, 1)).collect()}
    assert blind == {r.subscription_id: r.chance for r in scored}
    assert L.churn_scores(churn_table(spark, True).limit(0), dt.date(2017, 7, 1)).count() == 0


def test_churn_features_send_no_table_of_customers_to_every_task(spark):
    running = L.running_at(churn_table(spark, False), dt.date(2017, 7, 1), 3, large_customers=[1])
    assert running.count() == len(running.collect()) > 500
    plan = running._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [customer_id" in plan and "BroadcastHashJoin [customer_id" not in plan


def test_spellings_share_one_name(spark):
    texts = ["Nuvem"] * 3 + ["NUVEM "] * 3 + ["núvem", "Nuvem Privada", "nuvem  privada", None, "E-mail Básico", "E-mail Básico", ""]
    got = {r["product"]: (r.canonical, r.rows, r.spellings) for r in C.unify_products(spark.createDataFrame([(t,) for t in texts], "product string")).collect()}
    assert got == {"Nuvem": ("NUVEM ", 3, 3), "NUVEM ": ("NUVEM ", 3, 3), "núvem": ("NUVEM ", 1, 3), "Nuvem Privada": ("Nuvem Privada", 1, 2),
                   "nuvem  privada": ("Nuvem Privada", 1, 2), "E-mail Básico": ("E-mail Básico", 1, 2), "E-mail Básico": ("E-mail Básico", 1, 2), "": ("", 1, 1)}


def test_bundles_match_all_sets(spark):
    rng = random.Random(4)
    baskets = [{p for p in "ABCDE" if rng.random() < 0.4} or {"A"} for _ in range(80)]
    rows = [(k, p) for k, b in enumerate(baskets) for p in sorted(b) * 2] + [(0, None)]
    got = {(tuple(r.with_products), r["product"]): (r.baskets, round(r.confidence, 9), round(r.lift, 9))
           for r in C.product_bundles(spark.createDataFrame(rows, "customer_id bigint, product string"), 16).collect()}
    holding = lambda items: sum(set(items) <= b for b in baskets)
    expected = {}
    for size in range(2, 6):
        for items in combinations("ABCDE", size):
            if holding(items) * 16 >= 80:
                for p in items:
                    others = tuple(x for x in items if x != p)
                    confidence = holding(items) / holding(others)
                    expected[others, p] = (holding(items), round(confidence, 9), round(confidence / (holding(p) / 80), 9))
    assert got == expected


def test_pairs_match_statement(spark, small_dir):
    pairs = lifecycle_jobs.product_bundles(spark, small_dir).where(F.size("with_products") == 1)
    assert diff(pairs, duckdb_over(small_dir), PRODUCT_PAIRS_SQL) is None
