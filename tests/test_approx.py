"""Approximate jobs stay within their stated error bounds of the exact results."""

import math

from pyspark.sql import functions as F

from nextproduct.plans import feature_jobs, training_jobs


def _exact_sorted_prices(spark, tables_dir):
    from nextproduct.plans.extract_jobs import clean_subscriptions

    vals = [r[0] for r in clean_subscriptions(spark, tables_dir).select("monthly_price").collect()
            if r[0] is not None and not math.isnan(r[0])]
    return sorted(vals)


def test_percentile_curve_approx_rank_error(spark, odd_dir):
    values = _exact_sorted_prices(spark, odd_dir)
    m = len(values)
    cuts = {r["percentile"]: r["cut"] for r in feature_jobs.percentile_curve_approx(spark, odd_dir).collect()}
    previous = -math.inf
    for p, cut in sorted(cuts.items()):
        target = (m - 1) * p / 100
        positions = [j for j, v in enumerate(values) if v == cut]
        assert positions and min(abs(j - target) for j in positions) <= 0.01 * m
        assert cut >= previous
        previous = cut


def test_product_reach_relative_error(spark, odd_dir):
    from nextproduct.plans.extract_jobs import clean_subscriptions

    clean = clean_subscriptions(spark, odd_dir).where(F.col("customer_id").isNotNull() & F.col("product").isNotNull())
    exact = {r["product"]: r["n"] for r in clean.groupBy("product").agg(F.countDistinct("customer_id").alias("n")).collect()}
    est = {r["product"]: r["customers_est"] for r in feature_jobs.approx_product_reach(spark, odd_dir).collect()}
    assert set(est) == set(exact)
    for product, n in exact.items():
        assert est[product] >= 1 and abs(est[product] - n) <= 0.05 * n + 10


def test_frequent_transitions_bounds(spark, odd_dir):
    exact = {(r["level"], tuple(r["prefix"]), r["next_product"]): r["n"]
             for r in training_jobs.transition_counts(spark, odd_dir).collect()}
    totals = {}
    for (level, _, _), n in exact.items():
        totals[level] = totals.get(level, 0) + n
    est = {(r["level"], tuple(r["prefix"]), r["next_product"]): r["n_est"]
           for r in feature_jobs.approx_transition_counts(spark, odd_dir).collect()}
    for key, n in exact.items():
        if n >= 0.001 * totals[key[0]]:
            assert key in est
    for key, n_est in est.items():
        assert exact.get(key, 0) >= 1
        assert abs(n_est - exact[key]) <= 0.0005 * totals[key[0]]
