"""Nearest neighbours, matrix comparison and cross-validation on made-up rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from nextproduct.operators import evaluation as E
from nextproduct.operators import ranking as R
from nextproduct.operators.drift import kendall_tau, matrix_drift
from nextproduct.operators.evaluation import compare_offers
from nextproduct.operators.neighbours import neighbour_votes, predict_next

HISTORIES = "customer_id bigint, history array<string>"


def test_closest_histories_vote_first(spark):
    rows = [(1, ["A", "B", "C"]), (2, ["A", "B", "C"]), (3, ["X", "B", "D"]), (4, ["A", "B"]), (5, ["Y", "B"]), (6, [None]), (7, ["Z"])]
    got = {r.customer_id: (r.neighbours, [tuple(o) for o in r.offers]) for r in predict_next(spark.createDataFrame(rows, HISTORIES), neighbours=2).collect()}
    # Two customers had exactly A, B before their next purchase.
    assert got[4] == (2, [("C", 2)])
    # Nobody had Y before B, so all three who went on from B vote.
    assert got[5] == (3, [("C", 2), ("D", 1)])
    # Nobody went on from Z, so every purchase votes; ties by name.
    assert got[7] == (14, [("B", 5), ("A", 3), ("C", 2), ("D", 1), ("X", 1)])
    # Customer 6 has no known product and is like others before their first purchase.
    assert got[6] == (6, [("A", 3), ("X", 1), ("Y", 1), ("Z", 1)])
    assert set(got) == {1, 2, 3, 4, 5, 6, 7}


def test_votes_match_a_plain_search(spark):
    """Each customer's votes equal those of a search through all examples."""
    names = "ABC"
    rows = [(k, [names[(k * k + j * (k % 5)) % 3] for j in range(k % 6)]) for k in range(60)]
    examples = [(h[:i], h[i]) for _, h in rows for i in range(len(h))]

    def closeness(one, other):
        one, other = [*one[::-1], ""], [*other[::-1], ""]
        return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), min(len(one), len(other)))

    got = {r.customer_id: (r.neighbours, {o["product"]: o.votes for o in r.offers}) for r in predict_next(spark.createDataFrame(rows, HISTORIES), neighbours=7).collect()}
    for customer, history in rows:
        near = sorted((closeness(history, before) for before, _ in examples), reverse=True)
        chosen = [product for before, product in examples if closeness(history, before) >= near[6]]
        assert got[customer] == (len(chosen), {p: chosen.count(p) for p in set(chosen)})


def test_no_examples_give_no_offers(spark):
    empty = spark.createDataFrame([], HISTORIES)
    assert neighbour_votes(empty).count() == 0 and predict_next(empty).count() == 0


def test_matrix_drift_by_hand(spark):
    schema = "prefix array<string>, recommendations array<string>"
    new = [(["A"], ["a", "b", "c", "d"]), (["B", None], ["a", "b"]), (["C"], []), (["D"], ["a", None, "b", "a"]), (["E"], ["a"])]
    old = [(["A"], ["d", "c", "b", "a"]), (["B", None], ["a", "b"]), (["C"], ["a"]), (["D"], ["a", "x", "b"]), (["F"], ["a"])]
    got = {tuple(r.prefix): tuple(r)[1:] for r in matrix_drift(spark.createDataFrame(new, schema), spark.createDataFrame(old, schema)).collect()}
    assert got == {
        ("A",): (True, True, False, 4, 4, -1.0), ("B", None): (True, True, True, 2, 2, 1.0), ("C",): (True, True, False, 0, 0, None),
        ("D",): (True, True, True, 2, 2, 1.0), ("E",): (True, False, None, None, None, None), ("F",): (False, True, None, None, None, None),
    }


def test_kendall_tau_counts_pairs():
    assert kendall_tau([0, 2, 1]) == 1 / 3 and kendall_tau([0]) is None and kendall_tau([]) is None


def test_offers_are_judged_on_the_same_customers(spark):
    bought = spark.createDataFrame([(1, ["A"]), (2, ["B"]), (3, ["C"])], "customer_id bigint, bought array<string>")
    offers = spark.createDataFrame([(1, ["A", "B"]), (2, ["A"]), (9, ["C"])], "customer_id bigint, offers array<string>")
    assert [tuple(r) for r in compare_offers(bought, {"some": offers}).collect()] == [("some", 3, 2, 1)]


def test_top_products_begin_the_full_ranking(spark):
    """Made-up counts with many ties, in two groups; some keys lift fewer products than are asked for."""
    rng = random.Random(3)
    rows = {(g, level, (key,), f"p{rng.randrange(12)}"): rng.randrange(1, 4) for g in "ab" for level in (2, 3) for key in "uvwxyz" for _ in range(rng.randrange(1, 9))}
    counts = spark.createDataFrame([(g, level, list(k), p, n) for (g, level, k, p), n in rows.items()], "g string, level int, prefix array<string>, next_product string, n bigint")
    for k in (1, 5, 20):
        whole = {(r.g, r.level, *r.prefix): [x["product"] for x in r.ranked][:k] for r in R.rank_transitions(counts, False, ("g",)).collect()}
        assert {(r.g, r.level, *r.prefix): r.top for r in R.top_products(counts, k, ("g",)).collect()} == whole


def test_backtest_orders_purchases_once_for_all_rounds(spark, monkeypatch):
    """Customers 1 to 3 bought A, then B; 4 bought B second, 5 C, both in March, and 6 has a purchase without a date."""
    day = lambda month, d=1: dt.datetime(2017, month, d)
    bought = [(c, "A", day(1)) for c in range(1, 7)] + [(c, "B", day(2)) for c in (1, 2, 3)] + [(4, "C", day(3, 9)), (4, "B", day(3, 2)), (5, "C", day(3)), (6, "B", None)]
    clean = spark.createDataFrame([(c, f"s{k}", p, d) for k, (c, p, d) in enumerate(bought)], "customer_id bigint, subscription_id string, product string, installed_at timestamp_ntz")
    ordered, first_purchases = [], E.first_purchases
    monkeypatch.setattr(E, "first_purchases", lambda rows, *a: ordered.append(rows.count()) or first_purchases(rows, *a))
    got = E.walk_forward_backtest(clean, [dt.date(2017, m, 1) for m in (1, 2, 3, 4)], k=1)
    assert sorted(tuple(r) for r in got.collect()) == [
        (dt.date(2017, 1, 1), 0, 0, 0), (dt.date(2017, 2, 1), 3, 0, 0), (dt.date(2017, 3, 1), 2, 2, 1), (dt.date(2017, 4, 1), 0, 0, 0),
    ]
    assert ordered == [len(bought)]
