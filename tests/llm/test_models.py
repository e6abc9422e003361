"""Held-out accuracy and odd rows of the quality and severity models."""

import random

import numpy as np

from nextproduct.llm import jobs, line_crf, severity
from nextproduct.llm.url_templates import judge_urls
from tests.llm.rows import no_docs, odd_docs


def test_quality_on_held_out_documents(spark):
    """Made-up text: plain sentences are good, shouting and symbols bad."""
    rng = random.Random(4)
    rows = []
    for k in range(600):
        lines = [" ".join(rng.choices(["some", "plain", "words", "of", "text"], k=12)) + "." for _ in range(rng.randrange(1, 8))]
        if good := int(k % 4 > 0):
            rows.append((k, "\n".join(lines), good))
        else:
            rows.append((k, "\n".join(x.upper().replace(" ", "!!$ ") for x in lines), good))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    judged = jobs.judge_quality(table.select("doc_id", "text"), table).join(table.select("doc_id", "quality"), "doc_id")
    held = judged.where("held_out").collect()
    assert len(held) > 60
    assert all(r.predicted == r.quality and 0 <= r.score <= 1 for r in held)


def test_marginals_match_enumeration():
    rng = np.random.default_rng(0)
    field = line_crf.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
    n_lines = np.array([1, 4, 2])
    x = rng.normal(size=(7, 3))
    good, pairs = field.marginals(x, n_lines)
    expected, expected_pairs, at = [], np.zeros((2, 2)), 0
    for n in n_lines:
        e = x[at : at + n] @ field.weights
        states = (np.arange(2**n)[:, None] >> np.arange(n)) & 1
        p = np.exp(states @ e + sum((field.follow[states[:, k], states[:, k + 1]] for k in range(n - 1)), np.zeros(2**n)))
        p /= p.sum()
        expected += list(p @ states)
        for k in range(n - 1):
            np.add.at(expected_pairs, (states[:, k], states[:, k + 1]), p)
        at += n
    assert np.allclose(good, expected) and np.allclose(pairs, expected_pairs)


def test_severity_grades(spark):
    """Made-up insults stand for toxic words."""
    rng = random.Random(6)
    rows = []
    for k in range(900):
        words = [f"w{rng.randrange(400)}" for _ in range(60)]
        toxic = int(k % 6 == 0)
        n = rng.choice([1, 4, 10]) if toxic else 0
        rows.append((k, " ".join(words + [rng.choice(["zorkish", "zorkling", "blargh"]) for _ in range(n)]), toxic, n))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, n int")
    model = severity.fit_severity(table.where("doc_id % 5 < 3"), table)
    assert (np.diff(model.thresholds) > 0).all()
    scored = severity.score_severity(table.where("doc_id % 5 >= 3").drop("toxic"), model).join(table.select("doc_id", "n"), ["doc_id", "n"]).collect()
    assert all(r.toxic == (r.n > 0) for r in scored) and len({r.n for r in scored}) == 4
    by_n = {n: np.mean([r.severity for r in scored if r.n == n]) for n in {r.n for r in scored}}
    assert sorted(by_n, key=by_n.get) == sorted(by_n)

    clean, insult = " ".join(f"w{k}" for k in range(60)), "zorkish blargh "
    texts = [insult * 5 + clean, (insult * 5 + clean + " ") * 20, insult * 5 + clean * 20, clean * 20, insult + clean]
    once, repeated, diluted, long_clean, mild = model.grades(texts).sum(1)
    assert np.isclose(once, repeated, atol=0.05) and once > diluted and once > mild > 0.5 > long_clean


def test_ordinal_fit_matches_plain_likelihood():
    """No small step in any direction makes the made-up grades likelier."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 2))
    grades = np.searchsorted([0.0, 1.0, 2.5], x @ [1.5, -0.5] + rng.logistic(size=400))
    weights, cuts = severity.fit_ordinal(x, grades, 3, steps=3000)

    def loss(w, c):
        above = [[1.0] + [1 / (1 + np.exp(t - row @ w)) for t in c] + [0.0] for row in x]
        return -np.mean([np.log(p[g] - p[g + 1]) for p, g in zip(above, grades)]) + 0.5e-3 * (w @ w)

    best = loss(weights, cuts)
    for k in range(5):
        for step in (-0.05, 0.05):
            moved = np.concatenate([weights, cuts])
            moved[k] += step
            assert loss(moved[:2], moved[2:]) > best


def test_odd_rows(spark):
    labels = spark.createDataFrame([(4, 1, 0), (5, 0, 1), (5, 0, 1), (None, None, None)], "doc_id bigint, quality int, toxic int")
    for docs in (odd_docs(spark), no_docs(spark)):
        for held in (labels, labels.limit(0)):
            scores = jobs.judge_quality(docs, held).collect()
            assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
            model = severity.fit_severity(docs, held)
            assert severity.score_severity(docs, model).where("severity IS NOT NULL").count() == docs.count()


def test_url_rules_and_templates(spark):
    """Made-up hosts; one branch holds only bad pages."""
    rows = [(k, f"https://Site.test/{'shop' if k % 2 else 'news'}/{k}?x=1", k % 2 == 0) for k in range(200)]
    rows += [(900, "http://a.example.org/es/1", None), (901, "http://example.org", None), (902, None, None), (903, "no scheme", None),
             (904, "x://Sub.Site.test/shop/7", None), (905, "http://notexample.org/es/1", None), (905, "http://notexample.org/es/1", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, good boolean")
    got = {r.page_id: r for r in judge_urls(pages, jobs.URL_RULES).collect()}
    assert all(got[k].verdict == ("block" if k % 2 else "allow") and got[k].host == "site.test" for k in range(200))
    assert got[1].template == "/shop/*" and got[0].path == "/news/0"
    assert (got[900].rule, got[900].verdict) == ("example.org/es/", "block")
    assert (got[901].rule, got[901].path) == (None, "")
    assert (got[902].host, got[902].path, got[903].host) == ("", "", "")
    assert got[905].rule == "org/"
    assert judge_urls(pages, jobs.URL_RULES).count() == len(rows)
    assert judge_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_small_bad_section_of_a_large_host_is_blocked(spark):
    """A made-up host of 100 equal sections, one of them bad."""
    rows = [(k, f"http://site.test/{'abcdefghij'[k % 10]}{'abcdefghij'[k // 10 % 10]}/page", k % 100 != 7) for k in range(2000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, good boolean")
    assert all((r.verdict == "block") == (r.page_id % 100 == 7) for r in judge_urls(pages, ()).collect())


def test_deep_branches_are_told_apart(spark):
    """Made-up paths that differ in their fifth segment alone."""
    rows = [(k, f"http://site.test/a/b/{k}/c/{'bad' if k % 2 else 'fine'}/{k}", k % 2 == 0) for k in range(100)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, good boolean")
    got = {r.page_id: r for r in judge_urls(pages, ()).collect()}
    assert all(got[k].verdict == ("block" if k % 2 else "allow") for k in got) and got[1].template == "/*/*/*/*/bad/*"


def test_alike_small_sections_are_judged_together(spark):
    """A made-up host of 100 sections with 8 labelled pages each, every other section wholly bad."""
    name = lambda k: "abcdefghij"[k % 10] + "abcdefghij"[k // 10 % 10]
    rows = [(k, f"http://site.test/{name(k)}/page", k % 2 == 0) for k in range(800)]
    got = judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, good boolean"), ()).collect()
    right = sum((r.verdict == "block") == bool(r.page_id % 2) for r in got)
    assert right == len(got) == 800


def test_sections_without_a_pattern_stay_together(spark):
    """Made-up labels that do not depend on the section; none may be blocked by chance."""
    rng, name = random.Random(8), lambda k: "abcdefghij"[k % 10] + "abcdefghij"[k // 10 % 10]
    rows = [(k, f"http://site.test/{name(k)}/page", rng.random() < 0.7) for k in range(800)]
    got = judge_urls(spark.createDataFrame(rows, "page_id bigint, url string, good boolean"), ()).collect()
    assert {r.verdict for r in got} == {"allow"}
