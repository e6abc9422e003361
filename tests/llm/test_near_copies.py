"""Order MinHash classes against all pairs, on small made-up texts."""

import random

import numpy as np
import pyarrow as pa

from nextproduct.llm import order_minhash as M
from nextproduct.llm.text_arrays import word_hashes
from tests.llm.rows import no_docs, odd_docs


def made_up_corpus():
    """Unrelated texts, and families whose members change a few words."""
    rng = random.Random(11)
    vocabulary = [f"w{k}" for k in range(3000)]
    texts, passage = [], " ".join(rng.choices(vocabulary, k=60))
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randrange(20, 300))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 5])):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(vocabulary, k=200)) + " " + passage for _ in range(20)]
    return texts


def classes_by_all_pairs(texts):
    shingles = [M.labelled_shingles(w) for w in word_hashes(texts)]
    parent = list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            shared = len(np.intersect1d(shingles[a], shingles[b]))
            if texts[a] == texts[b] or shared >= 0.8 * (len(shingles[a]) + len(shingles[b]) - shared) > 0:
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return [find(k) for k in range(len(texts))]


def test_classes_match_all_pairs(spark):
    texts = made_up_corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in M.near_classes(docs).collect()}
    expected = classes_by_all_pairs(texts)
    assert [got[k].class_id for k in range(len(texts))] == expected
    assert all(r.kept == (r.doc_id == r.class_id) and r.class_size == expected.count(r.class_id) for r in got.values())


def test_families_joined_by_one_pair_are_one_class(spark):
    """Two made-up families whose hubs have many copies; only x and y are close across them."""
    rng = random.Random(5)

    def changed(words, places):
        return [f"n{rng.random()}" if k in places else w for k, w in enumerate(words)]

    texts, bridges = [], []
    for _ in range(12):
        hub = [f"w{rng.random()}" for _ in range(204)]
        x = changed(hub, (20, 40, 60, 80))
        y = changed(x, (100, 110, 120, 130))
        other = changed(y, (140, 150, 160, 170))
        bridges.append(range(len(texts), len(texts) + 4))
        texts += [hub, x, y, other] + [changed(h, (k,)) for h in (hub, other) for k in range(5, 200, 13)]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in M.near_classes(docs).collect()}
    assert [len({got[k] for k in family}) for family in bridges] == [1] * 12


def texts_around_a_passage(n, own_words, passage_words):
    """Made-up texts that share one passage, and for every tenth a near copy."""
    rng = random.Random(9)
    passage, texts = [f"p{k}" for k in range(passage_words)], []
    for k in range(n):
        text = [f"w{rng.random()}" for _ in range(own_words)] + passage
        texts.append(" ".join(text))
        if k % 10 == 0:
            texts.append(" ".join(text[:-3] + ["changed", "last", "words"]))
    return texts


def test_large_buckets_match_all_pairs(spark, monkeypatch):
    """With few anchors, the rarest shingles have to find what is left."""
    monkeypatch.setattr(M, "FIRST_ANCHORS", 1)
    texts = made_up_corpus() + texts_around_a_passage(60, 60, 140)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in M.near_classes(docs).collect()}
    assert [got[k] for k in range(len(texts))] == classes_by_all_pairs(texts)


def test_one_large_class_needs_no_rare_shingles(spark, monkeypatch):
    """Made-up near copies of one text, and ten texts that share much of it, are settled by comparing the ten."""
    monkeypatch.setattr(M, "rare_buckets", None)
    rng = random.Random(3)
    base, texts = [f"w{k}" for k in range(200)], []
    for k in range(300):
        texts.append(" ".join(base[:k % 190] + [f"n{k}"] + base[k % 190 + 1 :]))
    texts += [" ".join(base[:150] + [f"o{rng.random()}" for _ in range(50)]) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in M.near_classes(docs).collect()}
    assert [got[k] for k in range(len(texts))] == [0] * 300 + list(range(300, 310))


def test_a_shared_passage_makes_no_large_group(spark):
    """2,200 texts that share most of their words need about one comparison for each near copy."""
    texts = texts_around_a_passage(2000, 50, 150)
    buckets = M.rare_buckets(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    leads = buckets.where("leads").select("key", buckets.doc_id.alias("a"))
    pairs = leads.join(buckets, "key").where("a != doc_id").selectExpr("least(a, doc_id)", "greatest(a, doc_id)").distinct()
    assert 200 <= pairs.count() < 2000


def test_similar_texts_share_a_rare_shingle():
    shingles = [M.labelled_shingles(w) for w in word_hashes(made_up_corpus())]
    counts = np.bincount((np.concatenate(shingles) >> np.uint64(64 - M.COUNTER_BITS)).astype(int), minlength=1 << M.COUNTER_BITS)
    rare = [M.rarest_shingles(x, counts, 0.8) for x in shingles]
    for a in range(len(shingles)):
        for b in range(len(shingles)):
            common = len(np.intersect1d(shingles[a], shingles[b]))
            if a != b and len(shingles[a]) <= len(shingles[b]) and common >= 0.8 * (len(shingles[a]) + len(shingles[b]) - common):
                assert np.isin(rare[a][0][: rare[a][1]], rare[b][0]).any()


def test_profiles_never_rule_out_close_texts():
    shingles = [M.labelled_shingles(w) for w in word_hashes(made_up_corpus()[:80])]
    profiles = [M.profile(x) for x in shingles]
    for a in range(80):
        for b in range(a):
            bits = sum(int(x).bit_count() for x in (profiles[a][1:] ^ profiles[b][1:]).view(np.uint64))
            assert bits <= len(np.setxor1d(shingles[a], shingles[b]))


def test_long_chain_of_links_is_one_class(spark):
    links = spark.createDataFrame([(k, k + 1, 1.0) for k in range(200)] + [(500, 501, 1.0)], "a bigint, b bigint, similarity double")
    got = {r.doc_id: r.class_id for r in M.connected_classes(links).collect()}
    assert got == {k: 0 for k in range(1, 201)} | {501: 500}


def test_alignment_minds_order():
    words = word_hashes([" ".join(f"w{k}" for k in range(100)), " ".join(f"w{k}" for k in [*range(50, 100), *range(50)])])
    a, b = map(M.labelled_shingles, words)
    assert M.alignment_similarity(a, a) == 1.0
    assert M.alignment_similarity(a, b) < 0.5


def test_repeated_words_have_distinct_shingles():
    shingles = M.labelled_shingles(word_hashes(["the " * 500])[0])
    assert len(set(shingles.tolist())) == 496


def test_odd_rows(spark):
    docs = odd_docs(spark)
    got = M.near_classes(docs)
    assert got.count() == docs.count()
    assert got.where("doc_id IS NULL AND kept AND class_id IS NULL").count() == 2
    assert got.where("doc_id IN (0, 1, 2, 3)").select("class_id").distinct().count() == 1
    assert M.near_classes(no_docs(spark)).count() == 0


def test_pairs_are_compared_a_bounded_amount_of_text_at_a_time():
    """A batch of 200 pairs around one long text is hashed in parts, each text once in a part."""
    text = " ".join(f"w{k}" for k in range(4000))
    batch = pa.RecordBatch.from_arrays(
        [pa.array([0] * 200), pa.array(range(1, 201)), pa.array([text] * 200), pa.array([text + f" {k}" for k in range(199)] + ["other"])],
        ["a", "b", "text_a", "text_b"],
    )
    found = list(M._verifier(0.8)(iter([batch])))
    assert len(found) > 10 and max(part.num_rows for part in found) < 20
    rows = [row for part in found for row in part.to_pylist()]
    assert [r["b"] for r in rows] == list(range(1, 201))
    assert all(r["similarity"] > 0.99 for r in rows[:-1]) and rows[-1]["similarity"] == 0
