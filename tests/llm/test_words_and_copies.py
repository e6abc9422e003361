"""Benchmark overlap, licence notices and exact copies against plain Python."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from nextproduct.llm import decontaminate, digest_index, license_scan
from tests.llm.rows import ODD_TEXTS, no_docs, odd_docs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def words(text):
    return WORD.findall(ascii_lower(text))


def hit_words(text, items, window=13):
    """Word numbers inside any occurrence of a window, and the items that have one."""
    doc, hit, ids = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        windows = {tuple(item[k : k + size]) for k in range(len(item) - size + 1)} if size else ()
        for at in range(len(doc) - size + 1 if size else 0):
            if tuple(doc[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                ids.add(item_id)
    return hit, ids


def planted_texts():
    """Random texts over few words with passages of made-up test items."""
    rng = random.Random(5)
    vocabulary = ["the", "a", "Is", "été", "ox", "9", "of"]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, make(rng.choice([1, 5, 12, 13, 14, 30, 60]))) for k in range(12)] + [(90, None), (91, " . "), (92, "the " * 40)]
    texts = []
    for _ in range(60):
        item = (rng.choice(items)[1] or "").split(" ")
        a = rng.randrange(len(item))
        texts.append(f"{make(rng.randrange(40))}; {'. '.join(item[a : a + rng.randrange(1, 40)])}! {make(rng.randrange(30))}")
    return texts + ODD_TEXTS + ["the " * 500], items


def test_passages_match_brute_force(spark):
    texts, items = planted_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    table = spark.createDataFrame(items, "item_id bigint, text string")
    for chars in (10**9, 300):  # one automaton, and several passes
        found = decontaminate.find_passages(docs, table, automaton_chars=chars)
        got = {r.doc_id: r for r in found.withColumn("n_hit", decontaminate.words_hit(F.col("passages"))).collect()}
        for k, text in enumerate(texts):
            hit, ids = hit_words(text, items)
            assert got[k].n_words == len(words(text))
            assert got[k].n_hit == len(hit)
            assert {p.item_id for p in got[k].passages} == ids
            for p in got[k].passages:
                assert words(text[p.start : p.end]) == words(text)[p.first_word : p.last_word + 1]


def test_contamination_share(spark):
    item = " ".join(f"w{k}" for k in range(13))
    docs = spark.createDataFrame([(1, item + " x" * 247), (2, item + " x" * 248), (3, "x")], "doc_id int, text string")
    judged = decontaminate.judge_contamination(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert {r.doc_id: r.contaminated for r in judged.collect()} == {1: True, 2: False, 3: False}


def test_odd_rows_pass_through(spark):
    items = spark.createDataFrame([(None, "one"), (2, None)], "item_id bigint, text string")
    for docs in (odd_docs(spark), no_docs(spark)):
        assert decontaminate.judge_contamination(docs, items).count() == docs.count()
        assert decontaminate.judge_contamination(docs, items.limit(0)).where("contaminated").count() == 0
        assert license_scan.scan_licences(docs).count() == docs.count()


def test_licence_places_match_brute_force(spark):
    rng = random.Random(3)
    pool = ["MIT", "license", "apache", "general", "public", "License", "x", "é", "Kelvin", "gnu"]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randrange(60))) for _ in range(80)] + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in license_scan.scan_licences(docs).collect():
        w = words(texts[r.doc_id])
        places = [(k, label) for phrase, label in license_scan.BASE_PHRASES.items()
                  for k in range(len(w)) if w[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        assert (r.n_words, r.n_base) == (len(w), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
        assert 0 <= r.score <= 1


def test_notices_are_confirmed_by_their_key_phrase(spark):
    filler = ["some other words here"] * 60
    texts = ["First. Licensed under CC BY-NC 4.0. Last.", "licensed under cc and then nothing of the kind by",
             "Redistribution and use in source and binary forms, with or without modification, are permitted"] + filler
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = {r.doc_id: r.labels for r in license_scan.scan_licences(docs).collect()}
    assert [labels[k] for k in range(4)] == ["cc-by-nc", "", "bsd", ""]


def test_score_follows_how_much_of_a_notice_stands_there(spark):
    notice = next(n for label, n, _ in license_scan.TEMPLATES if label == "bsd")
    half = "redistribution and use in source and binary forms with or without modification"
    texts = ["nothing of the kind", "redistribution and use in source and binary forms", half, notice,
             "x " * 50 + notice.replace(" following ", " following, rather long, ") + " y" * 50, notice.replace("binary", "other")]
    docs = spark.createDataFrame(list(enumerate(texts + ["other words"] * 30)), "doc_id int, text string")
    got = {r.doc_id: r for r in license_scan.scan_licences(docs).collect()}
    assert 0 == got[0].score < 0.5 < got[1].score < got[2].score < got[3].score
    assert min(got[3].score, got[4].score) > 0.9999 and (got[5].labels, got[5].score) == ("", 0)


def test_labels_match_a_search_for_key_phrases(spark):
    """Random mixtures of the notices' own words, with pieces of notices between them."""
    rng = random.Random(12)
    pool = sorted({w for _, notice, _ in license_scan.TEMPLATES for w in notice.split()})
    texts = []
    for _ in range(80):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            words_of_one = rng.choice(license_scan.TEMPLATES)[1].split()
            a = rng.randrange(len(words_of_one))
            parts += words_of_one[a // 3 : a + 8] + rng.choices(pool, k=rng.randrange(6))
        texts.append(" ".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    phrases = [(label, phrase) for label, _, phrase in license_scan.TEMPLATES] + [(v, k) for k, v in license_scan.BASE_PHRASES.items()]
    for r in license_scan.scan_licences(docs).collect():
        expected = {label for label, phrase in phrases if f" {phrase} " in f" {texts[r.doc_id]} "}
        assert r.labels == ",".join(sorted(expected))


def test_notices_in_most_documents_are_found(spark):
    docs = spark.createDataFrame([(k, "Licensed under CC BY-NC 4.0.") for k in range(3)], "doc_id int, text string")
    assert [r.labels for r in license_scan.scan_licences(docs).collect()] == ["cc-by-nc"] * 3


def test_every_notice_of_a_file_is_found(spark):
    """A made-up file of third-party notices; one of them is common elsewhere."""
    texts = [". ".join(notice for _, notice, _ in license_scan.TEMPLATES)] + ["Licensed under CC BY-NC 4.0."] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    labels = {r.doc_id: r.labels for r in license_scan.scan_licences(docs).collect()}
    assert labels[0] == ",".join(sorted({label for label, _, _ in license_scan.TEMPLATES})) and labels[1] == "cc-by-nc"


def test_perfect_hash_is_minimal():
    digests = np.random.default_rng(1).integers(0, 2**63, (20_000, 4)).astype("<u8")
    levels = digest_index.build_levels(digests)
    assert sorted(digest_index.find_slots(levels, digests)) == list(range(len(digests)))
    assert digest_index.build_levels(digests[:0]) == []


def test_copies_match_brute_force(spark):
    rng = random.Random(2)
    texts = [rng.choice(["A b", "a B", "É", "é", "", None, "unique %d" % k, "Hot"]) for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault(ascii_lower(t), []).append(k)
    for split in (0, 150, 400):
        marked = digest_index.mark_copies(docs.where(F.col("doc_id") < split), docs.where(F.col("doc_id") >= split)).collect()
        assert len(marked) == len(texts)
        for r in marked:
            group = groups[ascii_lower(texts[r.doc_id])]
            assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
            assert r.text_sha256 == hashlib.sha256(ascii_lower(texts[r.doc_id]).encode()).hexdigest()


def test_copies_of_odd_rows(spark):
    docs = odd_docs(spark)
    marked = digest_index.mark_copies(docs, no_docs(spark))
    assert marked.count() == docs.count()
    assert marked.where("doc_id IS NULL AND group_size = 1").select("kept").first().kept
    assert digest_index.mark_copies(no_docs(spark), no_docs(spark)).count() == 0
