"""Repeated passages, filter orders and aligned tokens against plain Python."""

import hashlib
import json
import os
import random
from itertools import permutations

import pytest

from nextproduct.llm import filter_audit, jobs, token_alignment
from nextproduct.llm.repeated_passages import remove_repeats
from tests.llm.rows import ODD_TEXTS, no_docs, odd_docs

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not os.path.exists(os.path.join(TOKENIZERS, token_alignment.PIECE_FILE)), reason="no tokenizer files")


def split_words(text):
    return [w for w in (text or "").translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]


def cut_by_hand(rows, window):
    """(n_words, n_removed, kept text) of every document, from all windows of all others."""
    held = {}
    for doc_id, text in rows:
        w = split_words(text)
        for k in range(len(w) - window + 1):
            held.setdefault(tuple(w[k : k + window]), set()).add(doc_id)
    out = {}
    for doc_id, text in rows:
        w, gone = split_words(text), set()
        for k in range(len(w) - window + 1):
            if min(held[tuple(w[k : k + window])]) < doc_id:
                gone |= set(range(k, k + window))
        out[doc_id] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("window", [3, 13, 40])
def test_repeated_passages_match_all_windows(spark, window):
    """Made-up texts over few words, so that short windows repeat everywhere."""
    rng = random.Random(window)
    make = lambda n: "".join(rng.choice(["a", "B", "été", "x\x1cy", "the"]) + rng.choice([" ", "  ", "\n", "\t "]) for _ in range(n))
    passages = [make(rng.randrange(5, 90)) for _ in range(8)]
    texts = ["".join(rng.choice([make(rng.randrange(30)), rng.choice(passages)]) for _ in range(rng.randrange(6))) for _ in range(120)]
    rows = list(enumerate(texts + ODD_TEXTS + texts[:5]))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    expected = cut_by_hand(rows, window)
    for block_bytes in (1 << 20, 2000):
        got = remove_repeats(docs, window, block_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == expected and len(got) == len(rows)


def test_repeats_of_odd_rows(spark):
    docs = odd_docs(spark)
    passage = " ".join(f"w{k}" for k in range(20))
    got = remove_repeats(docs.select("doc_id", "text").union(spark.createDataFrame([(None, passage), (None, passage), (7, passage), (7, passage)], "a bigint, b string")))
    assert got.count() == docs.count() + 4
    assert sorted(r.n_removed for r in got.where("n_words = 20").collect()) == [0, 0, 20, 20]
    assert remove_repeats(no_docs(spark)).count() == 0


def audit_by_hand(rows):
    """Every order applied to every document, one filter after the other."""
    out = {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                total[f] += len(gone)
                fails = [r for r in own if f in r[1]]
                out[part, "".join(order), step] = [len(left), len(gone), len(fails) - len(gone), sum(r[1] == f for r in own),
                                                   sum(r[2] for r in gone), sum(r[3] for r in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(total[order[step - 1]])
    return out


def test_filter_orders_match_simulation(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["", "web", "books"]), "".join(f for f in "ABCDE" if rng.random() < 0.3), rng.random() < 0.5, rng.random() < 0.2) for _ in range(300)]
    table = spark.createDataFrame([(p or None, *[f in failed for f in "ABCDE"], good, toxic) for p, failed, good, toxic in rows],
                                  "part string, A boolean, B boolean, C boolean, D boolean, E boolean, good boolean, toxic boolean")
    got = filter_audit.audit_filters(table, "ABCDE").collect()
    assert len(got) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == audit_by_hand(rows)
    assert filter_audit.audit_filters(table.limit(0), "ABCDE").count() == 0


def test_text_failures_and_copies(spark):
    texts = ODD_TEXTS + ["w " * 49, " ".join(f"w{k}" for k in range(50)), "A" * 5 + "b" * 95, "A" * 6 + "b" * 94, "a|b", "one", "one"]
    docs = spark.createDataFrame([(k, t, "s", None) for k, t in enumerate(texts)], "doc_id bigint, text string, source string, A string")
    labels = spark.createDataFrame([(4, 1, 0), (4, 1, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r for r in jobs.flag_failures(docs, labels).collect()}
    for k, text in enumerate(texts):
        w, text = split_words(text), text or ""
        assert got[k].A == (len(w) < 50) and got[k].B == (100 * len(set(w)) < 65 * len(w))
        assert got[k].C == (100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text)) and got[k].D == any(c in text for c in "#$%&*|")
        assert got[k].E == any((t or "") == text for t in texts[:k])
    assert len(got) == len(texts) and (got[4].good, got[4].toxic, got[5].good) == (True, True, None)
    assert jobs.flag_failures(odd_docs(spark), labels).count() == odd_docs(spark).count()


def aligned_by_hand(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(TOKENIZERS, token_alignment.BYTE_FILE))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, token_alignment.PIECE_FILE))
    symbols = token_alignment.byte_symbols()

    def spans(ids, size):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at := at + size(i)))
        return out

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    docs = []
    for text in texts:
        b = second.encode(text or "")
        if not text or b"".join(map(piece, b)) != (" " + text).encode():
            docs.append(([], [], [], ""))
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        assert bytes(symbols[c] for i in a for c in first.id_to_token(i)) == (" " + text).encode()
        a, b = spans(a, lambda i: len(first.id_to_token(i))), spans(b, lambda i: len(piece(i)))
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            inside = [",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)]
            groups.append("|".join(inside))
            start = end
        docs.append((a, b, links, ";".join(groups)))
    count = {}
    for _, _, links, _ in docs:
        for link in set(links):
            count[link] = count.get(link, 0) + 1
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    return [
        (len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(count[x] == best[x[0]] for x in links),
         sum(count[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups)
        for a, b, links, groups in docs
    ]


@needs_tokenizers
def test_aligned_tokens_match_all_pairs(spark):
    texts = [t for t in ODD_TEXTS if len(t or "") < 3000] + [
        "Some plain words, it's fine.", "Some plain wrods", "unbelievably long-winded words 12345 67", "<|endoftext|> and </s> are text",
        "  two  spaces\n\n next", "naïve façade 中文字 😀😀", "a ▁ mark", " x", "Some plain words, it's fine.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    expected = aligned_by_hand(texts)
    for run_bytes, merged in ((1 << 20, 512), (300, 2)):
        got = sorted(token_alignment.align_tokens(docs, TOKENIZERS, True, 4, run_bytes, merged).collect())
        assert [tuple(r)[1:] for r in got] == expected


@needs_tokenizers
def test_aligned_tokens_of_odd_rows(spark):
    docs = odd_docs(spark)
    assert token_alignment.align_tokens(docs, TOKENIZERS).count() == docs.count()
    assert token_alignment.align_tokens(no_docs(spark), TOKENIZERS).count() == 0


@needs_tokenizers
def test_vocabulary_symbols_cover_all_bytes():
    with open(os.path.join(TOKENIZERS, token_alignment.BYTE_FILE), encoding="utf-8") as f:
        vocabulary = json.load(f)["model"]["vocab"]
    assert set(token_alignment.byte_symbols()) <= set(vocabulary) and len(set(token_alignment.byte_symbols().values())) == 256
