"""Mixing, sharding and token files."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nextproduct.llm import cube_mix, slots, token_files
from tests.llm.rows import ODD_TEXTS, no_docs, odd_docs

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_files.TOKENIZER_FILE)


def test_targets_are_shared_by_weight_and_capped():
    assert cube_mix.source_targets([("b", 100), ("a", 100), (None, 100)]) == pytest.approx({"a": 187.5, "b": 75.0, None: 37.5})
    assert cube_mix.source_targets([("a", 10), ("b", 100), ("c", 100)]) == pytest.approx({"a": 30.0, "b": 120.0, "c": 60.0})
    assert cube_mix.source_targets([("a", 0)]) == {"a": 0.0}


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(3)
    size, chance = rng.integers(1, 5000, 3000).astype(float), np.full(3000, 0.37)
    settled = cube_mix.fly(chance, size, rng)
    assert ((settled > 0) & (settled < 1)).sum() <= 2
    assert settled.sum() == pytest.approx(chance.sum()) and settled @ size == pytest.approx(chance @ size)


def test_mix_meets_targets_in_blocks_too(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(k, " w" * int(rng.integers(1, 400)), "abc"[min(2, int(rng.integers(0, 6)))]) for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    results = []
    for block in (20_000, 20_000, 300):
        monkeypatch.setattr(cube_mix, "BLOCK_ROWS", block)
        mixed = sorted(cube_mix.mix_sources(docs).collect())
        results.append(mixed)
        assert len(mixed) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in mixed)
        for source in "abc":
            own = [r for r in mixed if r.source == source]
            assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert results[0] == results[1]


def test_mixed_rows_need_no_id_of_their_own(spark):
    rows = [(None if k % 2 else k % 10, " w" * (1 + k % 37), "abc"[k % 3]) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    targets = cube_mix.source_targets([(s, sum(len(t) // 2 for _, t, x in rows if x == s)) for s in "abc"])
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    for s in "abc":
        assert sum(len(r.text) // 2 for r in mixed if r.source == s) == pytest.approx(targets[s], rel=0.01)


def test_shards_are_near_equal_and_gapless(spark, tmp_path):
    rng = np.random.default_rng(9)
    docs = spark.createDataFrame([(k, "é" * int(rng.integers(0, 300))) for k in range(3000)], "doc_id bigint, text string")
    placed = slots.assign_shards(docs, 7, str(tmp_path / "maps")).collect()
    load = [sum(r["size"] for r in placed if r.shard == s) for s in range(7)]
    assert max(load) - min(load) < 0.01 * max(load)
    for s in range(7):
        assert sorted(r.slot for r in placed if r.shard == s) == list(range(sum(r.shard == s for r in placed)))
    assert all(r["size"] == len(r.text.encode()) + 1 and r.text_crc32 == zlib.crc32(r.text.encode()) for r in placed)


def test_growing_moves_slots_only_where_needed():
    weights = {k: 10 + k % 7 for k in range(700)}
    before = slots.rebalance(slots.first_map(700, 7), weights, 7)
    after = slots.rebalance(before, weights, 8)
    assert sum(before[k] != after[k] for k in before) < 0.4 * 700
    assert set(after.values()) == set(range(8))


def test_second_run_edits_the_stored_map(spark, tmp_path):
    maps, text = str(tmp_path / "maps"), F.repeat(F.lit("x"), (F.col("doc_id") % 90).cast("int"))
    docs = spark.range(4000).select(F.col("id").alias("doc_id")).withColumn("text", text)
    place = lambda df, n: {r.doc_id: (r.shard, r.map_version) for r in slots.assign_shards(df, n, maps, 512).collect()}
    first, again = place(docs, 4), place(docs, 4)
    assert again == first and {v for _, v in first.values()} == {1}
    grown = place(docs, 5)
    assert {v for _, v in grown.values()} == {2} and {s for s, _ in grown.values()} == set(range(5))
    assert sum(grown[k][0] != first[k][0] for k in first) < 0.4 * len(first)
    assert {r.version for r in spark.read.parquet(maps).collect()} == {1, 2}


def test_odd_rows(spark, tmp_path):
    for docs in (odd_docs(spark), no_docs(spark)):
        assert cube_mix.mix_sources(docs).count() == docs.count()
        placed = slots.assign_shards(docs, 16, str(tmp_path / "maps"))
        assert placed.count() == docs.count() and placed.columns.count("size") == 1


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_chunked_encoding_equals_whole_texts():
    encoder = token_files.ChunkEncoder(TOKENIZER, remembered_bytes=2000)
    texts = [t or "" for t in ODD_TEXTS] + [
        "plain words, it's fine", "two  spaces", "line\n next", "trail ", " lead", "a \n b", "x\u00a0y z", "don't 've 12 3a <|endoftext|> end",
        "tab\t x", "a\u2003 b", "ends\n", "1,000 .5 ... !?", "Ġ odd Ġb", "a\nb c\n\nd e", "x a.\nB,c d-e f_g 1a2 h$$$ |1| i!\n2 é.ß\nñ n't ʼn z",
    ]
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    expected = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    for _ in range(2):
        assert encoder.encode(texts) == expected
        assert [encoder.encode([t])[0] for t in texts] == expected
        assert encoder.held_bytes < 4000


def pipeline_tables(spark, folder, docs):
    """Small made-up tables beside ``docs``; short texts count as good."""
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(4, 1, 0), (5, 1, 1), (5, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "one two three four"), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_pipeline_on_odd_rows(spark, tmp_path):
    """Null and repeated ids, repeated rows, and columns named like the operators' own."""
    schema = "doc_id bigint, text string, source string, score string, n_words string"
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(k, t, "a", "mine", "too") for k, t in enumerate(ODD_TEXTS)]
    rows += [(50, text, "a", "mine", "too"), (50, "quite another text", "a", "mine", "too"), (None, text + " end", None, "mine", "too"),
             (None, None, None, "mine", "too"), (7, "twice the same", "a", "mine", "too"), (7, "twice the same", "a", "mine", "too")]
    tables = pipeline_tables(spark, tmp_path / "odd", spark.createDataFrame(rows, schema))
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept[name] = stage(spark, docs, tables)
        assert kept[name].columns == docs.columns and kept[name].where("score = 'mine' AND n_words = 'too'").count() == kept[name].count()
    texts = [r.text for r in kept["near_copies"].collect()]
    assert len({t for t in texts if t in (text, text + " end")}) == 1 and "quite another text" in texts
    assert texts.count("twice the same") == 1 and sum(not (t or "").strip() for t in texts) == 1
    assert kept["decontamination"].count() == len(rows) - 1
    sharded = corpus_pipeline.run(spark, tables)
    assert sharded.count() > 0 and set(docs.columns) < set(sharded.columns)


def test_pipeline_on_no_rows(spark, tmp_path):
    tables = pipeline_tables(spark, tmp_path / "none", no_docs(spark))
    assert corpus_pipeline.run(spark, tables).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_token_files_round_trip(spark, tmp_path):
    docs = odd_docs(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    token_files.write_tokens(docs, str(tmp_path / "tokens"), TOKENIZER)
    written = spark.read.orc(str(tmp_path / "tokens"))
    encoder, start = token_files.ChunkEncoder(TOKENIZER), 0
    ids = {r.doc_id: list(r.ids) for r in written.collect()}
    for r in sorted(token_files.token_index(written).collect()):
        raw = encoder.whole(ODD_TEXTS[r.doc_id] or "") + bytes(4)
        assert np.array(ids[r.doc_id], "<u4").tobytes() == raw
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(raw) // 4, zlib.crc32(raw))
        start += r.n_tokens
    assert not set(token_files.token_index(written).inputFiles()) & set(written.inputFiles())  # the ids were read once, not again for the result
    token_files.write_tokens(no_docs(spark), str(tmp_path / "none"), TOKENIZER)
    assert token_files.token_index(spark.read.schema(written.schema).orc(str(tmp_path / "none"))).count() == 0
