"""The corpus operators as jobs over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextproduct.llm.cube_mix import mix_sources
from nextproduct.llm.decontaminate import judge_contamination
from nextproduct.llm.digest_index import mark_copies
from nextproduct.llm.filter_audit import audit_filters, text_failures, with_copy_failure
from nextproduct.llm.license_scan import scan_licences
from nextproduct.llm.line_crf import fit_quality, score_quality
from nextproduct.llm.order_minhash import near_classes
from nextproduct.llm.repeated_passages import remove_repeats
from nextproduct.llm.severity import fit_severity, score_severity
from nextproduct.llm.slots import assign_shards
from nextproduct.llm.token_alignment import align_tokens
from nextproduct.llm.token_files import TOKENIZER_FILE, token_index, write_tokens
from nextproduct.llm.url_templates import judge_urls
from nextproduct.session import checkpoint_root, work_dir
from nextproduct.sources.tables import read_table

N_SHARDS = 16
# Verdict, host and path of the rules that hold whatever the pages look like.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: One document in so many is held out of training.
HELD_OUT_ONE_IN = 5
MIN_QUALITY = 0.3


def held_out():
    """True for documents that no quality model learns from."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(HELD_OUT_ONE_IN)) == 0


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by rules and its host's path templates.

    A page counts as labelled when the document it was turned into, named by
    the number that ends its path, has a quality label.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("_doc"), (F.col("quality") == 1).alias("good"))
    number = F.expr("try_cast(regexp_extract(url, '/([0-9]+)[^/0-9]*$', 1) AS bigint)")
    return judge_urls(pages.withColumn("_doc", number).join(labels, "_doc", "left"), URL_RULES)


def slot_maps(spark: SparkSession, corpus: str) -> str:
    """Where the slot maps of a corpus are kept from run to run."""
    return f"{checkpoint_root(spark)}/nextproduct/slot_maps/{corpus}"


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into shards of near equal bytes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, N_SHARDS, slot_maps(spark, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version",
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document gives to a mix of all sources."""
    return mix_sources(read_table(spark, tables_dir, "documents"))


def scan_document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def mark_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts, the half with the lower ids being the history."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    middle = docs.agg(((F.min("doc_id") + F.max("doc_id")) / 2).cast("bigint")).first()[0] or 0
    is_new = F.coalesce(F.col("doc_id") > middle, F.lit(True))
    return mark_copies(docs.where(~is_new), docs.where(is_new))


def judge_document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = judge_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_distinct("passages.item_id")
    named = F.array_join(F.array_sort(items.cast("array<string>")), ",")
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("bigint").alias("n_items"),
        F.sha2(named, 256).alias("items_sha256"), "contaminated",
    )


def write_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids and index them from the written files."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = work_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer)
    return token_index(spark.read.orc(path))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_classes(read_table(spark, tables_dir, "documents"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``held_out``, ``score`` and ``predicted`` to documents."""
    field = fit_quality(docs, labels.where(~held_out()))
    return score_quality(docs, field).withColumns({
        "held_out": held_out(), "predicted": (F.col("score") >= MIN_QUALITY).cast("int"),
    })


def score_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from a model of its lines."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge_quality(docs, read_table(spark, tables_dir, "labels")).select("doc_id", "held_out", "score", "predicted")


def score_document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_severity(docs, read_table(spark, tables_dir, "labels"))
    return score_severity(docs, model).select("doc_id", "severity", "toxic_probability", "toxic")


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def flag_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The filters A to E that each document fails, with its source and labels.

    Documents without labels have null ones; of several labels for one id,
    1 wins.
    """
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    flags = [failed.alias(letter) for letter, failed in text_failures(F.col("text")).items()]
    flagged = docs.select("doc_id", F.col("source").alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), *flags)
    return with_copy_failure(flagged).join(known, "doc_id", "left")


def audit_document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, in all of their orders."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return audit_filters(flag_failures(docs, labels), "ABCDE")


def align_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return align_tokens(read_table(spark, tables_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])
