"""From raw documents to sharded training text.

Each stage takes the documents its predecessor kept and returns those that go
on. Between stages the documents are written as Parquet and read again, so a
lost executor never costs more than its current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextproduct.llm import jobs
from nextproduct.llm.common import stored
from nextproduct.llm.cube_mix import mix_sources
from nextproduct.llm.decontaminate import judge_contamination
from nextproduct.llm.order_minhash import near_classes
from nextproduct.llm.slots import assign_shards
from nextproduct.sources.tables import read_table


def _beside(docs: DataFrame) -> DataFrame:
    """The columns an operator reads, and the whole row as ``_row``, so that no column of it is replaced."""
    return docs.select(F.struct("*").alias("_row"), "doc_id", "text")


def _with_key(docs: DataFrame, stage: str) -> DataFrame:
    """Number the rows in ``_key``, written once: ids can be missing or repeated."""
    return stored(docs.withColumn("_key", F.monotonically_increasing_id()), stage)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines look bad.

    Null and empty texts are judged as one empty line. Rows that repeat, or
    share an id, are judged one by one, and every column is kept as it is.
    """
    judged = jobs.judge_quality(_beside(docs), read_table(spark, sf_dir, "labels"))
    return judged.where("predicted = 1").select("_row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near copies.

    Texts without words are copies of each other. Rows are told apart by their
    place, so of repeated rows one stays, with or without an id, and different
    texts that share an id do not touch each other.
    """
    keyed = _with_key(docs, "near_rows")
    classes = near_classes(keyed.select(F.col("_key").alias("doc_id"), "text"))
    dropped = classes.where("NOT kept").select(F.col("doc_id").alias("_key"))
    return keyed.join(dropped, "_key", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages.

    Null and empty texts hold none and stay. Every row is judged on its own.
    """
    judged = judge_contamination(_beside(docs), read_table(spark, sf_dir, "benchmark"))
    return judged.where("NOT contaminated").select("_row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A null source is a source of its own. Rows without an id, or with a
    repeated one, are chosen one by one; null texts count as no words.
    """
    keyed = _with_key(docs, "mix_rows")
    copies = mix_sources(keyed, row_key="_key").where("copies > 0").select("_key", F.col("copies").alias("_copies"))
    return keyed.join(copies, "_key").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of every document and its place there.

    Every row gets a place, whatever its id. Columns that already have the
    names of the new ones are replaced.
    """
    return assign_shards(docs, jobs.N_SHARDS, jobs.slot_maps(spark, "pipeline"))


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
