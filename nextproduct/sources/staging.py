"""Restartable file-by-file ingest and the current-state subscription table.

Each extract file's parsed rows go to their own partition of the staging
table, written with dynamic partition overwrite, so re-running a file
replaces whatever an interrupted run left there. A file counts as done only
once its marker is written after its rows; a restart skips marked files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nextproduct.sources.extract import STAGING_SCHEMA, parse_lines, split_outcomes
from nextproduct.sources.paths import exists
from nextproduct.sources.runs import live_runs, merge_rows, read_merged


#: Jobs that one ingest is cut into; a stop loses the work of one of them at most.
JOBS = 8


def done_files(spark: SparkSession, done_path: str) -> set[str]:
    if not exists(spark, done_path):
        return set()
    return {r["source_file"] for r in spark.read.parquet(done_path).select("source_file").distinct().collect()}


def write_file_partition(df: DataFrame, path: str) -> None:
    """Replace the partitions of the files in ``df`` at ``path``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("source_file").parquet(path))


def ingest_by_file(
    lines: DataFrame, parsed_path: str, done_path: str,
    max_files: int | None = None, files_per_job: int | None = None,
) -> list[str]:
    """Ingest the files of ``lines`` in name order, skipping finished ones.

    Files go ``files_per_job`` at a time into one Spark job, by default so many
    that there are at most ``JOBS`` jobs, since each job looks through all lines
    for its files; they are marked
    done only after their rows are written, so a stop inside a job leaves
    unmarked files whose partial partitions the next run replaces. Accepted
    and rejected lines go to one table, so lines are parsed once. Stops
    after ``max_files`` new files when given. Returns the files ingested by
    this call.
    """
    spark = lines.sparkSession
    files = sorted(r["source_file"] for r in lines.select("source_file").distinct().collect())
    finished = done_files(spark, done_path)
    todo = [f for f in files if f not in finished]
    if max_files is not None:
        todo = todo[:max_files]
    if files_per_job is None:
        files_per_job = max(1, -(-len(todo) // JOBS))
    for start in range(0, len(todo), files_per_job):
        group = todo[start:start + files_per_job]
        write_file_partition(parse_lines(lines.where(F.col("source_file").isin(group))), parsed_path)
        spark.createDataFrame([(g,) for g in group], "source_file string").write.mode("append").parquet(done_path)
    return todo


def _read_parsed(spark: SparkSession, parsed_path: str) -> DataFrame:
    schema = StructType(list(STAGING_SCHEMA.fields)).add("reason", "string").add("fields", "integer")
    return spark.read.schema(schema).parquet(parsed_path)


def read_staging(spark: SparkSession, parsed_path: str) -> DataFrame:
    """The accepted lines of a parsed table."""
    return split_outcomes(_read_parsed(spark, parsed_path))[0]


def read_rejects(spark: SparkSession, parsed_path: str) -> DataFrame:
    """The rejected lines of a parsed table."""
    return split_outcomes(_read_parsed(spark, parsed_path))[1]


CURRENT_COLUMNS = (
    "subscription_id", "customer_id", "product", "status", "monthly_price", "installed_at",
    "billing_period", "source_file", "line_no", "extracted_at",
)


def upsert_files(rows: DataFrame, table_root: str, files_per_merge: int = 1) -> None:
    """Merge extract rows into the current-state table of ``table_root``, files in name order.

    Each merge takes ``files_per_merge`` files; rows with a null
    subscription_id go to ``table_root/set_aside``. :func:`read_current` reads
    the table.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col("spare_field").isNull())
    files = sorted(r["source_file"] for r in rows.select("source_file").distinct().collect())
    write_file_partition(rows.where(F.col("subscription_id").isNull()), f"{table_root}/set_aside")
    keyed = rows.where(F.col("subscription_id").isNotNull()).select(*CURRENT_COLUMNS)
    number = max((last for _, last in live_runs(spark, f"{table_root}/current")), default=-1) + 1
    for k, start in enumerate(range(0, len(files), files_per_merge), number):
        merge_rows(keyed.where(F.col("source_file").isin(files[start:start + files_per_merge])), f"{table_root}/current", k)
    if not files and not number:
        merge_rows(keyed, f"{table_root}/current", 0)


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest line of every subscription merged so far."""
    return read_merged(spark, f"{table_root}/current").select(*CURRENT_COLUMNS)
