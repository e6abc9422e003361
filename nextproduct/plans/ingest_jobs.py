"""Ingest jobs: raw extract lines to a staging table, and the current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextproduct.session import work_dir
from nextproduct.sources import staging as G
from nextproduct.sources.extract import parse_extract_lines, parse_lines
from nextproduct.sources.tables import read_table


def extract_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw extract lines table."""
    return read_table(spark, tables_dir, "extract_lines")


def ingest_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all lines once into a table of accepted and rejected ones; return those accepted."""
    parsed = f"{work_dir(spark, 'ingest_extract')}/parsed"
    G.write_file_partition(parse_lines(extract_lines(spark, tables_dir)), parsed)
    return G.read_staging(spark, parsed)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines the reader skips, with the reason and their field count."""
    _, rejects = parse_extract_lines(extract_lines(spark, tables_dir))
    return rejects


def ingest_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File-by-file ingest that is stopped after its first file and resumed.

    The second run skips the finished file and ingests the rest; the staging
    table equals one uninterrupted ingest.
    """
    root = work_dir(spark, "ingest_restart")
    lines = extract_lines(spark, tables_dir)
    paths = (f"{root}/parsed", f"{root}/done")
    G.ingest_by_file(lines, *paths, max_files=1)
    G.ingest_by_file(lines, *paths)
    return G.read_staging(spark, paths[0])


def upsert_current_subscriptions(spark: SparkSession, tables_dir: str, files_per_merge: int = 8) -> DataFrame:
    """Merge the extract into the current-state table in batches of files.

    The newest batch is then merged a second time, which leaves the table as
    it was: the job is safe to re-run on files it has already seen.
    """
    root = work_dir(spark, "upsert_current_subscriptions")
    rows = read_table(spark, tables_dir, "subscription_rows")
    G.upsert_files(rows, root, files_per_merge)
    files = sorted(r["source_file"] for r in rows.select("source_file").distinct().collect())
    again = rows.where(rows.source_file.isin(files[-files_per_merge:]))
    G.upsert_files(again, root, files_per_merge)
    return G.read_current(spark, root)
