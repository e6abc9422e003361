"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized_rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df):
    return normalized_rows(df.collect())


def sql_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, normalized_rows(res.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5):
    """None when equal, else a short description of the first differences."""
    cols, expected = sql_rows(con, sql)
    got = spark_rows(spark_df)
    if list(spark_df.columns) != cols:
        return f"columns differ: spark {spark_df.columns} sql {cols}"
    if got == expected:
        return None
    gs, es = set(got), set(expected)
    only_spark = [r for r in got if r not in es][:limit]
    only_sql = [r for r in expected if r not in gs][:limit]
    return f"{len(got)} spark rows vs {len(expected)} sql rows; only spark {only_spark}; only sql {only_sql}"
