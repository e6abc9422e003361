"""Runnable jobs: each takes a session and a folder of input tables.

Every job reads the Parquet tables it needs from ``tables_dir`` and returns
its result as a lazy DataFrame; jobs that also write tables put them under
the session's checkpoint folder. The ``*_sql`` modules beside the job modules
state the same results as SQL over the input tables (registered as views
under their table names), so the jobs can be checked against another engine.
"""
