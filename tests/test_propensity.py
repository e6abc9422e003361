"""The propensity training table and its forests, on made-up purchases."""

import datetime as dt
from nextproduct.plans import feature_jobs, propensity_jobs
from tests.compare import diff, duckdb_over


def test_training_set_matches_statement(spark, small_dir):
    con = duckdb_over(small_dir)
    labelled = feature_jobs.label_input(spark, small_dir).toPandas()
    con.register("label_input", labelled)
    assert diff(propensity_jobs.propensity_training_set(spark, small_dir), con, propensity_jobs.PROPENSITY_TRAINING_SET_SQL) is None
