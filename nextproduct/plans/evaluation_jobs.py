"""Evaluation jobs of the trained matrix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from nextproduct.operators import drift as D
from nextproduct.operators import evaluation as E
from nextproduct.operators.features import label_input
from nextproduct.operators.propensity import training_set
from nextproduct.plans.extract_jobs import clean_subscriptions
from nextproduct.plans.feature_jobs import LABEL_MONTHS, LABEL_START
from nextproduct.plans.history_jobs import histories
from nextproduct.plans.training_jobs import matrix_wide
from nextproduct.session import materialize
from nextproduct.sources.tables import read_table

BACKTEST_MONTHS = [dt.date(2017, m, 1) for m in range(1, 10)]


def holdout_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level: customers whose last kept purchase is held out, matched keys, and top-5 hits."""
    return E.holdout_hit_rate(materialize(histories(spark, tables_dir)))


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nine monthly rounds (2017-01..2017-09): evaluated customers, matched keys and top-5 hits."""
    clean = materialize(clean_subscriptions(spark, tables_dir))
    return E.walk_forward_backtest(clean, BACKTEST_MONTHS)


def recommender_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who bought one of five offers after the cutoff, for each of four recommenders."""
    clean = materialize(clean_subscriptions(spark, tables_dir))
    purchases = label_input(clean)
    year, month = divmod(LABEL_START.year * 12 + LABEL_START.month - 1 - LABEL_MONTHS, 12)
    return E.compare_recommenders(
        clean,
        training_set(purchases, LABEL_START, LABEL_MONTHS),
        training_set(purchases, dt.date(year, month + 1, 1), LABEL_MONTHS),
        LABEL_START,
    )


def matrix_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newly trained matrix against the stored one, prefix by prefix."""
    return D.matrix_drift(matrix_wide(spark, tables_dir), read_table(spark, tables_dir, "stored_matrix"))
