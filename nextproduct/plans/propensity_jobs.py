"""Propensity jobs: the training table and the score of every customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextproduct.operators import propensity as P
from nextproduct.plans.feature_jobs import LABEL_MONTHS, LABEL_START, label_input

PROPENSITY_TRAINING_SET_SQL = """
WITH p AS (
    SELECT customer_id, product, CAST(install_month AS DATE) AS m FROM label_input
    WHERE product IS NOT NULL AND install_month IS NOT NULL AND install_month < DATE '2017-10-01'
), c AS (
    SELECT customer_id, product,
        count(*) FILTER (WHERE m < DATE '2017-07-01') AS purchases_before,
        count(*) FILTER (WHERE m < DATE '2017-07-01' AND m >= DATE '2016-07-01') AS purchases_12m,
        CAST((2017 - year(max(m) FILTER (WHERE m < DATE '2017-07-01'))) * 12 + 7
            - month(max(m) FILTER (WHERE m < DATE '2017-07-01')) AS INTEGER) AS months_since_last,
        count(*) FILTER (WHERE m >= DATE '2017-07-01') AS bought
    FROM p GROUP BY customer_id, product
)
SELECT * FROM c WHERE customer_id IN (SELECT customer_id FROM c WHERE purchases_before > 0)
"""


def propensity_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each customer bought before July 2017 and in the three months from then on."""
    return P.training_set(label_input(spark, tables_dir), LABEL_START, LABEL_MONTHS)


def next_product_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's chance of buying each product from July to September 2017."""
    return P.score_propensity(propensity_training_set(spark, tables_dir))


def propensity_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC and F1 of the propensity forests per product and fold, to judge them before use."""
    return P.evaluate_propensity(propensity_training_set(spark, tables_dir))
