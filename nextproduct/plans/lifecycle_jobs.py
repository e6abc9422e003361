"""Jobs over the life of subscriptions and the product catalogue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from nextproduct.operators import catalogue as C
from nextproduct.operators import lifecycle as L
from nextproduct.operators.cleaning import distinct_lines
from nextproduct.plans.extract_jobs import KEY, subscription_rows
from nextproduct.plans.feature_jobs import label_input

CHURN_CUTOFF = dt.date(2017, 7, 1)


def revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, returned, raised, lowered and lost revenue of every delivery day."""
    return L.revenue_movements(subscription_rows(spark, tables_dir))


def product_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each product's subscriptions that outlive each month."""
    return L.product_retention(L.last_states(subscription_rows(spark, tables_dir)))


def churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that a subscription running on 1 July 2017 ends within three months."""
    return L.churn_scores(L.last_states(subscription_rows(spark, tables_dir)), CHURN_CUTOFF)


def unify_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product text with the name that its spellings should share."""
    return C.unify_products(distinct_lines(subscription_rows(spark, tables_dir).select(*KEY, "product").where("product IS NOT NULL")))


def product_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products often held together, with confidence and lift."""
    return C.product_bundles(label_input(spark, tables_dir))
