"""Feature and label jobs: calendar columns, labels, price percentiles and bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextproduct.config import DEFAULT_CONFIG
from nextproduct.operators import approx as A
from nextproduct.operators import features as X
from nextproduct.operators import ranking as R
from nextproduct.operators import sequences as S
from nextproduct.plans.extract_jobs import clean_subscriptions
from nextproduct.plans.history_jobs import histories
from nextproduct.session import materialize

LABEL_START = dt.date(2017, 7, 1)
LABEL_MONTHS = 3
PRICE_PERCENTILES = (10, 25, 50, 75, 90)
PRODUCT_QUARTILES = (25, 50, 75)


def billing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned subscription's billing period in months."""
    clean = clean_subscriptions(spark, tables_dir)
    return X.with_billing_months(clean).select("subscription_id", "billing_period", "billing_months")


def month_offset(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Each cleaned subscription's first anniversary, twelve calendar months after install."""
    clean = clean_subscriptions(spark, tables_dir)
    return X.with_month_offset(clean, "installed_at", months, "anniversary").select(
        "subscription_id", "installed_at", "anniversary"
    )


def label_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer, canonical product and install month of every cleaned purchase with a customer."""
    return X.label_input(clean_subscriptions(spark, tables_dir))


def month_window(spark: SparkSession, tables_dir: str, start=LABEL_START, months=LABEL_MONTHS) -> DataFrame:
    """Label input rows installed in the window of whole months (default July to September 2017)."""
    return X.month_window(label_input(spark, tables_dir), start, months)


def label_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought in the label window and their distinct buyers."""
    return X.label_products(month_window(spark, tables_dir))


def purchase_labels(spark: SparkSession, tables_dir: str, start=LABEL_START, months=LABEL_MONTHS) -> DataFrame:
    """Purchases per customer and product in the label window."""
    return X.purchase_labels(clean_subscriptions(spark, tables_dir), start, months)


def purchase_labels_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per labelled customer with a count for every label product, zeros included."""
    labels = materialize(purchase_labels(spark, tables_dir))
    return X.purchase_labels_wide(labels, labels.select("product"))


def percentile_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact percentile cuts (10, 25, 50, 75, 90) of cleaned monthly prices."""
    return X.percentile_curve(clean_subscriptions(spark, tables_dir), "monthly_price", PRICE_PERCENTILES)


def percentile_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned subscription's price band against the percentile curve."""
    clean = materialize(clean_subscriptions(spark, tables_dir).select("subscription_id", "monthly_price"))
    cuts = [r["cut"] for r in X.percentile_curve(clean, "monthly_price", PRICE_PERCENTILES).orderBy("percentile").collect()]
    return X.with_band(clean, "monthly_price", cuts).select("subscription_id", "monthly_price", "band")


def price_bands_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned subscription's price band against its own product's quartiles."""
    clean = clean_subscriptions(spark, tables_dir).where(F.col("product").isNotNull())
    return X.bands_by_group(clean, "product", "monthly_price", PRODUCT_QUARTILES).select(
        "subscription_id", "product", "monthly_price", "band"
    )


def tenure_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned subscription's age in calendar months at the export date."""
    clean = materialize(clean_subscriptions(spark, tables_dir).select("subscription_id", "customer_id", "product", "installed_at"))
    as_of = S.as_of_date(S.first_purchases(clean, DEFAULT_CONFIG.history_slots))
    year, month = as_of.select(F.year("as_of_date"), F.month("as_of_date")).first()
    return X.tenure_months(clean, year, month)


def percentile_curve_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price percentile cuts from a mergeable sketch, rank error under 1% of the count."""
    return X.percentile_curve_approx(clean_subscriptions(spark, tables_dir), "monthly_price", PRICE_PERCENTILES)


def approx_product_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct customers per product, from HyperLogLog++ sketches."""
    return A.approx_product_reach(clean_subscriptions(spark, tables_dir))


def approx_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated counts of the frequent transitions, long tail pruned before the shuffle."""
    return A.approx_transition_counts(R.transition_key(histories(spark, tables_dir), DEFAULT_CONFIG))
