"""Jobs over the subscription extract rows: cleaning rules and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextproduct.config import DATE_COLUMNS, DEFAULT_CONFIG
from nextproduct.functions import text as T
from nextproduct.functions.calendar import month_diff as months_between_calendar
from nextproduct.functions.calendar import parse_date
from nextproduct.operators import cleaning as C
from nextproduct.sources.tables import read_table

KEY = ["source_file", "line_no"]


def subscription_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract rows table."""
    return read_table(spark, tables_dir, "subscription_rows")


def _columns(spark, tables_dir, *columns) -> DataFrame:
    """Extract rows with the given columns; copies of a line still repeat."""
    return subscription_rows(spark, tables_dir).select(*KEY, *columns)


def _lines(spark, tables_dir, *columns) -> DataFrame:
    """Extract rows with the given columns, each line once.

    Jobs that filter lines deduplicate after the filter instead: copies of a
    line are identical, so the result is the same and only kept lines are
    shuffled.
    """
    return C.distinct_lines(_columns(spark, tables_dir, *columns))


def clean_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned subscription table: one active, paying, in-scope row each."""
    return C.clean_subscriptions(subscription_rows(spark, tables_dir), DEFAULT_CONFIG)


def normalize_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract line with its status class, 'ativo' or 'inativo'."""
    return C.normalize_status(_lines(spark, tables_dir, "status"))


def parse_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract line with its price text read as a number (null when not a plain number)."""
    return C.parse_prices(_lines(spark, tables_dir, "monthly_price"))


def active_paying(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines that are active and pay a price above zero."""
    rows = _columns(spark, tables_dir, "customer_id", "subscription_id", "product", "status", "monthly_price")
    kept = C.active_paying(C.parse_prices(rows)).select(*KEY, "customer_id", "subscription_id", "product", "price")
    return C.distinct_lines(kept)


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract line with its five date texts as timestamps (null when not a real day)."""
    return C.parse_dates(_lines(spark, tables_dir, *DATE_COLUMNS))


def keep_last_subscription(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position of the last line of every subscription, null ids forming one group."""
    rows = subscription_rows(spark, tables_dir).select("subscription_id", *KEY)
    return C.keep_last(rows, ("subscription_id",))


def exclude_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines whose product is not a retired one (null products kept)."""
    return C.distinct_lines(C.exclude_products(_columns(spark, tables_dir, "product")))


def alias_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every extract line with the known product spelling variant rewritten."""
    return C.alias_products(_lines(spark, tables_dir, "product"))


def skip_long_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines that had no field beyond the header."""
    kept = C.skip_long_rows(_columns(spark, tables_dir, "subscription_id", "spare_field"))
    return C.distinct_lines(kept.select(*KEY, "subscription_id"))


def month_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months from install to deactivation, for lines where both dates parse."""
    rows = C.parse_dates(_columns(spark, tables_dir, "installed_at", "deactivated_at"), ("installed_at", "deactivated_at"))
    kept = rows.where(F.col("installed_at").isNotNull() & F.col("deactivated_at").isNotNull())
    return C.distinct_lines(kept.select(*KEY, months_between_calendar("deactivated_at", "installed_at").alias("months")))


def late_arrivals(spark: SparkSession, tables_dir: str, tolerance_days: int = 7) -> DataFrame:
    """Rows installed more than ``tolerance_days`` before their file's extraction.

    The first extraction day is the initial full load, so it is never late.
    """
    rows = _columns(spark, tables_dir, "subscription_id", "installed_at", "extracted_at")
    first_day = subscription_rows(spark, tables_dir).agg(F.min(F.to_date("extracted_at"))).first()[0]
    day = F.to_date(parse_date("installed_at"))
    days_late = F.datediff(F.to_date("extracted_at"), day)
    late = rows.where(
        (F.to_date("extracted_at") > F.lit(first_day)) & day.isNotNull() & (days_late > tolerance_days)
    ).select(*KEY, "subscription_id", "installed_at", "extracted_at", days_late.cast("int").alias("days_late"))
    return C.distinct_lines(late)


QUALITY_ISSUES = (
    "repeated_line", "spare_field", "null_customer", "null_subscription", "inactive_status",
    "bad_price", "non_positive_price", "bad_install_date", "excluded_product", "null_product",
)


def extract_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows hit by each data problem the cleaning rules act on; zeros listed."""
    raw = subscription_rows(spark, tables_dir)
    copies = raw.groupBy(*KEY).agg(
        (F.count(F.lit(1)) - 1).alias("_extra"),
        *[F.first(c).alias(c) for c in
          ("spare_field", "customer_id", "subscription_id", "status", "monthly_price", "installed_at", "product")],
    )
    price = T.parse_price("monthly_price")
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) < F.lit(float("inf")))
    flags = {
        "repeated_line": F.col("_extra"),
        "spare_field": F.col("spare_field").isNotNull(),
        "null_customer": F.col("customer_id").isNull(),
        "null_subscription": F.col("subscription_id").isNull(),
        "inactive_status": ~T.is_active_status("status"),
        "bad_price": ~finite,
        "non_positive_price": finite & (price <= 0),
        "bad_install_date": parse_date("installed_at").isNull(),
        "excluded_product": T.is_excluded_product("product"),
        "null_product": F.col("product").isNull(),
    }
    sums = copies.agg(*[
        F.sum(v if k == "repeated_line" else v.cast("bigint")).alias(k) for k, v in flags.items()
    ])
    stacked = ", ".join(f"'{k}', coalesce({k}, 0L)" for k in QUALITY_ISSUES)
    return sums.selectExpr(f"stack({len(QUALITY_ISSUES)}, {stacked}) as (issue, rows)")
