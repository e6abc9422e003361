"""Cleaning of the subscription extract.

The extract holds one row per line of a delivered file. A subscription comes
again in later lines when its state changed, so the newest state is the last
row in source order (file name, then line number). Cleaning keeps, for every
subscription, the last row that is active and paying, then drops retired
products. The order of the steps matters: the status filter runs before the
deduplication, so a later cancelled line does not hide an earlier active one,
and exclusions run after it, so an excluded last state removes the
subscription.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextproduct.config import DATE_COLUMNS, DEFAULT_CONFIG, RecommenderConfig
from nextproduct.functions import text as T
from nextproduct.functions.calendar import parse_date

SOURCE_ORDER = ("source_file", "line_no")


def distinct_lines(df: DataFrame) -> DataFrame:
    """Count each extract line once: copies share source_file and line_no."""
    return df.dropDuplicates(list(SOURCE_ORDER))


def normalize_status(df: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add status_class: 'ativo' for the active status texts, else 'inativo'."""
    return df.withColumn("status_class", T.status_class("status", config.active_statuses))


def parse_prices(df: DataFrame, column: str = "monthly_price", out: str = "price") -> DataFrame:
    """Add the decimal-comma price text of ``column`` as a double ``out``."""
    return df.withColumn(out, T.parse_price(column))


def active_paying(df: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG, price: str = "price") -> DataFrame:
    """Keep rows with an active status and a price above zero (NaN is not above zero)."""
    p = F.col(price)
    return df.where(T.is_active_status("status", config.active_statuses) & (p > 0) & ~F.isnan(p))


def parse_dates(df: DataFrame, columns=DATE_COLUMNS, fmt: str = DEFAULT_CONFIG.date_format) -> DataFrame:
    """Replace date texts by timestamps; text that is not a real day is null."""
    return df.withColumns({c: parse_date(c, fmt) for c in columns})


def keep_last(df: DataFrame, keys=("subscription_id",), order=SOURCE_ORDER) -> DataFrame:
    """Keep the row that comes last in ``order`` for every key; null keys form one group.

    Planned as a top-1-per-group window, so each map task already cuts every
    key to one row before the shuffle; a hot key costs no more than a cold one.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") == 1).drop("_pos")


def exclude_products(df: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drop retired products; rows with a null product stay."""
    return df.where(~T.is_excluded_product("product", config.excluded_products))


def alias_products(df: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rewrite the known product spelling variants to their canonical names."""
    return df.withColumn("product", T.alias_product("product", config.product_aliases))


def skip_long_rows(df: DataFrame) -> DataFrame:
    """Drop rows read from lines with more fields than the header."""
    return df.where(F.col("spare_field").isNull())


CLEAN_COLUMNS = (
    "subscription_id", "customer_id", "product", "monthly_price", *DATE_COLUMNS,
    "billing_period", "source_file", "line_no",
)


def clean_subscriptions(rows: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """One active, paying, in-scope row per subscription: its last state in file order.

    ``rows`` has the extract columns as text plus source_file and line_no.
    Exact copies of a line need no separate pass: they tie in source order and
    the deduplication keeps one of them.
    """
    eligible = (
        skip_long_rows(rows)
        .withColumn("monthly_price", T.parse_price("monthly_price"))
        .where(T.is_active_status("status", config.active_statuses) & T.is_paying("monthly_price"))
        .select(*[c for c in CLEAN_COLUMNS])
    )
    latest = keep_last(eligible, ("subscription_id",))
    return parse_dates(exclude_products(latest, config), DATE_COLUMNS, config.date_format)
