"""Feature and label jobs over cleaned subscriptions.

Labels count each customer's purchases of each product in a forward window of
whole install months. Price bands place a price among exact percentile cuts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextproduct.config import DEFAULT_CONFIG, RecommenderConfig
from nextproduct.functions.bands import band_of
from nextproduct.functions.calendar import billing_months, month_start, shift_months
from nextproduct.functions.text import alias_product
from nextproduct.operators.joins import join_copied
from nextproduct.session import materialize


def with_billing_months(clean: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    return clean.withColumn("billing_months", billing_months("billing_period", config.billing_months))


def with_month_offset(df: DataFrame, column: str, months: int, out: str) -> DataFrame:
    return df.withColumn(out, shift_months(column, months))


def label_input(clean: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customer, canonical product and install month of every cleaned purchase."""
    return clean.where(F.col("customer_id").isNotNull()).select(
        "subscription_id", "customer_id",
        alias_product("product", config.product_aliases).alias("product"),
        month_start("installed_at").alias("install_month"),
    )


def month_window(labelled: DataFrame, start: dt.date, months: int) -> DataFrame:
    """Rows whose install month lies in [start, start + months)."""
    end = F.add_months(F.lit(start), months)
    return labelled.where((F.col("install_month") >= F.lit(start)) & (F.col("install_month") < end))


def label_products(window: DataFrame) -> DataFrame:
    """Products bought in the window and how many distinct customers bought each."""
    return window.where(F.col("product").isNotNull()).groupBy("product").agg(
        F.countDistinct("customer_id").alias("buyers")
    )


def purchase_labels(clean: DataFrame, start: dt.date, months: int, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """Purchases per customer and product in the window: counts, not flags."""
    window = month_window(label_input(clean, config), start, months)
    return window.where(F.col("product").isNotNull()).groupBy("customer_id", "product").agg(
        F.count(F.lit(1)).alias("purchases")
    )


def purchase_labels_wide(labels: DataFrame, products: DataFrame) -> DataFrame:
    """One row per labelled customer with a count for every label product.

    ``products`` has the label products in a column ``product``; every one of
    them is a key, with 0 where the customer did not buy it.
    """
    keys = products.agg(F.array_sort(F.collect_set("product")).alias("_keys")).withColumn("_all", F.lit(1))
    per_customer = labels.groupBy("customer_id").agg(F.collect_list(F.struct("product", "purchases")).alias("_bought"))
    missing = F.transform(
        F.array_except("_keys", F.transform("_bought", lambda b: b["product"])),
        lambda k: F.struct(k.alias("product"), F.lit(0).cast("bigint").alias("purchases")),
    )
    return join_copied(per_customer.withColumn("_all", F.lit(1)), keys, ["_all"], "customer_id").select(
        "customer_id", F.map_from_entries(F.array_sort(F.concat("_bought", missing))).alias("bought")
    )


def purchase_label_columns(labels: DataFrame, products: list[str], prefix: str = "bought_") -> DataFrame:
    """Purchase labels pivoted to one ``<prefix><product>`` count column per product.

    The pivot values are passed in, so the columns do not depend on the data;
    missing cells are 0. Spark resolves column names without regard to case,
    so products that differ only in case cannot each get a column; use
    :func:`purchase_labels_wide` (a map per customer) for such catalogues.
    """
    names = [f"{prefix}{p}" for p in products]
    if len({n.lower() for n in names}) < len(names):
        raise ValueError("label products differ only in case; use purchase_labels_wide")
    wide = labels.groupBy("customer_id").pivot("product", products).agg(F.sum("purchases"))
    positional = wide.toDF("customer_id", *[f"_p{i}" for i in range(len(products))])
    return positional.select(
        "customer_id",
        *[F.coalesce(F.col(f"_p{i}"), F.lit(0).cast("bigint")).alias(n) for i, n in enumerate(names)],
    )


def _placed_values(values: DataFrame, column: str, by=()) -> DataFrame:
    """The distinct values of each group, with ``_n``, their rows, and ``_start``, the rows before them.

    Values are range-partitioned in order. Each partition counts its own rows,
    and the totals of the partitions before it shift them, so no task holds
    all values of a column or of a group.
    """
    order = [*by, column]
    v = F.col(column)
    counted = values.where(v.isNotNull() & ~F.isnan(v)).groupBy(*order).agg(F.count(F.lit(1)).alias("_n"))
    placed = materialize(counted.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    shift = placed.groupBy("_part").agg(F.sum("_n").alias("_total")).select("_part", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_n").over(inside), F.lit(0))
    return placed.withColumn("_start", start).join(shift, "_part").select(*order, "_n", (F.col("_start") + F.col("_before")).alias("_start"))


def exact_cuts(values: DataFrame, column: str, percentiles, by=()) -> DataFrame:
    """``_cuts``, the exact, linearly interpolated percentiles of a column, for each group of ``by``."""
    placed = _placed_values(values, column, by)
    if by:
        placed = placed.join(placed.groupBy(*by).agg(F.min("_start").alias("_first"), F.sum("_n").alias("_rows")), list(by))
    else:
        placed = placed.withColumns({"_first": F.lit(0), "_rows": placed.agg(F.sum("_n")).scalar()})
    at = F.col("_start") - F.col("_first")
    wanted = [F.lit(p / 100.0) * (F.col("_rows") - 1) for p in percentiles]
    holding = lambda place: F.max(F.when((at <= place) & (place < at + F.col("_n")), F.col(column)))
    found = placed.groupBy(*by).agg(
        F.max("_rows").alias("_rows"),
        *[holding(F.floor(w)).alias(f"_low{i}") for i, w in enumerate(wanted)],
        *[holding(F.ceil(w)).alias(f"_high{i}") for i, w in enumerate(wanted)],
    )

    def cut(i, w):
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        return F.when(low == high, low).otherwise((F.ceil(w) - w) * low + (w - F.floor(w)) * high)

    return found.select(*by, F.array(*[cut(i, w) for i, w in enumerate(wanted)]).alias("_cuts"))


def percentile_curve(values: DataFrame, column: str, percentiles) -> DataFrame:
    """Exact, linearly interpolated cuts; one row per percentile, null when empty."""
    return exact_cuts(values, column, percentiles).select(
        F.posexplode(F.array(*[F.lit(int(p)) for p in percentiles])).alias("_i", "percentile"), "_cuts"
    ).select("percentile", F.get("_cuts", F.col("_i")).alias("cut"))


def percentile_curve_approx(values: DataFrame, column: str, percentiles, accuracy: int = 10_000) -> DataFrame:
    """Cuts with rank error about 1/accuracy of the count, from a mergeable sketch."""
    fractions = F.array(*[F.lit(p / 100.0) for p in percentiles])
    v = F.col(column)
    clean = values.where(v.isNotNull() & ~F.isnan(v))
    cuts = clean.agg(F.percentile_approx(v, fractions, accuracy).alias("_cuts"))
    return cuts.select(
        F.posexplode(F.array(*[F.lit(int(p)) for p in percentiles])).alias("_i", "percentile"), "_cuts"
    ).select("percentile", F.get("_cuts", F.col("_i")).alias("cut"))


def with_band(df: DataFrame, column: str, cuts: list, out: str = "band") -> DataFrame:
    """Band of ``column`` against a short list of cuts."""
    arr = F.array(*[F.lit(c).cast("double") for c in cuts]) if cuts else F.array().cast("array<double>")
    return df.withColumn(out, band_of(column, arr))


def bands_by_group(df: DataFrame, group: str, column: str, percentiles, out: str = "band") -> DataFrame:
    """Band each value against exact percentile cuts of its own group.

    Each distinct value of a group is banded once and joined back on both
    columns, so the rows of a large group spread over tasks by their values.
    Rows without a group or a value get no band.
    """
    cuts = exact_cuts(df, column, percentiles, (group,))
    banded = df.select(group, column).distinct().join(cuts, group).select(group, column, band_of(column, "_cuts").alias(out))
    return df.join(banded, [group, column], "left")


def tenure_months(clean: DataFrame, as_of_year: int | None, as_of_month: int | None) -> DataFrame:
    """Calendar months from install to the as-of month, days ignored; null without an as-of date."""
    if as_of_year is None:
        tenure = F.lit(None).cast("int")
    else:
        installed = F.year("installed_at") * 12 + F.month("installed_at")
        tenure = (F.lit(as_of_year * 12 + as_of_month) - installed).cast("int")
    return clean.select("subscription_id", "customer_id", tenure.alias("tenure"))
