"""The life of subscriptions: how revenue moved, how long products are kept, who is about to leave."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextproduct.config import DEFAULT_CONFIG, RecommenderConfig
from nextproduct.functions import text as T
from nextproduct.functions.calendar import billing_months, month_diff
from nextproduct.operators.cleaning import SOURCE_ORDER, alias_products, keep_last, parse_dates, skip_long_rows
from nextproduct.operators.joins import frequent_values, join_copied, join_large
from nextproduct.session import materialize

#: Earlier days on which the churn model looks at the subscriptions that ran
#: then, in windows before the cutoff, and the rows it is fitted on at most.
CHURN_SNAPSHOTS = 4
MAX_CHURN_ROWS = 200_000
CHURN_TREES = 40
CHURN_DEPTH = 6
CHURN_FEATURES = (
    "age", "to_renewal", "billing_months", "product_rate", "product_running",
    "customer_running", "customer_ended", "customer_ended_lately", "period_rate",
)


def last_states(rows: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """The last extract row of every subscription, whatever its status, with dates and canonical products."""
    known = skip_long_rows(rows).where("subscription_id IS NOT NULL").select(
        "subscription_id", "customer_id", "product", "installed_at", "deactivated_at", "billing_period", "extracted_at", *SOURCE_ORDER
    )
    return parse_dates(alias_products(keep_last(known), config), ("installed_at", "deactivated_at"), config.date_format)


def revenue_movements(rows: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """How monthly revenue moved: ``day``, ``kind``, ``movements`` and ``amount``.

    Each row of a subscription is compared with the one before in source order.
    A subscription pays its price while it is active, else nothing: it can be
    new, returned, raised, lowered or lost. Active rows without a readable price
    are passed over. Copies of a line stand next to each other and move nothing.
    Amounts are added as decimals, so their order does not matter.
    """
    price = T.parse_price("monthly_price")
    active = T.is_active_status("status", config.active_statuses)
    paid = (
        skip_long_rows(rows).where("subscription_id IS NOT NULL").where(~(active & price.isNull()))
        .select("subscription_id", *SOURCE_ORDER, F.to_date("extracted_at").alias("day"), F.when(active & (price > 0), price).otherwise(0.0).alias("now"))
    )
    in_order = Window.partitionBy("subscription_id").orderBy(*SOURCE_ORDER)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    moved = paid.select(
        "day", "now", F.coalesce(F.lag("now").over(in_order), F.lit(0.0)).alias("before"),
        F.coalesce(F.max("now").over(earlier), F.lit(0.0)).alias("most"),
    ).where("now != before")
    kind = (
        F.when(F.col("most") == 0, "new").when(F.col("before") == 0, "returned").when(F.col("now") == 0, "lost")
        .when(F.col("now") > F.col("before"), "raised").otherwise("lowered")
    )
    return moved.groupBy("day", kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("movements"), F.sum((F.col("now") - F.col("before")).cast("decimal(28,6)")).cast("double").alias("amount")
    )


def product_retention(states: DataFrame) -> DataFrame:
    """Share of each product's subscriptions still running after each month of life.

    ``states`` is what :func:`last_states` returns. Subscriptions that still
    run leave the count at their age in the latest extract's month, so young ones
    do not pass for lost (the Kaplan-Meier estimate). Returns ``product``,
    ``month`` without gaps, ``at_risk``, ``lost`` and ``kept``.
    """
    end = F.lit(states.agg(F.max("extracted_at")).first()[0]).cast("timestamp_ntz")
    lost = F.col("deactivated_at").isNotNull() & (month_diff("deactivated_at", end) <= 0)
    lives = states.where("product IS NOT NULL AND installed_at IS NOT NULL").where(month_diff("installed_at", end) <= 0).where(
        F.col("deactivated_at").isNull() | (month_diff("deactivated_at", "installed_at") >= 0)
    ).select("product", lost.alias("lost"), month_diff(F.when(lost, F.col("deactivated_at")).otherwise(end), "installed_at").alias("month"))
    ended = lives.groupBy("product", "month").agg(F.count(F.lit(1)).alias("n"), F.count_if("lost").alias("lost"))
    months = ended.groupBy("product").agg(F.max("month").alias("last")).select("product", F.explode(F.sequence(F.lit(0), "last")).alias("month"))
    by_month = Window.partitionBy("product").orderBy("month")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return (
        months.join(ended, ["product", "month"], "left")
        .select("product", "month", F.sum(zero("n")).over(by_month.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"), zero("lost").alias("lost"))
        .withColumn("kept", F.product(1 - F.col("lost") / F.col("at_risk")).over(by_month.rowsBetween(Window.unboundedPreceding, 0)))
    )


def running_at(states: DataFrame, at: dt.date, months: int, config: RecommenderConfig = DEFAULT_CONFIG, large_customers=()) -> DataFrame:
    """The subscriptions running on a day, with features known that day and whether they ended in the ``months`` after it.

    The features are the age, the months to the next renewal, and how many
    subscriptions of the same product, customer and billing period ran and
    ended before the day. No later date enters them. ``large_customers`` hold so
    many subscriptions that one task should not take all of them.
    """
    day = F.lit(at).cast("timestamp_ntz")
    since = lambda n: F.add_months(F.lit(at), n).cast("timestamp_ntz")
    period = billing_months("billing_period", config.billing_months)
    known = states.where(F.col("installed_at") < day).withColumns({
        "running": F.col("deactivated_at").isNull() | (F.col("deactivated_at") >= day),
        "lately": F.coalesce((F.col("deactivated_at") < day) & (F.col("deactivated_at") >= since(-12)), F.lit(False)),
        "billing_months": period, "age": month_diff(day, "installed_at"),
    })
    rate = F.count_if("lately") / (F.count_if("lately") + F.count_if("running") + 20.0)
    by_product = known.groupBy("product").agg(rate.alias("product_rate"), F.count_if("running").alias("product_running"))
    by_period = known.groupBy("billing_months").agg(rate.alias("period_rate"))
    by_customer = known.groupBy("customer_id").agg(
        F.count_if("running").alias("customer_running"), F.count_if(~F.col("running")).alias("customer_ended"), F.count_if("lately").alias("customer_ended_lately")
    )
    found = known.where("running")
    for key, stats in (("product", by_product), ("billing_months", by_period)):
        found = join_copied(found, stats, [key], "subscription_id", "left")
    found = join_large(found, by_customer, "customer_id", "subscription_id", large_customers)
    churned = F.coalesce((F.col("deactivated_at") >= day) & (F.col("deactivated_at") < since(months)), F.lit(False))
    numbers = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in CHURN_FEATURES if c != "to_renewal"}
    numbers["to_renewal"] = F.pmod(-F.col("age"), F.col("billing_months")).cast("double")
    return found.select("subscription_id", "customer_id", churned.alias("churned"), array_to_vector(F.array(*[numbers[c] for c in CHURN_FEATURES])).alias("features"))


def churn_scores(states: DataFrame, cutoff: dt.date, months: int = 3, max_rows: int = MAX_CHURN_ROWS, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each running subscription's chance of ending in the ``months`` from ``cutoff`` on.

    A random forest learns from the subscriptions that ran on earlier days and
    from what became of them before the cutoff. Returns ``subscription_id``,
    ``customer_id``, ``chance`` and ``churned``, what really happened.
    """
    states = materialize(states)
    large = frequent_values(states, "customer_id")
    past = reduce(DataFrame.unionByName, [running_at(states, _months_before(cutoff, months * k), months, config, large) for k in range(1, CHURN_SNAPSHOTS + 1)])
    sample = materialize(past.orderBy(F.xxhash64("subscription_id", "features"), "subscription_id").limit(max_rows).select("features", F.col("churned").cast("double").alias("label")))
    n, ended = sample.agg(F.count(F.lit(1)), F.sum("label")).first()
    now = running_at(states, cutoff, months, config, large)
    if not ended or ended == n:
        return now.select("subscription_id", "customer_id", F.lit(float(bool(ended))).alias("chance"), "churned")
    # Trees of means: class trees would merge all leaves in which most stay.
    forest = RandomForestRegressor(numTrees=CHURN_TREES, maxDepth=CHURN_DEPTH, minInstancesPerNode=50, predictionCol="chance", seed=7).fit(sample)
    return forest.transform(now).select("subscription_id", "customer_id", "chance", "churned")


def _months_before(day: dt.date, months: int) -> dt.date:
    """The first day of the month that lies ``months`` before that of ``day``."""
    count = day.year * 12 + day.month - 1 - months
    return dt.date(count // 12, count % 12 + 1, 1)
