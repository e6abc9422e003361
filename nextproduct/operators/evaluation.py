"""Offline evaluation of the matrix: held-out purchases and walk-forward rounds."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextproduct.config import DEFAULT_CONFIG, RecommenderConfig
from nextproduct.operators.neighbours import predict_next
from nextproduct.operators.propensity import score_propensity
from nextproduct.operators.ranking import top_products, transition_counts, transition_key
from nextproduct.operators.sequences import build_histories, dated_histories, first_purchases
from nextproduct.operators.serving import join_on_prefix, servable
from nextproduct.session import materialize


def _count_hits(evaluated: DataFrame, top: DataFrame, group: str, by=()) -> DataFrame:
    """Per ``group``: customers evaluated, those whose prefix is a key, and those whose target is in its ``top``.

    Customers are counted by prefix and target before the lookup, so a prefix
    that many of them share meets the matrix in a few rows.
    """
    asked = evaluated.groupBy(*{group, *by, "prefix", "target"}).agg(F.count(F.lit(1)).alias("_n"))
    found = asked.join(servable(top).select(*by, "prefix", "top"), [*by, "prefix"], "left")
    total = lambda condition: F.sum(F.when(condition, F.col("_n")).otherwise(0))
    return found.groupBy(group).agg(
        F.sum("_n").alias("evaluated"),
        total(F.col("top").isNotNull()).alias("matched"),
        total(F.array_contains("top", F.col("target"))).alias("hits"),
    )


def holdout_hit_rate(histories: DataFrame, k: int = 5, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hold out each customer's last kept purchase, train without it, check the top k."""
    split = histories.where(F.size("history") >= 2).select(
        "customer_id",
        F.slice("history", 1, F.size("history") - 1).alias("history"),
        F.element_at("history", -1).alias("target"),
    )
    counts = transition_counts(transition_key(split.select("customer_id", "history"), config))
    evaluated = split.where(F.col("target").isNotNull()).select(
        "customer_id", "target",
        (F.size("history") + 1).cast("int").alias("level"),
        F.array_compact(F.slice("history", 1, config.serving_prefix)).alias("prefix"),
    )
    return _count_hits(evaluated, top_products(materialize(counts), k), "level")


def walk_forward_backtest(clean: DataFrame, months: list[dt.date], k: int = 5, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly rounds: train on purchases before each month, test on that month.

    Purchases are in the order of their install dates, so what a customer had
    bought before a month is the beginning of one history. Histories are thus
    built once. Transitions are counted once, by the first round that knows of
    them, and only these counts are copied to the later rounds.
    """
    spark = clean.sparkSession
    starts = F.array(*[F.lit(m).cast("timestamp_ntz") for m in sorted(months)])
    by = ("round",)
    hist = materialize(dated_histories(first_purchases(clean, config.history_slots), config))
    known = transition_key(hist, config, ("installed",)).withColumn("first", F.get("installed", F.col("level") - 1))
    since = known.withColumn("round", F.get(F.filter(starts, lambda m: F.col("first") < m), F.lit(0))).where("round IS NOT NULL")
    counts = (
        transition_counts(since, by)
        .withColumn("round", F.explode(F.filter(starts, lambda m: m >= F.col("round"))))
        .groupBy("round", "level", "prefix", "next_product").agg(F.sum("n").alias("n"))
    )
    # The purchase after those before the month is the next one, if it falls in the month.
    had = F.size(F.filter("installed", lambda d: d < F.col("round")))
    evaluated = (
        hist.withColumn("round", F.explode(starts)).withColumn("had", had)
        .where(F.col("had").between(1, config.serving_prefix))
        .where(F.trunc(F.get("installed", F.col("had")), "month").cast("timestamp_ntz") == F.col("round"))
        .select("round", F.array_compact(F.slice("history", F.lit(1), F.col("had"))).alias("prefix"), F.get("history", F.col("had")).alias("target"))
        .where("target IS NOT NULL")
    )
    per_round = _count_hits(evaluated, top_products(materialize(counts), k, by), "round", by)
    rounds = spark.range(1).select(F.explode(starts).alias("round"))
    zero = F.lit(0).cast("bigint")
    return rounds.join(per_round, "round", "left").select(
        F.col("round").cast("date").alias("month"),
        F.coalesce("evaluated", zero).alias("evaluated"),
        F.coalesce("matched", zero).alias("matched"),
        F.coalesce("hits", zero).alias("hits"),
    )


def compare_offers(bought: DataFrame, offers: dict[str, DataFrame]) -> DataFrame:
    """How many customers each method made an offer, and how many bought from it.

    ``bought`` has ``customer_id`` and ``bought``, the products of the test
    window. Each method's table has ``customer_id`` and ``offers``, an array.
    Returns ``method``, ``evaluated``, ``offered`` and ``hits``.
    """
    def judged(method: str, made: DataFrame) -> DataFrame:
        hit = F.arrays_overlap("offers", "bought")
        return bought.join(made, "customer_id", "left").agg(
            F.lit(method).alias("method"), F.count(F.lit(1)).alias("evaluated"),
            F.count_if(F.size("offers") > 0).alias("offered"), F.count_if(hit).alias("hits"),
        )

    return reduce(DataFrame.unionByName, [judged(m, df) for m, df in offers.items()])


def compare_recommenders(
    clean: DataFrame, training: DataFrame, earlier_training: DataFrame, cutoff: dt.date, k: int = 5, config: RecommenderConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Offer customers up to ``k`` products by four methods, and count who bought one after the cutoff.

    ``training`` is the propensity training table at ``cutoff``; its customers
    with a purchase in the label window are evaluated. Every method learns only
    from purchases before the cutoff, so the forests are fitted on
    ``earlier_training``, whose label window ends there.
    """
    training = materialize(training)
    bought = materialize(training.where("bought > 0").groupBy("customer_id").agg(F.collect_list("product").alias("bought")))
    past = clean.where(F.col("installed_at") < F.lit(cutoff).cast("timestamp_ntz"))
    histories = materialize(build_histories(past, config).join(bought, "customer_id", "left").withColumn("bought", F.col("bought").isNotNull()))
    ranked = servable(top_products(materialize(transition_counts(transition_key(histories, config))), k))
    asked = histories.where("bought")

    scores = score_propensity(earlier_training, training.join(bought, "customer_id", "left_semi"))
    best = lambda score: F.transform(F.slice(F.sort_array(F.collect_list(F.struct((-F.col(score)).alias("s"), "product"))), 1, k), lambda b: b["product"])
    sold = training.groupBy("product").agg(F.sum("purchases_before").alias("sold")).where("sold > 0")
    return compare_offers(bought, {
        "matrix": join_on_prefix(asked.select("customer_id", "prefix"), ranked).select("customer_id", F.col("top").alias("offers")),
        "forest": scores.groupBy("customer_id").agg(best("score").alias("offers")),
        "neighbours": predict_next(histories, top=k).select("customer_id", F.transform("offers", lambda o: o["product"]).alias("offers")),
        "popularity": bought.select("customer_id", sold.agg(best("sold")).scalar().alias("offers")),
    })
