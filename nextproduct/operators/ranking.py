"""Training of the next-product matrix.

For every level L (a key of L-1 products and the product at position L) and
every key k and product p of that level:

    n = customers whose history starts with k and continues with p
    N = sum of n over the products of k          (the key's total)
    P = sum of n over the keys of the level, for p (the product's total)
    T = sum of n over the level

    share      = 100 n / N
    rest_share = 100 (P - n) / (T - N)     the share among all *other* keys
    lift       = share / rest_share

The rest share leaves the key itself out, so it is a difference of totals and
needs no pass over "all other keys". Each key ranks every product of its
level: tier 1 holds products that also follow other keys and have lift >= 1
(by lift, then n, then name), tier 2 those with lift < 1 (by share, then
name), tier 3 the rest (products the key never led to, or only it led to) by
their level popularity. Tier decisions use exact integer arithmetic:
lift >= 1 exactly when n T >= P N.

Transition counts are aggregated with a map-side partial aggregate, so hot
keys are pre-combined before the shuffle. Everything after that works on the
much smaller counts table: product totals join the counts before one shuffle
groups them by key, and the catalogue of each level joins the keys in as many
copies as there are tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextproduct.config import DEFAULT_CONFIG, RecommenderConfig
from nextproduct.functions.text import join_key
from nextproduct.operators.joins import join_copied
from nextproduct.session import materialize


# No count of customers is larger.
LARGEST_COUNT = 10**18


def transition_key(histories: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG, by=()) -> DataFrame:
    """One row per customer and level L whose purchase L exists and is not null.

    ``by`` names extra columns carried along that split the histories into
    independent groups (such as evaluation rounds); every later step groups
    by them too.
    """
    levels = F.sequence(F.lit(config.min_level), F.lit(config.max_level))
    exploded = histories.where(F.size("history") >= config.min_level).select(
        *by, "customer_id", "history", F.explode(levels).alias("level"),
    ).where(F.col("level") <= F.size("history"))
    return (
        exploded.select(
            *by, "customer_id",
            F.col("level").cast("int").alias("level"),
            F.slice("history", 1, F.col("level") - 1).alias("prefix"),
            F.get("history", F.col("level") - 1).alias("next_product"),
        )
        .where(F.col("next_product").isNotNull())
        .withColumn("prefix_key", join_key("prefix"))
        .select(*by, "customer_id", "level", "prefix", "prefix_key", "next_product")
    )


def transition_counts(keys: DataFrame, by=()) -> DataFrame:
    """Customers per (level, prefix, next product)."""
    return keys.groupBy(*by, "level", "prefix", "next_product").agg(F.count(F.lit(1)).alias("n"))


def path_counts(histories: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG) -> DataFrame:
    """Customers per opening path of each length L, padded with nulls to L."""
    levels = F.sequence(F.lit(config.min_level), F.lit(config.max_level))
    paths = histories.select("history", F.explode(levels).alias("level")).select(
        F.col("level").cast("int").alias("level"),
        F.transform(F.sequence(F.lit(0), F.col("level") - 1), lambda i: F.get(F.col("history"), i)).alias("path"),
    )
    return paths.groupBy("level", "path").agg(F.count(F.lit(1)).alias("customers"))


def product_popularity(counts: DataFrame) -> DataFrame:
    """P per level and next product, with the level total T on every row."""
    p = counts.groupBy("level", "next_product").agg(F.sum("n").alias("p"))
    t = p.groupBy("level").agg(F.sum("p").alias("t"))
    return p.join(t, "level").select("level", "next_product", "p", "t")


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def transition_shares(counts: DataFrame) -> DataFrame:
    """Share within the key and share among all other keys of the level."""
    popularity = product_popularity(counts)
    w = Window.partitionBy("level", "prefix")
    scored = join_copied(counts.withColumn("n_prefix", F.sum("n").over(w)), popularity, ["level", "next_product"], "prefix")
    rest = F.col("t") - F.col("n_prefix")
    return scored.select(
        "level", "prefix", "next_product", "n", "n_prefix", "p", "t",
        (F.col("n").cast("double") * 100 / F.col("n_prefix")).alias("share"),
        F.when(rest > 0, (F.col("p") - F.col("n")).cast("double") * 100 / rest).alias("rest_share"),
    )


def transition_lift(shares: DataFrame) -> DataFrame:
    """Lift of transitions whose product also follows some other key."""
    return shares.where((F.col("n") > 0) & (F.col("n") < F.col("p"))).select(
        "level", "prefix", "next_product", "share", "rest_share",
        (F.col("share") / F.col("rest_share")).alias("lift"),
    )


def _catalogue_entry(p, product) -> Column:
    """A product and its P as one text; texts compare fast in set operations.

    P is turned round, so that texts sort by falling P and then by product.
    """
    return F.concat(F.lpad((F.lit(LARGEST_COUNT) - p).cast("string"), 19, "0"), product)


def _before(x: Column, y: Column) -> Column:
    """Order of two observed products of a key: tier, lift or share, n, name.

    Within a key lifts order as n / (p - n) does; the fractions are compared
    by cross-multiplication, so equal lifts are equal at any size.
    """
    one, other = _dec(x["n"]) * _dec(y["p"] - y["n"]), _dec(y["n"]) * _dec(x["p"] - x["n"])
    by_lift = F.when(x["tier"] == 2, 0).when(one > other, -1).when(one < other, 1).otherwise(0)
    by_n = F.when(x["n"] > y["n"], -1).when(x["n"] < y["n"], 1).otherwise(0)
    by_name = F.when(x["product"] < y["product"], -1).when(x["product"] > y["product"], 1).otherwise(0)
    return F.when(x["tier"] != y["tier"], x["tier"] - y["tier"]).when(by_lift != 0, by_lift).when(by_n != 0, by_n).otherwise(by_name)


def compact_ranking(counts: DataFrame, by=()) -> tuple[DataFrame, DataFrame]:
    """The ranking of every key without the products that never followed it.

    Returns the keys, each with ``lifted``, its products of tiers 1 and 2 in
    order, and ``own``, those that followed no other key; and the levels, each
    with the ``catalogue`` of all its products by popularity. Their size grows
    with the transitions observed, not with keys times products.
    """
    popularity = counts.groupBy(*by, "level", "next_product").agg(F.sum("n").alias("p"))
    levels = popularity.groupBy(*by, "level").agg(F.sort_array(F.collect_list(_catalogue_entry(F.col("p"), F.col("next_product")))).alias("catalogue"))
    totals = popularity.groupBy(*by, "level").agg(F.sum("p").alias("t"))  # one row for each level
    keyed = join_copied(counts, popularity, [*by, "level", "next_product"], "prefix").groupBy(*by, "level", "prefix").agg(
        F.collect_list(F.struct(F.col("next_product").alias("product"), "n", "p")).alias("seen"),
        F.sum("n").alias("n_prefix"),
    ).join(F.broadcast(totals), [*by, "level"])

    big_n, big_t = F.col("n_prefix"), F.col("t")

    def tiered(x):
        tier1 = _dec(x["n"]) * _dec(big_t) >= _dec(x["p"]) * _dec(big_n)
        return F.struct(F.when(tier1, 1).otherwise(2).alias("tier"), x["product"].alias("product"), x["n"].alias("n"), x["p"].alias("p"))

    def scored(x):
        share = x["n"].cast("double") * 100 / big_n
        rest = (x["p"] - x["n"]).cast("double") * 100 / (big_t - big_n)
        return F.struct(
            x["tier"].alias("tier"), x["product"].alias("product"), x["n"].alias("n"), x["p"].alias("p"),
            share.alias("share"), rest.alias("rest_share"), (share / rest).alias("lift"),
        )

    keys = keyed.withColumn("_lifted", F.array_sort(F.transform(F.filter("seen", lambda x: x["n"] < x["p"]), tiered), _before)).select(
        *by, "level", "prefix", F.transform("_lifted", scored).alias("lifted"),
        F.transform(F.filter("seen", lambda x: x["n"] == x["p"]), lambda x: _filled(x["product"], x["n"], x["p"])).alias("own"),
    )
    return keys, levels


def _filled(product, n, p) -> Column:
    """A product of the popularity backfill, which has no scores."""
    none = F.lit(None).cast("double")
    return F.struct(
        F.lit(3).alias("tier"), product.alias("product"), n.alias("n"), p.alias("p"),
        none.alias("share"), none.alias("rest_share"), none.alias("lift"),
    )


def full_ranking(keys: DataFrame, levels: DataFrame, by=()) -> DataFrame:
    """Append to every key the products of its level that it does not rank yet, most popular first.

    Returns (level, prefix, ranked array): every product of the key's level
    once, best first, as structs of product, tier, n, p, share, rest_share and
    lift.
    """
    def unseen(entry):
        return _filled(F.substring(entry, 20, 1 << 30), F.lit(0).cast("bigint"), F.lit(LARGEST_COUNT) - F.substring(entry, 1, 19).cast("bigint"))

    def more_popular(x, y):
        by_p = F.when(x["p"] > y["p"], -1).when(x["p"] < y["p"], 1).otherwise(0)
        return F.when(by_p != 0, by_p).when(x["product"] < y["product"], -1).when(x["product"] > y["product"], 1).otherwise(0)

    copies = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seen_entries = F.transform(F.concat("lifted", "own"), lambda x: _catalogue_entry(x["p"], x["product"]))
    return (
        join_copied(keys, levels, [*by, "level"], "prefix", copies=copies)
        .withColumn("_unseen", F.transform(F.array_except("catalogue", seen_entries), unseen))
        .withColumn("_filled", F.when(F.size("own") == 0, F.col("_unseen")).otherwise(F.array_sort(F.concat("own", "_unseen"), more_popular)))
        .select(*by, "level", "prefix", F.concat("lifted", "_filled").alias("ranked"))
    )


def rank_transitions(counts: DataFrame, checkpoint: bool = True, by=()) -> DataFrame:
    """Full tiered ranking of every key, as :func:`full_ranking` returns it."""
    return full_ranking(*compact_ranking(materialize(counts) if checkpoint else counts, by), by)


def explode_ranked(ranked: DataFrame) -> DataFrame:
    """Long form of a ranked matrix: one row per key and product.

    Every key ranks at least one product, so the outer explode yields the
    same rows as a plain one; it is used because a plain explode makes the
    optimizer infer a non-empty filter on ``ranked`` and evaluate the whole
    ranking expression a second time below the explode.
    """
    return ranked.select(
        "level", "prefix", join_key("prefix").alias("prefix_key"),
        F.posexplode_outer("ranked").alias("pos", "r"),
    ).select(
        "level", "prefix", "prefix_key",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.product").alias("product"),
        F.col("r.tier").alias("tier"),
        F.col("r.n").alias("n"),
        F.col("r.p").alias("p"),
        F.col("r.share").alias("share"),
        F.col("r.rest_share").alias("rest_share"),
        F.col("r.lift").alias("lift"),
    )


def train_ranked(histories: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG, checkpoint: bool = True, by=()) -> DataFrame:
    """Ranked keys of all levels, trained on ``histories``; one ranking per ``by`` group."""
    return rank_transitions(transition_counts(transition_key(histories, config, by), by), checkpoint, by)


def train_matrix(histories: DataFrame, config: RecommenderConfig = DEFAULT_CONFIG, checkpoint: bool = True) -> DataFrame:
    """The long-form matrix: level, prefix, prefix_key, rank, product, tier and scores."""
    return explode_ranked(train_ranked(histories, config, checkpoint))


def matrix_wide(ranked: DataFrame) -> DataFrame:
    """Stored matrix form: one row per prefix with its products in rank order."""
    return ranked.select(
        "prefix", "level", F.transform("ranked", lambda r: r["product"]).alias("recommendations")
    )


def compact_matrix(keys: DataFrame, levels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A compact ranking as the matrix store keeps it: lists of each prefix, and the tail of each level."""
    return (
        keys.select("prefix", "level", F.transform("lifted", lambda r: r["product"]).alias("recommendations")),
        levels.select("level", F.transform("catalogue", lambda entry: F.substring(entry, 20, 1 << 30)).alias("tail")),
    )


def top_products(counts: DataFrame, k: int, by=()) -> DataFrame:
    """The ``k`` best products of every key in ``top``, as the full ranking orders them.

    A key that lifts fewer goes on with its level's most popular products, of
    which it can have at most ``k`` already.
    """
    keys, levels = compact_ranking(counts, by)
    popular = levels.select(*by, "level", F.transform(F.slice("catalogue", 1, 2 * k), lambda entry: F.substring(entry, 20, 1 << 30)).alias("popular"))
    lifted = F.slice(F.transform("lifted", lambda r: r["product"]), 1, k)
    return keys.select(*by, "level", "prefix", lifted.alias("lifted")).join(F.broadcast(popular), [*by, "level"]).select(
        *by, "level", "prefix", F.slice(F.concat("lifted", F.array_except("popular", "lifted")), 1, k).alias("top")
    )


def backfill(ranked: DataFrame) -> DataFrame:
    """The popularity backfill of every key (tier 3), with its rank."""
    long = explode_ranked(ranked).where(F.col("tier") == 3)
    return long.select("level", "prefix", "product", "p", "rank")


def matrix_summary(counts: DataFrame) -> DataFrame:
    """Per level: keys, products, transitions, total and ranked rows per tier.

    Every key ranks every product of its level, so the backfill is what the
    two lift tiers leave over and no ranking is needed to count it.
    """
    lifted = F.col("n") < F.col("p")
    first = _dec(F.col("n")) * _dec(F.col("t")) >= _dec(F.col("p")) * _dec(F.col("n_prefix"))
    return transition_shares(counts).groupBy("level").agg(
        F.countDistinct("prefix").alias("prefixes"),
        F.countDistinct("next_product").alias("products"),
        F.count(F.lit(1)).alias("transitions"),
        F.sum("n").alias("total"),
        F.count_if(lifted & first).alias("tier1"),
        F.count_if(lifted & ~first).alias("tier2"),
    ).withColumn("tier3", F.col("prefixes") * F.col("products") - F.col("tier1") - F.col("tier2"))
