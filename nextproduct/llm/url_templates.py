"""Judge pages by the path template their URL follows on its host.

The paths of each host form a tree of segments. Going down, a segment that is
variable (it holds a digit) becomes a wildcard. Branches with alike labelled
pages merge with each other, and a group of them that has hardly any labelled
pages, or looks statistically like its siblings, merges into the wildcard. A template is rejected when the
share of good pages among its labelled ones, smoothed towards the share of all
labelled pages, is too low. Rules for hosts and path prefixes override that.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextproduct.llm.common import ASCII_UPPER, stored

#: A branch needs so many labelled pages to stand on its own.
MIN_LABELLED = 5
#: Branches merge unless their good shares differ by this many standard errors.
MIN_Z = 3.0
#: Branches whose shares of good pages fall into the same band are alike.
SHARE_BANDS = 4
#: Labelled pages that the overall share counts for in a template's purity.
PRIOR_PAGES = 10.0
MIN_PURITY = 0.5

def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ASCII_UPPER, ASCII_UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null where none does.

    A rule fits its host and all subdomains when the path starts with its path.
    """
    rule = verdict = F.lit(None).cast("string")
    for kind, on, prefix in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(prefix)
        rule, verdict = F.when(fits, on + prefix).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return rule, verdict


def _counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), F.count("good").alias("labelled"), F.sum(F.col("good").cast("int")).alias("n_good")]


def _halves() -> list[Column]:
    """The labelled pages of each half: one sorts branches into groups, the other checks the groups."""
    labelled, first = F.col("good").isNotNull(), F.pmod(F.xxhash64("page_id", "path"), F.lit(2)) == 0
    return [
        F.count_if(labelled & first).alias("sorted_by"), F.count_if(F.col("good") & first).alias("sorted_good"),
        F.count_if(labelled & ~first).alias("checked"), F.count_if(F.col("good") & ~first).alias("checked_good"),
    ]


def distinct_branches(branches: DataFrame, nodes: DataFrame, min_labelled: int, min_z: float) -> DataFrame:
    """The branches that do not merge into the wildcard, each with ``_name``, its part of the template.

    Branches of a node with alike shares of good pages merge with each other
    first, so that many small ones can stand out together. A group stands on its
    own when its share differs from that of its siblings on pages that did not
    decide who belongs to it. It is named by its branch if it has one only.
    """
    alike = F.least(F.floor(F.col("sorted_good") / F.col("sorted_by") * SHARE_BANDS), F.lit(SHARE_BANDS - 1))
    banded = branches.where("_here != '*' AND sorted_by > 0").withColumn("_band", alike)
    groups = banded.groupBy("host", "template", "_band").agg(
        F.count(F.lit(1)).alias("_branches"), *[F.sum(c).alias(c) for c in ("labelled", "checked", "checked_good")]
    ).join(nodes, ["host", "template"])
    zero = F.lit(0)
    rest = F.col("all_checked") - F.col("checked")
    rate = F.col("all_checked_good") / F.nullif("all_checked", zero)
    gap = F.abs(F.col("checked_good") / F.nullif("checked", zero) - (F.col("all_checked_good") - F.col("checked_good")) / F.nullif(rest, zero))
    error = F.sqrt(rate * (1 - rate) * (1 / F.nullif("checked", zero) + 1 / F.nullif(rest, zero)))
    apart = groups.where((F.col("labelled") >= min_labelled) & (gap > min_z * error)).select("host", "template", "_band", "_branches")
    name = F.when(F.col("_branches") == 1, F.col("_here")).otherwise(F.format_string("{%d}", F.col("_band")))
    return banded.join(apart, ["host", "template", "_band"]).select("host", "template", "_here", name.alias("_name"))


def with_template(pages: DataFrame, min_labelled: int = MIN_LABELLED, min_z: float = MIN_Z) -> DataFrame:
    """Add ``template`` to pages that have ``host``, ``path`` and ``good`` (null: unlabelled).

    Pages go down the tree as long as branches below them can still differ:
    where all labels agree or are too few, the rest of a path is wildcards.
    """
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    going, done, level = pages.withColumn("_parts", parts).withColumn("template", F.lit("")), [], 0
    while True:
        segment = F.get("_parts", F.lit(level))
        going = going.withColumn("_here", F.when(segment.rlike("[0-9]"), "*").otherwise(segment))
        branches = stored(going.where("_here IS NOT NULL").groupBy("host", "template", "_here").agg(*_counts(), *_halves()), "url_branches")
        nodes = (
            branches.groupBy("host", "template")
            .agg(*[F.sum(c).alias(f"all_{c}") for c in ("labelled", "n_good", "checked", "checked_good")])
            .where((F.col("all_labelled") > min_labelled) & (F.col("all_n_good") > 0) & (F.col("all_n_good") < F.col("all_labelled")))
        )
        own = distinct_branches(branches, nodes, min_labelled, min_z)
        left = F.greatest(F.size("_parts") - level, F.lit(0))
        below = F.concat("template", F.lit("/"), F.coalesce("_name", F.lit("*")))
        going = stored(
            going.join(nodes.select("host", "template", F.lit(True).alias("_open")), ["host", "template"], "left")
            .join(own, ["host", "template", "_here"], "left")
            .withColumn("_open", F.col("_open").isNotNull() & F.col("_here").isNotNull())
            .withColumn("template", F.when(F.col("_open"), below).otherwise(F.concat("template", F.repeat(F.lit("/*"), left))))
            .drop("_name", "_here"),
            "url_level",
        )
        done.append(going.where("NOT _open").drop("_open", "_parts"))
        going, level = going.where("_open").drop("_open"), level + 1
        if going.isEmpty():
            return reduce(DataFrame.unionByName, done)


def judge_urls(pages: DataFrame, rules, min_purity: float = MIN_PURITY, prior_pages: float = PRIOR_PAGES) -> DataFrame:
    """Verdict on every page's URL.

    ``pages`` needs ``page_id``, ``url`` and ``good``, a boolean label that may
    be null for any page; ``rules`` holds (verdict, host, path) triples. Returns ``page_id``, ``host``, ``path``, ``rule`` (the
    longest rule that fits, else null), ``verdict`` (``allow`` or ``block``),
    ``template`` and ``purity``. A null URL or one without ``://`` has an empty
    host and path and shares the template of all such pages. Without any
    labels every template is allowed.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "good")
    judged = with_template(split)
    templates = stored(judged.groupBy("host", "template").agg(*_counts()), "url_templates")
    total = templates.agg(F.sum("labelled").alias("n"), F.sum("n_good").alias("good")).first()
    overall = total.good / total.n if total.n else 1.0
    purity = (F.coalesce("n_good", F.lit(0)) + overall * prior_pages) / (F.col("labelled") + prior_pages)
    rule, verdict = apply_rules(F.col("host"), F.col("path"), rules)
    return (
        judged.join(templates.select("host", "template", purity.alias("purity")), ["host", "template"])
        .select(
            "page_id", "host", "path", rule.alias("rule"),
            F.coalesce(verdict, F.when(F.col("purity") < min_purity, "block").otherwise("allow")).alias("verdict"),
            "template", "purity",
        )
    )
