"""The product catalogue: spellings of one product, and products held together."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextproduct.session import materialize

# Unicode white space, the no-break space included.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: A set of products is frequent when at least one basket in so many holds it.
FREQUENT_ONE_IN = 200


def spelling_key(product: str) -> str:
    """What is left of a product text without case, accents, Unicode form and white space."""
    letters = "".join(c for c in unicodedata.normalize("NFD", product) if not unicodedata.category(c).startswith("M"))
    return WHITE_SPACE.sub(" ", letters.lower()).strip(" ")


def unify_products(lines: DataFrame) -> DataFrame:
    """Map every product text to the most frequent spelling of that product.

    ``lines`` has ``product``, each extract line once. Returns ``product``,
    ``canonical``, ``rows`` and ``spellings``. Lines are counted by text first;
    only the distinct texts are compared.
    """
    def keys(products: pd.Series) -> pd.Series:
        return products.map(spelling_key)

    texts = materialize(lines.where("product IS NOT NULL").groupBy("product").agg(F.count(F.lit(1)).alias("rows")))
    same = Window.partitionBy("_key")
    best = F.min(F.struct(-F.col("rows"), "product")).over(same)["product"]
    return texts.withColumn("_key", F.pandas_udf(keys, "string")("product")).select(
        "product", best.alias("canonical"), "rows", F.count(F.lit(1)).over(same).alias("spellings")
    )


def product_bundles(purchases: DataFrame, one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """Products that customers often hold together, whatever they bought first.

    ``purchases`` has ``customer_id`` and ``product``. Every set of products that
    at least one basket in ``one_in`` holds is found by FP-growth. Each of its
    products is then set against the others: ``with_products``, ``product``,
    ``baskets`` with all of them, ``confidence`` and ``lift``.
    """
    held = purchases.where("product IS NOT NULL").groupBy("customer_id").agg(F.collect_set("product").alias("items"))
    baskets = materialize(held.select("items"))
    n = baskets.count()
    # Half a basket below the smallest count, so that no rounding moves the limit.
    share = (max(1, -(-n // one_in)) - 0.5) / max(n, 1)
    found = FPGrowth(itemsCol="items", minSupport=min(share, 1.0)).fit(baskets).freqItemsets
    sets = materialize(found.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")))
    rules = sets.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("product")).withColumn(
        "with_products", F.array_remove("items", F.col("product"))
    )
    others = sets.select(F.col("items").alias("with_products"), F.col("baskets").alias("_others"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("product"), F.col("baskets").alias("_alone"))
    return rules.join(others, "with_products").join(alone, "product").select(
        "with_products", "product", "baskets", (F.col("baskets") / F.col("_others")).alias("confidence"),
        (F.col("baskets") / F.col("_others") / (F.col("_alone") / F.lit(n))).alias("lift"),
    )
