"""SQL statements of the training jobs' results, for checking on another engine.

The ranking statement computes each key's rest counts with an explicit join
to all other keys of the level, so it checks the jobs' shortcut of
subtracting a key's own counts from the level totals.
"""

from nextproduct.plans.history_sql import HIST_CTE

COUNTS_CTE = HIST_CTE + """,
tk AS (
  SELECT customer_id, CAST(l AS INTEGER) AS level, history[1:l - 1] AS prefix,
         array_to_string(list_filter(history[1:l - 1], lambda x: x IS NOT NULL), '') AS prefix_key,
         history[l] AS next_product
  FROM hist, range(2, 12) AS r(l)
  WHERE len(history) >= l AND history[l] IS NOT NULL
),
counts AS (SELECT level, prefix, next_product, count(*) AS n FROM tk GROUP BY level, prefix, next_product)"""

RANKED_CTE = COUNTS_CTE + """,
keys AS (SELECT level, prefix, sum(n) AS n_prefix FROM counts GROUP BY level, prefix),
products AS (SELECT level, next_product AS product, sum(n) AS p FROM counts GROUP BY level, next_product),
rest_n AS (
  SELECT k.level, k.prefix, c.next_product AS product, sum(c.n) AS rest_n
  FROM keys k JOIN counts c ON c.level = k.level AND c.prefix IS DISTINCT FROM k.prefix
  GROUP BY k.level, k.prefix, c.next_product
),
rest_t AS (
  SELECT k.level, k.prefix, sum(c.n) AS rest_t
  FROM keys k JOIN counts c ON c.level = k.level AND c.prefix IS DISTINCT FROM k.prefix
  GROUP BY k.level, k.prefix
),
grid AS (
  SELECT k.level, k.prefix, pr.product, pr.p, k.n_prefix, coalesce(c.n, 0) AS n,
         coalesce(r.rest_n, 0) AS rest_n, coalesce(t.rest_t, 0) AS rest_t
  FROM keys k JOIN products pr ON pr.level = k.level
  LEFT JOIN counts c ON c.level = k.level AND c.prefix IS NOT DISTINCT FROM k.prefix AND c.next_product = pr.product
  LEFT JOIN rest_n r ON r.level = k.level AND r.prefix IS NOT DISTINCT FROM k.prefix AND r.product = pr.product
  LEFT JOIN rest_t t ON t.level = k.level AND t.prefix IS NOT DISTINCT FROM k.prefix
),
tiered AS (
  SELECT *,
    CASE WHEN n > 0 AND rest_n > 0 THEN
      CASE WHEN CAST(n AS HUGEINT) * rest_t >= CAST(rest_n AS HUGEINT) * n_prefix THEN 1 ELSE 2 END
    ELSE 3 END AS tier,
    CAST(CAST(n AS HUGEINT) * rest_t AS DOUBLE) / CAST(CAST(n_prefix AS HUGEINT) * rest_n AS DOUBLE) AS exact_lift
  FROM grid
),
ranked AS (
  SELECT level, prefix, array_to_string(list_filter(prefix, lambda x: x IS NOT NULL), '') AS prefix_key,
    CAST(row_number() OVER (PARTITION BY level, prefix ORDER BY tier,
      CASE tier WHEN 1 THEN -exact_lift WHEN 2 THEN -n ELSE -p END,
      CASE tier WHEN 1 THEN -n ELSE 0 END, product) AS INTEGER) AS rank,
    product, CAST(tier AS INTEGER) AS tier, CAST(n AS BIGINT) AS n, CAST(p AS BIGINT) AS p,
    CASE WHEN tier < 3 THEN CAST(n AS DOUBLE) * 100 / n_prefix END AS share,
    CASE WHEN tier < 3 THEN CAST(rest_n AS DOUBLE) * 100 / rest_t END AS rest_share
  FROM tiered
),
matrix AS (SELECT *, share / rest_share AS lift FROM ranked)"""

TRANSITION_KEY_SQL = f"WITH {COUNTS_CTE}\nSELECT * FROM tk"
TRANSITION_COUNTS_SQL = f"WITH {COUNTS_CTE}\nSELECT level, prefix, next_product, CAST(n AS BIGINT) AS n FROM counts"

PATH_COUNTS_SQL = f"""WITH {HIST_CTE}
SELECT CAST(l AS INTEGER) AS level, path, count(*) AS customers FROM (
  SELECT l, list_transform(range(1, l + 1), lambda i: history[i]) AS path FROM hist, range(2, 12) AS r(l))
GROUP BY l, path"""

PRODUCT_POPULARITY_SQL = f"""WITH {COUNTS_CTE}
SELECT level, next_product, CAST(p AS BIGINT) AS p, CAST(sum(p) OVER (PARTITION BY level) AS BIGINT) AS t
FROM (SELECT level, next_product, sum(n) AS p FROM counts GROUP BY level, next_product)"""

SHARES_CTE = COUNTS_CTE + """,
shares AS (
  SELECT level, prefix, next_product, CAST(n AS BIGINT) AS n, CAST(n_prefix AS BIGINT) AS n_prefix,
         CAST(p AS BIGINT) AS p, CAST(t AS BIGINT) AS t,
         CAST(n AS DOUBLE) * 100 / n_prefix AS share,
         CASE WHEN t > n_prefix THEN CAST(p - n AS DOUBLE) * 100 / (t - n_prefix) END AS rest_share
  FROM (
    SELECT *, sum(n) OVER (PARTITION BY level, prefix) AS n_prefix,
              sum(n) OVER (PARTITION BY level, next_product) AS p,
              sum(n) OVER (PARTITION BY level) AS t
    FROM counts)
)"""

TRANSITION_SHARES_SQL = f"WITH {SHARES_CTE}\nSELECT * FROM shares"
TRANSITION_LIFT_SQL = f"""WITH {SHARES_CTE}
SELECT level, prefix, next_product, share, rest_share, share / rest_share AS lift
FROM shares WHERE n > 0 AND n < p"""

TRAIN_MATRIX_SQL = f"""WITH {RANKED_CTE}
SELECT level, prefix, prefix_key, rank, product, tier, n, share, rest_share, lift FROM matrix"""

TRAIN_LEVEL_SQL = f"""WITH {RANKED_CTE}
SELECT prefix, prefix_key, rank, product, tier, n, share, rest_share, lift FROM matrix WHERE level = 3"""

RANK_NEXT_PRODUCTS_SQL = f"""WITH {RANKED_CTE}
SELECT rank, product, tier, n, share, rest_share, lift FROM matrix
WHERE level = 2 AND prefix = ['PABX Virtual']"""

BACKFILL_SQL = f"""WITH {RANKED_CTE}
SELECT level, prefix, product, p, rank FROM matrix WHERE tier = 3"""

MATRIX_WIDE_SQL = f"""WITH {RANKED_CTE}
SELECT prefix, level, list(product ORDER BY rank) AS recommendations FROM matrix GROUP BY level, prefix"""

MATRIX_SUMMARY_SQL = f"""WITH {RANKED_CTE},
per_level AS (
  SELECT level, count(DISTINCT prefix) AS prefixes, count(DISTINCT next_product) AS products,
         count(*) AS transitions, CAST(sum(n) AS BIGINT) AS total
  FROM counts GROUP BY level
),
tiers AS (
  SELECT level, count(*) FILTER (WHERE tier = 1) AS tier1, count(*) FILTER (WHERE tier = 2) AS tier2,
         count(*) FILTER (WHERE tier = 3) AS tier3
  FROM matrix GROUP BY level
)
SELECT level, prefixes, products, transitions, total, tier1, tier2, tier3 FROM per_level JOIN tiers USING (level)"""

STATEMENTS = {
    "transition_key": TRANSITION_KEY_SQL,
    "transition_counts": TRANSITION_COUNTS_SQL,
    "path_counts": PATH_COUNTS_SQL,
    "product_popularity": PRODUCT_POPULARITY_SQL,
    "transition_shares": TRANSITION_SHARES_SQL,
    "transition_lift": TRANSITION_LIFT_SQL,
    "train_matrix": TRAIN_MATRIX_SQL,
    "train_level": TRAIN_LEVEL_SQL,
    "rank_next_products": RANK_NEXT_PRODUCTS_SQL,
    "backfill": BACKFILL_SQL,
    "matrix_wide": MATRIX_WIDE_SQL,
    "matrix_round_trip": MATRIX_WIDE_SQL,
    "matrix_summary": MATRIX_SUMMARY_SQL,
}
