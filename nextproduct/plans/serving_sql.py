"""SQL statements of the serving jobs' results, for checking on another engine."""

from nextproduct.plans.history_sql import HIST_CTE, NUMBERED_CTE
from nextproduct.plans.training_sql import RANKED_CTE

SERVED_CTE = HIST_CTE + """,
usable AS (SELECT prefix, recommendations FROM stored_matrix WHERE len(list_filter(prefix, lambda x: x IS NULL)) = 0),
wide AS (SELECT h.customer_id, h.prefix_key, u.recommendations FROM hist h JOIN usable u ON h.prefix = u.prefix),
served AS (
  SELECT customer_id, prefix_key, CAST(generate_subscripts(recommendations, 1) AS INTEGER) AS rank,
         unnest(recommendations) AS product
  FROM wide
)"""

SCORE_CUSTOMERS_SQL = f"WITH {SERVED_CTE}\nSELECT * FROM served"
RECOMMEND_WIDE_SQL = f"WITH {SERVED_CTE}\nSELECT * FROM wide"
TABLE_SHAPE_SQL = f"""WITH {SERVED_CTE}
SELECT CAST(count(DISTINCT customer_id) AS BIGINT) AS rows, CAST(coalesce(max(rank), 0) + 2 AS INTEGER) AS columns
FROM served"""

SERVING_COVERAGE_SQL = f"""WITH {SERVED_CTE}
SELECT h.level, count(*) AS customers, count(u.prefix) AS served
FROM hist h LEFT JOIN usable u ON h.prefix = u.prefix GROUP BY h.level"""

DATED_PATH_SQL = f"""WITH {NUMBERED_CTE}
SELECT CASE WHEN d IS NOT NULL THEN 'recommendations_' || year(d) || '_' || month(d) || '_' || day(d) END AS path
FROM (SELECT max(installed_at) AS d FROM kept)"""

NEXT_PRODUCT_END_TO_END_SQL = f"""WITH {RANKED_CTE}
SELECT h.customer_id, h.prefix_key, m.rank, m.product, m.tier
FROM hist h JOIN matrix m ON h.prefix = m.prefix
WHERE len(list_filter(m.prefix, lambda x: x IS NULL)) = 0"""

LEGACY_TEXT_KEY_SERVING_SQL = f"""WITH {HIST_CTE},
padded AS (
  SELECT customer_id, replace({" || ".join(f"coalesce(history[{i}], 'fim')" for i in range(1, 11))}, 'fim', '') AS legacy_key
  FROM hist
),
mkeys AS (
  SELECT prefix AS matrix_prefix, array_to_string(list_transform(prefix, lambda x: coalesce(x, 'fim')), '') AS legacy_key,
         recommendations
  FROM stored_matrix
)
SELECT p.customer_id, p.legacy_key, m.matrix_prefix,
       CAST(generate_subscripts(m.recommendations, 1) AS INTEGER) AS rank, unnest(m.recommendations) AS product
FROM padded p JOIN mkeys m ON p.legacy_key = m.legacy_key"""

STATEMENTS = {
    "score_customers": SCORE_CUSTOMERS_SQL,
    "recommend_wide": RECOMMEND_WIDE_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "serving_coverage": SERVING_COVERAGE_SQL,
    "dated_path": DATED_PATH_SQL,
    "next_product_end_to_end": NEXT_PRODUCT_END_TO_END_SQL,
    "legacy_text_key_serving": LEGACY_TEXT_KEY_SERVING_SQL,
}
