"""SQL statements of the history jobs' results, for checking on another engine."""

from nextproduct.plans.extract_sql import CLEAN_CTE

NUMBERED_CTE = CLEAN_CTE + """,
numbered AS (
  SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id
           ORDER BY installed_at ASC NULLS LAST, subscription_id ASC NULLS LAST) - 1 AS INTEGER) AS ordinal,
         subscription_id, product, installed_at
  FROM clean WHERE customer_id IS NOT NULL
),
kept AS (SELECT * FROM numbered WHERE ordinal <= 10)"""

HIST_CTE = NUMBERED_CTE + """,
hist AS (
  SELECT customer_id, history, CAST(len(history) + 1 AS INTEGER) AS level,
         list_filter(history[1:10], lambda x: x IS NOT NULL) AS prefix,
         array_to_string(list_filter(history[1:10], lambda x: x IS NOT NULL), '') AS prefix_key
  FROM (
    SELECT customer_id,
           list(CASE WHEN product = 'PABX Virtual ' THEN 'PABX Virtual' ELSE product END ORDER BY ordinal) AS history
    FROM kept GROUP BY customer_id)
)"""

NUMBER_PURCHASES_SQL = f"WITH {NUMBERED_CTE}\nSELECT * FROM numbered"
FIRST_PURCHASES_SQL = f"WITH {NUMBERED_CTE}\nSELECT * FROM kept"
AS_OF_DATE_SQL = f"WITH {NUMBERED_CTE}\nSELECT max(installed_at) AS as_of_date FROM kept"
HISTORY_LEVEL_SQL = f"WITH {NUMBERED_CTE}\nSELECT customer_id, CAST(max(ordinal) + 2 AS INTEGER) AS level FROM kept GROUP BY customer_id"
BUILD_HISTORIES_SQL = f"WITH {HIST_CTE}\nSELECT * FROM hist"
SLOTS = ", ".join(f"history[{i}] AS slot_{i}" for i in range(1, 12))
PADDED = ", ".join(f"coalesce(history[{i}], 'fim') AS slot_{i}" for i in range(1, 12))
HISTORY_WIDE_SQL = f"WITH {HIST_CTE}\nSELECT customer_id, {SLOTS} FROM hist"
PAD_HISTORY_SQL = f"WITH {HIST_CTE}\nSELECT customer_id, {PADDED} FROM hist"
SERVING_KEY_SQL = f"WITH {HIST_CTE}\nSELECT customer_id, prefix, prefix_key FROM hist"

PREFIX_KEY_COLLISIONS_SQL = f"""WITH {HIST_CTE},
cust AS (SELECT prefix, count(*) AS customers FROM hist GROUP BY prefix),
stored AS (SELECT prefix, true AS in_matrix FROM stored_matrix WHERE len(list_filter(prefix, lambda x: x IS NULL)) = 0),
both_sides AS (
  SELECT coalesce(c.prefix, s.prefix) AS prefix, CAST(coalesce(c.customers, 0) AS BIGINT) AS customers,
         coalesce(s.in_matrix, false) AS in_matrix
  FROM cust c FULL OUTER JOIN stored s ON c.prefix = s.prefix
)
SELECT prefix_key, prefix, customers, in_matrix FROM (
  SELECT *, array_to_string(prefix, '') AS prefix_key,
         count(*) OVER (PARTITION BY array_to_string(prefix, '')) AS shared
  FROM both_sides) WHERE shared >= 2"""

STATEMENTS = {
    "number_purchases": NUMBER_PURCHASES_SQL,
    "first_purchases": FIRST_PURCHASES_SQL,
    "as_of_date": AS_OF_DATE_SQL,
    "history_level": HISTORY_LEVEL_SQL,
    "build_histories": BUILD_HISTORIES_SQL,
    "history_wide": HISTORY_WIDE_SQL,
    "pad_history": PAD_HISTORY_SQL,
    "serving_key": SERVING_KEY_SQL,
    "prefix_key_collisions": PREFIX_KEY_COLLISIONS_SQL,
}
