"""SQL statements of the feature jobs' results, for checking on another engine."""

from nextproduct.plans.extract_sql import CLEAN_CTE
from nextproduct.plans.history_sql import NUMBERED_CTE

LABEL_CTE = CLEAN_CTE + """,
label_input AS (
  SELECT subscription_id, customer_id,
         CASE WHEN product = 'PABX Virtual ' THEN 'PABX Virtual' ELSE product END AS product,
         CAST(date_trunc('month', installed_at) AS DATE) AS install_month
  FROM clean WHERE customer_id IS NOT NULL
),
month_window AS (
  SELECT * FROM label_input WHERE install_month >= DATE '2017-07-01' AND install_month < DATE '2017-10-01'
),
labels AS (
  SELECT customer_id, product, count(*) AS purchases FROM month_window WHERE product IS NOT NULL
  GROUP BY customer_id, product
)"""

BILLING_MONTHS_SQL = f"""WITH {CLEAN_CTE}
SELECT subscription_id, billing_period,
       CAST(CASE billing_period WHEN 'Trienal' THEN 36 WHEN 'Anual' THEN 12 WHEN 'Semestral' THEN 6
            WHEN 'Trimestral' THEN 3 ELSE 1 END AS INTEGER) AS billing_months
FROM clean"""

MONTH_OFFSET_SQL = f"""WITH {CLEAN_CTE}
SELECT subscription_id, installed_at, installed_at + INTERVAL 12 MONTH AS anniversary FROM clean"""

LABEL_INPUT_SQL = f"WITH {LABEL_CTE}\nSELECT * FROM label_input"
MONTH_WINDOW_SQL = f"WITH {LABEL_CTE}\nSELECT * FROM month_window"
LABEL_PRODUCTS_SQL = f"""WITH {LABEL_CTE}
SELECT product, count(DISTINCT customer_id) AS buyers FROM month_window WHERE product IS NOT NULL GROUP BY product"""
PURCHASE_LABELS_SQL = f"WITH {LABEL_CTE}\nSELECT customer_id, product, CAST(purchases AS BIGINT) AS purchases FROM labels"

PURCHASE_LABELS_WIDE_SQL = f"""WITH {LABEL_CTE},
products AS (SELECT DISTINCT product FROM labels),
customers AS (SELECT DISTINCT customer_id FROM labels),
grid AS (
  SELECT c.customer_id, p.product, CAST(coalesce(l.purchases, 0) AS BIGINT) AS purchases
  FROM customers c JOIN products p ON true
  LEFT JOIN labels l ON l.customer_id = c.customer_id AND l.product = p.product
)
SELECT customer_id, map_from_entries(list(struct_pack(k := product, v := purchases) ORDER BY product)) AS bought
FROM grid GROUP BY customer_id"""

CURVE_CTE = CLEAN_CTE + """,
vals AS (SELECT monthly_price AS v FROM clean WHERE monthly_price IS NOT NULL AND NOT isnan(monthly_price)),
cuts AS (SELECT quantile_cont(v, [0.1, 0.25, 0.5, 0.75, 0.9]) AS q FROM vals),
curve AS (
  SELECT CAST(p AS INTEGER) AS percentile, q[i] AS cut
  FROM cuts, (VALUES (1, 10), (2, 25), (3, 50), (4, 75), (5, 90)) AS ps(i, p)
)"""

PERCENTILE_CURVE_SQL = f"WITH {CURVE_CTE}\nSELECT * FROM curve"

PERCENTILE_BANDS_SQL = f"""WITH {CURVE_CTE}
SELECT subscription_id, monthly_price,
       CASE WHEN monthly_price IS NOT NULL AND NOT isnan(monthly_price) THEN
         CAST(1 + (SELECT count(*) FROM curve WHERE cut <= monthly_price) AS INTEGER) END AS band
FROM clean"""

PRICE_BANDS_BY_PRODUCT_SQL = f"""WITH {CLEAN_CTE},
cuts AS (
  SELECT product, quantile_cont(monthly_price, 0.25) AS q1, quantile_cont(monthly_price, 0.5) AS q2,
         quantile_cont(monthly_price, 0.75) AS q3
  FROM clean WHERE product IS NOT NULL GROUP BY product
)
SELECT c.subscription_id, c.product, c.monthly_price,
       CAST(1 + (q1 <= c.monthly_price)::INT + (q2 <= c.monthly_price)::INT + (q3 <= c.monthly_price)::INT AS INTEGER) AS band
FROM clean c JOIN cuts USING (product)"""

TENURE_MONTHS_SQL = f"""WITH {NUMBERED_CTE},
as_of AS (SELECT max(installed_at) AS d FROM kept)
SELECT subscription_id, customer_id,
       CAST((year(d) - year(installed_at)) * 12 + month(d) - month(installed_at) AS INTEGER) AS tenure
FROM clean, as_of"""

STATEMENTS = {
    "billing_months": BILLING_MONTHS_SQL,
    "month_offset": MONTH_OFFSET_SQL,
    "label_input": LABEL_INPUT_SQL,
    "month_window": MONTH_WINDOW_SQL,
    "label_products": LABEL_PRODUCTS_SQL,
    "purchase_labels": PURCHASE_LABELS_SQL,
    "purchase_labels_wide": PURCHASE_LABELS_WIDE_SQL,
    "percentile_curve": PERCENTILE_CURVE_SQL,
    "percentile_bands": PERCENTILE_BANDS_SQL,
    "price_bands_by_product": PRICE_BANDS_BY_PRODUCT_SQL,
    "tenure_months": TENURE_MONTHS_SQL,
}
