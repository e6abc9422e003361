"""SQL statements of the lifecycle jobs' results, for checking on another engine."""

from nextproduct.plans.extract_sql import ACTIVE_LIST, LINES_CTE, day, price
from nextproduct.plans.feature_sql import LABEL_CTE

REVENUE_MOVEMENTS_SQL = f"""WITH {LINES_CTE},
paid AS (
  SELECT subscription_id, source_file, line_no, CAST(extracted_at AS DATE) AS day,
         CASE WHEN status IN {ACTIVE_LIST} AND {price('monthly_price')} > 0 THEN {price('monthly_price')} ELSE 0 END AS now
  FROM lines WHERE subscription_id IS NOT NULL AND spare_field IS NULL
    AND NOT (coalesce(status IN {ACTIVE_LIST}, false) AND {price('monthly_price')} IS NULL)
),
moved AS (
  SELECT *, coalesce(lag(now) OVER w, 0) AS before,
         coalesce(max(now) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS most
  FROM paid WINDOW w AS (PARTITION BY subscription_id ORDER BY source_file, line_no)
)
SELECT day, CASE WHEN most = 0 THEN 'new' WHEN before = 0 THEN 'returned' WHEN now = 0 THEN 'lost'
                 WHEN now > before THEN 'raised' ELSE 'lowered' END AS kind,
       count(*) AS movements, CAST(sum(CAST(now - before AS DECIMAL(28,6))) AS DOUBLE) AS amount
FROM moved WHERE now <> before GROUP BY ALL"""

PRODUCT_RETENTION_SQL = f"""WITH last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY source_file DESC, line_no DESC) AS _pos
    FROM subscription_rows WHERE spare_field IS NULL AND subscription_id IS NOT NULL) WHERE _pos = 1
),
months AS (
  SELECT CASE WHEN product = 'PABX Virtual ' THEN 'PABX Virtual' ELSE product END AS product,
         date_trunc('month', {day('installed_at')}) AS born, date_trunc('month', {day('deactivated_at')}) AS died,
         date_trunc('month', (SELECT max(extracted_at) FROM last)) AS final
  FROM last
),
lives AS (
  SELECT product, coalesce(died <= final, false) AS lost,
         date_diff('month', born, CASE WHEN died <= final THEN died ELSE final END) AS month
  FROM months WHERE product IS NOT NULL AND born <= final AND (died IS NULL OR died >= born)
),
grid AS (SELECT product, unnest(range(0, max(month) + 1)) AS month FROM lives GROUP BY product),
counted AS (
  SELECT g.product, g.month, count(*) FILTER (WHERE l.month >= g.month) AS at_risk,
         count(*) FILTER (WHERE l.lost AND l.month = g.month) AS lost
  FROM grid g JOIN lives l USING (product) GROUP BY g.product, g.month
)
SELECT product, CAST(month AS INTEGER) AS month, at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY product ORDER BY month) AS kept
FROM counted"""

# Pairs only; larger sets are tested by trying all of them.
PRODUCT_PAIRS_SQL = f"""WITH {LABEL_CTE},
held AS (SELECT DISTINCT customer_id, product FROM label_input WHERE product IS NOT NULL),
alone AS (SELECT product, count(*) AS n FROM held GROUP BY product),
total AS (SELECT count(DISTINCT customer_id) AS n FROM held)
SELECT [a.product] AS with_products, b.product, count(*) AS baskets, count(*) / any_value(x.n) AS confidence,
       count(*) / any_value(x.n) / (any_value(y.n) / any_value(total.n)) AS lift
FROM held a JOIN held b ON a.customer_id = b.customer_id AND a.product <> b.product
JOIN alone x ON x.product = a.product JOIN alone y ON y.product = b.product, total
GROUP BY a.product, b.product HAVING count(*) * 200 >= any_value(total.n)"""

STATEMENTS = {
    "revenue_movements": REVENUE_MOVEMENTS_SQL,
    "product_retention": PRODUCT_RETENTION_SQL,
}
