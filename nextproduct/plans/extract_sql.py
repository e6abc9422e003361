"""SQL statements of the extract jobs' results, for checking on another engine."""

# Active status texts and excluded products, as SQL lists (exact NFC text).
ACTIVE_LIST = "('Ativo', 'Atendido', 'Em ativação', 'Aguardando ativação')"
EXCLUDED_LIST = "('Descontinuados', 'Parcerias', 'One Drive', 'STREAMING_AUDIO_VIDEO', 'Orago', 'WR')"

PRICE_EXPR = r"""CASE WHEN regexp_full_match(regexp_replace(replace({c}, ',', '.'), '^\s+|\s+$', '', 'g'),
    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
  THEN TRY_CAST(regexp_replace(replace({c}, ',', '.'), '^\s+|\s+$', '', 'g') AS DOUBLE) END"""


def price(c: str) -> str:
    return PRICE_EXPR.format(c=c)


def day(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({c}, '%Y-%m-%d') AS TIMESTAMP) END")


LINES_CTE = """lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY source_file) AS _copy
    FROM subscription_rows) WHERE _copy = 1
)"""

CLEAN_CTE = f"""eligible AS (
  SELECT subscription_id, customer_id, product, {price('monthly_price')} AS monthly_price,
         installed_at, deactivated_at, ended_at, reactivated_at, first_service_at,
         billing_period, source_file, line_no, status
  FROM subscription_rows WHERE spare_field IS NULL
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY source_file DESC, line_no DESC) AS _pos
    FROM eligible
    WHERE status IN {ACTIVE_LIST} AND monthly_price > 0 AND NOT isnan(monthly_price) AND NOT isinf(monthly_price)
  ) WHERE _pos = 1
),
clean AS (
  SELECT subscription_id, customer_id, product, monthly_price,
         {day('installed_at')} AS installed_at, {day('deactivated_at')} AS deactivated_at,
         {day('ended_at')} AS ended_at, {day('reactivated_at')} AS reactivated_at,
         {day('first_service_at')} AS first_service_at,
         billing_period, source_file, line_no
  FROM latest WHERE product IS NULL OR product NOT IN {EXCLUDED_LIST}
)"""

CLEAN_SUBSCRIPTIONS_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"

NORMALIZE_STATUS_SQL = f"""WITH {LINES_CTE}
SELECT source_file, line_no, status,
       CASE WHEN status IN {ACTIVE_LIST} THEN 'ativo' ELSE 'inativo' END AS status_class
FROM lines"""

PARSE_PRICES_SQL = f"""WITH {LINES_CTE}
SELECT source_file, line_no, monthly_price, {price('monthly_price')} AS price FROM lines"""

ACTIVE_PAYING_SQL = f"""WITH {LINES_CTE}
SELECT source_file, line_no, customer_id, subscription_id, product, price FROM (
  SELECT *, {price('monthly_price')} AS price FROM lines)
WHERE status IN {ACTIVE_LIST} AND price > 0 AND NOT isnan(price)"""

PARSE_DATES_SQL = f"""WITH {LINES_CTE}
SELECT source_file, line_no, {day('installed_at')} AS installed_at, {day('deactivated_at')} AS deactivated_at,
       {day('ended_at')} AS ended_at, {day('reactivated_at')} AS reactivated_at,
       {day('first_service_at')} AS first_service_at
FROM lines"""

KEEP_LAST_SUBSCRIPTION_SQL = """SELECT subscription_id, source_file, line_no FROM (
  SELECT subscription_id, source_file, line_no,
         row_number() OVER (PARTITION BY subscription_id ORDER BY source_file DESC, line_no DESC) AS _pos
  FROM subscription_rows) WHERE _pos = 1"""

EXCLUDE_PRODUCTS_SQL = f"""WITH {LINES_CTE}
SELECT source_file, line_no, product FROM lines
WHERE product IS NULL OR product NOT IN {EXCLUDED_LIST}"""

ALIAS_PRODUCTS_SQL = f"""WITH {LINES_CTE}
SELECT source_file, line_no, CASE WHEN product = 'PABX Virtual ' THEN 'PABX Virtual' ELSE product END AS product
FROM lines"""

SKIP_LONG_ROWS_SQL = f"""WITH {LINES_CTE}
SELECT source_file, line_no, subscription_id FROM lines WHERE spare_field IS NULL"""

MONTH_DIFF_SQL = f"""WITH {LINES_CTE}
SELECT source_file, line_no,
       CAST((year(d) - year(i)) * 12 + month(d) - month(i) AS INTEGER) AS months
FROM (SELECT source_file, line_no, {day('installed_at')} AS i, {day('deactivated_at')} AS d FROM lines)
WHERE i IS NOT NULL AND d IS NOT NULL"""

LATE_ARRIVALS_SQL = f"""WITH {LINES_CTE},
first AS (SELECT min(CAST(extracted_at AS DATE)) AS first_day FROM subscription_rows)
SELECT source_file, line_no, subscription_id, installed_at, extracted_at,
       CAST(date_diff('day', CAST({day('installed_at')} AS DATE), CAST(extracted_at AS DATE)) AS INTEGER) AS days_late
FROM lines, first
WHERE CAST(extracted_at AS DATE) > first_day AND {day('installed_at')} IS NOT NULL
  AND date_diff('day', CAST({day('installed_at')} AS DATE), CAST(extracted_at AS DATE)) > 7"""

EXTRACT_QUALITY_REPORT_SQL = f"""WITH copies AS (
  SELECT source_file, line_no, count(*) - 1 AS extra, any_value(spare_field) AS spare_field,
         any_value(customer_id) AS customer_id, any_value(subscription_id) AS subscription_id,
         any_value(status) AS status, any_value(monthly_price) AS monthly_price,
         any_value(installed_at) AS installed_at, any_value(product) AS product
  FROM subscription_rows GROUP BY source_file, line_no
),
flags AS (
  SELECT *, {price('monthly_price')} AS price FROM copies
),
sums AS (
  SELECT
    sum(extra) AS repeated_line,
    count(*) FILTER (WHERE spare_field IS NOT NULL) AS spare_field,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
    count(*) FILTER (WHERE subscription_id IS NULL) AS null_subscription,
    count(*) FILTER (WHERE status IS NULL OR status NOT IN {ACTIVE_LIST}) AS inactive_status,
    count(*) FILTER (WHERE price IS NULL OR isnan(price) OR isinf(price)) AS bad_price,
    count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price) AND price <= 0) AS non_positive_price,
    count(*) FILTER (WHERE {day('installed_at')} IS NULL) AS bad_install_date,
    count(*) FILTER (WHERE product IN {EXCLUDED_LIST}) AS excluded_product,
    count(*) FILTER (WHERE product IS NULL) AS null_product
  FROM flags
)
SELECT issue, CAST(rows AS BIGINT) AS rows FROM sums
UNPIVOT (rows FOR issue IN (repeated_line, spare_field, null_customer, null_subscription, inactive_status,
                            bad_price, non_positive_price, bad_install_date, excluded_product, null_product))"""

STATEMENTS = {
    "normalize_status": NORMALIZE_STATUS_SQL,
    "parse_prices": PARSE_PRICES_SQL,
    "active_paying": ACTIVE_PAYING_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "keep_last_subscription": KEEP_LAST_SUBSCRIPTION_SQL,
    "exclude_products": EXCLUDE_PRODUCTS_SQL,
    "alias_products": ALIAS_PRODUCTS_SQL,
    "skip_long_rows": SKIP_LONG_ROWS_SQL,
    "month_diff": MONTH_DIFF_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "extract_quality_report": EXTRACT_QUALITY_REPORT_SQL,
    "clean_subscriptions": CLEAN_SUBSCRIPTIONS_SQL,
}
