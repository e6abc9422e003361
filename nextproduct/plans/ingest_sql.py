"""SQL statements of the ingest jobs' results, for checking on another engine."""

UPSERT_CURRENT_SUBSCRIPTIONS_SQL = """SELECT subscription_id, customer_id, product, status, monthly_price, installed_at,
       billing_period, source_file, line_no, extracted_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY source_file DESC, line_no DESC) AS _pos
  FROM subscription_rows WHERE spare_field IS NULL AND subscription_id IS NOT NULL)
WHERE _pos = 1"""

STATEMENTS = {"upsert_current_subscriptions": UPSERT_CURRENT_SUBSCRIPTIONS_SQL}
