"""SQL statements of the evaluation jobs' results, for checking on another engine."""

from nextproduct.plans.history_sql import HIST_CTE
from nextproduct.plans.training_sql import RANKED_CTE

# The ranking statement, trained on histories with their last purchase held out.
_TRAIN_ON_TRUNCATED = RANKED_CTE[len(HIST_CTE):].replace(
    "FROM hist, range(2, 12) AS r(l)", "FROM train_hist, range(2, 12) AS r(l)"
)

HOLDOUT_HIT_RATE_SQL = f"""WITH {HIST_CTE},
train_hist AS (
  SELECT customer_id, history[1:len(history) - 1] AS history, history[len(history)] AS target
  FROM hist WHERE len(history) >= 2
){_TRAIN_ON_TRUNCATED},
top AS (
  SELECT prefix, list(product ORDER BY rank)[1:5] AS top FROM matrix
  WHERE len(list_filter(prefix, lambda x: x IS NULL)) = 0 GROUP BY level, prefix
),
ev AS (
  SELECT customer_id, target, len(history) + 1 AS level,
         list_filter(history[1:10], lambda x: x IS NOT NULL) AS prefix
  FROM train_hist WHERE target IS NOT NULL
)
SELECT CAST(ev.level AS INTEGER) AS level, count(*) AS evaluated, count(top.prefix) AS matched,
       count(*) FILTER (WHERE list_contains(top.top, ev.target)) AS hits
FROM ev LEFT JOIN top ON ev.prefix = top.prefix GROUP BY ev.level"""


def _backtest_round(month: str) -> str:
    """One walk-forward round: the ranking statement over purchases before ``month``."""
    cut = f"TIMESTAMP '{month}'"
    train = RANKED_CTE.replace(
        "FROM clean WHERE customer_id IS NOT NULL\n",
        f"FROM clean WHERE customer_id IS NOT NULL AND installed_at < {cut}\n",
    )
    return f"""SELECT * FROM (WITH {train},
top AS (
  SELECT prefix, list(product ORDER BY rank)[1:5] AS top FROM matrix
  WHERE len(list_filter(prefix, lambda x: x IS NULL)) = 0 GROUP BY level, prefix
),
nxt AS (
  SELECT customer_id, target FROM (
    SELECT customer_id, CASE WHEN product = 'PABX Virtual ' THEN 'PABX Virtual' ELSE product END AS target,
           row_number() OVER (PARTITION BY customer_id ORDER BY installed_at, subscription_id NULLS LAST) AS rn
    FROM clean WHERE customer_id IS NOT NULL AND installed_at >= {cut}
      AND installed_at < {cut} + INTERVAL 1 MONTH)
  WHERE rn = 1 AND target IS NOT NULL
),
ev AS (SELECT h.customer_id, h.prefix, n.target FROM hist h JOIN nxt n USING (customer_id) WHERE len(h.history) <= 10)
SELECT DATE '{month}' AS month, count(*) AS evaluated, count(top.prefix) AS matched,
       count(*) FILTER (WHERE list_contains(top.top, ev.target)) AS hits
FROM ev LEFT JOIN top ON ev.prefix = top.prefix)"""


WALK_FORWARD_BACKTEST_SQL = "\nUNION ALL\n".join(_backtest_round(f"2017-{m:02d}-01") for m in range(1, 10))

STATEMENTS = {
    "holdout_hit_rate": HOLDOUT_HIT_RATE_SQL,
    "walk_forward_backtest": WALK_FORWARD_BACKTEST_SQL,
}
