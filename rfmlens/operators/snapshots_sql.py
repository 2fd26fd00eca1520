"""Reference SQL (DuckDB, over the raw table ``cheques``) for the snapshot reports.

Each statement profiles the cards at every snapshot time by brute force, joining each
snapshot to all rows it covers, so it checks the one-pass snapshot operator.
"""

from rfmlens.functions.duckdb_text import sql_exact_pct

# The 1-to-3 digits of a profile row under the default thresholds and its segment code.
_SCORED = """
SELECT *, nullif(concat_ws('', r, f, m), '') AS segment FROM (
  SELECT *,
    CASE WHEN recency < 90 THEN '1' WHEN recency < 180 THEN '2' WHEN recency >= 180 THEN '3' END AS r,
    CASE WHEN frequency >= 50 THEN '1' WHEN frequency >= 5 THEN '2' WHEN frequency < 5 THEN '3' END AS f,
    CASE WHEN monetary >= 100000 THEN '1' WHEN monetary >= 1500 THEN '2' WHEN monetary < 1500 THEN '3' END AS m
  FROM {source}
)
"""

# Profiles strictly before each month start from 2024-08-01 to 2025-07-01, anchored at
# the latest purchase before it.
_MONTHLY = """
months AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-08-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS as_of
),
covered AS (
  SELECT m.as_of, c.card AS customer_id, c.receipt_id, c.ts, c.amount
  FROM months m JOIN cheques c ON c.ts < m.as_of
),
anchors AS (SELECT as_of, max(ts) AS a FROM covered GROUP BY as_of),
per_card AS (
  SELECT as_of, customer_id, max(ts) AS last_ts, count(DISTINCT receipt_id) AS frequency,
         CAST(sum(CAST(amount AS DECIMAL(28,2))) AS DECIMAL(28,2)) AS monetary
  FROM covered GROUP BY as_of, customer_id
),
profiles AS (
  SELECT p.as_of, p.customer_id,
         CAST(floor((epoch_us(a.a) - epoch_us(p.last_ts)) / 86400000000.0) AS BIGINT) AS recency,
         CAST(p.frequency AS BIGINT) AS frequency, p.monetary
  FROM per_card p JOIN anchors a ON a.as_of = p.as_of
),
scored AS ({scored})
""".replace("{scored}", _SCORED.replace("{source}", "profiles"))

SEGMENT_MONTHLY_COUNTS_SQL = (
    "WITH "
    + _MONTHLY
    + """
SELECT as_of, segment, CAST(count(*) AS BIGINT) AS n_customers,
       CAST(sum(monetary) AS DECIMAL(28,2)) AS revenue
FROM scored GROUP BY as_of, segment
ORDER BY as_of, segment NULLS LAST
"""
)

SEGMENT_HISTORY_SCD_SQL = (
    "WITH "
    + _MONTHLY
    + """,
cards AS (SELECT customer_id, as_of, segment FROM scored WHERE customer_id IS NOT NULL),
marked AS (
  SELECT *, lag(segment) OVER (PARTITION BY customer_id ORDER BY as_of) AS prev,
         row_number() OVER (PARTITION BY customer_id ORDER BY as_of) AS rn
  FROM cards
),
starts AS (SELECT * FROM marked WHERE rn = 1 OR prev IS DISTINCT FROM segment)
SELECT customer_id, segment, as_of AS valid_from,
       lead(as_of) OVER (PARTITION BY customer_id ORDER BY as_of) AS valid_to,
       lead(as_of) OVER (PARTITION BY customer_id ORDER BY as_of) IS NULL AS is_current
FROM starts
ORDER BY customer_id, valid_from
"""
)

# As-of profiles (rows at or before the date, anchored at it) at 2025-01-01 and
# 2025-07-01, non-NULL cards only, scored.
_TWO_DATES = """
dates AS (SELECT * FROM (VALUES (1, TIMESTAMP '2025-01-01 00:00:00'), (2, TIMESTAMP '2025-07-01 00:00:00')) t(k, as_of)),
covered AS (
  SELECT d.k, d.as_of, c.card AS customer_id, c.receipt_id, c.ts, c.amount
  FROM dates d JOIN cheques c ON c.ts <= d.as_of
  WHERE c.card IS NOT NULL
),
profiles AS (
  SELECT k, customer_id,
         CAST(floor((epoch_us(any_value(as_of)) - epoch_us(max(ts))) / 86400000000.0) AS BIGINT) AS recency,
         CAST(count(DISTINCT receipt_id) AS BIGINT) AS frequency,
         CAST(sum(CAST(amount AS DECIMAL(28,2))) AS DECIMAL(28,2)) AS monetary
  FROM covered GROUP BY k, customer_id
),
scored AS ({scored}),
pairs AS (
  SELECT t.customer_id, s.segment AS segment_from, t.segment AS segment_to,
         s.recency AS recency_from, t.recency AS recency_to,
         s.monetary AS monetary_from, t.monetary AS monetary_to
  FROM (SELECT * FROM scored WHERE k = 2) t
  LEFT JOIN (SELECT * FROM scored WHERE k = 1) s ON s.customer_id = t.customer_id
)
""".replace("{scored}", _SCORED.replace("{source}", "profiles"))

SEGMENT_MIGRATION_SQL = (
    "WITH "
    + _TWO_DATES
    + """
SELECT coalesce(segment_from, 'none') AS segment_from, segment_to,
       CAST(count(*) AS BIGINT) AS n_customers
FROM pairs GROUP BY 1, 2 ORDER BY 1, 2
"""
)

CARD_SEGMENT_CHANGES_SQL = (
    "WITH "
    + _TWO_DATES
    + """
SELECT customer_id, segment_from, segment_to, recency_from, recency_to, monetary_from, monetary_to
FROM pairs WHERE segment_from IS DISTINCT FROM segment_to
ORDER BY customer_id
"""
)

# Revenue of each month from 2024-08 to 2025-07 by the segment its buyers held at the
# month's start ('new' without an earlier purchase), with each segment's share.
SEGMENT_MONTHLY_REVENUE_SHARE_SQL = (
    "WITH "
    + _MONTHLY
    + """,
per_card_month AS (
  SELECT CAST(date_trunc('month', ts) AS TIMESTAMP) AS month_start, card AS customer_id,
         CAST(sum(CAST(amount AS DECIMAL(28,2))) AS DECIMAL(28,2)) AS revenue
  FROM cheques
  WHERE ts >= TIMESTAMP '2024-08-01' AND ts < TIMESTAMP '2025-08-01'
  GROUP BY 1, 2
),
labelled AS (
  SELECT p.month_start, CASE WHEN s.as_of IS NULL THEN 'new' ELSE s.segment END AS segment, p.revenue
  FROM per_card_month p
  LEFT JOIN scored s ON s.as_of = p.month_start AND s.customer_id IS NOT DISTINCT FROM p.customer_id
),
per_segment AS (
  SELECT month_start, segment, CAST(count(*) AS BIGINT) AS n_buyers,
         CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue
  FROM labelled GROUP BY month_start, segment
),
totals AS (
  SELECT *, CAST(sum(revenue) OVER (PARTITION BY month_start) AS DECIMAL(28,2)) AS month_revenue
  FROM per_segment
)
SELECT month_start, segment, n_buyers, revenue, month_revenue,
       {pct} AS share_pct
FROM totals
ORDER BY month_start, segment NULLS LAST
""".replace("{pct}", sql_exact_pct("revenue", "month_revenue"))
)
