"""DuckDB reference SQL for the reports on cleaned receipts, over the raw tables."""

from __future__ import annotations

from rfmlens.functions.duckdb_text import sql_exact_mean, sql_exact_pct
from rfmlens.operators.store import RECEIPT_STORE_UPSERT_SQL

_CLEAN = f"""
WITH store AS MATERIALIZED ({RECEIPT_STORE_UPSERT_SQL}),
k AS (SELECT nullif(lower(regexp_replace(card, '^\\s+|\\s+$', '', 'g')), '') AS customer_id, receipt_id, ts, amount FROM store),
clean AS MATERIALIZED (SELECT * FROM k WHERE customer_id IS NOT NULL AND customer_id <> '9000000000000' AND ts IS NOT NULL
         AND ts >= TIMESTAMP '2000-01-01' AND ts < TIMESTAMP '2030-01-01' AND amount IS NOT NULL),
profile AS (SELECT customer_id, date_diff('microsecond', max(ts), (SELECT max(ts) FROM clean)) // 86400000000 AS recency,
         count(*) AS frequency, CAST(sum(amount) AS DECIMAL(28,2)) AS monetary FROM clean GROUP BY customer_id),
scored AS MATERIALIZED (SELECT *,
         CASE WHEN recency < 90 THEN '1' WHEN recency < 180 THEN '2' ELSE '3' END
         || CASE WHEN frequency >= 50 THEN '1' WHEN frequency >= 5 THEN '2' ELSE '3' END
         || CASE WHEN monetary >= 100000 THEN '1' WHEN monetary >= 1500 THEN '2' ELSE '3' END AS segment FROM profile)
"""

_ITEMS = _CLEAN + """,
lines AS MATERIALIZED (SELECT l.*, s.ts FROM (SELECT DISTINCT * FROM cheque_lines WHERE product_id IS NOT NULL) l JOIN store s USING (receipt_id)),
items AS MATERIALIZED (SELECT c.customer_id, l.receipt_id, l.product_id, l.quantity, l.amount, c.ts FROM lines l JOIN clean c USING (receipt_id))
"""

_PAIRS = _ITEMS + """,
basket AS MATERIALIZED (SELECT DISTINCT receipt_id, product_id FROM lines WHERE quantity > 0),
single AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
pairs AS MATERIALIZED (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_receipts
  FROM basket a JOIN basket b ON a.receipt_id = b.receipt_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) >= 2),
product_pairs AS MATERIALIZED (
  SELECT product_a, product_b, n_receipts, sa.n AS n_a, sb.n AS n_b,
         n_receipts::DOUBLE * (SELECT count(DISTINCT receipt_id) FROM basket) / (sa.n::DOUBLE * sb.n) AS lift
  FROM pairs JOIN single sa ON product_a = sa.product_id JOIN single sb ON product_b = sb.product_id)
"""

_OFFERS = _PAIRS + """,
bag AS (SELECT product_id FROM products WHERE category = 'packaging'),
goods AS MATERIALIZED (SELECT DISTINCT customer_id, product_id FROM items WHERE quantity > 0 AND product_id NOT IN (SELECT product_id FROM bag)),
partners AS (
  SELECT product_a AS p, product_b AS product_id, n_receipts::DOUBLE / n_a AS score FROM product_pairs
  UNION ALL SELECT product_b, product_a, n_receipts::DOUBLE / n_b FROM product_pairs),
candidates AS (
  SELECT g.customer_id, r.product_id, max(r.score) AS score, arg_min(r.p, (-r.score, r.p)) AS because_product_id
  FROM goods g JOIN scored s ON g.customer_id = s.customer_id AND s.segment IN ('222', '122') JOIN partners r ON r.p = g.product_id
  WHERE r.product_id NOT IN (SELECT product_id FROM bag) GROUP BY 1, 2),
offers AS MATERIALIZED (SELECT * FROM (
  SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
         product_id, score, because_product_id
  FROM candidates ANTI JOIN goods USING (customer_id, product_id)) WHERE rank <= 3)
"""

_DUE = """,
buy_days AS (SELECT DISTINCT customer_id, product_id, CAST(ts AS DATE) AS day FROM items
  WHERE quantity > 0 AND product_id NOT IN (SELECT product_id FROM products WHERE category = 'packaging')),
day_gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, product_id ORDER BY day) AS gap FROM buy_days),
rhythm AS (SELECT customer_id, product_id, count(*) AS n_purchases, max(day) AS last_bought_on, CAST(median(gap) AS DOUBLE) AS gap_days
  FROM day_gaps GROUP BY 1, 2 HAVING count(*) >= 3),
due AS MATERIALIZED (SELECT *, last_bought_on + CAST(ceil(gap_days) AS INTEGER) AS due_on,
  CAST((SELECT CAST(max(ts) AS DATE) FROM clean) - (last_bought_on + CAST(ceil(gap_days) AS INTEGER)) AS BIGINT) AS overdue_days FROM rhythm)
"""

_WINBACK = """,
wanted AS (SELECT i.* FROM items i JOIN scored s ON i.customer_id = s.customer_id AND s.segment = '322'
  JOIN products p ON i.product_id = p.product_id AND p.category = 'cold_and_flu'),
kept AS (SELECT customer_id, product_id, sum(amount) AS spent FROM wanted GROUP BY 1, 2 HAVING sum(quantity) > 0),
winback AS MATERIALIZED (
  SELECT w.customer_id, count(DISTINCT w.product_id) AS n_products, count(DISTINCT CASE WHEN quantity > 0 THEN receipt_id END) AS n_receipts,
         CAST(sum(amount) AS DECIMAL(28,2)) AS revenue, max(CASE WHEN quantity > 0 THEN ts END) AS last_bought_at,
         arg_min(w.product_id, (-spent, w.product_id)) AS top_product_id
  FROM wanted w JOIN kept USING (customer_id, product_id) GROUP BY w.customer_id)
"""

# Reference SQL for DuckDB: mean and median receipt per segment.
SEGMENT_RECEIPT_VALUE_SQL = _CLEAN + f"""
SELECT segment, count(DISTINCT customer_id) AS n_customers, count(*) AS n_receipts, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
  {sql_exact_mean('sum(amount)', 'count(*)')} AS avg_receipt, quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median_receipt
FROM clean JOIN scored USING (customer_id) GROUP BY segment
"""

# Reference SQL for DuckDB: customers by month of their first receipt, and who buys later.
FIRST_PURCHASE_RETENTION_SQL = _CLEAN + f""",
c AS (SELECT customer_id, date_trunc('month', min(ts)) AS cohort FROM clean GROUP BY customer_id),
size AS (SELECT cohort, count(*) AS n_customers FROM c GROUP BY cohort),
grid AS (SELECT cohort, n_customers, unnest(range(CAST(date_diff('month', cohort, (SELECT max(ts) FROM clean)) AS BIGINT) + 1)) AS month_no FROM size),
act AS (SELECT cohort, date_diff('month', cohort, ts) AS month_no, count(DISTINCT customer_id) AS n_active, sum(amount) AS revenue
        FROM clean JOIN c USING (customer_id) GROUP BY 1, 2),
j AS (SELECT cohort, month_no, n_customers, coalesce(n_active, 0) AS n_active, coalesce(revenue, 0) AS revenue FROM grid LEFT JOIN act USING (cohort, month_no))
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(month_no AS INTEGER) AS month_no, n_customers, n_active,
  {sql_exact_pct('n_active', 'n_customers')} AS retention_pct, CAST(revenue AS DECIMAL(28,2)) AS revenue FROM j
"""

# Reference SQL for DuckDB: products bought together.
BASKET_PRODUCT_PAIRS_SQL = _PAIRS + "SELECT * FROM product_pairs"

# Reference SQL for DuckDB: daily revenue of each category and month against its average.
CATEGORY_SEASON_INDEX_SQL = _ITEMS + """,
v AS (SELECT coalesce(p.category, 'unknown') AS category, l.ts, l.amount FROM lines l LEFT JOIN products p USING (product_id)
      WHERE l.ts >= TIMESTAMP '2000-01-01' AND l.ts < TIMESTAMP '2030-01-01'),
days AS (SELECT CAST(unnest(generate_series(min(ts)::DATE::TIMESTAMP, max(ts)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day FROM v),
months AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_days FROM days GROUP BY 1),
totals AS (SELECT category, sum(amount) AS total FROM v GROUP BY category),
r AS (SELECT category, CAST(date_trunc('month', ts) AS DATE) AS month, sum(amount) AS revenue FROM v GROUP BY 1, 2)
SELECT category, month, CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS revenue, CAST(n_days AS INTEGER) AS n_days,
  CASE WHEN total <> 0 THEN coalesce(revenue, 0)::DOUBLE / n_days * 100 / (total::DOUBLE / (SELECT count(*) FROM days)) END AS index_pct
FROM totals CROSS JOIN months LEFT JOIN r USING (category, month)
"""

# Reference SQL for DuckDB: up to three products to offer each valuable customer at risk.
BASKET_OFFER_LIST_SQL = _OFFERS + "SELECT * FROM offers"

# Reference SQL for DuckDB: when customers are due to buy their regular products again.
REPLENISHMENT_DUE_DATES_SQL = _ITEMS + _DUE + "SELECT * FROM due"

# Reference SQL for DuckDB: lapsed customers who used to buy promoted products.
PRODUCT_WINBACK_LIST_SQL = _ITEMS + _WINBACK + "SELECT * FROM winback"

# Reference SQL for DuckDB: the ranked mailing with one product to offer each card.
PERSONAL_MAILING_RUN_SQL = _OFFERS + _DUE + _WINBACK + """,
overdue AS (SELECT customer_id, arg_min(product_id, (-overdue_days, product_id)) AS due_product FROM due WHERE overdue_days >= 0 GROUP BY 1)
SELECT s.customer_id, row_number() OVER (ORDER BY p.priority, s.recency, s.monetary DESC, s.customer_id) AS rank, p.campaign,
  CAST(p.priority AS INTEGER) AS priority, s.segment,
  CASE p.campaign WHEN 'product_winback' THEN w.top_product_id WHEN 'basket_retention' THEN coalesce(d.due_product, o.product_id) END AS offer_product_id
FROM scored s JOIN playbook p ON s.segment = p.segment LEFT JOIN winback w USING (customer_id) LEFT JOIN overdue d USING (customer_id)
LEFT JOIN (SELECT * FROM offers WHERE rank = 1) o USING (customer_id)
WHERE p.campaign <> 'product_winback' OR w.customer_id IS NOT NULL
"""

# Reference SQL for DuckDB: drivers of the change in revenue around 1 April 2025.
REVENUE_CHANGE_DRIVERS_SQL = _CLEAN + """,
cut AS (SELECT TIMESTAMP '2025-04-01' AS middle, TIMESTAMP '2025-04-01' - INTERVAL 90 DAY AS first, TIMESTAMP '2025-04-01' + INTERVAL 90 DAY AS last),
old AS (SELECT customer_id, date_diff('microsecond', max(ts), any_value(first)) // 86400000000 AS recency, count(*) AS frequency, sum(amount) AS monetary
        FROM clean, cut WHERE ts < first GROUP BY customer_id),
coded AS (SELECT customer_id, CASE WHEN recency < 90 THEN '1' WHEN recency < 180 THEN '2' ELSE '3' END
         || CASE WHEN frequency >= 50 THEN '1' WHEN frequency >= 5 THEN '2' ELSE '3' END
         || CASE WHEN monetary >= 100000 THEN '1' WHEN monetary >= 1500 THEN '2' ELSE '3' END AS segment FROM old),
c AS (SELECT customer_id, coalesce(sum(amount) FILTER (ts < middle), 0) AS x, coalesce(sum(amount) FILTER (ts >= middle), 0) AS y,
             count(*) FILTER (ts < middle) AS n, count(*) FILTER (ts >= middle) AS m
      FROM clean, cut WHERE ts >= first AND ts < last GROUP BY customer_id)
SELECT coalesce(segment, 'new') AS segment, CAST(sum(x) AS DECIMAL(28,2)) AS revenue_before, CAST(sum(y) AS DECIMAL(28,2)) AS revenue_after,
  CAST(-coalesce(sum(x) FILTER (m = 0), 0) AS DECIMAL(28,2)) AS lost, CAST(coalesce(sum(y) FILTER (n = 0), 0) AS DECIMAL(28,2)) AS gained,
  coalesce(round(sum((m - n) * (x::DOUBLE / n + y::DOUBLE / m) / 2) FILTER (n > 0 AND m > 0), 4), 0) AS visits,
  coalesce(round(sum((y::DOUBLE / m - x::DOUBLE / n) * (n + m) / 2) FILTER (n > 0 AND m > 0), 4), 0) AS receipt_value
FROM c LEFT JOIN coded USING (customer_id) GROUP BY 1
"""

# Reference SQL for DuckDB: returns after the products of customers' first receipts.
FIRST_BASKET_OUTCOME_SQL = _ITEMS + f""",
f AS (SELECT customer_id, min(ts) AS t, arg_min(receipt_id, (ts, receipt_id)) AS receipt_id FROM clean GROUP BY customer_id
      HAVING min(ts) + INTERVAL 90 DAY <= (SELECT max(ts) FROM clean)),
o AS (SELECT f.customer_id, f.receipt_id, count(c.receipt_id) > 0 AS returned, coalesce(sum(c.amount), 0) AS revenue
      FROM f LEFT JOIN clean c ON c.customer_id = f.customer_id AND c.receipt_id <> f.receipt_id AND c.ts <= f.t + INTERVAL 90 DAY GROUP BY 1, 2),
p AS (SELECT DISTINCT receipt_id, product_id FROM items WHERE quantity > 0),
g AS (SELECT product_id, count(*) AS n_customers, CAST(sum(returned::INT) AS BIGINT) AS n_returned, CAST(sum(revenue) AS DECIMAL(28,2)) AS later_revenue
      FROM p JOIN o USING (receipt_id) GROUP BY product_id)
SELECT product_id, n_customers, n_returned, {sql_exact_pct('n_returned', 'n_customers')} AS return_pct, later_revenue FROM g
"""

# Reference SQL for DuckDB: best customers who buy five times what a product's typical buyer does.
WHOLESALE_CANDIDATES_SQL = _ITEMS + """,
b AS (SELECT customer_id, product_id, CAST(sum(quantity) AS DECIMAL(28,3)) AS packs, count(DISTINCT CASE WHEN quantity > 0 THEN receipt_id END) AS n_receipts,
             CAST(sum(amount) AS DECIMAL(28,2)) AS revenue
      FROM items WHERE product_id NOT IN (SELECT product_id FROM products WHERE category = 'packaging') GROUP BY 1, 2 HAVING sum(quantity) > 0),
t AS (SELECT product_id, median(CAST(packs * 1000 AS DOUBLE)) / 1000 AS typical_packs FROM b GROUP BY product_id)
SELECT customer_id, product_id, packs, typical_packs, n_receipts, revenue
FROM b JOIN t USING (product_id) JOIN scored USING (customer_id) WHERE segment IN ('111', '112') AND packs >= 5 * typical_packs
"""

# Reference SQL for DuckDB: points left on each card and how old they are.
BONUS_POINTS_BALANCE_SQL = _CLEAN + """,
p AS (SELECT c.customer_id, c.ts, c.receipt_id, coalesce(s.bonus_earned, 0) AS e, coalesce(s.bonus_spent, 0) AS s FROM clean c JOIN store s USING (receipt_id)),
r AS (SELECT *, sum(e) OVER (PARTITION BY customer_id ORDER BY ts, receipt_id ROWS UNBOUNDED PRECEDING) AS so_far, sum(s) OVER (PARTITION BY customer_id) AS gone FROM p),
g AS (SELECT customer_id, CAST(sum(e) AS DECIMAL(28,2)) AS earned, CAST(sum(s) AS DECIMAL(28,2)) AS spent, min(ts) FILTER (so_far > gone) AS oldest,
             coalesce(sum(e) FILTER (ts <= (SELECT max(ts) FROM clean) - INTERVAL 180 DAY), 0) AS long_ago FROM r GROUP BY customer_id)
SELECT customer_id, earned, spent, CAST(earned - spent AS DECIMAL(28,2)) AS balance, CASE WHEN earned > spent THEN oldest END AS oldest_unspent_at,
  CAST(CASE WHEN earned > spent THEN least(earned - spent, greatest(long_ago - spent, 0)) ELSE 0 END AS DECIMAL(28,2)) AS old_points FROM g
"""
