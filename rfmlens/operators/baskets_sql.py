"""DuckDB reference SQL for the basket reports, over the raw tables."""

from __future__ import annotations

from rfmlens.functions.duckdb_text import sql_exact_pct
from rfmlens.operators.scoring import SCORE_CUSTOMERS_SQL
from rfmlens.operators.store import RECEIPT_STORE_UPSERT_SQL

_ITEMS = f"""
WITH store AS ({RECEIPT_STORE_UPSERT_SQL}),
items AS (
  SELECT s.card AS customer_id, l.receipt_id, l.line_no, l.product_id, l.quantity, l.amount, s.ts
  FROM (SELECT DISTINCT * FROM cheque_lines WHERE product_id IS NOT NULL) l
  JOIN store s ON l.receipt_id = s.receipt_id),
scored AS ({SCORE_CUSTOMERS_SQL})
"""

# Reference SQL for DuckDB: receipt lines attached to their store receipt's card.
RECEIPT_ITEMS_BUILD_SQL = _ITEMS + "SELECT * FROM items"

# Reference SQL for DuckDB: each segment's five products with the most line revenue.
SEGMENT_TOP_PRODUCTS_SQL = _ITEMS + """,
seg AS (
  SELECT sc.segment, i.product_id, CAST(count(DISTINCT i.receipt_id) AS BIGINT) AS n_receipts,
         CAST(sum(i.quantity) AS DECIMAL(22,3)) AS quantity, CAST(sum(i.amount) AS DECIMAL(28,2)) AS revenue
  FROM items i JOIN scored sc ON i.customer_id IS NOT DISTINCT FROM sc.customer_id
  GROUP BY sc.segment, i.product_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY segment ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank FROM seg)
SELECT r.segment, r.rank, r.product_id, p.name, p.category, r.n_receipts, r.quantity, r.revenue
FROM r LEFT JOIN products p ON r.product_id = p.product_id WHERE r.rank <= 5
"""

# Reference SQL for DuckDB: line revenue of each segment by product category.
SEGMENT_CATEGORY_MIX_SQL = _ITEMS + """,
seg AS (
  SELECT sc.segment, coalesce(p.category, 'unknown') AS category,
         CAST(count(DISTINCT i.receipt_id) AS BIGINT) AS n_receipts, CAST(sum(i.amount) AS DECIMAL(28,2)) AS revenue
  FROM items i JOIN scored sc ON i.customer_id IS NOT DISTINCT FROM sc.customer_id
  LEFT JOIN products p ON i.product_id = p.product_id
  GROUP BY 1, 2),
t AS (SELECT segment, CAST(sum(revenue) AS DECIMAL(28,2)) AS total FROM seg GROUP BY segment)
SELECT seg.segment, category, n_receipts, revenue, {pct} AS share_pct
FROM seg JOIN t ON seg.segment IS NOT DISTINCT FROM t.segment
""".replace("{pct}", sql_exact_pct("revenue", "total"))

# Reference SQL for DuckDB: days between consecutive purchases, per segment.
PURCHASE_CADENCE_SQL = f"""
WITH scored AS ({SCORE_CUSTOMERS_SQL}),
p AS (SELECT card, receipt_id, min(ts) AS t FROM cheques
      WHERE card IS NOT NULL AND receipt_id IS NOT NULL GROUP BY card, receipt_id HAVING min(ts) IS NOT NULL),
g AS (SELECT card, CAST(floor((epoch_us(t) - epoch_us(lag(t) OVER w)) / 86400000000.0) AS BIGINT) AS gap
      FROM p WINDOW w AS (PARTITION BY card ORDER BY t, receipt_id)),
j AS (SELECT sc.segment, g.card, g.gap FROM g JOIN scored sc ON g.card = sc.customer_id WHERE g.gap IS NOT NULL)
SELECT segment, CAST(count(DISTINCT card) AS BIGINT) AS n_customers, CAST(count(*) AS BIGINT) AS n_gaps,
  CAST(sum(gap) AS DOUBLE) / count(*) AS avg_gap_days, quantile_cont(CAST(gap AS DOUBLE), 0.5) AS median_gap_days
FROM j GROUP BY segment
"""

# Reference SQL for DuckDB: cards of each segment per pharmacy.
SHOP_SEGMENT_MIX_SQL = f"""
WITH scored AS ({SCORE_CUSTOMERS_SQL}),
r AS (SELECT nullif(upper(trim(shop)), '') AS shop_id, card, amount FROM cheques),
pc AS (SELECT shop_id, card, sum(amount) AS spend FROM r WHERE shop_id IS NOT NULL AND card IS NOT NULL GROUP BY 1, 2)
SELECT pc.shop_id, ph.city, sc.segment, CAST(count(*) AS BIGINT) AS n_customers, CAST(sum(spend) AS DECIMAL(28,2)) AS revenue
FROM pc JOIN scored sc ON pc.card = sc.customer_id LEFT JOIN pharmacies ph ON pc.shop_id = ph.shop_id
GROUP BY pc.shop_id, ph.city, sc.segment
"""

# Reference SQL for DuckDB: the profile of the cleaned receipt store.
CUSTOMER_PROFILE_CLEAN_SQL = f"""
WITH store AS ({RECEIPT_STORE_UPSERT_SQL}),
k AS (SELECT nullif(lower(regexp_replace(card, '^\\s+|\\s+$', '', 'g')), '') AS customer_id, receipt_id, ts, amount FROM store),
kept AS (SELECT * FROM k WHERE customer_id IS NOT NULL AND customer_id <> '9000000000000' AND ts IS NOT NULL
         AND ts >= TIMESTAMP '2000-01-01' AND ts < TIMESTAMP '2030-01-01' AND amount IS NOT NULL),
anchor AS (SELECT max(ts) AS a FROM kept),
per_card AS (SELECT customer_id, max(ts) AS last_ts, min(ts) AS first_ts, count(DISTINCT receipt_id) AS frequency,
                    CAST(sum(CAST(amount AS DECIMAL(28,2))) AS DECIMAL(28,2)) AS monetary FROM kept GROUP BY customer_id)
SELECT customer_id,
  CAST(floor((epoch_us(anchor.a) - epoch_us(last_ts)) / 86400000000.0) AS BIGINT) AS recency,
  CAST(frequency AS BIGINT) AS frequency, monetary,
  CAST(floor((epoch_us(last_ts) - epoch_us(first_ts)) / 86400000000.0) AS BIGINT) AS span_days
FROM per_card, anchor
"""
