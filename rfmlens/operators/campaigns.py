"""Turn segments into campaigns and contact lists.

The playbook maps a segment code to a campaign and a priority.  It is a small fixed
table (one row per code), so it is broadcast; a code it lacks, including one shortened
by NULL digits, gets campaign 'unassigned' and no priority, so no customer is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.duckdb_text import sql_exact_mean
from rfmlens.functions.money import MONEY_WIDE, exact_mean
from rfmlens.operators.dimensions import bounded_broadcast
from rfmlens.operators.scoring import SCORE_CUSTOMERS_SQL, SCORED_COLUMNS
from rfmlens.operators.topk import top_k_global, top_k_per_group

UNASSIGNED = "unassigned"
ASSIGNED_COLUMNS = (*SCORED_COLUMNS, "campaign", "priority")

# Playbook size above which it is joined with a shuffle rather than broadcast.
MAX_BROADCAST_PLAYBOOK = 100_000


def assign_campaigns(scored: DataFrame, playbook: DataFrame) -> DataFrame:
    """Scored rows with ``campaign`` and ``priority`` from the playbook by exact code.

    The playbook (one row per segment code) is broadcast after its row count is checked
    against ``MAX_BROADCAST_PLAYBOOK``; a larger one is joined with a shuffle.
    """
    book = bounded_broadcast(
        playbook.select(
            F.col("segment").alias("_code"), "campaign", F.col("priority").cast("int").alias("priority")
        ),
        MAX_BROADCAST_PLAYBOOK,
    )
    joined = scored.join(book, scored["segment"] == book["_code"], "left")
    return joined.select(
        *SCORED_COLUMNS,
        F.coalesce(F.col("campaign"), F.lit(UNASSIGNED)).alias("campaign"),
        F.when(F.col("campaign").isNotNull(), F.col("priority")).alias("priority"),
    )


def campaign_summary(assigned: DataFrame) -> DataFrame:
    """Customers, revenue, mean recency and frequency and distinct codes per campaign."""
    return (
        assigned.groupBy("campaign")
        .agg(
            F.max("priority").alias("priority"),
            F.count(F.lit(1)).cast("bigint").alias("n_customers"),
            F.count_distinct(F.coalesce(F.col("segment"), F.lit("\u0000null"))).cast("bigint").alias("n_segments"),
            F.sum("monetary").cast(MONEY_WIDE).alias("revenue"),
            exact_mean(F.sum("recency"), F.count("recency")).alias("avg_recency"),
            exact_mean(F.sum("frequency"), F.count("frequency")).alias("avg_frequency"),
        )
        .orderBy(F.asc_nulls_last("priority"), "campaign")
    )


def campaign_budget_allocation(
    assigned: DataFrame, max_contacts: int = 10000, min_frequency: int = 1
) -> DataFrame:
    """One mailing list under a single budget: eligible cards in priority order, then most
    recent, then highest spend, then card; the first ``max_contacts`` are kept."""
    eligible = assigned.where(
        F.col("customer_id").isNotNull()
        & F.col("priority").isNotNull()
        & (F.col("frequency") >= F.lit(min_frequency))
    )
    order = [
        F.asc("priority"),
        F.asc_nulls_last("recency"),
        F.desc_nulls_last("monetary"),
        F.asc("customer_id"),
    ]
    ranked = top_k_global(eligible, order, max_contacts)
    return ranked.select(
        "customer_id", "campaign", "priority", F.col("rank").cast("bigint").alias("rank")
    ).orderBy("rank")


def campaign_lists(assigned: DataFrame, max_contacts: int = 10000) -> DataFrame:
    """Per campaign, its first ``max_contacts`` cards by recency, spend and card."""
    rows = assigned.where(F.col("customer_id").isNotNull() & (F.col("campaign") != UNASSIGNED))
    order = [F.asc_nulls_last("recency"), F.desc_nulls_last("monetary"), F.asc("customer_id")]
    ranked = top_k_per_group(rows, ["campaign"], order, max_contacts, salt_key=["customer_id"])
    return ranked.select("customer_id", "campaign", F.col("rank").cast("int").alias("rank"))


_ASSIGNED_CTE = f"WITH scored AS ({SCORE_CUSTOMERS_SQL})," + """
assigned AS (
  SELECT s.*, coalesce(p.campaign, 'unassigned') AS campaign, CAST(p.priority AS INTEGER) AS priority
  FROM scored s LEFT JOIN playbook p ON s.segment = p.segment)
"""

# Reference SQL for DuckDB: scored customers with their campaign.
RFM_SEGMENTATION_RUN_SQL = _ASSIGNED_CTE + """
SELECT * FROM assigned ORDER BY segment NULLS LAST, customer_id NULLS LAST
"""

# Reference SQL for DuckDB: customers, revenue and averages per campaign.
CAMPAIGN_SUMMARY_SQL = _ASSIGNED_CTE + f"""
SELECT campaign, max(priority) AS priority, CAST(count(*) AS BIGINT) AS n_customers,
  CAST(count(DISTINCT coalesce(segment, chr(0) || 'null')) AS BIGINT) AS n_segments,
  CAST(sum(monetary) AS DECIMAL(28,2)) AS revenue,
  {sql_exact_mean('sum(recency)', 'count(recency)')} AS avg_recency,
  {sql_exact_mean('sum(frequency)', 'count(frequency)')} AS avg_frequency
FROM assigned GROUP BY campaign
"""

# Reference SQL for DuckDB: the single mailing list under a budget of 10,000.
CAMPAIGN_BUDGET_ALLOCATION_SQL = _ASSIGNED_CTE + """
SELECT customer_id, campaign, priority, rank FROM (
  SELECT customer_id, campaign, priority,
    CAST(row_number() OVER (ORDER BY priority, recency NULLS LAST, monetary DESC NULLS LAST, customer_id) AS BIGINT) AS rank
  FROM assigned WHERE customer_id IS NOT NULL AND priority IS NOT NULL AND frequency >= 1)
WHERE rank <= 10000
"""

# Reference SQL for DuckDB: one list of up to 10,000 cards per campaign.
CAMPAIGN_LIST_EXPORT_SQL = _ASSIGNED_CTE + """
SELECT customer_id, campaign, rank FROM (
  SELECT customer_id, campaign,
    CAST(row_number() OVER (PARTITION BY campaign ORDER BY recency NULLS LAST, monetary DESC NULLS LAST, customer_id) AS INTEGER) AS rank
  FROM assigned WHERE customer_id IS NOT NULL AND campaign <> 'unassigned')
WHERE rank <= 10000
"""
