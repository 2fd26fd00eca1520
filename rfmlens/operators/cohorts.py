"""Totals and cohorts read straight off the profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.duckdb_text import sql_exact_pct
from rfmlens.functions.money import MONEY_WIDE, exact_share_pct
from rfmlens.operators.profile import CUSTOMER_PROFILE_SQL


def total_revenue(profile: DataFrame) -> DataFrame:
    """Sum of monetary over every profile row; NULL when none is non-NULL."""
    return profile.agg(F.sum("monetary").cast(MONEY_WIDE).alias("revenue"))


def recent_customers(profile: DataFrame, days: Sequence[int] = (0, 1)) -> DataFrame:
    """Profile rows whose recency is one of ``days``."""
    return profile.agg(
        F.count_if(F.col("recency").isin(list(days))).cast("bigint").alias("n_customers")
    )


def one_time_buyers(profile: DataFrame, frequency: int = 1) -> DataFrame:
    """Spend of every customer with exactly ``frequency`` receipts, largest first
    (NULL spend first), then by customer_id with NULL last."""
    return (
        profile.where(F.col("frequency") == F.lit(frequency))
        .select("customer_id", "monetary")
        .orderBy(F.desc_nulls_first("monetary"), F.asc_nulls_last("customer_id"))
    )


def one_time_revenue_share(profile: DataFrame, frequency: int = 1) -> DataFrame:
    """Total revenue, the cohort's revenue and its exact percentage share."""
    totals = profile.agg(
        F.sum("monetary").cast(MONEY_WIDE).alias("revenue"),
        F.sum(F.when(F.col("frequency") == F.lit(frequency), F.col("monetary")))
        .cast(MONEY_WIDE)
        .alias("cohort_revenue"),
    )
    return totals.select(
        "revenue",
        "cohort_revenue",
        exact_share_pct(F.col("cohort_revenue"), F.col("revenue")).alias("share_pct"),
    )


_PROFILE_CTE = f"WITH profile AS ({CUSTOMER_PROFILE_SQL})"

# Reference SQL for DuckDB: total revenue over every profile row.
TOTAL_REVENUE_SQL = _PROFILE_CTE + """
SELECT CAST(sum(monetary) AS DECIMAL(28,2)) AS revenue FROM profile
"""

# Reference SQL for DuckDB: customers seen under 48 hours before the anchor.
RECENT_CUSTOMERS_SQL = _PROFILE_CTE + """
SELECT CAST(count(*) FILTER (WHERE recency IN (0, 1)) AS BIGINT) AS n_customers FROM profile
"""

# Reference SQL for DuckDB: spend of the one-receipt customers, largest first.
ONE_TIME_BUYERS_SQL = _PROFILE_CTE + """
SELECT customer_id, monetary FROM profile WHERE frequency = 1
ORDER BY monetary DESC NULLS FIRST, customer_id NULLS LAST
"""

# Reference SQL for DuckDB: the one-receipt customers' share of revenue.
ONE_TIME_REVENUE_SHARE_SQL = _PROFILE_CTE + f""",
t AS (SELECT CAST(sum(monetary) AS DECIMAL(28,2)) AS revenue,
             CAST(sum(monetary) FILTER (WHERE frequency = 1) AS DECIMAL(28,2)) AS cohort_revenue
      FROM profile)
SELECT revenue, cohort_revenue, {sql_exact_pct('cohort_revenue', 'revenue')} AS share_pct FROM t
"""
