"""Audit of the receipt table: counts, repeats, missing values, late loads, versions.

Nothing here removes rows.  Repeats are found by grouping on the compared columns,
which treats NULL as equal to NULL and compares text exactly; groups of identical rows
are small, so the shuffle on all columns spreads evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.time import whole_days

CHEQUE_COLUMNS = (
    "receipt_id",
    "ts",
    "shop",
    "card",
    "bonus_earned",
    "bonus_spent",
    "gross_amount",
    "amount",
    "loaded_at",
)


def row_count(receipts: DataFrame) -> DataFrame:
    """Rows as delivered: repeats, corrections and rows with NULLs all count."""
    return receipts.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def duplicate_groups(receipts: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Each distinct row (on ``keys``, default all columns) occurring twice or more,
    with ``copies``."""
    keys = list(keys or receipts.columns)
    return (
        receipts.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .withColumn("copies", F.col("copies").cast("bigint"))
    )


def duplicate_count(receipts: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Number of distinct rows occurring more than once; three copies count 1."""
    return duplicate_groups(receipts, keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_duplicate_groups")
    )


def customer_count(receipts: DataFrame, card: str = "card") -> DataFrame:
    """Distinct non-NULL cards, compared as exact text."""
    return receipts.agg(F.count_distinct(card).cast("bigint").alias("n_customers"))


def data_audit_report(cheques: DataFrame) -> DataFrame:
    """One row: rows, repeated rows, distinct cards, missing required values, time range.

    The three parts are independent aggregates; each is one row, so they are combined
    as scalar subqueries rather than joined.
    """
    dup = duplicate_count(cheques).scalar()
    cards = customer_count(cheques).scalar()
    return cheques.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if(F.col("card").isNull()).cast("bigint").alias("null_card"),
        F.count_if(F.col("receipt_id").isNull()).cast("bigint").alias("null_receipt_id"),
        F.count_if(F.col("ts").isNull()).cast("bigint").alias("null_ts"),
        F.count_if(F.col("amount").isNull()).cast("bigint").alias("null_amount"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    ).select(
        "n_rows",
        dup.alias("n_duplicate_groups"),
        cards.alias("n_customers"),
        "null_card",
        "null_receipt_id",
        "null_ts",
        "null_amount",
        "min_ts",
        "max_ts",
    )


def late_arrival_report(cheques: DataFrame) -> DataFrame:
    """Per load date: rows loaded, rows two or more days late, rows from the future,
    rows without a purchase time and the largest delay in whole days."""
    delay = whole_days(F.col("loaded_at"), F.col("ts"))
    return (
        cheques.select(F.to_date("loaded_at").alias("load_date"), delay.alias("delay"), "ts", "loaded_at")
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_if(F.col("delay") >= 2).cast("bigint").alias("n_late"),
            F.count_if(F.col("ts") > F.col("loaded_at")).cast("bigint").alias("n_future"),
            F.count_if(F.col("ts").isNull()).cast("bigint").alias("n_no_ts"),
            F.max("delay").cast("bigint").alias("max_delay_days"),
        )
        .orderBy("load_date")
    )


# Reference SQL for DuckDB: rows of the receipt table.
ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS n_rows FROM cheques"

# Reference SQL for DuckDB: distinct cards.
CUSTOMER_COUNT_SQL = "SELECT CAST(count(DISTINCT card) AS BIGINT) AS n_customers FROM cheques"

_ALL = ", ".join(CHEQUE_COLUMNS)

# Reference SQL for DuckDB: each repeated row with its number of copies.
DUPLICATE_GROUPS_SQL = f"""
SELECT {_ALL}, CAST(count(*) AS BIGINT) AS copies FROM cheques
GROUP BY ALL HAVING count(*) > 1
"""

# Reference SQL for DuckDB: number of distinct repeated rows.
DUPLICATE_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_duplicate_groups FROM (
  SELECT {_ALL} FROM cheques GROUP BY ALL HAVING count(*) > 1)
"""

# Reference SQL for DuckDB: the one-row audit.
DATA_AUDIT_REPORT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
  CAST((SELECT count(*) FROM (SELECT {_ALL} FROM cheques GROUP BY ALL HAVING count(*) > 1)) AS BIGINT) AS n_duplicate_groups,
  CAST(count(DISTINCT card) AS BIGINT) AS n_customers,
  CAST(count(*) FILTER (WHERE card IS NULL) AS BIGINT) AS null_card,
  CAST(count(*) FILTER (WHERE receipt_id IS NULL) AS BIGINT) AS null_receipt_id,
  CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS null_ts,
  CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_amount,
  min(ts) AS min_ts, max(ts) AS max_ts
FROM cheques
"""

# Reference SQL for DuckDB: per load date, late, future and undated rows.
LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT CAST(loaded_at AS DATE) AS load_date, ts, loaded_at,
         CAST(floor((epoch_us(loaded_at) - epoch_us(ts)) / 86400000000.0) AS BIGINT) AS delay
  FROM cheques)
SELECT load_date, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE delay >= 2) AS BIGINT) AS n_late,
  CAST(count(*) FILTER (WHERE ts > loaded_at) AS BIGINT) AS n_future,
  CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS n_no_ts,
  CAST(max(delay) AS BIGINT) AS max_delay_days
FROM d GROUP BY load_date ORDER BY load_date
"""

# Reference SQL for DuckDB: the receipt table in the analysis schema.
RECEIPT_LOAD_SQL = """
SELECT receipt_id, ts, shop, card AS customer_id, bonus_earned, bonus_spent, gross_amount, amount
FROM cheques
"""
