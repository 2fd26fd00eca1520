"""Reduce receipts to one profile row per customer: recency, frequency, monetary, span.

The anchor is the latest purchase time in the data, not today.  It is a scalar
subquery, so Spark computes it once in its own small job (a one-column scan and a
partial max) and substitutes the value; no join is needed.  The grouping is written
before anything touches the anchor, so the big aggregation runs first and the anchor
only meets one row per customer.

The distinct receipt count makes Spark aggregate in two steps, first by
``(customer_id, receipt_id)`` and then by ``customer_id`` with a map-side partial
aggregate.  A shared walk-in card holding a large share of all rows is therefore spread
over many tasks in the first step and pre-combined before the second shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.money import MONEY_WIDE
from rfmlens.functions.text import normalise_card
from rfmlens.functions.time import whole_days

PROFILE_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "span_days")


def _per_customer(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("customer_id").agg(
        F.max("ts").alias("last_ts"),
        F.min("ts").alias("first_ts"),
        F.count_distinct("receipt_id").alias("frequency"),
        F.sum(F.col("amount").cast(MONEY_WIDE)).cast(MONEY_WIDE).alias("monetary"),
    )


def finish_profile(per_customer: DataFrame, anchor: Column) -> DataFrame:
    """Profile columns from per-customer ``last_ts, first_ts, frequency, monetary``."""
    return per_customer.select(
        "customer_id",
        whole_days(anchor, F.col("last_ts"), non_negative=True).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
        whole_days(F.col("last_ts"), F.col("first_ts"), non_negative=True).alias("span_days"),
    )


def profile_columns(receipts: DataFrame, anchor: Column) -> DataFrame:
    """The profile of ``receipts`` with recency counted to ``anchor``, not before the latest."""
    return finish_profile(_per_customer(receipts), anchor)


def latest_ts(receipts: DataFrame) -> Column:
    """The data's latest non-NULL purchase time, as a scalar subquery column."""
    return receipts.agg(F.max("ts")).scalar()


def customer_profile(receipts: DataFrame) -> DataFrame:
    """One row per distinct ``customer_id`` (NULL included) at the data's latest time.

    ``receipts`` has at least ``customer_id, receipt_id, ts, amount``.  recency and
    span_days are whole 24-hour periods; frequency counts distinct non-NULL receipt ids;
    monetary sums non-NULL amounts exactly (repeated rows add to it).
    """
    return finish_profile(_per_customer(receipts), latest_ts(receipts))


def customer_profile_as_of(receipts: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """The profile as it stood at ``as_of``: receipts after it are ignored and the anchor
    is ``as_of`` itself.  The time filter reaches the Parquet scan."""
    anchor = F.lit(as_of).cast("timestamp_ntz") if isinstance(as_of, str) else F.lit(as_of)
    anchor = anchor.cast("timestamp_ntz")
    kept = receipts.where(F.col("ts").isNotNull() & (F.col("ts") <= anchor))
    return finish_profile(_per_customer(kept), anchor)


def customer_profile_before(receipts: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """The profile from receipts strictly before ``cutoff``, anchored at their latest time."""
    limit = F.lit(cutoff).cast("timestamp_ntz")
    kept = receipts.where(F.col("ts").isNotNull() & (F.col("ts") < limit))
    return finish_profile(_per_customer(kept), latest_ts(kept))


# Reference SQL for DuckDB over the raw table ``cheques``: the profile at the latest time.
CUSTOMER_PROFILE_SQL = """
WITH anchor AS (SELECT max(ts) AS a FROM cheques),
per_card AS (
  SELECT card AS customer_id, max(ts) AS last_ts, min(ts) AS first_ts,
         count(DISTINCT receipt_id) AS frequency,
         CAST(sum(CAST(amount AS DECIMAL(28,2))) AS DECIMAL(28,2)) AS monetary
  FROM cheques GROUP BY card
)
SELECT customer_id,
       CAST(floor((epoch_us(anchor.a) - epoch_us(last_ts)) / 86400000000.0) AS BIGINT) AS recency,
       CAST(frequency AS BIGINT) AS frequency,
       monetary,
       CAST(floor((epoch_us(last_ts) - epoch_us(first_ts)) / 86400000000.0) AS BIGINT) AS span_days
FROM per_card, anchor
"""

# Reference SQL for DuckDB: the profile as it stood at 2025-01-01 00:00.
CUSTOMER_PROFILE_AS_OF_SQL = """
WITH anchor AS (SELECT TIMESTAMP '2025-01-01 00:00:00' AS a),
kept AS (SELECT * FROM cheques WHERE ts IS NOT NULL AND ts <= TIMESTAMP '2025-01-01 00:00:00'),
per_card AS (
  SELECT card AS customer_id, max(ts) AS last_ts, min(ts) AS first_ts,
         count(DISTINCT receipt_id) AS frequency,
         CAST(sum(CAST(amount AS DECIMAL(28,2))) AS DECIMAL(28,2)) AS monetary
  FROM kept GROUP BY card
)
SELECT customer_id,
       CAST(floor((epoch_us(anchor.a) - epoch_us(last_ts)) / 86400000000.0) AS BIGINT) AS recency,
       CAST(frequency AS BIGINT) AS frequency,
       monetary,
       CAST(floor((epoch_us(last_ts) - epoch_us(first_ts)) / 86400000000.0) AS BIGINT) AS span_days
FROM per_card, anchor
"""


def known_customer(
    valid_from: dt.datetime | str = "2000-01-01 00:00:00",
    valid_to: dt.datetime | str = "2030-01-01 00:00:00",
    excluded_cards: tuple[str, ...] = ("9000000000000",),
) -> Column:
    """The card of a store receipt, normalised (trimmed, lower-cased), if it is a known customer's.

    NULL for receipts without a card, with a till-clock fault or no amount, and for those of the
    excluded shared cards.
    """
    card, ts = normalise_card("card"), F.col("ts")
    start = F.lit(valid_from).cast("timestamp_ntz")
    end = F.lit(valid_to).cast("timestamp_ntz")
    usable = (ts >= start) & (ts < end) & F.col("amount").isNotNull()
    return F.when(usable & ~card.isin(list(excluded_cards)), card)


def clean_receipts(store: DataFrame, **kept) -> DataFrame:
    """Receipts of the store that belong to a :func:`known_customer`, which takes the arguments
    ``kept``; it is their ``customer_id``."""
    return store.withColumn("customer_id", known_customer(**kept)).drop("card").where(F.col("customer_id").isNotNull())


def customer_profile_clean(store: DataFrame, **kept) -> DataFrame:
    """The profile of the store's :func:`clean_receipts`, which takes the arguments ``kept``."""
    return customer_profile(clean_receipts(store, **kept))
