"""Segment history of each card as validity intervals (a type-2 slowly changing table).

An interval is a maximal run of consecutive snapshots in which the card keeps the same
segment.  ``valid_to`` is the first snapshot with a different segment, NULL while the
run is still going; a card that appears stays in every later snapshot.

``build_history`` derives all intervals from a snapshot table at once, with windows
partitioned by card: after the snapshot step each card has at most one row per
snapshot, so these partitions are small however skewed the receipts are.

``merge_month`` applies one new snapshot to the open intervals only.  It returns the
intervals closed by this month (to be appended) and the new set of open intervals (to
replace the previous set); closed intervals of earlier months are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("customer_id", "segment", "valid_from", "valid_to", "is_current")


def build_history(snapshots: DataFrame) -> DataFrame:
    """Intervals from ``customer_id, as_of, segment`` rows (one per card and snapshot)."""
    by_card = Window.partitionBy("customer_id").orderBy("as_of")
    starts = (
        snapshots.select("customer_id", "as_of", "segment")
        .withColumn("_prev", F.lag("segment").over(by_card))
        .withColumn("_first", F.row_number().over(by_card) == 1)
        .where(F.col("_first") | ~F.col("_prev").eqNullSafe(F.col("segment")))
    )
    return starts.select(
        "customer_id",
        "segment",
        F.col("as_of").alias("valid_from"),
        F.lead("as_of").over(by_card).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_month(open_intervals: DataFrame, month: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply one snapshot (``customer_id, as_of, segment``) to the open intervals.

    Returns ``(closed, still_open)``: intervals this month closes, with ``valid_to`` set
    to the month, and the open intervals after the month.  A card whose segment is
    unchanged keeps its interval; a new card or a changed segment opens one.
    """
    cur = open_intervals.select(
        "customer_id",
        F.col("segment").alias("_old_segment"),
        F.col("valid_from").alias("_old_from"),
    )
    new = month.select("customer_id", F.col("segment").alias("_new_segment"), F.col("as_of").alias("_as_of"))
    both = cur.join(new, "customer_id", "full_outer")
    changed = F.col("_as_of").isNotNull() & F.col("_old_from").isNotNull() & ~F.col(
        "_old_segment"
    ).eqNullSafe(F.col("_new_segment"))
    keeps_old = F.col("_as_of").isNull() | (F.col("_old_from").isNotNull() & ~changed)
    closed = both.where(changed).select(
        "customer_id",
        F.col("_old_segment").alias("segment"),
        F.col("_old_from").alias("valid_from"),
        F.col("_as_of").alias("valid_to"),
        F.lit(False).alias("is_current"),
    )
    still_open = both.select(
        "customer_id",
        F.when(keeps_old, F.col("_old_segment")).otherwise(F.col("_new_segment")).alias("segment"),
        F.when(keeps_old, F.col("_old_from")).otherwise(F.col("_as_of")).alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return closed, still_open
