"""Every card's profile and segment at several past times, from one pass over receipts.

A row of the receipts counts towards snapshot ``j`` when its purchase time lies before
``s_j`` (or at or before it, for as-of profiles).  Each row is tagged with the index of
the first snapshot it counts towards, so it counts towards that one and every later one.
The work is then two aggregations, a running total and no join:

1. ``(card, receipt)``: the first bucket of each receipt, so a receipt is counted once
   from the snapshot where it first appears.  Nothing else is kept per receipt.  The key is
   fine-grained, so a shared card holding a third of all rows is spread over many tasks.
2. ``(card, bucket)``: latest and earliest time, amount and receipts first seen.  These are
   plain partial aggregates, combined map-side, so a task sends at most one short row per
   card and bucket to the shuffle.

A card's state at a snapshot is the running total over its buckets up to it, and stays the
same until the card's next bucket.  A card has at most one row per snapshot here, so these
windows are small however many receipts it has.  For profiles "before" a time, the anchor of
snapshot ``j`` is the latest purchase time before ``s_j``; all anchors come from one scalar
subquery returning an array.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rfmlens.functions.money import MONEY_WIDE, exact_share_pct
from rfmlens.functions.time import whole_days
from rfmlens.operators.scoring import DEFAULT_THRESHOLDS, Thresholds, with_scores

SNAPSHOT_COLUMNS = ("as_of", "customer_id", "recency", "frequency", "monetary", "span_days")


def month_starts(first: str, last: str) -> list[dt.datetime]:
    """Midnight of the first day of each month from ``first`` to ``last`` inclusive."""
    start = dt.datetime.fromisoformat(first)
    end = dt.datetime.fromisoformat(last)
    out = []
    y, m = start.year, start.month
    while dt.datetime(y, m, 1) <= end:
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _as_datetime(value: dt.datetime | str) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def _ts_lit(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _first_bucket(ts: Column, snapshots: Sequence[dt.datetime], inclusive: bool) -> Column:
    """Index of the first snapshot the row counts towards; NULL after the last one."""
    expr = None
    for j, s in enumerate(snapshots):
        cond = (ts <= _ts_lit(s)) if inclusive else (ts < _ts_lit(s))
        expr = F.when(cond, F.lit(j)) if expr is None else expr.when(cond, F.lit(j))
    return expr


def profile_snapshots(
    receipts: DataFrame,
    snapshots: Sequence[dt.datetime | str],
    inclusive: bool,
) -> DataFrame:
    """``as_of, customer_id, recency, frequency, monetary, span_days`` for each snapshot
    time and each card (NULL card included) with at least one counted row.

    ``inclusive=True`` gives the as-of profile: rows at or before ``as_of``, anchored at
    ``as_of``.  ``inclusive=False`` gives the profile before ``as_of``: rows strictly
    before it, anchored at the latest such purchase time.
    """
    snaps = sorted({_as_datetime(s) for s in snapshots})
    if not snaps:
        raise ValueError("at least one snapshot time is needed")
    k = len(snaps)
    rows = receipts.where(F.col("ts").isNotNull()).select(
        "customer_id",
        "receipt_id",
        "ts",
        F.col("amount").cast(MONEY_WIDE).alias("amount"),
        _first_bucket(F.col("ts"), snaps, inclusive).alias("_b"),
    ).where(F.col("_b").isNotNull())

    firsts = (
        rows.where(F.col("receipt_id").isNotNull())
        .groupBy("customer_id", "receipt_id")
        .agg(F.min("_b").alias("_b"))
        .select("customer_id", "_b", F.lit(1).cast("bigint").alias("_n"))
    )
    entries = rows.select("customer_id", "_b", "ts", "amount", F.lit(0).cast("bigint").alias("_n"))
    per_bucket = (
        entries.unionByName(firsts, allowMissingColumns=True)
        .groupBy("customer_id", "_b")
        .agg(
            F.max("ts").alias("_hi"),
            F.min("ts").alias("_lo"),
            F.sum("amount").cast(MONEY_WIDE).alias("_amt"),
            F.sum("_n").alias("_n"),
        )
    )
    in_order = Window.partitionBy("customer_id").orderBy("_b")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("_b").over(in_order) - 1, F.lit(k - 1))
    long_df = per_bucket.select(
        "customer_id",
        F.max("_hi").over(so_far).alias("_last"),
        F.min("_lo").over(so_far).alias("_first"),
        F.sum("_n").over(so_far).alias("frequency"),
        F.sum("_amt").over(so_far).cast(MONEY_WIDE).alias("monetary"),
        F.sequence("_b", until).alias("_at"),
    ).withColumn("_j", F.explode("_at"))
    as_of = F.element_at(F.array(*[_ts_lit(s) for s in snaps]), F.col("_j") + 1)
    if inclusive:
        anchor = as_of
    else:
        anchors = rows.agg(
            F.array(*[F.max(F.when(F.col("_b") <= F.lit(j), F.col("ts"))) for j in range(k)])
        ).scalar()
        anchor = F.element_at(anchors, F.col("_j") + 1)
    return long_df.select(
        as_of.alias("as_of"),
        "customer_id",
        whole_days(anchor, F.col("_last"), non_negative=True).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        "monetary",
        whole_days(F.col("_last"), F.col("_first"), non_negative=True).alias("span_days"),
    )


def segment_counts(scored_snapshots: DataFrame) -> DataFrame:
    """``as_of, segment, n_customers, revenue`` per snapshot and segment present."""
    return (
        scored_snapshots.groupBy("as_of", "segment")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_customers"),
            F.sum("monetary").cast(MONEY_WIDE).alias("revenue"),
        )
        .orderBy("as_of", F.asc_nulls_last("segment"))
    )


def month_revenue_by_segment(
    receipts: DataFrame, scored_snapshots: DataFrame, months: Sequence[dt.datetime]
) -> DataFrame:
    """Revenue of each calendar month split by the segment its buyers held at the month's
    start: ``month_start, segment, n_buyers, revenue, month_revenue, share_pct``.

    Receipt rows are placed in the month of their purchase time (rows without a time
    are left out, since they belong to no month) and summed per card and month before
    anything is joined, so a shared card is one row per month.  That table meets the
    snapshots (one row per card and month start) on both keys, NULL card included.  A
    buyer with no purchase before the month start has no snapshot row and is counted
    under ``'new'``; a snapshot row without a code keeps a NULL segment.
    """
    starts = [_ts_lit(m) for m in months]
    after_last = (max(months).replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    month = F.date_trunc("month", F.col("ts")).cast("timestamp_ntz")
    per_card = (
        # The time range reaches the Parquet scan; the month list then drops the gaps.
        receipts.where((F.col("ts") >= _ts_lit(min(months))) & (F.col("ts") < _ts_lit(after_last)))
        .withColumn("month_start", month)
        .where(F.col("month_start").isin(*starts))
        .groupBy("month_start", "customer_id")
        .agg(F.sum(F.col("amount").cast(MONEY_WIDE)).cast(MONEY_WIDE).alias("revenue"))
    )
    held = scored_snapshots.select(
        F.col("as_of").alias("_as_of"),
        F.col("customer_id").alias("_card"),
        "segment",
        F.lit(True).alias("_seen"),
    )
    joined = per_card.join(
        held,
        (F.col("month_start") == F.col("_as_of")) & F.col("customer_id").eqNullSafe(F.col("_card")),
        "left",
    )
    label = F.when(F.col("_seen").isNull(), F.lit("new")).otherwise(F.col("segment"))
    per_segment = joined.groupBy("month_start", label.alias("segment")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_buyers"),
        F.sum("revenue").cast(MONEY_WIDE).alias("revenue"),
    )
    # A month has at most a few dozen segment rows, so its total is a window over them.
    total = F.sum("revenue").over(Window.partitionBy("month_start")).cast(MONEY_WIDE)
    return (
        per_segment.withColumn("month_revenue", total)
        .withColumn("share_pct", exact_share_pct(F.col("revenue"), F.col("month_revenue")))
        .orderBy("month_start", F.asc_nulls_last("segment"))
    )


def two_date_segments(
    receipts: DataFrame,
    as_of_1: dt.datetime | str,
    as_of_2: dt.datetime | str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """One row per non-NULL card present at ``as_of_2``: its as-of segment, recency and
    monetary at both dates (``*_from`` NULL when the card had no rows by ``as_of_1``).

    Both profiles come from the same pass; a card present at the first date is also
    present at the second, so the two sides meet without a join.
    """
    t1, t2 = _as_datetime(as_of_1), _as_datetime(as_of_2)
    if not t1 < t2:
        raise ValueError("as_of_1 must be before as_of_2")
    snaps = with_scores(
        profile_snapshots(receipts.where(F.col("customer_id").isNotNull()), [t1, t2], inclusive=True),
        thresholds,
    )
    first = F.col("as_of") == _ts_lit(t1)
    return snaps.groupBy("customer_id").agg(
        F.max(F.when(first, F.col("segment"))).alias("segment_from"),
        F.max(F.when(~first, F.col("segment"))).alias("segment_to"),
        F.max(F.when(first, F.col("recency"))).alias("recency_from"),
        F.max(F.when(~first, F.col("recency"))).alias("recency_to"),
        F.max(F.when(first, F.col("monetary"))).alias("monetary_from"),
        F.max(F.when(~first, F.col("monetary"))).alias("monetary_to"),
        F.count(F.when(~first, F.lit(1))).alias("_at_2"),
    ).where(F.col("_at_2") > 0).drop("_at_2")
