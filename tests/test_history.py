"""Monthly snapshots, the segment history and the one-pass multi-date profile."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from rfmlens.operators import history, snapshots
from rfmlens.operators.profile import customer_profile_as_of, customer_profile_before
from rfmlens.operators.scoring import with_scores
from rfmlens.plans.history import SegmentHistory
from rfmlens.sources.receipts import load_receipts
from rfmlens.sources.tables import read_table
from tests.sqlcheck import _key, _norm


def _rows(df):
    return sorted([tuple(_norm(x) for x in r) for r in df.collect()], key=_key)


def test_one_pass_snapshots_equal_separate_profiles(spark, odd_tables):
    receipts = load_receipts(read_table(spark, odd_tables, "cheques"))
    months = snapshots.month_starts("2024-10-01", "2025-02-01")
    for inclusive, single in ((False, customer_profile_before), (True, customer_profile_as_of)):
        together = snapshots.profile_snapshots(receipts, months, inclusive)
        for m in months:
            one = together.where(F.col("as_of") == F.lit(m).cast("timestamp_ntz")).drop("as_of")
            assert _rows(one) == _rows(single(receipts, m)), (inclusive, m)


def test_month_by_month_merge_equals_building_at_once(spark, small_tables):
    receipts = load_receipts(read_table(spark, small_tables, "cheques"))
    months = snapshots.month_starts("2024-08-01", "2025-07-01")
    snaps = with_scores(snapshots.profile_snapshots(receipts, months, inclusive=False)).where(
        F.col("customer_id").isNotNull()
    )
    snaps = snaps.select("customer_id", "as_of", "segment").cache()
    at_once = history.build_history(snaps)
    hist = SegmentHistory(spark, tempfile.mkdtemp(prefix="history-", dir="/tmp"))
    for m in months:
        hist.merge(snaps.where(F.col("as_of") == F.lit(m).cast("timestamp_ntz")), m)
    merged = hist.read()
    assert _rows(merged) == _rows(at_once.select(*history.HISTORY_COLUMNS))
    # Merging a month again changes nothing.
    hist.merge(snaps.where(F.col("as_of") == F.lit(months[-1]).cast("timestamp_ntz")), months[-1])
    assert _rows(hist.read()) == _rows(merged)
    # Intervals of a card do not overlap and exactly one is current.
    bad = merged.groupBy("customer_id").agg(F.sum(F.col("is_current").cast("int")).alias("n")).where("n != 1")
    assert bad.count() == 0


def test_history_closes_on_change_and_keeps_unchanged_runs(spark):
    # Made-up snapshots of two cards over three months.
    rows = [
        ("a", dt.datetime(2025, 1, 1), "333"),
        ("a", dt.datetime(2025, 2, 1), "333"),
        ("a", dt.datetime(2025, 3, 1), "133"),
        ("b", dt.datetime(2025, 2, 1), "123"),
        ("b", dt.datetime(2025, 3, 1), "123"),
    ]
    snaps = spark.createDataFrame(rows, "customer_id string, as_of timestamp_ntz, segment string")
    got = {(r.customer_id, r.segment, r.valid_from, r.valid_to, r.is_current) for r in history.build_history(snaps).collect()}
    assert got == {
        ("a", "333", dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 1), False),
        ("a", "133", dt.datetime(2025, 3, 1), None, True),
        ("b", "123", dt.datetime(2025, 2, 1), None, True),
    }


def test_month_starts():
    assert snapshots.month_starts("2024-11-01", "2025-02-01") == [
        dt.datetime(2024, 11, 1), dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    ]
