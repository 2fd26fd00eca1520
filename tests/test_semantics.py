"""The study's rules on small made-up inputs: periods, repeats, score edges, ties,
exact money and NULL handling."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rfmlens.operators import bands, scoring, segments, stats
from rfmlens.operators.profile import customer_profile

RECEIPTS = "customer_id string, receipt_id string, ts timestamp_ntz, amount decimal(18,2)"
PROFILE = "customer_id string, recency bigint, frequency bigint, monetary decimal(28,2), span_days bigint"


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def test_recency_counts_whole_24_hour_periods(spark):
    # Made-up receipts: the anchor is 01:00 on 2 January; 23:00 the day before is 0 days.
    rows = [
        ("a", "R1", _t("2025-01-01 23:00:00"), Decimal("1.00")),
        ("b", "R2", _t("2025-01-02 01:00:00"), Decimal("1.00")),
        ("c", "R3", _t("2024-12-31 01:00:00"), Decimal("1.00")),
    ]
    got = {r.customer_id: r.recency for r in customer_profile(spark.createDataFrame(rows, RECEIPTS)).collect()}
    assert got == {"a": 0, "b": 0, "c": 2}


def test_repeats_raise_monetary_but_not_frequency(spark):
    # Made-up receipts: R1 delivered twice, and a row without a card.
    rows = [
        ("a", "R1", _t("2025-01-01 10:00:00"), Decimal("5.00")),
        ("a", "R1", _t("2025-01-01 10:00:00"), Decimal("5.00")),
        ("a", "R2", _t("2025-01-03 10:00:00"), Decimal("2.50")),
        (None, "R3", _t("2025-01-02 10:00:00"), Decimal("7.00")),
    ]
    got = {r.customer_id: r for r in customer_profile(spark.createDataFrame(rows, RECEIPTS)).collect()}
    assert got["a"].frequency == 2 and got["a"].monetary == Decimal("12.50") and got["a"].span_days == 2
    assert got[None].frequency == 1 and got[None].recency == 1


@pytest.mark.parametrize(
    "recency,frequency,monetary,code",
    [
        (89, 50, "100000.00", "111"),
        (90, 49, "99999.99", "222"),
        (179, 5, "1500.00", "222"),
        (180, 4, "1499.99", "333"),
        (None, 1, "10.00", "33"),
        (0, 1, None, "13"),
    ],
)
def test_score_edges_and_null_digits(spark, recency, frequency, monetary, code):
    m = None if monetary is None else Decimal(monetary)
    prof = spark.createDataFrame([("a", recency, frequency, m, 0)], PROFILE)
    (row,) = scoring.score_customers(prof).collect()
    assert row.segment == code


def test_tied_mode_takes_the_smallest_and_median_interpolates(spark):
    # Made-up profile: frequency 2 and 5 both occur twice; four values, median between.
    rows = [("a", 1, 2, Decimal("1.00"), 0), ("b", 2, 2, Decimal("2.00"), 0),
            ("c", 3, 5, Decimal("3.00"), 0), ("d", 4, 5, Decimal("4.00"), 0)]
    got = {r.metric: r for r in stats.metric_summary(spark.createDataFrame(rows, PROFILE)).collect()}
    assert got["frequency"].mode == Decimal("2.00")
    assert got["frequency"].median == 3.5
    assert got["recency"].median == 2.5


def test_mean_rounds_a_half_cent_once(spark):
    # Made-up spends whose exact mean is 0.005, which must round up to 0.01.
    rows = [("a", 1, 1, Decimal("0.01"), 0), ("b", 1, 1, Decimal("0.00"), 0)]
    got = {r.metric: r for r in stats.metric_summary(spark.createDataFrame(rows, PROFILE)).collect()}
    assert got["monetary"].mean == Decimal("0.01")


def test_empty_band_counts_zero(spark):
    rows = [("a", 10, 1, Decimal("1.00"), 0), ("b", 250, 1, Decimal("1.00"), 0)]
    out = bands.recency_distribution(spark.createDataFrame(rows, PROFILE)).collect()
    assert [r.n_customers for r in out] == [1, 0, 1, 0]


def test_segment_summary_keeps_short_codes(spark):
    rows = [("a", None, 1, Decimal("1.00"), 0), ("b", 10, 60, Decimal("200000.00"), 0)]
    summary = segments.segment_summary(scoring.with_scores(spark.createDataFrame(rows, PROFILE)))
    assert {r.segment: r.n_customers for r in summary.collect()} == {"33": 1, "111": 1}
