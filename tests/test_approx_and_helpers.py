"""Approximate distinct counts against exact counts, and the time and text helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rfmlens.functions.time import whole_days
from rfmlens.operators import approx
from rfmlens.sources.export import parse_money_text, parse_time_text
from rfmlens.sources.tables import read_table


def test_small_groups_are_counted_exactly(spark, odd_tables):
    cheques = read_table(spark, odd_tables, "cheques")
    est = approx.approx_daily_active_cards(cheques)
    exact = (
        cheques.where(F.col("ts").isNotNull() & F.col("card").isNotNull())
        .groupBy(F.to_date("ts").alias("purchase_date"))
        .agg(F.count_distinct("card").alias("n"))
    )
    joined = est.join(exact, "purchase_date", "full_outer")
    assert joined.where(F.col("n_cards_est").isNull() | F.col("n").isNull()).count() == 0
    assert joined.where(F.col("n_cards_est") != F.col("n")).count() == 0
    (total,) = approx.approx_customer_count(cheques).first()
    assert total == cheques.select("card").where(F.col("card").isNotNull()).distinct().count()


def test_sampled_estimate_is_within_two_percent(spark):
    # 200,000 made-up card numbers with repeats; the target forces hash sampling.
    cards = spark.range(0, 400_000).select((F.col("id") % 200_000).cast("string").alias("card"), F.lit(1).alias("g"))
    (est,) = approx.approx_distinct(cards, ["g"], "card", target=32768).select("n_est").first()
    assert abs(est - 200_000) / 200_000 < 0.02


def test_empty_table_counts_zero(spark):
    empty = spark.createDataFrame([], "card string, ts timestamp_ntz")
    assert approx.approx_customer_count(empty).first()[0] == 0.0


def test_whole_days_round_down_on_both_sides(spark):
    rows = [
        (dt.datetime(2025, 1, 2, 0, 0, 0), dt.datetime(2025, 1, 1, 0, 0, 1), 0),
        (dt.datetime(2025, 1, 2, 0, 0, 1), dt.datetime(2025, 1, 1, 0, 0, 1), 1),
        (dt.datetime(2025, 1, 1, 0, 0, 0), dt.datetime(2025, 1, 1, 0, 0, 1), -1),
        (dt.datetime(2025, 1, 1, 0, 0, 0), dt.datetime(2025, 1, 3, 0, 0, 0), -2),
    ]
    df = spark.createDataFrame(rows, "later timestamp_ntz, earlier timestamp_ntz, want int")
    got = df.select(whole_days("later", "earlier").alias("d"), "want").collect()
    assert all(r.d == r.want for r in got)


def test_export_text_parsing(spark):
    # Made-up export values, including unreadable ones.
    rows = [
        ("2025-03-04 12:01:02", " 1 234,50", dt.datetime(2025, 3, 4, 12, 1, 2), "1234.50"),
        ("04.03.2025 12:01", "99.9", dt.datetime(2025, 3, 4, 12, 1), "99.90"),
        ("2025-03-04T12:01:02.123456", "-5", dt.datetime(2025, 3, 4, 12, 1, 2, 123456), "-5.00"),
        ("31.02.2025 10:00", "abc", None, None),
        ("n/a", "NaN", None, None),
        ("", "", None, None),
    ]
    df = spark.createDataFrame(rows, "t string, m string, want_t timestamp_ntz, want_m string")
    got = df.select(
        parse_time_text("t").alias("t"), parse_money_text("m").cast("string").alias("m"), "want_t", "want_m"
    ).collect()
    for r in got:
        assert r.t == r.want_t and r.m == r.want_m, r
