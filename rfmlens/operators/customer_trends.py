"""How customers and categories develop: receipt values per segment, returns after the first
purchase month by month, and the season of each product category."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.functions.money import MONEY_WIDE, exact_mean, exact_share_pct
from rfmlens.operators.dimensions import bounded_broadcast
from rfmlens.operators.ranking import quantiles_from_counts, value_counts


def segment_receipt_value(receipts: DataFrame, scored: DataFrame) -> DataFrame:
    """Mean and median value of a receipt in each segment, over the receipts of its cards."""
    of_segment = receipts.join(scored.select("customer_id", "segment"), "customer_id")
    counts = value_counts(of_segment.withColumnRenamed("amount", "value"), ["segment"])
    medians = quantiles_from_counts(counts, ["segment"], [0.5]).select("segment", F.col("value").alias("median_receipt"))
    cards = scored.groupBy("segment").agg(
        F.count("*").alias("n_customers"), F.sum("frequency").alias("n_receipts"), F.sum("monetary").cast(MONEY_WIDE).alias("revenue")
    )
    return (
        cards.join(medians, "segment", "left")
        .select("segment", "n_customers", "n_receipts", "revenue", exact_mean(F.col("revenue"), F.col("n_receipts")).alias("avg_receipt"), "median_receipt")
        .orderBy("segment")
    )


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def first_purchase_retention(receipts: DataFrame) -> DataFrame:
    """Customers by the month of their first receipt, and how many buy in each later month.

    Every cohort has a row for each month up to the latest receipt, with zeros where nobody
    came back.  Receipts are first summed by customer and month, of which a customer has few.
    """
    active = receipts.groupBy("customer_id", _month(F.col("ts")).alias("month")).agg(F.sum("amount").alias("revenue"))
    of_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    found = (
        of_cohort.groupBy("cohort_month", "month")
        .agg(F.count("*").alias("n_active"), F.sum("revenue").alias("revenue"))
        .withColumn("month_no", _months_between(F.col("month"), F.col("cohort_month")))
    )
    # One row per cohort and month from here on.
    everything = Window.partitionBy(F.lit(0))
    last = found.withColumn("last", F.max("month").over(everything))
    grid = last.where(F.col("month_no") == 0).select(
        "cohort_month", F.col("n_active").alias("n_customers"),
        F.explode(F.sequence(F.lit(0), _months_between(F.col("last"), F.col("cohort_month")))).alias("month_no"),
    )
    n_active = F.coalesce("n_active", F.lit(0)).cast("bigint")
    return (
        grid.join(found.select("cohort_month", "month_no", "n_active", "revenue"), ["cohort_month", "month_no"], "left")
        .select(
            "cohort_month", "month_no", "n_customers", n_active.alias("n_active"),
            exact_share_pct(n_active, F.col("n_customers")).alias("retention_pct"),
            F.coalesce("revenue", F.lit(0)).cast(MONEY_WIDE).alias("revenue"),
        )
        .orderBy("cohort_month", "month_no")
    )


def category_season_index(
    items: DataFrame,
    products: DataFrame,
    valid_from: dt.datetime | str = "2000-01-01 00:00:00",
    valid_to: dt.datetime | str = "2030-01-01 00:00:00",
) -> DataFrame:
    """Revenue a day of each product category in each month, as a percentage of its own average.

    Only the days that the items cover count, so a month cut short does not look like a fall.
    """
    valid = items.where((F.col("ts") >= F.lit(valid_from).cast("timestamp_ntz")) & (F.col("ts") < F.lit(valid_to).cast("timestamp_ntz")))
    known = bounded_broadcast(products.select("product_id", "category"))
    per_product = valid.groupBy("product_id", _month(F.col("ts")).alias("month")).agg(
        F.sum("amount").alias("revenue"), F.min(F.to_date("ts")).alias("first"), F.max(F.to_date("ts")).alias("last")
    )
    found = (
        per_product.join(known, "product_id", "left")
        .groupBy(F.coalesce("category", F.lit("unknown")).alias("category"), "month")
        .agg(F.sum("revenue").cast(MONEY_WIDE).alias("revenue"), F.min("first").alias("first"), F.max("last").alias("last"))
    )
    # One row per category and month from here on.
    everything, own = Window.partitionBy(F.lit(0)), Window.partitionBy("category")
    spans = found.select(
        "category", "month", "revenue", F.sum("revenue").over(own).alias("total"),
        F.min("first").over(everything).alias("first"), F.max("last").over(everything).alias("last"),
    )
    months = F.explode(F.sequence(_month(F.col("first")), _month(F.col("last")), F.expr("interval 1 month")))
    grid = spans.select("category", "total", "first", "last").distinct().withColumn("month", months)
    covered = F.date_diff(F.least(F.last_day("month"), "last"), F.greatest("month", "first")) + 1
    revenue, days = F.coalesce("revenue", F.lit(0)).cast(MONEY_WIDE), F.date_diff("last", "first") + 1
    index = revenue.cast("double") * 100 * days / (F.col("total").cast("double") * covered)
    return (
        grid.join(found.select("category", "month", "revenue"), ["category", "month"], "left")
        .select("category", "month", revenue.alias("revenue"), covered.cast("int").alias("n_days"), F.when(F.col("total") != 0, index).alias("index_pct"))
        .orderBy("category", "month")
    )
