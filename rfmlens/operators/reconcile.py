"""Checks that bands, segments and campaigns lose no customers and no revenue.

Every figure is a one-row aggregate of its own input, so each side is a scalar subquery
(Spark runs it once and substitutes the value) and the checks are laid out from them
without joining any of the inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = "decimal(38,2)"


def _one_row(df: DataFrame, **aggs: Column) -> dict[str, Column]:
    packed = df.agg(*[c.alias(k) for k, c in aggs.items()]).select(F.struct(*aggs).alias("s")).scalar()
    return {k: packed.getField(k) for k in aggs}


def reconcile_segments(
    cheques: DataFrame,
    profile: DataFrame,
    recency_bands: DataFrame,
    frequency_bands: DataFrame,
    monetary_bands: DataFrame,
    summary: DataFrame,
    assigned: DataFrame,
) -> DataFrame:
    """``check_name, expected, actual, ok`` for every reconciliation check."""
    src = _one_row(
        cheques,
        cards=F.count_distinct("card"),
        null_card=F.max(F.col("card").isNull().cast("int")),
        revenue=F.sum("amount"),
    )
    prof = _one_row(
        profile,
        rows=F.count(F.lit(1)),
        ids=F.count("customer_id"),
        recency=F.count("recency"),
        frequency=F.count("frequency"),
        monetary=F.count("monetary"),
    )
    seg = _one_row(summary, customers=F.coalesce(F.sum("n_customers"), F.lit(0)), revenue=F.sum("sum_monetary"))
    bands = {
        name: _one_row(df, n=F.coalesce(F.sum("n_customers"), F.lit(0)))["n"]
        for name, df in (
            ("recency", recency_bands),
            ("frequency", frequency_bands),
            ("monetary", monetary_bands),
        )
    }
    run_rows = _one_row(assigned, rows=F.count(F.lit(1)))["rows"]
    checks = [
        ("profile_rows", src["cards"] + F.coalesce(src["null_card"], F.lit(0)), prof["rows"]),
        ("cards", src["cards"], prof["ids"]),
        ("revenue", src["revenue"], seg["revenue"]),
        ("segment_customers", prof["rows"], seg["customers"]),
        ("recency_bands", prof["recency"], bands["recency"]),
        ("frequency_bands", prof["frequency"], bands["frequency"]),
        ("monetary_bands", prof["monetary"], bands["monetary"]),
        ("campaign_customers", prof["rows"], run_rows),
    ]
    rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            expected.cast(NUMBER).alias("expected"),
            actual.cast(NUMBER).alias("actual"),
        )
        for name, expected, actual in checks
    ]
    base = cheques.sparkSession.range(1)
    return (
        base.select(F.explode(F.array(*rows)).alias("c"))
        .select("c.*")
        .withColumn("ok", F.col("expected").eqNullSafe(F.col("actual")))
    )
