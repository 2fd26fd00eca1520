"""Approximate distinct counts and quantiles for large populations.

Distinct counts use distinct sampling on a 63-bit hash.  A first, constant-memory pass
(HyperLogLog, ``approx_count_distinct``) estimates each group's size; each group then
keeps only values whose hash lies below ``rate * 2^63`` with ``rate = min(1, target /
estimate)``, counts the distinct kept hashes and divides by the rate.  A group smaller
than ``target`` keeps every value and is counted exactly; a larger one has a relative
standard error of about ``1 / sqrt(target)`` (0.55% for the default).  At most about
``target`` hashes per group are shuffled, however large the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.text import normalise_shop
from rfmlens.operators.dimensions import bounded_broadcast
from rfmlens.operators.stats import METRICS, _metric_grid, metrics_long

DEFAULT_TARGET = 32768
_HASH_SPAN = float(2**63)


def _hash63(value: Column) -> Column:
    return F.xxhash64(value).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def _sampled(rate: Column) -> Column:
    """Keep a value when sampling is off or its hash lies below ``rate * 2^63``."""
    return (rate >= 1.0) | (F.col("_h").cast("double") < rate * F.lit(_HASH_SPAN))


def _rate(hll: Column, target: int) -> Column:
    return F.least(F.lit(1.0), F.lit(float(target)) / F.greatest(hll, F.lit(1)))


def approx_distinct(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    target: int = DEFAULT_TARGET,
    out: str = "n_est",
) -> DataFrame:
    """``groups..., <out>``: estimated distinct non-NULL ``value`` per group present.

    With no groups the result is one row, 0 for no values; the sampling rate is then a
    scalar subquery rather than a join.
    """
    rows = df.where(F.col(value).isNotNull()).select(*groups, value)
    hashed = rows.select(*groups, _hash63(F.col(value)).alias("_h"))
    if not groups:
        rate = _rate(rows.agg(F.approx_count_distinct(value, 0.02)).scalar(), target)
        kept = hashed.withColumn("_rate", rate).where(_sampled(F.col("_rate")))
        return kept.agg(
            F.coalesce(
                F.count_distinct("_h").cast("double") / F.max("_rate"), F.lit(0.0)
            ).alias(out)
        )
    sizes = rows.groupBy(*groups).agg(F.approx_count_distinct(value, 0.02).alias("_hll"))
    rates = bounded_broadcast(sizes.select(*groups, _rate(F.col("_hll"), target).alias("_rate")))
    kept = hashed.join(rates, list(groups)).where(_sampled(F.col("_rate")))
    return (
        kept.groupBy(*groups)
        .agg(F.count_distinct("_h").alias("_k"), F.max("_rate").alias("_rate"))
        .select(*groups, (F.col("_k").cast("double") / F.col("_rate")).alias(out))
    )


def approx_customer_count(cheques: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """Estimated distinct non-NULL cards; 0 for an empty table."""
    return approx_distinct(cheques, [], "card", target, "n_customers_est")


def approx_daily_active_cards(cheques: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """Estimated distinct cards per purchase date."""
    rows = cheques.where(F.col("ts").isNotNull()).select(F.to_date("ts").alias("purchase_date"), "card")
    return approx_distinct(rows, ["purchase_date"], "card", target, "n_cards_est").orderBy("purchase_date")


def approx_shop_customers(cheques: DataFrame, target: int = DEFAULT_TARGET) -> DataFrame:
    """Exact rows and estimated distinct cards per normalised pharmacy code."""
    rows = cheques.select(normalise_shop("shop").alias("shop_id"), "card").where(
        F.col("shop_id").isNotNull() & F.col("card").isNotNull()
    )
    n_rows = rows.groupBy("shop_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    est = approx_distinct(rows, ["shop_id"], "card", target, "n_customers_est")
    return n_rows.join(est, "shop_id").select("shop_id", "n_rows", "n_customers_est").orderBy("shop_id")


DEFAULT_APPROX_PROBS = (0.25, 0.5, 0.75, 0.9)


def approx_metric_quantiles(
    profile: DataFrame, probs: Sequence[float] = DEFAULT_APPROX_PROBS, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles (actual values, rank error about ``n / accuracy``) of each
    metric, from Spark's mergeable quantile summaries in one aggregation."""
    long_df = metrics_long(profile)
    qs = long_df.groupBy("metric").agg(
        F.percentile_approx(F.col("value").cast("double"), list(map(float, probs)), accuracy).alias("_q")
    )
    exploded = qs.select(
        "metric", F.posexplode("_q").alias("_i", "value")
    )
    pairs = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    grid = _metric_grid(profile.sparkSession).select(
        "metric", "_metric_order", F.explode(pairs).alias("_ip")
    ).select("metric", "_metric_order", "_ip._i", "_ip.p")
    return (
        grid.join(exploded, ["metric", "_i"], "left")
        .orderBy("_metric_order", "p")
        .select("metric", "p", "value")
    )


__all__ = [
    "METRICS",
    "approx_customer_count",
    "approx_daily_active_cards",
    "approx_distinct",
    "approx_metric_quantiles",
    "approx_shop_customers",
]
