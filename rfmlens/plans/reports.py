"""Jobs of the study that read the receipt table and return one report each.

Each takes the session and the folder holding the tables and returns a lazy DataFrame
(a few also run a checkpointing step for exact ranks).  They are what a scheduler or a
notebook calls; the operators they compose live in ``rfmlens.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rfmlens.operators import approx, bands, cohorts, distributions, quality, scoring, segments, stats
from rfmlens.operators import profile as profile_ops
from rfmlens.plans import inputs


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.row_count(inputs.cheques(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_count(inputs.cheques(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_groups(inputs.cheques(spark, tables_dir))


def customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.customer_count(inputs.cheques(spark, tables_dir))


def data_audit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_audit_report(inputs.cheques(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_report(inputs.cheques(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.profile(spark, tables_dir)


def customer_profile_as_of(
    spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01 00:00:00"
) -> DataFrame:
    return profile_ops.customer_profile_as_of(inputs.receipts(spark, tables_dir), as_of)


def total_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.total_revenue(inputs.profile(spark, tables_dir))


def metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.metric_summary(inputs.profile(spark, tables_dir))


def mode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.mode_counts(inputs.profile(spark, tables_dir))


def recent_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.recent_customers(inputs.profile(spark, tables_dir))


def one_time_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.one_time_buyers(inputs.profile(spark, tables_dir))


def one_time_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.one_time_revenue_share(inputs.profile(spark, tables_dir))


def trimmed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.trimmed_summary(inputs.profile(spark, tables_dir))


def profile_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.profile_tiles(inputs.profile(spark, tables_dir))


def metric_dispersion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.metric_dispersion(inputs.profile(spark, tables_dir))


def metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.metric_quantiles(inputs.profile(spark, tables_dir))


def band_summary(
    spark: SparkSession,
    tables_dir: str,
    metric: str = "monetary",
    edges: tuple[float, ...] = (1500, 100000),
) -> DataFrame:
    return bands.band_summary(inputs.profile(spark, tables_dir), metric, edges)


def recency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bands.recency_distribution(inputs.profile(spark, tables_dir))


def frequency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bands.frequency_distribution(inputs.profile(spark, tables_dir))


def monetary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bands.monetary_distribution(inputs.profile(spark, tables_dir))


def revenue_by_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bands.revenue_by_recency(inputs.profile(spark, tables_dir))


def customers_by_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bands.customers_by_recency(inputs.profile(spark, tables_dir))


def score_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring.score_customers(inputs.profile(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_summary(inputs.scored(spark, tables_dir))


def segment_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_matrix(inputs.scored(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.top_customers(inputs.scored(spark, tables_dir))


def metric_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.metric_histogram(inputs.profile(spark, tables_dir))


def metric_boxplot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.metric_boxplot(inputs.profile(spark, tables_dir))


def metric_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.metric_outliers(inputs.profile(spark, tables_dir))


def metric_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.metric_grid(inputs.profile(spark, tables_dir))


def metric_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.metric_correlation(inputs.profile(spark, tables_dir))


def suggest_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distributions.suggest_thresholds(inputs.profile(spark, tables_dir))


def approx_customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_customer_count(inputs.cheques(spark, tables_dir))


def approx_daily_active_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_active_cards(inputs.cheques(spark, tables_dir))


def approx_shop_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_shop_customers(inputs.cheques(spark, tables_dir))


def approx_metric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_metric_quantiles(inputs.profile(spark, tables_dir))
