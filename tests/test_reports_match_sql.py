"""Every report with a reference SQL statement gives the same rows as DuckDB, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from rfmlens.operators import (
    bands,
    baskets_sql,
    campaigns,
    cohorts,
    distributions,
    export_audit,
    quality,
    scoring,
    segments,
    snapshots_sql,
    stats,
    store,
    validation,
)
from rfmlens.operators import profile as profile_ops
from rfmlens.plans import baskets, history, intake, reports, segmentation
from rfmlens.sources import export as export_source
from tests.sqlcheck import assert_same_rows

CASES = [
    ("row_count", reports.row_count, quality.ROW_COUNT_SQL),
    ("duplicate_count", reports.duplicate_count, quality.DUPLICATE_COUNT_SQL),
    ("duplicate_groups", reports.duplicate_groups, quality.DUPLICATE_GROUPS_SQL),
    ("customer_count", reports.customer_count, quality.CUSTOMER_COUNT_SQL),
    ("data_audit_report", reports.data_audit_report, quality.DATA_AUDIT_REPORT_SQL),
    ("late_arrival_report", reports.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    ("customer_profile", reports.customer_profile, profile_ops.CUSTOMER_PROFILE_SQL),
    ("customer_profile_as_of", reports.customer_profile_as_of, profile_ops.CUSTOMER_PROFILE_AS_OF_SQL),
    ("total_revenue", reports.total_revenue, cohorts.TOTAL_REVENUE_SQL),
    ("metric_summary", reports.metric_summary, stats.METRIC_SUMMARY_SQL),
    ("mode_counts", reports.mode_counts, stats.MODE_COUNTS_SQL),
    ("recent_customers", reports.recent_customers, cohorts.RECENT_CUSTOMERS_SQL),
    ("one_time_buyers", reports.one_time_buyers, cohorts.ONE_TIME_BUYERS_SQL),
    ("one_time_revenue_share", reports.one_time_revenue_share, cohorts.ONE_TIME_REVENUE_SHARE_SQL),
    ("trimmed_summary", reports.trimmed_summary, stats.TRIMMED_SUMMARY_SQL),
    ("profile_tiles", reports.profile_tiles, stats.PROFILE_TILES_SQL),
    ("metric_dispersion", reports.metric_dispersion, stats.METRIC_DISPERSION_SQL),
    ("metric_quantiles", reports.metric_quantiles, stats.METRIC_QUANTILES_SQL),
    ("band_summary", reports.band_summary, bands.BAND_SUMMARY_SQL),
    ("recency_distribution", reports.recency_distribution, bands.RECENCY_DISTRIBUTION_SQL),
    ("frequency_distribution", reports.frequency_distribution, bands.FREQUENCY_DISTRIBUTION_SQL),
    ("monetary_distribution", reports.monetary_distribution, bands.MONETARY_DISTRIBUTION_SQL),
    ("revenue_by_recency", reports.revenue_by_recency, bands.REVENUE_BY_RECENCY_SQL),
    ("customers_by_recency", reports.customers_by_recency, bands.CUSTOMERS_BY_RECENCY_SQL),
    ("score_customers", reports.score_customers, scoring.SCORE_CUSTOMERS_SQL),
    ("segment_summary", reports.segment_summary, segments.SEGMENT_SUMMARY_SQL),
    ("segment_matrix", reports.segment_matrix, segments.SEGMENT_MATRIX_SQL),
    ("top_customers", reports.top_customers, segments.TOP_CUSTOMERS_SQL),
    ("metric_histogram", reports.metric_histogram, distributions.METRIC_HISTOGRAM_SQL),
    ("metric_boxplot", reports.metric_boxplot, distributions.METRIC_BOXPLOT_SQL),
    ("metric_outliers", reports.metric_outliers, distributions.METRIC_OUTLIERS_SQL),
    ("metric_grid", reports.metric_grid, distributions.METRIC_GRID_SQL),
    ("metric_correlation", reports.metric_correlation, distributions.METRIC_CORRELATION_SQL),
    ("suggest_thresholds", reports.suggest_thresholds, distributions.SUGGEST_THRESHOLDS_SQL),
    ("rfm_segmentation_run", segmentation.rfm_segmentation_run, campaigns.RFM_SEGMENTATION_RUN_SQL),
    ("campaign_summary", segmentation.campaign_summary, campaigns.CAMPAIGN_SUMMARY_SQL),
    ("campaign_budget_allocation", segmentation.campaign_budget_allocation, campaigns.CAMPAIGN_BUDGET_ALLOCATION_SQL),
    ("campaign_list_export", segmentation.campaign_list_export, campaigns.CAMPAIGN_LIST_EXPORT_SQL),
    ("cheque_validation", intake.cheque_validation, validation.CHEQUE_VALIDATION_SQL),
    ("cheque_line_validation", intake.cheque_line_validation, validation.CHEQUE_LINE_VALIDATION_SQL),
    ("receipt_load", intake.receipt_load, quality.RECEIPT_LOAD_SQL),
    ("cheque_export_load", intake.cheque_export_load, export_source.CHEQUE_EXPORT_LOAD_SQL),
    ("export_batch_summary", intake.export_batch_summary, export_audit.EXPORT_BATCH_SUMMARY_SQL),
    ("receipt_store_upsert", intake.receipt_store_upsert, store.RECEIPT_STORE_UPSERT_SQL),
    ("receipt_corrections", intake.receipt_corrections, store.RECEIPT_CORRECTIONS_SQL),
    ("receipt_line_reconcile", intake.receipt_line_reconcile, store.RECEIPT_LINE_RECONCILE_SQL),
    ("receipt_items_build", baskets.receipt_items_build, baskets_sql.RECEIPT_ITEMS_BUILD_SQL),
    ("segment_top_products", baskets.segment_top_products, baskets_sql.SEGMENT_TOP_PRODUCTS_SQL),
    ("segment_category_mix", baskets.segment_category_mix, baskets_sql.SEGMENT_CATEGORY_MIX_SQL),
    ("purchase_cadence", baskets.purchase_cadence, baskets_sql.PURCHASE_CADENCE_SQL),
    ("shop_segment_mix", baskets.shop_segment_mix, baskets_sql.SHOP_SEGMENT_MIX_SQL),
    ("customer_profile_clean", baskets.customer_profile_clean, baskets_sql.CUSTOMER_PROFILE_CLEAN_SQL),
    ("segment_monthly_counts", history.segment_monthly_counts, snapshots_sql.SEGMENT_MONTHLY_COUNTS_SQL),
    (
        "segment_monthly_revenue_share",
        history.segment_monthly_revenue_share,
        snapshots_sql.SEGMENT_MONTHLY_REVENUE_SHARE_SQL,
    ),
    ("segment_history_scd", history.segment_history_scd, snapshots_sql.SEGMENT_HISTORY_SCD_SQL),
    ("segment_migration", history.segment_migration, snapshots_sql.SEGMENT_MIGRATION_SQL),
    ("card_segment_changes", history.card_segment_changes, snapshots_sql.CARD_SEGMENT_CHANGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_small_tables(spark, small_tables, name, job, sql):
    assert_same_rows(job(spark, small_tables), small_tables, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_tables, name, job, sql):
    assert_same_rows(job(spark, odd_tables), odd_tables, sql)
