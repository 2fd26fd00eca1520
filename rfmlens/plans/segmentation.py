"""End-to-end segmentation jobs that publish tables.

``rfm_segmentation_run`` profiles every card, scores it, attaches its campaign,
reconciles the result against the receipts and only then writes the scored table and
the segment matrix.  The profile is checkpointed once, in the session's shared
checkpoint folder, so the reports and the checks read the same rows without
recomputing the aggregation over all receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.operators import bands, campaigns, cohorts, quality, reconcile, scoring, segments, stats
from rfmlens.operators.profile import customer_profile
from rfmlens.plans import inputs
from rfmlens.plans.storage import dataset_tag, ensure_checkpoint_dir, new_run_folder, output_path, publish, write_table
from rfmlens.sources.tables import read_table


class ReconciliationError(RuntimeError):
    """A reconciliation check failed; nothing was published."""


def _stable_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return customer_profile(inputs.receipts(spark, tables_dir)).checkpoint(eager=True)


def _assigned(spark: SparkSession, tables_dir: str, profile: DataFrame) -> DataFrame:
    playbook = read_table(spark, tables_dir, "playbook")
    return campaigns.assign_campaigns(scoring.with_scores(profile), playbook)


def _checks(spark: SparkSession, tables_dir: str, profile: DataFrame, assigned: DataFrame) -> DataFrame:
    scored = scoring.with_scores(profile)
    return reconcile.reconcile_segments(
        inputs.cheques(spark, tables_dir),
        profile,
        bands.recency_distribution(profile),
        bands.frequency_distribution(profile),
        bands.monetary_distribution(profile),
        segments.segment_summary(scored),
        assigned,
    )


def reconcile_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reconciliation checks over the default bands, segments and campaigns."""
    profile = _stable_profile(spark, tables_dir)
    return _checks(spark, tables_dir, profile, _assigned(spark, tables_dir, profile))


def rfm_segmentation_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and assign every card, check, publish; returns the published scored table."""
    profile = _stable_profile(spark, tables_dir)
    assigned = _assigned(spark, tables_dir, profile)
    failed = _checks(spark, tables_dir, profile, assigned).where(~F.col("ok")).collect()
    if failed:
        raise ReconciliationError(f"checks failed: {[r.check_name for r in failed]}")
    scored_path = output_path(spark, "rfm_segmentation_run", dataset_tag(tables_dir), "scored")
    matrix_path = output_path(spark, "rfm_segmentation_run", dataset_tag(tables_dir), "segment_matrix")
    published = publish(assigned, scored_path)
    publish(segments.segment_matrix(scoring.with_scores(profile)), matrix_path)
    return published.orderBy(F.asc_nulls_last("segment"), F.asc_nulls_last("customer_id"))


def campaign_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    profile = inputs.profile(spark, tables_dir)
    return campaigns.campaign_summary(_assigned(spark, tables_dir, profile))


def campaign_budget_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single contact list under the default budget, written as one folder."""
    profile = inputs.profile(spark, tables_dir)
    chosen = campaigns.campaign_budget_allocation(_assigned(spark, tables_dir, profile))
    path = output_path(spark, "campaign_budget_allocation", dataset_tag(tables_dir), "contacts")
    return publish(chosen, path).orderBy("rank")


def campaign_list_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One contact list per campaign, each in its own folder (``campaign=<label>``)."""
    profile = inputs.profile(spark, tables_dir)
    lists = campaigns.campaign_lists(_assigned(spark, tables_dir, profile))
    path = output_path(spark, "campaign_list_export", dataset_tag(tables_dir), "lists")
    written = publish(lists.repartition("campaign"), path, partition_by=["campaign"])
    return written.select("customer_id", "campaign", F.col("rank").cast("int"))


def full_segmentation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole study and write each report as its own table in a new run folder.

    The profile is computed once and checkpointed; every report reads it.  Returns one
    row per written table: its name, folder and row count.
    """
    run = new_run_folder(spark, "full_segmentation_report", dataset_tag(tables_dir))
    cheques = inputs.cheques(spark, tables_dir)
    profile = _stable_profile(spark, tables_dir)
    scored = scoring.with_scores(profile)
    assigned = _assigned(spark, tables_dir, profile)
    reports = {
        "data_audit_report": quality.data_audit_report(cheques),
        "customer_profile": profile,
        "total_revenue": cohorts.total_revenue(profile),
        "metric_summary": stats.metric_summary(profile),
        "trimmed_summary": stats.trimmed_summary(profile),
        "recency_distribution": bands.recency_distribution(profile),
        "frequency_distribution": bands.frequency_distribution(profile),
        "monetary_distribution": bands.monetary_distribution(profile),
        "revenue_by_recency": bands.revenue_by_recency(profile),
        "scored_customers": scored.select(*scoring.SCORED_COLUMNS),
        "segment_summary": segments.segment_summary(scored),
        "segment_matrix": segments.segment_matrix(scored),
        "campaign_summary": campaigns.campaign_summary(assigned),
    }
    written = []
    for name, df in reports.items():
        path = f"{run}/{name}"
        write_table(df, path)
        written.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(written, "table_name string, path string, n_rows bigint").orderBy("table_name")
