"""Very large amounts, empty receipts and campaign labels made of digits."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rfmlens.operators.stats import metric_dispersion
from rfmlens.plans import segmentation


def test_variance_with_one_huge_total(spark):
    others, huge = 999, 10**16
    rows = spark.range(others + 1).select(
        F.col("id").cast("string").alias("customer_id"),
        F.lit(5).cast("bigint").alias("recency"),
        F.lit(1).cast("bigint").alias("frequency"),
        F.when(F.col("id") == 0, F.lit(huge)).otherwise(F.lit(0)).cast("decimal(38,2)").alias("monetary"),
        F.lit(3).cast("bigint").alias("span_days"),
    )
    found = {r.metric: r.variance for r in metric_dispersion(rows).collect()}
    assert found["monetary"] == pytest.approx(huge**2 / (others + 1), rel=1e-12)
    assert found["recency"] == 0


@pytest.fixture
def tables(spark, small_tables, scratch, request):
    """A folder like the small tables, with other cheques or playbook."""
    folder = f"{scratch}/{request.node.name}"
    os.makedirs(folder)
    for name in os.listdir(small_tables):
        os.symlink(os.path.join(small_tables, name), os.path.join(folder, name))

    def replace(name: str, df) -> str:
        os.unlink(f"{folder}/{name}.parquet")
        df.write.parquet(f"{folder}/{name}.parquet")
        return folder

    return replace


def test_empty_receipts_reconcile_and_publish_nothing(spark, small_tables, tables):
    folder = tables("cheques", spark.read.parquet(f"{small_tables}/cheques.parquet").limit(0))
    assert all(r.ok for r in segmentation.reconcile_segments(spark, folder).collect())
    assert segmentation.rfm_segmentation_run(spark, folder).count() == 0
    assert segmentation.campaign_list_export(spark, folder).count() == 0


def test_campaign_labels_stay_text(spark, small_tables, tables):
    playbook = spark.read.parquet(f"{small_tables}/playbook.parquet")
    folder = tables("playbook", playbook.withColumn("campaign", F.lit("001")))
    found = segmentation.campaign_list_export(spark, folder)
    assert found.schema["campaign"].dataType.simpleString() == "string"
    assert {r.campaign for r in found.select("campaign").distinct().collect()} == {"001"}
