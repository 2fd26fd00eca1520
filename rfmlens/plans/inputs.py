"""Read the chain's tables and derive the shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rfmlens.operators.profile import customer_profile
from rfmlens.operators.scoring import DEFAULT_THRESHOLDS, Thresholds, with_scores
from rfmlens.sources.receipts import load_receipts
from rfmlens.sources.tables import read_table


def cheques(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cheques")


def receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheques table in the analysis schema (card becomes customer_id)."""
    return load_receipts(cheques(spark, tables_dir))


def profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_profile(receipts(spark, tables_dir))


def scored(
    spark: SparkSession, tables_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    return with_scores(profile(spark, tables_dir), thresholds)
