"""Jobs of the basket analyses: the line-item table and what each segment buys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rfmlens.operators import baskets
from rfmlens.operators.profile import customer_profile_clean as clean_profile
from rfmlens.plans import inputs
from rfmlens.plans.intake import build_receipt_store
from rfmlens.plans.storage import dataset_tag, output_path, publish
from rfmlens.sources.tables import read_table


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.receipt_items(
        read_table(spark, tables_dir, "cheque_lines"), build_receipt_store(spark, tables_dir)
    )


def receipt_items_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and publish the line-item table basket analyses read."""
    path = output_path(spark, "receipt_items_build", dataset_tag(tables_dir), "items")
    return publish(items(spark, tables_dir), path)


def segment_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.segment_top_products(
        items(spark, tables_dir), inputs.scored(spark, tables_dir), read_table(spark, tables_dir, "products")
    )


def segment_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.segment_category_mix(
        items(spark, tables_dir), inputs.scored(spark, tables_dir), read_table(spark, tables_dir, "products")
    )


def purchase_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.purchase_cadence(inputs.receipts(spark, tables_dir), inputs.scored(spark, tables_dir))


def shop_segment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.shop_segment_mix(
        inputs.cheques(spark, tables_dir),
        read_table(spark, tables_dir, "pharmacies"),
        inputs.scored(spark, tables_dir),
    )


def customer_profile_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the cleaned receipt store and publish it."""
    path = output_path(spark, "customer_profile_clean", dataset_tag(tables_dir), "profile")
    return publish(clean_profile(build_receipt_store(spark, tables_dir)), path)
