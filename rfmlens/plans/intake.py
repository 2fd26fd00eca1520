"""Jobs that check, parse and merge incoming receipt data, and publish their tables.

Validation writes each flagged table once, partitioned by ``valid``: the ``valid=true``
folder is the clean table and ``valid=false`` the quarantine.  Issue counts are then
aggregated from what was written, so the flags are computed a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rfmlens.operators import export_audit, store, validation
from rfmlens.plans.storage import VersionedTable, dataset_tag, output_path, publish
from rfmlens.sources.export import loaded_rows, parse_export, quarantined_rows
from rfmlens.sources.receipts import load_receipts
from rfmlens.sources.tables import read_table


def _publish_flagged(spark: SparkSession, tables_dir: str, flagged: DataFrame, job: str) -> DataFrame:
    path = output_path(spark, job, dataset_tag(tables_dir), "rows")
    written = publish(flagged, path, partition_by=["valid"])
    publish(validation.issue_counts(written).coalesce(1), output_path(spark, job, dataset_tag(tables_dir), "issue_counts"))
    return written


def cheque_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every cheques row; publish clean rows, quarantine and issue counts."""
    flagged = validation.validate_cheques(
        read_table(spark, tables_dir, "cheques"), read_table(spark, tables_dir, "pharmacies")
    )
    return _publish_flagged(spark, tables_dir, flagged, "cheque_validation")


def cheque_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every receipt line; publish clean lines, quarantine and issue counts."""
    flagged = validation.validate_lines(
        read_table(spark, tables_dir, "cheque_lines"),
        read_table(spark, tables_dir, "cheques"),
        read_table(spark, tables_dir, "products"),
    )
    return _publish_flagged(spark, tables_dir, flagged, "cheque_line_validation")


def receipt_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheques table in the analysis schema, checked before any row is read."""
    return load_receipts(read_table(spark, tables_dir, "cheques"))


def parsed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_export(read_table(spark, tables_dir, "cheque_export"))


def cheque_export_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the text export; publish the typed rows and the quarantine with reasons."""
    export = read_table(spark, tables_dir, "cheque_export")
    parsed = parse_export(export)
    typed_path = output_path(spark, "cheque_export_load", dataset_tag(tables_dir), "typed")
    typed = publish(loaded_rows(parsed), typed_path)
    publish(quarantined_rows(parsed), output_path(spark, "cheque_export_load", dataset_tag(tables_dir), "quarantine"))
    return typed


def export_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    export = read_table(spark, tables_dir, "cheque_export")
    return export_audit.export_batch_summary(
        export, parse_export(export), read_table(spark, tables_dir, "cheques")
    )


def receipt_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheques and typed export rows in store layout, before choosing versions."""
    cheques = read_table(spark, tables_dir, "cheques")
    return store.cheque_rows(cheques).unionByName(
        store.export_rows(loaded_rows(parsed_export(spark, tables_dir)))
    )


def build_receipt_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged store as a lazy DataFrame (not published)."""
    return store.merge_into_store(None, receipt_store_rows(spark, tables_dir))


def receipt_store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge cheques and the typed export into the published receipt store.

    The current store version, if any, is merged with the new rows and the result is
    committed as the next version; merging the same rows again leaves it unchanged.
    """
    table = VersionedTable(spark, output_path(spark, "receipt_store", dataset_tag(tables_dir)))
    merged = store.merge_into_store(table.read(), receipt_store_rows(spark, tables_dir))
    return table.commit(merged)


def receipt_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.receipt_corrections(read_table(spark, tables_dir, "cheques"))


def receipt_line_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.receipt_line_reconcile(
        read_table(spark, tables_dir, "cheques"), read_table(spark, tables_dir, "cheque_lines")
    )
