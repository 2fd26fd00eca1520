"""Per-file audit of the text export: what was read, loaded, set aside and why."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.sources.export import EXPORT_COLUMNS, PARSED_EXPORT_SQL


def export_batch_summary(export: DataFrame, parsed: DataFrame, cheques: DataFrame) -> DataFrame:
    """One row per batch_file with row, load, quarantine, reason, repeat and known counts."""
    def has(code: str):
        return F.array_contains("reasons", code)

    per_file = parsed.groupBy("batch_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.count_if("loaded").cast("bigint").alias("n_loaded"),
        F.count_if(~F.col("loaded")).cast("bigint").alias("n_quarantined"),
        F.count_if(has("bad_ts")).cast("bigint").alias("n_bad_ts"),
        F.count_if(has("bad_amount")).cast("bigint").alias("n_bad_amount"),
        F.count_if(has("missing_id")).cast("bigint").alias("n_no_id"),
    )
    repeats = (
        export.groupBy(*EXPORT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("batch_file")
        .agg(F.sum(F.col("_c") - 1).cast("bigint").alias("n_repeated"))
    )
    ids = export.select("batch_file", F.trim("doc_id").alias("_id")).where(F.col("_id").isNotNull()).distinct()
    known_ids = cheques.where(F.col("receipt_id").isNotNull()).select(F.col("receipt_id").alias("_id")).distinct()
    known = (
        ids.join(known_ids, "_id", "left_semi")
        .groupBy("batch_file")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_known"))
    )
    return (
        per_file.join(repeats, "batch_file", "left")
        .join(known, "batch_file", "left")
        .select(
            "batch_file", "n_rows", "n_loaded", "n_quarantined", "n_bad_ts", "n_bad_amount", "n_no_id",
            F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
            F.coalesce("n_known", F.lit(0)).cast("bigint").alias("n_known"),
        )
        .orderBy("batch_file")
    )


_RAW = ", ".join(EXPORT_COLUMNS)

# Reference SQL for DuckDB: the per-file audit of the export.
EXPORT_BATCH_SUMMARY_SQL = f"""
WITH p AS ({PARSED_EXPORT_SQL}),
f AS (SELECT batch_file, count(*) AS n_rows,
        count(*) FILTER (WHERE receipt_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL) AS n_loaded,
        count(*) FILTER (WHERE ts IS NULL) AS n_bad_ts,
        count(*) FILTER (WHERE amount IS NULL) AS n_bad_amount,
        count(*) FILTER (WHERE receipt_id IS NULL) AS n_no_id
      FROM p GROUP BY batch_file),
r AS (SELECT batch_file, sum(c - 1) AS n_repeated FROM (SELECT {_RAW}, count(*) AS c FROM cheque_export GROUP BY ALL) GROUP BY batch_file),
k AS (SELECT batch_file, count(*) AS n_known FROM (SELECT DISTINCT batch_file, trim(doc_id) AS id FROM cheque_export WHERE doc_id IS NOT NULL)
      WHERE id IN (SELECT receipt_id FROM cheques WHERE receipt_id IS NOT NULL) GROUP BY batch_file)
SELECT f.batch_file, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_loaded AS BIGINT) AS n_loaded,
  CAST(n_rows - n_loaded AS BIGINT) AS n_quarantined, CAST(n_bad_ts AS BIGINT) AS n_bad_ts,
  CAST(n_bad_amount AS BIGINT) AS n_bad_amount, CAST(n_no_id AS BIGINT) AS n_no_id,
  CAST(coalesce(n_repeated, 0) AS BIGINT) AS n_repeated, CAST(coalesce(n_known, 0) AS BIGINT) AS n_known
FROM f LEFT JOIN r ON f.batch_file = r.batch_file LEFT JOIN k ON f.batch_file = k.batch_file
"""
