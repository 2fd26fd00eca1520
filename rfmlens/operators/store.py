"""The receipt store: one row per receipt id, holding its latest version.

Versions are chosen by a keyed maximum over a struct (source priority, load time, then
amount, ts, card, shop and the remaining columns), which Spark aggregates map-side, so
a receipt delivered many times never gathers in one task.  In Spark's ordering a NULL
field sorts lowest.  Because the choice is a maximum, merging the same rows twice or in
several batches gives the same store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.money import MONEY_WIDE
from rfmlens.sources.export import CHEQUE_EXPORT_LOAD_SQL

STORE_COLUMNS = (
    "receipt_id",
    "ts",
    "shop",
    "card",
    "bonus_earned",
    "bonus_spent",
    "gross_amount",
    "amount",
    "loaded_at",
    "source",
)
_TIE_BREAK = ("amount", "ts", "card", "shop", "bonus_earned", "bonus_spent", "gross_amount")
_PRIORITY = {"export": 0, "cheques": 1}


def _store_rows(df: DataFrame, source: str) -> DataFrame:
    loaded_at = F.col("loaded_at") if "loaded_at" in df.columns else F.lit(None).cast("timestamp_ntz")
    return df.where(F.col("receipt_id").isNotNull()).select(
        "receipt_id", "ts", "shop", "card", "bonus_earned", "bonus_spent", "gross_amount", "amount",
        loaded_at.alias("loaded_at"), F.lit(source).alias("source"),
    )


def cheque_rows(cheques: DataFrame) -> DataFrame:
    """Cheques rows with an id, in store layout."""
    return _store_rows(cheques, "cheques")


def export_rows(loaded_export: DataFrame) -> DataFrame:
    """Typed export rows in store layout, with no load time."""
    return _store_rows(loaded_export, "export")


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per receipt id: the greatest by source, load time and the tie-breakers.

    These are all the columns of the store, so the greatest struct is itself the row, and each
    value is sent through the shuffle once.
    """
    prio = F.when(F.col("source") == "cheques", F.lit(_PRIORITY["cheques"])).otherwise(
        F.lit(_PRIORITY["export"])
    )
    best = F.max(F.struct(prio.alias("_p"), "loaded_at", *_TIE_BREAK, "source"))
    return rows.groupBy("receipt_id").agg(best.alias("_b")).select(
        "receipt_id", *[F.col(f"_b.{c}").alias(c) for c in STORE_COLUMNS if c != "receipt_id"]
    )


def merge_into_store(store: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The store after upserting ``batch`` (rows in store layout)."""
    rows = batch if store is None else store.select(*STORE_COLUMNS).unionByName(batch.select(*STORE_COLUMNS))
    return latest_versions(rows)


def receipt_corrections(cheques: DataFrame) -> DataFrame:
    """Receipts delivered in two or more distinct versions, with first and last amount."""
    distinct_rows = cheques.where(F.col("receipt_id").isNotNull()).distinct()
    amount = F.col("amount")
    first_key = F.struct(F.col("loaded_at"), amount.isNull(), -amount)
    last_key = F.struct(F.col("loaded_at"), amount.isNotNull(), amount)
    out = (
        distinct_rows.groupBy("receipt_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min_by(amount, first_key).alias("first_amount"),
            F.max_by(amount, last_key).alias("last_amount"),
        )
        .where(F.col("n_versions") >= 2)
    )
    return out.withColumn(
        "amount_change", (F.col("last_amount") - F.col("first_amount")).cast("decimal(19,2)")
    )


def receipt_line_reconcile(cheques: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipts whose paid amount plus points disagrees with their lines, receipts
    without lines and lines without a receipt."""
    receipts = latest_versions(cheque_rows(cheques)).select(
        "receipt_id",
        F.when(
            F.col("amount").isNotNull(),
            (F.col("amount") + F.coalesce(F.col("bonus_spent"), F.lit(0))).cast(MONEY_WIDE),
        ).alias("receipt_amount"),
        F.lit(True).alias("_has_receipt"),
    )
    per_receipt = (
        lines.distinct()
        .groupBy("receipt_id")
        .agg(F.sum("amount").cast(MONEY_WIDE).alias("lines_amount"))
        .withColumn("_has_lines", F.lit(True))
    )
    both = receipts.join(per_receipt, "receipt_id", "full_outer")
    status = (
        F.when(F.col("_has_lines").isNull(), F.lit("no_lines"))
        .when(F.col("_has_receipt").isNull(), F.lit("orphan_lines"))
        .when(
            F.col("receipt_amount").isNull() | (F.col("receipt_amount") != F.col("lines_amount")),
            F.lit("amount_mismatch"),
        )
    )
    return (
        both.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            "receipt_id",
            "status",
            "receipt_amount",
            "lines_amount",
            (F.col("receipt_amount") - F.col("lines_amount")).cast(MONEY_WIDE).alias("difference"),
        )
    )


_STORE_ORDER = "loaded_at DESC NULLS LAST, amount DESC NULLS LAST, ts DESC NULLS LAST, card DESC NULLS LAST, shop DESC NULLS LAST, bonus_earned DESC NULLS LAST, bonus_spent DESC NULLS LAST, gross_amount DESC NULLS LAST"

# Reference SQL for DuckDB: receipts with two or more versions.
RECEIPT_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM cheques WHERE receipt_id IS NOT NULL),
g AS (SELECT receipt_id, count(*) AS n_versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM d GROUP BY receipt_id HAVING count(*) >= 2),
fa AS (SELECT d.receipt_id, max(d.amount) AS a FROM d JOIN g ON d.receipt_id = g.receipt_id AND d.loaded_at = g.first_loaded_at GROUP BY d.receipt_id),
la AS (SELECT d.receipt_id, max(d.amount) AS a FROM d JOIN g ON d.receipt_id = g.receipt_id AND d.loaded_at = g.last_loaded_at GROUP BY d.receipt_id)
SELECT g.receipt_id, CAST(g.n_versions AS BIGINT) AS n_versions, g.first_loaded_at, g.last_loaded_at,
  fa.a AS first_amount, la.a AS last_amount, CAST(la.a - fa.a AS DECIMAL(19,2)) AS amount_change
FROM g JOIN fa ON g.receipt_id = fa.receipt_id JOIN la ON g.receipt_id = la.receipt_id
"""

# Reference SQL for DuckDB: receipts and lines that do not reconcile.
RECEIPT_LINE_RECONCILE_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY {_STORE_ORDER}) AS rn
                 FROM cheques WHERE receipt_id IS NOT NULL) WHERE rn = 1),
r AS (SELECT receipt_id, CASE WHEN amount IS NOT NULL THEN CAST(amount + coalesce(bonus_spent, 0) AS DECIMAL(28,2)) END AS receipt_amount FROM latest),
l AS (SELECT receipt_id, CAST(sum(amount) AS DECIMAL(28,2)) AS lines_amount FROM (SELECT DISTINCT * FROM cheque_lines) GROUP BY receipt_id),
j AS (SELECT coalesce(r.receipt_id, l.receipt_id) AS receipt_id, r.receipt_id IS NOT NULL AS hr, l.receipt_id IS NOT NULL AS hl,
             receipt_amount, lines_amount FROM r FULL OUTER JOIN l ON r.receipt_id = l.receipt_id),
s AS (SELECT *, CASE WHEN NOT hl THEN 'no_lines' WHEN NOT hr THEN 'orphan_lines'
                     WHEN receipt_amount IS NULL OR receipt_amount <> lines_amount THEN 'amount_mismatch' END AS status FROM j)
SELECT receipt_id, status, receipt_amount, lines_amount, CAST(receipt_amount - lines_amount AS DECIMAL(28,2)) AS difference
FROM s WHERE status IS NOT NULL
"""

# Reference SQL for DuckDB: the merged receipt store.
RECEIPT_STORE_UPSERT_SQL = f"""
WITH ch AS (SELECT receipt_id, ts, shop, card, bonus_earned, bonus_spent, gross_amount, amount, loaded_at,
                   'cheques' AS source, 1 AS prio FROM cheques WHERE receipt_id IS NOT NULL),
ex AS (SELECT receipt_id, ts, shop, card, bonus_earned, bonus_spent, gross_amount, amount,
              CAST(NULL AS TIMESTAMP) AS loaded_at, 'export' AS source, 0 AS prio
       FROM ({CHEQUE_EXPORT_LOAD_SQL})),
u AS (SELECT * FROM ch UNION ALL SELECT * FROM ex)
SELECT receipt_id, ts, shop, card, bonus_earned, bonus_spent, gross_amount, amount, loaded_at, source FROM (
  SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY prio DESC, {_STORE_ORDER}) AS rn FROM u)
WHERE rn = 1
"""
