"""Row-level data-quality flags for receipts and receipt lines.

Every input row is kept and gets ``issues``, a sorted array of codes, and ``valid``.
Repeats and conflicting versions are found with windows over the row's key.  Rows
with a NULL receipt id get a key made from a hash of the whole row, so they spread over
tasks instead of collecting in one.  The window keyed by the receipt id alone is
planned first; the finer windows over the key plus the remaining columns reuse its
hash partitioning, so the table is shuffled once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from rfmlens.functions.text import normalise_shop
from rfmlens.operators.dimensions import bounded_broadcast
from rfmlens.operators.quality import CHEQUE_COLUMNS

LINE_COLUMNS = ("receipt_id", "line_no", "product_id", "quantity", "price", "amount")

# Codes that still allow a receipt row into the clean table.
TOLERATED_RECEIPT_ISSUES = ("negative_amount", "untrimmed_card", "unknown_shop")
# Codes that still allow a receipt line into the clean table.
TOLERATED_LINE_ISSUES = ("repeated_row",)


def _issues(*flags: tuple[str, Column]) -> Column:
    arr = F.array(*[F.when(cond, F.lit(code)) for code, cond in flags])
    return F.array_sort(F.array_distinct(F.filter(arr, lambda c: c.isNotNull())))


def _valid(issues: Column, tolerated: Sequence[str]) -> Column:
    allowed = F.array(*[F.lit(c) for c in tolerated])
    return F.size(F.array_except(issues, allowed)) == 0


def _spread_key(id_col: str, columns: Sequence[str]) -> Column:
    return F.coalesce(
        F.col(id_col),
        F.concat(F.lit("\u0000"), F.xxhash64(*columns).cast("string")),
    )


def _versions_and_copies(df: DataFrame, key: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Adds ``_versions`` (distinct rows sharing ``key``) and ``_copies`` (identical rows)."""
    rest = [F.col(c) for c in columns]
    by_key = W.partitionBy(*key)
    ranked = df.withColumn("_vrank", F.dense_rank().over(by_key.orderBy(*rest)))
    return ranked.withColumn("_versions", F.max("_vrank").over(by_key)).withColumn(
        "_copies", F.count(F.lit(1)).over(W.partitionBy(*key, *rest))
    )


def validate_cheques(
    cheques: DataFrame,
    pharmacies: DataFrame,
    valid_from: dt.datetime | str = "2000-01-01 00:00:00",
    valid_to: dt.datetime | str = "2030-01-01 00:00:00",
) -> DataFrame:
    """Every cheques row with its ``issues`` and ``valid``."""
    cols = list(CHEQUE_COLUMNS)
    shops = bounded_broadcast(pharmacies.select(F.col("shop_id").alias("_known_shop")).distinct())
    start = F.lit(valid_from).cast("timestamp_ntz")
    end = F.lit(valid_to).cast("timestamp_ntz")
    keyed = cheques.select(*cols).withColumn("_key", _spread_key("receipt_id", cols))
    flagged = _versions_and_copies(keyed, [F.col("_key")], cols)
    flagged = flagged.join(shops, normalise_shop(F.col("shop")) == F.col("_known_shop"), "left")
    card = F.col("card")
    issues = _issues(
        ("missing_receipt", F.col("receipt_id").isNull()),
        ("missing_ts", F.col("ts").isNull()),
        ("ts_out_of_range", F.col("ts").isNotNull() & ((F.col("ts") < start) | (F.col("ts") >= end))),
        ("missing_card", card.isNull() | (F.trim(card) == "")),
        ("untrimmed_card", card.isNotNull() & (card != F.trim(card))),
        ("missing_amount", F.col("amount").isNull()),
        ("negative_amount", F.col("amount") < 0),
        ("unknown_shop", F.col("shop").isNotNull() & F.col("_known_shop").isNull()),
        ("repeated_row", F.col("_copies") > 1),
        ("corrected_receipt", F.col("receipt_id").isNotNull() & (F.col("_versions") > 1)),
    )
    return flagged.select(*cols, issues.alias("issues")).withColumn(
        "valid", _valid(F.col("issues"), TOLERATED_RECEIPT_ISSUES)
    )


def validate_lines(lines: DataFrame, cheques: DataFrame, products: DataFrame) -> DataFrame:
    """Every receipt line with its ``issues`` and ``valid``."""
    cols = list(LINE_COLUMNS)
    known_receipts = (
        cheques.where(F.col("receipt_id").isNotNull())
        .select(F.col("receipt_id").alias("_rid"))
        .distinct()
        .withColumn("_has_receipt", F.lit(True))
    )
    catalogue = bounded_broadcast(
        products.select(F.col("product_id").alias("_pid")).distinct().withColumn("_known", F.lit(True))
    )
    with_receipt = lines.select(*cols).join(
        known_receipts, F.col("receipt_id") == F.col("_rid"), "left"
    )
    flagged = _versions_and_copies(
        with_receipt.withColumn("_key", _spread_key("receipt_id", cols)),
        [F.col("_key"), F.col("line_no")],
        [c for c in cols if c not in ("receipt_id", "line_no")],
    )
    flagged = flagged.join(catalogue, F.col("product_id") == F.col("_pid"), "left")
    q, a = F.col("quantity"), F.col("amount")
    issues = _issues(
        ("orphan_line", F.col("_has_receipt").isNull()),
        ("missing_product", F.col("product_id").isNull()),
        ("unknown_product", F.col("product_id").isNotNull() & F.col("_known").isNull()),
        ("repeated_row", F.col("_copies") > 1),
        ("conflicting_line", F.col("_versions") > 1),
        ("amount_sign", ((a > 0) & (q < 0)) | ((a < 0) & (q > 0))),
    )
    return flagged.select(*cols, issues.alias("issues")).withColumn(
        "valid", _valid(F.col("issues"), TOLERATED_LINE_ISSUES)
    )


def issue_counts(flagged: DataFrame) -> DataFrame:
    """Rows per issue code, plus the number of valid and invalid rows."""
    per_issue = flagged.select(F.explode("issues").alias("issue")).groupBy("issue").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    per_flag = flagged.groupBy(
        F.when(F.col("valid"), F.lit("valid_rows")).otherwise(F.lit("invalid_rows")).alias("issue")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    return per_issue.unionByName(per_flag)


_ALL = ", ".join(CHEQUE_COLUMNS)

# Reference SQL for DuckDB: every cheques row with its data-quality issues.
CHEQUE_VALIDATION_SQL = f"""
WITH c AS (SELECT {_ALL}, row_number() OVER () AS _rn FROM cheques),
cp AS (SELECT {_ALL}, count(*) AS copies FROM cheques GROUP BY ALL),
ver AS (SELECT receipt_id, count(*) AS versions FROM (SELECT DISTINCT {_ALL} FROM cheques WHERE receipt_id IS NOT NULL) GROUP BY receipt_id),
f AS (
  SELECT c.*, cp.copies, ver.versions, p.shop_id AS known_shop
  FROM c
  JOIN cp ON {' AND '.join(f'c.{x} IS NOT DISTINCT FROM cp.{x}' for x in CHEQUE_COLUMNS)}
  LEFT JOIN ver ON c.receipt_id = ver.receipt_id
  LEFT JOIN pharmacies p ON upper(trim(c.shop)) = p.shop_id
),
g AS (
  SELECT {_ALL}, list_sort(list_distinct(list_filter([
    CASE WHEN receipt_id IS NULL THEN 'missing_receipt' END,
    CASE WHEN ts IS NULL THEN 'missing_ts' END,
    CASE WHEN ts < TIMESTAMP '2000-01-01' OR ts >= TIMESTAMP '2030-01-01' THEN 'ts_out_of_range' END,
    CASE WHEN card IS NULL OR trim(card) = '' THEN 'missing_card' END,
    CASE WHEN card <> trim(card) THEN 'untrimmed_card' END,
    CASE WHEN amount IS NULL THEN 'missing_amount' END,
    CASE WHEN amount < 0 THEN 'negative_amount' END,
    CASE WHEN shop IS NOT NULL AND known_shop IS NULL THEN 'unknown_shop' END,
    CASE WHEN copies > 1 THEN 'repeated_row' END,
    CASE WHEN versions > 1 THEN 'corrected_receipt' END
  ], lambda x: x IS NOT NULL))) AS issues
  FROM f
)
SELECT *, len(list_filter(issues, lambda x: x NOT IN ('negative_amount', 'untrimmed_card', 'unknown_shop'))) = 0 AS valid
FROM g
"""

_LINES = ", ".join(LINE_COLUMNS)

# Reference SQL for DuckDB: every receipt line with its data-quality issues.
CHEQUE_LINE_VALIDATION_SQL = f"""
WITH l AS (SELECT {_LINES} FROM cheque_lines),
cp AS (SELECT {_LINES}, count(*) AS copies FROM cheque_lines GROUP BY ALL),
ver AS (SELECT receipt_id, line_no, count(*) AS versions FROM (SELECT DISTINCT {_LINES} FROM cheque_lines) GROUP BY receipt_id, line_no),
ids AS (SELECT DISTINCT receipt_id FROM cheques WHERE receipt_id IS NOT NULL),
f AS (
  SELECT l.*, cp.copies, ver.versions, ids.receipt_id AS known_receipt, p.product_id AS known_product
  FROM l
  JOIN cp ON {' AND '.join(f'l.{x} IS NOT DISTINCT FROM cp.{x}' for x in LINE_COLUMNS)}
  JOIN ver ON l.receipt_id IS NOT DISTINCT FROM ver.receipt_id AND l.line_no IS NOT DISTINCT FROM ver.line_no
  LEFT JOIN ids ON l.receipt_id = ids.receipt_id
  LEFT JOIN products p ON l.product_id = p.product_id
),
g AS (
  SELECT {_LINES}, list_sort(list_distinct(list_filter([
    CASE WHEN known_receipt IS NULL THEN 'orphan_line' END,
    CASE WHEN product_id IS NULL THEN 'missing_product' END,
    CASE WHEN product_id IS NOT NULL AND known_product IS NULL THEN 'unknown_product' END,
    CASE WHEN copies > 1 THEN 'repeated_row' END,
    CASE WHEN versions > 1 THEN 'conflicting_line' END,
    CASE WHEN (amount > 0 AND quantity < 0) OR (amount < 0 AND quantity > 0) THEN 'amount_sign' END
  ], lambda x: x IS NOT NULL))) AS issues
  FROM f
)
SELECT *, len(list_filter(issues, lambda x: x <> 'repeated_row')) = 0 AS valid FROM g
"""
