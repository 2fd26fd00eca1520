"""Load a receipt table into the analysis schema.

The analysis reads eight columns.  A column map names the source column for each;
required columns must exist and be castable to their type, and this is checked against
the source schema before a single row is read.  Optional columns absent from the source
become NULL.  Values pass through unchanged: no trimming, case change or de-duplication.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Output column, Spark type, required: the analysis schema of a receipt.
RECEIPT_COLUMNS: tuple[tuple[str, str, bool], ...] = (
    ("receipt_id", "string", True),
    ("ts", "timestamp_ntz", True),
    ("shop", "string", False),
    ("customer_id", "string", True),
    ("bonus_earned", "decimal(18,2)", False),
    ("bonus_spent", "decimal(18,2)", False),
    ("gross_amount", "decimal(18,2)", False),
    ("amount", "decimal(18,2)", True),
)

# Source column for each output column in the chain's cheques table.
CHEQUES_COLUMN_MAP: Mapping[str, str] = {
    "receipt_id": "receipt_id",
    "ts": "ts",
    "shop": "shop",
    "customer_id": "card",
    "bonus_earned": "bonus_earned",
    "bonus_spent": "bonus_spent",
    "gross_amount": "gross_amount",
    "amount": "amount",
}


class ReceiptSchemaError(ValueError):
    """The source lacks a required column or holds it in a type that cannot be read."""


def _readable(source: T.DataType, target: str, from_text: bool = False) -> bool:
    if from_text and isinstance(source, T.StringType):
        return True
    if target == "string":
        return isinstance(source, (T.StringType, T.VarcharType, T.CharType, T.IntegralType))
    if target == "timestamp_ntz":
        return isinstance(source, (T.TimestampNTZType, T.TimestampType, T.DateType))
    if target.startswith("decimal"):
        return isinstance(source, (T.DecimalType, T.IntegralType))
    return False


def validate_receipt_schema(
    schema: T.StructType, column_map: Mapping[str, str], from_text: bool = False
) -> None:
    """Raise ``ReceiptSchemaError`` unless every required column exists with a readable type."""
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name, target, required in RECEIPT_COLUMNS:
        source = column_map.get(name)
        if source is None or source not in fields:
            if required:
                problems.append(f"missing required column {name!r} (source {source!r})")
            continue
        if not _readable(fields[source], target, from_text):
            kind = "required" if required else "optional"
            problems.append(
                f"{kind} column {name!r} from {source!r} has type "
                f"{fields[source].simpleString()}, not readable as {target}"
            )
    if problems:
        raise ReceiptSchemaError("; ".join(problems))


def load_receipts(
    source: DataFrame,
    column_map: Mapping[str, str] = CHEQUES_COLUMN_MAP,
    from_text: bool = False,
) -> DataFrame:
    """Project ``source`` onto the receipt schema after checking it; one row per source row.

    ``from_text`` accepts text columns for every type (CSV or JSON files); their values
    are cast, and with ANSI mode on (Spark's default) a value that cannot be read fails
    the job instead of becoming NULL.
    """
    validate_receipt_schema(source.schema, column_map, from_text)
    fields = set(source.columns)
    cols = []
    for name, target, _ in RECEIPT_COLUMNS:
        src = column_map.get(name)
        if src is not None and src in fields:
            cols.append(F.col(src).cast(target).alias(name))
        else:
            cols.append(F.lit(None).cast(target).alias(name))
    return source.select(*cols)


def read_receipts(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    column_map: Mapping[str, str] = CHEQUES_COLUMN_MAP,
    **options: str,
) -> DataFrame:
    """Read a receipt file or table (``fmt`` 'parquet', 'csv', 'orc', 'json' or 'table')."""
    if fmt == "table":
        df = spark.table(path)
    else:
        df = spark.read.format(fmt).options(**options).load(path)
    return load_receipts(df, column_map, from_text=fmt in ("csv", "json", "text"))
