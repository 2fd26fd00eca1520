"""Parse the weekly text export of receipts into typed rows.

The export holds every value as text.  Purchase times come in three layouts, and money
uses a point or a comma as the decimal mark, with spaces (also non-breaking ones) between
thousands.  A row is loaded when its id, purchase time and paid amount can all be read;
otherwise it goes to quarantine with the reasons.  Optional money fields that cannot be
read become NULL.  Parsing uses regular expressions and ``try_make_timestamp_ntz``, so a
bad value never fails the job and the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_COLUMNS = (
    "doc_id",
    "sold_at",
    "shop",
    "card",
    "bonus_earned",
    "bonus_spent",
    "summ",
    "summ_with_disc",
    "batch_file",
)

# Accepted purchase-time layouts: ISO with seconds, day.month.year with minutes, and
# ISO with a 'T' and six fractional digits.
_ISO_SECONDS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_DOTTED_MINUTES = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2})$"
_ISO_MICROS = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})\.(\d{6})$"

# A money value after trimming, removing spaces and reading a comma as the point.
_MONEY = r"^-?\d+(\.\d{1,2})?$"
_SPACES = "[\\s\\u00a0\\u202f]"


class ExportSchemaError(ValueError):
    """The export lacks a column the parser needs."""


def _part(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).cast("int")


def _checked_time(y, mo, d, h, mi, s, micros) -> Column:
    total_micros = (s.cast("bigint") * F.lit(1_000_000) + micros.cast("bigint")).cast("decimal(14,0)")
    seconds = (total_micros / F.lit(1_000_000)).cast("decimal(8,6)")
    in_range = (h < 24) & (mi < 60) & (s < 60)
    return F.when(in_range, F.try_make_timestamp_ntz(y, mo, d, h, mi, seconds))


def parse_time_text(text: Column | str) -> Column:
    """Purchase time from text; NULL unless it is one of the layouts and a real time."""
    t = F.col(text) if isinstance(text, str) else text
    zero = F.lit(0)
    iso = _checked_time(
        _part(t, _ISO_SECONDS, 1), _part(t, _ISO_SECONDS, 2), _part(t, _ISO_SECONDS, 3),
        _part(t, _ISO_SECONDS, 4), _part(t, _ISO_SECONDS, 5), _part(t, _ISO_SECONDS, 6), zero,
    )
    dotted = _checked_time(
        _part(t, _DOTTED_MINUTES, 3), _part(t, _DOTTED_MINUTES, 2), _part(t, _DOTTED_MINUTES, 1),
        _part(t, _DOTTED_MINUTES, 4), _part(t, _DOTTED_MINUTES, 5), zero, zero,
    )
    micros = _checked_time(
        _part(t, _ISO_MICROS, 1), _part(t, _ISO_MICROS, 2), _part(t, _ISO_MICROS, 3),
        _part(t, _ISO_MICROS, 4), _part(t, _ISO_MICROS, 5), _part(t, _ISO_MICROS, 6),
        _part(t, _ISO_MICROS, 7),
    )
    return (
        F.when(t.rlike(_ISO_SECONDS), iso)
        .when(t.rlike(_DOTTED_MINUTES), dotted)
        .when(t.rlike(_ISO_MICROS), micros)
        .cast("timestamp_ntz")
    )


def parse_money_text(text: Column | str) -> Column:
    """Two-place decimal from money text; NULL when it is not a plain amount."""
    t = F.col(text) if isinstance(text, str) else text
    cleaned = F.regexp_replace(F.regexp_replace(t, _SPACES, ""), ",", ".")
    return F.when(cleaned.rlike(_MONEY), cleaned.try_cast(T.DecimalType(18, 2)))


def parse_export(export: DataFrame) -> DataFrame:
    """Every export row with its typed fields, ``reasons`` (array of codes) and ``loaded``.

    Reasons: ``missing_id`` (doc_id blank after trimming), ``bad_ts`` (sold_at unreadable),
    ``bad_amount`` (summ_with_disc unreadable).
    """
    missing = [c for c in EXPORT_COLUMNS if c not in export.columns]
    if missing:
        raise ExportSchemaError(f"export lacks columns {missing}")
    receipt_id = F.trim(F.col("doc_id"))
    shop = F.trim(F.col("shop"))
    card = F.trim(F.col("card"))
    typed = export.select(
        F.when(receipt_id != "", receipt_id).alias("receipt_id"),
        parse_time_text("sold_at").alias("ts"),
        F.when(shop != "", shop).alias("shop"),
        F.when(card != "", card).alias("card"),
        parse_money_text("bonus_earned").alias("bonus_earned"),
        parse_money_text("bonus_spent").alias("bonus_spent"),
        parse_money_text("summ").alias("gross_amount"),
        parse_money_text("summ_with_disc").alias("amount"),
        "batch_file",
        *[F.col(c).alias(f"raw_{c}") for c in EXPORT_COLUMNS if c != "batch_file"],
    )
    reasons = F.filter(
        F.array(
            F.when(F.col("ts").isNull(), F.lit("bad_ts")),
            F.when(F.col("amount").isNull(), F.lit("bad_amount")),
            F.when(F.col("receipt_id").isNull(), F.lit("missing_id")),
        ),
        lambda r: r.isNotNull(),
    )
    return typed.withColumn("reasons", F.array_sort(reasons)).withColumn(
        "loaded", F.size("reasons") == 0
    )


LOADED_COLUMNS = (
    "receipt_id",
    "ts",
    "shop",
    "card",
    "bonus_earned",
    "bonus_spent",
    "gross_amount",
    "amount",
    "batch_file",
)


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """Typed receipt rows of a parsed export."""
    return parsed.where("loaded").select(*LOADED_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Unreadable export rows: the raw text, batch_file and the reasons."""
    raw = [F.col(f"raw_{c}").alias(c) for c in EXPORT_COLUMNS if c != "batch_file"]
    return parsed.where(~F.col("loaded")).select(*raw, "batch_file", "reasons")


def _sql_money(col: str) -> str:
    cleaned = f"replace(regexp_replace({col}, '[\\s\\x{{00a0}}\\x{{202f}}]', '', 'g'), ',', '.')"
    return (
        f"CASE WHEN regexp_full_match({cleaned}, '-?[0-9]+([.][0-9]{{1,2}})?') "
        f"THEN CAST({cleaned} AS DECIMAL(18,2)) END"
    )


_SQL_TIME = """CASE
  WHEN regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_strptime(sold_at, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(sold_at, '[0-9]{2}[.][0-9]{2}[.][0-9]{4} [0-9]{2}:[0-9]{2}')
    THEN try_strptime(sold_at, '%d.%m.%Y %H:%M')
  WHEN regexp_full_match(sold_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{6}')
    THEN try_strptime(sold_at, '%Y-%m-%dT%H:%M:%S.%f')
END"""

# DuckDB text that parses the export into typed rows with their failure reasons.
PARSED_EXPORT_SQL = f"""
SELECT nullif(trim(doc_id), '') AS receipt_id,
  CAST({_SQL_TIME} AS TIMESTAMP) AS ts,
  nullif(trim(shop), '') AS shop, nullif(trim(card), '') AS card,
  {_sql_money('bonus_earned')} AS bonus_earned, {_sql_money('bonus_spent')} AS bonus_spent,
  {_sql_money('summ')} AS gross_amount, {_sql_money('summ_with_disc')} AS amount,
  batch_file, doc_id, sold_at, summ_with_disc
FROM cheque_export
"""

# Reference SQL for DuckDB: typed rows of the export that could be read.
CHEQUE_EXPORT_LOAD_SQL = f"""
SELECT receipt_id, ts, shop, card, bonus_earned, bonus_spent, gross_amount, amount, batch_file
FROM ({PARSED_EXPORT_SQL}) WHERE receipt_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
"""
