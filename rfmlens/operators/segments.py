"""Reports per segment code: summary rows, the wide matrix and the best customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.duckdb_text import sql_exact_mean
from rfmlens.functions.money import MONEY_WIDE, exact_mean
from rfmlens.operators.scoring import SCORE_CUSTOMERS_SQL, SCORED_COLUMNS
from rfmlens.operators.topk import top_k_per_group

ALL_CODES = tuple(f"{r}{f}{m}" for r in "123" for f in "123" for m in "123")
MATRIX_MEASURES = ("count", "avg_recency", "avg_frequency", "avg_monetary", "sum_monetary")


def _segment_aggregates(scored: DataFrame, key: str, places: int) -> DataFrame:
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_customers"),
        exact_mean(F.sum("recency"), F.count("recency"), places).alias("avg_recency"),
        exact_mean(F.sum("frequency"), F.count("frequency"), places).alias("avg_frequency"),
        exact_mean(F.sum("monetary"), F.count("monetary"), places).alias("avg_monetary"),
        F.sum("monetary").cast(MONEY_WIDE).alias("sum_monetary"),
    )


def segment_summary(scored: DataFrame) -> DataFrame:
    """One row per segment value present (short codes and NULL included) with customer
    count, whole-number average metrics and total spend."""
    return (
        _segment_aggregates(scored, "segment", 0)
        .select(
            "segment",
            "n_customers",
            F.col("avg_recency").cast("decimal(28,0)"),
            F.col("avg_frequency").cast("decimal(28,0)"),
            F.col("avg_monetary").cast("decimal(28,0)"),
            "sum_monetary",
        )
        .orderBy(F.asc_nulls_last("segment"))
    )


def segment_matrix(scored: DataFrame, codes: Sequence[str] = ALL_CODES) -> DataFrame:
    """Five measure rows and a column per code (``s111`` ...) plus ``other`` for every
    code not listed, short and NULL codes included.  Empty columns count 0 and have NULL
    averages and sums."""
    columns = [f"s{c}" for c in codes] + ["other"]
    code_col = F.when(F.col("segment").isin(list(codes)), F.concat(F.lit("s"), "segment")).otherwise(
        F.lit("other")
    )
    per_code = _segment_aggregates(scored.withColumn("_code", code_col), "_code", 0)
    long_df = per_code.select(
        "_code",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(c).cast(MONEY_WIDE).alias("v"))
                    for m, c in zip(
                        MATRIX_MEASURES,
                        ("n_customers", "avg_recency", "avg_frequency", "avg_monetary", "sum_monetary"),
                    )
                ]
            )
        ).alias("kv"),
    ).select("_code", "kv.measure", "kv.v")
    wide = long_df.groupBy("measure").pivot("_code", columns).agg(F.first("v"))
    measures = scored.sparkSession.createDataFrame(
        [(m, i) for i, m in enumerate(MATRIX_MEASURES)], "measure string, _o int"
    )
    out = measures.join(wide, "measure", "left")
    cells = []
    for c in columns:
        v = F.col(c).cast(MONEY_WIDE)
        cells.append(
            F.when(F.col("measure") == "count", F.coalesce(v, F.lit(0).cast(MONEY_WIDE))).otherwise(v).alias(c)
        )
    return out.orderBy("_o").select("measure", *cells)


def top_customers(
    scored: DataFrame, k: int = 10, segments: Sequence[str] | None = None
) -> DataFrame:
    """The ``k`` highest spenders of each segment (NULL spend last, ties by customer_id)."""
    rows = scored if segments is None else scored.where(F.col("segment").isin(list(segments)))
    order = [F.desc_nulls_last("monetary"), F.asc_nulls_last("customer_id")]
    ranked = top_k_per_group(rows, ["segment"], order, k, salt_key=["customer_id"])
    return ranked.select(*SCORED_COLUMNS, F.col("rank").cast("int")).orderBy(
        F.asc_nulls_last("segment"), "rank"
    )


_SCORED_CTE = f"WITH scored AS ({SCORE_CUSTOMERS_SQL})"

# Reference SQL for DuckDB: one row per segment code with counts, averages and spend.
SEGMENT_SUMMARY_SQL = _SCORED_CTE + f"""
SELECT segment, CAST(count(*) AS BIGINT) AS n_customers,
  CAST({sql_exact_mean('sum(recency)', 'count(recency)', 0)} AS DECIMAL(28,0)) AS avg_recency,
  CAST({sql_exact_mean('sum(frequency)', 'count(frequency)', 0)} AS DECIMAL(28,0)) AS avg_frequency,
  CAST({sql_exact_mean('sum(monetary)', 'count(monetary)', 0)} AS DECIMAL(28,0)) AS avg_monetary,
  CAST(sum(monetary) AS DECIMAL(28,2)) AS sum_monetary
FROM scored GROUP BY segment
"""


def _matrix_sql() -> str:
    per = (
        _SCORED_CTE
        + ", coded AS (SELECT *, CASE WHEN segment IN ("
        + ", ".join(f"'{c}'" for c in ALL_CODES)
        + ") THEN 's' || segment ELSE 'other' END AS code FROM scored)"
    )
    measures = {
        "count": "CAST(count(*) AS DECIMAL(28,2))",
        "avg_recency": sql_exact_mean("sum(recency)", "count(recency)", 0),
        "avg_frequency": sql_exact_mean("sum(frequency)", "count(frequency)", 0),
        "avg_monetary": sql_exact_mean("sum(monetary)", "count(monetary)", 0),
        "sum_monetary": "CAST(sum(monetary) AS DECIMAL(28,2))",
    }
    columns = [f"s{c}" for c in ALL_CODES] + ["other"]
    selects = []
    for i, (name, expr) in enumerate(measures.items()):
        cells = []
        for c in columns:
            cell = f"(SELECT CAST({expr} AS DECIMAL(28,2)) FROM coded WHERE code = '{c}')"
            if name == "count":
                cell = f"coalesce({cell}, CAST(0 AS DECIMAL(28,2)))"
            cells.append(f"{cell} AS {c}")
        selects.append(f"SELECT {i} AS o, '{name}' AS measure, " + ", ".join(cells))
    body = " UNION ALL ".join(selects)
    return per + f" SELECT measure, {', '.join(columns)} FROM ({body}) ORDER BY o"


# Reference SQL for DuckDB: the five-row matrix with a column per code.
SEGMENT_MATRIX_SQL = _matrix_sql()

# Reference SQL for DuckDB: the ten highest spenders of each segment.
TOP_CUSTOMERS_SQL = _SCORED_CTE + """
SELECT * FROM (
  SELECT customer_id, recency, frequency, monetary, r, f, m, segment,
    CAST(row_number() OVER (PARTITION BY segment ORDER BY monetary DESC NULLS LAST, customer_id NULLS LAST) AS INTEGER) AS rank
  FROM scored) WHERE rank <= 10
"""
