"""Customers and revenue per band of a metric, for choosing thresholds.

Band 0 lies below the first edge, band i runs from edge i to below edge i+1 and the
last band is the last edge and above.  Every band is reported even when empty, by
joining the aggregate to the literal list of bands; a NULL metric falls in no band.
The band index is a ``when`` chain over literal edges, so banding is a projection and
the aggregate is combined map-side before its one small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from rfmlens.functions.duckdb_text import sql_exact_pct
from rfmlens.functions.money import MONEY_WIDE, exact_share_pct
from rfmlens.operators.profile import CUSTOMER_PROFILE_SQL


def check_edges(edges: Sequence[float]) -> list[float]:
    edges = list(edges)
    if not edges:
        raise ValueError("at least one band edge is needed")
    if any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError(f"band edges must increase strictly: {edges}")
    return edges


def band_index(value: Column, edges: Sequence[float]) -> Column:
    """0-based band of ``value``; NULL for a NULL value."""
    expr = F.when(value < F.lit(edges[0]), F.lit(0))
    for i in range(1, len(edges)):
        expr = expr.when(value < F.lit(edges[i]), F.lit(i))
    return expr.when(value >= F.lit(edges[-1]), F.lit(len(edges))).cast("int")


def band_frame(df: DataFrame, edges: Sequence[float], bound_type: str) -> DataFrame:
    """The literal bands: ``band, lower, upper`` with NULL at the open ends."""
    rows = [(0, None, str(edges[0]))]
    rows += [(i, str(edges[i - 1]), str(edges[i])) for i in range(1, len(edges))]
    rows += [(len(edges), str(edges[-1]), None)]
    frame = df.sparkSession.createDataFrame(rows, "band int, lower string, upper string")
    return frame.select(
        "band",
        F.col("lower").cast("decimal(38,10)").cast(bound_type).alias("lower"),
        F.col("upper").cast("decimal(38,10)").cast(bound_type).alias("upper"),
    )


def _bound_type(metric: str) -> str:
    return MONEY_WIDE if metric == "monetary" else "bigint"


def _banded(profile: DataFrame, metric: str, edges: Sequence[float]) -> DataFrame:
    return profile.withColumn("band", band_index(F.col(metric), edges)).where(
        F.col("band").isNotNull()
    )


def band_summary(
    profile: DataFrame,
    metric: str,
    edges: Sequence[float],
    bound_type: str = MONEY_WIDE,
) -> DataFrame:
    """``band, lower, upper, n_customers, revenue`` for every band of ``metric``."""
    edges = check_edges(edges)
    agg = _banded(profile, metric, edges).groupBy("band").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("monetary").cast(MONEY_WIDE).alias("revenue"),
    )
    return (
        band_frame(profile, edges, bound_type)
        .join(agg, "band", "left")
        .orderBy("band")
        .select(
            "band",
            "lower",
            "upper",
            F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
            "revenue",
        )
    )


def _counts(profile: DataFrame, metric: str, edges: Sequence[float]) -> DataFrame:
    return band_summary(profile, metric, edges, _bound_type(metric)).select(
        "band", "lower", "upper", "n_customers"
    )


def recency_distribution(profile: DataFrame, edges: Sequence[float] = (100, 200, 300)) -> DataFrame:
    """Customers in each recency band."""
    return _counts(profile, "recency", edges)


def frequency_distribution(
    profile: DataFrame, edges: Sequence[float] = (5, 10, 150, 200)
) -> DataFrame:
    """Customers in each frequency band."""
    return _counts(profile, "frequency", edges)


def monetary_distribution(
    profile: DataFrame, edges: Sequence[float] = (20000, 40000, 100000)
) -> DataFrame:
    """Customers in each spend band."""
    return _counts(profile, "monetary", edges)


def _with_total(df: DataFrame, col: str, total: str) -> DataFrame:
    # The band table has a handful of rows, so a window over all of it is tiny.
    return df.withColumn(total, F.sum(col).over(W.partitionBy()))


def revenue_by_recency(profile: DataFrame, edges: Sequence[float] = (90, 180)) -> DataFrame:
    """Revenue of each recency tier, the total over all profile rows and each share."""
    edges = check_edges(edges)
    total = profile.agg(F.sum("monetary")).scalar().cast(MONEY_WIDE)
    bands = band_summary(profile, "recency", edges, "bigint")
    return bands.select(
        "band",
        "lower",
        "upper",
        "revenue",
        total.alias("total_revenue"),
        exact_share_pct(F.col("revenue"), total).alias("share_pct"),
    ).orderBy("band")


def customers_by_recency(profile: DataFrame, edges: Sequence[float] = (90, 180)) -> DataFrame:
    """Paying customers (non-NULL monetary) in each recency tier and in total."""
    edges = check_edges(edges)
    agg = (
        _banded(profile, "recency", edges)
        .groupBy("band")
        .agg(F.count("monetary").alias("n_customers"))
    )
    bands = (
        band_frame(profile, edges, "bigint")
        .join(agg, "band", "left")
        .withColumn("n_customers", F.coalesce("n_customers", F.lit(0)).cast("bigint"))
    )
    return _with_total(bands, "n_customers", "total_customers").select(
        "band", "lower", "upper", "n_customers", F.col("total_customers").cast("bigint")
    ).orderBy("band")


def sql_band_case(col: str, edges: Sequence[float]) -> str:
    parts = [f"WHEN {col} < {edges[0]} THEN 0"]
    parts += [f"WHEN {col} < {edges[i]} THEN {i}" for i in range(1, len(edges))]
    parts.append(f"WHEN {col} >= {edges[-1]} THEN {len(edges)}")
    return "CASE " + " ".join(parts) + " END"


def sql_band_values(edges: Sequence[float], bound_type: str) -> str:
    rows = [f"(0, NULL, CAST({edges[0]} AS {bound_type}))"]
    rows += [
        f"({i}, CAST({edges[i - 1]} AS {bound_type}), CAST({edges[i]} AS {bound_type}))"
        for i in range(1, len(edges))
    ]
    rows.append(f"({len(edges)}, CAST({edges[-1]} AS {bound_type}), NULL)")
    return "(VALUES " + ", ".join(rows) + ") AS b(band, lower, upper)"


def _sql_counts(metric: str, edges: Sequence[float], bound_type: str) -> str:
    return f"""WITH profile AS ({CUSTOMER_PROFILE_SQL}),
banded AS (SELECT {sql_band_case(metric, edges)} AS band FROM profile)
SELECT CAST(b.band AS INTEGER) AS band, CAST(b.lower AS {bound_type}) AS lower,
       CAST(b.upper AS {bound_type}) AS upper,
       CAST((SELECT count(*) FROM banded WHERE banded.band = b.band) AS BIGINT) AS n_customers
FROM {sql_band_values(edges, bound_type)} ORDER BY band
"""


# Reference SQL for DuckDB: customers per recency band at 100, 200 and 300 days.
RECENCY_DISTRIBUTION_SQL = _sql_counts("recency", (100, 200, 300), "BIGINT")
# Reference SQL for DuckDB: customers per frequency band at 5, 10, 150 and 200.
FREQUENCY_DISTRIBUTION_SQL = _sql_counts("frequency", (5, 10, 150, 200), "BIGINT")
# Reference SQL for DuckDB: customers per spend band at 20,000, 40,000 and 100,000.
MONETARY_DISTRIBUTION_SQL = _sql_counts("monetary", (20000, 40000, 100000), "DECIMAL(28,2)")

# Reference SQL for DuckDB: revenue per recency tier at 90 and 180 days, with shares.
REVENUE_BY_RECENCY_SQL = f"""WITH profile AS ({CUSTOMER_PROFILE_SQL}),
banded AS (SELECT {sql_band_case('recency', (90, 180))} AS band, monetary FROM profile),
total AS (SELECT CAST(sum(monetary) AS DECIMAL(28,2)) AS t FROM profile),
per AS (SELECT b.band, b.lower, b.upper,
          (SELECT CAST(sum(monetary) AS DECIMAL(28,2)) FROM banded WHERE banded.band = b.band) AS revenue
        FROM {sql_band_values((90, 180), 'BIGINT')})
SELECT CAST(band AS INTEGER) AS band, CAST(lower AS BIGINT) AS lower, CAST(upper AS BIGINT) AS upper,
       revenue, total.t AS total_revenue,
       {sql_exact_pct('revenue', 'total.t')} AS share_pct
FROM per, total ORDER BY band
"""

# Reference SQL for DuckDB: paying customers per recency tier at 90 and 180 days.
CUSTOMERS_BY_RECENCY_SQL = f"""WITH profile AS ({CUSTOMER_PROFILE_SQL}),
banded AS (SELECT {sql_band_case('recency', (90, 180))} AS band, monetary FROM profile),
per AS (SELECT b.band, b.lower, b.upper,
          CAST((SELECT count(monetary) FROM banded WHERE banded.band = b.band) AS BIGINT) AS n_customers
        FROM {sql_band_values((90, 180), 'BIGINT')})
SELECT CAST(band AS INTEGER) AS band, CAST(lower AS BIGINT) AS lower, CAST(upper AS BIGINT) AS upper,
       n_customers, CAST(sum(n_customers) OVER () AS BIGINT) AS total_customers
FROM per ORDER BY band
"""

# Reference SQL for DuckDB: customers and revenue per spend band at 1,500 and 100,000.
BAND_SUMMARY_SQL = f"""WITH profile AS ({CUSTOMER_PROFILE_SQL}),
banded AS (SELECT {sql_band_case('monetary', (1500, 100000))} AS band, monetary FROM profile)
SELECT CAST(b.band AS INTEGER) AS band, CAST(b.lower AS DECIMAL(28,2)) AS lower,
       CAST(b.upper AS DECIMAL(28,2)) AS upper,
       CAST((SELECT count(*) FROM banded WHERE banded.band = b.band) AS BIGINT) AS n_customers,
       (SELECT CAST(sum(monetary) AS DECIMAL(28,2)) FROM banded WHERE banded.band = b.band) AS revenue
FROM {sql_band_values((1500, 100000), 'DECIMAL(28,2)')} ORDER BY band
"""
