"""Descriptive statistics of the three profile metrics, whole and trimmed.

Statistics are computed per group of a long table (``metric`` plus optional
population keys) in one pass each: counts, sums and extremes as partial aggregates;
medians and quantiles with the sort-based positions of ``ranking``; modes from the
distributed value counts.  Means are exact and rounded once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rfmlens.functions.duckdb_text import sql_exact_mean
from rfmlens.functions.money import MONEY_WIDE, exact_mean
from rfmlens.operators.profile import CUSTOMER_PROFILE_SQL
from rfmlens.operators import ranking
from rfmlens.operators.ranking import (
    checkpointed,
    group_starts,
    modes_from_counts,
    ntile_of,
    quantiles_from_counts,
    value_counts,
    with_positions,
)

METRICS = ("recency", "frequency", "monetary")


def literal_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small DataFrame of fixed rows, such as the list of metrics or bands."""
    return spark.createDataFrame(list(rows), schema)


def metrics_long(profile: DataFrame, carry: Sequence[str] = ("customer_id",)) -> DataFrame:
    """One row per profile row and metric: ``carry..., metric, value decimal(28,2)``."""
    wide = profile.select(*carry, *[F.col(m).cast(MONEY_WIDE).alias(f"_m_{m}") for m in METRICS])
    return wide.unpivot(
        list(carry), [f"_m_{m}" for m in METRICS], "metric", "value"
    ).withColumn("metric", F.regexp_replace("metric", "^_m_", ""))


def _metric_grid(spark: SparkSession, extra: Sequence[tuple[str, Sequence[str]]] = ()) -> DataFrame:
    rows: list[tuple] = [()]
    for _, values in extra:
        rows = [r + (v,) for r in rows for v in values]
    rows = [r + (m, i) for r in rows for i, m in enumerate(METRICS)]
    schema = ", ".join([f"{name} string" for name, _ in extra] + ["metric string", "_metric_order int"])
    return literal_frame(spark, rows, schema)


def summarize(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, n_rows, n_values, mean, median, min, max, mode`` per group present.

    ``mean`` is exact to 2 places, ``median`` interpolates, ``mode`` is the most frequent
    value with the smallest winning a tie.  NULL values are skipped.

    The per-value counts (NULL included) are computed once and checkpointed; counts,
    sums, extremes, the mode and the median all read that small table, so the profile
    behind ``long_df`` is aggregated a single time.
    """
    all_counts = checkpointed(
        long_df.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_cnt"))
    )
    has_value = F.col("value").isNotNull()
    base = all_counts.groupBy(*keys).agg(
        F.sum("_cnt").alias("n_rows"),
        F.sum(F.when(has_value, F.col("_cnt")).otherwise(F.lit(0))).alias("n_values"),
        F.sum(F.col("value") * F.col("_cnt")).alias("_sum"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    counts = all_counts.where(has_value)
    medians = quantiles_from_counts(counts, keys, [0.5], materialized=True).select(*keys, F.col("value").alias("median"))
    modes = modes_from_counts(counts, keys).select(*keys, "mode")
    return (
        base.join(medians, list(keys), "left")
        .join(modes, list(keys), "left")
        .select(
            *keys,
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("n_values").cast("bigint").alias("n_values"),
            exact_mean(F.col("_sum"), F.col("n_values")).alias("mean"),
            "median",
            F.col("min").cast(MONEY_WIDE).alias("min"),
            F.col("max").cast(MONEY_WIDE).alias("max"),
            F.col("mode").cast(MONEY_WIDE).alias("mode"),
        )
    )


def metric_summary(profile: DataFrame) -> DataFrame:
    """Mean, median, min, max and mode of each metric: three rows, always."""
    stats = summarize(metrics_long(profile), ["metric"])
    grid = _metric_grid(profile.sparkSession)
    return (
        grid.join(stats, "metric", "left")
        .orderBy("_metric_order")
        .select("metric", "mean", "median", "min", "max", "mode")
    )


def mode_counts(
    profile: DataFrame, values: Mapping[str, float] | None = None
) -> DataFrame:
    """Each metric's mode (or the given value) and the number of profile rows on it."""
    long_df = metrics_long(profile)
    grid = _metric_grid(profile.sparkSession)
    if values is None:
        counts = value_counts(long_df, ["metric"])
        chosen = modes_from_counts(counts, ["metric"]).select(
            "metric", F.col("mode").alias("value"), F.col("mode_count").alias("n_customers")
        )
    else:
        given = literal_frame(
            profile.sparkSession,
            [(m, None if values.get(m) is None else str(values[m])) for m in METRICS],
            "metric string, _given string",
        ).select("metric", F.col("_given").cast(MONEY_WIDE).alias("value"))
        hits = long_df.alias("l").join(F.broadcast(given.alias("g")), "metric").groupBy("metric").agg(
            F.count_if(F.col("l.value") == F.col("g.value")).alias("n_customers")
        )
        chosen = given.join(hits, "metric", "left")
    return (
        grid.join(chosen, "metric", "left")
        .orderBy("_metric_order")
        .select(
            "metric",
            F.col("value").cast(MONEY_WIDE).alias("value"),
            F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
        )
    )


def profile_tiles(
    profile: DataFrame, tiles: int = 20, keep: tuple[int, int] = (2, 19)
) -> DataFrame:
    """Each profile row's equal-count tile on every metric and whether it is kept.

    Rows are ordered per metric by value then customer_id, NULLs last in both; the
    first ``n mod tiles`` tiles hold one row more.  ``kept`` is true when all three tiles
    lie within ``keep``.  The profile is checkpointed and counted once; up to
    ``WINDOW_GROUP_LIMIT`` rows, each metric is ranked by a window in one task, and beyond
    it all three orders are computed in one distributed sort.
    """
    carry = ("customer_id", "recency", "frequency", "monetary")
    base = checkpointed(profile.select(*carry))
    n_rows = base.count()
    long_df = metrics_long(base, carry)
    if n_rows <= ranking.WINDOW_GROUP_LIMIT:
        # Each metric's rows fit one task (checked above): rank them with a window.
        within = Window.partitionBy("metric").orderBy(F.asc_nulls_last("value"), F.asc_nulls_last("customer_id"))
        ranked = long_df.withColumn("tile", ntile_of(F.row_number().over(within), F.lit(n_rows), tiles))
    else:
        order = [
            F.asc("metric"),
            F.asc_nulls_last("value"),
            F.asc_nulls_last("customer_id"),
        ]
        rows, _ = with_positions(long_df, order)
        starts = group_starts(rows, ["metric"])
        ranked = rows.join(F.broadcast(starts), "metric").withColumn(
            "tile", ntile_of(F.col("_before") - F.col("_start") + 1, F.col("_n"), tiles)
        )
    low, high = keep

    def tile_of(m: str):
        return F.max(F.when(F.col("metric") == m, F.col("tile")))

    wide = ranked.groupBy("customer_id").agg(
        F.max("recency").alias("recency"),
        F.max("frequency").alias("frequency"),
        F.max("monetary").alias("monetary"),
        tile_of("recency").alias("r_tile"),
        tile_of("frequency").alias("f_tile"),
        tile_of("monetary").alias("m_tile"),
    )
    kept = F.lit(True)
    for c in ("r_tile", "f_tile", "m_tile"):
        kept = kept & F.col(c).between(low, high)
    return wide.withColumn("kept", kept)


def trimmed_summary(
    profile: DataFrame, tiles: int = 20, keep: tuple[int, int] = (2, 19)
) -> DataFrame:
    """metric_summary's statistics for everyone ('all') next to those of the customers
    kept by ``profile_tiles`` ('trimmed'); six rows, both populations always present."""
    tiled = profile_tiles(profile, tiles, keep)
    carry = ("customer_id", "kept")
    long_df = metrics_long(tiled.select("customer_id", "recency", "frequency", "monetary", "kept"), carry)
    populations = long_df.withColumn("population", F.lit("all")).unionByName(
        long_df.where("kept").withColumn("population", F.lit("trimmed"))
    )
    stats = summarize(populations, ["population", "metric"])
    grid = _metric_grid(profile.sparkSession, [("population", ("all", "trimmed"))])
    return (
        grid.join(stats, ["population", "metric"], "left")
        .orderBy("population", "_metric_order")
        .select(
            "population",
            "metric",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_customers"),
            "mean",
            "median",
            "min",
            "max",
            "mode",
        )
    )


def metric_dispersion(profile: DataFrame, min_span_days: int = 1) -> DataFrame:
    """Sample variance and standard deviation over customers whose purchases span at least
    ``min_span_days`` whole days; NULL with fewer than two values.

    Values are whole cents, so the count, sum and sum of squares are exact integers.  The
    square of the sum is divided by the count with a remainder, so large totals neither overflow
    nor lose digits; only the final division is in floating point.
    The result therefore does not depend on how rows are split into partitions, unlike
    a streaming floating-point variance merged across tasks.
    """
    used = profile.where(F.col("span_days") >= F.lit(min_span_days))
    long_df = metrics_long(used).withColumn("_c", (F.col("value") * F.lit(100)).cast("decimal(38,0)"))
    sums = long_df.groupBy("metric").agg(
        F.count("_c").alias("n_customers"),
        F.sum("_c").cast("decimal(38,0)").alias("_s"),
        F.sum(F.col("_c") * F.col("_c")).cast("decimal(38,0)").alias("_q"),
    )
    # sum^2 / n from the sum's quotient and remainder: q * sum + q * r + r^2 / n
    sums = sums.withColumn("_r", F.expr("_s % n_customers"))
    sums = sums.withColumn("_a", F.expr("cast((_s - _r) / n_customers as decimal(38,0))"))
    whole = F.expr("cast(_a * _s + _a * _r as decimal(38,0))")
    spread = (F.col("_q") - whole).cast("double") - F.expr("cast(_r * _r as double) / n_customers")
    variance = F.when(F.col("n_customers") >= 2, spread / (F.col("n_customers") - 1) / F.lit(10000.0))
    stats = sums.select("metric", "n_customers", variance.alias("variance")).withColumn(
        "stddev", F.sqrt("variance")
    )
    grid = _metric_grid(profile.sparkSession)
    return (
        grid.join(stats, "metric", "left")
        .orderBy("_metric_order")
        .select(
            "metric",
            F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
            "variance",
            "stddev",
        )
    )


DEFAULT_PROBS = (0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95)


def metric_quantiles(profile: DataFrame, probs: Sequence[float] = DEFAULT_PROBS) -> DataFrame:
    """Exact interpolated quantiles of each metric at each probability."""
    spark = profile.sparkSession
    counts = value_counts(metrics_long(profile), ["metric"])
    qs = quantiles_from_counts(counts, ["metric"], probs)
    grid = _metric_grid(spark).withColumn(
        "p", F.explode(F.array(*[F.lit(float(p)) for p in probs]))
    )
    return (
        grid.join(qs, ["metric", "p"], "left")
        .orderBy("_metric_order", "p")
        .select("metric", "p", "value")
    )


_PROFILE_CTE = f"WITH profile AS ({CUSTOMER_PROFILE_SQL})"


# Reference SQL for DuckDB: statistics of each metric over the profile.
METRIC_SUMMARY_SQL = _PROFILE_CTE + """,
long AS (
  SELECT 'recency' AS metric, 0 AS o, CAST(recency AS DECIMAL(28,2)) AS v FROM profile
  UNION ALL SELECT 'frequency', 1, CAST(frequency AS DECIMAL(28,2)) FROM profile
  UNION ALL SELECT 'monetary', 2, monetary FROM profile
),
modes AS (
  SELECT metric, v AS mode FROM (
    SELECT metric, v, row_number() OVER (PARTITION BY metric ORDER BY count(*) DESC, v) AS rn
    FROM long WHERE v IS NOT NULL GROUP BY metric, v) WHERE rn = 1
)
SELECT l.metric,
  {mean} AS mean,
  quantile_cont(CAST(v AS DOUBLE), 0.5) AS median,
  min(v) AS min, max(v) AS max, any_value(m.mode) AS mode
FROM long l LEFT JOIN modes m ON l.metric = m.metric
GROUP BY l.metric, l.o ORDER BY l.o
""".replace("{mean}", sql_exact_mean("sum(v)", "count(v)"))

# Reference SQL for DuckDB: each metric's mode and the number of customers on it.
MODE_COUNTS_SQL = _PROFILE_CTE + """,
long AS (
  SELECT 'recency' AS metric, CAST(recency AS DECIMAL(28,2)) AS v FROM profile
  UNION ALL SELECT 'frequency', CAST(frequency AS DECIMAL(28,2)) FROM profile
  UNION ALL SELECT 'monetary', monetary FROM profile
)
SELECT metric, v AS value, CAST(n AS BIGINT) AS n_customers FROM (
  SELECT metric, v, count(*) AS n,
         row_number() OVER (PARTITION BY metric ORDER BY count(*) DESC, v) AS rn
  FROM long WHERE v IS NOT NULL GROUP BY metric, v) WHERE rn = 1
"""

# Reference SQL for DuckDB: exact quantiles of each metric.
METRIC_QUANTILES_SQL = _PROFILE_CTE + """,
long AS (
  SELECT 'recency' AS metric, CAST(recency AS DOUBLE) AS v FROM profile
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM profile
  UNION ALL SELECT 'monetary', CAST(monetary AS DOUBLE) FROM profile
),
per AS (
  SELECT metric, [0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95] AS ps,
         quantile_cont(v, [0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95]) AS qs
  FROM long GROUP BY metric)
SELECT metric, unnest(ps) AS p, unnest(qs) AS value FROM per
"""

# Reference SQL for DuckDB: sample variance and deviation over repeat customers.
METRIC_DISPERSION_SQL = _PROFILE_CTE + """,
used AS (SELECT * FROM profile WHERE span_days >= 1),
long AS (
  SELECT 'recency' AS metric, 0 AS o, CAST(recency * 100 AS HUGEINT) AS c FROM used
  UNION ALL SELECT 'frequency', 1, CAST(frequency * 100 AS HUGEINT) FROM used
  UNION ALL SELECT 'monetary', 2, CAST(monetary * 100 AS HUGEINT) FROM used
),
sums AS (
  SELECT metric, o, count(c) AS n, sum(c) AS s, sum(c * c) AS q FROM long GROUP BY metric, o
),
v AS (
  SELECT metric, o, n,
    CASE WHEN n >= 2 THEN CAST(CAST(n AS HUGEINT) * q - s * s AS DOUBLE)
      / CAST(CAST(n AS HUGEINT) * (n - 1) AS DOUBLE) / 10000.0 END AS variance
  FROM sums
)
SELECT metric, CAST(n AS BIGINT) AS n_customers, variance, sqrt(variance) AS stddev
FROM v ORDER BY o
"""

_TILES_CTE = _PROFILE_CTE + """,
ranked AS (
  SELECT *,
    row_number() OVER (ORDER BY recency NULLS LAST, customer_id NULLS LAST) AS rr,
    row_number() OVER (ORDER BY frequency NULLS LAST, customer_id NULLS LAST) AS fr,
    row_number() OVER (ORDER BY monetary NULLS LAST, customer_id NULLS LAST) AS mr,
    count(*) OVER () AS n
  FROM profile
),
tiled AS (
  SELECT *,
    ntile(20) OVER (ORDER BY recency NULLS LAST, customer_id NULLS LAST) AS r_tile,
    ntile(20) OVER (ORDER BY frequency NULLS LAST, customer_id NULLS LAST) AS f_tile,
    ntile(20) OVER (ORDER BY monetary NULLS LAST, customer_id NULLS LAST) AS m_tile
  FROM profile
)
"""

# Reference SQL for DuckDB: twentieth-tiles of every metric and the trim flag.
PROFILE_TILES_SQL = _TILES_CTE + """
SELECT customer_id, recency, frequency, monetary,
  CAST(r_tile AS INTEGER) AS r_tile, CAST(f_tile AS INTEGER) AS f_tile, CAST(m_tile AS INTEGER) AS m_tile,
  (r_tile BETWEEN 2 AND 19 AND f_tile BETWEEN 2 AND 19 AND m_tile BETWEEN 2 AND 19) AS kept
FROM tiled
"""

# Reference SQL for DuckDB: whole and trimmed statistics side by side.
TRIMMED_SUMMARY_SQL = _TILES_CTE + """,
pop AS (
  SELECT 'all' AS population, * FROM tiled
  UNION ALL
  SELECT 'trimmed', * FROM tiled
  WHERE r_tile BETWEEN 2 AND 19 AND f_tile BETWEEN 2 AND 19 AND m_tile BETWEEN 2 AND 19
),
long AS (
  SELECT population, 'recency' AS metric, CAST(recency AS DECIMAL(28,2)) AS v FROM pop
  UNION ALL SELECT population, 'frequency', CAST(frequency AS DECIMAL(28,2)) FROM pop
  UNION ALL SELECT population, 'monetary', monetary FROM pop
),
modes AS (
  SELECT population, metric, v AS mode FROM (
    SELECT population, metric, v,
      row_number() OVER (PARTITION BY population, metric ORDER BY count(*) DESC, v) AS rn
    FROM long WHERE v IS NOT NULL GROUP BY population, metric, v) WHERE rn = 1
)
SELECT l.population, l.metric, CAST(count(*) AS BIGINT) AS n_customers,
  {mean} AS mean,
  quantile_cont(CAST(v AS DOUBLE), 0.5) AS median,
  min(v) AS min, max(v) AS max, any_value(m.mode) AS mode
FROM long l LEFT JOIN modes m ON l.population = m.population AND l.metric = m.metric
GROUP BY l.population, l.metric
""".replace("{mean}", sql_exact_mean("sum(v)", "count(v)"))
