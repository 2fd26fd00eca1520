"""Data behind the distribution charts: histograms, box plots, outliers, a binned
scatter grid, correlations, and cut points suggested from the statistics.

Per-metric bounds (minimum, maximum, quartiles) are one small row per metric; they are
broadcast to the customer rows, which are then binned or tested by projection and
counted with partial aggregation.  Bin numbers are computed in exact integer
arithmetic on cents, so a value on a bin edge always lands in the upper bin.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.functions.duckdb_text import sql_exact_mean
from rfmlens.functions.money import MONEY_WIDE, exact_mean, round_half_up_to_step
from rfmlens.operators.profile import CUSTOMER_PROFILE_SQL
from rfmlens.operators.ranking import checkpointed, quantiles_from_counts, value_counts
from rfmlens.operators.stats import METRICS, _metric_grid, metrics_long


def _cents(c: Column) -> Column:
    return (c.cast(MONEY_WIDE) * F.lit(100)).cast("bigint")


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """1-based bin of ``value`` among ``bins`` equal bins of [lo, hi]; ``hi`` falls in the
    last bin and a constant range puts everything in bin 1."""
    span = _cents(hi) - _cents(lo)
    offset = (_cents(value) - _cents(lo)) * F.lit(bins)
    # Exact floor division of non-negative integers.
    idx = ((offset - F.pmod(offset, span)) / span).cast("bigint") + 1
    return (
        F.when(value.isNull(), F.lit(None))
        .when(span == 0, F.lit(1))
        .when(value >= hi, F.lit(bins))
        .otherwise(F.least(idx, F.lit(bins)))
        .cast("int")
    )


def metric_histogram(profile: DataFrame, bins: int = 20) -> DataFrame:
    """``metric, bin, lower, upper, n_customers, mean, median`` for every bin 1..bins of
    each metric that has a value; mean and median repeat on every row of the metric."""
    # The profile is reduced once to per-value counts; bounds, bins and medians all read
    # that small checkpointed table instead of aggregating the receipts again.
    counts = checkpointed(value_counts(metrics_long(profile), ["metric"]))
    bounds = counts.groupBy("metric").agg(
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.sum(F.col("value") * F.col("_cnt")).alias("_sum"),
        F.sum("_cnt").alias("_n"),
    ).where(F.col("_n") > 0)
    medians = quantiles_from_counts(counts, ["metric"], [0.5], materialized=True).select(
        "metric", F.col("value").alias("median")
    )
    counted = (
        counts.join(F.broadcast(bounds.select("metric", "lo", "hi")), "metric")
        .withColumn("bin", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), bins))
        .groupBy("metric", "bin")
        .agg(F.sum("_cnt").cast("bigint").alias("n_customers"))
    )
    lo_d, hi_d = F.col("lo").cast("double"), F.col("hi").cast("double")
    width = (hi_d - lo_d) / F.lit(float(bins))
    grid = bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))).select(
        "metric",
        F.col("bin").cast("int").alias("bin"),
        (lo_d + (F.col("bin") - 1).cast("double") * width).alias("lower"),
        (lo_d + F.col("bin").cast("double") * width).alias("upper"),
        exact_mean(F.col("_sum"), F.col("_n")).alias("mean"),
    )
    return (
        grid.join(counted, ["metric", "bin"], "left")
        .join(medians, "metric", "left")
        .select(
            "metric",
            "bin",
            "lower",
            "upper",
            F.coalesce("n_customers", F.lit(0)).cast("bigint").alias("n_customers"),
            "mean",
            "median",
        )
        .orderBy("metric", "bin")
    )


def _fences(profile: DataFrame, k: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(long rows, checkpointed per-value counts, per-metric quartiles and fences)``."""
    long_df = metrics_long(profile)
    counts = checkpointed(value_counts(long_df, ["metric"]))
    q = quantiles_from_counts(counts, ["metric"], [0.25, 0.5, 0.75], materialized=True)
    quart = q.groupBy("metric").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    fences = quart.withColumn("low_fence", F.col("q1") - F.lit(k) * iqr).withColumn(
        "high_fence", F.col("q3") + F.lit(k) * iqr
    )
    return long_df, counts, fences


def metric_boxplot(profile: DataFrame, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers within ``k`` interquartile ranges and the outlier count of each
    metric, over its non-NULL values."""
    _, counts, fences = _fences(profile, k)
    v = F.col("value").cast("double")
    inside_low = v >= F.col("low_fence")
    inside_high = v <= F.col("high_fence")
    agg = (
        counts.join(F.broadcast(fences), "metric")
        .groupBy("metric")
        .agg(
            F.sum("_cnt").alias("n_values"),
            F.min(F.when(inside_low, v)).alias("whisker_low"),
            F.max(F.when(inside_high, v)).alias("whisker_high"),
            F.sum(F.when(~inside_low | ~inside_high, F.col("_cnt")).otherwise(F.lit(0))).alias("n_outliers"),
        )
    )
    grid = _metric_grid(profile.sparkSession)
    return (
        grid.join(fences, "metric", "left")
        .join(agg, "metric", "left")
        .orderBy("_metric_order")
        .select(
            "metric",
            F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
            F.coalesce("n_outliers", F.lit(0)).cast("bigint").alias("n_outliers"),
        )
    )


def metric_outliers(profile: DataFrame, k: float = 1.5) -> DataFrame:
    """Profile rows outside a metric's box-plot fences: ``customer_id, metric, value, side``."""
    long_df, _, fences = _fences(profile, k)
    v = F.col("value").cast("double")
    side = F.when(v < F.col("low_fence"), F.lit("low")).when(v > F.col("high_fence"), F.lit("high"))
    return (
        long_df.where(F.col("value").isNotNull())
        .join(F.broadcast(fences.select("metric", "low_fence", "high_fence")), "metric")
        .withColumn("side", side)
        .where(F.col("side").isNotNull())
        .select("customer_id", "metric", F.col("value").cast(MONEY_WIDE).alias("value"), "side")
    )


def metric_grid(
    profile: DataFrame,
    x: str = "frequency",
    y: str = "monetary",
    z: str = "recency",
    bins: int = 10,
) -> DataFrame:
    """Rows with both ``x`` and ``y`` binned into ``bins`` equal-width bins each; count
    and mean ``z`` per occupied cell."""
    if len({x, y, z}) != 3 or not {x, y, z} <= set(METRICS):
        raise ValueError("x, y and z must be three different metrics")
    rows = profile.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    bounds = rows.agg(
        F.min(x).alias("_xlo"), F.max(x).alias("_xhi"), F.min(y).alias("_ylo"), F.max(y).alias("_yhi")
    )
    xlo, xhi, ylo, yhi = (bounds.select(c).scalar() for c in ("_xlo", "_xhi", "_ylo", "_yhi"))
    cells = rows.select(
        equal_width_bin(F.col(x), xlo, xhi, bins).alias("x_bin"),
        equal_width_bin(F.col(y), ylo, yhi, bins).alias("y_bin"),
        F.col(z),
    )
    return (
        cells.groupBy("x_bin", "y_bin")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_customers"),
            F.try_divide(F.sum(F.col(z)).cast(MONEY_WIDE), F.count(z).cast("decimal(20,0)"))
            .cast("double")
            .alias("avg_z"),
        )
        .orderBy("x_bin", "y_bin")
    )


METRIC_PAIRS = (("recency", "frequency"), ("recency", "monetary"), ("frequency", "monetary"))


def metric_correlation(profile: DataFrame) -> DataFrame:
    """Sample Pearson correlation of each pair of metrics over rows where both are
    present; NULL with fewer than two rows or a constant metric, never an error."""
    aggs = []
    for a, b in METRIC_PAIRS:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n_{a}_{b}"),
            F.covar_samp(xa, xb).alias(f"c_{a}_{b}"),
            F.stddev_samp(xa).alias(f"sa_{a}_{b}"),
            F.stddev_samp(xb).alias(f"sb_{a}_{b}"),
        ]
    one = profile.agg(*aggs)
    rows = []
    for a, b in METRIC_PAIRS:
        sa, sb = F.col(f"sa_{a}_{b}"), F.col(f"sb_{a}_{b}")
        corr = F.when(
            (F.col(f"n_{a}_{b}") >= 2) & (sa > 0) & (sb > 0),
            F.try_divide(F.col(f"c_{a}_{b}"), sa * sb),
        )
        corr = F.when(corr > 1.0, F.lit(1.0)).when(corr < -1.0, F.lit(-1.0)).otherwise(corr)
        rows.append(
            F.struct(
                F.lit(a).alias("metric_x"),
                F.lit(b).alias("metric_y"),
                F.col(f"n_{a}_{b}").cast("bigint").alias("n_customers"),
                corr.alias("corr"),
            )
        )
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


# Default rules for suggested cut points: per metric, the statistic and rounding step
# of the low and the high cut, or a literal number.
DEFAULT_RULES: Mapping[str, tuple[object, object]] = {
    "recency": (("quantile", 0.5, 10), ("quantile", 0.75, 10)),
    "frequency": (("mean_ceil",), 50),
    "monetary": (("quantile", 0.5, 500), 100000),
}


def suggest_thresholds(
    profile: DataFrame, rules: Mapping[str, tuple[object, object]] = DEFAULT_RULES
) -> DataFrame:
    """Two cut points per metric derived by ``rules``; a literal rule passes through.

    A rule is ``("quantile", p, step)`` (interpolated quantile rounded to the nearest
    multiple of ``step``, halves up), ``("mean_ceil",)`` (exact mean rounded up) or a
    number.
    """
    long_df = metrics_long(profile)
    probs = sorted(
        {r[1] for pair in rules.values() for r in pair if isinstance(r, tuple) and r[0] == "quantile"}
    )
    stats = long_df.groupBy("metric").agg(F.sum("value").alias("_sum"), F.count("value").alias("_n"))
    if probs:
        qs = quantiles_from_counts(value_counts(long_df, ["metric"]), ["metric"], probs)
        wide = qs.groupBy("metric").agg(
            *[F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(f"q_{i}") for i, p in enumerate(probs)]
        )
        stats = stats.join(wide, "metric", "left")

    def cut(metric: str, rule: object) -> Column:
        if not isinstance(rule, tuple):
            return F.lit(str(rule)).cast(MONEY_WIDE)
        if rule[0] == "quantile":
            q = F.col(f"q_{probs.index(rule[1])}")
            return round_half_up_to_step(q, rule[2])
        if rule[0] == "mean_ceil":
            mean = F.try_divide(F.col("_sum").cast(MONEY_WIDE), F.col("_n").cast("decimal(20,0)"))
            return F.ceil(mean).cast(MONEY_WIDE)
        raise ValueError(f"unknown rule {rule!r}")

    parts = []
    for metric in METRICS:
        low_rule, high_rule = rules[metric]
        parts.append(
            stats.where(F.col("metric") == metric).select(
                "metric",
                cut(metric, low_rule).cast(MONEY_WIDE).alias("low"),
                cut(metric, high_rule).cast(MONEY_WIDE).alias("high"),
            )
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    grid = _metric_grid(profile.sparkSession)
    literal_only = {
        m: tuple(None if isinstance(r, tuple) else str(r) for r in rules[m]) for m in METRICS
    }
    fallback = profile.sparkSession.createDataFrame(
        [(m, *literal_only[m]) for m in METRICS], "metric string, _l string, _h string"
    )
    return (
        grid.join(out, "metric", "left")
        .join(fallback, "metric")
        .orderBy("_metric_order")
        .select(
            "metric",
            F.coalesce("low", F.col("_l").cast(MONEY_WIDE)).alias("low"),
            F.coalesce("high", F.col("_h").cast(MONEY_WIDE)).alias("high"),
        )
    )


_PROFILE_CTE = f"WITH profile AS ({CUSTOMER_PROFILE_SQL})"
_LONG = """,
long AS (
  SELECT customer_id, 'recency' AS metric, CAST(recency AS DECIMAL(28,2)) AS v FROM profile
  UNION ALL SELECT customer_id, 'frequency', CAST(frequency AS DECIMAL(28,2)) FROM profile
  UNION ALL SELECT customer_id, 'monetary', monetary FROM profile
)"""

# Reference SQL for DuckDB: twenty equal-width bins of every metric.
METRIC_HISTOGRAM_SQL = _PROFILE_CTE + _LONG + f""",
b AS (SELECT metric, min(v) AS lo, max(v) AS hi, sum(v) AS s, count(v) AS n,
             quantile_cont(CAST(v AS DOUBLE), 0.5) AS median
      FROM long GROUP BY metric HAVING count(v) > 0),
binned AS (
  SELECT l.metric,
    CASE WHEN b.hi = b.lo THEN 1 WHEN l.v >= b.hi THEN 20
         ELSE least(20, CAST((CAST((l.v - b.lo) * 100 AS BIGINT) * 20) // CAST((b.hi - b.lo) * 100 AS BIGINT) AS BIGINT) + 1) END AS bin
  FROM long l JOIN b USING (metric) WHERE l.v IS NOT NULL),
grid AS (SELECT metric, CAST(unnest(range(1, 21)) AS INTEGER) AS bin, lo, hi, s, n, median FROM b)
SELECT g.metric, g.bin,
  CAST(g.lo AS DOUBLE) + (g.bin - 1) * ((CAST(g.hi AS DOUBLE) - CAST(g.lo AS DOUBLE)) / 20.0) AS lower,
  CAST(g.lo AS DOUBLE) + g.bin * ((CAST(g.hi AS DOUBLE) - CAST(g.lo AS DOUBLE)) / 20.0) AS upper,
  CAST((SELECT count(*) FROM binned x WHERE x.metric = g.metric AND x.bin = g.bin) AS BIGINT) AS n_customers,
  {sql_exact_mean('g.s', 'g.n')} AS mean, g.median
FROM grid g ORDER BY metric, bin
"""

_FENCES = """,
q AS (SELECT metric,
        quantile_cont(CAST(v AS DOUBLE), 0.25) AS q1,
        quantile_cont(CAST(v AS DOUBLE), 0.5) AS median,
        quantile_cont(CAST(v AS DOUBLE), 0.75) AS q3
      FROM long WHERE v IS NOT NULL GROUP BY metric),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)"""

# Reference SQL for DuckDB: box-plot figures of every metric.
METRIC_BOXPLOT_SQL = _PROFILE_CTE + _LONG + _FENCES + """
SELECT f.metric, CAST(count(l.v) AS BIGINT) AS n_values, any_value(f.q1) AS q1,
  any_value(f.median) AS median, any_value(f.q3) AS q3,
  min(CAST(l.v AS DOUBLE)) FILTER (WHERE CAST(l.v AS DOUBLE) >= f.lf) AS whisker_low,
  max(CAST(l.v AS DOUBLE)) FILTER (WHERE CAST(l.v AS DOUBLE) <= f.hf) AS whisker_high,
  CAST(count(*) FILTER (WHERE CAST(l.v AS DOUBLE) < f.lf OR CAST(l.v AS DOUBLE) > f.hf) AS BIGINT) AS n_outliers
FROM f JOIN long l ON l.metric = f.metric AND l.v IS NOT NULL
GROUP BY f.metric
"""

# Reference SQL for DuckDB: customers outside the box-plot fences.
METRIC_OUTLIERS_SQL = _PROFILE_CTE + _LONG + _FENCES + """
SELECT l.customer_id, l.metric, l.v AS value,
  CASE WHEN CAST(l.v AS DOUBLE) < f.lf THEN 'low' ELSE 'high' END AS side
FROM long l JOIN f ON l.metric = f.metric
WHERE CAST(l.v AS DOUBLE) < f.lf OR CAST(l.v AS DOUBLE) > f.hf
"""

# Reference SQL for DuckDB: frequency against monetary in a 10 x 10 grid.
METRIC_GRID_SQL = _PROFILE_CTE + """,
r AS (SELECT * FROM profile WHERE frequency IS NOT NULL AND monetary IS NOT NULL),
b AS (SELECT min(frequency) AS xlo, max(frequency) AS xhi, min(monetary) AS ylo, max(monetary) AS yhi FROM r),
c AS (
  SELECT
    CASE WHEN b.xhi = b.xlo THEN 1 WHEN r.frequency >= b.xhi THEN 10
         ELSE least(10, CAST((CAST((r.frequency - b.xlo) * 100 AS BIGINT) * 10) // CAST((b.xhi - b.xlo) * 100 AS BIGINT) AS BIGINT) + 1) END AS x_bin,
    CASE WHEN b.yhi = b.ylo THEN 1 WHEN r.monetary >= b.yhi THEN 10
         ELSE least(10, CAST((CAST((r.monetary - b.ylo) * 100 AS BIGINT) * 10) // CAST((b.yhi - b.ylo) * 100 AS BIGINT) AS BIGINT) + 1) END AS y_bin,
    r.recency AS z
  FROM r, b)
SELECT CAST(x_bin AS INTEGER) AS x_bin, CAST(y_bin AS INTEGER) AS y_bin, CAST(count(*) AS BIGINT) AS n_customers,
  CAST(sum(z) AS DOUBLE) / count(z) AS avg_z
FROM c GROUP BY x_bin, y_bin
"""

# Reference SQL for DuckDB: Pearson correlation of each pair of metrics.
METRIC_CORRELATION_SQL = _PROFILE_CTE + """,
p AS (
  SELECT 'recency' AS metric_x, 'frequency' AS metric_y, CAST(recency AS DOUBLE) AS x, CAST(frequency AS DOUBLE) AS y FROM profile
  UNION ALL SELECT 'recency', 'monetary', CAST(recency AS DOUBLE), CAST(monetary AS DOUBLE) FROM profile
  UNION ALL SELECT 'frequency', 'monetary', CAST(frequency AS DOUBLE), CAST(monetary AS DOUBLE) FROM profile
)
SELECT metric_x, metric_y, CAST(count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS BIGINT) AS n_customers,
  CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
        AND stddev_samp(x) FILTER (WHERE y IS NOT NULL) > 0 AND stddev_samp(y) FILTER (WHERE x IS NOT NULL) > 0
       THEN corr(y, x) END AS corr
FROM p GROUP BY metric_x, metric_y
"""

# Reference SQL for DuckDB: cut points suggested by the default rules.
SUGGEST_THRESHOLDS_SQL = _PROFILE_CTE + """,
s AS (SELECT
  quantile_cont(CAST(recency AS DOUBLE), 0.5) AS r50, quantile_cont(CAST(recency AS DOUBLE), 0.75) AS r75,
  CAST(sum(frequency) AS DECIMAL(38,6)) / count(frequency) AS fmean,
  sum(frequency) AS fsum, count(frequency) AS fn,
  quantile_cont(CAST(monetary AS DOUBLE), 0.5) AS m50 FROM profile)
SELECT 'recency' AS metric, CAST(floor(CAST(r50 AS DECIMAL(28,6)) / 10 + 0.5) * 10 AS DECIMAL(28,2)) AS low,
       CAST(floor(CAST(r75 AS DECIMAL(28,6)) / 10 + 0.5) * 10 AS DECIMAL(28,2)) AS high FROM s
UNION ALL SELECT 'frequency', CAST((fsum + fn - 1) // fn AS DECIMAL(28,2)), CAST(50 AS DECIMAL(28,2)) FROM s
UNION ALL SELECT 'monetary', CAST(floor(CAST(m50 AS DECIMAL(28,6)) / 500 + 0.5) * 500 AS DECIMAL(28,2)),
       CAST(100000 AS DECIMAL(28,2)) FROM s
"""
