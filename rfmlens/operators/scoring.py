"""Score each customer 1 to 3 on recency, frequency and monetary.

Digit 1 is the best band and every band includes its lower edge.  The ``when`` chains
have no ``otherwise``, so a NULL metric gives a NULL digit, and ``concat_ws`` skips it;
the segment code is then shorter than three characters instead of NULL.  Thresholds
are literals, so the scoring is a projection that stays inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.operators.profile import CUSTOMER_PROFILE_SQL


@dataclass(frozen=True)
class Thresholds:
    """Two cut points per metric.  Recency is better when low; frequency and monetary
    when high."""

    recency: tuple[float, float] = (90, 180)
    frequency: tuple[float, float] = (5, 50)
    monetary: tuple[float, float] = (1500, 100000)

    def __post_init__(self) -> None:
        for name in ("recency", "frequency", "monetary"):
            low, high = getattr(self, name)
            if not low < high:
                raise ValueError(f"{name} thresholds must increase: {low}, {high}")


DEFAULT_THRESHOLDS = Thresholds()

SCORED_COLUMNS = (
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "r",
    "f",
    "m",
    "segment",
)


def _lower_is_better(c, cuts):
    low, high = cuts
    return (
        F.when(c < F.lit(low), "1")
        .when(c < F.lit(high), "2")
        .when(c >= F.lit(high), "3")
    )


def _higher_is_better(c, cuts):
    low, high = cuts
    return (
        F.when(c >= F.lit(high), "1")
        .when(c >= F.lit(low), "2")
        .when(c < F.lit(low), "3")
    )


def with_scores(profile: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Profile rows with ``r, f, m`` and ``segment`` added; no ordering imposed."""
    return (
        profile.withColumn("r", _lower_is_better(F.col("recency"), thresholds.recency))
        .withColumn("f", _higher_is_better(F.col("frequency"), thresholds.frequency))
        .withColumn("m", _higher_is_better(F.col("monetary"), thresholds.monetary))
        .withColumn("segment", F.concat_ws("", "r", "f", "m"))
        .withColumn("segment", F.when(F.col("segment") != "", F.col("segment")))
    )


def score_customers(
    profile: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Scored profile ordered by segment, then customer_id, NULLs last in both."""
    return (
        with_scores(profile, thresholds)
        .select(*SCORED_COLUMNS)
        .orderBy(F.asc_nulls_last("segment"), F.asc_nulls_last("customer_id"))
    )


# Reference SQL for DuckDB: every profile row scored with the default thresholds.
SCORE_CUSTOMERS_SQL = f"WITH profile AS ({CUSTOMER_PROFILE_SQL})" + """
SELECT customer_id, recency, frequency, monetary, r, f, m,
       nullif(concat_ws('', r, f, m), '') AS segment
FROM (
  SELECT *,
    CASE WHEN recency < 90 THEN '1' WHEN recency < 180 THEN '2' WHEN recency >= 180 THEN '3' END AS r,
    CASE WHEN frequency >= 50 THEN '1' WHEN frequency >= 5 THEN '2' WHEN frequency < 5 THEN '3' END AS f,
    CASE WHEN monetary >= 100000 THEN '1' WHEN monetary >= 1500 THEN '2' WHEN monetary < 1500 THEN '3' END AS m
  FROM profile
)
ORDER BY segment NULLS LAST, customer_id NULLS LAST
"""
