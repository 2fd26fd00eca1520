"""Top-k rows per group and globally, safe for a group holding a large share of rows.

Per group, rows are first ranked inside ``(group, salt)`` buckets, where the salt is a
hash of the row's unique key; only each bucket's first ``k`` survive, so a hot group is
spread over ``salts`` tasks and at most ``salts * k`` of its rows reach the final
ranking.  The result is exact: a group's top ``k`` are always among the union of its
buckets' top ``k``.  Globally, a small ``k`` uses Spark's take-ordered (each task keeps
its ``k`` best), and a large one uses the sort-based positions of ``ranking``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from rfmlens.operators.ranking import with_positions

DEFAULT_SALTS = 64
TAKE_ORDERED_LIMIT = 100_000


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    salt_key: Sequence[str],
    rank_col: str = "rank",
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Rows ranked 1..k (no shared ranks) within each ``group`` by ``order``.

    ``order`` must be a total order (end with a unique key) for the result to be
    deterministic; ``salt_key`` names the columns hashed to spread a group.
    """
    salt = F.pmod(F.xxhash64(*salt_key), F.lit(salts))
    local = W.partitionBy(*group, "_salt").orderBy(*order)
    first_pass = (
        df.withColumn("_salt", salt)
        .withColumn("_local_rank", F.row_number().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_local_rank")
    )
    final = W.partitionBy(*group).orderBy(*order)
    return (
        first_pass.withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
        .drop("_salt")
    )


def top_k_global(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k; ``order`` must be total."""
    if k <= TAKE_ORDERED_LIMIT:
        best = df.orderBy(*order).limit(k)
        # At most k rows remain, so one ordered window over them is bounded.
        return best.withColumn(rank_col, F.row_number().over(W.orderBy(*order)))
    rows, _ = with_positions(df, order)
    return (
        rows.where(F.col("_before") < F.lit(k))
        .withColumn(rank_col, (F.col("_before") + 1).cast("bigint"))
        .drop("_before", "_w", "_part")
    )
