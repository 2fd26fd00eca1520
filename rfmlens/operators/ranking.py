"""Exact positions, tiles and quantiles without moving all rows into one task.

A global window (``ntile`` or ``row_number`` over the whole table) and Spark's exact
``percentile`` both merge every row or every distinct value in a single task.  Here the
rows are range-partitioned and sorted by Spark (``orderBy``), each row gets
``monotonically_increasing_id`` (partition index in the high bits, position within the
partition in the low bits), and the result is checkpointed so the sampled range cut
points are fixed once.  The per-partition totals form a table with one row per
partition; a running sum over it gives each partition's offset, and the offset table is
broadcast back.  Position of a row = its partition's offset + its weight-sum inside the
partition.

Ties never pile up in one task because the sort keys include the customer id (tiles) or
the rows are distinct values with counts (quantiles).

Quantiles first measure their largest group of distinct values: while it is within a
checked bound, running counts over a window per group locate the positions in one
pass, which saves the sort and its checkpoint on small value domains (days, receipt
counts); larger groups take the distributed sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

# Offsets are broadcast only while the sorted table has at most this many partitions
# (one small row each); beyond it Spark joins them with a shuffle instead.
MAX_BROADCAST_PARTITIONS = 1_000_000
# Distinct values per group up to which quantiles are read from one window per group
# (a million value-count rows is a few tens of MB in one task).
WINDOW_GROUP_LIMIT = 1_000_000
_LOW_BITS = (1 << 33) - 1


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back (lineage cut)."""
    from rfmlens.plans.storage import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _maybe_broadcast(small: DataFrame, n_rows_bound: int) -> DataFrame:
    return F.broadcast(small) if n_rows_bound <= MAX_BROADCAST_PARTITIONS else small


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    weight: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Sort ``df`` by ``order`` and add ``_before``: the summed ``weight`` (1 per row when
    None) of every row strictly earlier in that order.

    Returns ``(rows, partitions)``; ``partitions`` has ``_part, _part_before, _part_w``
    and one row per sorted partition, for locating a position without scanning rows.
    """
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    ordered = (
        df.withColumn("_w", w)
        .orderBy(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    ck = checkpointed(ordered).withColumn("_part", F.shiftright("_rid", 33))
    n_parts = ck.rdd.getNumPartitions()
    sizes = ck.groupBy("_part").agg(F.sum("_w").alias("_part_w"))
    running = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    parts = sizes.select(
        "_part",
        "_part_w",
        F.coalesce(F.sum("_part_w").over(running), F.lit(0)).cast("bigint").alias("_part_before"),
    )
    if weight is None:
        within = F.col("_rid").bitwiseAND(F.lit(_LOW_BITS))
    else:
        inside = W.partitionBy("_part").orderBy("_rid").rowsBetween(W.unboundedPreceding, -1)
        within = F.coalesce(F.sum("_w").over(inside), F.lit(0))
    rows = (
        ck.withColumn("_within", within)
        .join(_maybe_broadcast(parts.select("_part", "_part_before"), n_parts), "_part")
        .withColumn("_before", (F.col("_part_before") + F.col("_within")).cast("bigint"))
        .drop("_within", "_part_before", "_rid")
    )
    return rows, parts


def group_starts(counts: DataFrame, keys: Sequence[str], weight: str | None = None) -> DataFrame:
    """Per group of ``keys`` (ascending, NULLs last): ``_n`` total weight and ``_start``,
    the weight of all earlier groups.  One row per group; groups are few."""
    w = F.sum(weight) if weight else F.count(F.lit(1))
    totals = counts.groupBy(*keys).agg(w.cast("bigint").alias("_n"))
    order = [F.asc_nulls_last(k) for k in keys]
    earlier = W.orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    return totals.withColumn(
        "_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("bigint")
    )


def ntile_of(rank: Column, n: Column, tiles: int) -> Column:
    """Equal-count tile of a 1-based ``rank`` among ``n`` rows: the first ``n mod tiles``
    tiles hold one row more."""
    b = F.floor(n / F.lit(tiles))
    e = n - b * F.lit(tiles)
    h = e * (b + 1)
    return (
        F.when(rank <= h, F.floor((rank - 1) / (b + 1)) + 1)
        .otherwise(e + F.floor((rank - h - 1) / b) + 1)
        .cast("int")
    )


def value_counts(long_df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """``keys, value, _cnt`` for every non-NULL value: a distributed, map-side-combined count."""
    return (
        long_df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )


def modes_from_counts(counts: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Most frequent value per group, the smallest on a tie: ``keys, mode, mode_count``."""
    best = F.min_by(F.struct(value, "_cnt"), F.struct(-F.col("_cnt"), F.col(value)))
    return counts.groupBy(*keys).agg(best.alias("_best")).select(
        *keys,
        F.col(f"_best.{value}").alias("mode"),
        F.col("_best._cnt").cast("bigint").alias("mode_count"),
    )


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    value: str = "value",
    materialized: bool = False,
) -> DataFrame:
    """Linear-interpolation quantiles per group: ``keys, p, value`` (double).

    ``counts`` holds ``keys, value, _cnt``.  The quantile at ``p`` sits at zero-based
    position ``p * (n - 1)`` of the sorted values; it is the weighted mean of the values
    at the floor and ceiling positions.  Groups without values give no rows.

    The counts are checkpointed (unless ``materialized`` says they already are) and the
    largest group's number of distinct values is measured.  Up to
    ``WINDOW_GROUP_LIMIT`` values per group, one window per group reads the positions in
    a single pass; beyond it the distributed sort of ``with_positions`` is used, so no
    task ever holds an unbounded group.
    """
    ck = counts if materialized else checkpointed(counts)
    largest = ck.groupBy(*keys).count().agg(F.max("count")).first()[0]
    if largest is None or largest <= WINDOW_GROUP_LIMIT:
        return _quantiles_by_window(ck, keys, probs, value)
    return _quantiles_by_sort(ck, keys, probs, value)


def _interpolated(lo: Column, hi: Column, n: Column, p: Column) -> Column:
    k = p * (n - 1).cast("double")
    return lo + (hi - lo) * (k - F.floor(k).cast("double"))


def _quantiles_by_window(
    counts: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str
) -> DataFrame:
    """Quantiles from running counts per group; each group fits one task (size checked).

    The value at zero-based position ``g`` is the smallest value whose running count
    exceeds ``g``.
    """
    order = W.partitionBy(*keys).orderBy(F.asc(value))
    ranked = counts.select(
        *keys,
        F.col(value).cast("double").alias("_v"),
        F.sum("_cnt").over(order.rowsBetween(W.unboundedPreceding, W.currentRow)).cast("bigint").alias("_cum"),
        F.sum("_cnt").over(order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)).cast("bigint").alias("_n"),
    )
    picks = []
    for i, p in enumerate(probs):
        k = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        picks.append(F.min(F.when(F.col("_cum") > F.floor(k), F.col("_v"))).alias(f"_lo{i}"))
        picks.append(F.min(F.when(F.col("_cum") > F.ceil(k), F.col("_v"))).alias(f"_hi{i}"))
    per_group = ranked.groupBy(*keys).agg(F.max("_n").alias("_n"), *picks)
    per_p = F.array(
        *[
            F.struct(F.lit(float(p)).alias("p"), F.col(f"_lo{i}").alias("_vlo"), F.col(f"_hi{i}").alias("_vhi"))
            for i, p in enumerate(probs)
        ]
    )
    return per_group.select(*keys, "_n", F.explode(per_p).alias("_q")).select(
        *keys,
        F.col("_q.p").alias("p"),
        _interpolated(F.col("_q._vlo"), F.col("_q._vhi"), F.col("_n"), F.col("_q.p")).alias("value"),
    )


def _quantiles_by_sort(
    counts: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str
) -> DataFrame:
    """Quantiles from global positions in a range-partitioned sort of the counts."""
    order = [F.asc_nulls_last(k) for k in keys] + [F.asc(value)]
    rows, parts = with_positions(counts, order, weight="_cnt")
    starts = group_starts(rows, keys, weight="_cnt")
    targets = (
        starts.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_k", F.col("p") * (F.col("_n") - 1).cast("double"))
        .withColumn("_glo", F.col("_start") + F.floor("_k").cast("bigint"))
        .withColumn("_ghi", F.col("_start") + F.ceil("_k").cast("bigint"))
    )
    # Global positions are unique across groups, so each names exactly one value row.
    wanted = targets.select(F.explode(F.array("_glo", "_ghi")).alias("_gpos")).distinct()
    located = wanted.join(
        _maybe_broadcast(parts, rows.rdd.getNumPartitions()),
        (F.col("_gpos") >= F.col("_part_before"))
        & (F.col("_gpos") < F.col("_part_before") + F.col("_part_w")),
    ).select("_gpos", "_part")
    hits = (
        rows.join(F.broadcast(located), "_part")
        .where((F.col("_gpos") >= F.col("_before")) & (F.col("_gpos") < F.col("_before") + F.col("_w")))
        .select("_gpos", F.col(value).cast("double").alias("_v"))
    )
    lo = F.broadcast(hits.select(F.col("_gpos").alias("_glo"), F.col("_v").alias("_vlo")))
    hi = F.broadcast(hits.select(F.col("_gpos").alias("_ghi"), F.col("_v").alias("_vhi")))
    return (
        targets.join(lo, "_glo")
        .join(hi, "_ghi")
        .select(
            *keys,
            "p",
            _interpolated(F.col("_vlo"), F.col("_vhi"), F.col("_n"), F.col("p")).alias("value"),
        )
    )


def with_previous(
    df: DataFrame,
    order: Sequence[Column],
    carry: Sequence[str],
) -> DataFrame:
    """Add ``_prev_<c>`` for each ``c`` in ``carry``: its value on the row just before
    in the global ``order`` (NULL on the first row).

    This is ``lag`` without a window partitioned by the leading key, so a key owning a
    large share of the rows (a shared card) does not land in one task.  Inside each
    sorted partition the previous row comes from a window over the partition; the first
    row of a partition takes the last row of the partition before it, from a table with
    one row per partition.
    """
    rows, _ = with_positions(df, order)
    inside = W.partitionBy("_part").orderBy("_before")
    lagged = rows
    for c in carry:
        lagged = lagged.withColumn(f"_prev_{c}", F.lag(c).over(inside))
    last_of_part = rows.groupBy("_part").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.col("_before")).alias("_last"),
    )
    n_parts = rows.rdd.getNumPartitions()
    # Empty partitions are absent, so each partition's predecessor is found by order
    # over the one-row-per-partition table.
    ordered_parts = W.orderBy("_part")
    predecessors = last_of_part.select(
        F.col("_part").alias("_this_part"),
        F.lag("_last").over(ordered_parts).alias("_pred_last"),
    )
    joined = lagged.join(_maybe_broadcast(predecessors, n_parts), F.col("_part") == F.col("_this_part"), "left")
    is_first = F.col("_before") == F.min("_before").over(W.partitionBy("_part"))
    out = joined
    for c in carry:
        out = out.withColumn(
            f"_prev_{c}", F.when(is_first, F.col(f"_pred_last.{c}")).otherwise(F.col(f"_prev_{c}"))
        )
    return out.drop("_this_part", "_pred_last", "_w", "_part")


def previous_in_group(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    carry: Sequence[str],
) -> DataFrame:
    """Add ``_prev_<c>`` for each ``c`` in ``carry``: its value on the previous row of
    the same ``key`` in ``order`` (NULL on each key's first row).

    ``df`` is checkpointed and its largest key measured.  Up to ``WINDOW_GROUP_LIMIT``
    rows per key, ``lag`` over a window per key does it; a larger key (a shared card
    with a large share of all rows) takes the global sort of ``with_previous``.
    """
    ck = checkpointed(df)
    largest = ck.groupBy(key).count().agg(F.max("count")).first()[0]
    if largest is None or largest <= WINDOW_GROUP_LIMIT:
        within = W.partitionBy(key).orderBy(*order)
        out = ck
        for c in carry:
            out = out.withColumn(f"_prev_{c}", F.lag(c).over(within))
        return out
    paired = with_previous(ck, [F.asc(key), *order], [key, *carry])
    same = F.col(f"_prev_{key}").eqNullSafe(F.col(key))
    for c in carry:
        paired = paired.withColumn(f"_prev_{c}", F.when(same, F.col(f"_prev_{c}")))
    return paired.drop(f"_prev_{key}", "_before")
