"""Jobs over segment snapshots: monthly counts, the segment history, migrations.

The monthly snapshot table holds one scored profile row per card and month start,
partitioned by ``as_of``.  All months are computed in one pass over the receipts;
writes use dynamic partition overwrite, so adding (or recomputing) a month replaces
only that month's folder.

The history table keeps closed intervals and open intervals apart.  Closed intervals
are appended once, in a folder per closing month; the open intervals are a versioned
table replaced by each monthly merge.  A merge records the month it applied, so running
it again for a month already merged changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rfmlens.operators import history, snapshots
from rfmlens.operators.scoring import with_scores
from rfmlens.plans import inputs
from rfmlens.plans.storage import VersionedTable, _fs_and_path, dataset_tag, new_run_folder, output_path

FIRST_MONTH = "2024-08-01"
LAST_MONTH = "2025-07-01"
MIGRATION_FROM = "2025-01-01 00:00:00"
MIGRATION_TO = "2025-07-01 00:00:00"

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("recency", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DecimalType(28, 2)),
        T.StructField("span_days", T.LongType()),
        T.StructField("r", T.StringType()),
        T.StructField("f", T.StringType()),
        T.StructField("m", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("as_of", T.TimestampNTZType()),
    ]
)

_CLOSED_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)


def write_snapshots(receipts: DataFrame, months: list[dt.datetime], path: str) -> None:
    """Score every card before each month start and write the months' partitions.

    Rows are brought together by month first, in tasks of even size, so that no task sorts all
    months of many cards at once.
    """
    scored = with_scores(snapshots.profile_snapshots(receipts, months, inclusive=False))
    (
        scored.select(*[f.name for f in SNAPSHOT_SCHEMA.fields])
        .hint("rebalance", "as_of")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("as_of")
        .parquet(path)
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def snapshot_path(spark: SparkSession, tables_dir: str) -> str:
    return output_path(spark, "segment_snapshots", dataset_tag(tables_dir), "monthly")


def append_month(spark: SparkSession, tables_dir: str, month: str, path: str | None = None) -> None:
    """Add (or recompute) the snapshot of one month start, leaving other months alone."""
    write_snapshots(
        inputs.receipts(spark, tables_dir),
        [dt.datetime.fromisoformat(month)],
        path or snapshot_path(spark, tables_dir),
    )


def _monthly(spark: SparkSession, tables_dir: str, first: str, last: str) -> tuple[DataFrame, list]:
    months = snapshots.month_starts(first, last)
    path = snapshot_path(spark, tables_dir)
    write_snapshots(inputs.receipts(spark, tables_dir), months, path)
    wanted = [F.lit(m).cast("timestamp_ntz") for m in months]
    return read_snapshots(spark, path).where(F.col("as_of").isin(*wanted)), months


def segment_monthly_counts(
    spark: SparkSession, tables_dir: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    """Customers and revenue per segment at each month start (NULL card included)."""
    table, _ = _monthly(spark, tables_dir, first, last)
    return snapshots.segment_counts(table)


def segment_monthly_revenue_share(
    spark: SparkSession, tables_dir: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    """Each month's revenue split by the segment its buyers held at the month's start,
    with each segment's percentage share, to see whether the best segments' share
    grows; buyers new that month are counted under 'new'."""
    table, months = _monthly(spark, tables_dir, first, last)
    return snapshots.month_revenue_by_segment(inputs.receipts(spark, tables_dir), table, months)


class SegmentHistory:
    """The history table at ``root``: ``closed/`` (appended, one folder per closing
    month) and ``open/`` (versioned, replaced by each merge)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.closed_path = f"{self.root}/closed"
        self.open_table = VersionedTable(spark, f"{self.root}/open")

    def _open(self) -> DataFrame | None:
        return self.open_table.read()

    def merged_through(self) -> dt.datetime | None:
        current = self._open()
        if current is None:
            return None
        row = current.agg(F.max("merged_through")).first()
        return row[0] if row else None

    def merge(self, month: DataFrame, as_of: dt.datetime) -> None:
        """Apply the snapshot of ``as_of`` (``customer_id, as_of, segment``)."""
        done = self.merged_through()
        if done is not None and as_of <= done:
            return
        current = self._open()
        if current is None:
            empty = T.StructType([*_CLOSED_SCHEMA.fields, T.StructField("merged_through", T.TimestampNTZType())])
            current = self.spark.createDataFrame([], empty)
        closed, still_open = history.merge_month(current, month)
        (
            closed.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("valid_to")
            .parquet(self.closed_path)
        )
        self.open_table.commit(still_open.withColumn("merged_through", F.lit(as_of).cast("timestamp_ntz")))

    def read(self) -> DataFrame:
        parts = []
        fs, closed = _fs_and_path(self.spark, self.closed_path)
        if fs.exists(closed):
            parts.append(self.spark.read.schema(_CLOSED_SCHEMA).parquet(self.closed_path))
        current = self._open()
        if current is not None:
            parts.append(current.drop("merged_through"))
        cols = list(history.HISTORY_COLUMNS)
        if not parts:
            return self.spark.createDataFrame([], _CLOSED_SCHEMA).select(*cols)
        out = parts[0].select(*cols)
        for p in parts[1:]:
            out = out.unionByName(p.select(*cols))
        return out


def segment_history_scd(
    spark: SparkSession, tables_dir: str, first: str = FIRST_MONTH, last: str = LAST_MONTH
) -> DataFrame:
    """Build the history of non-NULL cards by merging the monthly snapshots in order
    into a fresh history table, and return it."""
    table, months = _monthly(spark, tables_dir, first, last)
    cards = table.where(F.col("customer_id").isNotNull())
    hist = SegmentHistory(spark, new_run_folder(spark, "segment_history", dataset_tag(tables_dir)))
    for m in months:
        month = cards.where(F.col("as_of") == F.lit(m).cast("timestamp_ntz"))
        hist.merge(month.select("customer_id", "as_of", "segment"), m)
    return hist.read().orderBy("customer_id", "valid_from")


def segment_migration(
    spark: SparkSession, tables_dir: str, as_of_1: str = MIGRATION_FROM, as_of_2: str = MIGRATION_TO
) -> DataFrame:
    """Cards per (segment at ``as_of_1``, segment at ``as_of_2``); 'none' for new cards."""
    pairs = snapshots.two_date_segments(inputs.receipts(spark, tables_dir), as_of_1, as_of_2)
    return (
        pairs.groupBy(F.coalesce("segment_from", F.lit("none")).alias("segment_from"), "segment_to")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_customers"))
        .orderBy("segment_from", "segment_to")
    )


def card_segment_changes(
    spark: SparkSession, tables_dir: str, as_of_1: str = MIGRATION_FROM, as_of_2: str = MIGRATION_TO
) -> DataFrame:
    """Cards whose as-of segment changed between the dates, or that are new by the second."""
    pairs = snapshots.two_date_segments(inputs.receipts(spark, tables_dir), as_of_1, as_of_2)
    changed = pairs.where(~F.col("segment_from").eqNullSafe(F.col("segment_to")))
    return changed.select(
        "customer_id",
        "segment_from",
        "segment_to",
        "recency_from",
        "recency_to",
        "monetary_from",
        "monetary_to",
    ).orderBy("customer_id")
