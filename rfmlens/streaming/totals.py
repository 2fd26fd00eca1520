"""Result tables that micro-batches keep current, one row for each key.

A micro-batch writes only the keys it touches: what its rows add to each key's totals.  The
number of distinct receipts needs a memory, as a receipt may come again in a later batch.
Receipts seen so far are therefore kept beside the totals, and a batch counts the ones that
are new.  Both tables merge on read and hold one folder per batch, so a replayed batch counts
nothing twice and readers see whole batches only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rfmlens.streaming.deltas import DeltaMergedTable


class ReceiptTotals:
    """Totals of receipt rows by ``keys``: ``measures`` and the number of distinct ``receipts``.

    ``measures`` names an aggregate for each column that rows bring, such as ``F.sum``; it must
    not matter in which order or in how many steps it is applied.  NULL is a key like any other.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[StructField],
        measures: dict[StructField, Callable[[str], Column]],
    ):
        self.keys = [k.name for k in keys]
        self.measures = {field.name: (aggregate, field.dataType) for field, aggregate in measures.items()}
        receipt, count = StructField("receipt_id", StringType()), StructField("receipts", LongType())
        self.seen = DeltaMergedTable(spark, f"{root}/receipts", StructType([*keys, receipt]), lambda rows: rows)
        self.totals = DeltaMergedTable(spark, f"{root}/totals", StructType([*keys, *measures, count]), self._merged)

    def _merged(self, rows: DataFrame) -> DataFrame:
        measured = [aggregate(name).cast(kind).alias(name) for name, (aggregate, kind) in self.measures.items()]
        return rows.groupBy(*self.keys).agg(*measured, F.sum("receipts").alias("receipts"))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch: keys, ``receipt_id`` and measures."""
        columns = [*self.keys, "receipt_id"]
        arrived = rows.where(F.col("receipt_id").isNotNull()).select(*columns).distinct().alias("new")
        earlier = self.seen.read(before=batch_id).alias("old")
        same = F.lit(True)
        for name in columns:
            same = same & F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
        self.seen.write_delta(arrived.join(earlier, same, "left_anti"), batch_id)
        new = self.seen.delta(batch_id).select(*self.keys, F.lit(1).cast("long").alias("receipts"))
        measured = rows.select(*self.keys, *self.measures, F.lit(0).cast("long").alias("receipts"))
        self.totals.write_delta(self._merged(measured.unionByName(new, allowMissingColumns=True)), batch_id)

    def read(self) -> DataFrame:
        """The totals of all keys after the last whole micro-batch."""
        return self.totals.read()

    def compact(self) -> None:
        """Fold what the micro-batches wrote into one folder for each table."""
        self.seen.compact()
        self.totals.compact()
