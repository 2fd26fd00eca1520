"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words.  Its documents expect ``target / size`` copies
each; their expected copies are summed in order of document length, one random offset per
source is added, and a document is taken once for each whole number its sum crosses.  In
that order neighbours have nearly equal lengths, so the words taken stay near the target.

No source is gathered in one task: rows are numbered within buckets of source, length class
and a hash, and a small table holds how many rows stand before each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.llm.words import word_count
from rfmlens.operators.dimensions import bounded_broadcast
from rfmlens.plans.storage import ensure_checkpoint_dir

#: Most times a document is taken, and so the most that a source's target exceeds its size.
MOST_COPIES = 3
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (1, 2, 3)
#: Length classes per doubling of the length, and hash buckets per class.
CLASSES, SALTS = 4, 8


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (``key``, ``source_size``; one row per source) with each source's ``target``.

    All sizes together are shared by weight.  No target exceeds ``most`` times its source's
    size; the excess goes to the other sources by weight.  Sources whose capped size per
    unit of weight is smallest are full first, so one pass in that order finds the amount
    per unit of weight that the others get.  The table has a row per source only.
    """
    by_name, full_first = Window.orderBy("key"), Window.orderBy("room", "key")
    before, everything = (full_first.rowsBetween(Window.unboundedPreceding, end) for end in (-1, Window.unboundedFollowing))
    weight = F.array(*map(F.lit, weights))[((F.row_number().over(by_name) - 1) % len(weights)).cast("int")]
    shared = sizes.withColumn("weight", weight).withColumn("room", most * F.col("source_size") / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(before), F.lit(0))
    share = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    shared = shared.withColumn("share", share)
    unit = F.first(F.when(F.col("share") <= F.col("room") * (1 + 1e-12), F.col("share")), ignorenulls=True).over(everything)
    return shared.withColumn("unit", unit).select(
        "key", "source_size", F.least(F.col("unit") * F.col("weight"), most * F.col("source_size").cast("double")).alias("target")
    )


def copies_to_take(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` (``doc_id``, ``source``, ``text``, others) with ``mix_size`` (words of the
    text), ``mix_source_size``, ``mix_target`` and ``mix_copies``, 0 to ``MOST_COPIES``.

    The same rows and seed give the same result.  A null source is a source of its own, in
    order after all others.  A null or empty text has size 0; a source without words has
    target 0 and none of its documents is taken.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit("s"), "source"), F.lit("t"))  # "t" sorts after all names
    docs = docs.withColumn("mix_size", word_count(F.col("text"))).withColumn("mix_bucket", _bucket(key, seed))
    buckets = docs.groupBy("mix_bucket").agg(F.count("*").alias("n"), F.sum("mix_size").alias("words")).checkpoint()
    targets = source_targets(
        buckets.groupBy(F.col("mix_bucket.key").alias("key")).agg(F.sum("words").alias("source_size"))
    )
    earlier = Window.partitionBy("key").orderBy("mix_bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = (
        buckets.withColumn("key", F.col("mix_bucket.key"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(targets, "key")
        .select("mix_bucket", "before", F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"))
        .checkpoint()
    )
    within = Window.partitionBy("mix_bucket").orderBy("mix_size", "doc_id")
    number = F.col("before") + F.row_number().over(within)
    rate = F.coalesce(F.try_divide("mix_target", "mix_source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("mix_bucket.key", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    crossed = F.floor(number * rate + offset) - F.floor((number - 1) * rate + offset)
    return (
        docs.join(bounded_broadcast(places), "mix_bucket")
        .withColumn("mix_copies", F.least(crossed, F.lit(MOST_COPIES)))
        .drop("mix_bucket", "before")
    )


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its columns."""
    taken = copies_to_take(docs, seed).filter("mix_copies > 0")
    repeated = taken.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))))
    return repeated.select(*[F.col(f"`{name}`") for name in docs.columns])


def document_mix(spark, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return copies_to_take(docs).select(
        "doc_id",
        F.col("mix_size").alias("size"),
        F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"),
        (F.col("mix_copies") * F.col("mix_size")).alias("taken"),
    )


def _bucket(key: Column, seed: int) -> Column:
    """Source, length class and hash of a row, in the order in which rows are numbered."""
    length = F.floor(F.log2(F.col("mix_size") + 1) * CLASSES).cast("int")
    return F.struct(key.alias("key"), length.alias("length"), F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SALTS)).alias("salt"))
