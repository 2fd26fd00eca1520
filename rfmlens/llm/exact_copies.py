"""Exact copies: texts that are identical once white space is deleted.

Groups are combined in three steps, each keyed by the whole content beside its digest.
Every task first combines its own rows; one row per task and content is then merged
within a salted group; last, the salts' winners are combined.  However many copies a text
has, a task receives at most one row of it from each other task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.operators.dimensions import bounded_broadcast
from rfmlens.plans.storage import ensure_checkpoint_dir

SALTS = 16


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the copy that stays.

    ``keep_id`` is the ``doc_id`` of the group's row with the most characters in its
    original text, then the smallest ``doc_id`` (null last).  ``group_size`` counts rows.
    ``kept`` is true for exactly one row of a group, also where a row is repeated.  A null
    text is an empty one.  ``digest`` maps the text without white space to the string
    returned as ``text_digest``; texts with equal digests are told apart by content.
    """
    found = _grouped(docs, digest)
    return found.select(
        "doc_id", "keep_id", "group_size", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"), "stays", "text_digest"
    ).select("doc_id", "keep_id", "group_size", (F.col("stays") & (F.col("copy") == 1)).alias("kept"), "text_digest")


def document_copies(spark, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays and how many copies there are."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return exact_copies(docs).withColumnRenamed("text_digest", "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns."""
    several = _grouped(docs, sha256).filter("group_size > 1").select(
        "doc_id", F.col("text_digest").alias("digest"), "size", "stays", "copies"
    )
    several = bounded_broadcast(several.checkpoint()).alias("found")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*map(_quoted, docs.columns)).alias("row"), "doc_id", F.length(text).alias("size"), sha256(_content(text)).alias("digest"))
    marked = rows.alias("rows").join(
        several,
        F.col("rows.doc_id").eqNullSafe(F.col("found.doc_id"))
        & (F.col("rows.digest") == F.col("found.digest"))
        & (F.col("rows.size") == F.col("found.size")),
        "left",
    )
    single = marked.filter("stays is null or (stays and copies = 1)").select("row.*")
    repeated = marked.filter("stays and copies > 1").select("row", "rows.digest").dropDuplicates(["digest"])
    return single.union(repeated.select("row.*"))


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def _content(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def _grouped(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """One row per ``doc_id``, content and length, with the number of such rows."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.length(text).alias("size"), _content(text).alias("content"))
    rows = rows.withColumn("text_digest", digest(F.col("content")))
    # Longest text first, then smallest id, as one number that aggregates in place.
    order = F.expr(
        """cast(size as decimal(38, 0)) * 20000000000000000000
        + coalesce(9223372036854775808 - cast(doc_id as decimal(20, 0)), 0)"""
    ).cast("decimal(38,0)")
    salted = (
        rows.select("text_digest", "content", order.alias("best"), (F.spark_partition_id() % SALTS).alias("salt"))
        .groupBy("text_digest", "salt", "content")
        .agg(F.max("best").alias("best"), F.count("*").alias("n"))
    )
    contents = salted.groupBy("text_digest", "content").agg(F.max("best").alias("best"), F.sum("n").alias("n"))
    groups = (
        contents.groupBy("text_digest")
        .agg(F.max("best").alias("best"), F.sum("n").alias("group_size"), F.count("*").alias("contents"))
        .checkpoint()
    )
    each = rows.groupBy("text_digest", "doc_id", "size").agg(F.count("*").alias("copies"))
    found = each.join(groups.filter("contents = 1").drop("contents"), "text_digest")
    clashing = groups.filter("contents > 1").select("text_digest")
    if not clashing.isEmpty():  # different texts with one digest: keep their content in the key
        parts = contents.join(clashing, "text_digest").withColumnRenamed("n", "group_size")
        each = rows.join(clashing, "text_digest").groupBy("text_digest", "content", "doc_id", "size").agg(F.count("*").alias("copies"))
        found = found.unionByName(each.join(parts, ["text_digest", "content"]).drop("content"))
    code = F.expr("best % 20000000000000000000")
    found = found.withColumn("keep_id", F.when(code > 0, F.expr("9223372036854775808 - best % 20000000000000000000").cast("long")))
    longest = F.expr("cast(best div 20000000000000000000 as int)")
    return found.withColumn("stays", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("size") == longest)).drop("best")
