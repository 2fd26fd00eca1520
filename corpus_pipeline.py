"""From raw documents to token ids: the stages that prepare a text corpus for training.

Each stage takes all rows that the one before kept.  Its result is written to the session's
checkpoint folder and read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rfmlens.llm.bpe import default_tokenizer, encoded
from rfmlens.llm.exact_copies import without_copies
from rfmlens.llm.mixing import mixed_documents
from rfmlens.llm.near_copies import without_near_copies
from rfmlens.llm.weak_labels import good_documents
from rfmlens.plans.storage import ensure_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles, similarity 0.8."""
    return without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids."""
    return encoded(docs, default_tokenizer()).select("doc_id", "source", "lang", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near-copy join", drop_near_copies),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after another, on the table of documents."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
