"""Scans for secrets with a ledger of what has been scanned.

Every version of a text is a blob, named by the digest of its content.  The ledger holds, per
blob and version of the rules, what was found.  A run scans only blobs that the ledger lacks,
each once however many paths hold it, appends them, and joins findings back to all paths.
Changed rules get a new version and so a full scan; old entries stay valid for old rules.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.words import row_blocks
from rfmlens.plans.storage import ensure_checkpoint_dir

#: Version of the rules below; change it with them.
RULES = 1
#: Kind, pattern, the group that must be long enough, and the least length.  Letters of the
#: first are in either case.  Short matches are found and dropped, as they use up their text.
PATTERNS = (
    ("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
    ("bearer", re.compile(r"\b[Bb]earer\x20+([A-Za-z0-9._~+/-]+)"), 1, 20),
    ("private_key", re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"), 0, 1),
)
#: Kinds whose findings are counted in the summary of documents.
BASE = ("assign", "access", "hex")
_FOUND = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))


def findings(text: str) -> list[dict]:
    """What the rules find in a text, by start, then in the order of ``PATTERNS``."""
    found = [
        (m.start(), order, kind, m.end())
        for order, (kind, pattern, group, least) in enumerate(PATTERNS)
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    ]
    return [{"start": start, "kind": kind, "end": end} for start, _, kind, end in sorted(found)]


def scanned(versions: DataFrame, ledger: str, rules: int = RULES) -> DataFrame:
    """``versions`` without ``text``, with ``blob`` and ``found``: kind, start and end of
    every finding, in characters.

    ``ledger`` is a folder that all runs share; it is made if missing.  A run that fails
    leaves the ledger as it was.  Two runs at once may both scan a blob, which does no harm.
    A null text is an empty one.  Repeated rows stay repeated.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    versions = versions.withColumn("text", text).withColumn("blob", F.sha2(text, 256))
    known = _entries(spark, ledger, rules)
    blobs = versions.select("blob", "text")
    unseen = blobs if known is None else blobs.join(known.select("blob"), "blob", "left_anti")
    new = unseen.dropDuplicates(["blob"]).mapInArrow(_scan, "blob string, found array<struct<start: long, kind: string, end: long>>")
    new.write.mode("append").parquet(f"{ledger}/rules={rules}")
    entries = _entries(spark, ledger, rules).dropDuplicates(["blob"])
    return versions.drop("text").join(entries, "blob", "left")


def document_secrets(spark, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: numbers by kind, and all spans as ``kind:start:end``.

    Without ``ledger``, a new one is started in the session's checkpoint folder.
    """
    ledger = ledger or f"{ensure_checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return scanned(docs, ledger).select(
        "doc_id",
        *[F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(_spans(_of_kinds(*BASE)), 256).alias("base_sha256"),
        _spans(F.col("found")).alias("spans"),
    )


def _of_kinds(*kinds: str) -> Column:
    return F.filter("found", lambda f: f["kind"].isin(*kinds))


def _spans(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def _entries(spark, ledger: str, rules: int) -> DataFrame | None:
    """What the ledger holds for these rules, or None before its first run."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{ledger}/rules={rules}")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return None
    return spark.read.schema("blob string, found array<struct<start: long, kind: string, end: long>>").parquet(str(path.toString()))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in row_blocks(batch):
            found = [findings(text) for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("blob"), pa.array(found, _FOUND)], ["blob", "found"])
