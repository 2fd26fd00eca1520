"""Where jobs keep their checkpoints and publish their tables.

Both live in shared storage named by the session.  The checkpoint folder is
``spark.checkpoint.dir``; a job sets its own only when the session has none, under the
output root.  The output root is ``rfmlens.output.dir`` when set, else a folder in the
session's warehouse (``spark.sql.warehouse.dir``), which on a cluster is shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "rfmlens.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rfmlens"
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the output root only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or output_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark removes a query's shuffle files as soon as the query has ended.

    Otherwise they stay until the driver happens to collect its garbage, and a job of many
    steps holds the files of all of them.  It suits steps that end in a checkpoint or on the
    driver; a frame that is run twice shuffles twice.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` as Parquet.  ``overwrite`` deletes the old files before the new ones are
    written, so tables that others read are published with ``publish`` instead."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Versions of a versioned table whose write finished (``v=<n>/_SUCCESS`` exists)."""
    fs, root = _fs_and_path(spark, table_path)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                found.append(int(name[2:]))
    return sorted(found)


class VersionedTable:
    """A table kept as numbered, immutable versions under one folder.

    A new version is written beside the old ones and becomes current only once its
    write has committed (Spark's ``_SUCCESS`` marker), so a job stopped half-way leaves
    the previous version current and a rerun simply writes the next one.  Readers take
    the highest committed version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current_version(self) -> int | None:
        versions = committed_versions(self.spark, self.path)
        return versions[-1] if versions else None

    def read(self) -> DataFrame | None:
        v = self.current_version()
        return None if v is None else self.spark.read.parquet(f"{self.path}/v={v:08d}")

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and return it read back with the same columns
        and types, also when it is empty or partitioned."""
        fs, _ = _fs_and_path(self.spark, self.path)
        existing = []
        if fs.exists(_fs_and_path(self.spark, self.path)[1]):
            existing = [
                int(s.getPath().getName()[2:])
                for s in fs.listStatus(_fs_and_path(self.spark, self.path)[1])
                if s.getPath().getName().startswith("v=")
            ]
        nxt = (max(existing) + 1) if existing else 1
        target = f"{self.path}/v={nxt:08d}"
        write_table(df, target, mode="errorifexists", partition_by=partition_by)
        return self.spark.read.schema(df.schema).parquet(target).select(*df.columns)


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as the next version of the table at ``path`` and return it read back.

    Earlier versions stay as they are, so results that still read them keep working and a
    failed run changes nothing.  Remove versions that nobody reads any more by hand.
    """
    return VersionedTable(df.sparkSession, path).commit(df, partition_by)


def dataset_tag(tables_dir: str) -> str:
    """A short stable name for an input folder, so tables built from different inputs
    are kept apart under the output root."""
    import hashlib

    name = tables_dir.rstrip("/").rsplit("/", 1)[-1] or "root"
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in name)
    return f"{safe}-{digest}"


def new_run_folder(spark: SparkSession, *parts: str) -> str:
    """A folder ``run=<n>`` under ``output_path(*parts)`` that no earlier run used."""
    root = output_path(spark, *parts)
    fs, path = _fs_and_path(spark, root)
    used = []
    if fs.exists(path):
        used = [
            int(s.getPath().getName()[4:])
            for s in fs.listStatus(path)
            if s.getPath().getName().startswith("run=") and s.getPath().getName()[4:].isdigit()
        ]
    nxt = (max(used) + 1) if used else 1
    return f"{root}/run={nxt:06d}"


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, p = _fs_and_path(spark, path.rstrip("/") + "/_SUCCESS")
    return fs.exists(p)


def list_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` (sorted)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(prefix)
    )
