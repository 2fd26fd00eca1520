"""Removal of long strings that occur more than once in a corpus.

A string of ``LENGTH`` bytes is repeated if it also starts anywhere else.  Suffixes need not
be sorted at all positions to find these: it is enough to have a sample of positions that
any two equal strings hold at the same offset.  Here that cover is chosen by content, as the
place in each string whose following ``NAMED`` bytes have the smallest hash; about one
position in a hundred is sampled.

Samples are named by those bytes.  A name that occurs once rules out all strings around it.
If all samples of a name stand in the same surroundings, all strings around them are
repeated.  Only where surroundings differ, at the borders of repeated passages, are the
strings compared one by one, once for all places with the same surroundings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.llm.bit_table import bit_table, marked
from rfmlens.llm.words import powers_of_base, mixed, row_blocks, text_bytes
from rfmlens.plans.storage import ensure_checkpoint_dir

LENGTH = 400
NAMED = 300
#: Bytes of text whose strings are hashed together, at about 130 bytes of memory each.
HASHED_BYTES = 250_000
_VALUE = mixed(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_PLACE = np.uint64((1 << 28) - 1)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    and ``kept``, the bytes that no repeated string covers.

    Strings are judged on the input, as UTF-8, within single texts; overlapping ones count,
    also within one text.  A null or short text loses nothing unless it has ``LENGTH`` bytes.
    Repeated rows repeat each other's strings.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("content", F.xxhash64("text"))
    texts = docs.select("content", "text")
    samples = texts.mapInArrow(_samples, "name long, around long")
    names = (
        samples.groupBy("name")
        .agg(F.count("*").alias("n"), (F.min("around") < F.max("around")).alias("differ"))
        .filter("n > 1")
        .checkpoint()
    )
    same, differ = (bit_table(names.filter(F.col("differ") == d).select(F.col("name").alias("hash"))) for d in (False, True))
    runs = texts.mapInArrow(_runs(same, differ), "around long, content long, start int, n int").checkpoint()
    twice = runs.groupBy("around").agg(F.count("*").alias("times")).filter("times > 1").select("around")
    strings = texts.select("text").mapInArrow(_strings(differ), "string long, around long, place int")
    alike = Window.partitionBy("string")
    elsewhere = (
        strings.select("around", "place", (F.min("around").over(alike) < F.max("around").over(alike)).alias("repeated"))
        .filter("repeated")
        .groupBy("around")
        .agg(F.collect_set("place").alias("places"))
    )
    known = twice.join(elsewhere, "around", "full").select(
        "around", F.when(twice["around"].isNull(), F.col("places")).alias("places")
    )
    starts = runs.join(known, "around").select(
        "content",
        F.when(F.col("places").isNull(), F.array(F.struct("start", "n")))
        .otherwise(F.transform("places", lambda p: F.struct((F.col("start") + p).alias("start"), F.lit(1).alias("n"))))
        .alias("starts"),
    )
    found = starts.groupBy("content").agg(F.flatten(F.collect_set("starts")).alias("starts")).checkpoint()
    touched = bit_table(found.select(F.col("content").alias("hash")))
    rows = docs.mapInArrow(_with_bit(touched, True), docs.schema).join(found, "content", "left")
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return rows.select("doc_id", "text", "starts").mapInArrow(_cut, result).union(docs.mapInArrow(_whole(touched), result))


def document_repeats(spark, tables_dir: str) -> DataFrame:
    """What removing repeated strings leaves of every document."""
    rows = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


class Strings:
    """The strings of a block of texts, in runs that share a sampled position."""

    def __init__(self, column: pa.Array):
        data, self.rows = text_bytes(column)
        self.up, self.down = powers_of_base(len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * self.up[:-1])])
        sizes = np.diff(self.rows)
        last = np.repeat(self.rows[1:], sizes) - LENGTH
        self.starts = self.sizes = self.samples = np.zeros(0, np.int64)
        valid = np.flatnonzero(np.arange(len(data)) <= last)
        if not len(valid):
            return
        place = np.arange(len(data) - NAMED + 1)
        sample = self._smallest(self.hashes(place, NAMED) & ~_PLACE | place.astype(np.uint64), LENGTH - NAMED + 1)[valid]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(valid) > 1) | (np.diff(sample) != 0)]))
        self.starts, self.samples = valid[first], sample[first]
        self.sizes = np.diff(np.append(first, len(valid)))

    def hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[starts + length] - self.sums[starts]) * self.down[starts])

    @staticmethod
    def _smallest(values: np.ndarray, width: int) -> np.ndarray:
        """Position of the smallest among ``width`` values from each one on.  The low bits
        of a value are its position, so the first of equal ones is taken."""
        padded = np.full(-(-len(values) // width) * width + width, np.iinfo(np.uint64).max)
        padded[: len(values)] = values
        parts = padded.reshape(-1, width)
        up_to = np.minimum.accumulate(parts, 1).ravel()
        from_on = np.minimum.accumulate(parts[:, ::-1], 1)[:, ::-1].ravel()
        return (np.minimum(from_on[: len(values)], up_to[width - 1 :][: len(values)]) & _PLACE).astype(np.int64)

    def names(self) -> np.ndarray:
        return self.hashes(self.samples, NAMED)

    def surroundings(self) -> np.ndarray:
        """A hash of all text that the strings of each run cover, and of the sample's place."""
        covered = self.hashes(self.starts, self.sizes + LENGTH - 1)
        return mixed(covered + (self.samples - self.starts).astype(np.uint64) * np.uint64(1 << 32) + self.sizes.astype(np.uint64))


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in row_blocks(batch, size=HASHED_BYTES):
            runs = Strings(block.column("text"))
            columns = [runs.names().view(np.int64), runs.surroundings().view(np.int64)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["name", "around"])
        pa.default_memory_pool().release_unused()


def _with_bit(bits: np.ndarray, wanted: bool) -> Callable:
    """Rows whose content's bit is set, or the others."""

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(marked(bits, batch.column("content").to_numpy()) == wanted))

    return chosen


def _whole(touched: np.ndarray) -> Callable:
    """Rows whose content's bit is not set, which lose nothing.  They are chosen and written out
    by one function, so that a task needs a single Python process."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = _with_bit(touched, False)(batches)
        return _cut(batch.append_column("starts", pa.nulls(len(batch))) for batch in chosen)

    return whole


def _runs(same: np.ndarray, differ: np.ndarray) -> Callable:
    """Where runs of strings stand whose name occurs more than once."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, size=HASHED_BYTES):
                found = Strings(block.column("text"))
                names = found.names()
                kept = np.flatnonzero(marked(same, names) | marked(differ, names))
                start = found.starts[kept]
                row = np.searchsorted(found.rows, start, "right") - 1
                columns = [
                    found.surroundings()[kept].view(np.int64),
                    block.column("content").to_numpy()[row],
                    (start - found.rows[row]).astype(np.int32),
                    found.sizes[kept].astype(np.int32),
                ]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["around", "content", "start", "n"])
            pa.default_memory_pool().release_unused()

    return runs


def _strings(differ: np.ndarray) -> Callable:
    """The single strings of runs whose name occurs in several surroundings: each one's hash,
    and its place in the run.  A task gives the same surroundings once."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.uint64)
            for block in row_blocks(batch, size=HASHED_BYTES):
                found = Strings(block.column("text"))
                around, first = np.unique(found.surroundings(), return_index=True)
                new = marked(differ, found.names()[first]) & ~np.isin(around, seen)
                seen = np.concatenate([seen, around[new]])
                sizes, starts = found.sizes[first[new]], found.starts[first[new]]
                place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                string = found.hashes(np.repeat(starts, sizes) + place, LENGTH)
                columns = [string.view(np.int64), np.repeat(around[new], sizes).view(np.int64), place.astype(np.int32)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["string", "around", "place"])
            pa.default_memory_pool().release_unused()

    return strings


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    for batch in batches:
        for block in row_blocks(batch):
            data, rows = text_bytes(block.column("text"))
            found = []
            for i, starts in enumerate(block.column("starts")):
                text = data[rows[i] : rows[i + 1]]
                if not starts.is_valid:
                    found.append((len(text), 0, 0, text.tobytes()))
                    continue
                start, n = (starts.values.field(f).to_numpy() for f in (0, 1))
                steps = np.zeros(len(text) + 1, np.int64)
                np.add.at(steps, start, 1)
                np.add.at(steps, start + n + LENGTH - 1, -1)
                gone = np.cumsum(steps)[:-1] > 0
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                found.append((len(text), int(gone.sum()), spans, text[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *map(pa.array, zip(*found, strict=True))], names)
