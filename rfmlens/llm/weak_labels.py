"""A quality classifier learned without labels.

Several simple labellers look at each text and call it bad or say nothing.  They overlap and
err, so expectation-maximisation estimates how often each is right, from the counts of all
vote patterns in the corpus.  The resulting probabilities then train a
linear scorer on hashed features of the characters, which also judges texts on which the
labellers say nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.words import WORD, row_blocks, row_sets, shingle_hashes, text_bytes, word_hashes
from rfmlens.plans.storage import ensure_checkpoint_dir

#: Documents that the scorer is trained on, at most, chosen by a hash.
TRAINING_DOCUMENTS = 10_000
#: How often, at most, a labeller is believed to call a good document bad.  Without this
#: bound, a kind of bad text that one labeller alone knows would pass for good.
MOST_FALSE_ALARMS = 0.002
#: Hashed features of runs of three characters, besides the buckets of the measures.
HASHED = 1024
BUCKETS = 10
#: Words in the windows that are looked for in the whole text.
WINDOW = 10

#: Measures of a text, and from which value on a labeller calls the text bad.
MEASURES = (
    ("repeated words per word, in stretches of 50 words", 0.65),
    ("windows of words that the text has elsewhere before, per window", 0.3),
    ("words equal to the one before", 0.2),
    ("symbols per word", 0.3),
    ("separators per word", 0.2),
    ("exclamation marks per word", 0.3),
    ("capitals per letter", 0.5),
    ("words per sentence end, in hundreds", 1.0),
)
#: Characters counted for the measures: symbols, separators, exclamation marks, capitals,
#: sentence ends, and all letters (bytes of other scripts' letters included).
_COUNTED = np.zeros((256, 6), np.int64)
_CAPITALS, _SMALL = range(65, 91), [*range(97, 123), *range(128, 256)]
for _column, _bytes in enumerate((b"#*$%&<>=_{}\\~^", b"|", b"!", _CAPITALS, b".?!:;", [*_CAPITALS, *_SMALL])):
    _COUNTED[list(_bytes), _column] = 1
#: Kinds of characters in hashed runs: small letter, capital, digit, space, and 28 kinds of others.
_KIND = (np.arange(256) % 28 + 4).astype(np.uint16)
_KIND[_SMALL], _KIND[_CAPITALS], _KIND[48:58], _KIND[[9, 10, 11, 12, 13, 32]] = 0, 1, 2, 3
_HASH = np.random.Generator(np.random.PCG64(7)).integers(0, HASHED, 1 << 15)


def measures(column: pa.Array) -> np.ndarray:
    """The measures of each text, one row per text; zeros for a text without words."""
    words, rows = word_hashes(column)
    data, offsets = text_bytes(column)
    counts = np.diff(rows)
    per_word = 1 / np.maximum(counts, 1)
    bounds = list(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True))
    sums = np.array([np.bincount(data[start:end], minlength=256) for start, end in bounds]) @ _COUNTED
    same = np.zeros(len(words) + 1, np.int64)
    same[2:] = np.cumsum(words[1:] == words[:-1])
    repeated = [_repeated(words[start:end]) for start, end in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)]
    windows, firsts = shingle_hashes(words, rows, WINDOW)
    different = np.array([len(found) for found in row_sets(windows, firsts)], np.int64)
    pasted = (np.diff(firsts) - different) / np.maximum(np.diff(firsts), 1)
    repeats = (same[rows[1:]] - same[np.minimum(rows[:-1] + 1, rows[1:])]) * per_word
    capitals = sums[:, 3] / np.maximum(sums[:, 5], 1)
    sentences = counts / np.maximum(sums[:, 4], 1) / 100
    return np.column_stack([repeated, pasted, repeats, sums[:, :3] * per_word[:, None], capitals, sentences])


def votes(values: np.ndarray) -> np.ndarray:
    """Which labellers call each text bad; the others say nothing."""
    return (values >= [limit for _, limit in MEASURES]).astype(np.int64)


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability that a document with each pattern of votes is good, and how often each
    labeller votes on documents of each class: an array by class (bad, good) and labeller.

    Labellers are taken as independent given the class.  Documents on which all are silent
    stand for the good class; the first guess for the others is that they are bad.
    """
    good = np.where(patterns.any(1), 0.001, 0.999)
    for _ in range(rounds):
        weight = np.stack([1 - good, good]) * counts
        size = weight.sum(1)
        rates = (weight @ patterns + 0.5) / (size[:, None] + 1)
        rates[1] = np.minimum(rates[1], MOST_FALSE_ALARMS)
        bad, fine = (np.log(size + 1) + patterns @ np.log(rates).T).T
        good = np.where(patterns.any(1), 1 / (1 + np.exp(np.clip(bad - fine, -50, 50))), 0.999)
    return good, rates


def features(column: pa.Array, values: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed runs of three kinds of characters, then buckets
    of the measures ``values`` and a constant."""
    data, offsets = text_bytes(column)
    kinds = np.concatenate([_KIND[data], np.full(2, 3, np.uint16)])
    hashed = _HASH[kinds[:-2] * np.uint16(1024) + kinds[1:-1] * np.uint16(32) + kinds[2:]]
    found = np.zeros((len(column), HASHED + len(MEASURES) * BUCKETS + 1), np.float32)
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        found[i, :HASHED] = np.bincount(hashed[start:end], minlength=HASHED) / max(1, end - start)
    np.sqrt(found, out=found)
    bucket = np.minimum((np.minimum(values, 1) ** 0.5 * BUCKETS).astype(int), BUCKETS - 1)
    found[np.arange(len(column))[:, None], HASHED + np.arange(len(MEASURES)) * BUCKETS + bucket] = 1
    found[:, -1] = 1
    return found


def train(docs: DataFrame, sample: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights of the scorer, learned from ``docs`` (``doc_id``, ``text``).

    All documents' votes are counted.  At most ``sample`` documents, chosen by a hash of their
    id and text, train the scorer; rows equal in both count as one there.  Texts without words are left out of both.  Without any document,
    all weights are zero.
    """
    texts = docs.select("doc_id", "text")
    counted = texts.mapInArrow(_patterns, "pattern int, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toArrow()
    if not len(counted):
        return np.zeros(HASHED + len(MEASURES) * BUCKETS + 1, np.float32)
    counted = counted.sort_by("pattern")
    codes, counts = counted["pattern"].to_numpy(), counted["n"].to_numpy()
    probability = np.zeros(1 << len(MEASURES))
    probability[codes], _ = estimate(codes[:, None] >> np.arange(len(MEASURES)) & 1, counts)
    keyed = texts.filter(F.col("text").rlike(WORD)).withColumn("key", F.xxhash64("doc_id", "text"))
    last = keyed.select("key").distinct().orderBy("key").limit(sample).agg(F.max("key")).first()[0]
    chosen = keyed.filter(F.col("key") <= last).dropDuplicates(["key"])
    rows = chosen.mapInArrow(_training_rows, "pattern int, features binary").toArrow()
    rows = rows.sort_by("features")  # the same sums in every run
    inputs = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(len(rows), -1)
    return _fit(inputs, probability[rows["pattern"].to_numpy()])


def scored(docs: DataFrame, weights: np.ndarray, column: str = "quality") -> DataFrame:
    """``docs`` with the probability that each text is good in ``column``.  A text without
    words has 0.  Every other column is kept; one named like ``column`` is replaced."""
    others = docs.drop(column)
    return others.mapInArrow(_scores(weights, column), others.withColumn(column, F.lit(0.0)).schema)


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether the classifier keeps it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return scored(docs, train(docs)).select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier keeps, with all their columns."""
    mark = "quality_of_text"
    return scored(docs, train(docs), mark).filter(F.col(mark) >= 0.5).drop(mark)


def _repeated(words: np.ndarray, stretch: int = 50) -> float:
    """Share of words that repeat others of their stretch; the last stretch may be shorter."""
    whole = len(words) // stretch * stretch
    parts, last = np.sort(words[:whole].reshape(-1, stretch), 1), words[whole:]
    repeats = (parts[:, 1:] == parts[:, :-1]).sum() + len(last) - len(np.unique(last))
    return float(repeats / max(1, len(words)))


def _codes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which texts have words, and their patterns of votes as numbers."""
    some = np.flatnonzero(values[:, -1] > 0)
    return some, (votes(values[some]) << np.arange(len(MEASURES))).sum(1)


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in row_blocks(batch):
            codes, counts = np.unique(_codes(measures(block.column("text")))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int32()), pa.array(counts)], ["pattern", "n"])


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in row_blocks(batch):
            values = measures(block.column("text"))
            some, codes = _codes(values)
            rows = [row.tobytes() for row in features(block.column("text"), values)[some]]
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int32()), pa.array(rows, pa.binary())], ["pattern", "features"])


def _fit(inputs: np.ndarray, target: np.ndarray, steps: int = 300, rate: float = 2.0, decay: float = 1e-5) -> np.ndarray:
    """Logistic regression on probabilities, by gradient steps with momentum."""
    weights = np.zeros(inputs.shape[1], np.float32)
    pace = np.zeros_like(weights)
    for _ in range(steps):
        error = (1 / (1 + np.exp(-(inputs @ weights))) - target).astype(np.float32)
        pace = 0.9 * pace - rate * 0.1 * (inputs.T @ error / len(inputs) + decay * weights)
        weights = (weights + pace).astype(np.float32)
    return weights


def _scores(weights: np.ndarray, column: str) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch):
                values = measures(block.column("text"))
                quality = 1 / (1 + np.exp(-(features(block.column("text"), values) @ weights).astype(float)))
                quality[values[:, -1] == 0] = 0
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(quality)], [*block.schema.names, column])

    return score
