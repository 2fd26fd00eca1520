"""Language-model scores of documents from a weighted backoff automaton.

The model interpolates runs of one to three words with absolute discounting.  All words
count; longer runs get an arc of their own if all training text together has them several
times, however thinly they are spread.  The model grows with the corpus, so no task holds it
whole: documents are dealt into blocks of bounded size, and each block receives the counts of
just the runs that occur in it.  There they become an automaton.  Its states are contexts, its
arcs words with their log-probability, and a state without the wanted arc fails over to the
next shorter context at a price.  Documents are read from left to right, many side by side, each carrying its state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.llm.bit_table import bit_table, marked
from rfmlens.llm.words import mixed, row_blocks, word_hashes
from rfmlens.plans.storage import ensure_checkpoint_dir, shuffles_freed

ORDER = 3
#: How often a longer run must occur in all training text together to get an arc.
LEAST = 4
#: Bits of a run's key by which its occurrences are counted, and keys packed together at most.
COUNTED_BITS, PACKED_KEYS = 40, 4_000_000
#: Bytes of text read together, and different runs that a task gathers before it passes them on.
READ_BYTES, HELD_RUNS = 500_000, 500_000
#: Bytes of text scored together.
SCORED_BYTES = 8_000_000
DISCOUNT = 0.5
#: Words read in one go; longer documents are read in stretches, each begun two words early.
STRETCH = 400
END = np.uint64(0x5851F42D4C957F2D)
_CONTEXT, _WORD = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def tokens_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, A-Z read as a-z, with an end after each text; and
    where each text starts."""
    words, rows = word_hashes(column)
    return np.insert(words, rows[1:], END), rows + np.arange(len(rows))


def run_keys(tokens: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """For each length, a key of the run that ends at each token; 0 if its text is shorter.
    The key of a run is made from that of the run before its last word, and from that word."""
    keys, place = [mixed(tokens * _WORD)], np.arange(len(tokens)) - np.repeat(rows[:-1], np.diff(rows))
    for length in range(1, ORDER):
        context = np.concatenate([np.zeros(1, np.uint64), keys[-1][:-1]])[: len(tokens)]
        keys.append(np.where(place >= length, mixed(context * _CONTEXT + tokens * _WORD), 0).astype(np.uint64))
    return keys


def model_scores(docs: DataFrame) -> DataFrame:
    """Scores of ``docs`` (``doc_id``, ``text``, ``learn``), learned where ``learn`` is true.

    Returns ``doc_id``, ``learn``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (add-one estimate of single tokens) and
    ``score``, both log10 probabilities of the whole text.  A null or empty text is an end
    alone.  Without training text every token has probability 1.  Repeated rows are scored
    and learned from as often as they occur.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text", "learn")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // SCORED_BYTES
    with shuffles_freed(docs.sparkSession):
        arcs = _runs_with_arcs(docs.filter("learn"), n_blocks)
        runs = docs.filter("learn").withColumn("block", F.lit(0)).mapInArrow(_runs(arcs, True), _RUN)
        contexts = (
            runs.groupBy("context", "run").agg(F.sum("n").alias("n")).filter(f"context = 0 or n >= {LEAST}")
            .groupBy("context").agg(F.sum("n").alias("followed"), F.count("*").alias("followers"))
            .checkpoint()
        )
    root = contexts.filter("context = 0").first()
    n_train, n_distinct = (root["followed"], root["followers"]) if root else (0, 0)

    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")).repartition(n_blocks, "block")
    needed = blocks.mapInArrow(_runs(arcs, False), _RUN)
    counted = needed.select("block", "run", "context", F.sum("n").over(Window.partitionBy("run")).alias("n"))
    counted = counted.filter(f"n >= if(context = 0, 1, {LEAST})").drop("context")
    slices = counted.join(contexts.withColumnRenamed("context", "run"), "run", "left")
    scored = blocks.groupBy("block").cogroup(slices.groupBy("block")).applyInArrow(
        _score(n_train, n_distinct),
        "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.withColumn("train_tokens", F.lit(n_train).cast("long"))


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("learn"))
    return model_scores(docs).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


_RUN = "block int, context long, run long, n long"


def _runs_with_arcs(docs: DataFrame, n_parts: int) -> np.ndarray:
    """One bit per slot of longer runs that ``docs`` have often enough in all.

    Most runs are rare, and each must still be counted across all tasks.  So keys travel
    sorted and packed, in ``n_parts`` ranges, at a few bytes each.  No frequent run is missed;
    a rare one that shares its counted bits or its slot with others may get an arc too.
    """
    packed = docs.select("text").mapInArrow(_packed_keys(n_parts), "part int, n int, keys binary")
    return bit_table(packed.groupBy("part").applyInArrow(_frequent, "hash long"))


def _packed_keys(n_parts: int) -> Callable:
    """The keys of longer runs, each as often as it occurs but ``LEAST`` times at most, which
    is enough to tell that it is frequent."""
    bounds = np.array([(i << COUNTED_BITS) // n_parts for i in range(n_parts + 1)], np.uint64)

    def pack(found: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(found))
        keys = keys[np.concatenate([np.ones(LEAST, bool), keys[LEAST:] != keys[:-LEAST]])[: len(keys)]]
        ends = np.searchsorted(keys, bounds)
        parts = np.flatnonzero(np.diff(ends))
        steps = [np.diff(keys[ends[i] : ends[i + 1]], prepend=np.uint64(0)) for i in parts]
        # Bytes of equal weight stand together, so that the high ones, nearly all zero, shrink.
        data = [pa.compress(s.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True) for s in steps]
        columns = [pa.array(parts, pa.int32()), pa.array(np.diff(ends)[parts], pa.int32()), pa.array(data, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["part", "n", "keys"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for block in row_blocks(batch, size=READ_BYTES):
                for keys in run_keys(*tokens_of(block.column("text")))[1:]:
                    found.append(keys[keys > 0] & np.uint64((1 << COUNTED_BITS) - 1))
                    size += len(found[-1])
                if size >= PACKED_KEYS:
                    yield pack(found)
                    found, size = [], 0
        if size:
            yield pack(found)

    return packed


def _frequent(part: pa.Table) -> pa.Table:
    """The keys that all tasks together have ``LEAST`` times or more."""
    found = []
    for n, data in zip(part["n"].to_pylist(), part["keys"].to_pylist(), strict=True):
        planes = np.frombuffer(pa.decompress(data, n * 8, "zstd", asbytes=True), np.uint8).reshape(8, n)
        found.append(np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64))
    keys = np.sort(np.concatenate(found))
    frequent = keys[LEAST - 1 :][keys[LEAST - 1 :] == keys[: 1 - LEAST]]
    return pa.table({"hash": np.unique(frequent).view(np.int64)})


def _runs(arcs: np.ndarray, with_context: bool) -> Callable:
    """The different runs of each block of documents, with how often training text has them
    and the context that each continues: 0 for single words, and 1 for others if not wanted.

    A run may be given several times, once for each stretch of text that is read together.
    """

    def given(number: int, run: np.ndarray, context: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        context = context.view(np.int64) if with_context else (context != 0).astype(np.int64)
        columns = [np.full(len(run), number, np.int32), context, run.view(np.int64), n]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["block", "context", "run", "n"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for number in np.unique(blocks).tolist():
                own = batch if (blocks == number).all() else batch.filter(pa.array(blocks == number))
                held = _different(*(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64)))
                for part in row_blocks(own, size=READ_BYTES):
                    held = _different(*map(np.concatenate, zip(held, _block_runs(part, arcs), strict=True)))
                    if with_context and len(held[0]) >= HELD_RUNS:  # elsewhere a block bounds them
                        yield given(number, *held)
                        held = tuple(column[:0] for column in held)
                yield given(number, *held)
            pa.default_memory_pool().release_unused()

    return runs


def _block_runs(block: pa.RecordBatch, arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens, rows = tokens_of(block.column("text"))
    learn = np.repeat(block.column("learn").to_numpy(zero_copy_only=False).astype(np.int64), np.diff(rows))
    run, context, n, before = [], [], [], np.zeros(len(tokens), np.uint64)
    for length, keys in enumerate(run_keys(tokens, rows)):
        kept = np.flatnonzero((keys > 0) & marked(arcs, keys)) if length else slice(None)
        run.append(keys[kept])
        context.append(before[kept])
        n.append(learn[kept])
        before = np.concatenate([np.zeros(1, np.uint64), keys[:-1]])[: len(tokens)]
    return np.concatenate(run), np.concatenate(context), np.concatenate(n)


def _different(run: np.ndarray, context: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each run once, with its context and the sum of ``n``."""
    order = np.argsort(run)
    run = run[order]
    first = np.flatnonzero(np.concatenate([[True], run[1:] != run[:-1]])[: len(run)])
    return run[first], context[order[first]], np.add.reduceat(n[order], first) if len(first) else n


class Automaton:
    """States, failures and arcs of the runs that a block of texts holds."""

    def __init__(self, slices: pa.Table, keys: list[np.ndarray], n_train: int, n_distinct: int):
        order = np.argsort(slices["run"].to_numpy().view(np.uint64))
        run = slices["run"].to_numpy().view(np.uint64)[order]
        run, first = np.unique(run, return_index=True)
        n, followed, followers = (slices[c].fill_null(0).to_numpy()[order][first] for c in ("n", "followed", "followers"))
        self.n = np.append(n, 0)
        at = [self._find(run, k) for k in keys]  # a run's number, or the last number if unknown
        unseen = len(run)

        # Contexts that something follows are states; state 0 is the empty context.
        state = np.zeros(unseen + 1, np.int64)
        is_state = np.flatnonzero(followers > 0)
        state[is_state] = np.arange(1, len(is_state) + 1)
        spared = 1 - (followed[is_state] - DISCOUNT * followers[is_state]) / n[is_state]
        self.price = np.concatenate([[0.0], np.log10(spared)])
        self.fail = np.zeros(len(is_state) + 1, np.int64)
        for shorter, longer in zip(at[:-2], at[1:-1], strict=True):
            self.fail[state[longer]] = state[shorter]
        self.fail[0] = 0

        total = max(1, n_train)
        rest = DISCOUNT * n_distinct / total / (n_distinct + 1) if n_train else 1.0
        self.unknown = np.log10(rest)
        chance = np.where(at[0] < unseen, (self.n[at[0]] - DISCOUNT) / total, 0) + rest
        self.words, arcs = at[0], []
        before, reached = np.zeros(len(at[0]), np.int64), np.zeros(len(at[0]), np.int64)
        for length, number in enumerate(at):
            if length:  # a longer run adds to what its context leaves to shorter ones
                context = np.append(unseen, at[length - 1][:-1])[: len(number)]
                before = state[context]
                known = (number < unseen) & (before > 0)
                own = np.where(known, (self.n[number] - DISCOUNT) / np.maximum(self.n[context], 1), 0)
                chance = np.where(before > 0, own + 10 ** self.price[before] * chance, chance)
            else:
                known = number < unseen
            if length < ORDER - 1:
                reached = np.where(state[number] > 0, state[number], reached)
            _, some = np.unique(number[known], return_index=True)
            arcs.append([a[known][some] for a in (before * (unseen + 1) + at[0], np.log10(chance), reached)])
        self.arcs, self.gain, self.next = (np.concatenate(a) for a in zip(*arcs, strict=True))
        order = np.argsort(self.arcs)
        self.arcs, self.gain, self.next = self.arcs[order], self.gain[order], self.next[order]
        self.width = unseen + 1

    @staticmethod
    def _find(run: np.ndarray, keys: np.ndarray) -> np.ndarray:
        if not len(run):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(run, keys), len(run) - 1)
        return np.where(run[at] == keys, at, len(run))

    def read(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From each state over its word: the next state and the log-probability."""
        gain, after, left = np.zeros(len(state)), np.zeros(len(state), np.int64), np.arange(len(state))
        while len(left):
            key = state * self.width + word
            at = np.minimum(np.searchsorted(self.arcs, key), max(0, len(self.arcs) - 1))
            hit = self.arcs[at] == key if len(self.arcs) else np.zeros(len(key), bool)
            gain[left[hit]] += self.gain[at[hit]]
            after[left[hit]] = self.next[at[hit]]
            gain[left[~hit & (state == 0)]] += self.unknown
            failed = ~hit & (state > 0)
            left, state, word = left[failed], state[failed], word[failed]
            gain[left] += self.price[state]
            state = self.fail[state]
        return after, gain

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Log-probability of each text; ``rows`` says where its tokens start."""
        stretches = -(-np.diff(rows) // STRETCH)
        text = np.repeat(np.arange(len(rows) - 1), stretches)
        number = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        start = rows[text] + number * STRETCH
        end = np.minimum(start + STRETCH, rows[text + 1])
        state, total = np.zeros(len(text), np.int64), np.zeros(len(text))
        for step in range(1 - ORDER, STRETCH):
            live = np.flatnonzero((start + step >= rows[text]) & (start + step < end))
            state[live], gain = self.read(state[live], self.words[start[live] + step])
            if step >= 0:
                total[live] += gain
        return np.bincount(text, total, len(rows) - 1)


def _score(n_train: int, n_distinct: int) -> Callable:
    def score(block: pa.Table, slices: pa.Table) -> pa.Table:
        texts = block["text"].combine_chunks() if block.num_rows else pa.array([], pa.string())
        tokens, rows = tokens_of(texts)
        automaton = Automaton(slices, run_keys(tokens, rows), n_train, n_distinct)
        seen = automaton.n[automaton.words]
        base = np.log10((seen + 1) / (n_train + n_distinct + 1))
        sums = [np.add.reduceat(v, rows[:-1]) if len(v) else v for v in (seen > 0, base)]
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "learn": block["learn"],
                "n_tokens": np.diff(rows),
                "n_known": sums[0].astype(np.int64),
                "base_score": sums[1].astype(float),
                "score": automaton.scores(rows),
            }
        )

    return score
