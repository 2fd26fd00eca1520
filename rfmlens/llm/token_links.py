"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenizers cut a text into tokens, and both cuts are byte offsets.  Wherever a token of
each ends at the same offset, the text is cut into groups; tokens of one group are linked.
How many documents link two ids tells which ids correspond, for example to carry embeddings
from one vocabulary over to another.

A task works on whole Arrow columns: lists of ids are flattened with the indices of their
words, sums of token lengths that start anew with each word give the offsets, and hash joins
find offsets that both sides have and pair the tokens of a group.  Neither tokenizer merges
across a single space, so each different word is worked out once for many documents.  Tasks count
pairs for the documents they hold and Spark adds up the counts.

Every link asks for the count of its pair.  Sending all links to the counts would move many
times the text, so documents are kept in blocks, and a block receives the counts of each
different pair in it once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.llm.bpe import byte_letters
from rfmlens.llm.token_counts import PIECES
from rfmlens.llm.words import row_blocks
from rfmlens.plans.storage import ensure_checkpoint_dir

#: Bytes of text tokenized together, and bytes whose documents share one table of counts.
TOKENIZED_BYTES, BLOCK_BYTES = 2_000_000, 8_000_000
#: A single space between two words.
WORD_BORDER = re.compile(r"(?<=\S) (?=\S)")
_ALIGNED = """block long, doc_id long, n_a long, n_b long, n_groups long, n_links long,
    groups_sha256 string, pairs array<long>, links array<long>"""


class Tokenizers:
    """A byte-level tokenizer (A) and a piece tokenizer (B), with the bytes of their tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        content = json.loads(byte_level)
        byte_of = {letter: byte for byte, letter in byte_letters().items()}
        special = {t["content"] for t in content["added_tokens"]}  # written out in a text, they are plain text
        ids = {bytes(map(byte_of.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        # Ids are numbered in order of the merges, so they serve as ranks.
        self.a = tiktoken.Encoding("byte-level", pat_str=PIECES.pattern, mergeable_ranks=ids, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        bytes_of = dict(map(reversed, ids.items()))
        self.a_bytes = pa.array([bytes_of.get(i, b"") for i in range(1 + max(bytes_of))], pa.large_binary())
        self.a_sizes = pc.binary_length(self.a_bytes).to_numpy()
        self.b_bytes = pa.array([self._piece(i) for i in range(self.b.get_piece_size())], pa.large_binary())
        if any(re.search(b"[^ ] ", piece) for piece in self.b_bytes.to_pylist()):
            raise ValueError("the piece tokenizer has tokens of several words; words are tokenized one by one here")

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, words: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
        """Ids by A and by B of each word after a space, and where those of each word start.

        A gives back every byte, so many words are handed over as one text and its tokens
        told apart by their length.
        """
        texts = [" " + " ".join(words[i : i + 1000]) for i in range(0, len(words), 1000)]
        a = np.fromiter(chain.from_iterable(map(self.a.encode_ordinary, texts)), np.int64)
        ends = np.cumsum(self.a_sizes[a])
        a_from = np.searchsorted(ends, np.cumsum([0, *[1 + len(w.encode()) for w in words]]), "right")
        b = self.b.encode(words, num_threads=1)
        return (a, a_from), (np.fromiter(chain.from_iterable(b), np.int64), np.cumsum([0, *map(len, b)]))


@lru_cache(1)
def tokenizers_of(byte_level: str, pieces: bytes) -> Tokenizers:
    """The tokenizers, read once in each Python worker."""
    return Tokenizers(byte_level, pieces)


def aligned(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokens, groups and links of each row of ``docs`` (``doc_id``, ``text``).

    ``byte_level`` and ``pieces`` are the paths of the tokenizers' files.  ``pairs`` holds the
    different pairs of linked ids, A's in the upper 32 bits, and ``links`` how many links each
    has; ``groups_sha256`` digests the groups, written as ``a1,a2|b1;a3|b2``.  A text that is
    null or empty, or that either tokenizer does not give back byte by byte, has no tokens.
    ``block`` numbers the blocks of documents.  Texts are tokenized whole: a very long one takes
    some 100 bytes of memory for each of its bytes.  The result is written to the session's checkpoint
    folder, so texts are tokenized once.
    """
    spark = docs.sparkSession
    with open(byte_level, encoding="utf-8") as file, open(pieces, "rb") as model:
        files = file.read(), model.read()
    path = f"{ensure_checkpoint_dir(spark)}/token-links-{uuid.uuid4().hex}"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_aligned(*files), _ALIGNED).write.parquet(path)
    return spark.read.schema(_ALIGNED).parquet(path)


def link_counts(rows: DataFrame) -> DataFrame:
    """Number of documents that link each pair of ids: ``a_id``, ``b_id``, ``n_docs``."""
    counts = rows.select("block", "pairs").mapInArrow(_counted_pairs, _COUNTED).groupBy("pair").agg(F.sum("n").alias("n_docs"))
    return counts.select(F.shiftright("pair", 32).alias("a_id"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id"), "n_docs")


def with_link_counts(rows: DataFrame) -> DataFrame:
    """Rows of :func:`aligned` with ``n_best``, the links whose pair is linked in the most
    documents among those of its A id, and ``count_sum``, the document counts of all links."""
    in_blocks = rows.select("block", "pairs").mapInArrow(_counted_pairs, _COUNTED)
    counted = in_blocks.select("block", "pair", F.sum("n").over(Window.partitionBy("pair")).alias("n_docs")).checkpoint()
    a_id = F.shiftright("pair", 32)
    # One row for each id of A: its vocabulary bounds the size.
    most = counted.groupBy(a_id.alias("a_id")).agg(F.max("n_docs").alias("most"))
    marked = counted.join(F.broadcast(most), a_id == F.col("a_id")).select(
        "block", "pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best")
    )
    return rows.groupBy("block").cogroup(marked.groupBy("block")).applyInArrow(
        _summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def document_alignment(spark, tables_dir: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Tokens, groups and links of every document under two tokenizers.

    The paths default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    byte_level = byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return with_link_counts(aligned(spark.read.parquet(f"{tables_dir}/documents.parquet"), byte_level, pieces))


class Side:
    """The tokens of one tokenizer for several words, with the offsets where they end."""

    def __init__(self, ids: np.ndarray, ids_from: np.ndarray, bytes_of: pa.Array):
        self.ids, self.ids_from = pa.array(ids), ids_from
        self.word = np.repeat(np.arange(len(ids_from) - 1), np.diff(ids_from))
        self.data, ends = _bytes(bytes_of.take(self.ids))
        self.starts = ends[ids_from]  # where each word starts, and the last one ends
        self.ends = ends[1:] - self.starts[self.word]

    def spells(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Whether the tokens' bytes are those of each word in ``data``."""
        sizes = np.diff(starts)
        at = np.arange(len(data)) + np.repeat(self.starts[:-1] - starts[:-1], sizes)
        differs = self.data[np.minimum(at, len(self.data) - 1)] != data if len(data) else np.zeros(0)
        return (np.diff(self.starts) == sizes) & (np.bincount(np.repeat(np.arange(len(sizes)), sizes), differs, len(sizes)) == 0)

    def table(self, rows: np.ndarray, **columns: np.ndarray) -> pa.Table:
        return pa.table({name: values[rows] for name, values in columns.items()})


def _groups(a: Side, b: Side, whole: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each side the rows of its tokens in ``whole`` words, and whether a group ends there."""
    rows = [np.flatnonzero(whole[side.word]) for side in (a, b)]
    tables = [side.table(at, word=side.word, end=side.ends) for side, at in zip((a, b), rows, strict=True)]
    tables = [t.append_column(name, pa.array(np.arange(len(t)))) for t, name in zip(tables, ("a", "b"), strict=True)]
    shared = tables[0].join(tables[1], ["word", "end"], join_type="inner")
    closes = [np.zeros(len(at), np.int64) for at in rows]
    closes[0][shared["a"].to_numpy()] = 1
    closes[1][shared["b"].to_numpy()] = 1
    return rows[0], closes[0], rows[1], closes[1]


def _word_links(tokenizers: Tokenizers, words: list[str]) -> dict[str, pa.Array]:
    """Tokens, groups and linked pairs of each word; ``whole`` if both tokenizers spell it out."""
    sides = [Side(*ids, spelled) for ids, spelled in zip(tokenizers.encode(words), (tokenizers.a_bytes, tokenizers.b_bytes), strict=True)]
    given = _bytes(pc.binary_join_element_wise("", pa.array(words, pa.string()), " "))
    whole = sides[0].spells(*given) & sides[1].spells(*given)
    a_rows, a_closes, b_rows, b_closes = _groups(*sides, whole)
    word_of_group = sides[0].word[a_rows][a_closes == 1]
    n_groups = np.bincount(word_of_group, minlength=len(words))

    written, members = [], []
    for side, rows, closes, name in zip(sides, (a_rows, b_rows), (a_closes, b_closes), "ab", strict=True):
        ids = side.ids.take(pa.array(rows))
        written.append(pc.binary_join(pa.ListArray.from_arrays(_offsets(np.diff(np.flatnonzero(closes), prepend=-1)), ids.cast(pa.string())), ","))
        tokens = pa.table({"group": np.cumsum(closes) - closes, name: ids})
        members.append(tokens.group_by(["group", name]).aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"]))
    groups = pc.binary_join_element_wise(*written, "|")

    linked = members[0].join(members[1], "group", join_type="inner")
    pair = (linked["a"].to_numpy() << 32) | linked["b"].to_numpy()
    linked = pa.table({"word": word_of_group[linked["group"].to_numpy()], "pair": pair, "n": pc.multiply(linked["n_a"], linked["n_b"])})
    linked = linked.sort_by("word")
    per_word = _offsets(np.bincount(linked["word"].to_numpy(), minlength=len(words)))
    return {
        "whole": whole,
        "n_a": np.diff(sides[0].ids_from),
        "n_b": np.diff(sides[1].ids_from),
        "n_groups": n_groups,
        "groups": pc.binary_join(pa.ListArray.from_arrays(_offsets(n_groups), groups), ";"),
        "pairs": pa.ListArray.from_arrays(per_word, linked["pair"].combine_chunks()),
        "links": pa.ListArray.from_arrays(per_word, linked["n"].combine_chunks()),
    }


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows, one after another, and where each row starts and the last ends."""
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8), np.frombuffer(offsets, np.int64)[: len(column) + 1]


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))


def _align(tokenizers: Tokenizers, texts: list[str]) -> dict[str, pa.Array]:
    """Both tokenizers begin a token at a single space between words, so each different word
    is tokenized once and its groups are put in all places where it stands."""
    words_of = [WORD_BORDER.split(text) if text else [] for text in texts]
    sizes = np.fromiter(map(len, words_of), np.int64, len(texts))
    words = pa.array(list(chain.from_iterable(words_of)), pa.string()).dictionary_encode()
    known, at, doc = _word_links(tokenizers, words.dictionary.to_pylist()), words.indices, np.repeat(np.arange(len(texts)), sizes)
    whole = (sizes > 0) & (np.bincount(doc, ~known["whole"][at], len(texts)) == 0)

    def total(counts: np.ndarray) -> pa.Array:
        return pa.array(np.where(whole, np.bincount(doc, counts[at], len(texts)), 0).astype(np.int64))

    written = pc.binary_join(pa.ListArray.from_arrays(_offsets(sizes), known["groups"].take(at)), ";").to_pylist()
    pairs, links = known["pairs"].take(at), known["links"].take(at)
    table = pa.table({"doc": doc[pc.list_parent_indices(pairs)], "pair": pc.list_flatten(pairs), "n": pc.list_flatten(links)})
    table = table.filter(pa.array(whole[table["doc"].to_numpy()]))
    table = table.group_by(["doc", "pair"]).aggregate([("n", "sum")]).sort_by("doc")
    found, n = table["doc"].to_numpy(), table["n_sum"].to_numpy()
    per_doc = _offsets(np.bincount(found, minlength=len(texts)))
    return {
        "n_a": total(known["n_a"]),
        "n_b": total(known["n_b"]),
        "n_groups": total(known["n_groups"]),
        "n_links": pa.array(np.bincount(found, n, len(texts)).astype(np.int64)),
        "groups_sha256": pa.array([hashlib.sha256(g.encode()).hexdigest() if ok else "" for g, ok in zip(written, whole, strict=True)], pa.string()),
        "pairs": pa.ListArray.from_arrays(per_doc, table["pair"].combine_chunks()),
        "links": pa.ListArray.from_arrays(per_doc, pa.array(n, pa.int64())),
    }


def _aligned(byte_level: str, pieces: bytes) -> Callable:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizers_of(byte_level, pieces)
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for part in row_blocks(batch, size=TOKENIZED_BYTES):
                columns = _align(tokenizers, [text or "" for text in part.column("text").to_pylist()])
                columns = {"block": pa.array([block + size // BLOCK_BYTES] * len(part)), "doc_id": part.column("doc_id"), **columns}
                yield pa.RecordBatch.from_pydict(columns)
                size += part.column("text").nbytes

    return align


_COUNTED = "block long, pair long, n long"


def _counted_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of each block, with the number of its documents that link them."""
    for batch in batches:
        blocks = batch.column("block").take(pc.list_parent_indices(batch.column("pairs")))
        pairs = pa.table({"block": blocks, "pair": pc.list_flatten(batch.column("pairs"))})
        counted = pairs.group_by(["block", "pair"]).aggregate([([], "count_all")]).rename_columns(["block", "pair", "n"])
        yield from counted.combine_chunks().to_batches()


def _summed(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over the links of each document of one block, given the counts of its pairs."""
    pairs, first = np.unique(counts["pair"].to_numpy(), return_index=True)
    n_docs = counts["n_docs"].to_numpy()[first]
    best = counts["best"].to_numpy()[first]
    of_row = docs["pairs"].combine_chunks()
    doc, links = pc.list_parent_indices(of_row).to_numpy(), pc.list_flatten(docs["links"].combine_chunks()).to_numpy()
    at = np.searchsorted(pairs, pc.list_flatten(of_row).to_numpy())

    def total(values: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(values)])
        ends = np.searchsorted(doc, np.arange(docs.num_rows + 1))
        return np.diff(running[ends])

    columns = {name: docs[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    return pa.table({**columns, "n_best": total(links * best[at]), "count_sum": total(links * n_docs[at]), "groups_sha256": docs["groups_sha256"]})
