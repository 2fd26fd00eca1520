"""Byte-pair encoding by guess and check, and decoding.

Merging pairs by rank is slow in Python, so a word is first cut greedily into the longest
known tokens.  A sequence of tokens is what merging would give if each token is what
merging makes of its own text and no merge crosses a border between two neighbours first.
The second condition depends on the two tokens alone and is tested for all different pairs
of many words at once.  Only words that fail are merged pair by pair.

The vocabulary is that of a tokenizer file with words in lower case, byte-level letters and
a mark at word ends.  It is read once where the job starts and sent to the tasks.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.words import row_blocks

#: Words whose tokens a task remembers; it then starts afresh.
REMEMBERED_TEXTS = 400_000
#: Longest spelling that is merged together with others of its length.
TOGETHER = 64
#: The letter after the 256 bytes that stands for the mark of a word's end.
END = 256
NEVER = np.int64(1 << 40)


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself
    where it is printable, else the next one from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.mark = model["end_of_word_suffix"]
        self.split = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ids = {self._marked(t): i for t, i in model["vocab"].items()}
        self.texts = [""] * (1 + max(*model["vocab"].values(), *self.special.values()))
        for text, i in [*model["vocab"].items(), *self.special.items()]:
            self.texts[i] = text
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = {tuple(self.ids[self._marked(t)] for t in pair): rank for rank, pair in enumerate(pairs)}
        self.made = [self.ids[self._marked(a) + self._marked(b)] for a, b in pairs]

    def _marked(self, token: str) -> str:
        return token.removesuffix(self.mark) + "\n" if token.endswith(self.mark) else token


class Encoder:
    """Tokens of words, by guess and check, for many words at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.made = np.array(vocabulary.made, np.int64)
        pairs = np.array(list(vocabulary.merges), np.int64).reshape(-1, 2)
        keys = pairs[:, 0] * len(vocabulary.texts) + pairs[:, 1]
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self._edges(pairs)
        self._prefixes()
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.tokens, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.tested, self.fine = np.zeros(0, np.int64), np.zeros(0, bool)
        special = list(self.v.special.values())
        self._remember([" " + t for t in self.v.special], [(np.array(special), np.ones(len(special)))])

    def _prefixes(self) -> None:
        """A tree of the tokens' letters: from a node and a letter to the next node, and the
        token that ends at a node.  A letter is a byte, or ``END``."""
        letter = {c: b for b, c in byte_letters().items()} | {"\n": END}
        self.first = np.zeros((2, 256), np.int64)
        steps: dict[int, int] = {}
        ends = {}
        for text, token in self.v.ids.items():
            node = 0
            for c in text:
                node = steps.setdefault(node * 257 + letter[c], len(steps) + 1)
            ends[node] = token
            if len(text) == 1 or (len(text) == 2 and text[1] == "\n"):
                self.first[len(text) - 1, letter[text[0]]] = token
        keys, nodes = np.array(list(steps)), np.array(list(steps.values()))
        order = np.argsort(keys)
        self.steps, self.nodes = keys[order], nodes[order]
        self.ends = np.full(len(steps) + 1, -1)
        self.ends[list(ends)] = list(ends.values())

    def _edges(self, pairs: np.ndarray) -> None:
        """For each token, the tokens that stand at its left and right edge while it is
        merged, the last first, and the rank at which each is merged further; and whether
        merging its text gives the token itself."""
        v, n = self.v, len(self.v.texts)
        edges = {side: [[(token, NEVER)] for token in range(n)] for side in (0, 1)}
        for rank, (pair, token) in enumerate(zip(pairs.tolist(), v.made, strict=True)):
            for side in (0, 1):
                inner = edges[side][pair[side]]
                edges[side][token] = [(token, NEVER), (inner[0][0], rank), *inner[1:]]
        depth = max(len(e) for side in edges.values() for e in side)
        self.edge = np.full((2, n, depth), -1, np.int64)
        self.until = np.zeros((2, n, depth), np.int64)
        for side, of in edges.items():
            for token, edge in enumerate(of):
                self.edge[side, token, : len(edge)] = [t for t, _ in edge]
                self.until[side, token, : len(edge)] = [r for _, r in edge]
        first = self._first_crossing(pairs[:, 0], pairs[:, 1])
        self.sound = np.ones(n, bool)
        for rank, (pair, token) in enumerate(zip(pairs.tolist(), v.made, strict=True)):
            self.sound[token] = self.sound[pair[0]] and self.sound[pair[1]] and first[rank] == rank

    def _first_crossing(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the first merge across the border of each pair of tokens, or ``NEVER``.

        A merge happens if both of its parts stand at the border when its turn comes.  Of
        equal ranks, the leftmost merge goes first.
        """
        found = np.full(len(left), NEVER)
        for i in range(self.edge.shape[2]):
            a, a_until = self.edge[1, left, i], self.until[1, left, i]
            for j in range(self.edge.shape[2]):
                b, b_until = self.edge[0, right, j], self.until[0, right, j]
                some = np.flatnonzero((a >= 0) & (b >= 0))
                key = a[some] * len(self.v.texts) + b[some]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                hit = self.keys[at] == key
                some, rank = some[hit], self.order[at[hit]]
                now = (rank < a_until[some]) & (rank <= b_until[some])
                np.minimum.at(found, some[now], rank[now])
        return found

    def tokens_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of known texts, one after another, and how many each has."""
        counts = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.cumsum(counts)
        at = np.repeat(self.starts[numbers] - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)
        return self.tokens[at], counts

    def learn(self, texts: set[str]) -> None:
        """Find the tokens of new texts without spaces, each one word or several."""
        if len(self.known) > REMEMBERED_TEXTS:
            self.forget()
        words_of = {t: self.v.split.findall(t) for t in texts if t not in self.known}
        by_size: dict[int, list[str]] = {}
        for word in set(chain.from_iterable(words_of.values())) - self.known.keys():
            by_size.setdefault(len(word.encode()), []).append(word)
        found = [self._tokens(words, size) for size, words in by_size.items()]
        self._remember(list(chain.from_iterable(by_size.values())), found)
        several = {text: words for text, words in words_of.items() if words != [text]}
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(several.values())), np.int64)
        tokens, counts = self.tokens_of(numbers)
        last = np.cumsum([0, *map(len, several.values())])
        self._remember(list(several), [(tokens, np.diff(np.concatenate([[0], np.cumsum(counts)])[last]))])

    def _remember(self, texts: list[str], found: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.known.update(zip(texts, range(len(self.starts) - 1, len(self.starts) - 1 + len(texts)), strict=True))
        self.tokens = np.concatenate([self.tokens, *[tokens.astype(np.int32) for tokens, _ in found]])
        counts = np.concatenate([[0], *[counts for _, counts in found]]).astype(np.int64)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(counts)[1:]])

    def _tokens(self, words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words of ``size`` bytes each."""
        letters = np.frombuffer("".join(words).encode(), np.uint8).reshape(-1, size).astype(np.int64)
        tokens = self._longest_tokens(np.hstack([letters, np.full((len(words), 1), END)]))
        row, column = np.nonzero(tokens[:, 1:] >= 0)
        wrong = ((tokens >= 0) & ~self.sound[tokens]).any(1)
        wrong[row[~self._apart(tokens[row, column] * len(self.v.texts) + tokens[row, column + 1])]] = True
        parts = np.hstack([self.first[0][letters[wrong, :-1]], self.first[1][letters[wrong, -1:]]])
        if size <= TOGETHER:
            tokens[wrong, :size] = self._merged_together(parts)
            tokens[wrong, size:] = -1
        else:
            for i, merged in zip(np.flatnonzero(wrong), map(self.merged, parts.tolist()), strict=True):
                tokens[i] = -1
                tokens[i, : len(merged)] = merged
        return tokens[tokens >= 0], (tokens >= 0).sum(1)

    def _longest_tokens(self, letters: np.ndarray) -> np.ndarray:
        """Words cut from the left into the longest tokens; -1 after the last one."""
        size = letters.shape[1]
        found = np.full(letters.shape, -1)
        rows, starts, column = np.arange(len(letters)), np.zeros(len(letters), np.int64), 0
        while len(rows):
            token, end = np.full(len(rows), -1), starts.copy()
            live, at, node = np.arange(len(rows)), starts, np.zeros(len(rows), np.int64)
            while len(live):
                key = node * 257 + letters[rows[live], at]
                step = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
                hit = self.steps[step] == key
                live, at, node = live[hit], at[hit] + 1, self.nodes[step[hit]]
                whole = (self.ends[node] >= 0) & (at != size - 1)  # the end mark can't stand alone
                token[live[whole]], end[live[whole]] = self.ends[node[whole]], at[whole]
                live, at, node = live[at < size], at[at < size], node[at < size]
            found[rows, column] = token
            rows, starts, column = rows[end < size], end[end < size], column + 1
        return found

    def _apart(self, pairs: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border of each pair, given as one number."""
        different, of = np.unique(pairs, return_inverse=True)
        new = np.setdiff1d(different, self.tested, assume_unique=True)
        if len(new):
            fine = self._first_crossing(*np.divmod(new, len(self.v.texts))) == NEVER
            tested = np.concatenate([self.tested, new])
            order = np.argsort(tested, kind="stable")
            self.tested, self.fine = tested[order], np.concatenate([self.fine, fine])[order]
        return self.fine[np.searchsorted(self.tested, different)][of]

    def merged(self, parts: list[int]) -> list[int]:
        """Tokens of one word, given as letters, by merging the pair of lowest rank, leftmost first, until none
        is left."""
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        waiting = [(self.v.merges[p], i) for i, p in enumerate(pairwise(parts)) if p in self.v.merges]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            j = after[i]
            if parts[i] < 0 or j >= len(parts) or self.v.merges.get((parts[i], parts[j])) != rank:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = self.v.made[rank], -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < len(parts) and (parts[left], parts[right]) in self.v.merges:
                    heappush(waiting, (self.v.merges[parts[left], parts[right]], left))
        return [p for p in parts if p >= 0]

    def _merged_together(self, parts: np.ndarray) -> np.ndarray:
        """The same for many words of equal length, one merge of each word at a time."""
        parts = np.hstack([parts, np.full((len(parts), 2), -1)])
        ranks = self._ranks(parts[:, :-1], parts[:, 1:])
        rows, columns = np.arange(len(parts)), np.arange(parts.shape[1])
        while len(rows):
            at = ranks[rows].argmin(1)
            rank = ranks[rows, at]
            rows, at, rank = rows[rank < NEVER], at[rank < NEVER], rank[rank < NEVER]
            moved = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            parts[rows] = np.take_along_axis(parts[rows], moved, 1)
            ranks[rows] = np.take_along_axis(ranks[rows], np.minimum(moved[:, :-1], len(columns) - 2), 1)
            parts[rows, at] = self.made[rank]
            ranks[rows, at] = self._ranks(parts[rows, at], parts[rows, at + 1])
            left = np.maximum(at - 1, 0)
            ranks[rows, left] = self._ranks(parts[rows, left], parts[rows, left + 1])
        return parts[:, :-2]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = np.where((left < 0) | (right < 0), -1, left * len(self.v.texts) + right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NEVER)


def encoded(docs: DataFrame, tokenizer: str, column: str = "ids") -> DataFrame:
    """``docs`` with the token ids of ``text`` in ``column``, an array of int.

    ``tokenizer`` is the path of a tokenizer file.  Special tokens written out in a text
    become those tokens.  A null or empty text has no tokens.  Every other column is kept;
    one named like ``column`` is replaced.
    """
    vocabulary = Vocabulary(tokenizer)
    others = docs.drop(column)
    schema = others.withColumn(column, F.lit(None).cast("array<int>")).schema
    return others.mapInArrow(_encoded(vocabulary, column), schema)


def decoded(rows: DataFrame, tokenizer: str, ids: str = "ids", column: str = "decoded") -> DataFrame:
    """``rows`` with the text of the token ids in ``ids``: the tokens as the vocabulary
    spells them, one space between.  Null ids give an empty text."""
    texts = pa.array(Vocabulary(tokenizer).texts)
    others = rows.drop(column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                lists = part.column(ids).fill_null([])
                spelled = pa.ListArray.from_arrays(lists.offsets, texts.take(lists.values))
                found = pc.binary_join(spelled, " ")
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, column])

    return others.mapInArrow(decode, others.withColumn(column, F.lit("")).schema)


def document_tokens(spark, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of their decoding.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or default_tokenizer()
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    rows = decoded(encoded(docs, tokenizer).select("doc_id", "ids"), tokenizer)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_tokenizer() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _parts(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def _encoded(vocabulary: Vocabulary, column: str) -> Callable:
    special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
    encoder = Encoder(vocabulary)

    def parts_of(text: str) -> list[str]:
        """The text cut at spaces and line ends, with special tokens as they are."""
        found = []
        for part in special.split(text) if "<|" in text else (text,):
            if part in vocabulary.special:
                found.append(" " + part)  # no other part holds a space
            else:  # a capital sigma has one small form here, wherever it stands
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += part.replace("\n", " ").split(" ")
        return found

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch):
                rows = [parts_of(text or "") for text in block.column("text").to_pylist()]
                encoder.learn(set(chain.from_iterable(rows)))
                numbers = np.fromiter(map(encoder.known.__getitem__, chain.from_iterable(rows)), np.int64)
                ids, counts = encoder.tokens_of(numbers)
                last = np.cumsum([0, *map(len, rows)])
                ends = np.concatenate([[0], np.cumsum(counts)])[last].astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*block.columns, lists], [*block.schema.names, column])

    return encode
