"""Token counts of every beginning of a text, by dynamic programming over its prefixes.

A byte-pair encoding has a useful property: take the last token away, and what is left is
the encoding of the shorter text.  The tokens of a prefix are thus those of a shorter prefix
and one token more.  Which one is settled by trying the known tokens that end there: exactly
one of them can stand beside the token before it without being merged across the border.

The counts are kept for all prefixes, not for the whole text alone.  Questions on truncation
and budgets (how many tokens have the first 500 characters, how much of the text fits into
512 tokens) are then look-ups, and nothing is encoded again.

The tokenizer cuts texts into pieces, mostly words, and merges inside a piece only.  A task
therefore works out each different piece once and strings the counts of pieces together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.bpe import byte_letters
from rfmlens.llm.words import row_blocks

#: How the tokenizer cuts a text into pieces: its published pattern.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space whose last character belongs to the piece after it, unless the text ends there.
_GAP = regex.compile(r"\s{2,}(?=\S)")
#: A place where a piece begins whatever stands before or after.
_BORDER = regex.compile(r"(?<=\S)\s(?=\S)")
#: Characters of a text handled at once, and bytes of the texts of one output batch.
STRETCH, OUTPUT_BYTES = 1_000_000, 500_000
#: Pieces that a task remembers; it then starts afresh.
REMEMBERED_PIECES = 400_000
#: Bytes from which pieces that begin alike go on.
BEGINNING = 7
NEVER = 1 << 40


class Borders(dict):
    """Whether two tokens can be neighbours, for each pair asked for so far."""

    def __init__(self, first_crossing: Callable[[int, int], int]):
        self.first_crossing = first_crossing

    def __missing__(self, pair: tuple[int, int]) -> bool:
        self[pair] = apart = self.first_crossing(*pair) == NEVER
        return apart


class ByteMerges:
    """The merges of a byte-level tokenizer file, and which tokens may stand side by side."""

    def __init__(self, file: str):
        content = json.loads(file)
        special = {t["content"] for t in content["added_tokens"]}
        letters = {letter: byte for byte, letter in byte_letters().items()}
        ids = {token: i for token, i in content["model"]["vocab"].items() if token not in special}
        self.special = sorted(special, key=len, reverse=True)
        self.merges, self.parts, self.rank = {}, {}, dict.fromkeys(ids.values(), -1)
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            pair, token = (ids[left], ids[right]), ids[left + right]
            self.merges[pair], self.parts[token], self.rank[token] = rank, pair, rank
        whole = {token for token, rank in self.rank.items() if rank < 0}
        for token, (left, right) in sorted(self.parts.items(), key=lambda item: self.rank[item[0]]):
            if left in whole and right in whole and self.first_crossing(left, right) == self.rank[token]:
                whole.add(token)  # merging its text gives the token itself
        self.apart = Borders(self.first_crossing)
        self.beginnings: dict[bytes, tuple[list[int], list[int]]] = {}
        self.steps, self.ends = {}, {}
        for text, token in ids.items():
            node = 0
            for letter in reversed(text):
                node = self.steps.setdefault(node << 8 | letters[letter], len(self.steps) + 1)
            if token in whole:
                self.ends[node] = token

    def first_crossing(self, left: int, right: int) -> int:
        """Rank of the first merge across the border of two neighbours, or ``NEVER``.

        Merging is followed backwards: the token made last is taken apart first, so each pair
        that ever met at the border is seen.  Of merges of one rank, the leftmost goes first.
        """
        found = left_until = right_until = NEVER
        while True:
            rank = self.merges.get((left, right), NEVER)
            if rank < left_until and rank <= right_until:
                found = min(found, rank)
            if self.rank[left] > self.rank[right]:
                left_until, left = self.rank[left], self.parts[left][1]
            elif self.rank[right] >= 0:
                right_until, right = self.rank[right], self.parts[right][0]
            else:
                return found

    def prefix_counts(self, piece: str) -> np.ndarray:
        """Number of tokens of the first 1, 2, ... characters of a piece."""
        data = piece.encode()
        beginning = data[:BEGINNING]
        last, counts = map(list, self.beginnings.get(beginning, ((), ())))
        steps, ends, apart = self.steps, self.ends, self.apart
        for end in range(len(last), len(data)):
            start, node = end, steps[data[end]]
            while node not in ends or (start and not apart[last[start - 1], ends[node]]):
                start -= 1
                node = steps[node << 8 | data[start]]
            last.append(ends[node])
            counts.append(1 + counts[start - 1] if start else 1)
        if beginning not in self.beginnings:
            self.beginnings[beginning] = last[:BEGINNING], counts[:BEGINNING]
        if len(data) > len(piece):  # keep the counts at the ends of characters
            counts = [n for n, after in zip(counts, [*data[1:], 0], strict=True) if after & 0xC0 != 0x80]
        found = np.array(counts, np.int32)
        if piece in ("'re", "'ve", "'ll"):  # cut short, these are an apostrophe and a letter
            found[1] = 2
        return found


class TokenCounter(dict):
    """Counts of whole texts; as a dictionary, the counts of each piece met so far."""

    def __init__(self, merges: ByteMerges):
        self.merges = merges
        self.special = regex.compile("(" + "|".join(map(regex.escape, merges.special)) + ")") if merges.special else None

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
            self.merges.apart.clear()
            self.merges.beginnings.clear()
        self[piece] = found = self.merges.prefix_counts(piece).tobytes()
        return found

    def counts(self, text: str) -> np.ndarray:
        """Number of tokens of the first 0, 1, 2, ... characters of ``text``."""
        found, before = [np.zeros(1, np.int32)], 0
        parts = self.special.split(text) if self.special else [text]
        for part, special in zip(parts[::2], [*parts[1::2], ""], strict=True):
            # Cut short, the string of a special token is ordinary text.
            own = np.concatenate([[before], *self._stretches(part + special[:-1], before)]).astype(np.int32)
            found.append(own[1:])
            if special:
                before = int(own[len(part)]) + 1
                found.append(np.array([before], np.int32))
        return np.concatenate(found)

    def _stretches(self, text: str, before: int) -> Iterator[np.ndarray]:
        start = 0
        while start < len(text):
            border = _BORDER.search(text, start + STRETCH)
            end = border.start() if border else len(text)
            yield (found := self._plain(text[start:end]) + np.int32(before))
            before, start = int(found[-1]), end

    def _plain(self, text: str) -> np.ndarray:
        pieces = PIECES.findall(text)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        found = np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)
        of_piece = found[np.cumsum(sizes) - 1]
        found = found + np.repeat(np.cumsum(of_piece, dtype=np.int32) - of_piece, sizes)
        for gap in _GAP.finditer(text):
            own = np.frombuffer(self[gap[0]], np.int32)[-1]
            found[gap.end() - 1] = own + (found[gap.start() - 1] if gap.start() else 0)
        return found


def with_prefix_counts(docs: DataFrame, tokenizer: str, column: str = "prefix_tokens") -> DataFrame:
    """``docs`` with an array of int in ``column``: entry k + 1 (entries count from 1) is the
    number of tokens of the first k characters of ``text``, the last one that of all of it.

    ``tokenizer`` is the path of a byte-level tokenizer file.  Special tokens written out in a
    text count as one token.  A null or empty text has the single entry 0.  Repeated rows each
    get their counts.  Every other column is kept; one named like ``column`` is replaced.  Long
    texts are read in stretches: beside the text itself, a task holds 4 bytes a character.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    others = docs.drop(column)
    return others.mapInArrow(_counted(content, column), others.withColumn(column, F.lit(None).cast("array<int>")).schema)


def tokens_of_first(n_chars: int | Column, counts: str = "prefix_tokens") -> Column:
    """Tokens of a text cut after ``n_chars`` characters, or of all of it if it is shorter."""
    n_chars = n_chars if isinstance(n_chars, Column) else F.lit(n_chars)
    return F.element_at(counts, F.least(n_chars + 1, F.size(counts)).cast("int"))


def chars_within(budget: int, counts: str = "prefix_tokens") -> Column:
    """Length of the longest beginning of a text that has at most ``budget`` tokens."""
    fitting = F.array_max(F.transform(counts, lambda tokens, place: F.when(tokens <= budget, place)))
    return F.when(F.element_at(counts, -1) <= budget, F.size(counts) - 1).otherwise(fitting)


def document_token_counts(spark, tables_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document, whether they exceed ``limit``, and how many characters fit.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    n_tokens = F.element_at("prefix_tokens", -1)
    return with_prefix_counts(docs, tokenizer).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens.cast("long").alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
        chars_within(limit).cast("long").alias("chars_in_limit"),
    )


@lru_cache(1)
def counter_of(file: str) -> TokenCounter:
    """The counter for the content of a tokenizer file, one for all tasks of a Python worker."""
    return TokenCounter(ByteMerges(file))


def _counted(file: str, column: str) -> Callable:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(file)
        for batch in batches:
            for block in row_blocks(batch, size=OUTPUT_BYTES):
                found = [counter.counts(text or "") for text in block.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*block.columns, lists], [*block.schema.names, column])

    return counted
