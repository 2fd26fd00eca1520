"""Quality rules that clean a text line by line and then judge what is left.

Lines of navigation, boilerplate, shouting or symbols are removed first.  A document is
rejected when removal took too much of it, so one bad menu does not cost a good article,
and a page made of menus does not pass for its one sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.words import SPACES, row_blocks, shingle_hashes, word_hashes

#: Percent of its characters (without white space) that a document may lose.
MOST_LOST = 50
LEAST_WORDS = 50
MOST_REPEATED = 50

#: Phrases of licence, cookie and account notices, in small letters.
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|public license|copyright (?:©|\(c\)|\d{4})|terms of (?:use|service)"
    r"|privacy policy|cookie|enable javascript|click here|subscribe to|sign (?:in|up) to|log in to"
)
SEPARATOR = re.compile(r"[|»›•·]|\x20>\x20")
SYMBOLS = b"#*$%&|<>"
_SPACE = SPACES.decode()


def failed_rule(line: str) -> str | None:
    """The first rule that a line breaks, or None.  Lines without words break none."""
    words = len(line.split())
    if not words:
        return None
    if 3 * len(SEPARATOR.findall(line)) >= words + 2:
        return "navigation"
    if words <= 40 and BOILERPLATE.search(line.lower()):
        return "boilerplate"
    marks = sum(map(line.count, "#*$%&<>=_{}\\~^!"))
    if marks >= 3 and 2 * marks >= words:
        return "punctuation"
    return None


def cleaned(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its measures and clean text.

    ``n_words``, ``word_chars`` and ``n_symbols`` describe the whole text; ``n_dup_lines``
    counts lines equal to an earlier one, ``n_repeat_words`` the words inside three-word
    windows that occur more than once.  ``clean_text`` has the lines that pass every rule
    and ``n_lost`` the characters of the others, white space apart.  A null or empty text
    has zeros and an empty clean text.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _measured,
        """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
        n_repeat_words long, n_lost long, clean_text string""",
    )


def judged(measures: DataFrame, most_lost: int = MOST_LOST) -> DataFrame:
    """``measures`` with ``base_failed`` (too short or too repetitive) and ``kept``."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measures.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (100 * F.col("n_lost") <= most_lost * F.col("word_chars"))
    )


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Measures and verdict of the line rules for every document."""
    return judged(cleaned(spark.read.parquet(f"{tables_dir}/documents.parquet"))).drop("clean_text")


def _repeated_words(column: pa.Array, width: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Words of each row, and how many of them lie in a window that its row has twice."""
    words, rows = word_hashes(column, lower=False)
    windows, firsts = shingle_hashes(words, rows, width)
    repeated = np.zeros(len(words) + width, bool)
    for row, start, end in zip(rows[:-1].tolist(), firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        order = np.argsort(windows[start:end])
        ranked = windows[start:end][order]
        same = ranked[1:] == ranked[:-1]
        again = row + np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(width):
            repeated[again + k] = True
    sums = np.concatenate([[0], np.cumsum(repeated)])
    return np.diff(rows), sums[rows[1:]] - sums[rows[:-1]]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in row_blocks(batch):
            n_words, n_repeated = _repeated_words(block.column("text"))
            found = [_measures_of_lines(text or "") for text in block.column("text").to_pylist()]
            chars, symbols, duplicates, lost, clean = zip(*found, strict=True)
            columns = [block.column("doc_id"), n_words, chars, symbols, duplicates, n_repeated, lost, clean]
            names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost", "clean_text"]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _word_chars(text: str) -> int:
    return len(text) - sum(map(text.count, _SPACE))


def _measures_of_lines(text: str) -> tuple[int, int, int, int, str]:
    lines = text.split("\n")
    full = [line for line in lines if line.strip(_SPACE)]
    bad = {line for line in set(full) if failed_rule(line)}
    lost = sum(_word_chars(line) for line in full if line in bad)
    clean = "\n".join(line for line in lines if line not in bad) if bad else text
    return _word_chars(text), sum(map(text.count, SYMBOLS.decode())), len(full) - len(set(full)), lost, clean
