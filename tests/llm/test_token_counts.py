"""Token counts of prefixes against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from rfmlens.llm.token_counts import ByteMerges, TokenCounter, chars_within, tokens_of_first, with_prefix_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
with open(PATH, encoding="utf-8") as file:
    FILE = file.read()
PARTS = [
    "a", "b", "the", "'re", "'r", "'s", "'", "ll", " ", "  ", "\n", "\t", " ", "é", "中", "😀", "!", "1", "23", "ing", "aaa", "---",
    "\x1c", "\x85", "́", "<|endoftext|>", "<|end", "|>",
]


def test_every_prefix_has_the_count_of_its_own_encoding():
    library, counter, chance = Tokenizer.from_file(PATH), TokenCounter(ByteMerges(FILE)), random.Random(5)
    for _ in range(500):
        text = "".join(chance.choices(PARTS, k=chance.randint(0, 12)))
        encoded = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert counter.counts(text).tolist() == encoded, text


def test_long_texts_are_read_in_stretches(monkeypatch):
    library, counter = Tokenizer.from_file(PATH), TokenCounter(ByteMerges(FILE))
    monkeypatch.setattr("rfmlens.llm.token_counts.STRETCH", 5)
    monkeypatch.setattr("rfmlens.llm.token_counts.REMEMBERED_PIECES", 3)
    text = "some words,  a gap\n\nand <|endoftext|> in " * 20 + "x" * 300
    assert counter.counts(text)[-1] == len(library.encode(text, add_special_tokens=False).ids)


def test_budget_questions_and_odd_rows(spark):
    rows = [(1, None, 9), (2, "", 9), (3, "one two three", 9), (3, "one two three", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prefix_tokens int")
    counted = with_prefix_counts(docs, PATH)
    found = counted.select("doc_id", "prefix_tokens", tokens_of_first(7).alias("first"), chars_within(2).alias("fits")).collect()
    assert sorted((r.doc_id, r.prefix_tokens[-1], r["first"], r.fits) for r in found) == [(1, 0, 0, 0), (2, 0, 0, 0), (3, 3, 2, 7), (3, 3, 2, 7)]
    assert with_prefix_counts(docs.limit(0), PATH).count() == 0
