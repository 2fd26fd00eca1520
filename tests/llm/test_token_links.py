"""Links between the tokens of two tokenizers against plain loops, on made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from rfmlens.llm.bpe import byte_letters
from rfmlens.llm.token_links import aligned, link_counts, with_link_counts

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    "Unbelievable   spaces,\n\nand 12345 numbers.", "unbelievable naïve 中文 text 😀😀", None, "", " ", "a▁b is not given back",
    "<|endoftext|> and <s> are plain text", "the the the", "the the the", " " * 60 + "x" * 70, "the end",
]


def _plain_loops(texts: list[str | None]) -> tuple[list[tuple], Counter]:
    a_side, b_side = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    groups_of, docs = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = a_side.encode(whole.decode(), add_special_tokens=False).ids, b_side.encode(text or "")
        a_bytes = [bytes(byte_of[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:-1], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups = []
        if text and b"".join(a_bytes) == whole == b"".join(b_bytes):
            ends = [[sum(map(len, side[: k + 1])) for k in range(len(side))] for side in (a_bytes, b_bytes)]
            start = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                groups.append([[i for i, e in zip(ids, at, strict=True) if start < e <= end] for ids, at in zip((a, b), ends, strict=True)])
                start = end
        groups_of.append(groups)
        docs.update({(x, y) for left, right in groups for x in left for y in right})
    most = {a: max(n for (x, _), n in docs.items() if x == a) for a, _ in docs}
    rows = []
    for groups in groups_of:
        links = [(x, y) for left, right in groups for x in left for y in right]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        sizes = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        best = sum(docs[p] == most[p[0]] for p in links)
        digest = hashlib.sha256(written.encode()).hexdigest() if groups else ""
        rows.append((*sizes, len(groups), len(links), best, sum(docs[p] for p in links), digest))
    return rows, docs


def test_groups_links_and_counts_equal_plain_loops(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)
    rows = aligned(docs, BYTES, PIECES)
    expected, counts = _plain_loops(TEXTS)
    found = {r.doc_id: tuple(r)[1:] for r in with_link_counts(rows).collect()}
    assert [found[i] for i in range(len(TEXTS))] == expected
    assert {(r.a_id, r.b_id): r.n_docs for r in link_counts(rows).collect()} == dict(counts)


def test_an_empty_table_has_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, pairs int")
    assert with_link_counts(aligned(docs, BYTES, PIECES)).count() == 0
