"""Repair of conversations against an exhaustive search; all chats are made up for these tests."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from rfmlens.llm import chat_repair
from rfmlens.llm.chat_repair import cheapest_edits, edited_messages, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string"


def _search(letters: str) -> tuple[int, str]:
    """Cheapest edits by trying all of them from the end."""

    @cache
    def best(place: int, last: str, inserts: int) -> tuple[int, str]:
        role, found = "a" if last == "u" else "u", []
        if place == len(letters) and last in ("", "a"):
            found.append((0, ""))
        if inserts < 2:
            found.append(_joined(5, "I", best(place, role, inserts + 1)))
        if place < len(letters):
            letter, cut = letters[place].lower(), 5 * letters[place].isupper()
            found.append(_joined(2, "D", best(place + 1, last, 0)))
            if letter != "x":
                found.append(_joined(1 + cut, "R", best(place + 1, role, 0)))
                if letter == role or (letter == "s" and last == ""):
                    found.append(_joined(cut, "K", best(place + 1, letter, 0)))
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def _joined(cost: int, edit: str, rest: tuple[int, str]) -> tuple[int, str]:
    return cost + rest[0], edit + rest[1]


@pytest.mark.parametrize("stretch", [200, 3])
def test_edits_are_the_cheapest_and_first_by_letters(monkeypatch, stretch):
    monkeypatch.setattr(chat_repair, "STRETCH", stretch)
    chat_repair._derived.cache_clear()
    chance = random.Random(7)
    for _ in range(1000):
        letters = "".join(chance.choices("suaoSUAOx", k=chance.randint(0, 9)))
        assert cheapest_edits(letters) == _search(letters), letters


def test_faults_edits_and_digest_of_a_damaged_conversation(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!\n"), (1, 4, "user", "And then"), (1, 5, None, "Well."),
        (2, None, "assistant", None), (None, 0, "system", "Be kind."), (None, 1, "user", "Yes?"), (None, 2, "user", "No."),
    ]
    messages = spark.createDataFrame(rows[::-1], SCHEMA).selectExpr("*", "1 as copy", "2 as place")
    found = {r.conv_id: r for r in repair_reports(edited_messages(messages)).collect()}
    first = found[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (2, 0, 1, 1, 2)
    assert (first.cost, first.audit) == (6, "KDKDD")
    assert first.repaired_sha256 == hashlib.sha256(b"user:Hello.\nassistant:Hi!\n").hexdigest()
    assert (found[2].blank, found[2].audit, found[2].repaired_sha256) == (1, "D", hashlib.sha256(b"").hexdigest())
    assert (found[None].audit, found[None].cost) == ("KKR", 1)
    texts = [(r.role, r.text) for r in edited_messages(messages).where("conv_id is null and edit <> 'D'").collect()]
    assert texts == [("system", "Be kind."), ("user", "Yes?"), ("assistant", "No.")]
    assert repair_reports(edited_messages(messages.limit(0))).count() == 0
