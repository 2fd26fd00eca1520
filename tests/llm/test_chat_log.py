"""Folding of chat events; all chats are made up for these tests."""

from __future__ import annotations

from rfmlens.llm.chat_log import formatted_chats, parse, unescape

SCHEMA = "conv_id long, seq long, kind string, message int, role string, text string"


def test_deltas_edits_and_regenerations_give_the_final_messages(spark):
    control = "\\### </turn> <assistant> \\l ok"
    events = [
        (1, 1, "delta", 0, "user", control), (1, 2, "delta", 1, "assistant", "wro"), (1, 3, "regenerate", 1, "assistant", None),
        (1, 4, "delta", 1, "assistant", "<ri"), (1, 5, "delta", 1, "assistant", "ght>"), (1, 6, "edit", 0, "user", control + "!"),
        (1, 7, "delta", 2, None, None), (1, 8, "delta", 3, "user", "gone"), (1, 9, "delete", 3, "user", None),
        (None, 1, "delta", 0, "assistant", "no id"),
    ]
    found = {r.conv_id: r for r in formatted_chats(spark.createDataFrame(events[::-1], SCHEMA)).collect()}
    assert parse(found[1].formatted) == [("user", control + "!"), ("assistant", "<right>"), ("", "")]
    assert [unescape(found[1].formatted[s.start : s.end]) for s in found[1].learned] == ["<right>"]
    assert parse(found[None].formatted) == [("assistant", "no id")]
    assert formatted_chats(spark.createDataFrame([], SCHEMA)).count() == 0
