"""Repair of conversations whose messages are missing, repeated, cut off or out of turn.

A sound conversation is empty, or an optional system message followed by pairs of a user's and
an assistant's message.  A damaged one is brought into that form by the cheapest edits: keep
a message, give it another role, delete it, or insert an empty one.

The edits are found as a lightest derivation.  An item says that the first messages can be
edited into a beginning of a sound conversation, and in which state that beginning is; a
deduction joins such an item with one more edit.  Weights are pairs of cost and audit, the
audit being the edits' letters in order.  Joining never makes a weight smaller, so items taken
from an agenda in order of weight are final when taken, and the work ends with the goal.

Messages are read twice in order of their turns, first their states alone and then their
texts.  A task thus holds one letter for each message of a conversation, never its texts.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.plans.storage import ensure_checkpoint_dir

Weight = tuple[int, str]
#: Weights of the edits; a cut-off message that stays costs five more.
EDITS: dict[str, Weight] = {
    "keep": (0, "K"), "rerole": (1, "R"), "delete": (2, "D"), "insert": (5, "I"),
    "keep cut": (5, "K"), "rerole cut": (6, "R"),
}
#: From a state and the first letter of a role to the next state.  A state is named for the
#: last message: none yet, system, user, assistant.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
STATES, SOUND = ("", "s", "u", "a"), ("", "a")
#: Neighbours that may follow one another, by first letter.
LEGAL = ("su", "ua", "au")
#: Letter of a message that has to go, and messages whose edits are derived together.
DROPPED, STRETCH = "x", 200
#: Messages and characters that are passed on together.
OUTPUT_ROWS, OUTPUT_CHARS = 5_000, 4_000_000


def lightest(axioms: dict[tuple, Weight], deductions: list[tuple[tuple, tuple]], goals: set[tuple]) -> dict[tuple, Weight]:
    """Weights of the lightest derivations, in order, until all ``goals`` that can be derived
    are.  A deduction has premises and a conclusion, whose weight joins those of the premises."""
    uses, open_premises, final, left = defaultdict(list), [], {}, set(goals)
    for number, (premises, _) in enumerate(deductions):
        open_premises.append(len(premises))
        for premise in premises:
            uses[premise].append(number)
    agenda = [(weight, item) for item, weight in axioms.items()]
    heapify(agenda)
    while agenda and left:
        weight, item = heappop(agenda)
        if item in final:
            continue
        final[item] = weight
        left.discard(item)
        for number in uses[item]:
            open_premises[number] -= 1
            premises, conclusion = deductions[number]
            if not open_premises[number] and conclusion not in final:
                costs, audits = zip(*map(final.__getitem__, premises), strict=True)
                heappush(agenda, ((sum(costs), "".join(audits)), conclusion))
    return final


def awaited(state: str) -> str:
    """First letter of the role that a new message gets after ``state``."""
    return "a" if state == "u" else "u"


@lru_cache(100_000)
def _derived(letters: str, begun: tuple[tuple[str, Weight], ...], last: bool) -> tuple[tuple[str, Weight], ...]:
    """Lightest weight of every state after the messages ``letters``, from those in ``begun``;
    if they are the ``last`` ones, that of the goal alone."""
    axioms = {("edit", 0, name): weight for name, weight in EDITS.items()}
    axioms |= {("begun", 0, state): weight for state, weight in begun}
    deductions = []

    def deduce(place: int, state: str, edit: str, after: int, role: str | None) -> None:
        reached = NEXT.get((state, role)) if role else state
        if reached is not None:
            deductions.append(((("begun", place, state), ("edit", 0, edit)), ("begun", after, reached)))

    for place in range(len(letters) + 1):
        for state in STATES:
            deduce(place, state, "insert", place, awaited(state))
            if place < len(letters):
                letter = letters[place]
                deduce(place, state, "delete", place + 1, None)
                if letter != DROPPED:
                    cut = " cut" if letter.isupper() else ""
                    deduce(place, state, "keep" + cut, place + 1, letter.lower())
                    deduce(place, state, "rerole" + cut, place + 1, awaited(state))
    ends = {("begun", len(letters), state) for state in STATES}
    if not last:
        return tuple((item[2], weight) for item, weight in lightest(axioms, deductions, ends).items() if item in ends)
    goal = ("goal", 0, "")
    deductions += [((("begun", len(letters), state),), goal) for state in SOUND]
    return (("", lightest(axioms, deductions, {goal})[goal]),)


def cheapest_edits(letters: str) -> Weight:
    """Cost and audit of the cheapest edits; of equal costs, the audit first by ASCII.

    Each message has a letter: the first one of its role (any but s, u and a can't be kept),
    in upper case if its text is cut off, or ``x`` if it has to be deleted.  Long conversations
    are derived in stretches; what all states have in common by then is settled.
    """
    settled, begun = [], (("", (0, "")),)
    paid = 0
    for start in range(0, max(1, len(letters)), STRETCH):
        begun = _derived(letters[start : start + STRETCH], begun, start + STRETCH >= len(letters))
        common = os.path.commonprefix([audit for _, (_, audit) in begun])
        least = min(cost for _, (cost, _) in begun)
        settled.append(common)
        paid += least
        begun = tuple(sorted((state, (cost - least, audit[len(common) :])) for state, (cost, audit) in begun))
    return paid, "".join(settled) + begun[0][1][1]


_EDITED = """conv_id long, turn long, fault string, given_role string, edit string, cost long,
    role string, text string"""


def edited_messages(messages: DataFrame) -> DataFrame:
    """The edits of all conversations in ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row for each message and each inserted one, in order within a partition: ``edit`` is
    K, R, D or I for keep, rerole, delete or insert, ``cost`` its cost, and ``role`` and
    ``text`` are the repaired message, null if deleted.  ``fault`` is the first that applies of
    ``blank`` (no visible character), ``duplicate`` (role and text stood earlier in the
    conversation) and ``truncated`` (the last visible character is none of ``.!?``).

    Messages are ordered by turn, those without one first, then by role and text.  Null roles
    and texts are empty.  Messages without ``conv_id`` form one conversation.  Repeated rows
    are duplicates.  An empty table gives no rows.  Other columns are left out.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    given = messages.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    turns = F.col("turn").asc_nulls_first()
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(turns, "role", "text"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(turns))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    # Both numberings and the final order need nothing but this one shuffle.
    rows = given.repartition("conv_id").withColumn("copy", copy).withColumn("place", place).withColumn("fault", fault)
    twice = rows.withColumn("reading", F.explode(F.array(F.lit(1), F.lit(2))))
    return (
        twice.select("conv_id", "reading", "place", "turn", "fault", "role", F.when(F.col("reading") == 2, F.col("text")).alias("text"))
        .sortWithinPartitions("conv_id", "reading", "place")
        .mapInArrow(_edited, _EDITED)
    )


def _letter(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return DROPPED
    letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return letter.upper() if fault == "truncated" else letter


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _EDITED.split(",")]
    types = [pa.int64() if column.split()[1] == "long" else pa.string() for column in _EDITED.split(",")]
    found, size = [], 0

    def passed_on() -> pa.RecordBatch:
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    letters: list[str] = []
    audit, at, state = "", 0, ""

    def inserted(conv_id: int | None) -> None:
        """Messages to insert here."""
        nonlocal at, state
        while audit[at : at + 1] == "I":
            state, at = awaited(state), at + 1
            found.append((conv_id, None, None, None, "I", EDITS["insert"][0], "assistant" if state == "a" else "user", ""))

    for batch in batches:
        for conv_id, reading, place, turn, fault, given, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if reading == 1:
                letters = [] if place == 1 else letters
                letters.append(_letter(given, fault))
                continue
            if place == 1:
                audit, at, state = cheapest_edits("".join(letters))[1], 0, ""
                inserted(conv_id)
            edit, role = audit[at], given
            if edit == "R":
                role = "assistant" if awaited(state) == "a" else "user"
            if edit != "D":
                state = role[0]
            cost = EDITS[{"K": "keep", "R": "rerole", "D": "delete"}[edit] + (" cut" if fault == "truncated" and edit != "D" else "")][0]
            found.append((conv_id, turn, fault, given, edit, cost, *((None, None) if edit == "D" else (role, text))))
            at += 1
            inserted(conv_id)
            size += len(text)
            if len(found) >= OUTPUT_ROWS or size >= OUTPUT_CHARS:
                yield passed_on()
                found, size = [], 0
    yield passed_on()


_REPORT = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    audit string, repaired_sha256 string"""


class Report:
    """What is wrong with one conversation and what its repair does, edit by edit."""

    def __init__(self):
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.turn, self.before, self.audit, self.digest = None, None, [], None

    def add(self, turn: int | None, fault: str | None, given: str | None, edit: str, cost: int, role: str | None, text: str | None) -> None:
        self.counts["cost"] += cost
        self.audit.append(edit)
        if fault:
            self.counts[fault] += 1
        if turn is not None:  # turns come in order
            self.counts["gaps"] += max(0, turn - self.turn - 1) if self.turn is not None else 0
            self.turn = turn
        if edit != "I":
            if self.before is not None and self.before[:1] + given[:1] not in LEGAL:
                self.counts["illegal"] += 1
            self.before = given
        if edit != "D":
            line = f"{role}:{text}" if self.digest is None else f"\n{role}:{text}"
            self.digest = self.digest or hashlib.sha256()
            self.digest.update(line.encode())

    def row(self, conv_id: int | None) -> tuple:
        return conv_id, *self.counts.values(), "".join(self.audit), (self.digest or hashlib.sha256()).hexdigest()


def repair_reports(edited: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`edited_messages`, whose order it relies on.

    Missing turns (``gaps``), messages by fault, neighbours whose roles may not follow one
    another (``illegal``), the ``cost`` of the repair, its ``audit``, and a digest of the
    repaired messages, written as ``role:text`` and joined by line ends.
    """
    return edited.mapInArrow(_reported, _REPORT)


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _REPORT.split(",")]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    current, report = None, None

    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if report is None or conv_id != current:
                if report:
                    done.append(report.row(current))
                current, report = conv_id, Report()
            report.add(*edit)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
    if report:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(report.row(current), types, strict=True)], names)
