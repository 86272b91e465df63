"""Repairs the role structure of conversations with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Each turn is kept (K), given another role (R)
or deleted (D), and empty turns may be inserted (I).  Blank turns and repeated
ones must go, and a truncated turn that stays costs extra.

The edits of a conversation are a path through a graph of (turns read, role
written last).  The weight of a path is one integer: its high digits are the
cost, and its low digits spell the letters of the edits, the first letter
highest, with zeros after the last one.  The least integer is therefore the
cheapest repair, and of equally cheap ones the first in alphabetical order.

Turns are ordered by ``turn`` (nulls first), then role, the start of the text
and its digest.  Null roles and texts count as one space.  Rows are read in
order as a stream: a task holds a few bytes a turn of one conversation at a
time, never its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
LETTERS = "DIKR"
LETTER_BITS = 3
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
ROLES = {"u": "user", "a": "assistant"}
# The roles that may follow the role written last; the conversation may end at its start or after an assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")


def _edit(letter: str, cost: int, rest: int | None, width: int) -> int | None:
    """The weight of one edit followed by the path ``rest``, whose letters move one place down."""
    if rest is None:
        return None
    paid, letters = rest >> width, rest & ((1 << width) - 1)
    return (paid + cost) << width | (LETTERS.index(letter) + 1) << (width - LETTER_BITS) | letters >> LETTER_BITS


def _least(weights: list[int | None]) -> int | None:
    return min((w for w in weights if w is not None), default=None)


@lru_cache(maxsize=100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair.

    A turn is given as its role's initial (``s``, ``u``, ``a``, or ``-`` for any
    other role), in upper case (``=``) if it is truncated, or as ``x`` if it must go.
    """
    # At most two turns can usefully be inserted before a turn and at the end.
    width = LETTER_BITS * (3 * len(turns) + 2)

    def with_inserts(best: dict[str, int | None]) -> dict[str, int | None]:
        found = best
        for _ in range(2):
            found = {last: _least([best[last], *[_edit("I", INSERT, found[role], width) for role in FOLLOWS[last] if role in ROLES]])
                     for last in FOLLOWS}
        return found

    best = with_inserts({last: 0 if last in ENDS else None for last in FOLLOWS})
    for turn in reversed(turns):
        role = {"=": "-"}.get(turn, turn.lower())
        extra = TRUNCATED if turn in "SUA=" else 0
        step = {}
        for last, allowed in FOLLOWS.items():
            edits = [_edit("D", DELETE, best[last], width)]
            if turn != "x":
                edits += [_edit("K", extra, best[role], width)] if role in allowed else []
                edits += [_edit("R", REROLE + extra, best[new], width) for new in allowed if new in ROLES]
            step[last] = _least(edits)
        best = with_inserts(step)
    weight = best[""]
    digits = f"{weight & ((1 << width) - 1):0{width // LETTER_BITS}o}"  # octal: one digit a letter
    return weight >> width, "".join(LETTERS[int(d) - 1] for d in digits.rstrip("0"))


def _known(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(" "))


def _ordered(rows: DataFrame, *first: str) -> DataFrame:
    """Whole conversations in a partition, one after the other, their turns in order."""
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.col("turn").asc_nulls_first(), "role", "start", "digest")


def _turns(conversations: DataFrame) -> DataFrame:
    rows = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), _known("role").alias("role"),
                                _known("text").alias("text"))
    return rows.select("*", F.substring("text", 1, 32).alias("start"),
                       F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("digest"))


def repair_plans(conversations: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, turn, role, text): its faults and its cheapest repair.

    ``gaps`` counts the numbers missing between the least and the greatest
    ``turn``.  A turn's first fault counts: ``blank``, ``duplicate`` (role and
    text occurred before) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` spells the edits in order and ``cost`` is their price.
    """
    end = F.right(F.rtrim(F.col("text"), F.lit(SPACES)), F.lit(1))
    initial = F.substring("role", 1, 1)
    rows = _turns(conversations).select(
        "conv_id", "turn", "role", "start", "digest",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated").alias("fault"))
    key = rows.schema["conv_id"].dataType.simpleString()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = Report()
        for batch in batches:
            done = []
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault", "digest")]
            for conv_id, turn, initial, fault, digest in zip(*columns, strict=True):
                if report.turns and conv_id != report.conv_id:
                    done.append(report.row())
                    report = Report()
                report.add(conv_id, turn, initial, fault, digest)
            yield _batch(done, batch.schema.field("conv_id").type)
            conv_type = batch.schema.field("conv_id").type
        if report.turns:
            yield _batch([report.row()], conv_type)

    return _ordered(rows).mapInArrow(plan, f"conv_id {key}, gaps bigint, blank bigint, duplicate bigint, "
                                           "truncated bigint, illegal bigint, cost bigint, audit string")


class Report:
    """What is known of one conversation while its turns are read."""

    def __init__(self):
        self.conv_id, self.turns, self.roles = None, [], []
        self.seen, self.numbers = set(), set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, conv_id, turn: int | None, initial: str, fault: str | None, digest: bytes) -> None:
        self.conv_id = conv_id
        if fault != "blank" and digest in self.seen:
            fault = "duplicate"
        self.seen.add(digest)
        if turn is not None:
            self.numbers.add(turn)
        if fault:
            self.faults[fault] += 1
        self.roles.append(initial)
        self.turns.append("x" if fault in ("blank", "duplicate") else
                          {"-": "="}.get(initial, initial.upper()) if fault else initial)

    def row(self) -> tuple:
        gaps = max(self.numbers) - min(self.numbers) + 1 - len(self.numbers) if self.numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(self.roles, self.roles[1:]))
        return self.conv_id, gaps, *self.faults.values(), illegal, *cheapest_edits("".join(self.turns))


def _batch(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    types = [conv_type, *[pa.int64()] * 6, pa.string()]
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names=names)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, position (from 1), role and text.

    ``plans`` is the result of :func:`repair_plans` for the same rows.  Whole
    conversations lie in one partition each, their turns in order.
    """
    rows = _turns(conversations)
    both = rows.withColumn("audit", F.lit(None).cast("string")).unionByName(
        plans.select("conv_id", "audit"), allowMissingColumns=True)
    key = rows.schema["conv_id"].dataType.simpleString()

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, place, written, last = "", 0, 0, ""
        for batch in batches:
            out = []

            def write(conv_id, role: str, text: str) -> None:
                nonlocal written, last
                written, last = written + 1, role[:1]
                out.append((conv_id, written, role, text))

            def insert(conv_id) -> None:
                nonlocal place
                while letters[place:place + 1] == "I":
                    write(conv_id, ROLES["a" if last == "u" else "u"], "")
                    place += 1

            for conv_id, audit, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")], strict=True):
                if audit is not None:
                    letters, place, written, last = audit, 0, 0, ""
                else:
                    letter, place = letters[place], place + 1
                    if letter != "D":
                        write(conv_id, role if letter == "K" else ROLES["a" if last == "u" else "u"], text)
                insert(conv_id)
            columns = list(zip(*out, strict=True)) or [[]] * 4
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             names=["conv_id", "position", "role", "text"])

    # The plan of a conversation comes before its turns.
    return (_ordered(both.withColumn("is_turn", F.col("audit").isNull()), "is_turn")
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(edit, f"conv_id {key}, position bigint, role string, text string"))
