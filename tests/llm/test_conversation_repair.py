"""Repair of conversation structure against all possible edits of small conversations."""

import re
from itertools import product

import pytest

from dugout.llm.conversation_repair import DELETE, INSERT, REROLE, TRUNCATED, cheapest_edits, repair_plans, repaired_turns

SCHEMA = "turn bigint, text string, conv_id bigint, role string, audit int, is_turn string"
WHOLE = re.compile(r"(s?(ua)+)?")


def all_repairs(turns):
    """(cost, letters) of every way to a whole conversation with up to two inserted turns in a place."""
    def edits(turn):
        extra = TRUNCATED if turn in "SUA=" else 0
        yield DELETE, "D", ""
        if turn != "x":
            yield extra, "K", turn.lower().replace("=", "-")
            yield from ((REROLE + extra, "R", role) for role in "ua")

    inserts = [(INSERT * n, "I" * n, "".join(roles)) for n in range(3) for roles in product("ua", repeat=n)]
    paths = [inserts]
    for turn in turns:
        paths += [list(edits(turn)), inserts]
    for path in product(*paths):
        cost, letters, roles = (sum(p[0] for p in path), *("".join(p[i] for p in path) for i in (1, 2)))
        if WHOLE.fullmatch(roles):
            yield cost, letters


@pytest.mark.parametrize("length", range(3))
def test_edits_are_the_cheapest_and_then_the_first(length):
    for turns in map("".join, product("suaSU=-x", repeat=length)):
        assert cheapest_edits(turns) == min(all_repairs(turns)), turns


def test_long_conversations_keep_what_they_can():
    assert cheapest_edits("s" + "ua" * 3000) == (0, "K" * 6001)
    assert cheapest_edits("ua" * 700 + "x" + "ua" * 700) == (2, "K" * 1400 + "D" + "K" * 1400)


def test_faults_and_repaired_turns(spark):
    # Made-up chat turns: a gap, a repeated turn, a blank one, a cut one, nulls, a clashing column.
    rows = [(0, "Be kind.", 1, "system"), (1, "Hello?", 1, "user"), (1, "Hello?", 1, "user"), (3, "Hi!", 1, "assistant"),
            (4, " \t", 1, "user"), (5, "And then", 1, "user"), (6, "Done.  ", 1, "user"), (7, "Fine.", 1, "assistant"),
            (None, None, 2, "user"), (2, "Alone.", 2, None), (1, "One.", 3, "user"), (2, "Two.", 3, "tool")]
    conversations = spark.createDataFrame([(*r, 7, "x") for r in rows], SCHEMA)
    plans = repair_plans(conversations)
    found = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (1, 1, 1, 1, 3, 6, "KKDKDDKK"), 2: (0, 1, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 0, 1, 1, "KR")}
    turns = sorted(map(tuple, repaired_turns(conversations, plans).collect()))
    assert turns == [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hi!"),
                     (1, 4, "user", "Done.  "), (1, 5, "assistant", "Fine."), (3, 1, "user", "One."), (3, 2, "assistant", "Two.")]


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_plans(none).count() == 0
    assert repaired_turns(none, repair_plans(none)).count() == 0
