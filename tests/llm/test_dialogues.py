"""Repair of conversations: the search against all ways of editing, and whole tables against plain Python."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.llm import dialogues

EMPTY = hashlib.sha256(b"").hexdigest()


def best_by_relaxation(roles: str, faults: str) -> tuple[int, str]:
    """Try every edit from every place and state until nothing gets cheaper."""
    best, changed = {(0, ""): (0, "")}, True
    while changed:
        changed = False
        for (at, end), (cost, audit) in list(best.items()):
            due = "a" if end == "u" else "u"
            steps = [(at, due, 3, "I")]
            if at < len(roles):
                steps.append((at + 1, end, 4, "D"))
                if faults[at] not in "bd":
                    extra = 3 * (faults[at] == "t")
                    steps.append((at + 1, due, 3 + extra, "R"))
                    if roles[at] == due or (roles[at] == "s" and end == ""):
                        steps.append((at + 1, roles[at], extra, "K"))
            for place, then, price, letter in steps:
                way = (cost + price, audit + letter)
                if way < best.get((place, then), (10**9, "")):
                    best[place, then], changed = way, True
    return min(best[len(roles), end] for end in ("", "a") if (len(roles), end) in best)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suax"), st.sampled_from("..tbd")), max_size=20))
def test_search_finds_the_cheapest_and_first_edits(turns):
    roles, faults = "".join(x[0] for x in turns), "".join(x[1] for x in turns)
    assert dialogues.cheapest_edits(roles, faults) == best_by_relaxation(roles, faults)


def test_long_conversations_are_searched_in_linear_time():
    cost, audit = dialogues.cheapest_edits("uua" * 20_000, "." * 60_000)
    assert cost == 3 * 20_000 and len(audit.replace("I", "")) == 60_000


# Chat turns made up for these tests.
TURNS = [
    (1, 0, "user", "How far is it?"), (1, 1, "assistant", "Ten miles."),
    (2, 0, "system", "Be brief."), (2, 1, "user", "Hello!"), (2, 2, "user", "Anyone there?"), (2, 5, "assistant", "Yes."),
    (3, 0, "user", " \t"), (3, 0, "user", None), (3, None, None, "Odd one."),
    (4, 3, "user", "Again."), (4, 3, "user", "Again."), (4, 4, "assistant", "cut off"),
    (None, 0, "user", "Nameless."),
]


@pytest.fixture(scope="module")
def repaired(spark):
    turns = spark.createDataFrame([(*x, 0) for x in TURNS], "conv_id long, turn long, role string, text string, place int")
    listed = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,), (9,)], "conv_id long")
    return {row["conv_id"]: row.asDict() for row in dialogues.repair_report(turns, listed).collect()}


def sha(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def facts(row: dict) -> tuple:
    return tuple(row[x] for x in (*dialogues.COUNTS, "audit", "repaired_sha256"))


def test_sound_conversation_stays(repaired):
    assert facts(repaired[1]) == (0, 0, 0, 0, 0, 0, "KK", sha("user:How far is it?", "assistant:Ten miles."))


def test_missing_answer_is_inserted(repaired):
    lines = ("system:Be brief.", "user:Hello!", "assistant:", "user:Anyone there?", "assistant:Yes.")
    assert facts(repaired[2]) == (2, 0, 0, 0, 1, 3, "KKIKK", sha(*lines))


def test_blank_turns_go_and_null_turns_come_first(repaired):
    # The null role counts as a space: the turn becomes the user's (3) and needs an answer (3), or goes (4).
    assert facts(repaired[3]) == (0, 2, 0, 0, 2, 12, "DDD", EMPTY)


def test_repeated_turn_goes_and_cut_text_costs(repaired):
    assert facts(repaired[4]) == (0, 0, 1, 1, 1, 7, "KDK", sha("user:Again.", "assistant:cut off"))


def test_null_id_is_a_conversation(repaired):
    assert facts(repaired[None]) == (0, 0, 0, 0, 0, 3, "KI", sha("user:Nameless.", "assistant:"))


def test_conversation_without_turns(repaired):
    assert facts(repaired[9]) == (0, 0, 0, 0, 0, 0, "", EMPTY)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert dialogues.repair_report(turns, turns).count() == 0
