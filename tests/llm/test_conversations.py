"""Transcript repair against a search over all edits. The chat turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from smogcast.llm import conversations
from smogcast.llm.conversations import block_edits, conversation_report, crossings, last_state, repair_conversations, turn_leg

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """Least cost and first edits of it, by trying edits in order of cost; at most two turns are added."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, i, state = heapq.heappop(heap)
        if i == len(turns) and state in ("", "a"):
            return cost, edits
        if (edits, i, state) in seen:
            continue
        seen.add((edits, i, state))
        if edits.count("I") < 2:
            for r in "ua":
                if (state, r) in NEXT:
                    heapq.heappush(heap, (cost + 5, edits + "I", i, r))
        if i < len(turns):
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, state))
            extra = 5 * turns[i].isupper()
            for r in "sua" if turns[i] != "x" else "":
                if (state, r) in NEXT and r == turns[i].lower():
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, r))
                if (state, r) in NEXT and r != "s":
                    heapq.heappush(heap, (cost + 1 + extra, edits + "R", i + 1, r))


def test_edits_are_cheapest_and_first_in_order():
    draw = random.Random(3)
    for _ in range(400):
        turns = "".join(draw.choice("uauauasoxUASO") for _ in range(draw.randint(0, 8)))
        legs = [turn_leg(t) for t in turns]
        edits = block_edits(turns, 0, last_state(legs), True)
        assert (sum(e["cost"] for e in edits), "".join(e["edit"] for e in edits)) == cheapest(turns), turns


def test_turns_are_added_where_that_is_cheapest(monkeypatch):
    monkeypatch.setitem(conversations.COSTS, "D", 50)
    monkeypatch.setitem(conversations.COSTS, "R", 50)
    turn_leg.cache_clear(), block_edits.cache_clear()
    edits = block_edits("suu", 0, last_state([turn_leg(t) for t in "suu"]), True)
    assert "".join(e["edit"] for e in edits) == "KKIKI" and edits[2]["role"] == "assistant"
    turn_leg.cache_clear(), block_edits.cache_clear()


def test_crossings_pass_through_linked_states():
    legs = [turn_leg(t) for t in "suauau" * 50]
    states = [0, *crossings(legs, 0, last_state(legs))]
    assert len(states) == 301 and all((a, b) in leg for a, b, leg in zip(states, states[1:], legs))


TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."),
    (1, 5, "user", " \t"), (1, 6, "user", "cut sho"), (1, None, None, None),
    (2, 1, "user", None), (3, 0, "assistant", "Yes."), (3, 1, "assistant", "No.\n"), (None, 0, "user", "Lost."),
]


@pytest.mark.parametrize("block", [1 << 16, 2])
def test_report_and_repaired_turns(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id int, turn int, role string, text string, cost int")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_report(turns).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == {
        1: (2, 2, 1, 1, 3, 8, "DKKKDDD", digest("system:Be kind.\nuser:Hello?\nassistant:Hi.")),
        2: (0, 1, 0, 0, 0, 2, "D", digest("")),
        3: (0, 0, 0, 0, 1, 1, "RK", digest("user:Yes.\nassistant:No.\n")),
    }
    repaired = repair_conversations(turns).where("conv_id = 3").orderBy("block", "pos").select("edit", "turn", "role", "text").collect()
    assert [tuple(r) for r in repaired] == [("R", 0, "user", "Yes."), ("K", 1, "assistant", "No.\n")]
    assert conversation_report(turns.limit(0)).count() == 0


def test_one_long_transcript_spans_blocks(spark, monkeypatch):
    draw = random.Random(9)
    roles = {"u": "user", "a": "assistant", "s": "system"}
    kinds = [draw.choice("uauauasUA") for _ in range(3000)]
    rows = [(1, i, roles[k.lower()], f"turn {i}" + "." * k.islower()) for i, k in enumerate(kinds)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = conversation_report(turns).first()
    monkeypatch.setattr(conversations, "BLOCK", 100)
    assert conversation_report(turns).first() == whole
