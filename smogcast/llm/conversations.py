"""Repair of chat transcripts whose turns are damaged or out of order.

A transcript is well formed when its roles read: perhaps a system turn, then user and assistant in turn,
ending with the assistant. The cheapest edits that lead there are found as in the alignment of two
sequences. The turns before a point are summed up by their least cost for each of the four states that the
roles can be in, the turns after it likewise; where both meet in the middle, the cheapest state splits the
task into two halves that are solved alone. So no table over all turns is kept.

Long transcripts are cut into blocks. A block is summed up by its costs between any two states, so the
states at the borders are chosen from the blocks' sums alone, and then every block is repaired by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogcast.llm.common import stored

# Roles so far: none, the system turn, a user turn, an assistant turn.
STATES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLES = {2: "user", 3: "assistant"}
# Keep, Rerole, Delete, Insert; a turn whose text is cut short costs more unless it is deleted.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED = 5
BLOCK = 1 << 16
BLANKS = " \t\n\x0b\x0c\r"

# Of a turn or a block: between two states the least cost, and what orders equal costs.
Leg = dict[tuple[int, int], tuple[int, object]]


@lru_cache(maxsize=None)
def turn_leg(turn: str) -> Leg:
    """Least cost of one turn with its edits: ``I`` for each turn put before it, then Keep, Rerole or Delete.

    ``turn`` is the role's initial (``o``: another role), upper case if the text is cut short, or ``x``
    if it has to go. No edits are the beginning of another turn's, so comparing them turn by turn orders
    whole repairs by their letters.
    """
    extra, role = TRUNCATED * turn.isupper(), turn.lower()
    leg: Leg = {}
    for start in STATES:
        state = start
        for inserted in range(3):
            ways = [(state, COSTS["D"], "D")]
            if role != "x":
                ways += [(NEXT[state, r], COSTS["R"] + extra, "R") for r in "ua" if (state, r) in NEXT]
                ways += [(NEXT[state, role], extra, "K")] if (state, role) in NEXT else []
            for end, cost, edit in ways:
                way = (cost + COSTS["I"] * inserted, "I" * inserted + edit)
                leg[start, end] = min(leg.get((start, end), way), way)
            state = 3 if state == 2 else 2
    return leg


def forward(legs: Sequence[Leg], start: int) -> dict[int, tuple[int, int]]:
    """Least cost from ``start`` to each state, and the place of its edits among those of all states."""
    best = {start: (0, 0)}
    for leg in legs:
        ways: dict[int, tuple] = {}
        for (a, b), (cost, edits) in leg.items():
            if a in best:
                way = (best[a][0] + cost, best[a][1], edits)
                if b not in ways or way < ways[b]:
                    ways[b] = way
        place = {edits: i for i, edits in enumerate(sorted(w[1:] for w in ways.values()))}
        best = {b: (w[0], place[w[1:]]) for b, w in ways.items()}
    return best


def backward(legs: Sequence[Leg], end: int) -> dict[int, int]:
    """Least cost from each state to ``end``."""
    best = {end: 0}
    for leg in reversed(legs):
        ways: dict[int, int] = {}
        for (a, b), (cost, _) in leg.items():
            if b in best:
                ways[a] = min(ways.get(a, cost + best[b]), cost + best[b])
        best = ways
    return best


def crossings(legs: Sequence[Leg], start: int, end: int) -> list[int]:
    """The state after each leg on the cheapest way; among equal costs, of the first edits in ASCII order."""
    if len(legs) < 2:
        return [end] * len(legs)
    half = len(legs) // 2
    before, after = forward(legs[:half], start), backward(legs[half:], end)
    middle = min((cost + after[s], place, s) for s, (cost, place) in before.items() if s in after)[2]
    return crossings(legs[:half], start, middle) + crossings(legs[half:], middle, end)


def closing(state: int) -> list[str]:
    """Roles to add after the last turn."""
    return {0: [], 1: ["user", "assistant"], 2: ["assistant"], 3: []}[state]


def last_state(legs: Sequence[Leg]) -> int:
    return min((cost + COSTS["I"] * len(closing(s)), place, s) for s, (cost, place) in forward(legs, 0).items())[2]


@lru_cache(maxsize=4096)
def block_leg(turns: str) -> list[int]:
    """A block's leg as one list: start, end, cost and place of each pair of states."""
    legs = [turn_leg(t) for t in turns]
    return [x for a in STATES for b, (cost, place) in forward(legs, a).items() for x in (a, b, cost, place)]


@lru_cache(maxsize=4096)
def block_edits(turns: str, start: int, end: int, is_last: bool) -> list[dict]:
    """Edits of a block in order: the turn's number in the block, the edit, its role where that is new, and its cost."""
    legs, edits = [turn_leg(t) for t in turns], []

    def add(turn: int, edit: str, role: str | None) -> None:
        cut_short = edit in "KR" and turns[turn].isupper()
        edits.append({"turn": turn, "edit": edit, "role": role, "cost": COSTS[edit] + TRUNCATED * cut_short})

    for i, (leg, state) in enumerate(zip(legs, crossings(legs, start, end))):
        *inserted, edit = leg[start, state][1]
        for _ in inserted:
            start = 3 if start == 2 else 2
            add(i, "I", ROLES[start])
        add(i, edit, ROLES[state] if edit == "R" else None)
        start = state
    for role in closing(start) if is_last else []:
        add(len(turns), "I", role)
    return edits


def _block_legs(turns: pd.Series) -> pd.Series:
    return turns.map(block_leg)


def _borders(blocks: pd.Series) -> pd.Series:
    """From the legs of a transcript's blocks: the state at the start, then after each block."""

    def states(flat) -> list[int]:
        legs = [{(a, b): (cost, place) for a, b, cost, place in zip(*[iter(map(int, leg))] * 4)} for leg in flat]
        return [0, *crossings(legs, 0, last_state(legs))]

    return blocks.map(states)


def _block_edits(turns: pd.Series, start: pd.Series, end: pd.Series, is_last: pd.Series) -> pd.Series:
    return pd.Series([block_edits(*row) for row in zip(turns, start, end, is_last)])


def _in_order(value: str) -> Column:
    """The blocks' values of a transcript, in order."""
    return F.transform(F.array_sort(F.collect_list(F.struct("block", value))), lambda b: b[value])


def placed_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, numbered by ``at``, with their ``fault``: blank, duplicate, truncated or none.

    Ranges of turns are sorted apart, so a transcript may span many tasks.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    placed = stored(ranges.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()), "turns")
    same = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    first = placed.groupBy("conv_id", same).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    end = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("is_first").isNull(), "duplicate")
              .when(~end.isin(".", "!", "?"), "truncated"))
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(fault.isin("blank", "duplicate"), "x").when(fault == "truncated", F.upper(initial)).otherwise(initial)
    coded = placed.join(first, "at", "left").select(
        "conv_id", "turn", "at", fault.alias("fault"), initial.alias("initial"), code.alias("code"), "role", "text")
    return stored(coded, "coded-turns")


def edited_blocks(placed: DataFrame) -> DataFrame:
    """Per transcript and block of up to 65,536 turns: the turns' places, their initials and the edits."""
    rows = placed.groupBy("conv_id", F.expr(f"at div {BLOCK}").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "code", "initial"))).alias("turns"))
    blocks = rows.select("conv_id", "block", F.col("turns.at").alias("places"),
                         F.array_join("turns.code", "").alias("codes"), F.array_join("turns.initial", "").alias("initials"))
    leg_of, states_of = F.pandas_udf(_block_legs, "array<long>"), F.pandas_udf(_borders, "array<int>")
    edits_of = F.pandas_udf(_block_edits, "array<struct<turn: int, edit: string, role: string, cost: int>>")
    legs = blocks.select("conv_id", "block", leg_of("codes").alias("leg"))
    states = legs.groupBy("conv_id").agg(_in_order("leg").alias("legs"), F.sort_array(F.collect_list("block")).alias("blocks"))
    states = states.select("conv_id", "blocks", states_of("legs").alias("states")).select(
        "conv_id", "states", F.size("blocks").alias("n"), F.posexplode("blocks").alias("i", "block"))
    borders = states.select("conv_id", "block", F.get("states", "i").alias("start"), F.get("states", F.col("i") + 1).alias("end"),
                            (F.col("i") == F.col("n") - 1).alias("is_last"))
    joined = blocks.join(borders, ["conv_id", "block"])
    return stored(joined.select("conv_id", "block", "places", "initials", edits_of("codes", "start", "end", "is_last").alias("edits")), "turn-edits")


def repaired_turns(placed: DataFrame, blocks: DataFrame) -> DataFrame:
    """The turns that the edits leave or add: ``conv_id, block, pos`` (their order), ``edit, turn, role, text``."""
    edits = blocks.select("conv_id", "block", "places", F.posexplode("edits").alias("pos", "e")).where("e.edit <> 'D'")
    edits = edits.select("conv_id", "block", "pos", F.col("e.edit").alias("edit"), F.col("e.role").alias("new_role"),
                         F.when(F.col("e.edit") != "I", F.get("places", "e.turn")).alias("at"))
    texts = placed.select("at", "turn", "role", "text")
    return edits.join(texts, "at", "left").select(
        "conv_id", "block", "pos", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Well-formed transcripts from ``turns`` (conv_id, turn, role, text) by the cheapest edits.

    Blank and repeated turns go; a turn may get another role or be deleted, turns may be added, and a turn
    whose text is cut short is costly to keep. Turns are taken by number, missing numbers first, equal ones
    by role and text. A null text is blank, a null role is none of the known ones, and turns without a
    conv_id belong to no transcript and are left out. Other columns are ignored. See ``repaired_turns`` for the result.
    """
    placed = placed_turns(turns)
    return repaired_turns(placed, edited_blocks(placed))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of transcripts whose lines arrive in order; nothing but the running hash is held."""
    current, running, done = None, None, []
    for batch in batches:
        for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
            if running is None or conv_id != current:
                done += [] if running is None else [(current, running.hexdigest())]
                current, running = conv_id, hashlib.sha256()
            else:
                running.update(b"\n")
            running.update(line.as_py().encode())
    done += [] if running is None else [(current, running.hexdigest())]
    if done:
        ids, digests = zip(*done)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])


def conversation_report(turns: DataFrame) -> DataFrame:
    """Per transcript of ``turns``: its faults, what the cheapest repair costs, its edits, and a hash of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other, and
    ``audit`` has the initial of each edit. The hash covers the repaired ``role:text`` lines; being one hash,
    it is the only step that reads a transcript in a single task.
    """
    placed = placed_turns(turns)
    blocks = edited_blocks(placed)
    # Distinct turn numbers are counted in two steps, so one long transcript is reduced before it moves.
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    by_number = placed.groupBy("conv_id", "turn").agg(*faults)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    counts = by_number.groupBy("conv_id").agg(gaps, *(F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")))

    parts = blocks.select("conv_id", "block", "initials", F.array_join("edits.edit", "").alias("edits"), F.aggregate("edits.cost", F.lit(0).cast("long"), lambda total, cost: total + cost).alias("cost"))
    whole = parts.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.array_join(_in_order("initials"), "").alias("initials"), F.array_join(_in_order("edits"), "").alias("audit"))
    lines = repaired_turns(placed, blocks).withColumn("line", F.concat_ws(":", "role", "text"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "block", "pos").select("conv_id", "line")
    digests = ordered.mapInArrow(_digests, "conv_id long, repaired_sha256 string")
    # Lookahead also counts pairs that overlap.
    allowed = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    return (
        counts.join(whole, "conv_id").join(digests, "conv_id", "left")
        .select("conv_id", "gaps", "blank", "duplicate", "truncated", (F.length("initials") - 1 - allowed).cast("long").alias("illegal"),
                "cost", "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
    )
