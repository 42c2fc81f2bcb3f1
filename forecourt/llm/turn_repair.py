"""Repair of conversations whose turns are damaged, with the cheapest edits.

A conversation is right if its roles are user and assistant in turn, after an optional system turn, or if it is empty.
The edits of a turn and what they lead to form a lattice: one layer per turn, and in it one node per state that the turns
so far may have left. An auction finds the shortest path through it: a path grows from its start along the arc that looks cheapest by the
nodes' prices; where it can't grow, its last node's price rises and the path shrinks. At the end, the tight arcs (those whose cost
is the difference of their ends' prices) hold all the cheapest repairs.

A long conversation is cut into spans. What each span costs between any two states is found in parallel, then
only these few numbers of each span are put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common import staged

WINDOW = 16
NEVER = 2**40

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: What it costs to end in each state, and the turns inserted for it.
ENDING = (0, 10, 5, 0)
ENDING_EDITS = ("", "II", "I", "")

# Faults of a turn.
SOUND, TRUNCATED, USELESS = range(3)


class Edit(NamedTuple):
    """``moves`` is 1 if the edit deals with the turn and 0 if it inserts one before it."""

    letter: str
    cost: int
    moves: int
    state: int


def _edits(code: int, state: int) -> list[Edit]:
    """What may be done at a turn with this code (its fault times 4, plus the state its role leads to or 0), in the order of the letters."""
    fault, role = divmod(code, 4)
    following = ASSISTANT if state == USER else USER
    allowed = role == following or (role == SYSTEM and state == START)
    edits = [Edit("D", 2, 1, state), Edit("I", 5, 0, following)]
    if fault != USELESS:
        edits += [Edit("K", 5 * fault, 1, role)] * allowed + [Edit("R", 5 * fault + 1, 1, following)]
    return edits


EDITS = [[_edits(code, state) for state in STATES] for code in range(12)]


def auction(codes: list[int], prices: list[list[int]], begin: int, end: int, start: int) -> None:
    """Raise the prices of layers ``begin`` to ``end - 1`` until that of ``start`` in layer ``begin`` is its distance.

    The prices of layer ``end`` are distances already. No price may exceed an arc's cost plus the price it leads to.
    """
    path = [(begin, start)]
    while path[-1][0] < end:
        layer, state = path[-1]
        cost, edit = min(((e.cost + prices[layer + e.moves][e.state], e) for e in EDITS[codes[layer]][state]), key=lambda found: found[0])
        if prices[layer][state] < cost:
            prices[layer][state] = cost
            if len(path) > 1:
                path.pop()
        else:
            path.append((layer + edit.moves, edit.state))


def converge(codes: list[int], after: list[int], starts: tuple[int, ...] = STATES) -> list[list[int]]:
    """Prices of all nodes, given the distances ``after`` the last turn; those of ``starts`` in layer 0 are distances.

    A few turns at a time are dealt with from the end, so that paths stay short.
    """
    prices = [[0] * 4 for _ in codes] + [list(after)]
    for end in range(len(codes), 0, -WINDOW):
        begin = max(end - WINDOW, 0)
        for layer in range(begin, end):
            prices[layer] = [min(prices[end])] * 4
        for start in starts if begin == 0 else STATES:
            auction(codes, prices, begin, end, start)
    return prices


def trace(codes: list[int], prices: list[list[int]], state: int) -> tuple[list[str], int]:
    """Along tight arcs from ``state``, the edits of each turn whose letters come first in the alphabet, and the last state."""

    def tight(layer: int, state: int) -> list[Edit]:
        return [e for e in EDITS[codes[layer]][state] if prices[layer][state] == e.cost + prices[layer + e.moves][e.state]]

    edits = []
    for begin in range(len(codes) % WINDOW - WINDOW if len(codes) % WINDOW else 0, len(codes), WINDOW):
        end, begin = begin + WINDOW, max(begin, 0)
        # Prices of nodes off the path may be too low; their tight arcs can lead nowhere.
        leads = {(end, s) for s in STATES}
        for layer in range(end - 1, begin - 1, -1):
            for _ in range(3):
                leads |= {(layer, s) for s in STATES if any((layer + e.moves, e.state) in leads for e in tight(layer, s))}
        for layer in range(begin, end):
            letters = ""
            while letters[-1:] in ("", "I"):
                edit = next(e for e in tight(layer, state) if (layer + e.moves, e.state) in leads)
                letters, state = letters + edit.letter, edit.state
            edits.append(letters)
    return edits, state


def crossing(codes: list[int]) -> list[int]:
    """What the turns cost from each state before them to each state after them, as four rows of four."""
    delete = 2 * len(codes)
    system = min((5 * (c // 4) - 2 for c in codes if c % 4 == SYSTEM and c // 4 != USELESS), default=NEVER)
    columns = [[delete, NEVER, NEVER, NEVER], [delete + system, delete, NEVER, NEVER]]
    columns += [converge(codes, [NEVER if s != last else 0 for s in STATES])[0] for last in (USER, ASSISTANT)]
    return [min(columns[last][first], NEVER) for first in STATES for last in STATES]


_CODES = "array<struct<place: bigint, code: int, copies: bigint>>"


def _crossing(rows: pa.Array) -> pa.Array:
    return pa.array([crossing([r["code"] for r in span]) for span in rows.to_pylist()], pa.list_(pa.int64()))


def _exits(rows: pa.Array, after: pa.Array) -> pa.Array:
    found = []
    for span, end in zip(rows.to_pylist(), after.to_pylist()):
        codes = [r["code"] for r in span]
        prices = converge(codes, end)
        found.append([trace(codes, prices, start)[1] for start in STATES])
    return pa.array(found, pa.list_(pa.int32()))


_REPAIR = "struct<audit: string, cost: bigint, turns: array<struct<place: bigint, step: int, role: string, inserted: boolean>>>"


def _repair(rows: pa.Array, after: pa.Array, entry: pa.Array, is_last: pa.Array) -> pa.Array:
    """The edits of a span: its audit, their cost, and the turns that are left, with a role where it is a new one."""
    found = []
    for span, end, state, last in zip(rows.to_pylist(), after.to_pylist(), entry.to_pylist(), is_last.to_pylist()):
        codes = [r["code"] for r in span]
        edits, final = trace(codes, converge(codes, end, (state,)), state)
        audit, cost, turns = [], 0, []

        def apply(letters: str, place: int, code: int) -> None:
            nonlocal state, cost
            for step, letter in enumerate(letters, start=len(turns)):
                edit = next(e for e in EDITS[code][state] if e.letter == letter)
                cost, state = cost + edit.cost, edit.state
                if letter != "D":
                    turns.append((place, step, None if letter == "K" else ROLE[state], letter == "I"))

        for letters, row in zip(edits, span):
            apply(letters, row["place"], row["code"])
            # All copies of a turn but one have to go.
            audit.append(letters + "D" * (row["copies"] - 1))
            cost += 2 * (row["copies"] - 1)
        if last:
            audit.append(ENDING_EDITS[final])
            apply(ENDING_EDITS[final], span[-1]["place"], 0)
        found.append({"audit": "".join(audit), "cost": cost, "turns": [dict(zip(("place", "step", "role", "inserted"), t)) for t in turns]})
    turn = pa.struct([("place", pa.int64()), ("step", pa.int32()), ("role", pa.string()), ("inserted", pa.bool_())])
    return pa.array(found, pa.struct([("audit", pa.string()), ("cost", pa.int64()), ("turns", pa.list_(turn))]))


def _prices_after(spans: pa.Table) -> pa.Table:
    """The distance from each state after a span to the end, from what the later spans of the conversation cost."""
    spans = spans.sort_by([("span", "descending")])
    after, found = list(ENDING), []
    for costs in spans["costs"].to_pylist():
        found.append(after)
        after = [min(costs[4 * first + last] + after[last] for last in STATES) for first in STATES]
    return spans.select(["span"]).append_column("after", pa.array(found, pa.list_(pa.int64())))


def _entries(spans: pa.Table) -> pa.Table:
    """The state before each span, from where the cheapest repairs of the earlier ones lead."""
    spans = spans.sort_by("span")
    state, found = START, []
    for exits in spans["exits"].to_pylist():
        found.append(state)
        state = exits[state]
    return spans.select(["span"]).append_column("entry", pa.array(found, pa.int32()))


def place_turns(turns: DataFrame) -> DataFrame:
    """The different turns of all conversations, stored: ``conv_id, turn, role, text, copies, place``.

    ``place`` is a number of the turn's own and grows with the order in a conversation, which is by turn, then role, then text, nulls first.
    """
    keys = ["conv_id", "turn", "role", "text"]
    rows = turns.groupBy(*keys).agg(F.count("*").alias("copies"))
    return staged(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "turns")


def turn_faults(placed: DataFrame) -> DataFrame:
    """``conv_id, turn, role, copies, place, fault`` of placed turns, stored.

    ``fault`` is blank, duplicate (an earlier turn has the same role and text), truncated (the last character that is not
    white space ends no sentence) or null, whichever comes first.
    """
    blank = F.col("text").isNull() | ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    rows = placed.select("conv_id", "turn", "role", "copies", "place", F.md5("text").alias("digest"), blank.alias("blank"),
                         (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    repeated = (rows.where("not blank").groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"))
                .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("role").eqNullSafe(F.col("r")) & F.col("digest").eqNullSafe(F.col("d"))
    fault = F.when(F.col("blank"), "blank").when(F.struct("turn") > F.col("first"), "duplicate").when(F.col("truncated"), "truncated")
    return staged(rows.join(repeated, same, "left").select("conv_id", "turn", "role", "copies", "place", fault.alias("fault")), "faults")


class Repair(NamedTuple):
    """``conversations``: one row each, with its faults and edits. ``turns``: what is left, in the order of ``place, step``."""

    conversations: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, span: int = 4096) -> Repair:
    """The cheapest repair of every conversation of ``turns`` (``conv_id, turn, role, text``).

    Roles go by their first letter. Keeping a turn costs 0, another role 1, deleting it 2, inserting an empty turn 5, and 5 more for a truncated turn
    that stays. Blank and repeated turns have to go (see :func:`turn_faults`). ``audit`` has the first letters of keep, rerole, delete and
    insert in order; of equally cheap repairs the one whose audit sorts first is taken.

    ``conversations`` has ``conv_id, gaps`` (missing numbers between the first and the last turn), ``blank, duplicate, truncated, illegal`` (neighbours
    whose roles may not follow each other), ``cost, audit``. Turns without an id form one conversation. A null role is no known one. At most ``span`` different turns are dealt with as one piece.
    """
    placed = place_turns(turns.select("conv_id", "turn", "role", "text"))
    judged = turn_faults(placed)
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    fault = F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNotNull(), USELESS).otherwise(SOUND)
    # A span is named by its first place.
    spans = staged(judged.groupBy("conv_id", F.floor(F.col("place") / span).alias("part")).agg(
        F.min("place").alias("span"), F.sort_array(F.collect_list(F.struct("place", (4 * fault + role).cast("int").alias("code"), "copies"))).cast(_CODES).alias("rows")), "spans")

    # Conversations of several spans: first what each span costs, then the prices after it, then the state before it.
    ends = spans.groupBy(F.col("conv_id").alias("id")).agg(F.min("span").alias("first"), F.max("span").alias("last"))
    spans = spans.join(ends, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id", "part")
    long = spans.where("first < last")
    after = staged(long.select("conv_id", "span", F.arrow_udf(_crossing, "array<bigint>")("rows").alias("costs")).groupBy("conv_id").applyInArrow(
        _prices_after, "span bigint, after array<bigint>"), "spans")
    entries = staged(long.join(after, "span").select("conv_id", "span", F.arrow_udf(_exits, "array<int>")("rows", "after").alias("exits")).groupBy("conv_id").applyInArrow(
        _entries, "span bigint, entry int"), "spans")
    ending = F.array(*map(F.lit, ENDING)).cast("array<bigint>")
    edited = staged(spans.join(after, "span", "left").join(entries, "span", "left").select(
        "conv_id", "span", "rows", F.arrow_udf(_repair, _REPAIR)("rows", F.coalesce("after", ending), F.coalesce("entry", F.lit(START)), F.col("span") == F.col("last")).alias("r"))
        .select("conv_id", "span", "rows", "r.*"), "edits")

    roles = F.transform("rows", lambda r: r["code"] % 4)
    pairs = F.zip_with(F.slice(roles, 1, F.size("rows") - 1), F.slice(roles, 2, F.size("rows")), _illegal)
    inside = F.aggregate(pairs, F.lit(0).cast("bigint"), lambda n, bad: n + bad.cast("bigint"))
    # Two copies of a turn never may follow each other.
    copies = F.aggregate("rows", F.lit(0).cast("bigint"), lambda n, r: n + r["copies"] - 1)
    parts = edited.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("span", "audit", F.get(roles, F.lit(0)).alias("opens"), F.get(roles, F.size("rows") - 1).alias("closes")))).alias("parts"),
        F.sum("cost").alias("cost"), F.sum(inside + copies).alias("inside"))
    borders = F.zip_with(F.slice("parts", 1, F.size("parts") - 1), F.slice("parts", 2, F.size("parts")), lambda a, b: _illegal(a["closes"], b["opens"]))
    audits = parts.select(F.col("conv_id").alias("id"), "cost", F.array_join(F.col("parts.audit"), "").alias("audit"),
                          (F.col("inside") + F.size(F.filter(borders, lambda bad: bad))).alias("illegal"))
    of = lambda fault: F.coalesce(F.sum(F.when(F.col("fault") == fault, F.col("copies"))), F.lit(0)).alias(fault)
    again = F.sum(F.when(F.col("fault").isNull() | (F.col("fault") != "blank"), F.col("copies") - 1).otherwise(0))
    first = F.count_if(F.col("fault") == "duplicate")
    faults = judged.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        of("blank"), (first + again).alias("duplicate"), F.count_if(F.col("fault") == "truncated").alias("truncated"))
    conversations = faults.join(audits, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    left = edited.select("conv_id", F.explode("turns").alias("t")).select("conv_id", "t.*")
    texts = placed.select(F.col("place").alias("at"), F.col("role").alias("old"), "text")
    kept = left.where("not inserted").join(texts, F.col("place") == F.col("at")).select(
        "conv_id", "place", "step", F.coalesce("role", "old").alias("role"), "text")
    return Repair(conversations, kept.union(left.where("inserted").select("conv_id", "place", "step", "role", F.lit(""))))


def _illegal(a: Column, b: Column) -> Column:
    """Whether a turn of role ``b`` may not follow one of role ``a``."""
    return ~(((b == USER) & a.isin(SYSTEM, ASSISTANT)) | ((b == ASSISTANT) & (a == USER)))


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's lines ``role:text``, in the order of ``place, step``.

    The hash has to see a conversation in order, so its turns pass through one task as a stream; none is held there.
    """
    kind = dict(turns.dtypes)["conv_id"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if running is None or conversation != current:
                    done += [] if running is None else [(current, running.hexdigest())]
                    current, running = conversation, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
            yield result(batch, done)
        if running is not None:
            yield result(batch, [(current, running.hexdigest())])

    def result(batch: pa.RecordBatch, done: list) -> pa.RecordBatch:
        return pa.record_batch([pa.array([d[0] for d in done], batch["conv_id"].type), pa.array([d[1] for d in done], pa.string())], names=["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    return ordered.select("conv_id", F.concat_ws(":", "role", "text").alias("line")).mapInArrow(hashed, f"conv_id {kind}, sha256 string")
