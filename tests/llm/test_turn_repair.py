"""Conversation repair against a plain search, on turns made up for the tests."""

import hashlib
import random
from itertools import groupby

import pytest

from forecourt.llm.turn_repair import digests, repair

SPACES = " \t\n\x0b\x0c\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def made_up_turns():
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "narrator", None, ""], ["Hi.", "Why?", "No", "Yes! \n", " ", None, "", "Well.", "So ", "One.", "Two."]
    turns = []
    for conversation, length in enumerate([1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 8, 8, 12, 20, 33, 90]):
        for turn in range(length):
            role = rng.choice(roles) if rng.random() < 0.5 else ("user", "assistant")[turn % 2]
            text = rng.choice(texts) if rng.random() < 0.5 else f"Turn {turn}."
            turns += [(conversation, None if rng.random() < 0.1 else turn + turn // 5, role, text)] * rng.choice([1, 1, 1, 1, 2, 3])
    return turns + [(None, 0, "user", "Nobody's.")]


def cheapest(faults, initials):
    """Least (cost, audit) by trying every edit of every turn, with the roles and turns that are left."""
    best = {("", ""): (0, "", ())}  # of what follows; filled from the end
    after = {state: (0, "", ()) for state in ("", "a")}
    after["u"], after["s"] = (5, "I", ((None, "a"),)), (10, "II", ((None, "u"), (None, "a")))
    for i in reversed(range(len(faults))):
        now = {}
        for _ in range(3):
            for state in FOLLOWS:
                new = "a" if state == "u" else "u"
                extra = 5 * (faults[i] == "truncated")
                options = [(2, "D", None, after[state])]
                if faults[i] in (None, "truncated"):
                    options += [(extra, "K", (i, initials[i]), after.get(initials[i]))] * (initials[i] != "" and initials[i] in FOLLOWS[state])
                    options += [(1 + extra, "R", (i, new), after[new])]
                if new in now:
                    options += [(5, "I", (None, new), now[new])]
                now[state] = min((cost + rest[0], letter + rest[1], ((turn,) if turn else ()) + rest[2]) for cost, letter, turn, rest in options)
        after = now
    return after[""] if faults else best["", ""]


def expected(turns):
    order = lambda t: [(x is not None, x or type(x)()) if x is not None else (False,) for x in t]
    found = {}
    for conversation, rows in groupby(sorted(turns, key=order), key=lambda t: t[0]):
        rows, seen, faults = list(rows), set(), []
        for _, _, role, text in rows:
            blank, again = not (text or "").strip(SPACES), (role, text) in seen
            seen.add((role, text))
            faults.append("blank" if blank else "duplicate" if again else "truncated" if text.rstrip(SPACES)[-1] not in ".!?" else None)
        initials = [(r[2] or "")[:1] for r in rows]
        numbers = {r[1] for r in rows} - {None}
        cost, audit, left = cheapest(faults, initials)
        names = {"u": "user", "a": "assistant"}
        lines = [f"{rows[i][2] if i is not None and initials[i] == role else names[role]}:{rows[i][3] if i is not None else ''}" for i, role in left]
        found[conversation] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                               sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
                               hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    return found


@pytest.mark.parametrize("span", [3, 20, 4096])
def test_repairs(spark, span):
    turns = made_up_turns()
    columns = "conv_id bigint, turn bigint, role string, text string"
    result = repair(spark.createDataFrame([(*t, "clash") for t in turns], f"{columns}, place string"), span)
    hashes = {r.conv_id: r.sha256 for r in digests(result.turns).collect()}
    found = {r.conv_id: (*r[1:], hashes.get(r.conv_id)) for r in result.conversations.collect()}
    wanted = expected(turns)
    assert len(found) == len(wanted)
    for conversation, row in wanted.items():
        assert found[conversation] == row, conversation


def test_no_turns(spark):
    result = repair(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert result.conversations.collect() == result.turns.collect() == digests(result.turns).collect() == []
