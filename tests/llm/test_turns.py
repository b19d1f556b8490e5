"""Conversation repair against trying all edits, on chat turns made up here."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from ledgerlake.llm import turns

MOVES = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def made_up_turns(conversations=60):
    random.seed(12)
    rows = []
    for number in range(conversations):
        for turn in range(random.choice([0, 1, 3, 8, 15])):
            role = random.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"])
            text = random.choice([f"Made-up line {random.randrange(9)}.", "So?", "cut off", "", " \t\n", None])
            rows += [(number, random.choice([turn, turn, turn + 2, None]), role, text)] * random.choice([1, 1, 1, 2])
    return rows + [(None, 1, "user", "No id."), (None, 2, "assistant", "None at all.")]


def try_all_edits(rows):
    """Least cost, edits and lines to each place and role, improved until nothing changes."""
    best = {(0, ""): (0, "", ())}
    changed = True
    while changed:
        changed = False
        for (place, last), (cost, letters, lines) in list(best.items()):
            steps = [(place, after, 5, "I", (f"{NAMES[after]}:",)) for after in MOVES[last] if after in NAMES]
            if place < len(rows):
                _, role, text, fault = rows[place]
                steps.append((place + 1, last, 2, "D", ()))
                if fault not in ("blank", "duplicate"):
                    more = 5 * (fault == "truncated")
                    steps += [(place + 1, after, 1 + more, "R", (f"{NAMES[after]}:{text}",)) for after in MOVES[last] if after in NAMES]
                    steps += [(place + 1, role[:1], more, "K", (f"{role}:{text}",))] if role[:1] in MOVES[last] else []
            for place_, after, price, letter, line in steps:
                new = cost + price, letters + letter, lines + line
                if (place_, after) not in best or new[:2] < best[place_, after][:2]:
                    best[place_, after] = new
                    changed = True
    return min(best[len(rows), last] for last in ("", "a") if (len(rows), last) in best)


def expected(rows):
    order = lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or 0, row[2] or " " if row[2] != "" else "", row[3] or " " if row[3] != "" else "")
    for number, own in groupby(sorted(rows, key=order), key=lambda row: row[0]):
        seen, marked = set(), []
        for _, turn, role, text in own:
            role, text = " " if role is None else role, " " if text is None else text
            fault = "blank" if not text.split() else "duplicate" if (role, text) in seen else None if text.strip()[-1] in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((turn, role, text, fault))
        known = [row[0] for row in marked if row[0] is not None]
        cost, letters, lines = try_all_edits(marked)
        faults = [row[3] for row in marked]
        yield (
            number, max(known) - min(known) + 1 - len(set(known)) if known else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:])),
            cost, letters, sha256("\n".join(lines).encode()).hexdigest(),
        )


@pytest.mark.parametrize("block_rows", [1000, 7, 2])
def test_repair_matches_trying_all_edits(spark, block_rows):
    rows = made_up_turns()
    table = spark.createDataFrame(rows, "id long, turn long, role string, text string").selectExpr("*", "'x' as block", "1 as position")
    got = turns.repaired(table, block_rows).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected(rows)))


def test_no_turns(spark):
    assert turns.repaired(spark.createDataFrame([], "id long, turn long, role string, text string")).count() == 0
