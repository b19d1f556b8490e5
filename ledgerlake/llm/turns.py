"""Faults in the turns of conversations, and the cheapest edits that restore an alternating structure.

A sound conversation has the role initials ``(s?(ua)+)?``: perhaps a system turn,
then pairs of user and assistant turns. Turns can be kept, get the other role, be
deleted or be inserted. Edits lead through a lattice of places in the conversation
and states of that pattern. A forward and a backward Dijkstra search run towards
each other through it, finish every crossing of the least cost, and the crossing
with the least sequence of edit letters wins.

Rows are sorted over the whole table and cut into blocks of a fixed size, so a
conversation of any length is spread over tasks. What lies whole in a block is
repaired there. A conversation over several blocks has its pieces searched from
each state to each other; joining the pieces then takes a few steps a block.

Rows of a conversation are ordered by turn (nulls first), role and text. Nulls in
role and text are read as one space. A null id is a conversation like any other,
extra columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storing import stored
from ledgerlake.operators.ordering import with_position

BLOCK_ROWS = 1000
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States: nothing yet, after a system turn, after a user turn, after a whole pair.
START, SYSTEM, USER, PAIR = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIR}, PAIR: {"u": USER}}
SOUND_ENDS = (START, PAIR)
SOUND_NEIGHBOURS = {"su", "ua", "au"}
NAMES = {"u": "user", "a": "assistant"}
REPAIRED = "id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


def fault_of(text: str, first: bool) -> str | None:
    """The first fault of a turn; ``first`` is false when an earlier turn has the same role and text."""
    said = text.encode().rstrip()
    return "blank" if not said else "duplicate" if not first else None if said[-1:] in (b".", b"!", b"?") else "truncated"


def edits(turns: list[Turn], place: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Letter, cost, and the place and state that each edit leads to."""
    for initial, after in NEXT[state].items():
        if initial in NAMES:
            yield "I", INSERT, place, after
    if place < len(turns):
        own = turns[place]
        yield "D", DELETE, place + 1, state
        if own.fault not in ("blank", "duplicate"):
            extra = TRUNCATED if own.fault else 0
            if own.role[:1] in NEXT[state]:
                yield "K", extra, place + 1, NEXT[state][own.role[:1]]
            for initial, after in NEXT[state].items():
                if initial in NAMES:
                    yield "R", REROLE + extra, place + 1, after


class _Search:
    """Dijkstra's search over the lattice from one side; of equal costs, the least edit letters stay.

    Edits without cost always lead to another place, so places are settled in
    the search's direction where costs are equal.
    """

    def __init__(self, ends: list[tuple[int, int]], direction: int):
        self.direction, self.heap, self.settled = direction, [], {}
        self.labels: dict[tuple[int, int], tuple[int, str]] = {}
        for node in ends:
            self.reach(node, 0, "")

    def reach(self, node: tuple[int, int], cost: int, letters: str) -> None:
        if node not in self.labels or (cost, letters) < self.labels[node]:
            if node not in self.labels or cost < self.labels[node][0]:
                heappush(self.heap, (cost, self.direction * node[0], node))
            self.labels[node] = cost, letters

    def least(self) -> float:
        while self.heap and self.heap[0][2] in self.settled:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> tuple[tuple[int, int], int, str]:
        node = heappop(self.heap)[2]
        self.settled[node] = self.labels[node]
        return node, *self.settled[node]


def cheapest(turns: list[Turn], begin: int, ends: tuple[int, ...]) -> tuple[int, str] | None:
    """Cost and letters of the best edits that lead from one state to any of ``ends``; None where none do."""
    back: dict[tuple[int, int], list[tuple[str, int, tuple[int, int]]]] = {}
    for place in range(len(turns) + 1):
        for state in NEXT:
            for letter, cost, *after in edits(turns, place, state):
                back.setdefault(tuple(after), []).append((letter, cost, (place, state)))
    forward = _Search([(0, begin)], 1)
    reverse = _Search([(len(turns), end) for end in ends], -1)
    best = float("inf")
    # Going on while the sides can still add up to the best cost finishes all crossings of that cost.
    while forward.least() + reverse.least() <= best and forward.least() + reverse.least() < float("inf"):
        if forward.least() <= reverse.least():
            node, cost, letters = forward.settle()
            for letter, price, *after in edits(turns, *node):
                forward.reach(tuple(after), cost + price, letters + letter)
            other = reverse.labels.get(node)
        else:
            node, cost, letters = reverse.settle()
            for letter, price, before in back.get(node, ()):
                reverse.reach(before, cost + price, letter + letters)
            other = forward.labels.get(node)
        if other:
            best = min(best, cost + other[0])
    # The ends cost nothing from the start on, so they count even where the forward search came all the way.
    rest = {(len(turns), end): (0, "") for end in ends} | reverse.settled
    found = []
    for node, (cost, letters) in forward.settled.items():
        for letter, price, *after in [("", 0, *node), *edits(turns, *node)]:
            if tuple(after) in rest and cost + price + rest[tuple(after)][0] <= best:
                found.append((cost + price + rest[tuple(after)][0], letters + letter + rest[tuple(after)][1]))
    return min(found, default=None)


def edited(turns: list[Turn], state: int, letters: str) -> list[str]:
    """``role:text`` of each turn after the edits."""
    lines, place = [], 0
    for letter in letters:
        if letter != "D":
            needed = next((initial for initial in NEXT[state] if initial in NAMES))
            initial = turns[place].role[:1] if letter == "K" else needed
            role = turns[place].role if letter == "K" else NAMES[needed]
            lines.append(f"{role}:{'' if letter == 'I' else turns[place].text}")
            state = NEXT[state][initial]
        place += letter != "I"
    return lines


def summary(turns: list[Turn]) -> dict:
    """Counts of a conversation or a piece of one, and what joining it to its neighbours needs."""
    known = [own.turn for own in turns if own.turn is not None]
    initials = [own.role[:1] for own in turns]
    faults = [own.fault for own in turns]
    return {
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in SOUND_NEIGHBOURS for a, b in zip(initials, initials[1:])),
        "least": known[0] if known else None, "greatest": known[-1] if known else None, "turns": len(set(known)),
        "first": initials[0], "last": initials[-1],
    }


def joined(a: dict, b: dict) -> dict:
    """The summary of two consecutive pieces."""
    return {
        **{fault: a[fault] + b[fault] for fault in ("blank", "duplicate", "truncated")},
        "illegal": a["illegal"] + b["illegal"] + (a["last"] + b["first"] not in SOUND_NEIGHBOURS),
        "least": b["least"] if a["least"] is None else a["least"],
        "greatest": a["greatest"] if b["greatest"] is None else b["greatest"],
        "turns": a["turns"] + b["turns"] - (a["greatest"] is not None and a["greatest"] == b["least"]),
        "first": a["first"], "last": b["last"],
    }


def report(key: int | None, facts: dict, cost: int, audit: str, digest: str | None) -> dict:
    gaps = 0 if facts["least"] is None else facts["greatest"] - facts["least"] + 1 - facts["turns"]
    counts = {name: facts[name] for name in ("blank", "duplicate", "truncated", "illegal")}
    return {"id": key, "gaps": gaps, **counts, "cost": cost, "audit": audit, "repaired_sha256": digest}


def _pieces(rows: pa.Table, firsts: pa.Table) -> Iterator[tuple[int | None, list[Turn]]]:
    """The conversations, or pieces of them, in one block of sorted rows."""
    new = set(firsts["position"].to_pylist())
    ordered = sorted(rows.to_pylist(), key=lambda row: row["position"])
    for key, own in groupby(ordered, key=lambda row: row["id"]):
        yield key, [Turn(row["turn"], row["role"], row["text"], fault_of(row["text"], row["position"] in new)) for row in own]


SUMMARY = pa.struct({
    **dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "least", "greatest", "turns"), pa.int64()), "first": pa.string(), "last": pa.string(),
})
WAY = pa.struct({"begin": pa.int64(), "end": pa.int64(), "cost": pa.int64(), "letters": pa.string()})
OPEN = "struct<facts: struct<blank: long, duplicate: long, truncated: long, illegal: long, least: long, greatest: long, turns: long, first: string, last: string>, " \
    "ways: array<struct<begin: long, end: long, cost: long, letters: string>>>"


def repaired(turns: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row for each ``id`` of the ``id, turn, role, text`` rows, as in ``REPAIRED``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles can't
    follow each other; ``audit`` has a letter for each edit (Keep, Rerole, Delete,
    Insert), and the digest is of the repaired ``role:text`` lines.
    """
    rows = turns.select(
        F.col("id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text"))
    )
    order = [F.col("id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "text"]
    placed = with_position(rows, order).withColumn("block", F.expr(f"position div {block_rows}"))
    firsts = placed.groupBy("id", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
    firsts = firsts.select("position", F.expr(f"position div {block_rows}").alias("block"))
    # Conversations in more than one block; there are fewer than blocks.
    spans = placed.groupBy("id").agg(F.min("block").alias("from"), F.max("block").alias("to")).where("from < to")
    placed = placed.join(spans.select(F.col("id").alias("long_id"), F.lit(True).alias("long")), F.col("id").eqNullSafe(F.col("long_id")), "left")
    placed = placed.select("id", "turn", "role", "text", "position", "block", F.coalesce("long", F.lit(False)).alias("long"))

    def search(rows: pa.Table, firsts: pa.Table) -> pa.Table:
        long = dict(zip(rows["id"].to_pylist(), rows["long"].to_pylist()))
        found = []
        for key, own in _pieces(rows, firsts):
            facts, block = summary(own), rows["block"][0].as_py()
            if long[key]:
                ways = [(begin, end, cheapest(own, begin, (end,))) for begin in NEXT for end in NEXT]
                ways = [{"begin": begin, "end": end, "cost": way[0], "letters": way[1]} for begin, end, way in ways if way]
                found.append({"id": key, "block": block, "open": {"facts": facts, "ways": ways}})
            else:
                cost, audit = cheapest(own, START, SOUND_ENDS)
                digest = sha256("\n".join(edited(own, START, audit)).encode()).hexdigest()
                found.append({"block": block, "open": None, **report(key, facts, cost, audit, digest)})
        return pa.Table.from_pylist(found, schema=pa.schema([
            *((name, pa.int64()) for name in ("id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
            ("repaired_sha256", pa.string()), ("block", pa.int64()), ("open", pa.struct({"facts": SUMMARY, "ways": pa.list_(WAY)})),
        ]))

    blocks = placed.groupBy("block").cogroup(firsts.groupBy("block"))
    searched = stored(blocks.applyInArrow(search, f"{REPAIRED}, block long, open {OPEN}"), "repaired-blocks")
    columns = [name.split()[0] for name in REPAIRED.split(", ")]
    whole = searched.where("open is null").select(*columns)
    pieces = searched.where("open is not null").select("id", "block", "open")
    return whole if pieces.isEmpty() else whole.union(_repaired_long(placed.where("long"), pieces))


def _repaired_long(rows: DataFrame, pieces: DataFrame) -> DataFrame:
    """Conversations over several blocks: choose the way through each piece, then digest the repaired pieces in order."""

    def choose(pieces: pa.Table) -> pa.Table:
        rows = sorted(pieces.to_pylist(), key=lambda row: row["block"])
        facts = None
        # Best cost and letters to each state after a piece, and where its last piece began.
        best, steps = {START: (0, "")}, []
        for row in rows:
            facts = joined(facts, row["open"]["facts"]) if facts else row["open"]["facts"]
            after: dict[int, tuple[int, str, int, str]] = {}
            for way in row["open"]["ways"]:
                if way["begin"] in best:
                    cost, letters = best[way["begin"]]
                    found = cost + way["cost"], letters + way["letters"], way["begin"], way["letters"]
                    after[way["end"]] = min(after.get(way["end"], found), found)
            steps.append(after)
            best = {end: found[:2] for end, found in after.items()}
        cost, audit, state = min((*best[end], end) for end in SOUND_ENDS if end in best)
        out = []
        for row, after in zip(rows[::-1], steps[::-1]):
            _, _, begin, letters = after[state]
            out.append({"block": row["block"], "begin": begin, "letters": letters, **report(row["id"], facts, cost, audit if row is rows[0] else None, None)})
            state = begin
        return pa.Table.from_pylist(out, schema=pa.schema([
            *((name, pa.int64()) for name in ("id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string()),
            ("repaired_sha256", pa.string()), ("block", pa.int64()), ("begin", pa.int64()), ("letters", pa.string()),
        ]))

    chosen = stored(pieces.groupBy("id").applyInArrow(choose, f"{REPAIRED}, block long, begin long, letters string"), "repaired-pieces")
    ways = chosen.select(F.col("id").alias("way_id"), F.col("block").alias("way_block"), "begin", "letters")

    def rewrite(rows: pa.Table, ways: pa.Table) -> pa.Table:
        own = [Turn(row["turn"], row["role"], row["text"], None) for row in sorted(rows.to_pylist(), key=lambda row: row["position"])]
        lines = edited(own, ways["begin"][0].as_py(), ways["letters"][0].as_py())
        return pa.table({"id": ways["way_id"], "block": ways["way_block"], "lines": pa.array([lines], pa.list_(pa.string()))})

    lines = rows.groupBy("id", "block").cogroup(ways.groupBy("way_id", "way_block")).applyInArrow(rewrite, "id long, block long, lines array<string>")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A digest needs all lines in order, so they stream through one task without being held there."""
        key, total, any_line, begun = None, sha256(), False, False
        row = lambda: pa.RecordBatch.from_pydict({"id": pa.array([key], pa.int64()), "digest": [total.hexdigest()]})
        for batch in batches:
            for own, texts in zip(batch["id"].to_pylist(), batch["lines"]):
                if begun and own != key:
                    yield row()
                    total, any_line = sha256(), False
                key, begun = own, True
                for line in texts:
                    total.update((b"\n" if any_line else b"") + line.as_py().encode())
                    any_line = True
        if begun:
            yield row()

    digests = lines.repartition("id").sortWithinPartitions("id", "block").mapInArrow(digest, "id long, digest string")
    digests = digests.select(F.col("id").alias("digest_id"), "digest")
    # The audit stands in the row of the first piece.
    facts = chosen.where("audit is not null").join(digests, F.col("id").eqNullSafe(F.col("digest_id"))).withColumn("repaired_sha256", F.col("digest"))
    return facts.select(*(name.split()[0] for name in REPAIRED.split(", ")))
