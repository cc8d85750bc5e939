"""Cheapest repair of damaged conversations.

A good conversation is empty or is an optional system turn followed by pairs of a
user and an assistant turn; roles count by their first letter. Turns may be kept,
given another role, deleted or inserted. Blank and repeated turns must be deleted,
and a truncated turn that stays costs extra.

The cheapest edits are found in three steps. Costs are worked out from the last
turn to the first, for each point that the pattern of roles can be at. Edits on a
cheapest way then link (turn, point) nodes, and nodes are ranked by the first 1, 2,
4, 8 ... letters of their edits, with pointers of doubled reach. Ranks choose among
equally cheap edits, so the edits' initials are the least in ASCII order, and the
pointers mark the chosen nodes. Nodes of many short conversations are ranked
together; very long ones are repaired in blocks, joined by the costs between them.

A conversation is read in order by one task, as its edits and its digest are each
one sequence, but only a few bytes of each turn are held, not the texts.

Defined results: a null role or text counts as one space, so a null text is blank;
rows with a null conv_id are one conversation; turns are ordered by turn (nulls
first), then by role and text; repeated rows are repeated turns; an empty table
has no conversations. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import in_small_batches
from riskloom.sources.files import materialize

#: White space as it counts for blank and truncated turns.
SPACES = " \t\n\x0b\f\r"
RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Edits by their initials, in ASCII order.
LETTERS = "DIKR"
#: Points of the pattern: at the start, after a system turn, after a user turn, after an assistant turn.
POINTS = 4
#: The point after inserting or retyping a turn: a user turn everywhere but after one.
ADDED = (2, 2, 3, 2)
#: The point after keeping a turn of each initial (none: not allowed there).
KEPT = {"s": (1, None, None, None), "u": (2, 2, None, 2), "a": (None, None, 3, None)}
#: Costs when no turns are left.
AT_END = (0, 2 * INSERT, INSERT, 0)
FINE, MUST_GO, CUT_OFF = 0, 1, 2
#: Turns that are ranked together.
BLOCK = 1 << 15


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their place in the conversation and what is wrong with them."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    seen = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    trimmed = F.rtrim(F.col("text"), F.lit(SPACES))
    initial, before = F.substring("role", 1, 1), F.lag(F.substring("role", 1, 1)).over(order)
    blank, repeated = F.col("last") == "", F.row_number().over(seen) > 1
    return (
        turns.select("conv_id", "turn", *text)
        .withColumns({
            "place": F.row_number().over(order),
            "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)),
            "illegal": before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au"),
            "initial": initial,
            "last": F.substring(trimmed, -1, 1),
        })
        .withColumn("fault", F.when(blank, "blank").when(repeated, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated"))
        .drop("last")
    )


def _code(initial: Column, fault: Column) -> Column:
    """One number for what the costs of a turn depend on."""
    kind = F.when(fault.isin("blank", "duplicate"), MUST_GO).when(fault == "truncated", CUT_OFF).otherwise(FINE)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return (place + 4 * kind).cast("byte")


class _Steps(dict):
    """Costs before a turn from those after it, and the edits on a cheapest way.

    Keys are (costs after the turn at each point, less the smallest; the turn's code), of which there are few.
    Values are (number of the step, costs before it, what was taken off them). ``edits[step][point][letter]`` is the
    point that a cheapest edit leads to, plus POINTS if it goes to the next turn, or -1.
    """

    def __init__(self) -> None:
        super().__init__()
        self.edits = [[[-1, ADDED[p] if AT_END[p] else -1, -1, -1] for p in range(POINTS)], [[-1] * 4] * POINTS]

    def __missing__(self, key: tuple[tuple[int, ...], int]) -> tuple[int, tuple[int, ...], int]:
        after, code = key
        kind, initial = divmod(code, 4)
        extra = TRUNCATED if kind == CUT_OFF else 0
        ways = []
        for point in range(POINTS):
            options = {0: (DELETE + after[point], point)}
            if kind != MUST_GO:
                options[3] = (RETYPE + extra + after[ADDED[point]], ADDED[point])
                kept = KEPT["sua"[initial]][point] if initial < 3 else None
                if kept is not None:
                    options[2] = (extra + after[kept], kept)
            ways.append(options)
        costs = [min(c for c, _ in options.values()) for options in ways]
        for _ in range(2):
            costs = [min(c, INSERT + costs[ADDED[p]]) for p, c in enumerate(costs)]
        edits = [[-1] * 4 for _ in range(POINTS)]
        for p, options in enumerate(ways):
            for letter, (cost, to) in options.items():
                if cost == costs[p]:
                    edits[p][letter] = to + POINTS
            if INSERT + costs[ADDED[p]] == costs[p]:
                edits[p][1] = ADDED[p]
        least = min(costs)
        self.edits.append(edits)
        found = self[key] = len(self.edits) - 1, tuple(c - least for c in costs), least
        return found


class EditPlanner:
    """Cheapest edits of conversations given as codes of their turns."""

    def __init__(self) -> None:
        self.steps = _Steps()

    def _back(self, codes: bytes, after: tuple[int, ...]) -> tuple[list[int], tuple[int, ...], int]:
        """Steps of the turns, the costs before them and what was taken off."""
        found, total, steps = [], 0, self.steps
        for code in reversed(codes):
            step, after, less = steps[after, code]
            found.append(step)
            total += less
        found.reverse()
        return found, after, total

    def plan(self, conversations: list[bytes]) -> list[tuple[int, str]]:
        """(cost, initials of the edits) of each conversation."""
        backs = [self._back(codes, AT_END) if len(codes) <= BLOCK else None for codes in conversations]
        short = iter(self._least_ways([[*back[0], 0] for back in backs if back], 0))
        return [(back[1][0] + back[2], next(short)[0]) if back else self._plan_long(codes) for codes, back in zip(conversations, backs, strict=True)]

    def _plan_long(self, codes: bytes) -> tuple[int, str]:
        starts = range(0, len(codes), BLOCK)
        after, total, costs = AT_END, 0, {}
        for start in reversed(starts):
            costs[start] = after
            _, after, less = self._back(codes[start : start + BLOCK], after)
            total += less
        point, edits = 0, []
        for start in starts:
            steps = self._back(codes[start : start + BLOCK], costs[start])[0]
            [(letters, point)] = self._least_ways([[*steps, 0 if start == starts[-1] else 1]], point)
            edits.append(letters)
        return after[0] + total, "".join(edits)

    def _least_ways(self, steps: list[list[int]], entry: int) -> list[tuple[str, int]]:
        """Initials of the least cheapest edits through each list of steps, and the point where they end."""
        if not steps:
            return []
        sizes = np.array([len(s) for s in steps])
        links = np.array(self.steps.edits)[np.concatenate(steps)]
        nodes = np.arange(links.shape[0] * POINTS)
        links = np.where(links >= 0, links + (nodes[::POINTS, None, None]), -1).reshape(-1, 4)
        first = (links >= 0).argmax(axis=1)
        ends = links.max(axis=1) < 0
        jump = np.where(ends, nodes, links[nodes, first])
        rank, left = np.where(ends, 0, first + 1), np.where(ends, 0, 1)
        jumps = [jump]
        while not ends[jump].all():
            _, rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)
            left = left + left[jump]
            jump = jump[jump]
            jumps.append(jump)
        # The least edit of a node: by its letter, then by the rank of the node that it leads to.
        order = np.where(links >= 0, np.arange(4) * (rank.max() + 1) + rank[links], 4 * (rank.max() + 1))
        letter = order.argmin(axis=1)
        begin = POINTS * (np.cumsum(sizes) - sizes) + entry
        on_way = np.zeros(len(nodes), bool)
        on_way[begin] = True
        for jump in reversed(jumps):
            on_way[jump[on_way]] = True
        way = np.flatnonzero(on_way & ~ends)
        owner = np.repeat(np.arange(len(steps)), sizes * POINTS)[way]
        way = way[np.lexsort((-left[way], owner))]
        letters = np.frombuffer(LETTERS.encode(), np.uint8)[letter[way]].tobytes().decode()
        until = np.cumsum(np.bincount(owner, minlength=len(steps)))
        last = jumps[-1][begin] % POINTS
        return [(letters[a:b], int(p)) for a, b, p in zip([0, *until[:-1]], until, last, strict=True)]


def _plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, cost, audit) from the codes of turns in order."""
    planner = EditPlanner()
    ids, codes, waiting = [], [], 0

    def planned(count: int) -> pa.RecordBatch:
        plans = planner.plan([bytes(c) for c in codes[:count]])
        out = pa.record_batch(
            [pa.array(ids[:count], kind), pa.array([c for c, _ in plans], pa.int64()), pa.array([a for _, a in plans], pa.string())],
            ["conv_id", "cost", "audit"],
        )
        del ids[:count], codes[:count]
        return out

    for batch in batches:
        kind = batch.column("conv_id").type
        for conv_id, code in zip(batch.column("conv_id").to_pylist(), batch.column("code").to_pylist(), strict=True):
            if not ids or ids[-1] != conv_id:
                if waiting >= BLOCK:
                    yield planned(len(ids))
                    waiting = 0
                ids.append(conv_id)
                codes.append(bytearray())
            codes[-1].append(code)
            waiting += 1
    if ids:
        yield planned(len(ids))


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns; each conversation comes as its edits (place 0) and then its turns in order."""
    edits, at, point, place, current = "", 0, 0, 0, None
    for batch in batches:
        out: list[list] = [[], [], [], [], []]

        def add(role: str, text: str, edit: str) -> None:
            nonlocal place
            place += 1
            for column, value in zip(out, (current, place, role, text, edit), strict=True):
                column.append(value)

        def insert() -> None:
            nonlocal at, point
            while edits[at : at + 1] == "I":
                point, at = ADDED[point], at + 1
                add(("user", "assistant")[point - 2], "", "I")

        columns = (batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))
        for conv_id, number, role, text in zip(*columns, strict=True):
            if number == 0:
                edits, at, point, place, current = text, 0, 0, 0, conv_id
                insert()
                continue
            edit, at = edits[at], at + 1
            if edit == "K":
                point = KEPT[role[0]][point]
                add(role, text, edit)
            elif edit == "R":
                point = ADDED[point]
                add(("user", "assistant")[point - 2], text, edit)
            insert()
        kinds = [batch.column("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(out, kinds, strict=True)], ["conv_id", "place", "role", "text", "edit"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conv_id, repaired_sha256) of repaired turns in order."""
    current, digest = None, None
    for batch in batches:
        ids, done = [], []
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))
        for conv_id, place, role, text in zip(*columns, strict=True):
            if place == 1:
                if digest:
                    ids.append(current)
                    done.append(digest.hexdigest())
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        kind = batch.column("conv_id").type
        yield pa.record_batch([pa.array(ids, kind), pa.array(done, pa.string())], ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.record_batch([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


class Repair:
    """The repair of the conversations in ``turns`` (conv_id, turn, role, text)."""

    def __init__(self, turns: DataFrame):
        self._id = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
        self._turns = materialize(_numbered(turns), "numbered-turns")
        codes = self._turns.select("conv_id", "place", _code(F.col("initial"), F.col("fault")).alias("code"))
        plans = codes.repartition("conv_id").sortWithinPartitions("conv_id", "place")
        self._plans = materialize(plans.mapInArrow(in_small_batches(_plan_edits), f"{self._id}, cost long, audit string"), "conversation-edits")

    def turns(self) -> DataFrame:
        """Repaired turns (conv_id, place, role, text, edit), each conversation in order within one partition."""
        edits = self._plans.select("conv_id", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
        rows = self._turns.select("conv_id", "place", "role", "text").union(edits)
        rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place")
        return rows.mapInArrow(in_small_batches(_apply_edits), f"{self._id}, place long, role string, text string, edit string")

    def report(self) -> DataFrame:
        """Per conversation: gaps in its turn numbers, faults, adjacent roles out of order, cost and initials of the edits."""
        faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
        gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps")
        counts = self._turns.groupBy("conv_id").agg(gaps, *faults, F.count_if("illegal").alias("illegal"))
        plans = self._plans.withColumnRenamed("conv_id", "planned_id")
        return counts.join(plans, F.col("conv_id").eqNullSafe(F.col("planned_id"))).drop("planned_id")

    def digests(self) -> DataFrame:
        """(conv_id, repaired_sha256) of each conversation with turns left: SHA-256 of its ``role:text`` lines."""
        return self.turns().mapInArrow(_digest, f"{self._id}, repaired_sha256 string")
