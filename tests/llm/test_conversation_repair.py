"""Conversation repair against every possible way to edit short conversations. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from riskloom.llm import conversation_repair
from riskloom.llm.conversation_repair import EditPlanner, Repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost int"


def faults(turns):
    """The first fault of each turn, which are in order."""
    seen, out = set(), []
    for turn in turns:
        last = turn[1].rstrip(" \t\n\x0b\f\r")[-1:]
        out.append("blank" if not last else "duplicate" if turn in seen else "" if last in ".!?" else "truncated")
        seen.add(turn)
    return out


def brute_force(turns):
    """(cost, audit, repaired turns) by trying all edits, with one inserted turn at most between two others."""
    kinds, best = faults(turns), None
    ways = []
    for (role, text), kind in zip(turns, kinds, strict=True):
        late = 5 if kind == "truncated" else 0
        stay = [] if kind in ("blank", "duplicate") else [("K", late, [(role, text)])] + [("R", 1 + late, [(r, text)]) for r in ("user", "assistant")]
        ways += [None, [("D", 2, []), *stay]]
    insert = [("", 0, []), ("I", 5, [("user", "")]), ("I", 5, [("assistant", "")])]
    for edits in itertools.product(*[w or insert for w in [*ways, None]]):
        result = [t for _, _, turns_left in edits for t in turns_left]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in result)):
            found = sum(c for _, c, _ in edits), "".join(e for e, _, _ in edits), result
            best = found if best is None else min(best, found)
    return best


def test_repairs_are_the_cheapest_and_least(spark):
    draw = random.Random(5)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!\n", "cut", " \t", "", "Why?"]
    rows = {c: [(t, draw.choice(roles), draw.choice(texts)) for t in sorted(draw.sample(range(9), draw.randint(1, 4)))] for c in range(150)}
    table = spark.createDataFrame([(c, *row, "x", 3) for c, turns in rows.items() for row in turns], SCHEMA).repartition(4)
    repair = Repair(table)
    report = {r.conv_id: r for r in repair.report().collect()}
    digests = {r.conv_id: r.repaired_sha256 for r in repair.digests().collect()}
    assert len(report) == len(rows)
    for c, turns in rows.items():
        spoken = [row[1:] for row in turns]
        cost, audit, result = brute_force(spoken)
        got = report[c]
        assert (got.cost, got.audit) == (cost, audit)
        assert [got.blank, got.duplicate, got.truncated] == [faults(spoken).count(f) for f in ("blank", "duplicate", "truncated")]
        assert got.gaps == turns[-1][0] - turns[0][0] + 1 - len(turns)
        initials = [r[:1] for r, _ in spoken]
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        text = "\n".join(f"{r}:{t}" for r, t in result)
        assert digests.get(c) == (hashlib.sha256(text.encode()).hexdigest() if result else None)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [
        (1, None, "user", "First."), (1, 4, "assistant", "Fine."), (1, 4, "assistant", "Fine."), (1, 6, None, "Who?"), (1, 7, "assistant", None),
        (None, 0, "user", "Alone."), (None, 0, "assistant", "Also."),
    ]
    repair = Repair(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA).repartition(3))
    got = {r.conv_id: r.asDict() for r in repair.report().collect()}
    assert got[1] == {"conv_id": 1, "gaps": 1, "blank": 1, "duplicate": 1, "truncated": 0, "illegal": 3, "cost": 6, "audit": "KKDDD"}
    assert (got[None]["cost"], got[None]["audit"]) == (2, "RR")
    assert [tuple(r) for r in repair.turns().where("conv_id = 1").orderBy("place").collect()] == [
        (1, 1, "user", "First.", "K"), (1, 2, "assistant", "Fine.", "K")
    ]


def test_no_conversations(spark):
    repair = Repair(spark.createDataFrame([], SCHEMA))
    assert repair.report().count() == repair.digests().count() == repair.turns().count() == 0


def test_long_conversations_are_repaired_in_blocks(monkeypatch):
    draw = random.Random(6)
    conversations = [bytes(draw.choices([0, 1, 2, 3, 5, 9, 10], k=n)) for n in (1, 90, 1000, 317)]
    whole = EditPlanner().plan(conversations)
    monkeypatch.setattr(conversation_repair, "BLOCK", 50)
    assert EditPlanner().plan(conversations) == whole


def test_very_long_texts_and_conversations(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"{i} " + "word " * (200_000 if i == 3 else 1) + ".") for i in range(5000)]
    repair = Repair(spark.createDataFrame([(*r, "", 0) for r in rows], SCHEMA).repartition(4))
    assert [(r.cost, r.audit) for r in repair.report().collect()] == [(0, "K" * 5000)]
    expected = hashlib.sha256("\n".join(f"{r[2]}:{r[3]}" for r in rows).encode()).hexdigest()
    assert repair.digests().first().repaired_sha256 == expected
