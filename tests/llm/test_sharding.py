"""Sharding laws on small tables, and its counting search against a sorted list."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from riskloom.llm.sharding import shard


def placed(table, shards=8):
    rows = shard(table, shards).select("document.doc_id", "document.text", "size", "shard", "slot").collect()
    slots = defaultdict(list)
    for r in rows:
        assert r["size"] == len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return rows


def test_shards_are_equal_and_keep_copies_together(spark, documents):
    draw = random.Random(1)
    rows = [(i, "é" * draw.randint(0, 300) + str(i // 2)) for i in range(6000)]
    found = placed(documents(rows))
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r["size"]
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 0.02 * sizes[0]
    shards = defaultdict(set)
    for r in found:
        shards[r.text].add(r.shard)
    assert sum(len(s) > 1 for s in shards.values()) <= 7


def test_many_copies_are_split(spark, documents):
    found = placed(documents([(1, "one row, over and over")] * 3000 + [(i, f"text {i:07}") for i in range(3000)]))
    sizes = Counter(r.shard for r in found for _ in range(r["size"]))
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) <= 0.02 * sizes[0]


def test_odd_and_empty_tables(spark, documents):
    found = placed(documents([(1, None), (1, ""), (2, "x" * 3_000_000), (None, "a"), (3, "b"), (3, "b")]))
    assert len(found) == 6 and {r.shard for r in found} <= set(range(8))
    assert placed(documents([(5, "alone")]))[0].slot == 0
    assert shard(documents([]).limit(0)).count() == 0
