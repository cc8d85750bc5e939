"""Passage removal and near-duplicate detection against brute force over small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.minhash_dedup import drop_near_duplicates, near_duplicates
from riskloom.llm.substring_dedup import cut_repeated_passages, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Random words with copied, edited and repeated passages, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    shared = [word() for _ in range(130)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(40):
        words = [word() for _ in range(rng.randint(60, 200))]
        if i % 3 == 0:
            cut = rng.randint(0, 60)
            words[20:20] = shared[cut : cut + rng.randint(48, 70)]
        if i % 10 == 0:
            words += shared + ["between"] + shared
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    base = rows[5][1].split()
    for i in range(100, 160):
        edited = list(base)
        for _ in range(i % 9):
            edited[rng.randrange(len(edited))] = word()
        rows.append((i, " ".join(edited)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "one two"), (204, "ONE  Two"), (205, "one"), (206, "a b a b a b " * 4000)]
    rows += [(207, "x\x1cy z w"), (207, "x\x1cy z w"), (None, rows[0][1])]
    return rows


def windows_removed(rows) -> dict:
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i in sorted(k for k in words if k is not None):
        for s in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][s : s + 50]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - 49 if i is not None else 0):
            if first[tuple(w[s : s + 50])] < i:
                gone.update(range(s, s + 50))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_passages_match_brute_force(documents):
    rows = made_up_texts()
    got = remove_repeated_passages(documents(rows)).collect()
    expected = windows_removed(rows)
    assert len(got) == len(rows)
    assert sum(r.n_removed for r in got) > 500
    for r in got:
        assert (r.n_words, r.n_removed, hashlib.md5(r.kept_text.encode()).digest()) == (
            *expected[r.doc_id][:2],
            hashlib.md5(expected[r.doc_id][2].encode()).digest(),
        )


def test_texts_that_share_a_doc_id_are_cut_apart(documents):
    """Made-up texts: one doc_id has a short text, a long one with a copied passage, and a copy of its own passage."""
    passage, own = " ".join(f"p{i}" for i in range(60)), " ".join(f"q{i}" for i in range(55))
    before = " ".join(f"b{i}" for i in range(300))
    rows = [(1, passage), (2, "short text"), (2, f"{before} {passage} end"), (2, f"{own} x"), (2, f"y {own}"), (3, own)]
    table = documents(rows)
    got = sorted((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(table).collect())
    kept = [(1, passage), (2, "short text"), (2, f"{before} end"), (2, f"{own} x"), (2, f"y {own}"), (3, "")]
    assert got == sorted((i, len(t.split()), len(t.split()) - len(k.split()), k) for (i, t), (_, k) in zip(rows, kept, strict=True))
    assert sorted(tuple(r) for r in cut_repeated_passages(table).select("doc_id", "text").collect()) == sorted(kept[:-1])


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components_of(nodes, links) -> dict:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_near_duplicates_match_brute_force(documents):
    rows = made_up_texts()
    sets = {i: shingles(t) for i, t in rows if i is not None}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = components_of(sets, links)
    got = near_duplicates(documents(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)


def test_similar_texts_are_found_in_a_large_template_family(documents):
    """Filled-in forms just below the threshold, of which some pairs share a little more."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(7))
    form = [word() for _ in range(400)]
    rows = []
    for i in range(700):
        own = [word() for _ in range(78)]
        if i % 7 == 1:  # shares part of its entries with the form before
            own[:22] = rows[-1][1].split()[400:422]
        rows.append((i, " ".join(form + own)))
    sets = {i: shingles(t) for i, t in rows}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert len(links) == 100
    expected = components_of(sets, links)
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(rows)).collect()} == expected


def test_one_document_of_each_group_stays(documents):
    table = documents([(3, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None), (4, None), (None, "a b c d e f")])
    kept = drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 4]


def test_empty_tables(documents):
    assert remove_repeated_passages(documents([])).count() == 0
    assert near_duplicates(documents([])).count() == 0


def test_components_of_random_graphs(spark):
    rng = random.Random(2)
    for nodes, count in ((60, 45), (200, 190)):
        links = [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(count)] + [(i, i + 1) for i in range(500, 540)]
        got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
        expected = components_of({x for link in links for x in link}, links)
        linked = {x for a, b in links if a != b for x in (a, b)}
        assert got == {n: c for n, c in expected.items() if n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).where(F.col("node") > 0).count() == 0
