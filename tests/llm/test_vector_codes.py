"""Vector codes against plain k-means on whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from riskloom.llm.vector_codes import Forest, VectorCodes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(ids, x, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = np.floor(np.float64(np.float32(x)) * 256).astype(np.int64).reshape(len(x), parts, -1)
    books = whole[np.argsort(ids)[:entries]].transpose(1, 0, 2).copy()
    for last in [False] * rounds + [True]:
        away = ((whole[:, :, None] - books[None]) ** 2).sum(-1)
        code = away.argmin(-1)
        if last:
            return code, away.min(-1).sum(-1), books
        for p in range(parts):
            for e in range(books.shape[1]):
                if (code[:, p] == e).any():
                    books[p, e] = whole[code[:, p] == e, p].sum(0) // (code[:, p] == e).sum()


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_codes_equal_plain_assignment(spark, spread):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((900, 32)) * 0.3
    x[100:500] = x[3] + rng.standard_normal((400, 32)) * spread * 0.1
    x[500:700] = x[5]
    ids = rng.permutation(5000)[:900]
    rows = [(int(i), [float(v) for v in row], None if i % 3 == 0 else int(i % 3), "x") for i, row in zip(ids, x, strict=True)]
    rows += [(-5, None, 1, ""), (-4, [float("nan")] * 32, 1, ""), (-3, [None] * 32, 1, ""), (-2, [float("inf")] * 32, 1, "")]
    found = VectorCodes(spark.createDataFrame(rows, SCHEMA).repartition(5))
    code, error, books = plain_codes(ids, x, 16, 64, 2)
    assert np.array_equal(found.codebooks, books)
    assert found.digest() == hashlib.sha256(",".join(str(v) for v in books.ravel()).encode()).hexdigest()
    got = {r.vec_id: (r.code, r.error) for r in found.codes().collect()}
    assert got == {int(i): (bytes(c.astype(np.uint8)).hex(), e) for i, c, e in zip(ids, code, error, strict=True)}


def test_balls_are_owned_whole():
    """Far groups are counted by their cached sums, not part by part."""
    rng = np.random.default_rng(9)
    groups = rng.integers(-10_000, 10_000, (20, 8))
    forest = Forest.from_bytes(Forest.build(np.repeat(groups, 100, axis=0) + rng.integers(-5, 5, (2000, 8)), 2).to_bytes())
    calls = []
    forest.assign(groups.reshape(20, 2, 4).transpose(1, 0, 2), lambda part, entry, count, total: calls.append(count))
    counts = np.concatenate(calls)
    assert counts.sum() == 4000 and len(counts) < 400


def test_few_odd_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0], None, ""), (1, [0.5], None, ""), (None, [1.0, 2.0], 3, ""), (1, [1.0, 2.0], None, "")]
    found = VectorCodes(spark.createDataFrame(rows, SCHEMA))
    assert found.codebooks.shape == (16, 1, 1)
    assert sorted((r.vec_id or 0, r.code) for r in found.codes().collect()) == [(0, "00" * 16)] + [(1, "00" * 16)] * 3
    none = VectorCodes(spark.createDataFrame([], SCHEMA))
    assert none.codes().count() == 0 and none.digest() == hashlib.sha256(b"").hexdigest()
