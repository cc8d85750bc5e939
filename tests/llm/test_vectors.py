"""Vector search and vector deduplication against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import topk_search
from riskloom.llm.embedding_dedup import NearestFilters, near_duplicate_vectors
from riskloom.llm.topk_search import top_matches

SCHEMA = "vec_id long, embedding array<float>, label int, key string"


@pytest.fixture(scope="module")
def vectors():
    """Random unit vectors, copies with growing noise, exact copies and unusable rows."""
    rng = np.random.default_rng(3)
    x = rng.standard_normal((1500, 32))
    x[300:600] = x[3] + rng.standard_normal((300, 32)) * np.linspace(0, 0.4, 300)[:, None]
    x[700:720] = x[7]
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[730] = x[731] * 3
    rows = [(i, [float(v) for v in np.float32(row)]) for i, row in enumerate(x)]
    rows += [(2000, None), (2050, [float("nan")] * 32), (2100, [None] + [0.0] * 31), (2150, [0.0] * 32), (2151, [float("inf")] * 32), (None, rows[0][1])]
    rows.append(rows[50])
    return rows


def test_top_matches(spark, vectors):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA).repartition(5)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_matches(table, F.col("vec_id") % 50 == 0).collect()}
    whole = {i: np.floor(np.float64(v) * 256).astype(int) for i, v in vectors if i is not None and v and None not in v and np.isfinite(v).all()}
    expected = {}
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == expected


def test_blocks_of_queries_give_the_same_matches(spark, vectors, monkeypatch):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA).repartition(3)
    whole = sorted(map(tuple, top_matches(table, F.col("vec_id") % 50 == 0).collect()))
    monkeypatch.setattr(topk_search, "BLOCK_QUERIES", 9)
    assert sorted(map(tuple, top_matches(table, F.col("vec_id") % 50 == 0).collect())) == whole


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.5], 1, ""), (1, [0.5, 0.5], 1, ""), (50, [1.0], 1, "")], SCHEMA)
    assert sorted(tuple(r) for r in top_matches(few, F.col("vec_id") % 50 == 0).collect()) == [
        (0, 1, 50, 65536), (0, 2, 1, 49152), (50, 1, 0, 65536), (50, 2, 1, 32768)
    ]
    none = spark.createDataFrame([], SCHEMA)
    assert top_matches(none, F.col("vec_id") % 50 == 0).count() == 0
    assert near_duplicate_vectors(none).count() == 0


def test_links_and_components(spark, vectors):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors], SCHEMA).repartition(5)
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    unit = {i: np.float64(v) / np.linalg.norm(v) for i, v in vectors if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(unit))
    links = np.array([unit[i] for i in ids]) @ np.array([unit[i] for i in ids]).T >= 0.95
    np.fill_diagonal(links, False)
    exact = dict(zip(ids, links.sum(axis=1), strict=True))
    found = sum(got[i].n_links for i in ids)
    assert all(got[i].n_links <= exact[i] for i in ids)
    assert found >= 0.98 * sum(exact.values())
    for i in (700, 705, 730, 731):
        assert got[i].n_links == exact[i]
    assert (got[719].component_id, got[731].component_id, got[310].component_id) == (7, 730, 3)
    for i in (2000, 2050, 2100, 2150, 2151):
        assert tuple(got[i]) == (i, 0, i, True)
    assert got[None].n_links == 0


def scattered_pairs(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors, each with a partner at cosine 0.951."""
    rng = np.random.default_rng(8)
    a, b = rng.standard_normal((2, count, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    return a, 0.951 * a + np.sqrt(1 - 0.951**2) * b


def test_scattered_pairs_are_linked(spark):
    a, b = scattered_pairs(1500)
    rows = [(i, [float(v) for v in row], 1, "x") for i, row in enumerate(np.concatenate([a, b]))]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert sum(got[i + 1500].component_id == i for i in range(1500)) >= 1498


@pytest.mark.parametrize("count", [2_000, 100_000, 1_000_000])
def test_pairs_share_filters_in_tables_of_any_size(count):
    a, b = scattered_pairs(1000)
    filters = NearestFilters(64, count)
    shared = (filters.of(a)[:, :, None] == filters.of(b)[:, None]).any(axis=(1, 2))
    assert shared.mean() >= 0.998
