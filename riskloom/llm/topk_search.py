"""Exact top-k search by inner product, with pivots to skip candidates.

Vectors are scaled to whole numbers. Distances to a few pivot vectors bound the
distance of any query and candidate from below (by the triangle inequality) and
so their inner product from above. Each task walks the candidates of a query in
the order of this bound and stops when no later one can enter the best k, so
results are exact. The pivots' own scores give every query a first score to
beat, which also keeps tasks from returning candidates that cannot win.

Queries are sent to the tasks in blocks of bounded size, each against all rows.

Defined results: vectors that are null or hold null or non-finite numbers take
no part; shorter vectors count as ending in zeros; rows that repeat a vec_id are
one vector; equal scores go to the smaller vec_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.vectors import dimensions, matrix, usable
from riskloom.sources.files import materialize

PIVOTS = 24
#: Queries in a block, about.
BLOCK_QUERIES = 8192
SCALE = 256
#: Candidates of a query that are scored before the bound is looked at again.
STEP = 64


def _whole(column: pa.ListArray, width: int) -> np.ndarray:
    return np.floor(matrix(column, width) * SCALE)


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def _collect(rows: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    table = rows.select("vec_id", "embedding").toArrow().combine_chunks()
    if not table.num_rows:
        return np.empty(0, np.int64), np.empty((0, width))
    return table["vec_id"].to_numpy(), _whole(table["embedding"].combine_chunks(), width)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other vectors of each query row."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("is_query")).where(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull()
    )
    width = dimensions(rows)
    pivot_ids, pivots = _collect(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS), width)
    queries = rows.where("is_query").dropDuplicates(["vec_id"])
    blocks = -(-queries.count() // BLOCK_QUERIES)
    found = None
    for block in range(blocks):
        ids, q = _collect(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block), width)
        shared = spark.sparkContext.broadcast((ids, q, pivot_ids, pivots, width, k))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, q, pivot_ids, pivots, width, k = shared.value
            to_pivots, norms = _distances(q, pivots), (q**2).sum(1)
            known = np.where(ids[:, None] == pivot_ids, -np.inf, q @ pivots.T)
            _, once = np.unique(pivot_ids, return_index=True)
            known = known[:, once]
            floor = np.sort(known, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(ids), -np.inf)
            best = [(np.empty(0), np.empty(0, np.int64)) for _ in ids]
            for batch in batches:
                for at in range(0, batch.num_rows, 4096):
                    part = batch.slice(at, 4096)
                    x, x_ids = _whole(part.column("embedding"), width), part.column("vec_id").to_numpy()
                    own, squares = _distances(x, pivots), (x**2).sum(1)
                    for i in range(len(ids)):
                        apart = np.abs(own - to_pivots[i]).max(axis=1)
                        # The small margin covers the rounding of square roots.
                        bound = (squares + norms[i] - apart**2) / 2 * (1 + 1e-12) + 1e-3 * (1 + apart)
                        order = np.flatnonzero((bound >= floor[i]) & (x_ids != ids[i]))
                        order = order[np.argsort(-bound[order])]
                        for step in range(0, len(order), STEP):
                            if bound[order[step]] < floor[i]:
                                break
                            now = order[step : step + STEP]
                            scores = x[now] @ q[i]
                            good = scores >= floor[i]
                            if good.any():
                                s, v = np.append(best[i][0], scores[good]), np.append(best[i][1], x_ids[now[good]])
                                v, first = np.unique(v, return_index=True)
                                s = s[first]
                                top = np.lexsort((v, -s))[:k]
                                best[i] = s[top], v[top]
                                if len(top) == k:
                                    floor[i] = max(floor[i], best[i][0][-1])
            sizes = [len(s) for s, _ in best]
            if sum(sizes):
                yield pa.record_batch(
                    [pa.array(np.repeat(ids, sizes)), pa.array(np.concatenate([v for _, v in best])),
                     pa.array(np.concatenate([s for s, _ in best]).astype(np.int64))],
                    ["query_id", "vec_id", "score"],
                )

        # Stored before the next block is read, so that the driver and the tasks hold one block at a time.
        part = materialize(rows.select("vec_id", "embedding").mapInArrow(search, "query_id long, vec_id long, score long"), "block-matches")
        shared.destroy()
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_matches(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
