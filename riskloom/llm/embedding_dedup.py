"""Near-duplicate embeddings by the nearest directions of several random product codes.

A filter is a random direction; a vector belongs to the few filters of each code
whose directions are nearest to it, so every vector has the same number of them.
Directions are products of three small codebooks over a random rotation of the
space, so a vector's filters are listed by combining partial scores instead of
testing each direction. Codes are independent: a pair that one of them parts
meets in another (see ``CODES``). Members of a filter are compared exactly in
double precision.

The number of filters follows the number of vectors, so a filter keeps the same
size on average. Filters that hold many vectors are split: their members are
dealt to blocks, and every two blocks are compared in a task of their own. Tasks
return link counts and one row per vector and block, never single pairs: a
pair is counted only in the first filter that both vectors share.

Defined results: vectors that are null, zero or hold null or non-finite numbers
have no links; shorter vectors count as ending in zeros; equal vectors are
compared once and linked with each other; a null vec_id links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.vectors import dimensions, matrix, usable
from riskloom.sources.files import materialize

SIMILAR_COSINE = 0.95
#: Independent codes, and filters of a vector in each. No pair of 1,500 random ones at cosine 0.95 was missed with
#: codes for 2,000 to 1,000,000 vectors of 64 numbers.
CODES, FILTERS_PER_CODE = 8, 8
#: Expected vectors of a filter, and vectors of a block of a larger one.
FILTER_VECTORS, BLOCK_VECTORS = 64, 1024


class NearestFilters:
    """Random product codes for vectors of ``width`` numbers, sized for ``count`` vectors."""

    def __init__(self, width: int, count: int):
        rng = np.random.default_rng(12)
        parts = min(3, width)
        self.size = max(6, round((count * FILTERS_PER_CODE / FILTER_VECTORS) ** (1 / parts)))
        self.columns = np.array_split(np.arange(width), parts)
        self.codes = []
        for _ in range(CODES):
            rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
            books = [rng.standard_normal((len(columns), self.size)) for columns in self.columns]
            self.codes.append((rotation, [book / np.linalg.norm(book, axis=0) for book in books]))

    def of(self, unit: np.ndarray) -> np.ndarray:
        """The filters of each row of ``unit``, as many for every row."""
        found = []
        for i, (rotation, books) in enumerate(self.codes):
            turned = unit @ rotation
            total, filters = np.zeros((len(unit), 1)), np.full((len(unit), 1), i, np.int64)
            for columns, book in zip(self.columns, books, strict=True):
                score, code = _highest(turned[:, columns] @ book, np.arange(self.size)[None])
                # The best sums of all parts consist of the best sums of the parts before and the best of this one.
                total, filters = _highest(
                    (total[:, :, None] + score[:, None]).reshape(len(unit), -1),
                    (filters[:, :, None] * self.size + code[:, None]).reshape(len(unit), -1),
                )
            found.append(filters)
        return np.concatenate(found, axis=1)


def _highest(scores: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores of each row, with their names."""
    names = np.broadcast_to(names, scores.shape)
    if scores.shape[1] <= FILTERS_PER_CODE:
        return scores, names
    at = np.argpartition(-scores, FILTERS_PER_CODE - 1, axis=1)[:, :FILTERS_PER_CODE]
    return np.take_along_axis(scores, at, 1), np.take_along_axis(names, at, 1)


def _unit(column: pa.ListArray, width: int) -> np.ndarray:
    x = matrix(column, width)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _shared_before(filters: list[np.ndarray], limit: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether rows ``left`` x ``right`` share a filter below ``limit``."""
    owner = np.repeat(np.arange(len(filters)), [len(f) for f in filters])
    flat = np.concatenate(filters)
    owner, flat = owner[flat < limit], flat[flat < limit]
    names, at, times = np.unique(flat, return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1
    owner, at = owner[times[at] > 1], column[at[times[at] > 1]]
    shared = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int((times > 1).sum()), 1024):
        now = (at >= first) & (at < first + 1024)
        has = np.zeros((len(filters), 1024), np.float32)
        has[owner[now], at[now] - first] = 1
        shared += has[left] @ has[right].T
    return shared > 0


def _roots(links: np.ndarray) -> np.ndarray:
    """Smallest row that each row reaches through a symmetric link matrix."""
    label = np.arange(len(links))
    while True:
        lower = np.minimum(label, np.where(links, label, len(links)).min(axis=1))
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compare(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Link counts and a link to the local component's smallest vector, for sorted (cell, side) groups."""

    def solve(rows: pa.Table) -> pa.RecordBatch | None:
        rows = rows.combine_chunks()
        unit = _unit(rows["embedding"].combine_chunks(), width)
        side, weight = rows["side"].to_numpy(), rows["weight"].to_numpy()
        links = unit @ unit.T >= SIMILAR_COSINE
        np.fill_diagonal(links, False)
        if side[0]:  # two blocks of a large filter: pairs within one are compared elsewhere
            links &= side[:, None] != side
        linked = np.flatnonzero(links.any(axis=1))
        if not len(linked):
            return None
        links = links[np.ix_(linked, linked)]
        filters = [np.asarray(f) for f in rows["filters"].take(linked).to_pylist()]
        every = np.arange(len(linked))
        new = links & ~_shared_before(filters, rows["filter"][0].as_py(), every, every)
        ids = rows["vec_id"].to_numpy()[linked]
        return pa.record_batch(
            [pa.array(ids), pa.array(new @ weight[linked]), pa.array(ids[_roots(links)])], ["vec_id", "n_links", "near"]
        )

    held: pa.Table | None = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        cell = held["cell"].to_numpy()
        edges = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a > 1 and (out := solve(held.slice(a, b - a))) is not None:
                yield out
        held = held.slice(edges[-1]) if len(edges) else None
    if held is not None and held.num_rows > 1 and (out := solve(held)) is not None:
        yield out


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding)."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    nonzero = F.exists("embedding", lambda x: x != 0)
    valid = usable(F.col("embedding")) & F.coalesce(nonzero, F.lit(False)) & F.col("vec_id").isNotNull()
    rows = rows.withColumn("vector_key", F.when(valid, F.xxhash64("embedding")))
    distinct = materialize(
        rows.where("vector_key is not null").groupBy("vector_key", "vec_id").agg(F.first("embedding").alias("embedding"))
        .groupBy("vector_key").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("weight"), F.first("embedding").alias("embedding")),
        "distinct-vectors",
    )
    width, count = dimensions(distinct), distinct.count()

    def list_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = NearestFilters(width, count)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = nearest.of(_unit(part.column("embedding"), width))
                offsets = pa.array(np.arange(part.num_rows + 1) * found.shape[1], pa.int32())
                yield part.append_column("filters", pa.ListArray.from_arrays(offsets, pa.array(found.ravel())))

    filtered = materialize(
        distinct.select("vec_id", "weight", "embedding").mapInArrow(
            list_filters, "vec_id long, weight long, embedding array<double>, filters array<long>"
        ),
        "filters",
    )
    sizes = filtered.select(F.explode("filters").alias("filter")).groupBy("filter").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_VECTORS)
    own = F.pmod(F.xxhash64("vec_id", "filter"), F.col("blocks"))
    member = filtered.select("vec_id", F.explode("filters").alias("filter")).join(sizes, "filter").withColumn("blocks", blocks)
    # A block meets every other block once, and itself once (on side 0).
    member = member.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    member = member.select(
        "vec_id", "filter",
        F.xxhash64("filter", F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        F.when(F.col("own") < F.col("other"), 1).when(F.col("own") > F.col("other"), 2).otherwise(0).alias("side"),
    )
    cells = member.join(filtered, "vec_id").repartition("cell").sortWithinPartitions("cell")
    found = materialize(
        cells.mapInArrow(lambda batches: _compare(batches, width), "vec_id long, n_links long, near long"), "vector-links"
    )
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("found_links"))
    components = connected_components(found.select("vec_id", "near"))
    resolved = (
        distinct.select("vector_key", "vec_id", "weight").join(counts, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vector_key",
            (F.coalesce("found_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    return (
        rows.select("vec_id", "vector_key").join(resolved, "vector_key", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
