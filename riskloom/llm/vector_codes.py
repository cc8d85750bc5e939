"""Vectors compressed to one code per part, with codebooks learned over metric trees.

Vectors are scaled to whole numbers and cut into equal parts. Each part position has
a codebook, which is improved by assigning every part to its nearest entry and moving
entries to the mean of their parts.

To assign many parts at once, tasks first put them into trees of balls, built from
the middle out: anchors are chosen far from each other and take the parts nearest to
them, each anchor's parts are divided the same way once more, and anchors are paired
upwards until one ball holds all. Balls keep the count and the sum of their parts. An
assignment walks down from the root with a list of candidate entries. An entry that
is further than another from every point of a ball leaves the list for all that lies
inside. When one is left it owns the ball: its count and sum are used whole. Only
parts in balls without an owner are compared one by one. All sums and distances are
whole numbers, so results don't depend on the trees.

Defined results: vectors that are null or hold null or non-finite numbers are left
out; shorter vectors count as ending in zeros; a null vec_id is kept but starts no
codebook entry; of different vectors with one vec_id the least starts the entry, and
all are coded; with fewer vectors than entries the codebooks are shorter; an empty
table has no rows. Components may be up to two million.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import in_small_batches
from riskloom.llm.vectors import dimensions, matrix, usable
from riskloom.sources.files import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Numbers in the vectors that share their trees.
TREE_NUMBERS = 1 << 18


def _starts(groups: np.ndarray) -> np.ndarray:
    """Where each run of equal numbers begins."""
    return np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])


def _squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", x, x)


def _anchors(points: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Divides each run of ``groups`` among up to ``count`` anchors, each chosen as the point furthest from the others."""
    starts = _starts(groups)
    run = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(groups)]))
    anchor, away = np.zeros(len(points), np.int64), _squares(points - points[starts][run])
    for number in range(1, count):
        furthest = np.maximum.reduceat(away, starts)
        if not furthest.any():
            break
        reached = np.flatnonzero(away == furthest[run])
        chosen = reached[_starts(run[reached])]
        now = _squares(points - points[chosen][run])
        closer = now < away
        anchor[closer] = number
        away[closer] = now[closer]
    return anchor


def _pairs(centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Numbers of the balls' parents: each ball is joined with a near one."""
    count = len(centres)
    reach = np.sqrt(_squares(centres[:, None] - centres)) + radii[:, None] + radii
    parent, found = np.full(count, -1), 0
    left, right = np.triu_indices(count, 1)
    for at in np.argsort(reach[left, right], kind="stable"):
        a, b = left[at], right[at]
        if parent[a] < 0 and parent[b] < 0:
            parent[a] = parent[b] = found
            found += 1
            if 2 * found >= count - 1:
                break
    parent[parent < 0] = found
    return parent


class Forest:
    """A tree of balls for each part position of some vectors.

    ``levels`` go from the roots down: (parent in the level above, part position, count, sum, centre, radius) of balls.
    ``points`` are the parts in the order of the last level's balls, ``ball`` and ``row`` say which ball and vector.
    """

    def __init__(self, levels: list[tuple[np.ndarray, ...]], points: np.ndarray, ball: np.ndarray, row: np.ndarray):
        self.levels, self.points, self.ball, self.row = levels, points, ball, row

    @classmethod
    def build(cls, vectors: np.ndarray, parts: int) -> Forest:
        rows, width = vectors.shape
        points = vectors.reshape(rows, parts, width // parts).transpose(1, 0, 2).reshape(parts * rows, -1)
        part, row = np.divmod(np.arange(parts * rows), rows)
        groups = part
        anchors, inner = [max(1, round(n)) for n in (rows**0.5, rows**0.25)]
        above = []
        for count in (anchors, inner):
            groups = groups * count + _anchors(points, groups, count)
            order = np.argsort(groups, kind="stable")
            points, part, row, groups = points[order], part[order], row[order], groups[order]
            above = [a[order] for a in above] + [groups]
        # Renumber the balls of both levels from 0.
        middle, ball = (np.unique(a, return_inverse=True)[1] for a in (above[0], groups))
        begin = _starts(ball)
        levels = [cls._balls(middle[begin], part[begin], np.diff(np.r_[begin, len(ball)]), np.add.reduceat(points, begin))]
        levels[0] = (*levels[0], np.sqrt(np.maximum.reduceat(_squares(points - levels[0][4][ball]), begin)))
        parents = middle[begin]
        while True:
            level = cls._around(levels[0], parents)
            levels.insert(0, level)
            if len(level[1]) == parts:
                break
            parents, found = np.empty(len(level[1]), np.int64), 0
            for p in range(parts):
                own = np.flatnonzero(level[1] == p)
                parents[own] = found + _pairs(level[4][own], level[5][own])
                found = parents[own].max() + 1
            levels[0] = (parents, *level[1:])
        return cls(levels, points, ball, row)

    @staticmethod
    def _balls(parents, part, count, total):
        return parents, part, count, total, total / count[:, None]

    @classmethod
    def _around(cls, inside: tuple[np.ndarray, ...], parents: np.ndarray) -> tuple[np.ndarray, ...]:
        """The balls that hold the balls ``inside``, whose numbers are ``parents``."""
        size = parents.max() + 1
        part, count, total, radius = np.zeros(size, np.int64), np.zeros(size, np.int64), np.zeros((size, inside[3].shape[1]), np.int64), np.zeros(size)
        part[parents] = inside[1]
        np.add.at(count, parents, inside[2])
        np.add.at(total, parents, inside[3])
        ball = cls._balls(part, part, count, total)
        np.maximum.at(radius, parents, np.sqrt(_squares(inside[4] - ball[4][parents])) + inside[5])
        return *ball, radius

    def assign(self, codebooks: np.ndarray, owned: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], None]) -> None:
        """Calls ``owned(part positions, entries, counts, sums)`` for balls and single parts with their nearest entry,
        and leaves the entries of all parts in ``self.entry``."""
        entries = codebooks.shape[1]
        candidates, owner = np.ones((codebooks.shape[0], entries), bool), np.full(codebooks.shape[0], -1)
        for parents, part, count, total, centre, radius in self.levels:
            candidates, owner = candidates[parents], owner[parents]
            open_ = np.flatnonzero(owner < 0)
            book = codebooks[part[open_]]
            away = np.where(candidates[open_], _squares(book - centre[open_][:, None]), np.inf)
            best = away.argmin(axis=1)
            at = np.arange(len(open_))
            lead = away - away[at, best][:, None]
            # Rounding is far below the margin, and a tie is never decided here.
            needed = 2 * radius[open_][:, None] * np.sqrt(_squares(book - book[at, best][:, None])) + 1e-9 * (away + 1)
            left = candidates[open_] & ~(lead > needed)
            left[at, best] = True
            candidates[open_] = left
            whole = left.sum(axis=1) == 1
            now = open_[whole]
            owner[now] = best[whole]
            owned(part[now], owner[now], count[now], total[now])
        self.entry = owner[self.ball]
        part = self.levels[-1][1][self.ball]
        for p in range(codebooks.shape[0]):
            single = np.flatnonzero((part == p) & (self.entry < 0))
            if len(single):
                points = self.points[single]
                away = sum((points[:, i, None] - codebooks[p, :, i]) ** 2 for i in range(points.shape[1]))
                away[~candidates[self.ball[single]]] = np.iinfo(np.int64).max
                self.entry[single] = away.argmin(axis=1)
                owned(part[single], self.entry[single], np.ones(len(single), np.int64), points)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        arrays = {f"level{i}_{k}": a for i, level in enumerate(self.levels) for k, a in enumerate(level)}
        np.savez(out, points=self.points, ball=self.ball.astype(np.int32), row=self.row.astype(np.int32), **arrays)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        with np.load(io.BytesIO(data)) as found:
            depth = sum(name.endswith("_0") for name in found.files)
            levels = [tuple(found[f"level{i}_{k}"] for k in range(6)) for i in range(depth)]
            return cls(levels, found["points"], found["ball"], found["row"])


class VectorCodes:
    """Codes of the vectors in ``vectors`` (vec_id, embedding, label) and their codebooks."""

    def __init__(self, vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS):
        rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.col("label").cast("long").alias("label"))
        rows = rows.where(usable(F.col("embedding")))
        self.parts = parts
        width = -(-dimensions(rows) // parts) * parts
        self._forests = materialize(self._grow(rows, width), "part-trees")
        first = rows.select("vec_id").where("vec_id is not null").distinct().orderBy("vec_id").limit(entries)
        start = rows.join(F.broadcast(first), "vec_id").groupBy("vec_id").agg(F.min("embedding").alias("embedding")).orderBy("vec_id").toArrow().combine_chunks()
        whole = np.zeros((0, width), np.int64)
        if start.num_rows:
            whole = np.floor(matrix(start["embedding"].combine_chunks(), width) * SCALE).astype(np.int64)
        #: Whole numbers by part position, entry and position within the part.
        self.codebooks = whole.reshape(len(whole), parts, width // parts).transpose(1, 0, 2)
        for _ in range(rounds if len(whole) else 0):
            self._improve()

    def _grow(self, rows: DataFrame, width: int) -> DataFrame:
        parts, most = self.parts, max(64, TREE_NUMBERS // width)

        def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting: list[pa.RecordBatch] = []

            def planted() -> pa.RecordBatch:
                table = pa.Table.from_batches(waiting).combine_chunks()
                waiting.clear()
                vectors = np.floor(matrix(table["embedding"].combine_chunks(), width) * SCALE).astype(np.int64)
                columns = [pa.array([table[c].to_pylist()], pa.list_(pa.int64())) for c in ("vec_id", "label")]
                return pa.record_batch([*columns, pa.array([Forest.build(vectors, parts).to_bytes()])], ["vec_ids", "labels", "forest"])

            for batch in batches:
                for at in range(0, batch.num_rows, most):
                    waiting.append(batch.slice(at, most))
                    if sum(b.num_rows for b in waiting) >= most:
                        yield planted()
            if waiting:
                yield planted()

        return rows.mapInArrow(in_small_batches(grow), "vec_ids array<long>, labels array<long>, forest binary")

    def _improve(self) -> None:
        """Moves every entry to the mean of its parts, rounded down."""
        books = self.codebooks

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)

            def add(part: np.ndarray, entry: np.ndarray, count: np.ndarray, total: np.ndarray) -> None:
                np.add.at(counts, (part, entry), count)
                np.add.at(sums, (part, entry), total)

            for batch in batches:
                for forest in batch.column("forest"):
                    Forest.from_bytes(forest.as_py()).assign(books, add)
            part, entry = np.nonzero(counts)
            yield pa.record_batch(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                ["part", "entry", "count", "sums"],
            )

        added = self._forests.select("forest").mapInArrow(add_up, "part long, entry long, count long, sums array<long>")
        totals = added.groupBy("part", "entry").agg(F.sum("count"), *[F.sum(F.col("sums")[i]) for i in range(books.shape[2])])
        moved = books.copy()
        for part, entry, count, *sums in totals.collect():
            moved[part, entry] = [s // count for s in sums]
        self.codebooks = moved

    def codes(self) -> DataFrame:
        """(vec_id, label, code, error): two hex digits for each part, and the squared distance to the entries."""
        books = self.codebooks

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, labels, data in zip(*batch.columns, strict=True):
                    forest = Forest.from_bytes(data.as_py())
                    forest.assign(books, lambda *_: None)
                    part = forest.levels[-1][1][forest.ball]
                    codes, errors = np.zeros((len(ids), books.shape[0]), np.uint8), np.zeros(len(ids), np.int64)
                    codes[forest.row, part] = forest.entry
                    np.add.at(errors, forest.row, _squares(forest.points - books[part, forest.entry]))
                    yield pa.record_batch([ids.values, labels.values, pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], ["vec_id", "label", "code", "error"])

        return self._forests.mapInArrow(encode, "vec_id long, label long, code string, error long")

    def digest(self) -> str:
        """SHA-256 of all entries' numbers, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding as a code of 16 parts, with its error and that of its label."""
    found = VectorCodes(spark.read.parquet(f"{tables}/embeddings.parquet"))
    codes = materialize(found.codes(), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(found.digest()).alias("codebooks_sha256")
    )
