"""Shards of nearly equal size, cut by a histogram sort.

Documents are ordered by a key whose upper bits are a hash of the text and whose
lower bits differ between copies. To cut this order into shards, every task counts
the exact bytes below a set of candidate boundaries. Where no boundary comes close
enough to a wanted one, the next round probes between its neighbours, until all are
within tolerance or a single document is left between them. Only then are documents
exchanged, once, into ranges that are sorted on their own.

Equal texts are neighbours and share a shard, unless that moves a boundary by more
than the tolerance: so a text with very many copies is split. A document is never
split, so small tables with long documents have less equal shards.

Defined results: a null text has no bytes; an empty table has no rows; repeated rows
and repeated ids are documents of their own; with fewer documents than shards some
shards stay empty.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.sources.files import materialize

SHARDS = 8
#: How far a boundary may lie from the wanted one, as a share of a shard.
TOLERANCE = 0.005
#: Text in a range that one task sorts, at most about.
RANGE_BYTES = 512 << 20
#: Candidate boundaries of the first round, and later between two neighbours.
FIRST_PROBES, PROBES = 4096, 256
#: Lower bits of the key, which differ between documents of the same text.
COPY_BITS = 24

_FIRST_KEY, _LAST_KEY = -(1 << 63), (1 << 63) - 1


def _key(text: Column) -> Column:
    copies = (1 << COPY_BITS) - 1
    row = F.xxhash64(F.monotonically_increasing_id())
    return F.xxhash64(text).bitwiseAND(F.lit(~copies)).bitwiseOR(row.bitwiseAND(F.lit(copies)))


class _Order:
    """What is known of the order: documents and bytes below some keys."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self.keys, self.below = [_FIRST_KEY], {_FIRST_KEY: (0, 0)}
        self.documents, self.bytes = self._count_between(_evenly(_FIRST_KEY, _LAST_KEY, FIRST_PROBES))

    def _count_between(self, probes: list[int]) -> tuple[int, int]:
        """Counts the bytes between probes in every task and adds the keys around each gap; returns the totals."""
        bounds = np.array(probes, np.int64)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            documents, sizes = np.zeros((2, len(bounds) + 1), np.int64)
            least, greatest = np.full(len(documents), _LAST_KEY), np.full(len(documents), _FIRST_KEY)
            for batch in batches:
                keys, size = batch.column("key").to_numpy(), batch.column("size").to_numpy()
                place = np.searchsorted(bounds, keys, side="right")
                np.add.at(documents, place, 1)
                np.add.at(sizes, place, size)
                np.minimum.at(least, place, keys)
                np.maximum.at(greatest, place, keys)
            used = np.flatnonzero(documents)
            yield pa.record_batch([pa.array(c[used]) for c in (np.arange(len(documents)), documents, sizes, least, greatest)], ["place", "documents", "bytes", "least", "greatest"])

        counted = self._rows.select("key", "size").mapInArrow(count, "place long, documents long, bytes long, least long, greatest long")
        sums = counted.groupBy("place").agg(F.sum("documents"), F.sum("bytes"), F.min("least"), F.max("greatest"))
        documents = size = 0
        for _, n, b, least, greatest in sorted(map(tuple, sums.collect())):
            self.below[least] = documents, size
            documents, size = documents + n, size + b
            if greatest < _LAST_KEY:
                self.below[greatest + 1] = documents, size
        self.keys = sorted(self.below)
        self.sizes = [self.below[k][1] for k in self.keys]
        return documents, size

    def nearest(self, wanted: float) -> tuple[int, float, tuple[int, int] | None]:
        """The known key that has about ``wanted`` bytes below it, how far it is off, and the keys to search between."""
        at = min(bisect_left(self.sizes, wanted), len(self.keys) - 1)
        low, high = self.keys[max(at - 1, 0)], self.keys[at]
        off, key = min((abs(self.below[k][1] - wanted), k) for k in (low, high))
        several = self.below[high][0] - self.below[low][0] > 1 and high - low > 1
        return key, off, (low, high) if several else None

    def cut(self, wanted: list[tuple[float, float]]) -> list[int]:
        """Keys with about the wanted bytes below them; ``wanted`` has (bytes, tolerance)."""
        while True:
            found = [self.nearest(size) for size, _ in wanted]
            gaps = {gap for (_, off, gap), (_, allowed) in zip(found, wanted, strict=True) if gap and off > allowed}
            if not gaps:
                return [key for key, _, _ in found]
            self._count_between(sorted({p for low, high in gaps for p in (low, *_evenly(low, high, PROBES), high)}))


def _evenly(low: int, high: int, count: int) -> list[int]:
    """Up to ``count`` keys between two others, between different texts if possible."""
    probes = {low + (high - low) * i // (count + 1) for i in range(1, count + 1)}
    between_texts = {-(-p >> COPY_BITS) << COPY_BITS for p in probes}
    return sorted(p for p in between_texts if low < p < high) or sorted(p for p in probes if low < p < high)


def shard(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(document, size, shard, slot): every row of ``documents`` as a struct, its bytes and its place.

    Sizes count the text's UTF-8 bytes plus one. Slots number each shard's documents from 0.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    stored = materialize(
        documents.select(F.struct("*").alias("document"), (F.octet_length(text) + 1).cast("long").alias("size"), _key(text).alias("key")),
        "documents-to-shard",
    )
    order = _Order(stored)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = -(-max(tasks, order.bytes // RANGE_BYTES) // shards)
    per_range = order.bytes / (shards * ranges)
    allowed = [TOLERANCE * per_range * ranges if i % ranges == 0 else per_range / 4 for i in range(1, shards * ranges)]
    cuts = order.cut([(i * per_range, a) for i, a in enumerate(allowed, 1)]) if order.bytes else [_LAST_KEY] * len(allowed)
    cuts = np.maximum.accumulate(np.array(cuts, np.int64))
    first = [0, *(order.below.get(int(k), (0, 0))[0] for k in cuts)]
    # A row for each range that a task sorts, so its size is bounded by the text in a range.
    places = spark.createDataFrame([(i, i // ranges, n - first[i - i % ranges]) for i, n in enumerate(first)], "range int, shard int, first long")

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="right").astype(np.int32))

    number = F.row_number().over(Window.partitionBy("range").orderBy("key"))
    return (
        stored.withColumn("range", range_of("key")).withColumn("number", number).join(F.broadcast(places), "range")
        .select("document", "size", "shard", (F.col("first") + F.col("number") - 1).alias("slot"))
    )


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, with a checksum of each text."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    return shard(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "document.doc_id", "size", F.crc32(text).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
