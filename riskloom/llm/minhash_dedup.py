"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A document is the set of its distinct five-word shingles. Two small collections
of MinHash keys are computed per document; every pair of one key from each
collection is a table key, so 2 x 9 keys of two MinHashes (36 in all) serve 81
tables that would otherwise need 324. Two documents at the similarity threshold
of 0.75 share a table key with probability 0.998, more similar ones more surely.

Documents with equal sets are collapsed first. In each table bucket every
member is compared with the bucket's smallest document, and in every eighth table
also with a document drawn for the bucket, which joins most groups at little cost.
Buckets whose members are still in different components are then searched
completely: two sets that reach the threshold share one of their rarest shingles,
so all their documents are joined by those, however large a bucket is, and every
pair from different components that can still reach the threshold is compared.
All comparisons use the full shingle sets of whole texts.

Defined results: null and wordless texts have an empty set and link with
nothing; fewer than five words count as one shingle; rows that repeat a doc_id
are the same document and each get a row; a null doc_id links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import in_small_batches
from riskloom.llm.components import connected_components
from riskloom.llm.hashing import Runs, WordHashes, mix, signed
from riskloom.sources.files import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
KEYS_PER_COLLECTION = 9
HASHES_PER_KEY = 2
#: Documents whose shingles are counted to tell common from rare ones, and common shingles that are told apart.
COUNTED_DOCUMENTS, COMMON_SHINGLES = 10_000, 200_000

_SEEDS = mix(np.arange(1, 2 * KEYS_PER_COLLECTION * HASHES_PER_KEY + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_set(text: str | None, memo: WordHashes) -> np.ndarray:
    """Sorted distinct shingle fingerprints; only A-Z are lower-cased, words end at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(Runs(memo.of(words)).all(min(SHINGLE_WORDS, len(words))))


def table_keys(shingles: np.ndarray) -> np.ndarray:
    """The document's key in each table: all pairs of a key from either collection."""
    lowest = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        part = shingles[i : i + 4096, None] * _SEEDS
        np.minimum(lowest, (part ^ (part >> np.uint64(32))).min(axis=0), out=lowest)
    keys = mix(lowest.reshape(2, KEYS_PER_COLLECTION, HASHES_PER_KEY) + _SEEDS.reshape(2, KEYS_PER_COLLECTION, HASHES_PER_KEY))
    first, second = np.bitwise_xor(keys[:, :, 0], keys[:, :, 1] * np.uint64(31))
    return mix(first[:, None] + second * np.uint64(0x94D049BB133111EB)).ravel()


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memo = WordHashes()
    for batch in batches:
        sizes, whole, keys, offsets = [], [], [], [0]
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), memo)
            sizes.append(len(shingles))
            whole.append(int(signed(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles)))[0]))
            if len(shingles):
                keys.append(signed(table_keys(shingles)))
            offsets.append(offsets[-1] + (KEYS_PER_COLLECTION**2 if len(shingles) else 0))
        flat = pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64))
        yield pa.record_batch(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(whole, pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)],
            ["doc_id", "n_shingles", "set_key", "keys"],
        )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets reach the threshold."""
    memo = WordHashes()
    last, last_set = None, None
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("text_a"), batch.column("text_b"), strict=True):
            a, b = a.as_py(), b.as_py()
            if last_set is None or b != last:
                last, last_set = b, shingle_set(b, memo)
            own = shingle_set(a, memo)
            shared = len(np.intersect1d(own, last_set, assume_unique=True))
            keep.append(shared > 0 and 100 * shared >= SIMILAR_PERCENT * (len(own) + len(last_set) - shared))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a").filter(pa.array(keep)), batch.column("b").filter(pa.array(keep))], ["a", "b"]
        )


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Links among the candidate ``pairs`` (a, b), by the texts of both."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return materialize(pairs.join(left, "a").join(right, "b").mapInArrow(in_small_batches(_similar), "a long, b long"), "near-links")


def _common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of the counted documents hold, in order, and their counts."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordHashes()
        for batch in batches:
            for text in batch.column("text"):
                yield pa.record_batch([pa.array(signed(shingle_set(text.as_py(), memo)))], ["shingle"])

    share = max(1, texts.count() // COUNTED_DOCUMENTS)
    counted = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text")
    common = (
        counted.mapInArrow(in_small_batches(sets), "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
        .where("n > 1").orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).toArrow()
    )
    shingles, counts = common["shingle"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def rarest(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first shingles of a set, rare ones first, of which any similar set holds at least one.

    A similar set shares at least SIMILAR_PERCENT of these shingles, so it cannot
    lack all of the first ones. All sets are ordered by the same counts.
    """
    times = np.zeros(len(shingles), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        times = np.where(common[at] == shingles, counts[at], 0)
    return shingles[np.lexsort((shingles, times))][: len(shingles) * (100 - SIMILAR_PERCENT) // 100 + 1]


def _across_components(members: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """All pairs (a, b) from different components that can be similar, among documents of buckets with several components."""
    labelled = members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )
    several = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    labels = labelled.join(several, "key", "left_semi").select("doc_id", "component").distinct()
    texts = materialize(texts.select("doc_id", "text").join(labels, "doc_id"), "open-texts")
    common, counts = _common_shingles(texts)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordHashes()
        for batch in batches:
            sets = [shingle_set(text.as_py(), memo) for text in batch.column("text")]
            firsts = [signed(rarest(x, common, counts)) for x in sets]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("component"), pa.array(map(len, sets), pa.int64()), pa.array(firsts, pa.list_(pa.int64()))],
                ["doc_id", "component", "size", "firsts"],
            )

    listed = materialize(
        texts.select("doc_id", "component", "text").mapInArrow(
            in_small_batches(first_shingles), "doc_id long, component long, size long, firsts array<long>"
        ),
        "first-shingles",
    ).select("doc_id", "component", "size", F.posexplode("firsts").alias("place", "shingle"))
    # Most documents of a large group are in one component; they needn't meet each other.
    main = (
        listed.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
        .agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("components")).where("components > 1")
    )
    listed = materialize(
        listed.join(main, "shingle").select("shingle", "doc_id", "component", "size", "place", (F.col("component") == F.col("main")).alias("in_main")),
        "shared-shingles",
    )
    # Of two similar sets the smaller one shares so much that fewer of its shingles do.
    union, both = 100 + SIMILAR_PERCENT, SIMILAR_PERCENT
    small = listed.where((F.col("size") - F.col("place")) * union >= 2 * both * F.col("size"))
    small = small.select("shingle", *(F.col(c).alias(f"small_{c}") for c in ("doc_id", "component", "size", "place", "in_main")))
    # At the first shingle that both hold, no more can be shared than what follows in either.
    possible = (
        (F.col("small_component") != F.col("component"))
        & (F.struct("small_size", "small_doc_id") < F.struct("size", "doc_id"))
        & (F.least(F.col("small_size") - F.col("small_place"), F.col("size") - F.col("place")) * union >= both * (F.col("small_size") + F.col("size")))
    )
    met = small.where("not small_in_main").join(listed, "shingle").where(possible).unionByName(
        small.where("small_in_main").join(listed.where("not in_main"), "shingle").where(possible)
    )
    return met.select(F.greatest("doc_id", "small_doc_id").alias("a"), F.least("doc_id", "small_doc_id").alias("b")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id, kept."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed_rows = materialize(
        rows.mapInArrow(in_small_batches(_signatures), "doc_id long, n_shingles long, set_key long, keys array<long>"), "signatures"
    )
    sets = signed_rows.where("n_shingles > 0 and doc_id is not null")
    representatives = materialize(sets.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    keyed = (
        sets.join(representatives, ["set_key", "doc_id"], "left_semi").select("doc_id", F.explode("keys").alias("key"))
    )
    drawn = F.min(F.struct(F.xxhash64("key", "doc_id"), "doc_id"))["doc_id"]
    buckets = keyed.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), drawn.alias("drawn"))
    members = materialize(keyed.join(buckets.where("low < high").drop("high"), "key"), "buckets")
    texts = materialize(
        rows.join(members.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"]), "bucket-texts"
    )
    partners = F.when(F.pmod("key", F.lit(8)) == 0, F.array("low", "drawn")).otherwise(F.array("low"))
    tried = materialize(
        members.select("doc_id", F.explode(partners).alias("partner")).where("doc_id != partner")
        .select(F.greatest("doc_id", "partner").alias("a"), F.least("doc_id", "partner").alias("b")).distinct(),
        "pairs",
    )
    members = members.select("key", "doc_id")
    links = _confirm(tried, texts)
    components = materialize(connected_components(links), "components")
    pairs = materialize(_across_components(members, components, texts).join(tried, ["a", "b"], "left_anti"), "pairs")
    links = links.union(_confirm(pairs, texts))
    components = materialize(connected_components(links), "components")
    resolved = representatives.join(components, representatives["doc_id"] == components["node"], "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")
    )
    return (
        signed_rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
        .join(resolved, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNull(), F.lit(None)).otherwise(F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate components of every document, to train on one text of each group."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that stay: the smallest doc_id of each group, once."""
    kept = near_duplicates(documents).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    known = documents.join(kept, documents["doc_id"] == kept["kept_id"], "left_semi").dropDuplicates(["doc_id"])
    return known.unionByName(documents.where("doc_id is null"))
