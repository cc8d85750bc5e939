"""Exact removal of long passages that already appear in an earlier document.

A passage is a window of 50 consecutive words. Every word covered by a window
that also starts in a document with a smaller doc_id is removed; windows are
judged on the input texts.

Windows are found without comparing documents pairwise. Each window is
represented by its smallest ten-word fingerprint, so equal windows always have
equal representatives, and neighbouring windows with the same representative
form one segment. Segments are about 20 windows long: the corpus-wide shuffles
carry one small row for each, not one for each word. A segment whose words all
appear in an earlier document is settled at once. Only where different segments
share a representative, as at the edges of copied passages, are the single
windows fingerprinted and matched. Every aggregation takes a minimum, which
combines before the shuffle, so a passage may occur in any share of the corpus.

Defined results: null texts have no words; rows that repeat a doc_id are one
document and never remove each other's text, whether their texts are equal or
not; a null doc_id keeps all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import in_small_batches
from riskloom.llm.hashing import Runs, WordHashes, mix, signed, sliding_min
from riskloom.sources.files import materialize

WINDOW_WORDS = 50
ANCHOR_WORDS = 10


def _words(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_key, anchor, segment, first, n): runs of window starts with one representative."""
    memo = WordHashes()
    names = ["doc_id", "text_key", "anchor", "segment", "first", "n"]
    for batch in batches:
        out: list[list[np.ndarray]] = [[] for _ in names]
        keys = batch.column("text_key").to_pylist()
        for doc_id, text_key, text in zip(batch.column("doc_id").to_pylist(), keys, batch.column("text"), strict=True):
            words = _words(text.as_py())
            if doc_id is None or len(words) < WINDOW_WORDS:
                continue
            runs = Runs(memo.of(words))
            anchors = sliding_min(runs.all(ANCHOR_WORDS), WINDOW_WORDS - ANCHOR_WORDS + 1)
            first = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
            n = np.diff(np.append(first, len(anchors)))
            for column, values in zip(
                out,
                (np.full(len(first), doc_id, np.int64), np.full(len(first), text_key, np.int64), signed(anchors[first]),
                 signed(mix(runs.of(first, n + (WINDOW_WORDS - 1)))), first.astype(np.int32), n.astype(np.int32)),
                strict=True,
            ):
                column.append(values)
        if out[0]:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in out], names)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_key, start, passage) for each window of the row's segments, wherever the document repeats it."""
    memo = WordHashes()
    for batch in batches:
        columns = (batch.column(c) for c in ("doc_id", "text_key", "text", "segments"))
        for doc_id, text_key, text, segments in zip(*columns, strict=True):
            runs = Runs(memo.of(_words(text.as_py())))
            passages = runs.all(WINDOW_WORDS)
            wanted = np.concatenate([passages[s["first"] : s["first"] + s["n"]] for s in segments.as_py()])
            starts = np.flatnonzero(np.isin(passages, wanted))
            yield pa.record_batch(
                [*(pa.array(np.full(len(starts), x.as_py(), np.int64)) for x in (doc_id, text_key)),
                 pa.array(starts.astype(np.int32)), pa.array(signed(passages[starts]))],
                ["doc_id", "text_key", "start", "passage"],
            )


def repeated_windows(documents: DataFrame) -> DataFrame:
    """(doc_id, text_key, first, n): window starts whose words also start in an earlier document."""
    kinds = "doc_id long, text_key long, anchor long, segment long, first int, n int"
    segments = materialize(documents.mapInArrow(in_small_batches(_segments), kinds), "segments")
    distinct = materialize(
        segments.groupBy("segment").agg(
            F.min(F.struct("doc_id", "first", "n", "anchor", "text_key")).alias("at"), F.max("doc_id").alias("last")
        ),
        "distinct-segments",
    )
    copied = distinct.where("last > at.doc_id").select("segment", F.col("at.doc_id").alias("earliest"))
    whole = segments.join(copied, "segment").where("doc_id > earliest").select("doc_id", "text_key", "first", "n")
    first_seen = distinct.select("at.*")
    shared = (
        first_seen.groupBy("anchor")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
        .where("low < high")
        .select("anchor")
    )
    open_segments = (
        first_seen.join(shared, "anchor").groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("first", "n")).alias("segments"))
    )
    texts = documents.join(open_segments, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "segments")
    windows = materialize(
        texts.mapInArrow(in_small_batches(_windows), "doc_id long, text_key long, start int, passage long"), "windows"
    )
    earliest = (
        windows.groupBy("passage")
        .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("last"))
        .where("earliest < last")
    )
    single = windows.join(earliest, "passage").where("doc_id > earliest")
    return whole.union(single.select("doc_id", "text_key", F.col("start").alias("first"), F.lit(1).alias("n")))


def _uncovered(text: str | None, spans: list[dict] | None) -> tuple[int, int, str]:
    """Words, words that the spans' windows cover, and the other words joined by one space."""
    words = _words(text)
    change = np.zeros(len(words) + 1, np.int32)
    for span in spans or ():
        change[span["first"]] += 1
        change[min(span["first"] + span["n"] + WINDOW_WORDS - 1, len(words))] -= 1
    covered = np.cumsum(change[:-1]) > 0
    removed = int(covered.sum())
    kept = [words[i] for i in np.flatnonzero(~covered)] if removed else words
    return len(words), removed, b" ".join(kept).decode("utf-8", "surrogatepass")


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_uncovered(t.as_py(), s.as_py()) for t, s in zip(batch.column("text"), batch.column("spans"), strict=True)]
        columns = zip(*found, strict=True) if found else ((), (), ())
        yield pa.record_batch(
            [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()), strict=True))],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def _texts(documents: DataFrame) -> DataFrame:
    """doc_id, text, and a key that tells different texts of one doc_id apart."""
    text = F.col("text").cast("string")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def _spans(documents: DataFrame) -> DataFrame:
    spans = F.collect_list(F.struct("first", "n")).alias("spans")
    return repeated_windows(_texts(documents)).groupBy("doc_id", "text_key").agg(spans)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents`` (doc_id, text): doc_id, n_words, n_removed, kept_text."""
    return _texts(documents).join(_spans(documents), ["doc_id", "text_key"], "left").mapInArrow(
        in_small_batches(_report), "doc_id long, n_words long, n_removed long, kept_text string"
    )


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut from text, and n_chars, if there, counted anew.

    Texts without such passages stay as they are; documents of which nothing is left go.
    """
    columns = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, stays = [], []
            for text, spans in zip(batch.column("text"), batch.column("repeated_spans"), strict=True):
                text, spans = text.as_py(), spans.as_py()
                texts.append(_uncovered(text, spans)[2] if spans else text)
                stays.append(not spans or bool(texts[-1]))
            changed = {"text": pa.array(texts, pa.string())}
            if "n_chars" in columns:
                sizes = [n if t is None or not s.is_valid else len(t) for n, t, s in zip(batch.column("n_chars").to_pylist(), texts, batch.column("repeated_spans"), strict=True)]
                changed["n_chars"] = pa.array(sizes, batch.schema.field("n_chars").type)
            yield pa.record_batch([changed.get(c, batch.column(c)) for c in columns], columns).filter(pa.array(stays, pa.bool_()))

    spans = _spans(documents).select(F.col("doc_id").alias("cut_id"), F.col("text_key").alias("cut_key"), F.col("spans").alias("repeated_spans"))
    same_text = (documents["doc_id"] == spans["cut_id"]) & (F.xxhash64(documents["text"]) == spans["cut_key"])
    joined = documents.join(spans, same_text, "left").drop("cut_id", "cut_key")
    return joined.mapInArrow(in_small_batches(cut), documents.schema)


def repeated_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """What passage removal leaves of every document: word counts and a digest of the kept words."""
    return remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
