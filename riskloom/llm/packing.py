"""Best-fit packing of tokenised documents into sequences of 2048 tokens.

The packing is planned on a histogram of lengths: at most 2048 counts, however
many documents there are. Lengths are placed from the longest to the shortest,
each into the fullest sequences that still have room, and always for many equal
sequences at once. The plan is a short list of slots: so many pieces of this
length, from this sequence on, at this offset. Pieces are then numbered within
their length and take the slots by that number. Numbers come from counts per
task, so no length is ever sorted in one place.

Only documents longer than a sequence are cut. Null and empty texts are one
piece with the closing id alone.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import in_small_batches
from riskloom.llm.bpe import REMEMBERED_PIECES, WordBpe, text_parts, tokenizer_file
from riskloom.sources.files import materialize

SEQUENCE_TOKENS = 2048
END_ID = 0

_SLOTS = "length long, from_rank long, to_rank long, sequence_id long, offset long, per_sequence long"


class _WordIds(dict):
    """Remembers the tokenizer's ids of each word, as little-endian 32-bit numbers."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.model = Tokenizer.from_str(tokenizer_json).model
        self.rules = WordBpe(tokenizer_json)

    def __missing__(self, word: str | int) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        # The model takes a word as the symbols of its bytes, and special tokens come as ids.
        ids = [word] if isinstance(word, int) else [t.id for t in self.model.tokenize(self.rules.as_symbols(word))]
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found


class _Ids(dict):
    """Remembers the ids of each part of a text between spaces, made up of those of its words."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.words = _WordIds(tokenizer_json)

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        found = self[part] = b"".join([self.words[w] for w in self.words.rules.split_words(part)])
        return found

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text_parts(text)))


def token_pieces(documents: DataFrame, tokenizer_json: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``sequence_tokens`` ids, with the writing task and the piece's number there within its length."""
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, seen, task = _Ids(shared.value), np.zeros(sequence_tokens + 1, np.int64), TaskContext.get().partitionId()
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            out: list[list[int | None]] = [[], [], [], [], [], []]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = ids_of.of(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    part = ids[start : start + 4 * sequence_tokens]
                    length = len(part) // 4
                    for column, value in zip(out, (doc_id, piece, start // 4, length, zlib.crc32(part), int(seen[length])), strict=True):
                        column.append(value)
                    seen[length] += 1
            yield pa.record_batch(
                [pa.array(c, pa.int32() if i == 1 else pa.int64()) for i, c in enumerate(out)] + [pa.array([task] * len(out[0]), pa.int32())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "number", "task"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        in_small_batches(cut), "doc_id long, piece int, start long, length long, ids_crc32 long, number long, task int"
    )


def plan_slots(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit plan for ``counts`` of pieces by length, longest first.

    A slot (length, from_rank, to_rank, sequence_id, offset, per_sequence) takes
    the pieces of these ranks, ``per_sequence`` of them one behind the other in
    each of the sequences from ``sequence_id`` on.
    """
    slots = []
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges (first sequence, number) of that room
    sequences = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            free = min((r for r in room if r >= length), default=0)
            if free:
                first, number = room[free].pop()
                if not room[free]:
                    del room[free]
            else:
                free, first, number = capacity, sequences, -(-left // (capacity // length))
                sequences += number
            each = free // length
            full = min(number, left // each)
            takes = [(first, full, each)] if full else []
            if full < number and (some := min(left - full * each, each - 1)):
                takes.append((first + full, 1, some))
            used = sum(n for _, n, _ in takes)
            for start, n, per in takes:
                slots.append((length, rank, rank + n * per, start, capacity - free, per))
                rank, left = rank + n * per, left - n * per
                if free - per * length:
                    room.setdefault(free - per * length, []).append((start, n))
            if used < number:
                room.setdefault(free, []).append((first + used, number - used))
    return slots


def pack(documents: DataFrame, tokenizer_json: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    spark = documents.sparkSession
    parts = materialize(token_pieces(documents, tokenizer_json, sequence_tokens), "token-pieces")
    by_task = parts.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # The plan depends on the capacity, not on the number of documents, so it is safe to broadcast.
    slots = F.broadcast(spark.createDataFrame(plan_slots(counts, sequence_tokens), _SLOTS))
    ranked = parts.join(first, ["length", "task"]).withColumn("rank", F.col("earlier") + F.col("number"))
    place = F.col("rank") - F.col("from_rank")
    return (
        ranked.join(slots.withColumnRenamed("length", "slot_length"), (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank")))
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("sequence_id") + F.floor(place / F.col("per_sequence"))).cast("long").alias("sequence_id"),
            (F.col("offset") + place % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens of the word tokenizer."""
    return pack(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file())
