"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick over folded texts.

Folding lower-cases a text and maps look-alike letters and digits to the letters
they imitate, so disguised spellings match plain entries. Lexicon entries are
word beginnings, which also covers inflected forms, or whole words of up to three
letters. An automaton finds all of them in one pass over the text; matches inside an exception phrase do not
count. Repeats of an entry add ever less. The summed weights are divided by the
logarithm of the text's length in words, so that single hits matter less in long
texts, and a one-variable logistic curve turns the result into a score between 0
and 1.

Entries, weights, exception phrases and the curve are learned from labelled
texts. Learning uses at most ``SAMPLE_PER_CLASS`` labelled documents of each
class, drawn by a hash of their ids before any text is read, and of near copies
mostly one; scoring covers every text. A word becomes an entry when its texts are
so often toxic that chance can't explain it, however rare or short it is.

Defined results: null and empty texts have no hits and score like any text
without hits; where all labels are equal, or there are none, every score is the
share of toxic labels, 1 or 0; repeated rows of a document are scored each, and
repeated labels count once.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import in_small_batches
from riskloom.llm.hashing import Runs, WordHashes, signed
from riskloom.sources.files import materialize

#: Labelled documents of each class that the lexicon is learned from, at most.
SAMPLE_PER_CLASS = 4000
#: Lengths of the word beginnings that can become entries; longer words also count whole.
STEM_LENGTHS = (4, 5, 6, 7, 8)
#: An entry occurs in at least so many toxic texts, and so many times as often as in clean ones.
LEAST_TEXTS, LEAST_RATIO = 3, 12.0
#: How much likelier its texts' labels are than by chance, as a logarithm: about one word in a thousand passes by luck.
LEAST_EVIDENCE = 7.0
FLAG_FROM = 0.3

#: Digits and signs, and the letters that they stand for in disguised words.
SUBSTITUTES = dict(zip("0134578@$", "oieastbas", strict=True))
#: Cyrillic and Greek letters, and the Latin letters that they look like.
HOMOGLYPHS = dict(zip("абвгеёзікмнорстухјѕԁɡαβεικνορτυχω", "abbreesikmhopctyxjsdgabeiknoptuxw", strict=True))
_ZERO_WIDTH = dict.fromkeys("\u200b\u200c\u200d\u2060\ufeff\xad")
_FOLD = str.maketrans(SUBSTITUTES | HOMOGLYPHS | _ZERO_WIDTH)
_WORD = re.compile(r"[^\W\d_]+")


def fold(text: str | None) -> str:
    """Lower-case text with look-alikes, full-width letters and in-word substitutes made plain."""
    text = text or ""
    if not text.isascii():
        if any(ch in text for ch in "ａｅｉｏｕＡＥＩＯＵ"):
            text = unicodedata.normalize("NFKC", text)
    return text.lower().translate(_FOLD)


@dataclass
class Lexicon:
    """Entries with weights, exception phrases, and the curve from weight to score."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    slope: float = 0.0
    offset: float = -50.0

    def automaton(self) -> ahocorasick.Automaton:
        """Finds " entry" for word beginnings and " phrase " for exceptions."""
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, None))
        if len(found):
            found.make_automaton()
        return found

    def scores(self, texts: pa.Array, automaton: ahocorasick.Automaton) -> np.ndarray:
        """Scores of an Arrow column of texts."""
        x = np.array([toxic_weight(_WORD.findall(fold(t.as_py())), automaton) for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(self.slope * x + self.offset, -50, 50)))


def toxic_weight(words: list[str], automaton: ahocorasick.Automaton) -> float:
    """Summed weights over the logarithm of the number of words; the longest entry counts for each word."""
    if not words or not len(automaton):
        return 0.0
    line = f" {' '.join(words)} "
    best: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(line):
        start = end - length + 1
        if weight is None:
            excused.append((end - length, end))
        else:
            best[start] = weight
    hits = Counter(
        (line[s : line.index(" ", s)], w) for s, w in best.items() if not any(a <= s < b for a, b in excused)
    )
    return sum(w * (1 + math.log(n)) for (_, w), n in hits.items()) / math.log2(len(words) + 2)


def _first_of_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each text's smallest five-word fingerprint, which near copies mostly share."""
    memo = WordHashes()
    for batch in batches:
        keys = []
        for text in batch.column("text"):
            words = fold(text.as_py()).encode("utf-8", "surrogatepass").split()
            keys.append(int(signed(Runs(memo.of(words)).all(min(5, len(words))).min(keepdims=True))[0]) if words else 0)
        yield batch.append_column("copy_key", pa.array(keys, pa.int64()))


def _stems(words: set[str]) -> set[str]:
    """Beginnings of words, and short words with the space that ends them."""
    return {w[:n] for w in words for n in STEM_LENGTHS if len(w) >= n} | {w if len(w) > 3 else f"{w} " for w in words}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold a stem, per task."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update(_stems(set(_WORD.findall(fold(text.as_py())))))
    stems = list(counts[0].keys() | counts[1].keys())
    yield pa.record_batch(
        [pa.array(stems, pa.string()), *(pa.array([counts[c][s] for s in stems], pa.int64()) for c in (1, 0))],
        ["stem", "toxic", "clean"],
    )


def _choose(rows: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights of the shortest stems that mark toxic texts; longer ones must be clearly stronger."""
    weights: dict[str, float] = {}
    for stem, t, c in sorted(rows, key=lambda r: (len(r[0]), r[0])):
        weight = math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))
        known = max((weights[stem[:n]] for n in range(1, len(stem)) if stem[:n] in weights), default=0.0)
        if weight >= math.log(LEAST_RATIO) and weight > known + 1:
            weights[stem] = weight
    return weights


def _evidence(share: float) -> Column:
    """Log-likelihood of a stem's labels over that of labels drawn with the overall ``share`` of toxic ones."""
    texts = F.col("toxic") + F.col("clean")
    parts = [F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (texts * s))).otherwise(0.0) for c, s in (("toxic", share), ("clean", 1 - share))]
    return parts[0] + parts[1]


def _phrases(words: list[str], weights: dict[str, float]) -> set[str]:
    """Two-word phrases around the words that an entry matches."""
    found = set()
    for i, word in enumerate(words):
        if f"{word} " in weights or any(word[:n] in weights for n in range(STEM_LENGTHS[0], len(word) + 1)):
            found.update(" ".join(words[a : a + 2]) for a in (i - 1, i) if a >= 0 and a + 2 <= len(words))
    return found


def _fit_curve(x: np.ndarray, y: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve by Newton steps; classes count by their real share."""
    weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    design, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - [0.01 * beta[0], 0.0]
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + np.diag([0.01, 1e-6])
        beta = beta + np.clip(np.linalg.solve(bend, slope), -4, 4)
    return float(beta[0]), float(beta[1])


def fit_lexicon(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn a lexicon from the texts of ``documents`` and ``labels`` (doc_id, toxic) of 0 or 1; other labels are ignored."""
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = materialize(known.join(documents.select("doc_id"), "doc_id", "left_semi"), "known-labels")
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Lexicon(offset=50.0 if 1 in totals else -50.0)
    drawn = [
        known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS) for c in (0, 1)
    ]
    # Only ids are drawn and sent to the tasks, at most SAMPLE_PER_CLASS of each class.
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    sample = materialize(
        texts.select("toxic", "text").mapInArrow(in_small_batches(_first_of_copies), "toxic int, text string, copy_key long")
        .dropDuplicates(["toxic", "copy_key"]),
        "labelled-sample",
    )
    drawn_totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = drawn_totals[1], drawn_totals[0]
    counts = (
        sample.mapInArrow(in_small_batches(_count_stems), "stem string, toxic long, clean long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") * clean >= LEAST_RATIO / 2 * F.col("clean") * toxic))
        .where(_evidence(toxic / (toxic + clean)) >= LEAST_EVIDENCE)
    )
    weights = _choose([tuple(r) for r in counts.collect()], toxic, clean)
    automaton_of = Lexicon(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = automaton_of.automaton()
        for batch in batches:
            words = [_WORD.findall(fold(t.as_py())) for t in batch.column("text")]
            yield pa.record_batch(
                [batch.column("toxic"), pa.array([toxic_weight(w, automaton) for w in words], pa.float64()),
                 pa.array([list(_phrases(w, weights)) for w in words], pa.list_(pa.string()))],
                ["toxic", "weight", "phrases"],
            )

    hits = sample.mapInArrow(in_small_batches(weigh), "toxic int, weight double, phrases array<string>").toPandas()
    use = {0: Counter(), 1: Counter()}
    for label, phrases in zip(hits["toxic"], hits["phrases"], strict=True):
        use[label].update(phrases)
    exceptions = frozenset(p for p, n in use[0].items() if n >= LEAST_TEXTS and n * toxic > 4 * use[1][p] * clean)
    slope, offset = _fit_curve(hits["weight"].to_numpy(), hits["toxic"].to_numpy(), totals[1] / (totals[0] + totals[1]))
    return Lexicon(weights, exceptions, slope, offset)


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``documents``; predicted is 1 from a score of 0.3."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            p = lexicon.scores(batch.column("text"), automaton)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(p, pa.float64()), pa.array((p >= FLAG_FROM).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(in_small_batches(score), "doc_id long, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for judging the scores."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels (doc_id, toxic) outside the held-out quarter."""
    return labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from the labelled ones."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    lexicon = fit_lexicon(documents, training_labels(spark.read.parquet(f"{tables}/labels.parquet")))
    return score_toxicity(documents, lexicon).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"
    )


def drop_toxic(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``documents`` that score below 0.3, with all their columns."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            scores = lexicon.scores(batch.column("text"), automaton)
            yield batch.filter(pa.array(scores < FLAG_FROM, pa.bool_()))

    return documents.mapInArrow(in_small_batches(clean), documents.schema)
