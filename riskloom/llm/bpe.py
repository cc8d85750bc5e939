"""BPE encoding and decoding with a pair occurrence index, by the rules of a tokenizer file.

A text is cut into words. Each task encodes a word once and remembers its ids. New words of a
text are encoded together: an index maps every adjacent pair of symbols to all
its positions, the lowest rank that occurs is merged at all of them, and only
the neighbouring pairs are updated. Decoding joins the symbols by spaces, as the file has no decoder.

Defined results: null counts as an empty text, which has no ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import in_small_batches

WORD_TOKENIZER = "word_bpe_49k.json"
#: Words or pieces of text that a task remembers, at most; it then starts anew.
REMEMBERED_PIECES = 250_000

def tokenizer_file(folder: str | None = None) -> str:
    """Text of the word tokenizer's file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def text_parts(text: str) -> list[str]:
    """Parts of a text between spaces and line ends, which no word or special token holds."""
    return text.replace("\n", " ").split(" ")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a tokenizer file of the word-BPE kind."""

    def __init__(self, tokenizer_json: str):
        rules = json.loads(tokenizer_json)
        model = rules["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.symbols = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        self.merges = {
            (self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(model["merges"])
        }
        self.bytes = byte_symbols()
        self.words = regex.compile(rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known: dict[str | int, tuple[int, str, str]] = {}

    def split_words(self, text: str) -> Iterator[int | str]:
        """Words of a text, and ids of special tokens."""
        parts = self.special_parts.split(text) if self.special_parts and "<|" in text else [text]
        for part in parts:
            if part in self.special:
                yield self.special[part]
            else:
                # Letters are lower-cased one by one, so a final capital sigma has no special form.
                yield from self.words.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())

    def as_symbols(self, word: str) -> str:
        """The word's bytes as the vocabulary writes them."""
        return "".join([self.bytes[b] for b in word.encode("utf-8", "surrogatepass")])

    def _merge(self, symbols: list[int], ends: list[int]) -> None:
        """Merge in place: ``symbols`` of all words in a row, -1 where merged away; ``ends`` are the words' last places."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        for last in ends:
            after[last] = n
            if last + 1 < n:
                before[last + 1] = -1
        places: dict[tuple[int, int], list[int]] = {}
        merges = self.merges
        for i in range(n):
            if after[i] < n and (pair := (symbols[i], symbols[i + 1])) in merges:
                places.setdefault(pair, []).append(i)
        active = [(merges[pair][0], pair) for pair in places]
        heapq.heapify(active)
        while active:
            _, pair = heapq.heappop(active)
            merged = merges[pair][1]
            for i in sorted(places.pop(pair, ())):
                j = after[i]
                if j == n or symbols[i] != pair[0] or symbols[j] != pair[1]:
                    continue
                symbols[i], symbols[j] = merged, -1
                after[i] = k = after[j]
                if k < n:
                    before[k] = i
                for left, right in ((before[i], i), (i, k)):
                    if left >= 0 and right < n and (new := (symbols[left], symbols[right])) in merges:
                        if new not in places:
                            places[new] = []
                            heapq.heappush(active, (merges[new][0], new))
                        places[new].append(left)

    def learn(self, new: list[str | int]) -> None:
        """Encode words together and remember (number of ids, ids as text, symbols as text) of each."""
        symbols: list[int] = []
        starts = [0]
        for word in new:
            if isinstance(word, int):
                symbols.append(word)
            else:
                chars = list(self.as_symbols(word))
                chars[-1] += self.end
                symbols += [self.ids[c] for c in chars]
            starts.append(len(symbols))
        self._merge(symbols, [s - 1 for s in starts[1:]])
        for word, a, b in zip(new, starts, starts[1:], strict=False):
            ids = [s for s in symbols[a:b] if s >= 0]
            self.known[word] = (len(ids), " ".join(map(str, ids)), " ".join([self.symbols[i] for i in ids]))

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """(number of ids, ids joined by spaces, decoded text) of each text."""
        known = self.known
        for text in texts:
            words = list(self.split_words(text))
            if len(known) > REMEMBERED_PIECES:
                known.clear()
            new = [w for w in dict.fromkeys(words) if w not in known]
            if new:
                self.learn(new)
            found = [known[w] for w in words]
            yield sum([f[0] for f in found]), " ".join([f[1] for f in found]), " ".join([f[2] for f in found])


def encode_and_decode(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``documents``.

    The digests are of the ids and of the decoded text, so that long documents
    don't have to be stored twice to compare encodings.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        for batch in batches:
            digest = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
            rows = [(n, digest(ids), digest(text)) for n, ids, text in bpe.encode_batch([t.as_py() or "" for t in batch.column("text")])]
            counts, ids, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(in_small_batches(encode), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document under the word tokenizer."""
    return encode_and_decode(spark.read.parquet(f"{tables}/documents.parquet"), tokenizer_file())
