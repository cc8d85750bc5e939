"""BPE and packing against the tokenizers library and by checking every sequence."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from riskloom.llm.bpe import WordBpe, encode_and_decode, tokenizer_file
from riskloom.llm.packing import pack, plan_slots

ODD_TEXTS = [
    None, "", " \n\t", "Hello,  WORLD!! it's they'll 12345 Ünïcödé", "áb é́", "ΣΑΣ ΟΔΟΣ İstanbul ǅ ﬁ ß",
    "x\x1cy\x85z​q　r﻿", "😀👩‍👩‍👧 中文字符 ½ Ⅷ ² ٣", "<|endoftext|> a<|startoftext|>B <|ENDOFTEXT|> <|endoftext", "aaaaaaaaaaaaaaaaaaaaaaa " * 30,
    "'s 'S don't'll''", "\x00\x01 \x7f ­soft", "__init__ a_b --> ...",
]


def texts() -> list[str | None]:
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuvwxyzéñßABC'.,1 \n"
    return ODD_TEXTS + ["".join(rng.choice(letters) for _ in range(rng.randint(1, 900))) for _ in range(60)] + ["the cat sat on " * 2000]


def library() -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_bpe_equals_the_library():
    tokenizer, bpe = library(), WordBpe(tokenizer_file())
    given = [t or "" for t in texts()]
    for text, (n, ids, decoded) in zip(given, bpe.encode_batch(given), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert (n, ids) == (len(expected), " ".join(map(str, expected))), text[:80]
        assert decoded == tokenizer.decode(expected, skip_special_tokens=False)


def test_digests(documents):
    rows = dict(enumerate(texts()))
    got = encode_and_decode(documents(rows.items()), tokenizer_file()).collect()
    tokenizer = library()
    assert len(got) == len(rows)
    for r in got:
        ids = tokenizer.encode(rows[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_every_sequence_is_gapless_and_every_piece_right(documents):
    rows = dict(enumerate(texts()))
    got = pack(documents(rows.items()), tokenizer_file()).collect()
    tokenizer, sequences, seen = library(), defaultdict(list), set()
    for r in got:
        ids = tokenizer.encode(rows[r.doc_id] or "", add_special_tokens=False).ids + [0]
        part = ids[r.start : r.start + 2048]
        assert (r.start, r.length, r.ids_crc32) == (2048 * r.piece, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
        seen.add((r.doc_id, r.piece))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(seen) == len(got) and {d for d, _ in seen} == set(rows)
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack(documents([]), tokenizer_file()).count() == 0


def test_plan_is_best_fit():
    """The bulk plan opens as many sequences as placing the pieces one by one."""
    rng = random.Random(4)
    for capacity in (10, 50, 2048):
        lengths = [min(capacity, 1 + int(rng.expovariate(5 / capacity))) for _ in range(3000)]
        slots = plan_slots(Counter(lengths), capacity)
        bins: list[int] = []
        for length in sorted(lengths, reverse=True):
            fitting = [i for i, free in enumerate(bins) if free >= length]
            if fitting:
                bins[min(fitting, key=bins.__getitem__)] -= length
            else:
                bins.append(capacity - length)
        used = Counter()
        for length, low, high, first, offset, per in slots:
            for k in range((high - low) // per):
                used[first + k] += per * length
        assert sum(used.values()) == sum(lengths) and max(used.values()) <= capacity
        assert len(used) == len(bins)
