"""License scan with a generalised suffix automaton of license texts.

The automaton holds the words of all templates. A file's words are streamed
through it once; at each word it knows the longest template passage that ends
there (the matching statistic). Long passages are chained along each template,
allowing small gaps for names, years and edits, and a template is reported
wherever its chained passages cover enough of it: ``scan_licenses`` gives the
labels of each text, ``license_spans`` the words that each license takes up.
Short phrases such as "mit license" are templates too: every place where one
stands completely is counted. Notices and short licenses are built in; longer
ones can be read from a folder of license texts.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z lower-cased. Defined results: null and empty texts have no words, no
labels, no spans and a score of 0; rows that repeat a doc_id are scanned one by one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.batches import in_small_batches

#: Phrases that name a license, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Whole short licenses, standard grants and notices, and their labels.
TEMPLATES = {
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
    this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
    "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
    MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
    BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""": "mit",
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE
    COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
    HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
    (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
    DAMAGE.""": "bsd",
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
    provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS"
    AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
    AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
    DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
    TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""": "isc",
    """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
    for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
    purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
    restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
    software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
    is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
    original software. 3. This notice may not be removed or altered from any source distribution.""": "zlib",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version.": "gpl",
    "This work is licensed under the GNU General Public License, version 3": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
#: Words of a passage that can be chained, words that a gap may have, and the share of a template that must be covered.
PASSAGE_WORDS, GAP_WORDS, COVERED = 3, 12, 0.8

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def license_words(text: str | None) -> list[bytes]:
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class SuffixAutomaton:
    """All passages of several word sequences, with the places where each passage ends."""

    def __init__(self, sequences: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for number, sequence in enumerate(sequences):
            last = 0
            for at, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].add((number, at + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.ends[self.link[state]] |= self.ends[state]

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of the longest passage at ``state`` plus ``word``, made separate where needed."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def stream(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest passage that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length


class LicenseScanner:
    """Finds phrases and templates in lists of words."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        texts = [*phrases.items(), *templates.items()]
        self.phrases = len(phrases)
        self.labels = [label for _, label in texts]
        sequences = [license_words(text) for text, _ in texts]
        self.sizes = [len(s) for s in sequences]
        self.automaton = SuffixAutomaton(sequences)
        self.vocabulary = {word for s in sequences for word in s}

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, str, float]]]:
        """Starts and labels of all complete phrases; first word, end, label and covered share of all templates found."""
        places: list[tuple[int, str]] = []
        passages: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        known = [i for i, word in enumerate(words) if word in self.vocabulary]
        for _, group in groupby(enumerate(known), key=lambda x: x[1] - x[0]):
            span = [i for _, i in group]
            if len(span) > 1:
                self._passages(words, span[0], span[-1] + 1, places, passages)
        spans = [
            (first, end, self.labels[template], min(1.0, covered / self.sizes[template]))
            for template, found in passages.items()
            for first, end, covered in self._chains(found, COVERED * self.sizes[template])
        ]
        return places, spans

    def _passages(self, words, start, end, places, passages) -> None:
        reached = list(self.automaton.stream(words[start:end]))
        for i, (state, length) in enumerate(reached):
            longest = i + 1 == len(reached) or reached[i + 1][1] <= length
            if length < 2:
                continue
            for template, stop in self.automaton.ends[state]:
                if longest and length >= PASSAGE_WORDS and template >= self.phrases:
                    passages[template].append((start + i + 1, stop, length))
            places += self._phrases_at(state, length, start + i)

    def _phrases_at(self, state: int, length: int, at: int) -> Iterator[tuple[int, str]]:
        """Phrases that are complete at a word: they end the longest passage there."""
        while state > 0:
            for template, stop in self.automaton.ends[state]:
                size = self.sizes[template]
                if template < self.phrases and stop == size and self.automaton.length[self.automaton.link[state]] < size <= length:
                    yield at - size + 1, self.labels[template]
            state = self.automaton.link[state]
            length = min(length, self.automaton.length[state])

    def _chains(self, passages: list[tuple[int, int, int]], least: float) -> list[tuple[int, int, int]]:
        """First word, end and covered template words of chains that cover ``least`` words, apart from each other.

        Passages of a chain follow each other in the file and in the template, with small gaps.
        """
        found: list[tuple[int, int, int]] = []
        open_chains: list[tuple[int, int, int, int]] = []  # end in the file, end in the template, words covered, first word
        for end, stop, length in sorted(passages):
            covered, first = length, end - length
            open_chains = [c for c in open_chains if c[0] >= end - length - GAP_WORDS - PASSAGE_WORDS]
            for file_end, template_end, so_far, start in open_chains:
                new = min(length, end - file_end, stop - template_end)
                if new > 0 and stop - length - template_end <= GAP_WORDS and so_far + new > covered:
                    covered, first = so_far + new, start
            open_chains.append((end, stop, covered, first))
            if covered >= least:
                if found and first < found[-1][1]:  # overlaps the chain before: the fuller one stays
                    if covered > found[-1][2]:
                        found[-1] = (first, end, covered)
                else:
                    found.append((first, end, covered))
        return found


def read_templates(spark: SparkSession, folder: str) -> dict[str, str]:
    """License texts of a folder, one license a file, labelled with the file names without their last ending.

    They are few and small, and every task holds the automaton of them all.
    """
    files = spark.read.text(folder, wholetext=True).select("value", F.col("_metadata.file_name").alias("name"))
    return {text: name.rsplit(".", 1)[0] for text, name in files.collect() if license_words(text)}


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """Words, phrase places and license labels for every row of ``documents`` (doc_id, text).

    The score is the covered share of the best template, or 1 where a phrase stands.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(phrases, templates)
        for batch in batches:
            out: list[list] = [[] for _ in range(7)]
            for text in batch.column("text"):
                words = license_words(text.as_py())
                places, spans = scanner.scan(words)
                starts, base = [p for p, _ in places], {label for _, label in places}
                values = (
                    len(words), len(places), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(base)), ",".join(sorted(base | {label for _, _, label, _ in spans})),
                    1.0 if base else max((share for *_, share in spans), default=0.0),
                )
                for column, value in zip(out, values, strict=True):
                    column.append(value)
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.record_batch(
                [batch.column("doc_id"), *map(pa.array, out, kinds)],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        in_small_batches(scan),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def license_spans(documents: DataFrame, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """One row for each place in ``documents`` (doc_id, text) that a template covers: doc_id, label, first_word, n_words, share.

    Words count from 0, and ``share`` is the covered part of the template. A notice inside a whole license has its own row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner({}, templates)
        for batch in batches:
            rows = [
                {"doc_id": doc_id, "label": label, "first_word": first, "n_words": end - first, "share": share}
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
                for first, end, label, share in sorted(scanner.scan(license_words(text.as_py()))[1])
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(in_small_batches(scan), "doc_id long, label string, first_word long, n_words long, share double")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return scan_licenses(spark.read.parquet(f"{tables}/documents.parquet"))
