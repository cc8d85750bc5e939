"""The corpus pipeline on the smallest tables: decisions take effect and columns stay."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline
from riskloom.llm.substring_dedup import cut_repeated_passages
from riskloom.sources.files import materialize


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0.7 * sizes[0]
    packed = corpus_pipeline.packing(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == sizes[3]


def test_cutting_keeps_other_texts_and_columns(documents):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"start\n\n{passage}"), (2, f"own  words {passage} end"), (3, passage), (4, "as  it\nis"), (5, None), (None, passage)]
    got = {r.doc_id: r for r in cut_repeated_passages(documents(rows)).collect()}
    assert {i: r.text for i, r in got.items()} == {1: rows[0][1], 2: "own words end", 4: "as  it\nis", 5: None, None: passage}
    assert (got[2].n_chars, got[4].n_chars, got[2].key) == (13, None, 7)


def test_odd_tables_run_through_all_stages(documents, tmp_path):
    """Made-up rows: null texts and ids, repeated ids, a passage that two documents share; then no rows at all."""
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, passage), (2, None), (3, ""), (4, f"{passage} {' '.join(f'own{i}' for i in range(90))}"), (4, "another text"), (None, "no id"), (None, None)]
    for name, texts, labels, expected in (
        ("odd", rows, [(1, 0), (2, None), (None, 1)], [None, None, 1, 2, 3, 4]), ("unlabelled", rows, [], [None, None, 1, 2, 3, 4]), ("empty", [], [], []),
    ):
        table = documents(texts)
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        table.sparkSession.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        packed = corpus_pipeline.run(table.sparkSession, f"{tmp_path}/{name}").collect()
        assert sorted((r.doc_id for r in packed), key=lambda i: i or 0) == expected
