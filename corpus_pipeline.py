"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept: toxic documents go,
one document of each group of near-duplicates stays, passages that an earlier
document holds are cut, and what is left is packed into sequences of tokens.
Between stages the documents are stored in the session's shared work folder;
what a stage stores on its way is removed when its result is written.

Defined results: documents with null texts are kept and packed as empty ones;
of rows that repeat a doc_id one stays; without toxic labels no document is
toxic; an empty table gives no pieces; other columns of documents pass through
to the packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.bpe import tokenizer_file
from riskloom.llm.minhash_dedup import drop_near_duplicates
from riskloom.llm.packing import pack
from riskloom.llm.substring_dedup import cut_repeated_passages
from riskloom.llm.toxicity import drop_toxic, fit_lexicon, training_labels
from riskloom.session import run_dir
from riskloom.sources.files import temporary_stages, write_table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon does not flag."""
    return drop_toxic(docs, fit_lexicon(docs, training_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that earlier ones hold."""
    return cut_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents and their places in the sequences."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a tables folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        out = f"{run_dir(spark, f'corpus-{name}')}/table"
        with temporary_stages(spark):
            write_table(stage(spark, docs, sf_dir), out)
        docs = spark.read.parquet(out)
    return docs
