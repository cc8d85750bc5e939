"""Streaming sources for the claims feed tables.

Each reader watches a folder for new Parquet files matching a name pattern,
with the table's declared schema (a file stream never infers one), and can
cap the files taken per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import SCHEMAS


def table_stream(
    spark: SparkSession, folder: str, table: str, pattern: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``folder`` (default pattern ``<table>*.parquet``)."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", pattern or f"{table}*.parquet")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def claims_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, folder, "claims", max_files=max_files)


def claim_files_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, folder, "claim_files", max_files=max_files)


def model_scores_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return table_stream(spark, folder, "model_scores", max_files=max_files)
