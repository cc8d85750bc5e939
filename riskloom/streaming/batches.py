"""Outputs of micro-batches: one partition of a Parquet table for each batch.

A streaming query that is stopped and restarted may hand the same micro-batch to
``foreachBatch`` again. Each output of a batch is its own partition (``batch=<id>``)
that appears complete or not at all, so a repeated batch finds it and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.sources.files import path_exists, write_once


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as the rows of batch ``batch_id`` in ``table``, unless they are there already.

    A repeated batch is computed all the same, as that is what brings Spark's state store up to date.
    """
    if not write_once(df, f"{table}/batch={batch_id}"):
        df.write.format("noop").mode("overwrite").save()


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows written to ``table`` so far, with the ``batch`` that wrote them."""
    schema = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)
