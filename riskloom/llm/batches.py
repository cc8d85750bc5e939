"""Bounded memory for task functions that read whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

#: Rows that a task holds at a time. Texts can be long, and Spark's own default is ten times as many.
ROWS = 1000

Batches = Iterator[pa.RecordBatch]


def in_small_batches(function: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """``function`` for mapInArrow, fed with small batches; the worker returns its memory when done."""
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS)

    def run(batches: Batches) -> Batches:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return run
