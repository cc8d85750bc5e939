"""Sinks: Parquet tables, CSV file sets and single named CSV reports.

Row-level tables are written in parallel, one file per task, into a staging
folder that is then renamed to its final name. A folder with that name is
therefore always complete: a stopped job can tell what it has already written,
and a new export takes the place of an earlier one in one step. The earlier one
is kept beside it as ``.<name>.replaced-<id>``, as nothing that an
earlier run made is ever deleted here. Summary
reports (a few rows per month, category or provider) are written as one
headed CSV file with a fixed name, as BI tools expect: the report goes
through one task into a fresh staging folder and is then renamed into place
through the Hadoop file-system API, replacing an earlier file of that name
atomically. Only the staging folder made by this call is removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a row-level table as Parquet."""
    df.write.mode(mode).parquet(path)


# Spark's CSV writer trims values unless told not to; exports keep text as stored.
_KEEP_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# Inner quotes are doubled, as CSV readers expect, and rows end in a line feed on every system.
_CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "dateFormat": "yyyy-MM-dd", **_KEEP_SPACES}
# What a field without any characters reads as before it becomes null. Unicode reserves U+FFFF for such
# internal uses, so no text equals it, while a quoted empty field stays an empty text.
_NOTHING = "\uffff"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, jpath


def _rename(spark: SparkSession, source: str, target: str, overwrite: bool = False) -> None:
    """Rename a file or folder; fails when the target exists, unless it is a file to overwrite."""
    jvm, conf, to = _hadoop(spark, target)
    how = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(how, 1)
    options[0] = how.OVERWRITE if overwrite else how.NONE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(to.toUri(), conf).rename(jvm.org.apache.hadoop.fs.Path(source), to, options)


def path_exists(spark: SparkSession, path: str) -> bool:
    _, conf, jpath = _hadoop(spark, path)
    return jpath.getFileSystem(conf).exists(jpath)


def _beside(path: str, purpose: str) -> str:
    """A new name in the same folder as ``path``; readers of the folder ignore names that start with a dot."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    return f"{folder}/.{name}.{purpose}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` as Parquet to ``path`` unless that was done before; returns whether it was written now."""
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    staging = _beside(path, "staging")
    df.write.parquet(staging)
    _rename(spark, staging, path)
    return True


def _take_place(spark: SparkSession, staging: str, path: str) -> None:
    """Move a finished folder to ``path``; what was there stays beside it."""
    if path_exists(spark, path):
        _rename(spark, path, _beside(path, "replaced"))
    _rename(spark, staging, path)


def replace_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet in place of the table at ``path``, which ``df`` may be computed from."""
    staging = _beside(path, "staging")
    df.write.parquet(staging)
    _take_place(df.sparkSession, staging, path)


def write_csv_set(df: DataFrame, path: str) -> None:
    """Write a row-level table as a set of headed CSV files, one per task, in place of an earlier set.

    Text is written as it is. A null is an empty field, an empty text a quoted one.
    """
    staging = _beside(path, "staging")
    df.write.options(**_CSV_FORMAT).csv(staging)
    _take_place(df.sparkSession, staging, path)


def read_csv_set(spark: SparkSession, path: str, schema: StructType, mode: str = "FAILFAST") -> DataFrame:
    """Read a set of headed CSV files back with the values that were written.

    Quoted fields may hold line breaks, so each file is read by one task. With
    ``mode="PERMISSIVE"`` a value that can't be read becomes null.
    """
    reader = spark.read.schema(schema).options(**_CSV_FORMAT).option("multiLine", True).option("mode", mode)
    return reader.option("nullValue", _NOTHING).option("emptyValue", "").csv(path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a JSON document, or replace it in one step."""
    staging = _beside(path, "staging")
    _, conf, jpath = _hadoop(spark, staging)
    out = jpath.getFileSystem(conf).create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    _rename(spark, staging, path, overwrite=True)


def read_text_file(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def write_single_csv(df: DataFrame, folder: str, name: str, header: bool = True) -> str:
    """Write ``df`` (in its current order) as ``<folder>/<name>.csv``; returns the path.

    Meant for reports whose size is bounded by their group keys.
    """
    spark = df.sparkSession
    folder = folder.rstrip("/")
    staging = f"{folder}/_staging-{name}-{uuid.uuid4().hex[:12]}"
    # An empty column name (a row-label column) is written as an empty header field.
    df.coalesce(1).write.option("header", header).option("emptyValue", "").options(**_KEEP_SPACES).csv(staging)
    jvm, conf, staging_path = _hadoop(spark, staging)
    fs = staging_path.getFileSystem(conf)
    parts = [
        s.getPath()
        for s in fs.listStatus(staging_path)
        if s.getPath().getName().startswith("part-")
    ]
    if parts:
        source = parts[0]
    else:
        source = jvm.org.apache.hadoop.fs.Path(f"{staging}/empty.csv")
        fs.create(source, True).close()
    _rename(spark, source.toString(), f"{folder}/{name}.csv", overwrite=True)
    fs.delete(staging_path, True)
    return f"{folder}/{name}.csv"


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV report back with every column as text."""
    return spark.read.option("header", True).csv(path)


# Folders stored inside the innermost ``temporary_stages`` block.
_stage_folders: ContextVar[list[str] | None] = ContextVar("stage_folders", default=None)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the stages that ``materialize`` stores inside the ``with`` block when it ends.

    For jobs that write their result: do so inside the block, and read it from where it was written.
    """
    folders: list[str] = []
    outer = _stage_folders.set(folders)
    try:
        yield
    finally:
        _stage_folders.reset(outer)
        for folder in folders:
            _, conf, path = _hadoop(spark, folder)
            path.getFileSystem(conf).delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder of the shared work folder and read it back.

    This is the lineage cut used between whole-table barriers: later stages
    read a columnar table (pruned to the columns they need) instead of
    recomputing the plan, and a lost executor re-reads files rather than
    re-running the shuffles that produced them. The folder stays, unless this
    happens inside ``temporary_stages``.
    """
    from riskloom.session import run_dir

    spark = df.sparkSession
    folder = run_dir(spark, name)
    folders = _stage_folders.get()
    if folders is not None:
        folders.append(folder)
    df.write.parquet(f"{folder}/table")
    return spark.read.parquet(f"{folder}/table")
