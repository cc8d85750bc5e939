"""Global ordering helpers: gap-free ranks and top-k.

A ``row_number`` over a window without ``partitionBy`` moves every row into
one task. ``global_rank`` instead range-partitions the rows by the ordering
(bounds from sampling, so partitions are balanced), sorts inside each
partition, and numbers rows as "rows in earlier partitions + position in
this partition". The per-partition counts are a table with one row per
partition, the only thing broadcast.

Range bounds come from sampling, and a shuffled input has no fixed row order,
so two evaluations of the same range partitioning may cut differently. The
partition id and in-partition position are therefore computed in one pass and
stored (``barrier``) before the counts are taken from the stored rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.files import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rank",
    partitions: int | None = None,
    barrier: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Add ``name``: 1-based position in ``order`` with no gaps.

    ``order`` must be a total order (end it with a unique key) for the ranks
    to be repeatable.
    """
    order = list(order)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_id"), _ROW_BITS))
        .withColumn("_local", F.col("_row_id") - F.shiftleft(F.col("_part"), _ROW_BITS) + F.lit(1))
        .drop("_row_id")
    )
    ordered = barrier(ordered, "ranked_rows")
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("_n")
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy(...).limit(k)`` plans as a distributed take-ordered; only ``k``
    rows per task reach the final merge, so the rank window sees ``k`` rows.
    """
    order = list(order)
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    prefix: str = "cum_",
    partitions: int | None = None,
    barrier: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Add ``prefix + v``: the sum of ``v`` over the rows up to and including this one,
    in ``order`` within each ``keys`` group.

    Rows are range-partitioned on (keys, order), so one large group is spread
    over many tasks. Each task sums its own rows in order; the totals of each
    (partition, group) pair then give every partition the sum carried in from
    earlier partitions of the same group.
    """
    keys, order, values = list(keys), list(order), list(values)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    key_cols = [F.col(k) for k in keys]
    staged = (
        df.repartitionByRange(partitions, *key_cols, *order)
        .sortWithinPartitions(*key_cols, *order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_row_id"), _ROW_BITS))
    )
    staged = barrier(staged, "running_rows")
    upto = Window.partitionBy("_part", *keys).orderBy("_row_id").rowsBetween(Window.unboundedPreceding, 0)
    local = staged
    for v in values:
        local = local.withColumn("_local_" + v, F.sum(v).over(upto))
    totals = staged.groupBy("_part", *keys).agg(*[F.sum(v).alias("_t_" + v) for v in values])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *keys, *[F.coalesce(F.sum("_t_" + v).over(before), F.lit(0)).alias("_o_" + v) for v in values]
    )
    out = local.join(offsets, ["_part", *keys])
    for v in values:
        out = out.withColumn(prefix + v, F.col("_o_" + v) + F.col("_local_" + v))
    drop = ["_row_id", "_part", *[p + v for v in values for p in ("_local_", "_o_")]]
    return out.drop(*drop)
