"""Previous row in order within a key, without putting a key in one task.

``lag`` over ``Window.partitionBy(keys)`` sends every row of a key to one
task; one patient-and-drug pair holding a large share of the claims would
then be sorted and buffered by a single task. Here the rows are instead
range-partitioned on the full ordering (key columns, then the order columns),
which splits a hot key over as many tasks as its size needs:

1. range-partition and sort, record each row's partition and position, and
   store the result (range bounds come from sampling, so the numbering must
   be fixed once);
2. take the previous row inside each (partition, key) run with a window whose
   groups are at most one partition large;
3. the first row of a partition may continue a key from the partition before:
   its predecessor is the last row of the nearest earlier non-empty partition
   when that row has the same key. Those last rows form a table with one row
   per partition, broadcast to the fix-up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.files import materialize


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    prefix: str = "previous_",
    partitions: int | None = None,
    barrier: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    Rows are ordered by ``order`` (ascending, which must be a total order
    within a key) inside each ``keys`` group; the first row of a group gets
    nulls. Rows with a null in ``keys`` or ``order`` are not ordered and get
    nulls.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    complete = F.lit(True)
    for c in keys + order:
        complete = complete & F.col(c).isNotNull()
    usable = df.filter(complete)
    skipped = df.filter(~complete)
    for c in carry:
        skipped = skipped.withColumn(prefix + c, F.lit(None).cast(df.schema[c].dataType))

    staged = (
        usable.repartitionByRange(partitions, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .withColumn("_part", F.spark_partition_id())
    )
    staged = barrier(staged, "ordered_runs")

    run = Window.partitionBy("_part", *keys).orderBy("_pos")
    local = staged
    for c in carry:
        local = local.withColumn(prefix + c, F.lag(c).over(run))
    local = local.withColumn("_run_start", F.lag("_pos").over(run).isNull())

    packed = F.struct(*[F.col(c).alias(c) for c in keys + carry])
    last_rows = staged.groupBy("_part").agg(F.max_by(packed, "_pos").alias("_last"))
    boundary = last_rows.select(
        "_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before")
    ).filter(F.col("_before").isNotNull())

    fixed = local.join(F.broadcast(boundary), "_part", "left")
    continues = F.col("_run_start") & F.col("_before").isNotNull()
    for k in keys:
        continues = continues & (F.col(k) == F.col("_before")[k])
    for c in carry:
        fixed = fixed.withColumn(
            prefix + c, F.when(continues, F.col("_before")[c]).otherwise(F.col(prefix + c))
        )
    fixed = fixed.drop("_pos", "_part", "_run_start", "_before")
    return fixed.unionByName(skipped.select(*fixed.columns))
