"""Statistics: per-group moments, entity volumes, whole-table scalars, quantiles.

Per-group statistics are computed as an aggregate and joined back, never as a
window over the group: a window over a dozen categories (or one dominant
provider) would put a whole group in one task, while an aggregate combines
partially on every task first. Joins of the small statistic tables are left
to adaptive execution, which broadcasts them once their measured size is
small and otherwise shuffles (splitting skewed partitions).

Whole-table scalars (means, bounds, quantiles) are one-row aggregates whose
values are attached to the rows as constants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_mean_std(
    df: DataFrame,
    value: str,
    by: str,
    mean_name: str = "cat_mean",
    std_name: str = "cat_std",
) -> DataFrame:
    """Per non-null ``by``: row count, value count, mean and sample std of ``value``.

    ``value`` must already hold nulls for missing values (NaN converted).
    The std is null for fewer than two values.
    """
    return (
        df.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.count(value).alias("amount_count"),
            F.avg(value).alias(mean_name),
            F.stddev_samp(value).alias(std_name),
        )
    )


def attach_group_stats(
    df: DataFrame, stats: DataFrame, by: str, columns: Sequence[str]
) -> DataFrame:
    """Many-to-one left join of per-group statistics; null keys get nulls."""
    return df.join(stats.select(by, *columns), on=by, how="left")


def entity_volume(df: DataFrame, entity: str = "provider_id", name: str = "provider_volume") -> DataFrame:
    """Number of rows per non-null entity."""
    return df.filter(F.col(entity).isNotNull()).groupBy(entity).agg(F.count(F.lit(1)).alias(name))


def claim_weighted_zscore(
    volumes: DataFrame, volume: str = "provider_volume", name: str = "provider_volume_zscore"
) -> DataFrame:
    """Z-score of each entity's volume with moments taken over the claim rows.

    A provider with ``v`` claims is counted ``v`` times, so with ``V = sum v``
    the mean is ``sum v^2 / V`` and the sample variance
    ``sum v (v - mean)^2 / (V - 1)``. Computed on the per-entity table, which
    is far smaller than the claims. A zero or undefined std reads as 1.
    """
    v = F.col(volume).cast("double")
    mean = volumes.agg((F.sum(v * v) / F.sum(v)).alias("_vmean"))
    with_mean = attach_scalars(volumes, mean)
    spread = with_mean.agg(
        F.try_divide(
            F.sum(v * (v - F.col("_vmean")) * (v - F.col("_vmean"))), F.sum(v) - F.lit(1.0)
        ).alias("_vvar"),
        F.first("_vmean").alias("_vmean2"),
    )
    std = F.sqrt(F.col("_vvar"))
    scale = F.when(std.isNull() | (std == 0) | F.isnan(std), F.lit(1.0)).otherwise(std)
    return (
        attach_scalars(volumes, spread)
        .withColumn(name, (v - F.col("_vmean2")) / scale)
        .drop("_vvar", "_vmean2")
    )


def scalar_columns(one_row: DataFrame) -> dict[str, Column]:
    """The values of a one-row frame (an aggregate without grouping) as typed literals.

    Only that single row reaches the driver; a missing row gives nulls.
    """
    row = one_row.first()
    return {
        f.name: F.lit(None if row is None else row[f.name]).cast(f.dataType) for f in one_row.schema.fields
    }


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row, as constants (no join)."""
    return df.select("*", *[c.alias(n) for n, c in scalar_columns(one_row).items()])


def exact_quantile(c: str | Column, q: float) -> Column:
    """Linearly interpolated quantile at position ``(n-1)*q`` over non-null values.

    Spark's ``percentile`` keeps one counter per distinct value, so its memory
    is bounded by the value domain (for a 2-decimal score in [0, 100], at most
    10,001 entries), not by the row count.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile(col, F.lit(q))


def pop_zscore(c: str, mean: str, std: str) -> Column:
    """``(c - mean) / std`` with null where the std is zero."""
    return F.try_divide(F.col(c) - F.col(mean), F.col(std))


def mark_members(df: DataFrame, members: DataFrame, on: Sequence[str], name: str = "is_member") -> DataFrame:
    """Flag rows whose ``on`` key is in ``members`` (1/0), keeping every row.

    ``members`` is reduced to distinct keys first, so the join cannot add rows.
    Use ``df.join(members, on, 'left_semi')`` / ``'left_anti'`` to filter instead.
    """
    keys = members.select(*on).distinct().withColumn(name, F.lit(1))
    return df.join(keys, list(on), "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))


def exact_group_quantiles(
    df: DataFrame,
    value: str,
    by: str,
    probs: Sequence[float],
    names: Sequence[str],
    counted: bool = False,
) -> DataFrame:
    """Per non-null ``by``: ``n`` and the linearly interpolated quantiles at ``(n-1)*q``.

    Values are counted per distinct (group, value) first. Running counts over
    range partitions then locate the two values around each position, so no
    group has to fit in one task. With ``counted=True`` ``df`` already holds
    (``by``, ``value``, ``_c``) counts per distinct value.
    """
    from riskloom.operators.ranking import running_totals

    distinct = df if counted else (
        df.select(by, value)
        .filter(F.col(by).isNotNull() & F.col(value).isNotNull())
        .groupBy(by, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    cum = running_totals(distinct, [by], [F.col(value).asc()], ["_c"])
    sizes = distinct.groupBy(by).agg(F.sum("_c").alias("n"))
    # Rows holding 0-based rank k are those with cum_c - _c <= k < cum_c.
    targets = sizes.select(
        by,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("i"),
                        ((F.col("n") - 1) * F.lit(q)).alias("pos"),
                    )
                    for i, q in enumerate(probs)
                ]
            )
        ).alias("t"),
    ).select(by, "n", "t.i", "t.pos", F.floor("t.pos").alias("lo_rank"), F.ceil("t.pos").alias("hi_rank"))
    located = cum.join(targets, by).filter(
        ((F.col("cum__c") - F.col("_c") <= F.col("lo_rank")) & (F.col("lo_rank") < F.col("cum__c")))
        | ((F.col("cum__c") - F.col("_c") <= F.col("hi_rank")) & (F.col("hi_rank") < F.col("cum__c")))
    )
    picked = located.groupBy(by, "n", "i", "pos", "lo_rank").agg(
        F.min(F.when((F.col("cum__c") - F.col("_c") <= F.col("lo_rank")) & (F.col("lo_rank") < F.col("cum__c")),
                     F.col(value))).alias("_lo"),
        F.min(F.when((F.col("cum__c") - F.col("_c") <= F.col("hi_rank")) & (F.col("hi_rank") < F.col("cum__c")),
                     F.col(value))).alias("_hi"),
    )
    interpolated = picked.withColumn(
        "_q", F.col("_lo") + (F.col("pos") - F.col("lo_rank")) * (F.col("_hi") - F.col("_lo"))
    )
    return interpolated.groupBy(by, "n").agg(
        *[F.max(F.when(F.col("i") == i, F.col("_q"))).alias(nm) for i, nm in enumerate(names)]
    )
