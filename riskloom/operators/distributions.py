"""Distribution tables behind the charts: histograms, kernel density, box plots, correlation.

All of them aggregate; none collects values to the driver. Only scalars
(range, count, std) come back to the driver to parameterise the next pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.stats import exact_group_quantiles, scalar_columns
from riskloom.sources.files import materialize


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max]: bin, bin_start, bin_end, bin_count.

    The maximum falls in the last bin; a value on an inner edge belongs to the
    upper bin; a constant column is widened by 0.5 on each side. Empty bins
    are kept. Null values are ignored.
    """
    spark: SparkSession = df.sparkSession
    values = df.select(F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    bounds = values.agg(F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0")).select(
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    )
    bounds = bounds.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    limits = scalar_columns(bounds)
    lo, w = limits["_lo"], limits["_w"]
    binned = values.select(
        F.least(F.floor((F.col("_v") - lo) / w), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("bin_count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).filter(lo.isNotNull())
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (lo + F.col("bin") * w).alias("bin_start"),
            (lo + (F.col("bin") + 1) * w).alias("bin_end"),
            F.coalesce(F.col("bin_count"), F.lit(0)).cast("long").alias("bin_count"),
        )
        .orderBy("bin")
    )


def density_curve(df: DataFrame, value: str, grid: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on ``grid`` points over [min, max], scaled to bin counts.

    Bandwidth is ``s * n^(-1/5)`` (Scott's rule, s the sample std). Values are
    first counted per distinct value; each distinct value then contributes to
    the fixed ``grid`` points through a generator that feeds a partial
    aggregate in the same stage, so the expansion is never stored or shuffled
    and only ``grid`` rows per task reach the final sum. No rows when fewer
    than two values or a zero std.
    """
    spark: SparkSession = df.sparkSession
    values = df.select(F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    stats = values.agg(
        F.count("_v").alias("n"), F.stddev_samp("_v").alias("s"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
    ).first()
    schema = "point INT, x DOUBLE, density DOUBLE"
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    if n is None or n < 2 or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], schema)
    h = s * n ** (-1.0 / 5.0)
    step = (hi - lo) / (grid - 1)
    inv = 1.0 / (2.0 * h * h)
    scale = ((hi - lo) / bins) / (h * math.sqrt(2.0 * math.pi))
    x = F.lit(float(lo)) + F.col("point").cast("double") * F.lit(float(step))
    distinct = values.groupBy("_v").agg(F.count(F.lit(1)).cast("double").alias("_c"))
    spread = distinct.select("_v", "_c", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"))
    sums = spread.groupBy("point").agg(F.sum(F.col("_c") * F.exp(-((x - F.col("_v")) ** 2) * F.lit(inv))).alias("_sum"))
    return sums.select(
        F.col("point").cast("int").alias("point"), x.alias("x"), (F.col("_sum") * F.lit(scale)).alias("density")
    ).orderBy("point")


def box_stats(df: DataFrame, value: str, by: str, whis: float = 1.5) -> DataFrame:
    """Per group: n, exact quartiles, whiskers (furthest values within ``whis`` IQR) and outlier count.

    Values are counted per distinct (group, value) once (stored), and the quartiles
    come from ``exact_group_quantiles`` (one task per group only within a
    measured bound on distinct values), so no group's rows meet in one task.
    """
    distinct = materialize(
        df.select(by, value)
        .filter(F.col(by).isNotNull() & F.col(value).isNotNull())
        .groupBy(by, value)
        .agg(F.count(F.lit(1)).alias("_c")),
        "value_counts",
    )
    quart = exact_group_quantiles(
        distinct, value, by, [0.25, 0.5, 0.75], ["q1", "median", "q3"], counted=True
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = quart.select(
        by,
        (F.col("q1") - F.lit(whis) * F.col("iqr")).alias("_lo_fence"),
        (F.col("q3") + F.lit(whis) * F.col("iqr")).alias("_hi_fence"),
    )
    whiskers = (
        distinct.join(fences, by)
        .groupBy(by)
        .agg(
            F.min(F.when(F.col(value) >= F.col("_lo_fence"), F.col(value))).alias("lower_whisker"),
            F.max(F.when(F.col(value) <= F.col("_hi_fence"), F.col(value))).alias("upper_whisker"),
        )
    )
    with_whiskers = quart.join(whiskers, by)
    outliers = (
        distinct.join(with_whiskers.select(by, "lower_whisker", "upper_whisker"), by)
        .groupBy(by)
        .agg(
            F.coalesce(
                F.sum(
                    F.when(
                        (F.col(value) < F.col("lower_whisker")) | (F.col(value) > F.col("upper_whisker")), F.col("_c")
                    )
                ),
                F.lit(0),
            )
            .cast("long")
            .alias("outlier_count")
        )
    )
    return with_whiskers.join(outliers, by).select(
        by, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
        "outlier_count",
    )


def pairwise_correlation(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Pearson correlation matrix with pairwise-complete rows (NaN read as null).

    One aggregate computes every pair from sample covariances and standard
    deviations over the rows where both variables are present; a pair with
    fewer than two rows or a constant variable is null rather than an error.
    """
    variables = list(variables)
    clean = df.select(
        *[F.when(~F.isnan(F.col(v).cast("double")), F.col(v).cast("double")).alias(v) for v in variables]
    )
    aggs: list[Column] = []
    for i, a in enumerate(variables):
        for b in variables[i:]:
            am = F.when(F.col(b).isNotNull(), F.col(a))
            bm = F.when(F.col(a).isNotNull(), F.col(b))
            aggs += [
                F.covar_samp(am, bm).alias(f"cov_{a}_{b}"),
                F.stddev_samp(am).alias(f"sa_{a}_{b}"),
                F.stddev_samp(bm).alias(f"sb_{a}_{b}"),
            ]
    row = clean.agg(*aggs)

    def cell(a: str, b: str) -> Column:
        i, j = variables.index(a), variables.index(b)
        a, b = (a, b) if i <= j else (b, a)
        sa, sb = F.col(f"sa_{a}_{b}"), F.col(f"sb_{a}_{b}")
        if a == b:
            return F.when(sa > 0, F.lit(1.0))
        return F.try_divide(F.col(f"cov_{a}_{b}"), sa * sb)

    rows = [
        F.struct(F.lit(a).alias("variable"), *[cell(a, b).alias(b) for b in variables]) for a in variables
    ]
    return row.select(F.inline(F.array(*rows)))
