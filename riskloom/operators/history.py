"""Risk indicators of each month's claims, taken from earlier months only.

The statistics behind the risk score (mean and spread of amounts per provider
category, claim volumes per provider) are kept per month in a form that can be
added up. A month's history is then the sum over the months before it, so every
claim is read once, however many months are scored.

* Amounts: count, mean and squared deviations per category and month. Merging
  them around the common mean keeps small spreads exact, and amounts that are all
  equal have a spread of exactly 0.
* Volumes: a running count per provider. How much each month adds to the sums of
  squares and cubes of all volumes gives their claim-weighted mean and spread in
  whole numbers.

Only tables with a row per month, and per month and category, are joined to all
other months.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import as_flag
from riskloom.operators.scoring import UPCODING_FACTOR, Barrier, duplicate_flag, raw_risk_score, zscore_against


def category_history(claims: DataFrame, months: DataFrame) -> DataFrame:
    """(month, provider_category, cat_mean, cat_std) over the claims before each of ``months``."""
    amount = F.col("claim_amount")
    monthly = (
        claims.filter(F.col("provider_category").isNotNull() & amount.isNotNull())
        .groupBy(F.col("month").alias("earlier"), "provider_category")
        .agg(
            F.count(amount).cast("double").alias("n"), F.avg(amount).alias("mean"),
            (F.var_pop(amount) * F.count(amount)).alias("deviations"), F.min(amount).alias("low"), F.max(amount).alias("high"),
        )
    )
    history = Window.partitionBy("month", "provider_category")
    mean = F.sum(F.col("n") * F.col("mean")).over(history) / F.sum("n").over(history)
    around = F.col("deviations") + F.col("n") * (F.col("mean") - F.col("cat_mean")) * (F.col("mean") - F.col("cat_mean"))
    return (
        monthly.join(F.broadcast(months), F.col("earlier") < F.col("month"))
        .withColumn("cat_mean", mean)
        .groupBy("month", "provider_category")
        .agg(
            F.first("cat_mean").alias("cat_mean"),
            F.when(F.sum("n") > 1, F.when(F.min("low") == F.max("high"), 0.0).otherwise(F.sqrt(F.sum(around) / (F.sum("n") - 1)))).alias("cat_std"),
        )
    )


def provider_history(claims: DataFrame) -> DataFrame:
    """(month, provider_id, claims, provider_volume): claims in the month, and the provider's claims before it."""
    before = Window.partitionBy("provider_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return (
        claims.filter(F.col("provider_id").isNotNull())
        .groupBy("month", "provider_id").agg(F.count(F.lit(1)).alias("claims"))
        .withColumn("provider_volume", F.coalesce(F.sum("claims").over(before), F.lit(0)))
    )


def volume_moments(volumes: DataFrame) -> dict[str, tuple[int, int, int]]:
    """By month: the sums of all providers' volumes, of their squares and of their cubes, before that month."""
    before, after = (F.col(c).cast("decimal(18,0)") for c in ("provider_volume", "now"))
    monthly = (
        volumes.withColumn("now", F.col("provider_volume") + F.col("claims"))
        .groupBy("month")
        .agg(
            F.sum("claims"), F.sum((after * after - before * before).cast("decimal(38,0)")),
            F.sum((after * after * after - before * before * before).cast("decimal(38,0)")),
        )
    )
    found, sums = {}, (0, 0, 0)
    for month, *added in sorted(map(tuple, monthly.collect())):
        found[month] = sums
        sums = tuple(s + int(a) for s, a in zip(sums, added, strict=True))
    return found


def _weighted_mean_std(volume: int, squares: int, cubes: int) -> tuple[float | None, float]:
    """Mean and sample spread of the volumes where each counts once per claim; a spread of 0 or none reads as 1."""
    if not volume:
        return None, 1.0
    spread = math.sqrt((cubes * volume - squares * squares) / (volume * (volume - 1))) if volume > 1 else 0.0
    return squares / volume, spread or 1.0


def score_from_history(current: DataFrame, barrier: Barrier) -> DataFrame:
    """``current`` claims of every month but the first, with ``raw_score`` taken against earlier months.

    ``current`` needs a ``month`` that sorts in order of time, and amounts without NaN. ``barrier`` stores the claims
    and the statistics, as in scoring.
    """
    spark = current.sparkSession
    claims = barrier(duplicate_flag(current), "dated_claims")
    months = claims.select("month").distinct()
    categories = barrier(category_history(claims, months), "category_history")
    volumes = barrier(provider_history(claims), "provider_history")
    first = claims.agg(F.min("month")).first()[0]
    moments = [(month, *_weighted_mean_std(*sums)) for month, sums in volume_moments(volumes).items()]
    # One row a month, so its size is bounded by the calendar.
    moments = F.broadcast(spark.createDataFrame(moments, "month string, volume_mean double, volume_std double"))
    scored = (
        claims.filter(F.col("month") > first)
        .join(categories, ["month", "provider_category"], "left")
        .join(volumes.select("month", "provider_id", "provider_volume"), ["month", "provider_id"], "left")
        .join(moments, "month", "left")
        .withColumn("amount_zscore", zscore_against("claim_amount", "cat_mean", "cat_std"))
        .withColumn("high_amount_flag", as_flag(F.col("claim_amount") > F.lit(UPCODING_FACTOR) * F.col("cat_mean")))
        .withColumn("provider_volume_zscore", zscore_against("provider_volume", "volume_mean", "volume_std"))
    )
    return raw_risk_score(scored).select(*current.columns, "raw_score")
