"""Claims as they were known at any time: one row per version, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.sources.tables import CLAIM_COLUMNS

VALUES = [c for c in CLAIM_COLUMNS if c != "claim_id"]


def claim_versions(claims: DataFrame) -> DataFrame:
    """Versions of each claim from all its deliveries, in order of ``received_at``.

    A delivery opens a version when any value differs from the delivery before it; null equals null and NaN
    equals NaN. Repeated deliveries open none.
    """
    deliveries = claims.select("claim_id", "received_at", *VALUES).dropDuplicates(["claim_id", "received_at"])
    in_order = Window.partitionBy("claim_id").orderBy("received_at")
    before = F.lag(F.struct(*VALUES)).over(in_order)
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in VALUES]), lambda c: c.isNotNull()
    )
    versions = (
        deliveries.withColumn("before", before)
        .withColumn("changed_columns", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed))
        .filter(F.col("before").isNull() | (F.size("changed_columns") > 0))
    )
    return versions.select(
        "claim_id", F.row_number().over(in_order).alias("version"), F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"), "changed_columns", *VALUES,
    )


def claims_known_at(versions: DataFrame, moment: str) -> DataFrame:
    """The claims as they were known at ``moment`` (a timestamp text)."""
    at = F.lit(moment).cast("timestamp")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.filter(valid).select(*CLAIM_COLUMNS)
