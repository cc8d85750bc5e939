"""Latest-delivery selection: turning a feed of deliveries into current rows.

A claim may be delivered several times: exact repeats, and corrections that
arrive later with changed values. The current table keeps, per key, the row
with the greatest delivery time. The plan is a ``row_number`` window with a
filter on 1; Spark turns that into a partial per-key limit before the shuffle,
so repeats are dropped map-side and only one row per key and task crosses the
network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: str | Sequence[str] = "claim_id",
    order: Sequence[str] = ("received_at",),
    greatest: bool = True,
) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (smallest with ``greatest=False``).

    Rows equal on the key and every ordering column must be copies of each
    other; which copy survives is then irrelevant.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    sort = [F.col(c).desc_nulls_last() if greatest else F.col(c).asc_nulls_last() for c in order]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return (
        df.withColumn("_delivery_rank", F.row_number().over(w))
        .filter(F.col("_delivery_rank") == 1)
        .drop("_delivery_rank")
    )


def current_claims(claims: DataFrame) -> DataFrame:
    """Current claims: per ``claim_id`` the latest delivery by ``received_at``."""
    return latest_per_key(claims, "claim_id", ("received_at",))


def latest_model_scores(scores: DataFrame) -> DataFrame:
    """Per (claim, model version) the latest score; ties by the greater score id."""
    return latest_per_key(scores, ("claim_id", "model_version"), ("scored_at", "score_id"))
