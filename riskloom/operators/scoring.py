"""Fraud indicators, the 0-100 risk score and the top-quantile review flag.

The chain, per current claim:

* ``duplicate_flag``: the claim was submitted more than once.
* ``cat_mean`` / ``cat_std``: mean and sample std of amounts in the claim's
  provider category (as stored), ``amount_zscore`` against them (a zero std
  reads as 1) and ``high_amount_flag`` (amount strictly above 2.5 x mean).
* ``provider_volume``: the provider's number of current claims and its
  claim-weighted z-score.
* ``raw_score``: ``40*dup + 30*high + 20*clip(amount_z,0,5)/5 +
  10*clip(volume_z,0,5)/5``, min-max normalised to ``risk_score`` in [0, 100]
  at two decimals.
* ``high_risk``: the score is at or above its 0.92 quantile; every tie at the
  threshold is flagged, so the flagged share can exceed 8%.

Two whole-table barriers (score range, then the quantile of the rounded score)
are one-row aggregates whose values are attached to the rows as constants.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import as_flag, clip, nan_to_null, replace_value, round_even
from riskloom.operators.stats import (
    attach_group_stats,
    attach_scalars,
    claim_weighted_zscore,
    entity_volume,
    exact_quantile,
    group_mean_std,
)

# A lineage cut applied between stages: (frame, stage name) -> equivalent frame.
Barrier = Callable[[DataFrame, str], DataFrame]

DEFAULT_WEIGHTS = (40.0, 30.0, 20.0, 10.0)
UPCODING_FACTOR = 2.5
FLAG_QUANTILE = 0.92

# The nine columns that scoring adds to a claim row, in table order.
SCORE_COLUMNS = [
    "duplicate_flag",
    "cat_mean",
    "cat_std",
    "amount_zscore",
    "high_amount_flag",
    "provider_volume",
    "provider_volume_zscore",
    "risk_score",
    "high_risk",
]

# The four indicators the classifier uses, in feature order.
FEATURES = ["duplicate_flag", "high_amount_flag", "amount_zscore", "provider_volume_zscore"]


def no_barrier(df: DataFrame, name: str) -> DataFrame:
    """The barrier that stores nothing."""
    return df


def clean_amounts(df: DataFrame, amount: str = "claim_amount") -> DataFrame:
    """Read a NaN amount as missing."""
    return df.withColumn(amount, nan_to_null(amount))


def duplicate_flag(df: DataFrame, count_col: str = "submission_count") -> DataFrame:
    """1 when the claim was submitted more than once; reads the counter only."""
    return df.withColumn("duplicate_flag", as_flag(F.col(count_col) > 1))


def zscore_against(value: str, mean: str, std: str) -> Column:
    """``(value - mean) / std`` where a std of exactly 0 reads as 1; null stays null."""
    return (F.col(value) - F.col(mean)) / replace_value(std, 0.0, 1.0)


def category_features(
    df: DataFrame,
    amount: str = "claim_amount",
    category: str = "provider_category",
    factor: float = UPCODING_FACTOR,
    barrier: Barrier = no_barrier,
) -> DataFrame:
    """Attach category mean/std, the amount z-score and the upcoding flag.

    A ``barrier`` stores the statistics first, so that the join knows their size.
    """
    stats = barrier(group_mean_std(df, amount, category), "category_stats")
    out = attach_group_stats(df, stats, category, ["cat_mean", "cat_std"])
    return out.withColumn("amount_zscore", zscore_against(amount, "cat_mean", "cat_std")).withColumn(
        "high_amount_flag", as_flag(F.col(amount) > F.lit(factor) * F.col("cat_mean"))
    )


def volume_features(df: DataFrame, entity: str = "provider_id", barrier: Barrier = no_barrier) -> DataFrame:
    """Attach the provider's claim volume and its claim-weighted z-score.

    A ``barrier`` stores the volumes first, so that the join knows their size.
    """
    volumes = claim_weighted_zscore(barrier(entity_volume(df, entity), "entity_volumes"))
    return df.join(volumes, on=entity, how="left")


def risk_indicators(current: DataFrame, barrier: Barrier = no_barrier) -> DataFrame:
    """The four indicators (and their statistics) for each current claim.

    ``barrier(df, name)`` is applied to the cleaned claims before the two
    statistics are taken from them, and to the statistics. With ``materialize``
    the claims are computed once instead of once per statistic, and Spark
    broadcasts the statistics while their stored size is below its threshold
    instead of shuffling all claims by category and provider.
    """
    df = barrier(duplicate_flag(clean_amounts(current)), "current_claims")
    df = category_features(df, barrier=barrier)
    return volume_features(df, barrier=barrier)


def raw_risk_score(df: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Weighted indicator sum; null when either z-score is null."""
    w_dup, w_high, w_amount, w_volume = (float(w) for w in weights)
    raw = (
        F.lit(w_dup) * F.col("duplicate_flag")
        + F.lit(w_high) * F.col("high_amount_flag")
        + F.lit(w_amount) * clip("amount_zscore", 0.0, 5.0) / F.lit(5.0)
        + F.lit(w_volume) * clip("provider_volume_zscore", 0.0, 5.0) / F.lit(5.0)
    )
    return df.withColumn("raw_score", raw)


def minmax_score(df: DataFrame, raw: str = "raw_score", name: str = "risk_score") -> DataFrame:
    """Min-max normalise to 0-100 at two decimals; null everywhere when constant."""
    bounds = df.agg(F.min(raw).alias("_raw_min"), F.max(raw).alias("_raw_max"))
    x = F.try_divide(F.col(raw) - F.col("_raw_min"), F.col("_raw_max") - F.col("_raw_min")) * F.lit(100.0)
    return attach_scalars(df, bounds).withColumn(name, round_even(x, 2)).drop("_raw_min", "_raw_max")


def flag_top_quantile(
    df: DataFrame, score: str = "risk_score", q: float = FLAG_QUANTILE, name: str = "high_risk"
) -> DataFrame:
    """1 when the score is at or above its exact ``q`` quantile (ties included)."""
    threshold = df.agg(exact_quantile(score, q).alias("_threshold"))
    return (
        attach_scalars(df, threshold)
        .withColumn(name, as_flag(F.col(score) >= F.col("_threshold")))
        .drop("_threshold")
    )


def score_claims(
    current: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    q: float = FLAG_QUANTILE,
    barrier: Barrier = no_barrier,
    keep_raw: bool = False,
) -> DataFrame:
    """Full scoring chain: current claims in, claims plus the nine score columns out.

    ``barrier`` cuts the plan before the statistics and again before the two
    whole-table barriers (score range, quantile), so each is computed from
    stored indicator rows instead of re-running the joins.
    """
    base_cols = [c for c in current.columns if c not in SCORE_COLUMNS]
    df = barrier(raw_risk_score(risk_indicators(current, barrier), weights), "claim_indicators")
    df = flag_top_quantile(minmax_score(df), "risk_score", q)
    extra = ["raw_score"] if keep_raw else []
    return df.select(*base_cols, *SCORE_COLUMNS, *extra)


def risk_scores(
    current: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, barrier: Barrier = no_barrier
) -> DataFrame:
    """Per claim the raw weighted score and its normalised 0-100 value."""
    df = barrier(raw_risk_score(risk_indicators(current, barrier), weights), "claim_indicators")
    return minmax_score(df).select("claim_id", "raw_score", "risk_score")
