"""Backtest of the review flag: what it would have caught month by month.

The review flag is usually measured on the claims that also set its statistics and
its threshold. Here each month is scored as it would have been then: statistics come
from earlier months alone, and the riskiest 8% of the month's own claims are flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import month_key, safe_ratio
from riskloom.operators.history import score_from_history
from riskloom.operators.scoring import FLAG_QUANTILE
from riskloom.operators.stats import exact_group_quantiles
from riskloom.plans.inputs import load_clean_current_claims, with_current
from riskloom.sources.files import materialize

#: Scores that differ by less are equal: their last digits depend on the order of summation.
SAME_SCORE = 1e-9


def backtest_frame(current: DataFrame) -> DataFrame:
    """One row per month after the first: verdicts, flagged claims and confirmed fraud among them."""
    dated = current.filter(F.col("claim_date").isNotNull()).select(
        month_key("claim_date").alias("month"), "provider_id", "provider_category", "claim_amount", "submission_count",
        "is_fraud_ground_truth",
    )
    scored = materialize(score_from_history(dated, materialize), "backtest_scores")
    thresholds = exact_group_quantiles(scored, "raw_score", "month", [FLAG_QUANTILE], ["threshold"])
    fraud, judged = F.col("is_fraud_ground_truth") == 1, F.col("is_fraud_ground_truth").isNotNull()
    flagged = F.col("threshold") - F.col("raw_score") < SAME_SCORE
    return (
        scored.join(thresholds, "month", "left")
        .groupBy("month")
        .agg(
            F.count_if(judged).alias("total_claims"),
            F.count_if(judged & flagged).alias("total_flagged"),
            F.count_if(fraud).alias("total_fraud"),
            F.count_if(fraud & flagged).alias("fraud_in_flag"),
        )
        .withColumn("recall", safe_ratio("fraud_in_flag", "total_fraud"))
        .withColumn("precision", safe_ratio("fraud_in_flag", "total_flagged"))
        .orderBy("month")
    )


def backtest_monthly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag each month's claims from earlier months only, and measure the fraud caught."""
    return backtest_frame(load_clean_current_claims(spark, tables_dir))


# Every month's statistics are taken anew from all claims before it.
BACKTEST_MONTHLY_FLAGS_SQL = with_current(
    """,
dated AS (SELECT *, strftime(claim_date, '%Y-%m') AS month FROM current_claims WHERE claim_date IS NOT NULL),
months AS (SELECT DISTINCT month FROM dated WHERE month > (SELECT min(month) FROM dated)),
categories AS (
    SELECT m.month, provider_category, avg(claim_amount) AS cat_mean, stddev_samp(claim_amount) AS cat_std
    FROM months m JOIN dated d ON d.month < m.month GROUP BY ALL
),
volumes AS (
    SELECT m.month, provider_id, count(*) AS volume
    FROM months m JOIN dated d ON d.month < m.month WHERE provider_id IS NOT NULL GROUP BY ALL
),
moments AS (
    SELECT v.month, avg(volume) AS volume_mean, stddev_samp(volume) AS volume_std
    FROM volumes v JOIN dated d ON d.month < v.month AND d.provider_id = v.provider_id GROUP BY v.month
),
indicators AS (
    SELECT d.*, CASE WHEN submission_count > 1 THEN 1 ELSE 0 END AS duplicate_flag,
           CASE WHEN claim_amount > 2.5 * cat_mean THEN 1 ELSE 0 END AS high_amount_flag,
           (claim_amount - cat_mean) / CASE WHEN cat_std = 0 THEN 1 ELSE cat_std END AS amount_z,
           CASE WHEN d.provider_id IS NOT NULL THEN
               (coalesce(volume, 0) - volume_mean) / CASE WHEN volume_std > 0 THEN volume_std ELSE 1 END END AS volume_z
    FROM months m JOIN dated d ON d.month = m.month
    LEFT JOIN categories c ON c.month = d.month AND c.provider_category = d.provider_category
    LEFT JOIN volumes v ON v.month = d.month AND v.provider_id = d.provider_id
    LEFT JOIN moments o ON o.month = d.month
),
scores AS (
    SELECT *, 40 * duplicate_flag + 30 * high_amount_flag
              + 20 * (CASE WHEN amount_z < 0 THEN 0 WHEN amount_z > 5 THEN 5 ELSE amount_z END) / 5
              + 10 * (CASE WHEN volume_z < 0 THEN 0 WHEN volume_z > 5 THEN 5 ELSE volume_z END) / 5 AS raw_score
    FROM indicators
),
flags AS (
    SELECT s.*, coalesce(threshold - raw_score < 1e-9, false) AS flagged
    FROM scores s JOIN (SELECT month, quantile_cont(raw_score, 0.92) AS threshold FROM scores GROUP BY month) t ON s.month = t.month
)
SELECT month, count(is_fraud_ground_truth) AS total_claims,
       count(*) FILTER (WHERE flagged AND is_fraud_ground_truth IS NOT NULL) AS total_flagged,
       count(*) FILTER (WHERE is_fraud_ground_truth = 1) AS total_fraud,
       count(*) FILTER (WHERE flagged AND is_fraud_ground_truth = 1) AS fraud_in_flag,
       coalesce(fraud_in_flag / nullif(total_fraud, 0), 0) AS recall,
       coalesce(fraud_in_flag / nullif(total_flagged, 0), 0) AS precision
FROM flags GROUP BY month ORDER BY month"""
)
