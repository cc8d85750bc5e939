"""Scoring jobs: indicators, the risk score, the flag threshold and the review queue.

Each public function takes ``(spark, tables_dir)``, reads the claims feed from
that folder and returns a DataFrame. ``score_claims`` also writes the scored
table (all claim columns plus the nine score columns) and a one-line workload
summary under the session's work folder.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import as_flag, safe_ratio
from riskloom.operators import scoring as ops
from riskloom.operators.ranking import global_rank, top_k
from riskloom.operators.stats import (
    attach_scalars,
    claim_weighted_zscore,
    entity_volume,
    exact_quantile,
    group_mean_std,
)
from riskloom.plans.inputs import (
    REPORT_COLUMNS,
    load_clean_current_claims,
    load_current_claims,
    load_scored_claims,
    score_whole_claims,
    with_current,
    with_scored,
)
from riskloom.session import run_dir
from riskloom.sources.files import materialize, temporary_stages, write_table, write_text_file

SCORE_CLAIMS_COLUMNS = [
    "claim_id",
    "provider_id",
    "provider_category",
    "claim_amount",
    "claim_date",
    "is_fraud_ground_truth",
    *ops.SCORE_COLUMNS,
]


def review_workload_frame(scored: DataFrame) -> DataFrame:
    """Total claims, flagged claims, flagged % and the manual-review reduction %."""
    counts = scored.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.coalesce(F.sum("high_risk"), F.lit(0)).cast("long").alias("flagged_claims"),
    )
    pct = F.lit(100.0) * safe_ratio("flagged_claims", "total_claims", None)
    return counts.withColumn("flagged_pct", pct).withColumn(
        "review_reduction_pct", F.lit(100.0) - F.col("flagged_pct")
    )


def write_scored_claims(spark: SparkSession, tables_dir: str) -> str:
    """Score current claims, write the scored table and workload summary; return the folder."""
    out = run_dir(spark, "scored_claims")
    with temporary_stages(spark):
        write_table(score_whole_claims(load_current_claims(spark, tables_dir)), f"{out}/table")
    table = spark.read.parquet(f"{out}/table")
    summary = review_workload_frame(table).first()
    write_text_file(spark, f"{out}/review_workload.json", json.dumps(summary.asDict()))
    return out


def score_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every current claim, flag the top 8% by threshold and write the table."""
    out = write_scored_claims(spark, tables_dir)
    return spark.read.parquet(f"{out}/table").select(*SCORE_CLAIMS_COLUMNS)


SCORE_CLAIMS_SQL = with_scored(
    "SELECT claim_id, provider_id, provider_category, claim_amount, claim_date, is_fraud_ground_truth, "
    "duplicate_flag, cat_mean, cat_std, amount_zscore, high_amount_flag, provider_volume, "
    "provider_volume_zscore, risk_score, high_risk FROM scored_claims"
)


def duplicate_submission_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark each current claim that was submitted more than once."""
    current = load_current_claims(spark, tables_dir)
    return ops.duplicate_flag(current).select("claim_id", "submission_count", "duplicate_flag")


DUPLICATE_SUBMISSION_FLAGS_SQL = with_current(
    "SELECT claim_id, submission_count, CASE WHEN submission_count > 1 THEN 1 ELSE 0 END AS duplicate_flag "
    "FROM current_claims"
)


def category_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider category (as stored): claim and amount counts, mean and sample std."""
    current = load_clean_current_claims(spark, tables_dir)
    return group_mean_std(current, "claim_amount", "provider_category").select(
        "provider_category", "claim_count", "amount_count", "cat_mean", "cat_std"
    )


CATEGORY_AMOUNT_STATS_SQL = with_current(
    """SELECT provider_category, count(*) AS claim_count, count(claim_amount) AS amount_count,
       avg(claim_amount) AS cat_mean, stddev_samp(claim_amount) AS cat_std
FROM current_claims WHERE provider_category IS NOT NULL GROUP BY provider_category"""
)


def category_amount_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score of each claim's amount within its provider category."""
    current = load_clean_current_claims(spark, tables_dir)
    return ops.category_features(current, barrier=materialize).select(
        "claim_id", "provider_category", "claim_amount", "cat_mean", "cat_std", "amount_zscore"
    )


_CATEGORY_JOIN_SQL = """
category_stats AS (
    SELECT provider_category, avg(claim_amount) AS cat_mean, stddev_samp(claim_amount) AS cat_std
    FROM current_claims WHERE provider_category IS NOT NULL GROUP BY provider_category
),
with_stats AS (
    SELECT c.*, s.cat_mean, s.cat_std FROM current_claims c
    LEFT JOIN category_stats s ON c.provider_category = s.provider_category
)"""

CATEGORY_AMOUNT_ZSCORES_SQL = with_current(
    ","
    + _CATEGORY_JOIN_SQL
    + """
SELECT claim_id, provider_category, claim_amount, cat_mean, cat_std,
       (claim_amount - cat_mean) / CASE WHEN cat_std = 0 THEN 1 ELSE cat_std END AS amount_zscore
FROM with_stats"""
)


def upcoding_flags(spark: SparkSession, tables_dir: str, factor: float = ops.UPCODING_FACTOR) -> DataFrame:
    """Flag claims whose amount is strictly above ``factor`` times the category mean."""
    current = load_clean_current_claims(spark, tables_dir)
    return ops.category_features(current, factor=factor, barrier=materialize).select(
        "claim_id", "claim_amount", "cat_mean", "high_amount_flag"
    )


UPCODING_FLAGS_SQL = with_current(
    ","
    + _CATEGORY_JOIN_SQL
    + """
SELECT claim_id, claim_amount, cat_mean,
       CASE WHEN claim_amount > 2.5 * cat_mean THEN 1 ELSE 0 END AS high_amount_flag
FROM with_stats"""
)


def provider_claim_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current claims per provider."""
    return entity_volume(load_current_claims(spark, tables_dir), "provider_id")


PROVIDER_CLAIM_VOLUME_SQL = with_current(
    "SELECT provider_id, count(*) AS provider_volume FROM current_claims "
    "WHERE provider_id IS NOT NULL GROUP BY provider_id"
)


def provider_volume_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider's volume z-score, with moments weighted by its claims."""
    volumes = entity_volume(load_current_claims(spark, tables_dir), "provider_id")
    return claim_weighted_zscore(volumes).select("provider_id", "provider_volume", "provider_volume_zscore")


PROVIDER_VOLUME_ZSCORES_SQL = with_current(
    """, volumes AS (
    SELECT provider_id, count(*) AS provider_volume FROM current_claims
    WHERE provider_id IS NOT NULL GROUP BY provider_id
),
rows_with_volume AS (
    SELECT v.provider_volume FROM current_claims c JOIN volumes v ON c.provider_id = v.provider_id
),
moments AS (SELECT avg(provider_volume) AS m, stddev_samp(provider_volume) AS s FROM rows_with_volume)
SELECT provider_id, provider_volume,
       (provider_volume - m) / CASE WHEN s IS NULL OR s = 0 OR isnan(s) THEN 1 ELSE s END AS provider_volume_zscore
FROM volumes, moments"""
)


def _nonzero(c: str):
    """The column where it is non-zero, else null."""
    return F.when(F.col(c) != 0, F.col(c))


def flag_population_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population z-scores of the duplicate and high-amount flags over all current claims."""
    scored = load_scored_claims(spark, tables_dir)
    moments = scored.agg(
        F.avg("duplicate_flag").alias("_dm"),
        F.stddev_pop("duplicate_flag").alias("_ds"),
        F.avg("high_amount_flag").alias("_hm"),
        F.stddev_pop("high_amount_flag").alias("_hs"),
    )
    return attach_scalars(scored, moments).select(
        "claim_id",
        ((F.col("duplicate_flag") - F.col("_dm")) / _nonzero("_ds")).alias("duplicate_z"),
        ((F.col("high_amount_flag") - F.col("_hm")) / _nonzero("_hs")).alias("high_amount_z"),
    )


FLAG_POPULATION_ZSCORES_SQL = with_scored(
    """, m AS (
    SELECT avg(duplicate_flag) AS dm, stddev_pop(duplicate_flag) AS ds,
           avg(high_amount_flag) AS hm, stddev_pop(high_amount_flag) AS hs FROM scored_claims
)
SELECT claim_id, (duplicate_flag - dm) / nullif(ds, 0) AS duplicate_z,
       (high_amount_flag - hm) / nullif(hs, 0) AS high_amount_z
FROM scored_claims, m"""
)


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted raw risk score of each claim and its 0-100 normalised value."""
    return ops.risk_scores(load_current_claims(spark, tables_dir).select(*REPORT_COLUMNS), barrier=materialize)


RISK_SCORES_SQL = with_scored("SELECT claim_id, raw_score, risk_score FROM scored_claims")


def risk_threshold_frame(scored: DataFrame, q: float = ops.FLAG_QUANTILE) -> DataFrame:
    """The exact ``q`` quantile of the score and the counts it flags."""
    threshold = scored.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count("risk_score").alias("scored"),
        exact_quantile("risk_score", q).alias("threshold"),
    )
    flagged = attach_scalars(scored.select("risk_score"), threshold.select("threshold")).agg(
        F.count_if(F.col("risk_score") >= F.col("threshold")).alias("flagged"),
        F.count_if(F.col("risk_score") == F.col("threshold")).alias("at_threshold"),
    )
    return attach_scalars(threshold, flagged).select(
        "total_claims",
        "scored",
        "threshold",
        "flagged",
        "at_threshold",
        (F.lit(100.0) * safe_ratio("flagged", "total_claims", None)).alias("flagged_pct"),
    )


def risk_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagging threshold (exact 0.92 quantile of the rounded score) and what it flags."""
    return risk_threshold_frame(load_scored_claims(spark, tables_dir))


RISK_THRESHOLD_SQL = with_scored(
    """, t AS (SELECT count(*) AS total_claims, count(risk_score) AS scored,
              quantile_cont(risk_score, 0.92) AS threshold FROM scored_claims)
SELECT total_claims, scored, threshold,
       (SELECT count(*) FROM scored_claims WHERE risk_score >= t.threshold) AS flagged,
       (SELECT count(*) FROM scored_claims WHERE risk_score = t.threshold) AS at_threshold,
       100.0 * (SELECT count(*) FROM scored_claims WHERE risk_score >= t.threshold) / total_claims AS flagged_pct
FROM t"""
)


def approx_risk_threshold(
    spark: SparkSession, tables_dir: str, q: float = ops.FLAG_QUANTILE, rank_error: float = 0.001
) -> DataFrame:
    """Approximate ``q`` quantile of the risk score (bounded memory) and the claims it flags.

    ``percentile_approx`` with accuracy ``1/rank_error`` guarantees a rank
    error of at most ``rank_error * n``.
    """
    scored = load_scored_claims(spark, tables_dir).select("risk_score")
    accuracy = int(round(10.0 / rank_error))  # ten times tighter than the bound asked for
    thr = scored.agg(
        F.count("risk_score").alias("n"),
        F.percentile_approx("risk_score", q, accuracy).alias("threshold"),
    )
    flagged = attach_scalars(scored, thr.select("threshold")).agg(
        F.count_if(F.col("risk_score") >= F.col("threshold")).alias("flagged")
    )
    return attach_scalars(thr, flagged).select("n", "threshold", "flagged")


def review_queue_frame(scored: DataFrame) -> DataFrame:
    """Scored claims flagged for manual review, most risky first, with a gap-free rank."""
    ranked = global_rank(
        scored.filter(F.col("high_risk") == 1).select("claim_id", "provider_id", "provider_category", "claim_amount", "claim_date", "risk_score"),
        [F.col("risk_score").desc(), F.col("claim_id").asc()],
        name="review_rank",
    )
    return ranked.select(
        "review_rank", "claim_id", "provider_id", "provider_category", "claim_amount", "claim_date", "risk_score"
    )


HIGH_RISK_REVIEW_QUEUE_SQL = with_scored(
    """SELECT row_number() OVER (ORDER BY risk_score DESC, claim_id) AS review_rank,
       claim_id, provider_id, provider_category, claim_amount, claim_date, risk_score
FROM scored_claims WHERE high_risk = 1"""
)


def high_risk_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the review queue (flagged claims, most risky first, ranked) as a table and return it."""
    out = run_dir(spark, "review_queue") + "/table"
    with temporary_stages(spark):
        write_table(review_queue_frame(load_scored_claims(spark, tables_dir)), out)
    return spark.read.parquet(out).orderBy("review_rank")


def review_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and flagged claims, flagged % and the resulting cut in manual review scope."""
    return review_workload_frame(load_scored_claims(spark, tables_dir))


REVIEW_WORKLOAD_SQL = with_scored(
    """SELECT count(*) AS total_claims, CAST(sum(high_risk) AS BIGINT) AS flagged_claims,
       100.0 * sum(high_risk) / count(*) AS flagged_pct, 100 - 100.0 * sum(high_risk) / count(*) AS review_reduction_pct
FROM scored_claims"""
)


def top_risky_providers(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` providers with the highest mean risk score."""
    scored = load_scored_claims(spark, tables_dir)
    means = (
        scored.filter(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(F.avg("risk_score").alias("avg_risk_score"))
        .filter(F.col("avg_risk_score").isNotNull())
    )
    ranked = top_k(means, [F.col("avg_risk_score").desc(), F.col("provider_id").asc()], k, "provider_rank")
    return ranked.select("provider_rank", "provider_id", "avg_risk_score")


TOP_RISKY_PROVIDERS_SQL = with_scored(
    """, m AS (SELECT provider_id, avg(risk_score) AS avg_risk_score FROM scored_claims
          WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING avg(risk_score) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY avg_risk_score DESC, provider_id) AS INTEGER) AS provider_rank,
       provider_id, avg_risk_score
FROM m ORDER BY avg_risk_score DESC, provider_id LIMIT 15"""
)


def upcoding_score_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 0.25) -> DataFrame:
    """Flag claims whose upcoding score (amount / category mean - 1) exceeds ``threshold``."""
    scored = load_scored_claims(spark, tables_dir)
    score = F.try_divide(F.col("claim_amount"), F.col("cat_mean")) - F.lit(1.0)
    return (
        scored.withColumn("upcoding_score", score)
        .withColumn("anomaly", as_flag(F.col("upcoding_score") > F.lit(threshold)))
        .select("claim_id", "provider_category", "upcoding_score", "anomaly")
    )


UPCODING_SCORE_ANOMALIES_SQL = with_scored(
    """SELECT claim_id, provider_category, claim_amount / nullif(cat_mean, 0) - 1 AS upcoding_score,
       CASE WHEN claim_amount / nullif(cat_mean, 0) - 1 > 0.25 THEN 1 ELSE 0 END AS anomaly
FROM scored_claims"""
)
