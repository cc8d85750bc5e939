"""Dashboard and exploratory reports over current and scored claims.

Every report is one aggregate: partial aggregation on each task, then a
shuffle of at most one row per group and task. Reports group by month,
category or provider, so their size is bounded by those keys, not by the
claims. Null group keys are left out of reports (the claims stay in the
scored table).

Rounded reports sum two-decimal amounts and scores as whole cents (exact
integers), so a rounded mean does not depend on the order Spark happens to
add the values in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import as_flag, month_key, month_start, round_even, safe_ratio, sum_if
from riskloom.operators.ranking import global_rank
from riskloom.operators.stats import attach_scalars, entity_volume, exact_quantile
from riskloom.plans.inputs import (
    load_clean_current_claims,
    load_current_claims,
    load_scored_claims,
    with_current,
    with_scored,
)
from riskloom.session import run_dir
from riskloom.sources import read_claims, read_providers
from riskloom.sources.files import materialize, write_single_csv


def _cents(c: str) -> Column:
    return F.rint(F.col(c) * F.lit(100.0)).cast("long")


def sum_2dp(c: str) -> Column:
    """Sum of a two-decimal column, exact, 0 when there is nothing to sum."""
    return F.coalesce(F.sum(_cents(c)), F.lit(0)).cast("double") / F.lit(100.0)


def mean_2dp_rounded(c: str) -> Column:
    """Mean of a two-decimal column rounded half-even to 2 dp; null when empty."""
    return round_even(F.try_divide(F.sum(_cents(c)).cast("double"), F.lit(100.0) * F.count(c)), 2)


def _flag_mean(flag: str) -> Column:
    return F.avg(F.col(flag).cast("double"))


# ---------------------------------------------------------------- rounded dashboard


def monthly_claim_volumes_frame(scored: DataFrame) -> DataFrame:
    """Monthly counts, flagged counts and rate, total and flagged amounts (rounded)."""
    return (
        scored.filter(F.col("claim_date").isNotNull())
        .groupBy(month_key("claim_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.coalesce(F.sum("high_risk"), F.lit(0)).cast("long").alias("flagged_claims"),
            sum_2dp("claim_amount").alias("total_amount"),
            (sum_if(_cents("claim_amount"), "high_risk").cast("double") / F.lit(100.0)).alias("flagged_amount"),
        )
        .select(
            "month",
            "total_claims",
            "flagged_claims",
            round_even(safe_ratio("flagged_claims", "total_claims", None), 4).alias("flag_rate"),
            round_even("total_amount", 2).alias("total_amount"),
            round_even("flagged_amount", 2).alias("flagged_amount"),
        )
        .orderBy("month")
    )


def monthly_claim_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly claim counts, flagged counts and rate, total and flagged amounts."""
    return monthly_claim_volumes_frame(load_scored_claims(spark, tables_dir))


MONTHLY_CLAIM_VOLUMES_SQL = with_scored(
    """SELECT strftime(claim_date, '%Y-%m') AS month, count(*) AS total_claims,
       CAST(sum(high_risk) AS BIGINT) AS flagged_claims,
       round_even(sum(high_risk) / count(*) * 10000, 0) / 10000 AS flag_rate,
       round_even(coalesce(sum(claim_amount), 0) * 100, 0) / 100 AS total_amount,
       round_even(coalesce(sum(CASE WHEN high_risk = 1 THEN claim_amount END), 0) * 100, 0) / 100 AS flagged_amount
FROM scored_claims WHERE claim_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
)


def provider_risk_scores_frame(scored: DataFrame) -> DataFrame:
    """Per (provider, category): claims, mean risk score, high-risk count and rate (rounded)."""
    return (
        scored.filter(F.col("provider_id").isNotNull() & F.col("provider_category").isNotNull())
        .groupBy("provider_id", "provider_category")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            mean_2dp_rounded("risk_score").alias("avg_risk_score"),
            F.coalesce(F.sum("high_risk"), F.lit(0)).cast("long").alias("high_risk_count"),
        )
        .withColumn("high_risk_rate", round_even(safe_ratio("high_risk_count", "total_claims", None), 4))
        .orderBy("provider_id", "provider_category")
    )


def provider_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: claim count, mean risk score, high-risk count and rate; also written as
    provider_risk_scores.csv in a fresh folder of the work folder."""
    report = materialize(provider_risk_scores_frame(load_scored_claims(spark, tables_dir)), "provider_risk_scores")
    ordered = report.orderBy("provider_id", "provider_category")
    write_single_csv(ordered, run_dir(spark, "provider_risk_scores_csv"), "provider_risk_scores")
    return ordered


PROVIDER_RISK_SCORES_SQL = with_scored(
    """SELECT provider_id, provider_category, count(*) AS total_claims,
       round_even(sum(round(risk_score * 100)) / (100.0 * count(risk_score)) * 100, 0) / 100 AS avg_risk_score,
       CAST(sum(high_risk) AS BIGINT) AS high_risk_count,
       round_even(sum(high_risk) / count(*) * 10000, 0) / 10000 AS high_risk_rate
FROM scored_claims WHERE provider_id IS NOT NULL AND provider_category IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""
)


def anomaly_rates_by_category_frame(scored: DataFrame) -> DataFrame:
    """Per category: claims, verdict fraud rate, mean amount, upcoding flag rate (rounded)."""
    return (
        scored.filter(F.col("provider_category").isNotNull())
        .groupBy("provider_category")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.avg(F.col("is_fraud_ground_truth").cast("double")).alias("_fraud_rate"),
            mean_2dp_rounded("claim_amount").alias("avg_claim_amount"),
            _flag_mean("high_amount_flag").alias("_high_rate"),
        )
        .select(
            "provider_category",
            "total_claims",
            round_even("_fraud_rate", 4).alias("fraud_rate"),
            "avg_claim_amount",
            round_even("_high_rate", 4).alias("high_amount_flag_rate"),
        )
        .orderBy("provider_category")
    )


def anomaly_rates_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider category: claims, fraud rate, mean amount and upcoding flag rate."""
    return anomaly_rates_by_category_frame(load_scored_claims(spark, tables_dir))


ANOMALY_RATES_BY_CATEGORY_SQL = with_scored(
    """SELECT provider_category, count(*) AS total_claims,
       round_even(avg(is_fraud_ground_truth) * 10000, 0) / 10000 AS fraud_rate,
       round_even(sum(round(claim_amount * 100)) / (100.0 * count(claim_amount)) * 100, 0) / 100 AS avg_claim_amount,
       round_even(avg(high_amount_flag) * 10000, 0) / 10000 AS high_amount_flag_rate
FROM scored_claims WHERE provider_category IS NOT NULL GROUP BY 1 ORDER BY 1"""
)


# ---------------------------------------------------------------- unrounded summaries


def monthly_flag_summary_frame(scored: DataFrame, flag: str = "high_risk") -> DataFrame:
    """Per month start: claims, total amount and flagged share, unrounded."""
    return (
        scored.filter(F.col("claim_date").isNotNull())
        .groupBy(month_start("claim_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.coalesce(F.sum("claim_amount"), F.lit(0.0)).alias("total_claim_amount"),
            _flag_mean(flag).alias("flagged_rate"),
        )
        .orderBy("month")
    )


def monthly_flag_summary(spark: SparkSession, tables_dir: str, flag: str = "high_risk") -> DataFrame:
    """Unrounded monthly totals and flagged share keyed by month start."""
    return monthly_flag_summary_frame(load_scored_claims(spark, tables_dir), flag)


MONTHLY_FLAG_SUMMARY_SQL = with_scored(
    """SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, count(*) AS total_claims,
       coalesce(sum(claim_amount), 0) AS total_claim_amount, avg(high_risk) AS flagged_rate
FROM scored_claims WHERE claim_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
)


def provider_risk_share_frame(scored: DataFrame, flag: str = "high_risk") -> DataFrame:
    """Per (provider, category): claims, mean risk score and high-risk share, unrounded."""
    return (
        scored.filter(F.col("provider_id").isNotNull() & F.col("provider_category").isNotNull())
        .groupBy("provider_id", "provider_category")
        .agg(
            F.count(F.lit(1)).alias("provider_claims"),
            F.avg("risk_score").alias("avg_risk_score"),
            _flag_mean(flag).alias("high_risk_share"),
        )
        .orderBy("provider_id", "provider_category")
    )


def provider_risk_share(spark: SparkSession, tables_dir: str, flag: str = "high_risk") -> DataFrame:
    """Unrounded per-provider claim count, mean risk score and high-risk share."""
    return provider_risk_share_frame(load_scored_claims(spark, tables_dir), flag)


PROVIDER_RISK_SHARE_SQL = with_scored(
    """SELECT provider_id, provider_category, count(*) AS provider_claims,
       avg(risk_score) AS avg_risk_score, avg(high_risk) AS high_risk_share
FROM scored_claims WHERE provider_id IS NOT NULL AND provider_category IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""
)


def category_anomaly_share_frame(scored: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Per category: claims, share with upcoding score above ``threshold``, mean amount."""
    upcoding = F.try_divide(F.col("claim_amount"), F.col("cat_mean")) - F.lit(1.0)
    return (
        scored.filter(F.col("provider_category").isNotNull())
        .withColumn("_anomaly", as_flag(upcoding > F.lit(threshold)))
        .groupBy("provider_category")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            _flag_mean("_anomaly").alias("anomaly_rate"),
            F.avg("claim_amount").alias("average_claim_amount"),
        )
        .orderBy("provider_category")
    )


def category_anomaly_share(spark: SparkSession, tables_dir: str, threshold: float = 0.25) -> DataFrame:
    """Unrounded per-category claim count, upcoding anomaly share and mean amount."""
    return category_anomaly_share_frame(load_scored_claims(spark, tables_dir), threshold)


CATEGORY_ANOMALY_SHARE_SQL = with_scored(
    """SELECT provider_category, count(*) AS claim_count,
       avg(CASE WHEN claim_amount / nullif(cat_mean, 0) - 1 > 0.25 THEN 1 ELSE 0 END) AS anomaly_rate,
       avg(claim_amount) AS average_claim_amount
FROM scored_claims WHERE provider_category IS NOT NULL GROUP BY 1 ORDER BY 1"""
)


def monthly_profile_frame(scored: DataFrame, flag: str = "high_risk") -> DataFrame:
    """Exploratory monthly profile: claims, total amount and flagged rate per month start."""
    return (
        scored.filter(F.col("claim_date").isNotNull())
        .groupBy(month_start("claim_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.coalesce(F.sum("claim_amount"), F.lit(0.0)).alias("total_amount"),
            _flag_mean(flag).alias("flagged_rate"),
        )
        .orderBy("month")
    )


def monthly_profile(spark: SparkSession, tables_dir: str, flag: str = "high_risk") -> DataFrame:
    """Exploratory monthly profile of claims, amounts and the flagged rate."""
    return monthly_profile_frame(load_scored_claims(spark, tables_dir), flag)


MONTHLY_PROFILE_SQL = with_scored(
    """SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, count(*) AS claim_count,
       coalesce(sum(claim_amount), 0) AS total_amount, avg(high_risk) AS flagged_rate
FROM scored_claims WHERE claim_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
)


def provider_profile_frame(scored: DataFrame, flag: str = "high_risk") -> DataFrame:
    """Per (provider, category), busiest first: claims, mean amount and flagged rate."""
    return (
        scored.filter(F.col("provider_id").isNotNull() & F.col("provider_category").isNotNull())
        .groupBy("provider_id", "provider_category")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.avg("claim_amount").alias("avg_claim_amount"),
            _flag_mean(flag).alias("flagged_rate"),
        )
        .orderBy(F.col("claim_count").desc(), "provider_id", "provider_category")
    )


def provider_profile(spark: SparkSession, tables_dir: str, flag: str = "high_risk") -> DataFrame:
    """Exploratory provider profile, busiest first (also the volume-versus-rate scatter)."""
    return provider_profile_frame(load_scored_claims(spark, tables_dir), flag)


PROVIDER_PROFILE_SQL = with_scored(
    """SELECT provider_id, provider_category, count(*) AS claim_count,
       avg(claim_amount) AS avg_claim_amount, avg(high_risk) AS flagged_rate
FROM scored_claims WHERE provider_id IS NOT NULL AND provider_category IS NOT NULL
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2"""
)


# ---------------------------------------------------------------- current-claims summaries


def fraud_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict fraud rate per provider category, highest first."""
    current = load_current_claims(spark, tables_dir)
    return (
        current.filter(F.col("provider_category").isNotNull())
        .groupBy("provider_category")
        .agg(F.avg(F.col("is_fraud_ground_truth").cast("double")).alias("fraud_rate"))
        .orderBy(F.col("fraud_rate").desc_nulls_last(), "provider_category")
    )


FRAUD_RATE_BY_CATEGORY_SQL = with_current(
    """SELECT provider_category, avg(is_fraud_ground_truth) AS fraud_rate
FROM current_claims WHERE provider_category IS NOT NULL GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1"""
)


def monthly_claim_counts_frame(current: DataFrame) -> DataFrame:
    return (
        current.filter(F.col("claim_date").isNotNull())
        .groupBy(month_key("claim_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("claim_count"))
        .orderBy("month")
    )


def monthly_claim_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of current claims per month of service."""
    return monthly_claim_counts_frame(load_current_claims(spark, tables_dir))


MONTHLY_CLAIM_COUNTS_SQL = with_current(
    """SELECT strftime(claim_date, '%Y-%m') AS month, count(*) AS claim_count
FROM current_claims WHERE claim_date IS NOT NULL GROUP BY 1 ORDER BY 1"""
)


def label_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current claims, labelled claims, positive verdicts and the positive percentage."""
    current = load_current_claims(spark, tables_dir)
    counts = current.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count("is_fraud_ground_truth").alias("labelled"),
        F.count_if(F.col("is_fraud_ground_truth") == 1).alias("positives"),
    )
    return counts.withColumn("positive_pct", F.lit(100.0) * safe_ratio("positives", "labelled", None))


LABEL_PREVALENCE_SQL = with_current(
    """SELECT count(*) AS total_claims, count(is_fraud_ground_truth) AS labelled,
       count(*) FILTER (WHERE is_fraud_ground_truth = 1) AS positives,
       100.0 * count(*) FILTER (WHERE is_fraud_ground_truth = 1) / nullif(count(is_fraud_ground_truth), 0) AS positive_pct
FROM current_claims"""
)


def amount_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, minimum and maximum of current claim amounts."""
    current = load_clean_current_claims(spark, tables_dir)
    return current.agg(
        F.count("claim_amount").alias("n_amounts"),
        F.avg("claim_amount").alias("mean_amount"),
        F.stddev_samp("claim_amount").alias("std_amount"),
        F.min("claim_amount").alias("min_amount"),
        F.max("claim_amount").alias("max_amount"),
    )


AMOUNT_SUMMARY_STATS_SQL = with_current(
    """SELECT count(claim_amount) AS n_amounts, avg(claim_amount) AS mean_amount,
       stddev_samp(claim_amount) AS std_amount, min(claim_amount) AS min_amount, max(claim_amount) AS max_amount
FROM current_claims"""
)


# ---------------------------------------------------------------- anomaly headlines


def anomaly_summary_frame(scored: DataFrame, q: float = 0.9) -> DataFrame:
    """Duplicate and upcoding counts and %, and providers in the top volume decile."""
    totals = scored.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("duplicate_flag") == 1).alias("duplicate_count"),
        F.count_if(F.col("high_amount_flag") == 1).alias("upcoding_count"),
    )
    volumes = entity_volume(scored, "provider_id")
    cutoff = volumes.agg(exact_quantile("provider_volume", q).alias("volume_cutoff"))
    top = attach_scalars(volumes, cutoff).agg(
        F.count_if(F.col("provider_volume") >= F.col("volume_cutoff")).alias("top_decile_providers")
    )
    return attach_scalars(attach_scalars(totals, cutoff), top).select(
        "total_claims",
        "duplicate_count",
        (F.lit(100.0) * safe_ratio("duplicate_count", "total_claims", None)).alias("duplicate_pct"),
        "upcoding_count",
        (F.lit(100.0) * safe_ratio("upcoding_count", "total_claims", None)).alias("upcoding_pct"),
        "volume_cutoff",
        "top_decile_providers",
    )


def anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline anomaly counts: duplicates, upcoding and top-decile providers by volume."""
    return anomaly_summary_frame(load_scored_claims(spark, tables_dir))


ANOMALY_SUMMARY_SQL = with_scored(
    """, volumes AS (SELECT provider_id, count(*) AS v FROM scored_claims WHERE provider_id IS NOT NULL GROUP BY 1),
cut AS (SELECT quantile_cont(v, 0.9) AS c FROM volumes)
SELECT count(*) AS total_claims,
       count(*) FILTER (WHERE duplicate_flag = 1) AS duplicate_count,
       100.0 * count(*) FILTER (WHERE duplicate_flag = 1) / count(*) AS duplicate_pct,
       count(*) FILTER (WHERE high_amount_flag = 1) AS upcoding_count,
       100.0 * count(*) FILTER (WHERE high_amount_flag = 1) / count(*) AS upcoding_pct,
       (SELECT c FROM cut) AS volume_cutoff,
       (SELECT count(*) FROM volumes, cut WHERE v >= c) AS top_decile_providers
FROM scored_claims"""
)


def rule_effectiveness_frame(scored: DataFrame, flag: str = "high_risk", top_pct: int = 8) -> DataFrame:
    """Recall and precision of the review flag against investigator verdicts."""
    labelled = scored.filter(F.col("is_fraud_ground_truth").isNotNull())
    counts = labelled.agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col(flag) == 1).alias("total_flagged"),
        F.count_if(F.col("is_fraud_ground_truth") == 1).alias("total_fraud"),
        F.count_if((F.col(flag) == 1) & (F.col("is_fraud_ground_truth") == 1)).alias("fraud_in_flag"),
    )
    return counts.select(
        F.lit(top_pct).cast("int").alias("flag_threshold_pct"),
        "total_claims",
        "total_flagged",
        "total_fraud",
        "fraud_in_flag",
        safe_ratio("fraud_in_flag", "total_fraud").alias("recall"),
        safe_ratio("fraud_in_flag", "total_flagged").alias("precision"),
    )


def rule_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the top-8% flag finds confirmed fraud: recall and precision."""
    return rule_effectiveness_frame(load_scored_claims(spark, tables_dir))


RULE_EFFECTIVENESS_SQL = with_scored(
    """SELECT CAST(8 AS INTEGER) AS flag_threshold_pct, count(*) AS total_claims,
       count(*) FILTER (WHERE high_risk = 1) AS total_flagged,
       count(*) FILTER (WHERE is_fraud_ground_truth = 1) AS total_fraud,
       count(*) FILTER (WHERE high_risk = 1 AND is_fraud_ground_truth = 1) AS fraud_in_flag,
       coalesce(count(*) FILTER (WHERE high_risk = 1 AND is_fraud_ground_truth = 1)
                / nullif(count(*) FILTER (WHERE is_fraud_ground_truth = 1), 0), 0) AS recall,
       coalesce(count(*) FILTER (WHERE high_risk = 1 AND is_fraud_ground_truth = 1)
                / nullif(count(*) FILTER (WHERE high_risk = 1), 0), 0) AS precision
FROM scored_claims WHERE is_fraud_ground_truth IS NOT NULL"""
)


# ---------------------------------------------------------------- provider register


def attach_provider_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current claim with its provider's register record (name, category, region, status)."""
    current = load_current_claims(spark, tables_dir).select("claim_id", "provider_id", "provider_category")
    register = read_providers(spark, tables_dir).select(
        "provider_id",
        F.col("provider_name").alias("register_name"),
        F.col("provider_category").alias("register_category"),
        F.col("region").alias("register_region"),
        F.col("is_active").alias("register_active"),
    )
    joined = current.join(register, "provider_id", "left")
    mismatch = as_flag(
        F.col("provider_category").isNotNull()
        & F.col("register_category").isNotNull()
        & (F.col("provider_category") != F.col("register_category"))
    )
    return joined.select(
        "claim_id",
        "provider_id",
        "provider_category",
        "register_name",
        "register_category",
        "register_region",
        "register_active",
        mismatch.alias("category_mismatch"),
    )


ATTACH_PROVIDER_REGISTER_SQL = with_current(
    """SELECT c.claim_id, c.provider_id, c.provider_category, p.provider_name AS register_name,
       p.provider_category AS register_category, p.region AS register_region, p.is_active AS register_active,
       CASE WHEN c.provider_category IS NOT NULL AND p.provider_category IS NOT NULL
                 AND c.provider_category <> p.provider_category THEN 1 ELSE 0 END AS category_mismatch
FROM current_claims c LEFT JOIN providers p ON c.provider_id = p.provider_id"""
)


def provider_review_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers with flagged claims, ranked for investigators by flagged claims and amount."""
    scored = load_scored_claims(spark, tables_dir).filter(F.col("provider_id").isNotNull())
    per_provider = scored.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("high_risk") == 1).alias("flagged_claims"),
        # whole cents, so equal totals tie exactly in the ranking
        (
            F.coalesce(F.sum(F.when(F.col("high_risk") == 1, _cents("claim_amount"))), F.lit(0)).cast("double")
            / F.lit(100.0)
        ).alias("flagged_amount"),
        F.avg("risk_score").alias("avg_risk_score"),
    )
    flagged = per_provider.filter(F.col("flagged_claims") > 0)
    register = read_providers(spark, tables_dir).select("provider_id", "provider_name", "is_active")
    ranked = global_rank(
        flagged.join(register, "provider_id", "left"),
        [F.col("flagged_claims").desc(), F.col("flagged_amount").desc(), F.col("provider_id").asc()],
        name="priority",
    )
    return ranked.select(
        "priority",
        "provider_id",
        "provider_name",
        "is_active",
        "total_claims",
        "flagged_claims",
        "flagged_amount",
        "avg_risk_score",
    )


PROVIDER_REVIEW_PRIORITY_SQL = with_scored(
    """, pp AS (
    SELECT provider_id, count(*) AS total_claims, count(*) FILTER (WHERE high_risk = 1) AS flagged_claims,
           coalesce(sum(CASE WHEN high_risk = 1 THEN claim_amount END), 0) AS flagged_amount,
           avg(risk_score) AS avg_risk_score
    FROM scored_claims WHERE provider_id IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY flagged_claims DESC, flagged_amount DESC, pp.provider_id) AS priority,
       pp.provider_id, p.provider_name, p.is_active, total_claims, flagged_claims, flagged_amount, avg_risk_score
FROM pp LEFT JOIN providers p ON pp.provider_id = p.provider_id WHERE flagged_claims > 0"""
)


def provider_volume_outliers(spark: SparkSession, tables_dir: str, q: float = 0.9) -> DataFrame:
    """Providers in the top decile of current-claim volume, with their register details."""
    volumes = entity_volume(load_current_claims(spark, tables_dir), "provider_id")
    stats = volumes.agg(
        exact_quantile("provider_volume", q).alias("cutoff"),
        F.sum("provider_volume").alias("_claims"),
    )
    register = read_providers(spark, tables_dir).select(
        "provider_id", "provider_name", F.col("provider_category").alias("register_category"), "is_active"
    )
    top = (
        attach_scalars(volumes, stats)
        .filter(F.col("provider_volume") >= F.col("cutoff"))
        .withColumn("share", safe_ratio("provider_volume", "_claims", None))
    )
    return top.join(register, "provider_id", "left").select(
        "provider_id", "provider_volume", "cutoff", "share", "provider_name", "register_category", "is_active"
    )


PROVIDER_VOLUME_OUTLIERS_SQL = with_current(
    """, volumes AS (SELECT provider_id, count(*) AS provider_volume FROM current_claims
                 WHERE provider_id IS NOT NULL GROUP BY 1),
s AS (SELECT quantile_cont(provider_volume, 0.9) AS cutoff, sum(provider_volume) AS n FROM volumes)
SELECT v.provider_id, v.provider_volume, s.cutoff, v.provider_volume / s.n AS share,
       p.provider_name, p.provider_category AS register_category, p.is_active
FROM volumes v CROSS JOIN s LEFT JOIN providers p ON v.provider_id = p.provider_id
WHERE v.provider_volume >= s.cutoff"""
)


# ---------------------------------------------------------------- feed quality


def provider_category_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider and month of service: claims billed under a category other than the register's.

    A provider whose claims start arriving under another category than the one
    it is registered with is a re-coding signal; category averages feed the
    upcoding indicator, so drift also moves scores. Only claims whose category
    and register category are both present count; texts are compared as stored.
    """
    current = load_current_claims(spark, tables_dir).filter(
        F.col("provider_id").isNotNull() & F.col("claim_date").isNotNull()
    )
    register = read_providers(spark, tables_dir).select(
        "provider_id", F.col("provider_category").alias("register_category")
    )
    comparable = current.join(register, "provider_id").filter(
        F.col("provider_category").isNotNull() & F.col("register_category").isNotNull()
    )
    return (
        comparable.groupBy("provider_id", month_key("claim_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_if(F.col("provider_category") != F.col("register_category")).alias("off_register"),
        )
        .filter(F.col("off_register") > 0)
        .withColumn("off_register_share", safe_ratio("off_register", "claims", None))
        .orderBy("provider_id", "month")
    )


PROVIDER_CATEGORY_DRIFT_SQL = with_current(
    """, c AS (SELECT c.provider_id, strftime(c.claim_date, '%Y-%m') AS month,
                  c.provider_category AS cat, p.provider_category AS reg
           FROM current_claims c JOIN providers p ON c.provider_id = p.provider_id
           WHERE c.claim_date IS NOT NULL AND c.provider_category IS NOT NULL AND p.provider_category IS NOT NULL)
SELECT provider_id, month, count(*) AS claims, count(*) FILTER (WHERE cat <> reg) AS off_register,
       count(*) FILTER (WHERE cat <> reg) / count(*) AS off_register_share
FROM c GROUP BY 1, 2 HAVING count(*) FILTER (WHERE cat <> reg) > 0 ORDER BY 1, 2"""
)


def claim_latency_profile(spark: SparkSession, tables_dir: str, late_days: int = 30) -> DataFrame:
    """Per month of service: claims, mean and longest latency, and the share arriving ``late_days``+ days late.

    Latency is the whole days from the date of service to the first delivery
    of the claim. Late claims arrive after scores, thresholds and reports for
    their month were produced, so this profile tells how long a month keeps
    changing.
    """
    first = (
        read_claims(spark, tables_dir)
        .groupBy("claim_id")
        .agg(F.min("received_at").alias("first_received"), F.max_by("claim_date", "received_at").alias("claim_date"))
        .filter(F.col("claim_date").isNotNull())
    )
    latency = first.withColumn("days", F.datediff(F.to_date("first_received"), F.col("claim_date")))
    return (
        latency.groupBy(month_key("claim_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.avg("days").alias("mean_latency_days"),
            F.max("days").alias("max_latency_days"),
            F.count_if(F.col("days") >= late_days).alias("late_claims"),
        )
        .withColumn("late_share", safe_ratio("late_claims", "claims", None))
        .orderBy("month")
    )


CLAIM_LATENCY_PROFILE_SQL = """
WITH first AS (
    SELECT claim_id, min(received_at) AS first_received, arg_max_null(claim_date, received_at) AS claim_date
    FROM claims GROUP BY claim_id HAVING arg_max_null(claim_date, received_at) IS NOT NULL
),
l AS (SELECT claim_date, CAST(CAST(first_received AS DATE) - claim_date AS INTEGER) AS days FROM first)
SELECT strftime(claim_date, '%Y-%m') AS month, count(*) AS claims, avg(days) AS mean_latency_days,
       max(days) AS max_latency_days, count(*) FILTER (WHERE days >= 30) AS late_claims,
       count(*) FILTER (WHERE days >= 30) / count(*) AS late_share
FROM l GROUP BY 1 ORDER BY 1"""
