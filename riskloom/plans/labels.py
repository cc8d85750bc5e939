"""Labelling jobs: rule hits, repeat claims, rule labels, top-up and test-data copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import labels as ops
from riskloom.plans.inputs import load_clean_current_claims, load_current_claims, with_current
from riskloom.session import run_dir
from riskloom.sources.files import materialize, temporary_stages, write_table


def amount_rule_hits(spark: SparkSession, tables_dir: str, factor: float = ops.AMOUNT_RULE_FACTOR) -> DataFrame:
    """Claims whose amount is strictly above ``factor`` x their category mean (the upcoding rule)."""
    current = load_clean_current_claims(spark, tables_dir)
    return ops.amount_rule(current, factor, barrier=materialize).select("claim_id", "claim_amount", "cat_mean", "amount_rule")


AMOUNT_RULE_HITS_SQL = with_current(
    """, s AS (SELECT provider_category, avg(claim_amount) AS cat_mean FROM current_claims
          WHERE provider_category IS NOT NULL GROUP BY 1)
SELECT c.claim_id, c.claim_amount, s.cat_mean,
       CASE WHEN c.claim_amount > 3 * s.cat_mean THEN 1 ELSE 0 END AS amount_rule
FROM current_claims c LEFT JOIN s ON c.provider_category = s.provider_category"""
)

_PREVIOUS_SQL = """, ordered AS (
    SELECT claim_id, patient_id, drug_code, claim_date,
           lag(claim_date) OVER (PARTITION BY patient_id, drug_code ORDER BY claim_date, claim_id) AS previous_date
    FROM current_claims
    WHERE patient_id IS NOT NULL AND drug_code IS NOT NULL AND claim_date IS NOT NULL
),
gaps AS (
    SELECT c.claim_id, c.patient_id, c.drug_code, c.claim_date, o.previous_date,
           CAST(o.claim_date - o.previous_date AS INTEGER) AS gap_days
    FROM current_claims c LEFT JOIN ordered o ON c.claim_id = o.claim_id
)"""


def days_since_previous_claim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per claim, the date of the previous claim of the same patient and drug and the gap in days."""
    current = load_current_claims(spark, tables_dir).select("claim_id", "patient_id", "drug_code", "claim_date")
    return ops.days_since_previous(current).select(
        "claim_id", "patient_id", "drug_code", "claim_date", "previous_date", "gap_days"
    )


DAYS_SINCE_PREVIOUS_CLAIM_SQL = with_current(_PREVIOUS_SQL + "\nSELECT * FROM gaps")


def repeat_claims_within_7_days(spark: SparkSession, tables_dir: str, days: int = ops.REPEAT_DAYS) -> DataFrame:
    """Claims made 0 to ``days`` days after the previous claim for the same patient and drug."""
    gaps = days_since_previous_claim(spark, tables_dir)
    return gaps.filter(F.col("gap_days").between(0, int(days)))


REPEAT_CLAIMS_WITHIN_7_DAYS_SQL = with_current(_PREVIOUS_SQL + "\nSELECT * FROM gaps WHERE gap_days BETWEEN 0 AND 7")


def repeat_claim_clusters(spark: SparkSession, tables_dir: str, days: int = ops.REPEAT_DAYS) -> DataFrame:
    """Repeat claims for the same patient and drug, gathered into cases for investigators."""
    current = load_current_claims(spark, tables_dir).select(
        "claim_id", "patient_id", "drug_code", "claim_date", "provider_id", "claim_amount"
    )
    return ops.repeat_clusters(current, days)


REPEAT_CLAIM_CLUSTERS_SQL = with_current(
    """, marked AS (
    SELECT *, CASE WHEN claim_date - lag(claim_date) OVER w BETWEEN 0 AND 7 THEN 0 ELSE 1 END AS starts
    FROM current_claims WHERE patient_id IS NOT NULL AND drug_code IS NOT NULL AND claim_date IS NOT NULL
    WINDOW w AS (PARTITION BY patient_id, drug_code ORDER BY claim_date, claim_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY patient_id, drug_code ORDER BY claim_date, claim_id
                                ROWS UNBOUNDED PRECEDING) AS run
    FROM marked
)
SELECT patient_id, drug_code, min(claim_date) AS first_date, max(claim_date) AS last_date, count(*) AS claims,
       count(DISTINCT provider_id) AS providers, coalesce(sum(claim_amount), 0) AS total_amount,
       list(claim_id ORDER BY claim_date, claim_id) AS claim_ids
FROM numbered GROUP BY patient_id, drug_code, run HAVING count(*) > 1"""
)


def rule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each claim 1 when any of the duplicate, amount or repeat rules fires."""
    return ops.rule_labels(load_current_claims(spark, tables_dir), barrier=materialize).select(
        "claim_id", "duplicate_rule", "amount_rule", "repeat_rule", "rule_label"
    )


RULE_LABELS_SQL = with_current(
    _PREVIOUS_SQL
    + """, s AS (SELECT provider_category, avg(claim_amount) AS cat_mean FROM current_claims
          WHERE provider_category IS NOT NULL GROUP BY 1),
r AS (
    SELECT c.claim_id,
           CASE WHEN c.submission_count > 1 THEN 1 ELSE 0 END AS duplicate_rule,
           CASE WHEN c.claim_amount > 3 * s.cat_mean THEN 1 ELSE 0 END AS amount_rule,
           CASE WHEN g.gap_days BETWEEN 0 AND 7 THEN 1 ELSE 0 END AS repeat_rule
    FROM current_claims c LEFT JOIN s ON c.provider_category = s.provider_category
    JOIN gaps g ON c.claim_id = g.claim_id
)
SELECT *, CASE WHEN duplicate_rule + amount_rule + repeat_rule > 0 THEN 1 ELSE 0 END AS rule_label FROM r"""
)


def top_up_labels(spark: SparkSession, tables_dir: str, rate: float = ops.TOP_UP_RATE, seed: int = 42) -> DataFrame:
    """Raise the rule-label prevalence to ``rate`` with an exact number of random extra positives."""
    labelled = materialize(rule_labels(spark, tables_dir).select("claim_id", "rule_label"), "rule_labels")
    return ops.top_up_labels(labelled, rate, seed).select("claim_id", "rule_label", "label", "topped_up")


def label_claims_by_rules_frame(current: DataFrame, rate: float = ops.TOP_UP_RATE, seed: int = 42) -> DataFrame:
    """Rule flags, rule label and topped-up label per current claim."""
    rules = materialize(ops.rule_labels(current, barrier=materialize), "rule_labels")
    return ops.top_up_labels(rules, rate, seed)


def label_claims_by_rules(
    spark: SparkSession, tables_dir: str, rate: float = ops.TOP_UP_RATE, seed: int = 42
) -> DataFrame:
    """Label current claims by the three rules, top up to ``rate`` and write the labelled table."""
    out = run_dir(spark, "labelled_claims") + "/table"
    with temporary_stages(spark):
        labelled = label_claims_by_rules_frame(load_current_claims(spark, tables_dir), rate, seed)
        write_table(labelled.drop("topped_up", "previous_date", "gap_days", "cat_mean"), out)
    return spark.read.parquet(out).select(
        "claim_id", "duplicate_rule", "amount_rule", "repeat_rule", "rule_label", "label"
    )


def inject_amount_outliers(
    spark: SparkSession,
    tables_dir: str,
    rate: float = 0.02,
    lo: float = 500.0,
    hi: float = 2000.0,
    seed: int = 42,
) -> DataFrame:
    """A test copy of current claims with a random ``rate`` of amounts replaced by draws in [lo, hi)."""
    current = load_current_claims(spark, tables_dir)
    return ops.inject_amount_outliers(current, rate, lo, hi, seed).select("claim_id", "claim_amount", "injected")


def inject_duplicate_submissions(
    spark: SparkSession, tables_dir: str, rate: float = 0.05, seed: int = 42
) -> DataFrame:
    """A test copy of current claims with a random ``rate`` resubmitted 2 or 3 times, all others once."""
    current = load_current_claims(spark, tables_dir)
    return ops.inject_duplicate_submissions(current, rate, (2, 3), seed).select("claim_id", "submission_count")
