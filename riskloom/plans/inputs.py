"""Shared inputs of the jobs: current claims and scored claims.

Also the DuckDB text of the same two inputs, which the DuckDB SQL of each
job builds on. The SQL is a test of the Spark jobs, not a second engine: it
runs over the same tables registered as views named ``claims``,
``providers``, ``model_scores`` and ``claim_files``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.current import current_claims
from riskloom.operators.scoring import SCORE_COLUMNS, clean_amounts, score_claims
from riskloom.sources import read_claims
from riskloom.sources.files import materialize


def load_current_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current claims (latest delivery per claim id), amounts as stored."""
    return current_claims(read_claims(spark, tables_dir))


def load_clean_current_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current claims with NaN amounts read as null."""
    return clean_amounts(load_current_claims(spark, tables_dir))


# What the score and the reports on it need of a claim.
REPORT_COLUMNS = (
    "claim_id", "provider_id", "provider_category", "claim_amount", "claim_date", "submission_count",
    "is_fraud_ground_truth",
)


def load_scored_claims(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Scored current claims with these claim ``columns``; claims and indicators are stored once in the work folder."""
    return score_claims(load_current_claims(spark, tables_dir).select(*columns), barrier=materialize)


def score_whole_claims(current: DataFrame) -> DataFrame:
    """``current`` claims with all their columns and their scores; only what the score needs is stored on the way."""
    needed = ["claim_id", "provider_id", "provider_category", "claim_amount", "submission_count"]
    scores = score_claims(current.select(*needed), barrier=materialize).select("claim_id", *SCORE_COLUMNS)
    return clean_amounts(current).join(scores, "claim_id")


# Current claims in DuckDB: latest delivery per claim id, NaN amounts as null.
CURRENT_CLAIMS_SQL = """
current_claims AS (
    SELECT claim_id, provider_id, provider_category, drug_code,
           CASE WHEN isnan(claim_amount) THEN NULL ELSE claim_amount END AS claim_amount,
           claim_date, patient_id, submission_count, region, is_fraud_ground_truth, received_at
    FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) AS rn
          FROM claims)
    WHERE rn = 1
)"""

# Current claims with every delivered value unchanged (NaN kept).
RAW_CURRENT_CLAIMS_SQL = """
raw_current_claims AS (
    SELECT * EXCLUDE (rn)
    FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) AS rn
          FROM claims)
    WHERE rn = 1
)"""

# The scoring chain in DuckDB, ending in the view scored_claims.
SCORED_CLAIMS_SQL = (
    CURRENT_CLAIMS_SQL
    + """,
category_stats AS (
    SELECT provider_category, avg(claim_amount) AS cat_mean, stddev_samp(claim_amount) AS cat_std
    FROM current_claims WHERE provider_category IS NOT NULL GROUP BY provider_category
),
provider_volumes AS (
    SELECT provider_id, count(*) AS provider_volume
    FROM current_claims WHERE provider_id IS NOT NULL GROUP BY provider_id
),
indicators AS (
    SELECT c.*,
           CASE WHEN c.submission_count > 1 THEN 1 ELSE 0 END AS duplicate_flag,
           s.cat_mean, s.cat_std,
           (c.claim_amount - s.cat_mean) / CASE WHEN s.cat_std = 0 THEN 1 ELSE s.cat_std END AS amount_zscore,
           CASE WHEN c.claim_amount > 2.5 * s.cat_mean THEN 1 ELSE 0 END AS high_amount_flag,
           v.provider_volume
    FROM current_claims c
    LEFT JOIN category_stats s ON c.provider_category = s.provider_category
    LEFT JOIN provider_volumes v ON c.provider_id = v.provider_id
),
volume_moments AS (
    SELECT avg(provider_volume) AS vol_mean, stddev_samp(provider_volume) AS vol_std FROM indicators
),
indicators2 AS (
    SELECT i.*,
           (i.provider_volume - m.vol_mean)
             / CASE WHEN m.vol_std IS NULL OR m.vol_std = 0 THEN 1 ELSE m.vol_std END AS provider_volume_zscore
    FROM indicators i, volume_moments m
),
raw_scores AS (
    SELECT *,
           40 * duplicate_flag + 30 * high_amount_flag
           + 20 * (CASE WHEN amount_zscore < 0 THEN 0 WHEN amount_zscore > 5 THEN 5 ELSE amount_zscore END) / 5
           + 10 * (CASE WHEN provider_volume_zscore < 0 THEN 0 WHEN provider_volume_zscore > 5 THEN 5
                        ELSE provider_volume_zscore END) / 5 AS raw_score
    FROM indicators2
),
score_bounds AS (SELECT min(raw_score) AS lo, max(raw_score) AS hi FROM raw_scores),
normalised AS (
    SELECT r.*,
           round_even(((r.raw_score - b.lo) / nullif(b.hi - b.lo, 0) * 100) * 100, 0) / 100 AS risk_score
    FROM raw_scores r, score_bounds b
),
score_threshold AS (SELECT quantile_cont(risk_score, 0.92) AS threshold FROM normalised),
scored_claims AS (
    SELECT n.*, CASE WHEN n.risk_score >= t.threshold THEN 1 ELSE 0 END AS high_risk
    FROM normalised n, score_threshold t
)"""
)


def with_scored(body: str) -> str:
    """A query over the DuckDB view ``scored_claims``."""
    return "WITH " + SCORED_CLAIMS_SQL + "\n" + body


def with_current(body: str) -> str:
    """A query over the DuckDB view ``current_claims`` (NaN amounts as null)."""
    return "WITH " + CURRENT_CLAIMS_SQL + "\n" + body
