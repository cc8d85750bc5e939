"""What happens around the review queue: case files for the flagged claims, and triage of the others."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import as_flag, clip
from riskloom.operators.current import latest_per_key
from riskloom.operators.scoring import DEFAULT_WEIGHTS
from riskloom.operators.stats import mark_members
from riskloom.plans.inputs import load_scored_claims, with_scored
from riskloom.plans.labels import REPEAT_CLAIM_CLUSTERS_SQL, RULE_LABELS_SQL, repeat_claim_clusters, rule_labels
from riskloom.session import run_dir
from riskloom.sources import read_model_scores, read_providers
from riskloom.sources.files import materialize, temporary_stages, write_table, write_text_file


def latest_score_of_any_model(scores: DataFrame) -> DataFrame:
    """Per claim the newest model score, whatever the model's version."""
    return latest_per_key(scores, "claim_id", ("scored_at", "score_id"))


def case_files_frame(scored: DataFrame, providers: DataFrame, scores: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per flagged claim: what its score is made of, its provider, the model's view and related repeat claims."""
    duplicate, upcoding, amount, volume = (F.lit(w) for w in DEFAULT_WEIGHTS)
    flagged = scored.filter(F.col("high_risk") == 1).select(
        "claim_id", "risk_score",
        (duplicate * F.col("duplicate_flag")).alias("duplicate_points"),
        (upcoding * F.col("high_amount_flag")).alias("upcoding_points"),
        (amount * clip("amount_zscore", 0.0, 5.0) / 5).alias("amount_points"),
        (volume * clip("provider_volume_zscore", 0.0, 5.0) / 5).alias("volume_points"),
        "provider_id",
    )
    # A cluster is known by its first claim. Its list is joined to flagged members only, not to every member.
    lists = clusters.select(F.col("claim_ids")[0].alias("cluster"), "claim_ids")
    members = lists.select("cluster", F.explode("claim_ids").alias("claim_id"))
    related = F.coalesce(F.filter("claim_ids", lambda c: c != F.col("claim_id")), F.array().cast("array<string>"))
    return (
        flagged.join(providers.select("provider_id", "provider_name", "is_active"), "provider_id", "left")
        .join(latest_score_of_any_model(scores).select("claim_id", "model_version", "fraud_probability"), "claim_id", "left")
        .join(members, "claim_id", "left").join(lists, "cluster", "left")
        .select(*flagged.columns, "provider_name", "is_active", "model_version", "fraud_probability", related.alias("related_claims"))
    )


def build_case_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gather for every claim flagged for review what an investigator needs, and write it as a table."""
    out = run_dir(spark, "case_files") + "/table"
    with temporary_stages(spark):
        clusters = materialize(repeat_claim_clusters(spark, tables_dir).select("claim_ids"), "repeat_clusters")
        files = case_files_frame(
            load_scored_claims(spark, tables_dir), read_providers(spark, tables_dir), read_model_scores(spark, tables_dir), clusters
        )
        write_table(files, out)
    return spark.read.parquet(out)


_LATEST_OF_ANY_MODEL_SQL = """latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY scored_at DESC, score_id DESC) AS nth FROM model_scores)
    WHERE nth = 1
)"""

BUILD_CASE_FILES_SQL = with_scored(
    f""", {_LATEST_OF_ANY_MODEL_SQL},
clusters AS (SELECT claim_ids FROM ({REPEAT_CLAIM_CLUSTERS_SQL})),
members AS (SELECT unnest(claim_ids) AS claim_id, claim_ids FROM clusters)
SELECT s.claim_id, risk_score, 40.0 * duplicate_flag AS duplicate_points, 30.0 * high_amount_flag AS upcoding_points,
       20 * least(greatest(amount_zscore, 0), 5) / 5 AS amount_points,
       10 * least(greatest(provider_volume_zscore, 0), 5) / 5 AS volume_points,
       s.provider_id, provider_name, is_active, model_version, fraud_probability,
       coalesce(list_filter(claim_ids, lambda c: c <> s.claim_id), []) AS related_claims
FROM scored_claims s LEFT JOIN providers p ON s.provider_id = p.provider_id
LEFT JOIN latest l ON l.claim_id = s.claim_id LEFT JOIN members m ON m.claim_id = s.claim_id
WHERE high_risk = 1"""
)


def triage_frame(scored: DataFrame, rules: DataFrame, scores: DataFrame) -> DataFrame:
    """Claims below the review threshold: 'check' when they have no score or another signal marks them, else 'pass'."""
    below = scored.filter(F.col("high_risk") == 0).join(rules.select("claim_id", F.col("rule_label").alias("rule_hit")), "claim_id")
    suspected = latest_score_of_any_model(scores).filter(F.col("predicted_fraud") == 1)
    marked = mark_members(below, suspected, ["claim_id"], "model_hit").withColumn("unscored", as_flag(F.col("risk_score").isNull()))
    signals = ["unscored", "rule_hit", "model_hit"]
    return marked.select(
        "claim_id", *signals, F.when(F.greatest(*signals) == 1, "check").otherwise("pass").alias("route"), "is_fraud_ground_truth"
    )


def triage_unflagged_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triage the claims that the flag leaves out; also writes how much of the missed fraud this catches."""
    out = run_dir(spark, "triage")
    with temporary_stages(spark):
        scored, rules = load_scored_claims(spark, tables_dir), rule_labels(spark, tables_dir)
        write_table(triage_frame(scored, rules, read_model_scores(spark, tables_dir)), f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    fraud = F.col("is_fraud_ground_truth") == 1
    missed = written.agg(F.count_if(fraud).alias("missed_by_flag"), F.count_if(fraud & (F.col("route") == "check")).alias("caught_by_triage"))
    write_text_file(spark, f"{out}/missed_fraud.json", json.dumps(missed.first().asDict()))
    return written.drop("is_fraud_ground_truth")


TRIAGE_UNFLAGGED_CLAIMS_SQL = with_scored(
    f""", {_LATEST_OF_ANY_MODEL_SQL},
signals AS (
    SELECT s.claim_id, CAST(risk_score IS NULL AS INTEGER) AS unscored, rule_label AS rule_hit,
           CAST(coalesce(predicted_fraud = 1, false) AS INTEGER) AS model_hit
    FROM scored_claims s JOIN ({RULE_LABELS_SQL}) r ON r.claim_id = s.claim_id LEFT JOIN latest l ON l.claim_id = s.claim_id
    WHERE high_risk = 0
)
SELECT *, CASE WHEN unscored + rule_hit + model_hit > 0 THEN 'check' ELSE 'pass' END AS route FROM signals"""
)
