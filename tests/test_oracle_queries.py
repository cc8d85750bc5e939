"""Each job with DuckDB SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from riskloom.plans import backtest, cases, distributions, evaluation, exports, intake, labels, reports, review, scoring

CASES = {
    "schedule_reviews": (review.schedule_reviews, review.SCHEDULE_REVIEWS_SQL),
    "build_case_files": (cases.build_case_files, cases.BUILD_CASE_FILES_SQL),
    "triage_unflagged_claims": (cases.triage_unflagged_claims, cases.TRIAGE_UNFLAGGED_CLAIMS_SQL),
    "build_claim_history": (intake.build_claim_history, intake.BUILD_CLAIM_HISTORY_SQL),
    "standardise_claims": (intake.standardise_claims, intake.STANDARDISE_CLAIMS_SQL),
    "backtest_monthly_flags": (backtest.backtest_monthly_flags, backtest.BACKTEST_MONTHLY_FLAGS_SQL),
    "reload_scored_claims": (exports.reload_scored_claims, exports.RELOAD_SCORED_CLAIMS_SQL),
    "score_claims": (scoring.score_claims, scoring.SCORE_CLAIMS_SQL),
    "duplicate_submission_flags": (scoring.duplicate_submission_flags, scoring.DUPLICATE_SUBMISSION_FLAGS_SQL),
    "category_amount_stats": (scoring.category_amount_stats, scoring.CATEGORY_AMOUNT_STATS_SQL),
    "category_amount_zscores": (scoring.category_amount_zscores, scoring.CATEGORY_AMOUNT_ZSCORES_SQL),
    "upcoding_flags": (scoring.upcoding_flags, scoring.UPCODING_FLAGS_SQL),
    "provider_claim_volume": (scoring.provider_claim_volume, scoring.PROVIDER_CLAIM_VOLUME_SQL),
    "provider_volume_zscores": (scoring.provider_volume_zscores, scoring.PROVIDER_VOLUME_ZSCORES_SQL),
    "flag_population_zscores": (scoring.flag_population_zscores, scoring.FLAG_POPULATION_ZSCORES_SQL),
    "risk_scores": (scoring.risk_scores, scoring.RISK_SCORES_SQL),
    "risk_threshold": (scoring.risk_threshold, scoring.RISK_THRESHOLD_SQL),
    "high_risk_review_queue": (scoring.high_risk_review_queue, scoring.HIGH_RISK_REVIEW_QUEUE_SQL),
    "review_workload": (scoring.review_workload, scoring.REVIEW_WORKLOAD_SQL),
    "top_risky_providers": (scoring.top_risky_providers, scoring.TOP_RISKY_PROVIDERS_SQL),
    "upcoding_score_anomalies": (scoring.upcoding_score_anomalies, scoring.UPCODING_SCORE_ANOMALIES_SQL),
    "monthly_claim_volumes": (reports.monthly_claim_volumes, reports.MONTHLY_CLAIM_VOLUMES_SQL),
    "provider_risk_scores": (reports.provider_risk_scores, reports.PROVIDER_RISK_SCORES_SQL),
    "anomaly_rates_by_category": (reports.anomaly_rates_by_category, reports.ANOMALY_RATES_BY_CATEGORY_SQL),
    "monthly_flag_summary": (reports.monthly_flag_summary, reports.MONTHLY_FLAG_SUMMARY_SQL),
    "provider_risk_share": (reports.provider_risk_share, reports.PROVIDER_RISK_SHARE_SQL),
    "category_anomaly_share": (reports.category_anomaly_share, reports.CATEGORY_ANOMALY_SHARE_SQL),
    "monthly_profile": (reports.monthly_profile, reports.MONTHLY_PROFILE_SQL),
    "provider_profile": (reports.provider_profile, reports.PROVIDER_PROFILE_SQL),
    "fraud_rate_by_category": (reports.fraud_rate_by_category, reports.FRAUD_RATE_BY_CATEGORY_SQL),
    "monthly_claim_counts": (reports.monthly_claim_counts, reports.MONTHLY_CLAIM_COUNTS_SQL),
    "label_prevalence": (reports.label_prevalence, reports.LABEL_PREVALENCE_SQL),
    "amount_summary_stats": (reports.amount_summary_stats, reports.AMOUNT_SUMMARY_STATS_SQL),
    "anomaly_summary": (reports.anomaly_summary, reports.ANOMALY_SUMMARY_SQL),
    "rule_effectiveness": (reports.rule_effectiveness, reports.RULE_EFFECTIVENESS_SQL),
    "attach_provider_register": (reports.attach_provider_register, reports.ATTACH_PROVIDER_REGISTER_SQL),
    "provider_review_priority": (reports.provider_review_priority, reports.PROVIDER_REVIEW_PRIORITY_SQL),
    "provider_volume_outliers": (reports.provider_volume_outliers, reports.PROVIDER_VOLUME_OUTLIERS_SQL),
    "provider_category_drift": (reports.provider_category_drift, reports.PROVIDER_CATEGORY_DRIFT_SQL),
    "claim_latency_profile": (reports.claim_latency_profile, reports.CLAIM_LATENCY_PROFILE_SQL),
    "amount_rule_hits": (labels.amount_rule_hits, labels.AMOUNT_RULE_HITS_SQL),
    "days_since_previous_claim": (labels.days_since_previous_claim, labels.DAYS_SINCE_PREVIOUS_CLAIM_SQL),
    "repeat_claims_within_7_days": (labels.repeat_claims_within_7_days, labels.REPEAT_CLAIMS_WITHIN_7_DAYS_SQL),
    "rule_labels": (labels.rule_labels, labels.RULE_LABELS_SQL),
    "repeat_claim_clusters": (labels.repeat_claim_clusters, labels.REPEAT_CLAIM_CLUSTERS_SQL),
    "compare_model_versions": (evaluation.compare_model_versions, evaluation.COMPARE_MODEL_VERSIONS_SQL),
    "monitor_model_drift": (evaluation.monitor_model_drift, evaluation.MONITOR_MODEL_DRIFT_SQL),
    "amount_histogram": (distributions.amount_histogram, distributions.AMOUNT_HISTOGRAM_SQL),
    "risk_score_histogram": (distributions.risk_score_histogram, distributions.RISK_SCORE_HISTOGRAM_SQL),
    "amount_density_curve": (distributions.amount_density_curve, distributions.AMOUNT_DENSITY_CURVE_SQL),
    "amount_box_stats_by_category": (
        distributions.amount_box_stats_by_category,
        distributions.AMOUNT_BOX_STATS_BY_CATEGORY_SQL,
    ),
    "amount_box_outliers": (distributions.amount_box_outliers, distributions.AMOUNT_BOX_OUTLIERS_SQL),
    "amount_flag_correlation": (distributions.amount_flag_correlation, distributions.AMOUNT_FLAG_CORRELATION_SQL),
    "model_evaluation_set": (evaluation.model_evaluation_set, evaluation.MODEL_EVALUATION_SET_SQL),
    "confusion_matrix": (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    "binary_metrics": (evaluation.binary_metrics, evaluation.BINARY_METRICS_SQL),
    "roc_curve": (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    "roc_auc": (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    "classification_report": (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    "upsert_claims": (intake.upsert_claims, intake.UPSERT_CLAIMS_SQL),
    "validate_claims": (intake.validate_claims, intake.VALIDATE_CLAIMS_SQL),
    "export_claims_by_date": (intake.export_claims_by_date, intake.EXPORT_CLAIMS_BY_DATE_SQL),
}

# Jobs whose row order is part of the result.
ORDERED = {
    "export_claims_by_date",
    "monthly_claim_volumes",
    "provider_profile",
    "fraud_rate_by_category",
    "provider_category_drift",
    "claim_latency_profile",
}

# The dirty copy (nulls, repeated rows and keys) exercises the null and NaN rules.
DIRTY_CASES = [
    "schedule_reviews",
    "build_case_files",
    "triage_unflagged_claims",
    "build_claim_history",
    "standardise_claims",
    "backtest_monthly_flags",
    "reload_scored_claims",
    "repeat_claim_clusters",
    "compare_model_versions",
    "monitor_model_drift",
    "score_claims",
    "provider_risk_scores",
    "days_since_previous_claim",
    "rule_labels",
    "validate_claims",
    "amount_box_stats_by_category",
    "amount_flag_correlation",
    "roc_curve",
    "provider_review_priority",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, sf0001, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, sf0001), sf0001, sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", DIRTY_CASES)
def test_matches_duckdb_sql_on_dirty_tables(spark, odd_dir, name):
    fn, sql = CASES[name]
    assert_same_rows(fn(spark, odd_dir), odd_dir, sql, ordered=name in ORDERED)
