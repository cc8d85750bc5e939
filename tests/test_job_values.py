"""Values of jobs that no SQL states: approximate quantiles, classifier statistics, file exports and laws of cleaning and history."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import duckdb_frame
from riskloom.operators.cleaning import WHITE_SPACE, standardise_claims
from riskloom.operators.current import current_claims
from riskloom.operators.scoring import FEATURES
from riskloom.operators.versions import claim_versions, claims_known_at
from riskloom.plans import distributions, exports, labels, model, reports, scoring
from riskloom.plans.inputs import load_current_claims, load_scored_claims, with_current, with_scored
from riskloom.plans.labels import RULE_LABELS_SQL
from riskloom.sources import read_claims, read_providers
from riskloom.sources.files import materialize, read_csv_report
from riskloom.sources.tables import CLAIM_COLUMNS


def ranks_between(values: np.ndarray, found: float) -> tuple[float, float]:
    """Shares of ``values`` below and up to ``found``."""
    return (values < found).mean(), (values <= found).mean()


def test_approximate_quantiles_have_a_close_rank(spark, sf0001):
    scores = duckdb_frame(sf0001, with_scored("SELECT risk_score FROM scored_claims WHERE risk_score IS NOT NULL"))["risk_score"].to_numpy()
    found = scoring.approx_risk_threshold(spark, sf0001).first()
    low, high = ranks_between(scores, found.threshold)
    assert low - 0.002 <= 0.92 <= high + 0.002
    assert (found.n, found.flagged) == (len(scores), (scores >= found.threshold).sum())
    amounts = duckdb_frame(sf0001, with_current("SELECT provider_category, claim_amount FROM current_claims WHERE claim_amount IS NOT NULL"))
    groups = amounts.dropna().groupby("provider_category")["claim_amount"]
    quartiles = {r.provider_category: r for r in distributions.approx_amount_quartiles_by_category(spark, sf0001).collect()}
    assert quartiles.keys() == groups.groups.keys()
    for category, values in groups:
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            low, high = ranks_between(values.to_numpy(), quartiles[category][name])
            assert low - 1 / len(values) - 0.002 <= q <= high + 1 / len(values) + 0.002


def test_statistics_of_the_training_rows(spark, sf0001):
    split = model.split_feature_matrix(spark, sf0001).toPandas()
    train = split[split["in_holdout"] == 0]
    weights = {r.label: (r.train_count, r.weight) for r in model.balanced_class_weights(spark, sf0001).collect()}
    for label, rows in train.groupby("label"):
        assert weights[label] == (len(rows), pytest.approx(len(train) / (2 * len(rows))))
    stats = model.feature_scaler_stats(spark, sf0001).toPandas().set_index("feature")
    np.testing.assert_allclose(stats.loc[FEATURES, "mean"], train[FEATURES].mean(), atol=1e-12)
    np.testing.assert_allclose(stats.loc[FEATURES, "scale"], train[FEATURES].std(ddof=0), rtol=1e-9)
    held = model.holdout_predictions(spark, sf0001).toPandas().set_index("claim_id")
    expected = split[split["in_holdout"] == 1].set_index("claim_id")
    assert held["label"].to_dict() == expected["label"].to_dict()
    assert ((held["fraud_probability"] > 0.5).astype(int) == held["predicted_fraud"]).all()
    # The log-odds are one line over the scaled features for all rows.
    odds = np.log(held["fraud_probability"] / (1 - held["fraud_probability"]))
    design = np.column_stack([expected.loc[held.index, FEATURES], np.ones(len(held))])
    fit = np.linalg.lstsq(design, odds, rcond=None)[0]
    np.testing.assert_allclose(design @ fit, odds, atol=1e-6)


def test_topped_up_labels_keep_the_rules(spark, sf0001):
    got = labels.label_claims_by_rules(spark, sf0001).toPandas().set_index("claim_id")
    rules = duckdb_frame(sf0001, RULE_LABELS_SQL).set_index("claim_id")
    assert got[rules.columns].astype(int).sort_index().equals(rules.astype(got[rules.columns].astype(int).dtypes).sort_index())
    assert (got["label"] >= got["rule_label"]).all()
    assert got["label"].sum() == max(math.floor(0.08 * len(got)), rules["rule_label"].sum())


def test_summaries_and_exploratory_files_hold_their_reports(spark, odd_dir, scratch_dir):
    scored = load_scored_claims(spark, odd_dir).persist()
    exports.dashboard_summary_export_to(spark, odd_dir, f"{scratch_dir}/summaries", scored=scored)
    exports.eda_export_to(spark, odd_dir, f"{scratch_dir}/eda", scored=scored)
    for path, report in (
        ("summaries/monthly_claim_volumes", reports.monthly_flag_summary_frame(scored, "high_risk")),
        ("summaries/provider_risk_scores", reports.provider_risk_share_frame(scored, "high_risk")),
        ("summaries/anomaly_rates_by_category", reports.category_anomaly_share_frame(scored)),
        ("eda/monthly_profile", reports.monthly_profile_frame(scored, "high_risk")),
        ("eda/provider_profile", reports.provider_profile_frame(scored, "high_risk")),
    ):
        file = read_csv_report(spark, f"{scratch_dir}/{path}.csv")
        assert file.columns == report.columns
        text = report.select(*[F.col(c).cast("string") for c in report.columns])
        assert sorted(map(str, file.collect())) == sorted(map(str, text.collect()))


def test_cleaning_again_or_more_space_changes_nothing(spark, odd_dir):
    current, providers = load_current_claims(spark, odd_dir), read_providers(spark, odd_dir)
    clean = standardise_claims(current, providers, materialize)
    text = ["provider_id", "provider_category", "drug_code", "patient_id", "region"]
    padded = current.withColumns({c: F.concat(F.lit(WHITE_SPACE), F.col(c), F.lit(WHITE_SPACE[::-1])) for c in text})
    rows = sorted(map(str, clean.collect()))
    assert rows == sorted(map(str, standardise_claims(clean, providers, materialize).collect()))
    assert rows == sorted(map(str, standardise_claims(padded, providers, materialize).collect()))


def test_history_tells_the_current_claims_of_any_time(spark, odd_dir):
    claims = read_claims(spark, odd_dir)
    versions = materialize(claim_versions(claims), "versions")
    for moment in ("2022-03-01 00:00:00", "2023-01-15 12:30:00", "2030-01-01 00:00:00"):
        then = current_claims(claims.filter(F.col("received_at") <= F.lit(moment).cast("timestamp"))).select(*CLAIM_COLUMNS)
        assert sorted(map(str, claims_known_at(versions, moment).collect())) == sorted(map(str, then.collect()))
