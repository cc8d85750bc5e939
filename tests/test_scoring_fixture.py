"""A twelve-claim table whose scores, labels and reports were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.operators import distributions, labels, scoring
from riskloom.operators.evaluation import confusion_counts
from riskloom.plans import reports
from riskloom.sources.tables import CLAIMS_SCHEMA

# claim, provider, category, drug, amount, date, patient, submissions
ROWS = [
    ("C01", "P1", "GP", "D1", 10.0, "2022-01-01", "A", 1),
    ("C02", "P1", "GP", "D1", 10.0, "2022-01-08", "A", 1),
    ("C03", "P1", "GP", "D1", 10.0, "2022-01-16", "A", 1),
    ("C04", "P1", "GP", "D2", 10.0, "2022-01-16", "A", 2),
    ("C05", "P1", "GP", "D1", 10.0, "2022-01-31", "B", 1),
    ("C06", "P1", "GP", "D1", 10.0, "2022-01-31", "B", 1),
    ("C07", "P1", "GP", "D1", 400.0, "2022-02-01", "C", 3),
    ("C08", "P2", "GP", "D1", 250.0, "2022-02-10", "D", 1),
    ("C09", "P2", "GP", "D1", 280.0, "2022-02-11", "E", 1),
    ("C10", "P2", "GP", "D1", 10.0, "2022-02-12", "F", 1),
    ("C11", "P3", "Dentist", "D3", 50.0, "2022-02-13", "G", 1),
    ("C12", "P3", "Dentist", "D3", 50.0, "2022-02-28", "G", 1),
]
RISK = [2.01, 2.01, 2.01, 52.25, 2.01, 2.01, 100.0, 5.04, 43.72, 0.0, 0.0, 0.0]
LABEL = [0, 1, 0, 1, 0, 1, 1, 0, 0, 0, 0, 0]


@pytest.fixture(scope="module")
def claims(spark):
    stamp = dt.datetime(2023, 1, 1)
    data = [
        (c, p, cat, d, a, dt.date.fromisoformat(day), pat, n, "North", lab, stamp)
        for (c, p, cat, d, a, day, pat, n), lab in zip(ROWS, LABEL)
    ]
    return spark.createDataFrame(data, CLAIMS_SCHEMA)


@pytest.fixture(scope="module")
def scored(claims):
    return scoring.score_claims(claims).cache()


def by_id(df, col):
    return {r["claim_id"]: r[col] for r in df.select("claim_id", col).collect()}


def test_risk_scores_and_flags(scored):
    risk = by_id(scored, "risk_score")
    assert [risk[r[0]] for r in ROWS] == pytest.approx(RISK)
    flagged = by_id(scored, "high_risk")
    assert [k for k, v in sorted(flagged.items()) if v == 1] == ["C07"]


def test_feature_statistics(scored):
    row = scored.filter("claim_id = 'C01'").first()
    assert row["cat_mean"] == pytest.approx(100.0)
    assert row["cat_std"] == pytest.approx(149.666295, abs=1e-6)
    assert row["amount_zscore"] == pytest.approx(-0.601338, abs=1e-6)
    assert row["provider_volume_zscore"] == pytest.approx(0.800710, abs=1e-6)
    dentist = scored.filter("claim_id = 'C11'").first()
    assert dentist["amount_zscore"] == 0.0 and dentist["provider_volume_zscore"] == pytest.approx(-1.383045, abs=1e-6)
    upcoding = by_id(scored, "high_amount_flag")
    assert upcoding["C08"] == 0 and upcoding["C09"] == 1 and upcoding["C07"] == 1


def test_rule_labels(claims):
    ruled = labels.rule_labels(claims)
    assert [by_id(ruled, "rule_label")[r[0]] for r in ROWS] == LABEL


def test_top_up_adds_exact_count(claims):
    ruled = labels.rule_labels(claims).select("claim_id", "rule_label")
    assert labels.top_up_labels(ruled, rate=0.08).agg(F.sum("topped_up")).first()[0] == 0
    half = labels.top_up_labels(ruled, rate=0.5)
    assert half.agg(F.sum("topped_up")).first()[0] == 2
    assert half.filter("label < rule_label").count() == 0


def test_monthly_and_provider_reports(scored):
    months = [tuple(r) for r in reports.monthly_claim_volumes_frame(scored).collect()]
    assert months == [("2022-01", 6, 0, 0.0, 60.0, 0.0), ("2022-02", 6, 1, 0.1667, 1040.0, 400.0)]
    providers = [tuple(r) for r in reports.provider_risk_scores_frame(scored).collect()]
    assert providers == [
        ("P1", "GP", 7, 23.19, 1, 0.1429),
        ("P2", "GP", 3, 16.25, 0, 0.0),
        ("P3", "Dentist", 2, 0.0, 0, 0.0),
    ]


def test_rule_effectiveness(scored):
    row = reports.rule_effectiveness_frame(scored).first()
    assert row["recall"] == 0.25 and row["precision"] == 1.0


def test_histogram_and_box_stats(scored):
    hist = [tuple(r) for r in distributions.histogram(scored, "claim_amount", 3).collect()]
    assert [(h[1], h[2], h[3]) for h in hist] == [(10.0, 140.0, 9), (140.0, 270.0, 1), (270.0, 400.0, 2)]
    box = distributions.box_stats(scored.withColumn("all", F.lit("x")), "claim_amount", "all").first()
    assert (box["q1"], box["median"], box["q3"]) == (10.0, 10.0, 100.0)
    assert (box["lower_whisker"], box["upper_whisker"], box["outlier_count"]) == (10.0, 50.0, 3)


def test_constant_histogram_is_widened(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "v DOUBLE")
    rows = [tuple(r) for r in distributions.histogram(df, "v", 2).collect()]
    assert rows == [(0, 4.5, 5.0, 0), (1, 5.0, 5.5, 3)]


def test_one_claim_category_and_constant_scores(spark):
    stamp = dt.datetime(2023, 1, 1)
    data = [("X1", "P1", "Solo", "D", 10.0, dt.date(2022, 1, 1), "A", 1, "R", 0, stamp)]
    scored = scoring.score_claims(spark.createDataFrame(data, CLAIMS_SCHEMA)).first()
    assert scored["cat_std"] is None and scored["amount_zscore"] is None
    assert scored["risk_score"] is None and scored["high_risk"] == 0


def test_nan_amount_counts_as_missing(spark):
    stamp = dt.datetime(2023, 1, 1)
    data = [
        ("N1", "P1", "GP", "D", float("nan"), dt.date(2022, 1, 1), "A", 1, "R", 0, stamp),
        ("N2", "P1", "GP", "D", 10.0, dt.date(2022, 1, 2), "A", 1, "R", 0, stamp),
        ("N3", "P1", "GP", "D", 30.0, dt.date(2022, 1, 3), "A", 1, "R", 0, stamp),
    ]
    scored = scoring.score_claims(spark.createDataFrame(data, CLAIMS_SCHEMA))
    first = scored.filter("claim_id = 'N1'").first()
    assert first["claim_amount"] is None and first["high_amount_flag"] == 0 and first["risk_score"] is None
    assert scored.filter("claim_id = 'N2'").first()["cat_mean"] == 20.0


def test_flags_from_confusion_counts(scored):
    rows = scored.select(
        F.lit("all").alias("g"),
        F.col("high_risk").alias("prediction"),
        F.when(F.col("claim_id").isin("C02", "C04", "C06", "C07"), 1).otherwise(0).alias("label"),
    )
    c = confusion_counts(rows, "g").first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (8, 0, 3, 1)
