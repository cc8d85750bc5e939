"""Laws of the monthly backtest: later claims and verdicts never change what was flagged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskloom.operators.history import score_from_history
from riskloom.operators.scoring import no_barrier
from riskloom.plans.backtest import backtest_frame
from riskloom.plans.inputs import load_clean_current_claims


def test_later_claims_and_verdicts_change_no_flag(spark, odd_dir):
    current = load_clean_current_claims(spark, odd_dir)
    rows = {r.month: r for r in backtest_frame(current).collect()}
    earlier = backtest_frame(current.filter(F.col("claim_date") < dt.date(2022, 9, 1))).collect()
    assert [r.month for r in earlier] == [m for m in sorted(rows) if m < "2022-09"]
    assert all(r == rows[r.month] for r in earlier)
    turned = backtest_frame(current.withColumn("is_fraud_ground_truth", 1 - F.col("is_fraud_ground_truth"))).collect()
    assert all((r.total_claims, r.total_flagged) == (rows[r.month].total_claims, rows[r.month].total_flagged) for r in turned)


def test_scores_of_claims_without_history(spark):
    """Made-up claims: a new provider has volume 0; a new category, a single amount or no provider gives no score."""
    rows = [
        ("2022-01", "P1", "GP", 10.0, 1), ("2022-01", "P1", "GP", 10.0, 1), ("2022-01", "P2", "Lab", 5.0, 1),
        ("2022-02", "P9", "GP", 30.0, 2), ("2022-02", "P1", "Dentist", 30.0, 1), ("2022-02", None, "GP", 30.0, 1),
        ("2022-02", "P1", "Lab", 5.0, 1), ("2022-02", "P1", None, 5.0, 1), ("2022-02", "P1", "GP", 10.0, 1),
    ]
    claims = spark.createDataFrame(rows, "month string, provider_id string, provider_category string, claim_amount double, submission_count int")
    got = {(r.provider_id, r.provider_category): r.raw_score for r in score_from_history(claims, no_barrier).collect()}
    # Before February two claims have volume 2 and one has volume 1: mean 5/3, spread sqrt(1/3).
    expected = 10 * ((2 - 5 / 3) / (1 / 3) ** 0.5) / 5
    assert abs(got.pop(("P1", "GP")) - expected) < 1e-12
    assert got == {("P9", "GP"): 90.0, ("P1", "Dentist"): None, (None, "GP"): None, ("P1", "Lab"): None, ("P1", None): None}
