"""Recalibrated probabilities against the best non-decreasing fit, found by trying all ranges of scores."""

from __future__ import annotations

import numpy as np

from riskloom.operators.calibration import apply_calibrations, save_calibrations
from riskloom.plans import evaluation
from riskloom.sources.files import materialize


def best_fit(scores, labels):
    """For each distinct score the greatest, over ranges from below, of the least mean up to any score above."""
    points, at = np.unique(scores, return_inverse=True)
    sums, counts = (np.r_[0, np.cumsum(np.bincount(at, w))] for w in (labels, None))
    means = np.full((len(points), len(points)), np.inf)
    for a in range(len(points)):
        means[a, a:] = (sums[a + 1:] - sums[a]) / (counts[a + 1:] - counts[a])
    least = np.minimum.accumulate(means[:, ::-1], axis=1)[:, ::-1]
    return points, np.array([least[: i + 1, i].max() for i in range(len(points))])


def test_every_version_gets_the_best_fit(spark, sf0001):
    evaluated = evaluation.model_evaluation_set(spark, sf0001).toPandas()
    got = evaluation.recalibrate_fraud_probabilities(spark, sf0001).toPandas()
    assert not got.duplicated(["model_version", "claim_id"]).any() and len(got) > len(evaluated)
    for version, rows in evaluated.groupby("model_version"):
        points, fit = best_fit(rows["score"].to_numpy(), rows["label"].to_numpy())
        mine = got[got["model_version"] == version].sort_values("fraud_probability")
        expected = np.interp(mine["fraud_probability"], points, fit)
        np.testing.assert_allclose(mine["calibrated_probability"], expected, atol=1e-9)
        assert (np.diff(mine["calibrated_probability"]) >= 0).all()
        judged = mine[mine["claim_id"].isin(rows["claim_id"])]
        assert abs(judged["calibrated_probability"].mean() - rows["label"].mean()) < 1e-9


def test_saved_calibration_applies_to_later_scores(spark, scratch_dir):
    rows = [("a", 0, 0.2), ("a", 1, 0.4), ("a", 0, 0.4), ("a", 1, 0.6)]
    save_calibrations(spark.createDataFrame(rows, "model_version string, label int, score double"), scratch_dir, materialize)
    later = [("a", 0.1), ("a", 0.3), ("a", 0.5), ("a", 0.9), ("new", 0.5)]
    got = apply_calibrations(spark, scratch_dir, spark.createDataFrame(later, "model_version string, fraud_probability double"))
    values = {(r[0], r[1]): r[2] for r in got.collect()}
    assert values.pop(("new", 0.5)) is None
    assert np.allclose([values[v] for v in later[:4]], [0, 0.25, 0.75, 1])


def test_score_bands_show_the_effect_of_calibration(spark, sf0001):
    rows = evaluation.model_evaluation_set(spark, sf0001).toPandas()
    got = evaluation.calibration_by_score_band(spark, sf0001).toPandas().set_index(["model_version", "band"]).sort_index()
    rows["band"] = np.minimum(np.floor(rows["score"] * 10), 9).astype(int)
    fitted = rows["score"].copy()
    for _, part in rows.groupby("model_version"):
        fitted[part.index] = np.interp(part["score"], *best_fit(part["score"].to_numpy(), part["label"].to_numpy()))
    expected = rows.assign(fitted=fitted).groupby(["model_version", "band"]).agg(
        claims=("label", "size"), mean_probability=("score", "mean"),
        mean_calibrated_probability=("fitted", "mean"), fraud_rate=("label", "mean"),
    )
    assert list(got.index) == list(expected.index)
    np.testing.assert_allclose(got[expected.columns], expected, atol=1e-9)
