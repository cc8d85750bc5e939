"""Exact-size random selections, injection rates and the classifier's objective."""

from __future__ import annotations

import math

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from riskloom.operators import labels
from riskloom.operators import model as model_ops
from riskloom.operators.sampling import largest_remainder
from riskloom.operators.scoring import FEATURES
from riskloom.plans import labels as label_jobs
from riskloom.plans import model as model_jobs


def test_top_up_laws(spark):
    rows = [(f"K{i:05d}", 1 if i % 17 == 0 else 0) for i in range(5000)]
    df = spark.createDataFrame(rows, "claim_id STRING, rule_label INT")
    p = sum(r[1] for r in rows)
    out = labels.top_up_labels(df, rate=0.08, seed=42)
    total = out.agg(F.sum("label")).first()[0]
    assert total == max(p, min(math.floor(0.08 * 5000), 5000))
    assert out.filter("label < rule_label").count() == 0
    again = labels.top_up_labels(df.repartition(5), rate=0.08, seed=42)
    chosen = {r[0] for r in out.filter("topped_up = 1").select("claim_id").collect()}
    assert chosen == {r[0] for r in again.filter("topped_up = 1").select("claim_id").collect()}


def test_top_up_caps_at_available_negatives(spark):
    df = spark.createDataFrame([("A", 0), ("B", 0), ("C", 1)], "claim_id STRING, rule_label INT")
    out = labels.top_up_labels(df, rate=1.0)
    assert out.agg(F.sum("label")).first()[0] == 3


def test_largest_remainder_split():
    assert largest_remainder(10000, {0: 46000, 1: 4000}) == {0: 9200, 1: 800}
    assert largest_remainder(4402, {0: 20123, 1: 1887}) == {0: 4025, 1: 377}


def test_stratified_holdout_sizes(spark):
    rows = [(f"K{i:05d}", 1 if i % 9 == 0 else 0) for i in range(2003)]
    df = spark.createDataFrame(rows, "claim_id STRING, label INT")
    split = model_ops.stratified_holdout(df)
    t = math.ceil(0.2 * 2003)
    assert split.agg(F.sum("in_holdout")).first()[0] == t
    sizes = {r[0]: r[1] for r in split.groupBy("label").agg(F.sum("in_holdout")).collect()}
    n1 = sum(1 for r in rows if r[1] == 1)
    assert sizes == largest_remainder(t, {0: 2003 - n1, 1: n1})


def test_injection_rates_within_four_standard_errors(spark, sf001):
    outliers = label_jobs.inject_amount_outliers(spark, sf001)
    n = outliers.count()
    share = outliers.agg(F.avg("injected")).first()[0]
    assert abs(share - 0.02) <= 4 * math.sqrt(0.02 * 0.98 / n)
    chosen = outliers.filter("injected = 1")
    assert chosen.filter("claim_amount < 500 OR claim_amount >= 2000").count() == 0
    dup = label_jobs.inject_duplicate_submissions(spark, sf001)
    counts = {r[0]: r[1] for r in dup.groupBy("submission_count").count().collect()}
    assert set(counts) == {1, 2, 3}
    assert abs((counts[2] + counts[3]) / n - 0.05) <= 4 * math.sqrt(0.05 * 0.95 / n)


def test_fitted_coefficients_zero_the_objective_gradient(spark, sf0001):
    matrix = model_jobs.classifier_feature_matrix(spark, sf0001).toPandas()
    coef = model_jobs.fit_weighted_logistic(spark, sf0001).toPandas()
    feats = ["duplicate_flag", "high_amount_flag", "amount_zscore", "provider_volume_zscore"]
    x = (matrix[feats].to_numpy() - coef["mean"].to_numpy()[1:]) / coef["scale"].to_numpy()[1:]
    y = matrix["label"].to_numpy()
    n = len(y)
    w = np.where(y == 1, n / (2 * (y == 1).sum()), n / (2 * (y == 0).sum()))
    b = coef["coefficient"].to_numpy()
    p = 1 / (1 + np.exp(-(b[0] + x @ b[1:])))
    grad = np.concatenate([[np.sum(w * (p - y))], b[1:] + x.T @ (w * (p - y))])
    assert np.all(np.abs(grad) < 1e-3 * n)
    assert list(coef["term"]) == ["intercept", *feats]


def test_training_rows_are_cached_once_and_as_numbers(spark, monkeypatch):
    fit, given = Pipeline.fit, []
    monkeypatch.setattr(
        Pipeline, "fit", lambda self, rows: given.append((set(rows.columns), rows.storageLevel)) or fit(self, rows)
    )
    rows = [(f"K{i:03d}", i % 2, i % 3, i / 50, float(i % 7), int(i % 5 == 0)) for i in range(450)]
    train = spark.createDataFrame(rows, ["claim_id", *FEATURES, "label"]).withColumn("features", F.array(*FEATURES))
    model_ops.fit_classifier(train, model_ops.fit_scaler(train))
    # MLlib caches what it is given itself.
    assert given == [({*FEATURES, "label", "weight"}, StorageLevel.NONE)]


def test_reloaded_model_predicts_the_same(spark, sf0001):
    split = model_jobs.split_feature_matrix(spark, sf0001)
    train = split.filter("in_holdout = 0").drop("in_holdout", "features")
    model = model_ops.fit_classifier(train, model_ops.fit_scaler(train))
    folder = model_jobs.save_model(model, model_jobs.run_dir(spark, "model_test") + "/model")
    holdout = split.filter("in_holdout = 1")
    first = model_ops.predict(model, holdout).orderBy("claim_id").collect()
    second = model_ops.predict(model_jobs.load_model(folder), holdout).orderBy("claim_id").collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in second]
    assert 0.5 < model_jobs.holdout_metrics(model_ops.predict(model, holdout, keep=("claim_id", "label")))["roc_auc"]
