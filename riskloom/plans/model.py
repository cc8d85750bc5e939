"""Classifier jobs: training with a stratified holdout, production refit, scoring and evaluation.

The classifier checks that the four scoring indicators separate confirmed
fraud from legitimate claims. Training fits on an exact 80% stratified split,
reports holdout metrics next to the rule flag's own recall and precision, and
saves the fitted pipeline (scaling, feature order, coefficients) with a JSON
metrics document. A saved model is reloaded, never refitted, to score claims
or to re-evaluate the same holdout.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evaluation as ev
from riskloom.operators import model as ops
from riskloom.operators.scoring import FEATURES
from riskloom.plans.inputs import load_scored_claims
from riskloom.plans.reports import rule_effectiveness_frame
from riskloom.session import run_dir, work_dir
from riskloom.sources.files import (
    materialize,
    path_exists,
    read_text_file,
    write_single_csv,
    write_table,
    write_text_file,
)

_ALL = "_all"


def _rate(x: float | None) -> float | None:
    """Round a rate to 4 dp from the double's exact value, ties to even."""
    return None if x is None else round(float(x), 4)


def split_feature_matrix(
    spark: SparkSession,
    tables_dir: str,
    test_size: float = ops.TEST_SIZE,
    seed: int = ops.SEED,
    scored: DataFrame | None = None,
) -> DataFrame:
    """Labelled feature rows with their holdout assignment, stored once."""
    scored = load_scored_claims(spark, tables_dir) if scored is None else scored
    return materialize(ops.stratified_holdout(ops.feature_matrix(scored), test_size, seed), "split_features")


def classifier_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-indicator feature rows and labels the classifier trains and predicts on."""
    return ops.feature_matrix(load_scored_claims(spark, tables_dir))


def stratified_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable stratified 80/20 assignment of the labelled claims with exact sizes."""
    return split_feature_matrix(spark, tables_dir).select("claim_id", "label", "in_holdout")


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balancing row weights of the training rows, n over twice the class count."""
    train = split_feature_matrix(spark, tables_dir).filter(F.col("in_holdout") == 0)
    return ops.class_weights(train)


def feature_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-row mean and population std of each feature, as stored with the model."""
    train = split_feature_matrix(spark, tables_dir).filter(F.col("in_holdout") == 0)
    return ops.scaler_frame(train, ops.fit_scaler(train))


def save_model(model: PipelineModel, path: str) -> str:
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def _pointer(spark: SparkSession, tables_dir: str, kind: str) -> str:
    """The file that names the newest saved model of this ``kind`` for the claims in ``tables_dir``."""
    return f"{work_dir(spark)}/{kind}/newest-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}.txt"


def newest_model(spark: SparkSession, tables_dir: str, kind: str) -> str | None:
    """Folder of the newest completely saved model of this ``kind`` for the claims in ``tables_dir``, if any."""
    pointer = _pointer(spark, tables_dir, kind)
    return read_text_file(spark, pointer) if path_exists(spark, pointer) else None


def fit_production_model(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Fit on all labelled claims, save the pipeline; return its path and coefficient rows."""
    matrix = materialize(ops.feature_matrix(load_scored_claims(spark, tables_dir)), "feature_matrix")
    stats = ops.fit_scaler(matrix)
    model = ops.fit_classifier(matrix, stats)
    path = save_model(model, run_dir(spark, "fraud_model") + "/model")
    write_text_file(spark, _pointer(spark, tables_dir, "fraud_model"), path)
    return path, ops.coefficients_frame(spark, model, stats)


def fit_weighted_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the class-weighted L2 logistic regression on all labelled claims; report coefficients."""
    return fit_production_model(spark, tables_dir)[1]


def predict_with_saved_model(
    spark: SparkSession, tables_dir: str, model_path: str, scored: DataFrame | None = None
) -> DataFrame:
    """Score every current claim (or the stored ``scored`` ones) with a saved model: fraud probability and class."""
    model = load_model(model_path)
    scored = load_scored_claims(spark, tables_dir) if scored is None else scored
    return ops.predict(model, ops.feature_matrix(scored, labelled_only=False))


def predict_fraud_probability(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every current claim with a saved production model and write the predictions.

    Without ``model_path`` the newest saved model for these claims is loaded; one is fitted first only if there is none.
    """
    path = model_path or newest_model(spark, tables_dir, "fraud_model") or fit_production_model(spark, tables_dir)[0]
    predictions = predict_with_saved_model(spark, tables_dir, path)
    out = run_dir(spark, "fraud_predictions") + "/table"
    write_table(predictions, out)
    return spark.read.parquet(out)


def _fit_on_training_rows(split: DataFrame, path: str) -> PipelineModel:
    """Fit on the training rows, save the model at ``path`` and return the saved copy.

    A model fresh from training keeps its session through the training summary, and Spark can't send it to the
    tasks once the session holds parts that can't be sent, such as observed metrics. A loaded copy has no summary.
    """
    train = split.filter(F.col("in_holdout") == 0)
    return load_model(save_model(ops.fit_classifier(train.drop("in_holdout", "features"), ops.fit_scaler(train)), path))


def holdout_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout rows scored by the model fitted on the training rows."""
    split = split_feature_matrix(spark, tables_dir)
    model = _fit_on_training_rows(split, run_dir(spark, "holdout_model") + "/model")
    return ops.predict(model, split.filter(F.col("in_holdout") == 1), keep=("claim_id", "label"))


def holdout_metrics(predictions: DataFrame) -> dict:
    """Counts, precision/recall/F1 and exact AUC of holdout predictions, as Python values."""
    rows = predictions.select(
        F.lit(_ALL).alias(_ALL),
        "label",
        F.col("fraud_probability").alias("score"),
        F.col("predicted_fraud").alias("prediction"),
    )
    counts = ev.confusion_counts(rows, _ALL).first()
    auc = ev.roc_auc(rows, _ALL).first()
    tp, fp, fn, tn = counts["tp"], counts["fp"], counts["fn"], counts["tn"]
    return {
        "n_test": counts["n"],
        "n_fraud_test": counts["positives"],
        "roc_auc": auc["roc_auc"],
        "precision_fraud": tp / (tp + fp) if tp + fp else 0.0,
        "recall_fraud": tp / (tp + fn) if tp + fn else 0.0,
        "f1_fraud": 2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0,
        "tn": tn,
        "fp": fp,
        "fn": fn,
        "tp": tp,
    }


TRAINING_SCHEMA = (
    "n_test BIGINT, n_fraud_test BIGINT, roc_auc DOUBLE, precision_fraud DOUBLE, recall_fraud DOUBLE, "
    "f1_fraud DOUBLE, tn BIGINT, fp BIGINT, fn BIGINT, tp BIGINT, total_claims BIGINT, total_flagged BIGINT, "
    "total_fraud BIGINT, fraud_in_flag BIGINT, rule_recall DOUBLE, rule_precision DOUBLE, "
    "features ARRAY<STRING>, test_size DOUBLE, random_state INT"
)


def train_fraud_classifier_run(
    spark: SparkSession, tables_dir: str, test_size: float = ops.TEST_SIZE, seed: int = ops.SEED
) -> tuple[str, DataFrame]:
    """Train on the split, save the model, write metrics and holdout predictions; return (folder, row)."""
    out = run_dir(spark, "fraud_classifier")
    # A projection of the stored indicator rows (score range and threshold are constants).
    scored = load_scored_claims(spark, tables_dir)
    split = split_feature_matrix(spark, tables_dir, test_size, seed, scored)
    model = _fit_on_training_rows(split, f"{out}/model")
    predictions = ops.predict(model, split.filter(F.col("in_holdout") == 1), keep=("claim_id", "label"))
    write_table(predictions, f"{out}/holdout_predictions")
    held = holdout_metrics(spark.read.parquet(f"{out}/holdout_predictions"))
    rules = rule_effectiveness_frame(scored).first()
    document = {
        "holdout": {
            "n_test": held["n_test"],
            "n_fraud_test": held["n_fraud_test"],
            "roc_auc": _rate(held["roc_auc"]),
            "precision_fraud": _rate(held["precision_fraud"]),
            "recall_fraud": _rate(held["recall_fraud"]),
            "f1_fraud": _rate(held["f1_fraud"]),
            "confusion_matrix": {
                "actual_legit_pred_legit": held["tn"],
                "actual_legit_pred_fraud": held["fp"],
                "actual_fraud_pred_legit": held["fn"],
                "actual_fraud_pred_fraud": held["tp"],
            },
        },
        "rule_based_top_pct": {
            "flag_threshold_pct": rules["flag_threshold_pct"],
            "total_claims": rules["total_claims"],
            "total_flagged": rules["total_flagged"],
            "total_fraud": rules["total_fraud"],
            "fraud_in_flag": rules["fraud_in_flag"],
            "recall": _rate(rules["recall"]),
            "precision": _rate(rules["precision"]),
        },
        "features": list(FEATURES),
        "test_size": test_size,
        "random_state": seed,
    }
    write_text_file(spark, f"{out}/metrics.json", json.dumps(document, indent=2))
    write_text_file(spark, _pointer(spark, tables_dir, "fraud_classifier"), out)
    row = (
        held["n_test"],
        held["n_fraud_test"],
        _rate(held["roc_auc"]),
        _rate(held["precision_fraud"]),
        _rate(held["recall_fraud"]),
        _rate(held["f1_fraud"]),
        held["tn"],
        held["fp"],
        held["fn"],
        held["tp"],
        rules["total_claims"],
        rules["total_flagged"],
        rules["total_fraud"],
        rules["fraud_in_flag"],
        _rate(rules["recall"]),
        _rate(rules["precision"]),
        list(FEATURES),
        float(test_size),
        int(seed),
    )
    return out, spark.createDataFrame([row], TRAINING_SCHEMA)


def saved_classifier(spark: SparkSession, tables_dir: str) -> str:
    """Folder of the newest classifier saved for these claims, trained now if there is none."""
    return newest_model(spark, tables_dir, "fraud_classifier") or train_fraud_classifier_run(spark, tables_dir)[0]


def train_fraud_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the class-balanced classifier on a stratified split, save it and report holdout metrics."""
    return train_fraud_classifier_run(spark, tables_dir)[1]


def evaluate_model_at(
    spark: SparkSession, tables_dir: str, model_dir: str, report_dir: str, scored: DataFrame | None = None
) -> DataFrame:
    """Reload a saved model, rebuild the same holdout, write the evaluation tables, return the summary.

    The holdout comes from the stored scores ``scored`` where given, else the claims are scored again.

    Writes confusion_matrix.csv (rows Actual Legit / Actual Fraud),
    classification_report.csv and roc_curve.csv to ``report_dir``.
    """
    model = load_model(f"{model_dir}/model")
    split = split_feature_matrix(spark, tables_dir, scored=scored)
    predictions = materialize(
        ops.predict(model, split.filter(F.col("in_holdout") == 1), keep=("claim_id", "label")), "evaluation"
    )
    rows = predictions.select(
        F.lit(_ALL).alias(_ALL),
        "label",
        F.col("fraud_probability").alias("score"),
        F.col("predicted_fraud").alias("prediction"),
    )
    matrix = ev.confusion_matrix(rows, _ALL).select(
        F.concat(F.lit("Actual "), F.col("actual")).alias(""),
        F.col("pred_legit").alias("Predicted Legit"),
        F.col("pred_fraud").alias("Predicted Fraud"),
    )
    write_single_csv(matrix, report_dir, "confusion_matrix")
    report = ev.classification_report(rows, _ALL).select(
        F.col("row_label").alias(""), "precision", "recall", F.col("f1_score").alias("f1-score"), "support"
    )
    write_single_csv(report, report_dir, "classification_report")
    write_single_csv(ev.roc_curve(rows, _ALL).drop(_ALL), report_dir, "roc_curve")
    held = holdout_metrics(predictions)
    summary = [
        (
            held["n_test"],
            held["n_fraud_test"],
            held["roc_auc"],
            held["precision_fraud"],
            held["recall_fraud"],
            held["f1_fraud"],
        )
    ]
    return spark.createDataFrame(
        summary,
        "n_test BIGINT, n_fraud_test BIGINT, roc_auc DOUBLE, precision_fraud DOUBLE, recall_fraud DOUBLE, f1_fraud DOUBLE",
    )


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the newest saved classifier on the rebuilt holdout; one is trained first only if there is none."""
    folder = saved_classifier(spark, tables_dir)
    return evaluate_model_at(spark, tables_dir, folder, run_dir(spark, "classifier_evaluation"))
