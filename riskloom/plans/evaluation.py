"""Evaluation of the deployed fraud models against investigator verdicts.

The evaluation set joins each claim's latest score per model version to the
claim's current verdict; every measure is then computed per model version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import safe_ratio
from riskloom.operators import evaluation as ops
from riskloom.operators.calibration import apply_calibrations, save_calibrations
from riskloom.operators.current import latest_model_scores
from riskloom.plans.inputs import load_current_claims
from riskloom.session import run_dir
from riskloom.sources import read_model_scores
from riskloom.sources.files import materialize, write_single_csv


def model_evaluation_set_frame(scores: DataFrame, current: DataFrame) -> DataFrame:
    """Latest score per (claim, version) with a probability, joined to a non-null verdict."""
    latest = latest_model_scores(scores).filter(F.col("fraud_probability").isNotNull())
    verdicts = current.filter(F.col("is_fraud_ground_truth").isNotNull()).select(
        "claim_id", F.col("is_fraud_ground_truth").alias("label")
    )
    return latest.join(verdicts, "claim_id").select(
        "model_version",
        "claim_id",
        F.col("label").cast("int").alias("label"),
        F.col("fraud_probability").alias("score"),
        F.col("predicted_fraud").alias("prediction"),
    )


def model_evaluation_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled predictions to evaluate: latest score per model version with the claim's verdict."""
    return model_evaluation_set_frame(read_model_scores(spark, tables_dir), load_current_claims(spark, tables_dir))


MODEL_EVALUATION_SET_SQL_BODY = """
WITH cur AS (
    SELECT claim_id, is_fraud_ground_truth FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) AS rn FROM claims) WHERE rn = 1
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id, model_version ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores) WHERE rn = 1
),
eval_set AS (
    SELECT l.model_version, l.claim_id, c.is_fraud_ground_truth AS label, l.fraud_probability AS score,
           l.predicted_fraud AS prediction
    FROM latest l JOIN cur c ON l.claim_id = c.claim_id
    WHERE l.fraud_probability IS NOT NULL AND c.is_fraud_ground_truth IS NOT NULL
)"""

MODEL_EVALUATION_SET_SQL = MODEL_EVALUATION_SET_SQL_BODY + "\nSELECT * FROM eval_set"


def _eval_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_evaluation_set(spark, tables_dir)


def write_per_version(frame: DataFrame, folder: str, name: str, layout) -> None:
    """Write ``layout(rows of one version)`` as ``folder/<version>/<name>.csv`` for each model version."""
    versions = [r[0] for r in frame.select("model_version").distinct().collect()]
    for version in versions:
        write_single_csv(layout(frame.filter(F.col("model_version") == version)), f"{folder}/{version}", name)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-by-two actual-versus-predicted counts per model version, Legit before Fraud;
    also written as one confusion_matrix.csv per version."""
    matrix = materialize(ops.confusion_matrix(_eval_set(spark, tables_dir)), "confusion_matrix")
    write_per_version(
        matrix,
        run_dir(spark, "confusion_matrix"),
        "confusion_matrix",
        lambda rows: rows.orderBy(F.col("actual").desc()).select(
            F.concat(F.lit("Actual "), F.col("actual")).alias(""),
            F.col("pred_legit").alias("Predicted Legit"),
            F.col("pred_fraud").alias("Predicted Fraud"),
        ),
    )
    return matrix.orderBy("model_version", F.col("actual").desc())


CONFUSION_MATRIX_SQL = (
    MODEL_EVALUATION_SET_SQL_BODY
    + """
SELECT model_version, 'Legit' AS actual, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS pred_legit,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS pred_fraud FROM eval_set GROUP BY 1
UNION ALL
SELECT model_version, 'Fraud', count(*) FILTER (WHERE label = 1 AND prediction = 0),
       count(*) FILTER (WHERE label = 1 AND prediction = 1) FROM eval_set GROUP BY 1"""
)


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud-class precision, recall and F1 per model version with the evaluated counts."""
    return ops.binary_metrics(_eval_set(spark, tables_dir))


BINARY_METRICS_SQL = (
    MODEL_EVALUATION_SET_SQL_BODY
    + """,
c AS (SELECT model_version, count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn FROM eval_set GROUP BY 1)
SELECT model_version, n AS n_test, pos AS n_fraud_test,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision_fraud,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall_fraud,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_fraud
FROM c"""
)


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve points per model version, collinear intermediate points dropped."""
    return ops.roc_curve(_eval_set(spark, tables_dir))


ROC_CURVE_SQL = (
    MODEL_EVALUATION_SET_SQL_BODY
    + """,
sc AS (SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
       FROM eval_set GROUP BY 1, 2),
tot AS (SELECT model_version, sum(pos) AS P, sum(neg) AS N FROM sc GROUP BY 1 HAVING sum(pos) > 0 AND sum(neg) > 0),
cum AS (SELECT model_version, score,
               sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS tp,
               sum(neg) OVER (PARTITION BY model_version ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS fp
        FROM sc),
d AS (SELECT *,
             lag(tp) OVER w AS tp_prev, lead(tp) OVER w AS tp_next, lag(fp) OVER w AS fp_prev, lead(fp) OVER w AS fp_next
      FROM cum WINDOW w AS (PARTITION BY model_version ORDER BY score DESC)),
k AS (SELECT d.model_version, score, tp, fp FROM d
      WHERE tp_prev IS NULL OR tp_next IS NULL OR tp_prev - 2 * tp + tp_next <> 0 OR fp_prev - 2 * fp + fp_next <> 0)
SELECT t.model_version, 0 AS point, 0.0 AS fpr, 0.0 AS tpr, CAST(NULL AS DOUBLE) AS threshold FROM tot t
UNION ALL
SELECT k.model_version, CAST(row_number() OVER (PARTITION BY k.model_version ORDER BY score DESC) AS INTEGER),
       fp / t.N, tp / t.P, score FROM k JOIN tot t ON k.model_version = t.model_version"""
)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per model version, tied scores counting half."""
    return ops.roc_auc(_eval_set(spark, tables_dir))


ROC_AUC_SQL = (
    MODEL_EVALUATION_SET_SQL_BODY
    + """,
sc AS (SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
       FROM eval_set GROUP BY 1, 2),
a AS (SELECT *, coalesce(sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM sc)
SELECT model_version, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       sum(neg * (above + pos / 2.0)) / nullif(CAST(sum(pos) AS DOUBLE) * sum(neg), 0) AS roc_auc
FROM a GROUP BY 1"""
)


_REPORT_ORDER = {"Legit": 0, "Fraud": 1, "accuracy": 2, "macro avg": 3, "weighted avg": 4}


def _report_rank():
    rank = F.lit(None)
    for label, i in _REPORT_ORDER.items():
        rank = F.when(F.col("row_label") == label, F.lit(i)).otherwise(rank)
    return rank


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per model version;
    also written as one classification_report.csv per version."""
    report = materialize(ops.classification_report(_eval_set(spark, tables_dir)), "classification_report")
    write_per_version(
        report,
        run_dir(spark, "classification_report"),
        "classification_report",
        lambda rows: rows.orderBy(_report_rank()).select(
            F.col("row_label").alias(""), "precision", "recall", F.col("f1_score").alias("f1-score"), "support"
        ),
    )
    return report.orderBy("model_version", _report_rank())


CLASSIFICATION_REPORT_SQL = (
    MODEL_EVALUATION_SET_SQL_BODY
    + """,
c AS (SELECT model_version, count(*) AS n, count(*) FILTER (WHERE label = 1) AS s1,
             count(*) - count(*) FILTER (WHERE label = 1) AS s0,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM eval_set GROUP BY 1),
m AS (SELECT *, coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(s0, 0), 0) AS r0,
             coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(s1, 0), 0) AS r1 FROM c),
f AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
             (tn + tp) / n AS acc FROM m)
SELECT model_version, 'Legit' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1_score, CAST(s0 AS DOUBLE) AS support FROM f
UNION ALL SELECT model_version, 'Fraud', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_version, 'accuracy', acc, acc, acc, acc FROM f
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model_version, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n FROM f"""
)


def binned_roc_auc(spark: SparkSession, tables_dir: str, max_error: float = 0.005) -> DataFrame:
    """Approximate ROC AUC per model version from score bins, for very large evaluation sets."""
    return ops.binned_roc_auc(_eval_set(spark, tables_dir), max_error=max_error)


def compare_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair of model versions on the claims that both have scored: who was right, and each one's AUC."""
    rows = materialize(_eval_set(spark, tables_dir), "evaluation_set")
    right = F.coalesce(F.col("prediction") == F.col("label"), F.lit(False))
    a = rows.select("claim_id", "label", F.col("model_version").alias("version_a"), F.col("score").alias("score_a"), right.alias("right_a"))
    b = rows.select("claim_id", F.col("model_version").alias("version_b"), F.col("score").alias("score_b"), right.alias("right_b"))
    shared = materialize(a.join(b, "claim_id").where("version_a < version_b"), "shared_claims")
    counts = shared.groupBy("version_a", "version_b").agg(
        F.count("*").alias("claims"),
        F.count_if(F.col("right_a") & F.col("right_b")).alias("both_right"),
        F.count_if(F.col("right_a") & ~F.col("right_b")).alias("only_a_right"),
        F.count_if(~F.col("right_a") & F.col("right_b")).alias("only_b_right"),
        F.count_if(~F.col("right_a") & ~F.col("right_b")).alias("both_wrong"),
    )
    sides = [
        shared.select(F.struct("version_a", "version_b", F.lit(s).alias("side")).alias("pair"), "label", F.col(f"score_{s}").alias("score"))
        for s in ("a", "b")
    ]
    auc = ops.roc_auc(sides[0].union(sides[1]), "pair").groupBy("pair.version_a", "pair.version_b").agg(
        *[F.max(F.when(F.col("pair.side") == s, F.col("roc_auc"))).alias(f"auc_{s}") for s in ("a", "b")]
    )
    return counts.join(auc, ["version_a", "version_b"])


COMPARE_MODEL_VERSIONS_SQL = (
    MODEL_EVALUATION_SET_SQL_BODY
    + """,
shared AS (SELECT a.model_version AS version_a, b.model_version AS version_b, a.label, a.score AS score_a, b.score AS score_b,
                  coalesce(a.prediction = a.label, false) AS right_a, coalesce(b.prediction = b.label, false) AS right_b
           FROM eval_set a JOIN eval_set b ON a.claim_id = b.claim_id AND a.model_version < b.model_version),
sides AS (SELECT version_a, version_b, 'a' AS side, label, score_a AS score FROM shared
          UNION ALL SELECT version_a, version_b, 'b', label, score_b FROM shared),
ranked AS (SELECT *, rank() OVER (PARTITION BY version_a, version_b, side ORDER BY score)
                     + (count(*) OVER (PARTITION BY version_a, version_b, side, score) - 1) / 2.0 AS place FROM sides),
sums AS (SELECT version_a, version_b, side, sum(place) FILTER (WHERE label = 1) AS places,
                count(*) FILTER (WHERE label = 1)::DOUBLE AS p, count(*) FILTER (WHERE label = 0)::DOUBLE AS n
         FROM ranked GROUP BY ALL),
auc AS (SELECT version_a, version_b, side, (places - p * (p + 1) / 2) / nullif(p * n, 0) AS auc FROM sums)
SELECT version_a, version_b, count(*) AS claims, count(*) FILTER (WHERE right_a AND right_b) AS both_right,
       count(*) FILTER (WHERE right_a AND NOT right_b) AS only_a_right,
       count(*) FILTER (WHERE NOT right_a AND right_b) AS only_b_right,
       count(*) FILTER (WHERE NOT right_a AND NOT right_b) AS both_wrong,
       (SELECT auc FROM auc x WHERE x.version_a = s.version_a AND x.version_b = s.version_b AND side = 'a') AS auc_a,
       (SELECT auc FROM auc x WHERE x.version_a = s.version_a AND x.version_b = s.version_b AND side = 'b') AS auc_b
FROM shared s GROUP BY version_a, version_b"""
)


# Upper ends of all but the last bin of probabilities; a cut belongs to the bin above it.
_DRIFT_CUTS = [i / 10 for i in range(1, 10)]
LEAST_BIN_SHARE = 0.0001


def monitor_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model version and month of scoring: shift of the scores against the first month, and confirmed fraud caught."""
    scored_at = F.to_utc_timestamp("scored_at", F.current_timezone())
    verdicts = load_current_claims(spark, tables_dir).where("is_fraud_ground_truth = 1").select("claim_id", F.lit(True).alias("fraud"))
    rows = read_model_scores(spark, tables_dir).where("fraud_probability is not null").join(verdicts, "claim_id", "left")
    p = F.col("fraud_probability")
    bounds = [None, *_DRIFT_CUTS, None]
    inside = [
        (F.lit(True) if low is None else p >= low) & (F.lit(True) if high is None else p < high)
        for low, high in zip(bounds, bounds[1:], strict=False)
    ]
    months = materialize(
        rows.groupBy("model_version", F.date_format(scored_at, "yyyy-MM").alias("month")).agg(
            F.count("*").alias("scored"),
            F.avg(p).alias("mean_probability"),
            F.array(*map(F.count_if, inside)).alias("bins"),
            F.count_if("fraud").alias("fraud"),
            F.count_if(F.col("fraud") & (F.col("predicted_fraud") == 1)).alias("fraud_caught"),
        ),
        "scores_by_month",
    )
    start = months.groupBy("model_version").agg(F.min_by(F.struct("scored", "bins"), "month").alias("start"))

    def shift(now, before):
        a = F.greatest(now / F.col("scored"), F.lit(LEAST_BIN_SHARE))
        b = F.greatest(before / F.col("start.scored"), F.lit(LEAST_BIN_SHARE))
        return (a - b) * F.log(a / b)

    psi = F.aggregate(F.zip_with("bins", "start.bins", shift), F.lit(0.0), lambda total, x: total + x)
    return months.join(start, "model_version").select(
        "model_version", "month", "scored", "mean_probability", psi.alias("psi"), "fraud", "fraud_caught",
        safe_ratio("fraud_caught", "fraud").alias("recall"),
    )


def _share_sql(table: str, k: int) -> str:
    return f"greatest({table}.bins[{k}] / {table}.scored, {LEAST_BIN_SHARE})"


MONITOR_MODEL_DRIFT_SQL = f"""
WITH cur AS (
    SELECT claim_id, is_fraud_ground_truth FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY received_at DESC) AS rn FROM claims) WHERE rn = 1
),
binned AS (
    SELECT s.*, strftime(CAST(scored_at AS DATE), '%Y-%m') AS month, c.is_fraud_ground_truth = 1 AS fraud,
           {" + ".join(f"CAST(fraud_probability >= {c} AS INTEGER)" for c in _DRIFT_CUTS)} AS bin
    FROM model_scores s LEFT JOIN cur c ON s.claim_id = c.claim_id WHERE fraud_probability IS NOT NULL
),
m AS (
    SELECT model_version, month, count(*) AS scored, avg(fraud_probability) AS mean_probability,
           [{", ".join(f"count(*) FILTER (WHERE bin = {k})" for k in range(10))}] AS bins,
           count(*) FILTER (WHERE fraud) AS fraud, count(*) FILTER (WHERE fraud AND predicted_fraud = 1) AS fraud_caught
    FROM binned GROUP BY 1, 2
),
f AS (SELECT * FROM m x WHERE month = (SELECT min(month) FROM m y WHERE y.model_version = x.model_version))
SELECT m.model_version, m.month, m.scored, m.mean_probability,
       {" + ".join(f"({_share_sql('m', k)} - {_share_sql('f', k)}) * ln({_share_sql('m', k)} / {_share_sql('f', k)})" for k in range(1, 11))} AS psi,
       m.fraud, m.fraud_caught, coalesce(m.fraud_caught / nullif(m.fraud, 0), 0) AS recall
FROM m JOIN f ON m.model_version = f.model_version"""


def recalibrate_fraud_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recalibrate the deployed models' probabilities against verdicts, for every scored claim with or without one.

    The calibration of each version is saved; ``apply_calibrations`` takes later scores to the same scale.
    """
    folder = run_dir(spark, "probability_calibration")
    save_calibrations(_eval_set(spark, tables_dir).select("model_version", "label", "score"), folder, materialize)
    latest = latest_model_scores(read_model_scores(spark, tables_dir)).filter(F.col("fraud_probability").isNotNull())
    scores = materialize(latest.select("model_version", "claim_id", "fraud_probability"), "latest_scores")
    return apply_calibrations(spark, folder, scores)


def calibration_by_score_band(spark: SparkSession, tables_dir: str, bands: int = 10) -> DataFrame:
    """Per model version and equal part of the range 0 to 1: mean probability before and after recalibration, and the fraud rate.

    A mean probability far above the confirmed fraud rate shows an overconfident model, one far below a timid one.
    """
    folder = run_dir(spark, "probability_calibration")
    evaluated = materialize(_eval_set(spark, tables_dir).select("model_version", "label", "score"), "evaluated_scores")
    save_calibrations(evaluated, folder, materialize)
    band = F.least(F.floor(F.col("score") * bands), F.lit(bands - 1)).cast("int")
    return apply_calibrations(spark, folder, evaluated, "score").groupBy("model_version", band.alias("band")).agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg("score").alias("mean_probability"),
        F.avg("calibrated_probability").alias("mean_calibrated_probability"),
        F.avg("label").alias("fraud_rate"),
    )
