"""Calibration of model probabilities: isotonic regression per model version.

A calibration is the non-decreasing function of the score that comes closest to the
labels. Rows are first counted per distinct score, so the regression works on at most
as many points as there are scores (a million for six decimals), however many rows
were evaluated. Calibrations are saved and applied from the saved copy.
"""

from __future__ import annotations

import json

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.scoring import Barrier
from riskloom.sources.files import read_text_file, write_text_file


def save_calibrations(evaluated: DataFrame, folder: str, barrier: Barrier) -> None:
    """Fit one calibration per ``model_version`` on (label, score) rows and save all under ``folder``.

    The list of versions is written last, so a folder with a list is complete.
    """
    counts = barrier(
        evaluated.groupBy("model_version", "score").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n")),
        "score_labels",
    )
    folders = {}
    for (version,) in sorted(map(tuple, counts.select("model_version").distinct().collect())):
        regression = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="n")
        folders[version] = f"{folder}/model-{len(folders)}"
        regression.fit(counts.filter(F.col("model_version") == version)).save(folders[version])
    write_text_file(evaluated.sparkSession, f"{folder}/versions.json", json.dumps(folders))


def apply_calibrations(spark: SparkSession, folder: str, scores: DataFrame, score: str = "fraud_probability") -> DataFrame:
    """Add ``calibrated_probability`` from the calibrations saved under ``folder``.

    Between two calibrated scores it is on the line between them, outside all of them it is that of the nearest.
    It is null for versions without a calibration.
    """
    folders = json.loads(read_text_file(spark, f"{folder}/versions.json"))
    known = F.coalesce(F.col("model_version").isin(list(folders)), F.lit(False))
    out = scores.filter(~known).withColumn("calibrated_probability", F.lit(None).cast("double"))
    for version, path in folders.items():
        model = IsotonicRegressionModel.load(path).setFeaturesCol(score).setPredictionCol("calibrated_probability")
        out = out.unionByName(model.transform(scores.filter(F.col("model_version") == version)))
    return out
