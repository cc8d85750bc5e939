"""The fraud classifier: features, exact stratified holdout, scaling and weighted logistic regression.

The model is a class-balanced, L2-regularised logistic regression on the four
scoring indicators, each centred and scaled by a mean and population std
fitted on the training rows. The objective minimised is

    0.5 * |beta|^2 + sum_i w_i * logloss_i,      w_i = n / (2 * n_class(i))

with an unpenalised intercept. MLlib minimises
``sum_i w_i * logloss_i / sum_i w_i + regParam * 0.5 * |beta|^2``, so the same
minimiser follows from ``regParam = 1 / sum_i w_i`` with standardisation off
(the features are already scaled by the pipeline's first stage).

The fitted pipeline (scaling stage, assembler, logistic regression) is saved
and loaded as a ``PipelineModel``, which keeps the scaling constants and the
feature order together with the coefficients.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import as_flag, fill_missing, seeded_unit
from riskloom.operators.sampling import largest_remainder, smallest_k_cutoff
from riskloom.operators.scoring import FEATURES
from riskloom.operators.stats import attach_scalars

TEST_SIZE = 0.2
SEED = 42


def feature_matrix(scored: DataFrame, features: Sequence[str] = FEATURES, labelled_only: bool = True) -> DataFrame:
    """claim_id, the features as doubles (null read as 0), ``features`` array and ``label``."""
    df = scored
    if labelled_only:
        df = df.filter(F.col("is_fraud_ground_truth").isNotNull())
    cols = [fill_missing(F.col(f).cast("double"), 0.0).alias(f) for f in features]
    out = df.select("claim_id", *cols, F.col("is_fraud_ground_truth").cast("int").alias("label"))
    return out.select(
        "claim_id", *features, F.array(*[F.col(f) for f in features]).alias("features"), "label"
    )


def stratified_holdout(
    matrix: DataFrame, test_size: float = TEST_SIZE, seed: int = SEED, label: str = "label", key: str = "claim_id"
) -> DataFrame:
    """Attach ``in_holdout``: exactly ceil(test_size * n) rows, shared over classes by largest remainder.

    Within each class the rows with the smallest seeded draws are taken, so
    the split is repeatable and independent of row order.
    """
    sizes = {int(r[label]): int(r["n"]) for r in matrix.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(sizes.values())
    total = int(math.ceil(test_size * n - 1e-9))
    per_class = largest_remainder(total, sizes)
    draw = seeded_unit(seed, "holdout", key)
    staged = matrix.withColumn("_draw", draw)
    chosen = F.lit(False)
    for cls, k in per_class.items():
        cut = smallest_k_cutoff(staged.filter(F.col(label) == cls).select(key, "_draw"), "_draw", key, k, sizes[cls])
        chosen = chosen | ((F.col(label) == cls) & cut.predicate(F.col("_draw"), F.col(key)))
    return staged.withColumn("in_holdout", as_flag(chosen)).drop("_draw")


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Per label: training count and the balanced weight n_train / (2 * count)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_count"))
    total = counts.agg(F.sum("train_count").alias("_n"))
    return (
        attach_scalars(counts, total)
        .select(
            F.col(label).alias("label"),
            "train_count",
            (F.col("_n").cast("double") / (F.lit(2.0) * F.col("train_count"))).alias("weight"),
        )
        .orderBy("label")
    )


@dataclass(frozen=True)
class ScalerStats:
    features: tuple[str, ...]
    n: int
    means: tuple[float, ...]
    scales: tuple[float, ...]


def fit_scaler(train: DataFrame, features: Sequence[str] = FEATURES) -> ScalerStats:
    """Mean and population std of each feature over ``train``; a zero std becomes 1."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    means = tuple(float(row[f"m_{f}"] or 0.0) for f in features)
    scales = tuple(
        1.0 if (row[f"s_{f}"] is None or row[f"s_{f}"] == 0 or math.isnan(row[f"s_{f}"])) else float(row[f"s_{f}"])
        for f in features
    )
    return ScalerStats(tuple(features), int(row["_n"]), means, scales)


def scaler_frame(spark_df: DataFrame, stats: ScalerStats) -> DataFrame:
    """The scaler statistics as rows: position, feature, n_train, mean, scale."""
    rows = [(i, f, stats.n, m, s) for i, (f, m, s) in enumerate(zip(stats.features, stats.means, stats.scales))]
    return spark_df.sparkSession.createDataFrame(
        rows, "position INT, feature STRING, n_train BIGINT, mean DOUBLE, scale DOUBLE"
    )


def _scaling_stage(stats: ScalerStats) -> SQLTransformer:
    parts = [
        f"(coalesce(CAST({f} AS DOUBLE), 0D) - CAST('{m!r}' AS DOUBLE)) / CAST('{s!r}' AS DOUBLE) AS scaled_{f}"
        for f, m, s in zip(stats.features, stats.means, stats.scales)
    ]
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + " FROM __THIS__")


def fit_classifier(
    train: DataFrame, stats: ScalerStats, max_iter: int = 1000, tol: float = 1e-6, label: str = "label"
) -> PipelineModel:
    """Fit the class-weighted L2 logistic regression on ``train`` (raw feature columns + label).

    ``train`` is read a few times, so pass a stored table. Only its numbers go to MLlib, which caches them itself in
    compact blocks; a cached ``train`` would be a second copy, and a larger one for each task to read.
    """
    weights = class_weights(train, label).select(F.col("label").alias(label), "weight")
    weighted = train.select(*stats.features, label).join(F.broadcast(weights), label)
    weight_sum = float(weighted.agg(F.sum("weight")).first()[0])
    lr = LogisticRegression(
        featuresCol="scaled_features",
        labelCol=label,
        weightCol="weight",
        regParam=1.0 / weight_sum,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    assembler = VectorAssembler(
        inputCols=[f"scaled_{f}" for f in stats.features], outputCol="scaled_features", handleInvalid="keep"
    )
    pipeline = Pipeline(stages=[_scaling_stage(stats), assembler, lr])
    return pipeline.fit(weighted.withColumn(label, F.col(label).cast("double")))


def coefficients_frame(spark, model: PipelineModel, stats: ScalerStats) -> DataFrame:
    """term, coefficient, mean, scale: the intercept first, then the features in order."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept), None, None)]
    rows += [
        (f, float(c), m, s)
        for f, c, m, s in zip(stats.features, lr.coefficients.toArray(), stats.means, stats.scales)
    ]
    return spark.createDataFrame(rows, "term STRING, coefficient DOUBLE, mean DOUBLE, scale DOUBLE")


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str] = ("claim_id",)) -> DataFrame:
    """``fraud_probability`` (class 1) and ``predicted_fraud`` (probability strictly above 0.5)."""
    scored = model.transform(df)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *keep,
        prob.alias("fraud_probability"),
        as_flag(prob > F.lit(0.5)).alias("predicted_fraud"),
    )
