"""Binary classifier evaluation over (group, label, score, prediction) rows.

``group`` is usually the model version; every measure is computed per group.
Counts come from one aggregate with conditional counts, so empty cells of
the confusion matrix are 0 rather than missing.

The exact ROC curve and AUC work on per-score counts: rows are first counted
per (group, distinct score), with map-side combining, and running totals over
that count table are taken over range partitions with per-partition offsets,
so no group has to fit in one task.
``binned_roc_auc`` bounds the count table by score bins.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import safe_ratio
from riskloom.operators.ranking import global_rank, running_totals
from riskloom.operators.sequence import previous_in_order
from riskloom.sources.files import materialize


def confusion_counts(df: DataFrame, group: str = "model_version") -> DataFrame:
    """Per group: n, positives and the four cells tn, fp, fn, tp."""
    y, p = F.col("label"), F.col("prediction")
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 1).alias("positives"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(df: DataFrame, group: str = "model_version") -> DataFrame:
    """Two rows per group, actual Legit then Fraud; columns pred_legit and pred_fraud."""
    counts = confusion_counts(df, group)
    rows = F.array(
        F.struct(F.lit(0).alias("_order"), F.lit("Legit").alias("actual"), F.col("tn").alias("pred_legit"),
                 F.col("fp").alias("pred_fraud")),
        F.struct(F.lit(1).alias("_order"), F.lit("Fraud").alias("actual"), F.col("fn").alias("pred_legit"),
                 F.col("tp").alias("pred_fraud")),
    )
    return (
        counts.select(group, F.inline(rows))
        .orderBy(group, "_order")
        .select(group, "actual", "pred_legit", "pred_fraud")
    )


def binary_metrics_from_counts(counts: DataFrame, group: str = "model_version") -> DataFrame:
    """Fraud-class precision, recall and F1 (0 on a zero denominator) from confusion counts."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(
        group,
        F.col("n").alias("n_test"),
        F.col("positives").alias("n_fraud_test"),
        safe_ratio(tp, tp + fp).alias("precision_fraud"),
        safe_ratio(tp, tp + fn).alias("recall_fraud"),
        safe_ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1_fraud"),
    )


def binary_metrics(df: DataFrame, group: str = "model_version") -> DataFrame:
    return binary_metrics_from_counts(confusion_counts(df, group), group)


def _report_row(name: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
    return F.struct(
        F.lit(name).alias("row_label"),
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        f1.cast("double").alias("f1_score"),
        support.cast("double").alias("support"),
    )


def classification_report(df: DataFrame, group: str = "model_version") -> DataFrame:
    """Five rows per group: Legit, Fraud, accuracy, macro avg, weighted avg."""
    c = confusion_counts(df, group)
    tn, fp, fn, tp, n = (F.col(x) for x in ("tn", "fp", "fn", "tp", "n"))
    # A member without a prediction counts as support and as missed.
    s1 = F.col("positives")
    s0 = n - s1
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, s0)
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, s1)
    f0 = safe_ratio(F.lit(2.0) * p0 * r0, p0 + r0)
    f1 = safe_ratio(F.lit(2.0) * p1 * r1, p1 + r1)
    acc = safe_ratio(tn + tp, n)

    def w(a: Column, b: Column) -> Column:
        """Support-weighted mean of the two classes' values."""
        return safe_ratio(a * s0 + b * s1, n)

    rows = F.array(
        _report_row("Legit", p0, r0, f0, s0),
        _report_row("Fraud", p1, r1, f1, s1),
        _report_row("accuracy", acc, acc, acc, acc),
        _report_row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        _report_row("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), n),
    )
    return c.select(group, F.posexplode(rows).alias("_order", "_row")).orderBy(group, "_order").select(
        group, "_row.*"
    )


def score_counts(df: DataFrame, group: str = "model_version", score: str = "score") -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    return df.groupBy(group, score).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")
    )


def _cumulate(counts: DataFrame, group: str, score: str, values: list[str]) -> DataFrame:
    """Running totals of ``values`` in descending score order within each group.

    Also attaches ``_lower_<v>``: the value at the next lower score (null at
    the lowest score).
    """
    lower = previous_in_order(counts, [group], [score], values, prefix="_lower_")
    return running_totals(lower, [group], [F.col(score).desc()], values)


def roc_curve(df: DataFrame, group: str = "model_version", score: str = "score") -> DataFrame:
    """ROC points per group with collinear intermediate points dropped, after a (0, 0) point.

    With scores in descending order, tp and fp are running totals of the
    per-score counts. The second difference of tp at a score equals the
    positives at the next lower score minus those at this score (likewise fp),
    so a point is kept when its counts differ from the next lower score's, or
    when it is the highest or lowest score of its group; points are numbered
    in descending score order.
    """
    counts = materialize(score_counts(df, group, score), "score_counts")
    totals = counts.groupBy(group).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.max(score).alias("_top")
    ).filter((F.col("P") > 0) & (F.col("N") > 0))
    cum = _cumulate(counts, group, score, ["pos", "neg"]).join(totals, group)
    keep = (
        (F.col(score) == F.col("_top"))
        | F.col("_lower_pos").isNull()
        | (F.col("_lower_pos") != F.col("pos"))
        | (F.col("_lower_neg") != F.col("neg"))
    )
    kept = cum.filter(keep)
    ranked = global_rank(kept, [F.col(group).asc(), F.col(score).desc()], name="_rank")
    first = ranked.groupBy(group).agg(F.min("_rank").alias("_first"))
    numbered = ranked.join(first, group).withColumn("point", F.col("_rank") - F.col("_first") + 1)
    points = numbered.select(
        group,
        F.col("point").cast("int").alias("point"),
        (F.col("cum_neg") / F.col("N")).alias("fpr"),
        (F.col("cum_pos") / F.col("P")).alias("tpr"),
        F.col(score).cast("double").alias("threshold"),
    )
    origin = totals.select(
        group,
        F.lit(0).alias("point"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
        F.lit(None).cast("double").alias("threshold"),
    )
    return origin.unionByName(points).orderBy(group, "point")


def roc_auc(df: DataFrame, group: str = "model_version", score: str = "score") -> DataFrame:
    """Exact AUC per group: P(positive scored above negative), ties counting half.

    Each distinct score's negatives win against the positives scored above it
    (a running total in descending score order) and tie with half of the
    positives at the same score.
    """
    counts = materialize(score_counts(df, group, score), "score_counts")
    cum = _cumulate(counts, group, score, ["pos"])
    above = F.col("cum_pos") - F.col("pos")
    won = F.col("neg").cast("double") * (above.cast("double") + F.col("pos").cast("double") / 2.0)
    agg = cum.groupBy(group).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(won).alias("_won")
    )
    return agg.select(
        group,
        F.col("positives").cast("long").alias("positives"),
        F.col("negatives").cast("long").alias("negatives"),
        F.try_divide(F.col("_won"), F.col("positives").cast("double") * F.col("negatives").cast("double")).alias(
            "roc_auc"
        ),
    )


def binned_roc_auc(
    df: DataFrame, group: str = "model_version", score: str = "score", max_error: float = 0.005
) -> DataFrame:
    """AUC per group within ``max_error``, from score bins; pairs in one bin count half.

    Bins are cut at quantiles of the negatives' scores, so the scores between
    two cuts hold at most about ``max_error`` of the negatives, wherever scores
    lie. Each cut is a bin of its own, which keeps large groups of equal scores
    exact. Half of what a bin can hold is the error, which leaves room for that
    of the approximate quantiles.
    """
    steps = math.ceil(1 / max_error)
    shares = [i / steps for i in range(steps + 1)]
    cuts = (
        df.where("label = 0")
        .groupBy(group)
        .agg(F.percentile_approx(score, shares, 20 * steps).alias("_cuts"))
        .withColumnRenamed(group, "_group")
    )
    below = F.size(F.filter("_cuts", lambda cut: cut < F.col(score)))
    binned = df.join(cuts, F.col(group) == F.col("_group"), "left").select(
        group, "label", F.coalesce(2 * below + F.array_contains("_cuts", F.col(score)).cast("int"), F.lit(0)).alias("_score")
    )
    out = roc_auc(binned, group, "_score")
    return out.withColumnRenamed("roc_auc", "roc_auc_approx")
