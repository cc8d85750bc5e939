"""Evaluation measures against published figures and small worked examples; rounding rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.functions import round_even
from riskloom.operators import evaluation


def expand(spark, cells):
    """Rows (g, label, prediction, score) from (label, prediction, count) cells."""
    rows = []
    for label, prediction, n in cells:
        rows += [("v", label, prediction, float(prediction))] * n
    return spark.createDataFrame(rows, "g STRING, label INT, prediction INT, score DOUBLE")


def test_golden_classification_report(spark):
    df = expand(spark, [(0, 0, 9137), (0, 1, 63), (1, 0, 51), (1, 1, 749)])
    report = {r["row_label"]: r for r in evaluation.classification_report(df, "g").collect()}
    assert [report["Fraud"][c] for c in ("precision", "recall", "f1_score", "support")] == pytest.approx(
        [0.922414, 0.936250, 0.929280, 800], abs=1e-6
    )
    assert [report["Legit"][c] for c in ("precision", "recall", "f1_score", "support")] == pytest.approx(
        [0.994449, 0.993152, 0.993800, 9200], abs=1e-6
    )
    assert [report["accuracy"][c] for c in ("precision", "support")] == pytest.approx([0.9886, 0.9886])
    assert report["macro avg"]["f1_score"] == pytest.approx(0.961540, abs=1e-6)
    assert report["weighted avg"]["f1_score"] == pytest.approx(0.988639, abs=1e-6)
    assert report["weighted avg"]["support"] == 10000


def test_roc_with_a_tie(spark):
    pairs = [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (1, 0.6), (0, 0.5), (0, 0.3), (0, 0.2)]
    df = spark.createDataFrame([("v", y, s, int(s > 0.5)) for y, s in pairs], "g STRING, label INT, score DOUBLE, prediction INT")
    auc = evaluation.roc_auc(df, "g").first()["roc_auc"]
    assert auc == pytest.approx(0.96875)
    curve = [(r["fpr"], r["tpr"]) for r in evaluation.roc_curve(df, "g").collect()]
    assert curve == [(0.0, 0.0), (0.0, 0.25), (0.0, 0.75), (0.25, 1.0), (1.0, 1.0)]
    c = evaluation.confusion_counts(df, "g").first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (3, 1, 0, 4)
    binned = evaluation.binned_roc_auc(df, "g").first()["roc_auc_approx"]
    assert abs(binned - auc) <= 0.005


def test_binned_auc_stays_within_its_bound(spark):
    """Scores crowded near 0, large ties and a group of one class."""
    import random

    rng = random.Random(3)
    rows = [("tiny", 1, 4e-6), ("tiny", 1, 3e-6), ("tiny", 0, 2e-6), ("tiny", 0, 1e-6), ("one class", 1, 0.5)]
    rows += [("ties", y, rng.choice([0.2, 0.2, 0.5, rng.random() / 1e4, 0.5 + y * rng.random() / 10])) for y in (0, 1, 0, 0) * 500]
    df = spark.createDataFrame([(*r, 0) for r in rows], "g STRING, label INT, score DOUBLE, prediction INT")
    exact = {r.g: (r.positives, r.negatives, r.roc_auc) for r in evaluation.roc_auc(df, "g").collect()}
    binned = {r.g: (r.positives, r.negatives, r.roc_auc_approx) for r in evaluation.binned_roc_auc(df, "g").collect()}
    assert exact["tiny"][2] == binned["tiny"][2] == 1.0
    assert binned["one class"] == (1, 0, None)
    assert binned["ties"][:2] == exact["ties"][:2] and abs(binned["ties"][2] - exact["ties"][2]) <= 0.005


def test_no_predicted_positives_gives_zeros(spark):
    df = expand(spark, [(0, 0, 5), (1, 0, 2)])
    m = evaluation.binary_metrics(df, "g").first()
    assert (m["precision_fraud"], m["recall_fraud"], m["f1_fraud"]) == (0.0, 0.0, 0.0)
    cells = evaluation.confusion_matrix(df, "g").collect()
    assert [(r["actual"], r["pred_legit"], r["pred_fraud"]) for r in cells] == [("Legit", 5, 0), ("Fraud", 2, 0)]


def test_round_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,), (2.675,)], "x DOUBLE")
    assert [r[0] for r in df.select(round_even("x", 2)).collect()] == [0.12, 0.55, 1.01, 2.68]


def test_exact_auc_matches_pair_count(spark):
    import random

    rng = random.Random(7)
    pairs = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(300)]
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    df = spark.createDataFrame([("v", y, s, 0) for y, s in pairs], "g STRING, label INT, score DOUBLE, prediction INT")
    assert evaluation.roc_auc(df, "g").first()["roc_auc"] == pytest.approx(brute)
    assert evaluation.roc_auc(df.repartition(7), "g").first()["roc_auc"] == pytest.approx(brute)
    assert df.select(F.count("*")).first()[0] == 300


def test_curves_do_not_depend_on_partitioning(spark):
    import random

    rng = random.Random(11)
    rows = [(g, rng.randint(0, 1), round(rng.random(), 3), 0) for g in ("a", "b") for _ in range(400)]
    df = spark.createDataFrame(rows, "g STRING, label INT, score DOUBLE, prediction INT")
    for fn in (evaluation.roc_auc, evaluation.roc_curve):
        small = sorted(map(tuple, fn(df, "g").collect()), key=str)
        split = sorted(map(tuple, fn(df.repartition(7), "g").collect()), key=str)
        assert len(small) == len(split)
        for a, b in zip(small, split):
            assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:])


def test_column_helpers(spark):
    import datetime as dt

    from riskloom.functions import add_days, days_between, fill_missing, format_id, parse_date, replace_value, sum_if

    df = spark.createDataFrame(
        [(7, "2023-02-28", "2023-02-30", 0.0, float("nan"), 1), (12345678901, "2024-01-01", "x", 2.0, 3.0, 0)],
        "n BIGINT, d STRING, bad STRING, s DOUBLE, v DOUBLE, f INT",
    )
    rows = df.select(
        format_id("PRV%09d", "n").alias("id"),
        parse_date("d").alias("day"),
        parse_date("bad").alias("none"),
        replace_value("s", 0.0, 1.0).alias("scale"),
        fill_missing("v", 0.0).alias("filled"),
    ).collect()
    assert [r["id"] for r in rows] == ["PRV000000007", "PRV12345678901"]
    assert rows[0]["day"] == dt.date(2023, 2, 28) and rows[0]["none"] is None and rows[1]["none"] is None
    assert [r["scale"] for r in rows] == [1.0, 2.0] and [r["filled"] for r in rows] == [0.0, 3.0]
    gaps = df.select(days_between(add_days(parse_date("d"), 3), parse_date("d")).alias("g")).collect()
    assert [r["g"] for r in gaps] == [3, 3]
    assert df.agg(sum_if("n", "f")).first()[0] == 7


def test_mark_members_keeps_rows(spark):
    from riskloom.operators.stats import mark_members

    df = spark.createDataFrame([("A",), ("B",), ("A",)], "k STRING")
    members = spark.createDataFrame([("A",), ("A",)], "k STRING")
    out = sorted(tuple(r) for r in mark_members(df, members, ["k"]).collect())
    assert out == [("A", 1), ("A", 1), ("B", 0)]


def test_claims_csv_round_trip(spark, sf0001, scratch_dir):
    from riskloom.plans.inputs import load_current_claims
    from riskloom.sources import read_claims_csv
    from riskloom.sources.files import write_csv_set
    from riskloom.sources.tables import CLAIM_COLUMNS

    current = load_current_claims(spark, sf0001).select(*CLAIM_COLUMNS)
    write_csv_set(current, f"{scratch_dir}/claims_csv")
    back = read_claims_csv(spark, f"{scratch_dir}/claims_csv")
    def key(r):
        return r[0]
    got = sorted(map(tuple, back.collect()), key=key)
    want = sorted(map(tuple, current.collect()), key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[5:] == w[5:]
        assert (g[4] == w[4]) or (g[4] is None and w[4] is None) or (g[4] != g[4] and w[4] != w[4])


def test_grouped_quantiles_match_brute_force(spark):
    import random

    from riskloom.operators.stats import exact_group_quantiles

    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 40))) for g in ("a", "b", "c") for _ in range(rng.randint(1, 60))]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    probs, names = [0.25, 0.5, 0.75], ["q1", "median", "q3"]
    one_task = {r["g"]: tuple(r) for r in exact_group_quantiles(df, "v", "g", probs, names).collect()}
    spread = {r["g"]: tuple(r) for r in exact_group_quantiles(df.repartition(7), "v", "g", probs, names).collect()}
    assert one_task.keys() == spread.keys()
    for g in one_task:
        assert one_task[g][:2] == spread[g][:2]
        assert one_task[g][2:] == pytest.approx(spread[g][2:])
        values = sorted(v for k, v in rows if k == g)
        for q, got in zip(probs, one_task[g][2:]):
            p = (len(values) - 1) * q
            lo, hi = values[int(p)], values[min(int(p) + 1, len(values) - 1)]
            assert got == pytest.approx(lo + (p - int(p)) * (hi - lo))


def test_report_counts_members_without_a_prediction(spark):
    rows = [("a", 1, 0.9, 1), ("a", 1, None, None), ("a", 0, 0.1, 0), ("a", 0, None, None), ("a", 0, 0.2, 0)]
    df = spark.createDataFrame(rows, "model_version STRING, label INT, score DOUBLE, prediction INT")
    got = {r.row_label: r for r in evaluation.classification_report(df).collect()}
    assert (got["Fraud"].support, got["Fraud"].recall) == (2.0, 0.5)
    assert (got["Legit"].support, got["Legit"].recall) == (3.0, pytest.approx(2 / 3))


def test_means_round_the_double_value(spark):
    """A mean of 18.935 is just below the tie as a double, times 100 it is 1893.4999999999998."""
    from riskloom.plans.reports import mean_2dp_rounded

    df = spark.createDataFrame([(18.93,), (18.94,)], "v DOUBLE")
    assert df.agg(mean_2dp_rounded("v").alias("m")).first().m == round(18.935 * 100) / 100
