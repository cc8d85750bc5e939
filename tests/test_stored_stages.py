"""Exports, evaluation and prediction start from stored scores and a saved model, without scoring or fitting again."""

from __future__ import annotations

import pytest

from riskloom.plans import exports, model, reports, scoring
from riskloom.sources.files import materialize, path_exists, read_csv_report, temporary_stages, write_table
from riskloom.streaming.jobs import stream_score_claims_with_saved_model


def test_later_stages_use_what_is_stored(spark, sf0001, scratch_dir, monkeypatch):
    scored = scoring.write_scored_claims(spark, sf0001)
    stored = spark.read.parquet(f"{scored}/table")
    folder, trained = model.train_fraud_classifier_run(spark, sf0001)

    def never(*args, **kwargs):
        raise AssertionError("this stage must use what is stored")

    for module, name in (
        (exports, "write_scored_claims"), (model, "load_scored_claims"), (model, "fit_production_model"), (model.ops, "fit_classifier"),
    ):
        monkeypatch.setattr(module, name, never)

    claims = stored.count()
    written = {r.report: r for r in exports.dashboard_export_to(spark, "no tables", scratch_dir, stored).collect()}
    assert written["provider_risk_scores"].row_count == reports.provider_risk_scores_frame(stored).count()
    for name, row in written.items():
        file = read_csv_report(spark, f"{scratch_dir}/{name}.csv")
        assert file.count() == row.row_count > 0
        assert sum(int(r.total_claims) for r in file.collect()) == row.claims_total <= claims

    summary = model.evaluate_model_at(spark, "no tables", folder, f"{scratch_dir}/evaluation", stored).first()
    first = trained.first()
    assert (summary.n_test, summary.n_fraud_test) == (first.n_test, first.n_fraud_test)
    assert summary.roc_auc == pytest.approx(first.roc_auc, abs=1e-4)

    predictions = model.predict_with_saved_model(spark, "no tables", f"{folder}/model", stored)
    assert predictions.count() == claims
    assert predictions.where("fraud_probability is null or fraud_probability not between 0 and 1").isEmpty()


def test_classifier_jobs_run_after_an_export_and_fit_once(spark, sf0001, monkeypatch):
    exports.dashboard_export(spark, sf0001)
    fits = []
    fit = model.ops.fit_classifier
    monkeypatch.setattr(model.ops, "fit_classifier", lambda *args: fits.append(1) or fit(*args))
    for job, expected in (
        (model.train_fraud_classifier, 1), (model.evaluate_saved_model, 0), (stream_score_claims_with_saved_model, 0),
        (model.holdout_predictions, 1), (model.fit_weighted_logistic, 1), (model.predict_fraud_probability, 0),
    ):
        fits.clear()
        result = job(spark, sf0001)
        assert len(fits) == expected
        # Writing reads every column, unlike counting.
        result.write.format("noop").mode("overwrite").save()


def test_temporary_stages_go_and_others_stay(spark, scratch_dir):
    def folder(df):
        return df.inputFiles()[0].rsplit("/", 2)[0]

    before = folder(materialize(spark.range(3), "kept"))
    with pytest.raises(KeyError):
        with temporary_stages(spark):
            outer = materialize(spark.range(5), "outer")
            with temporary_stages(spark):
                inner = folder(materialize(outer, "inner"))
                write_table(outer, f"{scratch_dir}/result")
            assert path_exists(spark, folder(outer)) and not path_exists(spark, inner)
            stored = folder(outer)
            raise KeyError("a failing job")
    assert path_exists(spark, before) and not path_exists(spark, stored)
    assert spark.read.parquet(f"{scratch_dir}/result").count() == 5


def test_writing_the_scored_table_leaves_only_that(spark, sf0001, tmp_path):
    spark.conf.set("spark.riskloom.workDir", str(tmp_path))
    try:
        scored = scoring.score_claims(spark, sf0001)
        left = [p for p in tmp_path.glob("*/*") if p.is_dir()]
        assert [p.parent.name for p in left] == ["scored_claims"] and scored.count() > 0
    finally:
        spark.conf.unset("spark.riskloom.workDir")
