"""Files between stages: lossless CSV, exports that replace earlier ones, and runs that go on after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.operators import intake as parsing
from riskloom.plans import exports, intake
from riskloom.plans.inputs import load_current_claims, load_scored_claims
from riskloom.sources import read_claim_files, read_scored_claims_csv
from riskloom.sources.files import read_csv_set, write_csv_set
from riskloom.sources.tables import CLAIM_COLUMNS, SCORED_CLAIMS_SCHEMA

# Made up: texts that a careless CSV format loses or changes.
ODD_TEXTS = [None, "", " ", "  a  ", "a,b", '"', '""', 'a"b', "a\nb", "a\r\nb", "\r", "\\", '\\"', "#x", "\\N", "null", "NaN", '\\,"', "﻿", ' "q" ']


def as_rows(frame):
    return sorted(map(repr, frame.collect()))


def test_csv_keeps_every_value(spark, scratch_dir):
    rows = spark.createDataFrame([(i, t, None if i % 3 else i / 7) for i, t in enumerate(ODD_TEXTS)], "i int, t string, x double")
    write_csv_set(rows.repartition(3), f"{scratch_dir}/odd")
    assert as_rows(read_csv_set(spark, f"{scratch_dir}/odd", rows.schema)) == as_rows(rows)


def test_second_export_replaces_the_first(spark, scratch_dir, sf0001, odd_dir):
    out = f"{scratch_dir}/claims"
    for folder in (sf0001, odd_dir):
        exported = intake.export_claims_by_date_to(spark, folder, out)
        ids = sorted(r[0] for r in spark.read.option("header", True).option("multiLine", True).csv(out).select("claim_id").collect())
        assert ids == sorted(r[0] for r in exported.select("claim_id").collect())


def test_reports_are_the_same_from_reloaded_scores(spark, scratch_dir, odd_dir):
    fresh = load_scored_claims(spark, odd_dir, CLAIM_COLUMNS).select(*SCORED_CLAIMS_SCHEMA.fieldNames()).persist()
    reloaded = exports.hand_over_scored_claims(fresh, f"{scratch_dir}/scores")
    again = exports.hand_over_scored_claims(reloaded, f"{scratch_dir}/scores")
    assert as_rows(fresh) == as_rows(reloaded) == as_rows(again) == as_rows(read_scored_claims_csv(spark, f"{scratch_dir}/scores"))
    for export, names in ((exports.dashboard_export_to, ("monthly_claim_volumes", "provider_risk_scores", "anomaly_rates_by_category")),):
        for name, scored in (("fresh", fresh), ("reloaded", reloaded)):
            export(spark, "no tables", f"{scratch_dir}/{name}", scored=scored)
        for name in names:
            first, second = (spark.read.text(f"{scratch_dir}/{kind}/{name}.csv") for kind in ("fresh", "reloaded"))
            assert first.collect() == second.collect()


def test_stopped_intake_goes_on(spark, scratch_dir, sf0001, monkeypatch):
    lines = read_claim_files(spark, sf0001)
    written = []

    def stop_after_first(frame, path, write=intake.write_once):
        if written:
            raise KeyboardInterrupt
        written.append(path)
        return write(frame, path)

    with monkeypatch.context() as patched:
        patched.setattr(intake, "write_once", stop_after_first)
        with pytest.raises(KeyboardInterrupt):
            intake.ingest_lines_to(spark, lines, scratch_dir)
    accepted, quarantine = parsing.parse_claim_lines(lines)
    for _ in range(2):
        assert as_rows(intake.ingest_lines_to(spark, lines, scratch_dir)) == as_rows(accepted)
        assert as_rows(spark.read.parquet(f"{scratch_dir}/quarantine")) == as_rows(quarantine)


def test_exported_claims_read_back(spark, scratch_dir, odd_dir):
    from riskloom.sources import read_claims_csv

    intake.export_claims_by_date_to(spark, odd_dir, f"{scratch_dir}/claims")
    current = load_current_claims(spark, odd_dir).select(*CLAIM_COLUMNS)
    assert as_rows(read_claims_csv(spark, f"{scratch_dir}/claims")) == as_rows(current)
    assert current.filter(F.isnan("claim_amount")).count() > 0
