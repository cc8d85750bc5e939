"""Claim-file parsing against an independent line-by-line parser, and delivery validation."""

from __future__ import annotations

import csv
import datetime as dt
import re
import time

import pytest

from riskloom.operators import intake
from riskloom.plans.intake import upsert_into
from riskloom.sources import files, read_claim_files, read_claims

HEADER = intake.CLAIM_FILE_HEADER


def _parse(line: str):
    """Return (skip, reason, fields) for one line, by the Python csv module."""
    if line.strip() == "" or line.lstrip("\ufeff").strip() == HEADER:
        return True, None, None
    fields = next(csv.reader([line], skipinitialspace=False))
    if len(fields) != 10:
        return False, "field_count", None
    fields = [f.strip() for f in fields]
    fields = [f[1:-1].replace('""', '"').strip() if len(f) >= 2 and f[0] == f[-1] == '"' else f for f in fields]
    claim_id, _, _, _, amount, day, _, count, _, verdict = fields
    if claim_id == "":
        return False, "missing_claim_id", None
    if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", amount):
        return False, "bad_claim_amount", None
    try:
        ok_date = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day) and dt.date.fromisoformat(day)
    except ValueError:
        ok_date = False
    if not ok_date:
        return False, "bad_claim_date", None
    if not re.fullmatch(r"[0-9]+", count) or int(count) < 1:
        return False, "bad_submission_count", None
    if verdict not in ("", "0", "1"):
        return False, "bad_fraud_verdict", None
    return False, None, fields


def brute_force(lines):
    accepted, quarantined = {}, []
    for file_name, line_no, line in sorted(lines):
        skip, reason, fields = _parse(line)
        if skip:
            continue
        if reason is not None:
            quarantined.append((file_name, line_no))
        elif fields[0] in accepted:
            quarantined.append((file_name, line_no))
        else:
            accepted[fields[0]] = (file_name, line_no, fields)
    return accepted, sorted(quarantined)


def test_parse_matches_brute_force(spark, sf0001):
    lines = read_claim_files(spark, sf0001)
    raw = [tuple(r) for r in lines.collect()]
    want_accepted, want_quarantine = brute_force(raw)
    accepted, quarantine = intake.parse_claim_lines(lines)
    got = {r["claim_id"]: r for r in accepted.collect()}
    assert set(got) == set(want_accepted)
    for claim_id, (file_name, line_no, fields) in want_accepted.items():
        row = got[claim_id]
        assert (row["file_name"], row["line_no"]) == (file_name, line_no)
        assert row["claim_amount"] == float(fields[4])
        assert row["submission_count"] == int(fields[7])
        assert row["provider_id"] == (fields[1] or None)
    assert sorted((r[0], r[1]) for r in quarantine.select("file_name", "line_no").collect()) == want_quarantine


def test_odd_lines(spark):
    # Lines made up for the test: quoting, padding, a bad date, an extra field, a header with a byte-order mark.
    rows = [
        ("a.csv", 1, "\ufeff" + HEADER),
        ("a.csv", 2, ' "CL1" , P1 ,"Cat, with comma",D1, 12.50 ,2023-01-31,PT1, 2 ,North,1'),
        ("a.csv", 3, "CL2,P1,GP,D1,10.00,2023-02-30,PT1,1,North,0"),
        ("a.csv", 4, "CL3,P1,GP,D1,10.00,2023-02-03,PT1,1,North,0,extra"),
        ("a.csv", 5, "   "),
        ("b.csv", 1, "CL1,P9,GP,D1,1.00,2023-01-01,PT1,1,North,"),
    ]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING")
    accepted, quarantine = intake.parse_claim_lines(lines)
    got = accepted.collect()
    assert len(got) == 1
    row = got[0]
    assert (row["claim_id"], row["provider_category"], row["claim_amount"], row["submission_count"]) == (
        "CL1", "Cat, with comma", 12.5, 2
    )
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantine.collect()}
    assert reasons == {("a.csv", 3): "bad_claim_date", ("a.csv", 4): "field_count", ("b.csv", 1): "duplicate_claim_id"}


def test_long_quoted_lines_take_linear_time(spark):
    """The line is made up: two megabytes of commas and quoted fields."""
    lines = spark.createDataFrame([("a.csv", 1, '"a,b",c,' * 250_000)], "file_name STRING, line_no INT, line STRING")
    start = time.monotonic()
    assert intake.parse_claim_lines(lines)[1].first()["reason"] == "field_count"
    assert time.monotonic() - start < 20


def test_validation_counts_every_check(spark, odd_dir):
    from riskloom.plans.intake import validate_claims

    result = {r["check_name"]: r["violations"] for r in validate_claims(spark, odd_dir).collect()}
    assert list(result) == intake.CHECKS
    assert result["repeated_delivery"] > 0
    assert all(v >= 0 for v in result.values())


def test_upsert_laws(spark, sf0001, scratch_dir):
    from riskloom.operators.current import current_claims
    from riskloom.sources import files, read_claims

    claims = read_claims(spark, sf0001)
    early = claims.filter("received_at < '2023-01-01'")
    late = claims.filter("received_at >= '2023-01-01'")
    def rows(df):
        # NaN amounts compare equal to themselves here.
        return sorted((tuple("NaN" if v != v else v for v in r) for r in df.collect()), key=str)

    want = rows(current_claims(claims))

    for name, first, *others in (("a", early, late), ("b", late, early, early)):
        upsert_into(spark, f"{scratch_dir}/{name}", first)
        for batch in others:
            assert rows(upsert_into(spark, f"{scratch_dir}/{name}", batch)) == want


def test_stopped_merge_leaves_the_table_as_it_was(spark, sf0001, scratch_dir, monkeypatch):
    claims, target = read_claims(spark, sf0001), f"{scratch_dir}/claims"
    want = upsert_into(spark, target, claims.filter("received_at < '2023-01-01'")).count()

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(files, "_take_place", stop)
        with pytest.raises(KeyboardInterrupt):
            upsert_into(spark, target, claims)
    assert spark.read.parquet(target).count() == want
    assert upsert_into(spark, target, claims).count() == claims.select("claim_id").distinct().count()
