"""Streaming jobs over several arriving files, with a restart in the middle."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom.operators.current import current_claims
from riskloom.operators.labels import days_since_previous
from riskloom.sources.tables import CLAIMS_SCHEMA
from riskloom.streaming import jobs
from riskloom.streaming.batches import read_batches


def claim(cid, provider, day, received, patient="A", drug="D", count=1, amount=10.0):
    return (cid, provider, "GP", drug, amount, dt.date.fromisoformat(day), patient, count, "North", 0,
            dt.datetime.fromisoformat(received))


# Deliveries in arrival order: a correction that moves a claim to another
# month and provider, an exact repeat, a claim months late, and a late
# claim that slips between two earlier ones of the same patient and drug.
BATCHES = [
    [claim("C1", "P1", "2022-01-05", "2022-01-06T00:00:00"), claim("C2", "P1", "2022-01-20", "2022-01-21T00:00:00")],
    [claim("C3", "P2", "2022-02-01", "2022-02-02T00:00:00", count=2),
     claim("C1", "P2", "2022-03-05", "2022-03-09T00:00:00")],
    [claim("C3", "P2", "2022-02-01", "2022-02-02T00:00:00", count=2),
     claim("C4", "P1", "2022-01-15", "2022-09-01T00:00:00"),
     claim("C5", "P3", "2022-02-03", "2022-09-02T00:00:00", patient="B", count=3)],
]


def write_batch(spark, folder, i, rows):
    spark.createDataFrame(rows, CLAIMS_SCHEMA).coalesce(1).write.parquet(f"{folder}/part{i}")


def stage(spark, folder, i):
    """Copy arriving batch ``i`` as one file named like the claims table."""
    src = f"{folder}/part{i}"
    df = spark.read.schema(CLAIMS_SCHEMA).parquet(src)
    df.coalesce(1).write.parquet(f"{folder}/staged{i}")
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/staged{i}")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    part = [s.getPath() for s in fs.listStatus(path) if s.getPath().getName().startswith("part-")][0]
    fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{folder}/feed/claims_{i:03d}.parquet"))


def feed(spark, folder, start, batches):
    """Run a stream over ``batches``, each arriving as a file of its own."""
    for i, rows in enumerate(batches):
        write_batch(spark, folder, i, rows)
        stage(spark, folder, i)
    start(spark, f"{folder}/feed", f"{folder}/out", max_files=1).awaitTermination()


def all_rows():
    return [r for b in BATCHES for r in b]


def run_in_two_sessions(spark, folder, start, out):
    """Feed the first two files, stop, then feed the third and restart from the checkpoint."""
    for i, rows in enumerate(BATCHES):
        write_batch(spark, folder, i, rows)
    stage(spark, folder, 0)
    stage(spark, folder, 1)
    start(spark, f"{folder}/feed", out, max_files=1).awaitTermination()
    stage(spark, folder, 2)
    start(spark, f"{folder}/feed", out, max_files=1).awaitTermination()


def test_upsert_and_counts_survive_restart(spark, scratch_dir):
    out = f"{scratch_dir}/upsert"
    run_in_two_sessions(spark, scratch_dir, jobs.start_upsert_claims, out)
    assert read_batches(spark, f"{out}/table", CLAIMS_SCHEMA).select("batch").distinct().count() == 3
    got = jobs.read_current_claims(spark, out)
    want = current_claims(spark.createDataFrame(all_rows(), CLAIMS_SCHEMA))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_monthly_counts_follow_corrections(spark, scratch_dir):
    out = f"{scratch_dir}/months"
    run_in_two_sessions(spark, scratch_dir, jobs.start_monthly_claim_counts, out)
    counts = {r["key"]: r["n"] for r in jobs.read_counts(spark, out).collect()}
    assert counts == {"2022-01": 2, "2022-02": 2, "2022-03": 1}


def test_provider_volume_counts_each_claim_once(spark, scratch_dir):
    out = f"{scratch_dir}/providers"
    run_in_two_sessions(spark, scratch_dir, jobs.start_provider_volume, out)
    counts = {r["key"]: r["n"] for r in jobs.read_counts(spark, out).collect()}
    assert counts == {"P1": 2, "P2": 2, "P3": 1}


def test_repeat_alerts_match_batch_result(spark, scratch_dir):
    out = f"{scratch_dir}/repeats"
    run_in_two_sessions(spark, scratch_dir, jobs.start_repeat_claim_alerts, out)
    got = jobs.read_repeat_alerts(spark, out)
    current = current_claims(spark.createDataFrame(all_rows(), CLAIMS_SCHEMA))
    want = days_since_previous(current.select("claim_id", "patient_id", "drug_code", "claim_date")).filter(
        F.col("gap_days").between(0, 7)
    )
    assert sorted(r["claim_id"] for r in got.collect()) == sorted(r["claim_id"] for r in want.collect())


def test_duplicate_alerts_raised_once(spark, scratch_dir):
    out = f"{scratch_dir}/dups"
    run_in_two_sessions(spark, scratch_dir, jobs.start_duplicate_submission_alerts, out)
    alerts = jobs.read_duplicate_alerts(spark, out).collect()
    assert sorted(r["claim_id"] for r in alerts) == ["C3", "C5"]


def test_duplicate_alert_takes_the_earliest_delivery_of_any_batch(spark, scratch_dir):
    late = claim("C1", "P1", "2022-01-05", "2022-01-09T00:00:00", count=3)
    early = claim("C1", "P1", "2022-01-05", "2022-01-06T00:00:00", count=2)
    feed(spark, scratch_dir, jobs.start_duplicate_submission_alerts, [[late], [early], [early, late]])
    assert [r["submission_count"] for r in jobs.read_duplicate_alerts(spark, f"{scratch_dir}/out").collect()] == [2]
    # The third batch only repeats deliveries, so it raises nothing.
    assert read_batches(spark, f"{scratch_dir}/out/alerts", jobs.ALERT_SCHEMA).count() == 2


def test_stale_delivery_changes_nothing(spark, scratch_dir):
    current = claim("C2", "P1", "2022-01-08", "2022-01-20T00:00:00", patient=None)
    batches = [
        [claim("C1", "P1", "2022-01-05", "2022-01-06T00:00:00"), current],
        [claim("C2", "P7", "2022-02-08", "2022-01-09T00:00:00")],
    ]
    feed(spark, f"{scratch_dir}/repeats", jobs.start_repeat_claim_alerts, batches)
    assert jobs.read_repeat_alerts(spark, f"{scratch_dir}/repeats/out").count() == 0
    feed(spark, f"{scratch_dir}/providers", jobs.start_provider_volume, batches)
    assert [tuple(r) for r in jobs.read_counts(spark, f"{scratch_dir}/providers/out").collect()] == [("P1", 2)]


def test_repeat_alert_goes_when_its_claim_moves(spark, scratch_dir):
    batches = [
        [claim("C1", "P1", "2022-01-05", "2022-01-06T00:00:00"), claim("C2", "P1", "2022-01-08", "2022-01-09T00:00:00")],
        [claim("C1", "P1", "2022-01-05", "2022-01-10T00:00:00", patient="B")],
        [claim("C3", "P1", "2022-01-02", "2022-03-01T00:00:00", patient="B")],
    ]
    feed(spark, scratch_dir, jobs.start_repeat_claim_alerts, batches)
    assert [r["claim_id"] for r in jobs.read_repeat_alerts(spark, f"{scratch_dir}/out").collect()] == ["C1"]


def test_repeated_batch_changes_nothing(spark, scratch_dir, monkeypatch):
    """The second batch is stopped after its output was written and before Spark noted that, so it runs again."""
    write = jobs.write_batch
    stops = iter([False, True, False, False])

    def stop_once(*args):
        write(*args)
        if next(stops):
            raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "write_batch", stop_once)
    with pytest.raises(StreamingQueryException):
        feed(spark, scratch_dir, jobs.start_monthly_claim_counts, BATCHES)
    jobs.start_monthly_claim_counts(spark, f"{scratch_dir}/feed", f"{scratch_dir}/out", max_files=1).awaitTermination()
    counts = {r["key"]: r["n"] for r in jobs.read_counts(spark, f"{scratch_dir}/out").collect()}
    assert counts == {"2022-01": 2, "2022-02": 2, "2022-03": 1}


def test_ingest_stream_matches_batch_parse(spark, scratch_dir, sf0001):
    from riskloom.operators import intake

    # Lines of the smallest claim-file table, fed in two batches in reverse file order.
    lines = spark.read.parquet(f"{sf0001}/claim_files.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    handler = jobs.ingest_handler(f"{scratch_dir}/ingest")
    handler(lines.filter(F.col("file_name").isin(names[len(names) // 2:])), 0)
    handler(lines.filter(F.col("file_name").isin(names[: len(names) // 2])), 1)
    accepted, quarantine = jobs.read_ingested(spark, f"{scratch_dir}/ingest")
    want_accepted, want_quarantine = intake.parse_claim_lines(lines)
    assert sorted(map(tuple, accepted.collect())) == sorted(map(tuple, want_accepted.collect()))
    assert sorted(map(tuple, quarantine.collect())) == sorted(map(tuple, want_quarantine.collect()))
