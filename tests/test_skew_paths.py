"""The skew-proof paths agree with brute force when one key spans many partitions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from riskloom.operators.ranking import global_rank, running_totals
from riskloom.operators.scoring import score_claims
from riskloom.operators.sequence import previous_in_order
from riskloom.plans.inputs import load_current_claims


def hot_rows(n_hot=600, n_other=200, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n_hot):
        rows.append((f"H{i:05d}", "P-HOT", "D-HOT", dt.date(2022, 1, 1) + dt.timedelta(days=rng.randint(0, 300))))
    for i in range(n_other):
        rows.append((f"O{i:05d}", f"P{rng.randint(0, 20)}", f"D{rng.randint(0, 3)}",
                     dt.date(2022, 1, 1) + dt.timedelta(days=rng.randint(0, 300))))
    rows.append(("N00001", None, "D1", dt.date(2022, 5, 1)))
    return rows


def brute_previous(rows):
    out = {}
    groups = {}
    for cid, p, d, day in rows:
        if p is None or d is None or day is None:
            out[cid] = None
            continue
        groups.setdefault((p, d), []).append((day, cid))
    for members in groups.values():
        members.sort()
        prev = None
        for day, cid in members:
            out[cid] = prev
            prev = day
    return out


def test_previous_in_order_across_partitions(spark):
    rows = hot_rows()
    df = spark.createDataFrame(rows, "claim_id STRING, patient_id STRING, drug_code STRING, claim_date DATE")
    got = previous_in_order(df, ["patient_id", "drug_code"], ["claim_date", "claim_id"], ["claim_date"], partitions=9)
    result = {r["claim_id"]: r["previous_claim_date"] for r in got.collect()}
    assert result == brute_previous(rows)


def test_running_totals_and_rank_across_partitions(spark):
    rng = random.Random(9)
    rows = [("hot" if i % 4 else f"k{i % 7}", i, rng.randint(1, 5)) for i in range(800)]
    df = spark.createDataFrame(rows, "g STRING, o INT, v INT")
    got = running_totals(df, ["g"], [F.col("o").asc()], ["v"], partitions=11)
    want = {}
    for g in {r[0] for r in rows}:
        total = 0
        for _, o, v in sorted(r for r in rows if r[0] == g):
            total += v
            want[(g, o)] = total
    assert {(r["g"], r["o"]): r["cum_v"] for r in got.collect()} == want
    ranked = global_rank(df, [F.col("v").desc(), F.col("o").asc()], name="r", partitions=11)
    order = sorted(rows, key=lambda r: (-r[2], r[1]))
    assert {r["o"]: r["r"] for r in ranked.collect()} == {o: i + 1 for i, (_, o, _) in enumerate(order)}


def test_scores_do_not_depend_on_partitioning(spark, sf0001):
    current = load_current_claims(spark, sf0001)
    cols = ["claim_id", "risk_score", "high_risk", "amount_zscore", "provider_volume_zscore"]
    a = sorted(map(tuple, score_claims(current).select(*cols).collect()))
    b = sorted(map(tuple, score_claims(current.repartition(13, "patient_id")).select(*cols).collect()))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[1] == y[1] and x[2] == y[2]


def test_previous_and_running_totals_properties(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    row = st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 30), st.integers(1, 4))

    @settings(max_examples=8, deadline=None)
    @given(st.lists(row, min_size=1, max_size=60), st.integers(1, 7))
    def check(rows, parts):
        data = [(f"id{i:03d}", k, o, v) for i, (k, o, v) in enumerate(rows)]
        df = spark.createDataFrame(data, "id STRING, k STRING, o INT, v INT")
        prev = previous_in_order(df, ["k"], ["o", "id"], ["v"], partitions=parts)
        got = {r["id"]: r["previous_v"] for r in prev.collect()}
        want = {}
        for key in {d[1] for d in data}:
            members = sorted((o, i, v) for i, k, o, v in data if k == key)
            last = None
            for o, i, v in members:
                want[i] = None if key is None else last
                last = v
        assert got == want
        totals = running_totals(df.filter(F.col("k").isNotNull()), ["k"], [F.col("o").asc(), F.col("id").asc()],
                                ["v"], partitions=parts)
        running = {}
        for key in {d[1] for d in data if d[1] is not None}:
            acc = 0
            for o, i, v in sorted((o, i, v) for i, k, o, v in data if k == key):
                acc += v
                running[i] = acc
        assert {r["id"]: r["cum_v"] for r in totals.collect()} == running

    check()
