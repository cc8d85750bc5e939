"""Changes of the review queue against scoring both sets of claims in DuckDB."""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from riskloom.operators.intake import parse_claim_lines
from riskloom.plans.inputs import load_clean_current_claims, with_scored
from riskloom.plans.review import refresh_review_queue_to
from riskloom.sources import read_claim_files
from riskloom.sources.tables import CLAIM_COLUMNS


def scores(claims: pd.DataFrame) -> dict[str, tuple[float | None, int]]:
    """Risk score and flag of each claim."""
    con = duckdb.connect()
    con.register("claims", claims.assign(received_at=0))
    rows = con.execute(with_scored("SELECT claim_id, risk_score, high_risk FROM scored_claims")).fetchall()
    return {claim: (score, flag) for claim, score, flag in rows}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_changes_equal_scoring_twice(spark, scratch_dir, folder, request):
    tables = request.getfixturevalue(folder)
    current, lines = load_clean_current_claims(spark, tables), read_claim_files(spark, tables)
    got = {r.claim_id: tuple(r)[1:] for r in refresh_review_queue_to(spark, current, lines, scratch_dir).collect()}
    old = current.select(*CLAIM_COLUMNS).toPandas()
    new = parse_claim_lines(lines)[0].select(*CLAIM_COLUMNS).toPandas()
    new = new[~new["claim_id"].isin(old["claim_id"])]
    before, now = scores(old), scores(pd.concat([old, new], ignore_index=True))
    expected = {}
    for claim, (score, flag) in now.items():
        was, flagged = before.get(claim, (None, 0))
        if flag != flagged:
            expected[claim] = ("added" if flag else "removed", int(claim not in before), was, score)
    assert got == expected and len(got) > 0
    queue = spark.read.parquet(f"{scratch_dir}/queue").count()
    assert queue == sum(f for _, f in before.values()) + sum(1 if c[0] == "added" else -1 for c in got.values())


def test_files_without_new_claims_change_nothing(spark, scratch_dir, sf0001):
    current = load_clean_current_claims(spark, sf0001)
    known = [f"{r.claim_id},,,,1.00,2022-01-01,,3,," for r in current.limit(5).collect()]
    lines = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(known)], "file_name string, line_no int, line string")
    assert refresh_review_queue_to(spark, current, lines, scratch_dir).count() == 0
