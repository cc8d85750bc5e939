"""Plan checks: batch jobs stay in the JVM and read only the columns they need."""

from __future__ import annotations

import re

import pytest

from riskloom.plans import distributions, evaluation, intake, labels, reports, scoring

BATCH_JOBS = [
    scoring.risk_scores,
    scoring.risk_threshold,
    reports.monthly_claim_volumes,
    reports.provider_review_priority,
    labels.rule_labels,
    distributions.amount_density_curve,
    distributions.amount_box_stats_by_category,
    evaluation.roc_curve,
    intake.validate_claims,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_no_python_in_batch_plans(spark, sf0001, job):
    plan = executed_plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_monthly_counts_scan_reads_three_columns(spark, sf0001):
    plan = reports.monthly_claim_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = read_schemas(plan)
    assert schemas, plan
    columns = {c.split(":")[0] for c in schemas[0].split(",")}
    assert columns == {"claim_id", "claim_date", "received_at"}


def test_register_join_prunes_and_pushes_filters(spark, sf0001):
    plan = executed_plan(reports.attach_provider_register(spark, sf0001))
    assert "PushedFilters: [IsNotNull(provider_id)]" in plan
    for schema in read_schemas(plan):
        assert "drug_code" not in schema and "claim_amount" not in schema


def test_scoring_broadcasts_stored_statistics(spark, sf0001):
    """Claims are not shuffled by category or provider while the statistics fit the broadcast threshold."""
    from riskloom.operators.scoring import risk_indicators
    from riskloom.plans.inputs import load_current_claims
    from riskloom.sources.files import materialize

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    try:
        plan = risk_indicators(load_current_claims(spark, sf0001), materialize)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "job", [scoring.category_amount_zscores, scoring.upcoding_flags, labels.amount_rule_hits, labels.rule_labels],
    ids=lambda f: f.__name__,
)
def test_claims_are_not_shuffled_by_category(spark, sf0001, job):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    try:
        plan = executed_plan(job(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "hashpartitioning(provider_category" not in plan
