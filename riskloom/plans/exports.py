"""File exports for BI tools: dashboard tables, alternative summaries and exploratory tables.

Each export scores the claims once (the scored table is written to the work
folder), computes its reports from that stored table, and writes one headed
CSV file per report, replacing an earlier file of the same name. The job
returns one row per written file so a caller can reconcile totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.distributions import box_stats, histogram, pairwise_correlation
from riskloom.plans import reports
from riskloom.plans.inputs import with_scored
from riskloom.plans.scoring import write_scored_claims
from riskloom.session import run_dir
from riskloom.sources.files import materialize, write_csv_set, write_single_csv
from riskloom.sources.tables import SCORED_CLAIMS_SCHEMA, read_scored_claims_csv


def _stored_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(write_scored_claims(spark, tables_dir) + "/table")


def _write_reports(
    spark: SparkSession, folder: str, tables: list[tuple[str, DataFrame, str | None]]
) -> DataFrame:
    """Write each (name, frame, count column) as ``folder/name.csv``; return report, row_count[, claims_total]."""
    rows = []
    for name, frame, total_col in tables:
        # Counted while the rows are written, so that no report is computed twice.
        written = Observation()
        totals = [F.sum(total_col).cast("long").alias("t")] if total_col else []
        write_single_csv(frame.observe(written, F.count(F.lit(1)).alias("n"), *totals), folder, name)
        rows.append((name, written.get.get("n", 0), written.get.get("t")))
    return spark.createDataFrame(rows, "report STRING, row_count BIGINT, claims_total BIGINT")


def dashboard_export_to(spark: SparkSession, tables_dir: str, folder: str, scored: DataFrame | None = None) -> DataFrame:
    """Write the three rounded dashboard tables into ``folder``, from stored scores where given."""
    scored = _stored_scores(spark, tables_dir) if scored is None else scored
    return _write_reports(
        spark,
        folder,
        [
            ("monthly_claim_volumes", reports.monthly_claim_volumes_frame(scored), "total_claims"),
            ("provider_risk_scores", reports.provider_risk_scores_frame(scored), "total_claims"),
            ("anomaly_rates_by_category", reports.anomaly_rates_by_category_frame(scored), "total_claims"),
        ],
    )


def dashboard_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write monthly volumes, provider risk scores and category anomaly rates as CSV files."""
    return dashboard_export_to(spark, tables_dir, run_dir(spark, "dashboard"))


def dashboard_summary_export_to(
    spark: SparkSession, tables_dir: str, folder: str, flag: str = "high_risk", scored: DataFrame | None = None
) -> DataFrame:
    """Write the three unrounded summaries into ``folder`` under the dashboard file names."""
    scored = _stored_scores(spark, tables_dir) if scored is None else scored
    return _write_reports(
        spark,
        folder,
        [
            ("monthly_claim_volumes", reports.monthly_flag_summary_frame(scored, flag), "total_claims"),
            ("provider_risk_scores", reports.provider_risk_share_frame(scored, flag), "provider_claims"),
            ("anomaly_rates_by_category", reports.category_anomaly_share_frame(scored), "claim_count"),
        ],
    )


def dashboard_summary_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unrounded BI summaries to their own folder, separate from the dashboard files."""
    return dashboard_summary_export_to(spark, tables_dir, run_dir(spark, "dashboard_summaries"))


def eda_export_to(
    spark: SparkSession, tables_dir: str, folder: str, flag: str = "high_risk", scored: DataFrame | None = None
) -> DataFrame:
    """Write the exploratory tables (profiles, correlation, histogram, box stats) into ``folder``."""
    scored = _stored_scores(spark, tables_dir) if scored is None else scored
    written = _write_reports(
        spark,
        folder,
        [
            ("monthly_profile", reports.monthly_profile_frame(scored, flag), None),
            ("provider_profile", reports.provider_profile_frame(scored, flag), None),
            (
                "amount_flag_correlation",
                pairwise_correlation(scored, ["claim_amount", "submission_count", flag]),
                None,
            ),
            ("amount_histogram", histogram(scored, "claim_amount", 50), None),
            (
                "amount_box_stats_by_category",
                box_stats(scored, "claim_amount", "provider_category").orderBy("provider_category"),
                None,
            ),
        ],
    )
    return written.select("report", "row_count")


def eda_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Produce and write the exploratory summaries as CSV files."""
    return eda_export_to(spark, tables_dir, run_dir(spark, "eda"))


def hand_over_scored_claims(scored: DataFrame, folder: str) -> DataFrame:
    """Write scored claims as headed CSV into ``folder``, in place of earlier files, and return what is read back.

    The rows are stored once in the work folder, so later stages don't parse the files again.
    """
    write_csv_set(scored.select(*SCORED_CLAIMS_SCHEMA.fieldNames()), folder)
    return materialize(read_scored_claims_csv(scored.sparkSession, folder), "reloaded_scores")


def reload_scored_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand scored claims over as CSV and write the dashboard and exploratory reports from the reloaded rows."""
    out = run_dir(spark, "scored_claims_csv")
    reloaded = hand_over_scored_claims(_stored_scores(spark, tables_dir), f"{out}/scored_claims")
    dashboard_export_to(spark, tables_dir, f"{out}/dashboard", scored=reloaded)
    dashboard_summary_export_to(spark, tables_dir, f"{out}/dashboard_summaries", scored=reloaded)
    eda_export_to(spark, tables_dir, f"{out}/eda", scored=reloaded)
    return reloaded


RELOAD_SCORED_CLAIMS_SQL = with_scored("SELECT " + ", ".join(SCORED_CLAIMS_SCHEMA.fieldNames()) + " FROM scored_claims")
