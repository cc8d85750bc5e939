"""Intake jobs: parse delivered claim files, validate deliveries, merge them into current claims, export.

``upsert_into`` keeps a claims table with the latest delivery per ``claim_id``. The
merged rows are written beside the table and take its place in one step, so a stopped
merge leaves the table as it was. Merging the same batch twice yields the same rows,
and an older delivery never replaces a newer one, because the latest ``received_at``
always wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import cleaning
from riskloom.operators import intake as ops
from riskloom.operators.current import current_claims
from riskloom.operators.versions import VALUES, claim_versions
from riskloom.plans.inputs import RAW_CURRENT_CLAIMS_SQL, load_current_claims
from riskloom.session import run_dir
from riskloom.sources import read_claim_files, read_claims, read_providers
from riskloom.sources.files import materialize, path_exists, replace_table, write_csv_set, write_once, write_table
from riskloom.sources.tables import CLAIM_COLUMNS, CLAIMS_SCHEMA


def ingest_lines_to(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Parse ``lines``, write accepted claims to ``out/claims`` and quarantine to ``out/quarantine``.

    Each run has its own folder ``out``. When a run was stopped, calling this again with the same lines and
    folder writes only the outputs that are not complete yet.
    """
    if not (path_exists(spark, f"{out}/claims") and path_exists(spark, f"{out}/quarantine")):
        # Both outputs come from the same classified lines; cached for this job only.
        classified = ops.classify_lines(lines).filter(~F.col("skip")).persist()
        try:
            accepted, quarantine = ops.split_classified(classified)
            write_once(accepted, f"{out}/claims")
            write_once(quarantine, f"{out}/quarantine")
        finally:
            classified.unpersist()
    return spark.read.parquet(f"{out}/claims")


def ingest_claim_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw claim CSV lines into typed claims, quarantining lines that fail validation."""
    out = run_dir(spark, "ingested_claims")
    return ingest_lines_to(spark, read_claim_files(spark, tables_dir), out).select(*ops.ACCEPTED_COLUMNS)


def validate_claims_to(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Count violations per check and write the quarantined rows to ``out/quarantine``."""
    checked = ops.check_rows(read_claims(spark, tables_dir), read_providers(spark, tables_dir))
    write_table(ops.quarantine_rows(checked), f"{out}/quarantine")
    return ops.violation_counts(checked)


def validate_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check delivered claims for missing, invalid, unmatched and untidy values; quarantine failures."""
    return validate_claims_to(spark, tables_dir, run_dir(spark, "claim_validation"))


# Each check as a DuckDB predicate over claims joined to the register (reg_id, reg_category).
_CHECK_SQL = {
    **{f"missing_{c}": f"{c} IS NULL" for c in ops.MISSING_CHECK_COLUMNS},
    "missing_claim_amount": "claim_amount IS NULL OR isnan(claim_amount)",
    "nonpositive_amount": "claim_amount <= 0",
    "bad_submission_count": "submission_count < 1",
    "unknown_provider": "provider_id IS NOT NULL AND reg_id IS NULL",
    "category_mismatch": "provider_category <> reg_category",
    "untrimmed_text": " OR ".join(f"regexp_matches({col}, '^\\s|\\s$')" for col in ops.TEXT_COLUMNS),
}

VALIDATE_CLAIMS_SQL = (
    "WITH j AS (SELECT c.*, p.provider_id AS reg_id, p.provider_category AS reg_category "
    "FROM claims c LEFT JOIN providers p ON c.provider_id = p.provider_id),\n"
    "counts AS (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {_CHECK_SQL[n]}) AS {n}" for n in ops.ROW_CHECKS)
    + ", count(*) - count(DISTINCT claim_id) AS repeated_delivery FROM j)\n"
    + "\nUNION ALL\n".join(f"SELECT '{n}' AS check_name, CAST({n} AS BIGINT) AS violations FROM counts" for n in ops.CHECKS)
)


def upsert_into(spark: SparkSession, target: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of claim deliveries into the claims table at ``target``; return the merged table."""
    rows = batch.select(*CLAIMS_SCHEMA.fieldNames())
    if path_exists(spark, target):
        rows = spark.read.schema(CLAIMS_SCHEMA).parquet(target).unionByName(rows)
    replace_table(current_claims(rows), target)
    return spark.read.schema(CLAIMS_SCHEMA).parquet(target)


def upsert_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every delivery into one current claims table keyed by claim_id."""
    return upsert_into(spark, run_dir(spark, "current_claims") + "/table", read_claims(spark, tables_dir))


UPSERT_CLAIMS_SQL = "WITH " + RAW_CURRENT_CLAIMS_SQL + "\nSELECT * FROM raw_current_claims"


def export_claims_by_date_to(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Write current claims in chronological order as a headed CSV file set at ``out``, in place of an earlier one."""
    ordered = (
        load_current_claims(spark, tables_dir)
        .select(*CLAIM_COLUMNS)
        .orderBy(F.col("claim_date").asc_nulls_last(), F.col("claim_id").asc())
    )
    write_csv_set(ordered, out)
    return ordered


def export_claims_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current claims in chronological order as a headed CSV file set."""
    return export_claims_by_date_to(spark, tables_dir, run_dir(spark, "claims_by_date") + "/csv")


EXPORT_CLAIMS_BY_DATE_SQL = (
    "WITH "
    + RAW_CURRENT_CLAIMS_SQL
    + "\nSELECT "
    + ", ".join(CLAIM_COLUMNS)
    + " FROM raw_current_claims ORDER BY claim_date ASC NULLS LAST, claim_id"
)


def build_claim_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep every version of each claim with the time it was valid, as a table."""
    return materialize(claim_versions(read_claims(spark, tables_dir)), "claim_history")


_DIFFERS = [f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in VALUES]

BUILD_CLAIM_HISTORY_SQL = f"""WITH deliveries AS (SELECT DISTINCT ON (claim_id, received_at) * FROM claims),
compared AS (
    SELECT *, row_number() OVER w AS delivery, list_filter([{", ".join(_DIFFERS)}], lambda c: c IS NOT NULL) AS changed
    FROM deliveries WINDOW w AS (PARTITION BY claim_id ORDER BY received_at)
)
SELECT claim_id, CAST(row_number() OVER v AS INTEGER) AS version, received_at AS valid_from, lead(received_at) OVER v AS valid_to,
       CASE WHEN delivery = 1 THEN [] ELSE changed END AS changed_columns, {", ".join(VALUES)}
FROM compared WHERE delivery = 1 OR len(changed) > 0 WINDOW v AS (PARTITION BY claim_id ORDER BY received_at)"""


def standardise_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the current claims and write them as a table that scoring can start from."""
    current = load_current_claims(spark, tables_dir)
    return materialize(cleaning.standardise_claims(current, read_providers(spark, tables_dir), materialize), "standard_claims")


def _one_spelling_sql(table: str, column: str) -> str:
    """DuckDB text that maps each value of ``column`` in lower case to its most frequent spelling."""
    return (
        f"(SELECT lower({column}) AS folded, first({column} ORDER BY n DESC, {column}) AS spelling "
        f"FROM (SELECT {column}, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 1) GROUP BY 1)"
    )


_TIDY = ["provider_id", "drug_code", "patient_id", "region"]
_SPACES_SQL = "||".join(f"chr({ord(c)})" for c in cleaning.WHITE_SPACE)

STANDARDISE_CLAIMS_SQL = (
    "WITH " + RAW_CURRENT_CLAIMS_SQL + f""",
trimmed AS (
    SELECT * REPLACE ({", ".join(f"nullif(trim({c}, {_SPACES_SQL}), '') AS {c}" for c in (*_TIDY, "provider_category"))})
    FROM raw_current_claims
),
spelled AS (
    SELECT t.* REPLACE ({", ".join(f"{c}_map.spelling AS {c}" for c in _TIDY)}) FROM trimmed t
    {" ".join(f"LEFT JOIN {_one_spelling_sql('trimmed', c)} {c}_map ON lower(t.{c}) = {c}_map.folded" for c in _TIDY)}
),
filled AS (
    SELECT s.* REPLACE (coalesce(s.provider_category, nullif(trim(p.provider_category, {_SPACES_SQL}), '')) AS provider_category)
    FROM spelled s LEFT JOIN providers p ON s.provider_id = p.provider_id
)
SELECT f.* REPLACE (m.spelling AS provider_category, CASE WHEN NOT isnan(claim_amount) THEN claim_amount END AS claim_amount)
FROM filled f LEFT JOIN {_one_spelling_sql("filled", "provider_category")} m ON lower(f.provider_category) = m.folded"""
)
