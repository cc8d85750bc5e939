"""Claim intake: parsing delivered CSV lines, validating claims, merging deliveries.

``parse_claim_lines`` turns raw lines of delivered claim files into typed
claims. Every step is a column expression (quote-aware split, trim, unquote,
pattern checks, ``try_`` casts), so parsing runs inside generated code on
every task; no line is handled in Python. A line is skipped when it is empty
or a header, accepted when all checks pass, and otherwise quarantined with
the first failing check as its reason. When one claim id is accepted more
than once, the line with the smallest (file name, line number) wins and the
others are quarantined as duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import parse_date
from riskloom.sources.tables import CLAIM_COLUMNS

# The header line of a claims delivery file, as delivered.
CLAIM_FILE_HEADER = ",".join(CLAIM_COLUMNS)

# Stands for a comma between fields while a line is split. Unicode reserves U+FFFF for such internal uses.
_BETWEEN_FIELDS = "\uffff"
_AMOUNT = r"^-?[0-9]+(\.[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_COUNT = r"^[0-9]+$"

# Reasons recorded for quarantined lines, in the order they are checked.
REASONS = (
    "field_count",
    "missing_claim_id",
    "bad_claim_amount",
    "bad_claim_date",
    "bad_submission_count",
    "bad_fraud_verdict",
    "duplicate_claim_id",
)


def _split_fields(line: Column) -> Column:
    """Split on commas outside double quotes, in time proportional to the line. An open quote runs to the end."""
    pieces = F.transform(
        F.split(line, '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", _BETWEEN_FIELDS)).otherwise(piece),
    )
    return F.split(F.array_join(pieces, '"'), _BETWEEN_FIELDS, -1)


def _field(raw: Column) -> Column:
    """Trim, remove one pair of surrounding double quotes (undoubling inner quotes), trim again."""
    t = F.trim(raw)
    inner = F.regexp_replace(F.regexp_extract(t, '^"(.*)"$', 1), '""', '"')
    unquoted = F.when(t.rlike('^".*"$'), inner).otherwise(t)
    return F.trim(unquoted)


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def _evaluate_once(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` computed exactly once per row.

    The optimiser substitutes a projected expression into every filter and
    projection that uses it, so a costly parse referenced many times would be
    re-run for each reference. A one-row ``inline`` generator is a boundary it
    does not inline through.
    """
    packed = F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))
    return df.select(*keep, F.inline(packed))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Attach parsed fields, ``skip`` and ``reason`` (null for a valid line) to each raw line."""
    raw = ["file_name", "line_no", "line"]
    quoted = F.contains("line", F.lit('"'))
    fields = F.when(quoted, _split_fields(F.col("line"))).otherwise(F.split("line", ",", -1))
    parts = _evaluate_once(lines, raw, {"_parts": fields})
    fields = _evaluate_once(
        parts,
        raw,
        {
            "_n": F.size("_parts"),
            **{f"_f_{name}": F.when(F.size("_parts") == 10, _field(F.col("_parts")[i]))
               for i, name in enumerate(CLAIM_COLUMNS)},
        },
    )
    f = {name: F.col(f"_f_{name}") for name in CLAIM_COLUMNS}
    parsed_date = parse_date(f["claim_date"])
    date_ok = f["claim_date"].rlike(_DATE) & parsed_date.isNotNull()
    count_ok = f["submission_count"].rlike(_COUNT) & (
        F.coalesce(f["submission_count"].try_cast("int"), F.lit(0)) >= 1
    )
    reason = (
        F.when(F.col("_n") != 10, F.lit("field_count"))
        .when(f["claim_id"] == "", F.lit("missing_claim_id"))
        .when(~f["claim_amount"].rlike(_AMOUNT), F.lit("bad_claim_amount"))
        .when(~date_ok, F.lit("bad_claim_date"))
        .when(~count_ok, F.lit("bad_submission_count"))
        .when(~f["is_fraud_ground_truth"].isin("", "0", "1"), F.lit("bad_fraud_verdict"))
    )
    bare = F.regexp_replace(F.col("line"), "^\ufeff", "")
    skip = (F.trim(F.col("line")) == "") | (F.trim(bare) == CLAIM_FILE_HEADER)
    return _evaluate_once(
        fields,
        raw,
        {
            "skip": skip,
            "reason": F.when(~skip, reason),
            "claim_id": _blank_to_null(f["claim_id"]),
            "provider_id": _blank_to_null(f["provider_id"]),
            "provider_category": _blank_to_null(f["provider_category"]),
            "drug_code": _blank_to_null(f["drug_code"]),
            "claim_amount": f["claim_amount"].try_cast("double"),
            "claim_date": parsed_date,
            "patient_id": _blank_to_null(f["patient_id"]),
            "submission_count": f["submission_count"].try_cast("int"),
            "region": _blank_to_null(f["region"]),
            "is_fraud_ground_truth": _blank_to_null(f["is_fraud_ground_truth"]).try_cast("int"),
        },
    )


ACCEPTED_COLUMNS = [*CLAIM_COLUMNS, "file_name", "line_no"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def parse_claim_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted claims, quarantined lines) from raw lines (file_name, line_no, line)."""
    return split_classified(classify_lines(lines).filter(~F.col("skip")))


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted claims, quarantined lines) from classified, non-skipped lines."""
    valid = classified.filter(F.col("reason").isNull())
    first = Window.partitionBy("claim_id").orderBy("file_name", "line_no")
    ranked = valid.withColumn("_copy", F.row_number().over(first))
    accepted = ranked.filter(F.col("_copy") == 1).select(*ACCEPTED_COLUMNS)
    duplicates = ranked.filter(F.col("_copy") > 1).withColumn("reason", F.lit("duplicate_claim_id"))
    rejected = classified.filter(F.col("reason").isNotNull())
    quarantine = rejected.select(*QUARANTINE_COLUMNS).unionByName(duplicates.select(*QUARANTINE_COLUMNS))
    return accepted, quarantine


# Checks of delivered claim rows, in report order.
MISSING_CHECK_COLUMNS = [
    "provider_id",
    "provider_category",
    "drug_code",
    "claim_amount",
    "claim_date",
    "patient_id",
    "submission_count",
    "region",
    "is_fraud_ground_truth",
]
TEXT_COLUMNS = ["provider_id", "provider_category", "drug_code", "patient_id", "region"]
ROW_CHECKS = [
    *[f"missing_{c}" for c in MISSING_CHECK_COLUMNS],
    "nonpositive_amount",
    "bad_submission_count",
    "unknown_provider",
    "category_mismatch",
    "untrimmed_text",
]
CHECKS = [*ROW_CHECKS, "repeated_delivery"]
QUARANTINE_CHECKS = ["nonpositive_amount", "bad_submission_count", "missing_claim_amount", "missing_claim_date"]


def check_rows(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Each delivered claim row with one boolean column per row-level check."""
    register = providers.select(
        F.col("provider_id").alias("_reg_id"), F.col("provider_category").alias("_reg_category")
    )
    joined = claims.join(register, claims["provider_id"] == register["_reg_id"], "left")
    amount = F.col("claim_amount")
    checks = {f"missing_{c}": F.col(c).isNull() for c in MISSING_CHECK_COLUMNS}
    checks["missing_claim_amount"] = amount.isNull() | F.isnan(amount)
    checks["nonpositive_amount"] = F.coalesce(amount <= 0, F.lit(False))
    checks["bad_submission_count"] = F.coalesce(F.col("submission_count") < 1, F.lit(False))
    checks["unknown_provider"] = F.col("provider_id").isNotNull() & F.col("_reg_id").isNull()
    checks["category_mismatch"] = F.coalesce(
        F.col("provider_category") != F.col("_reg_category"), F.lit(False)
    )
    untrimmed = F.lit(False)
    for c in TEXT_COLUMNS:
        untrimmed = untrimmed | F.coalesce(F.col(c).rlike(r"^\s|\s$"), F.lit(False))
    checks["untrimmed_text"] = untrimmed
    return joined.select(*claims.columns, *[checks[name].alias(f"chk_{name}") for name in ROW_CHECKS])


def violation_counts(checked: DataFrame) -> DataFrame:
    """check_name, violations: one row per check, zeros included, in report order."""
    aggs = [F.count_if(F.col(f"chk_{name}")).alias(name) for name in ROW_CHECKS]
    aggs.append((F.count(F.lit(1)) - F.count_distinct("claim_id")).alias("repeated_delivery"))
    row = checked.agg(*aggs)
    pairs = F.array(
        *[F.struct(F.lit(i).alias("_i"), F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations"))
          for i, n in enumerate(CHECKS)]
    )
    return row.select(F.inline(pairs)).orderBy("_i").drop("_i")


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rows failing a quarantining check, with the names of the checks they fail."""
    names = F.filter(
        F.array(*[F.when(F.col(f"chk_{n}"), F.lit(n)) for n in QUARANTINE_CHECKS]), lambda x: x.isNotNull()
    )
    base = [c for c in checked.columns if not c.startswith("chk_")]
    return checked.withColumn("failed_checks", names).filter(F.size("failed_checks") > 0).select(
        *base, "failed_checks"
    )
