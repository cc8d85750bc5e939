"""Declared schemas and readers for the claims feed tables.

Tables are Parquet files named ``<table>.parquet`` in a folder. Each reader
declares its schema, so nothing is inferred and a column whose type drifts
fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.sources.files import read_csv_set

# The ten claim columns in delivery-file order.
CLAIM_COLUMNS = [
    "claim_id",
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

CLAIMS_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("provider_category", T.StringType()),
        T.StructField("drug_code", T.StringType()),
        T.StructField("claim_amount", T.DoubleType()),
        T.StructField("claim_date", T.DateType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("submission_count", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("is_fraud_ground_truth", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Scored claims as stages hand them over: the ten claim columns and what scoring adds.
SCORED_CLAIMS_SCHEMA = T.StructType(
    [
        *[f for f in CLAIMS_SCHEMA.fields if f.name != "received_at"],
        T.StructField("duplicate_flag", T.IntegerType()),
        T.StructField("cat_mean", T.DoubleType()),
        T.StructField("cat_std", T.DoubleType()),
        T.StructField("amount_zscore", T.DoubleType()),
        T.StructField("high_amount_flag", T.IntegerType()),
        T.StructField("provider_volume", T.LongType()),
        T.StructField("provider_volume_zscore", T.DoubleType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("high_risk", T.IntegerType()),
    ]
)

PROVIDERS_SCHEMA = T.StructType(
    [
        T.StructField("provider_id", T.StringType()),
        T.StructField("provider_name", T.StringType()),
        T.StructField("provider_category", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("registered_on", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

CLAIM_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("claim_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("fraud_probability", T.DoubleType()),
        T.StructField("predicted_fraud", T.IntegerType()),
    ]
)

SCHEMAS = {
    "claims": CLAIMS_SCHEMA,
    "providers": PROVIDERS_SCHEMA,
    "claim_files": CLAIM_FILES_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema, if any."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered claim row (repeats and corrections included)."""
    return read_table(spark, tables_dir, "claims")


def read_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "providers")


def read_claim_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "claim_files")


def read_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_scores")


def read_claims_csv(spark: SparkSession, path: str, with_received_at: bool = False) -> DataFrame:
    """Read claims from headed CSV files (the hand-off format between stages) with the declared schema.

    Dates are ``yyyy-MM-dd``; an unparseable value becomes null rather than
    failing the read.
    """
    fields = [f for f in CLAIMS_SCHEMA.fields if with_received_at or f.name != "received_at"]
    return read_csv_set(spark, path, T.StructType(fields), mode="PERMISSIVE")


def read_scored_claims_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read scored claims from headed CSV files, every value as it was written."""
    return read_csv_set(spark, path, SCORED_CLAIMS_SCHEMA)
