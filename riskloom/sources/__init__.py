"""Readers and writers for claims tables and files."""

from riskloom.sources.tables import (
    CLAIM_COLUMNS,
    CLAIM_FILES_SCHEMA,
    CLAIMS_SCHEMA,
    MODEL_SCORES_SCHEMA,
    PROVIDERS_SCHEMA,
    read_claim_files,
    read_claims,
    read_claims_csv,
    read_scored_claims_csv,
    read_model_scores,
    read_providers,
    read_table,
)

__all__ = [
    "CLAIM_COLUMNS",
    "CLAIM_FILES_SCHEMA",
    "CLAIMS_SCHEMA",
    "MODEL_SCORES_SCHEMA",
    "PROVIDERS_SCHEMA",
    "read_claim_files",
    "read_claims",
    "read_claims_csv",
    "read_scored_claims_csv",
    "read_model_scores",
    "read_providers",
    "read_table",
]
