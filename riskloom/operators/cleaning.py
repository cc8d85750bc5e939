"""Tidy text values: no outer white space, and one spelling for values that differ only in case."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.scoring import Barrier

# Every character that Unicode counts as white space.
WHITE_SPACE = "".join(
    map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)


def trimmed(c: str) -> Column:
    """Text without outer white space; null when nothing is left."""
    text = F.trim(F.col(c), F.lit(WHITE_SPACE))
    return F.when(text != "", text)


def unify_spellings(df: DataFrame, columns: Sequence[str], barrier: Barrier) -> DataFrame:
    """Give values of a column that are equal in lower case the spelling that most rows have, ties by code point order.

    Values are counted for all ``columns`` in one pass. Only those with several spellings are looked up, so the
    joined tables stay small; ``barrier`` stores them first, so that the joins know their size.
    """
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("v"))
    counts = values.select("v.*").filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    chosen = barrier(
        counts.groupBy("column", F.lower("value").alias("folded"))
        .agg(F.min_by("value", F.struct(-F.col("rows"), F.col("value"))).alias("spelling"), F.count(F.lit(1)).alias("spellings"))
        .filter("spellings > 1").drop("spellings"),
        "spellings",
    )
    for c in columns:
        lookup = chosen.filter(F.col("column") == c).select(F.col("folded").alias("_folded"), F.col("spelling").alias("_spelling"))
        df = df.join(lookup, F.lower(c) == F.col("_folded"), "left").withColumn(c, F.coalesce("_spelling", c)).drop("_folded", "_spelling")
    return df


def standardise_claims(current: DataFrame, providers: DataFrame, barrier: Barrier) -> DataFrame:
    """Current claims with tidy text, categories filled in from the provider register, and NaN amounts as null."""
    names = ["provider_id", "drug_code", "patient_id", "region"]
    tidy = current.withColumns({c: trimmed(c) for c in (*names, "provider_category")})
    tidy = barrier(unify_spellings(tidy, names, barrier), "tidy_claims")
    register = providers.select("provider_id", trimmed("provider_category").alias("_registered"))
    filled = tidy.join(register, "provider_id", "left").withColumn("provider_category", F.coalesce("provider_category", "_registered"))
    amount = F.when(~F.isnan("claim_amount"), F.col("claim_amount"))
    return unify_spellings(filled, ["provider_category"], barrier).withColumn("claim_amount", amount).select(*current.columns)
