"""Rule labels and test-data injection for claims tables.

Three fraud rules label a claim:

* duplicate rule: submitted more than once;
* amount rule: amount strictly above 3 x its provider category's mean
  (the scoring feature uses 2.5 x);
* repeat rule: the same patient and drug was claimed 0 to 7 days before,
  counting only the directly previous claim in (date, claim id) order.

``top_up_labels`` then raises the positive share to a target rate by
turning an exact number of randomly chosen negatives positive. The injection
operators make test copies of a table with planted outliers or resubmissions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import as_flag, days_between, seeded_unit
from riskloom.operators.ranking import running_totals
from riskloom.operators.sampling import bernoulli, smallest_k_cutoff
from riskloom.operators.scoring import Barrier, no_barrier
from riskloom.operators.sequence import previous_in_order
from riskloom.operators.stats import attach_group_stats, group_mean_std

AMOUNT_RULE_FACTOR = 3.0
REPEAT_DAYS = 7
TOP_UP_RATE = 0.08


def amount_rule(
    df: DataFrame,
    factor: float = AMOUNT_RULE_FACTOR,
    amount: str = "claim_amount",
    category: str = "provider_category",
    barrier: Barrier = no_barrier,
) -> DataFrame:
    """Attach ``cat_mean`` and ``amount_rule``: amount strictly above ``factor`` x mean.

    A ``barrier`` stores the means first, so that the join knows their size.
    """
    stats = barrier(group_mean_std(df, amount, category), "category_stats")
    out = attach_group_stats(df, stats, category, ["cat_mean"])
    return out.withColumn("amount_rule", as_flag(F.col(amount) > F.lit(float(factor)) * F.col("cat_mean")))


def days_since_previous(
    df: DataFrame,
    keys: tuple[str, ...] = ("patient_id", "drug_code"),
    date: str = "claim_date",
    tiebreak: str = "claim_id",
) -> DataFrame:
    """Attach ``previous_date`` (previous claim of the same keys) and ``gap_days``."""
    out = previous_in_order(df, keys, [date, tiebreak], [date])
    out = out.withColumnRenamed("previous_" + date, "previous_date")
    return out.withColumn("gap_days", days_between(date, "previous_date").cast("int"))


def repeat_rule(df: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Attach ``repeat_rule``: 0 to ``days`` days after the previous claim (needs ``gap_days``)."""
    return df.withColumn("repeat_rule", as_flag(F.col("gap_days").between(0, int(days))))


def repeat_clusters(current: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Runs of at least two claims of one patient and drug, each 0 to ``days`` days after the one before it.

    Runs are numbered by running totals over range partitions, so a patient and
    drug with very many claims are spread over many tasks.
    """
    dated = days_since_previous(current.dropna(subset=["patient_id", "drug_code", "claim_date"]))
    starts = dated.withColumn("run", F.when(F.col("gap_days").between(0, int(days)), 0).otherwise(1))
    numbered = running_totals(starts, ["patient_id", "drug_code"], [F.col("claim_date"), F.col("claim_id")], ["run"])
    amount = F.when(~F.isnan("claim_amount"), F.col("claim_amount"))
    return (
        numbered.groupBy("patient_id", "drug_code", "cum_run")
        .agg(
            F.min("claim_date").alias("first_date"),
            F.max("claim_date").alias("last_date"),
            F.count("*").alias("claims"),
            F.size(F.collect_set("provider_id")).cast("long").alias("providers"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
            F.array_sort(F.collect_list(F.struct("claim_date", "claim_id")))["claim_id"].alias("claim_ids"),
        )
        .where("claims > 1")
        .drop("cum_run")
    )


def rule_labels(
    current: DataFrame, factor: float = AMOUNT_RULE_FACTOR, days: int = REPEAT_DAYS, barrier: Barrier = no_barrier
) -> DataFrame:
    """The three rule flags and their OR, per current claim (NaN amounts read as null)."""
    df = current.withColumn("claim_amount", F.when(~F.isnan("claim_amount"), F.col("claim_amount")))
    df = df.withColumn("duplicate_rule", as_flag(F.col("submission_count") > 1))
    df = amount_rule(df, factor, barrier=barrier)
    df = repeat_rule(days_since_previous(df), days)
    return df.withColumn(
        "rule_label",
        as_flag((F.col("duplicate_rule") == 1) | (F.col("amount_rule") == 1) | (F.col("repeat_rule") == 1)),
    )


def top_up_labels(
    df: DataFrame, rate: float = TOP_UP_RATE, seed: int = 42, label: str = "rule_label", key: str = "claim_id"
) -> DataFrame:
    """Attach ``label`` and ``topped_up``: exactly ``min(floor(rate*n) - P, n - P)``
    random negatives become positive when the positive count P is below
    ``floor(rate*n)``. Labels are never removed.
    """
    totals = df.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(label), F.lit(0)).alias("p")
    ).first()
    n, p = int(totals["n"]), int(totals["p"])
    need = max(0, min(int(math.floor(rate * n)) - p, n - p))
    draw = seeded_unit(seed, "top_up", key)
    negatives = df.filter(F.col(label) == 0).select(key, draw.alias("_draw"))
    cutoff = smallest_k_cutoff(negatives, "_draw", key, need, n - p)
    chosen = (F.col(label) == 0) & cutoff.predicate(draw, F.col(key))
    return df.withColumn("topped_up", as_flag(chosen)).withColumn(
        "label", F.greatest(F.col(label), F.col("topped_up")).cast("int")
    )


def inject_amount_outliers(
    df: DataFrame,
    rate: float = 0.02,
    lo: float = 500.0,
    hi: float = 2000.0,
    seed: int = 42,
    key: str = "claim_id",
    amount: str = "claim_amount",
) -> DataFrame:
    """Replace a random share ``rate`` of amounts by whole-cent draws in [lo, hi)."""
    chosen = bernoulli(seed, "outlier", key, rate)
    cents = F.floor(seeded_unit(seed, "outlier_value", key) * F.lit((hi - lo) * 100.0))
    value = F.lit(float(lo)) + cents.cast("double") / F.lit(100.0)
    return df.withColumn("injected", as_flag(chosen)).withColumn(
        amount, F.when(chosen, value).otherwise(F.col(amount))
    )


def inject_duplicate_submissions(
    df: DataFrame, rate: float = 0.05, counts: tuple[int, int] = (2, 3), seed: int = 42, key: str = "claim_id"
) -> DataFrame:
    """Give a random share ``rate`` of claims a submission count drawn from ``counts``, all others 1."""
    chosen = bernoulli(seed, "duplicate", key, rate)
    pick = F.floor(seeded_unit(seed, "duplicate_value", key) * F.lit(len(counts))).cast("int")
    options = F.array(*[F.lit(int(c)) for c in counts])
    value = F.element_at(options, pick + F.lit(1))
    return df.withColumn("submission_count", F.when(chosen, value).otherwise(F.lit(1)).cast("int"))
