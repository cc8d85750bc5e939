"""Work on the review queue: refreshing it when new claim files arrive, and scheduling its reviews.

New claims change more than their own scores: category averages, provider volumes,
the score range and the threshold are all taken anew over old and new claims, so
claims that were waiting for a reviewer can drop out and others come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import add_days, as_flag, format_id
from riskloom.operators.scoring import score_claims
from riskloom.operators.stats import attach_scalars
from riskloom.plans.inputs import load_clean_current_claims, load_scored_claims, score_whole_claims, with_scored
from riskloom.plans.intake import ingest_lines_to
from riskloom.plans.scoring import review_queue_frame
from riskloom.session import run_dir
from riskloom.sources import read_claim_files, read_claims
from riskloom.sources.files import materialize, temporary_stages, write_once, write_table
from riskloom.sources.tables import CLAIM_COLUMNS

#: Days over which the reviews of a queue are spread.
REVIEW_DAYS = 30


def queue_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Claims that are flagged in only one of two scored tables; ``now`` holds all claims of ``before`` and ``from_file``."""
    old = before.select("claim_id", F.col("risk_score").alias("old_risk_score"), F.col("high_risk").alias("was_flagged"))
    both = now.join(old, "claim_id", "left").withColumn("was_flagged", F.coalesce("was_flagged", F.lit(0)))
    return both.filter(F.col("high_risk") != F.col("was_flagged")).select(
        "claim_id", F.when(F.col("high_risk") == 1, "added").otherwise("removed").alias("change"), "from_file",
        "old_risk_score", F.col("risk_score").alias("new_risk_score"),
    )


def refresh_review_queue_to(spark: SparkSession, current: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Take in claim-file ``lines``, rescore them with the ``current`` claims and return the queue's changes.

    Writes the parsed files to ``out/intake``, the rescored claims to ``out/claims``, the new queue to ``out/queue``
    and the changes to ``out/changes``. After a stop, the same call goes on with the outputs that are missing.
    """
    with temporary_stages(spark):
        _write_refresh(spark, current.select(*CLAIM_COLUMNS), lines, out)
    return spark.read.parquet(f"{out}/changes")


def _write_refresh(spark: SparkSession, current: DataFrame, lines: DataFrame, out: str) -> None:
    new = ingest_lines_to(spark, lines, f"{out}/intake").join(current.select("claim_id"), "claim_id", "left_anti")
    joint = current.withColumn("from_file", as_flag(F.lit(False))).unionByName(
        new.select(*CLAIM_COLUMNS).withColumn("from_file", as_flag(F.lit(True)))
    )
    write_once(score_whole_claims(joint), f"{out}/claims")
    rescored = spark.read.parquet(f"{out}/claims")
    write_once(review_queue_frame(rescored), f"{out}/queue")
    write_once(queue_changes(score_claims(current, barrier=materialize), rescored), f"{out}/changes")


def refresh_review_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in new claim files, rescore old and new claims together and list who enters or leaves the review queue."""
    current = load_clean_current_claims(spark, tables_dir)
    return refresh_review_queue_to(spark, current, read_claim_files(spark, tables_dir), run_dir(spark, "review_refresh"))


def review_schedule_frame(queue: DataFrame, claims: DataFrame, days: int = REVIEW_DAYS) -> DataFrame:
    """Numbered cases of a ranked ``queue``, in equal shares on each of the ``days`` after the last delivery of ``claims``."""
    received = F.to_date(F.to_utc_timestamp(F.max("received_at"), F.current_timezone()))
    cases = attach_scalars(queue, queue.agg(F.count(F.lit(1)).alias("cases")))
    day = F.floor((F.col("review_rank") - 1) * days / F.col("cases")).cast("int")
    return attach_scalars(cases, claims.agg(received.alias("received"))).select(
        format_id("CASE%09d", "review_rank").alias("case_id"), "claim_id", "provider_id", "risk_score",
        add_days("received", day + 1).alias("review_date"),
    )


def schedule_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give every flagged claim a case number and a day for its review, the riskiest first, and write this as a table."""
    out = run_dir(spark, "review_schedule") + "/table"
    with temporary_stages(spark):
        queue = materialize(review_queue_frame(load_scored_claims(spark, tables_dir)), "review_queue")
        write_table(review_schedule_frame(queue, read_claims(spark, tables_dir)), out)
    return spark.read.parquet(out)


SCHEDULE_REVIEWS_SQL = with_scored(
    f""", queue AS (
    SELECT *, row_number() OVER (ORDER BY risk_score DESC, claim_id) AS place, count(*) OVER () AS cases
    FROM scored_claims WHERE high_risk = 1
)
SELECT printf('CASE%09d', place) AS case_id, claim_id, provider_id, risk_score,
       (SELECT CAST(max(received_at) AS DATE) FROM claims) + CAST((place - 1) * {REVIEW_DAYS} // cases + 1 AS INTEGER) AS review_date
FROM queue"""
)
