"""Structured Streaming jobs over the claims feed.

Every job reads its table as a file stream with a declared schema and has a
checkpoint folder, so a restarted query resumes at the first unfinished batch.

Spark's state store holds what must be known of earlier deliveries:

* current claims and latest scores are a streaming aggregation that keeps the
  greatest delivery per key. Each batch writes the keys it touched, and a reader
  takes the latest row of each key;
* duplicate alerts keep the earliest qualifying delivery per claim and write it
  when it is new;
* counts per month or provider keep the deliveries of each claim with the time of
  the batch that brought them. A batch thus knows the version of a claim before and
  after itself, and writes -1 for the month the claim leaves and +1 for the one it
  joins;
* repeat-claim alerts know in the same way which (patient, drug) pairs a batch
  touches, and are recomputed for these pairs; a pair's alerts are those of the last
  batch that touched it.

Deliveries may come in any order, late and repeatedly. Claim-file intake stores each
batch's valid and rejected lines; the accepted claim per id (smallest file, then
line) is resolved on read.

The ``stream_*`` functions run a job over a folder of tables until the data
available at start is processed (``availableNow``) and return its result
table; ``start_*`` functions return the running query for continuous use.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions import month_key
from riskloom.operators import intake
from riskloom.operators.current import current_claims, latest_model_scores, latest_per_key
from riskloom.operators.labels import days_since_previous
from riskloom.operators.model import feature_matrix, predict
from riskloom.operators.scoring import clean_amounts, duplicate_flag
from riskloom.operators.stats import claim_weighted_zscore, entity_volume, group_mean_std
from riskloom.session import run_dir
from riskloom.sources.files import materialize
from riskloom.sources.tables import CLAIMS_SCHEMA, MODEL_SCORES_SCHEMA
from riskloom.streaming.batches import read_batches, write_batch
from riskloom.streaming.sources import claim_files_stream, claims_stream, model_scores_stream

BatchHandler = Callable[[DataFrame, int], None]


def run_stream(stream: DataFrame, handler: BatchHandler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` over what each batch of ``stream`` adds or changes, with checkpointed progress."""
    writer = stream.writeStream.foreachBatch(handler).outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()


def append_to(table: str) -> BatchHandler:
    """Writes each batch's rows to ``table``."""
    return lambda batch, batch_id: write_batch(batch, table, batch_id)


# ---------------------------------------------------------------- latest row per key


def greatest_rows(stream: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key the row of ``stream`` so far that is greatest by ``order``."""
    return (
        stream.groupBy(*[F.col(k).alias(f"_{k}") for k in keys])
        .agg(F.max_by(F.struct(*stream.columns), F.struct(*order)).alias("row"))
        .select("row.*")
    )


def start_upsert_claims(spark: SparkSession, folder: str, out: str, **kw) -> StreamingQuery:
    rows = greatest_rows(claims_stream(spark, folder, kw.get("max_files")), ["claim_id"], ["received_at"])
    return run_stream(rows, append_to(f"{out}/table"), f"{out}/checkpoint", kw.get("available_now", True))


def read_current_claims(spark: SparkSession, out: str) -> DataFrame:
    """The latest delivery of each claim so far."""
    return current_claims(read_batches(spark, f"{out}/table", CLAIMS_SCHEMA).drop("batch"))


def stream_upsert_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the current claims table up to date as deliveries stream in; latest delivery wins."""
    out = run_dir(spark, "stream_current_claims")
    _finish(start_upsert_claims(spark, tables_dir, out))
    return read_current_claims(spark, out)


def start_latest_model_scores(spark: SparkSession, folder: str, out: str, **kw) -> StreamingQuery:
    scores = model_scores_stream(spark, folder, kw.get("max_files"))
    rows = greatest_rows(scores, ["claim_id", "model_version"], ["scored_at", "score_id"])
    return run_stream(rows, append_to(f"{out}/table"), f"{out}/checkpoint", kw.get("available_now", True))


def stream_latest_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the latest production score per claim and model version as scoring events stream in."""
    out = run_dir(spark, "stream_latest_scores")
    _finish(start_latest_model_scores(spark, tables_dir, out))
    latest = latest_model_scores(read_batches(spark, f"{out}/table", MODEL_SCORES_SCHEMA))
    return latest.select("claim_id", "model_version", "score_id", "scored_at", "fraud_probability", "predicted_fraud")


# The latest score per (claim, model version) in DuckDB, over the view model_scores.
LATEST_MODEL_SCORES_SQL = """SELECT claim_id, model_version, score_id, scored_at, fraud_probability, predicted_fraud
FROM (SELECT *, row_number() OVER (PARTITION BY claim_id, model_version ORDER BY scored_at DESC, score_id DESC) AS rn
      FROM model_scores)
WHERE rn = 1"""


# ---------------------------------------------------------------- counts


def changed_claims(claims: DataFrame, **columns: Column) -> DataFrame:
    """Claims whose latest delivery changed: claim_id with ``columns`` before (``old``, null if new) and now (``new``).

    Within a batch ``current_timestamp`` is one fixed time, which Spark keeps with the batch's progress, so it tells a
    batch's own deliveries from earlier ones, also when the batch is repeated.
    """
    arrived = F.current_timestamp()
    version = F.struct("received_at", F.struct(*[c.alias(n) for n, c in columns.items()]).alias("row"), arrived.alias("arrived"))
    versions = claims.select("claim_id", version.alias("version")).groupBy("claim_id").agg(F.collect_set("version").alias("versions"))
    earlier = F.filter("versions", lambda v: v["arrived"] < arrived)
    return versions.select(
        "claim_id", F.array_max(earlier)["row"].alias("old"), F.array_max("versions")["row"].alias("new"),
        F.array_max("versions")["received_at"].alias("received_at"),
    ).filter(~F.col("old").eqNullSafe(F.col("new")))


CHANGE_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("change", T.LongType())])


def _start_counts(spark: SparkSession, folder: str, out: str, key: Column, **kw) -> StreamingQuery:
    """Write what each batch changes in the number of current claims per ``key``; null keys are not counted."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        moves = batch.select(F.inline(F.array(F.struct("new.key", F.lit(1).alias("by")), F.struct("old.key", F.lit(-1).alias("by")))))
        changes = moves.filter(F.col("key").isNotNull()).groupBy("key").agg(F.sum("by").alias("change"))
        write_batch(changes.filter(F.col("change") != 0), f"{out}/changes", batch_id)

    claims = claims_stream(spark, folder, kw.get("max_files"))
    return run_stream(changed_claims(claims, key=key), handle, f"{out}/checkpoint", kw.get("available_now", True))


def read_counts(spark: SparkSession, out: str) -> DataFrame:
    """Key and count so far; keys whose count fell to 0 are dropped."""
    changes = read_batches(spark, f"{out}/changes", CHANGE_SCHEMA)
    return changes.groupBy("key").agg(F.sum("change").alias("n")).filter(F.col("n") > 0)


def start_monthly_claim_counts(spark: SparkSession, folder: str, out: str, **kw) -> StreamingQuery:
    return _start_counts(spark, folder, out, month_key("claim_date"), **kw)


def stream_monthly_claim_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claim counts per month of service, kept up to date as claims (late ones too) stream in."""
    out = run_dir(spark, "stream_monthly_counts")
    _finish(start_monthly_claim_counts(spark, tables_dir, out))
    return read_counts(spark, out).select(
        F.col("key").alias("month"), F.col("n").cast("long").alias("claim_count")
    ).orderBy("month")


def start_provider_volume(spark: SparkSession, folder: str, out: str, **kw) -> StreamingQuery:
    return _start_counts(spark, folder, out, F.col("provider_id"), **kw)


def stream_provider_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider's number of current claims, kept up to date as claims stream in."""
    out = run_dir(spark, "stream_provider_volume")
    _finish(start_provider_volume(spark, tables_dir, out))
    return read_counts(spark, out).select(
        F.col("key").alias("provider_id"), F.col("n").cast("long").alias("provider_volume")
    )


# ---------------------------------------------------------------- alerts


ALERT_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("provider_id", T.StringType()),
        T.StructField("submission_count", T.IntegerType()),
        T.StructField("claim_amount", T.DoubleType()),
        T.StructField("alert_at", T.TimestampType()),
    ]
)


def start_duplicate_submission_alerts(spark: SparkSession, folder: str, out: str, **kw) -> StreamingQuery:
    resubmitted = claims_stream(spark, folder, kw.get("max_files")).filter(F.col("submission_count") > 1)
    alert = F.struct(*[c for c in ALERT_SCHEMA.fieldNames() if c != "alert_at"], F.col("received_at").alias("alert_at"))
    first = (
        resubmitted.withColumn("arrived", F.current_timestamp())
        .groupBy(F.col("claim_id").alias("_claim_id"))
        # Of repeated deliveries the one that came first counts, so they raise no second alert.
        .agg(F.min_by(F.struct(alert.alias("alert"), "arrived"), F.struct("received_at", "arrived")).alias("first"))
    )
    new = first.filter(F.col("first.arrived") == F.current_timestamp()).select("first.alert.*")
    return run_stream(new, append_to(f"{out}/alerts"), f"{out}/checkpoint", kw.get("available_now", True))


def read_duplicate_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts so far, one per claim; an earlier delivery that came late takes the place of the first alert."""
    alerts = read_batches(spark, f"{out}/alerts", ALERT_SCHEMA).drop("batch")
    return latest_per_key(alerts, "claim_id", ("alert_at",), greatest=False)


def stream_duplicate_submission_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per claim delivered with a submission count above one, from the earliest such delivery."""
    out = run_dir(spark, "stream_duplicate_alerts")
    _finish(start_duplicate_submission_alerts(spark, tables_dir, out))
    return read_duplicate_alerts(spark, out)


REPEAT_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("drug_code", T.StringType()),
        T.StructField("claim_date", T.DateType()),
        T.StructField("previous_date", T.DateType()),
        T.StructField("gap_days", T.IntegerType()),
    ]
)
PAIR = ["patient_id", "drug_code"]
HISTORY_SCHEMA = T.StructType([*REPEAT_SCHEMA.fields[:4], T.StructField("received_at", T.TimestampType())])


def start_repeat_claim_alerts(spark: SparkSession, folder: str, out: str, days: int = 7, **kw) -> StreamingQuery:
    """Keep repeat-claim alerts current: recompute the (patient, drug) pairs each batch touches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.persist()
        try:
            write_batch(changed.select("claim_id", "new.*", "received_at"), f"{out}/claims", batch_id)
            pairs = changed.select("new.*").union(changed.select("old.*")).select(*PAIR).dropna().distinct()
            write_batch(pairs, f"{out}/pairs", batch_id)
        finally:
            changed.unpersist()
        pairs = read_batches(spark, f"{out}/pairs", T.StructType(REPEAT_SCHEMA.fields[1:3])).filter(F.col("batch") == batch_id).drop("batch")
        history = read_batches(spark, f"{out}/claims", HISTORY_SCHEMA).drop("batch")
        # A claim that once was in a touched pair counts where its latest version is.
        once_there = history.join(pairs, PAIR, "left_semi").select("claim_id").distinct()
        claims = current_claims(history.join(once_there, "claim_id", "left_semi")).join(pairs, PAIR, "left_semi")
        repeats = days_since_previous(claims.drop("received_at")).filter(F.col("gap_days").between(0, days))
        write_batch(repeats.select(*REPEAT_SCHEMA.fieldNames()), f"{out}/alerts", batch_id)

    claims = claims_stream(spark, folder, kw.get("max_files"))
    changed = changed_claims(claims, **{c: F.col(c) for c in (*PAIR, "claim_date")})
    return run_stream(changed, handle, f"{out}/checkpoint", kw.get("available_now", True))


def read_repeat_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Alerts of each pair from the last batch that touched it."""
    pairs = read_batches(spark, f"{out}/pairs", T.StructType(REPEAT_SCHEMA.fields[1:3]))
    last = pairs.groupBy(*PAIR).agg(F.max("batch").alias("batch"))
    return read_batches(spark, f"{out}/alerts", REPEAT_SCHEMA).join(last, [*PAIR, "batch"]).select(*REPEAT_SCHEMA.fieldNames())


def stream_repeat_claim_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Claims made 0 to 7 days after the previous claim of the same patient and drug, kept current."""
    out = run_dir(spark, "stream_repeat_alerts")
    _finish(start_repeat_claim_alerts(spark, tables_dir, out))
    return read_repeat_alerts(spark, out)


# ---------------------------------------------------------------- claim-file intake


ACCEPTED_SCHEMA = T.StructType(
    [*[f for f in CLAIMS_SCHEMA.fields if f.name != "received_at"],
     T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
)
# Accepted claims as kept between batches: the claim, its source line and the line text.
ACCEPTED_STATE_SCHEMA = T.StructType([*ACCEPTED_SCHEMA.fields, T.StructField("line", T.StringType())])
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType()),
     T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())]
)


def ingest_handler(base: str) -> BatchHandler:
    """Parse each batch of lines and store its valid and rejected lines.

    The accepted claims (smallest file name, then line number, per claim id)
    and the duplicates among valid lines are resolved when the result is read,
    so a line arriving late under a smaller name still wins.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = intake.classify_lines(batch).filter(~F.col("skip")).persist()
        try:
            valid = classified.filter(F.col("reason").isNull()).select(*ACCEPTED_STATE_SCHEMA.fieldNames())
            rejected = classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.fieldNames())
            write_batch(rejected, f"{base}/rejected", batch_id)
            write_batch(valid, f"{base}/valid", batch_id)
        finally:
            classified.unpersist()

    return handle


def start_ingest_claim_files(spark: SparkSession, folder: str, out: str, **kw) -> StreamingQuery:
    return run_stream(claim_files_stream(spark, folder, kw.get("max_files")), ingest_handler(out),
                      f"{out}/checkpoint", kw.get("available_now", True))


def read_ingested(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """(accepted claims, quarantined lines) of a claim-file intake stream."""
    valid = read_batches(spark, f"{out}/valid", ACCEPTED_STATE_SCHEMA)
    ranked = valid.withColumn(
        "_copy", F.row_number().over(Window.partitionBy("claim_id").orderBy("file_name", "line_no"))
    )
    accepted = ranked.filter(F.col("_copy") == 1).select(*intake.ACCEPTED_COLUMNS)
    duplicates = ranked.filter(F.col("_copy") > 1).select(
        "file_name", "line_no", "line", F.lit("duplicate_claim_id").alias("reason")
    )
    rejected = read_batches(spark, f"{out}/rejected", QUARANTINE_SCHEMA).drop("batch")
    return accepted, rejected.unionByName(duplicates)


def stream_ingest_claim_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse claim CSV lines as they arrive into typed claims, quarantining bad lines; restartable."""
    out = run_dir(spark, "stream_ingest")
    _finish(start_ingest_claim_files(spark, tables_dir, out))
    return read_ingested(spark, out)[0]


# ---------------------------------------------------------------- scoring with a saved model


PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("claim_id", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("fraud_probability", T.DoubleType()),
        T.StructField("predicted_fraud", T.IntegerType()),
    ]
)


def scoring_handler(base: str, model_path: str, category_stats: DataFrame, volumes: DataFrame) -> BatchHandler:
    """Score each batch's claims with a saved model against fixed category and provider statistics."""
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(model_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = current_claims(batch.select(*CLAIMS_SCHEMA.fieldNames()))
        df = duplicate_flag(clean_amounts(rows))
        df = df.join(category_stats, "provider_category", "left")
        df = df.withColumn(
            "amount_zscore",
            (F.col("claim_amount") - F.col("cat_mean"))
            / F.when(F.col("cat_std") == 0, F.lit(1.0)).otherwise(F.col("cat_std")),
        ).withColumn("high_amount_flag", (F.col("claim_amount") > F.lit(2.5) * F.col("cat_mean")).cast("int"))
        df = df.join(volumes, "provider_id", "left")
        features = feature_matrix(df.withColumn("is_fraud_ground_truth", F.lit(0)), labelled_only=False)
        scored = predict(model, features.join(rows.select("claim_id", "received_at"), "claim_id"),
                         keep=("claim_id", "received_at"))
        write_batch(scored, base, batch_id)

    return handle


def stream_score_claims_with_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score claims as they arrive with the saved classifier: fraud probability and class per claim.

    The newest saved classifier is used, trained first only if there is none; the category statistics
    and provider volumes the features need come from the current claims table.
    """
    from riskloom.plans.inputs import load_clean_current_claims
    from riskloom.plans.model import saved_classifier

    folder = saved_classifier(spark, tables_dir)
    current = load_clean_current_claims(spark, tables_dir)
    # Stored once beside the model; every batch would otherwise read all claims again.
    stats = materialize(
        group_mean_std(current, "claim_amount", "provider_category").select("provider_category", "cat_mean", "cat_std"),
        "category_stats",
    )
    volumes = materialize(claim_weighted_zscore(entity_volume(current, "provider_id")), "entity_volumes")
    out = run_dir(spark, "stream_scores")
    handler = scoring_handler(f"{out}/predictions", f"{folder}/model", stats, volumes)
    _finish(run_stream(claims_stream(spark, tables_dir), handler, f"{out}/checkpoint"))
    predictions = read_batches(spark, f"{out}/predictions", PREDICTION_SCHEMA)
    return latest_per_key(predictions, "claim_id", ("received_at",)).select(
        "claim_id", "fraud_probability", "predicted_fraud"
    )
