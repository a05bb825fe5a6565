"""Structured Streaming versions of the stage jobs and the pose tables.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  Sinks are written per micro-batch with
``foreachBatch``; each batch writes into a folder named after its batch id
and replaces that folder on a replay, so a batch that is re-run after a
failure leaves the same files as a batch that ran once.

Keyed tables are kept as change logs (one folder per batch) and read back
through a "latest per key" view, which keeps each batch's write proportional
to the batch, not to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geometry import POSE_PARAMS, clamp, pose_limit
from ..functions.json_lines import FEATURE_SCHEMA, OK
from ..operators import records as rec
from ..operators.poses import latest_value
from ..operators.stages import (filter_success, infer_records,
                                preprocess_counted)
from ..sources.files import directory_files, replace_folder
from ..sources.snapshots import has_files

JAW_KEY = ("patient_id", "jaw")


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def _run(writer, checkpoint: str, once: bool):
    query = writer.option("checkpointLocation", checkpoint)
    query = (query.trigger(availableNow=True) if once else query).start()
    if once:
        query.awaitTermination()
    return query


# ------------------------------------------------------------ pose table

def pose_updates(events: DataFrame) -> DataFrame:
    """Streaming aggregation: per jaw, the value of the latest event of each
    parameter by (event_time, event_id).  Spark keeps each jaw's running
    ``max_by`` in its state store, so late events and repeats are folded in
    whenever they arrive."""
    return events.groupBy(*JAW_KEY).agg(*[
        latest_value(p).alias(p) for p in POSE_PARAMS])


def run_current_pose(events: DataFrame, table: str, checkpoint: str,
                     once: bool = True):
    """Keep a pose change log at ``table`` up to date from an event stream."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        replace_folder(batch.withColumn("batch_id", F.lit(batch_id)),
                       _batch_folder(table, batch_id))

    writer = pose_updates(events).writeStream.outputMode("update").foreachBatch(
        upsert)
    return _run(writer, checkpoint, once)


def read_pose_table(spark: SparkSession, table: str) -> DataFrame:
    """Current pose per jaw from the change log: the newest batch's row."""
    log = spark.read.parquet(table)
    latest = log.groupBy(*JAW_KEY).agg(
        F.max_by(F.struct(*POSE_PARAMS), F.col("batch_id")).alias("p"))
    return latest.select(*JAW_KEY, *[
        F.coalesce(clamp(F.col("p")[p], pose_limit(p)), F.lit(0.0))
        .alias(p) for p in POSE_PARAMS])


# ------------------------------------------------------- hourly activity

def run_event_counts(events: DataFrame, store: str, checkpoint: str,
                     once: bool = True, span_days: int = 30):
    """Maintain hourly counts of distinct events and patients.

    Each batch adds its (hour, event_id, patient_id) rows to an event store
    partitioned by spans of ``span_days`` UTC days, then recounts only the
    hours it touched, reading only their spans.  Counting distinct ids makes
    a repeated or replayed row harmless, and late rows land in their own hour
    whenever they arrive.
    """
    events_path = f"{store.rstrip('/')}/events"
    counts_path = f"{store.rstrip('/')}/counts"
    hour_us = 3_600_000_000

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = F.floor(F.unix_micros("event_time") / F.lit(hour_us))
        rows = (batch.select(hour.alias("hour"), "event_id", "patient_id")
                .distinct()
                .withColumn("span", F.floor(F.col("hour") / (24 * span_days))))
        rows = rows.persist()
        lo, hi = rows.agg(F.min("hour"), F.max("hour")).first()
        if lo is None:
            rows.unpersist()
            return
        (rows.sortWithinPartitions("hour").write.mode("append")
         .partitionBy("span").parquet(events_path))
        touched = rows.select("span", "hour").distinct()
        # Literal bounds prune spans (partitions) and row groups (hour is
        # sorted within files); the semi-join then keeps exactly the
        # touched hours.
        stored = spark.read.parquet(events_path).where(
            F.col("span").between(lo // (24 * span_days), hi // (24 * span_days))
            & F.col("hour").between(lo, hi))
        counts = (stored.join(touched, ["span", "hour"], "left_semi")
                  .groupBy("hour").agg(
                      F.count_distinct("event_id").alias("events"),
                      F.count_distinct("patient_id").alias("patients"))
                  .withColumn("batch_id", F.lit(batch_id)))
        replace_folder(counts, _batch_folder(counts_path, batch_id))
        rows.unpersist()

    writer = events.writeStream.foreachBatch(upsert)
    return _run(writer, checkpoint, once)


def read_event_counts(spark: SparkSession, store: str) -> DataFrame:
    """Events and patients by hour; no rows before the first event."""
    path = f"{store.rstrip('/')}/counts"
    log = (spark.read.parquet(path) if has_files(spark, path) else
           spark.createDataFrame([], "hour long, events long, patients long, batch_id long"))
    latest = log.groupBy("hour").agg(
        F.max_by(F.struct("events", "patients"), F.col("batch_id")).alias("c"))
    start = F.timestamp_micros(F.col("hour") * F.lit(3_600_000_000))
    return latest.select(start.alias("window_start"),
                         F.col("c.events").alias("events"),
                         F.col("c.patients").alias("patients"))


# -------------------------------------------------------- feature store

def run_feature_upsert(lines: DataFrame, store: str, checkpoint: str,
                       once: bool = True):
    """Validate stage-1 lines as they arrive: ok records go to the feature
    change log, all others to quarantine with their verdict.  A line that comes
    again, in the same batch or later, counts once."""
    records_path = f"{store.rstrip('/')}/records"
    quarantine_path = f"{store.rstrip('/')}/quarantine"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        parsed = rec.parse_lines(batch).persist()
        replace_folder(
            rec.ok_records(parsed).select(
                "file_path", "processed_info", "status", "error_message",
                "run_id", "written_at", "file_name", "line_no"),
            _batch_folder(records_path, batch_id))
        replace_folder(
            parsed.where(F.col("verdict") != OK)
            .select(*rec.LINE_KEY, "line", "written_at", "verdict"),
            _batch_folder(quarantine_path, batch_id))
        parsed.unpersist()

    distinct = lines.dropDuplicates(list(rec.LINE_KEY))
    writer = distinct.writeStream.foreachBatch(upsert)
    return _run(writer, checkpoint, once)


def read_feature_store(spark: SparkSession, store: str) -> DataFrame:
    """The keyed feature table: the latest record per file path."""
    log = spark.read.parquet(f"{store.rstrip('/')}/records")
    order = F.struct("written_at", "run_id", "file_name", "line_no",
                     "processed_info", "status", "error_message")
    best = log.groupBy("file_path").agg(F.max(order).alias("b"))
    return best.select(
        "file_path", *[F.col("b." + c).alias(c) for c in
                       ("processed_info", "status", "error_message", "run_id",
                        "written_at")])


# ----------------------------------------------------------- stage jobs

def run_inference(lines: DataFrame, results: str, checkpoint: str,
                  once: bool = True):
    """Infer each successful stage-1 line once as it arrives; results are
    appended as JSON Lines, one folder per batch."""
    distinct = lines.dropDuplicates(list(rec.LINE_KEY))

    def append(batch: DataFrame, batch_id: int) -> None:
        kept = filter_success(rec.parse_lines(batch))
        out = infer_records(kept, keep=("run_id", "file_name", "line_no",
                                        "file_path"))
        replace_folder(out, _batch_folder(results, batch_id), "json")

    writer = distinct.writeStream.foreachBatch(append)
    return _run(writer, checkpoint, once)


INFERENCE_COLUMNS = ("run_id", "file_name", "line_no", "file_path",
                     "inference_result", "status", "error_message")


def read_inference_results(spark: SparkSession, results: str) -> DataFrame:
    return spark.read.schema(
        "run_id bigint, file_name string, line_no bigint, file_path string, "
        "inference_result string, status string, error_message string"
    ).json(results).select(*INFERENCE_COLUMNS)


def run_preprocess(listing: DataFrame, folder: str, features: str,
                   checkpoint: str, once: bool = True):
    """Stage 1 on files as they land in ``folder``: each newly listed path is
    processed once and its record appended to ``features`` as JSON Lines."""
    picked = directory_files(listing, folder).select(
        "path", F.col("content").isNotNull().alias("readable"),
        F.octet_length("content").alias("n_bytes")).dropDuplicates(["path"])

    def append(batch: DataFrame, batch_id: int) -> None:
        replace_folder(preprocess_counted(batch),
                       _batch_folder(features, batch_id), "json")

    writer = picked.writeStream.foreachBatch(append)
    return _run(writer, checkpoint, once)


def read_features(spark: SparkSession, features: str) -> DataFrame:
    return spark.read.schema(FEATURE_SCHEMA).json(features).select(
        *FEATURE_SCHEMA.fieldNames())

