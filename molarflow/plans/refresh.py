"""The daily run over both stores: stage 1, then stage 2, restartable.

A store is a folder with three tables kept in parts: ``features`` and
``results``, one record per file path each, and ``runs``.  A run notes its
number and its start before it does anything else.  Every record it makes
carries that number, so a run that is started again after a stop finds what it
has done, does the rest under the same number, and leaves the same stores as an
undisturbed one.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.text import FAILED, SUCCESS
from ..operators import records as rec
from ..operators.stages import infer_records, preprocess_counted
from ..session import fresh_work_dir
from ..sources import parts
from .jobs import raw_files, stage_lines
from .tables import FEATURE_LINES, RESULT_RECORDS, read_table

_STORED = "status string, error_message string, run_id long, written_at timestamp"
FEATURES = f"file_path string, processed_info string, {_STORED}, file_name string, line_no long"
RESULTS = f"file_path string, inference_result string, {_STORED}, is_success boolean"
RUNS = "run_id long, started_at timestamp, finished boolean"

FEATURE_ORDER = ("written_at", "run_id", "file_name", "line_no")
# Equal writes: a success first, then the greatest text.
RESULT_ORDER = ("written_at", "run_id", "is_success", "inference_result")


def _as(rows: DataFrame, schema: str) -> DataFrame:
    """``rows`` with exactly the columns of ``schema``."""
    return rows.select(*[F.col(name).cast(kind) for name, kind in map(str.split, schema.split(", "))])


def merge_features(spark: SparkSession, store: str, records: DataFrame) -> set[int]:
    """Merge stage-1 records into the feature table; the newest per path stays."""
    return parts.merge(spark, f"{store}/features", _as(records, FEATURES), "file_path", FEATURE_ORDER)


def merge_results(spark: SparkSession, store: str, results: DataFrame) -> set[int]:
    """Merge inference results into the result table; those without a status are
    ignored."""
    judged = results.where("status is not null").withColumn("is_success", F.col("status") == SUCCESS)
    return parts.merge(spark, f"{store}/results", _as(judged, RESULTS), "file_path", RESULT_ORDER)


def absorb_stream(spark: SparkSession, store: str, log: str) -> list[str]:
    """Merge the finished batches of a stream's change log into the feature
    table, so that its many small files need not be read any more.

    ``log`` is the records folder of ``streaming.jobs.run_feature_upsert``.
    Returns the batches merged now; those merged before are left out.
    """
    merged = parts.read_table(spark, f"{store}/absorbed", "batch string, log string").where(F.col("log") == log)
    new = sorted(set(parts.complete_folders(spark, log)) - {r.batch for r in merged.collect()})
    if new:
        merge_features(spark, store, spark.read.parquet(*[f"{log}/{b}" for b in new]))
        parts.merge(spark, f"{store}/absorbed", spark.createDataFrame(
            [(f"{b}", log) for b in new], "batch string, log string"), "batch", ["log"], parts=1)
    return new


def begin_run(spark: SparkSession, store: str, now: datetime.datetime | None = None) -> Row:
    """The unfinished run of the store, or a new one that starts ``now``.

    A new run's number is above all that the stores hold, and its start is no
    earlier than any record in them, so what it makes replaces what is there.
    """
    open_run = parts.read_table(spark, f"{store}/runs", RUNS).where("not finished").orderBy("run_id").first()
    if open_run:
        return open_run
    features = parts.read_table(spark, f"{store}/features", FEATURES)
    results = parts.read_table(spark, f"{store}/results", RESULTS)
    runs = parts.read_table(spark, f"{store}/runs", RUNS)
    last = (features.select("run_id", "written_at").union(results.select("run_id", "written_at"))
            .union(runs.select("run_id", "started_at")).agg(F.max("run_id"), F.max("written_at")))
    clock = F.current_timestamp() if now is None else F.lit(now)
    new = last.select((F.coalesce("max(run_id)", F.lit(0)) + 1).alias("run_id"),
                      F.greatest("max(written_at)", clock).alias("started_at"), F.lit(False).alias("finished"))
    parts.merge(spark, f"{store}/runs", new, "run_id", ["finished"], parts=1)
    return begin_run(spark, store)


def stage_one(spark: SparkSession, store: str, raw: DataFrame, run: Row) -> None:
    """New feature records for raw files (path, modification_time, readable,
    n_bytes) that have none, a FAILED one, or one older than the file."""
    old = parts.read_table(spark, f"{store}/features", FEATURES).select(
        F.col("file_path").alias("path"), "status", "written_at", "run_id")
    due = raw.join(old, "path", "left").where(
        F.isnull("written_at") | (F.col("written_at") < F.col("modification_time"))
        | ((F.col("status") == FAILED) & (F.col("run_id") != run.run_id)))
    merge_features(spark, store, _made_by(run, preprocess_counted(due)).withColumns(
        {"file_name": F.lit(None), "line_no": F.lit(None)}))


def stage_two(spark: SparkSession, store: str, run: Row, model=None) -> None:
    """New results for successful features that this run made, or that have no
    result, an unsuccessful one, or one older than the feature."""
    features = parts.read_table(spark, f"{store}/features", FEATURES).where(F.col("status") == SUCCESS)
    old = parts.read_table(spark, f"{store}/results", RESULTS).select(
        "file_path", F.col("is_success").alias("done"), F.col("run_id").alias("by"),
        F.col("written_at").alias("result_at"))
    due = features.join(old, "file_path", "left").where(
        (F.isnull("by") | (F.col("by") != run.run_id)) & (
            F.isnull("by") | ~F.col("done") | (F.col("result_at") < F.col("written_at"))
            | (F.col("run_id") == run.run_id)))
    merge_results(spark, store, _made_by(run, infer_records(due, model)))


def _made_by(run: Row, records: DataFrame) -> DataFrame:
    return records.withColumns({"run_id": F.lit(run.run_id), "written_at": F.lit(run.started_at)})


def refresh(spark: SparkSession, store: str, raw: DataFrame, model=None,
            now: datetime.datetime | None = None) -> int:
    """Bring both stores up to date with the raw files; returns the run's number.

    Stage 2 starts once all new features, FAILED ones included, are stored.  After
    a stop, call it again.
    """
    run = begin_run(spark, store, now)
    stage_one(spark, store, raw, run)
    stage_two(spark, store, run, model)
    parts.merge(spark, f"{store}/runs", spark.createDataFrame(
        [(run.run_id, run.started_at, True)], RUNS), "run_id", ["finished"], parts=1)
    return run.run_id


def store_overview(spark: SparkSession, store: str, run_id: int) -> DataFrame:
    """Both stores side by side, and which records the run made."""
    features = parts.read_table(spark, f"{store}/features", FEATURES).select(
        "file_path", "processed_info", F.col("status").alias("feature_status"), F.col("run_id").alias("f"))
    results = parts.read_table(spark, f"{store}/results", RESULTS).select(
        "file_path", "inference_result", F.col("status").alias("result_status"), F.col("run_id").alias("r"))
    made = lambda by: F.coalesce(F.col(by) == run_id, F.lit(False))
    return features.join(results, "file_path", "full").select(
        "file_path", "processed_info", "feature_status", "inference_result", "result_status",
        made("f").alias("preprocessed"), made("r").alias("inferred"))


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stores, filled from the stored records, after one run over the raw
    files."""
    store = fresh_work_dir(spark, "stores")
    merge_features(spark, store, rec.ok_records(stage_lines(spark, tables_dir)))
    merge_results(spark, store, read_table(spark, tables_dir, RESULT_RECORDS))
    return store_overview(spark, store, refresh(spark, store, raw_files(spark, tables_dir)))


def partitioned_feature_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stage-1 run changed in the feature store, after merging all."""
    store = fresh_work_dir(spark, "stores")
    runs = read_table(spark, tables_dir, FEATURE_LINES).select("run_id")
    records = rec.ok_records(stage_lines(spark, tables_dir)).select("file_path", *FEATURE_ORDER,
                                                                    "processed_info", "status", "error_message")
    before = parts.read_table(spark, f"{store}/features", FEATURES)
    log = parts.merge_log(before, records.unionByName(runs, allowMissingColumns=True), "file_path",
                          FEATURE_ORDER, "run_id")
    log.write.parquet(f"{store}/log")
    merge_features(spark, store, records)
    return spark.read.schema(log.schema).parquet(f"{store}/log")
