"""Queries over stage records: validation, keyed stores, reconciliation,
per-record models and the named text records."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_lines import OK
from ..functions.text import SUCCESS, file_name, file_stem
from ..operators import records as rec
from ..operators.stages import safe_map
from ..session import fresh_work_dir
from ..sources import snapshots
from ..sources.files import (directory_files, drop_path_copies,
                             replace_folder, write_json_overwrite)
from .jobs import raw_files, stage_lines
from .tables import (FEATURE_LINES, RAW_IMAGES_FOLDER, RESULT_RECORDS,
                     SCAN_FILES, read_table)


def feature_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of every distinct stage-1 line; ok records are written to a
    feature folder and all other lines, with their verdict, to a quarantine
    table."""
    folder = fresh_work_dir(spark, "validated")
    validated = route_lines(spark, stage_lines(spark, tables_dir), folder)
    return validated.select(*rec.LINE_KEY, "file_path", "status", "verdict")


def route_lines(spark: SparkSession, parsed: DataFrame, folder: str
                ) -> DataFrame:
    """Write the validated lines once to ``{folder}/validated``, then the ok
    records to ``{folder}/features`` (JSON Lines) and every other line with
    its verdict to ``{folder}/quarantine``; returns the validated table."""
    replace_folder(parsed, f"{folder}/validated")
    validated = spark.read.parquet(f"{folder}/validated")
    write_json_overwrite(
        rec.ok_records(validated).select(
            "file_path", "processed_info", "status", "error_message"),
        f"{folder}/features")
    replace_folder(validated.where(F.col("verdict") != OK)
                   .select(*rec.LINE_KEY, "line", "written_at", "verdict"),
                   f"{folder}/quarantine")
    return validated


FEATURE_STORE_COLUMNS = ("file_path", "processed_info", "status",
                         "error_message", "run_id", "written_at", "file_name",
                         "line_no")


def upsert_feature_store(spark: SparkSession, lines: DataFrame, store: str
                         ) -> DataFrame:
    """Merge every valid record of ``lines`` into the keyed feature store at
    ``store``; the later record per file path wins, so an older record never
    replaces a newer one and a rerun over the same lines changes nothing."""
    parsed = rec.parse_lines(rec.distinct_lines(lines))
    updates = rec.ok_records(parsed).select(*FEATURE_STORE_COLUMNS)
    return snapshots.upsert(spark, store, updates, rec.merge_latest_features)


def features_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature store: latest valid record per file path over all runs,
    upserted into a fresh keyed store and read back from it."""
    lines = read_table(spark, tables_dir, FEATURE_LINES)
    table = upsert_feature_store(spark, lines,
                                 fresh_work_dir(spark, "feature-store"))
    return table.select("file_path", "processed_info", "status",
                        "error_message", "run_id", "written_at")


def current_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature store computed straight from the stored lines."""
    return rec.latest_features(stage_lines(spark, tables_dir))


def upsert_results_store(spark: SparkSession, results: DataFrame, store: str
                         ) -> DataFrame:
    """Merge result rows into the keyed results store at ``store``."""
    def merge(current: DataFrame, new: DataFrame) -> DataFrame:
        return rec.latest_results(current.unionByName(new))
    return snapshots.upsert(spark, store, rec.latest_results(results), merge)


def results_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results store: latest stored inference result per file path,
    upserted into a fresh keyed store and read back from it."""
    return upsert_results_store(spark,
                                read_table(spark, tables_dir, RESULT_RECORDS),
                                fresh_work_dir(spark, "results-store"))


def current_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.latest_results(read_table(spark, tables_dir, RESULT_RECORDS))


def resume_run(spark: SparkSession, features: DataFrame, stored: DataFrame,
               log: str) -> DataFrame:
    """One restart of stage 2: infer the successful features whose current
    result (over ``stored`` plus everything in ``log``) is missing or not
    successful, and append them to ``log`` as a new run.

    A second run right after finds nothing to do; a run that stopped midway
    and is started again appends the same rows as one uninterrupted run.
    """
    cols = ["file_path", "inference_result", "status", "error_message",
            "run_id", "written_at"]
    everything = stored.select(*cols)
    if snapshots.has_files(spark, log):
        # A stopped first write leaves a log without any readable file.
        everything = everything.unionByName(
            spark.read.schema(everything.schema).parquet(log).select(*cols))
    todo = rec.resume_inference(features, rec.latest_results(everything))
    run_id = (everything.agg(F.max("run_id")).first()[0] or 0) + 1
    new = todo.withColumn("written_at", F.current_timestamp())
    snapshots.append_run(new, log, run_id)
    return spark.read.parquet(f"{log.rstrip('/')}/run_id={run_id}")


def inference_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inference for successful features whose current result is missing or
    not successful, appended to the results log as a new run."""
    out = resume_run(spark, current_features(spark, tables_dir),
                     read_table(spark, tables_dir, RESULT_RECORDS),
                     fresh_work_dir(spark, "resumed"))
    return out.select("file_path", "inference_result", "status",
                      "error_message")


def reprocess_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files never processed or last processed with a failure."""
    return rec.reprocess_candidates(raw_files(spark, tables_dir),
                                    current_features(spark, tables_dir))


def stage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature store against results store per file path."""
    return rec.reconcile_stages(current_features(spark, tables_dir),
                                current_results(spark, tables_dir))


def run_status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage-1 run: succeeded, failed and quarantined lines and files."""
    return rec.run_status(stage_lines(spark, tables_dir))


def failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage-1 failures grouped by error message."""
    return rec.failure_reasons(stage_lines(spark, tables_dir))


_DIGITS = re.compile(r"[0-9]+")


def byte_count_grade(processed: str | None) -> str:
    """An example per-record model: grades a feature by its byte count.

    It reads the first run of ASCII digits n and answers 'grade-{n % 5}';
    it raises when there is no feature text, no digits, or n % 13 == 0, so it
    exercises per-row failure capture.
    """
    if processed is None:
        raise ValueError("no feature text")
    m = _DIGITS.search(processed)
    if m is None:
        raise ValueError("feature text holds no digits")
    n = int(m.group(0))
    if n % 13 == 0:
        raise ValueError(f"byte count {n} is a multiple of 13")
    return f"grade-{n % 5}"


def safe_model_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A supplied per-record model over the successful current features;
    a record that makes it raise becomes a FAILED row."""
    features = current_features(spark, tables_dir).where(
        F.col("status") == SUCCESS)
    from ..functions.text import INFERENCE_FAILED
    return safe_map(features, byte_count_grade, inputs=["processed_info"],
                    output="inference_result", failure_value=INFERENCE_FAILED,
                    keep=["file_path"])


def text_features(spark: SparkSession, tables_dir: str,
                  folder: str = RAW_IMAGES_FOLDER) -> DataFrame:
    """Named text feature record of each readable raw file: the upper-cased
    UTF-8 text with its file name; null text for invalid UTF-8."""
    listing = read_table(spark, tables_dir, SCAN_FILES)
    picked = directory_files(listing, folder).where(
        F.col("content").isNotNull())
    text = F.col("content").cast("string")
    files = drop_path_copies(picked).select(
        "path", F.when(F.is_valid_utf8(text), F.upper(text)).alias("upper"))
    name = file_name(F.col("path"))
    return files.select(
        F.col("path").alias("file_path"),
        F.concat(file_stem(F.col("path")), F.lit(".features.txt")).alias("name"),
        F.concat(F.lit("Processed features for "), name, F.lit(": "),
                 F.col("upper")).alias("value"))


def text_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named inference text record wrapping each text feature record."""
    feats = text_features(spark, tables_dir)
    stem = file_stem(F.col("file_path"))
    return feats.select(
        "file_path",
        F.concat(stem, F.lit(".inference.txt")).alias("name"),
        F.concat(F.lit("Inference result for "), stem,
                 F.lit(".features.txt: AI detected something based on "),
                 F.col("value")).alias("value"))


def stage_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scanned raw file: when stage 1 first and last recorded it, how
    long after the file's modification the first record came, and whether
    the file changed after its latest record (stale)."""
    raw = raw_files(spark, tables_dir).select(
        F.col("path").alias("file_path"), "modification_time")
    ok = rec.ok_records(stage_lines(spark, tables_dir)).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("written_at").alias("first_record"),
        F.max("written_at").alias("latest_record"))
    joined = raw.join(ok, "file_path", "left")
    latency = (F.unix_micros("first_record")
               - F.unix_micros("modification_time")) / 1e6
    return joined.select(
        "file_path", "modification_time",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        "first_record", "latest_record",
        latency.cast("double").alias("latency_seconds"),
        F.coalesce(F.col("latest_record") < F.col("modification_time"),
                   F.lit(False)).alias("stale"))


def result_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: stored inference results across runs and status changes."""
    return rec.result_history(read_table(spark, tables_dir, RESULT_RECORDS))


def raw_ingest_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw image files landed per UTC day, their bytes and unreadable ones."""
    from ..operators.catalog import raw_ingest_daily as daily
    return daily(raw_files(spark, tables_dir))


# Reference SQL (DuckDB dialect) stating what the queries above return.

_PARSED_LINES = """
WITH l AS (SELECT DISTINCT ON (run_id, file_name, line_no) * FROM feature_lines),
p AS (
  SELECT *, json_valid(line) AND regexp_matches(line, '^\\s*\\{[\\s\\S]*\\}\\s*$') AS valid
  FROM l),
r AS (
  SELECT run_id, file_name, line_no, written_at, valid,
         CASE WHEN valid THEN json_extract_string(line, '$.file_path') END AS file_path,
         CASE WHEN valid THEN json_extract_string(line, '$.processed_info') END AS processed_info,
         CASE WHEN valid THEN json_extract_string(line, '$.status') END AS status,
         CASE WHEN valid THEN json_extract_string(line, '$.error_message') END AS error_message
  FROM p),
v AS (
  SELECT *, CASE WHEN NOT valid THEN 'malformed'
                 WHEN file_path IS NULL OR file_path = '' THEN 'no_path'
                 WHEN status IS NULL OR status NOT IN ('SUCCESS', 'FAILED') THEN 'bad_status'
                 ELSE 'ok' END AS verdict
  FROM r)
"""

FEATURE_LINE_VALIDATION_SQL = _PARSED_LINES + """
SELECT run_id, file_name, line_no, file_path, status, verdict FROM v
"""

RUN_STATUS_REPORT_SQL = _PARSED_LINES + """
SELECT run_id, count(*) AS lines,
       count(*) FILTER (WHERE verdict = 'ok' AND status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE verdict = 'ok' AND status = 'FAILED') AS failed,
       count(*) FILTER (WHERE verdict <> 'ok') AS quarantined,
       count(DISTINCT file_path) FILTER (WHERE verdict = 'ok') AS files,
       max(written_at) AS last_written
FROM v GROUP BY run_id
"""

FAILURE_REASONS_SQL = _PARSED_LINES + """
SELECT error_message, count(*) AS records, count(DISTINCT file_path) AS files
FROM v WHERE verdict = 'ok' AND status = 'FAILED' GROUP BY error_message
"""

FEATURES_UPSERT_SQL = _PARSED_LINES + """,
k AS (
  SELECT *, row_number() OVER (
    PARTITION BY file_path
    ORDER BY written_at DESC, run_id DESC, file_name DESC, line_no DESC) AS rn
  FROM v WHERE verdict = 'ok')
SELECT file_path, processed_info, status, error_message, run_id, written_at
FROM k WHERE rn = 1
"""

RESULTS_UPSERT_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_records WHERE status IS NOT NULL),
k AS (
  SELECT *, row_number() OVER (
    PARTITION BY file_path
    ORDER BY written_at DESC, run_id DESC, (status = 'SUCCESS') DESC,
             inference_result DESC NULLS LAST, error_message DESC NULLS LAST) AS rn
  FROM r)
SELECT file_path, inference_result, status, error_message, run_id, written_at
FROM k WHERE rn = 1
"""

STAGE_RECONCILIATION_SQL = f"""
WITH f AS ({FEATURES_UPSERT_SQL}), r AS ({RESULTS_UPSERT_SQL})
SELECT coalesce(f.file_path, r.file_path) AS file_path,
       f.status AS feature_status, r.status AS result_status,
       CASE WHEN f.status = 'SUCCESS' AND r.status = 'SUCCESS' THEN 'done'
            WHEN f.status = 'SUCCESS' THEN 'pending'
            WHEN r.status = 'SUCCESS' THEN 'orphan_result'
            ELSE 'failed' END AS state
FROM f FULL OUTER JOIN r ON f.file_path = r.file_path
"""

INFERENCE_RESUME_SQL = f"""
WITH f AS ({FEATURES_UPSERT_SQL}), r AS ({RESULTS_UPSERT_SQL})
SELECT f.file_path,
       'AI 推論結果: 針對 ''' || coalesce(f.processed_info, 'None') || ''' 偵測到特定模式。'
         AS inference_result,
       'SUCCESS' AS status, NULL::VARCHAR AS error_message
FROM f LEFT JOIN r ON f.file_path = r.file_path
WHERE f.status = 'SUCCESS' AND (r.file_path IS NULL OR r.status <> 'SUCCESS')
"""

INFERENCE_JOB_SQL = _PARSED_LINES + """
SELECT run_id, file_name, line_no, file_path,
       'AI 推論結果: 針對 ''' || coalesce(processed_info, 'None') || ''' 偵測到特定模式。'
         AS inference_result,
       'SUCCESS' AS status, NULL::VARCHAR AS error_message
FROM v WHERE status = 'SUCCESS'
"""

_RAW = """
WITH raw AS (
  SELECT DISTINCT path, modification_time, content IS NOT NULL AS readable,
         octet_length(content) AS n
  FROM scan_files
  WHERE starts_with(path, 's3://dentscan-raw-east/data/raw_images/')
    AND position('/' IN substr(path, length('s3://dentscan-raw-east/data/raw_images/') + 1)) = 0
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
    AND length <> 0)
"""

PREPROCESS_JOB_SQL = _RAW + """
SELECT path AS file_path,
       CASE WHEN readable THEN '檔案已處理。內容長度: ' || n || ' 位元組。' ELSE '處理失敗。' END
         AS processed_info,
       CASE WHEN readable THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN readable THEN NULL ELSE 'object of type ''NoneType'' has no len()' END
         AS error_message
FROM raw
"""

INCREMENTAL_PREPROCESS_SQL = f"""
SELECT * FROM ({PREPROCESS_JOB_SQL}) p
WHERE file_path IN (SELECT path FROM scan_files
                    WHERE modification_time > TIMESTAMPTZ '2026-01-01 00:00:00+00')
"""

PREPROCESS_THEN_INFER_SQL = _RAW + """
SELECT path AS file_path,
       'AI 推論結果: 針對 ''檔案已處理。內容長度: ' || n || ' 位元組。'' 偵測到特定模式。'
         AS inference_result,
       'SUCCESS' AS status, NULL::VARCHAR AS error_message
FROM raw WHERE readable
"""

REPROCESS_CANDIDATES_SQL = f"""
WITH f AS ({FEATURES_UPSERT_SQL}),
raw AS (SELECT file_path FROM ({PREPROCESS_JOB_SQL}) x)
SELECT raw.file_path, CASE WHEN f.file_path IS NULL THEN 'missing' ELSE 'failed' END AS reason
FROM raw LEFT JOIN f ON raw.file_path = f.file_path
WHERE f.file_path IS NULL OR f.status = 'FAILED'
"""

STAGE_LATENCY_SQL = _PARSED_LINES + """,
raw AS (
  SELECT DISTINCT path AS file_path, modification_time FROM scan_files
  WHERE starts_with(path, 's3://dentscan-raw-east/data/raw_images/')
    AND position('/' IN substr(path, length('s3://dentscan-raw-east/data/raw_images/') + 1)) = 0
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '.')
    AND NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')
    AND length <> 0),
ok AS (
  SELECT file_path, count(*) AS records, min(written_at) AS first_record,
         max(written_at) AS latest_record
  FROM v WHERE verdict = 'ok' GROUP BY file_path)
SELECT raw.file_path, raw.modification_time, coalesce(records, 0) AS records,
       first_record, latest_record,
       (epoch_us(first_record) - epoch_us(raw.modification_time)) / 1e6 AS latency_seconds,
       coalesce(latest_record < raw.modification_time, false) AS stale
FROM raw LEFT JOIN ok ON raw.file_path = ok.file_path
"""

RESULT_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM result_records WHERE status IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(status) OVER (
      PARTITION BY file_path ORDER BY written_at, run_id, status, inference_result
    ) <> status THEN 1 ELSE 0 END AS flip
  FROM r)
SELECT file_path, count(*) AS results, count(DISTINCT run_id) AS runs,
       min(written_at) AS first_written, max(written_at) AS last_written,
       sum(flip)::BIGINT AS status_changes
FROM f GROUP BY file_path
"""

RAW_INGEST_DAILY_SQL = _RAW + """
SELECT (modification_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS files,
       coalesce(sum(n), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE NOT readable) AS unreadable
FROM raw GROUP BY 1
"""
