"""Stage record operators: validation, keyed stores and reconciliation.

Stage-1 output lines are validated strictly and sorted into ok records and
quarantine verdicts.  Keyed stores keep the latest record per file path; the
"latest" choice is a ``max`` over an ordering struct, which Spark aggregates
partially before the shuffle, so a file path with very many records does not
make one task hold them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_lines import OK, parse_record, verdict
from ..functions.text import FAILED, SUCCESS
from .stages import infer_records

LINE_KEY = ("run_id", "file_name", "line_no")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (run_id, file_name, line_no); rows sharing it are copies."""
    return lines.dropDuplicates(list(LINE_KEY))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with their parsed record fields and verdict."""
    parsed = parse_record(F.col("line")).alias("r")
    return lines.select("*", parsed).select(
        *[c for c in lines.columns if c != "line"], "line",
        F.col("r.file_path").alias("file_path"),
        F.col("r.processed_info").alias("processed_info"),
        F.col("r.status").alias("status"),
        F.col("r.error_message").alias("error_message"),
        verdict(F.col("r")).alias("verdict"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Verdict of each distinct line: malformed, no_path, bad_status or ok."""
    return parse_lines(distinct_lines(lines)).select(
        *LINE_KEY, "file_path", "status", "verdict")


def ok_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("verdict") == OK)


def latest_features(parsed: DataFrame) -> DataFrame:
    """The feature store: the latest ok record per file path.

    Latest means greatest written_at, then run_id, file_name and line_no.
    Running it again over the same lines gives the same table, and an older
    record never replaces a newer one, because the choice depends only on the
    ordering columns.
    """
    order = F.struct("written_at", "run_id", "file_name", "line_no",
                     "processed_info", "status", "error_message")
    best = ok_records(parsed).groupBy("file_path").agg(F.max(order).alias("b"))
    return best.select(
        "file_path", F.col("b.processed_info").alias("processed_info"),
        F.col("b.status").alias("status"),
        F.col("b.error_message").alias("error_message"),
        F.col("b.run_id").alias("run_id"),
        F.col("b.written_at").alias("written_at"))


def merge_latest_features(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert feature store rows: the later record per file path wins.

    Both inputs have the store columns plus the ``file_name`` and ``line_no``
    tie-breakers (null sorts first, so a stored row without them loses a tie).
    """
    cols = ["file_path", "processed_info", "status", "error_message",
            "run_id", "written_at", "file_name", "line_no"]
    both = store.select(*cols).unionByName(updates.select(*cols))
    order = F.struct("written_at", "run_id", "file_name", "line_no",
                     "processed_info", "status", "error_message")
    best = both.groupBy("file_path").agg(F.max(order).alias("b"))
    return best.select("file_path", *[F.col("b." + c).alias(c)
                                      for c in cols[1:]])


def latest_results(results: DataFrame) -> DataFrame:
    """The results store: one current result per file path.

    Rows with null status are ignored.  The latest row wins by written_at,
    then run_id, then SUCCESS before FAILED, then the greatest result text
    (a null text loses).
    """
    order = F.struct("written_at", "run_id",
                     (F.col("status") == SUCCESS).alias("is_success"),
                     "inference_result", "status", "error_message")
    best = (results.where(F.col("status").isNotNull())
            .groupBy("file_path").agg(F.max(order).alias("b")))
    return best.select(
        "file_path", F.col("b.inference_result").alias("inference_result"),
        F.col("b.status").alias("status"),
        F.col("b.error_message").alias("error_message"),
        F.col("b.run_id").alias("run_id"),
        F.col("b.written_at").alias("written_at"))


def resume_inference(features: DataFrame, results: DataFrame) -> DataFrame:
    """Inference records for successful features still lacking a good result.

    ``features`` and ``results`` are current stores (one row per file path).
    """
    done = results.where(F.col("status") == SUCCESS).select("file_path")
    todo = (features.where(F.col("status") == SUCCESS)
            .join(done, "file_path", "left_anti"))
    return infer_records(todo)


def reprocess_candidates(raw_files: DataFrame, features: DataFrame
                         ) -> DataFrame:
    """Raw files never processed ('missing') or last processed with a failure
    ('failed')."""
    current = features.select("file_path", F.col("status").alias("fstatus"))
    paths = raw_files.select(F.col("path").alias("file_path")).distinct()
    joined = paths.join(current, "file_path", "left")
    reason = (F.when(F.col("fstatus").isNull(), F.lit("missing"))
              .when(F.col("fstatus") == FAILED, F.lit("failed")))
    return (joined.select("file_path", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def reconcile_stages(features: DataFrame, results: DataFrame) -> DataFrame:
    """Per file path in either store: done, pending, orphan_result or failed."""
    f = features.select("file_path", F.col("status").alias("feature_status"))
    r = results.select("file_path", F.col("status").alias("result_status"))
    both = f.join(r, "file_path", "full_outer")
    fs, rs = F.col("feature_status"), F.col("result_status")
    f_ok = F.coalesce(fs == SUCCESS, F.lit(False))
    r_ok = F.coalesce(rs == SUCCESS, F.lit(False))
    state = (F.when(f_ok & r_ok, F.lit("done"))
             .when(f_ok, F.lit("pending"))
             .when(r_ok, F.lit("orphan_result"))
             .otherwise(F.lit("failed")))
    return both.select("file_path", "feature_status", "result_status",
                       state.alias("state"))


def run_status(parsed: DataFrame) -> DataFrame:
    """Per stage-1 run: lines, succeeded, failed, quarantined, files covered
    and the last write time."""
    ok = F.col("verdict") == OK
    return parsed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok & (F.col("status") == SUCCESS), 1)).alias("succeeded"),
        F.count(F.when(ok & (F.col("status") == FAILED), 1)).alias("failed"),
        F.count(F.when(~ok, 1)).alias("quarantined"),
        F.count_distinct(F.when(ok, F.col("file_path"))).alias("files"),
        F.max("written_at").alias("last_written"))


def failure_reasons(parsed: DataFrame) -> DataFrame:
    """Ok FAILED records grouped by error message (null is its own group)."""
    failed = ok_records(parsed).where(F.col("status") == FAILED)
    return failed.groupBy("error_message").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("file_path").alias("files"))


def result_history(results: DataFrame) -> DataFrame:
    """Per file path: stored results, runs, first and last write, and how
    often the status changed from one write to the next (null statuses are
    skipped).  The change count is a window over one file's results, which
    are few; exact repeats count once."""
    from pyspark.sql import Window
    rows = results.where(F.col("status").isNotNull()).distinct()
    w = Window.partitionBy("file_path").orderBy("written_at", "run_id",
                                                "status", "inference_result")
    flips = rows.withColumn(
        "flip", (F.lag("status").over(w) != F.col("status")).cast("int"))
    return flips.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("run_id").alias("runs"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
        F.coalesce(F.sum("flip"), F.lit(0)).cast("long").alias("status_changes"))
