"""The stage jobs: preprocess, inference, both in a row, and incremental runs.

Each job has a folder-to-folder form (also a command line) and a table form
that runs the same operators over a stored listing of raw files or a table of
stage-1 lines, writing into a fresh folder under the shared checkpoint root.

Command lines::

    python -m molarflow.preprocess <raw_folder> <features_folder>
    python -m molarflow.infer <features_folder> <results_folder>
    python -m molarflow.plans.jobs <raw> <features> <results>   (both stages)
"""

from __future__ import annotations

import sys
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_lines import FEATURE_SCHEMA, RESULT_SCHEMA
from ..operators import records as rec
from ..operators.stages import (filter_success, infer_records,
                                preprocess_counted)
from ..session import fresh_work_dir, refuse_overlap
from ..sources.files import (directory_files, distinct_paths,
                             scan_binary_files, scan_json_records,
                             write_json_overwrite)
from ..sources.snapshots import has_files
from .tables import (FEATURE_LINES, RAW_IMAGES_FOLDER, SCAN_FILES, read_table)

# The previous incremental run's high-water mark.
PREVIOUS_MARK = datetime(2026, 1, 1, tzinfo=timezone.utc)


# ---------------------------------------------------------------- folders

def preprocess_folder(spark: SparkSession, raw: str, features: str) -> None:
    """Stage 1 over a folder: binary scan (not recursive), one record per
    file, JSON Lines replacing ``features``.

    Every file is opened and its bytes are counted where they are read.  A file
    that cannot be read is missing there, but not in the listing, and so gets a
    FAILED record.
    """
    refuse_overlap(features=features, raw=raw)
    listed = scan_binary_files(spark, raw).select("path")
    read = scan_binary_files(spark, raw, skip_unreadable=True).select(
        "path", F.octet_length("content").alias("n_bytes"))
    files = listed.join(read, "path", "left").withColumn("readable", F.isnotnull("n_bytes"))
    write_json_overwrite(preprocess_counted(files), features)


def inference_folder(spark: SparkSession, features: str, results: str,
                     model=None) -> None:
    """Stage 2 over a folder of stage-1 JSON Lines with the declared schema;
    only SUCCESS records are inferred, with ``model`` (a function of the
    feature text) when given; JSON Lines replace ``results``."""
    refuse_overlap(results=results, features=features)
    records = scan_json_records(spark, features, FEATURE_SCHEMA)
    write_json_overwrite(infer_records(filter_success(records), model), results)


def run_both(spark: SparkSession, raw: str, features: str, results: str,
             model=None) -> None:
    """Stage 1 then stage 2; stage 2 starts after stage 1's write finished."""
    refuse_overlap(raw=raw, features=features, results=results)
    preprocess_folder(spark, raw, features)
    inference_folder(spark, features, results, model)


# ---------------------------------------------------------------- tables

def raw_files(spark: SparkSession, tables_dir: str,
              folder: str = RAW_IMAGES_FOLDER) -> DataFrame:
    """Raw image files a binary scan of ``folder`` reads, one row per path,
    with the byte count computed where the bytes are read."""
    listing = read_table(spark, tables_dir, SCAN_FILES)
    picked = directory_files(listing, folder)
    return distinct_paths(picked, "modification_time",
                          F.col("content").isNotNull().alias("readable"),
                          F.octet_length("content").alias("n_bytes"))


def preprocess_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1 over the stored raw image files, written as JSON Lines to a
    fresh features folder and read back with the declared schema."""
    out = fresh_work_dir(spark, "features")
    refuse_overlap(features=out, raw=tables_dir)
    write_json_overwrite(preprocess_counted(raw_files(spark, tables_dir)),
                         out)
    return scan_json_records(spark, out, FEATURE_SCHEMA)


def stage_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stage-1 lines with their parsed records and verdicts."""
    lines = read_table(spark, tables_dir, FEATURE_LINES)
    return rec.parse_lines(rec.distinct_lines(lines))


def inference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 2 over every stored stage-1 line: SUCCESS records get the
    inference text; results are written as JSON Lines and read back."""
    parsed = stage_lines(spark, tables_dir)
    kept = filter_success(parsed)
    results = infer_records(kept, keep=("run_id", "file_name", "line_no",
                                        "file_path"))
    out = fresh_work_dir(spark, "results")
    write_json_overwrite(results, out)
    return spark.read.schema(
        "run_id bigint, file_name string, line_no bigint, file_path string, "
        "inference_result string, status string, error_message string"
    ).json(out)


def preprocess_then_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both stages: all feature records (FAILED included) to a features
    folder, then stage 2 reads that folder and writes a results folder."""
    work = fresh_work_dir(spark, "pipeline")
    features, results = f"{work}/features", f"{work}/results"
    refuse_overlap(raw=tables_dir, features=features, results=results)
    write_json_overwrite(preprocess_counted(raw_files(spark, tables_dir)),
                         features)
    records = scan_json_records(spark, features, FEATURE_SCHEMA)
    write_json_overwrite(infer_records(filter_success(records)), results)
    return scan_json_records(spark, results, RESULT_SCHEMA)


def incremental_preprocess_run(raw: DataFrame, store: str, mark_path: str,
                               since: datetime) -> None:
    """Stage 1 over raw files modified after ``since``; adds the records to
    ``store`` (older records are untouched) and writes the new mark, the
    greatest modification time processed, to ``mark_path`` (nothing when no
    file is new, so the old mark stays in force).

    The records lie in a folder named after ``since``.  A run that stopped before
    it wrote the mark starts from the same one again, and replaces them.
    """
    new = raw.where(F.col("modification_time") > F.lit(since))
    # Microseconds as a number: JSON timestamps end at milliseconds.
    mark = new.agg(F.max(F.unix_micros("modification_time")).alias("mark_us"),
                   F.unix_micros(F.lit(since)).alias("since_us")).first()
    if mark.mark_us is None:
        return
    write_json_overwrite(preprocess_counted(new.where(
        F.unix_micros("modification_time") <= mark.mark_us)), f"{store.rstrip('/')}/since={mark.since_us}")
    write_json_overwrite(raw.sparkSession.createDataFrame([(mark.mark_us,)], "mark_us long"), mark_path)


def read_mark(spark: SparkSession, mark_path: str, default: datetime):
    """The high-water mark written by the previous incremental run, or
    ``default`` when there is none yet."""
    if not has_files(spark, mark_path):
        return default
    row = spark.read.schema("mark_us long").json(mark_path).first()
    if row is None or row["mark_us"] is None:
        return default
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(
        microseconds=row["mark_us"])


def incremental_preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental stage 1 after the previous run's mark; returns the new
    records as appended to a fresh feature store."""
    work = fresh_work_dir(spark, "incremental")
    store = f"{work}/features"
    incremental_preprocess_run(raw_files(spark, tables_dir), store,
                               f"{work}/mark", PREVIOUS_MARK)
    if not has_files(spark, store):
        return spark.createDataFrame([], FEATURE_SCHEMA)
    return scan_json_records(spark, store, FEATURE_SCHEMA)


def main(argv: list[str]) -> int:
    """Both stages: ``<raw> <features> <results>``."""
    if len(argv) != 3:
        print("usage: python -m molarflow.plans.jobs <raw_path> "
              "<features_path> <results_path>", file=sys.stderr)
        return 1
    from ..session import build_session
    spark = build_session(app_name="molarflow-stages")
    try:
        run_both(spark, *argv)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
