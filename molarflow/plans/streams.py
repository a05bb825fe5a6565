"""Stream queries over stored tables.

Each query reads its table as a file stream (micro-batches of landed files,
bounded by their size), runs the streaming job until everything available
has been processed, and returns the table the job maintains.  State,
checkpoints and outputs live in a fresh folder under the shared checkpoint
root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_work_dir
from ..streaming import jobs as st
from .tables import (FEATURE_LINES, POSE_EVENTS, RAW_IMAGES_FOLDER, SCAN_FILES,
                     table_path)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 bytes_per_batch: int = 1 << 30) -> DataFrame:
    """A named table, one file or a folder of them, as a stream."""
    path = table_path(tables_dir, name)
    stream = (spark.readStream.schema(spark.read.parquet(path).schema)
              .option("maxBytesPerTrigger", bytes_per_batch))
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(where).isDirectory():
        return stream.parquet(path)
    # A file stream watches a folder, so a single file is picked from its own.
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_current_pose(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "pose-stream")
    st.run_current_pose(table_stream(spark, tables_dir, POSE_EVENTS),
                        f"{work}/table", f"{work}/checkpoint")
    return st.read_pose_table(spark, f"{work}/table")


def stream_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "count-stream")
    st.run_event_counts(table_stream(spark, tables_dir, POSE_EVENTS),
                        f"{work}/store", f"{work}/checkpoint")
    return st.read_event_counts(spark, f"{work}/store")


def stream_feature_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "feature-stream")
    st.run_feature_upsert(table_stream(spark, tables_dir, FEATURE_LINES),
                          f"{work}/store", f"{work}/checkpoint")
    return st.read_feature_store(spark, f"{work}/store")


def stream_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = fresh_work_dir(spark, "inference-stream")
    st.run_inference(table_stream(spark, tables_dir, FEATURE_LINES),
                     f"{work}/results", f"{work}/checkpoint")
    return st.read_inference_results(spark, f"{work}/results")


def stream_preprocess(spark: SparkSession, tables_dir: str,
                      folder: str = RAW_IMAGES_FOLDER) -> DataFrame:
    work = fresh_work_dir(spark, "preprocess-stream")
    st.run_preprocess(table_stream(spark, tables_dir, SCAN_FILES), folder,
                      f"{work}/features", f"{work}/checkpoint")
    return st.read_features(spark, f"{work}/features")
