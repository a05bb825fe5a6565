"""Keyed tables kept as numbered Parquet snapshots in a folder.

An upsert reads the newest snapshot, merges the new rows into it and writes
the result as the next snapshot; the snapshot it read is never overwritten,
so a failed upsert leaves the table as it was and readers always see a whole
snapshot.  Merges are deterministic, so running the same upsert again gives
the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .files import replace_folder


def _snapshots(spark: SparkSession, folder: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("snapshot=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def has_files(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def read_latest(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete snapshot, or None for an empty table."""
    found = _snapshots(spark, folder)
    if not found:
        return None
    return spark.read.parquet(f"{folder.rstrip('/')}/snapshot={found[-1]}")


def upsert(spark: SparkSession, folder: str, updates: DataFrame,
           merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``updates`` into the table at ``folder``; returns the new
    snapshot as read back from storage."""
    found = _snapshots(spark, folder)
    current = read_latest(spark, folder)
    base = updates.limit(0) if current is None else current
    merged = merge(base, updates)
    target = f"{folder.rstrip('/')}/snapshot={(found[-1] + 1) if found else 0}"
    # The next snapshot number is never a complete snapshot; a folder there
    # can only be the remains of an upsert that failed, so it is replaced.
    replace_folder(merged, target)
    return spark.read.parquet(target)


def append_run(df: DataFrame, folder: str, run_id: int) -> None:
    """Append rows to a log folder under ``run_id={run_id}``; re-running the
    same run replaces only its own rows.  Read the folder back with
    ``spark.read.parquet(folder)``: ``run_id`` comes from the folder names."""
    replace_folder(df, f"{folder.rstrip('/')}/run_id={run_id}")
