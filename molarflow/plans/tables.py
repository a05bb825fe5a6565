"""Named tables in a folder: ``{tables_dir}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read.
PATIENTS = "patients"
SCAN_FILES = "scan_files"
POSE_EVENTS = "pose_events"
FEATURE_LINES = "feature_lines"
RESULT_RECORDS = "result_records"
OBJECT_INVENTORY = "object_inventory"
REQUIRED_PATHS = "required_paths"
SCAN_LABELS = "scan_labels"

# The storage folder that raw image files land in.
RAW_IMAGES_FOLDER = "s3://dentscan-raw-east/data/raw_images/"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
