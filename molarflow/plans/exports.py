"""Exports of study files to a folder, one file each.

An export folder holds the new files only.  What could not be decoded, and which
patient has which pseudonym, is written to a report folder beside it.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from ..operators import exports
from ..operators.poses import current_pose
from ..session import fresh_work_dir, refuse_overlap
from ..sources.files import write_binary_files
from .tables import POSE_EVENTS, SCAN_FILES, read_table


def _export(files: DataFrame, path_column: str, folder: str, report: str) -> DataFrame:
    """Write the files that have content; returns them as stored in the report."""
    refuse_overlap(export=folder, report=report)
    spark = files.sparkSession
    files.write.parquet(f"{report}/files")
    stored = spark.read.schema(files.schema).parquet(f"{report}/files")
    good = stored.where("error_message is null")
    write_binary_files(good.select(exports.file_name_in_export(path_column).alias("name"), "content"), folder)
    stored.where("error_message is not null").select("file_path", "error_message").write.json(f"{report}/undecodable")
    return good


def export_aligned_meshes(spark: SparkSession, tables_dir: str, folder: str, report: str) -> DataFrame:
    """Write every jaw scan in its current pose below ``folder``; running again
    replaces the files.  ``report`` must be a new folder."""
    poses = current_pose(read_table(spark, tables_dir, POSE_EVENTS))
    files = exports.posed_mesh_files(read_table(spark, tables_dir, SCAN_FILES), poses)
    return _export(files, "file_path", folder, report)


def aligned_mesh_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported jaw scans with their triangles and new content."""
    work = fresh_work_dir(spark, "aligned-meshes")
    return export_aligned_meshes(spark, tables_dir, f"{work}/export", f"{work}/report").select(
        "file_path", "patient_id", "jaw", "triangles", "content")


def export_deidentified(spark: SparkSession, tables_dir: str, folder: str, report: str,
                        secret: bytes) -> DataFrame:
    """Write all decodable study files under pseudonyms below ``folder``.

    ``report``, a new folder, holds the link between patients and pseudonyms: keep
    it, and the secret, apart from the export.
    """
    files = exports.deidentified_files(read_table(spark, tables_dir, SCAN_FILES), secret)
    return _export(files, "new_path", folder, report)


def deidentified_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported study files with their patients and pseudonyms.

    The secret is the environment variable PSEUDONYM_SECRET; without it each run
    draws its own, and its pseudonyms fit no other run's.
    """
    secret = os.environ.get("PSEUDONYM_SECRET", "").encode() or secrets.token_bytes(32)
    work = fresh_work_dir(spark, "deidentified")
    return export_deidentified(spark, tables_dir, f"{work}/export", f"{work}/report", secret).select(
        "file_path", "patient_id", "pseudonym", "new_path", "content")
