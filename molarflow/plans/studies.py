"""Queries over the study roster and its stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import volumes as vol
from ..sources import nifti, stl
from .tables import PATIENTS, SCAN_FILES, read_table


def expected_study_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three study file paths expected for each roster patient."""
    return cat.study_manifest(read_table(spark, tables_dir, PATIENTS))


def missing_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected study files that are not stored."""
    return cat.missing_assets(expected_study_files(spark, tables_dir),
                              read_table(spark, tables_dir, SCAN_FILES))


def study_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which study assets each patient has and whether the study is complete."""
    return cat.study_completeness(expected_study_files(spark, tables_dir),
                                  read_table(spark, tables_dir, SCAN_FILES))


def site_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients, study files and bytes per clinic site."""
    return cat.site_storage(read_table(spark, tables_dir, PATIENTS),
                            read_table(spark, tables_dir, SCAN_FILES))


def largest_study_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each patient's two largest study files."""
    return cat.largest_study_files(read_table(spark, tables_dir, SCAN_FILES))


def study_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the viewer loads per patient: whether the volume file exists,
    its size and intensity range, and the vertex count of each jaw mesh."""
    listing = read_table(spark, tables_dir, SCAN_FILES)
    completeness = cat.study_completeness(
        expected_study_files(spark, tables_dir), listing).select(
        "patient_id", F.col("has_cbct").alias("cbct_found"))
    slices = nifti.decoded_volumes(nifti.volume_slices(listing))
    # Size and intensity range in one aggregation over one decode; a
    # patient with several decoded volumes shows the first by path.
    ranges = vol.intensity_range(slices, keep=("nx", "ny", "nz"))
    volumes = ranges.groupBy("patient_id").agg(
        F.min(F.struct("file_path", "nx", "ny", "nz", "min_value",
                       "max_value")).alias("v")).select(
        "patient_id", *[F.col("v." + c).alias(c) for c in
                        ("nx", "ny", "nz", "min_value", "max_value")])
    meshes = stl.meshes(stl.mesh_elements(listing, wanted=("mesh",))).where(
        F.col("status") == "SUCCESS")
    counts = meshes.groupBy("patient_id").agg(
        F.max(F.when(F.col("jaw") == "lower", F.col("n_vertices")))
        .cast("long").alias("lower_vertices"),
        F.max(F.when(F.col("jaw") == "upper", F.col("n_vertices")))
        .cast("long").alias("upper_vertices"))
    return (completeness.join(volumes, "patient_id", "left")
            .join(counts, "patient_id", "left")
            .select("patient_id", "cbct_found", "nx", "ny", "nz",
                    "min_value", "max_value", "lower_vertices",
                    "upper_vertices"))


# Reference SQL (DuckDB dialect) stating what the queries above return.

EXPECTED_STUDY_FILES_SQL = """
WITH r AS (
  SELECT DISTINCT patient_id,
         CASE WHEN base_uri LIKE '%/' THEN base_uri ELSE base_uri || '/' END
           || patient_id || '/' || patient_id AS b
  FROM patients)
SELECT patient_id, 'cbct' AS asset, b || '_cbct/' || patient_id || '_cbct.nii.gz' AS path FROM r
UNION ALL
SELECT patient_id, 'lower', b || '_ios/' || patient_id || '_LowerJawScan.stl' FROM r
UNION ALL
SELECT patient_id, 'upper', b || '_ios/' || patient_id || '_UpperJawScan.stl' FROM r
"""

MISSING_ASSETS_SQL = f"""
WITH e AS ({EXPECTED_STUDY_FILES_SQL})
SELECT patient_id, asset, path FROM e
WHERE path NOT IN (SELECT path FROM scan_files)
"""

STUDY_COMPLETENESS_SQL = f"""
WITH e AS ({EXPECTED_STUDY_FILES_SQL}),
f AS (
  SELECT patient_id, asset,
         EXISTS (SELECT 1 FROM scan_files s
                 WHERE s.path = e.path
                    OR (e.asset = 'cbct' AND s.path = regexp_replace(e.path, '\\.gz$', ''))) AS hit
  FROM e)
SELECT patient_id,
       bool_or(hit) FILTER (WHERE asset = 'cbct') AS has_cbct,
       bool_or(hit) FILTER (WHERE asset = 'lower') AS has_lower,
       bool_or(hit) FILTER (WHERE asset = 'upper') AS has_upper,
       bool_and(hit) AS complete
FROM f GROUP BY patient_id
"""

SITE_STORAGE_SQL = """
WITH files AS (
  SELECT DISTINCT path, length, regexp_extract(path, '/teeth_data/([^/]+)/', 1) AS pid
  FROM scan_files WHERE regexp_extract(path, '/teeth_data/([^/]+)/', 1) <> ''),
people AS (SELECT DISTINCT patient_id, site FROM patients),
per AS (SELECT pid, count(*) AS files, sum(length) AS bytes FROM files GROUP BY pid)
SELECT site, count(*) AS patients, coalesce(sum(files), 0)::BIGINT AS files,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM people LEFT JOIN per ON per.pid = people.patient_id
GROUP BY site
"""

LARGEST_STUDY_FILES_SQL = """
WITH files AS (
  SELECT DISTINCT path, length, regexp_extract(path, '/teeth_data/([^/]+)/', 1) AS pid
  FROM scan_files WHERE regexp_extract(path, '/teeth_data/([^/]+)/', 1) <> ''),
ranked AS (
  SELECT pid AS patient_id, path, length,
         row_number() OVER (PARTITION BY pid ORDER BY length DESC, path ASC) AS rank
  FROM files)
SELECT patient_id, rank::INTEGER AS rank, path, length FROM ranked WHERE rank <= 2
"""
