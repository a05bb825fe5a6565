"""Queries over storage: URIs, path audits, inventory and file summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..session import fresh_work_dir
from ..sources.files import replace_folder
from .tables import OBJECT_INVENTORY, REQUIRED_PATHS, SCAN_FILES, read_table


def split_object_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket and key of every distinct required URI."""
    return cat.split_uris(read_table(spark, tables_dir, REQUIRED_PATHS))


def path_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OK / WARN / ERROR for each required object or prefix."""
    return cat.audit_paths(read_table(spark, tables_dir, REQUIRED_PATHS),
                           read_table(spark, tables_dir, OBJECT_INVENTORY))


def audit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every required storage path passed."""
    return cat.audit_summary(path_audit(spark, tables_dir))


def preflight(spark: SparkSession, tables_dir: str):
    """(per-job report, failing paths, overall flag) of a preflight check.

    Every failing path is listed, not only the first; the overall flag is
    true only if every job passed, and true when nothing is required.
    """
    return preflight_parts(_required_by_job(spark, tables_dir))


def _required_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.audit_paths(read_table(spark, tables_dir, REQUIRED_PATHS),
                           read_table(spark, tables_dir, OBJECT_INVENTORY),
                           extra_keys=("job_name",))


def preflight_parts(audit: DataFrame):
    """The parts of ``preflight`` from graded paths."""
    per_job = cat.job_preflight(audit)
    failures = audit.where(~F.col("passed"))
    overall = per_job.agg(F.coalesce(F.bool_and("passed"), F.lit(True))
                          .alias("passed"))
    return per_job, failures, overall


def run_preflight(spark: SparkSession, tables_dir: str, report: str) -> bool:
    """Write the preflight check under ``report`` and return its overall flag.

    The folders ``paths`` (every grade), ``jobs``, ``failures`` (every failing
    path) and ``overall`` are JSON Lines; an earlier report is replaced.
    """
    audit = _required_by_job(spark, tables_dir)
    replace_folder(audit, f"{report}/paths", "json")
    graded = spark.read.schema(audit.schema).json(f"{report}/paths")
    for name, part in zip(("jobs", "failures", "overall"),
                          preflight_parts(graded)):
        replace_folder(part, f"{report}/{name}", "json")
    return spark.read.schema("passed boolean").json(
        f"{report}/overall").first()["passed"]


def preflight_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: checks, errors, warnings and whether it may start.  The failing
    paths and the overall flag are written beside it (``run_preflight``)."""
    report = fresh_work_dir(spark, "preflight")
    run_preflight(spark, tables_dir, report)
    return spark.read.schema(
        "job_name string, checks long, errors long, warnings long, "
        "passed boolean").json(f"{report}/jobs")


def preflight_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A graded message for every required path, and the overall result."""
    return cat.preflight_messages(path_audit(spark, tables_dir))


def inventory_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files that the storage inventory does not list."""
    return cat.inventory_gaps(read_table(spark, tables_dir, SCAN_FILES),
                              read_table(spark, tables_dir, OBJECT_INVENTORY))


def storage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects and bytes per bucket and top-level prefix with subtotals."""
    return cat.storage_rollup(read_table(spark, tables_dir, OBJECT_INVENTORY))


def file_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, bytes, null and empty files per file type."""
    return cat.file_type_summary(read_table(spark, tables_dir, SCAN_FILES))


def approx_file_size_quantiles(spark: SparkSession, tables_dir: str
                               ) -> DataFrame:
    """Approximate median and 95th percentile file size per file type."""
    return cat.file_size_quantiles(read_table(spark, tables_dir, SCAN_FILES))


def duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored files whose bytes equal another stored file's."""
    return cat.duplicate_content(read_table(spark, tables_dir, SCAN_FILES))


# Reference SQL (DuckDB dialect) stating what the queries above return.

_URI_RE = "'^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)/*([^?#]*)'"

SPLIT_OBJECT_URI_SQL = f"""
SELECT uri,
       CASE WHEN regexp_matches(uri, {_URI_RE}) THEN regexp_extract(uri, {_URI_RE}, 1) END AS bucket,
       CASE WHEN regexp_matches(uri, {_URI_RE}) THEN regexp_extract(uri, {_URI_RE}, 2) END AS key
FROM (SELECT DISTINCT uri FROM required_paths)
"""

_GRADED = f"""
WITH req AS (
  SELECT DISTINCT uri, is_file{{extra}},
         CASE WHEN regexp_matches(uri, {_URI_RE}) THEN regexp_extract(uri, {_URI_RE}, 1) END AS bucket,
         CASE WHEN regexp_matches(uri, {_URI_RE}) THEN regexp_extract(uri, {_URI_RE}, 2) END AS key
  FROM required_paths),
obj AS (SELECT DISTINCT bucket, key FROM object_inventory),
g AS (
  SELECT req.*,
    CASE WHEN bucket IS NULL THEN 'ERROR'
         WHEN is_file AND EXISTS (SELECT 1 FROM obj o WHERE o.bucket = req.bucket AND o.key = req.key) THEN 'OK'
         WHEN is_file THEN 'ERROR'
         WHEN EXISTS (SELECT 1 FROM obj o WHERE o.bucket = req.bucket AND starts_with(o.key, req.key)) THEN 'OK'
         ELSE 'WARN' END AS level
  FROM req)
"""

PATH_AUDIT_SQL = _GRADED.format(extra="") + """
SELECT uri, is_file, bucket, key, level, level <> 'ERROR' AS passed FROM g
"""

AUDIT_SUMMARY_SQL = _GRADED.format(extra="") + """
SELECT count(*) AS checks, coalesce(bool_and(level <> 'ERROR'), true) AS passed FROM g
"""

PREFLIGHT_AUDIT_JOB_SQL = _GRADED.format(extra=", job_name") + """
SELECT job_name, count(*) AS checks,
       count(*) FILTER (WHERE level = 'ERROR') AS errors,
       count(*) FILTER (WHERE level = 'WARN') AS warnings,
       count(*) FILTER (WHERE level = 'ERROR') = 0 AS passed
FROM g GROUP BY job_name
"""

INVENTORY_GAPS_SQL = """
SELECT DISTINCT path, length FROM scan_files
WHERE path NOT IN (SELECT 's3://' || bucket || '/' || key FROM object_inventory)
"""

STORAGE_ROLLUP_SQL = """
WITH o AS (
  SELECT DISTINCT bucket, key, size,
         CASE WHEN position('/' IN key) > 0 THEN split_part(key, '/', 1) ELSE key END AS top_prefix
  FROM object_inventory)
SELECT bucket, top_prefix, count(*) AS objects, sum(size)::BIGINT AS bytes
FROM o GROUP BY ROLLUP (bucket, top_prefix)
"""

_FILE_TYPE = """
CASE WHEN lower(regexp_extract(path, '([^/]*)$', 1)) LIKE '%.nii.gz' THEN 'nii.gz'
     WHEN position('.' IN regexp_extract(path, '([^/]*)$', 1)) > 0
       THEN lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\\.([^.]*)$', 1))
     ELSE '' END
"""

FILE_TYPE_SUMMARY_SQL = f"""
WITH f AS (SELECT DISTINCT path, length, content IS NULL AS null_content FROM scan_files)
SELECT {_FILE_TYPE} AS file_type, count(*) AS files, sum(length)::BIGINT AS bytes,
       count(*) FILTER (WHERE null_content) AS null_content,
       count(*) FILTER (WHERE length = 0) AS zero_byte
FROM f GROUP BY 1
"""

DUPLICATE_CONTENT_SQL = """
WITH f AS (
  SELECT DISTINCT path, sha256(content) AS h FROM scan_files
  WHERE content IS NOT NULL AND octet_length(content) >= 1),
g AS (SELECT h, count(*) AS copies FROM f GROUP BY h HAVING count(*) >= 2)
SELECT path, f.h AS content_sha256, copies FROM f JOIN g USING (h)
"""
