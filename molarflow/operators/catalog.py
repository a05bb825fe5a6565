"""Study and storage catalog operators.

Expected study files per patient, missing assets, study completeness, storage
path audits against an object inventory, and storage summaries.  All of them
are joins and aggregations over small columns: file bytes are never read
except where a query needs them (null checks and content hashes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import file_type, study_patient
from ..functions.uri import (object_uri, split_object_uri, top_prefix,
                             with_trailing_slash)

ASSETS = ("cbct", "lower", "upper")


def roster(patients: DataFrame) -> DataFrame:
    """One row per patient id (rows sharing an id are copies)."""
    return patients.dropDuplicates(["patient_id"])


def study_manifest(patients: DataFrame) -> DataFrame:
    """The three study file paths the viewer expects for each patient.

    Under ``{base}/{pid}/``: ``{pid}_cbct/{pid}_cbct.nii.gz``,
    ``{pid}_ios/{pid}_LowerJawScan.stl`` and ``{pid}_ios/{pid}_UpperJawScan.stl``.
    """
    pid = F.col("patient_id")
    base = F.concat(with_trailing_slash(F.col("base_uri")), pid, F.lit("/"), pid)
    paths = F.array(
        F.struct(F.lit("cbct").alias("asset"),
                 F.concat(base, F.lit("_cbct/"), pid,
                          F.lit("_cbct.nii.gz")).alias("path")),
        F.struct(F.lit("lower").alias("asset"),
                 F.concat(base, F.lit("_ios/"), pid,
                          F.lit("_LowerJawScan.stl")).alias("path")),
        F.struct(F.lit("upper").alias("asset"),
                 F.concat(base, F.lit("_ios/"), pid,
                          F.lit("_UpperJawScan.stl")).alias("path")))
    return (roster(patients.select("patient_id", "base_uri"))
            .select(pid, F.inline(paths)))


def stored_among(listing: DataFrame, paths: DataFrame) -> DataFrame:
    """The distinct ``paths`` that the listing holds.

    Wanted paths below Spark's broadcast threshold are sent to the listing,
    which then stays where it is; otherwise both sides are shuffled by path.
    """
    return listing.select("path").join(
        paths.select("path"), "path", "left_semi").distinct()


def missing_assets(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Expected study files whose path is not stored (exact comparison)."""
    stored = stored_among(listing, manifest)
    return manifest.join(stored, "path", "left_anti").select(
        "patient_id", "asset", "path")


def study_completeness(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Per patient: which assets exist and whether the study is complete.

    A volume stored uncompressed (the expected path without '.gz') counts.
    """
    candidates = manifest.select("patient_id", "asset", "path").unionByName(
        manifest.where(F.col("asset") == "cbct").select(
            "patient_id", "asset",
            F.regexp_replace("path", r"\.gz$", "").alias("path")))
    stored = stored_among(listing, candidates).withColumn("found", F.lit(True))
    hits = candidates.join(stored, "path", "left")
    flags = hits.groupBy("patient_id").agg(*[
        F.coalesce(F.max(F.when(F.col("asset") == a, F.col("found"))),
                   F.lit(False)).alias(f"has_{a}") for a in ASSETS])
    return flags.withColumn(
        "complete", F.col("has_cbct") & F.col("has_lower") & F.col("has_upper"))


def split_uris(paths: DataFrame) -> DataFrame:
    """Distinct URIs with bucket and key."""
    parts = split_object_uri(F.col("uri"))
    return paths.select("uri").distinct().select(
        "uri", parts["bucket"].alias("bucket"), parts["key"].alias("key"))


def inventory_objects(inventory: DataFrame) -> DataFrame:
    """Distinct (bucket, key) objects with size (copies are identical)."""
    return inventory.select("bucket", "key", "size").dropDuplicates(
        ["bucket", "key"])


def audit_paths(required: DataFrame, inventory: DataFrame,
                extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Grade each distinct (uri, is_file) OK, WARN or ERROR.

    A file passes when an object has the same bucket and key.  A prefix is OK
    when some object of its bucket has a key starting with it (a plain string
    prefix; an empty key matches any object) and WARN otherwise, which still
    passes.  An unsplittable URI is an ERROR.

    Prefix existence is an equi-join: the inventory's keys are cut to each
    length that a required prefix of the same bucket has, and only those equal
    to a required prefix go on, de-duplicated map-side.  No object row is paired with
    more than the few distinct prefix lengths, so a bucket holding most of the
    inventory does not land in one task.
    """
    keys = ["uri", "is_file", *extra_keys]
    parts = split_object_uri(F.col("uri"))
    req = (required.select(*keys).distinct()
           .withColumn("bucket", parts["bucket"])
           .withColumn("key", parts["key"]))
    objects = inventory.select("bucket", "key")

    files = (req.where(F.col("is_file") & F.col("bucket").isNotNull())
             .select("bucket", "key").distinct())
    file_hits = (objects.join(files, ["bucket", "key"], "left_semi")
                 .distinct().withColumn("file_found", F.lit(True)))

    prefixes = (req.where(~F.col("is_file") & F.col("bucket").isNotNull())
                .select("bucket", "key").distinct())
    # One row per bucket, so that a join by bucket does not multiply objects.
    lengths = prefixes.groupBy("bucket").agg(
        F.collect_set(F.length("key")).alias("cuts"))
    cut = (objects.join(lengths, "bucket")
           .select("bucket", "key", F.explode("cuts").alias("cut"))
           .where(F.length("key") >= F.col("cut"))
           .select("bucket", F.expr("substring(key, 1, cut)").alias("key"))
           .join(prefixes, ["bucket", "key"], "left_semi").distinct()
           .withColumn("prefix_found", F.lit(True)))

    graded = (req.join(file_hits, ["bucket", "key"], "left")
              .join(cut, ["bucket", "key"], "left"))
    found = F.when(F.col("is_file"), F.col("file_found")).otherwise(
        F.col("prefix_found"))
    found = F.coalesce(found, F.lit(False))
    level = (F.when(F.col("bucket").isNull(), F.lit("ERROR"))
             .when(found, F.lit("OK"))
             .when(F.col("is_file"), F.lit("ERROR"))
             .otherwise(F.lit("WARN")))
    return graded.select(*keys, "bucket", "key", level.alias("level"),
                         (level != "ERROR").alias("passed"))


def audit_summary(audit: DataFrame) -> DataFrame:
    """One row: checks, and passed (true when all passed or none exist)."""
    return audit.agg(F.count(F.lit(1)).alias("checks"),
                     F.coalesce(F.bool_and("passed"), F.lit(True))
                     .alias("passed"))


def job_preflight(audit: DataFrame) -> DataFrame:
    """Per job: checks, errors, warnings and whether it may start."""
    per_job = audit.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count(F.when(F.col("level") == "ERROR", 1)).alias("errors"),
        F.count(F.when(F.col("level") == "WARN", 1)).alias("warnings"))
    return per_job.withColumn("passed", F.col("errors") == 0)


def preflight_messages(audit: DataFrame) -> DataFrame:
    """The graded message of every audited path, and one row, without a uri, for
    the overall result; warnings do not fail it."""
    level, uri = F.col("level"), F.col("uri")
    message = (F.when(F.col("bucket").isNull(), F.concat(
        F.lit("[ERROR] Unexpected error checking S3 path "), uri, F.lit(": Invalid bucket name")))
        .when(F.col("is_file"), F.concat(F.when(level == "OK", "[OK] S3 file exists: ")
                                         .otherwise("[ERROR] S3 path does not exist: "), uri))
        .otherwise(F.concat(F.when(level == "OK", "[OK] S3 directory/prefix exists and contains objects: ")
                            .otherwise("[WARN] S3 directory/prefix exists but is empty: "), uri)))
    failed = F.coalesce(F.bool_or(level == "ERROR"), F.lit(False))
    overall = audit.agg(failed.alias("failed")).select(
        F.lit(None).cast("string").alias("uri"), F.lit(None).cast("boolean").alias("is_file"),
        F.when(F.col("failed"), "ERROR").otherwise("OK").alias("level"),
        F.when(F.col("failed"), "\u274c Some critical configuration checks failed. Please review the errors "
               "above and correct them.")
        .otherwise("[OK] All critical configuration checks passed. The issue might be within the PySpark "
                   "script logic or more subtle AWS permissions.").alias("message"))
    return audit.select("uri", "is_file", "level", message.alias("message")).union(overall)


def inventory_gaps(listing: DataFrame, inventory: DataFrame) -> DataFrame:
    """Stored files that the inventory does not list: path and length."""
    listed = inventory.select(object_uri(F.col("bucket"), F.col("key"))
                              .alias("path"))
    files = listing.select("path", "length").dropDuplicates(["path"])
    return files.join(listed, "path", "left_anti")


def storage_rollup(inventory: DataFrame) -> DataFrame:
    """Objects and bytes per (bucket, top prefix), per bucket and overall."""
    objects = inventory_objects(inventory).withColumn(
        "top_prefix", top_prefix(F.col("key")))
    return objects.rollup("bucket", "top_prefix").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes"))


def file_type_summary(listing: DataFrame) -> DataFrame:
    """Files, bytes, null-content and zero-byte files per file type."""
    files = listing.select(
        "path", "length",
        F.col("content").isNull().alias("null_content")
    ).dropDuplicates(["path"])
    return files.groupBy(file_type(F.col("path")).alias("file_type")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
        F.count(F.when(F.col("null_content"), 1)).alias("null_content"),
        F.count(F.when(F.col("length") == 0, 1)).alias("zero_byte"))


def file_size_quantiles(listing: DataFrame, accuracy: int = 10_000
                        ) -> DataFrame:
    """Exact file count and approximate median and 95th percentile size per
    file type (percentile_approx, relative rank error 1/accuracy)."""
    files = listing.select("path", "length").dropDuplicates(["path"])
    q = F.percentile_approx(F.col("length"), [0.5, 0.95], accuracy)
    return files.groupBy(file_type(F.col("path")).alias("file_type")).agg(
        F.count(F.lit(1)).alias("files"), q.alias("q")).select(
        "file_type", "files", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p95"))


def study_files(listing: DataFrame) -> DataFrame:
    """Distinct stored paths under '/teeth_data/{pid}/' with pid and length."""
    return (listing.select("path", "length").dropDuplicates(["path"])
            .withColumn("patient_id", study_patient(F.col("path")))
            .where(F.col("patient_id").isNotNull()))


def site_storage(patients: DataFrame, listing: DataFrame) -> DataFrame:
    """Roster patients, their study files and bytes per clinic site."""
    per_patient = study_files(listing).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    people = roster(patients.select("patient_id", "site"))
    return (people.join(per_patient, "patient_id", "left")
            .groupBy("site").agg(
                F.count(F.lit(1)).alias("patients"),
                F.coalesce(F.sum("files"), F.lit(0)).cast("bigint")
                .alias("files"),
                F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint")
                .alias("bytes")))


def largest_study_files(listing: DataFrame, n: int = 2) -> DataFrame:
    """Each patient's ``n`` largest study files (ties by path)."""
    from pyspark.sql import Window
    w = Window.partitionBy("patient_id").orderBy(F.col("length").desc(),
                                                 F.col("path").asc())
    return (study_files(listing)
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("patient_id", "rank", "path", "length"))


def duplicate_content(listing: DataFrame) -> DataFrame:
    """Paths whose bytes equal another stored path's, with the group size.

    The SHA-256 is computed where the bytes are read; only (path, hash)
    pairs are shuffled.
    """
    hashed = (listing.where(F.col("content").isNotNull()
                            & (F.octet_length("content") >= 1))
              .select("path", F.sha2(F.col("content"), 256)
                      .alias("content_sha256"))
              .dropDuplicates(["path"]))
    groups = (hashed.groupBy("content_sha256")
              .agg(F.count(F.lit(1)).alias("copies"))
              .where(F.col("copies") >= 2))
    return hashed.join(groups, "content_sha256").select(
        "path", "content_sha256", "copies")


def raw_ingest_daily(raw_files: DataFrame) -> DataFrame:
    """Per UTC day of modification: raw files landed, their bytes, and how
    many were unreadable (null content).  ``raw_files`` has one row per path
    with ``modification_time``, ``readable`` and ``n_bytes``."""
    day = F.date_from_unix_date(
        F.floor(F.unix_micros("modification_time") / F.lit(86_400_000_000))
        .cast("int"))
    return raw_files.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("n_bytes"), F.lit(0)).cast("long").alias("bytes"),
        F.count(F.when(~F.col("readable"), 1)).alias("unreadable"))
