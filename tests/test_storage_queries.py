"""Storage audits on hand-built inventories with odd rows."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from molarflow.plans import storage

UTC = datetime.timezone.utc


def write(folder, required, objects):
    pq.write_table(pa.table({
        "uri": [r[0] for r in required],
        "is_file": pa.array([r[1] for r in required], pa.bool_()),
        "check_write": pa.array([False] * len(required), pa.bool_()),
        "job_name": pa.array([r[2] for r in required], pa.string()),
    }), os.path.join(folder, "required_paths.parquet"))
    pq.write_table(pa.table({
        "bucket": pa.array([o[0] for o in objects], pa.string()),
        "key": pa.array([o[1] for o in objects], pa.string()),
        "size": pa.array([1] * len(objects), pa.int64()),
        "last_modified": pa.array([datetime.datetime(2025, 1, 1, tzinfo=UTC)]
                                  * len(objects), pa.timestamp("us", tz="UTC")),
        "storage_class": pa.array(["STANDARD"] * len(objects), pa.string()),
    }), os.path.join(folder, "object_inventory.parquet"))


OBJECTS = [("b", "data/raw2/x"), ("b", "data/raw2/x"), ("b", "jobs/run.py"),
           ("c", "jobs/run.py")]


@pytest.fixture()
def tables(tmp_path):
    write(str(tmp_path), [
        ("s3://b/jobs/run.py", True, "one"),
        ("s3://b/jobs/run.py", True, "one"),                 # listed twice
        ("s3://b/jobs/gone.py.missing", True, "one"),
        ("s3://b/data/raw", False, "two"),                   # plain prefix
        ("s3://b/nothing/", False, "two"),
        ("s3://c", False, "three"),                          # bare bucket
        ("s3://b//jobs/run.py?versionId=3", True, "three"),  # doubled slash
        ("not a uri", True, "three"),
    ], OBJECTS)
    return str(tmp_path)


def test_path_grades(spark, tables):
    got = {(r.uri, r.is_file): (r.bucket, r.key, r.level, r.passed)
           for r in storage.path_audit(spark, tables).collect()}
    assert got == {
        ("s3://b/jobs/run.py", True): ("b", "jobs/run.py", "OK", True),
        ("s3://b/jobs/gone.py.missing", True): ("b", "jobs/gone.py.missing", "ERROR", False),
        ("s3://b/data/raw", False): ("b", "data/raw", "OK", True),
        ("s3://b/nothing/", False): ("b", "nothing/", "WARN", True),
        ("s3://c", False): ("c", "", "OK", True),
        ("s3://b//jobs/run.py?versionId=3", True): ("b", "jobs/run.py", "OK", True),
        ("not a uri", True): (None, None, "ERROR", False),
    }


def test_preflight_reports_every_failure(spark, tables):
    per_job, failures, overall = storage.preflight(spark, tables)
    jobs = {r.job_name: (r.checks, r.errors, r.warnings, r.passed)
            for r in per_job.collect()}
    assert jobs == {"one": (2, 1, 0, False), "two": (2, 0, 1, True),
                    "three": (3, 1, 0, False)}
    assert sorted(r.uri for r in failures.collect()) == [
        "not a uri", "s3://b/jobs/gone.py.missing"]
    assert overall.first().passed is False


def test_nothing_required_passes(spark, tmp_path):
    write(str(tmp_path), [], OBJECTS)
    per_job, failures, overall = storage.preflight(spark, str(tmp_path))
    assert per_job.count() == 0 and failures.count() == 0
    assert overall.first().passed is True
    summary = storage.audit_summary(spark, str(tmp_path)).first()
    assert (summary.checks, summary.passed) == (0, True)


def test_preflight_report_is_written(spark, tables, scratch):
    report = f"{scratch}/report"
    assert storage.run_preflight(spark, tables, report) is False
    failures = spark.read.json(f"{report}/failures").collect()
    assert sorted(r.uri for r in failures) == [
        "not a uri", "s3://b/jobs/gone.py.missing"]
    assert [r.passed for r in spark.read.json(f"{report}/overall").collect()] == [False]
    assert spark.read.json(f"{report}/jobs").count() == 3
    assert storage.run_preflight(spark, tables, report) is False
