"""Preflight messages, and the artifact model judged on unseen patients."""

import random

from molarflow.operators.catalog import audit_paths, preflight_messages
from molarflow.operators.labels import FEATURES, accuracy_by_group, judge_by_others, label_consensus


def messages(spark, paths):
    required = spark.createDataFrame(paths, "uri string, is_file boolean")
    objects = spark.createDataFrame([("b", "in/a.csv")], "bucket string, key string")
    return {(r.uri, r.is_file): (r.level, r.message) for r in preflight_messages(audit_paths(required, objects)).collect()}


def test_every_path_has_a_message(spark):
    got = messages(spark, [("s3://b/in/a.csv", True), ("s3://b/no", True), ("s3://b/in", False), ("s3://b/no", False),
                           ("nowhere", True), ("s3://b/in", False)])
    assert len(got) == 6
    assert got["s3://b/in/a.csv", True] == ("OK", "[OK] S3 file exists: s3://b/in/a.csv")
    assert got["s3://b/no", True] == ("ERROR", "[ERROR] S3 path does not exist: s3://b/no")
    assert got["s3://b/in", False][1] == "[OK] S3 directory/prefix exists and contains objects: s3://b/in"
    assert got["s3://b/no", False] == ("WARN", "[WARN] S3 directory/prefix exists but is empty: s3://b/no")
    assert got["nowhere", True][1].endswith("checking S3 path nowhere: Invalid bucket name")
    assert got[None, None][0] == "ERROR"


def test_warnings_do_not_fail_and_nothing_is_fine(spark):
    assert messages(spark, [("s3://b/no", False)])[None, None][0] == "OK"
    assert list(messages(spark, [])) == [(None, None)]


def test_patients_are_judged_by_others(spark):
    chance = random.Random(1)
    volumes = [(f"f{n}", f"p{n}", *[float(n % 2) + chance.gauss(0, 0.1) for _ in FEATURES]) for n in range(40)]
    features = spark.createDataFrame(volumes, "file_path string, patient_id string, "
                                     + ", ".join(f"{f} double" for f in FEATURES))
    labels = spark.createDataFrame(
        [(f"p{n}", "metal_artifact", n % 2, "r1") for n in range(30)] + [("p0", "metal_artifact", 1, "r2")] * 2
        + [("gone", "metal_artifact", 1, "r2")], "patient_id string, label_name string, label int, reader string")
    roster = spark.createDataFrame([(f"p{n}", "here" if n < 10 else None) for n in range(20)] * 2,
                                   "patient_id string, site string")
    judged = judge_by_others(features, label_consensus(labels), folds=3)
    assert {r.file_path: r.predicted for r in judged.collect()} == {f"f{n}": n % 2 for n in range(40)}
    got = {(r.dimension, r.name): (r.readings, r.correct) for r in accuracy_by_group(labels, judged, roster).collect()}
    assert got == {("reader", "r1"): (30, 30), ("reader", "r2"): (1, 0), ("site", "here"): (11, 10), ("site", None): (20, 20)}
    one_kind = judge_by_others(features, label_consensus(labels.where("label = 1")), folds=2)
    assert {r.predicted for r in one_kind.collect()} == {1}
