"""Column functions on hand-worked cases."""

import math

import pytest
from pyspark.sql import functions as F

from molarflow.functions import geometry, json_lines, text, uri

POSES = [
    ((10, 0, 0), (0, 0, 0), (11, 2, 3)),
    ((0, 0, 0), (90, 0, 0), (1, -3, 2)),
    ((0, 0, 0), (0, 90, 0), (3, 2, -1)),
    ((0, 0, 0), (0, 0, 90), (-2, 1, 3)),
    ((10, 0, 0), (0, 0, 90), (-2, 11, 3)),          # translation comes first
    ((0, 0, 0), (90, 90, 0), (2, -3, -1)),          # x before y
    ((10, -5, 2), (30, 45, 60), (9.304752, 5.920150, -5.776973)),
]


@pytest.mark.parametrize("t,r,expected", POSES)
def test_pose_of_one_point(spark, t, r, expected):
    df = spark.createDataFrame([(1.0, 2.0, 3.0)], "x double, y double, z double")
    x, y, z = geometry.apply_pose(F.col("x"), F.col("y"), F.col("z"), *t, *r)
    got = df.select(x.alias("x"), y.alias("y"), z.alias("z")).first()
    assert tuple(got) == pytest.approx(expected, abs=1e-6)


def test_pose_keeps_distances(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    angles = st.floats(-180, 180)

    @settings(max_examples=25, deadline=None)
    @given(rx=angles, ry=angles, rz=angles)
    def check(rx, ry, rz):
        df = spark.createDataFrame([(1.0, 2.0, 3.0)], "x double, y double, z double")
        x, y, z = geometry.apply_pose(F.col("x"), F.col("y"), F.col("z"),
                                      0, 0, 0, rx, ry, rz)
        p = df.select(x, y, z).first()
        assert math.dist((0, 0, 0), tuple(p)) == pytest.approx(math.sqrt(14))
    check()


@pytest.mark.parametrize("value,expected", [
    ("s3://b/data/raw/", ("b", "data/raw/")),
    ("s3://my_b/k", ("my_b", "k")),
    ("s3://b/a b.dcm", ("b", "a b.dcm")),
    ("s3://b//k?x#y", ("b", "k")),
    ("s3://b", ("b", "")),
    ("no scheme here", (None, None)),
])
def test_split_object_uri(spark, value, expected):
    df = spark.createDataFrame([(value,)], "u string")
    got = df.select(uri.split_object_uri(F.col("u")).alias("s")).first().s
    assert (got.bucket, got.key) == expected


@pytest.mark.parametrize("path,stem,kind", [
    ("s3://b/raw/image_001.dcm", "image_001", "dcm"),
    ("s3://b/x/0001_cbct.nii.gz", "0001_cbct.nii", "nii.gz"),
    ("s3://b/x/SCAN.NII.GZ", "SCAN.NII", "nii.gz"),
    ("s3://b/x/upper.DCM", "upper", "dcm"),
    ("s3://b/x/README", "README", ""),
    ("s3://b/x/._0001_LowerJawScan.stl", "._0001_LowerJawScan", "stl"),
])
def test_file_names(spark, path, stem, kind):
    df = spark.createDataFrame([(path,)], "p string")
    got = df.select(text.file_stem(F.col("p")), text.file_type(F.col("p"))).first()
    assert tuple(got) == (stem, kind)


def test_stage_texts(spark):
    df = spark.createDataFrame([(20, None)], "n long, p string")
    got = df.select(text.processed_info(F.col("n")),
                    text.inference_text(F.col("p"))).first()
    assert got[0] == "檔案已處理。內容長度: 20 位元組。"
    assert got[1] == "AI 推論結果: 針對 'None' 偵測到特定模式。"
    assert got[0] == text.processed_info_py(20)
    assert got[1] == text.inference_text_py(None)


@pytest.mark.parametrize("extra", ["1" * 1200, "[" * 1100 + "]" * 1100])
def test_large_extra_fields_keep_a_line_valid(spark, extra):
    line = f'{{"file_path": "a", "status": "SUCCESS", "more": {extra}}}'
    df = spark.createDataFrame([(line,), (line + "}",)], "value string")
    found = [r.v for r in df.select(json_lines.verdict(
        json_lines.parse_record(F.col("value"))).alias("v")).collect()]
    assert found == ["ok", "malformed"]
