"""Record queries whose results SQL cannot state, checked in Python."""

import math
import re

import duckdb
import pytest

from molarflow.plans import poses, records, storage

from .conftest import data_dir

RAW = "s3://dentscan-raw-east/data/raw_images/"


def raw_rows(tables):
    con = duckdb.connect()
    return con.execute(f"""
        SELECT DISTINCT path, content FROM read_parquet('{tables}/scan_files.parquet')
        WHERE starts_with(path, '{RAW}') AND length <> 0""").fetchall()


def scanned(path):
    rest = path[len(RAW):]
    return "/" not in rest and not rest.startswith((".", "_"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_records_follow_python_text_rules(spark, folder):
    tables = data_dir(folder)
    feats = {r.file_path: r for r in records.text_features(spark, tables).collect()}
    infer = {r.file_path: r for r in records.text_inference(spark, tables).collect()}
    expected = {}
    for path, content in raw_rows(tables):
        if not scanned(path) or content is None:
            continue
        name = path.rsplit("/", 1)[1]
        stem = name.rsplit(".", 1)[0] if "." in name else name
        try:
            text = bytes(content).decode("utf-8").upper()
            value = f"Processed features for {name}: {text}"
        except UnicodeDecodeError:
            value = None
        expected[path] = (stem, value)
    assert set(feats) == set(expected) and set(infer) == set(expected)
    for path, (stem, value) in expected.items():
        assert feats[path].name == stem + ".features.txt"
        assert feats[path].value == value
        assert infer[path].name == stem + ".inference.txt"
        wrapped = (None if value is None else
                   f"Inference result for {stem}.features.txt: "
                   f"AI detected something based on {value}")
        assert infer[path].value == wrapped


def test_sample_record_texts(spark, tmp_path):
    """The three sample raw files and their named text records."""
    from .tables import write_scan_files
    files = [(f"{RAW}image_00{n}.dcm", f"dummy_image_data_00{n}".encode(), None)
             for n in (1, 2, 3)]
    write_scan_files(str(tmp_path), files)
    got = {r.name: r.value for r in records.text_features(spark, str(tmp_path)).collect()}
    assert got["image_001.features.txt"] == \
        "Processed features for image_001.dcm: DUMMY_IMAGE_DATA_001"
    inf = {r.name: r.value for r in records.text_inference(spark, str(tmp_path)).collect()}
    assert inf["image_003.inference.txt"] == (
        "Inference result for image_003.features.txt: AI detected something based "
        "on Processed features for image_003.dcm: DUMMY_IMAGE_DATA_003")


def grade(p):
    if p is None:
        raise ValueError
    m = re.search(r"[0-9]+", p)
    if m is None:
        raise ValueError
    n = int(m.group(0))
    if n % 13 == 0:
        raise ValueError
    return f"grade-{n % 5}"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_safe_model_inference_one_row_per_input(spark, folder):
    tables = data_dir(folder)
    features = [r for r in records.features_upsert(spark, tables).collect()
                if r.status == "SUCCESS"]
    out = {r.file_path: r for r in records.safe_model_inference(spark, tables).collect()}
    assert len(out) == len(features)
    for f in features:
        r = out[f.file_path]
        try:
            expected = grade(f.processed_info)
            assert (r.inference_result, r.status, r.error_message) == \
                (expected, "SUCCESS", None)
        except ValueError:
            assert (r.inference_result, r.status) == ("AI 推論失敗。", "FAILED")
            assert r.error_message


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_patients_within_five_percent(spark, folder):
    tables = data_dir(folder)
    exact = dict(duckdb.connect().execute(f"""
        SELECT (event_time AT TIME ZONE 'UTC')::DATE, count(DISTINCT patient_id)
        FROM read_parquet('{tables}/pose_events.parquet') GROUP BY 1""").fetchall())
    got = {r.day: r.approx_patients for r in
           poses.approx_active_patients(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_size_quantiles_within_one_percent_of_rank(spark, folder):
    tables = data_dir(folder)
    rows = duckdb.connect().execute(f"""
        SELECT DISTINCT path, length FROM read_parquet('{tables}/scan_files.parquet')
        """).fetchall()
    by_type = {}
    for path, length in rows:
        name = path.rsplit("/", 1)[1]
        if name.lower().endswith(".nii.gz"):
            t = "nii.gz"
        elif "." in name:
            t = name.rsplit(".", 1)[1].lower()
        else:
            t = ""
        by_type.setdefault(t, []).append(length)
    out = {r.file_type: r for r in storage.approx_file_size_quantiles(spark, tables).collect()}
    assert set(out) == set(by_type)
    for t, lengths in by_type.items():
        lengths.sort()
        n = len(lengths)
        assert out[t].files == n
        for p, got in ((0.5, out[t].p50), (0.95, out[t].p95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(lengths) if x == got]
            assert any(abs(rk - target) <= max(1, 0.01 * n) for rk in ranks)
