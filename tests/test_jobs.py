"""Folder-to-folder stage jobs: real files in, JSON Lines out."""

import json
import os
import subprocess
import sys

import pytest

from molarflow.functions.text import INFERENCE_FAILED
from molarflow.operators.stages import safe_map
from molarflow.plans import jobs

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def write_raw(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, data in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)


def read_lines(folder):
    out = []
    for at, _, names in os.walk(folder):
        for name in sorted(names):
            if name.endswith(".json"):
                with open(os.path.join(at, name), encoding="utf-8") as fh:
                    out += [json.loads(line) for line in fh if line.strip()]
    return out


def test_both_stages_over_files(spark, scratch):
    raw = os.path.join(scratch, "raw")
    write_raw(raw, {
        "image_001.dcm": b"dummy_image_data_001",
        "a b é.dcm": "é".encode() * 3,
        "empty.dcm": b"",                 # zero bytes: not scanned
        ".hidden.dcm": b"x",              # hidden: not scanned
        "_tmp.dcm": b"x",                 # underscore: not scanned
        "nested/image_9.dcm": b"xyz",     # subfolder: not entered
    })
    features, results = (os.path.join(scratch, n) for n in ("features", "results"))
    jobs.run_both(spark, raw, features, results)
    feats = {os.path.basename(r["file_path"]): r for r in read_lines(features)}
    assert set(feats) == {"image_001.dcm", "a b é.dcm"}
    assert feats["image_001.dcm"] == {
        "file_path": feats["image_001.dcm"]["file_path"],
        "processed_info": "檔案已處理。內容長度: 20 位元組。", "status": "SUCCESS"}
    assert feats["a b é.dcm"]["processed_info"] == "檔案已處理。內容長度: 6 位元組。"
    res = {os.path.basename(r["file_path"]): r for r in read_lines(results)}
    assert res["image_001.dcm"]["inference_result"] == \
        "AI 推論結果: 針對 '檔案已處理。內容長度: 20 位元組。' 偵測到特定模式。"
    assert "error_message" not in res["image_001.dcm"]
    # A rerun replaces the outputs and gives the same records.
    jobs.run_both(spark, raw, features, results)
    assert len(read_lines(results)) == 2


def test_inference_reads_declared_schema_and_empty_input(spark, scratch):
    features, results = (os.path.join(scratch, n) for n in ("features", "results"))
    os.makedirs(features)
    jobs.inference_folder(spark, features, results)
    assert read_lines(results) == []
    with open(os.path.join(features, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write('{"file_path":"a","processed_info":null,"status":"SUCCESS"}\n')
        fh.write('{"file_path":"b","status":"success"}\n')
        fh.write('{"file_path":"c","status":"SUCCESS"} trailing\n')
        fh.write('{"file_path":"d","processed_info":"p","status":"FAILED"}\n')
        fh.write("\n")
    jobs.inference_folder(spark, features, results)
    rows = read_lines(results)
    assert rows == [{"file_path": "a", "status": "SUCCESS", "inference_result":
                     "AI 推論結果: 針對 'None' 偵測到特定模式。"}]


@pytest.mark.parametrize("pair", [("x", "x"), ("x", "x/out"), ("x/in", "x")])
def test_overlapping_folders_are_refused(spark, scratch, pair):
    a, b = (os.path.join(scratch, p) for p in pair)
    os.makedirs(a, exist_ok=True)
    with pytest.raises(ValueError):
        jobs.preprocess_folder(spark, a, b)
    with pytest.raises(ValueError):
        jobs.run_both(spark, a, b, os.path.join(scratch, "elsewhere"))


@pytest.mark.parametrize("module", ["molarflow.preprocess", "molarflow.infer"])
def test_commands_want_exactly_two_paths(module, tmp_path):
    env = dict(os.environ, PYTHONPATH=ROOT)
    done = subprocess.run([sys.executable, "-m", module, "only-one"], env=env,
                          cwd=str(tmp_path), capture_output=True, text=True,
                          timeout=120)
    assert done.returncode == 1 and "usage" in done.stderr


def test_safe_map_keeps_one_row_per_input(spark):
    # Made-up feature texts for the test.
    df = spark.createDataFrame(
        [("a", "n=1"), ("b", None), ("c", "n=26"), ("d", "n=7")],
        "file_path string, processed_info string")

    def model(p):
        n = int(p.split("=")[1])
        if n % 13 == 0:
            raise ValueError(f"{n} is unlucky")
        return n if n == 7 else f"ok-{n}"      # an int is a wrong type

    rows = {r.file_path: r for r in safe_map(
        df, model, ["processed_info"], "inference_result", INFERENCE_FAILED,
        keep=["file_path"]).collect()}
    assert rows["a"].inference_result == "ok-1" and rows["a"].status == "SUCCESS"
    for k in "bcd":
        assert rows[k].status == "FAILED" and rows[k].error_message
        assert rows[k].inference_result == INFERENCE_FAILED


def test_feature_store_upserts_are_idempotent(spark, scratch):
    from molarflow.plans import records
    from tests.conftest import data_dir
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/feature_lines.parquet")
    store = os.path.join(scratch, "store")
    first = sorted(records.upsert_feature_store(spark, lines, store).collect())
    again = sorted(records.upsert_feature_store(spark, lines, store).collect())
    assert first == again
    # An older copy of a record arriving later does not replace the newer one.
    older = lines.withColumn("written_at", lines.written_at - __import__(
        "pyspark.sql.functions", fromlist=["expr"]).expr("INTERVAL 1000 DAYS"))
    after = sorted(records.upsert_feature_store(spark, older, store).collect())
    assert after == first


def test_resume_twice_adds_nothing(spark, scratch):
    from molarflow.plans import records
    from tests.conftest import data_dir
    tables = data_dir("sf0.01")
    stored = spark.read.parquet(f"{tables}/result_records.parquet")
    features = records.current_features(spark, tables)
    log = os.path.join(scratch, "log")
    first = records.resume_run(spark, features, stored, log)
    assert first.count() > 0
    second = records.resume_run(spark, features, stored, log)
    assert second.count() == 0


def test_both_stages_with_a_supplied_model(spark, scratch):
    raw = os.path.join(scratch, "raw")
    # Made-up raw payloads for the test.
    write_raw(raw, {"a.dcm": b"x" * 26, "b.dcm": b"y" * 7})
    features, results = (os.path.join(scratch, n) for n in ("features", "results"))

    def model(text):
        n = int(text.split(": ")[1].split(" ")[0])
        if n % 13 == 0:
            raise ValueError("unlucky")
        return f"size-{n}"

    jobs.run_both(spark, raw, features, results, model)
    res = {os.path.basename(r["file_path"]): r for r in read_lines(results)}
    assert res["b.dcm"]["inference_result"] == "size-7"
    assert res["a.dcm"]["status"] == "FAILED" and res["a.dcm"]["error_message"]


def test_incremental_runs_append_and_move_the_mark(spark, scratch):
    from datetime import datetime, timezone

    from tests.tables import write_scan_files
    raw = "s3://dentscan-raw-east/data/raw_images/"
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    # Made-up raw files; modification times are 2025-03-01 .. 2025-03-04.
    write_scan_files(tables, [(f"{raw}f{n}.dcm", b"x" * n, None)
                              for n in range(1, 5)])
    store, mark = os.path.join(scratch, "store"), os.path.join(scratch, "mark")
    start = datetime(2025, 3, 2, tzinfo=timezone.utc)
    jobs.incremental_preprocess_run(jobs.raw_files(spark, tables), store, mark,
                                    start)
    first = jobs.read_mark(spark, mark, start)
    assert len(read_lines(store)) == 3 and first > start
    jobs.incremental_preprocess_run(jobs.raw_files(spark, tables), store, mark,
                                    first)
    assert len(read_lines(store)) == 3
    assert jobs.read_mark(spark, mark, start) == first


def test_a_stop_before_the_mark_repeats_no_record(spark, scratch, monkeypatch):
    from datetime import datetime, timezone

    at = datetime(2025, 3, 2, tzinfo=timezone.utc)
    raw = spark.createDataFrame([("s3://b/x.dcm", at, 3, True), ("s3://b/y.dcm", at, None, False)],
                                "path string, modification_time timestamp, n_bytes long, readable boolean")
    store, mark, start = f"{scratch}/store", f"{scratch}/mark", datetime(2025, 3, 1, tzinfo=timezone.utc)
    write = jobs.write_json_overwrite
    with monkeypatch.context() as stopped:
        def until_mark(df, path):
            if path == mark:
                raise KeyboardInterrupt
            write(df, path)
        stopped.setattr(jobs, "write_json_overwrite", until_mark)
        with pytest.raises(KeyboardInterrupt):
            jobs.incremental_preprocess_run(raw, store, mark, start)
    assert len(read_lines(store)) == 2 and jobs.read_mark(spark, mark, start) == start
    jobs.incremental_preprocess_run(raw, store, mark, start)
    assert len(read_lines(store)) == 2 and jobs.read_mark(spark, mark, start) == at


def test_an_unreadable_file_gives_a_failed_record(spark, scratch):
    raw, features = os.path.join(scratch, "raw"), os.path.join(scratch, "features")
    os.makedirs(raw)
    for name in ("good.dcm", "bad.dcm"):
        with open(os.path.join(raw, name), "wb") as f:
            f.write(b"12345")
    # A checksum that does not fit makes the storage refuse the file.
    with open(os.path.join(raw, ".bad.dcm.crc"), "wb") as f:
        f.write(b"crc\0" + (512).to_bytes(4, "big") + b"\1\2\3\4")
    jobs.preprocess_folder(spark, raw, features)
    got = {r["file_path"].rsplit("/", 1)[-1]: r for r in read_lines(features)}
    assert {n: r["status"] for n, r in got.items()} == {"good.dcm": "SUCCESS", "bad.dcm": "FAILED"}
    assert "5" in got["good.dcm"]["processed_info"] and got["bad.dcm"]["error_message"]


def test_outputs_are_replaced_but_foreign_files_are_kept(spark, scratch):
    raw = os.path.join(scratch, "raw")
    write_raw(raw, {"a.dcm": b"abc"})
    features = os.path.join(scratch, "features")
    jobs.preprocess_folder(spark, raw, features)
    jobs.preprocess_folder(spark, raw, features)          # an earlier output
    assert len(read_lines(features)) == 1
    with open(os.path.join(features, "notes.txt"), "w") as fh:
        fh.write("keep me")
    with pytest.raises(ValueError):
        jobs.preprocess_folder(spark, raw, features)
    assert os.path.exists(os.path.join(features, "notes.txt"))
