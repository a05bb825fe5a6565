"""Stream jobs fed file by file, stopped and restarted, against the batch
queries over all rows."""

import os

import pyarrow.parquet as pq

from molarflow.operators import poses as pose_ops
from molarflow.plans import jobs, poses, records
from molarflow.streaming import jobs as st

from .compare import assert_same, spark_rows
from .conftest import data_dir


def land(spark, table, folder, parts):
    """Write a table's rows as ``parts`` Parquet files in stored order."""
    rows = pq.read_table(table)
    n = rows.num_rows
    os.makedirs(folder, exist_ok=True)
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts):
        pq.write_table(rows.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       os.path.join(folder, f"part-{i:03d}.parquet"))
    return rows.schema


def stream_of(spark, folder, schema_table):
    schema = spark.read.parquet(schema_table).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .parquet(folder))


def run_in_two_goes(spark, scratch, name, parts, start):
    """Land half the files, run, land the rest, run again (a restart)."""
    tables = data_dir("sf0.01")
    table = os.path.join(tables, f"{name}.parquet")
    staging = os.path.join(scratch, "staging")
    land(spark, table, staging, parts)
    files = sorted(os.listdir(staging))
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    for go in (files[: parts // 2], files[parts // 2:]):
        for f in go:
            os.rename(os.path.join(staging, f), os.path.join(inbox, f))
        start(stream_of(spark, inbox, table))
    return tables


def test_stream_current_pose(spark, scratch):
    out = os.path.join(scratch, "out")
    tables = run_in_two_goes(
        spark, scratch, "pose_events", 6,
        lambda s: st.run_current_pose(s, f"{out}/table", f"{out}/ckpt"))
    got = st.read_pose_table(spark, f"{out}/table")
    assert_same(spark_rows(got), spark_rows(poses.current_pose(spark, tables)))


def test_stream_event_counts(spark, scratch):
    out = os.path.join(scratch, "out")
    tables = run_in_two_goes(
        spark, scratch, "pose_events", 4,
        lambda s: st.run_event_counts(s, f"{out}/store", f"{out}/ckpt"))
    got = st.read_event_counts(spark, f"{out}/store")
    events = spark.read.parquet(os.path.join(tables, "pose_events.parquet"))
    assert_same(spark_rows(got), spark_rows(pose_ops.hourly_activity(events)))


def test_stream_feature_upsert(spark, scratch):
    out = os.path.join(scratch, "out")
    tables = run_in_two_goes(
        spark, scratch, "feature_lines", 4,
        lambda s: st.run_feature_upsert(s, f"{out}/store", f"{out}/ckpt"))
    got = st.read_feature_store(spark, f"{out}/store")
    assert_same(spark_rows(got), spark_rows(records.features_upsert(spark, tables)))
    quarantined = spark.read.parquet(f"{out}/store/quarantine")
    expected = records.feature_line_validation(spark, tables).where(
        "verdict <> 'ok'").select("run_id", "file_name", "line_no", "verdict")
    assert_same(spark_rows(quarantined.select(
        "run_id", "file_name", "line_no", "verdict")),
        spark_rows(expected))


def test_stream_inference(spark, scratch):
    out = os.path.join(scratch, "out")
    tables = run_in_two_goes(
        spark, scratch, "feature_lines", 4,
        lambda s: st.run_inference(s, f"{out}/results", f"{out}/ckpt"))
    got = st.read_inference_results(spark, f"{out}/results")
    assert_same(spark_rows(got), spark_rows(jobs.inference_job(spark, tables)))


def test_stream_preprocess(spark, scratch):
    out = os.path.join(scratch, "out")
    tables = run_in_two_goes(
        spark, scratch, "scan_files", 4,
        lambda s: st.run_preprocess(
            s, "s3://dentscan-raw-east/data/raw_images/", f"{out}/features",
            f"{out}/ckpt"))
    got = st.read_features(spark, f"{out}/features")
    assert_same(spark_rows(got), spark_rows(jobs.preprocess_job(spark, tables)))


def test_event_counts_ignore_an_empty_batch(spark, scratch):
    tables = data_dir("sf0.01")
    schema = spark.read.parquet(f"{tables}/pose_events.parquet").schema
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    pq.write_table(pq.read_table(f"{tables}/pose_events.parquet").slice(0, 0),
                   os.path.join(inbox, "empty.parquet"))
    out = os.path.join(scratch, "out")
    stream = spark.readStream.schema(schema).parquet(inbox)
    st.run_event_counts(stream, f"{out}/store", f"{out}/ckpt")
    assert not os.path.exists(f"{out}/store/counts")
