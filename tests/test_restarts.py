"""Tables stored as folders of files, empty tables, and runs that go on where
an earlier one stopped."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from molarflow.plans import jobs, poses, records, streams
from molarflow.sources import stl
from tests.conftest import data_dir


def test_streams_read_folders_and_empty_tables(spark, scratch):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/pose_events.parquet")
    folder = os.path.join(scratch, "many")
    events.repartition(3).write.parquet(f"{folder}/pose_events.parquet")
    key = lambda df: sorted(map(str, df.collect()))
    streamed = streams.stream_current_pose(spark, folder)
    assert key(streamed) == key(poses.current_pose(spark, folder).select(streamed.columns))
    assert key(streams.stream_event_counts(spark, folder)) == key(
        streams.stream_event_counts(spark, data_dir("sf0.001")))
    none = os.path.join(scratch, "none")
    events.limit(0).write.parquet(f"{none}/pose_events.parquet")
    assert streams.stream_event_counts(spark, none).count() == 0


def test_mark_keeps_microseconds(spark, scratch):
    at = datetime(2025, 3, 1, 12, 0, 0, 123456, tzinfo=timezone.utc)
    raw = spark.createDataFrame([("s3://b/x.dcm", at, 3, True)],
                                "path string, modification_time timestamp, n_bytes long, readable boolean")
    mark = f"{scratch}/mark"
    assert jobs.read_mark(spark, mark, at - timedelta(days=1)) == at - timedelta(days=1)
    jobs.incremental_preprocess_run(raw, f"{scratch}/store", mark, at - timedelta(days=1))
    assert jobs.read_mark(spark, mark, at - timedelta(days=1)) == at
    jobs.incremental_preprocess_run(raw, f"{scratch}/store", mark, at)
    assert spark.read.json(f"{scratch}/store").count() == 1


def test_inference_resumes_after_a_stopped_first_write(spark, scratch):
    log = f"{scratch}/log"
    os.makedirs(f"{log}/_temporary/0")
    features = records.current_features(spark, data_dir("sf0.001"))
    stored = spark.read.parquet(f"{data_dir('sf0.001')}/result_records.parquet")
    assert records.resume_run(spark, features, stored, log).count() > 0


@pytest.mark.parametrize("name", ["Zähne", "my facet scan", ""])
def test_ascii_meshes_with_any_name(name):
    facet = "facet normal 0 0 1\nouter loop\nvertex 0 0 0\nvertex 1 0 0\nvertex 0 1 0\nendloop\nendfacet\n"
    for text in (f"solid {name}\n{facet}endsolid {name}\n", f"solid {name} {facet}endsolid {name}"):
        assert stl.stl_corners(text.encode()).tolist() == [[0, 0, 0], [1, 0, 0], [0, 1, 0]]
