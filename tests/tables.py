"""Small table folders built by tests, with odd rows on purpose."""

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq

UTC = datetime.timezone.utc

SCAN_SCHEMA = pa.schema([("path", pa.string()),
                         ("modification_time", pa.timestamp("us", tz="UTC")),
                         ("length", pa.int64()), ("content", pa.binary())])

EVENT_SCHEMA = pa.schema([
    ("event_id", pa.int64()), ("session_id", pa.int64()),
    ("patient_id", pa.string()), ("jaw", pa.string()), ("param", pa.string()),
    ("value", pa.float64()), ("event_time", pa.timestamp("us", tz="UTC")),
    ("ingest_time", pa.timestamp("us", tz="UTC"))])


def ts(day, second=0):
    return datetime.datetime(2025, 3, day, 12, 0, second, tzinfo=UTC)


def write_scan_files(folder, files):
    """files: list of (path, content-or-None, listed_length-or-None)."""
    rows = {"path": [], "modification_time": [], "length": [], "content": []}
    for n, (path, content, length) in enumerate(files):
        rows["path"].append(path)
        rows["modification_time"].append(ts(1 + n % 20))
        rows["length"].append(len(content) if length is None else length)
        rows["content"].append(content)
    pq.write_table(pa.table(rows, schema=SCAN_SCHEMA),
                   os.path.join(folder, "scan_files.parquet"))


def write_pose_events(folder, events):
    """events: list of (event_id, patient_id, jaw, param, value, second)."""
    rows = {f.name: [] for f in EVENT_SCHEMA}
    for eid, pid, jaw, param, value, second in events:
        rows["event_id"].append(eid)
        rows["session_id"].append(1)
        rows["patient_id"].append(pid)
        rows["jaw"].append(jaw)
        rows["param"].append(param)
        rows["value"].append(value)
        rows["event_time"].append(ts(1, second))
        rows["ingest_time"].append(ts(1, second))
    pq.write_table(pa.table(rows, schema=EVENT_SCHEMA),
                   os.path.join(folder, "pose_events.parquet"))
