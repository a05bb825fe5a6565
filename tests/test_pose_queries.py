"""Pose queries on hand-built events with odd rows, against the reference
SQL and hand-worked values."""

import pytest

from molarflow.plans import poses as q

from .compare import assert_same, duck_rows, spark_rows
from .tables import write_pose_events

EVENTS = [
    (1, "0000001", "lower", "tx", 10.0, 1),
    (2, "0000001", "lower", "rz", 90.0, 2),
    (2, "0000001", "lower", "rz", 90.0, 2),         # repeated row
    (3, "0000001", "lower", "TX", 55.0, 3),         # unknown name
    (4, "0000001", "lower", "ty", None, 4),         # null value
    (5, "0000001", "upper", "rx", 400.0, 5),        # clamped to 180
    (6, "0000001", "upper", "tz", -7.5, 6),
    (9, "0000001", "upper", "tz", 1.0, 5),          # older, arrives later
    (10, "0000001", "upper", "tz", 2.0, 6),         # same time, greater id
    (7, "0000002", "lower", "scale", 3.0, 7),       # only unknown names
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("poses"))
    write_pose_events(folder, EVENTS)
    return folder


def test_current_pose_by_hand(spark, tables):
    rows = {(r.patient_id, r.jaw): tuple(r)[2:] for r in
            q.current_pose(spark, tables).collect()}
    assert rows == {("0000001", "lower"): (10.0, 0.0, 0.0, 0.0, 0.0, 90.0),
                    ("0000001", "upper"): (0.0, 0.0, 2.0, 180.0, 0.0, 0.0),
                    ("0000002", "lower"): (0.0,) * 6}


def test_history_by_hand(spark, tables):
    rows = {r.event_id: tuple(r)[4:] for r in q.pose_history(spark, tables).collect()}
    assert sorted(rows) == [1, 2, 5, 6, 9, 10]
    assert rows[1] == (10.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert rows[2] == (10.0, 0.0, 0.0, 0.0, 0.0, 90.0)
    # Events 5 and 9 share a time; the greater id, 9, comes after 5.
    assert rows[5] == (0.0, 0.0, 0.0, 180.0, 0.0, 0.0)
    assert rows[9] == (0.0, 0.0, 1.0, 180.0, 0.0, 0.0)
    assert rows[10] == (0.0, 0.0, 2.0, 180.0, 0.0, 0.0)


@pytest.mark.parametrize("bucket", [1, 3600])
def test_history_buckets_do_not_change_results(spark, tables, bucket):
    from molarflow.operators import poses as ops
    events = spark.read.parquet(f"{tables}/pose_events.parquet")
    cols, expected = duck_rows(tables, q.POSE_HISTORY_SQL)
    got = spark_rows(ops.pose_history(events, bucket_seconds=bucket), cols)
    assert_same(got, expected)


@pytest.mark.parametrize("name", ["current_pose", "pose_as_of", "pose_history",
                                  "pose_event_quality", "session_activity"])
def test_against_reference_sql(spark, tables, name):
    sql = getattr(q, name.upper() + "_SQL")
    cols, expected = duck_rows(tables, sql)
    assert_same(spark_rows(getattr(q, name)(spark, tables), cols), expected)


def test_session_alignment_by_hand(spark, tables):
    rows = {(r.patient_id, r.jaw): r for r in
            q.session_alignment(spark, tables).collect()}
    # Lower jaw of 0000001: after event 1 tx=10; after event 2 also rz=90.
    low = rows[("0000001", "lower")]
    assert (low.moves, low.translation_change, low.rotation_change) == (2, 0.0, 90.0)
    # Upper jaw: four moves; first (event 5) rx=180, last (event 10) tz=2.
    up = rows[("0000001", "upper")]
    assert (up.moves, up.translation_change, up.rotation_change) == (4, 2.0, 0.0)
    assert ("0000002", "lower") not in rows
