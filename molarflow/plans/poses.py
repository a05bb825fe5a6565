"""Queries over viewer slider events."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ..operators import poses
from .tables import POSE_EVENTS, read_table

# The instant at which poses are replayed by ``pose_as_of``.
AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def current_pose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current six-parameter pose of every jaw that has events."""
    return poses.current_pose(read_table(spark, tables_dir, POSE_EVENTS))


def pose_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each jaw's pose as it stood at a fixed instant."""
    return poses.pose_as_of(read_table(spark, tables_dir, POSE_EVENTS), AS_OF)


def pose_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pose in force right after each valid slider event."""
    return poses.pose_history(read_table(spark, tables_dir, POSE_EVENTS)).select(
        "event_id", "patient_id", "jaw", "event_time", "tx", "ty", "tz", "rx",
        "ry", "rz")


def session_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each viewer session moved each jaw's pose."""
    history = poses.pose_history(read_table(spark, tables_dir, POSE_EVENTS))
    return poses.session_alignment(history)


def pose_event_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient counts of problem slider events."""
    return poses.event_quality(read_table(spark, tables_dir, POSE_EVENTS))


def session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary of each viewer session."""
    return poses.session_activity(read_table(spark, tables_dir, POSE_EVENTS))


def approx_active_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active patients per UTC day."""
    return poses.active_patients(read_table(spark, tables_dir, POSE_EVENTS))


# Reference SQL (DuckDB dialect) stating what the queries above return.

def _pose_sql(where: str = "TRUE") -> str:
    cols = []
    for p in ("tx", "ty", "tz", "rx", "ry", "rz"):
        lim = 100 if p.startswith("t") else 180
        v = (f"arg_max(value, (event_time, event_id)) "
             f"FILTER (WHERE param = '{p}' AND value IS NOT NULL)")
        cols.append(f"CASE WHEN {v} IS NULL THEN 0 ELSE "
                    f"greatest(least({v}, {lim}), -{lim}) END::DOUBLE AS {p}")
    return (f"SELECT patient_id, jaw, {', '.join(cols)} FROM pose_events "
            f"WHERE {where} GROUP BY patient_id, jaw")


CURRENT_POSE_SQL = _pose_sql()

POSE_AS_OF_SQL = _pose_sql("event_time <= TIMESTAMPTZ '2026-01-01 00:00:00+00'")


def _history_sql() -> str:
    cols = []
    for p in ("tx", "ty", "tz", "rx", "ry", "rz"):
        lim = 100 if p.startswith("t") else 180
        v = f"last(CASE WHEN param = '{p}' THEN value END IGNORE NULLS) OVER w"
        cols.append(f"CASE WHEN {v} IS NULL THEN 0 ELSE "
                    f"greatest(least({v}, {lim}), -{lim}) END::DOUBLE AS {p}")
    return f"""
WITH e AS (
  SELECT DISTINCT event_id, patient_id, jaw, event_time, param, value FROM pose_events
  WHERE param IN ('tx', 'ty', 'tz', 'rx', 'ry', 'rz') AND value IS NOT NULL)
SELECT event_id, patient_id, jaw, event_time, {', '.join(cols)}
FROM e
WINDOW w AS (PARTITION BY patient_id, jaw ORDER BY event_time, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


POSE_HISTORY_SQL = _history_sql()

POSE_EVENT_QUALITY_SQL = """
WITH d AS (
  SELECT patient_id, event_id, param, value, event_time, ingest_time, count(*) AS copies
  FROM pose_events GROUP BY ALL)
SELECT patient_id, count(*) AS events, (sum(copies) - count(*))::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE param NOT IN ('tx', 'ty', 'tz', 'rx', 'ry', 'rz')) AS unknown_param,
  count(*) FILTER (WHERE value IS NULL) AS null_value,
  count(*) FILTER (WHERE (param IN ('tx', 'ty', 'tz') AND abs(value) > 100)
                      OR (param IN ('rx', 'ry', 'rz') AND abs(value) > 180)) AS out_of_range,
  count(*) FILTER (WHERE ingest_time > event_time + INTERVAL 1 HOUR) AS late
FROM d GROUP BY patient_id
"""

SESSION_ACTIVITY_SQL = """
SELECT session_id, min(patient_id) AS patient_id, count(DISTINCT event_id) AS events,
       min(event_time) AS first_event, max(event_time) AS last_event,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS duration_seconds,
       count(DISTINCT param) FILTER (WHERE param IN ('tx', 'ty', 'tz', 'rx', 'ry', 'rz'))::INTEGER AS params
FROM pose_events GROUP BY session_id
"""
