"""Viewer pose operators over slider events.

A pose is six numbers per jaw: translations tx, ty, tz (mm, within +-100) and
rotations rx, ry, rz (degrees, within +-180).  Each slider event sets one of
them.  The current value of a parameter is the one from the latest event
(greatest event_time, then event_id) with exactly that name and a non-null
value, clamped to the slider range; a parameter never set is 0.

Pose events are skewed: one patient may hold a large share of them.  The
operators therefore aggregate with partial (map-side) aggregation, and the
running-pose history splits each jaw's events into time buckets so that no
single task scans all events of a busy jaw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import POSE_PARAMS, clamp, pose_limit

JAW_KEY = ("patient_id", "jaw")


def _order() -> F.Column:
    """(event_time, event_id): the order that decides the latest event."""
    return F.struct("event_time", "event_id")


def latest_value(param: str) -> F.Column:
    """The value of the latest event that sets ``param`` (null if none).

    A max over a (event_time, event_id, value) struct: Spark aggregates it
    partially on the map side (a sort-based aggregate for struct buffers,
    which measured faster here than a hash aggregate over a 38-digit decimal
    key), so a busy jaw never lands whole in one task.
    """
    valid = (F.col("param") == param) & F.col("value").isNotNull()
    return F.max(F.when(valid, F.struct("event_time", "event_id",
                                        "value")))["value"]


def _pose_value(value: F.Column, param: str) -> F.Column:
    return F.coalesce(clamp(value, pose_limit(param)), F.lit(0.0))


def current_pose(events: DataFrame) -> DataFrame:
    """One row per (patient_id, jaw) in the events with its current pose.

    Repeated rows and arrival order do not matter: the maximum of
    (event_time, event_id) picks the same event either way, so no
    de-duplication shuffle is needed.
    """
    latest = events.groupBy(*JAW_KEY).agg(
        *[latest_value(p).alias(p) for p in POSE_PARAMS])
    return latest.select(*JAW_KEY, *[_pose_value(F.col(p), p).alias(p)
                                     for p in POSE_PARAMS])


def pose_as_of(events: DataFrame, instant) -> DataFrame:
    """Poses from the events with event_time at or before ``instant``."""
    return current_pose(events.where(F.col("event_time") <= F.lit(instant)))


def pose_history(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """The full pose of the event's jaw right after each valid event.

    A segmented scan: events are cut into (jaw, time bucket) segments.  Within
    a segment a running ``last`` gives each parameter's latest value so far;
    a second, much smaller window over per-segment final values carries the
    state in from earlier segments.  Repeated rows of one event are adjacent
    in (event_time, event_id) order and are dropped after the scan, which
    saves a de-duplication shuffle.
    """
    bucket_us = int(bucket_seconds) * 1_000_000
    valid = (events.where(F.col("param").isin(*POSE_PARAMS)
                          & F.col("value").isNotNull())
             .select(*JAW_KEY, "session_id", "event_id", "event_time", "param",
                     "value")
             .withColumn("bucket", F.floor(F.unix_micros("event_time")
                                           / F.lit(bucket_us))))
    seg = [*JAW_KEY, "bucket"]
    w_run = (Window.partitionBy(*seg).orderBy("event_time", "event_id")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_order = Window.partitionBy(*seg).orderBy("event_time", "event_id")
    running = valid.select(
        *seg, "session_id", "event_id", "event_time",
        *[F.last(F.when(F.col("param") == p, F.col("value")), True)
          .over(w_run).alias("run_" + p) for p in POSE_PARAMS],
        (F.lag("event_id").over(w_order) == F.col("event_id"))
        .alias("repeat"))
    finals = valid.groupBy(*seg).agg(
        *[latest_value(p).alias("end_" + p) for p in POSE_PARAMS])
    w_carry = (Window.partitionBy(*JAW_KEY).orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = finals.select(
        *seg, *[F.last("end_" + p, True).over(w_carry).alias("in_" + p)
                for p in POSE_PARAMS])
    joined = running.where(~F.coalesce(F.col("repeat"), F.lit(False))).join(
        carry, seg, "left")
    return joined.select(
        "event_id", *JAW_KEY, "event_time", "session_id",
        *[F.coalesce(clamp(F.coalesce(F.col("run_" + p), F.col("in_" + p)),
                           pose_limit(p)), F.lit(0.0)).alias(p)
          for p in POSE_PARAMS])


def session_alignment(history: DataFrame) -> DataFrame:
    """Per viewer session and jaw: moves made and how far the pose changed
    from right after the first move to right after the last one
    (translation distance in mm, largest rotation change in degrees).

    ``history`` is the output of ``pose_history``; first and last are picked
    by the (event_time, event_id) order.
    """
    key = _order()
    agg = history.groupBy("session_id", *JAW_KEY).agg(
        F.count(F.lit(1)).alias("moves"),
        *[F.min_by(F.col(p), key).alias("first_" + p) for p in POSE_PARAMS],
        *[F.max_by(F.col(p), key).alias("last_" + p) for p in POSE_PARAMS])
    shift = F.sqrt(sum((F.col("last_" + p) - F.col("first_" + p)) ** 2
                       for p in ("tx", "ty", "tz")))
    turn = F.greatest(*[F.abs(F.col("last_" + p) - F.col("first_" + p))
                        for p in ("rx", "ry", "rz")])
    return agg.select("session_id", *JAW_KEY, "moves",
                      shift.alias("translation_change"),
                      turn.alias("rotation_change"))


def event_quality(events: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per patient: distinct events, repeated rows, unknown parameters, null
    values, out-of-range values and late arrivals."""
    per_event = events.groupBy(
        "patient_id", "event_id", "param", "value", "event_time",
        "ingest_time").agg(F.count(F.lit(1)).alias("copies"))
    known = F.col("param").isin(*POSE_PARAMS)
    limit = F.when(F.col("param").isin("tx", "ty", "tz"), 100.0).otherwise(180.0)
    late = (F.unix_micros("ingest_time") - F.unix_micros("event_time")
            > F.lit(int(late_seconds) * 1_000_000))
    return per_event.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("events"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count(F.when(~known, 1)).alias("unknown_param"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_value"),
        F.count(F.when(known & (F.abs("value") > limit), 1))
        .alias("out_of_range"),
        F.count(F.when(late, 1)).alias("late"))


def session_activity(events: DataFrame) -> DataFrame:
    """Per viewer session: patient, events, first and last event, duration in
    seconds and how many of the six parameters it touched."""
    agg = events.groupBy("session_id").agg(
        F.min("patient_id").alias("patient_id"),
        F.count_distinct("event_id").alias("events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct(F.when(F.col("param").isin(*POSE_PARAMS),
                                F.col("param"))).cast("int").alias("params"))
    duration = (F.unix_micros("last_event") - F.unix_micros("first_event")) / 1e6
    return agg.select("session_id", "patient_id", "events", "first_event",
                      "last_event", duration.cast("double")
                      .alias("duration_seconds"), "params")


def utc_day(ts: F.Column) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def active_patients(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients with events per UTC day (HyperLogLog++)."""
    return events.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        F.approx_count_distinct("patient_id", rsd).cast("double")
        .alias("approx_patients"))


def hourly_activity(events: DataFrame) -> DataFrame:
    """Distinct events and patients per UTC hour of event_time."""
    w = F.window("event_time", "1 hour")
    return events.groupBy(w.alias("w")).agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("patient_id").alias("patients")).select(
        F.col("w.start").alias("window_start"), "events", "patients")
