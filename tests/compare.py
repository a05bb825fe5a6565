"""Helpers to compare a Spark result with rows from DuckDB or Python."""

import datetime
import math
import os

import duckdb

TABLES = ("patients", "scan_files", "pose_events", "feature_lines",
          "result_records", "object_inventory", "required_paths", "scan_labels")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v + 0.0, 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df, columns=None):
    if columns is not None:
        df = df.select(*columns)
    rows = df.collect()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, datetime.datetime) and v.tzinfo is None:
                # Spark returns session-local naive datetimes; the session is UTC.
                pass
            vals.append(v)
        out.append(tuple(vals))
    return out


def assert_same(actual, expected, tol=1e-6):
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert abs(va - ve) <= tol * max(1.0, abs(ve)), (ra, re_)
            else:
                assert va == ve, (ra, re_)
