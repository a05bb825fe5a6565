"""Tables kept in parts and the restartable daily run."""

import datetime

import pytest

from molarflow.plans import refresh
from molarflow.sources import parts

UTC = datetime.timezone.utc
SCHEMA = "key string, at int, text string"


def day(n):
    return datetime.datetime(2025, 5, n, tzinfo=UTC)


def rows(spark, folder):
    return {r.key: (r.at, r.text) for r in parts.read_table(spark, folder, SCHEMA).collect()}


def test_merge_rewrites_only_changed_parts(spark, scratch):
    first = spark.createDataFrame([(f"k{i}", 1, "old") for i in range(50)] + [("k0", 0, "older"), (None, 1, "x")],
                                  SCHEMA)
    assert len(parts.merge(spark, scratch, first, "key", ["at"], parts=8)) == 8
    before = parts.part_folders(spark, scratch)
    news = spark.createDataFrame([("k3", 2, "new"), ("k4", 0, "outdated"), ("k5", 1, "equal")], SCHEMA)
    changed = parts.merge(spark, scratch, news, "key", ["at"], parts=8)
    after = parts.part_folders(spark, scratch)
    assert len(changed) == 1 and {p for p in after if after[p] != before[p]} == changed
    expected = {f"k{i}": (1, "old") for i in range(50)} | {"k3": (2, "new"), None: (1, "x")}
    assert rows(spark, scratch) == expected
    assert parts.replaced_folders(spark, scratch) == [before[p] for p in changed]
    # The same rows again change nothing.
    assert parts.merge(spark, scratch, news, "key", ["at"], parts=8) == set()
    assert parts.part_folders(spark, scratch) == after


def test_a_merge_that_stops_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    parts.merge(spark, scratch, spark.createDataFrame([("a", 1, "one")], SCHEMA), "key", ["at"])
    newer = spark.createDataFrame([("a", 2, "two"), ("b", 1, "one")], SCHEMA)
    with monkeypatch.context() as stopped:
        stopped.setattr(parts, "_commits", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt)
                        if stopped_at_commit.pop() else real(*_))
        real, stopped_at_commit = parts.complete_folders, [True]
        with pytest.raises(KeyboardInterrupt):
            parts.merge(spark, scratch, newer, "key", ["at"])
    assert rows(spark, scratch) == {"a": (1, "one")}
    parts.merge(spark, scratch, newer, "key", ["at"])
    assert rows(spark, scratch) == {"a": (2, "two"), "b": (1, "one")}


def test_merge_log_counts_runs_in_order(spark):
    stored = spark.createDataFrame([("a", 5, "")], SCHEMA)
    made = spark.createDataFrame([(1, "a", 4), (1, "b", 1), (1, "b", 2), (2, "a", 6), (2, "b", 2), (3, None, None),
                                  (4, "b", 1), (4, "c", 1)], "run int, key string, at int")
    log = parts.merge_log(stored, made, "key", ["at"], "run").orderBy("run").collect()
    assert [tuple(r) for r in log] == [(1, 2, 1, 0, 1, 2), (2, 2, 0, 1, 1, 2), (3, 0, 0, 0, 0, 2), (4, 2, 1, 0, 1, 3)]


@pytest.fixture()
def stores(spark, scratch):
    """A filled store, and raw files that need either, both or none of the stages."""
    def fill(name):
        store = f"{scratch}/{name}"
        refresh.merge_features(spark, store, spark.createDataFrame(
            [("done", "N: 1", "SUCCESS", None, 1, day(3), "f", 1), ("changed", "N: 1", "SUCCESS", None, 1, day(3), "f", 2),
             ("failed", "bad", "FAILED", "why", 1, day(3), "f", 3), ("gone", "N: 9", "SUCCESS", None, 1, day(5), "f", 4)],
            refresh.FEATURES))
        refresh.merge_results(spark, store, spark.createDataFrame(
            [(p, "text", s, None, 1, day(d)) for p, s, d in (
                ("done", "SUCCESS", 4), ("changed", "SUCCESS", 4), ("gone", "SUCCESS", 4), ("other", None, 4),
                ("orphan", "FAILED", 4))], "file_path string, inference_result string, status string, "
            "error_message string, run_id long, written_at timestamp"))
        return store
    raw = spark.createDataFrame([("done", day(1), True, 1), ("changed", day(4), True, 2), ("failed", day(1), True, 3),
                                 ("new", day(1), True, 4), ("unreadable", day(1), False, None)],
                                "path string, modification_time timestamp, readable boolean, n_bytes int")
    return fill, raw


def contents(spark, store):
    tables = [(f"{store}/features", refresh.FEATURES), (f"{store}/results", refresh.RESULTS)]
    return [sorted(parts.read_table(spark, *t).collect(), key=lambda r: r.file_path) for t in tables]


def test_daily_run_does_what_is_due_and_survives_stops(spark, stores):
    fill, raw = stores
    clean = fill("clean")
    run = refresh.refresh(spark, clean, raw, now=day(20))
    made = {r.file_path: (r.preprocessed, r.inferred, r.feature_status, r.result_status)
            for r in refresh.store_overview(spark, clean, run).collect()}
    ok = "SUCCESS"
    assert made == {"done": (False, False, ok, ok), "changed": (True, True, ok, ok), "failed": (True, True, ok, ok),
                    "gone": (False, True, ok, ok), "new": (True, True, ok, ok),
                    "unreadable": (True, False, "FAILED", None), "orphan": (False, False, None, "FAILED")}

    for steps in range(1, 4):
        store = fill(f"stopped-{steps}")
        begun = refresh.begin_run(spark, store, day(20))
        if steps > 1:
            refresh.stage_one(spark, store, raw, begun)
        if steps > 2:
            refresh.stage_two(spark, store, begun)
        assert refresh.refresh(spark, store, raw, now=day(21)) == run
        assert contents(spark, store) == contents(spark, clean)

    texts = lambda: [[tuple(r)[:3] for r in table] for table in contents(spark, clean)]
    before = texts()
    assert refresh.refresh(spark, clean, raw, now=day(22)) == run + 1 and texts() == before


def test_stream_log_is_absorbed_once(spark, scratch):
    batch = spark.createDataFrame([("a", "N: 1", "SUCCESS", None, 1, day(1), "f", 1)], refresh.FEATURES)
    log, store = f"{scratch}/log", f"{scratch}/store"
    batch.write.parquet(f"{log}/batch=0")
    batch.replace("a", "b").write.parquet(f"{log}/batch=1")
    assert refresh.absorb_stream(spark, store, log) == ["batch=0", "batch=1"]
    assert refresh.absorb_stream(spark, store, log) == []
    assert [r.file_path for r in contents(spark, store)[0]] == ["a", "b"]
