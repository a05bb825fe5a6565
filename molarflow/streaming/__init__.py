"""Structured Streaming jobs: stage 1 and stage 2 on arriving data, the
keyed feature store, the pose table and hourly activity counts."""
