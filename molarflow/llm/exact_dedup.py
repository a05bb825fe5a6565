"""Exact duplicates by content sort.

Texts are equal when they are the same bytes once white space is removed.
Sampled splitters range-partition the rows by these bytes, each partition is
sorted (spilling to disk where needed), and equal texts lie next to each other
and are compared in full.

A text that makes up a notable share of the table would put all its copies in
one partition.  A bounded sample finds such texts: their rows are dealt out
over many slots, and their group's size and keeper come from an aggregation
that combines before it shuffles.  The sample only balances the work; it never
changes a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import SPACE, free_name, text_or_empty

ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def exact_duplicates(docs: DataFrame, sample_rows: int = 200_000,
                     heavy_share: float = 0.001, slots: int = 256) -> DataFrame:
    """``docs`` with its group of equal texts; no row is dropped.

    Added columns (one of the same name is replaced): keep_id (doc_id of the
    row that stays), group_size, kept and text_sha256 (lowercase hex of the
    text without white space).  Of equal texts the one with the most code
    points stays, then the smallest doc_id; of fully repeated rows exactly one
    is kept.  A null text counts as empty, and all empty texts are equal.  An
    empty table gives an empty result.

    ``heavy_share``: texts with at least this share of the sample are dealt
    out over ``slots``; there are at most 1 / heavy_share of them.
    """
    df = docs.drop(*ADDED)
    body, size, slot, best, heavy = (free_name(df, x) for x in (
        "_body", "_size", "_slot", "_best", "_heavy"))
    df = (df.withColumn(size, F.length(text_or_empty()))
          .withColumn(body, F.regexp_replace(text_or_empty(), SPACE, ""))
          .withColumn("text_sha256", F.sha2(F.encode(body, "UTF-8"), 256)))

    rows = max(docs.count(), 1)
    share = min(1.0, sample_rows / rows)
    least = max(32, int(heavy_share * share * rows))
    common = [r[0] for r in df.sample(share, seed=7).groupBy("text_sha256").count()
              .where(F.col("count") >= least).select("text_sha256").collect()]

    # The order that decides which copy stays, as one comparable value.
    choice = F.struct((-F.col(size)).alias("size"), F.col("doc_id").alias("id"))
    groups = (df.where(F.col("text_sha256").isin(common))
              .groupBy(F.col("text_sha256").alias(heavy))
              .agg(F.min(choice).alias(best), F.count(F.lit(1)).alias("group_size")))

    df = df.withColumn(slot, F.pmod(F.xxhash64("doc_id"), F.when(
        F.col("text_sha256").isin(common), F.lit(slots)).otherwise(F.lit(1))))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Splitters are sampled to the driver, so they hold the beginning of the
    # bytes and a digest of the rest instead of whole texts.
    start, first = free_name(df, "_start"), free_name(df, "_first")
    equal = Window.partitionBy(start, "text_sha256", slot, body)
    df = (df.withColumn(start, F.substring(body, 1, 32))
          .repartitionByRange(parts, start, "text_sha256", slot)
          .withColumn(first, F.row_number().over(equal.orderBy(F.desc(size), "doc_id")))
          .withColumn("keep_id", F.first("doc_id").over(
              equal.orderBy(F.desc(size), "doc_id")))
          .withColumn(slot, F.count(F.lit(1)).over(equal)))
    # Bounded by 1 / heavy_share rows.
    df = df.join(F.broadcast(groups), F.col("text_sha256") == F.col(heavy), "left")
    keep = F.coalesce(F.col(f"{best}.id"), F.col("keep_id"))
    return (df.withColumn("keep_id", keep)
            .withColumn("kept", (F.col(first) == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
                        & F.coalesce(F.col(f"{best}.size") == -F.col(size), F.lit(True)))
            .withColumn(slot, F.coalesce("group_size", slot))
            .drop("group_size").withColumnRenamed(slot, "group_size")
            .select(*[c for c in docs.columns if c not in ADDED], *ADDED))
