"""Keyed tables kept in parts, of which a merge rewrites only what changes.

A key always belongs to the same part, by its hash.  A merge reads the parts
that its rows belong to, writes the parts in which a row is new or newer as new
files, one for each part, and then commits a list that says where every part
lies now.  Readers and the next merge go by the newest complete list, so a merge
that stops leaves the table as it was.  Merging the same rows again changes
nothing and commits nothing.

Files that no list needs any more stay where they are; ``replaced_folders``
names them for whoever looks after the storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_work_dir

PARTS = 32


def complete_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the subfolders that a finished Spark write left, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [s.getPath() for s in fs.listStatus(path)]
    return sorted(p.getName() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def _commits(spark: SparkSession, folder: str) -> list[str]:
    return complete_folders(spark, f"{folder.rstrip('/')}/commits")


def part_folders(spark: SparkSession, folder: str) -> dict[int, str]:
    """Where each part of the table lies, by the newest commit."""
    names = _commits(spark, folder)
    if not names:
        return {}
    rows = spark.read.schema("part int, path string").json(f"{folder.rstrip('/')}/commits/{names[-1]}")
    return {r.part: r.path for r in rows.collect()}


def replaced_folders(spark: SparkSession, folder: str) -> list[str]:
    """Part folders of earlier commits that the newest one no longer needs."""
    root = f"{folder.rstrip('/')}/commits"
    older = [f"{root}/{name}" for name in _commits(spark, folder)[:-1]]
    if not older:
        return []
    paths = spark.read.schema("part int, path string").json(older).select("path").distinct().collect()
    return sorted({r.path for r in paths} - set(part_folders(spark, folder).values()))


def _read(spark: SparkSession, folder: str, names: list[str], schema: T.StructType | str) -> DataFrame:
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder.rstrip('/')}/{n}" for n in names])


def read_table(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """The whole table as it is now; empty before the first merge."""
    return _read(spark, folder, list(part_folders(spark, folder).values()), schema)


def part_of(key: str, parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def merge(spark: SparkSession, folder: str, rows: DataFrame, key: str, order: Sequence[str],
          parts: int = PARTS) -> set[int]:
    """Merge ``rows`` into the table at ``folder``; returns the parts rewritten.

    Of the rows with one ``key`` the greatest by the columns of ``order`` stays,
    a stored one if they are equal in these.  ``parts`` must not change during a
    table's life, and one merge runs at a time.
    """
    folder, columns = folder.rstrip("/"), [T.StructField(f.name, f.dataType) for f in rows.schema]
    schema = T.StructType(columns)
    held = fresh_work_dir(spark, "merge")
    rows.withColumn("_part", part_of(key, parts)).write.parquet(held)
    rows = spark.read.schema(T.StructType([*columns, T.StructField("_part", T.IntegerType())])).parquet(held)
    now = part_folders(spark, folder)

    def newest(of: Sequence[int]) -> DataFrame:
        """The greatest row of each key in these parts, and whether it is stored."""
        stored = _read(spark, folder, [now[p] for p in of if p in now], schema)
        both = stored.select("*", part_of(key, parts).alias("_part"), F.lit(True).alias("_stored")).unionByName(
            rows.where(F.col("_part").isin(list(of))).withColumn("_stored", F.lit(False)))
        rest = [c for c in schema.names if c not in order and c != key]
        best = F.max(F.struct(*order, "_stored", *rest)).alias("best")
        return both.groupBy("_part", key).agg(best).select(
            "_part", "best._stored", *[F.col(c if c == key else f"best.{c}") for c in schema.names])

    # At most as many numbers as the table has parts.
    touched = [r[0] for r in rows.select("_part").distinct().collect()]
    changed = {r[0] for r in newest(touched).where("not _stored").select("_part").distinct().collect()}
    if not changed:
        return changed
    name = f"data/{uuid.uuid4().hex}"
    (newest(sorted(changed)).drop("_stored").repartition("_part")
     .write.partitionBy("_part").parquet(f"{folder}/{name}"))
    now |= {p: f"{name}/_part={p}" for p in changed}
    number = len(_commits(spark, folder))
    spark.createDataFrame(sorted(now.items()), "part int, path string").coalesce(1).write.json(
        f"{folder}/commits/{number:08d}-{uuid.uuid4().hex[:8]}")
    return changed


def merge_log(stored: DataFrame, rows: DataFrame, key: str, order: Sequence[str], run: str) -> DataFrame:
    """What merging ``rows`` run by run, in ascending order, does to ``stored``.

    One row per value of ``run`` in ``rows``: paths (distinct keys), inserted,
    updated, outdated and stored, the table's size afterwards.  Rows without a
    key count for their run's presence only.  Of a run's rows for a key only the
    greatest by ``order`` counts.
    """
    from pyspark.sql import Window

    rank = F.struct(*order)
    best = rows.groupBy(run, key).agg(F.max(rank).alias("rank"))
    before = stored.select(F.col(key), rank.alias("had"))
    earlier = Window.partitionBy(key).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    had = F.greatest(F.max("rank").over(earlier), F.col("had"))
    steps = (best.where(F.col(key).isNotNull()).join(before, key, "left")
             .withColumn("had", had).groupBy(run).agg(
                 F.count("*").alias("paths"), F.count_if(F.isnull("had")).alias("inserted"),
                 F.count_if(F.col("rank") > F.col("had")).alias("updated"),
                 F.count_if(F.col("rank") <= F.col("had")).alias("outdated")))
    counts = rows.select(run).distinct().join(steps, run, "left").fillna(0)
    # One row per run: few enough for one running sum.
    total = F.sum("inserted").over(Window.orderBy(run))
    return counts.withColumn("stored", total + F.lit(stored.count()))
