"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each function takes (spark, docs, sf_dir)
and returns a DataFrame, which is written as Parquet and read again as the next
one's ``docs``.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molarflow.llm.common import only, restored, stored
from molarflow.llm.exact_dedup import exact_duplicates
from molarflow.llm.mixing import mix_sources
from molarflow.llm.near_dedup import near_duplicates, with_row_keys
from molarflow.llm.packing import pack_sequences
from molarflow.llm.quality_rules import judge_quality, measure_quality
from molarflow.llm.tokens import tokenizer_json


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail a quality rule go; so do those without a text."""
    measured = stored(measure_quality(only(docs, "lang", "text")), "measured")
    return restored(judge_quality(measured).where("kept"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, white space aside, one stays."""
    return restored(exact_duplicates(only(docs, "doc_id", "text")).where("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    rows, key = with_row_keys(docs)
    copies = near_duplicates(rows, key=key).where("not kept").select(F.col("row_key").alias(key))
    return rows.join(copies, key, "left_anti").select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A document is repeated as often as the mix takes it."""
    mixed = mix_sources(only(docs, "doc_id", "text", "source")).where("copies > 0")
    return restored(mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each training sequence, with its token ids."""
    return pack_sequences(docs, tokenizer_json())


STAGES = [
    ("quality rules", drop_poor_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
