"""Each operator applied to the named tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from . import (exact_dedup, html_text, mixing, near_dedup, packing, quality_rules, secrets,
               token_files, url_filter)
from . import vector_codes as quantiser
from .common import stored
from .tokens import tokenizer_json


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that a mix by source weight takes of it."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its quality measures and verdict."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = stored(quality_rules.measure_quality(docs).drop("text"), "quality")
    return quality_rules.judge_quality(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "class_distance", "word_distance")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_json()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_files_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's ids as read back from newly written token files."""
    path = fresh_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_json())
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it is in, by shingles
    of four words."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), width=4)


# Hosts and paths that are always taken or left out.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the rule that fits its URL and the verdict."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).drop("url")


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the secrets in its text."""
    return secrets.find_secrets(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its main text."""
    return html_text.extract_main_text(_table(spark, tables_dir, "pages"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector's code by product quantisation, and its error."""
    vectors = _table(spark, tables_dir, "embeddings")
    books = quantiser.learn_codebooks(vectors)
    coded = stored(quantiser.encode_vectors(vectors, books), "vector-codes")
    return quantiser.add_label_error(coded).select(
        "vec_id", "code", "error", "label_error",
        F.lit(quantiser.codebooks_digest(books)).alias("codebooks_sha256"))
