"""Token ids as Parquet files, in ascending document order.

One row a document: doc_id, part (the number of the range of ids it is in),
part_start (ids of the part before it), n_tokens and ids, a list of 32-bit
integers.  Dictionary encoding stores an id in as many bits as the part's
vocabulary needs; row groups and pages are small, and their indexes let a
reader fetch single documents, or the metadata columns without any ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import text_or_empty
from .tokens import lots_of_texts, worker_encoder

END = b"\0\0\0\0"

SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str,
                      row_group_bytes: int = 32 << 20, page_rows: int = 1000) -> None:
    """Encode every whole text, end it with id 0 and write the files to the new
    folder ``path``.

    ``tokenizer`` is a tokenizer file's content.  A null or empty text has only
    the end id.  Rows that share a doc_id follow each other in the order of
    their texts.  An empty table gives files without rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encoder, part, start = worker_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for some in lots_of_texts(batch):
                ids = [x + END for x in encoder.encode_all(some.column(1).to_pylist())]
                ends = np.cumsum([0] + [len(x) // 4 for x in ids])
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.array(np.full(len(ids), part, np.int32)),
                    pa.array(start + ends[:-1]), pa.array(np.diff(ends)),
                    pa.ListArray.from_arrays(
                        pa.array(ends, pa.int32()),
                        pa.array(np.frombuffer(b"".join(ids), "<i4")))],
                    ["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(ends[-1])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, SCHEMA)
     .write.option("compression", "zstd")
     .option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files`` with ``start``: how many ids all
    documents before them have."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    # One row a part, as many as the writing job had tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
               .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    return (rows.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("part_start")).alias("start"), "ids"))


def token_checksums(rows: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (unsigned, of the ids as
    little-endian unsigned 32-bit integers) of ``read_token_files``."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy()
            ids = memoryview(np.ascontiguousarray(
                lists.values.to_numpy(zero_copy_only=False).astype("<i4"))).cast("B")
            crc = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype("i8")),
                 pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "ids").mapInArrow(
        sums, "doc_id long, start long, n_tokens long, ids_crc32 long")
