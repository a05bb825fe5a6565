"""File sources and sinks: binary file scans, JSON Lines records, listings.

A listing is any DataFrame with the columns of a binary file scan
(``path``, ``length``, ``content`` and a modification time).  It can come from
``scan_binary_files`` or from a stored table of objects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_lines import FEATURE_SCHEMA, parse_record
from ..functions.text import file_name


def scan_binary_files(spark: SparkSession, path: str, glob: str | None = None,
                      recursive: bool = False, skip_unreadable: bool = False,
                      small_files: bool = False) -> DataFrame:
    """One row per file with its bytes, as Spark's binary file source reads it.

    The source skips zero-byte files and names starting with '.' or '_', and
    does not enter subfolders unless ``recursive`` is set.  The columns are
    renamed to the listing schema (``modification_time``).  A file whose bytes
    cannot be read fails the query, or is left out with ``skip_unreadable``.
    Spark plans a task for every few dozen files, however small they are; with
    ``small_files``, up to sixteen such tasks become one where there are many.
    """
    reader = spark.read.format("binaryFile").option("ignoreCorruptFiles", skip_unreadable)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(path).withColumnRenamed("modificationTime",
                                                "modification_time")
    if not small_files:
        return files
    tasks = files.rdd.getNumPartitions()
    return files.coalesce(max(4 * spark.sparkContext.defaultParallelism, -(-tasks // 16)))


def directory_files(listing: DataFrame, folder: str) -> DataFrame:
    """Rows of a listing that a non-recursive binary scan of ``folder`` reads.

    Direct children only (no further '/'), names not starting with '.' or
    '_', and non-zero length, which is what the binary file source returns
    for a folder.
    """
    prefix = folder if folder.endswith("/") else folder + "/"
    rest = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    name = file_name(F.col("path"))
    return listing.where(
        F.col("path").startswith(prefix) & (F.instr(rest, "/") == 0)
        & (rest != "") & ~name.startswith(".") & ~name.startswith("_")
        & (F.col("length") != 0))


def distinct_paths(listing: DataFrame, *columns: str | Column,
                   unique_paths: bool = False) -> DataFrame:
    """One row per path with the given columns.

    Rows that share a path are copies, so any one of them stands for the
    path.  Project before calling: the shuffle moves only the selected
    columns.  A binary file scan is already unique by path; pass
    ``unique_paths=True`` to skip the shuffle.
    """
    cols = [F.col("path")] + [F.col(c) if isinstance(c, str) else c
                              for c in columns]
    projected = listing.select(*cols)
    return projected if unique_paths else projected.dropDuplicates(["path"])


def drop_path_copies(listing: DataFrame) -> DataFrame:
    """Keep one row per path without moving file bodies through a shuffle.

    In a listing read from Parquet each row has a stable identity, its file
    and row index, and only (path, identity) pairs are shuffled to find the
    copies beyond the first.  They are sent to the scan as bit masks: at most
    a bit for each row of the listing, and a file name for every 1024 rows,
    however many copies there are.  A listing from elsewhere has no such
    identity, and its rows are de-duplicated by a shuffle on the path.
    """
    from pyspark.errors import AnalysisException

    try:
        ident = listing.select(
            "path", F.col("_metadata.file_path").alias("_mf"),
            F.col("_metadata.row_index").alias("_mr"))
    except AnalysisException:
        return listing.dropDuplicates(["path"])
    first = ident.groupBy("path").agg(
        F.min(F.struct("_mf", "_mr")).alias("_first"),
        F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    # Sixteen masks of 64 rows each.
    bits = [F.expr(f"bit_or(if(shiftright(_mr, 6) % 16 = {i}, "
                   "shiftleft(1L, int(_mr % 64)), 0L))") for i in range(16)]
    masks = (ident.join(first, "path")
             .where(F.struct("_mf", "_mr") != F.col("_first"))
             .groupBy("_mf", F.shiftright("_mr", 10).alias("_block"))
             .agg(F.array(*bits).alias("_masks")))
    tagged = listing.withColumns({
        "_mf": F.col("_metadata.file_path"), "_mr": F.col("_metadata.row_index"),
        "_block": F.shiftright(F.col("_metadata.row_index"), 10)})
    is_copy = F.expr("shiftrightunsigned(_masks[int(shiftright(_mr, 6) % 16)], "
                     "int(_mr % 64)) & 1") == 1
    return (tagged.join(F.broadcast(masks), ["_mf", "_block"], "left")
            .where(~F.coalesce(is_copy, F.lit(False))).select(listing.columns))


def write_binary_files(files: DataFrame, folder: str) -> int:
    """Write each row of ``files`` (name, content) as a file of its own.

    ``name`` may hold folders.  A file appears under its name only once it is
    whole, and replaces an older one, so a task or a job that runs again leaves
    the same files.  ``folder`` is a path or address on storage that every
    executor reaches.  Returns the number of files written.
    """
    def write(batches):
        import posixpath
        import uuid

        import pyarrow as pa
        from pyarrow import fs

        if "://" in folder or folder.startswith("file:"):
            storage, root = fs.FileSystem.from_uri(
                "file://" + folder[5:] if folder.startswith("file:/") and folder[5:7] != "//" else folder)
        else:
            storage, root = fs.LocalFileSystem(), folder
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                target = posixpath.join(root, name)
                parent, base = posixpath.split(target)
                storage.create_dir(parent, recursive=True)
                partial = posixpath.join(parent, f".{base}-{uuid.uuid4().hex}")
                with storage.open_output_stream(partial) as out:
                    out.write(content.as_buffer())
                storage.move(partial, target)
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], ["files"])

    done = files.select("name", "content").mapInArrow(write, "files long")
    return done.agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def scan_json_records(spark: SparkSession, path: str,
                      schema: T.StructType = FEATURE_SCHEMA) -> DataFrame:
    """Records of JSON Lines files under a declared schema, no inference.

    Lines are parsed strictly: a line that is not exactly one JSON object
    gives a row whose fields are all null, and an empty folder gives an empty
    DataFrame instead of an analysis error.
    """
    lines = spark.read.text(path)
    parsed = parse_record(F.col("value"), schema).alias("r")
    return lines.select(parsed).select(
        *[F.col("r")[f.name].alias(f.name) for f in schema.fields])


# Names a Spark write leaves in its output folder.
_OUTPUT_NAME = r"^(part-.*|_SUCCESS|_committed_.*|_started_.*|\..*\.crc|_temporary)$"


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is absent or holds only files that a Spark write
    leaves (part files, _SUCCESS, checksums): replacing a job's output folder
    must never delete anything else that happens to be there."""
    import re

    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return
    if not fs.getFileStatus(hpath).isDirectory():
        raise ValueError(f"output path {path!r} is a file, not a folder")
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not re.match(_OUTPUT_NAME, name):
            raise ValueError(
                f"output folder {path!r} holds {name!r}, which no earlier run "
                "wrote; refusing to replace it")


def replace_folder(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` as the new content of a job's output folder, refusing a
    folder that holds anything but earlier Spark output."""
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").format(fmt).save(path)


def write_json_overwrite(df: DataFrame, path: str) -> None:
    """Replace a job's output folder with JSON Lines (null fields are
    omitted per line); a folder holding anything else is refused."""
    check_replaceable(df.sparkSession, path)
    df.write.mode("overwrite").json(path)
