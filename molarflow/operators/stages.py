"""The two stage operators and per-row failure capture.

Stage 1 turns each raw file into a feature record with its byte count; stage 2
turns each successful feature record into an inference record.  Both record a
failure as a row instead of failing the job.  The default computations are
column expressions (no Python on executors); a caller-supplied model runs
through ``safe_map``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import (FAILED, INFERENCE_FAILED, NULL_CONTENT_ERROR,
                              PROCESS_FAILED, SUCCESS, inference_text,
                              processed_info)

FEATURE_COLUMNS = ("file_path", "processed_info", "status", "error_message")
RESULT_COLUMNS = ("file_path", "inference_result", "status", "error_message")


def filter_success(df: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'SUCCESS'; null and other spellings drop."""
    return df.where(F.col("status") == F.lit(SUCCESS))


def preprocess_files(files: DataFrame) -> DataFrame:
    """Stage 1: one feature record per file.

    A readable file gets its byte count; a file whose content is null gets a
    FAILED record with the message Python gives for ``len(None)``.
    """
    counted = files.select(
        "path", F.col("content").isNotNull().alias("readable"),
        F.octet_length(F.col("content")).alias("n_bytes"))
    return preprocess_counted(counted)


def preprocess_counted(files: DataFrame) -> DataFrame:
    """Stage 1 from ``path``, ``readable`` and ``n_bytes`` columns.

    Counting where the bytes are read and passing only the count on keeps
    file bodies out of any later shuffle.
    """
    ok = F.col("readable")
    return files.select(
        F.col("path").alias("file_path"),
        F.when(ok, processed_info(F.col("n_bytes")))
        .otherwise(F.lit(PROCESS_FAILED)).alias("processed_info"),
        F.when(ok, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(ok, F.lit(None).cast("string"))
        .otherwise(F.lit(NULL_CONTENT_ERROR)).alias("error_message"),
    )


def infer_records(features: DataFrame,
                  model: Callable[[str | None], str] | None = None,
                  keep: Sequence[str] = ("file_path",)) -> DataFrame:
    """Stage 2 over records that already passed ``filter_success``.

    The default model is the fixed inference text and cannot fail.  A supplied
    ``model`` maps ``processed_info`` to a string and runs per row through
    ``safe_map``, so a raising record becomes a FAILED row.
    """
    if model is None:
        return features.select(
            *[F.col(c) for c in keep],
            inference_text(F.col("processed_info")).alias("inference_result"),
            F.lit(SUCCESS).alias("status"),
            F.lit(None).cast("string").alias("error_message"))
    return safe_map(features, model, inputs=["processed_info"],
                    output="inference_result",
                    failure_value=INFERENCE_FAILED, keep=keep)


def safe_map(df: DataFrame, fn: Callable[..., str | None],
             inputs: Sequence[str], output: str, failure_value: str | None,
             keep: Sequence[str] = ()) -> DataFrame:
    """Run ``fn`` per row; an exception becomes a FAILED row.

    The result has the ``keep`` columns, ``output`` (a string), ``status`` and
    ``error_message``: one row out per row in.  A result that is not a string
    (or None) also counts as a failure.  Rows travel to Python in Arrow
    batches; only ``keep`` and ``inputs`` columns are sent.
    """
    keep = list(keep)
    inputs = list(inputs)
    for name in keep + inputs:
        if name not in df.columns:
            raise ValueError(f"column {name!r} is not in {df.columns}")
    needed = list(dict.fromkeys(keep + inputs))
    out_schema = T.StructType(
        [df.schema[c] for c in keep]
        + [T.StructField(output, T.StringType(), True),
           T.StructField("status", T.StringType(), True),
           T.StructField("error_message", T.StringType(), True)])

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            cols = {n: batch.column(n).to_pylist() for n in inputs}
            outs, states, errors = [], [], []
            for row in range(batch.num_rows):
                args = [cols[n][row] for n in inputs]
                try:
                    value = fn(*args)
                    if value is not None and not isinstance(value, str):
                        raise TypeError(
                            f"model returned {type(value).__name__}, not str")
                    outs.append(value)
                    states.append(SUCCESS)
                    errors.append(None)
                except Exception as exc:
                    message = str(exc) or type(exc).__name__
                    print(f"failed row {args!r}: {message}", file=sys.stderr)
                    outs.append(failure_value)
                    states.append(FAILED)
                    errors.append(message)
            arrays = [batch.column(c) for c in keep] + [
                pa.array(outs, pa.string()), pa.array(states, pa.string()),
                pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.select(*needed).mapInArrow(run, out_schema)
