"""Stage record texts and file-name expressions.

The record texts are output data that downstream readers match byte for byte:
the colon is ASCII and the full stop is the ideographic full stop U+3002.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stage record texts, kept byte for byte:
# preprocess success ("file processed, content length {n} bytes"),
# preprocess failure ("processing failed"),
# inference success ("AI inference result: a pattern was detected for '{p}'"),
# inference failure ("AI inference failed").
PROCESSED_PREFIX = "檔案已處理。內容長度: "
PROCESSED_SUFFIX = " 位元組。"
PROCESS_FAILED = "處理失敗。"
INFERENCE_PREFIX = "AI 推論結果: 針對 '"
INFERENCE_SUFFIX = "' 偵測到特定模式。"
INFERENCE_FAILED = "AI 推論失敗。"

# What Python says when asked for the length of a missing value; a file whose
# bytes could not be read fails with this message.
NULL_CONTENT_ERROR = "object of type 'NoneType' has no len()"

SUCCESS = "SUCCESS"
FAILED = "FAILED"


def processed_info(n_bytes: Column) -> Column:
    """The preprocess success text for a byte count."""
    return F.concat(F.lit(PROCESSED_PREFIX), n_bytes.cast("string"),
                    F.lit(PROCESSED_SUFFIX))


def inference_text(processed: Column) -> Column:
    """The default inference text; a missing feature prints as ``None``."""
    return F.concat(F.lit(INFERENCE_PREFIX),
                    F.coalesce(processed, F.lit("None")),
                    F.lit(INFERENCE_SUFFIX))


def processed_info_py(n_bytes: int) -> str:
    return f"{PROCESSED_PREFIX}{n_bytes}{PROCESSED_SUFFIX}"


def inference_text_py(processed: str | None) -> str:
    return f"{INFERENCE_PREFIX}{processed}{INFERENCE_SUFFIX}"


def file_name(path: Column) -> Column:
    """The last path segment."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_stem(path: Column) -> Column:
    """File name without its last '.' and extension (the whole name if none)."""
    name = file_name(path)
    return F.when(F.instr(name, ".") > 0,
                  F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)


def file_type(path: Column) -> Column:
    """'nii.gz' for gzipped NIfTI, else the lower-cased last extension, else ''."""
    name = file_name(path)
    return (F.when(F.lower(name).endswith(".nii.gz"), F.lit("nii.gz"))
            .when(F.instr(name, ".") > 0,
                  F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1)))
            .otherwise(F.lit("")))


def study_patient(path: Column) -> Column:
    """Patient id of a study file: the segment after 'teeth_data/', else null."""
    pid = F.regexp_extract(path, r"/teeth_data/([^/]+)/", 1)
    return F.when(pid != "", pid)
