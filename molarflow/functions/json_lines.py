"""Strict parsing of stage record lines (JSON Lines text).

Spark's JSON reader is lenient: it accepts trailing text after an object,
single quotes and NaN.  A stage record line is valid only when, trimmed of
white space, it is exactly one JSON object.  Wrapping the trimmed line in
``[...]`` and parsing it as an array with strict options makes Jackson reject
trailing or concatenated text, so the whole check runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_FIELDS = ("file_path", "processed_info", "status", "error_message")
RESULT_FIELDS = ("file_path", "inference_result", "status", "error_message")

FEATURE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FEATURE_FIELDS])
RESULT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RESULT_FIELDS])

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "mode": "PERMISSIVE",
    # The parser's default limits would reject valid lines.
    "maxNestingDepth": str(2 ** 31 - 1),
    "maxNumLen": str(2 ** 31 - 1),
    "maxStringLen": str(2 ** 31 - 1),
}

_OBJECT_SHAPE = r"(?s)^\s*\{.*\}\s*$"

# Verdicts of a stage-1 line, in the order they are tested.
MALFORMED, NO_PATH, BAD_STATUS, OK = "malformed", "no_path", "bad_status", "ok"


def parse_record(line: Column, schema: T.StructType = FEATURE_SCHEMA) -> Column:
    """struct(valid, <schema fields>) of a line; fields are null when invalid."""
    array_type = T.ArrayType(schema)
    wrapped = F.from_json(F.concat(F.lit("["), line, F.lit("]")), array_type,
                          _STRICT)
    valid = (line.isNotNull() & line.rlike(_OBJECT_SHAPE)
             & wrapped.isNotNull() & (F.size(wrapped) == 1))
    valid = F.coalesce(valid, F.lit(False))
    first = wrapped[0]
    return F.struct(valid.alias("valid"),
                    *[F.when(valid, first[f.name]).alias(f.name)
                      for f in schema.fields])


def verdict(parsed: Column) -> Column:
    """malformed, no_path, bad_status or ok for a parsed stage-1 record."""
    return (F.when(~parsed["valid"], F.lit(MALFORMED))
            .when(parsed["file_path"].isNull() | (parsed["file_path"] == ""),
                  F.lit(NO_PATH))
            .when(~F.coalesce(parsed["status"].isin("SUCCESS", "FAILED"),
                              F.lit(False)), F.lit(BAD_STATUS))
            .otherwise(F.lit(OK)))
