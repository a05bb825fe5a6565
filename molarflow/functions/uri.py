"""Storage URI expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme://bucket/key: the key loses all leading '/' and any query or fragment.
OBJECT_URI_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)/*([^?#]*)"


def split_object_uri(uri: Column) -> Column:
    """struct(bucket, key) of a storage URI; both null when it does not parse."""
    ok = uri.rlike(OBJECT_URI_PATTERN)
    return F.struct(
        F.when(ok, F.regexp_extract(uri, OBJECT_URI_PATTERN, 1)).alias("bucket"),
        F.when(ok, F.regexp_extract(uri, OBJECT_URI_PATTERN, 2)).alias("key"),
    )


def object_uri(bucket: Column, key: Column, scheme: str = "s3") -> Column:
    """The URI of an inventory object."""
    return F.concat(F.lit(f"{scheme}://"), bucket, F.lit("/"), key)


def with_trailing_slash(uri: Column) -> Column:
    return F.when(uri.endswith("/"), uri).otherwise(F.concat(uri, F.lit("/")))


def top_prefix(key: Column) -> Column:
    """Key up to its first '/', or the whole key when it has none."""
    return F.when(F.instr(key, "/") > 0,
                  F.substring_index(key, "/", 1)).otherwise(key)
