"""Shared pieces: what counts as a word, and tables stored between steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import fresh_work_dir

# White space is the space and the five ASCII control characters from tab to
# carriage return; a word is a run of anything else.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text; splitting is faster than collecting matches."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.filter(F.split(trimmed, SPACE, -1), lambda w: w != "")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read
    it back: the lineage ends there, and a lost executor costs no rework."""
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used`` and all others in one struct, so that an
    operator's own columns cannot replace them; ``restored`` undoes it."""
    others = [c for c in docs.columns if c not in used]
    return docs.select(*[c for c in used if c in docs.columns],
                       F.struct(*others, F.lit(0).alias("_")).alias("other_columns"))


def restored(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``df`` with the columns of ``docs``, from which it was made."""
    inside = df.schema["other_columns"].dataType.names
    return df.select(*[F.col(f"other_columns.`{c}`") if c in inside else F.col(f"`{c}`") for c in docs.columns])
