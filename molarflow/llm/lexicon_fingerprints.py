"""Document fingerprints from the words of a lexicon.

Words that nearly every document has say nothing about a text, and words that
hardly any other has are often typing errors.  The lexicon is what lies between:
words within a band of inverse document frequency.  It is cut at random into
many small lexicons.  For each of them, a document's distinct words in it are
sorted and hashed, and the fingerprint lists these hashes.  An edit changes only
the hashes of those small lexicons that hold an added or removed word.

A second family of small lexicons covers a sixteenth of the words, so that long
texts, which have words in every lexicon of the first family, still compare by
hashes of one or two words each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACE, text_or_empty, words

LEXICONS = 64
# Of the second family's hashes, so many are needed to rely on it alone.
ENOUGH = 12
# Lexicons of up to so many words (some 50 MB) are sent to every executor.
SENT_WORDS = 1_000_000


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(words(F.lower(text)))


def build_lexicon(docs: DataFrame, least_idf: float = 2.8, most_idf: float = 6.2) -> DataFrame:
    """word and slot: the words of the band, each with the small lexicons it is
    in (one or two).

    A word's inverse document frequency is ln(documents / documents with it).
    All documents are counted.  The band bounds the lexicon: it holds at most
    e ** most_idf (about 500) times as many words as a document has distinct
    ones on average.
    """
    documents = docs.count()
    share = F.count(F.lit(1)) / F.lit(max(documents, 1))
    counts = (docs.select(F.explode(_distinct_words(text_or_empty())).alias("word"))
              .groupBy("word").agg((-F.log(share)).alias("idf")))
    place = F.pmod(F.xxhash64("word", F.lit(11)), F.lit(16 * LEXICONS)).cast("int")
    slots = F.array(place % LEXICONS, F.when(place < LEXICONS, F.pmod(
        F.xxhash64("word", F.lit(12)), F.lit(LEXICONS)).cast("int") + LEXICONS))
    return counts.where(F.col("idf").between(least_idf, most_idf)).select(
        "word", F.array_compact(slots).alias("slots"))


def _hash_digits(value: Column, digits: int = 4) -> Column:
    return F.right(F.lpad(F.lower(F.hex(F.xxhash64(value))), 16, "0"), F.lit(digits))


def fingerprint_texts(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``texts`` with marks, its fingerprint as an array, instead of text.

    The other columns together must tell the rows apart, or equal rows become
    one.  A mark is the number of a small lexicon (two hex digits) and the hash
    of the text's sorted words in it (four).  A text without any word of the
    lexicon has one mark for the whole text, and one without words has none.
    ``lexicon``: a stored table from ``build_lexicon``; while it is small enough to
    be sent to every executor, the texts' words are not shuffled.
    """
    key = [c for c in texts.columns if c != "text"]
    text = text_or_empty()
    # Every text also has the empty word, so that none is lost in the join.
    nothing = texts.sparkSession.range(1).select(F.lit("").alias("word"), F.array(F.lit(-1)).alias("slots"))
    slots = lexicon.union(nothing).select(F.col("word").alias("_word"), F.col("slots").alias("_slots"))
    if lexicon.count() <= SENT_WORDS:
        slots = F.broadcast(slots)
    whole = F.regexp_replace(F.lower(text), SPACE, "")
    found = (texts.withColumn("_whole", F.when(whole != "", _hash_digits(whole)))
             .select(*key, "_whole", F.explode(F.array_append(_distinct_words(text), F.lit(""))).alias("_word"))
             .join(slots, "_word")
             .select(*key, "_whole", "_word", F.explode("_slots").alias("_slot"))
             .groupBy(*key, "_whole", "_slot").agg(F.sort_array(F.collect_list("_word")).alias("_words")))
    mark = F.concat(F.lpad(F.lower(F.hex("_slot")), 2, "0"), _hash_digits(F.col("_words")))
    marks = F.sort_array(F.collect_list(F.when(F.col("_slot") >= 0, mark)))
    return found.groupBy(*key, "_whole").agg(marks.alias("marks")).withColumn("marks", F.when(
        (F.size("marks") == 0) & F.isnotnull("_whole"),
        F.array(F.concat(F.lit("ff"), "_whole"))).otherwise(F.col("marks"))).drop("_whole")


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1, the share of small lexicons in which two texts have the same
    words, of those in which either has any.  Equal fingerprints give 1."""
    def share(x: Column, y: Column) -> tuple[Column, Column]:
        used = lambda marks: F.transform(marks, lambda m: F.left(m, F.lit(2)))
        either = F.size(F.array_union(used(x), used(y)))
        return F.size(F.array_intersect(x, y)) / F.greatest(either, F.lit(1)), either

    second = lambda marks: F.filter(marks, lambda m: m >= f"{LEXICONS:02x}")
    first = lambda marks: F.filter(marks, lambda m: m < f"{LEXICONS:02x}")
    fine, held = share(second(a), second(b))
    coarse, _ = share(first(a), first(b))
    return F.when(a == b, 1.0).when(held >= ENOUGH, fine).otherwise(coarse)
