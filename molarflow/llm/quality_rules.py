"""Quality rules: word counts, repetition, and how far a text's make-up is
from what its language usually looks like.

A text is described by two histograms: its characters by class, and its words
by which very common word of the language they are (or none).  Each is
compared with the language's reference histogram, gathered over the whole
table, by Jensen-Shannon distance (base 2, from 0 for equal to 1 for
disjoint).  A short text strays by chance alone, so a histogram is only judged
from a minimum number of words on, and the limit for words widens with the
distance that a sample of that length shows by itself.

``measure_quality`` reads each text once and is a row-wise expression;
``judge_quality`` works on its measures alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import WORD, free_name, text_or_empty, words

# Character classes as regular-expression sets.  White space and everything
# else (mostly lower-case letters) are two more classes.
CHARACTER_CLASSES = ("A-Z", "0-9", r".,;:'\"()?!-", r"#*$%&|<>")
SYMBOLS = CHARACTER_CLASSES.index(r"#*$%&|<>")

# The most frequent words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "a", "in", "is", "that", "it", "for",
           "was", "on"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "sich",
           "mit", "des", "auf"),
    "fr": ("de", "la", "le", "et", "les", "en", "des", "un", "du", "une",
           "que", "est"),
    "es": ("de", "la", "que", "el", "en", "y", "los", "las", "se", "del",
           "un", "por"),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines",
            "n_repeat_words", "class_counts", "common_counts")
VERDICTS = ("class_distance", "word_distance", "base_failed", "kept")


@dataclass(frozen=True)
class QualityLimits:
    """When a text is rejected.

    ``repeat_percent``: share of words inside repeated three-word windows.
    ``class_distance`` and ``word_distance``: largest Jensen-Shannon distances
    from the language's references, each judged from its minimum number of
    words on.
    """

    min_words: int = 50
    repeat_percent: int = 50
    class_distance: float = 0.25
    word_distance: float = 0.12
    class_min_words: int = 50
    word_min_words: int = 100


def _next(col: str, by: int = 1) -> Column:
    """The array column without its first ``by`` elements."""
    return F.slice(col, by + 1, F.greatest(F.size(col), F.lit(1)))


def repeated_window_words(df: DataFrame, word_list: str, out: str) -> DataFrame:
    """Add the number of words that lie in a three-word window which occurs at
    least twice in the array column ``word_list``.

    Windows are compared by a 64-bit hash.  Texts that repeat any are sorted
    by hash and position, so equal windows are neighbours and the cost stays
    n log n for very long texts.  Each step is a column of its own, because
    the next one reads it more than once.
    """
    window, ordered, at = (free_name(df, f"_{k}") for k in ("window", "ordered", "at"))
    w = F.col(word_list)
    return (
        df.withColumn(window, F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))))
        .withColumn(ordered, F.when(
            F.size(F.array_distinct(window)) < F.size(window),
            F.sort_array(F.transform(
                window, lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
            .otherwise(F.array().cast("array<struct<h:bigint,i:int>>")))
        .withColumn(at, F.sort_array(F.array_distinct(F.flatten(F.filter(
            F.zip_with(ordered, _next(ordered), lambda a, b: F.when(
                a["h"] == b["h"], F.array(a["i"], b["i"]))),
            lambda x: x.isNotNull())))))
        .withColumn(out, F.aggregate(
            F.zip_with(at, _next(at), lambda a, b: F.coalesce(
                F.least(b - a, F.lit(3)), F.lit(3))),
            F.lit(0).cast("long"), lambda total, x: total + x))
        .drop(window, ordered, at))


def measure_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each whole text.

    Added columns (one of the same name is replaced): n_words, word_chars
    (code points in words), n_symbols (of ``#*$%&|<>``), n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in
    three-word windows found twice or more) and the histogram counts
    class_counts and common_counts.  A null text counts as empty: all zero.
    """
    df = docs.drop(*MEASURES)
    t, w, lines, mine, hits = (free_name(df, x) for x in (
        "_text", "_words", "_lines", "_mine", "_hits"))
    lang = F.col("lang") if "lang" in docs.columns else F.lit("")
    common = F.array().cast("array<string>")
    for name, listed in COMMON_WORDS.items():
        common = F.when(lang == name, F.array(*map(F.lit, listed))).otherwise(common)
    every = sorted({x for listed in COMMON_WORDS.values() for x in listed})
    classes = [free_name(df, f"_class{i}") for i in range(len(CHARACTER_CLASSES))]
    df = (df.withColumn(t, text_or_empty())
          .withColumn(w, words(F.col(t)))
          .withColumn("n_words", F.size(w).cast("long"))
          .withColumn("word_chars", F.length(F.array_join(w, "")).cast("long"))
          .withColumns({c: F.length(F.regexp_replace(t, f"[^{held}]+", "")).cast("long")
                        for c, held in zip(classes, CHARACTER_CLASSES)})
          .withColumn("n_symbols", F.col(classes[SYMBOLS]))
          .withColumn("class_counts", F.array(
              *classes, F.length(t) - F.col("word_chars"),
              F.col("word_chars") - sum(map(F.col, classes))))
          .withColumn(lines, F.filter(F.split(t, "\n", -1), lambda x: x.rlike(WORD)))
          .withColumn("n_dup_lines", (
              F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
          .withColumn(mine, common)
          .withColumn(hits, F.filter(w, lambda x: x.isin(every)))
          # One expression a word: inside a lambda, the hits would be found
          # anew for each of them.
          .withColumn("common_counts", F.array(*[
              F.size(F.filter(hits, lambda x: x == F.get(mine, F.lit(i)))).cast("long")
              for i in range(max(map(len, COMMON_WORDS.values())))])))
    return (repeated_window_words(df, w, "n_repeat_words")
            .drop(t, w, lines, mine, hits, *classes))


def _with_rest(counts: Column, total: Column) -> Column:
    return F.concat(counts, F.array(total - F.aggregate(
        counts, F.lit(0).cast("long"), lambda a, x: a + x)))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two count histograms."""
    total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x)
    term = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    shares = F.zip_with(p, q, lambda a, b: F.struct(
        F.try_divide(a, total(p)).alias("a"), F.try_divide(b, total(q)).alias("b")))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(shares, F.lit(0.0), lambda s, x: (
        s + (term(x["a"], (x["a"] + x["b"]) / 2)
             + term(x["b"], (x["a"] + x["b"]) / 2)) / 2))))


def judge_quality(measured: DataFrame, limits: QualityLimits = QualityLimits()
                  ) -> DataFrame:
    """``measured`` (from ``measure_quality``) with the verdict of each row.

    Added columns: class_distance and word_distance (null where the text is
    too short to judge, or its language has no common-word list), base_failed
    (too few words or too much repetition) and kept.  An empty text fails.
    The reference of a language is the sum of its rows' counts; all other
    texts share one.  An empty table gives an empty result.
    """
    df = measured.drop(*VERDICTS)
    key, ref = free_name(df, "_language"), free_name(df, "_reference")
    lang = F.col("lang") if "lang" in df.columns else F.lit("")
    df = (df.withColumn(key, F.when(lang.isin(*COMMON_WORDS), lang).otherwise(""))
          .withColumn("common_counts", _with_rest(F.col("common_counts"), F.col("n_words"))))
    sums = lambda c, n: F.array(*[F.coalesce(F.sum(F.get(c, F.lit(i))), F.lit(0))
                                  for i in range(n)])
    refs = df.groupBy(F.col(key).alias(ref)).agg(
        sums("class_counts", len(CHARACTER_CLASSES) + 2).alias(ref + "c"),
        sums("common_counts", 1 + max(map(len, COMMON_WORDS.values()))).alias(ref + "w"))
    # One row for each listed language and one for the rest, at most.
    df = df.join(F.broadcast(refs), F.col(key) == F.col(ref), "left")
    n = F.col("n_words")
    chance = F.sqrt(F.size("common_counts") / (8 * 0.6931 * F.greatest(n, F.lit(1))))
    far = ((F.col("class_distance") > limits.class_distance)
           | (F.col("word_distance") > limits.word_distance + chance))
    return (df
            .withColumn("class_distance", F.when(
                n >= limits.class_min_words, _distance(F.col("class_counts"), F.col(ref + "c"))))
            .withColumn("word_distance", F.when(
                (n >= limits.word_min_words) & (F.col(key) != ""),
                _distance(F.col("common_counts"), F.col(ref + "w"))))
            .withColumn("base_failed", (n < limits.min_words) | (
                100 * F.col("n_repeat_words") > limits.repeat_percent * n))
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
            .drop(key, ref, ref + "c", ref + "w"))
