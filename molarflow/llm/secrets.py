"""Secret scans with multipart credential linking.

Some strings are reported wherever they occur: assigned secrets, cloud access
identifiers and long hexadecimal keys.  Others are weak by themselves: a user
name, an endpoint, a random-looking string.  A weak one is reported only when a
complementary part lies within the same scope, a number of characters around
it, and it doesn't overlap a string reported anyway.  That is an interval join
of the spans of a text, cell by cell, which only asks whether a partner exists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored, text_or_empty

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
_TOKEN = "A-Za-z0-9+/_-"

# Kind: (pattern, group whose length counts, least length), in output order.
PATTERNS = {
    "assign": (rf"(?i:(password|passwd|secret|token|api_?key)){_VALUE}([A-Za-z0-9+/_.=-]+)", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "user": (rf"(?i:(username|user|login|client_?id|account)){_VALUE}([A-Za-z0-9@._-]+)", 2, 3),
    "endpoint": (r"\b[a-z][a-z0-9+]{1,15}://[^\x00-\x20\"'<>]+", 0, 10),
    # Begins where a run begins, so a long run is read once.
    "random": (rf"(?<![{_TOKEN}])[{_TOKEN}]{{20,}}+", 0, 20),
}
BASE = ("assign", "access", "hex")
# What makes a weak kind a part of a credential.
COMPLEMENTS = {"user": ("assign", "hex"), "endpoint": ("assign", "access", "hex"),
               "random": ("access", "user")}
KINDS = list(PATTERNS)


def _found(text: Column, kind: str) -> Column:
    """Matches as an array of (kind, number, gap before, size, whether it
    counts), in code points; null for a text without any."""
    pattern, group, least = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    good = lambda v: F.length(v) >= least
    if kind == "random":
        good = lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]")
    sizes = F.zip_with(matches, values, lambda m, v: F.struct(
        F.length(m).alias("size"), good(v).alias("good")))
    # The text around n matches is n + 1 parts; the last has no match after it.
    parts = F.zip_with(F.split(text, pattern, -1), sizes, lambda g, s: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.length(g).alias("gap"),
        s["size"].alias("size"), s["good"].alias("good")))
    return F.when(text.rlike(pattern), F.transform(
        F.filter(parts, lambda p: p["size"].isNotNull()),
        lambda p, i: p.withField("i", i)))


def _list(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """The secrets of each whole text, a row for each row of ``docs``.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (lowercase hex of
    the list of these three kinds' spans) and spans (the list of all spans:
    ``kind:start:end`` by start, then kind, in code points, end exclusive).  A
    null or empty text has none.  An empty table gives an empty result.
    """
    text = F.col("text")
    base = [*BASE, "user"]
    scanned = (docs.select("doc_id", text_or_empty().alias("text"))
               .withColumn("key", F.xxhash64("doc_id", "text"))
               .withColumns({k: _found(text, k) for k in base})
               # The other weak kinds only matter next to one of these.
               .withColumn("near", F.coalesce(*[F.size(k) for k in base]).isNotNull())
               .withColumns({k: F.when(F.col("near"), _found(text, k))
                             for k in PATTERNS if k not in base}))
    empty = F.array().cast(scanned.schema["assign"].dataType)
    rows = stored(scanned.select("doc_id", "key", F.concat(
        *[F.coalesce(k, empty) for k in PATTERNS]).alias("parts")), "secret-parts")

    before = Window.partitionBy("key", "kind").orderBy("i")
    spans = (rows.where(F.size("parts") > 0).dropDuplicates(["key"])
             .select("key", F.inline("parts"))
             .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
             .where("good").select("key", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))
    spans = stored(spans, "secret-spans")

    def partners(kinds: tuple[str, ...]) -> DataFrame:
        """Spans by every cell that a span within ``scope`` may start in."""
        return (spans.where(F.col("kind").isin([KINDS.index(k) for k in kinds]))
                .select("key", F.col("start").alias("s"), F.col("end").alias("e"), F.explode(F.sequence(
                    F.floor((F.col("start") - scope) / scope) - 1,
                    F.floor((F.col("end") + scope) / scope))).alias("cell")))

    reported = spans.where(F.col("kind") < len(BASE))
    for weak, complements in COMPLEMENTS.items():
        # A span may be longer than a cell, so it asks in each that it touches.
        some = spans.where(F.col("kind") == KINDS.index(weak)).withColumn("cell", F.explode(
            F.sequence(F.floor(F.col("start") / scope), F.floor(F.col("end") / scope))))
        other, own = partners(complements), partners(BASE)
        apart = (F.col("s") <= F.col("end") + scope) & (F.col("e") >= F.col("start") - scope)
        overlap = (F.col("s") < F.col("end")) & (F.col("e") > F.col("start"))
        linked = _semi(some, other, apart).drop("cell").distinct()
        covered = _semi(some, own, overlap).drop("cell").distinct()
        reported = reported.unionByName(linked.join(covered, linked.columns, "left_anti"))

    lists = reported.groupBy("key").agg(F.sort_array(F.collect_list(
        F.struct("start", "kind", "end"))).alias("all"))
    count = lambda kind: F.size(F.filter(
        "all", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    lists = lists.select(
        "key", *[count(k).alias(f"n_{k}") for k in BASE], _list(F.col("all")).alias("spans"),
        _list(F.filter("all", lambda s: s["kind"] < len(BASE))).alias("base"))
    return rows.select("doc_id", "key").join(lists, "key", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in BASE],
        F.sha2(F.encode(F.coalesce("base", F.lit("")), "UTF-8"), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"))


def _semi(some: DataFrame, other: DataFrame, near: Column) -> DataFrame:
    """Rows of ``some`` with a row of ``other`` in the same text and cell for
    which ``near`` holds."""
    a = some.withColumnsRenamed({"key": "k", "cell": "c"})
    return a.join(other, (F.col("k") == F.col("key")) & (F.col("c") == F.col("cell")) & near,
                  "left_semi").withColumnsRenamed({"k": "key", "c": "cell"})
