"""URL filters: rules by host and path, and gradient-boosted trees for the rest.

A rule such as ``example.com/en/`` fits its host and all subdomains when the
URL's path starts with the rule's; the longest fitting rule decides.  A URL
that no rule fits is judged by boosted trees over lexical features: length,
depth, digit ratio, character entropy, number of parameters, and how often the
host's suffix and the path's first part were blocked among the labelled URLs.

Features are row-wise expressions; the trees are Spark ML's.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import UPPER, free_name, stored

LEXICAL = ("length", "host_length", "labels", "depth", "digit_ratio", "entropy", "parameters",
           "hyphens", "secure")
STATISTICS = ("suffix", "section")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in
    lower case.  Path: from there up to ``?``, ``#`` or the end.  Both are empty
    for a null URL and for one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null.  ``rules`` is a short list."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits for each character of ``text``."""
    n = F.length(text)
    share = lambda c: (n - F.length(F.replace(text, c))) / n
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda s, c: s + F.when(c == "", 0.0).otherwise(-share(c) * F.log2(share(c))))


def lexical_features(df: DataFrame, url: str, host: str, path: str) -> DataFrame:
    """Add the columns ``LEXICAL`` as one struct, ``features``, and the keys that
    statistics are kept for, ``suffix`` and ``section``."""
    u, h, p = F.coalesce(F.col(url), F.lit("")), F.col(host), F.col(path)
    digits = F.length(F.regexp_replace(u, r"[^0-9]+", ""))
    values = (F.length(u), F.length(h), F.regexp_count(h, F.lit(r"\.")) + 1,
              F.regexp_count(p, F.lit("/[^/]")), F.try_divide(digits, F.length(u)), _entropy(u),
              F.regexp_count(u, F.lit(r"[?&][^=&#]+=")), F.regexp_count(u, F.lit("-")),
              u.startswith("https").cast("int"))
    return df.withColumns({
        "features": F.struct(*[F.coalesce(v.cast("double"), F.lit(0.0)).alias(n)
                               for v, n in zip(values, LEXICAL)]),
        "suffix": F.substring_index(h, ".", -1), "section": F.regexp_extract(p, "^/([^/]*)", 1)})


def filter_urls(pages: DataFrame, rules: Mapping[str, str], labelled: DataFrame | None = None,
                training_rows: int = 20_000, trees: int = 8) -> DataFrame:
    """``pages`` with host, path, rule and verdict (``allow`` or ``block``).

    ``labelled`` (url, verdict) trains the trees; by default, the URLs that the
    rules decide.  At most about ``training_rows`` of them are used, drawn by
    hash; the blocked share by suffix and section comes from all of them.  When
    the labels are all alike (or there are none) that verdict (or ``allow``)
    holds for every URL without a rule.  Columns of the same names are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    base = pages.drop(*added)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None

    def judged(df: DataFrame) -> DataFrame:
        host, path = host_and_path(F.col("url"))
        df = df.withColumns({"host": host, "path": path})
        df = df.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
        return df.withColumn("verdict", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))

    known = (judged(base.select("url")).where("verdict is not null") if labelled is None
             else judged(labelled.select("url")).drop("verdict").join(labelled, "url"))
    known = lexical_features(known, "url", "host", "path").withColumn(
        "label", (F.col("verdict") == "block").cast("double"))
    # Labels by suffix and section together; both statistics follow from them.
    counts = stored(known.groupBy("suffix", "section").agg(
        F.sum("label").alias("blocked"), F.count(F.lit(1)).alias("n")), "url-labels")
    blocked, n = counts.agg(F.sum("blocked"), F.sum("n")).first()
    out = judged(base)
    if not n or blocked in (0, n):
        return out.withColumn("verdict", F.coalesce(
            "verdict", F.lit("block" if blocked else "allow")))
    prior = blocked / n

    def with_statistics(df: DataFrame) -> DataFrame:
        for key in STATISTICS:
            # Twenty rows' worth of the overall share steadies rare values.
            rate = counts.groupBy(key).agg(((F.sum("blocked") + 20 * prior) / (F.sum("n") + 20))
                                           .alias(f"{key}_blocked"))
            df = df.join(rate, key, "left").withColumn(
                f"{key}_blocked", F.coalesce(f"{key}_blocked", F.lit(prior)))
        return df.withColumns({n: F.col(f"features.{n}") for n in LEXICAL})

    share = min(1.0, training_rows / n)
    sample = known.where(F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    inputs = [*LEXICAL, *(f"{k}_blocked" for k in STATISTICS)]
    assemble = VectorAssembler(inputCols=inputs, outputCol="vector")
    train = stored(with_statistics(sample).select("label", *inputs), "url-training")
    model = GBTClassifier(featuresCol="vector", maxIter=trees, maxDepth=4, seed=3).fit(
        assemble.transform(train))

    # Distinct URLs without a rule are judged once; pages keep their columns.
    key = free_name(base, "_url")
    unknown = lexical_features(out.where("rule is null").select("url", "host", "path").distinct(),
                               "url", "host", "path")
    scored = model.transform(assemble.transform(with_statistics(unknown))).select(
        F.col("url").alias(key), F.when(F.col("prediction") == 1, "block").otherwise("allow").alias("_verdict"))
    return (out.join(scored, F.col("url").eqNullSafe(F.col(key)), "left")
            .withColumn("verdict", F.coalesce("verdict", "_verdict"))
            .select(*[c for c in pages.columns if c not in added], *added))
