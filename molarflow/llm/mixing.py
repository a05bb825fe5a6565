"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  A source whose target is r times its
size takes floor(r) certain whole copies of each document.  Some documents give
one more copy.  Each has an inclusion probability p of its own that grows with its
size, scaled so that the words expected from the source meet its target; p stops at
1, where the copy is certain.  The others are ranked by their random odds u / (1 - u)
divided by their inclusion odds p / (1 - p), and the lowest ranks are taken up to the
target, so the sample has a fixed size in words rather than an expected one.

``u`` is a hash of the document, so reruns agree.  The cut through the ranking
is found from counts by rank cell and then within the one cell that holds it,
so a source of any size never sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import WORD, free_name, stored, text_or_empty

CELLS = 1 << 16


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   max_repeat: float = 3.0) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size by weight.  A target stops at ``max_repeat`` times the
    source's size and the excess is shared by weight among the others, until
    none is above.  Expects one row a source, many fewer than documents.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    df = sizes.withColumn("weight", F.get(
        cycle, (F.row_number().over(order) - 1) % len(weights)))
    df = stored(df, "source-weights")
    most = F.lit(float(max_repeat)) * F.col("source_size")
    total = df.agg(F.sum("source_size")).first()[0] or 0
    # A source is at its limit when the level (words for each unit of weight)
    # reaches most / weight.  The level only rises, so this ends.
    level, capped = 0.0, -1
    while True:
        full = most <= level * F.col("weight")
        held, free, n = df.agg(
            F.sum(F.when(full, most).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
            F.count_if(full)).first()
        if n == capped or not free:
            break
        level, capped = (total - held) / free, n
    return df.withColumn("target", F.least(most, F.lit(level) * F.col("weight")))


def _odds(p: Column) -> Column:
    return p / (1 - p)


def inclusion_scales(groups: DataFrame, favour: float) -> DataFrame:
    """Each source's ``scale``, for which the chances least(1, scale * size **
    favour) bring ``need`` words on average, and the ``certain`` words among them.

    ``groups`` has source, need, size and n (documents of that size).
    """
    larger = Window.partitionBy("source").orderBy(F.desc("size"))
    likes = _likes(favour)
    # Where this size is the largest one without certainty.
    tried = (groups.withColumn("certain", F.coalesce(F.sum(F.col("n") * F.col("size")).over(
                larger.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("scale", F.try_divide(F.col("need") - F.col("certain"), F.sum(
                 F.col("n") * F.col("size") * likes).over(larger.rowsBetween(0, Window.unboundedFollowing)))))
    return tried.where(F.col("scale") * likes < 1).groupBy("source").agg(
        F.max_by("scale", "size").alias("scale"), F.max_by("certain", "size").alias("certain"))


def _likes(favour: float) -> Column:
    return F.pow(F.greatest("size", F.lit(1)).cast("double"), F.lit(float(favour)))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1),
                max_repeat: float = 3.0, favour: float = 0.5, seed: int = 11) -> DataFrame:
    """``docs`` with how often each document enters the mix.

    Added columns (one of the same name is replaced): size (words), source_size
    and target (of its source, in words), copies (0 to ``max_repeat``) and taken
    (size times copies).  The words taken from a source differ from its target
    by less than one document.  The chance of one more copy grows with size to the
    power of ``favour``; 0 gives all documents of a source the same.  Documents that share doc_id and size share
    their rank and are taken together.  A null text has size 0; a null source
    is a source of its own.  An empty table gives an empty result.
    """
    added = ("size", "source_size", "target", "copies", "taken")
    df = docs.drop(*added)
    if "source" not in df.columns:
        df = df.withColumn("source", F.lit(None).cast("string"))
    u, key, chosen = (free_name(df, x) for x in ("_u", "_source", "_chosen"))
    df = (df.withColumn("size", F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long"))
          # Odds need 0 < u < 1; 52 bits keep every step exact.
          .withColumn(u, (F.shiftrightunsigned(F.xxhash64(
              F.lit(seed), "doc_id", "size"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))))
    ranks = stored(df.select(F.col("source").cast("string").alias("source"), "size", u),
                   "mix-ranks")
    sizes = ranks.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = stored(source_targets(sizes, weights, max_repeat)
                  .withColumn("whole", F.floor(ratio + 1e-12))
                  .withColumn("need", F.greatest(
                      F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0))),
                  "mix-plan").withColumnRenamed("source", key)
    groups = ranks.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")).join(
        plan.select(key, "need"), F.col("source").eqNullSafe(F.col(key))).drop(key)
    scales = inclusion_scales(groups.where("need > 0"), favour).withColumnRenamed("source", "s")
    plan = stored(plan.join(scales, F.col(key).eqNullSafe(F.col("s")), "left").drop("s"), "mix-scales")

    # Rank r = odds(u) / odds(p), and r / (1 + r) as a cell number.
    def rank(scale: str) -> Column:
        p = F.col(scale) * _likes(favour)
        return F.when(p < 1, _odds(F.col(u)) / _odds(p))

    def cell(r: Column) -> Column:
        return F.floor(r / (1 + r) * CELLS)

    ranked = (ranks.join(plan.where("scale > 0"), F.col("source").eqNullSafe(F.col(key)))
              .withColumn("rank", rank("scale")).where("rank is not null")
              .withColumn("cell", cell(F.col("rank"))))
    before = Window.partitionBy(key).orderBy("cell").rowsBetween(
        Window.unboundedPreceding, -1)
    cells = (ranked.groupBy(key, "cell").agg(F.sum("size").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    edge = (cells.join(plan.select(F.col(key).alias("k"), (F.col("need") - F.col("certain")).alias("left")),
                       F.col(key).eqNullSafe(F.col("k")))
            .where("before < left and before + n >= left")
            .select("k", F.col("cell").alias("c"), "before", "left"))
    upto = Window.partitionBy(key).orderBy("rank")
    # The last rank whose documents still bring the sum nearer to the target.
    cuts = (ranked.join(edge, F.col(key).eqNullSafe(F.col("k")) & (F.col("cell") == F.col("c")))
            .withColumn("sum", F.col("before") + F.sum("size").over(upto))
            .where(F.col("sum") - F.col("left") <= F.col("left") - (F.col("sum") - F.col("size")))
            .groupBy(F.col(key).alias("k")).agg(F.max("rank").alias("cut")))
    # All of the cells before the edge are taken, and of its own those up to the cut.
    plan = stored(
        plan.join(cuts, F.col(key).eqNullSafe(F.col("k")), "left").drop("k")
        .join(edge.select("k", "c"), F.col(key).eqNullSafe(F.col("k")), "left")
        .select(key, "source_size", "target", F.struct("whole", "scale", "c", "cut").alias(chosen)),
        "mix-cuts")
    r = rank(f"{chosen}.scale")
    more = F.when(F.col(f"{chosen}.scale") * _likes(favour) >= 1, True).otherwise(
        (cell(r) < F.col(f"{chosen}.c")) | (r <= F.col(f"{chosen}.cut")))
    return (df.join(plan, F.col("source").cast("string").eqNullSafe(F.col(key)))
            .withColumn("copies", (F.col(f"{chosen}.whole") + F.coalesce(more, F.lit(False)).cast("int")).cast("int"))
            .withColumn("taken", F.col("size") * F.col("copies"))
            .select(*[c for c in docs.columns if c not in added], *added))
