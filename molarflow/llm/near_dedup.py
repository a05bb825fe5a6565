"""Near duplicates by HyperMinHash.

A document is the set of its word shingles.  Each of a number of hash
functions has a register with the set's smallest hash, kept as its count of
leading zeros and the mantissa bits that follow.  Registers are compared in
bands: documents that agree in every register of one band are candidates.

Candidates only say which documents to look at together.  The groups they form
are then compared by their registers, with the similarity corrected for
registers that agree by accident, and what may reach the threshold is
confirmed on the full sets.  Equal sets count as one throughout, and documents
that are linked already are not compared again, so a large group of copies
costs little and never becomes a list of all its pairs.  A group too large for
one task is compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import free_name, stored
from .tokens import Remembered

BANDS, ROWS = 56, 8
MANTISSA_BITS = 10


class Shingler:
    """Shingle sets and registers of UTF-8 texts."""

    def __init__(self, width: int, remembered: int = 500_000):
        import numpy as np
        import xxhash

        self.width, self.digest = width, xxhash.xxh3_64_intdigest
        self.hash = Remembered(self.digest, remembered)
        random = np.random.default_rng(5)
        self.factors = random.integers(1, 1 << 32, BANDS * ROWS, np.uint32)[:, None] | np.uint32(1)
        self.mix = random.integers(1, 1 << 63, 4, np.uint64) | np.uint64(1)
        self.salt = random.integers(1, 1 << 63, BANDS, np.uint64)

    def _scramble(self, x):
        import numpy as np

        x = (x ^ (x >> np.uint64(32))) * self.mix[0]
        return x ^ (x >> np.uint64(29))

    def shingles(self, text: bytes):
        """The sorted distinct hashes of the text's shingles.  Words are split
        at ASCII white space, A-Z in lower case; a shorter text is one shingle."""
        import numpy as np

        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint64)
        h = np.fromiter(map(self.hash.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(h))
        total = np.full(len(h) - width + 1, width, np.uint64)
        for i in range(width):
            total = self._scramble(total * self.mix[1] + h[i:len(h) - width + 1 + i])
        return np.unique(total)

    def registers(self, shingles):
        import numpy as np

        x, low = (shingles >> np.uint64(32)).astype(np.uint32), None
        for at in range(0, len(x), 256):
            part = (self.factors * x[at:at + 256]).min(axis=1)
            low = part if low is None else np.minimum(low, part)
        # A float's exponent is the place of the leading bit.
        bits = np.maximum(low, 1).astype(np.float32).view(np.uint32)
        return ((bits - np.uint32(127 << 23)) >> np.uint32(23 - MANTISSA_BITS)).astype(np.uint16)

    def bands(self, registers):
        import numpy as np

        halves = registers.view(np.uint64).reshape(BANDS, -1)
        key = self.salt
        for i in range(halves.shape[1]):
            key = self._scramble(key * self.mix[2] + halves[:, i])
        return key.view(np.int64)


def accidental_agreement(n, m):
    """How often two registers of unrelated sets of n and m shingles agree."""
    import numpy as np

    top = 2.0 ** -np.arange(0, 33)[:, None]
    met = np.exp(-(n + m) * top / 2) - np.exp(-(n + m) * top)
    return n * m / (n + m) * (met * top / 2).sum(axis=0) / 2 ** MANTISSA_BITS


def link_similar(sets: list, registers, sides, percent: int):
    """The group number of each set after linking all pairs with
    100 * intersection >= percent * union.  With two kinds of ``sides`` only
    pairs across them are compared."""
    import numpy as np

    n = len(sets)
    size, group, across = np.array([len(s) for s in sets]), np.arange(n), len({*sides}) > 1
    # Five standard deviations below the threshold.
    p, k = percent / 100, registers.shape[1]
    least = p - 5 * (p * (1 - p) / k) ** 0.5
    for i in range(n - 1):
        other = group[i + 1:] != group[i]
        other &= 100 * np.minimum(size[i + 1:], size[i]) >= percent * np.maximum(size[i + 1:], size[i])
        if across:
            other &= sides[i + 1:] != sides[i]
        j = np.flatnonzero(other) + i + 1
        for at in range(0, len(j), 4096):
            some = j[at:at + 4096]
            agree = (registers[some] == registers[i]).mean(axis=1)
            chance = accidental_agreement(size[i], size[some])
            some = some[(agree - chance) / (1 - chance) >= least]
            for x in some.tolist():
                if group[x] != group[i]:
                    both = len(np.intersect1d(sets[i], sets[x], assume_unique=True))
                    if 100 * both >= percent * (size[i] + size[x] - both):
                        group[group == group[x]] = group[i]
    return group


def _maybe_in(df: DataFrame, key: str, wanted: DataFrame, wanted_key: str, bits: int = 26) -> DataFrame:
    """Rows of ``df`` whose key may be among the wanted ones, found without a
    shuffle: a filter of 2 ** ``bits`` bits is broadcast, 64 in each row."""
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << bits))
    masks = (wanted.select(place(wanted_key).alias("place"))
             .groupBy(F.shiftright("place", 6).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("mask")))
    return (df.withColumn("place", place(key))
            .join(F.broadcast(masks), F.shiftright("place", 6) == F.col("cell"))
            .where("(shiftrightunsigned(mask, int(place % 64)) & 1) = 1").select(df.columns))


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a key for each row, and that column's name."""
    key = free_name(docs, "row_key")
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-rows"), key


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    block_shingles: int = 1 << 20, key: str | None = None) -> DataFrame:
    """Groups of documents whose shingle sets are linked by a Jaccard similarity
    of at least ``percent`` %, directly or through others.

    Returns a row for each row of ``docs``: doc_id, n_shingles, component_id
    (the smallest doc_id of the group) and kept (true for one row of each group,
    which has that doc_id).  Texts without words (and null ones) are linked with
    nothing.  Rows may share a doc_id or have none.  A pair exactly at 80 % is
    missed with a probability of 3 in 100,000, a closer one more rarely still.
    An empty table gives an empty result.

    ``key``: a column of a stored table with a different number in each row, as
    from ``with_row_keys``; the result then has it too, as row_key.
    ``block_shingles``: what one task compares with as many again.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        shingler = Shingler(width)
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                s = shingler.shingles(text)
                rows.append((len(s), shingler.digest(s.tobytes()) - (1 << 63),
                             shingler.bands(shingler.registers(s))) if len(s) else (0, None, None))
            count, node, bands = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), pa.array(node, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), batch.column(2)],
                ["doc_id", "n_shingles", "node", "bands", "row_key"])

    keyed, name = (docs, key) if key else with_row_keys(docs.select("doc_id", "text"))
    texts = keyed.select(F.col("doc_id").cast("long"), F.coalesce(
        F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"), F.col(name).alias("row_key"))
    rows = stored(texts.mapInArrow(
        describe, "doc_id long, n_shingles long, node long, bands array<long>, row_key long"), "shingles")

    sets = stored(rows.where("node is not null").groupBy("node").agg(
        # The smallest doc_id comes first, a missing one last.
        F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "row_key")).alias("first"), F.any_value("n_shingles").alias("size"),
        F.any_value("bands").alias("bands")), "shingle-sets")
    keys = sets.select("node", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("node").alias("dst"), F.count(F.lit(1)).alias("n"))
    edges = (keys.join(shared.where("n > 1").select("band", "dst"), "band")
             .where("node != dst").select(F.col("node").alias("src"), "dst").distinct())
    edges = stored(edges, "candidates")
    ends = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    candidates = stored(connected_components(edges, ends).join(
        sets.select("node", F.col("first.row_key").alias("row_key"), "size"), "node"), "candidate-groups")

    def compare(table: pa.Table) -> pa.Table:
        import numpy as np

        shingler, kept = Shingler(width), {}
        for node, side, text in zip(*(table.column(c).to_pylist() for c in ("node", "side", "text"))):
            kept[node] = (side, shingler.shingles(text))
        nodes = np.array(sorted(kept), np.int64)
        found = [kept[n][1] for n in nodes.tolist()]
        group = link_similar(found, np.stack([shingler.registers(s) for s in found]),
                             np.array([kept[n][0] for n in nodes.tolist()]), percent)
        linked = group != np.arange(len(nodes))
        return pa.table({"src": nodes[linked], "dst": nodes[group[linked]]})

    found = _maybe_in(texts, "row_key", candidates, "row_key").join(
        candidates.select("node", "component", "row_key"), "row_key")
    blocks = candidates.groupBy("component").agg(
        F.ceil(F.sum("size") / block_shingles).cast("int").alias("blocks"))
    side, other = F.col("side"), F.col("other")
    links = (found.join(blocks, "component")
             .withColumn("side", F.pmod(F.xxhash64("node"), F.greatest("blocks", F.lit(1))).cast("int"))
             # Every block meets every other one and itself.
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1)))
             .select("component", F.least(side, other).alias("a"), F.greatest(side, other).alias("b"),
                     "node", "side", "text")
             .groupBy("component", "a", "b").applyInArrow(compare, "src long, dst long"))
    groups = connected_components(stored(links, "links"), candidates.select("node"))

    linked = groups.join(sets.select("node", "first"), "node")
    smallest = linked.groupBy("component").agg(F.min("first").alias("kept_row"))
    found = linked.join(smallest, "component").select("node", "kept_row")
    every = sets.join(found, "node", "left").select(
        "node", F.coalesce("kept_row", "first").alias("kept_row"))
    alone = F.isnull("kept_row")
    return rows.drop("bands").join(every, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("kept_row.doc_id")).alias("component_id"),
        (alone | (F.col("row_key") == F.col("kept_row.row_key"))).alias("kept"),
        *["row_key"] * bool(key))
