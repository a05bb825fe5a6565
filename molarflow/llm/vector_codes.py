"""Short codes for vectors by product quantisation.

A vector's components become integers and the vector is cut into equal parts.
Each part position has a codebook, and a part's code is the number of the
nearest entry there.  Codebooks are improved for a fixed number of rounds over
all vectors, each round one pass that brings back a sum for every entry.

The nearest entry is found with a geometric near-neighbour access tree.  An
inner node has split points and keeps, for each pair of a split point and a
child, the range of distances from the one to the other's entries.  A query's
distances to the split points rule out every child whose range it cannot reach
within the best distance found so far.  Ranges are widened by more than
floating point can err, a child is ruled out only if it must be farther, and
what remains is compared in integers, so results are exact, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Squared distances of whole parts must fit 63 bits.
LARGEST = 1 << 27
# Far more than the rounding errors of a few operations on doubles.
SLACK = 1e-13


class DistanceTree:
    """Exact nearest entries for many queries at once; ``entries`` is a matrix
    of integers with one entry a row."""

    def __init__(self, entries, fanout: int = 4, leaf: int = 3):
        import numpy as np

        self.entries, self.fanout, self.leaf = entries, fanout, leaf
        self.root = self._node(np.arange(len(entries)))

    def _squares(self, queries, entry: int):
        import numpy as np

        apart = queries - self.entries[entry]
        return np.einsum("ij,ij->i", apart, apart)

    def _node(self, members):
        import numpy as np

        if len(members) <= max(self.leaf, self.fanout):
            return members, None, None, None
        # Split points lie far apart: each is the farthest from those before it.
        splits, squares = [0], [self._squares(self.entries[members], members[0])]
        while len(splits) < self.fanout:
            splits.append(int(np.minimum.reduce(squares).argmax()))
            squares.append(self._squares(self.entries[members], members[splits[-1]]))
        nearest = np.argmin(squares, axis=0)
        rest = np.setdiff1d(np.arange(len(members)), splits)
        distance = np.sqrt(np.array(squares, float))
        children = [c for i in range(self.fanout) if len(c := rest[nearest[rest] == i])]
        low = np.array([[d[c].min() * (1 - SLACK) for c in children] for d in distance])
        high = np.array([[d[c].max() * (1 + SLACK) for c in children] for d in distance])
        return members[splits], low, high, [self._node(members[c]) for c in children]

    def nearest(self, queries):
        """For each row of ``queries`` the squared distance to its nearest entry
        and that entry's number, the lowest of equally near ones."""
        import numpy as np

        best = np.full(len(queries), np.iinfo(np.int64).max)
        found = np.full(len(queries), len(self.entries))
        self._visit(self.root, queries, np.arange(len(queries)), best, found)
        return best, found

    def _visit(self, node, queries, rows, best, found):
        import numpy as np

        points, low, high, children = node
        some, distances = queries[rows], []
        for p in points.tolist():
            square = self._squares(some, p)
            better = (square < best[rows]) | ((square == best[rows]) & (p < found[rows]))
            best[rows[better]], found[rows[better]] = square[better], p
            distances.append(square)
        if not children:
            return
        away = np.sqrt(np.array(distances, float))
        for i, child in enumerate(children):
            reach = np.sqrt(best[rows].astype(float))
            slack = SLACK * (away + reach)
            within = ((away + reach + slack >= low[:, i, None])
                      & (away - reach - slack <= high[:, i, None])).all(axis=0)
            if within.any():
                self._visit(child, queries, rows[within], best, found)


def _integers(column: pa.Array, width: int, scale: int):
    """Which vectors are usable, and the integer components of those that are."""
    import numpy as np

    column = column.cast(pa.list_(pa.float64()))
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    usable = lengths == width
    flat = column.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False)
    matrix = flat.reshape(-1, width)
    finite = np.isfinite(matrix).all(axis=1)
    usable[usable] = finite
    scaled = np.floor(matrix[finite] * scale)
    if len(scaled) and np.abs(scaled).max() >= LARGEST:
        raise ValueError(f"vector components must be smaller than {LARGEST // scale}")
    return usable, scaled.astype(np.int64)


def _finite(vector: str) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                    scale: int = 4096) -> list[list[list[int]]]:
    """The entries of each part position, from ``vectors`` (vec_id, embedding).

    They start as the parts of the smallest usable vec_ids, in that order, so a
    table with fewer vectors has fewer entries; an empty one has none.  In each
    round every entry becomes the mean (rounded down) of the parts nearest to
    it.  An entry without parts stays as it is.
    """
    import numpy as np

    kept = vectors.where(_finite("embedding") & (F.size("embedding") > 0))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    if not first:
        return [[] for _ in range(parts)]
    width = len(first[0].embedding)
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")
    start = pa.array([r.embedding for r in first], pa.list_(pa.float64()))
    books = np.split(_integers(start, width, scale)[1], parts, axis=1)

    for _ in range(rounds):
        trees = [DistanceTree(b) for b in books]

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            count = np.zeros((parts, len(books[0])), np.int64)
            total = np.zeros((parts, len(books[0]), width // parts), np.int64)
            for batch in batches:
                numbers = _integers(batch.column(0), width, scale)[1]
                for p, part in enumerate(np.split(numbers, parts, axis=1)):
                    entry = trees[p].nearest(part)[1]
                    count[p] += np.bincount(entry, minlength=len(books[0]))
                    np.add.at(total[p], entry, part)
            used = count.nonzero()
            yield pa.RecordBatch.from_arrays(
                [pa.array(used[0]), pa.array(used[1]), pa.array(count[used]),
                 pa.array(total[used].tolist(), pa.list_(pa.int64()))],
                ["part", "entry", "n", "total"])

        # One row for each component of each entry, whatever the table's size.
        means = (vectors.select("embedding")
                 .mapInArrow(sums, "part long, entry long, n long, total array<long>")
                 .select("part", "entry", "n", F.posexplode("total").alias("place", "total"))
                 .groupBy("part", "entry", "place")
                 .agg(F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
        books = [b.copy() for b in books]
        for r in means.collect():
            books[r.part][r.entry, r.place] = int(r.total) // r.n
    return [b.tolist() for b in books]


def codebooks_digest(books: list[list[list[int]]]) -> str:
    """Lowercase hex SHA-256 of all components in decimal, joined by commas."""
    numbers = (str(x) for book in books for entry in book for x in entry)
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, books: list[list[list[int]]], scale: int = 4096) -> DataFrame:
    """vec_id, label, code (two hex digits for each part) and error, the squared
    distance to what the code stands for, of every usable vector.

    Vectors that are null, hold a null, infinite or NaN component, or have
    another length than the codebooks are left out.
    """
    import numpy as np

    schema = vectors.select("vec_id", "label").schema.simpleString()[7:-1] + ",code:string,error:bigint"
    if not books[0]:
        return vectors.sparkSession.createDataFrame([], schema)
    width = sum(len(b[0]) for b in books)
    trees = [DistanceTree(np.array(b, np.int64)) for b in books]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, numbers = _integers(batch.column(2), width, scale)
            error, codes = np.zeros(len(numbers), np.int64), []
            for tree, part in zip(trees, np.split(numbers, len(trees), axis=1)):
                distance, entry = tree.nearest(part)
                error += distance
                codes.append(entry.astype(np.uint8))
            digits = np.stack(codes, axis=1).tobytes().hex()
            step = 2 * len(trees)
            kept = batch.filter(pa.array(usable))
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1),
                 pa.array([digits[i:i + step] for i in range(0, len(digits), step)], pa.string()),
                 pa.array(error)], ["vec_id", "label", "code", "error"])

    return vectors.select("vec_id", "label", "embedding").mapInArrow(encode, schema)


def add_label_error(coded: DataFrame) -> DataFrame:
    """``coded`` (a stored table) with label_error, the errors of all vectors
    with the same label added up; vectors without a label count together."""
    total = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(total, F.col("label").eqNullSafe(F.col("of")), "left").drop("of")
