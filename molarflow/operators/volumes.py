"""CT volume operators over decoded z-slices.

Inputs are SUCCESS rows of ``sources.nifti.volume_slices``: one row per
(volume, k) with the volume's dimensions and affine and the slice values
``values[i + nx*j]``.  Per-slice work is done with array expressions inside
the row (no explode); per-volume results combine slice partials with a
grouped aggregation.  Voxel rows are produced only where a query returns or
groups voxels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geometry import affine_entry, apply_affine, inverse_affine
from ..session import checkpoint_root
from .graph import connected_components, union_roots

VOLUME_KEY = ("file_path", "patient_id")

# Intensity histogram: 16 bins of 256 starting at -1024 (CT units).
HISTOGRAM_START = -1024.0
HISTOGRAM_WIDTH = 256.0
HISTOGRAM_BINS = 16

# Bone threshold in CT units.
BONE_THRESHOLD = 400.0


def _isnan(v):
    return F.isnan(v)


def first_slices(slices: DataFrame) -> DataFrame:
    """One row per volume (its k = 0 slice row) from decoded slices."""
    return slices.where(F.col("k") == 0)


def geometry(volumes: DataFrame) -> DataFrame:
    """Dimensions, spacing (|A00|, |A11|, |A22|) and origin (A03, A13, A23)
    of each volume, as the viewer derives them from the affine.

    ``volumes`` has one row per decoded volume with ``nx``, ``ny``, ``nz``
    and ``affine`` (``sources.nifti.volume_headers`` or ``first_slices``).
    """
    a = F.col("affine")
    return volumes.select(
        *VOLUME_KEY, "nx", "ny", "nz",
        F.abs(affine_entry(a, 0, 0)).alias("spacing_x"),
        F.abs(affine_entry(a, 1, 1)).alias("spacing_y"),
        F.abs(affine_entry(a, 2, 2)).alias("spacing_z"),
        affine_entry(a, 0, 3).alias("origin_x"),
        affine_entry(a, 1, 3).alias("origin_y"),
        affine_entry(a, 2, 3).alias("origin_z"))


def voxels(slices: DataFrame) -> DataFrame:
    """One row per voxel: volume columns, i, j, k and value."""
    exploded = slices.select(*VOLUME_KEY, "nx", "ny", "nz", "affine", "k",
                             F.posexplode("values").alias("p", "value"))
    return exploded.select(
        *VOLUME_KEY, "nx", "ny", "nz", "affine",
        (F.col("p") % F.col("nx")).cast("int").alias("i"),
        F.floor(F.col("p") / F.col("nx")).cast("int").alias("j"),
        "k", "value")


def voxel_table(slices: DataFrame) -> DataFrame:
    """Voxels with the viewer's flat index ((i*ny + j)*nz + k) and its grid
    position origin + index * spacing; each value stays at its (i, j, k)."""
    a = F.col("affine")
    v = voxels(slices)
    i, j, k = F.col("i"), F.col("j"), F.col("k")
    flat = ((i.cast("long") * F.col("ny") + j) * F.col("nz") + k)
    return v.select(
        *VOLUME_KEY, "i", "j", "k", flat.cast("long").alias("flat_index"),
        (affine_entry(a, 0, 3) + i * F.abs(affine_entry(a, 0, 0))).alias("x"),
        (affine_entry(a, 1, 3) + j * F.abs(affine_entry(a, 1, 1))).alias("y"),
        (affine_entry(a, 2, 3) + k * F.abs(affine_entry(a, 2, 2))).alias("z"),
        "value")


def world_positions(slices: DataFrame) -> DataFrame:
    """Voxels with their true world position A * (i, j, k, 1)."""
    v = voxels(slices)
    wx, wy, wz = apply_affine(F.col("affine"), F.col("i").cast("double"),
                              F.col("j").cast("double"),
                              F.col("k").cast("double"))
    return v.select("file_path", "i", "j", "k", wx.alias("wx"),
                    wy.alias("wy"), wz.alias("wz"), "value")


def world_extent(volumes: DataFrame) -> DataFrame:
    """World bounding box of the voxel centres, from the eight corner voxels
    (an affine map reaches its extremes over a box at the corners); one row
    per volume in ``volumes``."""
    corners = volumes.select(
        *VOLUME_KEY, "affine",
        F.explode(F.array(*[
            F.array(ci, cj, ck)
            for ci in (F.lit(0), F.col("nx") - 1)
            for cj in (F.lit(0), F.col("ny") - 1)
            for ck in (F.lit(0), F.col("nz") - 1)])).alias("c"))
    w = apply_affine(F.col("affine"), *[F.col("c")[n].cast("double")
                                        for n in range(3)])
    pts = corners.select(*VOLUME_KEY, *[e.alias(a) for e, a in zip(w, "xyz")])
    return pts.groupBy(*VOLUME_KEY).agg(
        *[f(a).alias(f"{n}_{a}") for a in "xyz"
          for n, f in (("min", F.min), ("max", F.max))])


def _slice_partials(slices: DataFrame, keep=()) -> DataFrame:
    vals = F.col("values")
    clean = F.filter(vals, lambda v: ~_isnan(v))
    return slices.select(
        *VOLUME_KEY, *keep, "k", F.size(vals).alias("voxels"),
        F.exists(vals, _isnan).alias("has_nan"),
        F.array_min(clean).alias("lo"), F.array_max(clean).alias("hi"))


def intensity_range(slices: DataFrame, keep=()) -> DataFrame:
    """Minimum and maximum intensity per volume; both NaN if any voxel is.

    ``keep`` names per-volume columns (such as the dimensions) to carry
    through the same aggregation.
    """
    p = _slice_partials(slices, keep).groupBy(*VOLUME_KEY, *keep).agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"),
        F.max("has_nan").alias("has_nan"))
    nan = F.lit(float("nan"))
    return p.select(*VOLUME_KEY, *keep,
                    F.when(F.col("has_nan"), nan).otherwise(F.col("lo"))
                    .alias("min_value"),
                    F.when(F.col("has_nan"), nan).otherwise(F.col("hi"))
                    .alias("max_value"))


def slice_statistics(slices: DataFrame) -> DataFrame:
    """Per slice: voxels, min, max, mean and population standard deviation
    (two passes over the array); all four NaN if the slice holds a NaN."""
    vals = F.col("values")
    n = F.size(vals).cast("double")
    total = F.aggregate(vals, F.lit(0.0), lambda acc, v: acc + v)
    with_mean = slices.select(
        "file_path", "k", "values", F.size(vals).cast("long").alias("voxels"),
        F.exists(vals, _isnan).alias("has_nan"), (total / n).alias("mean"))
    sq = F.aggregate(F.col("values"), F.lit(0.0),
                     lambda acc, v: acc + (v - F.col("mean")) * (v - F.col("mean")))
    nan = F.lit(float("nan"))

    def guard(c):
        return F.when(F.col("has_nan"), nan).otherwise(c)
    return with_mean.select(
        "file_path", "k", "voxels",
        guard(F.array_min("values")).alias("min_value"),
        guard(F.array_max("values")).alias("max_value"),
        guard(F.col("mean")).alias("mean_value"),
        guard(F.sqrt(sq / n)).alias("std_value"))


def _bin_of(v):
    b = F.floor((v - F.lit(HISTOGRAM_START)) / F.lit(HISTOGRAM_WIDTH))
    return F.least(F.greatest(b, F.lit(0)), F.lit(HISTOGRAM_BINS - 1))


def intensity_histogram(slices: DataFrame) -> DataFrame:
    """Voxels per fixed CT bin per volume; out-of-range values go to the end
    bins and NaN to none.  Counts are made per slice inside the row."""
    def in_bin(b):
        # A one-argument lambda: Spark reads a second argument as the index.
        return lambda v: ~_isnan(v) & (_bin_of(v) == b)
    counts = F.array(*[F.size(F.filter("values", in_bin(b)))
                       for b in range(HISTOGRAM_BINS)])
    per_slice = slices.select("file_path", F.posexplode(counts).alias("bin", "n"))
    agg = per_slice.groupBy("file_path", "bin").agg(
        F.sum("n").cast("long").alias("voxels"))
    return agg.select(
        "file_path", F.col("bin").cast("int").alias("bin"),
        (F.lit(HISTOGRAM_START) + F.col("bin") * F.lit(HISTOGRAM_WIDTH))
        .cast("double").alias("lower"), "voxels")


def maximum_projection(slices: DataFrame) -> DataFrame:
    """Maximum over k of each (i, j); Spark's max orders NaN above all
    numbers, so a NaN anywhere along k gives NaN."""
    v = voxels(slices)
    return v.groupBy("file_path", "i", "j").agg(F.max("value").alias("max_value"))


def downsample(slices: DataFrame) -> DataFrame:
    """Mean of each 2x2x2 block (partial blocks at the edges); NaN if any
    voxel of the block is NaN."""
    v = voxels(slices)
    blocks = v.groupBy(
        "file_path", (F.col("i") / 2).cast("int").alias("bi"),
        (F.col("j") / 2).cast("int").alias("bj"),
        (F.col("k") / 2).cast("int").alias("bk"))
    return blocks.agg(F.count(F.lit(1)).cast("int").alias("voxels"),
                      F.avg("value").alias("mean_value"))


def intensity_quantiles(slices: DataFrame, accuracy: int = 10_000
                        ) -> DataFrame:
    """Exact count and approximate median and 99th percentile of the
    non-NaN values per volume."""
    v = (slices.select("file_path", F.explode("values").alias("value"))
         .where(~F.isnan("value")))
    q = F.percentile_approx("value", [0.5, 0.99], accuracy)
    per = v.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    volumes = slices.where(F.col("k") == 0).select("file_path")
    return volumes.join(per, "file_path", "left").select(
        "file_path", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def otsu_threshold(slices: DataFrame, buckets: int = 4096) -> DataFrame:
    """Otsu's threshold per volume over its distinct non-NaN values.

    Value counts are aggregated first (partially, map-side).  Running sums
    over each volume's sorted distinct values are a two-level scan: values
    fall into ``buckets`` equal ranges of the volume's span; a window over
    the (at most ``buckets``) range totals gives what lies below each range,
    and a window inside each range adds the rest, so no task sorts a whole
    volume's values.  The candidate with the greatest between-class variance
    w0*w1*(m0-m1)^2 wins, the smallest value on ties; the largest value is
    never a candidate.
    """
    from pyspark.sql import Window
    hist = (slices.select(*VOLUME_KEY, F.explode("values").alias("value"))
            .where(~F.isnan("value"))
            .groupBy(*VOLUME_KEY, "value")
            .agg(F.count(F.lit(1)).alias("c")))
    span = hist.groupBy("file_path").agg(
        F.min("value").alias("lo"), F.max("value").alias("top"),
        F.sum("c").alias("n"), F.sum(F.col("value") * F.col("c")).alias("s"))
    width = (F.col("top") - F.col("lo")) / F.lit(float(buckets))
    placed = hist.join(span, "file_path").withColumn(
        "bucket", F.when(width > 0, F.least(
            F.floor((F.col("value") - F.col("lo")) / width),
            F.lit(buckets - 1))).otherwise(F.lit(0)).cast("int"))
    totals = placed.groupBy("file_path", "bucket").agg(
        F.sum("c").alias("bc"), F.sum(F.col("value") * F.col("c")).alias("bs"))
    w_before = (Window.partitionBy("file_path").orderBy("bucket")
                .rowsBetween(Window.unboundedPreceding, -1))
    below = totals.select(
        "file_path", "bucket",
        F.coalesce(F.sum("bc").over(w_before), F.lit(0)).alias("c_before"),
        F.coalesce(F.sum("bs").over(w_before), F.lit(0.0)).alias("s_before"))
    w_in = (Window.partitionBy("file_path", "bucket").orderBy("value")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = placed.join(below, ["file_path", "bucket"]).select(
        *VOLUME_KEY, "value", "n", "s", "top",
        (F.col("c_before") + F.sum("c").over(w_in)).alias("c0"),
        (F.col("s_before") + F.sum(F.col("value") * F.col("c")).over(w_in))
        .alias("s0"))
    n, c0 = F.col("n").cast("double"), F.col("c0").cast("double")
    w0 = c0 / n
    w1 = (n - c0) / n
    m0 = F.col("s0") / c0
    m1 = (F.col("s") - F.col("s0")) / (n - c0)
    score = w0 * w1 * (m0 - m1) * (m0 - m1)
    cand = cum.where(F.col("value") < F.col("top")).select(
        *VOLUME_KEY, "value", "c0", score.alias("score"))
    best = cand.groupBy(*VOLUME_KEY).agg(
        F.max(F.struct("score", (-F.col("value")).alias("neg"), "c0"))
        .alias("b"))
    volumes = slices.where(F.col("k") == 0).select(*VOLUME_KEY)
    return volumes.join(best, list(VOLUME_KEY), "left").select(
        *VOLUME_KEY, (-F.col("b.neg")).alias("threshold"),
        F.col("b.c0").cast("long").alias("below"))


def label_mask(mask: np.ndarray):
    """4-connected components of a 2-D boolean mask.

    Returns (labels, ids, sizes): every mask pixel is labelled with the
    smallest flat index (i + nx*j) of its component and other pixels with
    -1; ``ids`` and ``sizes`` list the components.  Works on runs of
    consecutive pixels in each row: runs of neighbouring rows that share a
    column are joined by a vectorised union-find with pointer jumping.
    """
    ny, nx = mask.shape
    w = nx + 2
    padded = np.zeros((ny, w), np.int8)
    padded[:, 1:-1] = mask
    step = np.diff(padded, axis=1)
    row, start = np.nonzero(step == 1)
    _, stop = np.nonzero(step == -1)
    labels = np.full(ny * nx, -1, np.int64)
    n = len(start)
    if n == 0:
        return labels, np.empty(0, np.int64), np.empty(0, np.int64)
    # Runs of the next row that overlap a run: [lo, hi) in row-major order.
    lo = np.searchsorted(row * w + stop, (row + 1) * w + start, side="right")
    hi = np.searchsorted(row * w + start, (row + 1) * w + stop, side="left")
    count = np.maximum(hi - lo, 0)
    src = np.repeat(np.arange(n), count)
    dst = np.repeat(lo, count) + (np.arange(len(src))
                                  - np.repeat(np.cumsum(count) - count, count))
    root = union_roots(n, src, dst)
    first_pixel = row * nx + start
    comp_min = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(comp_min, root, first_pixel)
    size = np.zeros(n, np.int64)
    np.add.at(size, root, stop - start)
    length = stop - start
    pixels = np.repeat(first_pixel, length) + (
        np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length))
    labels[pixels] = np.repeat(comp_min[root], length)
    roots = np.unique(root)
    return labels, comp_min[roots], size[roots]


_LABEL_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("nx", T.IntegerType()),
    T.StructField("ny", T.IntegerType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("labels", T.ArrayType(T.IntegerType())),
    T.StructField("component", T.ArrayType(T.LongType())),
    T.StructField("size", T.ArrayType(T.LongType())),
])


def _label_batches(threshold: float):
    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema
        schema = to_arrow_schema(_LABEL_SCHEMA)
        for batch in batches:
            out = {f.name: [] for f in _LABEL_SCHEMA.fields}
            cols = {c: batch.column(c) for c in ("file_path", "patient_id",
                                                 "k", "nx", "ny", "values")}
            for r in range(batch.num_rows):
                nx, ny = cols["nx"][r].as_py(), cols["ny"][r].as_py()
                vals = cols["values"][r].values.to_numpy(zero_copy_only=False)
                with np.errstate(invalid="ignore"):
                    mask = (vals >= threshold) & ~np.isnan(vals)
                labels, ids, sizes = label_mask(mask.reshape(ny, nx))
                for c in ("file_path", "patient_id", "k"):
                    out[c].append(cols[c][r].as_py())
                out["nx"].append(nx)
                out["ny"].append(ny)
                out["labels"].append(labels.astype(np.int32))
                out["component"].append(ids)
                out["size"].append(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[f.name], schema.field(f.name).type)
                 for f in _LABEL_SCHEMA.fields], schema=schema)
    return run


def bone_components(slices: DataFrame, threshold: float = BONE_THRESHOLD
                    ) -> DataFrame:
    """Bone voxels (value >= threshold, NaN excluded), their 6-connected
    groups and the size of the largest group per volume.

    Slice first: each slice row is labelled into 4-connected 2-D components
    inside its own task.  Consecutive slices are then joined on (volume, k)
    and every pair of 2-D components that share an (i, j) becomes an edge.
    Connected components run on that graph of slice components, which is
    far smaller than the voxel graph, and component sizes are summed.
    """
    checkpoint_root(slices.sparkSession)
    # Labelled once and checkpointed: three branches read it.
    labelled = (slices.select("file_path", "patient_id", "k", "nx", "ny",
                              "values")
                .mapInArrow(_label_batches(threshold), _LABEL_SCHEMA)
                .withColumn("plane", (F.col("nx") * F.col("ny")).cast("long"))
                .checkpoint(eager=True))
    nodes = labelled.select(
        "file_path", "k", "plane",
        F.explode(F.arrays_zip("component", "size")).alias("c")).select(
        "file_path",
        (F.col("k").cast("long") * F.col("plane") + F.col("c.component"))
        .alias("node"), F.col("c.size").alias("size"))
    lower = labelled.select("file_path", "k", "plane",
                            F.col("labels").alias("a"))
    upper = labelled.select("file_path", (F.col("k") - 1).alias("k"),
                            F.col("labels").alias("b"))
    pairs = lower.join(upper, ["file_path", "k"]).select(
        "file_path", "k", "plane",
        F.explode(F.array_distinct(F.filter(
            F.zip_with("a", "b", lambda x, y: F.when(
                (x >= 0) & (y >= 0), F.struct(x.alias("x"), y.alias("y")))),
            lambda p: p.isNotNull()))).alias("p"))
    edges = pairs.select(
        "file_path",
        (F.col("k").cast("long") * F.col("plane") + F.col("p.x")).alias("src"),
        ((F.col("k") + 1).cast("long") * F.col("plane") + F.col("p.y"))
        .alias("dst"))
    labels = connected_components(edges, nodes.select("file_path", "node"),
                                  ["file_path"])
    grouped = (labels.join(nodes, ["file_path", "node"])
               .groupBy("file_path", "component")
               .agg(F.sum("size").alias("n")))
    per_volume = grouped.groupBy("file_path").agg(
        F.sum("n").alias("bone_voxels"), F.count(F.lit(1)).alias("components"),
        F.max("n").alias("largest"))
    volumes = labelled.where(F.col("k") == 0).select(*VOLUME_KEY)
    return volumes.join(per_volume, "file_path", "left").select(
        *VOLUME_KEY, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                       for c in ("bone_voxels", "components", "largest")])


def single_volume_per_patient(volumes: DataFrame) -> DataFrame:
    """Volumes whose patient has exactly one decoded volume."""
    counts = volumes.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("volumes"))
    return volumes.join(counts.where(F.col("volumes") == 1), "patient_id",
                        "left_semi")


def sample_at_points(points: DataFrame, volumes: DataFrame,
                     slices: DataFrame) -> DataFrame:
    """Nearest-voxel intensity of each point in its patient's volume.

    ``volumes`` holds one row per volume to sample (geometry only) and
    ``slices`` its decoded slice rows.  The point is mapped through the
    inverse affine and rounded to voxel indices; points outside the volume
    get null indices and value.  The lookup joins each point to its one
    slice row and reads the value from that row, so the volume is never
    exploded to voxels.
    """
    vol = volumes.select(
        "patient_id", F.col("file_path").alias("volume_path"), "nx", "ny", "nz",
        inverse_affine(F.col("affine")).alias("inv"))
    inv = F.col("inv")
    f = [affine_entry(inv, r, 0) * F.col("x") + affine_entry(inv, r, 1) * F.col("y")
         + affine_entry(inv, r, 2) * F.col("z") + affine_entry(inv, r, 3)
         for r in range(3)]
    located = points.join(vol, "patient_id").select(
        *points.columns, "volume_path", "nx", "ny", "nz",
        *[F.floor(c + 0.5).alias(n) for c, n in zip(f, ("fi", "fj", "fk"))])
    inside = ((F.col("fi") >= 0) & (F.col("fi") < F.col("nx"))
              & (F.col("fj") >= 0) & (F.col("fj") < F.col("ny"))
              & (F.col("fk") >= 0) & (F.col("fk") < F.col("nz")))
    located = located.select(
        *points.columns, "volume_path", "nx",
        *[F.when(inside, F.col(n)).cast("int").alias(n[1])
          for n in ("fi", "fj", "fk")])
    rows = slices.join(volumes.select("file_path"), "file_path", "left_semi")\
        .select(F.col("file_path").alias("volume_path"), "k", "values")
    joined = located.join(rows, ["volume_path", "k"], "left")
    value = F.element_at("values", F.col("i") + F.col("nx") * F.col("j") + 1)
    return joined.select(*points.columns, "i", "j", "k",
                         F.when(F.col("i").isNotNull(), value).alias("value"))


def volume_features(slices: DataFrame) -> DataFrame:
    """Per volume intensity features for learning: shares of voxels above
    metal-like levels, extremes, mean and spread (NaN voxels left out)."""
    clean = F.filter("values", lambda v: ~_isnan(v))
    per_slice = slices.select(
        "file_path", "patient_id",
        F.size(clean).alias("n"),
        F.aggregate(clean, F.lit(0.0), lambda a, v: a + v).alias("s"),
        F.aggregate(clean, F.lit(0.0), lambda a, v: a + v * v).alias("ss"),
        F.size(F.filter(clean, lambda v: v >= 2000)).alias("n2000"),
        F.size(F.filter(clean, lambda v: v >= 3000)).alias("n3000"),
        F.array_max(clean).alias("hi"), F.array_min(clean).alias("lo"))
    agg = per_slice.groupBy(*VOLUME_KEY).agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"),
        F.sum("n2000").alias("n2000"), F.sum("n3000").alias("n3000"),
        F.max("hi").alias("hi"), F.min("lo").alias("lo"))
    n = F.greatest(F.col("n"), F.lit(1)).cast("double")
    mean = F.col("s") / n
    return agg.select(
        *VOLUME_KEY,
        (F.col("n2000") / n).alias("share_2000"),
        (F.col("n3000") / n).alias("share_3000"),
        F.log1p(F.col("n3000").cast("double")).alias("log_n3000"),
        (F.coalesce(F.col("hi"), F.lit(0.0)) / 1000.0).alias("max_k"),
        (mean / 1000.0).alias("mean_k"),
        (F.sqrt(F.greatest(F.col("ss") / n - mean * mean, F.lit(0.0))) / 1000.0)
        .alias("std_k"))


def orientation(volumes: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """How each volume's affine departs from the axis-aligned grid that the
    viewer's spacing and origin assume.

    True spacing is the length of each affine column; the viewer uses the
    diagonal.  ``swapped`` marks a voxel axis that maps mostly onto another
    world axis, ``flipped`` counts axes whose diagonal entry is negative,
    ``sheared`` marks non-orthogonal columns and ``viewer_grid_ok`` is true
    when the viewer's grid positions equal the true voxel centres.
    """
    a = F.col("affine")
    e = [[affine_entry(a, r, c) for c in range(3)] for r in range(3)]
    norms = [F.sqrt(e[0][c] * e[0][c] + e[1][c] * e[1][c] + e[2][c] * e[2][c])
             for c in range(3)]
    swapped = F.lit(False)
    for c in range(3):
        off = F.greatest(*[F.abs(e[r][c]) for r in range(3) if r != c])
        swapped = swapped | (off > F.abs(e[c][c]))
    dots = [e[0][i] * e[0][j] + e[1][i] * e[1][j] + e[2][i] * e[2][j]
            for i, j in ((0, 1), (0, 2), (1, 2))]
    sheared = F.lit(False)
    for d, (i, j) in zip(dots, ((0, 1), (0, 2), (1, 2))):
        sheared = sheared | (F.abs(d) > F.lit(tolerance) * norms[i] * norms[j])
    flipped = sum(F.when(e[c][c] < 0, 1).otherwise(0) for c in range(3))
    off_diagonal = F.greatest(*[F.abs(e[r][c]) for r in range(3)
                                for c in range(3) if r != c])
    grid_ok = (off_diagonal <= F.lit(tolerance)) & (flipped == 0)
    return volumes.select(
        *VOLUME_KEY,
        *[n.alias(f"spacing_{ax}") for n, ax in zip(norms, "xyz")],
        *[F.abs(e[c][c]).alias(f"viewer_spacing_{ax}")
          for c, ax in zip(range(3), "xyz")],
        swapped.alias("swapped"), flipped.cast("int").alias("flipped"),
        sheared.alias("sheared"), grid_ok.alias("viewer_grid_ok"))


def slice_outliers(slices: DataFrame, cutoff: float = 3.5) -> DataFrame:
    """Slices whose mean intensity departs from the rest of their volume.

    Robust z-score of each slice mean against the volume's median slice mean
    and the median absolute deviation (scaled by 1.4826); a slice is an
    outlier when |z| exceeds ``cutoff``.  Slices holding NaN are left out,
    and a volume whose deviation is 0 flags any slice that differs at all.
    Medians are exact (``percentile``) over a volume's slices only.
    """
    stats = slice_statistics(slices).where(~F.isnan("mean_value")).select(
        "file_path", "k", "mean_value")
    med = stats.groupBy("file_path").agg(
        F.percentile("mean_value", 0.5).alias("median"))
    dev = stats.join(med, "file_path").withColumn(
        "dev", F.abs(F.col("mean_value") - F.col("median")))
    mad = dev.groupBy("file_path").agg(
        (F.percentile("dev", 0.5) * F.lit(1.4826)).alias("mad"))
    scored = dev.join(mad, "file_path")
    z = F.when(F.col("mad") > 0, (F.col("mean_value") - F.col("median"))
               / F.col("mad"))
    outlier = F.when(F.col("mad") > 0, F.abs(z) > F.lit(cutoff)).otherwise(
        F.col("dev") > 0)
    return scored.select("file_path", "k", "mean_value", "median", "mad",
                         z.alias("z_score"), outlier.alias("outlier"))
