"""Jaw mesh operators: poses, extents, areas, topology and jaw distances.

Inputs are the vertex and face tables of ``sources.stl``.  Every operator
is a column expression, a join or an aggregation keyed by mesh, so meshes are
processed in parallel and no mesh is gathered in one place.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import POSE_PARAMS, apply_pose, rotate, translate
from ..session import checkpoint_root

MESH_KEY = ("file_path", "patient_id", "jaw")


def translate_points(points: DataFrame, tx: float, ty: float, tz: float
                     ) -> DataFrame:
    x, y, z = translate(F.col("x"), F.col("y"), F.col("z"), tx, ty, tz)
    return points.withColumns({"x": x, "y": y, "z": z})


def rotate_points(points: DataFrame, axis: str, degrees: float) -> DataFrame:
    x, y, z = rotate(F.col("x"), F.col("y"), F.col("z"), axis, degrees)
    return points.withColumns({"x": x, "y": y, "z": z})


def apply_poses(vertices: DataFrame, poses: DataFrame) -> DataFrame:
    """Move each vertex by its jaw's pose; a jaw without a pose stays put.

    p' = Rz * Ry * Rx * (p + t).  Faces are unchanged.
    """
    p = poses.select("patient_id", "jaw", *POSE_PARAMS)
    joined = vertices.join(p, ["patient_id", "jaw"], "left")
    t = [F.coalesce(F.col(n), F.lit(0.0)) for n in POSE_PARAMS]
    x, y, z = apply_pose(F.col("x"), F.col("y"), F.col("z"), *t)
    return joined.select(*[c for c in vertices.columns
                           if c not in ("x", "y", "z")],
                         x.alias("x"), y.alias("y"), z.alias("z"))


def preview_points(vertices: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` vertices of each mesh, in vertex order."""
    return vertices.where(F.col("vertex_id") < n)


def mesh_extent(vertices: DataFrame) -> DataFrame:
    """Vertex count, bounding box and centroid per mesh."""
    return vertices.groupBy(*MESH_KEY).agg(
        F.count(F.lit(1)).alias("vertices"),
        *[f(F.col(a)).alias(f"{n}_{a}") for a in "xyz"
          for n, f in (("min", F.min), ("max", F.max))],
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz"))


def _cross_norm(faces: DataFrame) -> F.Column:
    ux, uy, uz = (F.col("b" + a) - F.col("a" + a) for a in "xyz")
    vx, vy, vz = (F.col("c" + a) - F.col("a" + a) for a in "xyz")
    cx = uy * vz - uz * vy
    cy = uz * vx - ux * vz
    cz = ux * vy - uy * vx
    return F.sqrt(cx * cx + cy * cy + cz * cz)


def surface_area(elements: DataFrame) -> DataFrame:
    """Triangles and total area per SUCCESS mesh (0 for an empty mesh).

    One aggregation over the decoder's mesh and face rows, so each file is
    decoded once.
    """
    face = F.col("element") == "face"
    mesh = F.col("element") == "mesh"
    per_file = elements.where(face | mesh).groupBy(*MESH_KEY).agg(
        F.count(F.when(face, 1)).alias("faces"),
        F.sum(F.when(face, _cross_norm(elements) / 2.0)).alias("area"),
        F.max(F.when(mesh, F.col("status"))).alias("status"))
    return per_file.where(F.col("status") == "SUCCESS").select(
        *MESH_KEY, F.col("faces").cast("bigint").alias("faces"),
        F.coalesce("area", F.lit(0.0)).alias("area"))


def edge_check(elements: DataFrame) -> DataFrame:
    """Distinct edges, open (boundary) edges, edges shared by three or more
    triangles, and degenerate triangles (a repeated vertex or zero area)
    per SUCCESS mesh, empty meshes included.

    One pass over the decoder's mesh and face rows: each triangle becomes
    its three sides, a degenerate triangle is counted on its first side
    only, and mesh rows carry the status, so each file is decoded once.
    """
    face = F.col("element") == "face"
    mesh = F.col("element") == "mesh"
    repeated = ((F.col("v0") == F.col("v1")) | (F.col("v1") == F.col("v2"))
                | (F.col("v0") == F.col("v2")))
    degenerate = face & (repeated | (_cross_norm(elements) == 0))
    sides = F.when(face, F.array(
        F.struct(F.least("v0", "v1").alias("a"), F.greatest("v0", "v1").alias("b")),
        F.struct(F.least("v1", "v2").alias("a"), F.greatest("v1", "v2").alias("b")),
        F.struct(F.least("v0", "v2").alias("a"), F.greatest("v0", "v2").alias("b"))))
    rows = elements.where(face | mesh).select(
        "file_path", "jaw", "element", "status", "idx",
        degenerate.alias("degenerate"),
        F.posexplode_outer(sides).alias("pos", "side"))
    per_side = rows.groupBy("file_path", "jaw", F.col("side.a").alias("a"),
                            F.col("side.b").alias("b")).agg(
        F.count_distinct(F.when(face, F.col("idx"))).alias("tri"),
        F.max(F.when(mesh, F.col("status"))).alias("status"),
        F.count(F.when(F.col("degenerate") & (F.col("pos") == 0), 1))
        .alias("degenerate"))
    edge = F.col("a").isNotNull() & (F.col("a") != F.col("b"))
    per_file = per_side.groupBy("file_path", "jaw").agg(
        F.count(F.when(edge, 1)).alias("edges"),
        F.count(F.when(edge & (F.col("tri") == 1), 1)).alias("boundary_edges"),
        F.count(F.when(edge & (F.col("tri") >= 3), 1)).alias("nonmanifold_edges"),
        F.sum("degenerate").alias("degenerate_faces"),
        F.max("status").alias("status"))
    return per_file.where(F.col("status") == "SUCCESS").select(
        "file_path", "jaw", *[F.col(c).cast("bigint").alias(c) for c in
                              ("edges", "boundary_edges", "nonmanifold_edges",
                               "degenerate_faces")])


def mesh_components(vertices: DataFrame) -> DataFrame:
    """Number of connected vertex groups and the size of the largest per
    mesh, from the component each vertex was given when its file was
    decoded."""
    sizes = vertices.groupBy("file_path", "jaw", "component").agg(
        F.count(F.lit(1)).alias("n"))
    return sizes.groupBy("file_path", "jaw").agg(
        F.count(F.lit(1)).alias("components"), F.max("n").alias("largest"))


def points_inside_box(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per mesh: vertices, those inside the patient's box and the fraction.

    ``boxes`` holds one box per patient (min_x .. max_z).
    """
    b = boxes.select("patient_id", *[f"{n}_{a}" for a in "xyz"
                                     for n in ("min", "max")])
    inside = F.lit(True)
    for a in "xyz":
        inside = inside & (F.col(a) >= F.col(f"min_{a}")) & (
            F.col(a) <= F.col(f"max_{a}"))
    counts = points.join(b, "patient_id").groupBy(*MESH_KEY).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(inside, 1)).alias("inside"))
    return counts.withColumn("fraction", F.col("inside") / F.col("vertices"))


def _cell_coords(level: int):
    side = F.col("extent") / F.lit(float(2 ** level))
    top = F.lit(2 ** level - 1)
    return [F.least(F.greatest(F.floor((F.col("u" + a) - F.col("o" + a)) / side),
                               F.lit(0)), top).cast("long").alias("c" + a)
            for a in "xyz"]


def _cells(upper: DataFrame, level: int) -> DataFrame:
    """Upper-jaw octree cells at ``level``: bounding box, a member point and
    whether all members coincide (a leaf)."""
    cells = upper.select("patient_id", *_cell_coords(level), "ux", "uy",
                         "uz").groupBy(
        "patient_id", "cx", "cy", "cz").agg(
        *[F.min("u" + a).alias("lo" + a) for a in "xyz"],
        *[F.max("u" + a).alias("hi" + a) for a in "xyz"],
        F.min(F.struct("ux", "uy", "uz")).alias("rep"),
        F.count(F.lit(1)).alias("n"))
    leaf = F.lit(True)
    for a in "xyz":
        leaf = leaf & (F.col("lo" + a) == F.col("hi" + a))
    return cells.withColumn("leaf", leaf)


def jaw_gap(points: DataFrame, small_cell: int = 16, finest: int = 60) -> DataFrame:
    """Least distance between each patient's lower and upper vertices.

    Exact, without pairing every lower vertex with every upper vertex: a
    branch-and-bound over an implicit octree of the upper jaw.  Each lower
    vertex starts paired with the root cell of its patient's upper jaw.
    Every round computes, for each (vertex, cell) pair, the distance to the
    cell's box (a lower bound) and to one of its points (an upper bound);
    the patient's best upper bound so far prunes every pair whose lower
    bound exceeds it, and the surviving pairs move to the cell's children.
    Cells whose points all coincide are final, and a surviving cell with at
    most ``small_cell`` points is compared with those points directly
    instead of being split further, as is every cell of level ``finest``,
    where cell numbers would no longer fit a long.  The pair holding the true
    minimum is never pruned, and the bound is always a real distance, so
    the result is exact; the work concentrates on the vertices that face
    the other jaw, however far apart the jaws are.  Each round is
    checkpointed.  ``pairs`` is the product of the two vertex counts.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    pts = points.select("patient_id", "file_path", "jaw", "vertex_id", "x", "y",
                        "z").checkpoint(eager=True)
    stats = pts.groupBy("patient_id").agg(
        F.count(F.when(F.col("jaw") == "lower", 1)).alias("n_lower"),
        F.count(F.when(F.col("jaw") == "upper", 1)).alias("n_upper"),
        *[F.min(F.when(F.col("jaw") == "upper", F.col(a))).alias("o" + a)
          for a in "xyz"],
        *[F.max(F.when(F.col("jaw") == "upper", F.col(a))).alias("e" + a)
          for a in "xyz"])
    stats = stats.where((F.col("n_lower") > 0) & (F.col("n_upper") > 0))
    extent = F.greatest(*[F.col("e" + a) - F.col("o" + a) for a in "xyz"])
    frame = stats.select("patient_id", *[F.col("o" + a) for a in "xyz"],
                         (extent * F.lit(1.0000001) + F.lit(1e-12))
                         .alias("extent"))
    upper = pts.where(F.col("jaw") == "upper").join(frame, "patient_id").select(
        "patient_id", *[F.col(a).alias("u" + a) for a in "xyz"],
        "ox", "oy", "oz", "extent").checkpoint(eager=True)
    lower = pts.where(F.col("jaw") == "lower").select(
        "patient_id", "file_path", "vertex_id", "x", "y", "z")

    def bounds(df: DataFrame) -> DataFrame:
        gap = [F.greatest(F.col("lo" + a) - F.col(a), F.col(a) - F.col("hi" + a),
                          F.lit(0.0)) for a in "xyz"]
        rep = [F.col(a) - F.col("rep")["u" + a] for a in "xyz"]
        return df.withColumns({
            "lb": F.sqrt(sum(g * g for g in gap)),
            "ub": F.sqrt(sum(r * r for r in rep))})

    cells = _cells(upper, 0)
    cand = bounds(lower.join(cells, "patient_id"))
    best = None
    for level in count():
        # The round's pairs are written once and read twice below.
        cols = ["patient_id", "file_path", "vertex_id", "x", "y", "z", "cx",
                "cy", "cz", "lb", "ub", "leaf", "n"]
        cand = cand.select(*cols).checkpoint(eager=True)
        found = cand.groupBy("patient_id").agg(F.min("ub").alias("found"))
        best = (found if best is None else
                best.join(found, "patient_id", "full_outer").select(
                    "patient_id", F.least("best", "found").alias("found")))
        best = best.withColumnRenamed("found", "best").checkpoint(eager=True)
        # Pairs that may still beat the best distance and can be split.
        alive = (cand.join(best, "patient_id")
                 .where((F.col("lb") <= F.col("best")) & ~F.col("leaf")))
        if alive.limit(1).count() == 0:
            break
        vertex = ["patient_id", "file_path", "vertex_id", "x", "y", "z"]
        # Small cells: exact distances to their few points, final next round.
        small = (F.col("n") <= small_cell) | F.lit(level >= finest)
        members = upper.select("patient_id", *_cell_coords(level), "ux", "uy",
                               "uz")
        d = F.sqrt(sum((F.col(a) - F.col("u" + a)) ** 2 for a in "xyz"))
        exact = (alive.where(small)
                 .select(*vertex, "cx", "cy", "cz")
                 .join(members, ["patient_id", "cx", "cy", "cz"])
                 .groupBy(*vertex, "cx", "cy", "cz").agg(F.min(d).alias("lb"))
                 .withColumns({"ub": F.col("lb"), "leaf": F.lit(True),
                               "n": F.lit(1).cast("long")}))
        children = _cells(upper, level + 1).withColumns(
            {"p" + a: F.floor(F.col("c" + a) / 2).cast("long") for a in "xyz"})
        split = bounds(
            alive.where(~small)
            .select(*vertex, *[F.col("c" + a).alias("p" + a) for a in "xyz"])
            .join(children, ["patient_id", "px", "py", "pz"]))
        cand = split.select(*cols).unionByName(exact.select(*cols))
    result = stats.select("patient_id", (F.col("n_lower") * F.col("n_upper"))
                          .alias("pairs"))
    return result.join(best, "patient_id").select(
        "patient_id", F.col("best").alias("min_gap"), "pairs")


def jaw_contacts(points: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Per patient with both jaws: vertices of each jaw within ``tolerance``
    of some vertex of the other jaw (occlusal contacts).

    Exact with a spatial hash join: with cells of side ``tolerance`` every
    pair that close lies in neighbouring cells, so each vertex is compared
    only with the other jaw's vertices in the 27 cells around it.
    """
    side = float(tolerance)
    cell = [F.floor(F.col(a) / F.lit(side)).cast("long") for a in "xyz"]
    # A patient can have several meshes of one jaw, each with its own numbers.
    vertex = F.struct("file_path", "vertex_id").alias("vertex")
    pts = points.select("patient_id", "jaw", vertex, "x", "y", "z",
                        *[c.alias("c" + a) for c, a in zip(cell, "xyz")])
    offsets = F.array(*[F.array(F.lit(dx), F.lit(dy), F.lit(dz))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)
                        for dz in (-1, 0, 1)])
    lower = (pts.where(F.col("jaw") == "lower")
             .select("patient_id", "vertex", "x", "y", "z",
                     *[F.col("c" + a) for a in "xyz"],
                     F.explode(offsets).alias("o"))
             .select("patient_id", "vertex", "x", "y", "z",
                     *[(F.col("c" + a) + F.col("o")[i]).alias("c" + a)
                       for i, a in enumerate("xyz")]))
    upper = pts.where(F.col("jaw") == "upper").select(
        "patient_id", F.col("vertex").alias("uid"),
        *[F.col(a).alias("u" + a) for a in "xyz"],
        *[F.col("c" + a) for a in "xyz"])
    d2 = sum((F.col(a) - F.col("u" + a)) ** 2 for a in "xyz")
    close = (lower.join(upper, ["patient_id", "cx", "cy", "cz"])
             .where(d2 <= F.lit(side * side)))
    per = close.groupBy("patient_id").agg(
        F.count_distinct("vertex").alias("lower_contacts"),
        F.count_distinct("uid").alias("upper_contacts"))
    both = points.groupBy("patient_id").agg(
        F.count(F.when(F.col("jaw") == "lower", 1)).alias("lower_vertices"),
        F.count(F.when(F.col("jaw") == "upper", 1)).alias("upper_vertices")
    ).where((F.col("lower_vertices") > 0) & (F.col("upper_vertices") > 0))
    return both.join(per, "patient_id", "left").select(
        "patient_id", "lower_vertices", "upper_vertices",
        F.coalesce("lower_contacts", F.lit(0)).cast("long")
        .alias("lower_contacts"),
        F.coalesce("upper_contacts", F.lit(0)).cast("long")
        .alias("upper_contacts"))
