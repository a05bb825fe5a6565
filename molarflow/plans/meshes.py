"""Queries over decoded jaw scans, alone or posed and set against volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import meshes as mesh_ops
from ..operators import poses as pose_ops
from ..operators import registration
from ..operators import volumes as vol
from ..sources import nifti, stl
from .tables import POSE_EVENTS, SCAN_FILES, read_table

# Fixed transforms of the point queries.
OFFSET = (10.0, -5.0, 2.0)
ROTATION_AXIS, ROTATION_DEGREES = "x", 30.0


def _elements(spark: SparkSession, tables_dir: str, *wanted: str,
              first_vertices: int | None = None) -> DataFrame:
    return stl.mesh_elements(read_table(spark, tables_dir, SCAN_FILES),
                             wanted=wanted, first_vertices=first_vertices)


def mesh_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vertices of every jaw scan; an undecodable file gives one
    FAILED row with null coordinates."""
    el = _elements(spark, tables_dir, "mesh", "vertex")
    ok = F.col("element") == "vertex"
    failed = (F.col("element") == "mesh") & (F.col("status") == "FAILED")
    return el.where(ok | failed).select(
        "file_path", "patient_id", "jaw", F.col("idx").alias("vertex_id"),
        "x", "y", "z", "status", "error_message")


def mesh_faces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles of every decoded jaw scan as vertex id triples."""
    return stl.faces(_elements(spark, tables_dir, "face"))


def translate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded vertex moved by a fixed offset."""
    v = stl.vertices(_elements(spark, tables_dir, "vertex"))
    return mesh_ops.translate_points(v, *OFFSET).select(
        "file_path", "jaw", "vertex_id", "x", "y", "z")


def rotate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded vertex rotated about the x axis by a fixed angle."""
    v = stl.vertices(_elements(spark, tables_dir, "vertex"))
    return mesh_ops.rotate_points(v, ROTATION_AXIS, ROTATION_DEGREES).select(
        "file_path", "jaw", "vertex_id", "x", "y", "z")


def posed(spark: SparkSession, tables_dir: str,
          first_vertices: int | None = None) -> DataFrame:
    v = stl.vertices(_elements(spark, tables_dir, "vertex", first_vertices=first_vertices)).drop("component")
    p = pose_ops.current_pose(read_table(spark, tables_dir, POSE_EVENTS))
    return mesh_ops.apply_poses(v, p)


def posed_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded vertex moved by its jaw's current pose."""
    return posed(spark, tables_dir).select(
        "file_path", "patient_id", "jaw", "vertex_id", "x", "y", "z")


def preview_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three posed points of every mesh."""
    points = posed(spark, tables_dir, first_vertices=3)
    return mesh_ops.preview_points(points.select(
        "file_path", "patient_id", "jaw", "vertex_id", "x", "y", "z"))


def mesh_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex count, bounding box and centroid of every decoded mesh."""
    return mesh_ops.mesh_extent(stl.vertices(_elements(spark, tables_dir, "vertex")))


def mesh_surface_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surface area of every decoded mesh."""
    return mesh_ops.surface_area(_elements(spark, tables_dir, "mesh", "face"))


def mesh_edge_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open, over-shared and degenerate topology counts per mesh."""
    return mesh_ops.edge_check(_elements(spark, tables_dir, "mesh", "face"))


def mesh_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separate surface pieces of every decoded mesh."""
    return mesh_ops.mesh_components(stl.vertices(_elements(spark, tables_dir, "vertex")))


def jaw_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least distance between each patient's posed lower and upper jaw."""
    return mesh_ops.jaw_gap(posed_vertices(spark, tables_dir))


def _single_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geometry of the volumes of patients with exactly one decoded volume."""
    listing = read_table(spark, tables_dir, SCAN_FILES)
    heads = nifti.decoded_volumes(nifti.volume_headers(listing))
    return vol.single_volume_per_patient(heads)


def cbct_mesh_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each posed mesh inside its patient's CT volume box."""
    boxes = vol.world_extent(_single_volumes(spark, tables_dir))
    return mesh_ops.points_inside_box(posed_vertices(spark, tables_dir), boxes)\
        .select("file_path", "patient_id", "jaw", "vertices", "inside",
                "fraction")


def posed_vertex_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CT intensity at every posed vertex, sampled at the nearest voxel."""
    points = posed_vertices(spark, tables_dir)
    listing = read_table(spark, tables_dir, SCAN_FILES)
    slices = nifti.decoded_volumes(nifti.volume_slices(listing))
    return vol.sample_at_points(points, _single_volumes(spark, tables_dir),
                                slices)\
        .select("file_path", "patient_id", "jaw", "vertex_id", "i", "j", "k",
                "value")


def jaw_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occlusal contacts: posed vertices of each jaw within 0.5 mm of the
    other jaw, per patient."""
    return mesh_ops.jaw_contacts(posed_vertices(spark, tables_dir))


def jaw_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pose that aligns each jaw scan with the bone in its patient's CT."""
    listing = read_table(spark, tables_dir, SCAN_FILES)
    poses = pose_ops.current_pose(read_table(spark, tables_dir, POSE_EVENTS))
    return registration.register_jaws(registration.mesh_points(listing), registration.bone_masks(listing), poses)
