"""Jaw scans aligned with the bone in their patient's CT volume.

The gap of a pose is the root mean square distance from the posed vertices to
the nearest bone voxel centre.  From the jaw's current pose, two steps alternate
until neither helps: the rigid motion that best carries the vertices onto their
nearest bone voxels, and the best of a set of single-parameter moves, which
leads out of poses where the first is stuck.

Volumes are reduced to a bit for each voxel where they are decoded; only these
masks and the mesh vertices meet, one patient's at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import POSE_PARAMS, pose_limit
from ..sources import nifti, stl

BONE = 400.0
LIMITS = np.array([pose_limit(p) for p in POSE_PARAMS])
MOVES = (0.1, 1.0, 10.0)
# A move must lower the gap by this share to be taken.
LEAST_GAIN = 5e-5


class NearestPoints:
    """Exact nearest points by a balanced tree of boxes, for many queries at once."""

    def __init__(self, points: np.ndarray, leaf: int = 8):
        self.points = points
        self.depth = max(0, int(np.ceil(np.log2(len(points) / leaf))))
        held = -(-len(points) // 2 ** self.depth)
        order = np.minimum(np.arange(held * 2 ** self.depth), len(points) - 1)[None]
        for _ in range(self.depth):
            # Halve each box across its longest side.
            inside = points[order]
            side = np.ptp(inside, axis=1).argmax(axis=1)
            along = np.take_along_axis(inside, side[:, None, None], axis=2)[:, :, 0]
            order = np.take_along_axis(order, along.argsort(axis=1), axis=1).reshape(2 * len(order), -1)
        self.leaves = order
        low, high = points[order].min(axis=1), points[order].max(axis=1)
        self.boxes = [(low, high)]
        for _ in range(self.depth):
            low = low.reshape(-1, 2, 3).min(axis=1)
            high = high.reshape(-1, 2, 3).max(axis=1)
            self.boxes.insert(0, (low, high))

    def _to_box(self, level: int, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        low, high = (b[nodes] for b in self.boxes[level])
        apart = np.maximum(np.maximum(low - queries, queries - high), 0)
        return np.einsum("ij,ij->i", apart, apart)

    def _in_leaves(self, leaves: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        apart = self.points[self.leaves[leaves]] - queries[:, None]
        squares = np.einsum("ijk,ijk->ij", apart, apart)
        at = squares.argmin(axis=1)
        rows = np.arange(len(at))
        return squares[rows, at], self.leaves[leaves[rows], at]

    def nearest(self, queries: np.ndarray, guess: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance and number of each query's nearest point.  ``guess``:
        points that are likely near, which saves work."""
        if guess is None:
            # The nearer box at every level leads to a point that is rather near.
            node = np.zeros(len(queries), np.int64)
            for level in range(1, self.depth + 1):
                left = self._to_box(level, 2 * node, queries)
                node = 2 * node + (self._to_box(level, 2 * node + 1, queries) < left)
            best, found = self._in_leaves(node, queries)
        else:
            apart = self.points[guess] - queries
            best, found = np.einsum("ij,ij->i", apart, apart), guess.copy()
        rows, nodes = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        for level in range(self.depth + 1):
            if level:
                rows, nodes = np.repeat(rows, 2), np.stack([2 * nodes, 2 * nodes + 1], axis=1).reshape(-1)
            near = self._to_box(level, nodes, queries[rows]) < best[rows]
            rows, nodes = rows[near], nodes[near]
        if len(rows):
            squares, points = self._in_leaves(nodes, queries[rows])
            # The last of a query's rows is its best one.
            order = np.lexsort((-squares, rows))
            last = order[np.append(rows[order][1:] != rows[order][:-1], True)]
            closer = last[squares[last] < best[rows[last]]]
            best[rows[closer]], found[rows[closer]] = squares[closer], points[closer]
        return best, found


def rotation(rx: float, ry: float, rz: float) -> np.ndarray:
    """Rz * Ry * Rx, angles in degrees."""
    (cx, cy, cz), (sx, sy, sz) = np.cos(np.radians([rx, ry, rz])), np.sin(np.radians([rx, ry, rz]))
    return np.array([[cz * cy, cz * sy * sx - sz * cx, cz * sy * cx + sz * sx],
                     [sz * cy, sz * sy * sx + cz * cx, sz * sy * cx - cz * sx],
                     [-sy, cy * sx, cy * cx]])


def posed(points: np.ndarray, pose: np.ndarray) -> np.ndarray:
    """Points translated first, then rotated about x, y and z."""
    return (points + pose[:3]) @ rotation(*pose[3:]).T


def best_rigid_pose(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The pose that brings the points closest to their targets."""
    a, b = points.mean(axis=0), targets.mean(axis=0)
    u, _, vt = np.linalg.svd((points - a).T @ (targets - b))
    flip = np.diag([1.0, 1.0, np.sign(np.linalg.det(vt.T @ u.T)) or 1.0])
    turn = vt.T @ flip @ u.T
    angles = np.degrees([np.arctan2(turn[2, 1], turn[2, 2]), -np.arcsin(np.clip(turn[2, 0], -1, 1)),
                         np.arctan2(turn[1, 0], turn[0, 0])])
    return np.concatenate([turn.T @ b - a, angles])


def align(points: np.ndarray, bone: NearestPoints, start: np.ndarray) -> tuple[np.ndarray, float, float]:
    """The pose found from ``start``, the gap there and the gap found."""
    def gap_of(pose, guess=None):
        square, near = bone.nearest(posed(points, pose), guess)
        return float(np.sqrt(square.mean())), near

    pose = np.array(start, float)
    gap, near = gap_of(pose)
    start_gap = gap
    while gap > 0:
        while True:
            new = best_rigid_pose(points, bone.points[near])
            if (np.abs(new) > LIMITS).any():
                break
            new_gap, new_near = gap_of(new, near)
            if new_gap >= gap:
                break
            gained, (pose, gap, near) = 1 - new_gap / gap, (new, new_gap, new_near)
            if gained < LEAST_GAIN / 10:
                break
        moves = np.array([pose + sign * step * unit for unit in np.eye(6) for step in MOVES for sign in (1, -1)])
        moves = moves[(np.abs(moves) <= LIMITS).all(axis=1)]
        square, _ = bone.nearest(np.concatenate([posed(points, m) for m in moves]), np.tile(near, len(moves)))
        gaps = np.sqrt(square.reshape(len(moves), -1).mean(axis=1))
        best = gaps.argmin()
        if gaps[best] > gap * (1 - LEAST_GAIN):
            break
        pose = moves[best]
        gap, near = gap_of(pose, near)
    return pose, start_gap, gap


def bone_masks(listing: DataFrame, threshold: float = BONE, unique_paths: bool = False) -> DataFrame:
    """patient_id, nx, ny, nz, affine, bone_voxels and mask (a bit for each voxel,
    x fastest) of every decodable volume."""
    def reduce(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for patient, content, gzipped in zip(*(batch.column(i) for i in (1, 2, 3))):
                try:
                    hdr, raw = nifti.open_volume(content.as_py(), gzipped.as_py())
                except ValueError:
                    continue
                mask = np.concatenate([(nifti.scaled(hdr, s) >= threshold).reshape(-1) for s in raw])
                yield pa.RecordBatch.from_pylist([{
                    "patient_id": patient.as_py(), "nx": hdr["nx"], "ny": hdr["ny"], "nz": hdr["nz"],
                    "affine": hdr["affine"].tolist(), "bone_voxels": int(mask.sum()),
                    "mask": np.packbits(mask).tobytes()}], pa.schema([
                        ("patient_id", pa.string()), ("nx", pa.int32()), ("ny", pa.int32()), ("nz", pa.int32()),
                        ("affine", pa.list_(pa.float64())), ("bone_voxels", pa.int64()), ("mask", pa.binary())]))

    return nifti.volume_files(listing, unique_paths).mapInArrow(
        reduce, "patient_id string, nx int, ny int, nz int, affine array<double>, bone_voxels long, mask binary")


def mesh_points(listing: DataFrame, unique_paths: bool = False) -> DataFrame:
    """file_path, patient_id, jaw and points (32-bit floats x, y, z) of every
    decodable mesh with a vertex."""
    def reduce(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            keep, points = [], []
            for content in batch.column(3):
                try:
                    found = stl.index_vertices(stl.stl_corners(content.as_py()))[0]
                except ValueError:
                    found = ()
                keep.append(len(found) > 0)
                if len(found):
                    points.append(found.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*[c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:3]], pa.array(points, pa.binary())],
                ["file_path", "patient_id", "jaw", "points"])

    return stl.mesh_files(listing, unique_paths).mapInArrow(
        reduce, "file_path string, patient_id string, jaw string, points binary")


def register_jaws(meshes: DataFrame, masks: DataFrame, poses: DataFrame) -> DataFrame:
    """Each mesh's best pose found and its gap, beside the gap of its current
    pose (the scanned position if it has none).

    Meshes of patients without exactly one decodable volume, or without bone in
    it, are left out.
    """
    def fit(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                mask = np.unpackbits(np.frombuffer(r["mask"], np.uint8))
                at = mask[:r["nx"] * r["ny"] * r["nz"]].nonzero()[0]
                index = np.stack([at % r["nx"], at // r["nx"] % r["ny"], at // (r["nx"] * r["ny"])], axis=1)
                affine = np.reshape(r["affine"], (4, 4))
                bone = NearestPoints(index @ affine[:3, :3].T + affine[:3, 3])
                points = np.frombuffer(r["points"], np.float32).reshape(-1, 3).astype(float)
                pose, start_gap, gap = align(points, bone, [r[p] for p in POSE_PARAMS])
                rows.append((*pose.tolist(), start_gap, gap))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *[pa.array(c, pa.float64()) for c in (zip(*rows) if rows else [[]] * 8)]],
                ["file_path", "patient_id", "jaw", *POSE_PARAMS, "start_gap", "gap"])

    single = masks.groupBy("patient_id").agg(
        F.count("*").alias("volumes"), F.any_value(F.struct(*masks.columns[1:])).alias("v")).where(
            "volumes = 1 and v.bone_voxels > 0").select("patient_id", "v.*")
    rows = (meshes.join(single, "patient_id").join(poses, ["patient_id", "jaw"], "left")
            .select("file_path", "patient_id", "jaw", "points", "nx", "ny", "nz", "affine", "mask",
                    *[F.coalesce(p, F.lit(0.0)).alias(p) for p in POSE_PARAMS]))
    # Fitting takes far longer than moving the rows, so they are dealt out evenly.
    parts = int(meshes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = ", ".join(f"{p} double" for p in (*POSE_PARAMS, "start_gap", "gap"))
    return rows.repartition(parts, "file_path").mapInArrow(
        fit, f"file_path string, patient_id string, jaw string, {numbers}")
