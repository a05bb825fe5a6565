"""Registration and resampling against plain searches and sums."""

import numpy as np
import pytest

from molarflow.operators.registration import (LIMITS, MOVES, NearestPoints, align, best_rigid_pose, bone_masks,
                                              mesh_points, posed, register_jaws)
from molarflow.operators.resample import resample_volumes
from tests.packing import nifti_bytes, stl_binary

ROOT = "s3://b/teeth_data"


def volume_path(pid, end=""):
    return f"{ROOT}/{pid}/{pid}_cbct/{pid}_cbct.nii{end}"


def plain_gap(points, bone, pose):
    apart = ((posed(points, pose)[:, None] - bone[None]) ** 2).sum(axis=2)
    return np.sqrt(apart.min(axis=1).mean())


@pytest.mark.parametrize("n", [1, 7, 8, 9, 500])
def test_nearest_points(n):
    random = np.random.default_rng(n)
    points = random.integers(0, 9, (n, 3)).astype(float)
    queries = random.normal(4, 6, (300, 3))
    squares = ((queries[:, None] - points[None]) ** 2).sum(axis=2)
    tree = NearestPoints(points)
    for guess in (None, random.integers(0, n, 300)):
        found, near = tree.nearest(queries, guess)
        assert np.allclose(found, squares.min(axis=1), atol=1e-12)
        assert np.allclose(((queries - points[near]) ** 2).sum(axis=1), found)


def test_a_known_pose_is_recovered():
    random = np.random.default_rng(3)
    points, pose = random.normal(0, 20, (60, 3)), np.array([4.0, -3.0, 2.0, 5.0, -8.0, 10.0])
    targets = posed(points, pose)
    assert np.allclose(best_rigid_pose(points, targets), pose)
    found, start_gap, gap = align(points, NearestPoints(targets), pose + [1, 1, -1, 2, 2, -2])
    assert start_gap > 0.5 and gap < 1e-6 and np.allclose(found, pose, atol=1e-4)


def test_no_single_move_improves_a_registration(spark):
    random = np.random.default_rng(5)
    voxels = random.choice([0, 300, 400, 900], (6, 8, 7))
    srows = [[-0.4, 0.1, 0, 3], [0, 0.5, 0, -2], [0, 0, 0.6, 1]]
    triangles = random.normal(0, 8, (10, 3, 3)).tolist()
    volume = nifti_bytes(voxels, sform_code=1, srows=srows)
    files = [(volume_path("p1"), volume), (f"{ROOT}/p1/p1_ios/p1_UpperJawScan.stl", stl_binary(triangles)),
             # No bone, two volumes, no vertices.
             (volume_path("p2"), nifti_bytes(voxels * 0)), (f"{ROOT}/p2/p2_ios/p2_UpperJawScan.stl", stl_binary(triangles)),
             (volume_path("p3"), volume), (volume_path("p3", ".gz"), nifti_bytes(voxels, gz=True)),
             (f"{ROOT}/p3/p3_ios/p3_UpperJawScan.stl", stl_binary(triangles)),
             (f"{ROOT}/p1/p1_ios/p1_LowerJawScan.stl", stl_binary([]))]
    listing = spark.createDataFrame(files, "path string, content binary")
    poses = spark.createDataFrame([("p1", "upper", 99.5, 0.0, 0.0, 0.0, 170.0, 0.0)], "patient_id string, jaw string, "
                                  + ", ".join(f"{p} double" for p in ("tx", "ty", "tz", "rx", "ry", "rz")))
    (row,) = register_jaws(mesh_points(listing), bone_masks(listing), poses).collect()
    k, j, i = (voxels >= 400).nonzero()
    rows = np.float32(srows).astype(float)
    bone = np.stack([i, j, k], axis=1) @ rows[:, :3].T + rows[:, 3]
    points = np.float32(triangles).reshape(-1, 3).astype(float)
    pose = np.array(row[3:9])
    assert row.start_gap == pytest.approx(plain_gap(points, bone, np.array([99.5, 0, 0, 0, 170, 0])))
    assert row.gap == pytest.approx(plain_gap(points, bone, pose)) and row.gap <= row.start_gap
    for unit in np.eye(6):
        for move in (sign * step * unit for step in MOVES for sign in (1, -1)):
            if (abs(pose + move) <= LIMITS).all():
                assert plain_gap(points, bone, pose + move) >= row.gap * (1 - 1e-4)


def test_resampled_values_are_trilinear(spark):
    # A sheared volume whose values are linear in the world position.
    srows = np.array([[-0.5, 0.1, 0, 1], [0, 0.4, 0.1, 2], [0, 0, 0.3, -1]])
    k, j, i = np.indices((5, 6, 7))
    world = np.stack([i, j, k], axis=-1) @ srows[:, :3].T + srows[:, 3]
    linear = world @ [1.0, 10.0, 100.0]
    holed = linear.copy()
    holed[2, 3, 3] = np.nan
    flat = [[1, 0, 0, 0], [1, 0, 0, 0], [0, 0, 1, 0]]
    listing = spark.createDataFrame(
        [(volume_path(p), nifti_bytes(v, datatype=64, sform_code=1, srows=s)) for p, v, s in
         (("p1", linear, srows.tolist()), ("p2", holed, srows.tolist()), ("p3", linear, flat))]
        + [(volume_path("p4"), b"broken")], "path string, content binary")
    got = {(r.patient_id, r.k): r for r in resample_volumes(listing).collect()}
    assert {p for p, _ in got} == {"p1", "p2"}
    low, high = world.min(axis=(0, 1, 2)), world.max(axis=(0, 1, 2))
    size = [int((h - x + 1e-6) / 0.4) + 1 for x, h in zip(low, high)]
    inverse = np.linalg.inv(srows[:, :3])
    inside = 0
    for (patient, c), r in got.items():
        assert [r.nx, r.ny, r.nz] == size
        for at, value in enumerate(r["values"]):
            point = low + 0.4 * np.array([at % r.nx, at // r.nx, c])
            voxel = inverse @ (point - srows[:, 3])
            if (voxel < -1e-4).any() or (voxel > np.array([6, 5, 4]) + 1e-4).any():
                assert value is None
            elif patient == "p2" and (abs(voxel - [3, 3, 2]) < 1 - 1e-4).all():
                assert np.isnan(value)
            elif (voxel > 1e-4).all() and value is not None and not np.isnan(value):
                inside += 1
                assert value == pytest.approx(point @ [1, 10, 100], abs=1e-3)
    assert inside > 50
