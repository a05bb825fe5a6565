"""Mesh queries over a small hand-built table, checked by brute force."""

import math

import numpy as np
import pytest

from molarflow.plans import meshes as q

from .packing import nifti_bytes, stl_ascii, stl_binary
from .tables import write_pose_events, write_scan_files

BASE = "s3://bucket/teeth_data"
RNG = np.random.default_rng(11)


def grid_mesh(n, offset, seed):
    """A wavy n x n grid surface (two triangles per cell) plus a detached
    triangle, so it has two components and boundary edges."""
    r = np.random.default_rng(seed)
    pts = {(a, b): (float(a), float(b), float(r.normal(0, 0.2)) + offset)
           for a in range(n) for b in range(n)}
    tris = []
    for a in range(n - 1):
        for b in range(n - 1):
            tris.append([pts[a, b], pts[a + 1, b], pts[a, b + 1]])
            tris.append([pts[a + 1, b], pts[a + 1, b + 1], pts[a, b + 1]])
    tris.append([(50.0, 50.0, offset), (51.0, 50.0, offset), (50.0, 51.0, offset)])
    return np.array(tris, dtype=np.float32).tolist()


LOWER1 = grid_mesh(5, -3.0, 1)
UPPER1 = grid_mesh(4, 4.0, 2)
LOWER2 = grid_mesh(3, 0.0, 3)
UPPER2 = grid_mesh(3, 2.5, 4)
# A degenerate triangle and a triangle sharing an edge with two others.
UPPER2 = UPPER2 + [[(0.0, 0.0, 2.5), (0.0, 0.0, 2.5), (1.0, 1.0, 2.5)],
                   [(0.0, 0.0, 9.0), (1.0, 0.0, 9.0), (0.0, 1.0, 9.0)],
                   [(0.0, 0.0, 9.0), (1.0, 0.0, 9.0), (0.5, -1.0, 9.0)],
                   [(0.0, 0.0, 9.0), (1.0, 0.0, 9.0), (0.5, 2.0, 9.0)]]

EVENTS = [
    (1, "0000001", "lower", "tx", 10.0, 1),
    (2, "0000001", "lower", "rz", 90.0, 2),
    (2, "0000001", "lower", "rz", 90.0, 2),         # repeated row
    (3, "0000001", "lower", "TX", 55.0, 3),         # unknown name
    (4, "0000001", "lower", "ty", None, 4),         # null value
    (5, "0000001", "upper", "rx", 400.0, 5),        # clamped to 180
    (6, "0000001", "upper", "tz", -7.5, 6),
    (9, "0000001", "upper", "tz", 1.0, 5),          # older, arrives later
    (7, "0000002", "lower", "ry", 30.0, 7),
    (8, "0000002", "upper", "tx", -250.0, 8),       # clamped to -100
]
POSES = {("0000001", "lower"): (10, 0, 0, 0, 0, 90),
         ("0000001", "upper"): (0, 0, -7.5, 180, 0, 0),
         ("0000002", "lower"): (0, 0, 0, 0, 30, 0),
         ("0000002", "upper"): (-100, 0, 0, 0, 0, 0)}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("meshes"))
    p1, p2, p3 = (f"{BASE}/000000{n}/000000{n}_ios/000000{n}_" for n in (1, 2, 3))
    vol = nifti_bytes(np.arange(6 * 6 * 4, dtype=float).reshape(4, 6, 6),
                      datatype=64, sform_code=1, gz=True,
                      srows=[[2.0, 0, 0, -5.0], [0, 2.0, 0, -5.0],
                             [0, 0, 3.0, -4.0]])
    write_scan_files(folder, [
        (p1 + "LowerJawScan.stl", stl_binary(LOWER1, b"solid but binary"), None),
        (p1 + "UpperJawScan.stl", stl_ascii(UPPER1), None),
        (p1 + "UpperJawScan.stl", stl_ascii(UPPER1), None),            # copy
        (p2 + "LowerJawScan.stl", stl_ascii(LOWER2), None),
        (p2 + "UpperJawScan.stl", stl_binary(UPPER2), None),
        (p3 + "LowerJawScan.stl", stl_binary([]), None),                # empty
        (p3 + "UpperJawScan.stl", stl_binary(LOWER1)[:-9], None),       # truncated
        (f"{BASE}/0000003/0000003_ios/._0000003_LowerJawScan.stl", b"x" * 64, None),
        (f"{BASE}/0000001/0000001_cbct/0000001_cbct.nii.gz", vol, None),
    ])
    write_pose_events(folder, EVENTS)
    return folder


def decoded(tris):
    corners = np.array(tris, dtype=np.float32).reshape(-1, 3).astype(float)
    verts, index = [], {}
    ids = []
    for c in map(tuple, corners):
        if c not in index:
            index[c] = len(verts)
            verts.append(c)
        ids.append(index[c])
    return np.array(verts), np.array(ids).reshape(-1, 3)


MESHES = {("0000001", "lower"): LOWER1, ("0000001", "upper"): UPPER1,
          ("0000002", "lower"): LOWER2, ("0000002", "upper"): UPPER2}


def pose_points(points, pose):
    tx, ty, tz, rx, ry, rz = pose
    p = points + np.array([tx, ty, tz])
    a, b, c = np.radians([rx, ry, rz])
    rxm = np.array([[1, 0, 0], [0, math.cos(a), -math.sin(a)], [0, math.sin(a), math.cos(a)]])
    rym = np.array([[math.cos(b), 0, math.sin(b)], [0, 1, 0], [-math.sin(b), 0, math.cos(b)]])
    rzm = np.array([[math.cos(c), -math.sin(c), 0], [math.sin(c), math.cos(c), 0], [0, 0, 1]])
    return p @ (rzm @ rym @ rxm).T


def test_vertices_and_failures(spark, tables):
    rows = q.mesh_vertices(spark, tables).collect()
    failed = [r for r in rows if r.status == "FAILED"]
    assert len(failed) == 1 and failed[0].vertex_id is None and failed[0].error_message
    for key, tris in MESHES.items():
        verts, _ = decoded(tris)
        got = sorted((r.vertex_id, r.x, r.y, r.z) for r in rows
                     if (r.patient_id, r.jaw) == key)
        assert [g[0] for g in got] == list(range(len(verts)))
        np.testing.assert_array_equal(np.array([g[1:] for g in got]), verts)
    assert not [r for r in rows if r.patient_id == "0000003" and r.status == "SUCCESS"]


def test_faces(spark, tables):
    rows = q.mesh_faces(spark, tables).collect()
    for key, tris in MESHES.items():
        _, faces = decoded(tris)
        got = sorted((r.face_id, r.v0, r.v1, r.v2) for r in rows
                     if (r.patient_id, r.jaw) == key)
        assert [list(g[1:]) for g in got] == faces.tolist()


def test_posed_vertices_and_preview(spark, tables):
    rows = q.posed_vertices(spark, tables).collect()
    for key, tris in MESHES.items():
        verts, _ = decoded(tris)
        expected = pose_points(verts, POSES[key])
        got = sorted((r.vertex_id, r.x, r.y, r.z) for r in rows
                     if (r.patient_id, r.jaw) == key)
        np.testing.assert_allclose(np.array([g[1:] for g in got]), expected,
                                   atol=1e-9)
    preview = q.preview_points(spark, tables).collect()
    assert sorted({r.vertex_id for r in preview}) == [0, 1, 2]
    assert len(preview) == 12


def test_translate_and_rotate_keep_laws(spark, tables):
    base = {(r.file_path, r.vertex_id): r for r in q.mesh_vertices(spark, tables)
            .where("status = 'SUCCESS'").collect()}
    for r in q.translate_points(spark, tables).collect():
        b = base[(r.file_path, r.vertex_id)]
        assert (r.x, r.y, r.z) == pytest.approx((b.x + 10, b.y - 5, b.z + 2))
    for r in q.rotate_points(spark, tables).collect():
        b = base[(r.file_path, r.vertex_id)]
        assert r.x == b.x
        assert math.hypot(r.y, r.z) == pytest.approx(math.hypot(b.y, b.z))


def test_extent_area_and_edges(spark, tables):
    ext = {(r.patient_id, r.jaw): r for r in q.mesh_extent(spark, tables).collect()}
    area = {(r.patient_id, r.jaw): r for r in q.mesh_surface_area(spark, tables).collect()}
    edges = {r.file_path: r for r in q.mesh_edge_check(spark, tables).collect()}
    assert area[("0000003", "lower")].faces == 0 and area[("0000003", "lower")].area == 0
    assert len(edges) == 5
    for key, tris in MESHES.items():
        verts, faces = decoded(tris)
        e = ext[key]
        assert e.vertices == len(verts)
        assert (e.min_x, e.max_z) == (verts[:, 0].min(), verts[:, 2].max())
        assert e.cy == pytest.approx(verts[:, 1].mean())
        tri = verts[faces]
        cross = np.cross(tri[:, 1] - tri[:, 0], tri[:, 2] - tri[:, 0])
        assert area[key].area == pytest.approx(np.linalg.norm(cross, axis=1).sum() / 2)
        count = {}
        for f_id, (a, b, c) in enumerate(faces.tolist()):
            for u, v in {tuple(sorted(p)) for p in ((a, b), (b, c), (a, c)) if p[0] != p[1]}:
                count[(u, v)] = count.get((u, v), 0) + 1
        path = [r for r in edges if f"000000{key[0][-1]}_{key[1].capitalize()}" in r][0]
        got = edges[path]
        assert got.edges == len(count)
        assert got.boundary_edges == sum(1 for n in count.values() if n == 1)
        assert got.nonmanifold_edges == sum(1 for n in count.values() if n >= 3)
        degenerate = sum(1 for f, cr in zip(faces.tolist(), cross)
                         if len(set(f)) < 3 or not np.any(cr))
        assert got.degenerate_faces == degenerate
    assert edges[[p for p in edges if "0000002_Upper" in p][0]].nonmanifold_edges == 1


def test_components(spark, tables):
    out = {r.file_path: r for r in q.mesh_components(spark, tables).collect()}
    for key, tris in MESHES.items():
        verts, faces = decoded(tris)
        parent = list(range(len(verts)))

        def find(x):
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x
        for a, b, c in faces.tolist():
            for u, v in ((a, b), (b, c)):
                parent[find(u)] = find(v)
        roots = [find(x) for x in range(len(verts))]
        sizes = {r: roots.count(r) for r in set(roots)}
        path = [p for p in out if f"000000{key[0][-1]}_{key[1].capitalize()}" in p][0]
        assert (out[path].components, out[path].largest) == (len(sizes), max(sizes.values()))


def test_jaw_gap_matches_all_pairs(spark, tables):
    out = {r.patient_id: r for r in q.jaw_gap(spark, tables).collect()}
    assert sorted(out) == ["0000001", "0000002"]
    for pid in out:
        lower = pose_points(decoded(MESHES[(pid, "lower")])[0], POSES[(pid, "lower")])
        upper = pose_points(decoded(MESHES[(pid, "upper")])[0], POSES[(pid, "upper")])
        d = np.sqrt(((lower[:, None, :] - upper[None, :, :]) ** 2).sum(-1))
        assert out[pid].min_gap == pytest.approx(d.min())
        assert out[pid].pairs == len(lower) * len(upper)


def test_points_against_the_volume(spark, tables):
    overlap = {r.jaw: r for r in q.cbct_mesh_overlap(spark, tables).collect()}
    assert sorted(overlap) == ["lower", "upper"]
    box = ((-5.0, 5.0), (-5.0, 5.0), (-4.0, 5.0))
    samples = q.posed_vertex_intensity(spark, tables).collect()
    vol = np.arange(6 * 6 * 4, dtype=float).reshape(4, 6, 6)
    for jaw in ("lower", "upper"):
        pts = pose_points(decoded(MESHES[("0000001", jaw)])[0], POSES[("0000001", jaw)])
        inside = np.all([(pts[:, a] >= box[a][0]) & (pts[:, a] <= box[a][1])
                         for a in range(3)], axis=0)
        assert overlap[jaw].vertices == len(pts) and overlap[jaw].inside == inside.sum()
        got = sorted((r.vertex_id, r.i, r.j, r.k, r.value) for r in samples if r.jaw == jaw)
        for (vid, i, j, k, value), p in zip(got, pts):
            fi, fj, fk = (math.floor((p[0] + 5) / 2 + 0.5), math.floor((p[1] + 5) / 2 + 0.5),
                          math.floor((p[2] + 4) / 3 + 0.5))
            if 0 <= fi < 6 and 0 <= fj < 6 and 0 <= fk < 4:
                assert (i, j, k, value) == (fi, fj, fk, vol[fk, fj, fi])
            else:
                assert (i, j, k, value) == (None, None, None, None)


def test_jaw_contacts_match_all_pairs(spark, tables):
    out = {r.patient_id: r for r in q.jaw_contacts(spark, tables).collect()}
    assert sorted(out) == ["0000001", "0000002"]
    for pid, r in out.items():
        lower = pose_points(decoded(MESHES[(pid, "lower")])[0], POSES[(pid, "lower")])
        upper = pose_points(decoded(MESHES[(pid, "upper")])[0], POSES[(pid, "upper")])
        d = np.sqrt(((lower[:, None, :] - upper[None, :, :]) ** 2).sum(-1))
        assert r.lower_contacts == int((d.min(axis=1) <= 0.5).sum())
        assert r.upper_contacts == int((d.min(axis=0) <= 0.5).sum())
        assert (r.lower_vertices, r.upper_vertices) == (len(lower), len(upper))


def test_study_overview(spark, tables, tmp_path):
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    from molarflow.plans import studies
    folder = str(tmp_path)
    shutil.copy(f"{tables}/scan_files.parquet", folder)
    pq.write_table(pa.table({
        "patient_id": ["0000001", "0000002", "0000003", "0000004", "0000004"],
        "site": ["a", None, "b", "b", "b"],
        "base_uri": [BASE, BASE + "/", BASE, BASE, BASE],
        "birth_year": [1970, None, 1980, 1990, 1990],
    }), f"{folder}/patients.parquet")
    out = {r.patient_id: r for r in studies.study_overview(spark, folder).collect()}
    assert sorted(out) == ["0000001", "0000002", "0000003", "0000004"]
    one = out["0000001"]
    assert one.cbct_found and (one.nx, one.ny, one.nz) == (6, 6, 4)
    assert (one.min_value, one.max_value) == (0.0, 6 * 6 * 4 - 1.0)
    assert one.lower_vertices == len(decoded(LOWER1)[0])
    assert one.upper_vertices == len(decoded(UPPER1)[0])
    three = out["0000003"]       # empty lower mesh, failed upper mesh
    assert (three.lower_vertices, three.upper_vertices) == (0, None)
    assert not three.cbct_found and three.nx is None
    assert out["0000004"].lower_vertices is None


def test_contacts_count_vertices_of_every_mesh(spark):
    """Two lower meshes of one patient number their vertices alike."""
    from molarflow.operators import meshes
    points = spark.createDataFrame(
        [("p", "a", "lower", 0, 0.0, 0.0, 0.0), ("p", "b", "lower", 0, 0.1, 0.0, 0.0),
         ("p", "c", "upper", 0, 0.0, 0.2, 0.0), ("p", "c", "upper", 1, 9.0, 0.0, 0.0)],
        "patient_id string, file_path string, jaw string, vertex_id long, "
        "x double, y double, z double")
    assert [tuple(r) for r in meshes.jaw_contacts(points).collect()] == [("p", 2, 2, 2, 1)]


def test_jaw_gap_of_points_too_close_to_separate(spark):
    """Distinct points that still share a cell at the finest level."""
    from molarflow.operators import meshes
    upper = [(i * 1e-30, 0.0, 0.0) for i in range(20)] + [(1.0, 0.0, 0.0)]
    points = spark.createDataFrame(
        [("p", "l", "lower", 0, 0.0, 3.0, 0.0)]
        + [("p", "u", "upper", i, *xyz) for i, xyz in enumerate(upper)],
        "patient_id string, file_path string, jaw string, vertex_id long, "
        "x double, y double, z double")
    row = meshes.jaw_gap(points, finest=4).first()
    assert (row.min_gap, row.pairs) == (3.0, 21)
