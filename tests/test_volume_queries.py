"""Volume queries over a small hand-built table, checked by brute force."""

import math
from collections import deque

import numpy as np
import pytest

from molarflow.plans import volumes as q

from .packing import nifti_bytes
from .tables import write_scan_files

BASE = "s3://bucket/teeth_data"
RNG = np.random.default_rng(7)

# Patient 1: float64 with one NaN, sheared and flipped sform.
V1 = RNG.normal(300, 500, size=(3, 4, 5)).round(1)
V1[2, 1, 3] = math.nan
A1 = [[-0.5, 0.25, 0.0, 10.0], [0.0, 0.75, 0.0, -4.0], [0.0, 0.0, 1.5, 2.0]]
# Patient 2: int16 with slope and intercept, two separate bone blocks, qform.
RAW2 = np.zeros((4, 4, 6), dtype=np.int16)
RAW2[0:2, 0:2, 0:2] = 800
RAW2[3, 3, 4:6] = 900
RAW2[1, 3, 5] = 700
V2 = RAW2 * 2.0 - 1000.0
# Patient 6: every value equal (no Otsu threshold), axis-swapping sform.
V6 = np.full((2, 2, 3), 50.0)
# Patient 8: every value NaN.
V8 = np.full((2, 2, 2), math.nan)
A6 = [[0.0, 1.0, 0.0, 0.0], [1.0, 0.0, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0]]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("volumes"))
    f1 = nifti_bytes(V1, datatype=64, sform_code=1, srows=A1, gz=True)
    f2 = nifti_bytes(RAW2, datatype=4, slope=2.0, inter=-1000.0, qform_code=1,
                     quatern=(0.0, 0.0, 0.0), qoffset=(1.0, 2.0, 3.0),
                     pixdim=(1.0, 0.5, 0.5, 2.0))
    f6 = nifti_bytes(V6, datatype=16, sform_code=2, srows=A6, gz=True)
    write_scan_files(folder, [
        (f"{BASE}/0000001/0000001_cbct/0000001_cbct.nii.gz", f1, None),
        (f"{BASE}/0000001/0000001_cbct/0000001_cbct.nii.gz", f1, None),  # copy
        (f"{BASE}/0000002/0000002_cbct/0000002_cbct.nii", f2, None),
        (f"{BASE}/0000003/0000003_cbct/0000003_cbct.nii.gz", f1[:-12], None),
        (f"{BASE}/0000004/0000004_cbct/._0000004_cbct.nii.gz", b"junk", None),
        (f"{BASE}/0000005/0000006_cbct/0000006_cbct.nii.gz", f1, None),
        (f"{BASE}/0000006/0000006_cbct/0000006_cbct.nii.gz", f6, None),
        (f"{BASE}/0000007/0000007_cbct/0000007_cbct.nii.gz", None, 500),
        (f"{BASE}/0000008/0000008_cbct/0000008_cbct.nii",
         nifti_bytes(V8, datatype=64), None),
    ])
    return folder


EXPECTED = {"0000001": V1, "0000002": V2, "0000006": V6, "0000008": V8}


def by_patient(rows):
    return {r["patient_id"]: r for r in rows}


def test_slices_and_failures(spark, tables):
    rows = q.volume_slices(spark, tables).collect()
    ok = [r for r in rows if r.status == "SUCCESS"]
    bad = [r for r in rows if r.status != "SUCCESS"]
    assert sorted({r.patient_id for r in ok}) == ["0000001", "0000002", "0000006",
                                                  "0000008"]
    assert sorted(r.patient_id for r in bad) == ["0000003", "0000007"]
    assert all(r.error_message and r.k is None for r in bad)
    for r in ok:
        vol = EXPECTED[r.patient_id]
        np.testing.assert_array_equal(np.array(r["values"], dtype=float),
                                      vol[r.k].reshape(-1))
    assert len(ok) == 3 + 4 + 2 + 2


def test_geometry_and_extent(spark, tables):
    g = by_patient(q.volume_geometry(spark, tables).collect())
    assert (g["0000001"].nx, g["0000001"].ny, g["0000001"].nz) == (5, 4, 3)
    assert (g["0000001"].spacing_x, g["0000001"].origin_y) == (0.5, -4.0)
    assert g["0000006"].spacing_x == 0.0
    assert (g["0000002"].spacing_z, g["0000002"].origin_x) == (2.0, 1.0)
    ext = by_patient(q.volume_extent(spark, tables).collect())
    a = np.array(A1 + [[0, 0, 0, 1]])
    idx = np.array([[i, j, k, 1] for k in range(3) for j in range(4)
                    for i in range(5)], dtype=float)
    world = idx @ a.T
    assert ext["0000001"].min_x == pytest.approx(world[:, 0].min())
    assert ext["0000001"].max_y == pytest.approx(world[:, 1].max())


def test_voxel_tables(spark, tables):
    vt = q.voxel_table(spark, tables).where("patient_id = '0000001'").collect()
    assert len(vt) == V1.size
    for r in vt:
        assert r.flat_index == (r.i * 4 + r.j) * 3 + r.k
        expected = V1[r.k, r.j, r.i]
        assert (math.isnan(r.value) and math.isnan(expected)) or r.value == expected
        assert r.x == pytest.approx(10.0 + r.i * 0.5)
    wp = q.voxel_world_positions(spark, tables).where(
        "file_path like '%0000001_cbct%'").collect()
    for r in wp:
        assert r.wx == pytest.approx(-0.5 * r.i + 0.25 * r.j + 10.0)
        assert r.wz == pytest.approx(1.5 * r.k + 2.0)


def test_intensity_range_and_slices(spark, tables):
    rng = by_patient(q.intensity_range(spark, tables).collect())
    assert math.isnan(rng["0000001"].min_value) and math.isnan(rng["0000001"].max_value)
    assert (rng["0000002"].min_value, rng["0000002"].max_value) == (V2.min(), V2.max())
    stats = q.slice_statistics(spark, tables).collect()
    for r in stats:
        vol = EXPECTED[r.file_path.rsplit("/", 1)[1][:7]]
        sl = vol[r.k].reshape(-1)
        assert r.voxels == sl.size
        if np.isnan(sl).any():
            assert math.isnan(r.mean_value) and math.isnan(r.min_value)
        else:
            assert r.mean_value == pytest.approx(sl.mean())
            assert r.std_value == pytest.approx(sl.std(), abs=1e-9)
            assert r.max_value == sl.max()


def test_histogram_projection_and_blocks(spark, tables):
    hist = q.intensity_histogram(spark, tables).collect()
    for name, vol in EXPECTED.items():
        counts = [r for r in hist if f"/{name}_cbct" in r.file_path]
        assert len(counts) == 16
        v = vol[~np.isnan(vol)]
        bins = np.clip(np.floor((v + 1024) / 256), 0, 15).astype(int)
        for r in counts:
            assert r.voxels == int((bins == r.bin).sum())
            assert r.lower == -1024 + 256 * r.bin
    mip = {(r.i, r.j): r.max_value for r in q.volume_mip(spark, tables).collect()
           if "0000001" in r.file_path}
    assert len(mip) == 20
    for (i, j), m in mip.items():
        col = V1[:, j, i]
        assert (math.isnan(m) and np.isnan(col).any()) or m == col.max()
    blocks = [r for r in q.voxel_downsample(spark, tables).collect()
              if "0000002" in r.file_path]
    assert len(blocks) == 3 * 2 * 2
    for r in blocks:
        part = V2[2 * r.bk:2 * r.bk + 2, 2 * r.bj:2 * r.bj + 2, 2 * r.bi:2 * r.bi + 2]
        assert r.voxels == part.size and r.mean_value == pytest.approx(part.mean())


def brute_otsu(values):
    v = np.sort(values[~np.isnan(values)])
    best = None
    for t in np.unique(v)[:-1]:
        lo, hi = v[v <= t], v[v > t]
        score = (len(lo) / len(v)) * (len(hi) / len(v)) * (lo.mean() - hi.mean()) ** 2
        if best is None or score > best[0] + 1e-12:
            best = (score, t, len(lo))
    return best


def test_otsu_threshold(spark, tables):
    out = by_patient(q.otsu_threshold(spark, tables).collect())
    for name in ("0000001", "0000002"):
        _, t, below = brute_otsu(EXPECTED[name].reshape(-1))
        assert out[name].threshold == t and out[name].below == below
    assert out["0000006"].threshold is None and out["0000006"].below is None


def brute_components(vol, threshold=400.0):
    bone = np.nan_to_num(vol, nan=-1e9) >= threshold
    seen, sizes = np.zeros_like(bone), []
    for start in zip(*np.nonzero(bone)):
        if seen[start]:
            continue
        seen[start], size, todo = True, 0, deque([start])
        while todo:
            k, j, i = todo.popleft()
            size += 1
            for dk, dj, di in ((1, 0, 0), (-1, 0, 0), (0, 1, 0), (0, -1, 0),
                               (0, 0, 1), (0, 0, -1)):
                n = (k + dk, j + dj, i + di)
                if all(0 <= n[a] < bone.shape[a] for a in range(3)) and \
                        bone[n] and not seen[n]:
                    seen[n] = True
                    todo.append(n)
        sizes.append(size)
    return int(bone.sum()), len(sizes), max(sizes, default=0)


def test_bone_components(spark, tables):
    out = by_patient(q.bone_components(spark, tables).collect())
    for name, vol in EXPECTED.items():
        r = out[name]
        assert (r.bone_voxels, r.components, r.largest) == brute_components(vol)
    assert out["0000002"].components == 3


def test_quantiles_are_within_rank_tolerance(spark, tables):
    out = by_patient(
        q.approx_intensity_quantiles(spark, tables)
        .join(q.volume_geometry(spark, tables).select("file_path", "patient_id"),
              "file_path").collect())
    assert (out["0000008"].n, out["0000008"].p50) == (0, None)
    for name, vol in EXPECTED.items():
        v = np.sort(vol[~np.isnan(vol)])
        n = len(v)
        assert out[name].n == n
        if n == 0:
            continue
        for p, got in ((0.5, out[name].p50), (0.99, out[name].p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            tol = max(1, 0.01 * n)
            assert any(abs(rk - target) <= tol for rk in ranks)


def test_orientation_flags(spark, tables):
    out = by_patient(q.volume_orientation(spark, tables).collect())
    one = out["0000001"]      # x flipped and sheared by A01 = 0.25
    assert one.flipped == 1 and one.sheared and not one.swapped
    assert one.spacing_y == pytest.approx(math.hypot(0.25, 0.75))
    assert not one.viewer_grid_ok
    two = out["0000002"]      # identity rotation, scaled
    assert (two.flipped, two.sheared, two.swapped, two.viewer_grid_ok) == \
        (0, False, False, True)
    assert (two.spacing_x, two.viewer_spacing_z) == (0.5, 2.0)
    six = out["0000006"]      # x and y swapped
    assert six.swapped and not six.viewer_grid_ok and six.viewer_spacing_x == 0


@pytest.mark.parametrize("buckets", [1, 3, 4096])
def test_otsu_bucket_count_does_not_change_results(spark, tables, buckets):
    from molarflow.operators import volumes as ops
    slices = q.decoded(spark, tables)
    got = {r.patient_id: (r.threshold, r.below)
           for r in ops.otsu_threshold(slices, buckets=buckets).collect()}
    for name in ("0000001", "0000002"):
        _, t, below = brute_otsu(EXPECTED[name].reshape(-1))
        assert got[name] == (t, below)


def test_slice_outliers(spark, tables):
    rows = q.slice_outliers(spark, tables).collect()
    for name, vol in EXPECTED.items():
        means = {k: vol[k].mean() for k in range(vol.shape[0])
                 if not np.isnan(vol[k]).any()}
        got = {r.k: r for r in rows if f"/{name}_cbct" in r.file_path}
        assert set(got) == set(means)
        if not means:
            continue
        m = np.array(list(means.values()))
        med = np.median(m)
        mad = np.median(np.abs(m - med)) * 1.4826
        for k, mean in means.items():
            r = got[k]
            assert r.median == pytest.approx(med) and r.mad == pytest.approx(mad)
            if mad > 0:
                assert r.outlier == (abs((mean - med) / mad) > 3.5)
            else:
                assert r.z_score is None and r.outlier == (abs(mean - med) > 0)
