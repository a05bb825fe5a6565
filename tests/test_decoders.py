"""Decoders against hand-packed files."""

import math

import numpy as np
import pytest

from molarflow.sources import nifti, stl

from .packing import nifti_bytes, stl_ascii, stl_binary

VOL = np.arange(2 * 3 * 4, dtype=np.float64).reshape(2, 3, 4) - 5  # [k][j][i]


@pytest.mark.parametrize("datatype", sorted(nifti.DATATYPES))
@pytest.mark.parametrize("endian", ["<", ">"])
def test_every_datatype_and_byte_order(datatype, endian):
    vals = np.abs(VOL) if datatype in (2, 512, 768) else VOL
    raw = nifti_bytes(vals, datatype=datatype, endian=endian)
    hdr, out = nifti.decode_volume(raw, gzipped=False)
    assert (hdr["nx"], hdr["ny"], hdr["nz"]) == (4, 3, 2)
    np.testing.assert_array_equal(out, vals)


def test_slope_and_intercept_scale_values():
    raw = nifti_bytes(VOL, datatype=4, slope=2.0, inter=-1.0, gz=True)
    _, out = nifti.decode_volume(raw, gzipped=True)
    np.testing.assert_array_equal(out, VOL * 2 - 1)


def test_zero_or_nan_slope_means_no_scaling():
    for slope in (0.0, float("nan")):
        _, out = nifti.decode_volume(nifti_bytes(VOL, slope=slope, inter=5.0),
                                     gzipped=False)
        np.testing.assert_array_equal(out, VOL)


def test_sform_wins_over_qform():
    rows = [[0.0, 2.0, 0.0, 1.0], [3.0, 0.0, 0.0, 2.0], [0.0, 0.0, 4.0, 3.0]]
    raw = nifti_bytes(VOL, sform_code=1, qform_code=1, srows=rows,
                      quatern=(1.0, 0.0, 0.0))
    hdr, _ = nifti.decode_volume(raw, gzipped=False)
    np.testing.assert_allclose(hdr["affine"].reshape(4, 4)[:3], rows)


def test_qform_rotation_scaling_and_qfac():
    # 180 degrees about z: b = c = 0, d = 1; qfac = -1 flips the k axis.
    raw = nifti_bytes(VOL, qform_code=1, quatern=(0.0, 0.0, 1.0),
                      qoffset=(5.0, 6.0, 7.0), pixdim=(-1.0, 0.5, 2.0, 3.0))
    hdr, _ = nifti.decode_volume(raw, gzipped=False)
    expected = np.array([[-0.5, 0, 0, 5], [0, -2.0, 0, 6], [0, 0, -3.0, 7],
                         [0, 0, 0, 1]])
    np.testing.assert_allclose(hdr["affine"].reshape(4, 4), expected, atol=1e-12)


def test_no_form_gives_centred_pixdim_diagonal():
    raw = nifti_bytes(VOL, pixdim=(1.0, 0.5, 2.0, 3.0))
    hdr, _ = nifti.decode_volume(raw, gzipped=False)
    expected = np.array([[-0.5, 0, 0, 3 * 0.5 / 2], [0, 2.0, 0, -2 * 2.0 / 2],
                         [0, 0, 3.0, -1 * 3.0 / 2], [0, 0, 0, 1]])
    np.testing.assert_allclose(hdr["affine"].reshape(4, 4), expected)


@pytest.mark.parametrize("raw,gz", [
    (nifti_bytes(VOL, gz=True)[:-10], True),           # truncated gzip
    (b"not gzip at all", True),                         # bad gzip
    (nifti_bytes(VOL)[:-8], False),                     # short data
    (nifti_bytes(VOL, magic=b"ni1\x00"), False),        # pair, not single file
    (b"\x00" * 400, False),                             # bad sizeof_hdr
    (b"x" * 10, False),                                 # tiny file
])
def test_undecodable_files_raise(raw, gz):
    with pytest.raises(ValueError):
        nifti.decode_volume(raw, gzipped=gz)


def test_unsupported_datatype_raises():
    raw = bytearray(nifti_bytes(VOL))
    raw[70:72] = (128).to_bytes(2, "little")
    with pytest.raises(ValueError):
        nifti.decode_volume(bytes(raw), gzipped=False)


TRIS = [[(0, 0, 0), (1, 0, 0), (0, 1, 0)],
        [(1, 0, 0), (1, 1, 0), (0, 1, 0)],
        [(0, 0, 0), (0, 0, 0), (2.5, -1.25, 3.0)]]


def test_binary_stl_with_solid_header_and_shared_vertices():
    raw = stl_binary(TRIS, header=b"solid pretending to be text")
    verts, faces = stl.index_vertices(stl.stl_corners(raw))
    assert verts.tolist() == [[0, 0, 0], [1, 0, 0], [0, 1, 0], [1, 1, 0],
                              [2.5, -1.25, 3.0]]
    assert faces.tolist() == [[0, 1, 2], [1, 3, 2], [0, 0, 4]]


def test_ascii_stl_rounds_to_float32():
    tris = [[(0.1, 0.2, 0.3), (1.0, 0.0, 0.0), (0.1, 0.2, 0.3)]]
    verts, faces = stl.index_vertices(stl.stl_corners(stl_ascii(tris)))
    assert verts.dtype == np.float32
    assert float(verts[0][0]) == float(np.float32(0.1))
    assert faces.tolist() == [[0, 1, 0]]


def test_negative_zero_is_the_same_vertex():
    tris = [[(0.0, 0.0, 0.0), (-0.0, 0.0, 0.0), (1.0, 1.0, 1.0)]]
    verts, faces = stl.index_vertices(stl.stl_corners(stl_binary(tris)))
    assert len(verts) == 2 and faces.tolist() == [[0, 0, 1]]


def test_empty_meshes_decode_to_nothing():
    for raw in (stl_binary([]), stl_ascii([])):
        verts, faces = stl.index_vertices(stl.stl_corners(raw))
        assert len(verts) == 0 and len(faces) == 0


@pytest.mark.parametrize("raw", [
    stl_binary(TRIS)[:-7],                                   # truncated binary
    stl_ascii(TRIS)[:-40],                                   # no endsolid
    stl_ascii(TRIS).replace(b"endloop", b"endlop", 1),       # bad keyword
    b"\xff\xfe" * 30,                                        # neither form
])
def test_invalid_meshes_raise(raw):
    with pytest.raises(ValueError):
        stl.index_vertices(stl.stl_corners(raw))


def test_nan_values_survive_decoding():
    vals = VOL.copy()
    vals[1, 2, 3] = math.nan
    _, out = nifti.decode_volume(nifti_bytes(vals, datatype=64), gzipped=False)
    assert math.isnan(out[1, 2, 3]) and np.nansum(out) == np.nansum(vals)


@pytest.mark.parametrize("raw,gz", [
    (nifti_bytes(VOL, gz=True), True),
    (nifti_bytes(VOL, gz=True)[:-10], True),            # truncated gzip
    (nifti_bytes(VOL, gz=True) + nifti_bytes(VOL, gz=True), True),  # two members
    (nifti_bytes(VOL), False),
    (nifti_bytes(VOL)[:-8], False),                     # short data
    (nifti_bytes(VOL) + b"trailing", False),
    (b"not gzip at all", True),
    (b"x" * 10, False),
])
def test_header_check_agrees_with_full_decoding(raw, gz):
    try:
        full = nifti.decode_volume(raw, gz)[0]
    except ValueError:
        full = None
    try:
        head = nifti.check_volume(raw, gz)
    except ValueError:
        head = None
    assert (full is None) == (head is None)
    if full is not None:
        assert (full["nx"], full["ny"], full["nz"]) == (head["nx"], head["ny"], head["nz"])
        np.testing.assert_array_equal(full["affine"], head["affine"])


def test_mesh_decoder_gives_only_what_is_wanted(spark):
    folder = "s3://b/teeth_data/p/p_ios/p_"
    listing = spark.createDataFrame(
        [(f"{folder}LowerJawScan.stl", stl_binary([[(0, 0, 0), (1, 0, 0), (0, 1, 0)], [(9, 0, 0), (8, 0, 0), (0, 1, 0)]])),
         (f"{folder}UpperJawScan.stl", b"broken")], "path string, content binary")
    every = stl.mesh_elements(listing).collect()
    for wanted in (("mesh",), ("vertex",), ("face", "mesh")):
        got = stl.mesh_elements(listing, wanted=wanted).collect()
        assert got == [r for r in every if r.element in wanted] and got
    two = stl.mesh_elements(listing, wanted=("vertex",), first_vertices=2).collect()
    assert two == [r for r in every if r.element == "vertex" and r.idx < 2]
