"""Rewritten study files, checked with the decoders and on their bytes."""

import gzip
import os

import numpy as np

from molarflow.operators.exports import posed_mesh_files, pseudonym
from molarflow.plans.exports import export_deidentified
from molarflow.sources import nifti, stl
from tests.packing import nifti_bytes, stl_ascii, stl_binary
from tests.tables import write_scan_files

ROOT = "s3://b/teeth_data"
TRIANGLES = [[(0, 0, 0), (1, 0, 0), (0, 2, 0)], [(0, 0, 1), (-0.0, 1, 0), (0, 2, 0.1)]]


def mesh(pid, jaw="Lower"):
    return f"{ROOT}/{pid}/{pid}_ios/{pid}_{jaw}JawScan.stl"


def test_meshes_are_moved_by_their_pose(spark):
    listing = spark.createDataFrame([(mesh("p1"), stl_ascii(TRIANGLES)), (mesh("p1", "Upper"), stl_binary([])),
                                     (mesh("p2"), stl_binary(TRIANGLES)), (mesh("p3"), b"broken")],
                                    "path string, content binary")
    poses = spark.createDataFrame([("p1", "lower", 1.0, 0.0, 0.0, 0.0, 0.0, 90.0)],
                                  "patient_id string, jaw string, tx double, ty double, tz double, "
                                  "rx double, ry double, rz double")
    got = {(r.patient_id, r.jaw): r for r in posed_mesh_files(listing, poses).collect()}
    moved = stl.stl_corners(bytes(got["p1", "lower"].content)).reshape(-1, 3, 3)
    # One along x, then a quarter turn about z: (x, y) becomes (-y, x + 1).
    expected = [[(-y, x + 1, z) for x, y, z in t] for t in TRIANGLES]
    assert np.allclose(moved, expected, atol=1e-6) and got["p1", "lower"].triangles == 2
    assert np.array_equal(stl.stl_corners(bytes(got["p2", "lower"].content)).reshape(-1, 3, 3),
                          np.float32(TRIANGLES))
    assert len(got["p1", "upper"].content) == 84 and not got["p1", "upper"].content.startswith(b"solid")
    assert got["p3", "lower"].content is None and got["p3", "lower"].error_message


def test_deidentified_export_holds_no_patient(spark, scratch):
    voxels = np.arange(24).reshape(2, 3, 4)
    volume = bytearray(nifti_bytes(voxels, datatype=4, endian=">", slope=2.0, inter=1.0, vox_offset=368))
    # Made up for the test: identifying text where scanners put it.
    volume[14:22] = volume[148:156] = b"John Doe"
    volume = bytes(volume) + b"John Doe"
    volume_path = f"{ROOT}/p1/p1_cbct/p1_cbct.nii"
    write_scan_files(scratch, [
        (volume_path, volume, None), (volume_path + ".gz", gzip.compress(volume), None),
        (mesh("p1"), stl_binary(TRIANGLES, b"John Doe"), None), (mesh("p1"), stl_binary(TRIANGLES, b"John Doe"), None),
        (mesh("p2"), b"broken", None)])
    folder = f"{scratch}/export"
    got = export_deidentified(spark, scratch, folder, f"{scratch}/report", b"key").collect()
    name = pseudonym("p1", b"key")
    assert {r.new_path for r in got} == {r.file_path.replace("p1", name) for r in got} and len(got) == 3
    assert pseudonym("p1", b"other") != name != pseudonym("p2", b"key")
    for r in got:
        content = bytes(r.content)
        with open(os.path.join(folder, r.new_path.removeprefix("s3://")), "rb") as f:
            assert f.read() == content
        if r.new_path.endswith(".stl"):
            assert np.array_equal(stl.stl_corners(content).reshape(-1, 3, 3), np.float32(TRIANGLES))
            continue
        zipped = r.new_path.endswith(".gz")
        assert not zipped or content[3] == 0
        header, values = nifti.decode_volume(content, zipped)
        assert np.array_equal(values, 2.0 * voxels + 1)
        assert header["affine"].tolist() == nifti.decode_volume(volume, False)[0]["affine"].tolist()
        plain = gzip.decompress(content) if zipped else content
        assert b"John" not in plain and len(plain) == 352 + 48
    files = [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names]
    assert len([f for f in files if not f.endswith(".crc")]) == 3 and not any("p1" in f[len(folder):] for f in files)
    failed = spark.read.json(f"{scratch}/report/undecodable").collect()
    assert [r.file_path for r in failed] == [mesh("p2")]
