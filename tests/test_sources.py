"""Real files through Spark's binary file source into the decoders."""

import os

import numpy as np

from molarflow.sources import files, nifti, stl

from .packing import nifti_bytes, stl_binary


def test_study_folder_scan_and_decode(spark, scratch):
    pid = "0000042"
    vol = np.arange(3 * 2 * 4, dtype=np.float64).reshape(3, 2, 4)
    layout = {
        f"{pid}/{pid}_cbct/{pid}_cbct.nii.gz": nifti_bytes(vol, datatype=64, gz=True),
        f"{pid}/{pid}_ios/{pid}_LowerJawScan.stl": stl_binary(
            [[(0, 0, 0), (1, 0, 0), (0, 1, 0)]]),
        f"{pid}/{pid}_ios/notes.txt": b"",                   # empty: not listed
        f"{pid}/{pid}_ios/._{pid}_LowerJawScan.stl": b"x",   # hidden: not listed
    }
    root = os.path.join(scratch, "teeth_data")
    for rel, data in layout.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(data)
    listing = files.scan_binary_files(spark, root, recursive=True)
    assert {"path", "modification_time", "length", "content"} <= set(listing.columns)
    names = sorted(os.path.basename(r.path) for r in listing.collect())
    assert names == [f"{pid}_LowerJawScan.stl", f"{pid}_cbct.nii.gz"]
    slices = nifti.volume_slices(listing, unique_paths=True).collect()
    assert [r.k for r in sorted(slices, key=lambda r: r.k)] == [0, 1, 2]
    assert all(r.patient_id == pid and r.status == "SUCCESS" for r in slices)
    heads = nifti.volume_headers(listing, unique_paths=True).collect()
    assert [(h.nx, h.ny, h.nz) for h in heads] == [(4, 2, 3)]
    verts = stl.vertices(stl.mesh_elements(listing, unique_paths=True)).collect()
    assert sorted(v.vertex_id for v in verts) == [0, 1, 2]
    assert {v.jaw for v in verts} == {"lower"}


def test_glob_filter_and_no_recursion(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(os.path.join(folder, "batch_01"))
    for name in ("a.dcm", "b.DCM", "c.txt", "batch_01/d.dcm"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(b"1234")
    got = sorted(os.path.basename(r.path) for r in
                 files.scan_binary_files(spark, folder, glob="*.dcm").collect())
    assert got == ["a.dcm"]


def test_many_small_files_share_tasks(spark, scratch):
    for i in range(70):
        with open(os.path.join(scratch, f"{i}.dcm"), "wb") as f:
            f.write(bytes([i]))
    size = "spark.sql.files.maxPartitionBytes"
    spark.conf.set(size, "1")  # a task for every file
    try:
        found = files.scan_binary_files(spark, scratch, small_files=True)
        assert found.rdd.getNumPartitions() == 4 * spark.sparkContext.defaultParallelism
        assert sorted(r.content for r in found.collect()) == [bytes([i]) for i in range(70)]
    finally:
        spark.conf.unset(size)


def test_mostly_repeated_paths_leave_one_row_each(spark, scratch):
    """Over 1024 rows a file, so that files have several blocks of masks."""
    rows = spark.range(0, 20_000, 1, 2).selectExpr(
        "if(id % 10 = 0, concat('once-', id), concat('copy-', id % 7)) as path",
        "cast(id as string) as content")
    rows.write.parquet(f"{scratch}/listing")
    listing = spark.read.parquet(f"{scratch}/listing")
    kept = files.drop_path_copies(listing)
    assert kept.columns == listing.columns
    paths = [r.path for r in kept.collect()]
    assert len(paths) == len(set(paths)) == 2_007
    assert files.drop_path_copies(listing.where("path like 'once-%'")).count() == 2_000
