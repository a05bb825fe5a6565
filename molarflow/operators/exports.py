"""Study files written anew: jaw scans in their current pose, and whole studies
under pseudonyms.

Both work file by file in the task that reads the file.  A file that cannot be
decoded gives a row with an error_message and no content.
"""

from __future__ import annotations

import gzip
import hmac
import re
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import POSE_PARAMS
from ..sources import nifti, stl
from .registration import posed


def stl_file(corners: np.ndarray, header: bytes = b"") -> bytes:
    """A binary STL file of triangle corners (three rows each); normals and
    attributes are zero."""
    records = np.zeros(len(corners) // 3, stl._BINARY_RECORD)
    records["corners"] = corners.reshape(-1, 3, 3)
    return header.ljust(80, b"\0")[:80] + len(records).to_bytes(4, "little") + records.tobytes()


def plain_volume(content: bytes, gzipped: bool) -> bytes:
    """A volume file with the same voxels and geometry and nothing else: no
    texts, extensions or trailing bytes, and a gzip header without a name."""
    hdr, raw = nifti.open_volume(content, gzipped)
    old = gzip.decompress(content) if gzipped else content
    new = bytearray(352)
    # Sizes, type, spacing, scaling, units and orientation.
    for first, last in ((0, 4), (40, 56), (70, 108), (112, 120), (123, 124), (252, 328)):
        new[first:last] = old[first:last]
    # Slice timing lies between the type and the spacing.
    new[74:76] = bytes(2)
    new[108:112] = np.array(352, hdr["endian"] + "f4").tobytes()
    new[344:348] = b"n+1\0"
    new += raw.tobytes()
    return gzip.compress(new, mtime=0) if gzipped else bytes(new)


def _rewritten(files: DataFrame, work: Callable[[dict], dict], keep: list[str], made: str) -> DataFrame:
    """``work`` on every row of ``files``: the ``keep`` columns and what it
    returns, or the reason why it can't."""
    fields = [f.split() for f in made.split(", ")]

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
        for batch in batches:
            for i in range(len(batch)):
                # One file at a time bounds what a task holds.
                one = batch.slice(i, 1)
                try:
                    row, error = work(one.to_pylist()[0]), None
                except ValueError as exc:
                    row, error = {}, str(exc) or type(exc).__name__
                yield pa.RecordBatch.from_arrays(
                    [*[one.column(k) for k in keep], *[pa.array([row.get(n)], kinds[t]) for n, t in fields],
                     pa.array([error], pa.string())], [*keep, *[n for n, _ in fields], "error_message"])

    return files.mapInArrow(run, ", ".join([*[f"{k} string" for k in keep], made, "error_message string"]))


def posed_mesh_files(listing: DataFrame, poses: DataFrame, unique_paths: bool = False) -> DataFrame:
    """Every jaw scan of a listing as a new binary STL file in its current pose.

    Columns: file_path, patient_id, jaw, triangles, content and error_message.
    Triangles and their corners keep their order; a jaw without a pose keeps its
    scanned position.
    """
    def move(row: dict) -> dict:
        corners = stl.stl_corners(row["content"]).astype(float)
        moved = posed(corners, np.array([row[p] for p in POSE_PARAMS]))
        return {"triangles": len(corners) // 3, "content": stl_file(moved, b"posed jaw scan")}

    files = stl.mesh_files(listing, unique_paths).join(poses, ["patient_id", "jaw"], "left").fillna(
        0.0, list(POSE_PARAMS))
    return _rewritten(files, move, ["file_path", "patient_id", "jaw"], "triangles long, content binary")


def pseudonym(patient_id: str, secret: bytes) -> str:
    """The patient's name in exports; without the secret nobody can derive it."""
    return hmac.new(secret, patient_id.encode(), "sha256").hexdigest()[:32]


def deidentified_files(listing: DataFrame, secret: bytes, unique_paths: bool = False) -> DataFrame:
    """Every CT volume and jaw scan of a listing under its patient's pseudonym.

    Columns: file_path, patient_id, pseudonym, new_path, content and
    error_message.  The secret stays in the tasks' code and is never part of a
    query's text.
    """
    layout = re.compile(f"(?:{nifti.VOLUME_PATH})|(?:{stl.MESH_PATH})")

    def rewrite(row: dict) -> dict:
        name, path = pseudonym(row["patient_id"], secret), row["file_path"]
        found = layout.search(path)
        # Each of the layout's groups that holds the patient's id, from the end on.
        for group in (7, 6, 5, 3, 2, 1):
            if found[group] == row["patient_id"]:
                path = path[:found.start(group)] + name + path[found.end(group):]
        volume = found[1] is not None
        content = (plain_volume(row["content"], path.endswith(".gz")) if volume
                   else stl_file(stl.stl_corners(row["content"])))
        return {"pseudonym": name, "new_path": path, "content": content}

    columns = ["file_path", "patient_id", "content"]
    files = nifti.volume_files(listing, unique_paths).select(columns).union(
        stl.mesh_files(listing, unique_paths).select(columns))
    return _rewritten(files, rewrite, columns[:2], "pseudonym string, new_path string, content binary")


def file_name_in_export(path: str) -> F.Column:
    """A stored path without its scheme, as a name below an export folder."""
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:/*", "")
