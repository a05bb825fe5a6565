"""CT volumes resampled to cubes along the world axes.

Scanners differ in spacing, orientation and shear.  Here every volume is read at
the points of one world grid, so that a model sees all scans in one geometry.
The task that decodes a file interpolates it slice by slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from ..sources import nifti

SCHEMA = ("file_path string, patient_id string, nx int, ny int, nz int, k int, "
          "values array<double>")
# How far a point may lie outside the box or the voxel grid by rounding alone,
# and the weight below which a neighbouring voxel does not count.
BOX_SLACK, INDEX_SLACK, LEAST_WEIGHT = 1e-6, 1e-5, 1e-6


def world_grid(affine: np.ndarray, size: tuple[int, int, int], step: float) -> list[np.ndarray]:
    """The grid's coordinates along x, y and z: from the least of all voxel
    centres on, up to the greatest."""
    corners = np.array([[i, j, k] for i in (0, size[0] - 1) for j in (0, size[1] - 1) for k in (0, size[2] - 1)])
    at = corners @ affine[:3, :3].T + affine[:3, 3]
    axes = []
    for low, high in zip(at.min(axis=0), at.max(axis=0)):
        places = low + step * np.arange(int((high - low) / step) + 3)
        axes.append(places[places <= high + BOX_SLACK])
    return axes


def interpolate(hdr: dict, raw: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trilinear values at voxel positions (one (i, j, k) a row), and which of
    them lie outside the volume."""
    last = np.array([hdr["nx"], hdr["ny"], hdr["nz"]]) - 1
    outside = ((position < -INDEX_SLACK) | (position > last + INDEX_SLACK)).any(axis=1)
    position = np.clip(position, 0, last)
    below = np.minimum(position.astype(np.int64), np.maximum(last - 1, 0))
    share = position - below
    values = np.zeros(len(position))
    for corner in np.ndindex(2, 2, 2):
        weight = np.where(corner, share, 1 - share).prod(axis=1)
        i, j, k = np.minimum(below + corner, last).T
        voxel = nifti.scaled(hdr, raw[k, j, i])
        values += np.where(weight < LEAST_WEIGHT, 0.0, weight * voxel)
    return values, outside


def resample_volumes(listing: DataFrame, step: float = 0.4, unique_paths: bool = False) -> DataFrame:
    """One row per slice of every decodable volume of a listing, resampled to
    cubes of ``step`` along the world axes.

    ``values[a + nx * b]`` is the value at the point (a, b) of slice k, null
    outside the scanned volume and NaN next to a NaN voxel.  A volume whose affine
    has no inverse gives no rows.
    """
    def resample(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for path, patient, content, gzipped in zip(*(batch.column(i) for i in range(4))):
                try:
                    hdr, raw = nifti.open_volume(content.as_py(), gzipped.as_py())
                except ValueError:
                    continue
                affine = hdr["affine"].reshape(4, 4)
                if not np.linalg.det(affine[:3, :3]):
                    continue
                inverse = np.linalg.inv(affine)
                x, y, z = world_grid(affine, (hdr["nx"], hdr["ny"], hdr["nz"]), step)
                plane = np.stack([np.tile(x, len(y)), np.repeat(y, len(x))], axis=1)
                plane = plane @ inverse[:3, :2].T + inverse[:3, 3]
                for k, height in enumerate(z):
                    values, outside = interpolate(hdr, raw, plane + height * inverse[:3, 2])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], t) for v, t in (
                            (path.as_py(), pa.string()), (patient.as_py(), pa.string()), (len(x), pa.int32()),
                            (len(y), pa.int32()), (len(z), pa.int32()), (k, pa.int32()))]
                        + [pa.ListArray.from_arrays([0, len(values)], pa.array(
                            values, mask=outside, from_pandas=False))],
                        ["file_path", "patient_id", "nx", "ny", "nz", "k", "values"])

    return nifti.volume_files(listing, unique_paths).mapInArrow(resample, SCHEMA)
