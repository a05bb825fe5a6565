"""NIfTI-1 volume decoding as a Spark source.

``volume_slices`` turns stored CT volume files into one row per z-slice:
geometry (dimensions and the 4x4 voxel-to-world affine) repeated on each
slice, and the slice's intensities with ``values[i + nx*j] = value(i, j, k)``.
A file that cannot be decoded gives one FAILED row instead of failing the job.

Decoding runs in ``mapInArrow``: each task decompresses one file at a time and
emits Arrow batches of bounded size, so a large volume never becomes one huge
row and never travels through the driver.
"""

from __future__ import annotations

import gzip
import math
import struct
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import FAILED, SUCCESS
from .files import drop_path_copies

# NIfTI-1 datatype codes and their numpy types:
# 2 uint8, 4 int16, 8 int32, 16 float32, 64 float64, 256 int8, 512 uint16,
# 768 uint32.
DATATYPES = {2: "u1", 4: "i2", 8: "i4", 16: "f4", 64: "f8", 256: "i1",
             512: "u2", 768: "u4"}

HEADER_SIZE = 348

# .../{pid}/{pid}_cbct/{pid}_cbct.nii or .nii.gz with the same pid throughout.
VOLUME_PATH = r"/([^/]+)/([^/]+)_cbct/([^/]+)_cbct\.nii(\.gz)?$"

SLICE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("patient_id", T.StringType(), True),
    T.StructField("nx", T.IntegerType(), True),
    T.StructField("ny", T.IntegerType(), True),
    T.StructField("nz", T.IntegerType(), True),
    T.StructField("affine", T.ArrayType(T.DoubleType(), True), True),
    T.StructField("k", T.IntegerType(), True),
    T.StructField("values", T.ArrayType(T.DoubleType(), True), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("error_message", T.StringType(), True),
])

# Values per output Arrow batch (8 bytes each).
_BATCH_VALUES = 1 << 21


class NiftiError(ValueError):
    pass


def _quaternion_affine(b, c, d, qfac, pix, offset):
    a2 = 1.0 - (b * b + c * c + d * d)
    a = math.sqrt(a2) if a2 > 0 else 0.0
    rot = np.array([
        [a * a + b * b - c * c - d * d, 2 * (b * c - a * d), 2 * (b * d + a * c)],
        [2 * (b * c + a * d), a * a + c * c - b * b - d * d, 2 * (c * d - a * b)],
        [2 * (b * d - a * c), 2 * (c * d + a * b), a * a + d * d - c * c - b * b],
    ])
    scale = np.array([pix[0], pix[1], pix[2] * qfac])
    aff = np.eye(4)
    aff[:3, :3] = rot * scale
    aff[:3, 3] = offset
    return aff


def parse_header(raw: bytes) -> dict:
    """Geometry and storage fields of a single-file NIfTI-1 header."""
    if len(raw) < HEADER_SIZE:
        raise NiftiError(f"file too short for a header: {len(raw)} bytes")
    if struct.unpack("<i", raw[:4])[0] == HEADER_SIZE:
        end = "<"
    elif struct.unpack(">i", raw[:4])[0] == HEADER_SIZE:
        end = ">"
    else:
        raise NiftiError("sizeof_hdr is not 348 in either byte order")
    if raw[344:347] != b"n+1":
        raise NiftiError(f"magic {raw[344:348]!r} is not single-file NIfTI-1")
    dim = struct.unpack(end + "8h", raw[40:56])
    ndim = dim[0]
    if ndim < 3 or ndim > 7:
        raise NiftiError(f"dim[0] = {ndim}; a 3-D volume is required")
    if any(d > 1 for d in dim[4:ndim + 1]):
        raise NiftiError(f"dimensions {dim[1:ndim + 1]} are not 3-D")
    nx, ny, nz = dim[1], dim[2], dim[3]
    if min(nx, ny, nz) < 1:
        raise NiftiError(f"bad dimensions {nx} x {ny} x {nz}")
    datatype = struct.unpack(end + "h", raw[70:72])[0]
    if datatype not in DATATYPES:
        raise NiftiError(f"unsupported datatype {datatype}")
    pixdim = struct.unpack(end + "8f", raw[76:108])
    vox_offset = struct.unpack(end + "f", raw[108:112])[0]
    slope, inter = struct.unpack(end + "2f", raw[112:120])
    qform_code, sform_code = struct.unpack(end + "2h", raw[252:256])
    quat = struct.unpack(end + "3f", raw[256:268])
    qoffset = struct.unpack(end + "3f", raw[268:280])
    srows = struct.unpack(end + "12f", raw[280:328])
    if not math.isfinite(vox_offset) or vox_offset < 0:
        raise NiftiError(f"bad vox_offset {vox_offset}")
    p1, p2, p3 = (float(pixdim[1]), float(pixdim[2]), float(pixdim[3]))
    if sform_code > 0:
        aff = np.eye(4)
        aff[:3, :] = np.array(srows, dtype=np.float64).reshape(3, 4)
    elif qform_code > 0:
        qfac = float(pixdim[0]) if pixdim[0] != 0 else 1.0
        aff = _quaternion_affine(float(quat[0]), float(quat[1]), float(quat[2]),
                                 qfac, (p1, p2, p3),
                                 [float(v) for v in qoffset])
    else:
        aff = np.diag([-p1, p2, p3, 1.0])
        aff[:3, 3] = [(nx - 1) * p1 / 2.0, -(ny - 1) * p2 / 2.0,
                      -(nz - 1) * p3 / 2.0]
    return {"endian": end, "nx": nx, "ny": ny, "nz": nz,
            "datatype": datatype, "vox_offset": int(vox_offset),
            "slope": float(slope), "inter": float(inter),
            "affine": aff.reshape(16).astype(np.float64)}


def open_volume(content: bytes, gzipped: bool):
    """(header, raw voxels) of a NIfTI-1 file after validating it; the raw
    voxels keep their stored type, shape (nz, ny, nx)."""
    if content is None:
        raise NiftiError("content is null")
    if gzipped:
        try:
            raw = gzip.decompress(content)
        except (OSError, EOFError, zlib.error) as exc:
            raise NiftiError(f"bad gzip data: {exc}") from exc
    else:
        raw = content
    hdr = parse_header(raw)
    dtype = np.dtype(hdr["endian"] + DATATYPES[hdr["datatype"]])
    count = hdr["nx"] * hdr["ny"] * hdr["nz"]
    start = hdr["vox_offset"]
    need = start + count * dtype.itemsize
    if len(raw) < need:
        raise NiftiError(
            f"data too short: {len(raw)} bytes, {need} needed")
    voxels = np.frombuffer(raw, dtype=dtype, count=count, offset=start)
    return hdr, voxels.reshape(hdr["nz"], hdr["ny"], hdr["nx"])


def scaled(hdr: dict, raw: np.ndarray) -> np.ndarray:
    """Intensities as float64: raw * slope + intercept when the slope is
    finite and non-zero, else raw."""
    values = raw.astype(np.float64)
    slope, inter = hdr["slope"], hdr["inter"]
    if math.isfinite(slope) and slope != 0.0:
        values = values * slope + inter
    return values


def decode_volume(content: bytes, gzipped: bool):
    """(header, values) of a NIfTI-1 file; values has shape (nz, ny, nx)."""
    hdr, raw = open_volume(content, gzipped)
    return hdr, scaled(hdr, raw)


def _slice_batches(batches):
    """mapInArrow body: (file_path, patient_id, content, gzipped) -> slices."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(SLICE_SCHEMA)
    cols = {f.name: [] for f in SLICE_SCHEMA.fields}
    flat: list[np.ndarray] = []
    value_offsets = [0]
    affines: list[np.ndarray | None] = []
    pending = 0

    def flush():
        nonlocal cols, flat, value_offsets, affines, pending
        values_flat = pa.array(np.concatenate(flat) if flat else
                               np.empty(0, np.float64), pa.float64())
        offsets = pa.array(value_offsets, pa.int32())
        values = pa.ListArray.from_arrays(offsets, values_flat,
                                          mask=pa.array([v is None for v in
                                                         cols["values"]]))
        aff_flat = [a for a in affines if a is not None]
        aff_offsets, pos = [0], 0
        for a in affines:
            pos += 0 if a is None else 16
            aff_offsets.append(pos)
        aff = pa.ListArray.from_arrays(
            pa.array(aff_offsets, pa.int32()),
            pa.array(np.concatenate(aff_flat) if aff_flat else
                     np.empty(0, np.float64), pa.float64()),
            mask=pa.array([a is None for a in affines]))
        arrays = []
        for f in SLICE_SCHEMA.fields:
            if f.name == "values":
                arrays.append(values)
            elif f.name == "affine":
                arrays.append(aff)
            else:
                arrays.append(pa.array(cols[f.name],
                                       schema.field(f.name).type))
        out = pa.RecordBatch.from_arrays(arrays, schema=schema)
        cols = {f.name: [] for f in SLICE_SCHEMA.fields}
        flat, value_offsets, affines, pending = [], [0], [], 0
        return out

    def add(path, pid, hdr, k, values, status, error):
        nonlocal pending
        cols["file_path"].append(path)
        cols["patient_id"].append(pid)
        for key in ("nx", "ny", "nz"):
            cols[key].append(hdr[key] if hdr else None)
        cols["k"].append(k)
        cols["status"].append(status)
        cols["error_message"].append(error)
        affines.append(hdr["affine"] if hdr else None)
        cols["affine"].append(None)
        if values is None:
            cols["values"].append(None)
            value_offsets.append(value_offsets[-1])
        else:
            cols["values"].append(True)
            flat.append(values)
            value_offsets.append(value_offsets[-1] + len(values))
            pending += len(values)

    for batch in batches:
        paths = batch.column("file_path").to_pylist()
        pids = batch.column("patient_id").to_pylist()
        gz = batch.column("gzipped").to_pylist()
        contents = batch.column("content")
        for row, path in enumerate(paths):
            content = contents[row].as_py()
            try:
                hdr, raw = open_volume(content, gz[row])
            except Exception as exc:
                add(path, pids[row], None, None, None, FAILED,
                    str(exc) or type(exc).__name__)
                continue
            # One slice at a time is widened to doubles, so a task holds the
            # decompressed file and a batch of slices, not a float64 copy of
            # the whole volume.
            for k in range(hdr["nz"]):
                add(path, pids[row], hdr, k, scaled(hdr, raw[k]).reshape(-1),
                    SUCCESS, None)
                if pending >= _BATCH_VALUES:
                    yield flush()
            if pending >= _BATCH_VALUES:
                yield flush()
        if cols["file_path"]:
            yield flush()
    if cols["file_path"]:
        yield flush()


HEADER_SCHEMA = T.StructType([f for f in SLICE_SCHEMA.fields
                              if f.name not in ("k", "values")])


def check_volume(content: bytes, gzipped: bool) -> dict:
    """Header of a NIfTI-1 file after checking that its voxel data is all
    there, without building the voxel array.

    A gzipped file is decompressed as a stream and only its length is kept,
    so the check costs the decompression but no conversion.  A file passes
    exactly when ``decode_volume`` would decode it.
    """
    if content is None:
        raise NiftiError("content is null")
    if not gzipped:
        hdr = parse_header(content)
        total = len(content)
    else:
        stream = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            head = b""
            total = 0
            for start in range(0, len(content), 1 << 20):
                out = stream.decompress(content[start:start + (1 << 20)])
                if len(head) < HEADER_SIZE:
                    head += out[:HEADER_SIZE - len(head)]
                total += len(out)
            out = stream.flush()
            if len(head) < HEADER_SIZE:
                head += out[:HEADER_SIZE - len(head)]
            total += len(out)
        except zlib.error as exc:
            raise NiftiError(f"bad gzip data: {exc}") from exc
        if not stream.eof:
            raise NiftiError("bad gzip data: compressed file ended before "
                             "the end-of-stream marker was reached")
        if stream.unused_data:
            # Concatenated gzip members: decode fully, as the decoder does.
            hdr, _ = decode_volume(content, True)
            return hdr
        hdr = parse_header(head)
    itemsize = np.dtype(DATATYPES[hdr["datatype"]]).itemsize
    need = hdr["vox_offset"] + hdr["nx"] * hdr["ny"] * hdr["nz"] * itemsize
    if total < need:
        raise NiftiError(f"data too short: {total} bytes, {need} needed")
    return hdr


def _header_batches(batches):
    """mapInArrow body: (file_path, patient_id, content, gzipped) -> one
    header row per file."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(HEADER_SCHEMA)
    for batch in batches:
        cols = {f.name: [] for f in HEADER_SCHEMA.fields}
        paths = batch.column("file_path").to_pylist()
        pids = batch.column("patient_id").to_pylist()
        gz = batch.column("gzipped").to_pylist()
        contents = batch.column("content")
        for row, path in enumerate(paths):
            cols["file_path"].append(path)
            cols["patient_id"].append(pids[row])
            try:
                hdr = check_volume(contents[row].as_py(), gz[row])
            except Exception as exc:
                for key in ("nx", "ny", "nz", "affine"):
                    cols[key].append(None)
                cols["status"].append(FAILED)
                cols["error_message"].append(str(exc) or type(exc).__name__)
                continue
            for key in ("nx", "ny", "nz"):
                cols[key].append(hdr[key])
            cols["affine"].append(hdr["affine"].tolist())
            cols["status"].append(SUCCESS)
            cols["error_message"].append(None)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols[f.name], schema.field(f.name).type)
             for f in HEADER_SCHEMA.fields], schema=schema)


def volume_files(listing: DataFrame, unique_paths: bool = False
                 ) -> DataFrame:
    """CT volume files of a listing with their patient id and compression,
    one row per path."""
    p = F.col("path")
    g = [F.regexp_extract(p, VOLUME_PATH, i) for i in (1, 2, 3)]
    picked = listing.where(p.rlike(VOLUME_PATH) & (g[0] == g[1])
                           & (g[1] == g[2]))
    if not unique_paths:
        picked = drop_path_copies(picked)
    return picked.select(p.alias("file_path"), g[0].alias("patient_id"),
                         F.col("content"), p.endswith(".gz").alias("gzipped"))


def volume_slices(listing: DataFrame, unique_paths: bool = False) -> DataFrame:
    """Decode every CT volume of a listing into one row per z-slice.

    Copies of a path are dropped before decoding without shuffling the
    bytes (see ``drop_path_copies``); a binary file scan is unique by path
    and can pass ``unique_paths=True``.
    """
    return volume_files(listing, unique_paths).mapInArrow(_slice_batches,
                                                          SLICE_SCHEMA)


def volume_headers(listing: DataFrame, unique_paths: bool = False
                   ) -> DataFrame:
    """One row per CT volume file with its dimensions and affine, status and
    error, without producing voxel values.  A volume is SUCCESS here exactly
    when ``volume_slices`` decodes it."""
    return volume_files(listing, unique_paths).mapInArrow(_header_batches,
                                                          HEADER_SCHEMA)


def decoded_volumes(slices: DataFrame) -> DataFrame:
    """SUCCESS slice rows only (the input of every volume operator)."""
    return slices.where(F.col("status") == SUCCESS)
