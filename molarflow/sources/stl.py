"""STL surface mesh decoding as a Spark source.

``mesh_elements`` decodes every jaw scan of a listing into one long table:

* one ``mesh`` row per file with its status and vertex and triangle counts,
* one ``vertex`` row per distinct vertex (``idx`` = vertex id, x, y, z and
  ``component``, the smallest vertex id of its connected piece),
* one ``face`` row per triangle (``idx`` = face id, vertex ids v0, v1, v2 and
  the corner coordinates a*, b*, c*).

A file is binary STL when its size is 84 + 50 * count (count being the
little-endian uint32 at byte 80), whatever its header says; otherwise it is
parsed as ASCII STL.  Coordinates are float32 widened to double.  Exactly
equal corners are one vertex, numbered from 0 in order of first appearance.
A file in neither form gives a FAILED mesh row and no other rows.
"""

from __future__ import annotations

import re
import struct

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import FAILED, SUCCESS
from ..operators.graph import union_roots
from .files import drop_path_copies

# .../{pid}/{pid}_ios/{pid}_LowerJawScan.stl or _UpperJawScan.stl
MESH_PATH = r"/([^/]+)/([^/]+)_ios/([^/]+)_(Lower|Upper)JawScan\.stl$"

_D, _I, _S = T.DoubleType(), T.IntegerType(), T.StringType()
ELEMENT_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in [
        ("file_path", _S), ("patient_id", _S), ("jaw", _S), ("element", _S),
        ("idx", _I), ("x", _D), ("y", _D), ("z", _D),
        ("v0", _I), ("v1", _I), ("v2", _I),
        ("ax", _D), ("ay", _D), ("az", _D), ("bx", _D), ("by", _D),
        ("bz", _D), ("cx", _D), ("cy", _D), ("cz", _D),
        ("component", _I), ("n_vertices", _I), ("n_faces", _I),
        ("status", _S), ("error_message", _S)]])

_BINARY_RECORD = np.dtype([("normal", "<f4", (3,)), ("corners", "<f4", (3, 3)),
                           ("attr", "<u2")])

# Token layout of one ASCII facet and the positions of its keywords.
_FACET_TOKENS = 21
_FACET_KEYWORDS = {0: "facet", 1: "normal", 5: "outer", 6: "loop",
                   7: "vertex", 11: "vertex", 15: "vertex", 19: "endloop",
                   20: "endfacet"}
_FACET_NUMBERS = [2, 3, 4, 8, 9, 10, 12, 13, 14, 16, 17, 18]


# The first line's name ends with the line, or where the facets begin.
_SOLID_NAME = re.compile(
    rb"\s*solid\b[^\r\n]*?(?=\s+facet\s+normal\s|\s+endsolid\b|[\r\n]|$)")
_END = re.compile(rb"(?:^|\s)endsolid\b")


class StlError(ValueError):
    pass


def _ascii_corners(content: bytes) -> np.ndarray:
    # Names may hold any letters and words, so they are left out first.
    name = _SOLID_NAME.match(content)
    if not name:
        raise StlError("ASCII STL must start with 'solid'")
    last = max((m.end() for m in _END.finditer(content)), default=len(content))
    try:
        tokens = content[name.end():last].decode("ascii").split()
    except UnicodeDecodeError as exc:
        raise StlError("neither binary STL nor ASCII text") from exc
    try:
        first = tokens.index("facet")
    except ValueError:
        first = None
    try:
        end = len(tokens) - 1 - tokens[::-1].index("endsolid")
    except ValueError as exc:
        raise StlError("ASCII STL has no 'endsolid'") from exc
    if first is None or first > end:
        return np.empty((0, 3), np.float32)
    body = tokens[first:end]
    if len(body) % _FACET_TOKENS:
        raise StlError("ASCII STL facets are incomplete")
    grid = np.array(body, dtype=object).reshape(-1, _FACET_TOKENS)
    for col, word in _FACET_KEYWORDS.items():
        if not np.all(grid[:, col] == word):
            raise StlError(f"ASCII STL facet lacks '{word}'")
    try:
        numbers = grid[:, _FACET_NUMBERS].astype(np.float64)
    except ValueError as exc:
        raise StlError(f"bad number in ASCII STL: {exc}") from exc
    return numbers[:, 3:].reshape(-1, 3).astype(np.float32)


def stl_corners(content: bytes) -> np.ndarray:
    """Triangle corners in file order as a (3 * triangles, 3) float32 array."""
    if content is None:
        raise StlError("content is null")
    size = len(content)
    if size >= 84:
        count = struct.unpack_from("<I", content, 80)[0]
        if size == 84 + 50 * count:
            records = np.frombuffer(content, dtype=_BINARY_RECORD,
                                    count=count, offset=84)
            return records["corners"].reshape(-1, 3)
    return _ascii_corners(content)


def index_vertices(corners: np.ndarray):
    """(vertices, faces): distinct corners in first-appearance order and the
    vertex ids of each triangle."""
    if len(corners) == 0:
        return np.empty((0, 3), np.float32), np.empty((0, 3), np.int32)
    # Adding +0.0 turns -0.0 into 0.0 so that equal values share one key.
    c = np.ascontiguousarray(corners.astype(np.float32) + np.float32(0.0))
    keys = c.view(np.dtype((np.void, 12))).reshape(-1)
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    order = np.argsort(first, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    ids = rank[inverse.reshape(-1)].astype(np.int32)
    return c[first[order]], ids.reshape(-1, 3)


_ROWS_PER_BATCH = 1 << 16


def vertex_components(n: int, faces: np.ndarray) -> np.ndarray:
    """Component of each vertex (its smallest vertex id): two vertices are
    connected when a triangle holds both.  The whole mesh is already in
    the decoding task, so its components are found there."""
    if n == 0:
        return np.empty(0, np.int32)
    src = np.concatenate([faces[:, 0], faces[:, 1]]).astype(np.int64)
    dst = np.concatenate([faces[:, 1], faces[:, 2]]).astype(np.int64)
    return union_roots(n, src, dst).astype(np.int32)


def _element_batches(batches, wanted, first_vertices):
    """(file_path, patient_id, jaw, content) -> the wanted elements.

    Rows of several files are gathered into Arrow batches of about
    ``_ROWS_PER_BATCH`` rows; a large mesh is cut into several batches.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(ELEMENT_SCHEMA)
    names = [f.name for f in ELEMENT_SCHEMA.fields]
    parts: list[dict] = []
    pending = 0

    def flush():
        nonlocal parts, pending
        arrays = []
        for name in names:
            typ = schema.field(name).type
            chunks = []
            for part in parts:
                n, v = part["_n"], part.get(name)
                if v is None:
                    chunks.append(pa.nulls(n, typ))
                elif isinstance(v, str):
                    chunks.append(pa.array([v] * n, typ))
                else:
                    chunks.append(pa.array(v, typ))
            arrays.append(pa.concat_arrays(chunks))
        parts, pending = [], 0
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    def add(part):
        nonlocal pending
        parts.append(part)
        pending += part["_n"]

    for batch in batches:
        paths = batch.column("file_path").to_pylist()
        pids = batch.column("patient_id").to_pylist()
        jaws = batch.column("jaw").to_pylist()
        contents = batch.column("content")
        for row, path in enumerate(paths):
            key = {"file_path": path, "patient_id": pids[row],
                   "jaw": jaws[row]}
            try:
                verts, faces = index_vertices(stl_corners(contents[row].as_py()))
            except Exception as exc:
                if "mesh" in wanted:
                    add({**key, "_n": 1, "element": "mesh", "status": FAILED,
                         "error_message": [str(exc) or type(exc).__name__]})
                continue
            nv, nf = len(verts), len(faces)
            if "mesh" in wanted:
                add({**key, "_n": 1, "element": "mesh", "status": SUCCESS,
                     "n_vertices": [nv], "n_faces": [nf]})
            v64 = verts.astype(np.float64)
            if "vertex" in wanted:
                component = vertex_components(nv, faces)
                nv = nv if first_vertices is None else min(nv, first_vertices)
            else:
                nv = 0
            nf = nf if "face" in wanted else 0
            for lo in range(0, nv, _ROWS_PER_BATCH):
                hi = min(nv, lo + _ROWS_PER_BATCH)
                add({**key, "_n": hi - lo, "element": "vertex",
                     "status": SUCCESS, "idx": np.arange(lo, hi, dtype=np.int32),
                     "x": v64[lo:hi, 0], "y": v64[lo:hi, 1], "z": v64[lo:hi, 2],
                     "component": component[lo:hi]})
                if pending >= _ROWS_PER_BATCH:
                    yield flush()
            for lo in range(0, nf, _ROWS_PER_BATCH):
                hi = min(nf, lo + _ROWS_PER_BATCH)
                f = faces[lo:hi]
                corners = v64[f]
                part = {**key, "_n": hi - lo, "element": "face",
                        "status": SUCCESS,
                        "idx": np.arange(lo, hi, dtype=np.int32),
                        "v0": f[:, 0], "v1": f[:, 1], "v2": f[:, 2]}
                for c, name in enumerate("abc"):
                    for a, axis in enumerate("xyz"):
                        part[name + axis] = corners[:, c, a]
                add(part)
                if pending >= _ROWS_PER_BATCH:
                    yield flush()
            if pending >= _ROWS_PER_BATCH:
                yield flush()
    if parts:
        yield flush()


def mesh_files(listing: DataFrame, unique_paths: bool = False) -> DataFrame:
    """Jaw scan files of a listing with patient id and jaw, one row per
    path."""
    p = F.col("path")
    g = [F.regexp_extract(p, MESH_PATH, i) for i in (1, 2, 3, 4)]
    picked = listing.where(p.rlike(MESH_PATH) & (g[0] == g[1])
                           & (g[1] == g[2]))
    if not unique_paths:
        picked = drop_path_copies(picked)
    return picked.select(p.alias("file_path"), g[0].alias("patient_id"),
                         F.lower(g[3]).alias("jaw"), F.col("content"))


def mesh_elements(listing: DataFrame, unique_paths: bool = False,
                  wanted: tuple[str, ...] = ("mesh", "vertex", "face"),
                  first_vertices: int | None = None) -> DataFrame:
    """Decode every jaw scan of a listing; copies of a path decode once.

    Only the kinds of rows in ``wanted`` leave the decoder, and of each mesh's
    vertices only the first ``first_vertices``, if that is given.
    """
    return mesh_files(listing, unique_paths).mapInArrow(
        lambda batches: _element_batches(batches, wanted, first_vertices), ELEMENT_SCHEMA)


def meshes(elements: DataFrame) -> DataFrame:
    """One row per decoded file: status, error and counts."""
    return elements.where(F.col("element") == "mesh").select(
        "file_path", "patient_id", "jaw", "n_vertices", "n_faces", "status",
        "error_message")


def vertices(elements: DataFrame) -> DataFrame:
    """Distinct vertices of SUCCESS meshes."""
    return elements.where(F.col("element") == "vertex").select(
        "file_path", "patient_id", "jaw", F.col("idx").alias("vertex_id"),
        "x", "y", "z", "component")


def faces(elements: DataFrame, with_corners: bool = False) -> DataFrame:
    """Triangles of SUCCESS meshes as vertex id triples."""
    cols = ["file_path", "patient_id", "jaw", F.col("idx").alias("face_id"),
            "v0", "v1", "v2"]
    if with_corners:
        cols += [a + b for a in "abc" for b in "xyz"]
    return elements.where(F.col("element") == "face").select(*cols)
