"""Hand-packed NIfTI-1 and STL bytes for decoder tests.

The packers write the byte layouts field by field from the format
definitions, independently of the decoders under test.
"""

import gzip
import struct

import numpy as np

NP_TYPES = {2: "u1", 4: "i2", 8: "i4", 16: "f4", 64: "f8", 256: "i1",
            512: "u2", 768: "u4"}


def nifti_bytes(values, datatype=16, endian="<", pixdim=(1.0, 1.0, 1.0, 1.0),
                slope=0.0, inter=0.0, qform_code=0, sform_code=0,
                quatern=(0.0, 0.0, 0.0), qoffset=(0.0, 0.0, 0.0),
                srows=None, vox_offset=352, magic=b"n+1\x00", gz=False,
                ndim=3):
    """A single-file NIfTI-1 image; ``values`` is indexed [k][j][i]."""
    vol = np.asarray(values)
    nz, ny, nx = vol.shape
    hdr = bytearray(348)
    struct.pack_into(endian + "i", hdr, 0, 348)
    dims = [ndim, nx, ny, nz, 1, 1, 1, 1]
    struct.pack_into(endian + "8h", hdr, 40, *dims)
    bitpix = np.dtype(NP_TYPES[datatype]).itemsize * 8
    struct.pack_into(endian + "hh", hdr, 70, datatype, bitpix)
    struct.pack_into(endian + "8f", hdr, 76, *pixdim, 0, 0, 0, 0)
    struct.pack_into(endian + "f", hdr, 108, float(vox_offset))
    struct.pack_into(endian + "ff", hdr, 112, slope, inter)
    struct.pack_into(endian + "hh", hdr, 252, qform_code, sform_code)
    struct.pack_into(endian + "3f", hdr, 256, *quatern)
    struct.pack_into(endian + "3f", hdr, 268, *qoffset)
    rows = srows or [[0.0] * 4] * 3
    struct.pack_into(endian + "12f", hdr, 280, *[v for r in rows for v in r])
    hdr[344:348] = magic
    data = vol.astype(endian + NP_TYPES[datatype]).tobytes(order="C")
    raw = bytes(hdr) + b"\x00" * (vox_offset - 348) + data
    return gzip.compress(raw) if gz else raw


def stl_binary(triangles, header=b"binary"):
    """Binary STL: 80-byte header, uint32 count, 50 bytes per triangle."""
    out = bytearray(header.ljust(80, b" ")[:80])
    out += struct.pack("<I", len(triangles))
    for tri in triangles:
        out += struct.pack("<3f", 0.0, 0.0, 0.0)
        for corner in tri:
            out += struct.pack("<3f", *corner)
        out += struct.pack("<H", 0)
    return bytes(out)


def stl_ascii(triangles, name="part"):
    lines = [f"solid {name}"]
    for tri in triangles:
        lines += ["  facet normal 0 0 0", "    outer loop"]
        lines += [f"      vertex {x!r} {y!r} {z!r}" for x, y, z in tri]
        lines += ["    endloop", "  endfacet"]
    lines.append(f"endsolid {name}")
    return ("\n".join(lines) + "\n").encode("ascii")
