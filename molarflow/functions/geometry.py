"""Rigid transforms and affine arithmetic as column expressions.

Everything here is plain JVM arithmetic, so it stays inside whole-stage code
generation.  Angles are degrees; rotations are right-handed about the origin.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSE_PARAMS = ("tx", "ty", "tz", "rx", "ry", "rz")
TRANSLATION_LIMIT = 100.0
ROTATION_LIMIT = 180.0


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(float(v))


def translate(x: Column, y: Column, z: Column, tx, ty, tz):
    return x + _lit(tx), y + _lit(ty), z + _lit(tz)


def rotate(x: Column, y: Column, z: Column, axis: str, degrees):
    """Rotate (x, y, z) about one axis; returns the three new coordinates.

    All three are computed from the same inputs, so a caller replaces them in
    one ``select``/``withColumns`` and never reads a half-rotated point.
    """
    rad = F.radians(_lit(degrees))
    c, s = F.cos(rad), F.sin(rad)
    if axis == "x":
        return x, y * c - z * s, y * s + z * c
    if axis == "y":
        return x * c + z * s, y, -x * s + z * c
    if axis == "z":
        return x * c - y * s, x * s + y * c, z
    raise ValueError(f"axis must be x, y or z, not {axis!r}")


def apply_pose(x: Column, y: Column, z: Column, tx, ty, tz, rx, ry, rz):
    """p' = Rz * Ry * Rx * (p + t): translate first, then rotate x, y, z."""
    p = translate(x, y, z, tx, ty, tz)
    p = rotate(*p, "x", rx)
    p = rotate(*p, "y", ry)
    return rotate(*p, "z", rz)


def clamp(v: Column, limit: float) -> Column:
    """v limited to [-limit, limit]; null stays null (``least`` and
    ``greatest`` skip nulls, so the null case is kept apart)."""
    return F.when(v.isNotNull(),
                  F.greatest(F.least(v, F.lit(limit)), F.lit(-limit)))


def pose_limit(param: str) -> float:
    return TRANSLATION_LIMIT if param.startswith("t") else ROTATION_LIMIT


def affine_entry(affine: Column, row: int, col: int) -> Column:
    """A[row][col] of a row-major 4x4 affine stored as 16 doubles."""
    return affine[4 * row + col]


def apply_affine(affine: Column, i: Column, j: Column, k: Column):
    """First three entries of A * (i, j, k, 1)."""
    return tuple(
        affine_entry(affine, r, 0) * i + affine_entry(affine, r, 1) * j
        + affine_entry(affine, r, 2) * k + affine_entry(affine, r, 3)
        for r in range(3))


def inverse_affine(affine: Column) -> Column:
    """Row-major 16 doubles of the inverse of an affine (last row 0 0 0 1).

    The 3x3 block is inverted by cofactors; a singular block gives nulls.
    """
    a = [[affine_entry(affine, r, c) for c in range(4)] for r in range(3)]
    cof = [[None] * 3 for _ in range(3)]
    for r in range(3):
        for c in range(3):
            r1, r2 = [x for x in range(3) if x != r]
            c1, c2 = [x for x in range(3) if x != c]
            minor = a[r1][c1] * a[r2][c2] - a[r1][c2] * a[r2][c1]
            cof[r][c] = minor if (r + c) % 2 == 0 else -minor
    det = a[0][0] * cof[0][0] + a[0][1] * cof[0][1] + a[0][2] * cof[0][2]
    safe = F.when(det != 0, det)
    inv = [[cof[c][r] / safe for c in range(3)] for r in range(3)]
    t = [-(inv[r][0] * a[0][3] + inv[r][1] * a[1][3] + inv[r][2] * a[2][3])
         for r in range(3)]
    entries = []
    for r in range(3):
        entries.extend([inv[r][0], inv[r][1], inv[r][2], t[r]])
    entries.extend([F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)])
    return F.array(*entries)
