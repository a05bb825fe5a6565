"""DICOM slices: a reader, a writer, and series stacked into volumes.

``stacked_slices`` reads files in any order and gives one row per slice with
its place in the volume.  The place follows from where the slice lies in space,
never from file names or instance numbers, which scanners count as they like.
A file without a readable image, and a series whose slices do not form a
volume, give one FAILED row each instead of failing the run.

Uncompressed little-endian images of one sample per pixel are read, with 8, 16
or 32 bits, signed or not, with explicit or implicit value representations.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import FAILED, SUCCESS
from ..session import fresh_work_dir

IMPLICIT, EXPLICIT = "1.2.840.10008.1.2", "1.2.840.10008.1.2.1"
CT_IMAGE = "1.2.840.10008.5.1.4.1.1.2"

# Tags the reader needs, as (group, element).
SYNTAX = (0x0002, 0x0010)
SPACING_BETWEEN, THICKNESS = (0x0018, 0x0088), (0x0018, 0x0050)
SERIES, POSITION, ORIENTATION = (0x0020, 0x000E), (0x0020, 0x0032), (0x0020, 0x0037)
COMMENTS = (0x0020, 0x4000)
SAMPLES, ROWS, COLUMNS = (0x0028, 0x0002), (0x0028, 0x0010), (0x0028, 0x0011)
PIXEL_SPACING = (0x0028, 0x0030)
BITS, SIGNED = (0x0028, 0x0100), (0x0028, 0x0103)
INTERCEPT, SLOPE = (0x0028, 0x1052), (0x0028, 0x1053)
PIXELS = (0x7FE0, 0x0010)

# Representations with two reserved bytes and a four-byte length.
LONG = {b"OB", b"OD", b"OF", b"OL", b"OV", b"OW", b"SQ", b"SV", b"UC", b"UN", b"UR", b"UT", b"UV"}
UNDEFINED = 0xFFFFFFFF
ITEM, ITEM_END, SEQUENCE_END = (0xFFFE, 0xE000), (0xFFFE, 0xE00D), (0xFFFE, 0xE0DD)


class DicomError(ValueError):
    pass


def _header(data: bytes, at: int, explicit: bool) -> tuple[tuple[int, int], int, int]:
    """Tag, length and start of the value of the element at ``at``."""
    tag = struct.unpack_from("<HH", data, at)
    if explicit and tag[0] != 0xFFFE:
        if data[at + 4:at + 6] in LONG:
            return tag, struct.unpack_from("<I", data, at + 8)[0], at + 12
        return tag, struct.unpack_from("<H", data, at + 6)[0], at + 8
    return tag, struct.unpack_from("<I", data, at + 4)[0], at + 8


def _after_undefined(data: bytes, at: int, explicit: bool) -> int:
    """Where a sequence or item of undefined length ends; they may be nested."""
    depth = 1
    while depth:
        tag, length, at = _header(data, at, explicit)
        if tag in (ITEM_END, SEQUENCE_END):
            depth -= 1
        elif length == UNDEFINED:
            depth += 1
        elif tag != ITEM:
            at += length
    return at


def read_elements(data: bytes) -> dict[tuple[int, int], bytes]:
    """The values of a file's elements by tag, up to the pixels; what sequences
    hold is left out."""
    if data[128:132] != b"DICM":
        raise DicomError("not a DICOM file: no DICM mark")
    found, at, explicit = {}, 132, True
    while at < len(data):
        if found and struct.unpack_from("<H", data, at)[0] != 2 and (0, 0) not in found:
            syntax = found.get(SYNTAX, IMPLICIT.encode()).rstrip(b"\0 ").decode("ascii", "replace")
            if syntax not in (IMPLICIT, EXPLICIT):
                raise DicomError(f"transfer syntax {syntax} is not supported")
            found[0, 0], explicit = b"", syntax == EXPLICIT
        tag, length, at = _header(data, at, explicit)
        if length == UNDEFINED:
            if tag == PIXELS:
                raise DicomError("compressed pixels are not supported")
            at = _after_undefined(data, at, explicit)
            continue
        if at + length > len(data):
            raise DicomError(f"element {tag[0]:04x},{tag[1]:04x} is cut off")
        found[tag] = data[at:at + length]
        at += length
        if tag == PIXELS:
            break
    return found


def parse_slice(content: bytes | None, with_pixels: bool = True) -> dict:
    """Series, geometry and (rescaled, row by row) values of a file's image."""
    if content is None:
        raise DicomError("content is null")
    try:
        found = read_elements(content)
    except struct.error as exc:
        raise DicomError("the file ends within an element") from exc

    def numbers(tag, default=None, count=1):
        text = found.get(tag, b"").decode("ascii", "replace").strip("\0 ")
        if not text and default is not None:
            return default
        values = [float(x) for x in text.split("\\")] if text else []
        if len(values) < count or not np.isfinite(values).all():
            raise DicomError(f"element {tag[0]:04x},{tag[1]:04x} is missing or bad")
        return values

    def short(tag, default=None):
        if len(found.get(tag, b"")) != 2:
            if default is None:
                raise DicomError(f"element {tag[0]:04x},{tag[1]:04x} is missing or bad")
            return default
        return struct.unpack("<H", found[tag])[0]

    ny, nx, bits = short(ROWS), short(COLUMNS), short(BITS)
    if short(SAMPLES, 1) != 1 or bits not in (8, 16, 32):
        raise DicomError("only images of one sample with 8, 16 or 32 bits are supported")
    pixels = found.get(PIXELS)
    if pixels is None or not nx * ny or len(pixels) < nx * ny * bits // 8:
        raise DicomError("pixels are missing or cut off")
    across = numbers(ORIENTATION, [1.0, 0.0, 0.0, 0.0, 1.0, 0.0], 6)
    along_y, along_x = numbers(PIXEL_SPACING, count=2)[:2]
    image = {
        "series": found.get(SERIES, b"").decode("ascii", "replace").strip("\0 "),
        "comments": found.get(COMMENTS, b"").decode("utf-8", "replace").rstrip("\0 "),
        "nx": nx, "ny": ny, "spacing_x": along_x, "spacing_y": along_y,
        "thickness": numbers(SPACING_BETWEEN, numbers(THICKNESS, [0.0]))[0],
        "position": float(np.dot(numbers(POSITION, count=3)[:3], np.cross(across[:3], across[3:6])))}
    if with_pixels:
        raw = np.frombuffer(pixels, f"<{'i' if short(SIGNED, 0) else 'u'}{bits // 8}", nx * ny)
        image["values"] = raw * numbers(SLOPE, [1.0])[0] + numbers(INTERCEPT, [0.0])[0]
    return image


def _decimal(value: float) -> str:
    """A number in the 16 characters that a decimal string may have."""
    return next(s for p in range(17, 0, -1) if len(s := f"{value:.{p}g}") <= 16)


def slice_file(pixels: np.ndarray, series: str, instance: str, number: int,
               spacing: tuple[float, float, float], position: float, comments: str = "") -> bytes:
    """A CT slice as a DICOM file; ``pixels`` (16-bit signed) are [row, column],
    ``position`` is the slice's place along the patient's z axis."""
    def element(group: int, number: int, kind: str, value: str | int | bytes) -> bytes:
        if isinstance(value, int):
            value = struct.pack("<H", value)
        elif isinstance(value, str):
            value = value.encode("utf-8")
        value += (b"\0" if kind in ("UI", "OB", "OW") else b" ") * (len(value) % 2)
        head = struct.pack("<HH2s", group, number, kind.encode())
        size = struct.pack("<HI", 0, len(value)) if kind.encode() in LONG else struct.pack("<H", len(value))
        return head + size + value

    meta = b"".join([
        element(2, 0x01, "OB", b"\0\1"), element(2, 0x02, "UI", CT_IMAGE), element(2, 0x03, "UI", instance),
        element(2, 0x10, "UI", EXPLICIT), element(2, 0x12, "UI", "2.25.1")])
    body = b"".join([
        element(0x08, 0x05, "CS", "ISO_IR 192"), element(0x08, 0x16, "UI", CT_IMAGE),
        element(0x08, 0x18, "UI", instance), element(0x08, 0x60, "CS", "CT"),
        element(0x18, 0x50, "DS", _decimal(spacing[2])), element(0x18, 0x88, "DS", _decimal(spacing[2])),
        element(0x20, 0x0E, "UI", series), element(0x20, 0x13, "IS", str(number)),
        element(0x20, 0x32, "DS", f"0\\0\\{_decimal(position)}"), element(0x20, 0x37, "DS", r"1\0\0\0\1\0"),
        element(0x20, 0x4000, "LT", comments), element(0x28, 0x02, "US", 1),
        element(0x28, 0x04, "CS", "MONOCHROME2"), element(0x28, 0x10, "US", pixels.shape[0]),
        element(0x28, 0x11, "US", pixels.shape[1]),
        element(0x28, 0x30, "DS", f"{_decimal(spacing[1])}\\{_decimal(spacing[0])}"),
        element(0x28, 0x100, "US", 16), element(0x28, 0x101, "US", 16), element(0x28, 0x102, "US", 15),
        element(0x28, 0x103, "US", 1), element(0x7FE0, 0x10, "OW", pixels.astype("<i2").tobytes())])
    length = struct.pack("<HH2sHI", 2, 0, b"UL", 4, len(meta))
    return bytes(128) + b"DICM" + length + meta + body


IMAGE = ("series string, comments string, nx int, ny int, spacing_x double, spacing_y double, "
         "thickness double, position double")


def _images(files: DataFrame, with_pixels: bool) -> DataFrame:
    """One row per file with its image, or why there is none."""
    fields = [f.split() for f in (IMAGE + ", values array<double>" * with_pixels).split(", ")]

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        types = {"string": pa.string(), "int": pa.int32(), "double": pa.float64(),
                 "array<double>": pa.list_(pa.float64())}
        for batch in batches:
            # A few files at a time bound the pixels held as doubles.
            for at in range(0, len(batch), 16):
                some = batch.slice(at, 16)
                images, errors = [], []
                for content in some.column(1):
                    try:
                        images.append(parse_slice(content.as_py(), with_pixels))
                        errors.append(None)
                    except ValueError as exc:
                        images.append({})
                        errors.append(str(exc) or type(exc).__name__)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(errors, pa.string()),
                     *[pa.array([i.get(name) for i in images], types[kind]) for name, kind in fields]],
                    ["path", "error_message", *[name for name, _ in fields]])

    return files.select("path", "content").mapInArrow(
        read, "path string, error_message string, " + ", ".join(map(" ".join, fields)))


def stacked_slices(files: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """One row per slice of every series in ``files`` (path, content).

    Columns: series, comments, path (of the slice's file), k (from 0, by
    position), nx, ny, nz, spacing_x, spacing_y, spacing_z, values (row by row),
    status and error_message.  Of several files with a slice at one position the
    first path counts.  An unreadable file gives a FAILED row with its path, and
    a series with slices of different sizes, or whose distances differ by more
    than the share ``tolerance`` (a slice is missing), one with its name.

    Places come from a pass over the headers alone, so that no task ever holds a
    whole series.
    """
    # A small table that is used several times: the files' headers are read once.
    held = fresh_work_dir(files.sparkSession, "dicom-headers")
    _images(files, with_pixels=False).write.parquet(held)
    heads = files.sparkSession.read.parquet(held)
    read = heads.where("error_message is null")
    by_place = Window.partitionBy("series").orderBy("position")
    places = (read.groupBy("series", "position").agg(
        F.min(F.struct("path", "nx", "ny", "spacing_x", "spacing_y", "thickness", "comments")).alias("f"))
        .withColumn("k", F.row_number().over(by_place) - 1)
        .withColumn("gap", F.col("position") - F.lag("position").over(by_place)))
    series = places.groupBy("series").agg(
        F.count("*").cast("int").alias("nz"),
        F.coalesce((F.max("position") - F.min("position")) / F.nullif(F.count("*") - 1, F.lit(0)),
                   F.max("f.thickness")).alias("spacing_z"),
        F.any_value("f.comments").alias("comments"),
        F.when(F.count_distinct("f.nx", "f.ny", "f.spacing_x", "f.spacing_y") > 1,
               "slices of one series differ in size")
        .when(F.max("gap") > (1 + tolerance) * F.min("gap"), "a slice is missing").alias("fault"))
    whole = places.select("series", "k", F.col("f.path").alias("path")).join(
        series.where("fault is null").select("series", "nz", "spacing_z"), "series")

    ok = _images(files, with_pixels=True).drop("series", "error_message").join(whole, "path").select(
        "series", "comments", "path", "k", "nx", "ny", "nz", "spacing_x", "spacing_y", "spacing_z",
        "values", F.lit(SUCCESS).alias("status"), F.lit(None).cast("string").alias("error_message"))
    failed = heads.where("error_message is not null").select("path", "error_message").unionByName(
        series.where("fault is not null").select("series", "comments", F.col("fault").alias("error_message")),
        allowMissingColumns=True)
    return ok.unionByName(failed.withColumn("status", F.lit(FAILED)), allowMissingColumns=True)
