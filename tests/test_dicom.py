"""DICOM files packed by hand from the format's definition."""

import struct

import numpy as np
import pytest

from molarflow.sources import dicom
from molarflow.sources.files import scan_binary_files, write_binary_files


def implicit(group, number, value):
    value += b" " * (len(value) % 2)
    return struct.pack("<HHI", group, number, len(value)) + value


def implicit_file(pixels, bits=8, before=b"", syntax=b"1.2.840.10008.1.2\0"):
    """An unsigned image with implicit representations, rescaled by 2x - 1."""
    meta = struct.pack("<HH2sH", 2, 0x10, b"UI", len(syntax)) + syntax
    return bytes(128) + b"DICM" + meta + before + b"".join([
        implicit(0x18, 0x50, b"0.7"), implicit(0x20, 0x0E, b"9.9"), implicit(0x20, 0x32, b"5\\6\\7"),
        implicit(0x20, 0x37, b"0\\1\\0\\0\\0\\1"), implicit(0x28, 0x10, struct.pack("<H", len(pixels))),
        implicit(0x28, 0x11, struct.pack("<H", len(pixels[0]))), implicit(0x28, 0x30, b"0.5\\0.25"),
        implicit(0x28, 0x100, struct.pack("<H", bits)), implicit(0x28, 0x1052, b"-1"), implicit(0x28, 0x1053, b"2"),
        implicit(0x7FE0, 0x10, bytes(sum(pixels, [])))])


def test_implicit_file_with_nested_sequences():
    item = struct.pack("<HHI", 0xFFFE, 0xE000, 0xFFFFFFFF)
    ends = struct.pack("<HHI", 0xFFFE, 0xE00D, 0) + struct.pack("<HHI", 0xFFFE, 0xE0DD, 0)
    open_sequence = struct.pack("<HHI", 8, 0x1140, 0xFFFFFFFF)
    nested = open_sequence + item + open_sequence + item + implicit(0x28, 0x10, b"no") + ends + ends
    image = dicom.parse_slice(implicit_file([[0, 1, 200], [3, 4, 5]], before=nested))
    assert (image["nx"], image["ny"], image["series"]) == (3, 2, "9.9")
    # Rows lie 0.5 apart; the slice's normal is the patient's x axis.
    assert (image["spacing_x"], image["spacing_y"], image["thickness"], image["position"]) == (0.25, 0.5, 0.7, 5)
    assert image["values"].tolist() == [-1, 1, 399, 5, 7, 9]


@pytest.mark.parametrize("content, why", [
    (None, "null"), (b"", "no DICM"), (b"text", "no DICM"), (bytes(128) + b"DICM", "missing"),
    (implicit_file([[1, 2]])[:-1], "cut off"), (implicit_file([[1, 2]])[:150], "ends|cut off|missing"),
    (implicit_file([[1, 2]], bits=16), "cut off"), (implicit_file([[1, 2]], bits=12), "supported"),
    (implicit_file([[1, 2]], syntax=b"1.2.840.10008.1.2.4.50"), "not supported")])
def test_unreadable_files(content, why):
    with pytest.raises(dicom.DicomError, match=why):
        dicom.parse_slice(content)


def test_series_are_stacked_by_position(spark, scratch):
    random = np.random.default_rng(0)
    volume = random.integers(-2000, 3000, (5, 3, 4))
    def packed(series, k, number=0, pixels=None):
        return dicom.slice_file(volume[k] if pixels is None else pixels, series, f"{series}.{k}", number,
                                (0.3, 0.4, 1 / 3), -k / 3, "from here")
    files = [(f"x/{9 - k}", packed("1.1", k, k * 7 % 5)) for k in range(5)]
    files += [("again", packed("1.1", 2)), ("alone", packed("1.2", 0)), ("text", b"no image")]
    files += [(f"gap{k}", packed("1.3", k)) for k in (0, 1, 3)]
    files += [("wide", packed("1.4", 0, pixels=volume[0, :, :2])), ("narrow", packed("1.4", 1))]
    assert write_binary_files(spark.createDataFrame(files, "name string, content binary"), scratch) == len(files)
    # Writing again replaces the files.
    write_binary_files(spark.createDataFrame(files, "name string, content binary"), scratch)
    got = dicom.stacked_slices(scan_binary_files(spark, scratch, recursive=True)).collect()

    ok = {(r.series, r.k): r for r in got if r.status == "SUCCESS"}
    assert set(ok) == {("1.1", k) for k in range(5)} | {("1.2", 0)}
    for k in range(5):
        r = ok["1.1", k]
        # Positions grow along z, so the last slice written comes first.
        assert r["values"] == volume[4 - k].reshape(-1).tolist() and (r.nx, r.ny, r.nz) == (4, 3, 5)
        assert (r.spacing_x, r.spacing_y, r.comments) == (0.3, 0.4, "from here")
        assert r.spacing_z == pytest.approx(1 / 3, rel=1e-12)
    assert ok["1.2", 0].spacing_z == pytest.approx(1 / 3)
    failed = {r.series or r.path.rsplit("/", 1)[-1]: r.error_message for r in got if r.status == "FAILED"}
    assert failed == {"text": "not a DICOM file: no DICM mark", "1.3": "a slice is missing",
                      "1.4": "slices of one series differ in size"}
