"""Queries over decoded CT volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import resample
from ..operators import volumes as vol
from ..sources import nifti
from .tables import SCAN_FILES, read_table


def volume_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CT volume decoded to one row per z-slice (or one FAILED row)."""
    return nifti.volume_slices(read_table(spark, tables_dir, SCAN_FILES))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nifti.decoded_volumes(volume_slices(spark, tables_dir))


def headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per decodable volume with its geometry, no voxel values."""
    return nifti.decoded_volumes(
        nifti.volume_headers(read_table(spark, tables_dir, SCAN_FILES)))


def volume_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimensions, spacing and origin as the viewer derives them."""
    return vol.geometry(headers(spark, tables_dir))


def voxel_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per voxel with the viewer's flat index and grid position."""
    return vol.voxel_table(decoded(spark, tables_dir))


def voxel_world_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True world position of every voxel centre."""
    return vol.world_positions(decoded(spark, tables_dir))


def intensity_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum intensity per volume."""
    return vol.intensity_range(decoded(spark, tables_dir))


def slice_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-slice intensity statistics."""
    return vol.slice_statistics(decoded(spark, tables_dir))


def intensity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen-bin CT intensity histogram per volume."""
    return vol.intensity_histogram(decoded(spark, tables_dir))


def volume_mip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximum intensity projection along z."""
    return vol.maximum_projection(decoded(spark, tables_dir))


def voxel_downsample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2x2x2 block means."""
    return vol.downsample(decoded(spark, tables_dir))


def volume_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World bounding box of the voxel centres."""
    return vol.world_extent(headers(spark, tables_dir))


def otsu_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Otsu threshold and the voxels at or below it per volume."""
    return vol.otsu_threshold(decoded(spark, tables_dir))


def approx_intensity_quantiles(spark: SparkSession, tables_dir: str
                               ) -> DataFrame:
    """Approximate median and 99th percentile intensity per volume."""
    return vol.intensity_quantiles(decoded(spark, tables_dir))


def bone_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected bone regions per volume."""
    return vol.bone_components(decoded(spark, tables_dir))


def volume_orientation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volumes whose affine swaps, flips or shears axes, where the viewer's
    diagonal spacing and grid positions are not the true ones."""
    return vol.orientation(headers(spark, tables_dir))


def slice_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slices whose mean intensity departs from the rest of their volume,
    for catching scanner faults."""
    return vol.slice_outliers(decoded(spark, tables_dir))


def volume_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every CT volume on a grid of 0.4 mm cubes along the world axes."""
    return resample.resample_volumes(read_table(spark, tables_dir, SCAN_FILES))
