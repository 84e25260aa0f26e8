"""Expressions for mapping coordinates to a scene's pixel grid and scaling samples for display.

The grid is ``grid_size`` pixels per side and covers the scene's ``west``, ``south``, ``east`` and
``north`` bounds, with its origin at the north-west corner. It is stored in square blocks, each in
row-major order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.columns import ColumnOrName, as_column
from emberline.kernels.chips import BLOCK_SIDE


def eastward_degrees(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Degrees from ``start`` eastward to ``end``, across the antimeridian if need be."""
    span = as_column(end) - as_column(start)
    return F.when(span < 0, span + 360).otherwise(span)


def pixel_x(longitude: ColumnOrName = "longitude") -> Column:
    """Convert a longitude to a pixel column index, which may be out of bounds."""
    fraction = F.try_divide(
        eastward_degrees("west", longitude), eastward_degrees("west", "east")
    )
    return F.floor(fraction * F.col("grid_size"))


def pixel_y(latitude: ColumnOrName = "latitude") -> Column:
    """Convert a latitude to a pixel row index, which may be out of bounds."""
    north = F.col("north")
    fraction = F.try_divide(north - as_column(latitude), north - F.col("south"))
    return F.floor(fraction * F.col("grid_size"))


def is_within_grid(pixel: ColumnOrName) -> Column:
    """Check that a pixel row or column index is within the scene's grid."""
    return as_column(pixel).between(0, F.col("grid_size") - 1)


def block_index(pixel: ColumnOrName) -> Column:
    """Convert a pixel row or column index to the index of its block."""
    return F.floor(as_column(pixel) / BLOCK_SIDE).cast("int")


def display_level(
    sample: Column, gain: Column, bias: Column, stretch_max: Column
) -> Column:
    """Scale a raw sample to a display value from 0 to 255, preserving nulls."""
    normalized = F.least(
        F.greatest((sample * gain + bias) / stretch_max, F.lit(0.0)), F.lit(1.0)
    )
    return F.when(sample.isNotNull(), (normalized * 255.0 + 0.5).cast("int"))
