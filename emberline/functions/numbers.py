"""Numeric expressions for NaN handling and rounding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.columns import ColumnOrName, as_column


def nan_to_null(value: ColumnOrName) -> Column:
    """Convert NaN to null, since Spark sorts NaN highest and propagates it through sums."""
    return F.nanvl(value, F.lit(None))


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(name) for name in double_columns})


def round_half_even_scaled(value: ColumnOrName, digits: int) -> Column:
    """Round to ``digits`` decimals as NumPy does: scale up, round half to even, scale down."""
    return F.rint(as_column(value) * 10**digits) / 10**digits


def round_half_even_exact(value: ColumnOrName, digits: int) -> Column:
    """Round to ``digits`` decimals as Python does, using the double's exact binary value.

    Scaling can turn a near tie into a tie, so the slow exact formatter is used only for values
    that are ties after scaling.
    """
    value = as_column(value)
    exact = F.replace(F.format_number(value, digits), F.lit(",")).cast("double")
    is_tie = F.pmod(value * 10**digits, F.lit(1.0)) == 0.5
    return F.when(is_tie, exact).otherwise(round_half_even_scaled(value, digits))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, to two decimals; null if ``total`` is zero."""
    return round_half_even_scaled(F.try_divide(as_column(part) * 100, total), 2)
