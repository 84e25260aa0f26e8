"""Helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.profiles import Satellite

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive ``expr`` only once when it is filtered on.

    Predicate pushdown would inline the expression into each downstream filter that references it.
    Spark cannot push those filters through a generator, so a single-element ``explode`` prevents
    re-evaluation. Filters on other columns are still pushed down.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def row_hash(*columns: str) -> Column:
    """Compute a 64-bit hash that, unlike plain ``xxhash64``, depends on which columns are null."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def lookup(key: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Map each row's key to a literal or column in ``mapping``; null for unmapped keys."""
    key = as_column(key)
    case_expr = F.when(F.lit(False), None)
    for name, value in mapping.items():
        case_expr = case_expr.when(key == name, value)
    return case_expr


def lookup_profile(
    satellites: Sequence[Satellite], getter: Callable[[Satellite], object]
) -> Column:
    """Look up a profile value for each row's ``satellite``, which must be one of ``satellites``.

    With a single satellite the result is a literal, so filters on it are pushed down to the scan.
    """
    if len(satellites) == 1:
        return F.lit(getter(satellites[0]))
    return lookup(
        "satellite", {satellite.name: getter(satellite) for satellite in satellites}
    )
