"""Predicates for missing, blank and non-finite values, and helpers for building columns."""

from __future__ import annotations

import operator
import sys
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    This also excludes large expressions from whole-stage code generation. A few of them would make
    the generated method too large for the JVM to compile, making the stage several times slower.
    """
    return F.get(F.transform(F.array(value), func), 0)


def make_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.named_struct(
        *(arg for name in fields for arg in (F.lit(name), fields[name]))
    )


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs into one row each, with a column per field."""
    return F.inline(F.array(*structs))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an ordered array of the names whose condition is true. Names cannot contain commas."""
    joined = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.array_remove(F.split(joined, ","), "")


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input.

    Written as a range predicate so that it can be pushed down to Parquet scans.
    """
    return value.between(-sys.float_info.max, sys.float_info.max)


def all_finite(names: Iterable[str]) -> Column:
    """Check that every named column holds a finite number."""
    return reduce(
        operator.and_, (is_finite(column(name)) for name in names), F.lit(True)
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def nan_to_null(df: DataFrame, name: str) -> Column:
    """Replace NaN with null so that missing values are always null. Accepts any column type."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return F.nanvl(column(name), F.lit(None))
    return column(name)


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return F.isnull(text) | ~F.regexp_like(text, F.lit(r"\S"))


def sanitize_name(text: Column) -> Column:
    """Replace spaces with underscores and drop other symbols so any table format accepts a name."""
    return F.regexp_replace(F.translate(text, " ", "_"), "[^A-Za-z0-9_]", "")


def has_multiple_values(value: Column) -> Column:
    """Return an aggregate that checks whether a group has more than one distinct value.

    Standard deviation is unreliable here: merging partial aggregates introduces floating-point
    error, even for a constant column.
    """
    return F.min(value) < F.max(value)
