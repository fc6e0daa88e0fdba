"""Strict conversions between strings and numbers.

Spark's casts accept padding, exponents and literals such as ``Infinity``. Ingested data needs
stricter rules, and invalid values must become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillforge.functions.values import finite_or_null, let

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

WHOLE_NUMBER = r"\A[+-]?[0-9]++\z"
PLAIN_DECIMAL = rf"\A{_DECIMAL}\z"
SCIENTIFIC = rf"\A{_DECIMAL}(?:[eE][+-]?[0-9]++)?\z"

# Column types from narrowest to widest; a column is widened until it fits all of its values.
TYPES_BY_WIDTH = ["int", "bigint", "double", "string"]


def match_or_null(text: Column, pattern: str) -> Column:
    """Return the text if it matches the regex pattern, otherwise null."""
    return F.when(F.regexp_like(text, F.lit(pattern)), text)


def cast_lossless(numeric_text: Column, dtype: str) -> Column:
    """Cast numeric text to ``dtype``.

    Returns null for non-finite values and, for integer types, fractional or out-of-range values.
    """
    if dtype == "double":
        return let(numeric_text.try_cast("double"), finite_or_null)

    def cast_to_integer(text: Column) -> Column:
        # Never cast the result via double, which cannot represent every 64-bit integer.
        dbl = text.try_cast("double")
        dec = text.try_cast("decimal(38,0)")
        return F.coalesce(
            text.try_cast(dtype), F.when(dbl == F.rint(dbl), dec.try_cast(dtype))
        )

    return let(numeric_text, cast_to_integer)


def parse_number(text: Column, dtype: str, pattern: str = PLAIN_DECIMAL) -> Column:
    """Parse text matching ``pattern`` as ``dtype``, or return null. ``3.0`` is a valid integer."""
    return cast_lossless(match_or_null(text, pattern), dtype)


def parse_whole_number(text: Column, dtype: str) -> Column:
    """Parse an optionally signed integer as ``dtype``; null if invalid or out of range."""
    return match_or_null(text, WHOLE_NUMBER).try_cast(dtype)


def type_width(text: Column, double_pattern: str) -> Column:
    """Return the ``TYPES_BY_WIDTH`` index of the narrowest type that fits; null for null input."""
    as_bigint = parse_whole_number(text, "bigint")
    return (
        F.when(as_bigint.between(-(2**31), 2**31 - 1), 0)
        .when(F.isnotnull(as_bigint), 1)
        .when(text.rlike(double_pattern), 2)
        .when(F.isnotnull(text), 3)
    )


def without_exponent(text: Column) -> Column:
    """Rewrite a Spark-formatted double (e.g. ``1.5E-4``) as a plain decimal with the same digits."""
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.rtrim(F.translate(F.substring_index(text, "E", 1), "-.", ""), F.lit("0"))
    point_pos = F.substring_index(text, "E", -1).try_cast("int") + 1
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits)
    fraction = F.coalesce(
        F.nullif(F.substr(digits, point_pos + 1), F.lit("")), F.lit("0")
    )
    large = F.concat(sign, F.rpad(digits, point_pos, "0"), F.lit("."), fraction)
    return (
        F.when(~text.contains("E"), text).when(point_pos <= 0, small).otherwise(large)
    )
