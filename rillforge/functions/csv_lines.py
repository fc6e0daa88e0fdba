"""Parse and format individual CSV lines.

``from_csv`` and the CSV writer require unique column names that are known at planning time.
Neither is guaranteed when headers arrive as data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillforge.functions.numbers import without_exponent
from rillforge.functions.values import let

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'


def split_line(line: Column) -> Column:
    """Split a line and unquote its fields. Quoted fields may contain commas and doubled quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the line ends in a quoted field that continues on the next line."""
    closed_field = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
    return line.contains('"') & line.rlike(
        rf'\A(?:{closed_field},)*+"{_INSIDE_QUOTES}\z'
    )


def _unquote(field: Column) -> Column:
    stripped = F.regexp_replace(field, rf'\A"({_INSIDE_QUOTES})"?', "$1")
    unescaped = F.replace(stripped, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def format_field(value: Column, dtype: str) -> Column:
    """Format a value as a CSV field, quoting it if needed. Missing values become empty strings."""
    if dtype == "string":
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        text = F.when(value.rlike(r'[",\r\n]|\A\s'), quoted).otherwise(value)
    elif dtype == "double":
        text = let(F.nanvl(value, F.lit(None)).cast("string"), without_exponent)
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def join_fields(fields: Sequence[Column]) -> Column:
    """Join formatted fields into a CSV line. It is never blank, as readers skip blank lines."""
    line = F.concat_ws(",", *fields)
    return line if len(fields) > 1 else F.when(line == "", '""').otherwise(line)
