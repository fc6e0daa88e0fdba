"""Parse flat JSON objects with untrusted keys and value types.

``from_json`` alone maps missing, null and mistyped fields to null, and ignores anything after the
first object. Messages and requests need to distinguish these cases, so a payload is parsed in up
to two passes:

1. Fast path: a typed ``from_json`` handles the common case, where every value matches the schema.
2. Fallback: any other payload is reparsed into one *token* per value, then converted per field.

A token is the content of a string value, or the JSON text of any other value. Strings that could be
mistaken for another type (``"3.7"``, ``"true"``) are prefixed with a marker before parsing. The
parser returns unquoted ``NaN`` and infinities wrapped in double quotes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillforge.functions.numbers import (
    PLAIN_DECIMAL,
    cast_lossless,
    match_or_null,
    parse_whole_number,
    without_exponent,
)
from rillforge.functions.values import (
    finite_or_null,
    is_blank,
    is_finite,
    let,
    make_struct,
)
from rillforge.schema import RecordSchema

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "unparsed",
}

# A payload is parsed as the first element of an array that ends with a sentinel object with this
# key. The parser only reaches the sentinel if the payload is exactly one complete value.
_END_SENTINEL = "end_7f3c9a1e"

# Spark's parser also accepts unquoted +INF, -INF and +Infinity, which no JSON writer emits.
_NONSTANDARD_INFINITY = r'\A(?:[^"+I]++|"(?:[^"\\]++|\\.)*+"|\+(?!I)|I(?!NF))*+[+I]'

_STRING_MARKER = "'"
# A quote after a colon opens a value, unless the lookahead shows that it closes a string.
_AMBIGUOUS_STRING = r'(:\s*+")(?!\s*+[,:}\]])(?=\P{L}|true"|false")'
_PARSER_ARTIFACTS = rf'\A"|"\z|(?<=:"){_STRING_MARKER}'


def is_object(payload: Column) -> Column:
    """Check whether the payload is exactly one JSON object, without converting its values."""
    return F.isnotnull(_parse_typed(payload, RecordSchema()))


def invalid_object_reason(payload: Column) -> Column:
    """Classify a non-object payload as ``empty``, ``not_object`` (other JSON) or ``malformed``."""
    items = F.from_json(_wrap_in_json_array(payload), "array<string>", _OPTIONS)
    return (
        F.when(is_blank(payload), "empty")
        .when(F.get(items, 1).contains(_END_SENTINEL), "not_object")
        .otherwise("malformed")
    )


def object_keys(payload: Column) -> Column:
    """Return an object's distinct keys in order of first appearance, or null for a non-object."""
    return F.array_distinct(F.map_keys(_parse_entries(payload)))


def read_record(payload: Column, schema: RecordSchema) -> Column:
    """Parse an object into a struct with missing or invalid fields as null; null if not an object."""

    def from_typed(values: Column) -> Column:
        fields = {field.name: values[field.name] for field in schema}
        doubles = {
            f.name: finite_or_null(fields[f.name])
            for f in schema
            if f.dtype == "double"
        }
        return F.when(
            _has_unambiguous_strings(values, schema), make_struct(**fields | doubles)
        )

    def from_tokens(tokens: Column) -> Column:
        return F.when(
            F.isnotnull(tokens), _convert_fields(tokens, schema, _read_number)
        )

    return F.coalesce(
        let(_parse_typed(payload, schema), from_typed),
        let(_parse_tokens(payload), from_tokens),
    )


def read_request(body: Column, schema: RecordSchema) -> Column:
    """Parse a request body into a struct of ``fields`` and ``failed``.

    ``fields`` holds the coerced values, null where missing. ``failed`` names the first numeric
    field that could not be coerced. Returns null unless the body is a non-empty JSON object.
    """
    numeric_schema = schema.only(*schema.numeric_names)

    def from_typed(values: Column) -> Column:
        numbers = F.array(*(values[name] for name in numeric_schema.names))
        # If the body does not contain "null", a null number can only mean a missing field.
        unambiguous = ~body.contains("null") & _has_unambiguous_strings(values, schema)
        finite = is_finite(F.array_min(numbers)) & is_finite(F.array_max(numbers))
        fields = make_struct(**{field.name: values[field.name] for field in schema})
        return F.when(
            unambiguous & finite, make_struct(fields=fields, failed=F.lit(None))
        )

    def from_tokens(tokens: Column) -> Column:
        def add_failed_field(fields: Column) -> Column:
            failures = [
                F.when(F.map_contains_key(tokens, key) & F.isnull(fields[name]), name)
                for name, key in zip(
                    numeric_schema.names, numeric_schema.source_names, strict=True
                )
            ]
            return make_struct(fields=fields, failed=F.coalesce(*failures))

        coerced = _convert_fields(tokens, schema, _coerce_number)
        return F.when(F.size(tokens) > 0, let(coerced, add_failed_field))

    return F.coalesce(
        let(_parse_typed(body, schema), from_typed),
        let(_parse_tokens(body), from_tokens),
    )


def _wrap_in_json_array(payload: Column, prefix: str = "", suffix: str = "") -> Column:
    def wrap(text: Column) -> Column:
        invalid = (text.contains("INF") | text.contains("+I")) & text.rlike(
            _NONSTANDARD_INFINITY
        )
        wrapped = F.concat(
            F.lit(f"{prefix}["), text, F.lit(f',{{"{_END_SENTINEL}":0}}]{suffix}')
        )
        return F.when(~invalid, wrapped)

    return let(payload, wrap)


def _parse_typed(payload: Column, schema: RecordSchema) -> Column:
    """Parse an object into a typed struct, or return null for a non-object or a type mismatch."""
    source_ddl = "".join(
        f"`{f.source_name.replace('`', '``')}`: {f.dtype}, " for f in schema
    )
    target_ddl = "".join(f"{field.name}: {field.dtype}, " for field in schema)
    ddl = f"unparsed string, {_END_SENTINEL} array<struct<{source_ddl}{_END_SENTINEL}: int>>"

    def extract_record(parsed: Column) -> Column:
        items = parsed[_END_SENTINEL]
        is_valid = F.isnull(parsed["unparsed"]) & F.isnotnull(
            F.get(items, 1)[_END_SENTINEL]
        )
        # Cast to rename by position: lookup by name is ambiguous for keys that differ only in case.
        return F.when(
            is_valid, F.get(items, 0).cast(f"struct<{target_ddl}{_END_SENTINEL}: int>")
        )

    # Nest the array in an object, because the parser only reports type mismatches there.
    wrapped = _wrap_in_json_array(payload, f'{{"{_END_SENTINEL}":', "}")
    return let(F.from_json(wrapped, ddl, _OPTIONS), extract_record)


def _has_unambiguous_strings(values: Column, schema: RecordSchema) -> Column:
    """Check that typed parsing succeeded and no string field could have been a number or NaN."""
    # Digits, the minus sign and the double quote all sort before the colon.
    strings = [values[field.name] for field in schema if field.is_text]
    return F.isnotnull(values) & (F.array_min(F.array(F.lit(":"), *strings)) == ":")


def _parse_entries(payload: Column) -> Column:
    """Parse an object into a string map, keeping order and duplicate keys; null if not an object."""
    return let(
        F.from_json(
            _wrap_in_json_array(payload), "array<map<string,string>>", _OPTIONS
        ),
        lambda items: F.when(
            F.map_contains_key(F.get(items, 1), _END_SENTINEL), F.get(items, 0)
        ),
    )


def _parse_tokens(payload: Column) -> Column:
    return _parse_entries(
        F.regexp_replace(payload, _AMBIGUOUS_STRING, f"$1{_STRING_MARKER}")
    )


def _convert_fields(
    tokens: Column, schema: RecordSchema, to_number: Callable[[Column, str], Column]
) -> Column:
    """Convert tokens to a typed struct. The plan has one conversion per type, not per field."""
    keys_by_type: dict[str, list[str]] = {}
    for field in schema:
        keys_by_type.setdefault(field.dtype, []).append(field.source_name)

    def get_last_token(key: Column) -> Column:
        position_from_end = F.array_position(F.reverse(F.map_keys(tokens)), key).cast(
            "int"
        )
        return F.get(F.map_values(tokens), F.size(tokens) - position_from_end)

    def convert(dtype: str) -> Column:
        field_tokens = F.transform(F.lit(keys_by_type[dtype]), get_last_token)
        if dtype == "string":
            return F.transform(field_tokens, _read_text)
        return F.transform(field_tokens, lambda token: to_number(token, dtype))

    def build_record(values_by_type: Column) -> Column:
        return make_struct(
            **{
                f.name: F.get(
                    values_by_type[f.dtype], keys_by_type[f.dtype].index(f.source_name)
                )
                for f in schema
            }
        )

    return let(
        make_struct(**{dtype: convert(dtype) for dtype in keys_by_type}), build_record
    )


def _has_string_marker(token: Column) -> Column:
    return F.startswith(token, F.lit(_STRING_MARKER))


def _strip_string_marker(token: Column) -> Column:
    return F.substr(token, F.lit(len(_STRING_MARKER) + 1))


def _read_text(token: Column) -> Column:
    """Return strings unchanged, NaN as null, and any other value as compact JSON."""
    first_char = F.substring(token, 1, 1)
    return (
        F.when(_has_string_marker(token), _strip_string_marker(token))
        .when(token == '"NaN"', None)
        .when(
            first_char.isin('"', "{", "["),
            F.regexp_replace(token, _PARSER_ARTIFACTS, ""),
        )
        .when(first_char.between("-", "9"), without_exponent(token))
        .otherwise(token)
    )


def _read_number(token: Column, dtype: str) -> Column:
    """Cast a number or plain decimal string losslessly to ``dtype``, or return null."""
    text = F.when(
        _has_string_marker(token),
        match_or_null(_strip_string_marker(token), PLAIN_DECIMAL),
    ).otherwise(token)
    return cast_lossless(text, dtype)


def _coerce_number(token: Column, dtype: str) -> Column:
    """Like :func:`_read_number`, but map booleans to 1 or 0 and truncate for integer fields.

    Truncation is toward zero. A string in an integer field must be an integer literal: ``3.7``
    becomes 3, but ``"3.7"`` becomes null.
    """
    if dtype == "double":
        number = _read_number(token, dtype)
    else:
        from_string = parse_whole_number(_strip_string_marker(token), dtype)
        truncated = token.try_cast("double").try_cast(dtype)
        number = F.when(_has_string_marker(token), from_string).otherwise(truncated)
    return F.when(token == "true", 1).when(token == "false", 0).otherwise(number)
