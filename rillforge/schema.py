"""Schema definitions for flat records."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column's name, Spark type, and source name as used in CSV headers and JSON keys."""

    name: str
    dtype: str
    source_name: str

    @property
    def is_text(self) -> bool:
        return self.dtype == "string"


class RecordSchema:
    """The ordered fields of a record. Types are ``string``, ``int``, ``bigint`` or ``double``."""

    def __init__(self, *fields: Field) -> None:
        self.fields = fields
        self.names = tuple(field.name for field in fields)
        self.source_names = tuple(field.source_name for field in fields)
        self.text_names = tuple(field.name for field in fields if field.is_text)
        self.numeric_names = tuple(field.name for field in fields if not field.is_text)
        self.ddl = ", ".join(f"{field.name} {field.dtype}" for field in fields)

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    def only(self, *names: str) -> RecordSchema:
        """Return a schema with only the named fields, in their original order."""
        return RecordSchema(*(field for field in self if field.name in names))

    def without(self, *names: str) -> RecordSchema:
        """Return a schema without the named fields."""
        return RecordSchema(*(field for field in self if field.name not in names))
