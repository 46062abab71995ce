"""Declarative table schemas: field types, defaults and constraints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum
from graphlib import TopologicalSorter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from starloom.functions.conditions import any_of
from starloom.functions.text import stored_length

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


class FieldType(Enum):
    """A field's Spark storage type and the regex that its raw text must match."""

    TEXT = ("string", None)
    INT = ("int", _INTEGER_PATTERN)
    ID = ("bigint", _INTEGER_PATTERN)
    MONEY = ("decimal(19,4)", r"-?[0-9]{1,15}(\.[0-9]{1,4})?")
    DATE = ("date", _DATE_PATTERN)
    TIME = (
        "timestamp_ntz",
        f"{_DATE_PATTERN} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    )

    def __init__(self, spark_type: str, pattern: str | None) -> None:
        self.spark_type = spark_type
        self.pattern = pattern


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Nulls pass all except ``required`` and ``primary_key``.

    Attributes:
        max_length: Maximum text length in code points, excluding trailing spaces.
        default: Text to use when the value is omitted. An explicit null stays null.
        defaults_to_today: Whether an omitted value defaults to the record's entry date.
        at_least: Minimum allowed numeric value.
        at_most_today: Whether the date must be on or before the record's entry date.
        parent: The table whose primary key this field references.
    """

    name: str
    kind: FieldType
    max_length: int | None = None
    primary_key: bool = False
    required: bool = False
    unique: bool = False
    default: str | None = None
    defaults_to_today: bool = False
    at_least: int | None = None
    at_most_today: bool = False
    parent: str | None = None

    @property
    def has_default(self) -> bool:
        """Whether the field has a non-null default."""
        return self.default is not None or self.defaults_to_today

    @property
    def rules(self) -> list[str]:
        """The names of the rules that an audit checks for this field."""
        rule_flags = {
            "type": True,
            "primary_key": self.primary_key,
            "not_null": self.required,
            "unique": self.unique,
            "foreign_key": self.parent is not None,
            "condition": self.at_least is not None or self.at_most_today,
        }
        return [rule for rule, enabled in rule_flags.items() if enabled]


def primary_key(name: str = "id") -> Field:
    """Declare an integer primary key."""
    return Field(name, FieldType.ID, primary_key=True)


def text(name: str, max_length: int, **constraints) -> Field:
    """Declare a text field with a maximum length."""
    return Field(name, FieldType.TEXT, max_length, **constraints)


def foreign_key(name: str, parent: str, required: bool = False) -> Field:
    """Declare a foreign key that references the primary key of ``parent``."""
    return Field(name, FieldType.ID, required=required, parent=parent)


class Table:
    """A table definition: a name and a list of fields, one of which is the primary key."""

    def __init__(self, name: str, *fields: Field) -> None:
        self.name = name
        self.fields = fields
        self.parents = {field.parent for field in fields if field.parent}

    def has_overlong_text(self) -> Column:
        """Return a condition matching typed rows with any text over its maximum length."""
        text_fields = (field for field in self.fields if field.max_length is not None)
        return _null_as_false(
            any_of(
                stored_length(field.name) > field.max_length for field in text_fields
            )
        )

    def has_low_number(self) -> Column:
        """Return a condition matching typed rows with any number below its minimum."""
        bounded_fields = (field for field in self.fields if field.at_least is not None)
        return _null_as_false(
            any_of(col(field.name) < field.at_least for field in bounded_fields)
        )


class Schema:
    """A set of tables related by foreign keys."""

    def __init__(self, *tables: Table) -> None:
        self._tables = {table.name: table for table in tables}
        self.names = list(self._tables)

    def __iter__(self) -> Iterator[Table]:
        return iter(self._tables.values())

    def __getitem__(self, name: str) -> Table:
        return self._tables[name]

    def names_with(self, rule: str) -> list[str]:
        """Return the names of the tables that declare ``rule`` on any field."""
        return [
            table.name for table in self if any(rule in f.rules for f in table.fields)
        ]

    def generations(self) -> list[list[Table]]:
        """Group the tables into dependency levels in topological order, parents first."""
        sorter = TopologicalSorter(
            {table.name: table.parents - {table.name} for table in self}
        )
        sorter.prepare()
        levels = []
        while ready := sorter.get_ready():
            levels.append([self[name] for name in sorted(ready)])
            sorter.done(*ready)
        return levels

    def needed_for(self, table_names: Iterable[str]) -> Schema:
        """Return a schema of the named tables and their transitive foreign key dependencies."""
        required_names = set(table_names)
        while (
            new_parents := {
                parent for name in required_names for parent in self[name].parents
            }
            - required_names
        ):
            required_names |= new_parents
        return Schema(*(table for table in self if table.name in required_names))


def _null_as_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
