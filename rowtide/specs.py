"""Table specs: the declared fields, primary key and partition time column of a captured table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, lit
from pyspark.sql.types import StructField, StructType

from rowtide.frames import local_frame, named
from rowtide.functions.times import PARTITION_COLUMNS
from rowtide.functions.typed_text import (
    TIME_TYPES,
    as_timestamp,
    read_member,
    spark_type,
)

# Limits the size of the specs, which are collected and broadcast because every task needs them.
MAX_DECLARED_FIELDS = 1_000_000

# Metadata and partition columns that jobs add alongside a table's own columns.
_RESERVED_NAMES = frozenset(
    PARTITION_COLUMNS
    + (
        "topic",
        "record_key",
        "record_value",
        "record_partition",
        "record_offset",
        "record_time",
    )
    + (
        "time_type",
        "op",
        "log_file",
        "log_pos",
        "log_row",
        "commit_time",
        "reason",
        "key_text",
    )
    + ("is_redriven",)
)

_SPEC_SCHEMA = """table_path string, key_columns array<string>,
    field_specs array<struct<field_name string, field_type string, refers_to string>>"""


@dataclass(frozen=True)
class Field:
    """A row image field, with its type, referenced table and output column alias.

    Text that can't be parsed as ``type`` is parsed as ``fallback``, an alternative encoding of the
    same values.
    """

    name: str
    type: str | None = "text"
    refers_to: str | None = None
    alias: str | None = None
    fallback: str | None = None

    def __post_init__(self) -> None:
        if self.fallback and spark_type(self.fallback) != spark_type(self.type):
            raise ValueError(
                f"{self.fallback} doesn't encode the values of {self.type}"
            )

    def read(self, image_column: str) -> Column:
        """Parse this field from a row image column, returning null if it is missing or invalid."""
        value = read_member(image_column, self.name, self.type)
        if not self.fallback:
            return value
        return coalesce(value, read_member(image_column, self.name, self.fallback))


@dataclass(frozen=True)
class TableSpec:
    """Defines how the row images of ``database.table`` are converted to typed rows."""

    path: str
    fields: tuple[Field, ...]
    key_fields: tuple[str, ...] = ()
    time_field: str | None = None

    @cached_property
    def column_of(self) -> dict[str, str]:
        """Column names by field name. Trailing underscores resolve case-insensitive collisions."""
        used_names = set(_RESERVED_NAMES)
        columns = {}
        for field in self.fields:
            column = field.alias or field.name
            while column.lower() in used_names:
                column += "_"
            used_names.add(column.lower())
            columns[field.name] = column
        return columns

    @property
    def columns(self) -> list[str]:
        """The column names in declared order."""
        return list(self.column_of.values())

    @property
    def key_columns(self) -> list[str]:
        """The primary key column names."""
        return [self.column_of[name] for name in self.key_fields]

    @property
    def value_columns(self) -> list[str]:
        """The non-key column names."""
        return [
            column
            for name, column in self.column_of.items()
            if name not in self.key_fields
        ]

    @property
    def schema(self) -> StructType:
        """The schema of a typed row."""
        return StructType(
            [
                StructField(self.column_of[f.name], spark_type(f.type))
                for f in self.fields
            ]
        )

    def typed(self, image_column: str) -> list[Column]:
        """Parse a row image into one typed column per field; missing or invalid values are null."""
        return [
            field.read(image_column).alias(self.column_of[field.name])
            for field in self.fields
        ]

    def folder_time(self) -> Column:
        """Return a typed row's partition timestamp, or null if no time field is declared."""
        for field in self.fields:
            if field.name == self.time_field and field.type in TIME_TYPES:
                return as_timestamp(named(self.column_of[field.name]), field.type)
        return lit(None).cast("timestamp")

    def retyped(self, **overrides: str) -> TableSpec:
        """Return a copy with the types of the given fields overridden."""
        fields = tuple(
            replace(f, type=overrides.get(f.name, f.type)) for f in self.fields
        )
        return replace(self, fields=fields)

    def with_fallback(self, field_type: str, fallback: str) -> TableSpec:
        """Return a copy with a fallback encoding for all fields of the given type."""
        fields = (
            replace(f, fallback=fallback) if f.type == field_type else f
            for f in self.fields
        )
        return replace(self, fields=tuple(fields))

    def narrowed(self, *names: str) -> TableSpec:
        """Return a copy with only the key fields and the given fields."""
        selected_names = {*self.key_fields, *names}
        return replace(
            self, fields=tuple(f for f in self.fields if f.name in selected_names)
        )


def load_specs(specs_df: DataFrame) -> list[TableSpec]:
    """Load specs from a DataFrame of ``table_path, key_columns, time_column, field_specs``.

    Unnamed entries are skipped. For duplicate names, the first entry is kept.
    """
    validate_field_count(specs_df)
    return sorted(
        map(_spec_from_row, specs_df.collect()), key=lambda spec: spec.path or ""
    )


def validate_field_count(specs_df: DataFrame) -> None:
    """Check that a DataFrame with a ``field_specs`` column is small enough to collect."""
    size = specs_df.agg(F.sum(array_size("field_specs") + 1)).first()[0] or 0
    if size > MAX_DECLARED_FIELDS:
        raise ValueError(f"specs declare {size} fields; split them over several jobs")


def parse_field_specs(entries: Iterable[Row | None]) -> tuple[Field, ...]:
    """Parse a ``field_specs`` array, skipping unnamed entries and keeping the first per name."""
    fields = {}
    for entry in entries:
        if entry is not None and entry.field_name:
            field = Field(
                entry.field_name, entry.field_type, entry.asDict().get("refers_to")
            )
            fields.setdefault(field.name, field)
    return tuple(fields.values())


def _spec_from_row(row: Row) -> TableSpec:
    keys = dict.fromkeys(name for name in row.key_columns if name)
    return TableSpec(
        row.table_path, parse_field_specs(row.field_specs), tuple(keys), row.time_column
    )


def specs_to_dataframe(spark: SparkSession, specs: Iterable[TableSpec]) -> DataFrame:
    """Convert specs to a broadcastable DataFrame of ``table_path, key_columns, field_specs``."""
    rows = [
        {
            "table_path": spec.path,
            "key_columns": list(spec.key_fields),
            "field_specs": [(f.name, f.type, f.refers_to) for f in spec.fields],
        }
        for spec in specs
    ]
    return local_frame(spark, rows, _SPEC_SCHEMA)
