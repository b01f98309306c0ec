"""Parse the string values of a row image into their declared types.

Invalid values parse to null and never fail the job, whether ANSI mode is on or off. The patterns
are stricter than Spark's casts, which would trim spaces, truncate ``1.9`` to an integer or accept
``20101`` as a year. The unit of an epoch value is always declared, never inferred.
"""

from collections.abc import Callable, Iterable
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    lit,
    regexp_extract,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from rowtide.functions.times import DAY_SECONDS, utc_midnight

_INTEGER_PATTERN = r"\A-?\d+\z"
_MONEY_PATTERN = r"\A-?\d+(?:\.\d\d?)?\z"
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?\z"
# Matched against the text with a Z appended, so timestamps without a time zone default to UTC.
_ZONED_TIME_PATTERN = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[-+]\d\d(?::?\d\d)?))Z?\z"
)

# 0001-01-01 and 10000-01-01 as days since the Unix epoch. Times outside this range parse to null.
_MIN_EPOCH_DAY = -719162
_END_EPOCH_DAY = 2932897
_DAY_MILLIS = DAY_SECONDS * 1000
_DAY_MICROS = _DAY_MILLIS * 1000


def _in_date_range(epoch_value: Column, units_per_day: int) -> Column:
    return epoch_value.between(
        _MIN_EPOCH_DAY * units_per_day, _END_EPOCH_DAY * units_per_day - 1
    )


def _number_parser(pattern: str, sql_type: str) -> Callable[[Column], Column]:
    return lambda text: when(text.rlike(pattern), text.try_cast(sql_type))


def _epoch_parser(
    units_per_day: int, convert: Callable[[Column], Column]
) -> Callable[[Column], Column]:
    def parse(text: Column) -> Column:
        epoch_value = text.try_cast("bigint")
        is_valid = text.rlike(_INTEGER_PATTERN) & _in_date_range(
            epoch_value, units_per_day
        )
        return when(is_valid, convert(epoch_value))

    return parse


def _parse_double(text: Column) -> Column:
    number = text.try_cast("double")
    return when(
        text.rlike(_JSON_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )


def _parse_boolean(text: Column) -> Column:
    return when(text.isin("true", "1"), True).when(text.isin("false", "0"), False)


def _parse_iso_time(text: Column) -> Column:
    timestamp = regexp_extract(concat(text, lit("Z")), _ZONED_TIME_PATTERN, 1).try_cast(
        "timestamp"
    )
    return when(_in_date_range(unix_micros(timestamp), _DAY_MICROS), timestamp)


class _TypeParser(NamedTuple):
    spark_type: DataType
    read: Callable[[Column], Column]


_TEXT_PARSER = _TypeParser(StringType(), lambda text: text)
_PARSERS = {
    "int": _TypeParser(IntegerType(), _number_parser(_INTEGER_PATTERN, "int")),
    "bigint": _TypeParser(LongType(), _number_parser(_INTEGER_PATTERN, "bigint")),
    "decimal": _TypeParser(
        DecimalType(18, 2), _number_parser(_MONEY_PATTERN, "decimal(18,2)")
    ),
    "double": _TypeParser(DoubleType(), _parse_double),
    "boolean": _TypeParser(BooleanType(), _parse_boolean),
    "iso_time": _TypeParser(TimestampType(), _parse_iso_time),
    "epoch_millis": _TypeParser(
        TimestampType(), _epoch_parser(_DAY_MILLIS, timestamp_millis)
    ),
    "epoch_micros": _TypeParser(
        TimestampType(), _epoch_parser(_DAY_MICROS, timestamp_micros)
    ),
    "epoch_days": _TypeParser(
        DateType(), _epoch_parser(1, lambda n: date_from_unix_date(n.cast("int")))
    ),
}

CHECKED_TYPES = tuple(_PARSERS)
TIME_TYPES = ("iso_time", "epoch_millis", "epoch_micros", "epoch_days")


def spark_type(field_type: str | None) -> DataType:
    """Return the Spark type that :func:`parse_as` produces for a declared type."""
    return _PARSERS.get(field_type, _TEXT_PARSER).spark_type


def is_sensitive_to_number_format(field_type: str | None) -> bool:
    """Return whether ``1.50``, ``1.5`` and ``15e-1`` can parse differently as the declared type."""
    return field_type == "decimal" or field_type not in _PARSERS


def parse_as(text: Column, field_type: str | None) -> Column:
    """Parse a string column as the declared type. ``text`` and unknown types leave it unchanged."""
    return _PARSERS.get(field_type, _TEXT_PARSER).read(text)


@lru_cache(maxsize=4096)
def read_member(column: str, member: str, field_type: str | None) -> Column:
    """Parse one field of a decoded object. Cached because each expression step calls the JVM."""
    return parse_as(col(column)[member], field_type)


def as_timestamp(value: Column, time_type: str) -> Column:
    """Convert a parsed time value to a timestamp. Dates become midnight UTC."""
    return utc_midnight(value) if time_type == "epoch_days" else value


def parse_timestamp(text: Column, field_type: Column) -> Column:
    """Parse a string column as a timestamp using each row's declared time type."""
    return _dispatch_by_type(
        field_type, TIME_TYPES, lambda name: as_timestamp(parse_as(text, name), name)
    )


def is_parsable(text: Column, field_type: Column) -> Column:
    """Return whether the text is non-null and valid for its row's declared type."""
    is_valid = _dispatch_by_type(
        field_type, CHECKED_TYPES, lambda name: parse_as(text, name).isNotNull()
    )
    return is_valid.otherwise(text.isNotNull())


def _dispatch_by_type(
    field_type: Column, type_names: Iterable[str], build_expr: Callable[[str], Column]
) -> Column:
    first, *rest = type_names
    case_expr = when(field_type == first, build_expr(first))
    for name in rest:
        case_expr = case_expr.when(field_type == name, build_expr(name))
    return case_expr
