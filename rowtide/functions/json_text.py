"""Strict, lossless wrappers around Spark's JSON functions.

By default, ``from_json`` accepts single quotes, ignores trailing content after the first value,
reports type mismatches as syntax errors, and converts fractional numbers to doubles, so that
``12345678.90`` becomes ``1.23456789E7``. These helpers work around those issues. Typical values are
still parsed only once; only ambiguous ones are reparsed.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    concat,
    exists,
    from_json,
    get,
    get_json_object,
    lit,
    make_valid_utf8,
    regexp_replace,
    transform_values,
    when,
)

TEXT_MAP = "map<string,string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    # The default limits would reject records with very long strings or numbers as malformed.
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}

# The key is random so that input cannot forge the wrapper object it is parsed in.
_WRAPPER_KEY = f"_{uuid4().hex}"

# A Unicode noncharacter, which the standard reserves for internal use.
_NUMBER_MARKER = "\ufdd0"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Skips strings, integers and punctuation (group 1) up to the next non-integer literal (group 2).
_NEXT_FRACTIONAL_NUMBER = (
    rf'\G((?:"{_STRING_BODY}"|-?\d++(?![.eE])|[^"\d-]++)*+)'
    r"(-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?)"
)
# Matches a marked number, either as a member's entire value or still quoted inside nested JSON.
_MARKED_NUMBER = rf'\A{_NUMBER_MARKER}([-+.\deE]++)\z|"{_NUMBER_MARKER}([-+.\deE]++)"'
# Parser output for a double (standalone or inside nested JSON) and for one that overflowed.
_PRINTED_DOUBLE = r"(?s)\A(?:-?\d++\.|[\[{].*?\.\d++[E,\]}])"
_OVERFLOW = 'Infinity"'
# Matches the end of a fraction or exponent. False positives in strings only affect performance.
_UNQUOTED_FRACTION = r"[.eE][-+]?\d++\s*+[,\]}]"
# Matches any string in compact JSON, capturing its content in group 1 if it is an object key.
_NAME_OR_STRING = rf'"(?:({_STRING_BODY})(?=":)|{_STRING_BODY})"'
_SHORT_NUMBER_AFTER_NAME = r'(?<=[^\\{,]":)-?\d{1,18}+(?:(\.)\d++)?(?!\d)'


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often or in which branches ``body`` uses it."""
    # Aggregating an empty array binds the initial value without the deep copy ``transform`` makes.
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def parse_object(text: Column, fields: str) -> Column:
    """Parse text that is exactly one JSON object into a struct; anything else gives null.

    ``fields`` is a DDL list such as ``"op string, after map<string,string>"``. A member of another
    kind than declared is null and leaves the other members alone.
    """
    # The sentinel is the wrapper array's second item only if the text was exactly one value.
    wrapped_json = concat(
        lit(f'{{"{_WRAPPER_KEY}":['), text, lit(f',{{"{_WRAPPER_KEY}":true}}]}}')
    )
    is_well_formed = from_json(
        wrapped_json, "other int, error string", _STRICT_JSON_OPTIONS
    )["error"].isNull()

    def extract_single_item(parsed: Column) -> Column:
        items = parsed[_WRAPPER_KEY]
        is_single = (array_size(items) == 2) & get(items, 1)[_WRAPPER_KEY]
        is_valid = parsed["error"].isNull() | is_well_formed
        return when(is_single & is_valid, get(items, 0).dropFields(_WRAPPER_KEY))

    schema = (
        f"{_WRAPPER_KEY} array<struct<{fields}, {_WRAPPER_KEY} boolean>>, error string"
    )
    return let(
        from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), extract_single_item
    )


def may_have_lost_digits(values: Column, text: Column) -> Column:
    """Return whether any value parsed from ``text`` may have lost precision as a double.

    Scanning the full text costs about half as much as parsing it, so the values are checked first.
    """

    def looks_like_double(value: Column) -> Column:
        return (value.contains(".") & value.rlike(_PRINTED_DOUBLE)) | value.contains(
            _OVERFLOW
        )

    return when(
        exists(values, looks_like_double), text.rlike(_UNQUOTED_FRACTION)
    ).otherwise(False)


def protect_numbers(text: Column) -> Column:
    """Convert fractional numbers in valid JSON to marked strings so parsing preserves them."""
    return regexp_replace(text, _NEXT_FRACTIONAL_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def restore_numbers(member: Column) -> Column:
    """Undo :func:`protect_numbers` in the text of a parsed member."""
    restored = regexp_replace(member, _MARKED_NUMBER, "$1$2")
    return when(member.contains(_NUMBER_MARKER), restored).otherwise(member)


def object_at(text: Column, path: str) -> Column:
    """Extract the object at a path in valid JSON as compact text, preserving number literals."""

    def reparse_if_lossy(extracted: Column) -> Column:
        lossless_json = let(
            get_json_object(protect_numbers(text), path), restore_numbers
        )
        may_be_lossy = extracted.rlike(_UNQUOTED_FRACTION) | extracted.contains(
            _OVERFLOW
        )
        return when(may_be_lossy, lossless_json).otherwise(extracted)

    return let(get_json_object(text, path), reparse_if_lossy)


def object_shape(compact_object: Column) -> Column:
    """Reduce a JSON object to its keys and types by emptying strings and normalizing numbers.

    Rows of one table have few distinct shapes. Numbers that may exceed 64 bits are left unchanged.
    """
    without_strings = regexp_replace(compact_object, _NAME_OR_STRING, '"$1"')
    return regexp_replace(without_strings, _SHORT_NUMBER_AFTER_NAME, r"1$1\0")


def infer_member_types(shape: Column) -> Column:
    """Map each :func:`object_shape` member to string, boolean, bigint, double, struct or array."""

    def infer_type(_: Column, value: Column) -> Column:
        return (
            when(value == "", "string")
            .when(value.isin("true", "false"), "boolean")
            .when(value.startswith("{"), "struct")
            .when(value.startswith("["), "array")
            .when(~value.contains(".") & value.try_cast("bigint").isNotNull(), "bigint")
            .when(value.isNotNull(), "double")
        )

    return transform_values(from_json(shape, TEXT_MAP), infer_type)
