"""Decode the JSON envelopes of change records in batch or streaming queries.

An envelope holds ``before``, ``after``, ``source``, ``op``, ``ts_ms`` and ``transaction``. It is either
bare or wrapped as ``payload`` alongside a ``schema``. A record with a null value is a tombstone,
and any other value that isn't a single JSON object is malformed. Bad values never fail the job.
"""

from collections.abc import Sequence
from functools import lru_cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    expr,
    inline_outer,
    json_object_keys,
    lit,
    map_keys,
    map_values,
    nullif,
    regexp_extract,
    struct,
    transform_values,
    when,
)

from rowtide.frames import quoted
from rowtide.functions.json_text import (
    TEXT_MAP,
    let,
    may_have_lost_digits,
    object_at,
    parse_object,
    protect_numbers,
    restore_numbers,
    utf8_text,
)
from rowtide.functions.times import hour_partition_columns
from rowtide.functions.typed_text import is_sensitive_to_number_format, parse_as
from rowtide.specs import Field, TableSpec

# Envelope members, in serialization order.
ENVELOPE_MEMBERS = ("before", "after", "source", "op", "ts_ms", "transaction")
_IMAGE_MEMBERS = ("before", "after")
_SCALAR_MEMBERS = ("op", "ts_ms")
_TRAILING_PAYLOAD_PATTERN = r'(?s),"payload":(\{.*\})\}\z'

Fields = tuple[Field, ...] | None


def key_text() -> Column:
    """Decode the record key as UTF-8 text."""
    return utf8_text(col("record_key"))


def unwrapped_key_text() -> Column:
    """Return the record key as text, extracting ``payload`` if the key has a schema wrapper."""

    def unwrap(key: Column) -> Column:
        is_wrapped = parse_object(key, f"payload {TEXT_MAP}")["payload"].isNotNull()
        # Regex extraction preserves escapes, so the payload matches the bare key byte for byte.
        raw_payload = nullif(regexp_extract(key, _TRAILING_PAYLOAD_PATTERN, 1), lit(""))
        has_standard_layout = json_object_keys(key) == lit(["schema", "payload"])
        payload = coalesce(
            when(has_standard_layout, raw_payload), object_at(key, "$.payload")
        )
        return when(key.contains('"payload"') & is_wrapped, payload).otherwise(key)

    return let(key_text(), unwrap)


def unwrap_keys(records: DataFrame) -> DataFrame:
    """Unwrap record keys so a row has the same key whether or not its server wraps them."""
    is_bare = ~col("record_key").contains(b'"payload"')
    key = when(is_bare, col("record_key")).otherwise(
        unwrapped_key_text().cast("binary")
    )
    return records.withColumn("record_key", key)


def value_text() -> Column:
    """Decode the record value as UTF-8 text."""
    return utf8_text(col("record_value"))


def with_envelope(
    records: DataFrame,
    members: Sequence[str] = ENVELOPE_MEMBERS,
    fields: Fields = None,
    exact_numbers: bool = True,
) -> DataFrame:
    """Add ``form`` and one column per requested member; the parser skips everything else.

    ``form`` is tombstone, malformed, wrapped or bare. Missing, null or wrongly typed members become
    null. Objects are parsed as string maps, so any table schema is supported. If ``fields`` is given,
    ``image[name]`` is only guaranteed for those fields, which is faster. Numbers keep their
    original digits; callers that don't read them can disable this with ``exact_numbers=False``.
    """
    if fields and len({field.name.lower() for field in fields}) < len(fields):
        fields = None
    form = expr("""CASE WHEN is_wrapped THEN 'wrapped' WHEN NOT is_wrapped THEN 'bare'
                          WHEN is_tombstone THEN 'tombstone' ELSE 'malformed' END""")
    # Use a generator to block predicate pushdown. With a plain projection, each filter on a
    # member would parse the value again.
    return (
        records.withColumn("is_tombstone", col("record_value").isNull())
        .select(
            "*",
            inline_outer(
                array(_decode_envelope(tuple(members), fields, exact_numbers))
            ),
        )
        .select(*records.columns, form.alias("form"), *members)
    )


@lru_cache(maxsize=256)
def _decode_envelope(
    members: tuple[str, ...], fields: Fields, exact_numbers: bool
) -> Column:
    """Parse the envelope, reparsing it if the first pass may have altered any numbers."""
    text = col("record_value").cast("string")
    exact_members = [name for name in (*_IMAGE_MEMBERS, "op") if name in members]
    exact_fields = [
        field.name
        for field in fields or ()
        if is_sensitive_to_number_format(field.type)
    ]
    if not (exact_numbers and exact_members and (fields is None or exact_fields)):
        return _parse_envelope(text, members, fields)

    def get_values_to_check(envelope: Column, name: str) -> Column:
        member = envelope[name]
        if name == "op":
            return array(member)
        return (
            array(*(member[field] for field in exact_fields))
            if fields
            else map_values(member)
        )

    def restore_envelope_numbers(envelope: Column) -> Column:
        columns = (
            _restore_member_numbers(envelope[name], name, fields).alias(name)
            for name in members
        )
        return struct(envelope["is_wrapped"].alias("is_wrapped"), *columns)

    def reparse_if_lossy(envelope: Column) -> Column:
        loss_checks = (
            may_have_lost_digits(get_values_to_check(envelope, name), text)
            for name in exact_members
        )
        exact_envelope = let(
            _parse_envelope(protect_numbers(text), members, fields),
            restore_envelope_numbers,
        )
        return when(reduce(or_, loss_checks), exact_envelope).otherwise(envelope)

    return let(_parse_envelope(text, members, fields), reparse_if_lossy)


def _member_type(name: str, fields: Fields) -> str:
    if name in _IMAGE_MEMBERS and fields is not None:
        return (
            f"struct<{', '.join(f'{quoted(field.name)} string' for field in fields)}>"
        )
    return "string" if name in _SCALAR_MEMBERS else TEXT_MAP


def _parse_envelope(text: Column, members: Sequence[str], fields: Fields) -> Column:
    schema = ", ".join(
        f"{quoted(name)} {_member_type(name, fields)}" for name in members
    )

    def extract_members(envelope: Column, is_wrapped: bool) -> Column:
        columns = (envelope[name].alias(name) for name in members)
        return when(
            envelope.isNotNull(), struct(lit(is_wrapped).alias("is_wrapped"), *columns)
        )

    def unwrap(message: Column) -> Column:
        return coalesce(
            extract_members(message["payload"], True), extract_members(message, False)
        )

    return let(parse_object(text, f"{schema}, payload struct<{schema}>"), unwrap)


def _restore_member_numbers(member: Column, name: str, fields: Fields) -> Column:
    if name in _IMAGE_MEMBERS and fields is not None:
        values = (
            restore_numbers(member[field.name]).alias(field.name) for field in fields
        )
        return when(member.isNotNull(), struct(*values))
    if name in _SCALAR_MEMBERS:
        return restore_numbers(member)
    return transform_values(member, lambda _, value: restore_numbers(value))


def image_json(image: str) -> Column:
    """Return a decoded record's ``before`` or ``after`` image as compact JSON, preserving types."""
    wrapped = object_at(value_text(), f"$.payload.{image}")
    bare = object_at(value_text(), f"$.{image}")
    return when(col("form") == "wrapped", wrapped).otherwise(bare)


def member_count(name: str) -> Column:
    """Count a decoded object's members, including null-valued ones. Return null for a null object."""
    return array_size(map_keys(name))


def describe_envelopes(records: DataFrame) -> DataFrame:
    """Return each record's form, op, capture time, field counts and, if malformed, raw text."""
    return with_envelope(records).select(
        "record_partition",
        "record_offset",
        "form",
        "op",
        parse_as(col("ts_ms"), "bigint").alias("ts_ms"),
        *(
            member_count(name).alias(f"{name}_fields")
            for name in ENVELOPE_MEMBERS
            if name not in _SCALAR_MEMBERS
        ),
        when(col("form") == "malformed", value_text()).alias("corrupt_text"),
    )


def after_rows(
    records: DataFrame,
    spec: TableSpec,
    keep: Sequence[str | Column] = (),
    drop_empty: bool = False,
) -> DataFrame:
    """Return each record's ``after`` image as a typed row.

    ``keep`` lists the columns to prepend: record columns, ``op`` or expressions. Deletes,
    tombstones and malformed records have no ``after`` image and produce an all-null row, unless
    ``drop_empty`` is set.
    """
    decoded = with_envelope(records, ("after", "op"), spec.fields)
    if drop_empty:
        decoded = decoded.filter(col("after").isNotNull())
    return decoded.select(*keep, *spec.typed("after"))


def extract_before_images(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return all non-null ``before`` images as typed rows, so deleted rows can be identified."""
    return (
        with_envelope(records, ("before", "op"), spec.fields)
        .filter(col("before").isNotNull())
        .select("record_partition", "record_offset", "op", *spec.typed("before"))
    )


def with_hourly_partition_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add hourly partition columns to typed rows, derived from the spec's time field."""
    return df.withColumns(hour_partition_columns(spec.folder_time()))
