"""Produce change records from table snapshots, dump diffs and database log events.

Each producer yields *row changes*: ``db_name``, ``tbl_name``, ``key_text``, ``key_schema``, ``op``,
``before``, ``after``, ``source``, ``transaction``, ``record_time`` and ``sequence``. :func:`encode`
serialises those as messages for any feed to publish.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    expr,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
    to_json,
    transform,
    unix_date,
    unix_micros,
    unix_millis,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowtide.frames import all_not_null, named, as_struct
from rowtide.functions.times import ISO_MICROS_OPTIONS, as_utc, ntz_to_utc
from rowtide.functions.topics import matches_any, topic_for, topic_name
from rowtide.operators.changes import LOG_ORDER, POSITION_COLUMNS, is_delete
from rowtide.operators.envelopes import ENVELOPE_MEMBERS
from rowtide.sources.records import ARRANGED_PARTITION
from rowtide.specs import TableSpec, specs_to_dataframe

_JSON_OPTIONS = {"ignoreNullFields": "false", **ISO_MICROS_OPTIONS}

POSITION_MEMBERS = ("ts_ms", "file", "pos", "row")

# Maps row event types to op codes.
_OP_CODES = {"insert": "c", "update": "u", "delete": "d"}

# Maps Spark types to Kafka Connect schema types. Any other type is written as a string.
_CONNECT_TYPES = {
    BooleanType: "boolean",
    ByteType: "int8",
    ShortType: "int16",
    IntegerType: "int32",
    LongType: "int64",
    FloatType: "float",
    DoubleType: "double",
    BinaryType: "bytes",
}


class LogPosition(NamedTuple):
    """A position in a database's transaction log."""

    file: str
    pos: int
    row: int = 0

    def column(self) -> Column:
        """Return the position as a struct column that can be compared with change positions."""
        parts = (
            lit(self.file),
            lit(self.pos).cast("bigint"),
            lit(self.row).cast("bigint"),
        )
        return struct(
            *(part.alias(name) for part, name in zip(parts, POSITION_COLUMNS))
        )


@dataclass(frozen=True)
class WireFormat:
    """Serialisation options for a server's records.

    ``wrapped`` nests each envelope under ``payload`` alongside its ``schema``, and ``wrapped_keys``
    does the same for keys. ``tombstones`` emits a null-valued record after each delete.
    ``epoch_times`` writes timestamps as epoch microseconds and dates as epoch days instead of ISO
    strings. ``transactions`` includes the ``transaction`` field.
    ``omitted`` lists the ``source`` fields to drop. Without ``POSITION_MEMBERS`` a feed can be
    landed but not sorted in log order, so no table can be rebuilt from it.
    """

    server: str
    wrapped: bool = False
    tombstones: bool = True
    epoch_times: bool = False
    transactions: bool = True
    omitted: tuple[str, ...] = ()
    wrapped_keys: bool = False


def build_snapshot_reads(
    rows: DataFrame,
    table_path: str,
    keys: Sequence[str],
    taken_at: datetime,
    position: LogPosition | None = None,
) -> DataFrame:
    """Build one snapshot read per source row. If ``keys`` is empty, the records have no key."""
    row = as_struct(rows.columns)
    reads = rows.select(
        lit("r").alias("op"), when(lit(False), row).alias("before"), row.alias("after")
    )
    return build_dump_changes(reads, table_path, keys, taken_at, position)


def diff_dumps(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys, ``op``, ``before`` and ``after`` of each row that differs between two dumps.

    These are net changes: applying them to the old dump reproduces the new one exactly. Raises
    ``ValueError`` if either dump has null or duplicate keys, since its rows can't be matched.
    """
    _validate_dump_keys({"old": old, "new": new}, keys)
    before, after = col("before"), col("after")
    row = as_struct(old.columns)
    op = when(before.isNull(), "c").when(after.isNull(), "d").otherwise("u")
    return (
        old.select(*map(named, keys), row.alias("before"))
        .join(new.select(*map(named, keys), row.alias("after")), list(keys), "full")
        .filter(~before.eqNullSafe(after))
        .select(*map(named, keys), op.alias("op"), "before", "after")
    )


def _validate_dump_keys(dumps: dict[str, DataFrame], keys: Sequence[str]) -> None:
    if not keys:
        raise ValueError("dumps can only be compared by a key")
    for side, dump in dumps.items():
        key_counts = dump.groupBy(*map(named, keys)).agg(count("*").alias("_rows"))
        invalid_row = key_counts.filter(
            (col("_rows") > 1) | ~all_not_null(keys)
        ).first()
        if invalid_row is not None:
            raise ValueError(
                f"the {side} dump has a null or repeated key: {invalid_row[:-1]}"
            )


def build_dump_changes(
    images: DataFrame,
    table_path: str,
    keys: Sequence[str],
    taken_at: datetime,
    position: LogPosition | None = None,
) -> DataFrame:
    """Build row changes from ``op``, ``before`` and ``after``, timestamped with the dump time.

    The default position uses that time as the offset and an empty file name, so these changes sort
    before every change from a real log.
    """
    database, _, table = table_path.partition(".")
    dump_time = lit(as_utc(taken_at))
    position = position or LogPosition("", int(as_utc(taken_at).timestamp() * 1000))
    source = {
        "db": lit(database),
        "table": lit(table),
        "snapshot": col("op") == "r",
        "ts_ms": unix_millis(dump_time),
        **{name: lit(value) for name, value in position._asdict().items()},
    }
    row = coalesce("after", "before")
    row_type = images.schema["after"].dataType
    key = to_json(struct(*(row[name].alias(name) for name in keys)), _JSON_OPTIONS)
    return images.select(
        lit(database).alias("db_name"),
        lit(table).alias("tbl_name"),
        (key if keys else lit(None).cast("string")).alias("key_text"),
        _connect_schema_json(StructType([row_type[name] for name in keys])).alias(
            "key_schema"
        ),
        "op",
        "before",
        "after",
        struct(*(value.alias(name) for name, value in source.items())).alias("source"),
        lit(None).cast("struct<id:string>").alias("transaction"),
        dump_time.alias("record_time"),
        monotonically_increasing_id().alias("sequence"),
    )


def extract_log_changes(
    events: DataFrame,
    specs: Iterable[TableSpec],
    databases: Sequence[str] | None = None,
    tables: Sequence[str] | None = None,
    split_key_changes: bool = False,
) -> DataFrame:
    """Convert insert, update and delete log events to row changes, deduplicated by log position.

    Only tables with a spec are captured, since the spec defines their key. ``databases`` and
    ``tables`` filter further, using regular expressions that must match the full database name and
    ``database.table`` path. ``split_key_changes`` turns a key update into a delete and an insert.

    The output is range-partitioned by log position, so one shuffle serves both deduplication and
    ordering.
    """
    row_events = events.filter(col("event_kind").isin(*_OP_CODES)).withColumn(
        "table_path", concat("db_name", lit("."), "tbl_name")
    )
    for column, patterns in (("db_name", databases), ("table_path", tables)):
        if patterns is not None:
            row_events = row_events.filter(matches_any(col(column), patterns))
    table_keys = specs_to_dataframe(events.sparkSession, specs).select(
        "table_path", "key_columns"
    )
    op_codes = create_map(*(lit(text) for pair in _OP_CODES.items() for text in pair))
    changes = (
        row_events.join(broadcast(table_keys), "table_path")
        .repartitionByRange("log_pos")
        .dropDuplicates(["log_pos"])
        .withColumn("op", op_codes[col("event_kind")])
        .withColumns(
            {"before": _log_row_to_map("old_row"), "after": _log_row_to_map("new_row")}
        )
    )
    row = when(is_delete(), col("before")).otherwise(col("after"))
    key = map_from_arrays("key_columns", _key_values(row))
    key_fields = """transform(key_columns,
        name -> named_struct('type', 'string', 'optional', true, 'field', name))"""
    return (
        (_split_key_changes(changes) if split_key_changes else changes)
        .withColumn("key_text", when(array_size("key_columns") > 0, to_json(key)))
        .selectExpr(
            "db_name",
            "tbl_name",
            "key_text",
            f"to_json(struct('struct' AS type, {key_fields} AS fields)) AS key_schema",
            "op",
            "before",
            "after",
            """struct(db_name AS db, tbl_name AS table, unix_millis(commit_time) AS ts_ms,
                      'log' AS file, log_pos AS pos, 0 AS row, sql_text AS query) AS source""",
            "named_struct('id', txn_no) AS transaction",
            "commit_time AS record_time",
            "struct(log_pos, op = 'c' AS is_insert) AS sequence",
        )
    )


def _key_values(row: Column) -> Column:
    return transform("key_columns", lambda name: row[name])


def _split_key_changes(changes: DataFrame) -> DataFrame:
    is_key_update = expr("op = 'u' AND before IS NOT NULL AND after IS NOT NULL") & (
        _key_values(col("before")) != _key_values(col("after"))
    )
    return (
        changes.withColumn("is_split", is_key_update)
        .withColumn("op", expr("explode(IF(is_split, array('d', 'c'), array(op)))"))
        .withColumn("before", expr("IF(is_split AND op = 'c', NULL, before)"))
        .withColumn("after", expr("IF(is_split AND op = 'd', NULL, after)"))
    )


def _log_row_to_map(column: str) -> Column:
    """Convert a log row to a map, skipping null field names and keeping the first entry per name."""
    is_first = f"array_position({column}.field_name, entry.field_name) = place + 1"
    deduplicated = f"filter({column}, (entry, place) -> {is_first})"
    # Deduplication is quadratic in the number of fields, and most rows can skip it.
    has_valid_names = f"array_size(array_except({column}.field_name, array(NULL))) = array_size({column})"
    return expr(f"map_from_entries(IF({has_valid_names}, {column}, {deduplicated}))")


def encode(
    row_changes: DataFrame,
    wire_format: WireFormat,
    arrange: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Serialise row changes as JSON messages for ``server.database.table`` topics.

    Serialisation is lossless: null fields are written, timestamps keep microsecond precision,
    decimals are written as strings, and doubles round-trip exactly.

    If a feed's ``arrange`` is given, it sorts the rows before serialisation. The rows are much
    smaller than their JSON, which repeats the envelope and every column name.
    """
    key = col("key_text")
    key = _wrap_payload(col("key_schema"), key) if wire_format.wrapped_keys else key
    topic = topic_for(wire_format.server, concat_ws(".", "db_name", "tbl_name"))
    routed = row_changes.withColumns({"topic": topic, "record_key": key.cast("binary")})
    if arrange:
        routed = arrange(routed)
    images = {
        name: _to_wire_value(col(name), row_changes.schema[name].dataType, wire_format)
        for name in ("before", "after")
    }
    source = (
        col("source").dropFields(*wire_format.omitted)
        if wire_format.omitted
        else col("source")
    )
    envelopes = routed.withColumns(
        {**images, "source": source, "ts_ms": unix_millis("record_time")}
    )
    envelope_fields = [
        name
        for name in ENVELOPE_MEMBERS
        if name != "transaction" or wire_format.transactions
    ]
    value = to_json(as_struct(envelope_fields), _JSON_OPTIONS)
    if wire_format.wrapped:
        value = _wrap_payload(
            _connect_schema_json(envelopes.select(*envelope_fields).schema), value
        )
    return with_tombstones(envelopes, value, wire_format.tombstones)


def changes_to_messages(
    changes: DataFrame, spec: TableSpec, wire_format: WireFormat
) -> DataFrame:
    """Convert typed changes to messages in log order, keyed by the spec, with values unchanged."""
    key_type = StructType()
    for name, column in zip(spec.key_fields, spec.key_columns):
        key_type.add(name, spec.schema[column].dataType)
    key = to_json(as_struct(spec.key_columns).cast(key_type), _JSON_OPTIONS)
    key = (
        _wrap_payload(_connect_schema_json(key_type), key)
        if wire_format.wrapped_keys
        else key
    )
    message_columns = {
        "topic": lit(topic_name(wire_format.server, spec.path)),
        "record_key": key.cast("binary"),
        "record_time": col("commit_time"),
        "sequence": as_struct(LOG_ORDER),
    }
    return with_tombstones(
        changes.withColumns(message_columns),
        col("record_value"),
        wire_format.tombstones,
    )


def with_tombstones(
    routed: DataFrame, value: Column, enabled: bool = True
) -> DataFrame:
    """Build messages with ``value``, adding a tombstone after each delete if ``enabled``.

    The input must have ``op`` and every message column except the value. The value is computed
    last, so counting the messages doesn't serialise them.
    """
    has_value = expr(
        f"explode(IF({enabled} AND op = 'd', array(true, false), array(true)))"
    )
    return routed.withColumn("has_value", has_value).select(
        "topic",
        "record_key",
        when(col("has_value"), value.cast("binary")).alias("record_value"),
        "record_time",
        "sequence",
        *([ARRANGED_PARTITION] if ARRANGED_PARTITION in routed.columns else []),
    )


def _wrap_payload(schema: Column, payload: Column) -> Column:
    return concat(lit('{"schema":'), schema, lit(',"payload":'), payload, lit("}"))


def _connect_schema_json(data_type: DataType) -> Column:
    return lit(json.dumps(_connect_schema(data_type), separators=(",", ":")))


def _to_wire_value(
    value: Column, data_type: DataType, wire_format: WireFormat
) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _to_wire_value(value[f.name], f.dataType, wire_format).alias(f.name)
            for f in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, DecimalType):
        return value.try_cast("string")
    if isinstance(data_type, TimestampNTZType):
        return _to_wire_value(ntz_to_utc(value), TimestampType(), wire_format)
    if wire_format.epoch_times and isinstance(data_type, TimestampType):
        return unix_micros(value)
    if wire_format.epoch_times and isinstance(data_type, DateType):
        return unix_date(value)
    return value


def _connect_schema(data_type: DataType) -> dict:
    if isinstance(data_type, StructType):
        fields = [
            {**_connect_schema(field.dataType), "field": field.name}
            for field in data_type
        ]
        schema = {"type": "struct", "fields": fields}
    elif isinstance(data_type, MapType):
        key_schema = _connect_schema(data_type.keyType)
        value_schema = _connect_schema(data_type.valueType)
        schema = {"type": "map", "keys": key_schema, "values": value_schema}
    elif isinstance(data_type, ArrayType):
        schema = {"type": "array", "items": _connect_schema(data_type.elementType)}
    else:
        schema = {"type": _CONNECT_TYPES.get(type(data_type), "string")}
    return {**schema, "optional": True}
