"""Fragments for the ``*_sql`` modules, which state the jobs beside them as DuckDB queries.

The statements cross-check a job's result with a second engine, over views named like the input
tables. They return times as UTC without a zone. DuckDB's JSON parser respells fractional numbers
and accepts trailing commas, so they are not meant for feeds where that matters.
"""

from rowtide.catalog import JOB
from rowtide.specs import TableSpec

POSITION_COLUMNS = "log_file, log_pos, log_row"
LOG_ORDER = f"{POSITION_COLUMNS}, record_partition, record_offset"
JOB_COLUMNS = ", ".join(JOB.columns)

_INTEGER_PATTERN = "-?[0-9]+"
_ZONED_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[-+]\d\d(:?\d\d)?))Z?$"
)
# Microseconds per unit of each epoch encoding.
_MICROS_PER_UNIT = {
    "epoch_micros": 1,
    "epoch_millis": 1000,
    "epoch_days": 86_400_000_000,
}


def to_utc(instant: str) -> str:
    """An instant as a UTC time without a zone."""
    return f"make_timestamp(epoch_us({instant}))"


def text(data: str) -> str:
    """Bytes as text, with U+FFFD for the bytes that never occur in UTF-8."""
    repaired = (
        rf"regexp_replace({data}::VARCHAR, '\\xF[5-9A-F]', '\\xEF\\xBF\\xBD', 'g')"
    )
    return f"try(decode({repaired}::BLOB))"


def read(value: str, field_type: str | None) -> str:
    """Text read as a declared type; null if it doesn't fit."""

    def checked(pattern: str, sql_type: str) -> str:
        return f"TRY_CAST(regexp_extract({value}, '^{pattern}$') AS {sql_type})"

    if field_type in _MICROS_PER_UNIT:
        micros = f"{checked(_INTEGER_PATTERN, 'BIGINT')}::HUGEINT * {_MICROS_PER_UNIT[field_type]}"
        in_calendar = f"{micros} BETWEEN -62135596800000000 AND 253402300799999999"
        instant = f"make_timestamp((CASE WHEN {in_calendar} THEN {micros} END)::BIGINT)"
        return f"{instant}::DATE" if field_type == "epoch_days" else instant
    zoned = f"regexp_extract(({value}) || 'Z', '{_ZONED_TIMESTAMP_PATTERN}', 1)"
    return {
        "int": checked(_INTEGER_PATTERN, "INTEGER"),
        "bigint": checked(_INTEGER_PATTERN, "BIGINT"),
        "decimal": checked(rf"{_INTEGER_PATTERN}(\.\d\d?)?", "DECIMAL(18,2)"),
        "double": checked(r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?", "DOUBLE"),
        "boolean": checked("(true|false|1|0)", "BOOLEAN"),
        "iso_time": to_utc(f"TRY_CAST({zoned} AS TIMESTAMPTZ)"),
    }.get(field_type, f"({value})")


def typed(image: str, spec: TableSpec = JOB) -> str:
    """The select list of a spec's typed columns."""
    columns = (
        (read(f"{image}->>'{f.name}'", f.type), spec.column_of[f.name])
        for f in spec.fields
    )
    return ", ".join(f"{value} AS {name}" for value, name in columns)


def hourly_partition_columns(time: str) -> str:
    """The select list of the four folder columns of a UTC time."""
    patterns = {"year": "%Y", "month": "%m", "day": "%d", "hour": "%H"}
    return ", ".join(
        f"""strftime({time}, '{p}') AS "{name}" """ for name, p in patterns.items()
    )


def select_jobs(table: str) -> str:
    """A table with the job fields, its times without a zone."""
    times = (field.name for field in JOB.fields if field.type == "iso_time")
    return f"(SELECT * REPLACE ({', '.join(f'{to_utc(t)} AS {t}' for t in times)}) FROM {table})"


def records(*feeds: str) -> str:
    """The records of some feeds, with their feed, table path, key text and value text."""
    together = " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, * FROM {feed}" for feed in feeds
    )
    return f"""(
        SELECT * REPLACE ({to_utc("record_time")} AS record_time),
               substr(topic, nullif(strpos(topic, '.'), 0) + 1) AS table_path,
               {text("record_key")} AS key_text, {text("record_value")} AS value_text
        FROM ({together}))"""


def _object_or_null(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'OBJECT' THEN {value} END"


def select_envelopes(*feeds: str) -> str:
    """:func:`records` with their envelope's members, position, commit time and ``is_change``."""
    return f"""(
        WITH messages AS MATERIALIZED (
            SELECT *, {_object_or_null("TRY_CAST(value_text AS JSON)")} AS message
            FROM {records(*feeds)}),
        unwrapped AS (
            SELECT *, coalesce({_object_or_null("message->'payload'")}, message) AS envelope
            FROM messages),
        members AS (
            SELECT *, envelope->>'op' AS op,
                   {_object_or_null("envelope->'before'")} AS old_row,
                   {_object_or_null("envelope->'after'")} AS new_row,
                   {_object_or_null("envelope->'source'")} AS origin,
                   {_object_or_null("envelope->'transaction'")} AS txn
            FROM unwrapped),
        placed AS (
            SELECT *, CASE WHEN op = 'd' THEN old_row ELSE new_row END AS image,
                   origin->>'file' AS log_file,
                   {read("origin->>'pos'", "bigint")} AS log_pos,
                   {read("origin->>'row'", "bigint")} AS log_row,
                   {read("origin->>'ts_ms'", "epoch_millis")} AS commit_time
            FROM members)
        SELECT *, coalesce(op IN ('c', 'r', 'u', 'd'), false) AND image IS NOT NULL
                  AND log_file IS NOT NULL AND log_pos IS NOT NULL AND log_row IS NOT NULL
                  AND commit_time IS NOT NULL AS is_change
        FROM placed)"""


def changes(*feeds: str) -> str:
    """The :func:`envelopes` that are changes."""
    return f"(SELECT * FROM {select_envelopes(*feeds)} WHERE is_change)"


def select_distinct_changes(*feeds: str) -> str:
    """The first copy of every change in each feed."""
    return f"""(
        SELECT * FROM {changes(*feeds)}
        QUALIFY (op = 'r' AND record_key IS NULL) OR 1 = row_number() OVER (
            PARTITION BY feed, topic, record_key, op, {POSITION_COLUMNS} ORDER BY {LOG_ORDER}))"""


def select_keyed_changes(
    source: str, spec: TableSpec = JOB, condition: str = "true"
) -> str:
    """The changes that meet a condition and have a readable key, with their typed image."""
    has_key = " AND ".join(f"{key} IS NOT NULL" for key in spec.key_columns)
    rows = f"SELECT *, {typed('image', spec)} FROM {source} WHERE {condition}"
    return f"(SELECT * FROM ({rows}) WHERE {has_key})"


def select_current_rows(
    source: str, spec: TableSpec = JOB, condition: str = "true"
) -> str:
    """The last of the :func:`keyed` changes of each row, unless it is a delete."""
    keys = ", ".join(spec.key_columns)
    return f"""(
        SELECT * FROM {select_keyed_changes(source, spec, condition)}
        QUALIFY op <> 'd' AND lead(op) OVER (PARTITION BY {keys} ORDER BY {LOG_ORDER}) IS NULL)"""
