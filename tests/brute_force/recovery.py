"""Expected rows for the snapshot-to-CDC cutover, redrive, rollback and schema evolution jobs."""

from datetime import UTC, date, datetime, time

from tests.brute_force.decoding import quarantine_reason
from tests.brute_force.feeds import (
    JOB_TIMES,
    compact,
    get_current_state,
    distinct,
    partition_values,
    group_by,
    group_changes_by_key,
    job_row,
    load_json,
    get_object,
    read,
    get_text,
    utc,
)
from tests.brute_force.jobs import dump


def redrive_quarantine(t):
    for r in (r for r in t.records("job_feed") if r.value is not None):
        original_reason = reason = quarantine_reason(r)
        times = {
            n: r.field(n, "iso_time") or r.field(n, "epoch_micros") for n in JOB_TIMES
        }
        if original_reason in ("bad_id", "bad_time"):
            has_invalid_time = any(
                r.field(n, "text") is not None and not times[n] for n in JOB_TIMES
            )
            reason = (
                "bad_id"
                if r.field("id") is None
                else "bad_time" if has_invalid_time else None
            )
        if reason:
            yield *r.place, "quarantined", reason, *[None] * 15
        else:
            row = job_row(r.image)
            status = "redriven" if original_reason else "accepted"
            fields = (*row[:4], *times.values(), *row[7:])
            yield *r.place, status, None, r.op, *fields, *partition_values(
                times["start_date"]
            )


def snapshot_then_follow(t, position=("log.000991", 1454400000, 0)):
    published = {
        ("r", position, utc(2024, 12, 31, 3, 30), row)
        for row in dump(t, "old").values()
    }
    published |= {
        (c.op, c.position, c.commit, job_row(c.image))
        for c in t.changes("job_feed")
        if c.op != "r" and c.position > position and c.field("id") is not None
    }
    for changes in group_by(published, lambda change: change[3][0]).values():
        max_position = max(change[1] for change in changes)
        for op, log_position, commit_time, row in changes:
            yield op, *log_position, commit_time, *row, op != "d" and log_position == max_position


def undo_logged_changes(t):
    keyed_changes = (c for c in distinct(t.changes("shop_feed")) if c.key is not None)
    for key, history in group_changes_by_key(
        keyed_changes, lambda c: (c.topic, c.key_text)
    ).items():
        to_undo = [
            c for c in history if c.op != "r" and c.commit.date() == date(2025, 1, 1)
        ]
        if not to_undo or (to_undo[0].op, to_undo[-1].op) == ("c", "d"):
            continue
        first, last = to_undo[0], to_undo[-1]
        before = None if first.op == "c" else first.before
        after = None if last.op == "d" else last.after
        changed_column_count = None
        if before is not None and after is not None:
            changed_column_count = sum(
                get_text(before, n) != get_text(after, n) for n in {*before, *after}
            )
        op = "d" if first.op == "c" else "c" if last.op == "d" else "u"
        status = "ready" if last is history[-1] else "conflict"
        status = "no_image" if first.op == "u" and before is None else status
        if changed_column_count != 0:
            restored_json = None if before is None else compact(before)
            yield *key, op, status, len(to_undo), changed_column_count, restored_json


def _get_list(obj, name):
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if isinstance(value, list) else []


def _extract_column_types(entries, name, kind, type_mapping):
    columns = {}
    for entry in entries:
        if get_text(entry, name):
            columns.setdefault(
                get_text(entry, name), type_mapping.get(get_text(entry, kind), "text")
            )
    return columns


def _extract_key_fields(change):
    try:
        key = load_json(change.key_text or "")
    except ValueError:
        return {}
    payload = get_object(key, "payload")
    return payload if payload is not None else key if isinstance(key, dict) else {}


def land_by_wrapper_schemas(t):
    type_mapping = dict.fromkeys(("int8", "int16", "int32"), "int")
    type_mapping |= {
        "int64": "bigint",
        "float": "double",
        "double": "double",
        "boolean": "boolean",
    }
    for topic, changes in group_by(t.changes("shop_feed"), lambda c: c.topic).items():
        columns, key_fields = {}, {}
        for c in (c for c in changes if c.form == "wrapped"):
            schema_fields = _get_list(get_object(c.message, "schema"), "fields")
            after_schema = next(
                (
                    field
                    for field in schema_fields
                    if get_text(field, "field") == "after"
                ),
                None,
            )
            if declared_columns := _extract_column_types(
                _get_list(after_schema, "fields"), "field", "type", type_mapping
            ):
                columns = declared_columns
                key_fields = _extract_key_fields(c)
        for ordinal, (name, field_type) in enumerate(columns.items(), 1):
            values = [c.field(name, field_type) for c in changes if c.op != "d"]
            non_null = [value for value in values if value is not None]
            yield topic, name, ordinal, field_type, name in key_fields, len(
                values
            ), len(non_null), len(set(non_null))


def stream_apply_schema_changes(t):
    type_mapping = {
        name: name.lower() for name in ("BIGINT", "INT", "DECIMAL", "DOUBLE", "BOOLEAN")
    }
    type_mapping |= {"DATE": "epoch_days", "TIMESTAMP": "iso_time"}
    type_mapping |= {"DATETIME(3)": "epoch_millis", "DATETIME(6)": "epoch_micros"}
    index_by_type = {
        "int": 0,
        "bigint": 0,
        "decimal": 1,
        "double": 2,
        "boolean": 3,
        "text": 5,
    }
    definitions = {}
    for r in sorted(t.records("ddl_feed"), key=lambda r: r.offset):
        position = get_object(r.message, "position")
        log_position = get_text(position, "file"), read(
            get_text(position, "pos"), "bigint"
        )
        for entry in _get_list(r.message, "tableChanges"):
            if None not in (*log_position, get_text(entry, "id")):
                versions = definitions.setdefault(get_text(entry, "id"), {})
                versions.setdefault(log_position, get_object(entry, "table"))
    for topic, changes in group_by(t.changes("shop_feed"), lambda c: c.topic).items():
        versions = definitions.get(changes[0].table_path, {(): None})
        dropped_at = max(
            (log_position for log_position, table in versions.items() if table is None),
            default=(),
        )
        columns = _extract_column_types(
            _get_list(versions[max(versions)], "columns"),
            "name",
            "typeName",
            type_mapping,
        )
        changes_since_drop = (c for c in changes if c.position[:2] >= dropped_at)
        for key, change in get_current_state(
            changes_since_drop, lambda c: c.key_text
        ).items():
            for name, field_type in columns.items():
                values = [None] * 6
                value = change.field(name, field_type)
                is_date = field_type == "epoch_days" and value
                value = datetime.combine(value, time(), UTC) if is_date else value
                values[index_by_type.get(field_type, 4)] = value
                yield topic, key, name, field_type, *values
