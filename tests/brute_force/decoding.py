"""Expected rows for the jobs that land, decode and route records."""

import re
from collections import Counter
from datetime import UTC, datetime, time

from tests.brute_force.feeds import (
    JOB_TIMES,
    JsonNumber,
    partition_values,
    group_by,
    job_row,
    get_object,
    read,
    get_text,
)

TIME_TYPES = ("iso_time", "epoch_millis", "epoch_micros", "epoch_days")


def landed_row(record):
    row = job_row(record.after, "int")
    return row + partition_values(row[4])


def land_job_changes(t):
    return [landed_row(r) for r in t.records("job_feed")]


land_job_changes_csv = hourly_job_log = land_job_changes


def land_declared_tables(t):
    specs, landed = t.specs(), []
    for r in t.records("shop_feed"):
        if spec := specs.get(r.table_path):
            field_types = {
                name: field["field_type"] for name, field in spec["fields"].items()
            }
            row = {
                name: read(get_text(r.after, name), field_type)
                for name, field_type in field_types.items()
            }
            event_time = (
                row[spec["time"]]
                if field_types.get(spec["time"]) in TIME_TYPES
                else None
            )
            landed.append(
                (
                    (r.topic, *partition_values(event_time)),
                    sum(v is not None for v in row.values()),
                )
            )
    for partition, rows in group_by(landed, lambda row: row[0]).items():
        non_null_counts = [count for _, count in rows]
        yield *partition, len(non_null_counts), non_null_counts.count(0), sum(
            non_null_counts
        )


def quarantine_reason(r):
    if r.form == "malformed":
        return "malformed"
    if not r.is_change:
        return "not_a_change"
    if r.field("id", "int") is None:
        return "bad_id"
    if any(
        r.field(n, "text") is not None and r.field(n, "iso_time") is None
        for n in JOB_TIMES
    ):
        return "bad_time"
    return None


def quarantine_bad_records(t):
    for r in t.records("job_feed"):
        if r.value is not None and (reason := quarantine_reason(r)):
            yield *r.place, reason, r.key_text, r.value_text


def stream_drop_redeliveries(t):
    return {
        (c.op, *c.position, c.commit, *job_row(c.image)) for c in t.changes("job_feed")
    }


def stream_land_new_columns(t):
    rows = [
        {name.lower(): get_text(c.after, name) for name in reversed(c.after)}
        for c in t.changes("job_feed")
        if c.op != "d"
    ]
    for name in {name for row in rows for name in row}:
        values = [row[name] for row in rows if row.get(name) is not None]
        yield name, len(rows), len(values), sum(map(len, values))


def parse_envelopes(t):
    for r in t.records("job_feed"):
        objects = (r.before, r.after, r.source, r.transaction)
        field_counts = (None if fields is None else len(fields) for fields in objects)
        corrupt_record = r.value_text if r.form == "malformed" else None
        yield *r.place, r.form, r.op, read(
            get_text(r.envelope, "ts_ms"), "bigint"
        ), *field_counts, corrupt_record


def before_images(t):
    records = (r for r in t.records("job_feed") if r.before is not None)
    return [(*r.place, r.op, *job_row(r.before, "int")) for r in records]


def change_metadata(t):
    for c in t.changes("shop_feed"):
        db, table, snapshot, gtid, query = (
            get_text(c.source, name)
            for name in ("db", "table", "snapshot", "gtid", "query")
        )
        capture_time = read(get_text(c.envelope, "ts_ms"), "epoch_millis")
        source_metadata = (db, table, snapshot == "true", gtid, *c.position, query)
        yield c.topic, *c.place, c.op, capture_time, c.commit, *source_metadata, c.txn_id, c.txn_order


def decode_time_columns(t):
    specs = t.specs()
    for r in t.records("shop_feed"):
        for name, field in specs.get(r.table_path, {"fields": {}})["fields"].items():
            field_type = field["field_type"]
            text = get_text(r.after, name)
            if field_type in TIME_TYPES and text is not None:
                timestamp = read(text, field_type)
                if field_type == "epoch_days" and timestamp:
                    timestamp = datetime.combine(timestamp, time(), UTC)
                yield r.topic, *r.place, name, field_type, text, timestamp


def apply_declared_schema(t):
    field_types = {
        "orderId": "bigint",
        "customerNumber": "bigint",
        "status": "text",
        "placedAt": "epoch_millis",
        "dueOn": "epoch_days",
        "shippedAt": "epoch_micros",
        "updatedAt": "iso_time",
        "freight": "decimal",
        "gift": "boolean",
        "remark": "text",
    }
    for r in t.records("shop_feed"):
        if r.topic == "hub.shop.orders":
            yield *r.place, *(
                read(get_text(r.after, name), field_type)
                for name, field_type in field_types.items()
            )


def _iter_topic_columns(t):
    changes = (c for c in t.changes("job_feed", "shop_feed") if c.op != "d")
    for topic, rows in group_by(changes, lambda c: c.topic).items():
        for name in {name for c in rows for name in c.after}:
            yield topic, name, rows


def observed_schema_history(t):
    for topic, name, rows in _iter_topic_columns(t):
        rows_with_column = [c for c in rows if name in c.after]
        first_seen, last_seen = min(c.commit for c in rows_with_column), max(
            c.commit for c in rows_with_column
        )
        null_count = sum(c.after[name] is None for c in rows_with_column)
        added = any(c.commit < first_seen for c in rows)
        dropped = any(c.commit > last_seen for c in rows)
        yield topic, name, first_seen, last_seen, len(
            rows_with_column
        ), null_count, added, dropped


def kind_of(value):
    if isinstance(value, JsonNumber):
        return "double" if read(value, "bigint") is None else "bigint"
    return {bool: "boolean", dict: "struct", list: "array", str: "string"}.get(
        type(value)
    )


def infer_row_schema(t):
    for topic, name, rows in _iter_topic_columns(t):
        values = [c.after[name] for c in rows if c.after.get(name) is not None]
        types = set(map(kind_of, values)) or {"unknown"}
        widened_type = "double" if types == {"bigint", "double"} else "string"
        yield topic, name, min(types) if len(types) == 1 else widened_type, len(
            values
        ) < len(rows)


def cast_failure_report(t):
    by_table = group_by(
        (c for c in t.changes("shop_feed") if c.op != "d"), lambda c: c.table_path
    )
    for path, spec in t.specs().items():
        for name, field in spec["fields"].items():
            field_type = field["field_type"]
            raw_values = [
                get_text(c.after, name) for c in by_table[path] if name in c.after
            ]
            failures = Counter(
                text
                for text in raw_values
                if text is not None and read(text, field_type) is None
            )
            valid_count = sum(read(text, field_type) is not None for text in raw_values)
            most_common_failure = min(
                failures, key=lambda text: (-failures[text], text), default=None
            )
            counts = (
                len(by_table[path]) - len(raw_values),
                raw_values.count(None),
                failures.total(),
                valid_count,
            )
            yield path, name, field_type, len(
                by_table[path]
            ), *counts, most_common_failure


def _get_list(obj, name):
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if isinstance(value, list) else []


def get_table_definitions(t):
    """Return each table's first definition per log position.

    The result has the form ``{table: {position: (offset, {column: type})}}``.
    """
    definitions = {}
    for r in sorted(t.records("ddl_feed"), key=lambda r: r.offset):
        position = get_object(r.message, "position")
        log_position = (
            get_text(position, "file"),
            read(get_text(position, "pos"), "bigint"),
        )
        for entry in _get_list(r.message, "tableChanges"):
            if None not in log_position and get_text(entry, "id") is not None:
                columns = reversed(_get_list(get_object(entry, "table"), "columns"))
                types = {
                    get_text(column, "name"): get_text(column, "typeName")
                    for column in columns
                }
                types.pop(None, None)
                definitions.setdefault(get_text(entry, "id"), {}).setdefault(
                    log_position, (r.offset, types)
                )
    return definitions


def rows_against_schema_history(t):
    definitions = get_table_definitions(t)
    results = []
    for c in t.changes("shop_feed"):
        prior_positions = [
            pos for pos in definitions.get(c.table_path, ()) if pos <= c.position[:2]
        ]
        offset, columns = (
            definitions[c.table_path][max(prior_positions)]
            if prior_positions
            else (None, {})
        )
        extra = c.image.keys() - columns.keys()
        missing = columns.keys() - c.image.keys()
        results.append((c.topic, offset, bool(extra), bool(missing)))
    for key, rows in group_by(results, lambda row: row[:2]).items():
        yield *key, len(rows), sum(row[2] for row in rows), sum(row[3] for row in rows)


def include_databases(t):
    for r in t.records("shop_feed"):
        parts = r.topic.split(".", 2)
        if len(parts) == 3 and re.fullmatch("shop|aud[a-z]*", parts[1]):
            yield r.topic, *r.place, *parts


def include_tables(t):
    tables = (
        "customers|employees|offices|orderdetails|orders|payments|productlines|products"
    )
    for r in t.records("shop_feed"):
        if re.fullmatch(rf"shop\.({tables})|[a-z_]+\.customers", r.table_path or ""):
            yield r.topic, *r.place, r.table_path


def drop_tombstones(t):
    records = (r for r in t.records("job_feed") if r.value is not None)
    return [(*r.place, r.key_text, len(r.value), r.op) for r in records]


def rekeyed_records(t):
    for table in ("shop.customers", "shop.orders", "shop.payments"):
        for c in t.changes("shop_feed", topic=f"hub.{table}"):
            customer_number = c.field("customerNumber")
            key = (
                None
                if customer_number is None
                else f'{{"customerNumber":{customer_number}}}'
            )
            yield c.topic, *c.place, c.op, f"bycustomer.{table}", key


def compact_job_topic(t):
    for (_, key), records in group_by(
        t.records("job_feed"), lambda r: (r.partition, r.key)
    ).items():
        latest = max(records, key=lambda r: r.offset)
        if key is not None and latest.value is not None:
            yield *latest.place, latest.time, latest.key_text, latest.value_text, len(
                records
            ) - 1
