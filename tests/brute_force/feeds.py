"""Records, changes and typed values as plain Python objects."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cache

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
JOB_TIMES = ("start_date", "end_date", "latest_heartbeat")
JOB_FIELDS = (
    "id",
    "dag_id",
    "state",
    "job_type",
    *JOB_TIMES,
    "executor_class",
    "hostname",
    "unixname",
)
DIR_COLUMNS = ("dir_year", "dir_month", "dir_day", "dir_hour")


class JsonNumber(str):
    """A JSON number stored as its original text."""


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def to_epoch_millis(moment):
    return (moment - EPOCH) // timedelta(milliseconds=1)


def hour_of(moment):
    return moment and moment.replace(minute=0, second=0, microsecond=0)


def partition_values(moment):
    if moment is None:
        return (None,) * 4
    hour = getattr(moment, "hour", 0)
    return (
        f"{moment.year:04d}",
        f"{moment.month:02d}",
        f"{moment.day:02d}",
        f"{hour:02d}",
    )


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def select_fields(row, names):
    return tuple(row[name] for name in names)


def _reject_json_constant(constant):
    raise ValueError(constant)


def load_json(text):
    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=_reject_json_constant,
    )


def compact(value):
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def get_object(obj, name):
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if isinstance(value, dict) else None


def get_text(obj, name):
    value = obj.get(name) if isinstance(obj, dict) else None
    if value is None:
        return None
    return str(value) if isinstance(value, str) else compact(value)


_ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[-+]\d\d(:?[0-5]\d)?)?"
)


def read(text, field_type):
    try:
        return None if text is None else _parse_value(text, field_type)
    except (ValueError, OverflowError):
        return None


def _parse_value(text, field_type):
    def require_match(pattern):
        if not re.fullmatch(pattern, text, re.ASCII):
            raise ValueError(text)
        return text

    match field_type:
        case "int" | "bigint":
            number = int(require_match(r"-?\d+"))
            limit = 2 ** (31 if field_type == "int" else 63)
            return number if -limit <= number < limit else None
        case "decimal":
            number = Decimal(require_match(r"-?\d+(\.\d{1,2})?"))
            return number if abs(number) < 10**16 else None
        case "double":
            number = float(require_match(r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?"))
            return number if math.isfinite(number) else None
        case "boolean":
            return {"true": True, "1": True, "false": False, "0": False}.get(text)
        case "iso_time":
            timestamp = datetime.fromisoformat(require_match(_ISO_TIMESTAMP_PATTERN))
            return (
                timestamp.astimezone(UTC)
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=UTC)
            )
        case "epoch_millis":
            return EPOCH + timedelta(milliseconds=int(require_match(r"-?\d+")))
        case "epoch_micros":
            return EPOCH + timedelta(microseconds=int(require_match(r"-?\d+")))
        case "epoch_days":
            return date(1970, 1, 1) + timedelta(days=int(require_match(r"-?\d+")))
    return text


def job_row(image, id_type="bigint"):
    field_types = {"id": id_type, **dict.fromkeys(JOB_TIMES, "iso_time")}
    return tuple(
        read(get_text(image, name), field_types.get(name)) for name in JOB_FIELDS
    )


def _decode(data):
    return None if data is None else data.decode(errors="replace")


class Record:
    def __init__(self, row):
        self.topic = row["topic"]
        self.key = row["record_key"]
        self.value = row["record_value"]
        self.partition = row["record_partition"]
        self.offset = row["record_offset"]
        self.place = (self.partition, self.offset)
        self.time = row["record_time"].astimezone(UTC)
        self.key_text, self.value_text = _decode(self.key), _decode(self.value)
        self.table_path = self.topic.split(".", 1)[1] if "." in self.topic else None

        try:
            self.message = load_json(self.value_text or "")
        except ValueError:
            self.message = None
        payload = get_object(self.message, "payload")
        if isinstance(self.message, dict):
            self.form = "bare" if payload is None else "wrapped"
        else:
            self.form = "tombstone" if self.value is None else "malformed"
        self.envelope = self.message if payload is None else payload
        self.before, self.after, self.source, self.transaction = (
            get_object(self.envelope, name)
            for name in ("before", "after", "source", "transaction")
        )
        self.op = get_text(self.envelope, "op")
        self.image = self.before if self.op == "d" else self.after
        self.position = (
            get_text(self.source, "file"),
            read(get_text(self.source, "pos"), "bigint"),
            read(get_text(self.source, "row"), "bigint"),
        )
        self.commit = read(get_text(self.source, "ts_ms"), "epoch_millis")
        self.txn_id = get_text(self.transaction, "id")
        self.txn_order = read(get_text(self.transaction, "total_order"), "bigint")
        self.is_change = self.op in ("c", "r", "u", "d") and all(
            part is not None for part in (self.image, self.commit, *self.position)
        )

    def field(self, name, field_type="bigint"):
        return read(get_text(self.image, name), field_type)


def distinct(changes):
    first_by_key = {}
    for c in changes:
        is_keyless_read = c.op == "r" and c.key is None
        first_by_key.setdefault(
            (c.topic, c.key, c.op, c.position, is_keyless_read and c.place), c
        )
    return list(first_by_key.values())


def group_changes_by_key(changes, key="id"):
    by_key = group_by(changes, key if callable(key) else lambda c: c.field(key))
    by_key.pop(None, None)
    return by_key


def get_current_state(changes, key="id"):
    latest = {
        row_key: history[-1]
        for row_key, history in group_changes_by_key(changes, key).items()
    }
    return {row_key: change for row_key, change in latest.items() if change.op != "d"}


def first_by_name(entries):
    by_name = {}
    for entry in entries:
        if entry and entry["field_name"] is not None:
            by_name.setdefault(entry["field_name"], entry)
    return by_name


class InputTables:
    """Cached access to the Parquet input tables in a data directory."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.rows = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )
        self._feed = cache(lambda name: [Record(row) for row in self.rows(name)])

    def records(self, *names):
        return [record for name in names for record in self._feed(name)]

    def changes(self, *names, topic=None):
        matching_changes = (
            r for r in self.records(*names) if r.is_change and topic in (None, r.topic)
        )
        return sorted(matching_changes, key=lambda c: (c.position, c.place))

    def specs(self):
        return {
            row["table_path"]: {
                "keys": [
                    name
                    for name in dict.fromkeys(row["key_columns"])
                    if name is not None
                ],
                "time": row["time_column"],
                "fields": first_by_name(row["field_specs"]),
            }
            for row in self.rows("table_specs")
        }
