"""Generate a small adversarial dataset of edge cases.

All data is synthetic, including the corrupted values. Keys and log positions are sampled from small
ranges so that ties, cycles, conflicting duplicates and reused IDs are common.
"""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.feeds import (
    DIR_COLUMNS,
    JOB_FIELDS,
    JOB_TIMES,
    JsonNumber,
    compact,
    partition_values,
    to_epoch_millis,
    utc,
)
from tests.helpers import TIMESTAMP_TYPE, RECORD_SCHEMA, record

TEXTS = [
    *["", " a ", "A", "a", "null"],
    *['say "hi", twice', "two\r\nlines", "back\\slash", "é€ゾ", "1.5"],
]
NUMBERS = [
    "1.50",
    "1.5",
    "1.500",
    "1e2",
    "0.0001",
    "12345678.90",
    "-7",
    "99999999999999999999",
]
EDGE_CASE_VALUES = [
    None,
    True,
    *TEXTS,
    *map(JsonNumber, NUMBERS),
    *[
        "007",
        " 7",
        "+7",
        "7\n",
        "٧",
        "1,000.00",
        "10000000000000000",
        "3000000000",
        "1",
        "0",
    ],
    *[
        "0000-00-00 00:00:00",
        "2025-02-30T00:00:00Z",
        "2025-01-01",
        "2025-01-01T24:00:00Z",
    ],
    *[
        "2025-01-01 00:30:00.5",
        "2025-01-01T00:30:00-02:30",
        "2025-01-01T00:30:00.1234567Z",
    ],
    *["0001-01-01T00:00:00+01:00", "1582-10-10T00:00:00Z", "9999-01-01T00:00:00Z"],
    *[253402300800000, -62135596800001, 1735689600, -1],
    {"depth": {"ratio": JsonNumber("2.50")}, "label": 'a":b'},
    [1, JsonNumber("0.10"), "x"],
    '{"id":1}',
]
MALFORMED_VALUES = [
    *[
        None,
        b"",
        b"  ",
        b"null",
        b"42",
        b'"text"',
        b"ping",
        b"\x01\xff\xfe",
        b"{}",
        b"{'op':'c'}",
    ],
    *[
        b'[{"op":"c"}]',
        b'{"op":"c"} tail',
        b'{"op":"c"},{"op":"d"}',
        b'{"op":"c"}]',
        b'{"op":NaN}',
    ],
    *[
        b'{"after":{"id":tru},"op":"c"}',
        b'{"after":{"id":1,},"op":"c"}',
        b'{"payload":{}}',
    ],
    *[
        b'{"schema":null,"payload":null}',
        b'{"payload":[1],"op":7,"ts_ms":1.5,"after":{"id":1}}',
    ],
    *[b'{"op":"c"}],"x":[1', b'{"op":"c"}],"closed":true} garbage', b'{"op":"c"},{}]}'],
    b'{"op":1.50}',
    *[b'{"op":"c"},null],"items":[{}', b'{"op":"c","after":{"x":[1'],
]
STATEMENTS = [
    None,
    "",
    "UPDATE t1 SET a = 'it''s 5', b_2 = 3.25\n\tWHERE id = 17 ",
    "update t1 set a = '', b_2 = 1.0 where id = 4",
    "INSERT INTO É VALUES ('a\\', 'b''c, x12 7",
]
SHOP_TABLES = {
    "shop.customers": "customerNumber displayName:text country:text creditCap:decimal tier:text",
    "shop.employees": "employeeId managerId hiredOn:epoch_days",
    "shop.orders": "orderId customerNumber status:text placedAt:epoch_millis dueOn:epoch_days "
    "shippedAt:epoch_micros updatedAt:iso_time freight:decimal gift:boolean remark:text",
    "shop.orderdetails": "orderId lineNo:int productId quantity:int unitPrice:decimal",
    "shop.payments": "paymentId orderId customerNumber amount:decimal paidAt:iso_time",
    "shop.products": "productId listPrice:decimal",
    "audit.logins": "customerNumber score:double year:int Year:text a.b:blob day:epoch_days",
}
EDGE_CASE_TOPICS = (
    "hub",
    "hub.shop",
    "x/y.shop.orders",
    "hub.shop_eu.customers",
    "hub.shop.a.b",
)
EDGE_CASE_TOPICS += ("", ".shop.orders", "_.shop.orders")
COLUMN_TYPES = [
    "INT",
    "TEXT",
    "BIGINT",
    "DECIMAL",
    "DOUBLE",
    "DATE",
    "DATETIME(3)",
    "TIMESTAMP",
]
PARENT_TABLES = {
    "customerNumber": "shop.customers",
    "managerId": "shop.employees",
    "orderId": "shop.orders",
    "productId": "shop.products",
    "lineNo": "shop.orderdetails",
    "quantity": "shop.nowhere",
}
TIME_COLUMNS = {
    "shop.orders": "placedAt",
    "audit.logins": "day",
    "shop.products": "listPrice",
}
JOB_TABLE = " ".join(f"{n}:{'iso_time' if n in JOB_TIMES else n}" for n in JOB_FIELDS)
# Timestamps that the jobs use as cutoffs.
BOUNDARY_TIMESTAMPS = [
    utc(2024, 12, 31, 3, 30),
    utc(2025, 1, 1),
    utc(2025, 1, 1, 3, 30),
    utc(2025, 1, 1, 12),
    utc(2025, 1, 2, 2, 30),
    utc(2025, 1, 3, 3, 30),
    utc(2025, 1, 4),
]


def _parse_column_types(schema):
    return {
        name: data_type or "bigint"
        for name, _, data_type in (f.partition(":") for f in schema.split())
    }


class _DataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.choice = self.random.choice

    def chance(self, share):
        return self.random.random() < share

    def sometimes(self, default, *alternatives, share=0.1):
        return self.choice(alternatives) if self.chance(share) else default

    def moment(self):
        offset_ms = self.choice([0, 0, -1, 1, 300_000, 600_000, 600_001, 900_002])
        return self.choice(BOUNDARY_TIMESTAMPS) + timedelta(milliseconds=offset_ms)

    def value(self, data_type):
        generate_value = {
            "bigint": lambda: self.random.randrange(14),
            "id": lambda: self.choice([1, 1, 1, 2**31, *range(2, 12)]),
            "int": lambda: self.random.randrange(-1, 3),
            "decimal": lambda: self.choice(
                ["9.99", "-0.5", "12", "9999999999999999.99"]
            ),
            "double": lambda: JsonNumber(self.choice(NUMBERS)),
            "boolean": lambda: self.choice([True, False, 1]),
            "state": lambda: self.choice(
                ["running", "running", "success", "failed", None]
            ),
            "iso_time": lambda: self.moment().isoformat().replace("+00:00", "Z"),
            "epoch_millis": lambda: to_epoch_millis(self.moment()),
            "epoch_micros": lambda: to_epoch_millis(self.moment()) * 1000 + 7,
            "epoch_days": lambda: 20089 + self.random.randrange(3),
        }.get(data_type, lambda: self.choice(["north", "north", "south"]))
        return self.sometimes(generate_value(), *EDGE_CASE_VALUES, share=0.08)

    def image(self, column_types):
        row = {
            name: self.value(data_type)
            for name, data_type in column_types.items()
            if self.chance(0.97)
        }
        if self.chance(0.1):
            row[self.choice(["note", "NOTE", "State", "odd name.`x`"])] = self.choice(
                TEXTS
            )
        return self.sometimes(row, None, "gone", [row], {}, compact(row), share=0.04)

    def envelope(self, column_types, op, position):
        source = {
            **dict(zip(("file", "pos", "row"), position)),
            "ts_ms": to_epoch_millis(self.moment()),
            "db": "shop",
            "snapshot": self.choice(["true", True, "last", None]),
            "gtid": self.sometimes(
                f"a:{self.random.randrange(200)}", None, ":1", "a:b:1", "A:007"
            ),
            "query": self.choice(STATEMENTS),
        }
        if self.chance(0.03):
            source[self.choice(["pos", "row", "ts_ms", "db"])] = self.choice(
                [None, "x", "12", {}]
            )
        txn_order = self.sometimes(self.random.randrange(1, 4), None, "x")
        return {
            "before": self.image(column_types) if op in "ud" else None,
            "after": None if op == "d" else self.image(column_types),
            "source": self.sometimes(source, None, "x", share=0.02),
            "op": self.sometimes(op, "t", "C", None, share=0.02),
            "ts_ms": self.sometimes(
                to_epoch_millis(self.moment()), None, "soon", 10**19
            ),
            "transaction": self.sometimes(
                {"id": self.txn_id(), "total_order": txn_order}, None, []
            ),
        }

    def txn_id(self):
        return self.sometimes(
            f"t:{self.random.randrange(400)}", None, "", "é", 5, share=0.03
        )

    def position(self):
        pos = self.random.randrange(12) * self.choice([1, 9_000_000])
        return f"log.{self.choice([9, 10, 11])}", pos, self.random.randrange(2)

    def changes(self, topic, schema, count):
        column_types = _parse_column_types(schema)
        current_rows = {}
        key_column = next(iter(column_types))
        for position in sorted(self.position() for _ in range(count)):
            message = self.envelope(column_types, self.choice("ccruuuud"), position)
            row = message["after"] or message["before"]
            key = compact(
                {key_column: row.get(key_column) if isinstance(row, dict) else None}
            )
            if message["op"] == "u" and key in current_rows and self.chance(0.7):
                message["before"] = current_rows[key]
            current_rows[key] = message["after"]
            key = self.sometimes(key, None, None, b"\xff", b"\xfe", b"")
            yield topic, key, self.serialise(message)
            while self.chance(0.2):
                conflicting = {
                    **message,
                    "after": message["after"] and self.image(column_types),
                }
                yield topic, key, self.serialise(
                    self.sometimes(message, conflicting, share=0.3)
                )

    def wrapped(self, message):
        names = [*message["after"], None] if isinstance(message["after"], dict) else []
        data_types = ["int16", "int64", "double", "boolean", "string", None]
        columns = [
            {"field": name, "type": self.choice(data_types)}
            for name in (*names, *names[:1])
        ]
        fields = [7, {"field": "before"}, {"field": "after", "fields": [*columns, "x"]}]
        return {
            "schema": self.sometimes({"fields": fields}, {}, None),
            "payload": message,
        }

    def serialise(self, message):
        text = compact(self.sometimes(message, self.wrapped(message), share=0.2))
        data = text.encode()
        corrupted = (
            data[: len(data) // 2],
            data.replace(b"north", b"n\xffrth"),
            b" %b\n" % data,
        )
        return self.sometimes(data, *corrupted, share=0.06)

    def feed(self, entries):
        entries, offsets, rows = list(entries), {}, []
        self.random.shuffle(entries)
        for topic, key, value in entries:
            topic_partition = (
                topic,
                0 if topic == "hub.history" else self.random.randrange(3),
            )
            step = self.sometimes(1, 2, 64, 70_000, 2**32)
            offsets[topic_partition] = offsets.get(topic_partition, 40) + step
            rows.append(
                record(
                    offsets[topic_partition],
                    value,
                    key,
                    *topic_partition,
                    self.moment(),
                )
            )
        self.random.shuffle(rows)
        return pa.Table.from_pylist(rows, RECORD_SCHEMA)

    def broken(self, topic):
        return [(topic, '{"id":1}', value) for value in MALFORMED_VALUES]

    def shop_feed(self):
        topics = {f"hub.{path}": schema for path, schema in SHOP_TABLES.items()}
        entries = [
            e
            for topic, schema in topics.items()
            for e in self.changes(topic, schema, 70)
        ]
        for topic in EDGE_CASE_TOPICS:
            entries += self.changes(topic, SHOP_TABLES["shop.orders"], 6)
        return self.feed(entries + self.broken("hub.shop.orders"))

    def marker(self):
        status = self.choice(["BEGIN", "END", "END", "END", "end"])
        count = self.sometimes(self.random.randrange(4), None, "two", JsonNumber("1.0"))
        value = compact({"status": status, "id": self.txn_id(), "event_count": count})
        return "hub.transaction", None, value

    def definition(self):
        def generate_table_change():
            path = self.choice(list(SHOP_TABLES))
            columns = [
                self.sometimes(
                    {"name": name, "typeName": self.choice(COLUMN_TYPES)}, 3, {}
                )
                for name in _parse_column_types(SHOP_TABLES[path])
            ]
            table = self.sometimes({"columns": columns}, None)
            return self.sometimes({"id": path, "table": table}, 1)

        file, pos, _ = self.position()
        position = self.sometimes(
            {"file": file, "pos": pos}, None, {"file": file, "pos": "x"}
        )
        value = compact(
            {
                "position": position,
                "tableChanges": [generate_table_change() for _ in range(3)],
            }
        )
        return "hub.history", None, value

    def job(self, key):
        def generate_timestamp():
            offset = timedelta(minutes=30 * self.random.randrange(44))
            offset += timedelta(microseconds=self.choice([0, 1]))
            return self.sometimes(
                utc(2024, 12, 22, 16) + offset, None, utc(1969, 12, 31, 23, 59)
            )

        row = {
            name: self.sometimes("north", None, *TEXTS, "🧭", share=0.2)
            for name in JOB_FIELDS
        }
        state = self.choice(["running", "success", "failed", None])
        return {
            **row,
            "id": key,
            "state": state,
            **{name: generate_timestamp() for name in JOB_TIMES},
        }

    def archived(self):
        row = self.job(self.sometimes(self.random.randrange(40), None))
        partition = self.sometimes(
            partition_values(row["start_date"]), partition_values(utc(2024, 12, 23, 11))
        )
        noisy_partition = (
            self.sometimes(part, None, "", "5", "a/b=c", share=0.02)
            for part in partition
        )
        return [{**row, **dict(zip(DIR_COLUMNS, noisy_partition))}] * self.choice(
            [1, 1, 2]
        )

    def event(self, log_pos):
        path = self.sometimes(
            self.choice(list(SHOP_TABLES)), "shop.unknown", "Shop.orders"
        )
        database, table = self.sometimes(path.split("."), (None, None), ("shop", None))

        def generate_row():
            names = [*_parse_column_types(SHOP_TABLES.get(path, "id")), "orderId", None]
            texts = ["1", "2", None, *TEXTS[:7]]
            entries = [
                {"field_name": name, "field_text": self.choice(texts)} for name in names
            ]
            return self.sometimes([*entries, None], None, [], entries[1:])

        return {
            "log_pos": log_pos,
            "txn_no": log_pos // 9,
            "commit_time": self.moment() + timedelta(microseconds=999),
            "db_name": database,
            "tbl_name": table,
            "event_kind": self.choice(
                ["insert", "update", "delete", "other", "DELETE"]
            ),
            "old_row": generate_row(),
            "new_row": generate_row(),
            "sql_text": self.choice(STATEMENTS),
        }


def _specs():
    for path, schema in SHOP_TABLES.items():
        column_types = _parse_column_types(schema)
        names = list(column_types)
        keys = {"shop.orderdetails": names[:2], "audit.logins": []}.get(path, names[:1])
        entries = [
            (name, data_type, PARENT_TABLES.get(name))
            for name, data_type in column_types.items()
        ]
        entries += [
            (names[0], "text", None),
            (None, "int", None),
            ("never", None, None),
        ]
        fields = [
            dict(zip(("field_name", "field_type", "refers_to"), e)) for e in entries
        ]
        yield path, [*keys, None, *keys], TIME_COLUMNS.get(path), [*fields, None]
    yield "shop.a.b", [], "missing", []
    yield "shop.silent", ["id"], None, [{"field_name": "id", "field_type": "int"}]


def write_adversarial_tables(data_dir, seed=1):
    """Write adversarial versions of all input tables for the built-in jobs to a directory."""
    generator = _DataGenerator(seed)
    types = {"id": pa.int64(), **dict.fromkeys(JOB_TIMES, TIMESTAMP_TYPE)}
    job_schema = pa.schema({name: types.get(name, pa.string()) for name in JOB_FIELDS})
    archive_schema = pa.schema(
        [*job_schema, *((name, pa.string()) for name in DIR_COLUMNS)]
    )
    old_rows = [generator.job(key) for key in (-(2**63), -1, 2**31, *range(20))]
    new_rows = [
        generator.sometimes(row, generator.job(row["id"]), share=0.4)
        for row in old_rows[2:-3]
    ]
    events = [generator.event(7 * n) for n in range(120)]
    shared_columns = {
        "number": [1.0, 0.1 + 0.2, 1e-7, float("nan"), float("-inf"), None],
        "words": [*TEXTS[:5], None],
        "moment": pa.array(
            [0, -1, 1_741_487_400_000_001, 5, None, 5], pa.timestamp("us")
        ),
    }
    spec_columns = ("table_path", "key_columns", "time_column", "field_specs")
    tables = {
        "job_feed": generator.feed(
            [
                *generator.changes("src.ops.job", JOB_TABLE, 260),
                *generator.broken("src.ops.job"),
            ]
        ),
        "shop_feed": generator.shop_feed(),
        "txn_feed": generator.feed(
            [generator.marker() for _ in range(400)]
            + generator.broken("hub.transaction")
        ),
        "ddl_feed": generator.feed(
            [generator.definition() for _ in range(14)]
            + generator.broken("hub.history")
        ),
        "row_events": pa.Table.from_pylist(events + events[::5]),
        "job_dump_old": pa.Table.from_pylist(old_rows, job_schema),
        "job_dump_new": pa.Table.from_pylist(
            new_rows + [generator.job(2**63 - 1), generator.job(99)], job_schema
        ),
        "job_archive": pa.Table.from_pylist(
            [{}, *(row for _ in range(120) for row in generator.archived())],
            archive_schema,
        ),
        "table_specs": pa.Table.from_pylist(
            [dict(zip(spec_columns, row)) for row in _specs()]
        ),
        "customer": pa.table({"c_custkey": range(6), **shared_columns}),
        "orders": pa.table({"o_orderkey": range(6), **shared_columns}),
        "lineitem": pa.concat_tables(
            [pa.table({"l_orderkey": [1] * 6, **shared_columns})] * 2
        ),
        "nation": pa.table(
            {"n_nationkey": pa.array(range(6), pa.int32()), **shared_columns}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, f"{data_dir}/{name}.parquet")
