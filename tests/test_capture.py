"""Tests for publishing and routing snapshots, dump diffs and log events."""

import json
import math
import re
from contextlib import suppress
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from rowtide.catalog import JOB, LANDED_JOB
from rowtide.operators import routing
from rowtide.operators.capture import LogPosition, WireFormat, diff_dumps
from rowtide.operators.changes import decode_typed_changes
from rowtide.operators.replicas import get_current_rows
from rowtide.operators.undo import undo_period
from rowtide.plans import capture, inputs
from rowtide.plans.routing import rekey_by_customer
from rowtide.publishing import CapturedTable, Publisher, capture_and_land
from rowtide.sources.database import FileTable
from rowtide.sources.records import RecordFolder
from rowtide.specs import Field
from rowtide.storage.batches import BatchTable
from rowtide.storage.writes import WriteLog
from rowtide.streaming.capture import LogCapture, SnapshotThenStream
from tests.brute_force import decoding, jobs
from tests.brute_force.feeds import (
    JOB_FIELDS,
    Record,
    compact,
    first_by_name,
    group_by,
    to_epoch_millis,
)
from tests.helpers import (
    START,
    assert_same_rows,
    write_stream_input,
    collect_dicts,
    envelope,
    get_executed_plan,
    record,
    create_records_df,
    collect_rows,
)


def read_published_records(spark, feed):
    records = [Record(row) for row in collect_dicts(feed.replay(spark))]
    return sorted(records, key=lambda r: (r.topic, r.place))


def key_of(published_record):
    return published_record.key_text


def job_dumps(tables):
    return {
        inputs.OLD_DUMP_TIME: FileTable(
            f"{tables.folder}/job_dump_old.parquet", "id", 3
        ),
        inputs.NEW_DUMP_TIME: FileTable(f"{tables.folder}/job_dump_new.parquet"),
    }


def expected_events(tables):
    specs = tables.specs()
    ops = {"insert": "c", "update": "u", "delete": "d"}
    for pos, event in {
        event["log_pos"]: event for event in tables.rows("row_events")
    }.items():
        table_name, op = f"{event['db_name']}.{event['tbl_name']}", ops.get(
            event["event_kind"]
        )
        if event["db_name"] == "shop" and table_name in specs and op:
            before, after = (
                (
                    None
                    if row is None
                    else {n: e["field_text"] for n, e in first_by_name(row).items()}
                )
                for row in (event["old_row"], event["new_row"])
            )
            row = (before if op == "d" else after) or {}
            key = compact({name: row.get(name) for name in specs[table_name]["keys"]})
            topic_and_key = (
                f"edge.{table_name}",
                key if specs[table_name]["keys"] else None,
            )
            field_counts = [
                None if image is None else len(image) for image in (before, after)
            ]
            source = dict(
                db="shop", table=event["tbl_name"], pos=pos, query=event["sql_text"]
            )
            ts_ms = to_epoch_millis(event["commit_time"])
            message = dict(
                before=before, after=after, source=source, op=op, ts_ms=ts_ms
            )
            message["transaction"] = {"id": event["txn_no"]}
            yield pos, False, *topic_and_key, op, ts_ms, *field_counts, compact(message)
            if op == "d":
                yield pos, True, *topic_and_key, *[None] * 5


def test_row_events_are_published_once_with_tombstones(spark, tables):
    rows = collect_rows(capture.publish_row_events(spark, tables.folder))
    actual = [(*row[:-1], row[-1] and compact(json.loads(row[-1]))) for row in rows]
    assert_same_rows(actual, expected_events(tables))


def publish_log(spark, data, feed, wire_format, **filters):
    events = inputs.table(spark, data.folder, "row_events")
    Publisher(spark, feed, wire_format).publish_log(
        events, inputs.specs(spark, data.folder), **filters
    )
    return read_published_records(spark, feed)


def test_publish_log_partitions_by_key_in_log_order(spark, hostile, inbox):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "7")
    records = publish_log(session, hostile, inbox, WireFormat("edge"))
    for (_, key), key_records in group_by(records, lambda r: (r.topic, r.key)).items():
        assert key is None or len({r.partition for r in key_records}) == 1
    for partition_records in group_by(
        records, lambda r: (r.topic, r.partition)
    ).values():
        assert [r.offset for r in partition_records] == list(
            range(len(partition_records))
        )
        positions = [r.position for r in partition_records if r.value is not None]
        assert positions == sorted(positions)
        expected_tombstones = [
            (r.offset + 1, r.key) for r in partition_records if r.op == "d"
        ]
        assert expected_tombstones == [
            (r.offset, r.key) for r in partition_records if r.value is None
        ]


def test_schema_wrapping_tombstones_and_table_filter_are_configurable(
    spark, hostile, inbox
):
    wire_format = WireFormat("edge", wrapped=True, tombstones=False)
    records = publish_log(
        spark, hostile, inbox, wire_format, tables=[r"shop\.order.", r"audit\..*"]
    )
    assert {r.topic for r in records} == {"edge.shop.orders", "edge.audit.logins"}
    assert {r.form for r in records} == {"wrapped"}
    assert "d" in {r.op for r in records}


def run_with_a_crash_after_each_publish(job, stream, monkeypatch):
    original_commit = WriteLog.commit

    def commit_and_crash(log, *args):
        original_commit(log, *args)
        raise OSError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(WriteLog, "commit", commit_and_crash)
        for _ in range(4):
            with suppress(OSError, StreamingQueryException):
                return job.run(stream)
    pytest.fail("the job never caught up")


def test_log_capture_publishes_exactly_once_across_batches_and_crashes(
    spark, hostile, inbox, target, tmp_path, monkeypatch
):
    events = inputs.table(spark, hostile.folder, "row_events")
    log_path = str(tmp_path / "log")
    events = events.filter("event_kind <> 'update'")
    publisher = Publisher(spark, inbox, WireFormat("edge"))
    job = LogCapture(publisher, target, inputs.specs(spark, hostile.folder), ["shop"])
    for batch_df in (events.filter("log_pos < 400"), events):
        batch_df.write.mode("append").parquet(log_path)
        stream = spark.readStream.schema(events.schema).parquet(log_path)
        run_with_a_crash_after_each_publish(job, stream, monkeypatch)
    records = read_published_records(spark, inbox)
    assert len(records) == sum(row[4] != "u" for row in expected_events(hostile))
    assert all(r.is_change for r in records if r.image is not None)
    for partition_records in group_by(
        records, lambda r: (r.topic, r.partition)
    ).values():
        assert [r.offset for r in partition_records] == list(
            range(len(partition_records))
        )


@pytest.mark.parametrize("file", ["binlog.000002", "mysql-bin.000002"])
def test_streaming_resumes_from_snapshot_position_for_any_log_file_name(
    spark, inbox, target, tmp_path, monkeypatch, file
):
    def make_change_record(op, pos, key, state):
        message = envelope(op, pos, {"id": key, "state": state})
        return record(pos, message | {"source": message["source"] | {"file": file}})

    spec = JOB.narrowed("state")
    feed = RecordFolder(str(tmp_path / "feed"))
    pq.write_table(
        pa.table({"id": [1, 2, 3], "state": ["dumped"] * 3}), tmp_path / "dump"
    )
    source = FileTable(str(tmp_path / "dump"))
    position = LogPosition(file, 10)
    job = SnapshotThenStream(
        Publisher(spark, feed, WireFormat("src")), target, spec, source, position, START
    )
    write_stream_input(
        inbox.path,
        [
            make_change_record("u", 9, 1, "older"),
            make_change_record("u", 12, 2, "newer"),
        ],
    )
    write_stream_input(
        inbox.path,
        [
            make_change_record("u", 12, 2, "newer"),
            make_change_record("d", 11, 3, "dumped"),
        ],
    )
    run_with_a_crash_after_each_publish(job, inbox.stream(spark), monkeypatch)
    ops = {
        key: [r.op for r in key_records]
        for key, key_records in group_by(
            read_published_records(spark, feed), key_of
        ).items()
    }
    assert ops == {
        '{"id":1}': ["r"],
        '{"id":2}': ["r", "u"],
        '{"id":3}': ["r", "d", None],
    }
    rebuilt = get_current_rows(decode_typed_changes(feed.replay(spark), spec), spec)
    assert_same_rows(rebuilt.select("id", "state"), [(1, "dumped"), (2, "newer")])


def test_publish_writes_records_once_without_scanning_existing_records(
    spark, sample, inbox, monkeypatch
):
    tables = {
        "a.b": CapturedTable(
            FileTable(f"{sample.folder}/nation.parquet"), ["n_nationkey"]
        )
    }
    publisher = Publisher(spark, inbox, WireFormat("s"))
    publisher.snapshot(tables, START)
    original_write = DataFrameWriter.parquet
    plans = []

    def spy_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    publisher.snapshot(tables, START)
    assert ["n_name" in plan for plan in plans] == [False, True]
    assert not any(
        re.search(r"FileScan parquet \[[^\]]*record_offset", plan) for plan in plans
    )
    assert len({r.place for r in read_published_records(spark, inbox)}) == 2 * len(
        sample.rows("nation")
    )


def test_undo_publishes_ready_rows_and_quarantines_conflicts(spark, inbox, tmp_path):
    changes = [
        ("a", envelope("u", 1, {"n": 2}, before={"n": 1})),
        ("b", envelope("c", 2, {"n": 3})),
        ("c", envelope("d", 3, {"n": 4})),
        ("c", envelope("c", 90, {"n": 5})),
    ]
    records = create_records_df(
        spark,
        [record(offset, change, key) for offset, (key, change) in enumerate(changes)],
    )
    undo_period(
        records, START, START + timedelta(minutes=1), inbox, str(tmp_path / "held")
    )
    assert_same_rows(
        [
            (r.key_text, r.op, compact(r.before), compact(r.after))
            for r in read_published_records(spark, inbox)
        ],
        [
            ("a", "u", '{"n":2}', '{"n":1}'),
            ("b", "d", '{"n":3}', "null"),
            ("b", None, "null", "null"),
        ],
    )
    quarantined_df = BatchTable(spark, str(tmp_path / "held")).read()
    assert collect_rows(quarantined_df.select("key_text", "status")) == [
        ("c", "conflict")
    ]


def test_job_snapshot_round_trips(spark, tables):
    rows = collect_rows(capture.snapshot_job_table(spark, tables.folder))
    expected = [
        (*row, "src.ops.job", f'{{"id":{key}}}', "r", 1735615800000)
        for key, row in jobs.dump(tables, "old").items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    for row in rows:
        message = json.loads(row[-1])
        assert tuple(message["after"]) == JOB_FIELDS
        assert message["after"]["start_date"] == (
            row[4] and f"{row[4]:%Y-%m-%dT%H:%M:%S.%fZ}"
        )
        assert message["source"] == {"db": "ops", "table": "job", "snapshot": True}
        assert message["before"] is None and message["transaction"] is None


def to_wire_value(value):
    if isinstance(value, datetime):
        return (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    return (
        json.dumps(value)
        if isinstance(value, float) and not math.isfinite(value)
        else value
    )


def test_database_snapshot_round_trips(spark, tables):
    expected = []
    for name in ("customer", "orders", "lineitem", "nation"):
        for row in tables.rows(name):
            first_column = next(iter(row))
            values = list(row.values())
            key = (
                None
                if name == "lineitem"
                else compact({first_column: row[first_column]})
            )
            after = json.dumps(
                {column: to_wire_value(value) for column, value in row.items()}
            )
            row_summary = (values[0], len(values), values.count(None))
            expected.append((f"src.trade.{name}", key, "r", *row_summary, after))
    rows = collect_rows(capture.snapshot_database(spark, tables.folder))
    actual = [(*row[:-1], json.dumps(json.loads(row[-1])["after"])) for row in rows]
    assert_same_rows(actual, expected)


def test_serializes_decimals_as_strings_and_dates_in_configured_format(
    spark, inbox, tmp_path
):
    row = {"amount": [Decimal("0.00000001")], "due": [date(2024, 1, 1)]}
    spark.createDataFrame(pa.table(row)).write.parquet(str(tmp_path / "dump"))
    for epoch_times in (False, True):
        publisher = Publisher(spark, inbox, WireFormat("s", epoch_times=epoch_times))
        publisher.snapshot(
            {"a.b": CapturedTable(FileTable(str(tmp_path / "dump")))}, START
        )
    images = [
        json.loads(r.value)["after"] for r in read_published_records(spark, inbox)
    ]
    assert images == [
        {"amount": "0.00000001", "due": due} for due in ("2024-01-01", 19723)
    ]


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_diff_dumps_rejects_null_or_duplicate_keys(spark, keys):
    valid_df, invalid_df = (
        spark.createDataFrame(pa.table({"id": ids})) for ids in ([1, 2], keys)
    )
    with pytest.raises(ValueError, match="new dump has a null or repeated key"):
        diff_dumps(valid_df, invalid_df, ["id"])


def test_capture_resumes_and_feed_rebuilds_new_dump(spark, hostile, inbox, target):
    publisher = Publisher(spark, inbox, WireFormat("src", wrapped=True))
    dumps = job_dumps(hostile)
    for available_dumps in (dict(list(dumps.items())[:1]), dumps, dumps):
        table = capture_and_land(publisher, LANDED_JOB, available_dumps, target)
    assert_same_rows(table.read(), jobs.capture_and_land_jobs(hostile))

    rebuilt = get_current_rows(
        decode_typed_changes(inbox.replay(spark), JOB), JOB
    ).select(*JOB.columns)
    assert_same_rows(rebuilt, jobs.dump(hostile, "new").values())
    for partition_records in group_by(
        read_published_records(spark, inbox), lambda r: r.partition
    ).values():
        assert [r.offset for r in partition_records] == list(
            range(len(partition_records))
        )


def test_rekey_routes_each_customer_to_one_partition(spark, tables):
    rows = collect_rows(rekey_by_customer(spark, tables.folder))
    assert_same_rows([row[:-1] for row in rows], decoding.rekeyed_records(tables))
    assert {row[-1] for row in rows} <= set(range(16))
    key_partition_pairs = {row[-2:] for row in rows if row[-2] is not None}
    assert len(key_partition_pairs) == len(dict(key_partition_pairs))


def test_composite_key_is_null_when_a_field_is_missing(spark):
    rows = [{"a": "07", "b": "x"}, {"a": 7}]
    records = create_records_df(
        spark,
        [record(offset, envelope("d", offset, row)) for offset, row in enumerate(rows)],
    )
    rekeyed = routing.rekey(records, [Field("b"), Field("a", "int")], "new", 4)
    assert collect_rows(rekeyed.select("new_key")) == [('{"b":"x","a":7}',), (None,)]


def test_rekey_preserves_values_and_uses_all_partitions(spark, large_sample, inbox):
    topic = "hub.shop.customers"
    records = inputs.feed(spark, large_sample.folder, "shop_feed").replay(
        spark, [topic]
    )
    rekeyed = routing.rekey(records, [Field("customerNumber", "bigint")], "new", 16)
    inbox.publish(routing.build_rekeyed_messages(rekeyed))
    published = read_published_records(spark, inbox)
    originals = large_sample.changes("shop_feed", topic=topic)
    assert sorted(r.value for r in published) == sorted(c.value for c in originals)
    assert {r.partition for r in published if r.key} == set(range(16))
