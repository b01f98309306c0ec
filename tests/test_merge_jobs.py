"""Tests for stateful streaming jobs under restarts, crashes between commits and out-of-order data."""

import re
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from rowtide.catalog import CUSTOMERS, JOB
from rowtide.operators.changes import decode_typed_changes
from rowtide.storage.batches import BatchTable
from rowtide.storage.locations import Location
from rowtide.storage.replica import Replica
from rowtide.streaming.evolving import ServerReplicas, union_with_schema_history
from rowtide.streaming.monitors import ChangeRates, FailureWindows, HeartbeatSessions
from rowtide.streaming.sales import OrderPayments, OrderTotals
from rowtide.streaming.tables import (
    GrowingLanding,
    LiveHistory,
    LiveReplica,
    OnceOnlyLanding,
)
from rowtide.streaming.transactions import (
    TransactionGate,
    union_with_transaction_markers,
)
from tests.brute_force import decoding, jobs, shop
from tests.helpers import (
    START,
    assert_same_rows,
    list_data_files,
    write_stream_input,
    collect_dicts,
    envelope,
    record,
    create_records_df,
    collect_rows,
)

MARKERS = "hub.transaction"
HISTORY = "hub.history"

# Each case is (job class, extra constructor arguments, topic regex, brute-force reference).
CASES = [
    (LiveReplica, [JOB], "src.", jobs.stream_upsert_jobs),
    (OnceOnlyLanding, [JOB], "src.", decoding.stream_drop_redeliveries),
    (FailureWindows, [], "src.", jobs.stream_failure_windows),
    (HeartbeatSessions, [], "src.", jobs.stream_heartbeat_sessions),
    (ChangeRates, [], "(?!src.)", shop.stream_change_rates),
    (LiveHistory, [CUSTOMERS], "hub.shop.customers", shop.stream_customer_history),
    (OrderTotals, [], "hub.shop.", shop.stream_order_totals),
    (OrderPayments, [], "hub.shop.", shop.stream_orders_with_payments),
    (TransactionGate, [], "(?!src.)", shop.stream_complete_transactions),
]


def stream_for(job, inbox):
    records = inbox.stream(job.spark)
    if isinstance(job, TransactionGate):
        is_marker = col("topic") == MARKERS
        return union_with_transaction_markers(
            records.filter(~is_marker), records.filter(is_marker)
        )
    if isinstance(job, ServerReplicas):
        is_schema_change = col("topic") == HISTORY
        return union_with_schema_history(
            records.filter(~is_schema_change), records.filter(is_schema_change)
        )
    return records


@pytest.mark.parametrize(
    "kind, arguments, topics, expected", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_recovers_from_crash_after_any_commit(
    spark, hostile, inbox, target, monkeypatch, kind, arguments, topics, expected
):
    all_records = [
        row for feed in ("job", "shop", "txn") for row in hostile.rows(f"{feed}_feed")
    ]
    records = [row for row in all_records if re.match(topics, row["topic"])]

    def run_job():
        job = kind(spark, target, *arguments)
        job.run(stream_for(job, inbox))
        return job

    write_stream_input(inbox.path, records[::2])
    run_job()
    write_stream_input(inbox.path, records[1::2])
    original_touch = Location.touch

    def commit_and_crash(marker):
        original_touch(marker)
        raise OSError("lost")

    monkeypatch.setattr(Location, "touch", commit_and_crash)
    for crash_count in count():
        try:
            job = run_job()
            break
        except StreamingQueryException as error:
            assert "lost" in str(error) and crash_count < 5
    assert crash_count > 0
    assert_same_rows(job.read(), expected(hostile))


def test_job_does_not_modify_session_config(spark, inbox, target):
    original_conf = spark.conf.getAll
    for n, job_class in enumerate((ChangeRates, HeartbeatSessions)):
        job_target = replace(
            target, root=f"{target.root}{n}", checkpoint=f"{target.checkpoint}{n}"
        )
        job_class(spark, job_target).run(inbox.stream(spark))
    assert spark.conf.getAll == original_conf


class BatchDriver:
    """Runs a job one input batch at a time, restarting it for each batch."""

    def __init__(self, job, inbox):
        self.job = job
        self.inbox = inbox
        self.offsets = count()

    def play(self, *messages):
        batch = [
            record(next(self.offsets), value, "key", topic) for topic, value in messages
        ]
        write_stream_input(self.inbox.path, batch)
        self.job.run(stream_for(self.job, self.inbox))
        return self.job.read()


def make_job_change(op, pos, **fields):
    return "src.ops.job", envelope(op, pos, {"id": 1, **fields})


def test_late_change_does_not_overwrite_newer_row_or_undo_delete(spark, inbox, target):
    driver = BatchDriver(LiveReplica(spark, target, JOB.narrowed("state")), inbox)
    driver.play(make_job_change("u", 5, state="new"))
    assert collect_rows(driver.play(make_job_change("u", 4, state="old"))) == [
        (1, "new", "log.1", 5, 0)
    ]
    driver.play(make_job_change("d", 7))
    assert collect_rows(driver.play(make_job_change("u", 6, state="late"))) == []


def test_replica_merge_is_idempotent(spark, hostile, tmp_path):
    replica = Replica(spark, str(tmp_path), JOB)
    batches = [
        create_records_df(spark, hostile.rows("job_feed")[start::2]) for start in (0, 1)
    ]
    for batch_df in (*batches, batches[0]):
        replica.merge(decode_typed_changes(batch_df, JOB))
    expected = [row[:10] for row in jobs.job_current_state(hostile)]
    assert_same_rows(replica.read().select(*JOB.columns), expected)


def test_late_heartbeat_merges_two_sessions(spark, inbox, target):
    def make_heartbeat(seconds, **fields):
        timestamp = START + timedelta(seconds=seconds)
        return make_job_change(
            "u", seconds, latest_heartbeat=timestamp.isoformat(), **fields
        )

    driver = BatchDriver(HeartbeatSessions(spark, target), inbox)
    assert driver.play(make_heartbeat(0), make_heartbeat(600)).count() == 2
    merged_df = driver.play(
        make_heartbeat(300), make_heartbeat(600, end_date=START.isoformat())
    )
    assert collect_rows(merged_df) == [
        (1, START, START + timedelta(seconds=600), 3, True)
    ]


def test_adds_columns_without_rewriting_existing_files(spark, inbox, target):
    driver = BatchDriver(GrowingLanding(spark, target), inbox)
    driver.play(("src.ops.job", envelope("c", 0, {})))
    driver.play(make_job_change("c", 1, Gone="x", gone="second"))
    old_files = list_data_files(target.root)
    table = driver.play(make_job_change("u", 2, note="é", _zone="mine"))
    assert list_data_files(target.root).items() >= old_files.items()
    assert table.columns == ["gone", "id", "_zone", "note"]
    assert_same_rows(
        table, [(None,) * 4, ("x", "1", None, None), (None, "1", "mine", "é")]
    )


def test_schema_evolution_handles_reserved_names_and_column_overflow(
    spark, inbox, target
):
    job = GrowingLanding(spark, target, max_columns=20)
    driver = BatchDriver(job, inbox)
    reserved_fields = {
        "_rowtide_batch": "a",
        "_rowtide_deleted": "b",
        "_rowtide_overflow": "c",
    }
    wide_row = {f"m{n}": str(n) for n in range(10_001)}
    driver.play(make_job_change("c", 1, **reserved_fields))
    assert len(driver.play(make_job_change("c", 2, **wide_row)).columns) == 21
    expected = [*reserved_fields.items(), *wide_row.items(), ("id", "1"), ("id", "1")]
    assert_same_rows(job.members().dropna(), expected)


def test_replicas_handle_late_schemas_type_changes_and_table_drops(
    spark, inbox, target
):
    job = ServerReplicas(spark, target)
    offsets = count()

    def process_record(topic, value):
        write_stream_input(inbox.path, [record(next(offsets), value, "key", topic)])
        job.run(stream_for(job, inbox))
        return [collect_rows(df[spec.columns]) for spec, df in job.replicas().values()]

    def apply_schema_change(pos, **column_types):
        columns = [
            {"name": name, "typeName": type_name}
            for name, type_name in column_types.items()
        ]
        table_change = {
            "id": "shop.t",
            "table": {"columns": columns} if column_types else None,
        }
        return process_record(
            HISTORY,
            {"position": {"file": "log.1", "pos": pos}, "tableChanges": [table_change]},
        )

    assert process_record("hub.shop.t", envelope("c", 5, {"a": 7, "b": "x"})) == []
    assert apply_schema_change(1, a="INT") == [[(7,)]]
    assert process_record("hub.shop.t", envelope("u", 6, {"a": 8, "b": "y"})) == [
        [(8,)]
    ]
    assert apply_schema_change(9, b="TEXT", a="TEXT") == [[("y", "8")]]
    assert apply_schema_change(8) == [[]]
    assert apply_schema_change(10) == []


def make_shop_transactions(zones, pos):
    """Yield a transaction updating a customer, order and order line for each widely spaced ID."""
    for zone in zones:
        key, start_pos = zone << 20, 10 * (pos + zone)
        row = {
            "customerNumber": key,
            "orderId": key,
            "lineNo": 1,
            "country": f"land {pos}",
        }
        for index, table in enumerate(("customers", "orders", "orderdetails")):
            transaction = {"id": f"t:{key}", "total_order": start_pos + index}
            change = envelope("u", start_pos + index, row, transaction=transaction)
            yield record(start_pos + index, change, str(key), f"hub.shop.{table}")


@pytest.mark.parametrize("case", [5, 6, 8], ids=lambda case: CASES[case][0].__name__)
def test_files_read_by_small_batch_do_not_grow_with_table_size(
    spark, tmp_path, target, monkeypatch, case
):
    job_class, arguments, topic_pattern, _ = CASES[case]
    original_load, files_read = BatchTable._load, {}

    def run_batch(job, zones, batch_id):
        records = [
            r
            for r in make_shop_transactions(zones, 100 * batch_id)
            if re.match(topic_pattern, r["topic"])
        ]
        batch_df = create_records_df(spark, records).withColumn("is_marker", lit(False))
        job.apply_batch(job.prepare(batch_df), batch_id)

    def load_spy(table, paths):
        files_read[size].extend((df := original_load(table, paths)).inputFiles())
        return df

    for size in (2, 20):
        job, files_read[size] = (
            job_class(spark, replace(target, root=f"{tmp_path}/{size}"), *arguments),
            [],
        )
        run_batch(job, range(size), 0)
        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "_load", load_spy)
            run_batch(job, [1], 1)
    assert 0 < len(files_read[20]) <= len(files_read[2])


def test_order_totals_reflect_changes_to_each_source_table(spark, inbox, target):
    order = {"orderId": 1, "customerNumber": 7, "status": "new"}
    line = {"orderId": 1, "lineNo": 1, "quantity": 3, "unitPrice": "1.10"}
    customer = {"customerNumber": 7, "country": "north"}
    driver = BatchDriver(OrderTotals(spark, target), inbox)
    totals_df = driver.play(
        ("hub.shop.orderdetails", envelope("c", 2, line)),
        ("hub.shop.orders", envelope("c", 1, order)),
        ("hub.shop.customers", envelope("c", 0, customer)),
    )
    assert collect_rows(totals_df) == [(1, "new", 7, "north", 1, Decimal("3.30"))]
    totals_df = driver.play(("hub.shop.customers", envelope("d", 3, customer)))
    assert collect_rows(totals_df) == [(1, "new", 7, None, 1, Decimal("3.30"))]
    assert collect_rows(driver.play(("hub.shop.orders", envelope("d", 4, order)))) == []


def test_transaction_is_released_atomically_and_exactly_once(spark, inbox, target):
    def make_change(total_order, table):
        transaction = {"id": "t:1", "total_order": total_order}
        return f"hub.shop.{table}", envelope(
            "c", total_order, {}, transaction=transaction
        )

    txn_buffer = TransactionGate(spark, target)
    driver = BatchDriver(txn_buffer, inbox)
    end_marker = (MARKERS, {"status": "END", "id": "t:1", "event_count": 2})
    status_df = driver.play(
        make_change(2, "orders"), make_change(2, "orders"), end_marker
    )
    assert collect_rows(status_df) == [("t:1", "incomplete", 2, 1, 1)]
    assert (txn_buffer.released.read().count(), txn_buffer.held().count()) == (0, 1)

    driver.play(make_change(1, "payments"))
    status_df = driver.play(make_change(1, "payments"), end_marker)
    assert collect_rows(status_df) == [("t:1", "complete", 2, 2, 2)]
    released_rows = collect_dicts(txn_buffer.released.read())
    assert Counter(row["txn_order"] for row in released_rows) == {1: 1, 2: 1}
    assert all(row["record_value"] for row in released_rows)
    assert (txn_buffer.released.batch(1).count(), txn_buffer.held().count()) == (2, 0)
