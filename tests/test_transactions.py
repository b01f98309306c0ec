"""Tests for shuffles and stored state when releasing complete transactions."""

from rowtide.streaming.transactions import TransactionGate
from tests.helpers import (
    envelope,
    get_executed_plan,
    record,
    create_records_df,
    collect_rows,
)
from tests.test_merge_jobs import MARKERS, BatchDriver


def change(number, order=1):
    transaction = {"id": f"t:{number}", "total_order": order}
    return "hub.shop.orders", envelope("c", number, {}, transaction=transaction)


def end(number, count=1):
    return MARKERS, {"status": "END", "id": f"t:{number}", "event_count": count}


def test_released_records_are_not_shuffled_or_rebuffered(
    spark, inbox, target, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    txn_buffer = TransactionGate(session, target)
    original_append = txn_buffer.released.append
    plans = []

    def append_spy(df, batch_id):
        plans.append(get_executed_plan(df))
        original_append(df, batch_id)

    monkeypatch.setattr(txn_buffer.released, "append", append_spy)
    driver = BatchDriver(txn_buffer, inbox)
    driver.play(*map(change, range(2000)), *map(end, range(1, 2000)))
    assert "Exchange hashpartitioning" not in plans[0]
    assert (txn_buffer.released.read().count(), txn_buffer.held().count()) == (1999, 1)

    driver.play(end(0), change(0), change(5))
    assert (txn_buffer.released.read().count(), txn_buffer.held().count()) == (2000, 0)
    stored_df = spark.read.parquet(
        txn_buffer.table_path("held"), recursiveFileLookup=True
    )
    assert stored_df.filter("record_value IS NOT NULL").count() == 1


def test_uncounted_change_with_null_order_and_topic_is_released_once(spark, target):
    txn_buffer = TransactionGate(spark, target)
    records = [
        record(0, change(1, None)[1], topic=None),
        record(1, end(1, 0)[1], topic=MARKERS),
    ]
    batch_df = create_records_df(spark, records).selectExpr(
        "*", "topic IS NOT NULL AS is_marker"
    )
    for batch_id in range(2):
        txn_buffer.apply_batch(txn_buffer.prepare(batch_df), batch_id)
    assert collect_rows(txn_buffer.read()) == [("t:1", "complete", 0, 0, 0)]
    assert txn_buffer.released.read().count() == 1
