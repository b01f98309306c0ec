"""Tests that log publishing avoids redundant serialisation and scans of record values."""

from rowtide.operators.capture import WireFormat
from rowtide.operators.published import number_log_records
from rowtide.sources.records import RecordFolder
from tests.helpers import (
    assert_same_rows,
    write_stream_input,
    envelope,
    get_executed_plan,
    record,
)
from tests.test_capture import publish_log


def test_values_are_serialised_after_events_are_sorted(
    spark, hostile, inbox, monkeypatch
):
    original_commit, plans = RecordFolder._commit, []

    def commit_spy(feed, log, number, records, token=None):
        plans.append(get_executed_plan(records))
        original_commit(feed, log, number, records, token)

    monkeypatch.setattr(RecordFolder, "_commit", commit_spy)
    assert publish_log(spark, hostile, inbox, WireFormat("edge", wrapped=True))
    after_shuffle, before_shuffle = plans[0].split("Exchange rangepartitioning", 1)
    assert '"payload"' in after_shuffle and '"payload"' not in before_shuffle
    assert "Exchange hashpartitioning" not in plans[0]


def test_numbers_records_and_assigns_tombstone_positions_in_one_scan(spark, inbox):
    entries = [
        (0, envelope("d", 5, {}), "a"),
        (1, None, "a"),
        (2, envelope("c", 5, {}), "b"),
        (16383, envelope("d", 6, {}), None),
        (16384, None, None),
        (16385, envelope("d", 7, {}), "b"),
        (16387, None, "b"),
    ]
    write_stream_input(inbox.path, [record(*entry) for entry in entries])
    numbered_df = number_log_records(inbox.replay(spark))
    assert get_executed_plan(numbered_df).count("FileScan") == 1
    assert_same_rows(
        numbered_df.select("log_pos", "step_no", "key_seq"),
        [
            (5, 1, 1),
            (5, 2, 2),
            (5, 3, 1),
            (6, 1, None),
            (6, 2, None),
            (7, 1, 2),
            (None, 1, 3),
        ],
    )
