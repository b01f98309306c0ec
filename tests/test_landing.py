"""Tests for landing jobs across restarts, crashes and late-arriving records."""

import time
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from rowtide.catalog import JOB, JOB_TOPIC, LANDED_JOB
from rowtide.operators.changes import DELIVERY_COLUMNS
from rowtide.plans import inputs
from rowtide.storage.locations import Location
from rowtide.storage.writes import WriteLog
from rowtide.streaming.landing import (
    DeclaredLanding,
    TopicLanding,
    ValidatedLanding,
    ValidatedTables,
)
from rowtide.streaming.runner import StreamTarget
from tests.brute_force import recovery
from tests.brute_force.decoding import landed_row, quarantine_reason
from tests.brute_force.feeds import partition_values, job_row
from tests.helpers import (
    assert_same_rows,
    list_data_files,
    write_stream_input,
    envelope,
    record,
    collect_rows,
)


def make_insert_record(offset, start_date):
    return record(
        offset, envelope("c", offset, {"id": offset, "start_date": start_date})
    )


def land(spark, inbox, target, **options):
    job = TopicLanding(spark, target, JOB_TOPIC, LANDED_JOB, **options)
    job.run(inbox.stream(spark))
    return job.table


@pytest.mark.parametrize(
    "options", [{}, {"file_format": "csv"}, {"file_sink": True}], ids=str
)
def test_restarts_do_not_lose_or_duplicate_rows(spark, hostile, inbox, target, options):
    records = hostile.rows("job_feed")
    for batch in (records[:100], records[100:]):
        write_stream_input(inbox.path, batch)
        land(spark, inbox, target, **options)
    files = list_data_files(target.root)
    table = land(spark, inbox, target, **options)
    assert list_data_files(target.root) == files
    assert_same_rows(table.read(), map(landed_row, hostile.records("job_feed")))


def test_partitions_by_event_hour_including_late_rows(spark, inbox, target):
    write_stream_input(
        inbox.path,
        [make_insert_record(1, "2025-01-04T07:10:00Z"), make_insert_record(2, None)],
    )
    write_stream_input(
        inbox.path, [make_insert_record(3, "2020-02-03T04:59:59.999999Z")]
    )
    land(spark, inbox, target)
    null = "__HIVE_DEFAULT_PARTITION__"
    assert {str(Path(file).parent) for file in list_data_files(target.root)} == {
        "src.ops.job/year=2025/month=01/day=04/hour=07",
        "src.ops.job/year=2020/month=02/day=03/hour=04",
        f"src.ops.job/year={null}/month={null}/day={null}/hour={null}",
    }


def lost(*arguments, **options):
    raise OSError("lost")


def test_failed_batch_is_not_visible_and_is_retried_on_restart(
    spark, inbox, target, monkeypatch
):
    write_stream_input(inbox.path, [make_insert_record(1, None)])
    table = land(spark, inbox, target, keep=["record_offset"])
    write_stream_input(
        inbox.path, [make_insert_record(2, None), make_insert_record(3, None)]
    )
    failing_column = expr(
        "IF(record_offset = 3, raise_error('lost'), record_offset) AS record_offset"
    )
    with pytest.raises(StreamingQueryException):
        land(spark, inbox, target, keep=[failing_column])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(WriteLog, "commit", lost)
        land(spark, inbox, target, keep=["record_offset"])
    assert len(list_data_files(target.root)) == 2
    assert collect_rows(table.read().select("id")) == [(1,)]
    land(spark, inbox, target, keep=["record_offset"])
    for df in (table.read(), spark.read.parquet(table.location.path)):
        assert_same_rows(df.select("id"), [(1,), (2,), (3,)])


def test_batch_replay_is_idempotent(spark, inbox, target):
    write_stream_input(inbox.path, [make_insert_record(1, None)])
    land(spark, inbox, target)
    for file in Path(target.checkpoint, "commits").iterdir():
        file.unlink()
    assert land(spark, inbox, target).read().count() == 1


def test_lands_and_restarts_on_file_system_defined_only_in_storage_config(
    spark, inbox, tmp_path
):
    (tmp_path / "store").mkdir()
    storage = {"fs.viewfs.mounttable.lake.link./mount": (tmp_path / "store").as_uri()}
    root = "viewfs://lake/mount"
    target = StreamTarget(
        f"{root}/data", f"{root}/checkpoint", drain=True, storage=storage
    )
    for key in (1, 2):
        write_stream_input(
            inbox.path, [make_insert_record(key, "2025-01-04T07:10:00Z")]
        )
        table = land(spark.newSession(), inbox, target)
    assert all(file.startswith(root) for file in table.read().inputFiles())
    assert_same_rows(table.read().select("id", "hour"), [(1, "07"), (2, "07")])


@pytest.mark.parametrize("file_sink", [False, True])
def test_rejects_empty_checkpoint_when_output_has_rows(spark, inbox, target, file_sink):
    write_stream_input(inbox.path, [make_insert_record(1, None)])
    land(spark, inbox, target, file_sink=file_sink)
    with pytest.raises(ValueError, match="already holds landed rows"):
        land(spark, inbox, replace(target, checkpoint=f"{target.checkpoint}-new"))


def test_rejects_checkpoint_inside_data_path_or_from_another_output(
    spark, inbox, target
):
    with pytest.raises(ValueError, match="outside the data"):
        land(
            spark,
            inbox,
            replace(target, checkpoint=f"{target.root}/{JOB_TOPIC}/checkpoint"),
        )
    write_stream_input(inbox.path, [make_insert_record(1, None)])
    land(spark, inbox, target)
    with pytest.raises(ValueError, match="belongs to another"):
        land(spark, inbox, replace(target, root=f"{target.root}-new"))


@pytest.mark.parametrize("interval", [None, "200 milliseconds"])
def test_running_job_picks_up_new_records(spark, inbox, target, interval):
    long_running_target = replace(target, drain=False, interval=interval)
    job = TopicLanding(spark, long_running_target, JOB_TOPIC, LANDED_JOB)
    query = job.start(inbox.stream(spark))
    try:
        write_stream_input(inbox.path, [make_insert_record(1, None)])
        deadline = time.monotonic() + 60
        while job.table.read().isEmpty() and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.table.read().select("id")) == [(1,)]


def test_csv_has_no_header_and_defaults_to_five_second_trigger(spark, inbox, target):
    assert (
        TopicLanding(spark, target, JOB_TOPIC, LANDED_JOB, "csv").target.interval
        == "5 seconds"
    )
    write_stream_input(
        inbox.path, [make_insert_record(1, "2025-01-04T07:10:00.000001Z")]
    )
    land(spark, inbox, target, file_format="csv")
    [file] = Path(target.root).rglob("part-*.csv")
    assert file.read_text() == "1,,,,2025-01-04T07:10:00.000001Z,,,,,\n"


def test_declared_tables_recover_from_crash_and_commit_without_moving_files(
    spark, hostile, inbox, target, monkeypatch
):
    write_stream_input(inbox.path, hostile.rows("shop_feed"))
    job = DeclaredLanding(spark, target, inputs.specs(spark, hostile.folder))
    monkeypatch.setattr(Location, "move_to", lost)
    original_commit = WriteLog.commit
    commit_counter = count()

    def fail_after_three_commits(log, *arguments):
        (original_commit if next(commit_counter) < 3 else lost)(log, *arguments)

    monkeypatch.setattr(WriteLog, "commit", fail_after_three_commits)
    with pytest.raises(StreamingQueryException):
        job.run(inbox.stream(spark))
    monkeypatch.undo()
    assert sum(not job.table(topic).read().isEmpty() for topic in job.topics()) == 3
    job.run(inbox.stream(spark))

    specs = hostile.specs()
    expected = [r.topic for r in hostile.records("shop_feed") if r.table_path in specs]
    counts = {topic: job.table(topic).read().count() for topic in job.topics()}
    assert counts == {topic: expected.count(topic) for topic in expected}
    orders = spark.read.parquet(f"{target.root}/hub.shop.orders")
    assert orders.columns[:-4] == list(specs["shop.orders"]["fields"])
    assert (
        dict(orders.dtypes).items()
        >= {"dueOn": "date", "freight": "decimal(18,2)"}.items()
    )


def test_every_record_is_accepted_quarantined_or_skipped(spark, hostile, inbox, target):
    job = ValidatedLanding(spark, target, JOB_TOPIC, LANDED_JOB)
    for batch in (hostile.rows("job_feed")[:150], hostile.rows("job_feed")[150:], []):
        write_stream_input(inbox.path, batch)
        job.run(inbox.stream(spark))
    reasons = {
        r: quarantine_reason(r)
        for r in hostile.records("job_feed")
        if r.value is not None
    }
    images = {r: job_row(r.image) for r, reason in reasons.items() if not reason}
    assert_same_rows(
        job.tables.accepted.read(),
        [
            (*r.place, False, r.op, *row, *partition_values(row[4]))
            for r, row in images.items()
        ],
    )
    assert_same_rows(
        job.tables.quarantined.read().select(
            *DELIVERY_COLUMNS, "record_key", "record_value", "reason"
        ),
        [(*r.place, r.key, r.value, reason) for r, reason in reasons.items() if reason],
    )


def test_redrive_is_resumable_and_idempotent(
    spark, hostile, inbox, target, monkeypatch
):
    write_stream_input(inbox.path, hostile.rows("job_feed"))
    ValidatedLanding(spark, target, JOB_TOPIC, LANDED_JOB).run(inbox.stream(spark))
    corrected_spec = JOB.with_fallback("iso_time", "epoch_micros")
    tables = ValidatedTables(spark, target.root, JOB_TOPIC, corrected_spec)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables.quarantined, "rewrite_folders", lost)
        tables.redrive()
    tables.redrive()
    files = list_data_files(target.root)
    tables.redrive()
    assert list_data_files(target.root) == files

    reasons = {row[:2]: row[3] for row in recovery.redrive_quarantine(hostile)}
    assert_same_rows(
        tables.accepted.read()[DELIVERY_COLUMNS],
        [key for key in reasons if not reasons[key]],
    )
    invalid_records = (r for r in hostile.records("job_feed") if reasons.get(r.place))
    assert_same_rows(
        tables.quarantined.read().select("record_key", "record_value", "reason"),
        [(r.key, r.value, reasons[r.place]) for r in invalid_records],
    )
