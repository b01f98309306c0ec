"""End-to-end tests that chain CLI commands into typical operational workflows."""

import re
import shlex
from collections import Counter

import pytest

from rowtide.catalog import JOB, LANDED_JOB
from rowtide.cli import main
from rowtide.storage.batches import BatchTable
from rowtide.storage.hourly import HourlyTable
from rowtide.streaming.evolving import ServerReplicas
from rowtide.streaming.tables import LiveReplica
from rowtide.streaming.transactions import TransactionGate
from tests.brute_force import audits, decoding, jobs, recovery
from tests.helpers import assert_same_rows, collect_rows


@pytest.fixture
def command(spark, sample, tmp_path, target):
    """Provide a CLI runner that returns ``--output`` as a DataFrame if ``has_result`` is set."""

    def run(command_line, has_result=False):
        stream_args = f"--root {target.root} --checkpoint {target.checkpoint} --drain"
        argv = shlex.split(
            command_line.format(data=sample.folder, tmp=tmp_path, stream=stream_args)
        )
        output_path = str(tmp_path / f"output of {argv[0]}")
        main([*argv, "--output", output_path] if has_result else argv)
        return spark.read.parquet(output_path) if has_result else None

    return run


def test_land_then_run_table_maintenance(spark, sample, target, command):
    source = "--source {data}/job_feed.parquet"
    root = f"--root {target.root}"
    command(f"land {source} {{stream}}")
    command(f"backfill {source} {root} --first-day 2025-01-01 --last-day 2025-01-01")
    command(f"compact {root}")
    table = HourlyTable(spark, f"{target.root}/src.ops.job", LANDED_JOB.schema)
    assert table.read().count() == len(sample.rows("job_feed"))

    hours_df = command(
        f"read-hours {root} --first-hour 2025-01-01 --last-hour 2025-01-01T23", True
    )
    assert_same_rows(
        hours_df, collect_rows(table.read().filter("year = '2025' AND day = '01'"))
    )
    purged_count = sum(
        row[-1] for row in collect_rows(command(f"purge {source} {root}", True))
    )
    assert (
        purged_count
        and table.read().count() == len(sample.rows("job_feed")) - purged_count
    )


def test_snapshot_then_inspect_and_rebuild(spark, sample, tmp_path, command):
    command(
        "snapshot --server src --database ops --table job={data}/job_dump_old.parquet --key job=id"
        " --split job=id --ranges 3 --taken-at 2024-12-31T03:30 --feed {tmp}/feed --wrapped"
    )
    dump = jobs.dump(sample, "old")
    assert sum(
        row[2] for row in collect_rows(command("topics --source {tmp}/feed", True))
    ) == len(dump)
    assert command("replay --source {tmp}/feed", True).count() == len(dump)
    for _ in range(2):
        command("rebuild --source {tmp}/feed --root {tmp}/tables")
    table = BatchTable(spark, f"{tmp_path}/tables/src.ops.job")
    assert_same_rows(table.read().select(*JOB.columns), dump.values())


def test_capture_lands_two_dumps(spark, sample, target, command):
    command(
        "capture --dump 2024-12-31T03:30={data}/job_dump_old.parquet --feed {tmp}/feed"
        " --dump 2025-01-03T03:30={data}/job_dump_new.parquet {stream}"
    )
    table = HourlyTable(spark, f"{target.root}/src.ops.job", LANDED_JOB.schema)
    assert_same_rows(table.read(), jobs.capture_and_land_jobs(sample))


def test_publish_log_then_land_tables(spark, sample, target, command):
    command(
        "publish-log {data}/table_specs.parquet --events {data}/row_events.parquet --server edge"
        " --include-database shop --include-table shop.orders --no-tombstones --feed {tmp}/feed"
    )
    command(
        "land-tables {data}/table_specs.parquet --server edge --source {tmp}/feed {stream}"
    )
    events = [e for e in sample.rows("row_events") if e["db_name"] == "shop"]
    positions = {event["log_pos"] for event in events if event["tbl_name"] == "orders"}
    assert spark.read.parquet(f"{target.root}/edge.shop.orders").count() == len(
        positions
    )


def test_land_validated_then_redrive_writes_accepted_and_quarantined_tables(
    spark, sample, target, command
):
    command("land-validated --source {data}/job_feed.parquet {stream}")
    command(f"redrive --root {target.root} --fallback iso_time=epoch_micros")
    quarantine_flags = [
        row[2] == "quarantined" for row in recovery.redrive_quarantine(sample)
    ]
    for name, is_quarantined in (("accepted", False), ("quarantined", True)):
        stored_df = spark.read.parquet(f"{target.root}/{name}/src.ops.job")
        assert stored_df.count() == quarantine_flags.count(is_quarantined)


def test_follow_log_with_bare_values_wraps_only_keys(spark, tmp_path, command):
    command(
        "follow-log {data}/table_specs.parquet --events {data}/row_events.* --server edge"
        " --include-table shop.orders --no-tombstones --bare-values --feed {tmp}/feed {stream}"
    )
    prefix_exprs = ("left(string(record_key), 9)", "left(string(record_value), 9)")
    records = spark.read.parquet(str(tmp_path / "feed"))
    assert collect_rows(records.selectExpr(*prefix_exprs).distinct()) == [
        ('{"schema"', '{"before"')
    ]


def test_snapshot_then_follow_and_undo(spark, sample, tmp_path, command):
    command(
        "snapshot-then-follow --rows {data}/job_dump_old.parquet --position log.000991:1454400000"
        " --taken-at 2024-12-31T03:30 --source {data}/job_feed.parquet --server src"
        " --no-tombstones --feed {tmp}/feed {stream}"
    )
    expected = list(recovery.snapshot_then_follow(sample))
    assert spark.read.parquet(str(tmp_path / "feed")).count() == len(expected)
    undo_args = "--since 2025-01-01 --until 2030-01-01 --held-back {tmp}/held"
    undo_plan = command(
        f"undo --source {{tmp}}/feed {undo_args} --feed {{tmp}}/undo", True
    )
    assert collect_rows(undo_plan.select("status").distinct()) == [("ready",)]


def test_table_schemas_come_from_wrappers_or_schema_history(
    spark, sample, target, command
):
    schemaless_topics_df = command(
        "land-by-schemas --source {data}/shop_feed.parquet --root {tmp}/lake", True
    )
    topics_with_schema = {row[0] for row in recovery.land_by_wrapper_schemas(sample)}
    expected_counts = Counter(
        c.topic
        for c in sample.changes("shop_feed")
        if c.topic not in topics_with_schema
    )
    assert_same_rows(schemaless_topics_df, expected_counts.items())
    command(
        "replicate-server --source {data}/shop_feed.parquet {stream}"
        " --schema-history {data}/ddl_feed.parquet"
    )
    assert "hub.shop.orders" in ServerReplicas(spark, target).replicas()


def test_maintain_and_restore(spark, sample, target, command):
    command("maintain replica --source {data}/job_feed.parquet {stream}")
    assert_same_rows(
        LiveReplica(spark, target, JOB).read(), jobs.stream_upsert_jobs(sample)
    )
    restored_df = command(
        "restore --source {data}/job_feed.parquet --moment 2025-01-02T03:30+01:00", True
    )
    assert_same_rows(restored_df, jobs.jobs_as_of_time(sample))


def test_release_transactions(spark, target, command):
    command(
        "release-transactions --source {data}/shop_feed.parquet --topic hub.shop.orders {stream}"
        " --markers {data}/txn_feed.parquet --marker-topic hub.transaction"
    )
    released = TransactionGate(spark, target).released.read()
    assert collect_rows(released.select("topic").distinct()) == [("hub.shop.orders",)]


def test_feeds_are_filtered_compacted_and_rekeyed(spark, sample, tmp_path, command):
    command(
        "copy --source {data}/shop_feed.parquet --folder {tmp}/shop --include-database shop"
        " --include-table .*s --no-tombstones"
    )
    command("copy --source {tmp}/shop --folder {tmp}/sampled --one-key-in 1")
    command("compact-topic --source {data}/job_feed.parquet --folder {tmp}/newest")
    command(
        "rekey --source {tmp}/shop --topic hub.shop.customers,hub.shop.orders,hub.shop.payments"
        " --by customerNumber=bigint --server bycustomer --feed {tmp}/rekeyed"
    )
    filtered_records = [
        r
        for r in sample.records("shop_feed")
        if re.fullmatch(r"hub\.shop\..*s", r.topic)
    ]
    expected = {
        "shop": [(r.topic, r.key) for r in filtered_records if r.value is not None],
        "sampled": [
            (r.topic, r.key) for r in filtered_records if None not in (r.key, r.value)
        ],
        "newest": [
            ("src.ops.job", row[3].encode())
            for row in decoding.compact_job_topic(sample)
        ],
        "rekeyed": [
            (r[4], r[5] and r[5].encode()) for r in decoding.rekeyed_records(sample)
        ],
    }
    for folder, keys in expected.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / folder))["topic", "record_key"], keys
        )


def test_saved_model_scores_feed(command):
    command("train failure --history {data}/job_archive.parquet --model {tmp}/model")
    scored = command(
        "score failure --model {tmp}/model --source {data}/job_feed.parquet", True
    )
    scores = [score for (score,) in collect_rows(scored.select("failure_probability"))]
    assert 0 < min(scores) < max(scores) < 1


def test_run_writes_or_previews_builtin_job(sample, command, capsys):
    assert_same_rows(
        command("run offset_gaps --data {data}", True), audits.offset_gaps(sample)
    )
    command("run topic_summary --data {data}")
    assert "tombstone_count" in capsys.readouterr().out


def test_topic_without_spec_exits_with_error(command):
    with pytest.raises(SystemExit, match="no spec for the topic a.b.c"):
        command("land --source {data}/job_feed.parquet --topic a.b.c {stream}")
