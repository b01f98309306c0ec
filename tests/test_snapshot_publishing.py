"""Tests for sorting and for partition and offset assignment when publishing snapshots."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rowtide.frames import union_all
from rowtide.operators.capture import WireFormat, encode, build_snapshot_reads
from rowtide.publishing import CapturedTable, Publisher
from rowtide.sources.database import FileTable
from rowtide.sources.records import RecordFolder
from tests.helpers import START, assert_same_rows, get_executed_plan, collect_rows


@dataclass(frozen=True)
class OrderedDump:
    """A table dump that is read without a shuffle, so its row order is deterministic."""

    path: str
    tasks: int
    is_repeatable = True

    def read(self, spark):
        return spark.read.parquet(self.path).coalesce(self.tasks)


def test_rows_are_sorted_before_serialisation(spark, inbox, tmp_path, monkeypatch):
    original_commit, plans = RecordFolder._commit, []

    def commit_spy(feed, log, number, records, token=None):
        plans.append(get_executed_plan(records))
        original_commit(feed, log, number, records, token)

    monkeypatch.setattr(RecordFolder, "_commit", commit_spy)
    pq.write_table(pa.table({"id": [1, 2]}), tmp_path / "dump")
    tables = {"a.b": CapturedTable(FileTable(str(tmp_path / "dump")), ["id"])}
    Publisher(spark, inbox, WireFormat("s", wrapped=True)).snapshot(tables, START)
    after_sort, before_sort = plans[0].split(" Sort [")
    assert '"payload"' in after_sort and '"payload"' not in before_sort


@pytest.mark.parametrize("tasks", [1, 2])
def test_early_sort_preserves_partitions_and_offsets(spark, inbox, tmp_path, tasks):
    rows = pa.table(
        {"id": [None, None, 7, 7, *range(60)], "name": [None, "", "x", "x"] * 16}
    )
    for name, content in (("full", rows), ("empty", rows.slice(0, 0))):
        (tmp_path / name).mkdir()
        for file in ("first", "second"):
            pq.write_table(content, tmp_path / name / file)
    full_dump, empty_dump = (
        OrderedDump(str(tmp_path / name), tasks) for name in ("full", "empty")
    )
    tables = {
        "db.keyless": CapturedTable(full_dump),
        "db.empty": CapturedTable(empty_dump, ["id"]),
        "db.keyed": CapturedTable(full_dump, ["id"]),
    }
    wire_format = WireFormat("s", wrapped_keys=True)
    reference_feed = RecordFolder(str(tmp_path / "late"))
    Publisher(spark, inbox, wire_format).snapshot(tables, START)
    messages = union_all(
        encode(build_snapshot_reads(source.read(spark), path, keys, START), wire_format)
        for path, (source, keys) in tables.items()
    )
    reference_feed.publish(messages, presorted=True)
    expected = collect_rows(reference_feed.replay(spark))
    assert len(expected) == 4 * len(rows)
    assert_same_rows(inbox.replay(spark), expected)
