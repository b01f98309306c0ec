"""Tests for micro-batching, task parallelism and shuffles when streaming a recorded log."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from rowtide.catalog import JOB
from rowtide.operators.capture import LogPosition, WireFormat
from rowtide.plans import inputs
from rowtide.publishing import Publisher
from rowtide.sources.database import FileTable
from rowtide.sources.records import RecordFolder
from rowtide.streaming.capture import SnapshotThenStream
from tests.helpers import START, write_stream_input, envelope, get_executed_plan, record
from tests.test_capture import read_published_records


@pytest.mark.parametrize("files, batches", [(8, 3), (4, 4)])
def test_micro_batch_with_few_files_uses_all_cores(spark, tmp_path, files, batches):
    for file_index in range(files):
        write_stream_input(
            tmp_path / "feed.parquet",
            [record(100 * file_index + n, "{}") for n in range(100)],
        )
    partition_counts = []
    writer = inputs.read_batched_stream(
        spark, str(tmp_path), "feed"
    ).writeStream.foreachBatch(
        lambda batch_df, _: partition_counts.append(
            batch_df.groupBy(spark_partition_id()).count().collect()
        )
    )
    writer = writer.option("checkpointLocation", str(tmp_path / "checkpoint"))
    writer.trigger(availableNow=True).start().awaitTermination()
    assert [len(batch) for batch in partition_counts] == [
        spark.sparkContext.defaultParallelism
    ] * batches
    assert (
        sum(partition["count"] for batch in partition_counts for partition in batch)
        == 100 * files
    )


def test_single_shuffle_deduplicates_and_sorts_log(
    spark, inbox, target, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_publish, plans = RecordFolder.publish, []

    def spy_publish(feed, messages, presorted=False, token=None):
        plans.append(
            (
                presorted,
                set(
                    re.findall(
                        r"Exchange (\w+)partitioning", get_executed_plan(messages)
                    )
                ),
            )
        )
        original_publish(feed, messages, presorted, token)

    monkeypatch.setattr(RecordFolder, "publish", spy_publish)
    pq.write_table(pa.table({"id": [1]}), tmp_path / "dump")
    feed = RecordFolder(str(tmp_path / "feed"))
    source = FileTable(str(tmp_path / "dump"))
    publisher = Publisher(session, feed, WireFormat("src"))
    position = LogPosition("log.1", 0)
    job = SnapshotThenStream(publisher, target, JOB.narrowed(), source, position, START)
    for positions in ([*range(40, 0, -1)] * 2, [7], range(60, 30, -1)):
        changes = (envelope("u", pos, {"id": 1}) for pos in positions)
        write_stream_input(
            inbox.path,
            [record(offset, change) for offset, change in enumerate(changes)],
        )
        job.run(inbox.stream(session))
    assert [(r.offset, r.position[1]) for r in read_published_records(spark, feed)] == [
        *enumerate(range(61))
    ]
    assert plans[1:] == [(True, {"range"})] * 2


def test_stream_deduplicates_across_time_partitions_without_discovery_scan(
    spark, inbox, target, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect
    scanned_files = []

    def spy_collect(df):
        scanned_files.extend(df.inputFiles())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    pq.write_table(pa.table({"id": [1]}), tmp_path / "dump")
    feed = RecordFolder(str(tmp_path / "feed"))
    source = FileTable(str(tmp_path / "dump"))
    publisher = Publisher(spark, feed, WireFormat("src"))
    position = LogPosition("log.1", 0)
    job = SnapshotThenStream(
        publisher, target, JOB.narrowed("state"), source, position, START
    )
    earliest, latest, middle = (
        envelope("u", pos, {"id": 1, "state": None}, commit=days * 86_400_000)
        for pos, days in ((1, -21_000), (2, 63), (3, 0))
    )
    # The malformed JSON is synthetic test data.
    invalid_values = [None, "{", envelope("u", 4, {"id": None})]
    for values in (
        [earliest, latest, latest],
        [],
        invalid_values,
        [latest, middle, earliest],
    ):
        write_stream_input(
            inbox.path, [record(offset, value) for offset, value in enumerate(values)]
        )
        job.run(inbox.stream(spark))
    assert [r.position[1] for r in read_published_records(spark, feed)] == [0, 1, 2, 3]
    assert scanned_files == []
