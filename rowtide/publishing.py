"""CDC producer that publishes snapshots, dump diffs and log events to a feed."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowtide.frames import cached, union_all
from rowtide.functions.times import as_utc
from rowtide.functions.topics import topic_name
from rowtide.operators.capture import (
    LogPosition,
    WireFormat,
    build_dump_changes,
    diff_dumps,
    encode,
    extract_log_changes,
    build_snapshot_reads,
)
from rowtide.sources.database import SourceTable
from rowtide.sources.records import Feed
from rowtide.specs import TableSpec
from rowtide.storage.hourly import HourlyTable
from rowtide.storage.locations import Location
from rowtide.storage.scratch import Workspace, staged
from rowtide.streaming.landing import TopicLanding
from rowtide.streaming.runner import StreamTarget


class CapturedTable(NamedTuple):
    """A source table and its record key columns, if any."""

    source: SourceTable
    keys: Sequence[str] = ()


@dataclass(frozen=True)
class Publisher:
    """Publishes the row changes of one server, with one topic per table."""

    spark: SparkSession
    feed: Feed
    wire: WireFormat

    def snapshot(
        self,
        tables: Mapping[str, CapturedTable],
        snapshot_time: datetime,
        log_position: LogPosition | None = None,
        token: str | None = None,
    ) -> None:
        """Publish every row of ``tables``, keyed by ``database.table``, as a snapshot read event.

        Pass the ``log_position`` of the snapshot if log-based changes will follow it.
        """
        with Workspace(self.spark, "snapshot") as workspace:
            message_dfs = []
            # Spark may assign several small tables to one task, which must receive its topics in order.
            for table_path, (source, key_columns) in sorted(tables.items()):
                source_df = source.read(self.spark)
                source_df = (
                    source_df if source.is_repeatable else workspace.store(source_df)
                )
                snapshot_reads = build_snapshot_reads(
                    source_df, table_path, key_columns, snapshot_time, log_position
                )
                message_dfs.append(encode(snapshot_reads, self.wire, self.feed.arrange))
            self.feed.publish(union_all(message_dfs), presorted=True, token=token)

    def publish_differences(
        self,
        table_path: str,
        key_columns: Sequence[str],
        old_dump: SourceTable,
        new_dump: SourceTable,
        dump_time: datetime,
        token: str | None = None,
    ) -> None:
        """Diff two dumps and publish the resulting inserts, updates and deletes."""
        dump_dfs = (dump.read(self.spark) for dump in (old_dump, new_dump))
        with staged(diff_dumps(*dump_dfs, key_columns)) as diff_df:
            changes_df = build_dump_changes(diff_df, table_path, key_columns, dump_time)
            self.feed.publish(
                encode(changes_df, self.wire), presorted=True, token=token
            )

    def publish_log(
        self,
        events: DataFrame,
        specs: Iterable[TableSpec],
        included_databases: Sequence[str] | None = None,
        tables: Sequence[str] | None = None,
        split_key_changes: bool = False,
        token: str | None = None,
    ) -> None:
        """Publish the row events of the included tables, preserving log order per key.

        Events are sorted before encoding, so each value is serialized only once.
        """
        with cached(
            extract_log_changes(
                events, specs, included_databases, tables, split_key_changes
            )
        ) as changes_df:
            self.feed.publish(
                encode(changes_df, self.wire), presorted=True, token=token
            )


def capture_and_land(
    publisher: Publisher,
    spec: TableSpec,
    dumps: Mapping[datetime, SourceTable],
    target: StreamTarget,
) -> HourlyTable:
    """Publish a table's first dump as a snapshot and later dumps as diffs, then ingest the topic.

    Marker files in the checkpoint directory track published dumps, so a rerun publishes and
    ingests only new data, even when more dumps have been added.
    """
    spark = publisher.spark
    topic = topic_name(publisher.wire.server, spec.path)
    landing_job = TopicLanding(spark, target, topic, spec)
    landing_job.claim_checkpoint()
    marker_dir = Location(spark, target.checkpoint) / "published"
    previous_dump = None
    for dump_time in sorted(dumps):
        dump = dumps[dump_time]
        marker = marker_dir / f"{as_utc(dump_time):%Y%m%dT%H%M%S.%fZ}"
        if not marker.exists():
            key_columns = spec.key_fields
            token = landing_job.token(marker.name)
            if previous_dump is None:
                publisher.snapshot(
                    {spec.path: CapturedTable(dump, key_columns)},
                    dump_time,
                    token=token,
                )
            else:
                publisher.publish_differences(
                    spec.path, key_columns, previous_dump, dump, dump_time, token
                )
            marker.touch()
        previous_dump = dump
    landing_job.run(publisher.feed.stream(spark, [topic]))
    return landing_job.table
