"""Streaming change data capture: tail a database log and publish each change once.

These jobs track published changes, so a change redelivered in a later batch or after a restart is
skipped. A file sink also writes each batch exactly once. A broker sink is at-least-once: a crash in
the middle of a batch may duplicate that batch's records.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from rowtide.frames import (
    cached,
    first_per_key,
    named,
    anti_join,
    as_struct,
    run_concurrently,
)
from rowtide.functions.topics import topic_name
from rowtide.operators.capture import LogPosition, changes_to_messages
from rowtide.operators.changes import (
    DELIVERY_COLUMNS,
    POSITION_COLUMNS,
    decode_changes,
    has_key,
)
from rowtide.publishing import CapturedTable, Publisher
from rowtide.sources.database import SourceTable
from rowtide.specs import TableSpec
from rowtide.storage.batches import BatchTable, TableRangeView, time_zone
from rowtide.storage.locations import Location
from rowtide.storage.scratch import staged
from rowtide.streaming.runner import MergeJob, StreamTarget
from rowtide.streaming.tables import deduplicated_changes_table


class LogCapture(MergeJob):
    """Publishes row events; the streaming equivalent of :meth:`Publisher.publish_log`.

    An update that changes a row's key becomes a delete of the old key and an insert of the new one.
    The job stores its progress under the target's root.
    """

    def __init__(
        self,
        publisher: Publisher,
        target: StreamTarget,
        specs: Sequence[TableSpec],
        databases: Sequence[str] | None = None,
        tables: Sequence[str] | None = None,
    ):
        super().__init__(publisher.spark, target)
        self._publisher = publisher
        self._included = (specs, databases, tables)
        schema = "log_pos bigint, commit_time timestamp"
        zone_spec = time_zone("commit_time")
        self._seen = BatchTable(
            self.spark, self.table_path("positions"), schema, zone_spec
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return records

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch[self._seen.schema.names].distinct()) as positions:
            self._seen.append_unseen(positions, batch_id)
        new_events = batch.join(self._seen.batch(batch_id), "log_pos", "left_semi")
        self._publisher.publish_log(
            new_events,
            *self._included,
            split_key_changes=True,
            token=self.token(batch_id)
        )


class SnapshotThenStream(MergeJob):
    """Publishes an initial snapshot of an existing table, then streams its change log.

    The source must reflect the table as of ``position``. Its rows are published first, as read
    events at that position. Only streamed changes with a greater position are published afterwards,
    so each of them supersedes the snapshot regardless of how the log files are named.
    """

    def __init__(
        self,
        publisher: Publisher,
        target: StreamTarget,
        spec: TableSpec,
        source: SourceTable,
        position: LogPosition,
        taken_at: datetime,
    ):
        super().__init__(publisher.spark, target)
        self._publisher = publisher
        self._spec = spec
        self._source = source
        self._position = position
        self._taken_at = taken_at
        self._seen = deduplicated_changes_table(
            self.spark, self.table_path("changes"), spec
        )
        self.topic = topic_name(publisher.wire.server, spec.path)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        snapshot_marker = (
            Location(self.spark, self.target.checkpoint) / "snapshot-published"
        )
        if not snapshot_marker.exists():
            tables = {
                self._spec.path: CapturedTable(self._source, self._spec.key_fields)
            }
            self._publisher.snapshot(
                tables, self._taken_at, self._position, self.token("snapshot")
            )
            snapshot_marker.touch()
        return super().writer(records)

    def prepare(self, records: DataFrame) -> DataFrame:
        changes = decode_changes(records, self._spec.fields).select(
            *DELIVERY_COLUMNS,
            "record_value",
            "op",
            *POSITION_COLUMNS,
            "commit_time",
            *self._spec.typed("image")
        )
        is_after_snapshot = as_struct(POSITION_COLUMNS) > self._position.column()
        return changes.filter(
            (col("op") != "r") & is_after_snapshot & has_key(self._spec)
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_bounds = Observation()
        with staged(
            batch.observe(batch_bounds, *self._seen.zone.extent())
        ) as incoming_changes:
            seen_in_range = TableRangeView(self._seen, **batch_bounds.get)
            matches = seen_in_range.lookup(
                incoming_changes.select("commit_time", *POSITION_COLUMNS),
                before=batch_id,
            )
            with staged(matches) as published_changes:
                self._relay(anti_join(incoming_changes, published_changes), batch_id)

    def _relay(self, new_changes: DataFrame, batch_id: int) -> None:
        """Publish the first delivery of each change and record it as seen.

        Duplicates have the same log position, so a single shuffle both co-locates them and orders
        the log.
        """
        identity_columns = self._seen.schema.names
        # Spark sorts by a prefix of the first grouping key, so put a high-cardinality column first.
        dedup_keys = sorted(identity_columns, key=lambda name: name != "log_pos")
        partitioned_changes = new_changes.repartitionByRange(*POSITION_COLUMNS)
        with cached(
            first_per_key(partitioned_changes, dedup_keys, DELIVERY_COLUMNS)
        ) as changes:
            # The count populates the cache so that the two concurrent writes don't race to do it.
            if changes.count():
                messages = changes_to_messages(
                    changes, self._spec, self._publisher.wire
                )
                publish = partial(self._publisher.feed.publish, presorted=True)
                writes = (
                    partial(
                        self._seen.append,
                        changes.select(*map(named, identity_columns)),
                        batch_id,
                    ),
                    partial(publish, messages, token=self.token(batch_id)),
                )
                run_concurrently(changes.sparkSession, writes)
