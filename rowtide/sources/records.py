"""Change record topics, stored on a Kafka broker or in a directory of Parquet files.

Both feed types support streaming reads, bounded batch reads and publishing, and both return the
transport schema ``RECORD_SCHEMA``. Every job works with either.

Publishing takes a DataFrame of *messages*: ``topic``, ``record_key``, ``record_value``,
``record_time`` and ``sequence``, and optionally ``record_partition``. Messages with the same key
are published in ``sequence`` order, and a tombstone follows the message with the same sequence.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from rowtide.frames import cached, empty_frame
from rowtide.functions.topics import partition_for
from rowtide.storage.locations import Location
from rowtide.storage.scratch import scratch_location
from rowtide.storage.writes import WriteLog

RECORD_SCHEMA = """record_key binary, record_value binary, topic string, record_partition int,
    record_offset bigint, record_time timestamp, time_type int"""

# Maps transport schema columns to their names in Spark's Kafka source.
_KAFKA_COLUMN_NAMES = {
    "record_key": "key",
    "record_value": "value",
    "topic": "topic",
    "record_partition": "partition",
    "record_offset": "offset",
    "record_time": "timestamp",
    "time_type": "timestampType",
}
RECORD_COLUMNS = tuple(_KAFKA_COLUMN_NAMES)
# Holds the topic partition of messages that RecordFolder.arrange has already sorted for writing.
ARRANGED_PARTITION = "arranged_partition"
_PARTITION_KEYS = ["topic", "record_partition"]
_SLICE_SCHEMA = """topic string, record_partition int, task int, count bigint, end_index bigint,
    end_offset bigint"""
# The lower 33 bits of monotonically_increasing_id() hold the row index within a task.
_ROW_INDEX_MASK = 2**33 - 1


class Feed(Protocol):
    """A source and sink for records organised by topic."""

    def stream(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Stream records, starting from the earliest or resuming from the job's checkpoint."""

    def replay(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Read all currently available records as a batch DataFrame."""

    def arrange(self, messages: DataFrame) -> DataFrame:
        """Sort messages for publishing before their values are serialised, if the feed supports it.

        Sequence values must be unique. Publish the result as ``presorted``, preserving its order
        and the ``ARRANGED_PARTITION`` column if it was added.
        """

    def publish(
        self, messages: DataFrame, presorted: bool = False, token: str | None = None
    ) -> None:
        """Append messages, using ``token`` as an idempotency key if the feed supports it.

        Set ``presorted`` only if each task holds a single sequence range and gets the same
        messages every time the DataFrame is evaluated, as with a file scan.
        """


def empty_records(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the transport schema."""
    return empty_frame(spark, RECORD_SCHEMA)


def _count_input_files(df: DataFrame) -> int:
    """Count input files in the JVM, since ``inputFiles()`` would transfer every path to Python."""
    return len(df._jdf.inputFiles())


def _partitioning_key() -> Column:
    """Return the partitioning key: the message key, or its sequence if the key is null."""
    key = col("record_key")
    return struct(key, when(key.isNull(), col("sequence")))


def _publishing_order() -> Column:
    return struct("sequence", col("record_value").isNull().alias("is_tombstone"))


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka-backed feed. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    ``topics`` or ``pattern`` sets the subscription when a job doesn't specify topics. ``options``
    are passed to the connector unchanged, for example ``kafka.security.protocol``.
    """

    servers: str
    topics: Sequence[str] | None = None
    pattern: str | None = None
    min_tasks: int | None = None
    records_per_batch: int | None = 100_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self, topics: Sequence[str] | None = None) -> dict[str, str]:
        """Build the connector options for reading the topics from the earliest offset."""
        selected_topics = topics or self.topics
        if not selected_topics and not self.pattern:
            raise ValueError("name the topics to read, or a pattern for them")
        subscription = (
            {"subscribe": ",".join(selected_topics)}
            if selected_topics
            else {"subscribePattern": self.pattern}
        )
        limits = {
            "minPartitions": self.min_tasks,
            "maxOffsetsPerTrigger": self.records_per_batch,
        }
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            **subscription,
            **{option: str(limit) for option, limit in limits.items() if limit},
            **self.options,
        }

    def stream(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.read_options(topics))
        return from_kafka(reader.load())

    def replay(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        reader = spark.read.format("kafka").options(**self.read_options(topics))
        return from_kafka(reader.option("endingOffsets", "latest").load())

    def arrange(self, messages: DataFrame) -> DataFrame:
        """Return the messages unchanged, since the shuffle by key would discard any ordering."""
        return messages

    def publish(
        self, messages: DataFrame, presorted: bool = False, token: str | None = None
    ) -> None:
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        to_kafka(messages).write.format("kafka").options(**options).save()


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the transport schema."""
    return df.select(
        *(col(source).alias(target) for target, source in _KAFKA_COLUMN_NAMES.items())
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink.

    Kafka only preserves order per producer, so all messages for a key must be sent by one task.
    """
    sink_columns = ("topic", "record_key", "record_value", "record_partition")
    present_columns = [name for name in sink_columns if name in messages.columns]
    return (
        messages.repartition("topic", _partitioning_key())
        .sortWithinPartitions(_publishing_order())
        .select(
            *(col(name).alias(_KAFKA_COLUMN_NAMES[name]) for name in present_columns)
        )
    )


@dataclass(frozen=True)
class RecordFolder:
    """A feed backed by a Parquet directory or a single Parquet file in the transport schema.

    ``topics`` sets the subscription when a job doesn't specify topics, and defaults to all topics.
    ``min_tasks`` repartitions records before parsing, for more parallelism when files are few.
    """

    path: str
    topics: Sequence[str] | None = None
    min_tasks: int | None = None
    files_per_batch: int = 10_000
    partitions: int = 16

    def stream(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        location = Location(spark, self.path)
        # The streaming file source accepts a directory or a glob, but not a plain file path.
        path = (
            f"{location.path[:-1]}[{location.path[-1]}]"
            if location.is_file()
            else self.path
        )
        reader = spark.readStream.schema(RECORD_SCHEMA)
        records = reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            path
        )
        return self._subscribed(records, topics)

    def replay(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        return self._subscribed(self._scan(spark), topics)

    def _scan(self, spark: SparkSession) -> DataFrame:
        head = self._log(spark).head()
        records = spark.read.schema(RECORD_SCHEMA).parquet(self.path)
        return records.filter(head.is_visible()) if any(head) else records

    def _log(self, spark: SparkSession) -> WriteLog:
        return WriteLog(Location(spark, self.path))

    def _subscribed(
        self, records: DataFrame, topics: Sequence[str] | None
    ) -> DataFrame:
        selected_topics = topics or self.topics
        if selected_topics:
            records = records.filter(col("topic").isin(*selected_topics))
        if self.min_tasks:
            records = records.repartition(
                self.min_tasks, "record_partition", "record_offset"
            )
        return records

    def in_batches(self, spark: SparkSession, min_batches: int) -> RecordFolder:
        """Return a feed that streams the records in at least ``min_batches`` batches, if possible.

        Batches consist of whole files, so input with too few files is first split in scratch space.
        """
        feed, records = self, self._scan(spark)
        if _count_input_files(records) < min_batches:
            feed = replace(self, path=scratch_location(spark, "replay").path)
            rows_per_file = math.ceil(records.count() / min_batches)
            records.write.option("maxRecordsPerFile", rows_per_file).parquet(feed.path)
        file_count = _count_input_files(feed._scan(spark))
        # Round up to avoid an extra batch for the remainder, unless that leaves the last one empty.
        batch_size = math.ceil(file_count / min_batches)
        if batch_size * (min_batches - 1) >= file_count:
            batch_size = max(1, batch_size - 1)
        return replace(feed, files_per_batch=min(batch_size, self.files_per_batch))

    def append(self, records: DataFrame) -> None:
        """Append records, preserving their existing partitions and offsets."""
        log = self._log(records.sparkSession)
        log.set_aside_uncommitted()
        self._commit(log, log.begin(), records)

    def arrange(self, messages: DataFrame) -> DataFrame:
        routed_df = messages.withColumn(
            ARRANGED_PARTITION, partition_for(_partitioning_key(), self.partitions)
        )
        return routed_df.sortWithinPartitions("topic", ARRANGED_PARTITION, "sequence")

    def publish(
        self, messages: DataFrame, presorted: bool = False, token: str | None = None
    ) -> None:
        """Append messages, assigning consecutive offsets from each partition's current end offset.

        Each task holds one sequence range. A first pass counts messages per task and partition
        without reading their values. Offsets are then derived from a row's index within its task
        and the counts of earlier tasks, so records are written once and even a skewed partition
        need not go through a single task. The counts are persisted for the next write to resume from.

        A publish is atomic for replays. Only one publisher may write to a directory at a time.
        """
        spark = messages.sparkSession
        log = self._log(spark)
        log.set_aside_uncommitted()
        if token and log.has(token):
            return
        if ARRANGED_PARTITION in messages.columns:
            messages = messages.withColumn("record_partition", col(ARRANGED_PARTITION))
        elif "record_partition" not in messages.columns:
            partition = partition_for(_partitioning_key(), self.partitions)
            messages = messages.withColumn("record_partition", partition)
        end_offsets = self._end_offsets(spark, log)
        write_id = log.begin()
        # Caching fixes the sampled range boundaries, so both passes see the same ranges.
        ranged_df = messages if presorted else messages.repartitionByRange("sequence")
        with nullcontext(ranged_df) if presorted else cached(ranged_df) as stable_df:
            task_messages = stable_df.withColumn("task", spark_partition_id())
            path = _slices_location(log, write_id).path
            _compute_task_slices(task_messages, end_offsets).write.parquet(path)
            slices = spark.read.schema(_SLICE_SCHEMA).parquet(path)
            self._commit(log, write_id, _assign_offsets(task_messages, slices), token)

    def _commit(
        self, log: WriteLog, write_id: int, records: DataFrame, token: str | None = None
    ) -> None:
        writer = records.select(*RECORD_COLUMNS).write.options(
            **log.writer_options(write_id)
        )
        writer.mode("append").parquet(self.path)
        log.commit(write_id, token)

    def _end_offsets(self, spark: SparkSession, log: WriteLog) -> DataFrame:
        """Return each partition's end offset as ``count``.

        Records are scanned only if there is no slice metadata for the latest write.
        """
        if (slices_location := _slices_location(log, log.head().number)).exists():
            end_offsets = spark.read.schema(_SLICE_SCHEMA).parquet(slices_location.path)
        elif Location(spark, self.path).exists():
            end_offsets = self._scan(spark).withColumn(
                "end_offset", col("record_offset") + 1
            )
        else:
            end_offsets = empty_frame(spark, _SLICE_SCHEMA)
        return end_offsets.groupBy(*_PARTITION_KEYS).agg(
            F.max("end_offset").alias("count")
        )


def _slices_location(log: WriteLog, write_id: int) -> Location:
    return log.location / "slices" / str(write_id)


def _compute_task_slices(df: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Compute the message count, end row index and end offset per task and topic partition."""
    task_window = Window.partitionBy("task").orderBy(*_PARTITION_KEYS)
    partition_window = Window.partitionBy(*_PARTITION_KEYS).orderBy("task")
    return (
        df.groupBy(*_PARTITION_KEYS, "task")
        .count()
        .unionByName(end_offsets.withColumn("task", lit(-1)))
        .withColumn("end_index", F.sum("count").over(task_window))
        .withColumn("end_offset", F.sum("count").over(partition_window))
    )


def _assign_offsets(df: DataFrame, slices: DataFrame) -> DataFrame:
    offset_expr = """IF(end_index - index BETWEEN 1 AND count, end_offset - end_index + index,
                   raise_error('the messages changed while they were being published'))"""
    if ARRANGED_PARTITION not in df.columns:
        df = df.sortWithinPartitions(
            *_PARTITION_KEYS, "sequence", col("record_value").isNull()
        )
    return (
        df.withColumn(
            "index", monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
        .join(slices, [*_PARTITION_KEYS, "task"], "left")
        .selectExpr("*", f"{offset_expr} AS record_offset", "0 AS time_type")
    )


def open_feed(address: str) -> Feed:
    """Open a feed of all topics at ``kafka://host:port[,host:port][?option=value&...]`` or a path."""
    if not address.startswith("kafka://"):
        return RecordFolder(address)
    servers, _, query_string = address.removeprefix("kafka://").partition("?")
    return KafkaFeed(servers, pattern=".*", options=dict(parse_qsl(query_string)))
