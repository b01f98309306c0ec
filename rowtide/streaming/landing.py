"""Ingest change records into append-only tables partitioned by hour.

Rows are partitioned by event time, however late they arrive, so no partition is ever final.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowtide.frames import cached, named, anti_join, run_concurrently
from rowtide.functions.times import PARTITION_COLUMNS, hour_partition_columns
from rowtide.functions.topics import table_path_of
from rowtide.functions.typed_text import TIME_TYPES
from rowtide.operators.changes import DELIVERY_COLUMNS, has_key, with_change_columns
from rowtide.operators.envelopes import (
    after_rows,
    with_hourly_partition_columns,
    with_envelope,
)
from rowtide.operators.routing import drop_tombstones
from rowtide.operators.upkeep import PARTITIONS_PER_BATCH
from rowtide.sources.records import RECORD_COLUMNS, RECORD_SCHEMA, empty_records
from rowtide.specs import TableSpec
from rowtide.storage.hourly import (
    WRITE_SETTINGS,
    HourlyTable,
    repartition_for_write,
    partition_label,
)
from rowtide.storage.locations import Location, topic_location, list_topics
from rowtide.storage.scratch import staged
from rowtide.streaming.runner import StreamJob, StreamTarget

_CSV_TRIGGER_INTERVAL = "5 seconds"
_BINARY_COLUMNS = ("record_key", "record_value")


class TopicLanding(StreamJob):
    """Appends one typed row per record to ``<root>/<topic>/year=/month=/day=/hour=``.

    The table is a log of row versions: nothing is merged or deduplicated. ``keep`` and
    ``drop_empty`` are passed to :func:`after_rows`. CSV output defaults to a five-second trigger.

    Each batch becomes visible atomically to readers of ``table``, which can be compacted, purged
    and backfilled while the job is stopped. ``file_sink`` uses Spark's built-in file sink instead.
    Its metadata log hides uncommitted batches from any Spark reader but prevents rewriting files.
    """

    SETTINGS = WRITE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        target: StreamTarget,
        topic: str,
        spec: TableSpec,
        file_format: str = "parquet",
        keep: Sequence[str | Column] = (),
        drop_empty: bool = False,
        file_sink: bool = False,
    ):
        if file_format == "csv":
            target = replace(target, interval=target.interval or _CSV_TRIGGER_INTERVAL)
        super().__init__(spark, target)
        self._spec = spec
        self._typed_rows = partial(
            after_rows, spec=spec, keep=keep, drop_empty=drop_empty
        )
        self._file_sink = file_sink
        schema = self._typed_rows(empty_records(spark)).schema if keep else spec.schema
        location = topic_location(spark, target.root, topic)
        self.table = HourlyTable(spark, location, schema, file_format)

    @property
    def output_path(self) -> str:
        return self.table.location.path

    def has_output(self) -> bool:
        return self.table.is_in_use()

    def writer(self, records: DataFrame) -> DataStreamWriter:
        rows = with_hourly_partition_columns(self._typed_rows(records), self._spec)
        if not self._file_sink:
            return rows.writeStream.foreachBatch(self.table.append_batch)
        writer = repartition_for_write(rows).writeStream.format(self.table.file_format)
        return writer.options(**self.table.options, path=self.output_path).partitionBy(
            *PARTITION_COLUMNS
        )


class DeclaredLanding(StreamJob):
    """Writes each declared table of a feed to its own typed table at ``<root>/<topic>``.

    One stream serves all tables, so the feed is read once and each record is parsed once. Records
    of tables without a spec are skipped.
    """

    SETTINGS = WRITE_SETTINGS

    def __init__(
        self, spark: SparkSession, target: StreamTarget, specs: Iterable[TableSpec]
    ):
        super().__init__(spark, target)
        self._specs = {spec.path: spec for spec in specs}

    def spec_of(self, topic: str) -> TableSpec | None:
        """Return the table spec for a topic, or None if it has none."""
        return self._specs.get(topic.partition(".")[2])

    def topics(self) -> list[str]:
        """List the declared topics ingested so far."""
        return list(filter(self.spec_of, list_topics(self.spark, self.target.root)))

    def table(self, topic: str) -> HourlyTable:
        """Return a topic's table. Files need a column, so a spec without fields stores offsets."""
        schema = self.spec_of(topic).schema or StructType.fromDDL(
            "record_offset bigint"
        )
        return HourlyTable(
            self.spark, topic_location(self.spark, self.target.root, topic), schema
        )

    def has_output(self) -> bool:
        return any(self.table(topic).is_in_use() for topic in self.topics())

    def writer(self, records: DataFrame) -> DataStreamWriter:
        declared = records.filter(table_path_of(col("topic")).isin(list(self._specs)))
        images = with_envelope(declared, ["after"]).select(
            "topic", "record_offset", "after"
        )
        return images.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Idempotently append each topic's records in a batch to that topic's table."""

        def write_topic(topic: str) -> None:
            spec = self.spec_of(topic)
            topic_images = images.filter(col("topic") == topic)
            rows = topic_images.select("record_offset", *spec.typed("after"))
            self.table(topic).append_batch(
                with_hourly_partition_columns(rows, spec), batch_id
            )

        # Sort by topic so that each write can prune other topics' cached blocks by their statistics.
        with cached(batch.sortWithinPartitions("topic")) as images:
            topics = images.select("topic").distinct().collect()
            run_concurrently(
                batch.sparkSession, [partial(write_topic, topic) for (topic,) in topics]
            )


def validate_records(
    records: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Add ``op``, the typed image and a rejection ``reason`` that is null for valid records.

    The reason is the first failed check: malformed, not_a_change, bad_id (missing or unparseable
    key) or bad_time (unparseable time field). Tombstones are dropped, and only invalid records
    retain their raw key and value. ``keep`` lists additional columns to pass through.
    """
    has_invalid_time = lit(False)
    for field in spec.fields:
        if field.type in TIME_TYPES:
            is_present = col("_image")[field.name].isNotNull()
            has_invalid_time |= is_present & named(spec.column_of[field.name]).isNull()
    reason = (
        when(col("_form") == "malformed", "malformed")
        .when(~col("_is_change"), "not_a_change")
        .when(~has_key(spec), "bad_id")
        .when(has_invalid_time, "bad_time")
    )
    temp_columns = {name: f"_{name}" for name in ("form", "is_change", "image")}
    return (
        with_change_columns(drop_tombstones(records), spec.fields)
        .withColumnsRenamed(temp_columns)
        .select(
            *RECORD_COLUMNS, *keep, "op", *temp_columns.values(), *spec.typed("_image")
        )
        .withColumn("reason", reason)
        .withColumns(
            {
                name: expr(f"IF(reason IS NULL, NULL, {name})")
                for name in _BINARY_COLUMNS
            }
        )
        .drop(*temp_columns.values())
    )


class ValidatedTables:
    """A topic's output tables under ``<root>/accepted`` and ``<root>/quarantined``.

    Valid changes are stored as typed images with their op and offset, partitioned by event time.
    Invalid records are stored as raw bytes with a rejection reason, partitioned by arrival hour.
    """

    def __init__(
        self, spark: SparkSession, root: str | Location, topic: str, spec: TableSpec
    ):
        self.spec = spec
        metadata_schema = StructType.fromDDL(
            "record_partition int, record_offset bigint, is_redriven boolean, op string"
        )
        schemas = {
            "accepted": StructType([*metadata_schema, *spec.schema]),
            "quarantined": StructType.fromDDL(f"{RECORD_SCHEMA}, reason string"),
        }
        self.accepted, self.quarantined = (
            HourlyTable(
                spark,
                topic_location(spark, Location(spark, root) / name, topic),
                schema,
            )
            for name, schema in schemas.items()
        )

    def append_batch(self, validated: DataFrame, batch_id: int) -> None:
        """Idempotently append a batch of :func:`validate_records` output to the two tables."""
        with cached(validated):
            writes = (
                partial(
                    self.accepted.append_batch, self._good(validated, False), batch_id
                ),
                partial(
                    self.quarantined.append_batch,
                    _get_invalid_records(validated),
                    batch_id,
                ),
            )
            run_concurrently(validated.sparkSession, writes)

    def redrive(self) -> None:
        """Revalidate quarantined records against this spec and move valid ones to ``accepted``.

        The spec may widen the table's original column types. Records are appended, unless already
        present, before they are removed from quarantine, so this is safe to interrupt or rerun.
        """
        stored = self.quarantined.read().withColumnRenamed("reason", "_former_reason")
        with staged(
            validate_records(stored, self.spec, ["_former_reason", *PARTITION_COLUMNS])
        ) as validated:
            valid_rows = self._good(validated, True)
            labels = [
                label
                for (label,) in valid_rows.select(partition_label())
                .distinct()
                .collect()
            ]
            if labels:
                already_redriven = self.accepted.read_folders(labels).filter(
                    "is_redriven"
                )
                self.accepted.append(
                    anti_join(valid_rows, already_redriven.select(*DELIVERY_COLUMNS))
                )
            partition_stats = validated.groupBy(partition_label()).agg(
                count("reason"),
                expr("every(reason <=> _former_reason) AS is_unchanged"),
            )
            changed = (
                partition_stats.filter("NOT is_unchanged")
                .drop("is_unchanged")
                .collect()
            )
            for partition_batch in map(
                dict, batched(sorted(changed), PARTITIONS_PER_BATCH)
            ):
                remaining = _get_invalid_records(
                    validated.filter(partition_label().isin(*partition_batch))
                )
                self.quarantined.rewrite_folders(
                    repartition_for_write(remaining), partition_batch
                )

    def _good(self, validated: DataFrame, is_redriven: bool) -> DataFrame:
        rows = validated.filter("reason IS NULL").withColumn(
            "is_redriven", lit(is_redriven)
        )
        return with_hourly_partition_columns(rows, self.spec)


def _get_invalid_records(validated: DataFrame) -> DataFrame:
    return validated.filter("reason IS NOT NULL").withColumns(
        hour_partition_columns(col("record_time"))
    )


class ValidatedLanding(StreamJob):
    """Ingests valid changes and quarantines invalid records with a reason, avoiding null rows."""

    SETTINGS = WRITE_SETTINGS

    def __init__(
        self, spark: SparkSession, target: StreamTarget, topic: str, spec: TableSpec
    ):
        super().__init__(spark, target)
        self.tables = ValidatedTables(spark, target.root, topic, spec)

    @property
    def output_path(self) -> str:
        return self.tables.accepted.location.path

    def has_output(self) -> bool:
        return self.tables.accepted.is_in_use() or self.tables.quarantined.is_in_use()

    def writer(self, records: DataFrame) -> DataStreamWriter:
        validated = validate_records(records, self.tables.spec)
        return validated.writeStream.foreachBatch(self.tables.append_batch)
