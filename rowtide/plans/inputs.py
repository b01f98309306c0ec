"""Readers for the input tables, each a Parquet file or directory named ``<name>.parquet``.

``job_feed``, ``shop_feed``
    Recorded CDC topics for a scheduler's job table and for a shop's tables.
``txn_feed``, ``ddl_feed``
    The transaction markers and the schema history of the shop's server.
``row_events``
    Database log events, before they are filtered, keyed and serialized.
``job_dump_old``, ``job_dump_new``
    Snapshots of the job table at two points in time.
``job_archive``
    Job versions landed by an earlier deployment, with their partition values in ``dir_`` columns.
``table_specs``
    The declared keys, time columns and fields of the shop's tables.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.frames import leaves_cores_idle, union_all
from rowtide.functions.times import PARTITION_COLUMNS
from rowtide.sources.records import RecordFolder
from rowtide.specs import TableSpec, load_specs
from rowtide.storage.locations import Location

OLD_DUMP_TIME = datetime(2024, 12, 31, 3, 30, tzinfo=UTC)
NEW_DUMP_TIME = datetime(2025, 1, 3, 3, 30, tzinfo=UTC)
CHANGE_FEEDS = ("job_feed", "shop_feed")
ARCHIVE_PARTITION_COLUMNS = tuple(f"dir_{name}" for name in PARTITION_COLUMNS)
_REPLAY_BATCHES = 3
# Parquet's default row group size.
_ROW_GROUP_BYTES = 128 << 20


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using the schema in its Parquet files."""
    return spark.read.parquet(get_input_path(data_dir, name))


def read_raw_records(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read and union feeds without repartitioning, for jobs that don't parse record values."""
    return union_all(
        RecordFolder(get_input_path(data_dir, name)).replay(spark) for name in names
    )


def feed(spark: SparkSession, data_dir: str, name: str) -> RecordFolder:
    """Return a feed source configured for parsing.

    Parsing costs far more than a shuffle, so small feeds are repartitioned across all cores.
    """
    source = RecordFolder(get_input_path(data_dir, name))
    if leaves_cores_idle(source.replay(spark)):
        return replace(source, min_tasks=spark.sparkContext.defaultParallelism)
    return source


def records(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    """Read and union feeds, repartitioning small ones for parallel parsing."""
    return union_all(feed(spark, data_dir, name).replay(spark) for name in names)


def read_batched_stream(
    spark: SparkSession, data_dir: str, name: str, topics: Sequence[str] | None = None
) -> DataFrame:
    """Read a feed as a stream of several micro-batches, each parsed on all cores.

    A micro-batch holds only some of the feed's files, and a row group can't be split across tasks,
    so a micro-batch may need repartitioning even when the whole feed doesn't.
    """
    source = replace(feed(spark, data_dir, name), topics=topics)
    batched_source = source.in_batches(spark, _REPLAY_BATCHES)
    parallelism = spark.sparkContext.defaultParallelism
    batch_bytes = Location(spark, batched_source.path).size() // _REPLAY_BATCHES
    if (
        2 * max(batched_source.files_per_batch, batch_bytes // _ROW_GROUP_BYTES)
        <= parallelism
    ):
        batched_source = replace(batched_source, min_tasks=parallelism)
    return batched_source.stream(spark)


def specs(spark: SparkSession, data_dir: str) -> list[TableSpec]:
    """Load the declared table specs."""
    return load_specs(table(spark, data_dir, "table_specs"))


def read_partitioned_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the job archive, renaming its ``dir_`` columns to the standard partition columns."""
    column_mapping = dict(zip(ARCHIVE_PARTITION_COLUMNS, PARTITION_COLUMNS))
    return table(spark, data_dir, "job_archive").withColumnsRenamed(column_mapping)
