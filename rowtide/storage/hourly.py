"""Landing tables: Parquet or CSV files partitioned by ``year=/month=/day=/hour=``.

Tasks write directly to the partition directories, and a :class:`WriteLog` commits each write
atomically. A write may also overwrite whole partitions; their old files are hidden on commit and
then moved out. :meth:`HourlyTable.read` therefore never sees a partial write, and external readers
see consistent data whenever no write is in progress. A table supports only one writer at a time.

For a table specified by path, replaced files are never deleted. They are moved to its ``_replaced``
directory, which readers ignore, and stay there until the table's owner clears it.
"""

import json
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, to_json
from pyspark.sql.types import StringType, StructField, StructType

from rowtide.frames import named, session_settings
from rowtide.functions.times import (
    PARTITION_COLUMNS,
    ISO_MICROS_OPTIONS,
    as_utc,
    partition_start_time,
)
from rowtide.storage.locations import Location
from rowtide.storage.writes import WriteLogHead, WriteLog, file_prefix, is_from_write

# File creation is the bottleneck with many small partitions, so even small writes should use all cores.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

_CSV_OPTIONS = {
    "header": "false",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **ISO_MICROS_OPTIONS,
}
_FOLDER_GLOB = "".join(f"{name}=*/" for name in PARTITION_COLUMNS)
# Each task moves its files to their final location, so the job commit has nothing left to move.
_OUTPUT_COMMITTER_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
_MAX_CONCURRENT_CLEANUPS = 8


class PartitionStats(NamedTuple):
    """Row count, file count and size in bytes of one hourly partition."""

    label: str
    name: str
    rows: int
    files: int
    size: int


def partition_label() -> Column:
    """Return a string column that identifies a row's partition, including the null partition."""
    return to_json(array(*PARTITION_COLUMNS))


def repartition_for_write(df: DataFrame) -> DataFrame:
    """Rebalance by the partition columns to avoid small files and split skewed partitions."""
    return df.hint("rebalance", *PARTITION_COLUMNS)


class HourlyTable:
    """An hourly partitioned landing table. Partition columns are appended to the given schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        schema: StructType,
        file_format: str = "parquet",
    ):
        if file_format not in ("parquet", "csv"):
            raise ValueError(f"cannot land files of format {file_format!r}")
        data_fields = [field for field in schema if field.name not in PARTITION_COLUMNS]
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = StructType(
            [*data_fields, *(StructField(n, StringType()) for n in PARTITION_COLUMNS)]
        )
        self.file_format = file_format
        self.options = _CSV_OPTIONS if file_format == "csv" else {}
        self._log = WriteLog(self.location)

    def read(self) -> DataFrame:
        """Read all rows. The explicit schema keeps partition values as zero-padded strings."""
        return self._committed(self._all_files)

    def read_hours(self, start: datetime, end: datetime) -> DataFrame:
        """Read the partitions from ``start`` to ``end`` inclusive, without listing any others."""
        start, end = (
            as_utc(t).replace(minute=0, second=0, microsecond=0) for t in (start, end)
        )
        if self.has_sink_log():
            return self.read().filter(partition_start_time().between(start, end))
        return self._committed(lambda: self._load(self._hour_folders(start, end)))

    def _hour_folders(self, start: datetime, end: datetime) -> list[Location]:
        hour = timedelta(hours=1)
        hours = (start + n * hour for n in range((end - start) // hour + 1))
        folders = []
        for day, day_hours in groupby(hours, datetime.date):
            hour_values = ",".join(f"{hour_start.hour:02d}" for hour_start in day_hours)
            folders += self.location.glob(
                f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}/hour={{{hour_values}}}"
            )
        return folders

    def read_folders(self, labels: Collection[str]) -> DataFrame:
        """Read the partitions with the given labels, pruning all others."""
        return self.read().filter(partition_label().isin(*labels))

    def _committed(self, load_files: Callable[[], DataFrame]) -> DataFrame:
        """Return only committed rows, retrying if a rewrite commits during the file listing."""
        while True:
            head = self._log.head()
            replaced_partitions = self._unswept(head)
            df = load_files()
            if self._log.head().rewrite == head.rewrite:
                is_stale = partition_label().isin(
                    *replaced_partitions
                ) & ~is_from_write(head.rewrite)
                return df.filter(head.is_visible() & ~is_stale)

    def _all_files(self) -> DataFrame:
        return self._load([self.location] if self.location.exists() else [])

    def _load(self, folders: list[Location]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        if self.file_format == "csv":
            # Override nullValue to preserve quoted empty strings. Unquoted empty fields stay null.
            reader = reader.options(
                **self.options, multiLine=True, nullValue=uuid4().hex
            )
        if folders:
            reader = reader.option("basePath", self.location.path)
        return reader.load([folder.path for folder in folders])

    def has_sink_log(self) -> bool:
        """Return whether this table is written by Spark's streaming file sink."""
        return (self.location / "_spark_metadata").exists()

    def is_in_use(self) -> bool:
        """Return whether rows have been written or a stream has committed a batch, even if empty."""
        return bool(
            self.location.glob("{year=*,_writes/done-*,_spark_metadata/[0-9]*}")
        )

    def folder_stats(self) -> list[PartitionStats]:
        """Return statistics for each non-empty partition, using only file footers."""
        return _collect_partition_stats(self.read())

    def append(self, df: DataFrame, token: str | None = None) -> None:
        """Append rows to their partitions, using ``token`` as an idempotency key if given."""
        self.recover()
        if not (token and self._log.has(token)):
            self._log.commit(self._write(repartition_for_write(df)), token)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch exactly once, even if it is retried."""
        self.append(df, f"batch-{batch_id}")

    def replace_folders(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._rewrite(repartition_for_write(df), None)

    def rewrite_folders(self, df: DataFrame, expected_counts: dict[str, int]) -> None:
        """Overwrite partitions, identified by label, with rows read from this same table.

        Writes one file per task and partition, and validates row counts against ``expected_counts``
        before committing. A partition with an expected count of zero is emptied.
        """
        self._rewrite(df, expected_counts)

    def replaced_files(self) -> Location:
        """Return the location of replaced files. A purge is permanent once it is cleared."""
        return self._log.replaced_files

    def recover(self) -> None:
        """Move out files left by an interrupted write or replaced by a committed one."""
        if self.has_sink_log():
            raise ValueError(
                f"{self.location.path} belongs to a streaming file sink, whose log would not know "
                "other files; land it without that sink, or copy its hours to a new table"
            )
        self._log.set_aside_uncommitted(_FOLDER_GLOB)
        head = self._log.head()

        def clean_up_partition(partition_path: str) -> None:
            folder = self.location / partition_path
            for file in folder.names():
                if not file.startswith(file_prefix(head.rewrite)):
                    self._log.set_aside(folder / file)

        if replaced_partitions := self._unswept(head):
            # Use threads because these file system calls are I/O-bound.
            with ThreadPoolExecutor(_MAX_CONCURRENT_CLEANUPS) as pool:
                list(pool.map(clean_up_partition, replaced_partitions.values()))
            self._rewrite_note(head.rewrite, "swept").touch()

    def _rewrite(self, df: DataFrame, expected_counts: dict[str, int] | None) -> None:
        self.recover()
        try:
            write_id = self._write(df)
            written_stats = _collect_partition_stats(
                self._all_files().filter(is_from_write(write_id))
            )
            emptied_stats = (
                []
                if expected_counts is None
                else self._verified(written_stats, expected_counts)
            )
            replaced_partitions = {
                stats.label: stats.name for stats in (*written_stats, *emptied_stats)
            }
            self._refuse_to_drop_columns(replaced_partitions.values())
            self._rewrite_note(write_id, "json").write_text(
                json.dumps(replaced_partitions)
            )
            self._log.commit(write_id, is_rewrite=True)
        finally:
            self.recover()

    def _verified(
        self, written_stats: list[PartitionStats], expected_counts: dict[str, int]
    ) -> list[PartitionStats]:
        """Validate a rewrite's row counts and return statistics for the partitions it empties."""
        empty_labels = [label for label, count in expected_counts.items() if not count]
        if (
            dict.fromkeys(empty_labels, 0)
            | {stats.label: stats.rows for stats in written_stats}
            != expected_counts
        ):
            raise RuntimeError(
                f"rewritten folders of {self.location.path} fail their row counts"
            )
        return (
            _collect_partition_stats(self.read_folders(empty_labels))
            if empty_labels
            else []
        )

    def _rewrite_note(self, write_id: int, extension: str) -> Location:
        return self._log.location / "rewrites" / f"{write_id}.{extension}"

    def _unswept(self, head: WriteLogHead) -> dict[str, str]:
        """Return a label-to-path mapping of partitions that may still contain replaced files."""
        if not head.rewrite or self._rewrite_note(head.rewrite, "swept").exists():
            return {}
        return json.loads(self._rewrite_note(head.rewrite, "json").read_text())

    def _refuse_to_drop_columns(self, partition_paths: Collection[str]) -> None:
        if self.file_format == "parquet" and partition_paths:
            stored_columns = self._column_names(
                [(self.location / path).path for path in partition_paths]
            )
            if undeclared := sorted(stored_columns.difference(self.schema.names)):
                raise ValueError(
                    f"rewriting would drop the undeclared columns {undeclared}"
                )

    def _column_names(self, paths: Sequence[str]) -> set[str]:
        """Return the column names across all files, reading incompatible schemas separately."""
        reader = self.spark.read.option("recursiveFileLookup", True)
        try:
            return set(reader.parquet(*paths, mergeSchema=True).columns)
        except Py4JJavaError as error:
            if "CANNOT_MERGE" not in str(error):
                raise
        input_files = reader.schema(self.schema).parquet(*paths).inputFiles()
        files = sorted(
            map(unquote, input_files), key=lambda file: file.rpartition("/")[2]
        )
        midpoint = len(files) // 2
        return self._column_names(files[:midpoint]) | self._column_names(
            files[midpoint:]
        )

    def _write(self, df: DataFrame) -> int:
        """Write rows without committing them, and return the write ID to commit."""
        write_id = self._log.begin()
        options = {
            **self.options,
            **self._log.writer_options(write_id),
            **_OUTPUT_COMMITTER_OPTIONS,
        }
        writer = df.select(*map(named, self.schema.names)).write.format(
            self.file_format
        )
        writer = (
            writer.options(**options).partitionBy(*PARTITION_COLUMNS).mode("append")
        )
        with session_settings(df.sparkSession, WRITE_SETTINGS):
            writer.save(self.location.path)
        return write_id


def _collect_partition_stats(df: DataFrame) -> list[PartitionStats]:
    label = partition_label().alias("label")
    by_file = df.groupBy(label, "_metadata.file_path", "_metadata.file_size")
    by_partition = by_file.count().groupBy("label")
    totals_df = by_partition.agg(
        F.min("file_path"), F.sum("count"), F.count("*"), F.sum("file_size")
    )
    return [
        PartitionStats(label, unquote(_extract_partition_path(file)), *counts)
        for label, file, *counts in sorted(totals_df.collect())
    ]


def _extract_partition_path(file_path: str) -> str:
    """Return the ``year=/month=/day=/hour=`` part of a data file's path."""
    return "/".join(file_path.split("/")[-len(PARTITION_COLUMNS) - 1 : -1])
