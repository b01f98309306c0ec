"""Scratch space and outputs, in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate tables go to its ``scratch`` folder, which can have a retention rule of its own.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rowtide.frames import session_settings
from rowtide.storage.locations import Location

OUTPUT_ROOT_SETTING = "spark.rowtide.output.dir"

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Limit the Arrow batch size: a task that sends large rows to Python buffers several batches off-heap.
_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "16m"}


def scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch location accessible to all executors."""
    return (Location(spark, _shared_folder(spark)) / "scratch").new_child(prefix)


def output_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique location for persistent output.

    Uses the configured output root, falling back to the shared ``outputs`` directory.
    """
    root = (
        spark.conf.get(OUTPUT_ROOT_SETTING, None) or f"{_shared_folder(spark)}/outputs"
    )
    return Location(spark, root).new_child(prefix)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='rowtide-')}"


def materialize(frame: DataFrame, location: Location | None = None) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates its lineage in a way that tolerates executor loss, avoids reparsing JSON for each
    consumer, and gives the planner accurate size statistics.
    """
    spark = frame.sparkSession
    path = (location or scratch_location(spark, "stage")).path
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """:func:`materialize` a DataFrame and delete its files when the context exits."""
    location = scratch_location(frame.sparkSession, "stage")
    try:
        yield materialize(frame, location)
    finally:
        location.discard()


class Workspace:
    """A context manager that stores an operator's intermediate tables and deletes them on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark, self._purpose = spark, prefix
        self.location = scratch_location(spark, prefix)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.location.discard()

    def store(self, frame: DataFrame) -> DataFrame:
        """:func:`materialize` a DataFrame until the context exits, and delete its shuffle files now."""
        return self._write(frame, self.location.new_child("table"))

    def result(self, frame: DataFrame) -> DataFrame:
        """Write the operator's result like :meth:`store`, but keep it after the context exits."""
        return self._write(
            frame, scratch_location(self._spark, f"{self._purpose}-result")
        )

    def releasing_shuffles(self) -> AbstractContextManager[None]:
        """Return a context in which each write deletes its shuffle files on completion."""
        return session_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS)

    def _write(self, frame: DataFrame, location: Location) -> DataFrame:
        with session_settings(
            self._spark, _SHUFFLE_CLEANUP_SETTINGS | _ARROW_BATCH_SETTINGS
        ):
            frame.write.option("parquet.compression.codec.zstd.level", 1).parquet(
                location.path, compression="zstd"
            )
        return self._spark.read.schema(frame.schema).parquet(location.path)


class IterationCheckpointer:
    """Checkpoints each iteration of a loop to a workspace, retaining only the latest checkpoint."""

    def __init__(self, workspace: Workspace) -> None:
        self._work = workspace
        self._location: Location | None = None

    def save(self, frame: DataFrame) -> DataFrame:
        """Checkpoint the next state. Previously returned DataFrames can no longer be read."""
        location = self._work.location.new_child("iteration")
        checkpoint = materialize(frame, location)
        if self._location:
            self._location.discard()
        self._location = location
        return checkpoint
