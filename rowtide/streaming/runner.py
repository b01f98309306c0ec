"""Base classes for streaming jobs: output locations, triggers and checkpoint validation."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rowtide.frames import session_settings
from rowtide.storage.locations import Location, configure_storage


@dataclass(frozen=True)
class StreamTarget:
    """Output, checkpoint and trigger configuration for a streaming job.

    ``root`` and ``checkpoint`` may be local, cluster or object-store paths; ``storage`` holds the
    file system settings that they need. Each job needs its own checkpoint, outside its output path.
    Batches run back to back, or every ``interval`` such as ``"5 seconds"``. With ``drain`` the job
    processes all available data and then stops.
    """

    root: str | Location
    checkpoint: str
    interval: str | None = None
    drain: bool = False
    storage: Mapping[str, str] = field(default_factory=dict, repr=False)


class StreamJob(ABC):
    """A job that consumes a record stream. Create a new instance to read its output or resume."""

    # A query copies the session config when it starts, so these apply only to that query.
    SETTINGS: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, target: StreamTarget):
        configure_storage(spark, target.storage)
        self.spark = spark
        self.target = target

    @abstractmethod
    def has_output(self) -> bool:
        """Return whether a previous run has written to the job's tables."""

    @abstractmethod
    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @property
    def output_path(self) -> str:
        """The job's output directory."""
        return str(self.target.root)

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint."""
        self.claim_checkpoint()
        writer = self.writer(records).option(
            "checkpointLocation", self.target.checkpoint
        )
        if self.target.drain:
            writer = writer.trigger(availableNow=True)
        elif self.target.interval:
            writer = writer.trigger(processingTime=self.target.interval)
        with session_settings(self.spark, self.SETTINGS):
            return writer.start()

    def run(self, records: DataFrame) -> None:
        """Start the job and wait until it stops."""
        query = self.start(records)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def token(self, step: int | str) -> str:
        """Return an idempotency token for a step, unique to this job and stable across restarts."""
        return f"{(Location(self.spark, self.target.checkpoint) / 'claims').names()[0]}-{step}"

    def claim_checkpoint(self) -> None:
        """Bind the checkpoint to the output, rejecting a mismatch that would silently lose rows.

        With a new checkpoint, the sink would skip batch IDs it has already committed. With another
        job's checkpoint, the source would skip records that job has already read.
        """
        checkpoint = Location(self.spark, self.target.checkpoint)
        output = Location(self.spark, self.output_path)
        if output.holds(checkpoint):
            raise ValueError(f"keep the checkpoint {checkpoint.path} outside the data")
        claims_dir = checkpoint / "claims"
        if (checkpoint / "offsets").names():
            if not any((output / marker).exists() for marker in claims_dir.names()):
                raise ValueError(
                    f"the checkpoint {checkpoint.path} belongs to another output"
                )
        elif self.has_output():
            raise ValueError(
                f"{output.path} already holds landed rows, but the checkpoint {checkpoint.path} "
                "is empty; restore it or choose a new output"
            )
        elif not any((output / marker).exists() for marker in claims_dir.names()):
            marker = output.new_child("_claim")
            marker.touch()
            (claims_dir / marker.name).touch()


class MergeJob(StreamJob):
    """A job that merges each micro-batch into stored tables.

    State is kept in those tables rather than in a state store, so no watermark is needed and late
    records are never dropped. Each table commits a batch at most once, and a retried batch reads
    the tables' pre-batch state, so the job recovers safely from a crash between two commits.
    """

    SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    # Input topics, for jobs that depend on specific source tables.
    TOPICS: tuple[str, ...] = ()

    @abstractmethod
    def prepare(self, records: DataFrame) -> DataFrame:
        """Decode, filter and project the stream, row by row."""

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of prepared rows. Must be idempotent."""

    def table_path(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.target.root}/{name}"

    def has_output(self) -> bool:
        return bool(Location(self.spark, self.target.root).glob("*/_commits"))

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return self.prepare(records).writeStream.foreachBatch(self.apply_batch)
