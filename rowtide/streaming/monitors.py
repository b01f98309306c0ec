"""Streaming metrics over change streams: change rates, job failures and heartbeat sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    unix_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowtide.catalog import JOB
from rowtide.frames import cached, union_all
from rowtide.functions.times import period_number, utc_hour
from rowtide.operators.changes import (
    CHANGE_COLUMNS,
    NO_FIELDS,
    decode_changes,
    is_delete,
    decode_typed_changes,
)
from rowtide.storage.batches import BatchTable, KeyedTable, id_zone, time_zone
from rowtide.streaming.runner import MergeJob, StreamTarget
from rowtide.streaming.tables import DeduplicationStore

# Maps each op code to its count column.
_RATE_COLUMNS = {
    "c": "insert_count",
    "u": "update_count",
    "d": "delete_count",
    "r": "read_count",
}


class ChangeRates(MergeJob):
    """Counts inserts, updates, deletes and snapshot reads per topic and commit hour.

    The streaming aggregation has no watermark, so late changes are always counted. Its state is one
    row per topic and hour regardless of volume, so it needs only a few shuffle partitions.
    """

    SETTINGS = {"spark.sql.shuffle.partitions": "8"}

    def __init__(self, spark: SparkSession, target: StreamTarget):
        super().__init__(spark, target)
        counts_ddl = ", ".join(f"{name} bigint" for name in _RATE_COLUMNS.values())
        self._counts = KeyedTable(
            spark,
            self.table_path("counts"),
            f"topic string, window_start timestamp, {counts_ddl}",
            keys=["window_start", "topic"],
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        op_counts = (
            count_if(col("op") == op).alias(name) for op, name in _RATE_COLUMNS.items()
        )
        hour = utc_hour(col("commit_time")).alias("window_start")
        return decode_changes(records, NO_FIELDS).groupBy("topic", hour).agg(*op_counts)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return super().writer(records).outputMode("update")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id < self._counts.next_batch_id():
            # A replayed batch must still be evaluated for the aggregation to commit its state.
            batch.write.format("noop").mode("append").save()
        else:
            self._counts.append(batch, batch_id)

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._counts.read()


class FailureWindows(MergeJob):
    """Counts finished and failed jobs per host in sliding windows of commit time.

    A finish is a distinct update that transitions a job to success or failed. Each batch adds its
    net delta to the affected windows, so duplicates count once and late data is never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: StreamTarget,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(spark, target)
        self._length, self._slide = length, slide
        payload = StructType.fromDDL("hostname string, has_failed boolean")
        self._ledger = DeduplicationStore(spark, self.table_path("copies"), payload)
        self._windows = KeyedTable(
            spark,
            self.table_path("windows"),
            "hostname string, window_start timestamp, finish_count bigint, failed_count bigint",
            keys=["window_start", "hostname"],
            zone=time_zone("window_start"),
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        is_finish = (
            "after.state IN ('success', 'failed') AND NOT after.state <=> before.state"
        )
        return (
            decode_changes(records, JOB.narrowed("state", "hostname").fields)
            .filter("op = 'u'")
            .selectExpr(
                *CHANGE_COLUMNS,
                f"IF({is_finish}, after.hostname, NULL) AS hostname",
                f"IF({is_finish}, after.state = 'failed', NULL) AS has_failed",
            )
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        added, retracted = self._ledger.record(batch, batch_id)
        deltas = (
            added.withColumn("sign", lit(1))
            .unionByName(retracted.withColumn("sign", lit(-1)))
            .filter("has_failed IS NOT NULL")
            .groupBy("hostname", window("commit_time", self._length, self._slide))
            .agg(
                F.sum("sign").alias("finish_count"),
                expr("sum(IF(has_failed, sign, 0))").alias("failed_count"),
            )
            .withColumn("window_start", col("window.start"))
            .drop("window")
        )
        with cached(deltas):
            stored = self._windows.lookup(deltas[self._windows.keys], before=batch_id)
            grouped = stored.unionByName(deltas).groupBy(*self._windows.keys)
            sums = (
                F.sum(name).alias(name) for name in ("finish_count", "failed_count")
            )
            self._windows.append(grouped.agg(*sums), batch_id)

    def read(self) -> DataFrame:
        """Return the windows that contain a failure, with their ``failure_rate``."""
        failure_windows = self._windows.read().filter("failed_count > 0")
        return failure_windows.withColumn(
            "failure_rate", expr("failed_count / finish_count")
        )


class HeartbeatSessions(MergeJob):
    """Sessionizes each job's heartbeats, including sessions that are still open.

    Consecutive heartbeats in a session are at most ``gap_seconds`` apart. A batch is merged with
    its jobs' stored sessions, never with their past heartbeats, and a late heartbeat may merge two
    sessions. ``saw_end`` is false if the job stalled, died without an end date or is still running.
    """

    def __init__(
        self, spark: SparkSession, target: StreamTarget, gap_seconds: int = 300
    ):
        super().__init__(spark, target)
        self._gap_seconds = gap_seconds
        self._beats = BatchTable(
            spark,
            self.table_path("beats"),
            "id bigint, beat timestamp",
            time_zone("beat"),
        )
        self._sessions = KeyedTable(
            spark,
            self.table_path("sessions"),
            """id bigint, session_start timestamp, session_end timestamp, heartbeat_count bigint,
               saw_end boolean""",
            keys=["id", "session_start"],
            zone=id_zone("id"),
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return (
            decode_typed_changes(records, JOB.narrowed("end_date", "latest_heartbeat"))
            .filter(~is_delete())
            .selectExpr(
                "id", "latest_heartbeat AS beat", "end_date IS NOT NULL AS saw_end"
            )
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        heartbeats = (
            batch.dropna()
            .groupBy("id", "beat")
            .agg(bool_or("saw_end").alias("saw_end"))
        )
        with cached(heartbeats):
            self._beats.append_unseen(heartbeats.select("id", "beat"), batch_id)
            unseen = self._beats.batch(batch_id)
            # A duplicate heartbeat is not counted again, but can still mark the job as ended.
            updates = union_all(
                [unseen.withColumn("is_new", lit(True)), heartbeats.filter("saw_end")]
            )
            stored = self._sessions.lookup(
                updates.select("id").distinct(), before=batch_id
            )
            merged = self._joined(stored.unionByName(self._pieces(updates)))
            self._sessions.revise(stored, merged, batch_id)

    def _pieces(self, heartbeats: DataFrame) -> DataFrame:
        """Pre-aggregate heartbeats into partial sessions, using time buckets of ``gap_seconds``.

        A job's heartbeats in one bucket always share a session, so even a hot key is reduced to at
        most one row per bucket.
        """
        time_bucket = period_number(col("beat"), self._gap_seconds).alias("period")
        return (
            heartbeats.groupBy("id", time_bucket)
            .agg(
                F.min("beat").alias("session_start"),
                F.max("beat").alias("session_end"),
                count("is_new").alias("heartbeat_count"),
                (count("saw_end") > 0).alias("saw_end"),
            )
            .drop("period")
        )

    def _joined(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions. Each job has few, so its window partition needs no splitting."""
        by_start = Window.partitionBy("id").orderBy("session_start")
        max_prior_end = F.max("session_end").over(
            by_start.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = unix_micros("session_start") - unix_micros(max_prior_end)
        return (
            partial_sessions.withColumn(
                "opens", gap_micros > self._gap_seconds * 1_000_000
            )
            .withColumn("session_no", count_if("opens").over(by_start))
            .groupBy("id", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("heartbeat_count").alias("heartbeat_count"),
                bool_or("saw_end").alias("saw_end"),
            )
            .drop("session_no")
        )

    def read(self) -> DataFrame:
        """Return all sessions recorded so far."""
        return self._sessions.read()
