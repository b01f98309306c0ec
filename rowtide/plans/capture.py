"""Change data capture (CDC) jobs that turn source tables and database logs into feeds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, get, map_values

from rowtide.catalog import JOB, LANDED_JOB, SCHEDULER_SERVER
from rowtide.frames import lookup_join, as_struct
from rowtide.functions.typed_text import parse_as
from rowtide.operators.capture import (
    POSITION_MEMBERS,
    LogPosition,
    WireFormat,
    diff_dumps,
)
from rowtide.operators.changes import (
    DELIVERY_COLUMNS,
    POSITION_COLUMNS,
    is_delete,
    decode_typed_changes,
)
from rowtide.operators.envelopes import (
    key_text,
    member_count,
    value_text,
    with_envelope,
)
from rowtide.operators.published import decode_log_records
from rowtide.plans import inputs, outputs
from rowtide.publishing import CapturedTable, Publisher, capture_and_land
from rowtide.sources.database import FileTable
from rowtide.sources.records import RecordFolder
from rowtide.storage.scratch import Workspace
from rowtide.streaming.capture import SnapshotThenStream

OLD_DUMP_POSITION = LogPosition("log.000991", 1_454_400_000)

# Key columns for each table in the trade database.
_TRADE_KEYS = {
    "customer": ("c_custkey",),
    "orders": ("o_orderkey",),
    "lineitem": (),
    "nation": ("n_nationkey",),
}
_TRADE_DUMP_TIME = datetime(2025, 1, 1, tzinfo=UTC)

# Envelope formats expected by each feed's consumers.
_EDGE_LOG_FORMAT = WireFormat("edge", omitted=("ts_ms", "file", "row"))
_JOB_SNAPSHOT_FORMAT = WireFormat(SCHEDULER_SERVER, omitted=POSITION_MEMBERS)
_TRADE_SNAPSHOT_FORMAT = WireFormat(
    "src", epoch_times=True, transactions=False, omitted=("snapshot", *POSITION_MEMBERS)
)


def _create_feed(spark: SparkSession) -> RecordFolder:
    return RecordFolder(outputs.create_output_path(spark, "published"))


def _with_key_value_text(df: DataFrame) -> DataFrame:
    return df.withColumns({"key_text": key_text(), "value_text": value_text()})


def publish_row_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shop database's logged row changes as keyed envelopes, and read them back."""
    feed = _create_feed(spark)
    Publisher(spark, feed, _EDGE_LOG_FORMAT).publish_log(
        inputs.table(spark, data_dir, "row_events"),
        inputs.specs(spark, data_dir),
        ["shop"],
    )
    return decode_log_records(feed.replay(spark)).select(
        "log_pos",
        "is_tombstone",
        "topic",
        "key_text",
        "op",
        "ts_ms",
        "before_fields",
        "after_fields",
        "value_text",
    )


def snapshot_then_follow(
    spark: SparkSession, data_dir: str, position: LogPosition = OLD_DUMP_POSITION
) -> DataFrame:
    """Snapshot the old job dump at its log position, stream later changes, and read both back."""
    feed = _create_feed(spark)
    job = SnapshotThenStream(
        Publisher(spark, feed, WireFormat(SCHEDULER_SERVER)),
        outputs.create_available_now_target(spark, "capture"),
        JOB,
        FileTable(inputs.get_input_path(data_dir, "job_dump_old")),
        position,
        inputs.OLD_DUMP_TIME,
    )
    job.run(inputs.read_batched_stream(spark, data_dir, "job_feed"))
    published_df = decode_typed_changes(feed.replay(spark), JOB).drop(
        "topic", "record_key", *DELIVERY_COLUMNS
    )
    with Workspace(spark, "followed") as workspace:
        changes_df = workspace.result(published_df)
    latest_positions_df = changes_df.groupBy("id").agg(
        F.max(as_struct(POSITION_COLUMNS)).alias("newest")
    )
    is_current = ~is_delete() & (as_struct(POSITION_COLUMNS) == col("newest"))
    return lookup_join(changes_df, latest_positions_df, ["id"]).select(
        *changes_df.columns, is_current.alias("is_current")
    )


def snapshot_job_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every row of the old job dump as a snapshot read event, and decode the records."""
    feed = _create_feed(spark)
    dump = CapturedTable(
        FileTable(inputs.get_input_path(data_dir, "job_dump_old")), JOB.key_fields
    )
    publisher = Publisher(spark, feed, _JOB_SNAPSHOT_FORMAT)
    publisher.snapshot({JOB.path: dump}, inputs.OLD_DUMP_TIME)
    decoded_df = with_envelope(feed.replay(spark), ("after", "op", "ts_ms"), JOB.fields)
    capture_time = parse_as(col("ts_ms"), "bigint").alias("ts_ms")
    return _with_key_value_text(decoded_df).select(
        *JOB.typed("after"), "topic", "key_text", "op", capture_time, "value_text"
    )


def snapshot_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish four tables with different schemas to separate topics, and read the records back."""
    feed = _create_feed(spark)
    tables = {
        f"trade.{name}": CapturedTable(
            FileTable(inputs.get_input_path(data_dir, name)), keys
        )
        for name, keys in _TRADE_KEYS.items()
    }
    Publisher(spark, feed, _TRADE_SNAPSHOT_FORMAT).snapshot(tables, _TRADE_DUMP_TIME)
    decoded_df = with_envelope(feed.replay(spark), ("after", "op"), exact_numbers=False)
    after_values = map_values("after")
    return _with_key_value_text(decoded_df).select(
        "topic",
        "key_text",
        "op",
        parse_as(get(after_values, 0), "bigint").alias("first_field"),
        member_count("after").alias("field_count"),
        array_size(F.filter(after_values, lambda value: value.isNull())).alias(
            "null_count"
        ),
        "value_text",
    )


def capture_dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the old and new job dumps, and write the resulting inserts, updates and deletes."""
    old_df, new_df = (
        inputs.table(spark, data_dir, name) for name in ("job_dump_old", "job_dump_new")
    )
    image_columns = (
        col(image)[name].alias(f"{image}_{name}")
        for image in ("before", "after")
        for name in JOB.value_columns
    )
    changes_df = diff_dumps(old_df, new_df, JOB.key_columns).select(
        "id", "op", *image_columns
    )
    return outputs.stored(changes_df, "dump-changes")


def capture_and_land_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the job table, capture its later changes, publish both and land them by hour."""
    dumps = {
        inputs.OLD_DUMP_TIME: FileTable(
            inputs.get_input_path(data_dir, "job_dump_old")
        ),
        inputs.NEW_DUMP_TIME: FileTable(
            inputs.get_input_path(data_dir, "job_dump_new")
        ),
    }
    publisher = Publisher(
        spark, _create_feed(spark), WireFormat(SCHEDULER_SERVER, wrapped=True)
    )
    target = outputs.create_available_now_target(spark, "landed-jobs")
    return capture_and_land(publisher, LANDED_JOB, dumps, target).read()
