"""Roll back the changes in a time range using their full before images."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    format_string,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    unix_millis,
    when,
)

from rowtide.frames import as_struct
from rowtide.functions.times import as_utc
from rowtide.operators.capture import with_tombstones
from rowtide.operators.changes import (
    CHANGE_COLUMNS,
    LOG_ORDER,
    decode_changes,
    deduplicate_changes,
)
from rowtide.operators.envelopes import image_json, key_text, with_envelope
from rowtide.sources.records import Feed
from rowtide.storage.batches import BatchTable
from rowtide.storage.scratch import Workspace


def build_undo_plan(records: DataFrame, since: datetime, until: datetime) -> DataFrame:
    """Plan the rollback of keyed rows changed from ``since`` (inclusive) to ``until`` (exclusive).

    Returns one row per ``topic`` and ``key_text`` with a net change, giving the ``undo_op``, the
    row to restore (``restore_json``) and the row it replaces (``replaced_json``). ``status`` is
    no_image if the before image is missing, conflict if the row changed again later, else ready.
    """
    should_undo = (
        (col("op") != "r")
        & (col("commit_time") >= as_utc(since))
        & (col("commit_time") < as_utc(until))
    )
    changes = decode_changes(records, ()).select(
        *CHANGE_COLUMNS, when(should_undo, col("record_value")).alias("undone")
    )
    log_order = as_struct(LOG_ORDER)
    change_struct = struct("op", "undone")
    undone_order = when(col("undone").isNotNull(), log_order)
    boundary_changes = (
        deduplicate_changes(changes)
        .groupBy(key_text().alias("key_text"), "topic")
        .agg(
            count("undone").alias("undone_count"),
            min_by(change_struct, undone_order).alias("first"),
            max_by(change_struct, undone_order).alias("last"),
            (F.max(log_order) > F.max(undone_order)).alias("goes_on"),
        )
        .filter("key_text IS NOT NULL AND undone_count > 0")
    )
    # Decode images only for each key's first and last change in the time range.
    images = _with_image(
        _with_image(boundary_changes, "first", "before", "c"), "last", "after", "d"
    )
    comparison_sql = "map_zip_with(before, after, (name, old, new) -> old <=> new)"
    differing_fields_sql = (
        f"map_filter({comparison_sql}, (name, is_same) -> NOT is_same)"
    )
    return (
        images.withColumn(
            "differing_count", expr(f"array_size(map_keys({differing_fields_sql}))")
        )
        .filter("NOT (first.op = 'c' AND last.op = 'd') AND NOT differing_count <=> 0")
        .selectExpr(
            "topic",
            "key_text",
            "CASE WHEN first.op = 'c' THEN 'd' WHEN last.op = 'd' THEN 'c' ELSE 'u' END AS undo_op",
            """CASE WHEN first.op = 'u' AND before IS NULL THEN 'no_image'
                    WHEN goes_on THEN 'conflict' ELSE 'ready' END AS status""",
            "undone_count",
            "differing_count",
            "before_json AS restore_json",
            "after_json AS replaced_json",
        )
    )


def undo_period(
    records: DataFrame,
    since: datetime,
    until: datetime,
    feed: Feed,
    quarantine_table: str,
) -> DataFrame:
    """Publish the ready rows of :func:`build_undo_plan` as keyed envelopes for the source to apply.

    The other rows are written to ``quarantine_table`` with their status. Returns the full plan.
    """
    spark = records.sparkSession
    with Workspace(spark, "undo") as workspace:
        plan = workspace.result(build_undo_plan(records, since, until))
    BatchTable(spark, quarantine_table, plan.schema).replace(
        plan.filter("status <> 'ready'")
    )
    envelope = format_string(
        '{"before":%s,"after":%s,"source":null,"op":"%s","ts_ms":%d,"transaction":null}',
        expr("coalesce(replaced_json, 'null')"),
        expr("coalesce(restore_json, 'null')"),
        "undo_op",
        unix_millis(current_timestamp()),
    )
    messages = plan.filter("status = 'ready'").select(
        "topic",
        col("key_text").cast("binary").alias("record_key"),
        current_timestamp().alias("record_time"),
        monotonically_increasing_id().alias("sequence"),
        col("undo_op").alias("op"),
        envelope.alias("envelope"),
    )
    feed.publish(with_tombstones(messages, col("envelope")), presorted=True)
    return plan


def _with_image(
    df: DataFrame, change_column: str, image: str, excluded_op: str
) -> DataFrame:
    """Add an image of the change in ``change_column`` as a map and JSON; null for ``excluded_op``."""
    record_value = when(
        col(change_column)["op"] != excluded_op, col(change_column)["undone"]
    )
    decoded = with_envelope(df.withColumn("record_value", record_value), [image])
    row_json = when(col(image).isNotNull(), image_json(image))
    return decoded.withColumn(f"{image}_json", row_json).drop("record_value", "form")
