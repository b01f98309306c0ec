"""Decode the records published from a log and map them back to their log events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from rowtide.functions.json_text import object_at, parse_object
from rowtide.functions.typed_text import parse_as
from rowtide.operators.changes import DELIVERY_COLUMNS, is_delete
from rowtide.operators.envelopes import (
    unwrapped_key_text,
    key_text,
    member_count,
    value_text,
    with_envelope,
)
from rowtide.operators.ordered import offset_order_window


def decode_log_records(records: DataFrame) -> DataFrame:
    """Add each record's ``log_pos``, unwrapped key and value, and envelope metadata.

    A tombstone has no value, so it inherits the log position of the delete just before it. Only
    tombstones and candidate deletes take part in that join.
    """
    delete_candidates = records.filter(col("record_value").contains(b'"op":"d"'))
    delete_positions = (
        with_envelope(delete_candidates, ("source", "op"), exact_numbers=False)
        .filter("op = 'd'")
        .withColumns(
            {"record_offset": col("record_offset") + 1, "delete_pos": _position()}
        )
        .select("topic", *DELIVERY_COLUMNS, "delete_pos")
    )
    join_keys = ["topic", *DELIVERY_COLUMNS]
    tombstones = records.filter("record_value IS NULL").join(
        delete_positions, join_keys, "left"
    )
    all_records = records.filter("record_value IS NOT NULL").unionByName(
        tombstones, True
    )
    decoded = _decode_records(all_records)
    return decoded.withColumn("log_pos", coalesce("log_pos", "delete_pos")).drop(
        "delete_pos"
    )


def _position() -> Column:
    return parse_as(col("source.pos"), "bigint")


def _decode_records(records: DataFrame) -> DataFrame:
    """Add the columns of :func:`decode_log_records`, leaving ``log_pos`` null for tombstones."""
    envelope_fields = ("before", "after", "source", "op", "ts_ms")
    payload = when(col("form") == "wrapped", object_at(value_text(), "$.payload"))
    return with_envelope(records, envelope_fields, exact_numbers=False).select(
        *records.columns,
        _position().alias("log_pos"),
        (col("form") == "tombstone").alias("is_tombstone"),
        unwrapped_key_text().alias("key_text"),
        "op",
        parse_as(col("ts_ms"), "bigint").alias("ts_ms"),
        member_count("before").alias("before_fields"),
        member_count("after").alias("after_fields"),
        payload.otherwise(value_text()).alias("value_text"),
    )


def number_log_records(records: DataFrame) -> DataFrame:
    """Decode records and number them within their event (``step_no``) and key (``key_seq``).

    Decoding is as in :func:`decode_log_records`. ``key_fields`` lists the fields in the schema of a
    wrapped key. The records are read only once: a tombstone has the same key as its delete, so the
    window that numbers them also supplies the tombstone's log position.
    """
    key_window = offset_order_window(["topic", "record_partition", "record_key"])
    # An event has at most three records: a delete, its tombstone and an insert.
    event_window = Window.partitionBy("log_pos").orderBy(
        expr("NOT op <=> 'd'"), desc("is_tombstone")
    )
    key_schema = parse_object(
        key_text(), "schema struct<fields array<struct<field string>>>"
    )["schema"]
    numbered = key_window.annotate(
        _decode_records(records),
        previous={"deleted": when(is_delete(), struct("record_offset", "log_pos"))},
        sum_before={"earlier": lit(1)},
    )
    follows_delete = expr("is_tombstone AND deleted.record_offset = record_offset - 1")
    log_pos = when(follows_delete, col("deleted.log_pos")).otherwise(col("log_pos"))
    return numbered.withColumn("log_pos", log_pos).select(
        "log_pos",
        row_number().over(event_window).alias("step_no"),
        "topic",
        "key_text",
        array_join(key_schema["fields"]["field"], ",").alias("key_fields"),
        expr("IF(record_key IS NULL, NULL, earlier + 1) AS key_seq"),
        "op",
        "ts_ms",
        "before_fields",
        "after_fields",
        "value_text",
    )
