"""Decode and deduplicate changes: records of a row change at a known position in the source log.

A change has the op c (insert), r (snapshot read), u (update) or d (delete), a row image (``before``
for a delete, else ``after``), a commit time and a position (file, pos, row). Log order is by
position, then partition and offset. Changes with the same topic, key, op and position are
duplicates, redelivered after a crash; keyless snapshot reads are never treated as duplicates.

Every reduction here uses partial aggregation, so hot keys are reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, unix_millis, when

from rowtide.frames import all_not_null, first_per_key, as_struct
from rowtide.functions.typed_text import parse_as, read_member
from rowtide.operators.envelopes import Fields, with_envelope
from rowtide.specs import TableSpec

POSITION_COLUMNS = ("log_file", "log_pos", "log_row")
DELIVERY_COLUMNS = ("record_partition", "record_offset")
LOG_ORDER = (*POSITION_COLUMNS, *DELIVERY_COLUMNS)
# The most selective column comes first because Spark sorts by a prefix of the first grouping key.
DEDUP_KEYS = ("log_pos", "log_row", "log_file", "record_key", "op", "topic")
CHANGE_COLUMNS = ("topic", "record_key", "op", *LOG_ORDER, "commit_time")
NO_FIELDS = ()

LOG_ORDER_SCHEMA = "log_file string, log_pos bigint, log_row bigint, record_partition int, record_offset bigint"
KEYLESS_READ_ID_SCHEMA = "lone_read struct<record_partition int, record_offset bigint>"


def is_delete() -> Column:
    """Return whether a change is a delete."""
    return col("op") == "d"


def lag_millis() -> Column:
    """Return the lag in milliseconds from a change's commit to the publication of its record."""
    return unix_millis("record_time") - unix_millis("commit_time")


def with_change_columns(
    records: DataFrame,
    fields: Fields = None,
    envelope_fields: Sequence[str] = (),
    exact_numbers: bool = True,
) -> DataFrame:
    """Decode every record and add ``image``, the log position, ``commit_time`` and ``is_change``.

    ``fields`` and ``exact_numbers`` are passed to :func:`with_envelope`; use ``NO_FIELDS`` if the
    image contents aren't needed. ``envelope_fields`` lists additional envelope fields to decode.
    """
    envelope_fields = ("before", "after", "source", "op", *envelope_fields)
    decoded = with_envelope(
        records, envelope_fields, fields, exact_numbers
    ).withColumns(
        {
            "image": expr("IF(op = 'd', before, after)"),
            "log_file": read_member("source", "file", "text"),
            "log_pos": read_member("source", "pos", "bigint"),
            "log_row": read_member("source", "row", "bigint"),
            "commit_time": read_member("source", "ts_ms", "epoch_millis"),
        }
    )
    is_complete = all_not_null(["op", "image", *POSITION_COLUMNS, "commit_time"])
    return decoded.withColumn(
        "is_change", is_complete & expr("op IN ('c', 'r', 'u', 'd')")
    )


def decode_changes(
    records: DataFrame,
    fields: Fields = None,
    envelope_fields: Sequence[str] = (),
    exact_numbers: bool = True,
) -> DataFrame:
    """Decode records with :func:`with_change_columns` and keep the changes, including duplicates."""
    return (
        with_change_columns(records, fields, envelope_fields, exact_numbers)
        .filter("is_change")
        .drop("is_change")
    )


def decode_typed_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return ``CHANGE_COLUMNS`` and the typed row image of every change."""
    return decode_changes(records, spec.fields).select(
        *CHANGE_COLUMNS, *spec.typed("image")
    )


def has_key(spec: TableSpec) -> Column:
    """Return whether all key columns of a typed change are present and were parsed successfully."""
    if not spec.key_fields:
        raise ValueError(f"{spec.path} declares no key")
    return all_not_null(spec.key_columns)


def keyless_read_id() -> Column:
    """Return a unique ID for keyless snapshot reads, which share a log position; otherwise null."""
    return when(
        (col("op") == "r") & col("record_key").isNull(), as_struct(DELIVERY_COLUMNS)
    )


def deduplicate_changes(changes: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the first delivery of each change, separately for each value of the ``within`` columns.

    All columns are shuffled, so select only the required ones first.
    """
    with_read_id = changes.withColumn("lone_read", keyless_read_id())
    return first_per_key(
        with_read_id, (*DEDUP_KEYS, "lone_read", *within), DELIVERY_COLUMNS
    ).drop("lone_read")


def extract_change_metadata(records: DataFrame) -> DataFrame:
    """Extract each change's operation, timestamps, log position, transaction and SQL statement."""
    source = col("source")
    transaction = col("transaction")
    return decode_changes(records, NO_FIELDS, ("ts_ms", "transaction")).select(
        "topic",
        *DELIVERY_COLUMNS,
        "op",
        parse_as(col("ts_ms"), "epoch_millis").alias("capture_time"),
        "commit_time",
        source["db"].alias("db_name"),
        source["table"].alias("tbl_name"),
        source["snapshot"].eqNullSafe("true").alias("is_snapshot"),
        source["gtid"].alias("gtid"),
        *POSITION_COLUMNS,
        source["query"].alias("sql_text"),
        transaction["id"].alias("txn_id"),
        parse_as(transaction["total_order"], "bigint").alias("txn_order"),
    )
