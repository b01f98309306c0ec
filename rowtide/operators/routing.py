"""Filter, re-key, compact and sample records by topic and key."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from rowtide.frames import as_struct
from rowtide.functions.times import ISO_MICROS_OPTIONS
from rowtide.functions.topics import (
    matches_any,
    partition_for,
    table_path_of,
    topic_for,
    topic_parts,
)
from rowtide.functions.typed_text import read_member
from rowtide.operators.changes import DELIVERY_COLUMNS, LOG_ORDER, decode_changes
from rowtide.sources.records import RECORD_COLUMNS
from rowtide.specs import Field


def include_databases(records: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Keep records whose database name fully matches a pattern, and add the topic name's parts."""
    return records.withColumns(topic_parts(col("topic"))).filter(
        col("tbl_name").isNotNull() & matches_any(col("db_name"), patterns)
    )


def include_tables(records: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Add ``table_path`` (``database.table``) and keep records where it fully matches a pattern."""
    return with_table_path(records).filter(matches_any(col("table_path"), patterns))


def with_table_path(records: DataFrame) -> DataFrame:
    """Add ``table_path``, the ``database.table`` parsed from each record's topic."""
    return records.withColumn("table_path", table_path_of(col("topic")))


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Drop records with a null value, keeping the delete events that precede them."""
    return records.filter(col("record_value").isNotNull())


def rekey(
    records: DataFrame, key_fields: Sequence[Field], server: str, num_partitions: int
) -> DataFrame:
    """Assign each change a ``new_topic`` on another server, a ``new_key`` and a ``new_partition``.

    The key is read from the change's row image (``before`` for a delete). Equal keys get the same
    partition number in all topics. Changes without a parsable key are distributed evenly.
    """
    key_values = [
        read_member("image", field.name, field.type).alias(field.name)
        for field in key_fields
    ]
    has_complete_key = reduce(and_, (value.isNotNull() for value in key_values))
    new_key = when(has_complete_key, to_json(struct(*key_values), ISO_MICROS_OPTIONS))
    partition_key = coalesce("new_key", col("record_offset").cast("string"))
    return (
        decode_changes(records, tuple(key_fields))
        .select(
            "topic",
            *DELIVERY_COLUMNS,
            "op",
            "record_value",
            "record_time",
            as_struct([*LOG_ORDER, "topic"]).alias("sequence"),
            topic_for(server, table_path_of(col("topic"))).alias("new_topic"),
            new_key.alias("new_key"),
        )
        .withColumn("new_partition", partition_for(partition_key, num_partitions))
    )


def build_rekeyed_messages(rekeyed: DataFrame) -> DataFrame:
    """Convert :func:`rekey` output to messages to publish in log order, with values unchanged."""
    return rekeyed.selectExpr(
        "new_topic AS topic",
        "binary(new_key) AS record_key",
        "new_partition AS record_partition",
        "record_value",
        "record_time",
        "sequence",
    )


def compact_topic(records: DataFrame) -> DataFrame:
    """Return the latest record per partition and key of one topic, with its ``replaced_count``.

    A tombstone removes its key, and records with a null key are dropped. Values are never parsed.
    """
    latest_record = max_by(as_struct(RECORD_COLUMNS[1:]), "record_offset").alias(
        "newest"
    )
    return (
        records.filter(col("record_key").isNotNull())
        .groupBy(
            xxhash64("record_key").alias("key_hash"), "record_key", "record_partition"
        )
        .agg(latest_record, (count("*") - 1).alias("replaced_count"))
        .select("record_key", "newest.*", "replaced_count")
        .transform(drop_tombstones)
    )


def sample_keys(records: DataFrame, one_in: int) -> DataFrame:
    """Keep all records for about one key in ``one_in``, sampled by key hash. Drop null keys."""
    # Salt the hash so the sample is independent of partitions derived from the same key.
    bucket = pmod(xxhash64(lit("sample"), "record_key"), lit(one_in))
    return records.filter(col("record_key").isNotNull() & (bucket == 0))
