"""Maintenance of landed tables: backfill, compaction, purging and repartitioning.

Each job rewrites only the affected partitions. It holds one small entry per partition in memory,
which is less than the file listing Spark holds for any read of the table.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate, batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    lit,
    timestamp_seconds,
    xxhash64,
)

from rowtide.frames import local_frame, lookup_join, named, anti_join
from rowtide.functions.times import (
    PARTITION_COLUMNS,
    HOUR_SECONDS,
    partition_start_time,
    period_number,
    utc_day,
)
from rowtide.operators.envelopes import after_rows, with_hourly_partition_columns
from rowtide.specs import TableSpec
from rowtide.storage.hourly import (
    PartitionStats,
    HourlyTable,
    repartition_for_write,
    partition_label,
)
from rowtide.storage.scratch import Workspace

# Partitions are rewritten in batches to bound staging space and the size of broadcast plans.
PARTITIONS_PER_BATCH = 1000
DEFAULT_FILE_BYTES = 128 << 20


def count_late_writes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the rows per hourly partition that arrived after its hour, and a day or more after."""
    rows = after_rows(records, spec.narrowed(spec.time_field), ["record_time"])
    hourly_writes = rows.groupBy(
        period_number(spec.folder_time(), HOUR_SECONDS).alias("folder_hour"),
        period_number(col("record_time"), HOUR_SECONDS).alias("write_hour"),
    ).agg(
        F.count("*").alias("rows"),
        F.min("record_time").alias("first_write"),
        F.max("record_time").alias("last_write"),
    )
    return (
        hourly_writes.groupBy(
            timestamp_seconds(col("folder_hour") * HOUR_SECONDS).alias("start_hour")
        )
        .agg(
            F.sum("rows").alias("row_count"),
            expr("sum(IF(write_hour > folder_hour, rows, 0))").alias("late_rows"),
            expr("sum(IF(write_hour > folder_hour + 24, rows, 0))").alias(
                "day_late_rows"
            ),
            F.count("*").alias("write_hours"),
            F.min("first_write").alias("first_write"),
            F.max("last_write").alias("last_write"),
        )
        .filter("start_hour IS NOT NULL")
    )


def backfill_days(
    table: HourlyTable,
    records: DataFrame,
    spec: TableSpec,
    start_date: date,
    end_date: date,
    extra_columns: Mapping[str, Column] | None = None,
) -> None:
    """Rebuild the partitions from ``start_date`` through ``end_date`` (UTC) from replayed records.

    Missing partitions are added, and other days are untouched. A partition with no replayed rows is
    also untouched, since its records may have expired from the topic. The backfill is idempotent.
    ``extra_columns`` supplies the columns that come from neither a record nor its row.
    """
    metadata_names = [
        name
        for name in table.schema.names
        if name not in (*spec.columns, *PARTITION_COLUMNS)
    ]
    metadata_cols = [
        (extra_columns or {}).get(name, named(name)).alias(name)
        for name in metadata_names
    ]
    rows = after_rows(records, spec, metadata_cols).filter(
        utc_day(spec.folder_time()).between(start_date, end_date)
    )
    table.replace_folders(with_hourly_partition_columns(rows, spec))


def compact(
    table: HourlyTable, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> list[PartitionStats]:
    """Compact every partition that has more files than the target file size requires.

    Row counts are verified before any file is replaced, and an interrupted run is safe to retry.
    Returns the stats of all partitions before compaction.
    """
    table.recover()
    stats = table.folder_stats()
    target_file_counts = {
        partition.label: math.ceil(partition.size / target_file_bytes)
        for partition in stats
    }
    fragmented = [
        partition
        for partition in stats
        if partition.files > target_file_counts[partition.label]
    ]
    for batch in batched(fragmented, PARTITIONS_PER_BATCH):
        file_counts = {
            partition.label: target_file_counts[partition.label] for partition in batch
        }
        num_tasks = math.ceil(
            sum(partition.size for partition in batch) / target_file_bytes
        )
        rows = _repartition_by_file_count(
            table.read_folders(file_counts), file_counts, num_tasks
        )
        table.rewrite_folders(
            rows, {partition.label: partition.rows for partition in batch}
        )
    return stats


def _repartition_by_file_count(
    df: DataFrame, file_counts: dict[str, int], num_tasks: int
) -> DataFrame:
    """Distribute each table partition's rows evenly across one task per target file."""
    spark = df.sparkSession
    plan = [
        {"_label": label, "_files": count, "_end": end}
        for (label, count), end in zip(
            file_counts.items(), accumulate(file_counts.values())
        )
    ]
    plan_df = local_frame(spark, plan, "_label string, _files int, _end int")
    row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    return (
        df.withColumns({"_label": partition_label(), "_draw": row_hash})
        .join(broadcast(plan_df), "_label")
        .repartitionById(
            max(num_tasks, spark.sparkContext.defaultParallelism),
            expr("int(_end - pmod(_draw, _files))"),
        )
    )


def purge_keys(table: HourlyTable, keys_to_purge: DataFrame) -> DataFrame:
    """Hard-delete every row whose key is in ``keys_to_purge``, a DataFrame of key columns.

    Partitions without matching rows are untouched. Returns ``start_hour``, ``rows_before``,
    ``rows_erased``, ``rows_after`` (read back from the table) and ``rows_pending`` for each
    partition that had rows. If this run didn't create the table, purged rows count as pending
    rather than erased: readers no longer see them, but they remain on disk until the table's owner
    deletes its ``replaced_files()``.
    """
    table.recover()
    key_columns = keys_to_purge.columns
    keys_to_purge = keys_to_purge.select(
        *(named(k).try_cast(table.schema[k].dataType).alias(k) for k in key_columns)
    )
    with Workspace(table.spark, "purge") as workspace:
        keys_to_purge = workspace.store(
            keys_to_purge.dropna().distinct().withColumn("_is_doomed", lit(True))
        )
        purge_counts = workspace.result(
            table.read()
            .groupBy(*PARTITION_COLUMNS, *map(named, key_columns))
            .agg(F.count("*").alias("_rows"))
            .join(keys_to_purge, key_columns, "left")
            .groupBy(
                partition_label().alias("label"),
                partition_start_time().alias("start_hour"),
            )
            .agg(
                F.sum("_rows").alias("rows_before"),
                expr("sum(IF(_is_doomed, _rows, 0))").alias("removed"),
            )
        )
        affected_partitions = purge_counts.filter("removed > 0").selectExpr(
            "label", "rows_before - removed"
        )
        for batch in map(
            dict, batched(sorted(affected_partitions.collect()), PARTITIONS_PER_BATCH)
        ):
            retained_rows = anti_join(
                table.read_folders(batch), keys_to_purge.drop("_is_doomed")
            )
            table.rewrite_folders(repartition_for_write(retained_rows), batch)
    remaining_counts = table.read().groupBy(partition_label().alias("label")).count()
    erased_sql, pending_sql = (
        ("removed", "0L") if table.location.is_own else ("0L", "removed")
    )
    return purge_counts.join(remaining_counts, "label", "left").selectExpr(
        "start_hour",
        "rows_before",
        f"{erased_sql} AS rows_erased",
        "coalesce(count, 0) AS rows_after",
        f"{pending_sql} AS rows_pending",
    )


def repartition_by_hour(
    df: DataFrame,
    old_partition_columns: Sequence[str],
    spec: TableSpec,
    target_table: HourlyTable,
) -> DataFrame:
    """Write rows to the partition for their UTC hour, regardless of ``old_partition_columns``.

    Returns one row per pair of old and new partitions between which rows moved, with
    ``moved_rows`` and the new partition's ``rows_after`` (read back from the table).
    """
    partitioned = with_hourly_partition_columns(df, spec)
    target_table.replace_folders(partitioned)
    moved_counts = (
        partitioned.filter(array(*old_partition_columns) != array(*PARTITION_COLUMNS))
        .groupBy(*old_partition_columns, *PARTITION_COLUMNS)
        .agg(F.count("*").alias("moved_rows"))
    )
    row_counts = (
        target_table.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count("*").alias("rows_after"))
    )
    return lookup_join(moved_counts, row_counts, PARTITION_COLUMNS)
