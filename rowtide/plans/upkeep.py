"""Maintenance jobs that inspect and repair landing tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.catalog import JOB
from rowtide.operators import upkeep
from rowtide.operators.changes import is_delete, decode_typed_changes
from rowtide.operators.envelopes import with_hourly_partition_columns
from rowtide.operators.replicas import get_deleted_keys
from rowtide.plans import inputs, outputs
from rowtide.storage.hourly import HourlyTable
from rowtide.storage.scratch import staged

FIRST_HOUR = datetime(2024, 12, 22, 18, tzinfo=UTC)
LAST_HOUR = datetime(2024, 12, 23, 11, tzinfo=UTC)


def _create_job_table(spark: SparkSession) -> HourlyTable:
    return outputs.create_hourly_table(spark, JOB.schema, "landed-jobs")


def late_folder_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving rows per hourly partition to show which partitions need reprocessing."""
    return upkeep.count_late_writes(inputs.records(spark, data_dir, "job_feed"), JOB)


def purge_deleted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all job versions to hourly partitions, purge deleted jobs and return the row counts."""
    table = _create_job_table(spark)
    with staged(
        decode_typed_changes(inputs.records(spark, data_dir, "job_feed"), JOB)
    ) as changes_df:
        table.append(
            with_hourly_partition_columns(changes_df.filter(~is_delete()), JOB)
        )
        return upkeep.purge_keys(table, get_deleted_keys(changes_df, JOB)).drop(
            "rows_pending"
        )


def refile_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive partitioned by UTC start hour, and count the rows that changed partition."""
    archive_df = inputs.table(spark, data_dir, "job_archive")
    return upkeep.repartition_by_hour(
        archive_df, inputs.ARCHIVE_PARTITION_COLUMNS, JOB, _create_job_table(spark)
    )


def read_landed_hours(
    spark: SparkSession,
    data_dir: str,
    first: datetime = FIRST_HOUR,
    last: datetime = LAST_HOUR,
) -> DataFrame:
    """Write the archive to hourly partitions, and read a range of hours with partition pruning."""
    table = _create_job_table(spark)
    table.append(inputs.read_partitioned_archive(spark, data_dir))
    return table.read_hours(first, last)
