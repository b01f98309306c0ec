"""Output helpers for the built-in jobs. Each run gets a new directory under the output root."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowtide.frames import session_settings
from rowtide.storage.batches import BatchTable
from rowtide.storage.hourly import WRITE_SETTINGS, HourlyTable
from rowtide.storage.scratch import output_location
from rowtide.streaming.runner import StreamTarget


def create_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a new directory path for a job's output."""
    return output_location(spark, purpose).path


def create_hourly_table(
    spark: SparkSession, schema: StructType, purpose: str
) -> HourlyTable:
    """Create a landing table. This run owns it, so replaced files are deleted immediately."""
    return HourlyTable(spark, output_location(spark, purpose), schema)


def create_available_now_target(spark: SparkSession, purpose: str) -> StreamTarget:
    """Create output and checkpoint locations for a stream that stops once it has caught up."""
    output_dir = output_location(spark, purpose)
    return StreamTarget(output_dir / "data", f"{output_dir}/checkpoint", drain=True)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a new table, and read it back."""
    spark = rows.sparkSession
    return BatchTable(spark, create_output_path(spark, purpose), rows.schema).replace(
        rows
    )


def materialize_partitioned(rows: DataFrame, column: str, purpose: str) -> DataFrame:
    """Write a DataFrame partitioned by ``column``, and read it back.

    Partition paths don't distinguish empty strings from nulls, so the files also store the value.
    """
    spark = rows.sparkSession
    backup_column = f"exact_{column}"
    path = create_output_path(spark, purpose)
    output_df = rows.withColumn(backup_column, rows[column])
    with session_settings(spark, WRITE_SETTINGS):
        output_df.hint("rebalance", column).write.partitionBy(column).parquet(path)
    stored_df = spark.read.schema(output_df.schema).parquet(path)
    return stored_df.withColumn(column, stored_df[backup_column]).select(*rows.columns)
