"""Jobs that decode change records and profile their row images."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.catalog import LANDED_JOB, ORDERS, shop_topic
from rowtide.operators import envelopes, schemas
from rowtide.operators.changes import DELIVERY_COLUMNS, extract_change_metadata
from rowtide.plans import inputs


def hourly_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all job versions as typed rows with start-hour partition columns, without writing."""
    versions_df = envelopes.after_rows(
        inputs.records(spark, data_dir, "job_feed"), LANDED_JOB
    )
    return envelopes.with_hourly_partition_columns(versions_df, LANDED_JOB)


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every job record, bare or wrapped, keeping the raw text of malformed records."""
    return envelopes.describe_envelopes(inputs.records(spark, data_dir, "job_feed"))


def before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the before image of each job update or delete."""
    return envelopes.extract_before_images(
        inputs.records(spark, data_dir, "job_feed"), LANDED_JOB
    )


def change_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each shop change's operation, timestamps, log position, transaction and statement."""
    return extract_change_metadata(inputs.records(spark, data_dir, "shop_feed"))


def decode_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the shop's time columns to timestamps using their declared encodings."""
    records_df = inputs.records(spark, data_dir, "shop_feed")
    return schemas.decode_time_fields(records_df, inputs.specs(spark, data_dir))


def apply_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per record in the shop's orders topic."""
    records_df = inputs.feed(spark, data_dir, "shop_feed").replay(
        spark, [shop_topic(ORDERS)]
    )
    return envelopes.after_rows(records_df, ORDERS, keep=DELIVERY_COLUMNS)


def observed_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each table's columns were first and last seen, flagging additions and drops."""
    return schemas.get_column_history(
        inputs.records(spark, data_dir, *inputs.CHANGE_FEEDS)
    )


def infer_row_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's column names and types from all of its recorded rows."""
    return schemas.infer_columns(inputs.records(spark, data_dir, *inputs.CHANGE_FEEDS))


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each declared column that silently become null when cast."""
    records_df = inputs.records(spark, data_dir, "shop_feed")
    return schemas.count_cast_failures(records_df, inputs.specs(spark, data_dir))


def rows_against_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every shop change for drift from the table schema in effect at its log position."""
    ddl_df = inputs.read_raw_records(spark, data_dir, "ddl_feed")
    return schemas.detect_schema_drift(
        inputs.records(spark, data_dir, "shop_feed"), ddl_df
    )
