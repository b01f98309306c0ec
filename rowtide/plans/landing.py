"""Jobs that ingest a feed into file-based landing tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    size,
)

from rowtide.catalog import JOB, JOB_TOPIC, LANDED_JOB
from rowtide.frames import empty_frame, named, union_all
from rowtide.functions.times import PARTITION_COLUMNS
from rowtide.operators.changes import DELIVERY_COLUMNS
from rowtide.operators.envelopes import key_text, value_text
from rowtide.plans import inputs, outputs
from rowtide.storage.self_described import EmbeddedSchemaTables
from rowtide.streaming.landing import (
    DeclaredLanding,
    TopicLanding,
    ValidatedLanding,
    ValidatedTables,
)
from rowtide.streaming.tables import GrowingLanding, OnceOnlyLanding


def _land_jobs(spark: SparkSession, data_dir: str, file_format: str) -> DataFrame:
    target = outputs.create_available_now_target(spark, "landed-jobs")
    job = TopicLanding(spark, target, JOB_TOPIC, LANDED_JOB, file_format)
    job.run(inputs.feed(spark, data_dir, "job_feed").stream(spark))
    return job.table.read()


def land_job_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the job table's records into an append-only Parquet log partitioned by start hour."""
    return _land_jobs(spark, data_dir, "parquet")


def land_job_changes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the job table's records into hourly CSV partitions that round-trip losslessly."""
    return _land_jobs(spark, data_dir, "csv")


def land_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every declared shop table, and count the rows and non-null values per partition."""
    target = outputs.create_available_now_target(spark, "landed-tables")
    job = DeclaredLanding(spark, target, inputs.specs(spark, data_dir))
    job.run(inputs.feed(spark, data_dir, "shop_feed").stream(spark))

    def count_non_nulls_per_row(topic: str) -> DataFrame:
        non_null_flags = (
            named(name).isNotNull() for name in job.spec_of(topic).columns
        )
        non_null_count = size(
            array_remove(array(lit(False), *non_null_flags), False)
        ).alias("filled")
        return (
            job.table(topic)
            .read()
            .select(lit(topic).alias("topic"), *PARTITION_COLUMNS, non_null_count)
        )

    empty_df = empty_frame(
        spark,
        "topic string, year string, month string, day string, hour string, filled int",
    )
    return (
        union_all([empty_df, *map(count_non_nulls_per_row, job.topics())])
        .groupBy("topic", *PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            count_if(col("filled") == 0).alias("empty_rows"),
            F.sum("filled").alias("filled_values"),
        )
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the job feed's valid changes, and return quarantined records with rejection reasons."""
    job = ValidatedLanding(
        spark,
        outputs.create_available_now_target(spark, "validated"),
        JOB_TOPIC,
        LANDED_JOB,
    )
    job.run(inputs.feed(spark, data_dir, "job_feed").stream(spark))
    return job.tables.quarantined.read().select(
        *DELIVERY_COLUMNS,
        "reason",
        key_text().alias("key_text"),
        value_text().alias("value_text")
    )


def redrive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the job feed, then redrive quarantined records allowing 64-bit ids and epoch times."""
    target = outputs.create_available_now_target(spark, "validated")
    job = ValidatedLanding(spark, target, JOB_TOPIC, LANDED_JOB)
    job.run(inputs.feed(spark, data_dir, "job_feed").stream(spark))
    corrected_spec = JOB.with_fallback("iso_time", "epoch_micros")
    tables = ValidatedTables(spark, target.root, JOB_TOPIC, corrected_spec)
    tables.redrive()
    status_expr = """CASE WHEN is_redriven THEN 'redriven' WHEN NOT is_redriven THEN 'accepted'
                     ELSE 'quarantined' END AS status"""
    quarantined_df = tables.quarantined.read().select(*DELIVERY_COLUMNS, "reason")
    return union_all([tables.accepted.read(), quarantined_df]).selectExpr(
        *DELIVERY_COLUMNS, status_expr, "reason", "op", *JOB.columns, *PARTITION_COLUMNS
    )


def land_by_wrapper_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the shop's tables using their records' embedded schemas, and profile each column."""
    tables = EmbeddedSchemaTables(
        spark, outputs.create_output_path(spark, "self-described")
    )
    tables.land(inputs.records(spark, data_dir, "shop_feed"))
    return tables.profile()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the job table's changes, deduplicating those republished after a crash."""
    job = OnceOnlyLanding(
        spark, outputs.create_available_now_target(spark, "once-only"), JOB
    )
    job.run(inputs.read_batched_stream(spark, data_dir, "job_feed"))
    return job.read()


def stream_land_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the job feed with schema evolution, and report the completeness of each column."""
    job = GrowingLanding(spark, outputs.create_available_now_target(spark, "growing"))
    job.run(inputs.read_batched_stream(spark, data_dir, "job_feed"))
    return (
        job.members()
        .groupBy("field_name")
        .agg(
            lit(job.read().count()).cast("bigint").alias("row_count"),
            count("text").alias("filled_count"),
            coalesce(F.sum(length("text")), lit(0)).alias("total_chars"),
        )
    )
