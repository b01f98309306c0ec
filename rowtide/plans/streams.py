"""Streaming jobs that each maintain a derived table and return it after processing available input."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from rowtide.catalog import CUSTOMERS, JOB, shop_topic
from rowtide.frames import empty_frame, named, union_all
from rowtide.functions.typed_text import TIME_TYPES, as_timestamp
from rowtide.plans import inputs, outputs
from rowtide.specs import Field, TableSpec
from rowtide.streaming.evolving import ServerReplicas, union_with_schema_history
from rowtide.streaming.monitors import ChangeRates, FailureWindows, HeartbeatSessions
from rowtide.streaming.sales import OrderPayments, OrderTotals
from rowtide.streaming.tables import LiveHistory, LiveReplica
from rowtide.streaming.transactions import (
    TransactionGate,
    union_with_transaction_markers,
)

_VALUE_SCHEMA = """integer_value bigint, decimal_value decimal(18,2), double_value double,
    boolean_value boolean, time_value timestamp, text_value string"""
_VALUE_KINDS = {
    "int": "integer",
    "bigint": "integer",
    **dict.fromkeys(TIME_TYPES, "time"),
}


def stream_upsert_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the job table by applying the stream's inserts, updates and deletes."""
    job = LiveReplica(
        spark, outputs.create_available_now_target(spark, "live-jobs"), JOB
    )
    job.run(inputs.read_batched_stream(spark, data_dir, "job_feed"))
    return job.read()


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of inserts, updates, deletes and snapshot reads per shop table."""
    job = ChangeRates(spark, outputs.create_available_now_target(spark, "change-rates"))
    job.run(inputs.feed(spark, data_dir, "shop_feed").stream(spark))
    return job.read()


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor job failures per host in one-hour windows that slide every 15 minutes."""
    job = FailureWindows(
        spark, outputs.create_available_now_target(spark, "failure-windows")
    )
    job.run(inputs.feed(spark, data_dir, "job_feed").stream(spark))
    return job.read()


def stream_heartbeat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each job's heartbeats to detect stalls and silent failures."""
    job = HeartbeatSessions(
        spark, outputs.create_available_now_target(spark, "heartbeat-sessions")
    )
    job.run(inputs.feed(spark, data_dir, "job_feed").stream(spark))
    return job.read()


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 customer history, handling late and duplicate changes."""
    job = LiveHistory(
        spark, outputs.create_available_now_target(spark, "customer-history"), CUSTOMERS
    )
    job.run(
        inputs.read_batched_stream(
            spark, data_dir, "shop_feed", [shop_topic(CUSTOMERS)]
        )
    )
    return job.read()


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a materialized view of orders, order lines and customers as any of them changes."""
    job = OrderTotals(spark, outputs.create_available_now_target(spark, "order-totals"))
    job.run(inputs.read_batched_stream(spark, data_dir, "shop_feed", job.TOPICS))
    return job.read()


def stream_orders_with_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join new orders to payments made within 24 hours, keeping unmatched orders."""
    job = OrderPayments(
        spark, outputs.create_available_now_target(spark, "order-payments")
    )
    feed = inputs.feed(spark, data_dir, "shop_feed")
    job.run(union_all(feed.stream(spark, [topic]) for topic in job.TOPICS))
    return job.read()


def stream_complete_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer shop changes until their transaction is complete; return each transaction's status."""
    job = TransactionGate(
        spark, outputs.create_available_now_target(spark, "transactions")
    )
    streams = (
        inputs.read_batched_stream(spark, data_dir, name)
        for name in ("shop_feed", "txn_feed")
    )
    job.run(union_with_transaction_markers(*streams))
    return job.read()


def stream_apply_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain typed replicas of all shop tables with schema evolution, and return them unpivoted."""
    job = ServerReplicas(
        spark, outputs.create_available_now_target(spark, "server-replicas")
    )
    streams = (
        inputs.read_batched_stream(spark, data_dir, name)
        for name in ("shop_feed", "ddl_feed")
    )
    job.run(union_with_schema_history(*streams))
    value_schema = StructType.fromDDL(_VALUE_SCHEMA)
    null_values = struct(
        *(lit(None).cast(f.dataType).alias(f.name) for f in value_schema)
    )

    def build_field_struct(spec: TableSpec, field: Field) -> Column:
        value_column = f"{_VALUE_KINDS.get(field.type, field.type)}_value"
        value = as_timestamp(named(spec.column_of[field.name]), field.type)
        return struct(
            lit(field.name).alias("field_name"),
            lit(field.type).alias("field_type"),
            null_values.withField(
                value_column, value.cast(value_schema[value_column].dataType)
            ).alias("value"),
        )

    unpivoted_dfs = (
        replica_df.select(
            "key_text",
            inline(array(*(build_field_struct(spec, field) for field in spec.fields))),
        ).select(
            lit(topic).alias("topic"), "key_text", "field_name", "field_type", "value.*"
        )
        for topic, (spec, replica_df) in job.replicas().items()
        if spec.fields
    )
    metadata_ddl = "topic string, key_text string, field_name string, field_type string"
    return union_all(
        [empty_frame(spark, f"{metadata_ddl}, {_VALUE_SCHEMA}"), *unpivoted_dfs]
    )
