"""Jobs that filter, re-key, compact and sample topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from rowtide.catalog import CUSTOMERS, ORDERS, PAYMENTS, shop_topic
from rowtide.operators import routing
from rowtide.operators.changes import DELIVERY_COLUMNS
from rowtide.operators.envelopes import key_text, value_text, with_envelope
from rowtide.plans import inputs, outputs
from rowtide.sources.records import RecordFolder
from rowtide.specs import Field
from rowtide.storage.scratch import Workspace

# Include lists: regular expressions that must match the full database name or table path.
INCLUDED_DATABASES = ("shop", "aud[a-z]*")
INCLUDED_TABLES = (
    "shop[.](customers|employees|offices|orderdetails|orders|payments|productlines|products)",
    "[a-z_]+[.]customers",
)


def include_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the shop feed to records from databases on the include list."""
    records_df = inputs.read_raw_records(spark, data_dir, "shop_feed")
    included_df = routing.include_databases(records_df, INCLUDED_DATABASES)
    return included_df.select(
        "topic", *DELIVERY_COLUMNS, "server_name", "db_name", "tbl_name"
    )


def include_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the shop feed to records from tables on the include list."""
    records_df = inputs.read_raw_records(spark, data_dir, "shop_feed")
    return routing.include_tables(records_df, INCLUDED_TABLES).select(
        "topic", *DELIVERY_COLUMNS, "table_path"
    )


def drop_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop tombstones (null-valued records) from the job feed, keeping the preceding deletes."""
    records_df = routing.drop_tombstones(inputs.records(spark, data_dir, "job_feed"))
    with_size_df = records_df.withColumn("value_bytes", octet_length("record_value"))
    return with_envelope(with_size_df, ["op"]).select(
        *DELIVERY_COLUMNS, key_text().alias("key_text"), "value_bytes", "op"
    )


def rekey_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers, orders and payments keyed by customer, and return each record's routing."""
    topics = [shop_topic(spec) for spec in (CUSTOMERS, ORDERS, PAYMENTS)]
    records_df = inputs.feed(spark, data_dir, "shop_feed").replay(spark, topics)
    target = RecordFolder(
        outputs.create_output_path(spark, "by-customer"), partitions=16
    )
    key_fields = [Field("customerNumber", "bigint")]
    with Workspace(spark, "rekeyed") as workspace:
        rekeyed_df = workspace.store(
            routing.rekey(records_df, key_fields, "bycustomer", target.partitions)
        )
        target.publish(routing.build_rekeyed_messages(rekeyed_df))
        routes_df = rekeyed_df.select(
            "topic", *DELIVERY_COLUMNS, "op", "new_topic", "new_key", "new_partition"
        )
        return workspace.result(routes_df)


def compact_job_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest record per job key as a compacted feed for bootstrapping new consumers."""
    compacted_df = routing.compact_topic(
        inputs.read_raw_records(spark, data_dir, "job_feed")
    )
    # Consumers read with an explicit transport schema, so they ignore the extra count column.
    compacted_df.write.parquet(
        path := outputs.create_output_path(spark, "compacted-topic")
    )
    return (
        spark.read.schema(compacted_df.schema)
        .parquet(path)
        .select(
            *DELIVERY_COLUMNS,
            "record_time",
            key_text().alias("key_text"),
            value_text().alias("value_text"),
            "replaced_count",
        )
    )


def sample_row_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample feed with the full change history of about 10% of the jobs."""
    sample_feed = RecordFolder(outputs.create_output_path(spark, "sampled-topic"))
    sample_feed.append(
        routing.sample_keys(
            inputs.read_raw_records(spark, data_dir, "job_feed"), one_in=10
        )
    )
    return sample_feed.replay(spark).select(
        *DELIVERY_COLUMNS, key_text().alias("key_text")
    )
