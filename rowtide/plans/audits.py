"""Jobs that audit a feed's completeness, ordering, latency and sources of volume."""

from pyspark.sql import DataFrame, SparkSession

from rowtide.catalog import JOB, ORDERS, shop_topic
from rowtide.frames import union_all
from rowtide.operators import delivery, history, sketches
from rowtide.plans import inputs, outputs
from rowtide.sources.records import RecordFolder


def _read_change_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: inputs.records(spark, data_dir, name) for name in inputs.CHANGE_FEEDS}


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record counts, offset range, time range and size per topic partition."""
    feed_names = (*inputs.CHANGE_FEEDS, "txn_feed", "ddl_feed")
    return delivery.topic_summary(inputs.read_raw_records(spark, data_dir, *feed_names))


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the orders topic from earliest to latest offset as numbered, readable records."""
    feed = RecordFolder(inputs.get_input_path(data_dir, "shop_feed"))
    return delivery.to_readable_records(feed.replay(spark, [shop_topic(ORDERS)])).drop(
        "topic"
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the recorded topics."""
    feed_names = (*inputs.CHANGE_FEEDS, "txn_feed")
    return delivery.offset_gaps(inputs.read_raw_records(spark, data_dir, *feed_names))


def broken_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job changes that are inconsistent with the row state after the previous change."""
    return history.find_broken_chains(inputs.records(spark, data_dir, "job_feed"), JOB)


def delivery_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and out-of-order deliveries per partition."""
    return delivery.audit_delivery_order(_read_change_feeds(spark, data_dir))


def captured_transaction_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the captured GTID ranges per origin server, where gaps show missing transactions."""
    return delivery.find_transaction_ranges(
        inputs.records(spark, data_dir, *inputs.CHANGE_FEEDS)
    )


def capture_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commit-to-publish lag per topic and hour."""
    return delivery.compute_capture_lag(_read_change_feeds(spark, data_dir))


def compaction_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose row would be lost, resurrected or stale if their topic were compacted now."""
    return delivery.find_compaction_hazards(
        inputs.records(spark, data_dir, *inputs.CHANGE_FEEDS)
    )


def statement_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the shop's logged SQL statements by fingerprint and summarize their row changes."""
    return delivery.summarize_statements(inputs.records(spark, data_dir, "shop_feed"))


def approx_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate changed rows per day from stored sketches. Rows with a null day hold the totals."""
    records_df = inputs.read_raw_records(spark, data_dir, *inputs.CHANGE_FEEDS)
    daily_df = outputs.stored(
        sketches.build_daily_key_sketches(records_df), "key-sketches"
    )
    return union_all(
        [
            sketches.estimate_changed_rows_per_day(daily_df),
            sketches.estimate_changed_rows_between(daily_df),
        ]
    )


def approx_record_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of record size and delivery lag for every topic."""
    return sketches.estimate_record_quantiles(
        inputs.records(spark, data_dir, *inputs.CHANGE_FEEDS)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each topic's hot keys, which would skew its partitions and merges."""
    return sketches.find_hot_keys(
        inputs.read_raw_records(spark, data_dir, *inputs.CHANGE_FEEDS)
    )
