"""Jobs that rebuild tables and their histories from a recorded feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.catalog import JOB, ORDER_LINES, PRODUCTS, shop_topic
from rowtide.operators import history, replicas, undo
from rowtide.operators.changes import (
    DELIVERY_COLUMNS,
    LOG_ORDER,
    deduplicate_changes,
    decode_typed_changes,
)
from rowtide.plans import inputs, outputs
from rowtide.sources.records import RecordFolder
from rowtide.storage.replica import Replica

RESTORE_POINT = datetime(2025, 1, 2, 2, 30, tzinfo=UTC)
UNDO_PERIOD = (datetime(2025, 1, 1, tzinfo=UTC), datetime(2025, 1, 2, tzinfo=UTC))


def job_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the job table's current state from its full change log, and store it."""
    changes_df = decode_typed_changes(inputs.records(spark, data_dir, "job_feed"), JOB)
    return outputs.stored(replicas.get_current_rows(changes_df, JOB), "current-jobs")


def jobs_as_of_time(
    spark: SparkSession, data_dir: str, moment: datetime = RESTORE_POINT
) -> DataFrame:
    """Rebuild the job table as of a point in time."""
    return replicas.get_rows_as_of(
        inputs.records(spark, data_dir, "job_feed"), JOB, moment
    )


def merge_changes_into_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a replica from the old job dump, and merge later changes in daily batches."""
    replica = Replica(spark, outputs.create_output_path(spark, "job-replica"), JOB)
    replica.load_dump(inputs.table(spark, data_dir, "job_dump_old"))
    replica.merge_daily(
        inputs.records(spark, data_dir, "job_feed"), inputs.OLD_DUMP_TIME
    )
    return replica.read().selectExpr(
        *JOB.columns, "IF(op IS NULL, 'dump', 'feed') AS origin"
    )


def mirror_with_soft_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror every keyed shop table with soft deletes, partitioned by topic."""
    mirror_df = replicas.build_soft_delete_mirror(
        inputs.records(spark, data_dir, "shop_feed")
    )
    return outputs.materialize_partitioned(mirror_df, "topic", "mirror")


def net_changes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one net change per job and day, partitioned by commit day for daily consumers."""
    net_changes_df = replicas.compute_daily_net_changes(
        inputs.records(spark, data_dir, "job_feed"), JOB
    )
    return outputs.materialize_partitioned(net_changes_df, "commit_day", "net-changes")


def reconcile_feed_with_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the new job dump and the table rebuilt from the feed at dump time."""
    changes_df = decode_typed_changes(inputs.records(spark, data_dir, "job_feed"), JOB)
    rebuilt_df = replicas.get_current_rows(
        changes_df.filter(col("commit_time") < inputs.NEW_DUMP_TIME), JOB
    )
    return replicas.reconcile_with_dump(
        rebuilt_df, inputs.table(spark, data_dir, "job_dump_new"), JOB
    )


def latest_landed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per job from the archive, which has no operation or offset columns."""
    archive_df = inputs.table(spark, data_dir, "job_archive")
    return replicas.get_latest_versions(
        archive_df, JOB, ["latest_heartbeat", "end_date", "state"]
    )


def job_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of each job's state and host. Heartbeats don't add versions."""
    records_df = inputs.records(spark, data_dir, "job_feed")
    versions_df = history.build_version_history(
        records_df, JOB.narrowed("state", "hostname")
    )
    return outputs.stored(versions_df, "job-history")


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail of shop updates, with old and new values."""
    return history.changed_columns(inputs.records(spark, data_dir, "shop_feed"))


def order_lines_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inserted order line to its product's list price as of that log position."""
    feed = inputs.feed(spark, data_dir, "shop_feed")
    order_lines_df, products_df = (
        decode_typed_changes(feed.replay(spark, [shop_topic(spec)]), spec)
        for spec in (ORDER_LINES, PRODUCTS)
    )
    fact_columns = ("order_id", "product_id", "commit_time", "unit_price")
    inserts_df = deduplicate_changes(order_lines_df.filter("op = 'c'")).select(
        *LOG_ORDER, *fact_columns
    )
    return history.join_as_of(inserts_df, products_df, PRODUCTS, "product").selectExpr(
        *DELIVERY_COLUMNS,
        *fact_columns,
        "product.list_price",
        "product.commit_time AS price_commit",
    )


def undo_logged_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish compensating changes for a day of shop writes, holding back rows modified since."""
    records_df = inputs.records(spark, data_dir, "shop_feed")
    output_dir = outputs.create_output_path(spark, "undo")
    feed = RecordFolder(f"{output_dir}/ready")
    return undo.undo_period(
        records_df, *UNDO_PERIOD, feed, f"{output_dir}/held_back"
    ).drop("replaced_json")
