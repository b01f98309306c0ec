"""Tests for Kafka options, file-based record feeds and partitioned JDBC reads."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, spark_partition_id

from rowtide.sources.database import JdbcTable, build_partition_predicates
from rowtide.sources.records import (
    RECORD_COLUMNS,
    KafkaFeed,
    RecordFolder,
    from_kafka,
    open_feed,
    to_kafka,
)
from tests.helpers import assert_same_rows, record, create_records_df, collect_rows

SKEWED_IDS = [None, -(2**63), 17, *range(1_000_000, 1_000_400), 2**40, 2**63 - 1]


def test_kafka_options_start_from_earliest_offset():
    feed = KafkaFeed(
        "broker.invalid:9092", pattern=r"hub\..*", min_tasks=64, records_per_batch=9
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "startingOffsets": "earliest",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": "9",
    }
    assert feed.read_options() == {**common_options, "subscribePattern": r"hub\..*"}
    assert feed.read_options(["a.b.c", "a.b.d"]) == {
        **common_options,
        "subscribe": "a.b.c,a.b.d",
    }
    with pytest.raises(ValueError, match="name the topics"):
        KafkaFeed("broker.invalid:9092").read_options()


def test_uri_scheme_determines_feed_type():
    options = open_feed(
        "kafka://a.invalid:1,b.invalid:2?maxOffsetsPerTrigger=5"
    ).read_options()
    assert options["kafka.bootstrap.servers"] == "a.invalid:1,b.invalid:2"
    assert options["maxOffsetsPerTrigger"] == "5"
    assert open_feed("hdfs://name.invalid/feeds") == RecordFolder(
        "hdfs://name.invalid/feeds"
    )


def test_kafka_rows_convert_to_and_from_transport_schema(spark):
    values = [None, "late", "d"]
    records = create_records_df(
        spark, [record(n, value, "k") for n, value in enumerate(values)]
    )
    kafka_columns = (
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )
    assert tuple(from_kafka(records.toDF(*kafka_columns)).columns) == RECORD_COLUMNS

    messages = records.drop("record_partition").withColumn(
        "sequence", col("record_offset") % 2
    )
    kafka_df = to_kafka(messages)
    assert kafka_df.columns == ["topic", "key", "value"]
    assert [value for _, _, value in collect_rows(kafka_df)] == [b"d", None, b"late"]


def test_single_file_streams_in_multiple_micro_batches(spark, sample, tmp_path):
    batch_sizes = []
    feed = RecordFolder(f"{sample.folder}/job_feed.parquet").in_batches(spark, 3)
    writer = feed.stream(spark).writeStream.option("checkpointLocation", str(tmp_path))
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start().awaitTermination()
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == len(sample.rows("job_feed"))


@pytest.mark.parametrize("ids", [SKEWED_IDS, [5] * 9, [None]])
def test_partition_predicates_match_every_row_exactly_once(spark, ids):
    source_df = spark.createDataFrame(pa.table({"id": pa.array(ids, pa.int64())}))
    source_df.createOrReplaceTempView("source_table")
    predicates = build_partition_predicates(
        lambda query: spark.sql(query).collect(), "source_table", "id", 4
    )
    matched_rows = [
        row
        for predicate in predicates
        for row in collect_rows(source_df.filter(predicate))
    ]
    assert_same_rows(matched_rows, [(key,) for key in ids])


def test_jdbc_read_balances_partitions_with_skewed_ids(spark, tmp_path):
    """Uses the in-memory Derby database bundled with Spark, which runs in the driver JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:snapshots;create=true"
    source_df = spark.createDataFrame(
        pa.table({"ID": pa.array(SKEWED_IDS, pa.int64())})
    )
    source_df.coalesce(1).write.jdbc(url, "JOBS")
    jdbc_df = JdbcTable(url, "JOBS", "ID", ranges=4).read(spark)
    assert_same_rows(jdbc_df, [(key,) for key in SKEWED_IDS])
    partition_sizes = [
        size for _, size in collect_rows(jdbc_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) == 4 and max(partition_sizes) <= 1.3 * len(SKEWED_IDS) / 4
    )
