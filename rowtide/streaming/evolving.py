"""Typed replicas of all tables on a server, with schema evolution driven by its schema history."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    lit,
    max_by,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from rowtide.frames import cached, last_per_key, run_concurrently, union_all
from rowtide.functions.json_text import TEXT_MAP
from rowtide.functions.topics import table_path_of
from rowtide.operators.changes import (
    LOG_ORDER,
    LOG_ORDER_SCHEMA,
    decode_changes,
    is_delete,
)
from rowtide.operators.envelopes import key_text
from rowtide.operators.schemas import parse_table_definitions
from rowtide.specs import TableSpec, parse_field_specs, validate_field_count
from rowtide.storage.batches import BatchTable, KeyedTable, name_zone
from rowtide.storage.locations import topic_location
from rowtide.streaming.runner import MergeJob, StreamTarget

# Maps database column types to the field types they are serialized as. Unlisted types are sent as text.
_FIELD_TYPES = {
    "BIGINT": "bigint",
    "INT": "int",
    "DECIMAL": "decimal",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "epoch_days",
    "DATETIME(3)": "epoch_millis",
    "DATETIME(6)": "epoch_micros",
    "TIMESTAMP": "iso_time",
}
_TABLE_DEFINITION_SCHEMA = """field_specs array<struct<field_name string, field_type string>>,
    dropped_at struct<log_file string, log_pos bigint>"""


def union_with_schema_history(
    records: DataFrame, schema_history: DataFrame
) -> DataFrame:
    """Union the change and schema history streams into the input for :class:`ServerReplicas`."""
    return union_all([records, schema_history.withColumn("is_definition", lit(True))])


class ServerReplicas(MergeJob):
    """Maintains a typed table of current rows for each topic, using its table's latest schema.

    Each row's latest image is also stored as text. Batches are merged incrementally into the typed
    tables. When a table's columns change, or the history reveals an intervening drop, its replica
    is rebuilt from those images as a new generation. As a result, changes may arrive before their
    schema, old values are cast to the latest types, and a dropped table has no active generation.
    """

    # Without filter pruning, both branches of ``prepare`` scan both streams. Spark disables it by
    # default to protect watermarks and state stores, but this job uses neither.
    SETTINGS = {
        **MergeJob.SETTINGS,
        "spark.sql.optimizer.pruneFiltersCanPruneStreamingSubplan": "true",
    }

    def __init__(self, spark: SparkSession, target: StreamTarget):
        super().__init__(spark, target)
        self._history = BatchTable(
            spark,
            self.table_path("history"),
            "record_offset bigint, record_value binary",
        )
        self._images = KeyedTable(
            spark,
            self.table_path("images"),
            f"topic string, key_text string, op string, {LOG_ORDER_SCHEMA}, image {TEXT_MAP}",
            ["key_text", "topic"],
            LOG_ORDER,
            name_zone("topic"),
        )
        self._layouts = KeyedTable(
            spark,
            self.table_path("layouts"),
            f"topic string, generation int, {_TABLE_DEFINITION_SCHEMA}",
            ["topic"],
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        keyed_records = records.filter(
            "is_definition IS NULL AND record_key IS NOT NULL"
        )
        changes = decode_changes(keyed_records).withColumn("key_text", key_text())[
            self._images.schema.names
        ]
        return union_all(
            [changes, records.filter("is_definition")[self._history.schema.names]]
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with cached(batch):
            definitions = batch.filter("op IS NULL")[self._history.schema.names]
            changes = batch.filter("op IS NOT NULL")
            # The first write populates the cache. Run concurrently, each write would parse the batch.
            self._history.append(definitions.hint("rebalance"), batch_id)
            self._images.append(
                last_per_key(changes, self._images.keys, LOG_ORDER), batch_id
            )
            self._layouts.append(self._affected_layouts(changes, batch_id), batch_id)
        topic_schemas = _collect_schemas(self._layouts.batch(batch_id))
        run_concurrently(
            spark,
            [
                partial(self._merge, topic_schema, batch_id)
                for topic_schema in topic_schemas
            ],
        )

    def _affected_layouts(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the schemas of topics with data changes or a schema change in this batch."""
        changed_topics = changes.selectExpr("topic", "true AS is_touched")
        previous_schemas = self._layouts.read(before=batch_id).selectExpr(
            "topic", "generation", "struct(field_specs, dropped_at) AS former"
        )
        agg_columns = ("is_touched", "generation", "former")
        is_same_schema = "former <=> struct(field_specs, dropped_at)"
        return (
            union_all([changed_topics, previous_schemas])
            .groupBy("topic")
            .agg(*(F.max(name).alias(name) for name in agg_columns))
            .withColumn("table_path", table_path_of(col("topic")))
            .join(_get_latest_schemas(self._history.read()), "table_path", "left")
            .filter(f"is_touched OR NOT {is_same_schema}")
            .withColumn(
                "generation", expr(f"IF({is_same_schema}, generation, {batch_id})")
            )
        )

    def _merge(self, topic_schema: Row, batch_id: int) -> None:
        is_new_generation = topic_schema.generation == batch_id
        images = self._images.zone_of(
            topic=topic_schema.topic, batch_id=None if is_new_generation else batch_id
        )
        if topic_schema.dropped_at:
            log_file = lit(topic_schema.dropped_at.log_file)
            log_pos = lit(topic_schema.dropped_at.log_pos)
            drop_position = struct(
                log_file.alias("log_file"), log_pos.cast("bigint").alias("log_pos")
            )
            images = images.filter(struct("log_file", "log_pos") >= drop_position)
        rows = images.select(
            "key_text", "op", *LOG_ORDER, *_spec(topic_schema).typed("image")
        )
        self._table(topic_schema).append(rows, batch_id, deletes=is_delete())

    def _table(self, topic_schema: Row) -> KeyedTable:
        topic_dir = topic_location(
            self.spark, self.table_path("replicas"), topic_schema.topic
        )
        key_schema = StructType.fromDDL("key_text string")
        order_schema = StructType.fromDDL(LOG_ORDER_SCHEMA)
        schema = StructType([*key_schema, *_spec(topic_schema).schema, *order_schema])
        location = topic_dir / f"generation-{topic_schema.generation}"
        return KeyedTable(self.spark, location, schema, key_schema.names, LOG_ORDER)

    def replicas(self) -> dict[str, tuple[TableSpec, DataFrame]]:
        """Return the spec and typed rows (keyed by ``key_text``) of each topic whose table exists."""
        topic_schemas = _collect_schemas(self._layouts.read())
        return {
            row.topic: (_spec(row), self._table(row).read()) for row in topic_schemas
        }


def _get_latest_schemas(schema_history: DataFrame) -> DataFrame:
    """Return each table's latest field specs (null if dropped) and the log position of its last drop."""
    type_map = create_map(
        *(lit(type_name) for pair in _FIELD_TYPES.items() for type_name in pair)
    )

    def to_field_spec(column: Column) -> Column:
        field_type = coalesce(type_map[column["typeName"]], lit("text"))
        return struct(
            column["name"].alias("field_name"), field_type.alias("field_type")
        )

    return (
        parse_table_definitions(schema_history)
        .groupBy("table_path")
        .agg(
            transform(max_by("columns", "since"), to_field_spec).alias("field_specs"),
            F.max(when(col("is_dropped"), col("since"))).alias("dropped_at"),
        )
    )


def _collect_schemas(topic_schemas: DataFrame) -> list[Row]:
    active_schemas = topic_schemas.filter("field_specs IS NOT NULL")
    validate_field_count(active_schemas)
    return active_schemas.collect()


def _spec(topic_schema: Row) -> TableSpec:
    return TableSpec(
        topic_schema.topic.partition(".")[2],
        parse_field_specs(topic_schema.field_specs),
    )
