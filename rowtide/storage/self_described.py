"""Typed tables whose specs are inferred from the schemas embedded in record envelopes."""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    get,
    lit,
    map_keys,
    posexplode,
    struct,
    transform,
    when,
)

from rowtide.frames import empty_frame, last_per_key, named, run_concurrently, union_all
from rowtide.functions.json_text import TEXT_MAP, parse_object
from rowtide.functions.topics import table_path_of
from rowtide.operators.changes import LOG_ORDER, NO_FIELDS, decode_changes, is_delete
from rowtide.operators.envelopes import unwrapped_key_text, value_text
from rowtide.sources.records import RECORD_COLUMNS, RECORD_SCHEMA
from rowtide.specs import TableSpec, parse_field_specs, validate_field_count
from rowtide.storage.batches import BatchTable
from rowtide.storage.locations import Location, topic_location
from rowtide.storage.scratch import staged

# Maps embedded schema types to field types. Unlisted types are read as text.
_FIELD_TYPES = {
    "int8": "int",
    "int16": "int",
    "int32": "int",
    "int64": "bigint",
    "float": "double",
    "double": "double",
    "boolean": "boolean",
}


def infer_specs_from_embedded_schemas(records: DataFrame) -> DataFrame:
    """Infer one spec per ``topic`` from the latest change whose embedded schema defines columns.

    Changes are first deduplicated by topic and schema text, so each schema is parsed only once.
    The key columns are the schema columns that also appear in that change's record key.
    """
    wrapped_changes = decode_changes(records, NO_FIELDS).filter("form = 'wrapped'")
    envelope_fields = parse_object(value_text(), "schema struct<fields array<string>>")[
        "schema"
    ]["fields"]
    raw_schemas = wrapped_changes.select(
        "topic", envelope_fields.alias("members"), "record_key", *LOG_ORDER
    )
    parsed_schemas = last_per_key(raw_schemas, ["topic", "members"], LOG_ORDER).select(
        "*", explode(array(_extract_after_columns(col("members")))).alias("listed")
    )
    is_first_occurrence = (
        "array_position(listed.field_name, entry.field_name) = place + 1"
    )
    parsed_key = parse_object(
        concat(lit('{"key":'), unwrapped_key_text(), lit("}")), f"key {TEXT_MAP}"
    )
    key_columns = array_intersect(map_keys(parsed_key["key"]), col("listed.field_name"))
    return last_per_key(
        parsed_schemas.filter("size(listed) > 0"), ["topic"], LOG_ORDER
    ).select(
        table_path_of(col("topic")).alias("table_path"),
        coalesce(key_columns, array()).alias("key_columns"),
        lit(None).cast("string").alias("time_column"),
        expr(f"filter(listed, (entry, place) -> {is_first_occurrence})").alias(
            "field_specs"
        ),
        "topic",
    )


def _extract_after_columns(envelope_fields: Column) -> Column:
    """Return field specs for the named columns of the envelope's first ``after`` field."""
    type_map = create_map(
        *(lit(type_name) for pair in _FIELD_TYPES.items() for type_name in pair)
    )

    def to_field_spec(column: Column) -> Column:
        return struct(
            column["field"].alias("field_name"),
            coalesce(type_map[column["type"]], lit("text")).alias("field_type"),
            lit(None).cast("string").alias("refers_to"),
        )

    def parse_objects(json_strings: Column, schema: str) -> Column:
        return transform(
            json_strings, lambda json_string: parse_object(json_string, schema)
        )

    parsed_fields = parse_objects(envelope_fields, "field string, fields array<string>")
    after_field = get(
        F.filter(parsed_fields, lambda field: field["field"] == "after"), 0
    )
    columns = parse_objects(after_field["fields"], "field string, type string")
    return transform(
        F.filter(columns, lambda column: column["field"] != ""), to_field_spec
    )


class EmbeddedSchemaTables:
    """Ingests a change feed into typed tables without hand-written specs.

    The root contains ``specs``, in the format that ``load_specs`` reads; ``tables/<topic>``, with
    the typed ``after`` image of each insert, snapshot read and update; and ``set_aside``, which
    quarantines the raw change records of topics that have no embedded schema. Rerunning the
    ingestion overwrites each table atomically.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Location(spark, root)
        self.specs = BatchTable(spark, self._root / "specs")
        self.set_aside = BatchTable(spark, self._root / "set_aside", RECORD_SCHEMA)

    def land(self, records: DataFrame) -> DataFrame:
        """Infer the specs and write all tables. Return change counts for topics without a spec."""
        topics_with_spec = self.specs.replace(
            infer_specs_from_embedded_schemas(records)
        ).selectExpr("topic", "true AS has_spec")
        specs = self._collected_specs()
        raw_record = when(col("has_spec").isNull(), struct(*RECORD_COLUMNS)).alias(
            "record"
        )
        changes = decode_changes(
            records.join(broadcast(topics_with_spec), "topic", "left")
        )
        # Sort by topic so that readers can use Parquet statistics to skip other topics' row groups.
        sorted_changes = changes.select(
            "topic", "op", "after", raw_record
        ).sortWithinPartitions("topic")

        def write_topic(topic: str, spec: TableSpec) -> None:
            topic_changes = staged_changes.filter(
                (col("topic") == topic) & ~is_delete()
            )
            self.table(topic, spec).replace(topic_changes.select(*spec.typed("after")))

        with staged(sorted_changes) as staged_changes:
            quarantined_records = staged_changes.filter("record IS NOT NULL").select(
                "record.*"
            )
            writes = [partial(write_topic, *item) for item in specs.items()]
            run_concurrently(
                self._spark,
                [*writes, partial(self.set_aside.replace, quarantined_records)],
            )
        return (
            self.set_aside.read().groupBy("topic").agg(count("*").alias("change_count"))
        )

    def table(self, topic: str, spec: TableSpec | None = None) -> BatchTable:
        """Return the typed table for a topic."""
        location = topic_location(self._spark, self._root / "tables", topic)
        return BatchTable(self._spark, location, spec and spec.schema)

    def profile(self) -> DataFrame:
        """Return the spec and the stored row, non-null and distinct counts per topic and column."""

        def unpivot_table(topic: str, spec: TableSpec) -> DataFrame:
            # Adding 0.0 normalizes -0.0 to 0.0, so they count as one distinct value.
            columns = (named(spec.column_of[field.name]) for field in spec.fields)
            normalized_columns = (
                c + 0.0 if f.type == "double" else c
                for c, f in zip(columns, spec.fields)
            )
            exploded_values = posexplode(
                array(*(column.cast("string") for column in normalized_columns))
            )
            rows = self.table(topic, spec).read()
            return rows.select(
                lit(topic).alias("topic"), exploded_values.alias("place", "text")
            )

        empty_df = empty_frame(self._spark, "topic string, place int, text string")
        counts = (
            union_all(
                [
                    empty_df,
                    *(unpivot_table(*item) for item in self._collected_specs().items()),
                ]
            )
            .groupBy("topic", "place")
            .agg(
                count("*").alias("row_count"),
                count("text").alias("filled_count"),
                count_distinct("text").alias("distinct_count"),
            )
        )
        fields = self.specs.read().select(
            "*", posexplode("field_specs").alias("place", "field")
        )
        return fields.join(counts, ["topic", "place"], "left").selectExpr(
            "topic",
            "field.field_name",
            "place + 1 AS field_no",
            "field.field_type",
            "array_contains(key_columns, field.field_name) AS is_key",
            *(f"coalesce({name}, 0) AS {name}" for name in counts.columns[2:]),
        )

    def _collected_specs(self) -> dict[str, TableSpec]:
        def to_table_spec(row: Row) -> TableSpec:
            return TableSpec(row.table_path, parse_field_specs(row.field_specs))

        validate_field_count(stored_specs := self.specs.read())
        return {row.topic: to_table_spec(row) for row in stored_specs.collect()}
