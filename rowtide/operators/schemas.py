"""Infer the row schemas in a feed and compare them with the declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode_outer,
    expr,
    inline,
    lead,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    when,
)

from rowtide.frames import first_per_key, union_all
from rowtide.functions.json_text import (
    TEXT_MAP,
    infer_member_types,
    object_shape,
    parse_object,
)
from rowtide.functions.typed_text import (
    TIME_TYPES,
    is_parsable,
    parse_as,
    parse_timestamp,
)
from rowtide.operators.changes import (
    DELIVERY_COLUMNS,
    NO_FIELDS,
    decode_changes,
    is_delete,
)
from rowtide.operators.envelopes import image_json, value_text, with_envelope
from rowtide.operators.routing import with_table_path
from rowtide.specs import TableSpec, specs_to_dataframe


def get_column_history(records: DataFrame) -> DataFrame:
    """Return when each field of each topic was first and last seen, by commit time."""
    # An empty row yields a null field name, which still counts towards its topic's time range.
    field_values = (
        decode_changes(records, exact_numbers=False)
        .filter(~is_delete())
        .select(
            "topic", "commit_time", explode_outer("after").alias("field_name", "text")
        )
    )
    topic_window = Window.partitionBy("topic")
    return (
        field_values.groupBy("topic", "field_name")
        .agg(
            F.min("commit_time").alias("first_seen"),
            F.max("commit_time").alias("last_seen"),
            count("*").alias("seen_count"),
            count_if(col("text").isNull()).alias("null_count"),
        )
        .withColumn(
            "was_added", col("first_seen") > F.min("first_seen").over(topic_window)
        )
        .withColumn(
            "was_dropped", col("last_seen") < F.max("last_seen").over(topic_window)
        )
        .filter("field_name IS NOT NULL")
    )


def infer_columns(records: DataFrame) -> DataFrame:
    """Infer the type and nullability of each field of each topic from all of its JSON values."""
    field_types = infer_member_types(col("outline"))
    observed_fields = (
        decode_changes(records, NO_FIELDS)
        .filter(~is_delete())
        .groupBy("topic", object_shape(image_json("after")).alias("outline"))
        .count()
        .select("*", posexplode_outer(field_types).alias("place", "field_name", "kind"))
    )
    widened_type = expr("""
        CASE WHEN size(kinds) = 0 THEN 'unknown'
             WHEN size(kinds) = 1 THEN kinds[0]
             WHEN sort_array(kinds) = array('bigint', 'double') THEN 'double'
             ELSE 'string'
        END""")
    # Each row has exactly one first field (a placeholder if empty), so their sum is the row count.
    topic_row_count = F.sum("leading").over(Window.partitionBy("topic"))
    return (
        observed_fields.groupBy("topic", "field_name")
        .agg(
            collect_set("kind").alias("kinds"),
            expr("sum(IF(kind IS NULL, 0, count))").alias("filled"),
            expr("sum(IF(place > 0, 0, count))").alias("leading"),
        )
        .withColumn("is_nullable", col("filled") < topic_row_count)
        .filter("field_name IS NOT NULL")
        .select(
            "topic", "field_name", widened_type.alias("inferred_type"), "is_nullable"
        )
    )


def _get_declared_fields(records: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    fields = specs_to_dataframe(records.sparkSession, specs).select(
        "table_path", inline("field_specs")
    )
    return fields.drop("refers_to")


def _filter_declared_tables(records: DataFrame, fields: DataFrame) -> DataFrame:
    """Keep only records of the tables in ``fields``, so the rest are never parsed."""
    return with_table_path(records).join(broadcast(fields), "table_path", "left_semi")


def decode_time_fields(records: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    """Return one row per record and declared time field, with its raw text and parsed timestamp."""
    time_fields = _get_declared_fields(records, specs).filter(
        col("field_type").isin(*TIME_TYPES)
    )
    return (
        with_envelope(_filter_declared_tables(records, time_fields), ["after"])
        .join(broadcast(time_fields), "table_path")
        .selectExpr(
            "topic",
            *DELIVERY_COLUMNS,
            "field_name",
            "field_type",
            "after[field_name] AS raw_text",
        )
        .filter("raw_text IS NOT NULL")
        .withColumn("decoded", parse_timestamp(col("raw_text"), col("field_type")))
    )


def count_cast_failures(records: DataFrame, specs: Iterable[TableSpec]) -> DataFrame:
    """Count the absent, null, unreadable (failed cast) and readable values per declared field."""
    fields = _get_declared_fields(records, specs)
    raw_text = expr("after[field_name]")
    outcome = (
        when(is_parsable(col("text"), col("field_type")), "readable")
        .when(col("text").isNotNull(), "unreadable")
        .when(expr("map_contains_key(after, field_name)"), "null")
        .otherwise("absent")
    )
    outcome_counts = (
        decode_changes(_filter_declared_tables(records, fields))
        .filter(~is_delete())
        .join(broadcast(fields), "table_path")
        .withColumn("text", raw_text)
        .withColumn("outcome", outcome)
        .withColumn("bad_text", expr("IF(outcome = 'unreadable', text, NULL)"))
        .groupBy(*fields.columns, "outcome", "bad_text")
        .agg(count("*").alias("n"))
    )
    return (
        union_all([outcome_counts, fields.withColumn("n", lit(0))])
        .groupBy(*fields.columns)
        .agg(
            F.sum("n").alias("image_count"),
            *(
                expr(f"sum(IF(outcome = '{name}', n, 0))").alias(f"{name}_count")
                for name in ("absent", "null", "unreadable", "readable")
            ),
            expr(
                "min_by(bad_text, (-n, bad_text)) FILTER (WHERE bad_text IS NOT NULL)"
            ).alias("commonest_bad_text"),
        )
    )


def parse_table_definitions(schema_history: DataFrame) -> DataFrame:
    """Parse a schema history topic into table definitions and the log range each is valid for.

    Returns ``table_path``, ``ddl_offset``, ``columns`` (name and typeName), ``is_dropped``,
    ``since`` and ``until``. If a table has several definitions at one position, the first is kept.
    """
    message = parse_object(
        value_text(), f"position {TEXT_MAP}, tableChanges array<string>"
    )
    table_change = parse_object(
        col("entry"), "id string, table struct<columns array<string>>"
    )
    columns = transform(
        "entry.table.columns",
        lambda column: parse_object(column, "name string, typeName string"),
    )
    definitions = (
        schema_history.select("record_offset", inline(array(message)))
        .select("*", posexplode("tableChanges").alias("entry_no", "entry"))
        .withColumn("entry", table_change)
        .select(
            col("entry.id").alias("table_path"),
            col("position.file").alias("log_file"),
            parse_as(col("position.pos"), "bigint").alias("log_pos"),
            col("record_offset").alias("ddl_offset"),
            "entry_no",
            F.filter(columns, lambda column: column["name"].isNotNull()).alias(
                "columns"
            ),
            col("entry.table").isNull().alias("is_dropped"),
        )
        .dropna(subset=["table_path", "log_file", "log_pos"])
        .withColumn("since", struct("log_file", "log_pos"))
    )
    deduplicated = first_per_key(
        definitions, ["table_path", "since"], ["ddl_offset", "entry_no"]
    )
    valid_until = lead("since").over(Window.partitionBy("table_path").orderBy("since"))
    return deduplicated.select(
        "table_path",
        "ddl_offset",
        "columns",
        "is_dropped",
        "since",
        valid_until.alias("until"),
    )


def detect_schema_drift(records: DataFrame, schema_history: DataFrame) -> DataFrame:
    """Count changes with undeclared or missing columns, per topic and effective table definition.

    Each change is joined to its definition and then grouped by its field names, so the comparison
    runs once per distinct field list. The join key includes a hash, as in :func:`lookup_join`, so
    that a skewed table is split if the schema history is too large to broadcast.
    """
    changes = with_table_path(decode_changes(records, exact_numbers=False)).selectExpr(
        "topic",
        "table_path AS path",
        "struct(log_file, log_pos) AS at",
        "map_keys(image) AS names",
    )
    join_condition = expr("""xxhash64(path) = xxhash64(table_path) AND path = table_path
                            AND since <= at AND (until IS NULL OR at < until)""")
    schema_counts = (
        changes.join(parse_table_definitions(schema_history), join_condition, "left")
        .withColumn("declared", expr("coalesce(columns.name, array())"))
        .groupBy("topic", "ddl_offset", "names", "declared")
        .agg(count("*").alias("n"))
    )
    return schema_counts.groupBy("topic", "ddl_offset").agg(
        F.sum("n").alias("change_count"),
        expr("sum(IF(size(array_except(names, declared)) > 0, n, 0))").alias(
            "undeclared_count"
        ),
        expr("sum(IF(size(array_except(declared, names)) > 0, n, 0))").alias(
            "incomplete_count"
        ),
    )
