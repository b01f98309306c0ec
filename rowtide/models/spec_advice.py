"""Infer specs for the tables in a feed that have none, by profiling all of their changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    json_object_keys,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from rowtide.functions.json_text import TEXT_MAP
from rowtide.functions.times import DAY_SECONDS
from rowtide.functions.typed_text import TIME_TYPES, as_timestamp, parse_as
from rowtide.operators.changes import decode_changes
from rowtide.operators.envelopes import unwrapped_key_text
from rowtide.operators.routing import with_table_path
from rowtide.specs import TableSpec, specs_to_dataframe
from rowtide.storage.scratch import Workspace

# Candidate types from most to least specific. The first one that matches enough values is chosen.
_CANDIDATE_TYPES = (
    "epoch_micros",
    "epoch_millis",
    "epoch_days",
    "iso_time",
    "boolean",
    "bigint",
    "decimal",
    "double",
)
_MIN_MATCH_RATIO = 0.9
# Minimum ratio of distinct values to new rows for a key. Duplicates keep a true key below 1.
_MIN_UNIQUE_RATIO = 0.9
# Maximum distance from the commit time for an integer to be treated as an epoch value. The limit
# is tighter for epoch days, which look like any small integer.
_MAX_EPOCH_DISTANCE_DAYS = {
    "epoch_micros": 7300,
    "epoch_millis": 7300,
    "epoch_days": 730,
}
# Minimum fraction of a field's distinct values that must appear in the parent table's keys, with
# and without a matching key name. Only fields with ID-like names are foreign key candidates.
_MIN_CONTAINED_BY_NAME, _MIN_CONTAINED = 0.5, 0.95
_ID_NAME_PATTERN = r"(?:(?:\A|_)(?i:id|number|no|key)|[a-z](?:Id|ID|Number|No|Key))\z"

_FIELD_KEYS = ["table_path", "field_name"]
_PARENT_KEYS = ["refers_to", "key_field"]
# Candidates are first pruned by comparing field and key value counts per bucket of 65,536 integers.
_BUCKET_BITS = 16


def _matches_type(text: Column, candidate: str) -> Column:
    value = parse_as(text, candidate)
    if candidate not in _MAX_EPOCH_DISTANCE_DAYS:
        return value.isNotNull()
    distance = unix_seconds(as_timestamp(value, candidate)) - unix_seconds(
        "commit_time"
    )
    return F.abs(distance) <= _MAX_EPOCH_DISTANCE_DAYS[candidate] * DAY_SECONDS


def _explode_image_fields(records: DataFrame) -> DataFrame:
    """Explode each change into one row per field of its row image."""
    return (
        decode_changes(records)
        .withColumn("key_names", json_object_keys(unwrapped_key_text()))
        .select("*", posexplode("image").alias("place", "field_name", "text"))
        .selectExpr(
            *_FIELD_KEYS,
            "place",
            "text",
            "commit_time",
            "nullif(array_position(key_names, field_name), 0) AS key_place",
            "op IN ('c', 'r') AS is_new",
            "op = 'u' AND before IS NOT NULL AND NOT before[field_name] <=> text AS was_updated",
        )
    )


def _infer_field_types(image_fields: DataFrame) -> DataFrame:
    text = col("text")
    distinct_new_count = hll_sketch_estimate(hll_sketch_agg(when(col("is_new"), text)))
    profile = image_fields.groupBy(*_FIELD_KEYS).agg(
        count("*").alias("seen_count"),
        avg("place").alias("place"),
        (count(text) / count("*")).alias("filled_share"),
        (count_if("was_updated") / count("*")).alias("updated_share"),
        expr(
            "IF(2 * count(key_place) > count(*), int(min(key_place)), NULL) AS key_no"
        ),
        try_divide(distinct_new_count, count_if("is_new")).alias("unique_share"),
        bool_or(text.isin("true", "false")).alias("has_truth_words"),
        *(
            try_divide(count_if(_matches_type(text, c)), count(text)).alias(c)
            for c in _CANDIDATE_TYPES
        ),
    )
    is_id = col("key_no").isNotNull() | col("field_name").rlike(_ID_NAME_PATTERN)
    conditions = {"boolean": col("has_truth_words"), "epoch_days": ~is_id}
    type_matches = [
        when(
            (col(name) >= _MIN_MATCH_RATIO) & conditions.get(name, lit(True)),
            struct(lit(name).alias("field_type"), col(name).alias("fit_share")),
        )
        for name in _CANDIDATE_TYPES
    ]
    fallback = expr("named_struct('field_type', 'text', 'fit_share', 1D)")
    inferred = profile.withColumn("choice", coalesce(*type_matches, fallback))
    return inferred.select("*", "choice.*").drop("choice", *_CANDIDATE_TYPES)


def _with_fallback_key(fields: DataFrame) -> DataFrame:
    """Use the first non-null, immutable, near-unique ID field as the key of a keyless table."""
    table_window = Window.partitionBy("table_path")
    is_candidate_key = (
        col("field_name").rlike(_ID_NAME_PATTERN)
        & expr("filled_share = 1 AND updated_share = 0")
        & (col("unique_share") >= _MIN_UNIQUE_RATIO)
    )
    rank = when(is_candidate_key, struct("place", "field_name"))
    is_fallback_key = (count("key_no").over(table_window) == 0) & (
        rank == F.min(rank).over(table_window)
    )
    return fields.withColumn(
        "key_no", when(is_fallback_key, 1).otherwise(col("key_no"))
    )


def _id_values(image_fields: DataFrame) -> DataFrame:
    """Return the distinct integer values of each field with an ID-like name."""
    id_fields = image_fields.filter(col("field_name").rlike(_ID_NAME_PATTERN))
    return id_fields.select(*_FIELD_KEYS, _integer_value()).dropna().distinct()


def _key_values(records: DataFrame) -> DataFrame:
    """Return the distinct integer values of each table's single-column record keys."""
    key = from_json(unwrapped_key_text(), TEXT_MAP)
    return (
        records.select(col("table_path").alias("refers_to"), "record_key")
        .distinct()
        .select(
            "refers_to", explode(when(size(key) == 1, key)).alias("key_field", "text")
        )
        .select(*_PARENT_KEYS, _integer_value())
        .dropna()
        .distinct()
    )


def _integer_value() -> Column:
    return parse_as(col("text"), "bigint").alias("value")


def _meets_containment_threshold() -> Column:
    is_name_match = expr("field_name = key_field")
    min_ratio = when(is_name_match, _MIN_CONTAINED_BY_NAME).otherwise(_MIN_CONTAINED)
    return col("contained") / col("count") >= min_ratio


def _find_candidate_parents(values: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the field/table pairs whose bucket counts could meet the containment threshold."""
    bucket = shiftright("value", _BUCKET_BITS).alias("span")
    value_counts = values.groupBy(*_FIELD_KEYS, bucket).agg(count("*").alias("wanted"))
    key_counts = keys.groupBy(*_PARENT_KEYS, bucket).agg(count("*").alias("offered"))
    return (
        value_counts.withColumn(
            "count", F.sum("wanted").over(Window.partitionBy(*_FIELD_KEYS))
        )
        .join(key_counts, "span")
        .groupBy(*_FIELD_KEYS, *_PARENT_KEYS, "count")
        .agg(F.sum(least("wanted", "offered")).alias("contained"))
        .filter(_meets_containment_threshold())
        .drop("contained")
    )


def _infer_parent_tables(
    workspace: Workspace, values: DataFrame, keys: DataFrame
) -> DataFrame:
    """For each candidate foreign key, find the table whose keys contain most of its values.

    Tables whose key name matches the field take precedence. Others are tried only if none of those
    qualifies.
    """
    candidate_parents = workspace.store(_find_candidate_parents(values, keys))
    is_same_database = expr(
        "split_part(table_path, '.', 1) = split_part(refers_to, '.', 1)"
    )
    match_score = struct(
        expr("contained / count AS share"), is_same_database, "refers_to"
    )

    def select_best_parents(candidates: DataFrame) -> DataFrame:
        return (
            values.join(candidates, _FIELD_KEYS)
            .join(keys, [*_PARENT_KEYS, "value"])
            .groupBy(*_FIELD_KEYS, *_PARENT_KEYS, "count")
            .agg(count("*").alias("contained"))
            .filter(_meets_containment_threshold())
            .groupBy(*_FIELD_KEYS)
            .agg(F.max(match_score).alias("best"))
            .selectExpr(*_FIELD_KEYS, "best.refers_to", "best.share AS contained_share")
        )

    name_matches = workspace.store(
        select_best_parents(candidate_parents.filter("field_name = key_field"))
    )
    remaining = candidate_parents.filter("field_name <> key_field").join(
        name_matches, _FIELD_KEYS, "left_anti"
    )
    return name_matches.unionByName(select_best_parents(remaining))


def suggest_fields(records: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Infer the schema of each table that has changes but no spec.

    Returns one row per field, with supporting statistics. ``field_type`` is the most specific type
    that matches at least 90% of the values (``fit_share``); epoch values must also be close to
    their commit time. ``key_no`` is the field's position in the table's key. ``is_time_column``
    marks the most populated and least updated time field, so that all versions of a row land in the
    same partition. ``refers_to`` is a table whose record keys contain the field's values
    (``contained_share``).
    """
    known_specs = specs_to_dataframe(records.sparkSession, specs)
    records = with_table_path(records).filter("table_path IS NOT NULL")
    image_fields = _explode_image_fields(
        records.join(broadcast(known_specs), "table_path", "left_anti")
    )
    with Workspace(records.sparkSession, "suggestions") as workspace:
        values = workspace.store(_id_values(image_fields))
        keys = workspace.store(_key_values(records))
        return workspace.result(
            _build_suggestions(
                _infer_field_types(image_fields),
                _infer_parent_tables(workspace, values, keys),
            )
        )


def _build_suggestions(fields: DataFrame, parents: DataFrame) -> DataFrame:
    table_window = Window.partitionBy("table_path")
    is_time = col("field_type").isin(*TIME_TYPES)
    time_column_window = table_window.orderBy(
        is_time.desc(),
        expr("field_type = 'epoch_days'"),
        # Break near ties by column order, as creation times usually precede update times.
        expr("bround(updated_share - filled_share, 1)"),
        "place",
        "field_name",
    )
    is_single_column_key = col("key_no").isNotNull() & (
        count("key_no").over(table_window) == 1
    )
    return (
        _with_fallback_key(fields)
        .join(parents, _FIELD_KEYS, "left")
        .select(
            "table_path",
            row_number()
            .over(table_window.orderBy("place", "field_name"))
            .alias("field_no"),
            "field_name",
            "field_type",
            "key_no",
            (is_time & (row_number().over(time_column_window) == 1)).alias(
                "is_time_column"
            ),
            when(~is_single_column_key, col("refers_to")).alias("refers_to"),
            "seen_count",
            "filled_share",
            "fit_share",
            when(~is_single_column_key, col("contained_share")).alias(
                "contained_share"
            ),
        )
    )


def to_spec_table(fields: DataFrame) -> DataFrame:
    """Convert suggested fields to a spec table that can be reviewed and passed to ``load_specs``."""

    def collect_sorted(order_column: str, value: Column) -> Column:
        entry = when(
            col(order_column).isNotNull(), struct(order_column, value.alias("value"))
        )
        return sort_array(collect_list(entry))["value"]

    field_spec = struct("field_name", "field_type", "refers_to")
    return fields.groupBy("table_path").agg(
        collect_sorted("key_no", col("field_name")).alias("key_columns"),
        expr("max(field_name) FILTER (WHERE is_time_column)").alias("time_column"),
        collect_sorted("field_no", field_spec).alias("field_specs"),
    )
