"""Operators that process each row's change history in log order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_millis,
    when,
)

from rowtide.frames import last_per_key, named, as_struct, union_all
from rowtide.operators.changes import (
    CHANGE_COLUMNS,
    DELIVERY_COLUMNS,
    LOG_ORDER,
    POSITION_COLUMNS,
    decode_changes,
    deduplicate_changes,
    has_key,
    is_delete,
    decode_typed_changes,
)
from rowtide.operators.envelopes import key_text
from rowtide.operators.ordered import log_order_window
from rowtide.specs import Field, TableSpec


def _get_keyed_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    changes = deduplicate_changes(decode_typed_changes(records, spec))
    return changes.filter(has_key(spec)).drop("topic", "record_key")


def build_version_history(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of the spec's fields, with its validity range.

    A change that doesn't modify those fields, such as a heartbeat, is merged into the current version
    and counted in ``change_count``. ``ended_by`` is change, delete or null.
    """
    window = log_order_window(spec.key_columns)
    # A delete has null content, so it differs from both the previous and the next version.
    content = when(~is_delete(), as_struct(spec.value_columns))
    changes = _get_keyed_changes(records, spec).withColumn("_content", content)
    # After the first window, only changes that start a version or lie on a slice boundary are shuffled.
    boundaries = window.annotate(
        window.sliced(changes.drop(*spec.value_columns)),
        previous={"_previous": col("_content")},
        sum_before={"changes_before": lit(1)},
        total={"changes_in_all": lit(1)},
        where="NOT _content <=> _previous",
    )
    versions = window.annotate(
        boundaries.drop("_previous"),
        following={"closing": struct("op", "commit_time", "changes_before")},
        sum_before={"versions_before": (~is_delete()).cast("int")},
    ).filter(~is_delete())
    return versions.select(
        *map(named, spec.key_columns),
        expr("int(versions_before + 1) AS version_no"),
        "_content.*",
        expr("commit_time AS valid_from"),
        expr("closing.commit_time AS valid_to"),
        expr(
            "IF(closing IS NULL, NULL, IF(closing.op = 'd', 'delete', 'change')) AS ended_by"
        ),
        expr(
            "coalesce(closing.changes_before, changes_in_all) - changes_before AS change_count"
        ),
    )


def with_validity_ranges(
    changes: DataFrame, keys: Sequence[str], start_version: Column
) -> DataFrame:
    """Add ``version_no`` and ``valid_to``, treating each distinct change as a version.

    A delete closes the previous version and shares its number. When only the tail of a history is
    given, ``start_version`` is the known version number of its first change; otherwise it is null.
    """
    increment = coalesce(start_version, (~is_delete()).cast("int"))
    annotated = log_order_window(keys).annotate(
        changes.withColumn("_step", increment),
        following={"valid_to": col("commit_time")},
        sum_before={"version_no": col("_step")},
    )
    return annotated.withColumn("version_no", expr("int(version_no + _step)")).drop(
        "_step"
    )


def summarize_transitions(records: DataFrame, spec: TableSpec, field: str) -> DataFrame:
    """Count transitions between a field's values and summarize the time spent in the prior state.

    A delete ends a state without a transition. ``row_count`` counts distinct rows per transition.
    """
    spec = spec.narrowed(field)
    window = log_order_window(spec.key_columns)
    state = when(~is_delete(), struct(named(spec.column_of[field]).alias("value")))
    changes = _get_keyed_changes(records, spec).withColumn("stay", state)
    lag_columns = {"left": col("stay"), "since": col("commit_time")}
    state_starts = window.run_starts(changes, col("stay"), previous=lag_columns)
    transitions = state_starts.filter("stay IS NOT NULL AND left IS NOT NULL")
    wait_ms = unix_millis("commit_time") - unix_millis("since")
    return transitions.groupBy(
        expr("left.value AS from_value"), expr("stay.value AS to_value")
    ).agg(
        count("*").alias("transition_count"),
        count_distinct(as_struct(spec.key_columns)).alias("row_count"),
        avg(wait_ms).alias("mean_wait_ms"),
        F.max(wait_ms).alias("max_wait_ms"),
    )


def find_broken_chains(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Find changes that are inconsistent with the row's previous state, which suggests data loss.

    ``problem`` is no_prior_row, row_exists or before_mismatch. The text values of the declared fields
    are compared by SHA-256 digest, so the images themselves are never shuffled.
    """

    def hash_image(image: str) -> Column:
        values = array(*(col(image)[field.name] for field in spec.fields))
        return unhex(sha2(to_json(values), 256)).alias(f"{image}_digest")

    key_columns = spec.narrowed().typed("image")
    string_fields = tuple(Field(field.name) for field in spec.fields)
    changes = decode_changes(records, string_fields).select(
        *CHANGE_COLUMNS, *key_columns, hash_image("before"), hash_image("after")
    )
    problem_sql = """
        CASE WHEN op = 'r' THEN NULL
             WHEN op = 'c' THEN IF(prior.op <> 'd', 'row_exists', NULL)
             WHEN prior IS NULL OR prior.op = 'd' THEN 'no_prior_row'
             WHEN before_digest <> prior.after_digest THEN 'before_mismatch'
        END"""
    inconsistent_changes = log_order_window(spec.key_columns).annotate(
        deduplicate_changes(changes).filter(has_key(spec)),
        previous={"prior": struct("op", "after_digest", "commit_time")},
        where=f"{problem_sql} IS NOT NULL",
    )
    return inconsistent_changes.select(
        *DELIVERY_COLUMNS,
        *map(named, spec.key_columns),
        "op",
        expr(problem_sql).alias("problem"),
        "commit_time",
        col("prior.commit_time").alias("previous_commit"),
    )


def changed_columns(records: DataFrame) -> DataFrame:
    """Return one row per distinct update and field whose text changed. Missing fields count as null."""
    diffs = expr("""
        filter(
            map_entries(map_zip_with(before, after,
                (name, old, new) -> named_struct('old_text', old, 'new_text', new))),
            edit -> NOT edit.value.old_text <=> edit.value.new_text)""")
    updates = (
        decode_changes(records)
        .filter("op = 'u'")
        .select(*CHANGE_COLUMNS, diffs.alias("edits"))
    )
    return (
        deduplicate_changes(updates)
        .withColumn("edit", explode("edits"))
        .select(
            "topic",
            *DELIVERY_COLUMNS,
            col("edit.key").alias("field_name"),
            key_text().alias("key_text"),
            "commit_time",
            "edit.value.*",
        )
    )


def join_as_of(
    events: DataFrame, changes: DataFrame, spec: TableSpec, output_column: str
) -> DataFrame:
    """Join each event to another table's latest row version strictly before the event's log position.

    ``events`` holds that table's key columns and ``LOG_ORDER``; ``changes`` are its typed changes.
    The output struct has the row's non-key fields and ``commit_time``, or is null if the row didn't
    exist. Both sides are unioned into one timeline per key to avoid a many-to-many join.
    """
    row = when(~is_delete(), as_struct([*spec.value_columns, "commit_time"]))
    keyed_changes = changes.filter(has_key(spec)).drop("topic", "record_key")
    versions = last_per_key(
        keyed_changes, [*spec.key_columns, *POSITION_COLUMNS], DELIVERY_COLUMNS
    ).select(
        *map(named, spec.key_columns),
        *LOG_ORDER,
        struct(*POSITION_COLUMNS, row.alias("row")).alias("version"),
    )
    timeline = union_all([events, versions]).withColumn(
        "is_version", expr("version IS NOT NULL")
    )
    # Sort events first on ties, so they don't match a version at the same log position.
    window = log_order_window(
        spec.key_columns, (*POSITION_COLUMNS, "is_version", *DELIVERY_COLUMNS)
    )
    return (
        window.annotate(timeline, max_before={"latest": col("version")})
        .filter("NOT is_version")
        .select(*map(named, events.columns), col("latest.row").alias(output_column))
    )
