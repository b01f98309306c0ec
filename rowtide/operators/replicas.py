"""Rebuild tables from changes: current state, point in time, daily net changes or soft deletes."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, max_by, min_by, when

from rowtide.frames import last_per_key, named, as_struct
from rowtide.functions.times import as_utc, utc_day
from rowtide.operators.changes import (
    CHANGE_COLUMNS,
    DELIVERY_COLUMNS,
    LOG_ORDER,
    NO_FIELDS,
    decode_changes,
    deduplicate_changes,
    has_key,
    is_delete,
    decode_typed_changes,
)
from rowtide.operators.envelopes import image_json, key_text
from rowtide.specs import TableSpec


def get_latest_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest typed change for each key in log order, including deletes."""
    keyed = changes.filter(has_key(spec)).drop("topic", "record_key")
    return last_per_key(keyed, spec.key_columns, LOG_ORDER)


def get_current_rows(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the current rows from typed changes, each with its last ``op`` and ``commit_time``.

    Changes apply in log order, not arrival order, so late and duplicate records don't affect the
    result.
    """
    active_rows = get_latest_changes(changes, spec).filter(~is_delete())
    return active_rows.select(*map(named, spec.columns), "op", "commit_time")


def get_deleted_keys(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the keys whose latest typed change is a delete, which excludes reinserted keys."""
    keys = [*map(named, spec.key_columns)]
    latest_changes = get_latest_changes(changes.select(*keys, "op", *LOG_ORDER), spec)
    return latest_changes.filter(is_delete()).select(*keys)


def get_rows_as_of(records: DataFrame, spec: TableSpec, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the table by commit time, regardless of arrival time."""
    committed = decode_typed_changes(records, spec).filter(
        col("commit_time") <= as_utc(as_of)
    )
    return get_current_rows(committed, spec).drop("op")


def compute_daily_net_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Collapse changes to at most one net insert, update or delete per key and UTC commit day."""
    changes = deduplicate_changes(decode_typed_changes(records, spec)).filter(
        has_key(spec)
    )
    commit_day = utc_day(col("commit_time")).alias("commit_day")
    daily_changes = changes.groupBy(*map(named, spec.key_columns), commit_day).agg(
        min_by("op", as_struct(LOG_ORDER)).isin("u", "d").alias("existed"),
        max_by(as_struct(["op", *spec.value_columns]), as_struct(LOG_ORDER)).alias(
            "last"
        ),
        count("*").alias("change_count"),
    )
    existed_before = col("existed")
    exists_after = col("last.op") != "d"
    return daily_changes.filter(existed_before | exists_after).select(
        "commit_day",
        *map(named, spec.key_columns),
        *(col("last")[name].alias(name) for name in spec.value_columns),
        when(existed_before & exists_after, "u")
        .when(exists_after, "c")
        .otherwise("d")
        .alias("net_op"),
        "change_count",
    )


def build_soft_delete_mirror(records: DataFrame) -> DataFrame:
    """Return the latest row as JSON per topic and key, flagging deleted rows with ``is_deleted``."""
    row_json = when(is_delete(), image_json("before")).otherwise(image_json("after"))
    keyed = decode_changes(records.filter(col("record_key").isNotNull()), NO_FIELDS)
    changes = deduplicate_changes(
        keyed.select(*CHANGE_COLUMNS, row_json.alias("row_json"))
    )
    change_struct = as_struct(["op", "commit_time", *DELIVERY_COLUMNS, "row_json"])
    return (
        changes.groupBy(key_text().alias("key_text"), "topic")
        .agg(
            max_by(change_struct, as_struct(LOG_ORDER)).alias("last"),
            min_by("commit_time", as_struct(LOG_ORDER)).alias("first_commit"),
            count("*").alias("change_count"),
        )
        .selectExpr(
            "topic",
            "key_text",
            "last.op = 'd' AS is_deleted",
            "last.op AS last_op",
            "first_commit",
            "last.commit_time AS last_commit",
            "change_count",
            "last.record_partition",
            "last.record_offset",
            "last.row_json",
        )
    )


def reconcile_with_dump(
    replica: DataFrame, dump: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the keys whose rows differ between :func:`get_current_rows` and a source dump.

    ``finding`` is missing (only in the dump), extra (only in the replica) or different.
    """
    keys = [*map(named, spec.key_columns)]
    replica_row = col("_replica")
    dump_row = col("_dump")

    def name_if_different(name: str) -> Column:
        return when(~replica_row[name].eqNullSafe(dump_row[name]), name)

    in_both = replica_row.isNotNull() & dump_row.isNotNull()
    differing_fields = concat_ws(",", *map(name_if_different, spec.value_columns))
    finding = (
        when(replica_row.isNull(), "missing")
        .when(dump_row.isNull(), "extra")
        .otherwise("different")
    )
    return (
        replica.select(*keys, as_struct(spec.columns).alias("_replica"), "commit_time")
        .join(
            dump.select(*keys, as_struct(spec.columns).alias("_dump")),
            spec.key_columns,
            "full",
        )
        .filter(~replica_row.eqNullSafe(dump_row))
        .select(
            *keys,
            finding.alias("finding"),
            when(in_both, differing_fields).alias("differing_fields"),
            col("commit_time").alias("replica_commit"),
        )
    )


def get_latest_versions(
    landed: DataFrame, spec: TableSpec, order_by: list[str]
) -> DataFrame:
    """Deduplicate landed rows that have no op or offset, keeping the latest version per key.

    The latest version has the greatest ``order_by`` values; the remaining fields break ties in
    declared order. ``row_count`` counts the key's rows and ``version_count`` its distinct rows.
    """
    sort_columns = [
        *order_by,
        *(name for name in spec.value_columns if name not in order_by),
    ]
    versions = landed.filter(has_key(spec)).groupBy(*map(named, spec.columns))
    return (
        versions.agg(count("*").alias("_copies"))
        .groupBy(*map(named, spec.key_columns))
        .agg(
            F.max(as_struct(sort_columns)).alias("_newest"),
            F.sum("_copies").alias("row_count"),
            count("*").alias("version_count"),
        )
        .select("*", "_newest.*")
        .select(*map(named, spec.columns), "row_count", "version_count")
    )
