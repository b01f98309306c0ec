"""A replica of a source table, kept up to date by merging its change events."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType, StructType

from rowtide.frames import last_per_key, named
from rowtide.functions.times import as_utc, utc_day
from rowtide.operators.changes import (
    LOG_ORDER,
    LOG_ORDER_SCHEMA,
    decode_changes,
    has_key,
    is_delete,
)
from rowtide.operators.replicas import get_latest_changes
from rowtide.specs import TableSpec
from rowtide.storage.batches import KeyedTable, ZoneSpec, id_zone
from rowtide.storage.scratch import staged


def primary_key_zoning(spec: TableSpec) -> ZoneSpec | None:
    """Return an :func:`id_zone` on the first primary key column, or None if it is not an integer."""
    first_key_field = spec.schema[spec.key_columns[0]]
    return (
        id_zone(first_key_field.name)
        if isinstance(first_key_field.dataType, IntegralType)
        else None
    )


class Replica(KeyedTable):
    """The current rows of a table, each with the ``op`` and log position of its latest change.

    The change with the highest log position takes precedence, regardless of its batch. Merges are
    therefore idempotent and order-independent: a late-arriving change neither overwrites a newer
    row nor restores a deleted one.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        metadata_schema = StructType.fromDDL(f"op string, {LOG_ORDER_SCHEMA}")
        schema = StructType([*spec.schema, *metadata_schema])
        super().__init__(
            spark,
            path,
            schema,
            spec.key_columns,
            LOG_ORDER,
            zone=primary_key_zoning(spec),
        )
        self.spec = spec

    def load_dump(self, dump: DataFrame) -> None:
        """Bootstrap an empty replica from a dump. Its rows have no op, and any change supersedes them."""
        self.append(dump.select(*map(named, self.spec.columns)), 0)

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Apply typed changes as one atomic batch."""
        batch_id = self.next_batch_id() if batch_id is None else batch_id
        self.append(
            get_latest_changes(changes, self.spec), batch_id, deletes=is_delete()
        )

    def merge_daily(self, records: DataFrame, committed_since: datetime) -> None:
        """Merge changes committed at or after ``committed_since``, in one batch per UTC arrival day.

        Records are parsed once and deduplicated to the latest change per key and day, which avoids
        reparsing them for every batch.
        """
        spec = self.spec
        day_column = utc_day(col("record_time")).alias("_day")
        changes = (
            decode_changes(records, spec.fields)
            .filter(col("commit_time") >= as_utc(committed_since))
            .select(day_column, "op", *LOG_ORDER, *spec.typed("image"))
        )
        latest_changes = last_per_key(
            changes.filter(has_key(spec)), [*self.keys, "_day"], LOG_ORDER
        )
        with staged(
            latest_changes.hint("rebalance", "_day").sortWithinPartitions("_day")
        ) as staged_changes:
            for (arrival_day,) in sorted(
                staged_changes.select("_day").distinct().collect()
            ):
                daily_changes = staged_changes.filter(col("_day") == arrival_day)
                self.append(daily_changes, self.next_batch_id(), deletes=is_delete())
