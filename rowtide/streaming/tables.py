"""Single-table streaming jobs: replication, deduplication, schema evolution and SCD Type 2."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    inline,
    lit,
    lower,
    map_entries,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from rowtide.frames import (
    cached,
    first_per_key,
    last_per_key,
    lookup_join,
    named,
    anti_join,
    as_struct,
    run_concurrently,
    union_all,
)
from rowtide.functions.json_text import let
from rowtide.operators.changes import (
    DEDUP_KEYS,
    DELIVERY_COLUMNS,
    LOG_ORDER,
    LOG_ORDER_SCHEMA,
    KEYLESS_READ_ID_SCHEMA,
    POSITION_COLUMNS,
    decode_changes,
    has_key,
    is_delete,
    keyless_read_id,
    decode_typed_changes,
)
from rowtide.operators.history import with_validity_ranges
from rowtide.specs import TableSpec
from rowtide.storage.batches import (
    RESERVED_PREFIX,
    BatchTable,
    KeyedTable,
    counter_zone,
    time_zone,
)
from rowtide.storage.replica import Replica, primary_key_zoning
from rowtide.storage.scratch import staged
from rowtide.streaming.runner import MergeJob, StreamTarget

OVERFLOW_COLUMN = f"{RESERVED_PREFIX}overflow"


class LiveReplica(MergeJob):
    """Applies a stream's inserts, updates and deletes to a stored :class:`Replica`."""

    def __init__(self, spark: SparkSession, target: StreamTarget, spec: TableSpec):
        super().__init__(spark, target)
        self.replica = Replica(spark, self.table_path("rows"), spec)

    def prepare(self, records: DataFrame) -> DataFrame:
        return decode_typed_changes(records, self.replica.spec)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.replica.merge(batch, batch_id)

    def read(self) -> DataFrame:
        """Return the current rows, each with the log position of its latest change."""
        return self.replica.read().select(
            *map(named, self.replica.spec.columns), *POSITION_COLUMNS
        )


def deduplicated_changes_table(
    spark: SparkSession, path: str, spec: TableSpec
) -> BatchTable:
    """Return a table of the columns that uniquely identify a typed change, zoned by commit time."""
    metadata_schema = StructType.fromDDL(
        "op string, log_file string, log_pos bigint, log_row bigint, commit_time timestamp"
    )
    return BatchTable(
        spark,
        path,
        StructType([*metadata_schema, *spec.schema]),
        time_zone("commit_time"),
    )


class OnceOnlyLanding(MergeJob):
    """Writes each change exactly once, however far apart its duplicates arrive.

    Records are duplicates if they have the same op, position, commit time and typed image. Because
    duplicates share a commit time, only the batch's commit times are scanned in the stored table.
    """

    def __init__(self, spark: SparkSession, target: StreamTarget, spec: TableSpec):
        super().__init__(spark, target)
        self._spec = spec
        self._changes = deduplicated_changes_table(
            spark, self.table_path("changes"), spec
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return decode_typed_changes(records, self._spec).select(
            *map(named, self._changes.schema.names)
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.distinct()) as deduplicated:
            self._changes.append_unseen(deduplicated, batch_id)

    def read(self) -> DataFrame:
        """Return the deduplicated changes."""
        return self._changes.read()


class GrowingLanding(MergeJob):
    """Ingests inserts, updates and snapshot reads with one string column per field seen so far.

    Field names are lowercased. Each batch is written with all columns known so far, so the latest
    files preserve the schema across restarts and older files return null for columns added later.

    Unexpected fields are never dropped and never fail the job. Fields beyond ``max_columns`` and
    fields with reserved names are stored in the ``OVERFLOW_COLUMN`` map.
    """

    def __init__(
        self, spark: SparkSession, target: StreamTarget, max_columns: int = 1000
    ):
        super().__init__(spark, target)
        self._rows = BatchTable(spark, self.table_path("rows"))
        self._max_columns = max_columns

    def prepare(self, records: DataFrame) -> DataFrame:
        return (
            decode_changes(records)
            .filter(~is_delete())
            .select(_lowercase_keys("after").alias("row"))
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        columns = self._rows.schema.names
        with cached(batch):
            field_counts = (
                batch.selectExpr("explode(map_keys(row)) AS name")
                .groupBy("name")
                .count()
            )
            is_reserved = col("name").startswith(RESERVED_PREFIX)
            free_slots = max(
                self._max_columns - len(set(columns) - {OVERFLOW_COLUMN}), 0
            )
            new_fields = field_counts.filter(~col("name").isin(columns))
            top_fields = new_fields.orderBy(is_reserved, desc("count"), "name").take(
                free_slots + 1
            )
            new_columns = sorted(
                n
                for n, _ in top_fields[:free_slots]
                if not n.startswith(RESERVED_PREFIX)
            )
            if len(new_columns) < len(top_fields) and OVERFLOW_COLUMN not in columns:
                new_columns.append(OVERFLOW_COLUMN)
            self._rows.append(
                batch.select(*_expand_row_columns([*columns, *new_columns])), batch_id
            )

    def read(self) -> DataFrame:
        """Return all rows using the latest schema."""
        return self._rows.read()

    def members(self) -> DataFrame:
        """Unpivot each row's columns and overflow entries into ``field_name`` and ``text``."""
        rows = self.read()
        data_columns = [name for name in rows.columns if name != OVERFLOW_COLUMN]
        field_map = map_from_arrays(lit(data_columns), array(*map(named, data_columns)))
        entries = map_entries(field_map.cast("map<string, string>"))
        if OVERFLOW_COLUMN in rows.columns:
            entries = coalesce(concat(entries, map_entries(OVERFLOW_COLUMN)), entries)
        return rows.select(inline(entries)).toDF("field_name", "text")


def _lowercase_keys(image: str) -> Column:
    """Lowercase the keys of a row image, keeping the first entry when keys collide."""

    def build_map(keys: Column) -> Column:
        unique_entries = F.filter(
            zip_with(keys, map_values(image), lambda k, v: struct(k.alias("name"), v)),
            lambda entry, index: array_position(keys, entry["name"]) == index + 1,
        )
        has_duplicates = size(array_distinct(keys)) < size(keys)
        full_map = map_from_arrays(keys, map_values(image))
        return when(has_duplicates, map_from_entries(unique_entries)).otherwise(
            full_map
        )

    return let(transform(map_keys(image), lambda key: lower(key)), build_map)


def _expand_row_columns(columns: list[str]) -> list[Column]:
    row = col("row")
    data_columns = [name for name in columns if name != OVERFLOW_COLUMN]
    overflow = map_filter(row, lambda name, _: ~name.isin(data_columns))
    return [
        (overflow if name == OVERFLOW_COLUMN else row[name]).alias(name)
        for name in columns
    ]


class DeduplicationStore:
    """Stores each change's earliest record by partition and offset, regardless of arrival order.

    ``payload`` is the schema of the columns stored in addition to ``CHANGE_COLUMNS``.
    """

    def __init__(self, spark: SparkSession, path: str, payload: StructType):
        metadata_schema = StructType.fromDDL(
            f"op string, commit_time timestamp, {LOG_ORDER_SCHEMA}"
        )
        key_schema = StructType.fromDDL(
            f"topic string, record_key binary, {KEYLESS_READ_ID_SCHEMA}"
        )
        self.entry = StructType([*payload, *metadata_schema])
        schema = StructType([*self.entry, *key_schema]).add("_displaced", self.entry)
        keys = (*DEDUP_KEYS, "lone_read")
        self._copies = KeyedTable(
            spark, path, schema, keys, zone=counter_zone("log_file", bits=5)
        )

    def record(self, changes: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Deduplicate and store a batch, returning the added and the retracted entries.

        An entry is retracted when a duplicate with a lower (partition, offset) arrives after it.
        """
        table = self._copies
        entry = as_struct(self.entry.names)
        earliest = first_per_key(
            changes.withColumn("lone_read", keyless_read_id()),
            table.keys,
            DELIVERY_COLUMNS,
        )
        with cached(earliest):
            existing = table.lookup(earliest.select(*table.keys), before=batch_id)
            existing_entries = existing.select(*table.keys, entry.alias("_displaced"))
            upserts = lookup_join(earliest, existing_entries, table.keys).filter("""
                _displaced IS NULL
                OR (record_partition, record_offset)
                   < (_displaced.record_partition, _displaced.record_offset)""")
            table.append(upserts, batch_id)
        stored = table.batch(batch_id)
        retracted = stored.filter("_displaced IS NOT NULL").select("_displaced.*")
        return stored.select(*map(named, self.entry.names)), retracted


class LiveHistory(MergeJob):
    """Maintains an SCD Type 2 table with one version and validity range per distinct row change.

    A late change is inserted in log order, shortening the previous version's validity range and
    renumbering later versions. Each row's latest version is also stored separately, so its full
    history is read only for late changes. Unchanged history rows are not rewritten.
    """

    def __init__(self, spark: SparkSession, target: StreamTarget, spec: TableSpec):
        super().__init__(spark, target)
        self._spec = spec
        self._ledger = DeduplicationStore(spark, self.table_path("copies"), spec.schema)
        validity_schema = StructType.fromDDL("valid_to timestamp, version_no int")
        schema = StructType([*self._ledger.entry, *validity_schema])
        keys = spec.key_columns
        zone = primary_key_zoning(spec)
        self._versions = KeyedTable(
            spark,
            self.table_path("versions"),
            schema,
            (*keys, *DELIVERY_COLUMNS),
            zone=zone,
        )
        self._latest = KeyedTable(
            spark, self.table_path("latest"), schema, keys, zone=zone
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return decode_typed_changes(records, self._spec)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        keys = self._spec.key_columns
        added, retracted = (
            entries.filter(has_key(self._spec))
            for entries in self._ledger.record(batch, batch_id)
        )
        position = as_struct(LOG_ORDER)
        validity = as_struct(["valid_to", "version_no"])
        changes_by_key = added.unionByName(retracted).groupBy(*map(named, keys))
        min_positions = changes_by_key.agg(F.min(position).alias("_start"))
        latest = self._latest.lookup(min_positions.drop("_start"), before=batch_id)
        resume_version = when(position < col("_start"), col("version_no"))
        with cached(
            lookup_join(latest, min_positions, keys).withColumn(
                "_resumes_at", resume_version
            )
        ) as existing:
            late_keys = existing.filter("_resumes_at IS NULL").select(*map(named, keys))
            histories = self._versions.lookup(late_keys, before=batch_id)
            stored = union_all(
                [existing.filter("_resumes_at IS NOT NULL").drop("_start"), histories]
            )
            retained = anti_join(
                stored, retracted.select(*DELIVERY_COLUMNS)
            ).withColumn("_stored", validity)
            recomputed = with_validity_ranges(
                union_all([retained, added]), keys, col("_resumes_at")
            )
            updates = union_all([recomputed.withColumn("_stays", lit(True)), retracted])
            with staged(updates) as versions:
                self._store(versions, ~validity.eqNullSafe(col("_stored")), batch_id)

    def _store(self, versions: DataFrame, is_changed: Column, batch_id: int) -> None:
        is_retracted = col("_stays").isNull()
        latest = last_per_key(versions, self._spec.key_columns, ["_stays", *LOG_ORDER])
        writes = (
            partial(
                self._versions.append,
                versions.filter(is_changed),
                batch_id,
                is_retracted,
            ),
            partial(self._latest.append, latest, batch_id, is_retracted),
        )
        run_concurrently(versions.sparkSession, writes)

    def read(self) -> DataFrame:
        """Return every non-delete version with ``valid_from``, ``valid_to`` and ``is_current``."""
        return (
            self._versions.read()
            .filter(~is_delete())
            .select(
                *map(named, self._spec.key_columns),
                "version_no",
                *map(named, self._spec.value_columns),
                col("commit_time").alias("valid_from"),
                "valid_to",
                col("valid_to").isNull().alias("is_current"),
            )
        )
