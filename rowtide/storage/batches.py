"""Parquet tables with atomic, exactly-once commits of numbered batches.

Plain Parquet has no MERGE, and rewriting a table for every batch doesn't scale. Each batch is
written to its own directory and becomes visible when an empty marker of the same name is created in
``_commits``. Committing requires no rename, so it is also atomic on object stores. Files are
immutable, and a table supports only one writer at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    max_by,
    pmod,
    regexp_extract,
    shiftright,
    unix_seconds,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from rowtide.frames import last_per_key, semi_join, named, anti_join, as_struct, quoted
from rowtide.storage.locations import Location

# Compaction merges this many directories of one level into one of the next level, so both the
# directory count and the write amplification grow logarithmically with the number of batches.
_FOLDERS_PER_LEVEL = 8
# With no row versions to deduplicate, compaction is only useful for avoiding small files.
_MERGE_THRESHOLD_BYTES = 16 << 30
# Zones are bucketed into this many directories, which bounds the number of paths in a lookup.
_ZONE_FOLDERS = 1 << 14

RESERVED_PREFIX = "_rowtide_"
_BATCH, _PLACE, _ZONE, _DELETED = (
    RESERVED_PREFIX + name for name in ("batch", "place", "zone", "deleted")
)
_METADATA_FIELDS = [StructField(_BATCH, LongType()), StructField(_PLACE, LongType())]


class ZoneSpec(NamedTuple):
    """Partitions rows by the integer clustering key ``place`` into zones of ``2 ** bits`` values."""

    place: Column
    bits: int

    def columns(self) -> dict[str, Column]:
        """Return columns for the clustering key (0 if null) and the zone's partition ID."""
        cluster_key = coalesce(self.place.cast("bigint"), lit(0))
        return {
            _PLACE: cluster_key,
            _ZONE: pmod(shiftright(cluster_key, self.bits), lit(_ZONE_FOLDERS)),
        }

    def extent(self) -> list[Column]:
        """Return zone ID and key range aggregates, named as :class:`TableRangeView` arguments."""
        columns = self.columns()
        return [
            collect_set(columns[_ZONE]).alias("zones"),
            F.min(columns[_PLACE]).alias("first"),
            F.max(columns[_PLACE]).alias("last"),
        ]


def id_zone(column: str) -> ZoneSpec:
    """Define zones of about a million IDs. IDs are sequential, so recent changes touch few zones."""
    return ZoneSpec(named(column), 20)


def time_zone(column: str) -> ZoneSpec:
    """Define zones that each span about eighteen hours of a timestamp column."""
    return ZoneSpec(unix_seconds(named(column)), 16)


def counter_zone(column: str, bits: int) -> ZoneSpec:
    """Define zones by numeric suffix, as in log file names. Values without one are hashed."""
    counter = regexp_extract(named(column), r"\d{1,18}\z", 0).try_cast("bigint")
    return ZoneSpec(coalesce(counter, xxhash64(named(column))), bits)


def name_zone(column: str) -> ZoneSpec:
    """Define one zone per distinct value, based on its hash."""
    return ZoneSpec(xxhash64(named(column)), 0)


class _Commit(NamedTuple):
    """A committed directory containing batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    level: int
    folder: str


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    if conflicts := {_BATCH, _PLACE, _ZONE}.intersection(df.columns):
        raise ValueError(f"the column names {sorted(conflicts)} are reserved")
    return df.withColumn(_BATCH, lit(batch_id).cast("bigint"))


class BatchTable:
    """A table written in atomic batches.

    With a ``zone``, each batch is partitioned by zone and its files are sorted by clustering key.
    :meth:`lookup` reads only the zones it needs, so its cost doesn't grow with the table's size.
    Without a ``schema``, the schema of the latest batch is used for all batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        schema: StructType | str | None = None,
        zone: ZoneSpec | None = None,
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._zone = zone

    @property
    def schema(self) -> StructType:
        """The table schema, excluding internal metadata columns."""
        if self._schema is not None:
            return self._schema
        latest_paths = self._paths(self._live()[-1:])
        fields = self.spark.read.parquet(*latest_paths).schema if latest_paths else []
        return StructType([field for field in fields if field not in _METADATA_FIELDS])

    @property
    def zone(self) -> ZoneSpec | None:
        """The zone partitioning spec, or None if the table is unpartitioned."""
        return self._zone

    def next_batch_id(self) -> int:
        """Return the latest committed batch ID plus one, or 0 if there are no commits."""
        return max((commit.last + 1 for commit in self._commits()), default=0)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the in-progress batch ``before``."""
        commits = self._live(before)
        return self._visible(self._scan(commits), commits)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single batch."""
        return self._scan(self._own(batch_id)).drop(_BATCH, _PLACE, _DELETED)

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that match ``keys_df`` on all its columns, using a null-safe semi join.

        The join columns must determine a row's zone, and be part of the key if the table has one.
        ``keys_df`` should contain no duplicates.
        """
        commits = self._live(before)
        return self._visible(self._search(commits, keys_df), commits)

    def zone_of(self, batch_id: int | None = None, **filters: str) -> DataFrame:
        """Read the table or a single batch with equality filters, which must determine the zone."""
        commits = self._live() if batch_id is None else self._own(batch_id)
        keys_df = self.spark.sql("VALUES (0)").withColumns(
            {n: lit(v) for n, v in filters.items()}
        )
        [(zone_id,)] = keys_df.select(self._zone.columns()[_ZONE]).collect()
        df = self._load_zones(commits, [zone_id])
        for name, value in filters.items():
            df = df.filter(named(name) == value)
        return self._visible(df, commits)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch, skipping it if it is already committed."""
        if batch_id >= self.next_batch_id():
            self._retire_markers()
            self._merge_small_folders()
            self._commit(_with_batch_id(df, batch_id), batch_id, batch_id, 0)

    def append_unseen(self, distinct_df: DataFrame, batch_id: int) -> None:
        """Commit only the rows that don't exist in an earlier batch."""
        existing_df = self.lookup(distinct_df, before=batch_id)
        self.append(anti_join(distinct_df, existing_df), batch_id)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table atomically. The old data stays readable until the commit."""
        batch_id = self.next_batch_id()
        self._retire_markers()
        self._commit(_with_batch_id(df, batch_id), 0, batch_id, 1)
        return self.read()

    def superseded_folders(self) -> list[str]:
        """List committed directories that new readers don't need, for a retention job to delete."""
        retired = (self.location / "_retired").names()
        return [
            (self.location / folder).path for folder in (*retired, *self._superseded())
        ]

    def _superseded(self) -> list[str]:
        live_commits = self._live()
        return [
            commit.folder for commit in self._commits() if commit not in live_commits
        ]

    def _retire_markers(self) -> None:
        """Move superseded markers to ``_retired`` to keep ``_commits`` small.

        This is deferred until the next batch so that in-progress listings have time to finish.
        """
        for folder in self._superseded():
            (self.location / "_commits" / folder).move_to(
                self.location / "_retired" / folder
            )

    def _commits(self) -> list[_Commit]:
        names = (self.location / "_commits").names()
        return [_Commit(*map(int, name.split("-")[:3]), name) for name in names]

    def _own(self, batch_id: int) -> list[_Commit]:
        return [
            commit
            for commit in self._commits()
            if commit.first == commit.last == batch_id
        ]

    def _live(self, before: int | None = None) -> list[_Commit]:
        """Return the minimal set of commits that covers all batches, oldest first."""
        live_commits: list[_Commit] = []
        for commit in sorted(
            self._commits(), key=lambda commit: (commit.first, -commit.last)
        ):
            is_in_range = before is None or commit.last < before
            if is_in_range and (
                not live_commits or commit.first > live_commits[-1].last
            ):
                live_commits.append(commit)
        return live_commits

    def _paths(self, commits: list[_Commit]) -> list[str]:
        return [(self.location / commit.folder).path for commit in commits]

    def _size(self, commits: list[_Commit]) -> int:
        return sum((self.location / commit.folder).size() for commit in commits)

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, *_METADATA_FIELDS])

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        return self._load(self._paths(commits))

    def _load(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema())
        df = reader.parquet(*paths, recursiveFileLookup=True)
        # limit(0) lets the optimizer eliminate joins against a table that is still empty.
        return df if paths else df.limit(0)

    def _search(self, commits: list[_Commit], keys_df: DataFrame) -> DataFrame:
        if self._zone is None or not commits:
            return semi_join(self._scan(commits), keys_df)
        bounds_df = keys_df.withColumns(self._zone.columns()).agg(
            collect_set(_ZONE), F.min(_PLACE), F.max(_PLACE)
        )
        zone_ids, min_key, max_key = bounds_df.first()
        df = self._load_zones(commits, zone_ids)
        return semi_join(df.filter(col(_PLACE).between(min_key, max_key)), keys_df)

    def _load_zones(self, commits: list[_Commit], zone_ids: list[int]) -> DataFrame:
        pattern = f"{_ZONE}={{{','.join(map(str, zone_ids))}}}"
        folders = (
            zone for c in commits for zone in (self.location / c.folder).glob(pattern)
        )
        return self._load([folder.path for folder in folders])

    def _gains_from_merging(self, commits: list[_Commit]) -> bool:
        return self._size(commits) < _MERGE_THRESHOLD_BYTES

    def _reduced(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _visible(self, stored_df: DataFrame, commits: list[_Commit]) -> DataFrame:
        return stored_df.drop(_BATCH, _PLACE, _DELETED)

    def _commit(self, df: DataFrame, first: int, last: int, level: int) -> None:
        writer = df.write
        if self._zone is not None:
            zoned_df = df.withColumns(self._zone.columns()).hint("rebalance", _ZONE)
            writer = zoned_df.sortWithinPartitions(_ZONE, _PLACE).write.partitionBy(
                _ZONE
            )
        folder = self.location.new_child(f"{first:010d}-{last:010d}-{level}")
        writer.parquet(folder.path)
        (self.location / "_commits" / folder.name).touch()

    def _merge_small_folders(self) -> None:
        while (
            len(candidates := self._live()[-_FOLDERS_PER_LEVEL:]) == _FOLDERS_PER_LEVEL
        ):
            if candidates[0].level != candidates[
                -1
            ].level or not self._gains_from_merging(candidates):
                break
            compacted_df = self._reduced(self._scan(candidates))
            self._commit(
                compacted_df,
                candidates[0].first,
                candidates[-1].last,
                candidates[0].level + 1,
            )


class TableRangeView(BatchTable):
    """A read-only view of a zoned, unkeyed table, limited to given zones and a clustering key range.

    The zones are known up front, so :meth:`lookup` doesn't scan the lookup keys to find them.
    """

    def __init__(
        self, table: BatchTable, zones: list[int], first: int | None, last: int | None
    ):
        super().__init__(table.spark, table.location, table.schema)
        self._zones = zones
        self._is_within = col(_PLACE).between(first, last)

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        return self._load_zones(commits, self._zones).filter(self._is_within)


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key, where each batch applies upserts and deletes.

    A batch holds at most one row per key, and its write cost depends only on its own size. Versions
    are deduplicated on read or during compaction, keeping the latest by ``order`` (batch ID by
    default). Tombstones are retained, so a late-arriving version can't restore a deleted row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | Location,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = (_BATCH,),
        zone: ZoneSpec | None = None,
    ):
        super().__init__(spark, path, schema, zone)
        self.keys = list(keys)
        self._order = order

    def append(
        self, df: DataFrame, batch_id: int, deletes: Column | None = None
    ) -> None:
        """Upsert a batch, writing rows that match the ``deletes`` condition as tombstones."""
        columns = [quoted(name) for name in self.schema.names if name in df.columns]
        is_deleted = lit(False) if deletes is None else deletes.eqNullSafe(True)
        super().append(df.select(*columns, is_deleted.alias(_DELETED)), batch_id)

    def revise(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Diff the stored rows in ``old_df`` against ``new_df`` and commit only the changes."""
        row_struct = as_struct(self.schema.names)
        keys = [*map(named, self.keys)]
        combined_df = old_df.select(*keys, row_struct.alias("_old")).unionByName(
            new_df.select(*keys, row_struct.alias("_new")), allowMissingColumns=True
        )
        changes_df = (
            combined_df.groupBy(*keys)
            .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
            .filter("NOT _old <=> _new")
            .selectExpr(
                "inline(array(coalesce(_new, _old)))", "_new IS NULL AS _is_gone"
            )
        )
        self.append(changes_df, batch_id, deletes=col("_is_gone"))

    def effects(self, batch_id: int) -> DataFrame:
        """Return each key in a batch with its ``old`` and ``new`` row images, null where absent."""
        batch_keys_df = self.batch(batch_id).select(*map(named, self.keys))
        row_image = when(~col(_DELETED), as_struct(self.schema.names))
        sort_key = as_struct(self._order)
        return (
            self._search(self._live(batch_id) + self._own(batch_id), batch_keys_df)
            .groupBy(*map(named, self.keys))
            .agg(
                max_by(row_image, when(col(_BATCH) < batch_id, sort_key)).alias("old"),
                max_by(row_image, sort_key).alias("new"),
            )
        )

    def _stored_schema(self) -> StructType:
        return super()._stored_schema().add(_DELETED, BooleanType())

    def _gains_from_merging(self, commits: list[_Commit]) -> bool:
        return True

    def _reduced(self, stored_df: DataFrame) -> DataFrame:
        return last_per_key(stored_df.drop(_PLACE), self.keys, self._order)

    def _visible(self, stored_df: DataFrame, commits: list[_Commit]) -> DataFrame:
        latest_df = self._reduced(stored_df) if len(commits) > 1 else stored_df
        return super()._visible(latest_df.filter(~col(_DELETED)), commits)
