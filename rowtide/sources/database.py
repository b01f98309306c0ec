"""Read a source table in parallel for a snapshot, from a database or from a dump file."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from rowtide.frames import leaves_cores_idle, named

# Number of histogram buckets used to subdivide a range with too many rows.
_HISTOGRAM_BUCKETS = 256


class SourceTable(Protocol):
    """A source table whose reads return each current row exactly once."""

    @property
    def is_repeatable(self) -> bool:
        """Whether reads are deterministic, with each task getting the same rows every time."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows using the source's schema."""


@dataclass(frozen=True)
class FileTable:
    """A table dumped to files, which Spark partitions by size.

    If ``split_column`` is set, rows are range-partitioned on it into ``ranges`` partitions with
    similar row counts, which helps with non-splittable dumps.
    """

    path: str
    split_column: str | None = None
    ranges: int = 8
    file_format: str = "parquet"

    @property
    def is_repeatable(self) -> bool:
        return self.split_column is None

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.load(self.path, self.file_format)
        if self.split_column is not None:
            return df.repartitionByRange(self.ranges, named(self.split_column))
        if leaves_cores_idle(df):
            return df.repartition(
                spark.sparkContext.defaultParallelism, named(df.columns[0])
            )
        return df


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table, partitioned on an integer column and read over about ``ranges`` connections.

    Spark's built-in JDBC partitioning uses a fixed stride, so a single outlier id can skew nearly
    all rows into one task. This reader balances partitions by row count instead.
    """

    url: str
    table: str
    split_column: str
    ranges: int = 8
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    is_repeatable = False

    def read(self, spark: SparkSession) -> DataFrame:
        properties = dict(self.properties)

        def run_query(query: str) -> list[tuple]:
            return spark.read.jdbc(
                self.url, f"({query}) counted", properties=properties
            ).collect()

        predicates = build_partition_predicates(
            run_query, self.table, self.split_column, self.ranges
        )
        return spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=properties
        )


class _Bucket(NamedTuple):
    low: int
    high: int
    rows: int


def build_partition_predicates(
    run_query: Callable[[str], list[tuple]],
    table: str,
    column: str,
    num_partitions: int,
) -> list[str]:
    """Build predicates for roughly equal partitions, with every row matching exactly one.

    ``run_query`` executes SQL in the database and only fetches row counts per value range. The
    first and last ranges are unbounded and nulls go to the first, so concurrent inserts are
    covered too.
    """
    [(min_value, max_value, total_rows)] = run_query(
        f"SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT({column}) AS n FROM {table}"
    )
    if not total_rows:
        return ["1 = 1"]

    def split_bucket(bucket: _Bucket) -> list[_Bucket]:
        if bucket.low == bucket.high or 4 * bucket.rows * num_partitions <= total_rows:
            return [bucket]
        children = _query_histogram(run_query, table, column, bucket)
        return (
            children
            if len(children) < 2
            else [leaf for child in children for leaf in split_bucket(child)]
        )

    boundaries, cumulative_rows = [], 0
    for bucket, next_bucket in pairwise(
        split_bucket(_Bucket(int(min_value), int(max_value), int(total_rows)))
    ):
        if (
            cumulative_rows * num_partitions // total_rows
            < (cumulative_rows + bucket.rows) * num_partitions // total_rows
        ):
            boundaries.append(next_bucket.low)
        cumulative_rows += bucket.rows
    if not boundaries:
        return ["1 = 1"]
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


def _query_histogram(
    run_query: Callable[[str], list[tuple]], table: str, column: str, bucket: _Bucket
) -> list[_Bucket]:
    width = (bucket.high - bucket.low) // _HISTOGRAM_BUCKETS + 1
    histogram_rows = run_query(f"""SELECT MIN(v) AS lo, MAX(v) AS hi, COUNT(*) AS n
            FROM (SELECT {column} AS v, FLOOR({column} / {width}) AS part FROM {table}
                  WHERE {column} BETWEEN {bucket.low} AND {bucket.high}) parts
            GROUP BY part""")
    return sorted(_Bucket(*map(int, row)) for row in histogram_rows)
