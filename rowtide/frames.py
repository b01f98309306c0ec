"""Small helpers for building, caching and running DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, min_by, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_CONCURRENT_JOBS = 8


def quoted(name: str) -> str:
    """Quote a column name so Spark reads it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name."""
    return expr(quoted(name))


def as_struct(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct. Struct comparison is field-wise and null-safe."""
    return expr(f"struct({', '.join(map(quoted, names))})")


def all_not_null(names: Iterable[str]) -> Column:
    """Return whether all the named columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer see it's empty and prune joins."""
    return spark.createDataFrame([], schema).limit(0)


def local_frame(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid Python workers."""
    if not rows:
        return empty_frame(spark, schema)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct_type)), struct_type
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key. Partial aggregation reduces hot keys before the shuffle."""
    return _one_per_key(df, keys, order_by, max_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    deduped_df = df.groupBy(*map(named, keys)).agg(
        agg_func(as_struct(value_columns), as_struct(order_by)).alias("_row")
    )
    return deduped_df.selectExpr(
        *(
            quoted(name) if name in keys else f"_row.{quoted(name)}"
            for name in df.columns
        )
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join a possibly skewed DataFrame to a lookup table with one row per key.

    AQE splits skewed partitions only if both sides come directly from a shuffle, which is not the
    case after an aggregation on the join key. Also joining on a hash of the key forces a separate
    shuffle of the lookup table, unless it is small enough to broadcast.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched_keys := [
        name for name in on if left_types[name] != right_types[name]
    ]:
        raise TypeError(
            f"the key columns {mismatched_keys} differ in type, so their hashes would too"
        )
    key_hash = xxhash64(as_struct(on))
    join_key = as_struct(on)
    value_columns = (quoted(name) for name in lookup_df.columns if name not in on)
    keyed_df = lookup_df.select(
        key_hash.alias("_digest"), join_key.alias("_key"), *value_columns
    )
    join_condition = (key_hash == col("_digest")) & (join_key == col("_key"))
    return df.join(keyed_df, join_condition, how).drop("_digest", "_key")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Null-safe left semi join on all columns of ``keys_df``, whose rows should be distinct."""
    return lookup_join(df, keys_df, keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Null-safe left anti join on all columns of ``keys_df``, whose rows should be distinct."""
    return lookup_join(df, keys_df, keys_df.columns, "left_anti")


def leaves_cores_idle(scan_df: DataFrame) -> bool:
    """Return whether a file scan has so few partitions that most cores would be idle."""
    return (
        2 * scan_df.rdd.getNumPartitions()
        < scan_df.sparkSession.sparkContext.defaultParallelism
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [key for key in settings if previous_values[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently and wait for all of them to finish."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
