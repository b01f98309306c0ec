"""Helpers for building test records and comparing results."""

import json
import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 1, 1, tzinfo=UTC)
START_MILLIS = 1_735_689_600_000
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
RECORD_SCHEMA = pa.schema(
    {
        "record_key": pa.binary(),
        "record_value": pa.binary(),
        "topic": pa.string(),
        "record_partition": pa.int32(),
        "record_offset": pa.int64(),
        "record_time": TIMESTAMP_TYPE,
        "time_type": pa.int32(),
    }
)


def _as_bytes(value):
    if value is None or isinstance(value, bytes):
        return value
    return (
        value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))
    ).encode()


def record(offset, value, key=None, topic="src.ops.job", partition=0, time=None):
    """Build a ``RECORD_SCHEMA`` row. Key and value may be bytes, text or JSON-serialisable."""
    return {
        "record_key": _as_bytes(key),
        "record_value": _as_bytes(value),
        "topic": topic,
        "record_partition": partition,
        "record_offset": offset,
        "record_time": time or START + timedelta(seconds=offset),
        "time_type": 0,
    }


def envelope(op, pos, row, before=None, transaction=None, commit=None):
    """Build a CDC envelope committed ``pos`` seconds (or ``commit`` ms, if set) after ``START``."""
    commit = START_MILLIS + (pos * 1000 if commit is None else commit)
    return {
        "before": row if op == "d" else before,
        "after": None if op == "d" else row,
        "source": {"file": "log.1", "pos": pos, "row": 0, "ts_ms": commit},
        "op": op,
        "ts_ms": commit,
        "transaction": transaction,
    }


def create_records_df(spark, records):
    return spark.createDataFrame(pa.Table.from_pylist(list(records), RECORD_SCHEMA))


def write_stream_input(directory, records):
    """Write records to a new Parquet file in a streaming source directory."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(directory.iterdir())):04d}.parquet"
    pq.write_table(pa.Table.from_pylist(list(records), RECORD_SCHEMA), directory / name)


def list_data_files(directory):
    """Map the data files under a directory to their modification times, excluding metadata."""
    root = Path(str(directory).removeprefix("file:"))
    files = (path.relative_to(root) for path in root.rglob("part-*"))
    data_files = (
        file for file in files if not any(part.startswith("_") for part in file.parts)
    )
    return {str(file): (root / file).stat().st_mtime_ns for file in data_files}


def arrow_to_tuples(table):
    """Convert an Arrow table to row tuples, with timestamps in UTC."""
    columns = [
        c.cast(TIMESTAMP_TYPE) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(statement).to_arrow_table()


def collect_rows(df):
    return arrow_to_tuples(df.toArrow())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_dicts(df):
    return [dict(zip(df.columns, row)) for row in collect_rows(df)]


def assert_same_rows(actual, expected):
    """Compare rows as multisets. Floats get a 1e-9 tolerance, since summation order varies."""
    row_lists = [
        collect_rows(actual) if hasattr(actual, "toArrow") else list(actual),
        list(expected),
    ]

    def mask_floats(row):
        return tuple(float if isinstance(value, float) else value for value in row)

    actual_counts, expected_counts = (
        Counter(map(mask_floats, rows)) for rows in row_lists
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:2]}\n"
        f"{len(missing)} missing, such as {missing[:2]}"
    )
    floats = [{}, {}]
    for rows, floats_by_key in zip(row_lists, floats):
        for row in rows:
            floats_by_key.setdefault(mask_floats(row), []).append(
                [v for v in row if isinstance(v, float)]
            )
    for key, values in floats[0].items():
        for left, right in zip(sorted(values), sorted(floats[1][key])):
            all_close = all(
                math.isclose(a, b, abs_tol=1e-9) for a, b in zip(left, right)
            )
            assert all_close, f"{key}: {left} instead of {right}"
