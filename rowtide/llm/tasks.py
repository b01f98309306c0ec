"""Running Python over the rows of a partition, in Arrow batches and with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterable[tuple]

_CHUNK_ROWS = 2048
_CHUNK_BYTES = 1 << 19


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, converted a few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_ROWS):
            yield from zip(
                *(c.to_pylist() for c in batch.slice(start, _CHUNK_ROWS).columns)
            )


def iter_chunks(rows: Rows, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[list[tuple]]:
    """Lists of rows with about so many bytes in byte strings: by default, what a CPU caches."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(len(value) for value in row if isinstance(value, bytes))
        if size >= chunk_bytes or len(chunk) >= _CHUNK_ROWS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def map_rows(
    frame: DataFrame, transform: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Pass each partition's rows through a generator. Suits rows as heavy as a document."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(transform(iter_rows(batches))):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], arrow_schema
            )

    return frame.mapInArrow(run, struct)


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    transform: Callable[[list[tuple]], Rows],
    schema: str,
) -> DataFrame:
    """Pass each group's rows, without the keys, to a function. The caller bounds the groups.

    Unlike ``applyInArrow``, this opens no stream per group, so groups may be many and tiny.
    """
    width = len(keys)

    def each_group(rows: Rows) -> Rows:
        for _, group in groupby(rows, lambda row: row[:width]):
            yield from transform([row[width:] for row in group])

    keyed = frame.select(*keys, *(name for name in frame.columns if name not in keys))
    return map_rows(
        keyed.repartition(*keys).sortWithinPartitions(*keys), each_group, schema
    )
