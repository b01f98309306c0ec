"""Make WARC archives seekable, with one gzip member per record and a sidecar offset index.

An archive compressed as a single stream can only be read sequentially, by one task. This module
decompresses it in one streaming pass and recompresses each record separately. Readers can then
filter the index and fetch only the records they need, with any degree of parallelism.

Spark lists the files and distributes them across tasks, which open them with Arrow's file systems
(local or mounted disks, HDFS, S3, Cloud Storage and Azure).
"""

import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from rowtide.llm.tasks import Rows, map_rows
from rowtide.storage.locations import Location
from rowtide.storage.scratch import materialize

INDEX_SUFFIX = ".idx"

_INDEX_SCHEMA = (
    "offset long, length long, record_type string, record_id string, url string"
)
_BUFFER_BYTES = 1 << 20
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_CORRUPTION_ERRORS = (EOFError, ValueError, zlib.error, gzip.BadGzipFile)


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 1
) -> DataFrame:
    """Rewrite a directory of gzip archives into an empty target, at compression level 1 to 9.

    Each archive gets a JSON Lines sidecar of record offsets. Returns the manifest (``source``,
    ``archive``, ``n_records`` and ``damage``), which is saved in the target as a completion marker.
    For a truncated or corrupt archive, complete records before the error are kept and ``damage``
    holds the error message. Records are copied byte for byte and may be larger than memory.
    """
    target_dir = Location(spark, target)
    if target_dir.names():
        raise FileExistsError(f"{target} is not empty")
    files = spark.read.format("binaryFile").load(source).select("_metadata.file_path")
    rewrite = partial(_normalise, quote(target_dir.path, safe="/:@"), level)
    schema = "source string, archive string, n_records long, damage string"
    return materialize(map_rows(files, rewrite, schema), target_dir / "manifest")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes, returning one row per record with the columns ``archive``,
    ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    entries = spark.read.json(
        archive_dir, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    archive = regexp_replace("_metadata.file_path", rf"\{INDEX_SUFFIX}$", "")
    return entries.select(archive.alias("archive"), "*")


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records for the given index entries. Returns the header ``fields``, with lowercase
    names, and the ``payload``, which is the content block without its HTTP header."""
    entries = index.select("archive", "offset", "length")
    return map_rows(
        entries, _fetch_records, "fields map<string, string>, payload binary"
    )


def _normalise(target: str, level: int, sources: Rows) -> Rows:
    for (source,) in sources:
        stem = source.rpartition("/")[2].partition(".")[0]
        archive = f"{target}/{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
        fs, path = FileSystem.from_uri(source)
        record_count, error_message = 0, None
        with (
            fs.open_input_stream(path, None, _BUFFER_BYTES) as compressed,
            gzip.open(compressed) as input_stream,
            _atomic_write(archive + INDEX_SUFFIX) as index_stream,
            _atomic_write(archive) as output_stream,
        ):
            try:
                while entry := _copy_record(input_stream, output_stream, level):
                    index_stream.write(json.dumps(entry).encode() + b"\n")
                    record_count += 1
            except _CORRUPTION_ERRORS as exc:
                error_message = str(exc)
        yield source, archive, record_count, error_message


@contextmanager
def _atomic_write(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file, then rename it. Task retries write identical bytes."""
    fs, path = FileSystem.from_uri(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    fs.move(temp_path, path)


def _copy_record(
    input_stream: BinaryIO, output_stream: BinaryIO, level: int
) -> dict | None:
    """Write the next record as a gzip member and return its index entry, or ``None`` at EOF."""
    if not (header := _read_header(input_stream)):
        return None
    fields = _fields(header)
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    offset = output_stream.tell()
    remaining = int(fields["content-length"])
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    buffer = compressor.compress(header)
    while remaining:
        if not (chunk := input_stream.read(min(remaining, _BUFFER_BYTES))):
            raise EOFError("the last record is cut off")
        if len(buffer) > _BUFFER_BYTES:
            output_stream.write(buffer)
            buffer = b""
        buffer = buffer + compressor.compress(chunk)
        remaining = remaining - len(chunk)
    output_stream.write(buffer + compressor.compress(_BLANK_LINE) + compressor.flush())
    return {
        "offset": offset,
        "length": output_stream.tell() - offset,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
    }


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next header, including its trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_BUFFER_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record doesn't begin with its version")
    header = bytearray(line)
    while line.strip():
        header += (line := stream.readline(_BUFFER_BYTES))
        if not line.endswith(b"\n") or len(header) > 16 * _BUFFER_BYTES:
            raise EOFError("a header doesn't end")
    return bytes(header)


def _fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")
    )
    return {name.lower(): value.strip(" \t\r") for name, colon, value in lines if colon}


def _fetch_records(entries: Rows) -> Rows:
    for archive, archive_entries in groupby(entries, lambda entry: entry[0]):
        fs, path = FileSystem.from_uri(archive)
        with fs.open_input_file(path) as archive_file:
            for _, offset, length in archive_entries:
                record = zlib.decompress(
                    archive_file.read_at(length, offset), _GZIP_FORMAT
                )
                header, _, block = record[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
                fields = _fields(header)
                is_http = fields.get("content-type", "").startswith("application/http")
                yield list(fields.items()), (
                    block.partition(_BLANK_LINE)[2] if is_http else block
                )
