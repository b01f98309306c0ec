"""Helpers for topic names (``server.database.table``) and partition assignment."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, pmod, split, xxhash64


def topic_name(server: str, table_path: str) -> str:
    """Return the CDC topic name for ``database.table`` on the given server."""
    return f"{server}.{table_path}"


def topic_for(server: str, table_path: Column) -> Column:
    """Build the :func:`topic_name` for each row from a table path column."""
    return concat(lit(topic_name(server, "")), table_path)


def table_path_of(topic: Column) -> Column:
    """Return the table path after the topic's first dot, or null if there is no dot."""
    return get(split(topic, r"\.", 2), 1)


def topic_parts(topic: Column) -> dict[str, Column]:
    """Split the topic into ``server_name``, ``db_name`` and ``tbl_name`` for ``withColumns``."""
    parts = split(topic, r"\.", 3)
    return {
        name: get(parts, i)
        for i, name in enumerate(("server_name", "db_name", "tbl_name"))
    }


def matches_any(name: Column, patterns: Iterable[str]) -> Column:
    """Return whether any of the regular expressions fully matches the name."""
    return reduce(
        or_, (name.rlike(rf"\A(?:{pattern})\z") for pattern in patterns), lit(False)
    )


def partition_for(key: Column, num_partitions: int) -> Column:
    """Assign a deterministic partition number by hashing the key."""
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")
