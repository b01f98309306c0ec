"""Registry of built-in jobs by name, containing every public function of the job modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans import (
    audits,
    capture,
    decoding,
    insights,
    landing,
    links,
    replication,
    routing,
    streams,
    upkeep,
)

_MODULES = (
    landing,
    capture,
    decoding,
    routing,
    replication,
    streams,
    audits,
    links,
    upkeep,
    insights,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
