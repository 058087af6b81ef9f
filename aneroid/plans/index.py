"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aneroid.plans import (
    collector,
    cycles,
    decoding,
    downsampling,
    estimates,
    health,
    learning,
    series,
    storage,
    streams,
    summaries,
    thermometers,
    uploads,
)

_MODULES = (
    decoding,
    cycles,
    uploads,
    storage,
    summaries,
    downsampling,
    series,
    health,
    thermometers,
    estimates,
    learning,
    streams,
    collector,
)


@dataclass(frozen=True)
class Query:
    """A predefined query and the optional reference SQL that defines its expected result."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
