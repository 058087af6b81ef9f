"""Helpers that avoid re-evaluating or rebuilding expensive expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, like a local variable."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a top-level column so downstream filters reference it instead of inlining it."""
    return F.explode(F.array(value))


def with_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column with :func:`evaluate_once`, computing it in a projection to enable codegen."""
    return rows.withColumn(name, value).withColumn(name, evaluate_once(F.col(name)))


def built_once(build: Callable) -> Callable:
    """Memoise a pure function that builds expressions from hashable, positional arguments.

    Building a large expression takes thousands of JVM calls, which a stream would otherwise
    repeat every micro-batch. Only expressions are cached, never data, and each cache entry is
    scoped to one SparkContext.
    """
    cached_build = lru_cache(maxsize=32)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
