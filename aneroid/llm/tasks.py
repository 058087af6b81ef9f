"""Helpers for running Python functions on executors over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import aneroid
from aneroid.sources.files import Folder
from aneroid.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Spark's default allows 64 MB batches, for which the JVM and Python allocate new buffers each time.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**23

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _ship_library(spark: SparkSession) -> None:
    """Ship the package to workers as a zip when it runs from a directory they may not have."""
    sc = spark.sparkContext
    package_dir = Path(aneroid.__file__).parent
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_path in package_dir.rglob("*.py"):
            archive.write(source_path, source_path.relative_to(package_dir.parent))
    folder = Folder(spark, create_scratch_folder(spark, "library"))
    zip_name = f"{Path(folder.path).name}.zip"
    folder.publish_bytes(zip_name, buffer.getvalue())
    sc.addPyFile(f"{folder.path}/{zip_name}")
    _shipped_contexts.add(sc)


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MB, unless a limit is already configured.

    This saves memory and time without affecting results. Call it from applications, not operators.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship the package to workers and apply ``func`` with ``mapInArrow``."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Ship the package and apply ``func`` with ``applyInArrow``. Callers must bound group sizes."""
    _ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def slice_by_weight(batch: pa.RecordBatch, weights: np.ndarray, size: int) -> Batches:
    """Split a batch into slices whose row ``weights`` sum to about ``size``."""
    starts = np.flatnonzero(np.diff((np.cumsum(weights) - weights) // size, prepend=-1))
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def text_slices(batches: Iterable[pa.RecordBatch], size: int = 2**19) -> Batches:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``text``."""
    for batch in batches:
        yield from slice_by_weight(
            batch, pc.binary_length(batch["text"]).fill_null(0).to_numpy(), size
        )
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, pruning other columns to avoid reads and name collisions."""
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
