"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.sources.files import Folder
from aneroid.sources.tally import ObservedMetric

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_CONF_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aneroid-"))
    return sc.getCheckpointDir()


def _create_folder(spark: SparkSession, prefix: str) -> Folder:
    folder = Folder(
        spark, f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.create(temporary=True)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder in the session's checkpoint directory, kept until the application ends."""
    return _create_folder(spark, prefix).path


def _write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    rows.write.parquet(f"{folder.path}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back to truncate their lineage."""
    return _write_and_reload(rows, _create_folder(rows.sparkSession, "step"))


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows matching ``condition`` in the same pass."""
    count_metric = ObservedMetric(F.count_if(F.expr(condition)))
    materialized = materialize(count_metric.watch(rows))
    return materialized, count_metric.value(lambda: materialized)


class IterationCheckpointer:
    """Checkpoints a loop in which each iteration depends only on the previous one."""

    def __init__(self):
        self._folder: Folder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration, then delete the previous checkpoint."""
        previous, self._folder = self._folder, _create_folder(rows.sparkSession, "step")
        materialized = _write_and_reload(rows, self._folder)
        if previous:
            previous.discard()
        return materialized
