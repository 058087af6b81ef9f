"""Persist fitted models to a folder for reuse."""

import uuid
from collections.abc import Callable

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession

from aneroid.sources.files import Folder
from aneroid.sources.scratch import create_scratch_folder


class ModelStore:
    """Cache of models under ``root``. Each is trained on first use; use a new folder to retrain."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "ModelStore":
        """Create an empty temporary store that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "models"))

    def table(self, name: str, train: Callable[[], DataFrame]) -> DataFrame:
        """Load a table of model parameters, first building it with ``train`` if it is not saved."""
        path = self._saved(name) or self._save(name, train().write.parquet)
        return self.spark.read.parquet(path)

    def model(
        self, name: str, model_class: type[Model], train: Callable[[], Model]
    ) -> Model:
        """Load a saved MLlib model of type ``model_class``, or fit and save one with ``train``."""
        if path := self._saved(name):
            return model_class.load(path)
        model = train()
        self._save(name, model.save)
        return model

    def _saved(self, name: str) -> str | None:
        marker = self._folder.last_name(f"{name}.saved")
        return marker and f"{self._folder.path}/{self._folder.read_text(marker)}"

    def _save(self, name: str, write: Callable[[str], None]) -> str:
        # Write the commit marker last, so a partially written model is never treated as saved.
        model_dir = f"{name}-{uuid.uuid4().hex}"
        write(f"{self._folder.path}/{model_dir}")
        self._folder.publish_text(f"{name}.saved", model_dir)
        return f"{self._folder.path}/{model_dir}"
