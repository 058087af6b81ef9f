"""Streaming file sources for the input tables."""

import math
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.schemas import INPUT_SCHEMAS, REQUIRED_COLUMNS
from aneroid.sources.spool import parse_lines

# Columns populated only for malformed lines: the source file and the raw text.
LINE_COLUMNS = ("file_path", "bad_line")


@dataclass(frozen=True)
class Feed:
    """A folder streamed oldest file first, with at most ``files_per_batch`` files per micro-batch.

    Files are Parquet by default. The ``json`` format reads JSON Lines and allows malformed lines.
    """

    path: str
    files_per_batch: int | None = None
    file_format: str = "parquet"

    @property
    def is_text(self) -> bool:
        """Whether the source is read as text and can therefore contain malformed lines."""
        return self.file_format == "json"

    def lines(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream all lines, populating ``table``'s columns if valid and ``LINE_COLUMNS`` if not."""
        reader = spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not self.is_text:
            reader = reader.schema(INPUT_SCHEMAS[table]).option("mode", "FAILFAST")
            df = reader.format(self.file_format).load(str(self.path))
            return df.withColumns(
                dict.fromkeys(LINE_COLUMNS, F.lit(None).cast("string"))
            )
        raw_lines = reader.text(str(self.path), lineSep="\n")
        lines_with_path = raw_lines.selectExpr(
            "_metadata.file_path", "value AS line_text"
        )
        parsed = parse_lines(
            lines_with_path, INPUT_SCHEMAS[table], REQUIRED_COLUMNS[table]
        )
        file_path = F.expr("IF(is_valid, NULL, file_path)")
        return parsed.withColumn("file_path", file_path).drop("is_valid")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream the valid rows using the declared schema of the input ``table``."""
        return self.lines(spark, table).filter("bad_line IS NULL").drop(*LINE_COLUMNS)


def split_into_batches(
    df: DataFrame, order_by: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` roughly equal batches by ranges of a non-null column."""
    sort_key = F.col(order_by).cast("double")
    probabilities = [index / num_batches for index in range(1, num_batches)]
    quantiles = df.select(sort_key.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    # An empty DataFrame has no quantiles, so fall back to arbitrary split points.
    bounds = pairwise([-math.inf, *(quantiles or probabilities), math.inf])
    return [df.filter((sort_key > low) & (sort_key <= high)) for low, high in bounds]
