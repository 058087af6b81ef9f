"""Replay of stored rows through a streaming job, for backfills and test runs."""

from pyspark.sql import DataFrame

from aneroid.sources.feed import Feed, split_into_batches
from aneroid.sources.scratch import create_scratch_folder
from aneroid.streaming.job import StreamJob


def replay(
    job: StreamJob, *inputs: tuple[DataFrame, str], batches: int = 3
) -> DataFrame:
    """Run a job over DataFrames, each paired with the column that defines its arrival order.

    The job runs to completion after each batch is written, so ordering does not depend on file
    modification times, which cannot be set on object stores.
    """
    sources = [Feed(create_scratch_folder(job.spark, "feed")) for _ in inputs]
    batches_per_input = [
        split_into_batches(df, order_by, batches) for df, order_by in inputs
    ]
    for batch_dfs in zip(*batches_per_input, strict=True):
        for source, df in zip(sources, batch_dfs, strict=True):
            df.write.parquet(source.path, mode="append")
        job.catch_up(*sources)
    return job.result()
