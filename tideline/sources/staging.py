"""Materialize intermediate results in the shared checkpoint directory.

A staged table survives executor loss, truncates lineage in iterative jobs, and has accurate size statistics, so Spark
broadcasts it only when it really is small.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tideline.sources.filesystem import FileSystem, new_scratch_path, get_checkpoint_dir

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_PROCESS_FOLDER = f"tideline-scratch-{uuid.uuid4().hex}"


def temporary_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path, deleted when the enclosing `staging_scope` exits, or else on application exit."""
    if (staging_dir := _scope_folder.get()) is None:
        staging_dir = f"{get_checkpoint_dir(spark)}/{_PROCESS_FOLDER}"
        fs = FileSystem(spark, staging_dir)
        fs.make_folder(staging_dir)
        fs.remove_on_exit(staging_dir)
    return f"{staging_dir}/{prefix}-{uuid.uuid4().hex}"


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize `df` to Parquet for cheap reuse and read it back, using the `spark` session if provided."""
    spark = spark or df.sparkSession
    path = temporary_path(spark, "stage")
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)


def stage_with_metrics(df: DataFrame, *aggregates: Column) -> tuple[DataFrame, list]:
    """Stage `df` and compute small aggregate metrics in the same pass."""
    observation = Observation()
    staged_df = stage(
        df.observe(
            observation,
            *(agg.alias(str(index)) for index, agg in enumerate(aggregates)),
        )
    )
    metrics = observation.get
    return staged_df, [metrics[str(index)] for index in range(len(aggregates))]


def stage_with_count(df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Stage `df` and count the rows that match `condition`."""
    staged_df, (count,) = stage_with_metrics(df, F.count_if(condition))
    return staged_df, count


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged inside the block on exit. DataFrames that read them must not outlive the block."""
    staging_dir = new_scratch_path(spark, "scratch")
    token = _scope_folder.set(staging_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        FileSystem(spark, staging_dir).remove(staging_dir)
