"""Reading arriving files as streams, and running those streams from a checkpoint."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tideline.session import is_local
from tideline.sources.filesystem import FileSystem
from tideline.sources.landing import split_by_arrival_time
from tideline.sources.schemas import ARRIVAL_COLUMNS, SCHEMAS
from tideline.sources.staging import stage, staging_scope
from tideline.store.workspace import Workspace

REPLAY_BATCH_COUNT = 3

# Without a watermark the state grows with the log, so use RocksDB to keep it off the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Inbox:
    """A landing folder for incoming Parquet files, with one subfolder per table.

    A job stops once it has caught up, unless a trigger `interval` such as "1 minute" keeps it running.
    """

    path: str
    interval: str | None = None
    max_bytes_per_batch: int = 64 * 2**30

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[table])
        reader = reader.options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=self.max_bytes_per_batch,
            maxFileAge="36500d",
        )
        return reader.parquet(f"{self.path}/{table}")

    def run(self, work: Workspace, name: str, writer: DataStreamWriter) -> None:
        """Run a streaming query from the checkpoint stored under `name` in the output folder."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{work.output.root}/checkpoints/{name}"
        ).trigger(**trigger)
        with state_defaults(work.spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def state_defaults(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings, so that a query copies them when it starts."""
    defaults = {**_ROCKSDB_STATE_SETTINGS, **(more or {})}
    if is_local(spark):
        # Each state partition writes its own files in every micro-batch, and they are never compacted.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def foreach_batch_sink(
    work: Workspace,
    stream: DataFrame,
    handler: Callable[[Workspace, DataFrame], object],
) -> DataStreamWriter:
    """Build a sink that stages each micro-batch and passes it to `handler` with a refreshed workspace.

    Spark replays the last batch after a crash, so `handler` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        nonlocal work
        work = work.reopen()
        with staging_scope(work.spark):
            handler(work, stage(batch_df, work.spark))

    return stream.writeStream.foreachBatch(process_batch)


def iter_inbox_updates(
    work: Workspace, inbox: Inbox | None, *tables: str
) -> Iterator[Inbox]:
    """Yield the inbox each time it has new data.

    A supplied inbox is yielded once. Otherwise, the recorded tables are replayed into a scratch inbox one partition at
    a time, so the job sees several batches and restarts from its checkpoint between them.
    """
    if inbox is not None:
        yield inbox
        return
    scratch = f"{work.output.root}/replays/{uuid.uuid4().hex}"
    fs = FileSystem(work.spark, scratch)
    for table in tables:
        period_filters = split_by_arrival_time(
            work[table], ARRIVAL_COLUMNS[table], REPLAY_BATCH_COUNT
        )
        batch_index = F.coalesce(
            *(
                F.when(in_period, index)
                for index, in_period in enumerate(period_filters)
            )
        )
        work[table].withColumn("part", batch_index).write.partitionBy("part").parquet(
            f"{scratch}/waiting/{table}"
        )
        fs.make_folder(f"{scratch}/inbox/{table}")
    for index in range(REPLAY_BATCH_COUNT):
        for table in tables:
            if fs.exists(pending_path := f"{scratch}/waiting/{table}/part={index}"):
                fs.rename(pending_path, f"{scratch}/inbox/{table}/{index}")
        yield Inbox(f"{scratch}/inbox")
    # Clean up only on success: checkpoint recovery needs these files to replay an unfinished batch.
    fs.remove(scratch)
