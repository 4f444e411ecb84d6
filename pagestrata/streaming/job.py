"""Base class for streaming jobs, with a file source and checkpointing, and a helper to replay a table."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagestrata.operators.partitions import estimated_bytes
from pagestrata.schemas import INPUT_SCHEMAS, to_ddl
from pagestrata.scratch import scratch_space
from pagestrata.sources.files import FileSystem

# Without a watermark, state outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BYTES_PER_STATE_PARTITION = 1024 * 1024
_stream_start_lock = threading.Lock()


class StreamJob(ABC):
    """Stream Parquet files from an input directory and incrementally update the tables under ``folder``.

    Jobs set no watermark: late rows are never dropped, and the result does not depend on micro-batch
    boundaries. The checkpoint is stored under ``folder``, so a new job on the same folder resumes
    where the previous one stopped.
    """

    #: Name of the input table that defines the schema of the source files.
    source: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming transformation; each micro-batch emits its inserted or updated rows."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of changes. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current state from the output tables."""

    def start(
        self,
        inbox: str,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
        **trigger: Any,
    ) -> StreamingQuery:
        """Start streaming from ``inbox``. ``trigger`` options, e.g. ``availableNow=True``, are passed to Spark.

        ``state_partitions`` overrides the session's shuffle partition count and cannot change after the first run.
        """
        options = (
            {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
        )
        reader = self.spark.readStream.schema(
            to_ddl(INPUT_SCHEMAS[self.source])
        ).options(**options)
        writer = (
            self.changes(reader.parquet(inbox, recursiveFileLookup=True))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._store_batch)
        )
        with _override_stream_settings(self.spark, state_partitions):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(
        self,
        inbox: str,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(
            inbox, files_per_batch, state_partitions, availableNow=True
        ).awaitTermination()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(self.spark):
            self.store(batch_df, batch_id)


def replay_table(job_cls: type[StreamJob], df: DataFrame, folder: str) -> DataFrame:
    """Replay a table through a new job in ``folder`` in three micro-batches, restarting after the first.

    Rows are hash-partitioned on their first column, so they arrive out of order. Returns the
    job's result.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, folder)
    staging_dir = f"{folder}/waiting"
    inbox = f"{folder}/inbox"
    partitioned_df = df.selectExpr(
        "*", f"pmod(xxhash64({df.columns[0]}), 3) AS delivery"
    )
    partitioned_df.write.parquet(staging_dir, partitionBy="delivery")
    partition_dirs = [
        name for name in fs.names_in(staging_dir) if name.startswith("delivery=")
    ]
    files_per_batch = max(
        (len(fs.names_in(f"{staging_dir}/{name}")) for name in partition_dirs),
        default=1,
    )
    fs.make_folder(inbox)
    estimated_partitions = estimated_bytes(df) // _BYTES_PER_STATE_PARTITION + 1
    state_partitions = min(
        estimated_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    for dirs_to_move in (partition_dirs[:1], partition_dirs[1:]):
        for name in dirs_to_move:
            fs.move(f"{staging_dir}/{name}", f"{inbox}/{name.replace('=', '-')}")
        job_cls(spark, folder).catch_up(inbox, files_per_batch, state_partitions)
    return job_cls(spark, folder).result()


@contextmanager
def _override_stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session config. A query copies it on start, so it can be restored afterwards."""
    with _stream_start_lock:
        overrides = {
            name: spark.conf.get(name, default)
            for name, default in _STATE_STORE_DEFAULTS.items()
        }
        if state_partitions:
            overrides[_SHUFFLE_PARTITIONS_KEY] = str(state_partitions)
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
