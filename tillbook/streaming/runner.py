"""Streaming reads from a landing folder, with exactly-once writes of each micro-batch to a warehouse."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources.schemas import SCHEMAS
from tillbook.storage import files
from tillbook.storage.warehouse import Transaction, Warehouse

FILES_PER_BATCH = 1000

# State never expires, so default to the on-disk RocksDB store with changelog checkpointing. Session settings override.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a landing folder and its subfolders, using the named dataset's schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the first micro-batch that contains it.

    Rows go through the state store one at a time, whereas an aggregation would buffer a task's entire input in memory.
    Each Arrow batch is deduplicated before the shuffle, so that a heavily repeated row doesn't cause skew.
    """

    # A nested function is pickled by value, so executors don't need this package installed.
    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate_arrow_batches, df.schema).dropDuplicates()


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's table was written with a different checkpoint, so rows would be lost or duplicated."""


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that write to a warehouse.

    With a trigger ``interval`` such as ``"1 minute"`` a query keeps running; otherwise it processes the available data
    and stops. ``state_partitions`` defaults to the session's shuffle partitions and is fixed at a query's first start.
    """

    warehouse: Warehouse
    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self,
        name: str,
        df: DataFrame,
        apply_batch: Callable[[Transaction, DataFrame], object],
    ) -> StreamingQuery:
        """Start or resume the named stream. ``apply_batch`` receives the new or updated rows of each micro-batch.

        Its writes are committed atomically with the batch id, which makes replays after a failure idempotent. Batch
        ids restart with each new checkpoint, so the checkpoint id is committed too, and a stream whose checkpoint
        was lost or replaced raises ``CheckpointMismatchError``.
        """
        progress_key = f"last_batch:{name}"
        checkpoint = f"{self.warehouse.root}/_streams/{name}"

        def get_validated_last_batch_id() -> int:
            progress = self.warehouse.snapshot().marks.get(progress_key)
            if progress and progress["checkpoint_id"] != _read_checkpoint_id(
                self.warehouse.spark, checkpoint
            ):
                raise CheckpointMismatchError(
                    f"{name} was written with another checkpoint than {checkpoint}:"
                    " restore that one, or replay the landing folder into a new warehouse"
                )
            return progress["batch"] if progress else -1

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id <= get_validated_last_batch_id():
                # Spark rebuilds the state of a replayed batch only if its rows are consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.warehouse.transaction() as txn:
                apply_batch(txn, batch_df)
                txn.marks[progress_key] = {
                    "checkpoint_id": _read_checkpoint_id(txn.spark, checkpoint),
                    "batch": batch_id,
                }

        get_validated_last_batch_id()
        writer = df.writeStream.outputMode("update").foreachBatch(commit_batch)
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        with _override_session_settings(
            df.sparkSession, self._settings(df.sparkSession)
        ):
            return writer.option("checkpointLocation", checkpoint).start()

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings


def _read_checkpoint_id(spark: SparkSession, checkpoint: str) -> str | None:
    """Return the query id that Spark assigned when it created the checkpoint, or ``None`` if there is no checkpoint."""
    metadata_path = f"{checkpoint}/metadata"
    return (
        json.loads(files.read_text(spark, metadata_path))["id"]
        if files.exists(spark, metadata_path)
        else None
    )


@contextmanager
def _override_session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A stream copies them at startup, so they can be restored right after."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
