"""Run checkpointed streaming queries that resume after any stop without losing or duplicating output."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spanloom.plans.scratch import cached, short_lived
from spanloom.session import is_local
from spanloom.sources.folder import Folder
from spanloom.sources.table import Table

# Streaming defaults, applied unless set on the session. State is kept on disk so it can exceed the heap; cached
# batches are too short-lived to be worth compressing; and Parquet timestamp predicate pushdown needs this output type.
STREAM_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_STREAM_START_LOCK = threading.Lock()

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming query.

    With an ``interval`` such as ``"10 seconds"`` the query runs until it is stopped. Without one it processes
    the available data and terminates; restarting it resumes from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> Run:
        """Return a config with the same trigger and a separate checkpoint, for one of several streams."""
        return Run(f"{self.checkpoint}/{name}", self.interval)

    def remember(self, spark: SparkSession, name: str, value: str) -> str:
        """Return the short string stored under ``name`` in the checkpoint, persisting ``value`` on first use."""
        value_dir = Folder(spark, f"{self.checkpoint}/{name}")
        if not value_dir.names():
            (value_dir / value).create()
        return value_dir.names()[0]

    def start(
        self, stream: DataFrame, handler: BatchHandler, cache: bool = True
    ) -> StreamingQuery:
        """Call ``handler(batch, write_id)`` for each micro-batch of new rows.

        A batch that is replayed after a failure gets the same rows and the same write id, which is unique across
        streams. ``cache`` computes the batch once up front; a stateless stream with a single sink does not need it.
        """

        def handle_cached(batch: DataFrame, write_id: str) -> None:
            with cached(batch):
                handler(batch, write_id)

        return self._start(stream, handle_cached if cache else handler, "append")

    def start_updates(
        self, aggregated: DataFrame, handler: BatchHandler, target_table: Table
    ) -> StreamingQuery:
        """Like ``start``, but in update mode. ``handler`` reads each batch once and writes it to ``target_table``."""

        def handle_updates(batch: DataFrame, write_id: str) -> None:
            # The table skips an already committed batch, so force evaluation to update the state store.
            if target_table.find(write_id):
                batch.write.save(format="noop", mode="append")
            handler(batch, write_id)

        return self._start(aggregated, handle_updates, "update")

    def _start(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str
    ) -> StreamingQuery:
        spark = stream.sparkSession
        writer_id = self.remember(spark, "writer", uuid.uuid4().hex[:16])

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Spark disables AQE for streaming queries; restore the session's setting for the handler's batch jobs.
            batch.sparkSession.conf.set(
                _AQE_ENABLED_KEY, spark.conf.get(_AQE_ENABLED_KEY)
            )
            with short_lived():
                handler(batch, f"{writer_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        local_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with _temporary_spark_conf(
            spark, STREAM_SETTINGS | (local_settings if is_local(spark) else {})
        ):
            return writer.start(checkpointLocation=f"{self.checkpoint}/stream")


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings the session has not set, so that a query inherits them at startup."""
    with _STREAM_START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
