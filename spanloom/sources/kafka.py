"""Kafka source and sink built on Spark's ``spark-sql-kafka`` connector."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.sources.topics import with_log_position_id

_KAFKA_COLUMN_MAPPING = {
    "topic": "topic",
    "msg_key": "key",
    "msg_value": "value",
    "headers": "headers",
}


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka topic source and sink. Delivery is at-least-once: a replayed batch is published again.

    ``start`` (``earliest`` or ``latest``) applies to a stream without a checkpoint. ``min_partitions`` splits
    large Kafka partitions across several tasks. ``group`` sets the consumer group, and ``batch_limit`` caps the
    messages per topic in a micro-batch. ``properties`` are passed to the Kafka client, ``options`` to the connector.
    """

    spark: SparkSession
    bootstrap_servers: str
    start: str = "earliest"
    min_partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    group: str | None = None
    batch_limit: int | None = None
    properties: Mapping[str, str] = field(default_factory=dict)
    has_offsets: ClassVar[bool] = True

    def source_options(self, topic: str, streaming: bool) -> dict[str, str]:
        """Return the connector options for reading a topic. Batch reads always start at the earliest offset."""
        optional = {
            "kafka.group.id": self.group,
            "maxOffsetsPerTrigger": streaming and self.batch_limit,
        }
        return {
            "subscribe": topic,
            "includeHeaders": "true",
            "startingOffsets": self.start if streaming else "earliest",
            "minPartitions": str(
                self.min_partitions or self.spark.sparkContext.defaultParallelism
            ),
            **{name: str(value) for name, value in optional.items() if value},
            **self._client_options(),
        }

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for writing. All in-sync replicas must acknowledge a write."""
        return {"kafka.acks": "all", **self._client_options()}

    def read(self, topic: str) -> DataFrame:
        """Read the topic's current messages as a batch."""
        return from_kafka(
            self.spark.read.load(
                format="kafka", **self.source_options(topic, streaming=False)
            )
        )

    def stream(self, topic: str) -> DataFrame:
        """Read the topic's messages as a stream."""
        options = self.source_options(topic, streaming=True)
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Append each message to its topic. The broker sets the timestamp, and ``write_id`` is ignored."""
        to_kafka(messages).write.save(
            format="kafka", mode="append", **self.sink_options()
        )

    def _client_options(self) -> dict[str, str]:
        properties = {"bootstrap.servers": self.bootstrap_servers, **self.properties}
        return {
            **{f"kafka.{name}": value for name, value in properties.items()},
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``record_id`` packs partition and offset, so it is unique per topic."""
    partition = F.col("partition").cast("bigint")
    messages = records.select(
        (F.shiftleft(partition, 44) + F.col("offset")).alias("record_id"),
        "topic",
        partition.alias("partition_no"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "headers",
    )
    return with_log_position_id(messages)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    available_columns = [
        name for name in _KAFKA_COLUMN_MAPPING if name in messages.columns
    ]
    return messages.select(
        *(F.col(name).alias(_KAFKA_COLUMN_MAPPING[name]) for name in available_columns)
    )
