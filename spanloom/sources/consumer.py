"""Open a topic source from its location using per-consumer-group settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from spanloom.sources.dataset import Pace
from spanloom.sources.kafka import KafkaTopics
from spanloom.sources.topics import (
    FileTopics,
    LatestOffsetSource,
    TopicArchive,
    TopicSource,
)

KAFKA, ARCHIVE = "kafka://", "archive:"
START_POLICIES = ("earliest", "latest")


@dataclass(frozen=True)
class Consumer:
    """Consumer group settings. ``batch_limit`` is in messages per topic for Kafka, and files per topic otherwise."""

    group: str
    start: str = "earliest"
    batch_limit: int | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def open(
        self, spark: SparkSession, location: str, checkpoint_dir: str
    ) -> TopicSource:
        """Open the topic source at ``kafka://HOST:PORT``, ``archive:DATASET`` or a directory of file topics.

        Raises an error if the start policy is unsupported. Client properties apply only to Kafka.
        """
        if self.start not in START_POLICIES:
            raise ValueError(
                f"the start policy must be one of {START_POLICIES}: {self.start!r}"
            )
        if location.startswith(KAFKA):
            settings = {
                "group": self.group,
                "batch_limit": self.batch_limit,
                "properties": self.properties,
            }
            return KafkaTopics(
                spark, location.removeprefix(KAFKA), self.start, **settings
            )
        source_cls = TopicArchive if location.startswith(ARCHIVE) else FileTopics
        source = source_cls(
            spark,
            location.removeprefix(ARCHIVE),
            Pace.cacheable(spark, self.batch_limit),
        )
        return (
            LatestOffsetSource(spark, source, f"{checkpoint_dir}/start/{self.group}")
            if self.start == "latest"
            else source
        )
