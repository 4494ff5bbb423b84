"""A transport-independent interface for topics: named, append-only message logs.

Consumed messages have the columns of ``schemas.MESSAGE_SCHEMA`` plus ``message_id``, a stable string
identifier. Trace and span ids are derived from it, so they are deterministic across reads.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.plans.joins import fits_broadcast
from spanloom.sources.dataset import Pace, stream_files, table_path
from spanloom.sources.table import Table

PUBLISHED_MESSAGE_SCHEMA = f"""
    message_id string, source_topic string, partition_no bigint, record_id bigint, ts timestamp,
    msg_key binary, msg_value binary, headers {schemas.HEADERS_TYPE}
"""


class TopicSource(Protocol):
    """Interface for reading messages from topics."""

    has_offsets: ClassVar[bool]

    def read(self, topic: str) -> DataFrame:
        """Read the topic's current messages as a batch."""

    def stream(self, topic: str) -> DataFrame:
        """Read the topic's messages as a stream."""


class TopicSink(Protocol):
    """Interface for publishing messages to topics."""

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Append each message to the topic in its ``topic`` column."""


def read_topics(
    source: TopicSource, topics: Iterable[str] = schemas.SOURCE_TOPICS
) -> DataFrame:
    """Read several topics and union their messages into one DataFrame."""
    return reduce(DataFrame.unionByName, map(source.read, topics))


def require_offsets(source: TopicSource, purpose: str) -> None:
    """Raise ``ValueError`` if the source does not provide ``log_offset``."""
    if not source.has_offsets:
        raise ValueError(
            f"{purpose} needs offsets, which {type(source).__name__} does not have"
        )


def with_log_position_id(messages: DataFrame) -> DataFrame:
    """Add a ``message_id`` built from each message's topic, partition, offset and record id."""
    log_position = F.concat_ws("/", "topic", "partition_no", "log_offset", "record_id")
    return messages.withColumn("message_id", log_position)


def with_source(messages: DataFrame) -> DataFrame:
    """Copy ``topic`` to ``source_topic`` so that file topics preserve the lineage of derived messages."""
    return messages.withColumn("source_topic", F.col("topic"))


@dataclass(frozen=True)
class TopicArchive:
    """A dataset's read-only copies of broker topics, with offsets. ``input-topic`` maps to table ``input_topic``."""

    spark: SparkSession
    data_dir: str
    pace: Pace = Pace()
    has_offsets: ClassVar[bool] = True

    def read(self, topic: str) -> DataFrame:
        """Read the topic's current messages as a batch."""
        return with_log_position_id(
            self.spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(self._path_of(topic))
        )

    def stream(self, topic: str) -> DataFrame:
        """Stream the topic's messages from the beginning."""
        messages = stream_files(
            self.spark, self._path_of(topic), schemas.MESSAGE_SCHEMA, self.pace
        )
        return with_log_position_id(messages)

    def _path_of(self, topic: str) -> str:
        return table_path(self.data_dir, topic.replace("-", "_"))


class LatestOffsetSource:
    """A source whose streams skip the messages already in a topic when it was first streamed.

    Each partition's end offset at that time is stored under ``path``. Keep it with the stream's checkpoint.
    """

    has_offsets: ClassVar[bool] = True

    def __init__(self, spark: SparkSession, source: TopicSource, path: str):
        require_offsets(source, "the start policy 'latest'")
        self._spark = spark
        self._source = source
        self._path = path

    def read(self, topic: str) -> DataFrame:
        """Read all of the topic's current messages, ignoring the stored offsets."""
        return self._source.read(topic)

    def stream(self, topic: str) -> DataFrame:
        """Stream the messages appended since the first call for this topic."""
        offset_table = Table(
            self._spark,
            f"{self._path}/{topic}",
            "partition_no bigint, last_offset bigint",
        )
        offset_table.append(
            self.read(topic)
            .groupBy("partition_no")
            .agg(F.max("log_offset").alias("last_offset")),
            "start",
        )
        messages = self._source.stream(topic)
        offsets = offset_table.read()
        joined_df = messages.join(
            F.broadcast(offsets) if fits_broadcast(offsets) else offsets,
            "partition_no",
            "left",
        )
        return joined_df.filter(
            "last_offset IS NULL OR log_offset > last_offset"
        ).select(*messages.columns)


class FileTopics:
    """Topics stored as Parquet under one directory, supporting concurrent publishers and readers.

    Writes are atomic across topics and idempotent per write id. Files have no offsets; instead, each message keeps
    the ``source_topic``, ``partition_no`` and ``record_id`` of its source row.
    """

    has_offsets: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, path: str, batch_limit: Pace = Pace()):
        self.table = Table(
            spark,
            path,
            f"{PUBLISHED_MESSAGE_SCHEMA}, topic string",
            ["topic"],
            compression="zstd",
        )
        self.pace = batch_limit

    def publish(self, messages: DataFrame, write_id: str | None = None) -> None:
        """Append each message to its topic. Only ``topic`` and ``msg_value`` are required."""
        optional_columns = (
            "source_topic",
            "partition_no",
            "record_id",
            "msg_key",
            "headers",
        )
        defaults = {
            "message_id": F.uuid(),
            "ts": F.current_timestamp(),
            **dict.fromkeys(optional_columns, F.lit(None)),
        }
        existing_columns = messages.columns
        missing_columns = {
            name: value
            for name, value in defaults.items()
            if name not in existing_columns
        }
        self.table.append(messages.withColumns(missing_columns), write_id)

    def read(self, topic: str) -> DataFrame:
        """Read the topic's current messages as a batch. Partition pruning skips other topics' files."""
        return self._as_messages(
            self.table.read().filter(F.col("topic") == topic), topic
        )

    def stream(self, topic: str) -> DataFrame:
        """Stream the topic's messages from the beginning."""
        if not re.fullmatch(r"[A-Za-z0-9._-]+", topic):
            raise ValueError(
                f"a topic name may hold only letters, digits, '.', '_' and '-': {topic!r}"
            )
        path_glob = f"{self.table.folder.path}/commit=*/topic={topic}"
        messages = stream_files(
            self.table.spark, path_glob, PUBLISHED_MESSAGE_SCHEMA, self.pace
        )
        return self._as_messages(messages, topic)

    @staticmethod
    def _as_messages(df: DataFrame, topic: str) -> DataFrame:
        return df.withColumns(
            {"topic": F.lit(topic), "log_offset": F.lit(None).cast("bigint")}
        )
