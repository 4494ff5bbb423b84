"""Streaming topic compaction (latest value per key) and message deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom.sources.keyed_table import KeyedTable
from spanloom.sources.topics import TopicSink, TopicSource, with_source
from spanloom.streaming.copies import deduplicate_stream
from spanloom.streaming.runner import Run

LATEST_VALUE_SCHEMA = "msg_key binary, ts timestamp, record_id bigint, msg_value binary"


class LatestValues(KeyedTable):
    """Table of the latest message per key, by ``ts`` and then ``record_id``, regardless of arrival order.

    A null value deletes its key. The tombstone is retained so that an older message cannot restore the key.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            LATEST_VALUE_SCHEMA,
            ["msg_key"],
            merge=_aggregate_latest_message,
        )

    def follow(self, messages: DataFrame, run_config: Run) -> StreamingQuery:
        """Apply each batch's inserts, updates and deletes. Messages without a key are ignored."""

        def upsert_batch(batch: DataFrame, write_id: str) -> None:
            self.upsert(_aggregate_latest_message(batch.groupBy("msg_key")), write_id)

        return run_config.start(
            messages.select(*self.columns).filter(F.col("msg_key").isNotNull()),
            upsert_batch,
            cache=False,
        )

    def live(self) -> DataFrame:
        """Return the latest message per key, excluding tombstones."""
        return self.read().filter(F.col("msg_value").isNotNull())


def start_deduplication(
    source: TopicSource, topics: Sequence[str], sink: TopicSink, run_config: Run
) -> StreamingQuery:
    """Stream topics to ``sink``, deduplicating on topic, partition, timestamp, key and value.

    The state stores digests instead of payloads, and duplicates are detected however far apart they arrive.
    """
    digests = {
        f"{name}_digest": F.unhex(F.sha2(name, 256))
        for name in ("msg_key", "msg_value")
    }
    messages = reduce(DataFrame.unionByName, map(source.stream, topics)).withColumns(
        digests
    )
    deduplicated = deduplicate_stream(
        messages, ["topic", "partition_no", "ts", *digests], "message_id"
    )
    return run_config.start(with_source(deduplicated.drop(*digests)), sink.publish)


def _aggregate_latest_message(messages: GroupedData) -> DataFrame:
    latest = F.max(F.struct("ts", "record_id", "msg_value")).alias("current")
    return messages.agg(latest).select("msg_key", "current.*")
