"""Byte-for-byte topic archiving, run as a consumer group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom import schemas
from spanloom.functions.times import utc_date
from spanloom.sources.consumer import Consumer
from spanloom.sources.table import Table
from spanloom.streaming.runner import Run


class MessageArchive(Table):
    """One consumer group's archive of messages and their offsets, partitioned by topic and the UTC date of ``ts``."""

    def __init__(self, spark: SparkSession, path: str, consumer: Consumer):
        schema = f"{schemas.MESSAGE_SCHEMA}, sent_date date"
        super().__init__(
            spark,
            f"{path}/{consumer.group}",
            schema,
            partition_by=["topic", "sent_date"],
        )
        self.consumer = consumer

    def follow(
        self, location: str, topics: Sequence[str], run_config: Run
    ) -> StreamingQuery:
        """Archive the topics at ``location`` from the group's saved position, or its start policy on the first run."""
        group_config = run_config.part(self.consumer.group)
        source = self.consumer.open(self.spark, location, group_config.checkpoint)
        messages = reduce(DataFrame.unionByName, map(source.stream, sorted(topics)))
        return group_config.start(
            messages.withColumn("sent_date", utc_date(F.unix_micros("ts"))),
            self.append,
            cache=False,
        )
