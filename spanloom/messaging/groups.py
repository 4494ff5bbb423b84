"""Message delivery to consumer groups, resuming each group from its saved offsets."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom.functions.columns import alias_columns
from spanloom.messaging.offsets import (
    GROUP_PARTITION_KEY,
    PARTITION_KEY,
    get_latest_commits,
    resolve_start_offsets,
)
from spanloom.plans.joins import lookup_join
from spanloom.plans.scratch import materialize
from spanloom.sources.keyed_table import KeyedTable
from spanloom.sources.table import Table
from spanloom.sources.topics import TopicSource, read_topics, require_offsets
from spanloom.streaming.runner import Run

DELIVERY_SCHEMA = """
    topic string, partition_no bigint, log_offset bigint, record_id bigint, basis string, group_name string
"""
# For a group with the latest start policy, ``start_offset`` is null until it sees a message sent since it joined.
# ``reread_from`` (inclusive) to ``reread_to`` (exclusive) is the offset range the last batch had to re-read, if any.
POSITION_SCHEMA = """
    topic string, partition_no bigint, basis string, start_offset bigint, next_offset bigint,
    reread_from bigint, reread_to bigint, group_name string
"""


class ConsumerGroups:
    """Tracks each consumer group's delivered messages and positions in tables partitioned by group.

    All groups share one stream over the topics. A group that joins later is backfilled separately.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.deliveries = Table(
            spark, f"{path}/deliveries", DELIVERY_SCHEMA, partition_by=["group_name"]
        )
        self.positions = KeyedTable(
            spark,
            f"{path}/positions",
            POSITION_SCHEMA,
            GROUP_PARTITION_KEY,
            partition_by=["group_name"],
        )

    def resume(
        self,
        source: TopicSource,
        topics: Sequence[str],
        subscriptions: DataFrame,
        commits: DataFrame,
        run_config: Run,
    ) -> StreamingQuery:
        """Deliver each subscribed partition from the group's position. The source must have offsets.

        The saved position takes precedence, then the group's latest entry in ``commits``, then its start policy:
        the start of the log for ``earliest``, otherwise the first message sent since the group joined. Groups
        receive the same messages regardless of the order in which they arrive across batches.
        """
        require_offsets(source, "resuming consumer groups")
        committed_offsets = get_latest_commits(commits).select(
            *GROUP_PARTITION_KEY, F.col("next_offset").alias("committed")
        )
        deliver = partial(self._deliver, source, materialize(committed_offsets))
        subscriptions = subscriptions.filter(F.col("topic").isin(*topics))

        if self.deliveries.history():
            new_subscriptions = materialize(
                subscriptions.join(
                    self.positions.read(), ["group_name", "topic"], "left_anti"
                )
            )
            if backfill_topics := [
                row.topic
                for row in new_subscriptions.select("topic").distinct().collect()
            ]:
                deliver(
                    new_subscriptions,
                    read_topics(source, backfill_topics),
                    uuid.uuid4().hex,
                    is_catch_up=True,
                )

        messages = reduce(DataFrame.unionByName, map(source.stream, sorted(topics)))
        stream_name = uuid.uuid5(uuid.NAMESPACE_OID, ",".join(sorted(topics))).hex
        message_positions = messages.select(
            *PARTITION_KEY, "log_offset", "record_id", "ts"
        )
        return run_config.part(stream_name).start(
            message_positions, partial(deliver, subscriptions), cache=False
        )

    def _deliver(
        self,
        source: TopicSource,
        committed_offsets: DataFrame,
        subscriptions: DataFrame,
        batch: DataFrame,
        write_id: str,
        is_catch_up: bool = False,
    ) -> None:
        """Deliver a batch. Offsets past all a group has seen are new; the rest are checked against its deliveries."""
        if self.positions.find(write_id):
            return
        staged = self.positions.stage(
            self._advance(batch, subscriptions, committed_offsets)
        )
        positions = self.positions.read_staged(staged)
        offset = F.col("log_offset")
        candidates = lookup_join(
            batch,
            positions.dropna(subset="start_offset"),
            PARTITION_KEY,
            "inner",
            ["log_offset"],
        )
        pending = candidates.filter(
            offset >= F.greatest("start_offset", "reread_to")
        ).select(*self.deliveries.columns)
        pending = self._undelivered(pending, F.lit(True)) if is_catch_up else pending

        reread_ranges = positions.filter("reread_from < reread_to")
        topics, reread_from, reread_to = reread_ranges.agg(
            F.collect_set("topic"), F.min("reread_from"), F.max("reread_to")
        ).first()
        if topics:
            in_reread_range = (offset >= reread_from) & (offset < reread_to)
            reread_messages = lookup_join(
                read_topics(source, topics).filter(in_reread_range),
                reread_ranges,
                PARTITION_KEY,
                "inner",
                ["log_offset"],
            )
            reread_messages = reread_messages.filter(
                "log_offset >= reread_from AND log_offset < reread_to"
            ).select(*pending.columns)
            pending = pending.unionByName(
                self._undelivered(reread_messages, in_reread_range)
            )
        self.deliveries.append(pending, write_id)
        self.positions.commit(staged, write_id)
        self.positions.fold()

    def _undelivered(self, candidates: DataFrame, delivery_filter: Column) -> DataFrame:
        return candidates.join(
            self.deliveries.read().filter(delivery_filter),
            [*GROUP_PARTITION_KEY, "log_offset"],
            "left_anti",
        )

    def _advance(
        self, batch: DataFrame, subscriptions: DataFrame, committed_offsets: DataFrame
    ) -> DataFrame:
        """Compute the positions after this batch. A policy-based start offset rewinds if an earlier one arrives."""
        join_keys = list(GROUP_PARTITION_KEY)
        saved_positions = self.positions.read().select(
            *join_keys, F.struct("basis", "start_offset", "next_offset").alias("saved")
        )
        joined_offsets = (
            resolve_start_offsets(batch, subscriptions)
            .join(committed_offsets, join_keys, "left")
            .join(saved_positions, join_keys, "left")
        )
        basis = F.coalesce(
            "saved.basis", F.when(F.col("committed").isNotNull(), "commit"), "policy"
        )
        committed_start = F.coalesce("saved.start_offset", "committed")
        start_offset = F.when(basis == "commit", committed_start).otherwise(
            F.least("saved.start_offset", "policy_start")
        )
        position_columns = alias_columns(
            basis=basis,
            start_offset=start_offset,
            next_offset=F.greatest(start_offset, "saved.next_offset", "end_offset"),
            reread_from=F.when(
                start_offset.isNotNull(), F.greatest(start_offset, "first_offset")
            ),
            reread_to=F.col("saved.next_offset"),
        )
        return joined_offsets.select(*join_keys, *position_columns)
