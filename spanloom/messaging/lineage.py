"""Span-based message lineage and detection of out-of-order consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import (
    DESTINATION,
    MESSAGE_KEY,
    OFFSET,
    PARTITION,
    attribute,
)
from spanloom.functions.text import is_full_match
from spanloom.messaging.audit import get_consumer_spans
from spanloom.operators.forest import Forest
from spanloom.plans.joins import lookup_join
from spanloom.plans.ordered import chunk_hot_keys
from spanloom.plans.reach import find_reachable_nodes
from spanloom.plans.scratch import materialize

_ORDERING_GROUP_KEYS = ("group_name", "topic", "partition_id", "message_key")


def find_derived_messages(
    source_messages: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return every downstream message of each source message, with the shortest path length as ``hops``.

    A produced message derives from the message consumed by its span's nearest CONSUMER ancestor. Messages are
    identified by topic, partition and offset, so lineage continues across hops that lost their trace context.
    """
    edges = materialize(_build_lineage_edges(deliveries))
    message_position = F.array(
        "topic",
        *(F.col(name).cast("string") for name in ("partition_no", "log_offset")),
    )
    source_nodes = source_messages.select(
        F.col("topic").alias("source_topic"),
        "record_id",
        message_position.alias("start"),
    )
    start_nodes = source_nodes.join(
        edges.select(F.col("tail").alias("start")).distinct(), "start"
    )
    descendants = lookup_join(
        find_reachable_nodes(start_nodes, edges).filter("hops > 0"),
        source_nodes,
        ["start"],
        "inner",
        ["node"],
    )
    derived_exprs = (
        "node[0] AS derived_topic",
        "node[1] AS derived_partition",
        "node[2] AS derived_offset",
    )
    return descendants.selectExpr("source_topic", "record_id", *derived_exprs, "hops")


def find_out_of_order_consumption(deliveries: DataFrame) -> DataFrame:
    """Return consumer spans that started after a span for a higher offset with the same group, partition and key.

    ``ahead_offset`` is the highest offset consumed up to that point. Spans with the same start time are ordered
    by ascending offset, so ties are not reported as out of order.
    """
    consumer_spans = get_consumer_spans(
        deliveries, attribute(MESSAGE_KEY).alias("message_key"), "start_us"
    )
    valid_spans = consumer_spans.filter(
        F.col("message_key").isNotNull() & is_full_match("offset_text", "[0-9]{1,18}")
    )
    position_columns = alias_columns(
        partition_id=F.col("partition_text"),
        log_offset=F.col("offset_text").try_cast("bigint"),
    )
    materialized_spans = materialize(
        valid_spans.select("*", *position_columns).drop("partition_text", "offset_text")
    )
    chunked_spans, time_ordering = chunk_hot_keys(
        materialized_spans, _ORDERING_GROUP_KEYS, ["start_us", "log_offset"]
    )
    with_max_offset = time_ordering.max_before(
        chunked_spans, F.col("log_offset"), "ahead_offset"
    )
    return with_max_offset.filter("ahead_offset > log_offset").select(
        *schemas.SPAN_KEY, *_ORDERING_GROUP_KEYS, "log_offset", "ahead_offset"
    )


def _build_lineage_edges(deliveries: DataFrame) -> DataFrame:
    """Build edges from consumed messages to the messages produced from them.

    Consumer spans are detached from their parents, so a producer span's nearest consumer ancestor is its root.
    """
    message_position = F.array(*map(attribute, (DESTINATION, PARTITION, OFFSET)))
    kind = F.col("kind")
    edge_columns = alias_columns(
        parent_span_id=F.when(kind != "CONSUMER", F.col("parent_span_id")),
        tail=F.when(kind == "CONSUMER", message_position),
        head=F.when(kind == "PRODUCER", message_position),
    )
    spans = (
        Forest.of(
            deliveries.select(*schemas.DELIVERY_KEY, *edge_columns), "tail", "head"
        )
        .with_root("tail")
        .rows()
    )
    return spans.select("root.tail", "head").filter(
        F.size(F.array_compact(F.concat("tail", "head"))) == 6
    )
