"""Service dependency reports: call graphs, topic lineage and message latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import (
    CONSUMER_GROUP,
    DESTINATION,
    attribute,
    end_us,
    failed,
    service,
)
from spanloom.functions.times import HOUR, SECOND, utc_date, window_start
from spanloom.operators.deliveries import (
    find_hot_parent_keys,
    deduplicate_spans,
    is_message_consumption,
    parent_links,
    wait_us,
    with_parent,
)
from spanloom.plans.joins import fits_broadcast, lookup_join
from spanloom.plans.percentiles import exact_percentiles
from spanloom.plans.scratch import materialize

ON_TIME_THRESHOLD_US = SECOND

# Placeholder for a missing topic or consumer group attribute.
UNKNOWN = "unknown"


def service_edges(deliveries: DataFrame) -> DataFrame:
    """Aggregate traffic, failures and latency by caller, callee and link type."""
    links = parent_links(deliveries, service(), "kind", "duration_us", failed())
    calls = links.filter(F.col("service_name") != F.col("parent.service_name"))
    edge_cols = alias_columns(
        caller=F.col("parent.service_name"),
        callee=F.col("service_name"),
        link=F.when(is_message_consumption(), "messaging").otherwise("direct"),
    )
    aggs = alias_columns(
        calls=F.count("*"),
        failed_calls=F.count_if(F.col("failed") | F.col("parent.failed")),
        trace_count=F.count_distinct("trace_id"),
        mean_duration_us=F.avg("duration_us"),
    )
    return calls.groupBy(*edge_cols).agg(*aggs)


def topic_edges(deliveries: DataFrame) -> DataFrame:
    """Build topic lineage, with send counts and latency per source topic, service and destination topic."""
    topic = F.coalesce(attribute(DESTINATION), F.lit(UNKNOWN)).alias("topic")
    links = parent_links(
        deliveries, service(), "kind", topic, "start_us", "duration_us", failed()
    )
    forwarding_links = links.filter(
        (F.col("kind") == "PRODUCER") & (F.col("parent.kind") == "CONSUMER")
    )
    hop_cols = alias_columns(
        from_topic=F.col("parent.topic"),
        to_topic=F.col("topic"),
        hop_us=end_us() - F.col("parent.start_us"),
    )
    return exact_percentiles(
        forwarding_links.select("service_name", "failed", *hop_cols),
        ["from_topic", "service_name", "to_topic"],
        "hop_us",
        percents={"p50_hop_us": 50, "p99_hop_us": 99},
        sums={"sends": F.lit(1), "failed_sends": F.col("failed").cast("int")},
    )


def downstream_services(deliveries: DataFrame) -> DataFrame:
    """Find all services reachable from each service in each day's call graph, with the minimum number of ``hops``.

    The spans are read once to extract the distinct edges. A breadth-first search then runs from all services at
    once, expanding only the pairs found in the previous iteration.
    """
    links = parent_links(deliveries, "service_name", "start_us").filter(
        "service_name != parent.service_name"
    )
    edge_cols = alias_columns(
        edge_date=utc_date("start_us"),
        via=F.col("parent.service_name"),
        downstream=F.col("service_name"),
    )
    edges = materialize(links.select(*edge_cols).distinct())
    can_broadcast = fits_broadcast(edges)
    pair_keys = ["edge_date", "service_name", "downstream"]
    frontier = visited = edges.toDF(*pair_keys).withColumn("hops", F.lit(1))
    while not frontier.isEmpty():
        path_ends = frontier.withColumnRenamed("downstream", "via")
        expanded = lookup_join(
            path_ends,
            edges,
            ["edge_date", "via"],
            "inner",
            ["service_name"],
            can_broadcast,
        )
        candidates = expanded.filter("service_name != downstream").select(
            *pair_keys, (F.col("hops") + 1).alias("hops")
        )
        frontier = materialize(
            candidates.join(visited, pair_keys, "left_anti").distinct()
        )
        visited = visited.unionByName(frontier)
    return visited


def queue_wait_times(deliveries: DataFrame) -> DataFrame:
    """Compute queue wait times, from producer span end to consumer span start, per topic, consumer group and hour."""
    queue_attributes = {"topic": DESTINATION, "group_name": CONSUMER_GROUP}
    queue_cols = [
        F.coalesce(attribute(key), F.lit(UNKNOWN)).alias(name)
        for name, key in queue_attributes.items()
    ]
    consumer_links = parent_links(
        deliveries, "kind", "start_us", "duration_us", *queue_cols
    ).filter(is_message_consumption())
    return exact_percentiles(
        consumer_links.select(
            *queue_attributes,
            *alias_columns(
                hour_start=window_start("start_us", HOUR), wait_us=wait_us()
            ),
        ),
        [*queue_attributes, "hour_start"],
        "wait_us",
        percents={"p50_us": 50, "p95_us": 95, "max_us": 100},
        sums={
            "pickups": F.lit(1),
            "negative_waits": (F.col("wait_us") < 0).cast("int"),
        },
    )


def end_to_end_latencies(
    deliveries: DataFrame, output_topic: str = schemas.OUTPUT_TOPIC
) -> DataFrame:
    """Compute latency from sending a message until its result reaches the output topic, per source operation and day."""
    spans = deduplicate_spans(
        deliveries, "parent_span_id", "span_name", "kind", "start_us", "duration_us"
    )
    hot_keys = find_hot_parent_keys(deliveries)
    consumers, producers = (
        spans.filter(F.col("kind") == kind) for kind in ("CONSUMER", "PRODUCER")
    )
    consumer_links = with_parent(
        consumers, producers, ["span_name", "start_us"], hot_keys
    )
    output_spans = spans.filter(F.col("span_name") == f"{output_topic} publish")
    outputs_with_source = with_parent(
        output_spans, consumer_links, ["parent.span_name", "parent.start_us"], hot_keys
    )
    latency_cols = alias_columns(
        source_name=F.col("parent.span_name"),
        sent_date=utc_date("parent.start_us"),
        latency_us=end_us() - F.col("parent.start_us"),
    )
    return exact_percentiles(
        outputs_with_source.select(*latency_cols),
        ["source_name", "sent_date"],
        "latency_us",
        percents={"p50_us": 50, "p99_us": 99, "max_us": 100},
        sums={
            "passages": F.lit(1),
            "on_time": (F.col("latency_us") <= ON_TIME_THRESHOLD_US).cast("int"),
        },
    )
