"""Reconciliation of messages against their expected spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions import spans
from spanloom.functions.columns import ColumnOrName, alias_columns
from spanloom.functions.context import TRACEPARENT, parse_sender_context
from spanloom.functions.entries import last_entry
from spanloom.functions.times import utc_date
from spanloom.operators.deliveries import deduplicate_spans
from spanloom.plans.joins import lookup_join

_MESSAGE_POSITION_COLUMNS = ("topic", "partition_no", "log_offset", "record_id")
_SPAN_JOIN_KEYS = ("topic", "partition_text", "offset_text")


def compute_context_coverage(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count messages per topic and day whose trace context is missing, invalid, valid, or matches a stored span.

    Messages are pre-aggregated by context, so a leaked context joins as a single row instead of causing skew.
    """
    context_columns = alias_columns(
        sent_date=utc_date(F.unix_micros("ts")),
        has_header=last_entry("headers", TRACEPARENT).isNotNull(),
        sender=parse_sender_context(),
    )
    context_counts = (
        messages.groupBy("topic", *context_columns).count().select("*", "sender.*")
    )
    stored_spans = (
        deliveries.select(*schemas.SPAN_KEY)
        .distinct()
        .withColumn("is_stored", F.lit(True))
    )
    is_valid = F.col("sender").isNotNull()
    conditions = {
        "messages": F.lit(True),
        "missing": ~F.col("has_header"),
        "invalid": F.col("has_header") & ~is_valid,
        "valid": is_valid,
        "stored": F.col("is_stored"),
    }
    totals = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        context_counts.join(stored_spans, list(schemas.SPAN_KEY), "left")
        .groupBy("topic", "sent_date")
        .agg(*totals)
    )


def audit_deliveries(
    messages: DataFrame, subscriptions: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return the messages a traced group should have consumed but, per its spans, missed or processed repeatedly."""
    span_counts = (
        get_consumer_spans(deliveries).groupBy("group_name", *_SPAN_JOIN_KEYS).count()
    )
    subscribed_messages = lookup_join(
        messages.select(*_MESSAGE_POSITION_COLUMNS, "ts"),
        subscriptions.filter("traced"),
        ["topic"],
        "inner",
        _MESSAGE_POSITION_COLUMNS,
    )
    expected_messages = subscribed_messages.filter(
        F.col("start_policy").eqNullSafe("earliest")
        | (F.col("ts") >= F.col("joined_ts"))
    )
    audited = _with_span_join_keys(expected_messages).join(
        span_counts, ["group_name", *_SPAN_JOIN_KEYS], "left"
    )
    times_processed = F.zeroifnull("count")
    verdict = F.when(times_processed == 0, "unseen").otherwise("repeated")
    return audited.filter(times_processed != 1).select(
        "group_name",
        *_MESSAGE_POSITION_COLUMNS,
        *alias_columns(times_processed=times_processed, verdict=verdict),
    )


def find_dead_letters(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the messages for which all of a group's consumer spans failed, with their payloads for replay."""
    last_error = F.max_by("status_message", F.struct("start_us", *schemas.SPAN_KEY))
    outcomes = (
        get_consumer_spans(deliveries, spans.failed(), "status_message", "start_us")
        .groupBy("group_name", *_SPAN_JOIN_KEYS)
        .agg(
            *alias_columns(
                attempts=F.count("*"),
                always_failed=F.bool_and("failed"),
                last_error=last_error,
            )
        )
    )
    dead_letters = _with_span_join_keys(messages).join(
        outcomes.filter("always_failed"), list(_SPAN_JOIN_KEYS)
    )
    return dead_letters.select(
        "group_name",
        *_MESSAGE_POSITION_COLUMNS,
        "attempts",
        "last_error",
        "msg_key",
        "msg_value",
        "headers",
    )


def get_consumer_spans(deliveries: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the deduplicated CONSUMER spans that have a consumer group, topic, partition and offset."""
    attribute_keys = {
        "group_name": spans.CONSUMER_GROUP,
        "topic": spans.DESTINATION,
        "partition_text": spans.PARTITION,
        "offset_text": spans.OFFSET,
    }
    details = F.struct(
        *(spans.attribute(key).alias(name) for name, key in attribute_keys.items()),
        *columns,
    )
    unique_spans = deduplicate_spans(
        deliveries, F.when(F.col("kind") == "CONSUMER", details).alias("details")
    )
    return unique_spans.select(*schemas.SPAN_KEY, "details.*").dropna(
        subset=list(attribute_keys)
    )


def _with_span_join_keys(messages: DataFrame) -> DataFrame:
    key_columns = {
        "partition_text": F.col("partition_no"),
        "offset_text": F.col("log_offset"),
    }
    return messages.withColumns(
        {name: column.cast("string") for name, column in key_columns.items()}
    )
