"""Column expressions for the span table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spanloom.functions.entries import last_entry

UNKNOWN_SERVICE = "unknown_service"

# Attribute keys for messaging spans and error spans.
DESTINATION = "messaging.destination.name"
PARTITION = "messaging.destination.partition.id"
OFFSET = "messaging.message.offset"
MESSAGE_KEY = "messaging.message.key"
BODY_SIZE = "messaging.message.body.size"
RECORD_ID = "messaging.message.record_id"
CONSUMER_GROUP = "messaging.consumer.group.name"
STACKTRACE = "exception.stacktrace"


def attribute(key: str) -> Column:
    """Return the value of the span's last attribute with this key."""
    return last_entry("attributes", key)["value"]


def attribute_bytes() -> Column:
    """Return the total size of all attribute keys and values in UTF-8 bytes, ignoring nulls."""
    attributes = F.col("attributes")
    return F.octet_length(F.concat_ws("", attributes["key"], attributes["value"])).cast(
        "bigint"
    )


def service() -> Column:
    """Return ``service_name``, defaulting to ``UNKNOWN_SERVICE`` when null."""
    return F.coalesce("service_name", F.lit(UNKNOWN_SERVICE)).alias("service_name")


def end_us() -> Column:
    """Return the span's end time in epoch microseconds, according to the emitting instance's clock."""
    return F.col("start_us") + F.col("duration_us")


def arrival_us() -> Column:
    """Return the time the store received the span, in epoch microseconds."""
    return F.unix_micros("arrival_ts")


def failed() -> Column:
    """Return a boolean ``failed`` column that is true when the span's status is ``ERROR``."""
    return (F.col("status_code") == "ERROR").alias("failed")
