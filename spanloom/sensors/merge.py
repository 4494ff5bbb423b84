"""Merge the pressure and temperature topics into one stream of tagged lines, ``LABEL|payload|millis``.

The merge is a union, not a join: messages are not paired or deduplicated, and payloads are treated as opaque.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom import schemas
from spanloom.functions.columns import ColumnOrName, to_column, alias_columns
from spanloom.functions.text import parse_strict_int, render_template
from spanloom.messaging.forwarder import CLOCK_COLUMN, Forwarder
from spanloom.operators.messages import co_flat_map, decode_values, serialize
from spanloom.sensors.metrics import PRESSURE, TEMPERATURE, Metric
from spanloom.streaming.runner import Run

# Format of a tagged line: label, payload and epoch milliseconds.
TAGGED_LINE_TEMPLATE = "{}|{}|{}"


def tag_readings(
    messages: DataFrame, metric: Metric, clock: ColumnOrName | None = None
) -> DataFrame:
    """Replace each message's value with its tagged line. ``clock`` defaults to processing time."""
    millis = F.unix_millis(F.current_timestamp() if clock is None else clock)
    line = render_template(
        TAGGED_LINE_TEMPLATE, F.lit(metric.label), "msg_value", millis
    )
    return decode_values(messages).withColumn("msg_value", line)


def tag_records(
    messages: DataFrame, metric: Metric, clock: ColumnOrName | None = None
) -> DataFrame:
    """Apply ``tag_readings`` and add the metric's ``record_key``. The incoming key is ignored."""
    return tag_readings(messages, metric, clock).withColumn(
        "record_key", F.lit(metric.record_key)
    )


def merge_readings(
    pressure: DataFrame, temperature: DataFrame, clock: ColumnOrName | None = None
) -> DataFrame:
    """Union the tagged lines of both topics. Accepts batch or streaming DataFrames."""
    return merge_records(pressure, temperature, clock).drop("record_key")


def merge_records(
    pressure: DataFrame, temperature: DataFrame, clock: ColumnOrName | None = None
) -> DataFrame:
    """Union the tagged key/value records of both topics. Accepts batch or streaming DataFrames."""
    return co_flat_map(
        pressure,
        temperature,
        lambda messages: tag_records(messages, PRESSURE, clock),
        lambda messages: tag_records(messages, TEMPERATURE, clock),
    )


def serialize_sensor_records(
    records: DataFrame, topic: str = schemas.OUTPUT_TOPIC, send_key: bool = False
) -> DataFrame:
    """Serialize records to messages. The key is omitted by default, as two keys would use only two partitions."""
    return serialize(
        records, topic, value="msg_value", key="record_key" if send_key else None
    )


def start_merge(
    forwarder: Forwarder,
    run_config: Run,
    topics: Sequence[str] = schemas.SENSOR_TOPICS,
    output_topic: str = schemas.OUTPUT_TOPIC,
) -> StreamingQuery:
    """Start a streaming query that merges ``topics`` (pressure, then temperature) into unkeyed tagged lines."""

    def merge(pressure: DataFrame, temperature: DataFrame) -> DataFrame:
        return serialize(
            merge_readings(pressure, temperature, CLOCK_COLUMN),
            output_topic,
            value="msg_value",
        )

    return forwarder.start(topics, merge, run_config)


def start_record_merge(
    forwarder: Forwarder,
    run_config: Run,
    topics: Sequence[str] = schemas.SENSOR_TOPICS,
    output_topic: str = schemas.OUTPUT_TOPIC,
    send_key: bool = False,
) -> StreamingQuery:
    """Start a streaming query that merges ``topics`` (pressure, then temperature) into key/value records."""

    def merge(pressure: DataFrame, temperature: DataFrame) -> DataFrame:
        return serialize_sensor_records(
            merge_records(pressure, temperature, CLOCK_COLUMN), output_topic, send_key
        )

    return forwarder.start(topics, merge, run_config)


def parse_tagged_lines(
    lines: DataFrame, line_col: ColumnOrName = "msg_value"
) -> DataFrame:
    """Parse tagged lines into ``label``, ``payload``, ``stamp_ts`` and, for integer payloads, ``reading``.

    Lines are split on the first and last delimiter only, since the payload may contain more. The payload is null
    if there are fewer than two delimiters, and the timestamp is null if the line does not end in epoch milliseconds.
    """
    text = to_column(line_col)
    label = F.substring_index(text, "|", 1)
    millis = F.substring_index(text, "|", -1)
    payload_length = F.length(text) - F.length(label) - F.length(millis) - 2
    payload = F.when(
        payload_length >= 0, F.substring(text, F.length(label) + 2, payload_length)
    )
    timestamp = F.timestamp_micros(
        F.try_multiply(millis.try_cast("bigint"), F.lit(1000))
    )
    parsed = lines.select(
        *alias_columns(label=label, payload=payload, stamp_ts=timestamp)
    )
    return parsed.withColumn("reading", parse_strict_int("payload"))
