"""Publishing, logging and relaying keyed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom import schemas
from spanloom.functions.text import render_template
from spanloom.messaging.forwarder import Forwarder
from spanloom.operators.messages import decode_records, serialize, uppercase
from spanloom.sources.text_log import TextLog
from spanloom.sources.topics import TopicSink, TopicSource
from spanloom.streaming.runner import Run

# Log entry templates for the untraced consumer and the relay.
CONSUMED_LOG_TEMPLATE = "Consumed: {}"
RELAYED_LOG_TEMPLATE = "Consumed message: {}"


def publish_untraced(
    records: DataFrame, sink: TopicSink, write_id: str | None = None
) -> None:
    """Publish each row's ``msg_key`` and ``msg_value`` to its ``topic``, byte for byte and without headers."""
    sink.publish(
        serialize(records, F.col("topic"), value="msg_value", key="msg_key"), write_id
    )


def start_topic_log(
    source: TopicSource, topic: str, group: str, log: TextLog, run_config: Run
) -> StreamingQuery:
    """Start an untraced stream that logs every message in a topic. Each consumer group tracks its own offsets."""

    def write_batch(batch: DataFrame, write_id: str) -> None:
        log.log(batch, render_template(CONSUMED_LOG_TEMPLATE, "msg_value"), write_id)

    records = decode_records(source.stream(topic)).select(
        "record_id", "msg_key", "msg_value"
    )
    return run_config.part(f"{group}/{topic}").start(records, write_batch, cache=False)


def uppercase_messages(
    messages: DataFrame, output_topic: str = schemas.OUTPUT_TOPIC
) -> DataFrame:
    """Apply the relay transform: decode each key and value, uppercase them and serialize for the output topic."""
    return serialize(
        uppercase(decode_records(messages)),
        output_topic,
        value="msg_value",
        key="msg_key",
    )


def start_relay(
    forwarder: Forwarder,
    log: TextLog,
    run_config: Run,
    input_topic: str = schemas.INPUT_TOPIC,
    output_topic: str = schemas.OUTPUT_TOPIC,
) -> StreamingQuery:
    """Start a stream that logs each message's original value, then forwards the message in uppercase."""

    def write_log(messages: DataFrame, write_id: str) -> None:
        log.log(
            decode_records(messages),
            render_template(RELAYED_LOG_TEMPLATE, "msg_value"),
            write_id,
        )

    return forwarder.start(
        [input_topic],
        lambda batch: uppercase_messages(batch, output_topic),
        run_config,
        write_log,
    )
