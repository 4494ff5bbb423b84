"""Entry points for running the messaging jobs and reports on a dataset.

Each job processes all of its input in a fresh scratch directory, uses message event time as its clock,
and returns the output it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.functions.context import (
    TRACEPARENT,
    parse_sender_context,
    get_traceparent,
)
from spanloom.functions.entries import (
    append_header,
    entry_count,
    last_entry,
    remove_header,
)
from spanloom.functions.text import as_text, render_template, upper_case
from spanloom.messaging import audit, cleaning, hot_keys, lineage, offsets, relay
from spanloom.messaging.forwarder import Forwarder, Tracing
from spanloom.messaging.groups import ConsumerGroups
from spanloom.operators.messages import (
    Transform,
    decode_records,
    decode_values,
    serialize,
    with_interceptors,
)
from spanloom.operators.tracing import Tracer
from spanloom.plans.scratch import scratch_path
from spanloom.sources.dataset import Pace, read_table
from spanloom.sources.otlp_files import OtlpFiles
from spanloom.sources.text_log import TextLog
from spanloom.sources.topics import FileTopics, TopicArchive, read_topics
from spanloom.streaming.runner import Run

_MESSAGE_SPAN_COLUMNS = ("topic", "record_id", "span_name", "kind", "start_us")


def read_topic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the values of both sensor topics as text, ignoring keys."""
    messages = read_topics(TopicArchive(spark, data_dir), schemas.SENSOR_TOPICS)
    return decode_values(messages).select("topic", "record_id", "msg_value")


def read_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key and value of every input message as text."""
    return decode_records(_input(spark, data_dir)).select(
        "record_id", "msg_key", "msg_value"
    )


def write_topic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the input topic's values to the output topic without keys, and read them back."""
    topics = FileTopics(spark, scratch_path(spark, "topics"))
    topics.publish(
        serialize(
            decode_values(_input(spark, data_dir)), schemas.OUTPUT_TOPIC, "msg_value"
        )
    )
    return _select_decoded_records(topics.read(schemas.OUTPUT_TOPIC))


def uppercase_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the relay transform in batch mode, uppercasing every input message for the output topic."""
    return _select_decoded_records(relay.uppercase_messages(_input(spark, data_dir)))


def log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the relay's log entry for every input message to a text log, and read it back."""
    log = TextLog(spark, scratch_path(spark, "log"))
    log.log(
        decode_records(_input(spark, data_dir)),
        render_template(relay.RELAYED_LOG_TEMPLATE, "msg_value"),
    )
    return log.read()


def message_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every message to a fresh copy of its topic without tracing, and read the topics back."""
    topics = FileTopics(spark, scratch_path(spark, "topics"))
    relay.publish_untraced(_read_messages(spark, data_dir), topics)
    wire_cols = alias_columns(
        key_hex=F.hex("msg_key"),
        value_hex=F.hex("msg_value"),
        header_count=entry_count("headers"),
    )
    return read_topics(topics).select("topic", "record_id", *wire_cols)


def topic_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the input topic without tracing and return the consumer's log."""
    scratch_dir = scratch_path(spark, "topic-log")
    source = TopicArchive(spark, data_dir)
    log = TextLog(spark, f"{scratch_dir}/log")
    run_config = Run(f"{scratch_dir}/checkpoint")
    relay.start_topic_log(
        source, schemas.INPUT_TOPIC, "consumer-group", log, run_config
    ).awaitTermination()
    return log.read()


def uppercase_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traced relay and return the output topic, with any trace IDs propagated from the input."""
    scratch_dir = scratch_path(spark, "relay")
    forwarder = create_replay_forwarder(
        spark, data_dir, scratch_dir, "message-relay", "relay-group"
    )
    relay.start_relay(
        forwarder,
        TextLog(spark, f"{scratch_dir}/log"),
        Run(f"{scratch_dir}/checkpoint"),
    ).awaitTermination()
    context_flags = _input(spark, data_dir).select(
        "record_id", parse_sender_context().isNotNull().alias("had_context")
    )
    relayed = forwarder.sink.read(schemas.OUTPUT_TOPIC).join(context_flags, "record_id")
    propagated_trace_id = F.when(
        F.col("had_context"), parse_sender_context()["trace_id"]
    )
    return _select_decoded_records(relayed, propagated_trace_id.alias("kept_trace_id"))


def resume_consumer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume each group from its committed offsets or start policy and return the messages delivered to it."""
    scratch_dir = scratch_path(spark, "groups")
    groups = ConsumerGroups(spark, scratch_dir)
    groups.resume(
        TopicArchive(spark, data_dir),
        schemas.SOURCE_TOPICS,
        read_table(spark, data_dir, "topic_subscriptions"),
        read_table(spark, data_dir, "offset_commits"),
        Run(f"{scratch_dir}/checkpoint"),
    ).awaitTermination()
    return groups.deliveries.read().select(
        *offsets.GROUP_PARTITION_KEY, "log_offset", "record_id", "basis"
    )


def intercept_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase the input values, with interceptors that record message size and strip the trace context."""

    def uppercase_values(messages: DataFrame) -> DataFrame:
        value = upper_case(as_text("msg_value"))
        return serialize(
            messages, schemas.OUTPUT_TOPIC, value, key="msg_key", headers="headers"
        )

    def set_headers(headers: Column) -> Transform:
        return lambda messages: messages.withColumn("headers", headers)

    value_size = F.zeroifnull(F.octet_length("msg_value"))
    output_messages = with_interceptors(
        _input(spark, data_dir),
        uppercase_values,
        read_hooks=[set_headers(append_header("headers", "bytes-in", value_size))],
        write_hooks=[
            set_headers(remove_header("headers", TRACEPARENT)),
            set_headers(append_header("headers", "bytes-out", value_size)),
            set_headers(
                append_header("headers", "header-count", entry_count("headers"))
            ),
        ],
    )
    metric_cols = [
        as_text(last_entry("headers", name)["value"])
        .cast("int")
        .alias(name.replace("-", "_"))
        for name in ("bytes-in", "bytes-out", "header-count")
    ]
    return decode_records(output_messages).select(
        "record_id", "msg_value", *metric_cols
    )


def trace_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a trace for every message and return its PRODUCER span and ``traceparent`` header."""
    tracer = Tracer("message-feed")
    wire_cols = alias_columns(
        header_count=entry_count("headers"),
        value_hex=F.hex("msg_value"),
        traceparent=get_traceparent(),
    )
    spans = tracer.producer_spans(
        tracer.on_publish(_read_messages(spark, data_dir)),
        "topic",
        "record_id",
        *wire_cols,
    )
    return spans.select(
        *_MESSAGE_SPAN_COLUMNS,
        "header_count",
        "value_hex",
        *schemas.SPAN_KEY,
        "traceparent",
    )


def trace_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record a CONSUMER span for every message, continuing the sender's trace if its header is valid."""
    tracer = Tracer("message-reader")
    consumed = tracer.on_consume(_read_messages(spark, data_dir), "reader-group")
    spans = tracer.consumer_spans(
        consumed, "topic", "record_id", as_text("msg_key").alias("message_key")
    )
    sender_trace_id = F.when(
        F.col("parent_span_id").isNotNull(), F.col("trace_id")
    ).alias("sender_trace_id")
    return spans.select(
        *_MESSAGE_SPAN_COLUMNS,
        "message_key",
        sender_trace_id,
        "parent_span_id",
        *schemas.SPAN_KEY,
    )


def trace_context_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages with a usable trace context per topic and day."""
    return audit.compute_context_coverage(
        _read_messages(spark, data_dir), read_table(spark, data_dir, "spans")
    )


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that a traced consumer group never processed or processed more than once."""
    subscriptions = read_table(spark, data_dir, "topic_subscriptions")
    return audit.audit_deliveries(
        _read_messages(spark, data_dir),
        subscriptions,
        read_table(spark, data_dir, "spans"),
    )


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that a group failed to process on every attempt, with the last error and raw bytes in hex."""
    dead_letters = audit.find_dead_letters(
        _read_messages(spark, data_dir), read_table(spark, data_dir, "spans")
    )
    headers = F.transform(
        "headers", lambda header: header.withField("value", F.hex(header["value"]))
    )
    wire_cols = alias_columns(
        key_hex=F.hex("msg_key"),
        value_hex=F.hex("msg_value"),
        headers_json=F.to_json(headers, {"ignoreNullFields": "false"}),
    )
    return dead_letters.select("*", *wire_cols).drop("msg_key", "msg_value", "headers")


def message_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each message with the downstream messages derived from it, across retries and lost trace contexts."""
    return lineage.find_derived_messages(
        _read_messages(spark, data_dir), read_table(spark, data_dir, "spans")
    )


def out_of_order_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that a group processed after a newer message with the same key, risking a stale overwrite."""
    return lineage.find_out_of_order_consumption(read_table(spark, data_dir, "spans"))


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's backlog and oldest unread message timestamp, including groups with no commits."""
    subscriptions, commits = (
        read_table(spark, data_dir, name)
        for name in ("topic_subscriptions", "offset_commits")
    )
    return offsets.compute_backlog(
        _read_messages(spark, data_dir), subscriptions, commits
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's lag behind the log end offset at every commit."""
    return offsets.compute_lag_history(
        _read_messages(spark, data_dir), read_table(spark, data_dir, "offset_commits")
    )


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restarts that rewound a group's offset, with the number of messages each one replayed."""
    return offsets.find_rewinds(
        _read_messages(spark, data_dir), read_table(spark, data_dir, "offset_commits")
    )


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's skew, volume, offset gaps and out-of-order messages."""
    return offsets.profile_partitions(_read_messages(spark, data_dir))


def approx_hot_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of their topic's messages."""
    return hot_keys.find_hot_message_keys(_read_messages(spark, data_dir))


def stream_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value per input key and return the final state, excluding deleted keys."""
    scratch_dir = scratch_path(spark, "latest-values")
    table = cleaning.LatestValues(spark, f"{scratch_dir}/table")
    messages = TopicArchive(spark, data_dir).stream(schemas.INPUT_TOPIC)
    table.follow(messages, Run(f"{scratch_dir}/checkpoint")).awaitTermination()
    return table.live().select(
        F.hex("msg_key").alias("key_hex"),
        "record_id",
        "ts",
        as_text("msg_value").alias("msg_value"),
    )


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the topics, dropping duplicates caused by producer retries, and return the deduplicated messages."""
    scratch_dir = scratch_path(spark, "drop-retries")
    source = TopicArchive(spark, data_dir, Pace.cacheable(spark))
    sink = FileTopics(spark, f"{scratch_dir}/topics")
    run_config = Run(f"{scratch_dir}/checkpoint")
    cleaning.start_deduplication(
        source, schemas.SOURCE_TOPICS, sink, run_config
    ).awaitTermination()
    wire_cols = alias_columns(key_hex=F.hex("msg_key"), value_hex=F.hex("msg_value"))
    return read_topics(sink).select(
        "topic", "partition_no", "ts", *wire_cols, "record_id"
    )


def create_replay_forwarder(
    spark: SparkSession, data_dir: str, output_dir: str, service: str, group: str
) -> Forwarder:
    """Create a traced forwarder from a dataset's topics to ``output_dir``, using event time as its clock."""
    return Forwarder(
        TopicArchive(spark, data_dir, Pace.cacheable(spark)),
        FileTopics(spark, f"{output_dir}/topics"),
        group,
        Tracing(Tracer(service), OtlpFiles(spark, f"{output_dir}/spans")),
        clock=F.col("ts"),
    )


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topics(TopicArchive(spark, data_dir))


def _input(spark: SparkSession, data_dir: str) -> DataFrame:
    return TopicArchive(spark, data_dir).read(schemas.INPUT_TOPIC)


def _select_decoded_records(messages: DataFrame, *extra_cols: Column) -> DataFrame:
    return decode_records(messages).select(
        "record_id", "topic", "msg_key", "msg_value", *extra_cols
    )
