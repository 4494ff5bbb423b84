"""Sensor jobs and reports that run against a dataset.

Each job processes all available input in a new scratch directory, uses event time as the clock,
and returns its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions import spans
from spanloom.functions.columns import alias_columns
from spanloom.functions.context import parse_sender_context, get_traceparent
from spanloom.functions.text import as_text, parse_strict_int, render_template
from spanloom.messaging.forwarder import Tracing
from spanloom.messaging.queries import create_replay_forwarder
from spanloom.operators.messages import (
    co_flat_map,
    decode_records,
    decode_values,
    serialize,
)
from spanloom.operators.tracing import Tracer
from spanloom.plans.scratch import scratch_path
from spanloom.sensors import feed, merge, monitors, readings, series
from spanloom.sensors.flow import SensorPipeline
from spanloom.sensors.metrics import METRICS, PRESSURE, TEMPERATURE
from spanloom.sources.dataset import read_table, stream_table
from spanloom.sources.otlp_files import OtlpFiles
from spanloom.sources.text_log import TextLog
from spanloom.sources.topics import FileTopics, TopicArchive, read_topics, with_source
from spanloom.streaming.runner import Run


def route_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each tick into one message per metric, routed to that metric's topic."""
    return _select_tick_messages(
        feed.route_readings(read_table(spark, data_dir, "sensor_ticks"))
    )


def write_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the routed readings as keyed, untraced messages, and read both topics back."""
    topics = FileTopics(spark, scratch_path(spark, "topics"))
    feed.SensorFeed(topics).publish(read_table(spark, data_dir, "sensor_ticks"))
    return _select_tick_messages(read_topics(topics, schemas.SENSOR_TOPICS))


def sensor_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, trace and log every tick, and return both topics' messages with their ``traceparent`` header."""
    work_dir = scratch_path(spark, "sensor-feed")
    topics = FileTopics(spark, f"{work_dir}/topics")
    tracing = Tracing(Tracer("sensor-feed"), OtlpFiles(spark, f"{work_dir}/spans"))
    ticks = read_table(spark, data_dir, "sensor_ticks")
    feed.SensorFeed(topics, tracing, TextLog(spark, f"{work_dir}/log")).publish(ticks)
    published = read_topics(topics, schemas.SENSOR_TOPICS).withColumn(
        "traceparent", get_traceparent()
    )
    return _select_tick_messages(published, "traceparent")


def serialize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each tick to a message keyed by sensor. Ticks with a missing reading go to a separate topic."""
    is_complete = F.col("pressure").isNotNull() & F.col("temperature").isNotNull()
    messages = serialize(
        read_table(spark, data_dir, "sensor_ticks"),
        topic=F.when(is_complete, schemas.OUTPUT_TOPIC).otherwise("partial-topic"),
        key="sensor_name",
        value=render_template(
            "{}|{}|{}", "pressure", "temperature", F.unix_millis("ts")
        ),
    )
    return messages.select(
        "tick_id",
        "topic",
        *alias_columns(key_hex=F.hex("msg_key"), value_hex=F.hex("msg_value")),
    )


def tag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic, record ID and tagged line of each sensor message."""
    tagged = (
        merge.tag_readings(*source, clock="ts")
        for source in zip(_read_sensor_topics(spark, data_dir), METRICS)
    )
    return DataFrame.unionByName(*tagged).select("topic", "record_id", "msg_value")


def tag_readings_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic, record ID and tagged key/value record of each sensor message."""
    tagged = (
        merge.tag_records(*source, clock="ts")
        for source in zip(_read_sensor_topics(spark, data_dir), METRICS)
    )
    return DataFrame.unionByName(*tagged).select(
        "topic", "record_id", "record_key", "msg_value"
    )


def merge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both sensor topics into tagged lines in batch mode."""
    return merge.merge_readings(
        *_read_sensor_topics(spark, data_dir), clock="ts"
    ).select("msg_value")


def merge_readings_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both sensor topics into key/value records in batch mode."""
    return merge.merge_records(
        *_read_sensor_topics(spark, data_dir), clock="ts"
    ).select("record_key", "msg_value")


def write_sensor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged records without their keys, and read the output topic back."""
    topics = FileTopics(spark, scratch_path(spark, "topics"))
    records = with_source(
        merge.merge_records(*_read_sensor_topics(spark, data_dir), clock="ts")
    )
    topics.publish(merge.serialize_sensor_records(records))
    output = decode_records(topics.read(schemas.OUTPUT_TOPIC))
    return output.select("source_topic", "record_id", "topic", "msg_key", "msg_value")


def sensor_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traced merge of both sensor topics and return the output messages."""
    work_dir = scratch_path(spark, "sensor-merge")
    forwarder = create_replay_forwarder(
        spark, data_dir, work_dir, "sensor-merge", "merge-group"
    )
    merge.start_merge(forwarder, Run(f"{work_dir}/checkpoint")).awaitTermination()
    return decode_records(forwarder.sink.read(schemas.OUTPUT_TOPIC)).select(
        "topic", "msg_key", "msg_value"
    )


def sensor_record_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traced record merge and return the output messages with their omitted record keys reconstructed."""
    work_dir = scratch_path(spark, "sensor-record-merge")
    forwarder = create_replay_forwarder(
        spark, data_dir, work_dir, "sensor-merge", "merge-group"
    )
    merge.start_record_merge(
        forwarder, Run(f"{work_dir}/checkpoint")
    ).awaitTermination()
    record_key = F.coalesce(
        *(F.when(F.col("source_topic") == m.topic, m.record_key) for m in METRICS)
    )
    output = decode_records(forwarder.sink.read(schemas.OUTPUT_TOPIC))
    return output.select(
        record_key.alias("record_key"), "record_id", "topic", "msg_key", "msg_value"
    )


def traced_merge_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the traced merge and return its exported spans, linked to their source and output messages."""
    work_dir = scratch_path(spark, "traced-merge")
    forwarder = create_replay_forwarder(
        spark, data_dir, work_dir, "sensor-merge", "merge-group"
    )
    merge.start_merge(forwarder, Run(f"{work_dir}/checkpoint")).awaitTermination()

    is_consumer = F.col("kind_code") == schemas.SPAN_KINDS.index("CONSUMER")
    exported_spans = forwarder.tracing.exporter.read_spans().withColumns(
        {
            "kind": F.lit(list(schemas.SPAN_KINDS))[F.col("kind_code")],
            "consumer_id": F.when(is_consumer, F.col("span_id")).otherwise(
                F.col("parent_span_id")
            ),
        }
    )
    source_columns = alias_columns(
        topic=spans.attribute(spans.DESTINATION),
        record_id=spans.attribute(spans.RECORD_ID).cast("bigint"),
        sender_trace_id=F.when(F.col("parent_span_id").isNotNull(), F.col("trace_id")),
        sender_span_id=F.col("parent_span_id"),
    )
    message_window = Window.partitionBy("trace_id", "consumer_id")
    enriched = exported_spans.withColumn(
        "source",
        F.max(F.when(is_consumer, F.struct(*source_columns))).over(message_window),
    )
    sent = forwarder.sink.read(schemas.OUTPUT_TOPIC).select(
        *alias_columns(ids=parse_sender_context(), sent=get_traceparent())
    )
    return enriched.join(
        sent.select("ids.*", "sent"), list(schemas.SPAN_KEY), "left"
    ).select(
        "source.topic",
        "source.record_id",
        "kind",
        "span_name",
        "source.sender_trace_id",
        "source.sender_span_id",
        *schemas.SPAN_KEY,
        "parent_span_id",
        F.col("sent").alias("sent_traceparent"),
    )


def reading_to_trace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed, merge, export and ingestion stages on all ticks and return each reading with its stored trace."""
    pipeline = SensorPipeline(spark, scratch_path(spark, "reading-flow"))
    pipeline.run(read_table(spark, data_dir, "sensor_ticks"))
    return pipeline.traced_readings()


def co_flat_map_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topics, splitting pressure payloads into tokens and keeping only numeric temperatures."""
    return co_flat_map(
        *_read_sensor_topics(spark, data_dir), pressure_pieces, numeric_temperatures
    )


def pressure_pieces(messages: DataFrame) -> DataFrame:
    """Explode each pipe-delimited payload into its non-empty tokens. Empty tokens still count toward ``piece_no``."""
    tokens = decode_values(messages).select(
        "record_id", F.posexplode(F.split("msg_value", r"\|"))
    )
    columns = alias_columns(
        label=F.lit(PRESSURE.label),
        record_id=F.col("record_id"),
        piece_no=F.col("pos") + 1,
    )
    return tokens.filter(F.col("col") != "").select(
        *columns, F.col("col").alias("piece")
    )


def numeric_temperatures(messages: DataFrame) -> DataFrame:
    """Return one row per payload that is a plain integer."""
    numeric = messages.filter(parse_strict_int("msg_value").isNotNull())
    columns = alias_columns(
        label=F.lit(TEMPERATURE.label), record_id=F.col("record_id"), piece_no=F.lit(1)
    )
    return numeric.select(*columns, as_text("msg_value").alias("piece"))


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sensor messages into valid and quarantine tables, and return each message's validation result."""
    tables = readings.ValidatedReadings(spark, scratch_path(spark, "checked-readings"))
    pressure, temperature = map(
        readings.with_verdict, _read_sensor_topics(spark, data_dir), METRICS
    )
    tables.add(pressure.unionByName(temperature))
    columns = ["topic", "record_id", "reading", "verdict"]
    valid_readings = tables.good.read().withColumn("verdict", F.lit("ok"))
    return valid_readings.select(*columns).unionByName(
        tables.quarantine.read().select(*columns)
    )


def align_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each pressure reading to the latest temperature from the same sensor."""
    return readings.align_readings(
        *map(readings.named_readings, _read_sensor_topics(spark, data_dir))
    )


def reading_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are outliers relative to their sensor's recent values."""
    return readings.find_spikes(
        readings.named_readings(
            DataFrame.unionByName(*_read_sensor_topics(spark, data_dir))
        )
    )


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's pressure and temperature every two seconds, interpolating gaps of up to ten seconds."""
    return series.resample(read_table(spark, data_dir, "sensor_ticks"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs in which an active sensor reported the same value at least 15 times in a row."""
    return series.find_stuck_runs(read_table(spark, data_dir, "sensor_ticks"))


def stream_reading_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings into per-sensor sliding-window statistics and return the final table."""
    work_dir = scratch_path(spark, "reading-windows")
    windows = monitors.ReadingWindows(spark, f"{work_dir}/table")
    pressure, temperature = _reading_streams(spark, data_dir)
    windows.follow(
        pressure.unionByName(temperature), Run(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return windows.statistics()


def stream_pair_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both streams to reconstruct ticks, and return the matched pairs and unmatched readings."""
    work_dir = scratch_path(spark, "reading-pairs")
    pairs = monitors.ReadingPairs(spark, work_dir)
    pairs.follow(
        *_reading_streams(spark, data_dir), Run(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return pairs.read()


def stream_sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticks and return when each sensor stopped and resumed reporting."""
    work_dir = scratch_path(spark, "sensor-activity")
    activity = monitors.SensorActivity(spark, f"{work_dir}/table")
    activity.follow(
        stream_table(spark, data_dir, "sensor_ticks"), Run(f"{work_dir}/checkpoint")
    ).awaitTermination()
    return activity.silences()


def _read_sensor_topics(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    source = TopicArchive(spark, data_dir)
    return [source.read(metric.topic) for metric in METRICS]


def _reading_streams(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    source = TopicArchive(spark, data_dir)
    return [readings.named_readings(source.stream(metric.topic)) for metric in METRICS]


def _select_tick_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    records = decode_records(messages).withColumnRenamed("record_id", "tick_id")
    return records.select(
        "tick_id", "topic", "msg_key", "msg_value", "ts", *extra_columns
    )
