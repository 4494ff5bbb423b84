"""End-to-end pipeline from sensor ticks to viewable traces."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.collector.ingest import SpanIngest
from spanloom.functions.columns import alias_columns
from spanloom.functions.context import parse_sender_context
from spanloom.functions.text import as_text
from spanloom.messaging.forwarder import Forwarder, Tracing
from spanloom.operators.forest import Forest
from spanloom.operators.tracing import Tracer
from spanloom.plans.layout import target_task_count
from spanloom.plans.scratch import materialize
from spanloom.sensors.feed import SensorFeed
from spanloom.sensors.merge import start_merge
from spanloom.sources.dataset import Pace
from spanloom.sources.otlp_files import OtlpFiles
from spanloom.sources.table import fingerprint
from spanloom.sources.topics import FileTopics, read_topics
from spanloom.streaming.runner import Run

# Limits the spans each task sorts for export, and the size of the files the merge caches (one per core and topic).
TICKS_PER_TASK = 100_000

# Each reading produces one span in the feed and two in the merge.
SPANS_PER_READING = 3


class SensorPipeline:
    """Runs the feed, merge, span export and span ingestion stages, storing all data and state in one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.topics = FileTopics(
            spark, f"{path}/topics", Pace(files=spark.sparkContext.defaultParallelism)
        )
        self.documents = OtlpFiles(spark, f"{path}/documents")
        self.ingest = SpanIngest(spark, f"{path}/store")
        self.checkpoints = Run(f"{path}/checkpoints")

    def run(self, ticks: DataFrame) -> None:
        """Run all pipeline stages on the given ticks.

        Reruns are idempotent: already published ticks are skipped, streams resume from their checkpoints, and all
        IDs are derived from ``tick_id``, so a restart does not duplicate messages or fork traces.
        """
        published = read_topics(self.topics, schemas.SENSOR_TOPICS).select(
            F.col("record_id").alias("tick_id")
        )
        new_ticks = materialize(
            ticks.distinct().join(published, "tick_id", "left_anti")
        )
        write_id, count = fingerprint(new_ticks, "tick_id")
        partitioned = new_ticks.repartition(
            max(target_task_count(new_ticks), math.ceil(count / TICKS_PER_TASK)),
            "tick_id",
        )
        SensorFeed(self.topics, self._tracing("sensor-feed")).publish(
            partitioned, write_id, spread=False
        )
        forwarder = Forwarder(
            self.topics,
            self.topics,
            "merge-group",
            self._tracing("sensor-merge"),
            F.col("ts"),
        )
        start_merge(forwarder, self.checkpoints.part("merge")).awaitTermination()
        self.ingest.follow(
            self.documents.stream_requests(), self.checkpoints.part("ingest")
        ).awaitTermination()

    def traced_readings(self) -> DataFrame:
        """Return each output message with the span count of its stored trace and the path to its own span."""
        messages = self.topics.read(schemas.OUTPUT_TOPIC).withColumn(
            "sender", parse_sender_context()
        )
        readings = messages.select(
            *alias_columns(tick_id=F.col("record_id")),
            "source_topic",
            as_text("msg_value").alias("msg_value"),
            "sender.*",
        )
        trace_sizes = readings.groupBy("trace_id").agg(
            (SPANS_PER_READING * F.count("trace_id")).alias("count")
        )
        forest = Forest.of(
            self.ingest.spans(), "span_name", quadratic=True, sizes=trace_sizes
        )
        forest = forest.with_path(
            "path", lambda span: span["span_name"]
        ).with_span_count()
        traced = forest.describe(readings).withColumn("path", F.col("path.labels"))
        return traced.select(
            "tick_id", "source_topic", "msg_value", "trace_id", "span_count", "path"
        )

    def _tracing(self, service: str) -> Tracing:
        return Tracing(Tracer(service), self.documents)
