"""Publish sensor ticks as one message per metric."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom.functions.columns import alias_columns
from spanloom.functions.entries import append_header
from spanloom.functions.text import render_template
from spanloom.messaging.forwarder import Tracing
from spanloom.operators.messages import serialize
from spanloom.plans.layout import repartition_for_parallelism
from spanloom.sensors.metrics import METRICS, SENSOR_HEADER, Metric
from spanloom.sources.text_log import TextLog
from spanloom.sources.topics import TopicSink
from spanloom.streaming.runner import Run

# Log entry format of a published tick.
SENT_LOG_TEMPLATE = "Sent Pressure: {} hPa | Sent Temperature: {} °C"


def route_readings(ticks: DataFrame, metrics: Sequence[Metric] = METRICS) -> DataFrame:
    """Serialize each non-null metric of each tick as a message on the metric's topic, keyed by metric name.

    ``record_id`` is the tick ID. The sensor name, if present, is added as a header.
    """
    routes = [
        F.struct(
            *alias_columns(
                topic=F.lit(metric.topic),
                metric=F.lit(metric.name),
                reading=F.col(metric.name),
            )
        )
        for metric in metrics
    ]
    id_columns = alias_columns(
        record_id=F.col("tick_id"), message_id=render_template("tick/{}", "tick_id")
    )
    readings = ticks.select(
        *id_columns, "ts", "sensor_name", F.inline(F.array(*routes))
    ).dropna(subset="reading")
    headers = F.when(
        F.col("sensor_name").isNotNull(),
        append_header(F.lit(None), SENSOR_HEADER, "sensor_name"),
    )
    messages = serialize(
        readings, F.col("topic"), value="reading", key="metric", headers=headers
    )
    return messages.drop("sensor_name", "metric", "reading")


@dataclass(frozen=True)
class SensorFeed:
    """Publishes sensor ticks, optionally tracing each message and logging each tick."""

    sink: TopicSink
    tracing: Tracing | None = None
    log: TextLog | None = None

    def publish(
        self, ticks: DataFrame, write_id: str | None = None, spread: bool = True
    ) -> None:
        """Publish a batch of ticks. Retrying with the same ``write_id`` completes the write without duplicates.

        Set ``spread=False`` if the ticks are already repartitioned, as counting partitions would trigger that shuffle.
        """
        messages = route_readings(ticks)
        if self.tracing:
            messages = self.tracing.tracer.on_publish(
                repartition_for_parallelism(messages) if spread else messages
            )
            self.tracing.exporter.export(
                self.tracing.tracer.producer_spans(messages), write_id
            )
        if self.log:
            records = ticks.withColumnsRenamed(
                {"tick_id": "record_id", "sensor_name": "msg_key"}
            )
            self.log.log(
                records,
                render_template(SENT_LOG_TEMPLATE, "pressure", "temperature"),
                write_id,
            )
        self.sink.publish(messages, write_id)

    def start(self, ticks: DataFrame, run_config: Run) -> StreamingQuery:
        """Start a streaming query that publishes the ticks."""
        return run_config.start(ticks, self.publish)
