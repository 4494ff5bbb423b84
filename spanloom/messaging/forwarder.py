"""Shared pipeline for topic-to-topic jobs: consume, transform and publish, with consumer and producer tracing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom.functions.context import stable_id
from spanloom.operators.messages import Transform, apply_hooks
from spanloom.operators.tracing import Tracer
from spanloom.plans.layout import repartition_for_parallelism
from spanloom.plans.scratch import cached
from spanloom.sources.otlp_files import OtlpFiles
from spanloom.sources.topics import TopicSink, TopicSource, with_source
from spanloom.streaming.runner import BatchHandler, Run

CLOCK_COLUMN = "clock"


@dataclass(frozen=True)
class Tracing:
    """The tracer and exporter for a job's spans."""

    tracer: Tracer
    exporter: OtlpFiles


@dataclass(frozen=True)
class Forwarder:
    """Runs a topic-to-topic job with a caller-supplied transform.

    ``clock`` is a column expression for each message's processing time and defaults to the start of its
    micro-batch. Hooks receive messages in wire format. Tracing wraps the hooks: it reads the sender's header
    before any read hook and sets the outgoing header after all write hooks.
    """

    source: TopicSource
    sink: TopicSink
    group: str
    tracing: Tracing | None = None
    clock: Column | None = None
    read_hooks: Sequence[Transform] = ()
    write_hooks: Sequence[Transform] = ()

    def start(
        self,
        topics: Sequence[str],
        transform: Callable[..., DataFrame],
        run_config: Run,
        on_consumed: BatchHandler | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that consumes the topics, applies ``transform`` and publishes the result.

        ``transform`` receives one DataFrame of messages per topic, with the processing time in column ``clock``,
        and returns wire-format messages that retain the other columns. ``on_consumed`` may write a side output.
        The job is stateless and has no watermark, so no message is dropped as late.
        """

        def consume_batch(batch: DataFrame, write_id: str) -> None:
            if self.tracing:
                batch = self.tracing.tracer.on_consume(
                    repartition_for_parallelism(batch), self.group, CLOCK_COLUMN
                )
            with cached(batch):
                forward_batch(batch, write_id)

        def forward_batch(consumed: DataFrame, write_id: str) -> None:
            incoming = with_source(apply_hooks(consumed, self.read_hooks))
            if on_consumed:
                on_consumed(incoming, write_id)
            inputs = [incoming.filter(F.col("_input") == i) for i in range(len(topics))]
            outgoing = apply_hooks(
                self._as_new_messages(transform(*inputs)), self.write_hooks
            )
            if self.tracing:
                tracer = self.tracing.tracer
                outgoing = tracer.on_publish(outgoing)
                spans = tracer.consumer_spans(consumed).unionByName(
                    tracer.producer_spans(outgoing)
                )
                self.tracing.exporter.export(spans, write_id)
            self.sink.publish(outgoing, write_id)

        streams = [
            self.source.stream(topic).withColumn("_input", F.lit(i))
            for i, topic in enumerate(topics)
        ]
        processing_time = F.current_timestamp() if self.clock is None else self.clock
        return run_config.start(
            reduce(DataFrame.unionByName, streams).withColumn(
                CLOCK_COLUMN, processing_time
            ),
            consume_batch,
            cache=False,
        )

    def _as_new_messages(self, messages: DataFrame) -> DataFrame:
        origin_columns = [F.lit(self.group), "source_topic", "message_id"]
        message_id = stable_id(
            *origin_columns, "topic", F.xxhash64("msg_key", "msg_value")
        )
        return messages.withColumns(
            {"message_id": message_id, "ts": F.col(CLOCK_COLUMN)}
        )
