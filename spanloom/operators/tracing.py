"""Record a span for each consumed or published message and propagate trace context across topics.

Span IDs are stored on the message in a small struct column, which is expanded into a full span at export time.
Spark does not time individual rows, so each span starts at the job's clock time and has a duration of 0 microseconds.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions import spans
from spanloom.functions.columns import ColumnOrName, alias_columns
from spanloom.functions.context import (
    SPAN_ID_DIGITS,
    TRACEPARENT,
    format_traceparent,
    parse_sender_context,
    stable_id,
)
from spanloom.functions.entries import append_header, non_null_entries, remove_header
from spanloom.functions.text import as_text, render_template

CONSUME_SPAN = "consume_span"
PUBLISH_SPAN = "publish_span"


@dataclass(frozen=True)
class Tracer:
    """Records spans for a service. Messages must have a ``topic`` and a ``message_id`` that is unique per topic."""

    service_name: str
    service_version: str | None = None
    instance_name: str | None = None

    def on_consume(
        self, messages: DataFrame, group: str, clock: ColumnOrName = "ts"
    ) -> DataFrame:
        """Add ``consume_span`` as a child of the sender's span, or start a new trace if there is no valid header."""
        span = self._start_span(F.col("_sender"), f"consumer {group}", clock).withField(
            "group_name", F.lit(group)
        )
        return (
            messages.withColumn("_sender", parse_sender_context())
            .withColumn(CONSUME_SPAN, span)
            .drop("_sender")
        )

    def on_publish(self, messages: DataFrame, clock: ColumnOrName = "ts") -> DataFrame:
        """Add ``publish_span`` and inject its context as a ``traceparent`` header, replacing any existing ones.

        The span is a child of the row's ``consume_span`` if it has one, and otherwise starts a new trace.
        """
        no_parent = F.lit(None).cast("struct<trace_id:string,span_id:string>")
        parent = F.col(CONSUME_SPAN) if CONSUME_SPAN in messages.columns else no_parent
        traced = messages.withColumn(
            PUBLISH_SPAN, self._start_span(parent, "producer", clock)
        )
        context = format_traceparent(
            f"{PUBLISH_SPAN}.trace_id", f"{PUBLISH_SPAN}.span_id"
        )
        return traced.withColumn(
            "headers",
            append_header(remove_header("headers", TRACEPARENT), TRACEPARENT, context),
        )

    def consumer_spans(
        self, consumed: DataFrame, *extra_columns: ColumnOrName
    ) -> DataFrame:
        """Return the CONSUMER span and ``extra_columns`` for each message processed by ``on_consume``."""
        consumer_attributes = {
            spans.PARTITION: "partition_no",
            spans.OFFSET: "log_offset",
            spans.CONSUMER_GROUP: f"{CONSUME_SPAN}.group_name",
        }
        return consumed.select(
            *extra_columns,
            *self._span_columns(
                CONSUME_SPAN, "CONSUMER", "{} process", consumer_attributes
            ),
        )

    def producer_spans(
        self, published: DataFrame, *extra_columns: ColumnOrName
    ) -> DataFrame:
        """Return the PRODUCER span and ``extra_columns`` for each message processed by ``on_publish``."""
        return published.select(
            *extra_columns,
            *self._span_columns(PUBLISH_SPAN, "PRODUCER", "{} publish", {}),
        )

    def _start_span(self, parent: Column, role: str, clock: ColumnOrName) -> Column:
        id_parts = [F.lit(self.service_name), F.lit(role), "topic", "message_id"]
        fields = alias_columns(
            trace_id=F.coalesce(
                parent["trace_id"], stable_id(F.lit("trace"), *id_parts)
            ),
            span_id=stable_id(F.lit("span"), *id_parts, digits=SPAN_ID_DIGITS),
            parent_span_id=parent["span_id"],
            start_us=F.unix_micros(clock),
        )
        return F.struct(*fields)

    def _span_columns(
        self,
        span_column: str,
        kind: str,
        name_template: str,
        extra_attributes: Mapping[str, ColumnOrName],
    ) -> list[ColumnOrName]:
        attributes = {
            spans.DESTINATION: "topic",
            spans.RECORD_ID: "record_id",
            spans.MESSAGE_KEY: as_text("msg_key"),
            spans.BODY_SIZE: F.octet_length("msg_value"),
            **extra_attributes,
        }
        literal_fields = {
            "service_name": self.service_name,
            "service_version": self.service_version,
            "instance_name": self.instance_name,
            "kind": kind,
            "status_code": "UNSET",
            "status_message": None,
        }
        return [
            *(
                f"{span_column}.{field}"
                for field in ("trace_id", "span_id", "parent_span_id", "start_us")
            ),
            *(
                F.lit(value).cast("string").alias(field)
                for field, value in literal_fields.items()
            ),
            render_template(name_template, "topic").alias("span_name"),
            F.lit(0).cast("bigint").alias("duration_us"),
            non_null_entries(attributes).alias("attributes"),
        ]
