"""Serialization of spans to OTLP JSON documents of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import ColumnOrName, alias_columns
from spanloom.functions.entries import non_null_entries
from spanloom.functions.spans import end_us
from spanloom.functions.text import render_template
from spanloom.functions.times import floor_div
from spanloom.operators.otlp_decode import RESOURCE_KEYS, service_columns

RAW_JSON_COLUMNS = ("resource_json", "scope_json", "span_json")

_DOCUMENT_TEMPLATE = '{"resourceSpans":[{}]}'
_RESOURCE_SPANS_TEMPLATE = '{"resource":{},"scopeSpans":[{"scope":{},"spans":[{}]}]}'
_SPANLOOM_SCOPE_JSON = '{"name":"spanloom"}'

_TEXT_ATTRIBUTES_TYPE = "array<struct<key: string, value: struct<stringValue: string>>>"
_EXPORT_DOCUMENT_SCHEMA = f"""
    resourceSpans array<struct<
        resource: struct<attributes: {_TEXT_ATTRIBUTES_TYPE}>,
        scopeSpans: array<struct<spans: array<struct<
            traceId: string, spanId: string, parentSpanId: string, name: string, kind: int,
            startTimeUnixNano: string, endTimeUnixNano: string,
            attributes: {_TEXT_ATTRIBUTES_TYPE}, status: struct<code: int, message: string>
        >>>>
    >>
"""


def pack_spans(spans: DataFrame, max_spans: int) -> DataFrame:
    """Batch spans into single-line documents (column ``payload``) of at most ``max_spans`` spans from one service."""
    status = alias_columns(
        code=_encode_enum("status_code", schemas.STATUS_CODES),
        message=F.col("status_message"),
    )
    fields = alias_columns(
        traceId=F.col("trace_id"),
        spanId=F.col("span_id"),
        parentSpanId=F.col("parent_span_id"),
        name=F.col("span_name"),
        kind=_encode_enum("kind", schemas.SPAN_KINDS),
        startTimeUnixNano=(F.col("start_us") * 1000).cast("string"),
        endTimeUnixNano=(end_us() * 1000).cast("string"),
        attributes=_encode_attributes(F.col("attributes")),
        status=F.struct(*status),
    )
    resource_attributes = non_null_entries(
        {key: name for name, key in RESOURCE_KEYS.items()}
    )
    resource = as_json(
        F.struct(_encode_attributes(resource_attributes).alias("attributes"))
    )
    group_keys = list(RESOURCE_KEYS)
    span = as_json(F.struct(*fields))
    return _pack_documents(
        spans,
        group_keys,
        resource,
        F.lit(_SPANLOOM_SCOPE_JSON),
        span,
        max_spans,
        separate_by=["service_name"],
    )


def pack_raw_spans(spans: DataFrame, max_spans: int) -> DataFrame:
    """Batch ``RAW_JSON_COLUMNS`` into single-line documents (column ``payload``) of at most ``max_spans`` spans."""
    return _pack_documents(
        spans, RAW_JSON_COLUMNS[:2], *map(F.col, RAW_JSON_COLUMNS), max_spans
    )


def unpack_spans(documents: DataFrame) -> DataFrame:
    """Invert ``pack_spans`` to verify an export, keeping wire-format units. Spans are not validated or filtered."""
    passthrough_columns = [name for name in documents.columns if name != "payload"]
    resource_spans = documents.select(
        *passthrough_columns,
        F.inline(F.from_json("payload", _EXPORT_DOCUMENT_SCHEMA)["resourceSpans"]),
    )
    spans = resource_spans.withColumns(service_columns()).select(
        "*", F.inline(F.flatten("scopeSpans.spans"))
    )
    fields = alias_columns(
        trace_id=F.col("traceId"),
        span_id=F.col("spanId"),
        parent_span_id=F.col("parentSpanId"),
        span_name=F.col("name"),
        kind_code=F.col("kind"),
        status=F.col("status.code"),
        status_message=F.col("status.message"),
        start_ns=F.col("startTimeUnixNano").cast("bigint"),
        end_ns=F.col("endTimeUnixNano").cast("bigint"),
        attributes=F.arrays_zip("attributes.key", "attributes.value.stringValue").cast(
            schemas.ATTRIBUTES_TYPE
        ),
    )
    return spans.select(*passthrough_columns, *RESOURCE_KEYS, *fields)


def as_json(value: ColumnOrName) -> Column:
    """Serialize a struct to JSON, omitting null fields as OTLP does."""
    return F.to_json(value, {"ignoreNullFields": "true"})


def _pack_documents(
    df: DataFrame,
    group_keys: Sequence[str],
    resource: Column,
    scope: Column,
    span: Column,
    max_spans: int,
    separate_by: Sequence[str] = (),
) -> DataFrame:
    """Build documents that nest each row's ``span`` under the ``resource`` and ``scope`` derived from ``group_keys``.

    Each input partition is batched independently, so the input's parallelism is preserved even when the data is
    skewed towards one service. The JSON is built only after the shuffle and sort.
    """
    if max_spans < 1:
        raise ValueError("a document must have room for at least one span")
    partition_keys = [*separate_by, "_lane"]
    group_keys = [name for name in group_keys if name not in separate_by]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*group_keys)
    )
    with_partition_id = df.withColumn("_lane", F.spark_partition_id())
    batched = with_partition_id.withColumn(
        "_document", floor_div(row_number - 1, max_spans)
    ).withColumn("_span", span)
    resource_spans = batched.groupBy(*partition_keys, "_document", *group_keys).agg(
        _collect_comma_separated("_span").alias("spans")
    )
    payload = render_template(
        _DOCUMENT_TEMPLATE,
        _collect_comma_separated(
            render_template(_RESOURCE_SPANS_TEMPLATE, resource, scope, "spans")
        ),
    )
    return (
        resource_spans.groupBy(*partition_keys, "_document")
        .agg(payload.alias("payload"))
        .select("payload")
    )


def _encode_attributes(entries: Column) -> Column:
    return F.arrays_zip(entries["key"], F.arrays_zip(entries["value"])).cast(
        _TEXT_ATTRIBUTES_TYPE
    )


def _encode_enum(column_name: str, enum_names: Sequence[str]) -> Column:
    return F.greatest(
        F.array_position(F.lit(list(enum_names)), F.col(column_name)) - 1, F.lit(0)
    )


def _collect_comma_separated(column: ColumnOrName) -> Column:
    return F.concat_ws(",", F.collect_list(column))
