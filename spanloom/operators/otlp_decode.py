"""Parsing and validation of OTLP JSON export requests.

A payload is malformed if it is not a single complete JSON object, or if ``resourceSpans``, ``scopeSpans`` or
``spans`` is not an array of objects. Each span is then decoded from its own JSON string, so any other bad data
affects only the field or span that contains it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from spanloom import schemas
from spanloom.functions.columns import (
    ColumnOrName,
    with_column_computed_once,
    alias_columns,
)
from spanloom.functions.context import SPAN_ID_DIGITS, TRACE_ID_DIGITS, is_hex_id
from spanloom.functions.entries import last_entry
from spanloom.functions.text import is_full_match
from spanloom.functions.times import floor_div
from spanloom.operators import otlp_schema

VALID = "valid"
INVALID = "invalid_span"
MALFORMED = "malformed"

RESOURCE_KEYS = {
    "service_name": "service.name",
    "service_version": "service.version",
    "instance_name": "service.instance.id",
}

_STRICT_JSON = {
    "columnNameOfCorruptRecord": "unfit",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_NUMBER_PATTERN = r"NaN|-?(?:Infinity|[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``resources``: the payload's nested arrays with resources, scopes and spans as JSON, or null if malformed."""
    # The parser stops after one JSON value and ignores trailing text. To detect that, wrap the payload in an array
    # followed by a sentinel. It is complete only if the second element holds its hash, which it cannot contain itself.
    sentinel = F.xxhash64("payload").cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), "payload", F.lit(',{"marker":'), sentinel, F.lit("}]}")
    )
    wrapper_schema = f"items array<struct<{otlp_schema.REQUEST_SCHEMA}, marker: string>>, unfit string"
    parsed = requests.withColumn(
        "_parsed", F.from_json(wrapped, wrapper_schema, _STRICT_JSON)
    )

    body = F.get("_parsed.items", 0)
    trailer = F.get("_parsed.items", 1)
    is_complete = (
        F.col("_parsed.unfit").isNull()
        & body.isNotNull()
        & (trailer["marker"] == sentinel)
    )
    # Once parsed, a JSON string starting with a brace looks like an object. Reparse the few payloads that have one.
    is_ambiguous = F.col("payload").contains('"{') | F.col("payload").contains(
        r'"\u007'
    )
    outline = F.from_json(
        wrapped,
        f"items array<struct<{otlp_schema.REQUEST_OUTLINE_SCHEMA}>>, unfit string",
        _STRICT_JSON,
    )
    has_valid_structure = _all_objects(body["resourceSpans"], "scopeSpans", "spans") & (
        ~is_ambiguous | outline["unfit"].isNull()
    )
    resources = F.when(
        is_complete,
        F.when(has_valid_structure, F.coalesce(body["resourceSpans"], F.array())),
    )
    return parsed.withColumn("resources", resources).drop("_parsed")


def flatten_requests(requests: DataFrame, in_full: bool = True) -> DataFrame:
    """Flatten requests to one row per span and one per malformed request, distinguished by ``outcome``.

    A span row has its ``position`` in the request, the single-line strings ``resource_json``, ``scope_json`` and
    ``span_json``, the struct ``span`` and the ``service_columns``. If ``in_full`` is false, only the span's ids and
    timestamps are decoded. ``payload`` is kept only for malformed requests.
    """
    parsed = parse_requests(requests).withColumn(
        "payload", F.when(F.col("resources").isNull(), F.col("payload"))
    )
    # A malformed request explodes into one null element. Detecting it from that, rather than from the parsed column,
    # prevents predicate pushdown of a later outcome filter, which would parse the payload twice.
    resource_spans = _explode_with_position(
        parsed, F.coalesce("resources", F.array(F.lit(None))), "resource_no", "_section"
    )
    is_malformed = F.col("resource_no").isNotNull() & F.col("_section").isNull()
    resource_spans = resource_spans.withColumns(
        {
            "_malformed": is_malformed,
            "resource_json": _json_object_or_empty("_section.resource"),
        }
    )
    if in_full:
        with_resource = _decode(
            resource_spans, "resource_json", otlp_schema.RESOURCE_SCHEMA, "resource"
        )
        resource_spans = with_resource.withColumns(service_columns()).drop("resource")
    scope_spans = _explode_with_position(
        resource_spans, "_section.scopeSpans", "scope_no", "_group"
    )
    raw_spans = _explode_with_position(
        scope_spans.withColumn("scope_json", _json_object_or_empty("_group.scope")),
        "_group.spans",
        "span_no",
        "span_json",
    )
    raw_spans = raw_spans.filter(F.col("_malformed") | F.col("span_no").isNotNull())
    spans = _decode(
        raw_spans,
        "span_json",
        otlp_schema.SPAN_SCHEMA if in_full else otlp_schema.REQUIRED_SPAN_SCHEMA,
        "span",
    )

    outcome = (
        F.when(F.col("_malformed"), MALFORMED)
        .when(is_valid_span(F.col("span")), VALID)
        .otherwise(INVALID)
    )
    position_columns = ["resource_no", "scope_no", "span_no"]
    classified = spans.withColumns(
        {"outcome": outcome, "position": F.struct(*position_columns)}
    )
    return classified.drop(
        "resources", "_section", "_malformed", "_group", *position_columns
    )


def is_valid_span(span: Column) -> Column:
    """Return whether a span has well-formed ids and non-negative 64-bit start and end timestamps; never null."""
    has_valid_ids = is_hex_id(span["traceId"], TRACE_ID_DIGITS) & is_hex_id(
        span["spanId"], SPAN_ID_DIGITS
    )
    has_valid_times = (
        _parse_non_negative_int(span["startTimeUnixNano"]).isNotNull()
        & _parse_non_negative_int(span["endTimeUnixNano"]).isNotNull()
    )
    return (has_valid_ids & has_valid_times).eqNullSafe(True)


def span_columns() -> dict[str, Column]:
    """Return the span table columns derived from a flattened row's span, plus ``start_ns`` and ``end_ns``."""
    span = F.col("span")
    start_ns = _parse_non_negative_int(span["startTimeUnixNano"])
    end_ns = _parse_non_negative_int(span["endTimeUnixNano"])
    return {
        "trace_id": F.lower(span["traceId"]),
        "span_id": F.lower(span["spanId"]),
        "parent_span_id": F.lower(F.nullif(span["parentSpanId"], F.lit(""))),
        "span_name": F.coalesce(span["name"], F.lit("")),
        "kind": _decode_enum(span["kind"], schemas.SPAN_KINDS),
        "start_us": floor_div(start_ns, 1000),
        "duration_us": floor_div(end_ns, 1000) - floor_div(start_ns, 1000),
        "status_code": _decode_enum(span["status"]["code"], schemas.STATUS_CODES),
        "status_message": span["status"]["message"],
        "arrival_ts": F.col("received_ts"),
        "attributes": F.transform(span["attributes"], _as_text_attribute),
        "start_ns": start_ns,
        "end_ns": end_ns,
    }


def service_columns() -> dict[str, Column]:
    """Return the service name, version and instance columns, extracted from ``resource.attributes``."""
    return {
        name: last_entry("resource.attributes", key)["value"]["stringValue"]
        for name, key in RESOURCE_KEYS.items()
    }


def extract_valid_spans(requests: DataFrame) -> DataFrame:
    """Flatten requests, keep the valid spans and add their ``span_columns``."""
    return (
        flatten_requests(requests)
        .filter(F.col("outcome") == VALID)
        .withColumns(span_columns())
    )


def extract_typed_attributes(spans: DataFrame) -> DataFrame:
    """Explode ``extract_valid_spans`` output to one row per attribute, with the value in the column for its type."""
    entries = spans.select(
        "request_id",
        *schemas.SPAN_KEY,
        F.posexplode("span.attributes").alias("index", "entry"),
    )
    value = F.col("entry.value")
    typed_values = {
        "string": value["stringValue"],
        "int": F.when(
            is_full_match(value["intValue"], "-?[0-9]+"),
            value["intValue"].try_cast("bigint"),
        ),
        "double": F.when(
            is_full_match(value["doubleValue"], _NUMBER_PATTERN),
            value["doubleValue"].try_cast("double"),
        ),
        "bool": F.when(
            value["boolValue"].isin("true", "false"), value["boolValue"] == "true"
        ),
    }
    matched_types = [
        F.when(expr.isNotNull(), name) for name, expr in typed_values.items()
    ]
    return entries.withColumn(
        "value_type", F.coalesce(*matched_types, F.lit("other"))
    ).select(
        "request_id",
        *schemas.SPAN_KEY,
        *alias_columns(entry_no=F.col("index") + 1, attr_key=F.col("entry.key")),
        "value_type",
        *(
            F.when(F.col("value_type") == name, expr).alias(f"{name}_value")
            for name, expr in typed_values.items()
        ),
    )


def _decode(df: DataFrame, text: str, schema: str, output_column: str) -> DataFrame:
    """Parse the JSON column ``text`` into a struct. Array or object fields holding the wrong type become null.

    Nearly all records match the schema and are parsed in a single pass; the rest fall back to level-by-level parsing.
    """
    struct_type = DataType.fromDDL(schema)
    parsed = F.from_json(
        text, StructType([*struct_type]).add("unfit", "string"), _STRICT_JSON
    )
    fast_path = F.when(
        F.col("_parsed.unfit").isNull(), F.col("_parsed").dropFields("unfit")
    )
    decoded = fast_path.otherwise(_parse_json_by_level(F.col(text), struct_type))
    return with_column_computed_once(
        with_column_computed_once(df, "_parsed", parsed), output_column, decoded
    ).drop("_parsed")


def _parse_json_by_level(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        items = F.from_json(F.when(text.startswith("["), text), "array<string>")
        return F.transform(
            items, lambda item: _parse_json_by_level(item, data_type.elementType)
        )
    if not isinstance(data_type, StructType):
        return text

    def decode_fields(fields: Column) -> Column:
        return F.struct(
            *(
                _parse_json_by_level(fields[field.name], field.dataType).alias(
                    field.name
                )
                for field in data_type
            )
        )

    raw_fields = F.from_json(
        F.when(text.startswith("{"), text),
        ", ".join(f"{name} string" for name in data_type.names),
    )
    return F.transform(F.array(raw_fields), decode_fields)[0]


def _all_objects(items: Column, *nested_fields: str) -> Column:
    """Return whether the array and those nested under ``nested_fields`` hold only objects. A null array is valid."""

    def is_valid_item(item: Column) -> Column:
        return item.isNotNull() & (
            _all_objects(item[nested_fields[0]], *nested_fields[1:])
            if nested_fields
            else item.startswith("{")
        )

    return F.coalesce(F.forall(items, is_valid_item), F.lit(True))


def _json_object_or_empty(text: str) -> Column:
    return F.when(F.col(text).startswith("{"), F.col(text)).otherwise("{}")


def _explode_with_position(
    df: DataFrame, items: ColumnOrName, position_alias: str, item_alias: str
) -> DataFrame:
    return df.select("*", F.posexplode_outer(items).alias(position_alias, item_alias))


def _parse_non_negative_int(text: Column) -> Column:
    return F.when(is_full_match(text, "[0-9]+"), text.try_cast("bigint"))


def _decode_enum(code: Column, enum_names: Sequence[str]) -> Column:
    return F.coalesce(
        F.get(F.lit(list(enum_names)), _parse_non_negative_int(code).try_cast("int")),
        F.lit(enum_names[0]),
    )


def _as_text_attribute(entry: Column) -> Column:
    text = F.coalesce(*(entry["value"][kind] for kind in otlp_schema.VALUE_KINDS))
    return F.struct(*alias_columns(key=entry["key"], value=text))
