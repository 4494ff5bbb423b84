"""Spark schemas for the JSON encoding of an OTLP trace export request.

A string field accepts any JSON value and captures objects and arrays as raw JSON. Scalars are therefore read as
strings and validated afterwards, and the nested parts of a request stay as JSON until each is decoded separately.
"""

VALUE_KINDS = (
    "stringValue",
    "intValue",
    "doubleValue",
    "boolValue",
    "bytesValue",
    "arrayValue",
    "kvlistValue",
)

_VALUE_FIELDS = ", ".join(f"{kind}: string" for kind in VALUE_KINDS)
_ATTRIBUTES_FIELD = (
    f"attributes: array<struct<key: string, value: struct<{_VALUE_FIELDS}>>>"
)
_REQUIRED_FIELDS = "traceId: string, spanId: string, startTimeUnixNano: string, endTimeUnixNano: string"

REQUEST_SCHEMA = """
    resourceSpans: array<struct<resource: string, scopeSpans: array<struct<scope: string, spans: array<string>>>>>
"""
# The same three nested arrays, typed so that parsing succeeds only if every span is an object.
REQUEST_OUTLINE_SCHEMA = "resourceSpans: array<struct<scopeSpans: array<struct<spans: array<struct<spanId: string>>>>>>"

RESOURCE_SCHEMA = f"struct<{_ATTRIBUTES_FIELD}>"
REQUIRED_SPAN_SCHEMA = f"struct<{_REQUIRED_FIELDS}>"
SPAN_SCHEMA = f"""struct<
    {_REQUIRED_FIELDS}, parentSpanId: string, name: string, kind: string, {_ATTRIBUTES_FIELD},
    status: struct<code: string, message: string>
>"""
