"""Explicit schemas and shared constants. Schemas are never inferred from the data."""

PRESSURE_TOPIC = "pressure-topic"
TEMPERATURE_TOPIC = "temperature-topic"
INPUT_TOPIC = "input-topic"
OUTPUT_TOPIC = "output-topic"

SENSOR_TOPICS = (PRESSURE_TOPIC, TEMPERATURE_TOPIC)
SOURCE_TOPICS = (*SENSOR_TOPICS, INPUT_TOPIC)

# The index of each entry is its OTLP enum value.
SPAN_KINDS = ("UNSPECIFIED", "INTERNAL", "SERVER", "CLIENT", "PRODUCER", "CONSUMER")
STATUS_CODES = ("UNSET", "OK", "ERROR")

HEADERS_TYPE = "array<struct<key:string,value:binary>>"
ATTRIBUTES_TYPE = "array<struct<key:string,value:string>>"

MESSAGE_SCHEMA = f"""
    record_id bigint, topic string, partition_no bigint, log_offset bigint, ts timestamp,
    msg_key binary, msg_value binary, headers {HEADERS_TYPE}
"""

SPAN_SCHEMA = f"""
    receipt_id bigint, trace_id string, span_id string, parent_span_id string,
    service_name string, service_version string, instance_name string, span_name string, kind string,
    start_us bigint, duration_us bigint, status_code string, status_message string,
    arrival_ts timestamp, attributes {ATTRIBUTES_TYPE}
"""
SPAN_KEY = ("trace_id", "span_id")
DELIVERY_KEY = (*SPAN_KEY, "receipt_id")

SPAN_REQUEST_SCHEMA = (
    "request_id bigint, received_ts timestamp, protocol string, payload string"
)

SENSOR_TICK_SCHEMA = (
    "tick_id bigint, sensor_name string, ts timestamp, pressure int, temperature int"
)

SUBSCRIPTION_SCHEMA = "group_name string, topic string, start_policy string, joined_ts timestamp, traced boolean"

OFFSET_COMMIT_SCHEMA = """
    group_name string, topic string, partition_no bigint, next_offset bigint, commit_ts timestamp
"""

TRACE_LOOKUP_SCHEMA = "lookup_id bigint, asked_ts timestamp, trace_text string"

SAVED_SEARCH_SCHEMA = """
    search_id bigint, service_name string, span_name string, attr_key string, attr_value string,
    min_duration_us bigint, from_ts timestamp, to_ts timestamp, max_results int
"""

TRACE_LABEL_SCHEMA = "trace_id string, labelled_ts timestamp, fault string"

TABLE_SCHEMAS = {
    "sensor_ticks": SENSOR_TICK_SCHEMA,
    "pressure_topic": MESSAGE_SCHEMA,
    "temperature_topic": MESSAGE_SCHEMA,
    "input_topic": MESSAGE_SCHEMA,
    "topic_subscriptions": SUBSCRIPTION_SCHEMA,
    "offset_commits": OFFSET_COMMIT_SCHEMA,
    "span_requests": SPAN_REQUEST_SCHEMA,
    "spans": SPAN_SCHEMA,
    "trace_lookups": TRACE_LOOKUP_SCHEMA,
    "saved_searches": SAVED_SEARCH_SCHEMA,
    "trace_labels": TRACE_LABEL_SCHEMA,
}
