"""The command line: one subcommand per job, and ``query`` for the ready-made reports."""

from __future__ import annotations

import argparse
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanloom import schemas
from spanloom.analytics.live import ErrorAlerts, SpanMetrics, UnconsumedPublishes
from spanloom.analytics.repair import LEAK_GAP, split_leaked_contexts
from spanloom.catalog import all_queries
from spanloom.collector.batching import FORWARD_BATCH_SPANS, start_collector
from spanloom.collector.ingest import Quarantine
from spanloom.collector.transform import SpanRules, transform_spans
from spanloom.messaging.archiving import MessageArchive
from spanloom.messaging.forwarder import Forwarder, Tracing
from spanloom.messaging.relay import publish_untraced, start_relay, start_topic_log
from spanloom.operators.tracing import Tracer
from spanloom.sensors.backfill import MergedOutput
from spanloom.sensors.feed import SensorFeed
from spanloom.sensors.flow import SensorPipeline
from spanloom.sensors.merge import start_merge, start_record_merge
from spanloom.session import get_session
from spanloom.sources.consumer import ARCHIVE, KAFKA, START_POLICIES, Consumer
from spanloom.sources.dataset import Pace, stream_files
from spanloom.sources.kafka import KafkaTopics
from spanloom.sources.otlp_files import OtlpFiles
from spanloom.sources.text_log import TextLog
from spanloom.sources.topics import FileTopics, TopicSource, with_log_position_id
from spanloom.store.assembly import IDLE_PERIOD, TraceFragments
from spanloom.store.blocks import BLOCK_BYTES, BLOCK_PERIOD, SpanBlocks, Upkeep
from spanloom.store.search import asked_traces
from spanloom.store.trace_index import TraceIndex
from spanloom.store.trace_store import TraceStore
from spanloom.streaming.runner import Run

SPAN_MONITORS = {
    "index": TraceIndex,
    "metrics": SpanMetrics,
    "unconsumed": UnconsumedPublishes,
    "alerts": ErrorAlerts,
}

_OTLP = "otlp:"
_PROPERTY_ARG_KWARGS = {
    "metavar": "NAME=VALUE",
    "action": "append",
    "default": [],
    "type": lambda text: text.split("=", 1),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one subcommand, in the active session if there is one."""
    options = _build_parser().parse_args(arguments)
    options.command(
        SparkSession.getActiveSession()
        or get_session(f"spanloom {options.command.__name__}"),
        options,
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a dataset, and show or store its result."""
    result = all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def feed(spark: SparkSession, options: Namespace) -> None:
    """Publish sensor ticks as one message per metric."""
    log = TextLog(spark, options.log) if options.log else None
    ticks = stream_files(
        spark,
        options.ticks,
        schemas.SENSOR_TICK_SCHEMA,
        Pace.cacheable(spark, options.batch_limit),
    )
    SensorFeed(_build_sink(spark, options), _tracing(spark, options), log).start(
        ticks, _run(options)
    ).awaitTermination()


def merge(spark: SparkSession, options: Namespace) -> None:
    """Tag the pressure and temperature topics and merge them into one."""
    job = (
        _build_forwarder(spark, options),
        _run(options),
        options.topics,
        options.output_topic,
    )
    stream = (
        start_record_merge(*job, options.send_key)
        if options.records or options.send_key
        else start_merge(*job)
    )
    stream.awaitTermination()


def relay(spark: SparkSession, options: Namespace) -> None:
    """Log keyed messages and pass them on in upper case."""
    forwarder = _build_forwarder(spark, options)
    log = TextLog(spark, options.log)
    start_relay(
        forwarder, log, _run(options), options.topic, options.output_topic
    ).awaitTermination()


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish a table of messages, untraced, each to the topic that its row names."""
    messages = with_log_position_id(
        spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(options.messages)
    )
    publish_untraced(messages, _build_sink(spark, options), options.write_id)


def consume(spark: SparkSession, options: Namespace) -> None:
    """Follow a topic, untraced, and log every message."""
    log = TextLog(spark, options.log)
    start_topic_log(
        _source(spark, options), options.topic, options.group, log, _run(options)
    ).awaitTermination()


def archive(spark: SparkSession, options: Namespace) -> None:
    """Archive topics byte for byte as a consumer group."""
    copy = MessageArchive(spark, options.archive, _build_consumer(options))
    copy.follow(options.source, options.topics, _run(options)).awaitTermination()


def collect(spark: SparkSession, options: Namespace) -> None:
    """Check span export requests and forward their spans in large documents."""
    output = OtlpFiles(spark, options.output)
    quarantine = Quarantine(spark, options.quarantine)
    start_collector(
        _requests(spark, options), output, quarantine, _run(options), options.max_spans
    ).awaitTermination()


def store(spark: SparkSession, options: Namespace) -> None:
    """Turn span export requests into a trace store."""
    traces = TraceStore(
        spark, options.store, options.idle, options.block_period, options.block_bytes
    )
    traces.follow(_requests(spark, options), _run(options)).awaitTermination()
    traces.flush()


def explore(spark: SparkSession, options: Namespace) -> None:
    """Show the traces of a store that have the given ids, or else the newest that pass a filter."""
    lookups = spark.createDataFrame(
        [(text,) for text in options.trace], "trace_text string"
    )
    bounds = (options.min_duration_us, options.since, options.until, options.limit)
    search = (0, options.service, options.operation, None, None, *bounds)
    searches = spark.createDataFrame(
        [] if options.trace else [search], schemas.SAVED_SEARCH_SCHEMA
    )
    spans = TraceStore(spark, options.store).explore(asked_traces(lookups), searches)
    if options.output:
        spans.write.parquet(options.output)
    else:
        shown = [
            "parent_span_id",
            "service_name",
            "span_name",
            "offset_us",
            "duration_us",
            "status_code",
        ]
        spans.orderBy("trace_id", "offset_us").select(*schemas.SPAN_KEY, *shown).show(
            options.rows, truncate=False
        )


def keep(spark: SparkSession, options: Namespace) -> None:
    """Store a stream of span rows in blocks, or as trace fragments."""
    if options.what == "blocks":
        upkeep = (
            Upkeep(retention=options.retention, grace=options.grace)
            if options.tidy or options.retention
            else None
        )
        SpanBlocks(spark, options.table).follow(
            _read_span_stream(spark, options), _run(options), upkeep
        ).awaitTermination()
    elif options.tidy or options.retention:
        raise ValueError("only blocks can be compacted and expired")
    else:
        fragments = TraceFragments(spark, options.table)
        fragments.follow(
            _read_span_stream(spark, options), _run(options)
        ).awaitTermination()
        fragments.flush()


def monitor(spark: SparkSession, options: Namespace) -> None:
    """Keep a trace index, metrics or alerts up to date from a stream of span rows."""
    table = SPAN_MONITORS[options.what](spark, options.table)
    table.follow(_read_span_stream(spark, options), _run(options)).awaitTermination()


def transform(spark: SparkSession, options: Namespace) -> None:
    """Drop spans and reconnect their children, and delete or hash attributes."""
    rules = SpanRules(options.keep, options.delete_attribute, options.hash_attribute)
    transform_spans(_read_stored_spans(spark, options), rules).write.parquet(
        options.output
    )


def split(spark: SparkSession, options: Namespace) -> None:
    """Give each send that a leaked context put into an unrelated trace a trace of its own."""
    split_leaked_contexts(
        _read_stored_spans(spark, options), options.gap
    ).write.parquet(options.output)


def tidy(spark: SparkSession, options: Namespace) -> None:
    """Compact a span table, expire old traces if asked to, and list the files that can now be deleted."""
    blocks = SpanBlocks(spark, options.table, max_file_bytes=options.block_bytes)
    blocks.compact()
    blocks.expire(options.retention)
    for file in blocks.superseded_files().toLocalIterator():
        print(file.path)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Replace a range of days in the stored output of the sensor merge."""
    pressure, temperature = map(_source(spark, options).read, options.topics)
    MergedOutput(spark, options.table).backfill(
        pressure, temperature, options.first, options.last
    )


def flow(spark: SparkSession, options: Namespace) -> None:
    """Take sensor ticks through feed, merge, span export and ingestion, and show the traces."""
    stages = SensorPipeline(spark, options.folder)
    stages.run(spark.read.schema(schemas.SENSOR_TICK_SCHEMA).parquet(options.ticks))
    stages.traced_readings().show(truncate=False)


def _run(options: Namespace) -> Run:
    return Run(options.checkpoint, options.interval)


def _source(spark: SparkSession, options: Namespace) -> TopicSource:
    return _build_consumer(options).open(spark, options.source, options.checkpoint)


def _build_consumer(options: Namespace) -> Consumer:
    return Consumer(
        options.group, options.start, options.batch_limit, dict(options.properties)
    )


def _build_sink(spark: SparkSession, options: Namespace) -> FileTopics | KafkaTopics:
    if options.sink.startswith(KAFKA):
        return KafkaTopics(
            spark,
            options.sink.removeprefix(KAFKA),
            properties=dict(options.producer_properties),
        )
    return FileTopics(spark, options.sink)


def _tracing(spark: SparkSession, options: Namespace) -> Tracing | None:
    return (
        Tracing(Tracer(options.service), OtlpFiles(spark, options.spans))
        if options.spans
        else None
    )


def _build_forwarder(spark: SparkSession, options: Namespace) -> Forwarder:
    clock = F.col("ts") if options.clock == "message" else None
    return Forwarder(
        _source(spark, options),
        _build_sink(spark, options),
        options.group,
        _tracing(spark, options),
        clock,
    )


def _requests(spark: SparkSession, options: Namespace) -> DataFrame:
    pace = Pace.cacheable(spark, options.batch_limit)
    if options.requests.startswith(_OTLP):
        return OtlpFiles(spark, options.requests.removeprefix(_OTLP)).stream_requests(
            pace
        )
    return stream_files(spark, options.requests, schemas.SPAN_REQUEST_SCHEMA, pace)


def _read_span_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    blocks = SpanBlocks(spark, options.spans)
    if history := blocks.history():
        first_commits = int(
            _run(options).remember(spark, "first-commits", str(len(history)))
        )
        return blocks.stream(first_commits, Pace(files=options.batch_limit))
    return stream_files(
        spark, options.spans, schemas.SPAN_SCHEMA, Pace(files=options.batch_limit)
    )


def _read_stored_spans(spark: SparkSession, options: Namespace) -> DataFrame:
    blocks = SpanBlocks(spark, options.spans)
    plain = spark.read.schema(schemas.SPAN_SCHEMA)
    return (
        blocks.read().to(StructType.fromDDL(schemas.SPAN_SCHEMA))
        if blocks.history()
        else plain.parquet(options.spans)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="spanloom", description="Traced message streams on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        function: Callable, *shared: Callable[[ArgumentParser], None], **paths: str
    ) -> ArgumentParser:
        """A subcommand with some shared groups of options and its own required paths."""
        layout = argparse.ArgumentDefaultsHelpFormatter
        summary = function.__doc__
        own = commands.add_parser(
            function.__name__, help=summary, description=summary, formatter_class=layout
        )
        own.set_defaults(
            command=function, batch_limit=None, checkpoint=None, start="earliest"
        )
        for name, meaning in paths.items():
            own.add_argument(f"--{name}", required=True, help=meaning)
        for add_options in shared:
            add_options(own)
        return own

    consuming = (_source_options, _start_options, _stream_options)
    forwarding = (*consuming, _sink_options, _forwarding_options, _tracing_options)
    ticks = "Parquet file or folder of sensor ticks"
    log = "folder of the text log"
    retention = "seconds that a trace is kept after its last span"
    spans = "Parquet folder of span rows, or a table of blocks"
    requests = (
        f"Parquet folder of export requests, or {_OTLP}FOLDER of exported documents"
    )

    own = command(query, data="dataset folder")
    own.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    own.add_argument("--output", help="new Parquet folder for the result")

    own = command(feed, _sink_options, _tracing_options, _stream_options, ticks=ticks)
    own.add_argument("--log", help=log)

    own = command(merge, *forwarding, _sensor_options)
    own.add_argument(
        "--records", action="store_true", help="merge into key/value records"
    )
    own.add_argument(
        "--send-key", action="store_true", help="publish each record with its key"
    )

    own = command(relay, *forwarding, log=log)
    own.add_argument("--topic", default=schemas.INPUT_TOPIC, help="topic to read")

    own = command(publish, _sink_options, messages="Parquet file or folder of messages")
    own.add_argument(
        "--write-id",
        help="name of this write, so that repeating it adds nothing to file topics",
    )

    own = command(consume, *consuming, log=log)
    own.add_argument("--topic", default=schemas.INPUT_TOPIC, help="topic to read")
    own.set_defaults(group="consumer-group")

    own = command(archive, *consuming, archive="folder of the groups' archives")
    own.add_argument(
        "--topics", nargs="+", default=schemas.SOURCE_TOPICS, help="topics to archive"
    )

    own = command(
        collect,
        _stream_options,
        requests=requests,
        output="folder of documents",
        quarantine="folder",
    )
    own.add_argument(
        "--max-spans",
        type=int,
        default=FORWARD_BATCH_SPANS,
        help="most spans in a document",
    )

    own = command(
        store, _stream_options, requests=requests, store="folder of the trace store"
    )
    own.add_argument(
        "--idle",
        type=_seconds,
        default=IDLE_PERIOD,
        help="seconds until a trace counts as complete",
    )
    own.add_argument(
        "--block-period",
        type=_seconds,
        default=BLOCK_PERIOD,
        help="seconds that a block covers",
    )
    own.add_argument(
        "--block-bytes",
        type=int,
        default=BLOCK_BYTES,
        help="bytes at which a block's file is cut",
    )

    own = command(explore, store="folder of the trace store")
    own.add_argument(
        "--trace",
        nargs="+",
        default=[],
        help="trace ids; case and leading zeros do not matter",
    )
    own.add_argument("--service", help="service of one of the trace's spans")
    own.add_argument("--operation", help="name of that span")
    own.add_argument("--min-duration-us", type=int, help="least length of the trace")
    own.add_argument(
        "--since",
        type=_instant,
        help="earliest start, in ISO form; UTC unless it names a zone",
    )
    own.add_argument(
        "--until", type=_instant, help="time before which the trace starts"
    )
    own.add_argument(
        "--limit", type=int, default=20, help="most traces that the filter lists"
    )
    own.add_argument("--rows", type=int, default=200, help="most spans to print")
    own.add_argument(
        "--output", help="new Parquet folder for all the spans, instead of printing"
    )

    own = command(keep, _stream_options, spans=spans, table="folder of the table")
    own.add_argument("what", choices=["blocks", "fragments"])
    own.add_argument(
        "--tidy", action="store_true", help="compact finished hours once an hour"
    )
    own.add_argument("--retention", type=_seconds, help=f"{retention}; implies --tidy")
    own.add_argument(
        "--grace",
        type=_seconds,
        default=Upkeep.grace,
        help="seconds until replaced files are deleted",
    )

    own = command(monitor, _stream_options, spans=spans, table="folder of the table")
    own.add_argument("what", choices=list(SPAN_MONITORS))

    own = command(transform, spans=spans, output="new Parquet folder of span rows")
    own.add_argument(
        "--keep",
        default="true",
        help="SQL condition on a span's columns; other spans are dropped",
    )
    own.add_argument(
        "--delete-attribute",
        action="append",
        default=[],
        help="key whose entries are removed",
    )
    own.add_argument(
        "--hash-attribute",
        action="append",
        default=[],
        help="key whose values become their SHA-256",
    )

    own = command(split, spans=spans, output="new Parquet folder of span rows")
    own.add_argument(
        "--gap",
        type=_seconds,
        default=LEAK_GAP,
        help="most seconds from a parent's end to a send",
    )

    own = command(tidy, table="folder of the span table")
    own.add_argument(
        "--block-bytes",
        type=int,
        default=BLOCK_BYTES,
        help="bytes at which a block's file is cut",
    )
    own.add_argument("--retention", type=_seconds, help=retention)

    own = command(
        backfill, _source_options, _sensor_options, table="folder of the merged output"
    )
    own.add_argument(
        "first", type=date.fromisoformat, help="first UTC date, as YYYY-MM-DD"
    )
    own.add_argument("last", type=date.fromisoformat, help="last UTC date")

    command(
        flow, ticks=ticks, folder="folder for topics, documents, spans and checkpoints"
    )
    return parser


def _source_options(parser: ArgumentParser) -> None:
    places = f"folder of file topics, {KAFKA}HOST:PORT, or {ARCHIVE}DATASET"
    parser.add_argument("--from", dest="source", required=True, help=places)
    parser.add_argument(
        "--group",
        default=f"{parser.get_default('command').__name__}-group",
        help="consumer group",
    )
    parser.add_argument(
        "--property",
        dest="properties",
        help="of the Kafka consumer",
        **_PROPERTY_ARG_KWARGS,
    )


def _start_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start",
        choices=START_POLICIES,
        default="earliest",
        help="where a new group begins",
    )


def _sink_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--to",
        dest="sink",
        required=True,
        help=f"folder of file topics, or {KAFKA}HOST:PORT",
    )
    parser.add_argument(
        "--producer-property",
        dest="producer_properties",
        help="of the Kafka producer",
        **_PROPERTY_ARG_KWARGS,
    )


def _sensor_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topics",
        nargs=2,
        default=schemas.SENSOR_TOPICS,
        help="pressure and temperature topic",
    )


def _forwarding_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output-topic", default=schemas.OUTPUT_TOPIC, help="topic to write"
    )
    parser.add_argument(
        "--clock",
        choices=["processing", "message"],
        default="processing",
        help="time to stamp",
    )


def _tracing_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--spans",
        help="folder that spans are exported to; without it the job is untraced",
    )
    parser.add_argument(
        "--service",
        default=parser.prog.replace(" ", "-"),
        help="service name in the spans",
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder in which the job keeps its position"
    )
    parser.add_argument(
        "--interval",
        help="such as '10 seconds'; without it the job ends once it has caught up",
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most input files, or Kafka messages, in a micro-batch",
    )


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _instant(text: str) -> datetime:
    given = datetime.fromisoformat(text)
    return given if given.tzinfo else given.replace(tzinfo=timezone.utc)
