"""Streaming deduplication with no limit on the time between duplicates.

Every key is retained in the on-disk state store. The state holds no row content, and no row is dropped as late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom import schemas
from spanloom.functions.columns import ColumnOrName
from spanloom.operators.deliveries import deduplicate_spans
from spanloom.sources.table import Table
from spanloom.streaming.runner import BatchHandler, Run

DEDUP_SALT_BUCKETS = 256


def start_deduplicated_span_stream(
    deliveries: DataFrame,
    columns: Sequence[ColumnOrName],
    run_config: Run,
    handler: BatchHandler,
    target_table: Table,
) -> StreamingQuery:
    """Start a stream that passes each span's ids and ``columns`` once to ``handler``, which writes to ``target_table``.

    Keeps the delivery with the lowest ``receipt_id`` in the first batch that contains the span. The state is a running
    delivery count per span, and a span is new if that count equals its count in the current batch.
    """
    running_counts = deliveries.groupBy(*reversed(schemas.SPAN_KEY)).agg(
        F.count("*").alias("so_far")
    )
    span_contents = deliveries.select(
        *schemas.DELIVERY_KEY, F.struct(*columns).alias("span")
    )

    def handle_new_spans(batch: DataFrame, write_id: str) -> None:
        spans = deduplicate_spans(
            batch, "span", is_new=F.count("receipt_id") == F.max("so_far")
        )
        handler(spans.filter("is_new").select(*schemas.SPAN_KEY, "span.*"), write_id)

    return run_config.start_updates(
        span_contents.unionByName(running_counts, allowMissingColumns=True),
        handle_new_spans,
        target_table,
    )


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Keep one arbitrary row per key.

    To limit skew, a salted first stage reduces each key to at most ``DEDUP_SALT_BUCKETS`` rows before they are
    shuffled to a single task.
    """
    salted = stream.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(DEDUP_SALT_BUCKETS))
    )
    return (
        salted.dropDuplicates([*keys, "_salt"]).dropDuplicates(list(keys)).drop("_salt")
    )
