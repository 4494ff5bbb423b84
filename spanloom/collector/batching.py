"""Streaming collector that combines many small export requests into a few large batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spanloom.collector.ingest import Quarantine
from spanloom.operators.otlp_decode import flatten_requests
from spanloom.operators.otlp_encode import RAW_JSON_COLUMNS, pack_raw_spans
from spanloom.plans.layout import repartition_for_parallelism
from spanloom.sources.otlp_files import OtlpFiles
from spanloom.streaming.runner import Run

FORWARD_BATCH_SPANS = 8192


def start_collector(
    requests: DataFrame,
    output: OtlpFiles,
    quarantine: Quarantine,
    run_config: Run,
    max_spans: int = FORWARD_BATCH_SPANS,
) -> StreamingQuery:
    """Forward every valid span, with its resource and scope, in documents of at most ``max_spans`` spans.

    A span waits at most one trigger interval to be batched.
    """

    def forward_batch(batch: DataFrame, write_id: str) -> None:
        flattened = flatten_requests(repartition_for_parallelism(batch), in_full=False)
        with quarantine.screening(flattened, RAW_JSON_COLUMNS, write_id) as valid_spans:
            output.append(pack_raw_spans(valid_spans, max_spans), write_id)

    return run_config.start(requests, forward_batch, cache=False)
