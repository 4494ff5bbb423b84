"""Test spans with payloads much larger than their ids, so that shuffling the payload is detectable."""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spanloom.functions.times import MINUTE
from spanloom.sources.dataset import read_table
from tests.samples import (
    START_US,
    timestamp_at,
    assign_receipt_ids,
    span,
    write_dataset,
)

SPAN_COUNT = 500
CONTENT_BYTES = SPAN_COUNT * 4_000


def make_large_deliveries(spark: SparkSession, output_dir: Path) -> DataFrame:
    """Build two-span traces with pseudorandom payloads, including a late producer, a late arrival and a duplicate."""
    payloads = (
        hashlib.shake_128(str(n).encode()).hexdigest(CONTENT_BYTES // SPAN_COUNT // 2)
        for n in range(SPAN_COUNT)
    )
    spans = [
        span(n // 2 + 1, n % 2 + 1, n % 2 or None, status_message=text)
        for n, text in enumerate(payloads)
    ]
    spans[1] |= {"kind": "PRODUCER", "start_us": START_US + MINUTE}
    spans[3] |= {"arrival_ts": timestamp_at(MINUTE)}
    return read_table(
        spark,
        write_dataset(output_dir, {"spans": assign_receipt_ids([*spans, spans[5]])}),
        "spans",
    )
