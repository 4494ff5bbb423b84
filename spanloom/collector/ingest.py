"""Parse export requests into span rows and quarantine invalid records.

Parsing is expensive, so valid and rejected rows are always produced in a single pass over the payloads.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom import schemas
from spanloom.collector.receipts import receive_next_batch
from spanloom.operators.otlp_decode import VALID
from spanloom.plans.scratch import cached
from spanloom.sources.table import Table
from spanloom.streaming.runner import Run

# ``content`` holds either the raw malformed payload or the invalid span as JSON.
REJECT_SCHEMA = "request_id bigint, received_ts timestamp, protocol string, outcome string, content string"
_REJECT_COLUMNS = ("request_id", "received_ts", "protocol", "outcome", "content")


class SpanIngest(Table):
    """Single-writer table of valid spans and quarantined records, partitioned by validation outcome."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"{REJECT_SCHEMA}, {schemas.SPAN_SCHEMA}",
            partition_by=["outcome"],
            compression="zstd",
        )

    def add(self, requests: DataFrame, write_id: str | None = None) -> None:
        """Ingest a batch of requests."""
        flattened, commit_tag = receive_next_batch(requests, self, write_id)
        self.append(_with_rejected_content(flattened), write_id, tag=commit_tag)

    def follow(self, requests: DataFrame, run_config: Run) -> StreamingQuery:
        """Ingest a stream of requests."""
        return run_config.start(requests, self.add, cache=False)

    def spans(self) -> DataFrame:
        """Return valid spans, one row per delivery, each with its ``request_id``."""
        return self.read().filter(F.col("outcome") == VALID).drop(*_REJECT_COLUMNS[1:])

    def quarantine(self) -> DataFrame:
        """Return malformed payloads and invalid spans with their request metadata."""
        return self.read().filter(F.col("outcome") != VALID).select(*_REJECT_COLUMNS)


class Quarantine(Table):
    """Standalone quarantine table for jobs that forward valid spans downstream."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REJECT_SCHEMA)

    @contextmanager
    def screening(
        self, flattened: DataFrame, columns: Sequence[str], write_id: str, tag: str = ""
    ) -> Iterator[DataFrame]:
        """Quarantine the invalid rows in a batch of flattened requests and yield ``columns`` of the valid spans."""
        with cached(
            _with_rejected_content(flattened).select(*_REJECT_COLUMNS, *columns)
        ) as batch:
            self.append(batch.filter(F.col("outcome") != VALID), write_id, tag=tag)
            yield batch.filter(F.col("outcome") == VALID).select(*columns)


def _with_rejected_content(flattened: DataFrame) -> DataFrame:
    return flattened.withColumn(
        "content", F.when(F.col("outcome") != VALID, F.coalesce("span_json", "payload"))
    )
