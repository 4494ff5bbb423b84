"""A table with one row per span, maintained by upserting incoming requests."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.collector.receipts import receive
from spanloom.functions.columns import alias_columns
from spanloom.operators.otlp_decode import VALID
from spanloom.plans.joins import split_by_candidate_keys
from spanloom.plans.layout import target_task_count
from spanloom.sources.keyed_table import KeyedTable
from spanloom.sources.table import COMMIT_COLUMN, Snapshot, Table

# Each task sorts its requests, then their spans. Payloads are highly compressible, so file size predicts neither sort.
PAYLOAD_BYTES_PER_TASK = 32 * 1024 * 1024

_DELIVERY_STATS_COLUMNS = ("deliveries", "last_arrival_ts")
_LOAD_ORIGIN = "load"


class SpanUpsertTable:
    """Stores each span's first-seen content and ``origin``, with its ``deliveries`` count and ``last_arrival_ts``.

    A merge writes only the incoming spans, regardless of table size.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.SPAN_SCHEMA}, origin string, deliveries bigint, last_arrival_ts timestamp"
        self.spans = KeyedTable(
            spark,
            f"{path}/spans",
            schema,
            schemas.SPAN_KEY,
            self._current,
            rarely_updated=True,
        )
        self._content = [
            name
            for name in self.spans.columns
            if name not in (*schemas.SPAN_KEY, *_DELIVERY_STATS_COLUMNS)
        ]
        self._requests = Table(spark, f"{path}/requests", "request_id bigint")

    def load(self, deliveries: DataFrame) -> None:
        """Run the initial load from stored deliveries. Subsequent calls are no-ops.

        Spans without duplicates skip the shuffle and sort, at the cost of scanning the deliveries three times.
        """
        if self.spans.find(_LOAD_ORIGIN):
            return
        is_single = (F.count("*") == 1) & (F.count("receipt_id") == 1)
        key_hashes = deliveries.groupBy(
            F.xxhash64(*schemas.SPAN_KEY).alias("key_hash")
        ).agg(is_single.alias("is_single"))
        duplicate_candidates, unique_rows = split_by_candidate_keys(
            _to_upsert_rows(deliveries, "stored"),
            schemas.SPAN_KEY,
            key_hashes.filter(~F.col("is_single")),
        )
        deduplicated = self._combine(duplicate_candidates, F.col("receipt_id"))
        self.spans.upsert(
            unique_rows.select(*deduplicated.columns).unionByName(deduplicated),
            _LOAD_ORIGIN,
        )

    def merge(self, requests: DataFrame) -> None:
        """Insert new spans and update the delivery stats of existing ones. No request is applied twice.

        Request ids are recorded first, but count as applied only once the spans with the same write id are committed.
        An interrupted merge therefore has no visible effect and is safe to retry.
        """
        committed_write_ids = {commit.write_id for commit in self.spans.history()}
        applied_snapshot = Snapshot(
            [
                commit
                for commit in self._requests.history()
                if commit.write_id in committed_write_ids
            ]
        )
        new_requests = requests.join(
            self._requests.read(applied_snapshot), "request_id", "left_anti"
        )
        write_id = uuid.uuid4().hex
        self._requests.append(new_requests, write_id)
        max_receipt_id = (
            self.spans.scan(self.spans.snapshot()).agg(F.max("receipt_id")).first()[0]
            or 0
        )
        valid_deliveries = receive(
            new_requests, max_receipt_id + 1, _estimate_decode_tasks(requests)
        ).filter(F.col("outcome") == VALID)
        self._upsert(
            valid_deliveries, "inserted", F.struct("request_id", "position"), write_id
        )

    def _upsert(
        self, deliveries: DataFrame, origin: str, order_by: Column, write_id: str
    ) -> None:
        self.spans.upsert(
            self._combine(_to_upsert_rows(deliveries, origin), order_by), write_id
        )

    def _combine(self, upsert_rows: DataFrame, order_by: Column) -> DataFrame:
        first_content = F.min_by(F.struct(*self._content), order_by).alias("first")
        return (
            upsert_rows.groupBy(*schemas.SPAN_KEY)
            .agg(first_content, *_delivery_stats_aggs())
            .select(*schemas.SPAN_KEY, "first.*", *_DELIVERY_STATS_COLUMNS)
        )

    def _current(self, versions: GroupedData) -> DataFrame:
        """Merge each span's versions into its current row.

        A span is unique within a commit, so columns can be aggregated independently, which allows column pruning.
        """
        return versions.agg(
            *(F.min_by(name, COMMIT_COLUMN).alias(name) for name in self._content),
            *_delivery_stats_aggs(),
        )


def _to_upsert_rows(deliveries: DataFrame, origin: str) -> DataFrame:
    metadata_columns = {
        "origin": F.lit(origin),
        "deliveries": F.lit(1),
        "last_arrival_ts": F.col("arrival_ts"),
    }
    return deliveries.withColumns(metadata_columns)


def _delivery_stats_aggs() -> list[Column]:
    return alias_columns(
        deliveries=F.sum("deliveries"), last_arrival_ts=F.max("last_arrival_ts")
    )


def _estimate_decode_tasks(requests: DataFrame) -> int:
    payload_bytes = requests.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
    return max(
        target_task_count(requests), math.ceil(payload_bytes / PAYLOAD_BYTES_PER_TASK)
    )
