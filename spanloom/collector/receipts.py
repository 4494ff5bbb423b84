"""Assign each span delivery a ``receipt_id`` that is unique within its table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.operators.otlp_decode import flatten_requests, span_columns
from spanloom.plans.layout import target_task_count
from spanloom.sources.table import Table

# ``monotonically_increasing_id`` reserves this many IDs per partition.
_RECEIPTS_PER_TASK = 1 << 33


def receive(
    requests: DataFrame, first_receipt_id: int, num_partitions: int | None = None
) -> DataFrame:
    """Flatten requests and add the span table's columns.

    Receipt IDs increase from ``first_receipt_id``, with gaps, by arrival time, request ID and position in the request.
    """
    sort_keys = ["received_ts", "request_id"]
    sorted_requests = requests.repartitionByRange(
        num_partitions or target_task_count(requests), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    receipt_columns = {"receipt_id": F.monotonically_increasing_id() + first_receipt_id}
    return flatten_requests(sorted_requests).withColumns(
        span_columns() | receipt_columns
    )


def receive_next_batch(
    requests: DataFrame, table: Table, write_id: str | None
) -> tuple[DataFrame, str]:
    """Flatten a batch using the next receipt ID range in ``table``, and return it with the commit tag for that range.

    The caller must commit the batch with this tag. Replaying a committed batch reuses its original range.
    """
    if existing_commit := table.find(write_id):
        range_start, range_end = map(int, existing_commit.tag.split("_"))
    else:
        range_start = max(
            (int(commit.tag.split("_")[1]) for commit in table.history() if commit.tag),
            default=0,
        )
        range_end = range_start + target_task_count(requests)
    return (
        receive(requests, range_start * _RECEIPTS_PER_TASK, range_end - range_start),
        f"{range_start}_{range_end}",
    )
