"""Validate export requests and record the verdict that a receiver would return to the exporter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.operators.otlp_decode import is_valid_span, parse_requests
from spanloom.operators.otlp_schema import REQUIRED_SPAN_SCHEMA
from spanloom.plans.layout import repartition_for_parallelism
from spanloom.sources.table import Table

QUARANTINED_VERDICTS = ("malformed", "rejected", "partial")


def with_verdict(requests: DataFrame) -> DataFrame:
    """Add the ``accepted`` and ``rejected`` span counts and the ``verdict`` to each request."""
    scopes = _flatten_field(F.col("resources"), "scopeSpans")
    spans = F.transform(
        _flatten_field(scopes, "spans"),
        lambda span_json: F.from_json(span_json, REQUIRED_SPAN_SCHEMA),
    )
    validated = parse_requests(requests).withColumn(
        "validity", F.transform(spans, is_valid_span)
    )
    with_counts = validated.withColumns(
        {
            "accepted": F.zeroifnull(
                F.array_size(F.array_remove("validity", False))
            ).cast("bigint"),
            "rejected": F.zeroifnull(
                F.array_size(F.array_remove("validity", True))
            ).cast("bigint"),
        }
    )
    verdict = (
        F.when(F.col("validity").isNull(), "malformed")
        .when(F.array_size("validity") == 0, "empty")
        .when(F.col("rejected") == 0, "accepted")
        .when(F.col("accepted") == 0, "rejected")
        .otherwise("partial")
    )
    return with_counts.select(
        *requests.columns, "accepted", "rejected", verdict.alias("verdict")
    )


class RequestVerdicts(Table):
    """Table of per-request verdicts. The ``quarantined=true`` partition also stores the raw payloads."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.SPAN_REQUEST_SCHEMA}, accepted bigint, rejected bigint, verdict string, quarantined boolean"
        super().__init__(spark, path, schema, partition_by=["quarantined"])

    def add(self, requests: DataFrame, write_id: str | None = None) -> None:
        """Validate the requests and append their verdicts."""
        is_quarantined = F.col("verdict").isin(*QUARANTINED_VERDICTS)
        quarantine_columns = {
            "quarantined": is_quarantined,
            "payload": F.when(is_quarantined, F.col("payload")),
        }
        self.append(
            with_verdict(repartition_for_parallelism(requests)).withColumns(
                quarantine_columns
            ),
            write_id,
        )

    def quarantine(self) -> DataFrame:
        """Return requests that were malformed or had rejected spans, for replay once the exporter is fixed."""
        return self.read().filter("quarantined").drop("quarantined")


def _flatten_field(structs: Column, field: str) -> Column:
    return F.flatten(F.array_compact(structs[field]))
