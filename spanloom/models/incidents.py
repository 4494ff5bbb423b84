"""Incident detection and root cause ranking."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.functions.context import stable_id
from spanloom.functions.entries import explode_last_entries
from spanloom.functions.times import floor_to, to_micros
from spanloom.models.timings import (
    OPERATION_KEY,
    level,
    compute_span_timings,
    compute_baseline_levels,
)
from spanloom.plans.joins import lookup_join
from spanloom.plans.ordered import top_n_per_key
from spanloom.plans.scratch import materialize
from spanloom.plans.sessions import as_intervals, merge_sessions

_INCIDENT_KEY = ["signal", "service_name", "first_us", "last_us"]
_CANDIDATE_CAUSE_KEY = ["factor", "factor_value"]


@dataclass(frozen=True)
class IncidentRule:
    """Thresholds for flagging a service's period as anomalous, and the number of causes to report.

    A span has high latency or queue wait if it exceeds its operation's ``slow_percentile``. A period is anomalous if
    affected spans are both significantly and substantially more common than expected for its mix of operations.
    Statistical significance alone would flag every minor fluctuation in a large system.
    """

    period: timedelta = timedelta(minutes=30)
    slow_percentile: int = 95
    min_affected: int = 5
    min_ratio: float = 3.0
    min_deviations: float = 5.0
    causes: int = 5


def rank_causes(
    deliveries: DataFrame, rule: IncidentRule = IncidentRule()
) -> DataFrame:
    """Rank likely root causes, returning one row per incident and candidate cause.

    An incident is a run of consecutive anomalous periods for one service and ``signal`` (``errors``, ``latency`` or
    ``queue_wait``). A candidate is the service itself, or an operation, version, instance, kind or attribute value.
    Its ``score`` is the log-likelihood ratio of observed versus expected affected spans (Neill, 2005), which favours
    candidates that cover most of the excess and few other spans. Candidates with the same affected spans are
    deduplicated. Overlapping or adjacent incidents with the same top-ranked cause share an ``outage_id``.
    """
    timings = materialize(compute_span_timings(deliveries, "receipt_id"))
    observations = _build_observations(timings, rule)
    periods = materialize(_find_incident_periods(observations, rule))
    incident_spans = lookup_join(
        observations,
        periods,
        ["signal", "service_name", "period_us"],
        "inner",
        ["receipt_id"],
    )
    candidates = _find_candidate_causes(incident_spans, deliveries, rule)
    causes = top_n_per_key(
        candidates,
        _INCIDENT_KEY,
        [F.desc("score"), *_CANDIDATE_CAUSE_KEY],
        rule.causes,
        "cause_rank",
    )
    totals = incident_spans.groupBy(*_INCIDENT_KEY).agg(
        F.count_if("hit").alias("all_affected")
    )
    affected = F.col("affected")
    return _with_outage(causes.join(totals, _INCIDENT_KEY), rule).select(
        "signal",
        "service_name",
        F.timestamp_micros("first_us").alias("incident_start"),
        F.timestamp_micros(F.col("last_us") + to_micros(rule.period)).alias(
            "incident_end"
        ),
        "outage_id",
        "cause_rank",
        *_CANDIDATE_CAUSE_KEY,
        "span_count",
        *alias_columns(affected_spans=affected, expected_spans=F.round("expected", 3)),
        (affected / F.col("all_affected")).alias("affected_share"),
        "score",
    )


def _build_observations(timings: DataFrame, rule: IncidentRule) -> DataFrame:
    """Return one row per span and signal, with an affected flag (``hit``) and its operation's base rate (``chance``)."""
    thresholds = materialize(
        compute_baseline_levels(timings, {"limit": rule.slow_percentile})
    )
    signals = alias_columns(
        errors=F.col("failed"),
        latency=level("duration_us") > F.col("usual_duration.limit"),
        queue_wait=level("wait_us") > F.col("usual_wait.limit"),
    )
    id_cols = [*OPERATION_KEY, *schemas.DELIVERY_KEY, "period_us"]
    with_thresholds = lookup_join(
        timings, thresholds, OPERATION_KEY, "inner", ["receipt_id"]
    )
    flagged = with_thresholds.withColumn(
        "period_us", floor_to("start_us", to_micros(rule.period))
    ).select(*id_cols, *signals)
    observations = flagged.unpivot(id_cols, None, "signal", "hit").dropna(subset="hit")
    base_rates = observations.groupBy(*OPERATION_KEY, "signal").agg(
        (F.count_if("hit") / F.count("*")).alias("chance")
    )
    return lookup_join(
        observations,
        materialize(base_rates),
        [*OPERATION_KEY, "signal"],
        "inner",
        ["receipt_id"],
    )


def _find_incident_periods(observations: DataFrame, rule: IncidentRule) -> DataFrame:
    affected = F.col("affected")
    expected = F.col("expected")
    period_us = to_micros(rule.period)
    periods = observations.groupBy("signal", "service_name", "period_us").agg(
        *_observation_aggregates()
    )
    anomalous = periods.filter(
        (affected >= rule.min_affected)
        & (affected >= rule.min_ratio * expected)
        & (2 * _log_likelihood_ratio() >= rule.min_deviations**2)
    )
    intervals = as_intervals(
        anomalous.withColumn("of", F.struct("signal", "service_name")),
        "of",
        F.col("period_us"),
    )
    period_starts = F.explode(
        F.sequence("first_us", "last_us", F.lit(period_us))
    ).alias("period_us")
    return merge_sessions(intervals, "of", period_us).select(
        "of.*", "first_us", "last_us", period_starts
    )


def _find_candidate_causes(
    incident_spans: DataFrame, deliveries: DataFrame, rule: IncidentRule
) -> DataFrame:
    """Find factor values with more affected spans than expected. Attributes are exploded only for incident spans.

    Candidates with the same affected spans are deduplicated by highest score, with ties going to the broadest factor.
    """
    dimensions = {
        "service": F.col("service_name"),
        "operation": F.col("span_name"),
        "version": F.col("service_version"),
        "instance": F.col("instance_name"),
        "kind": F.col("kind"),
    }
    entries = F.array(
        *(
            F.struct(*alias_columns(key=F.lit(key), value=value))
            for key, value in dimensions.items()
        )
    )
    span_metadata = deliveries.select(
        *schemas.DELIVERY_KEY, "service_version", "instance_name", "kind", "attributes"
    )
    enriched = incident_spans.join(span_metadata, list(schemas.DELIVERY_KEY))
    enriched = enriched.withColumn(
        "attributes", F.concat(F.coalesce("attributes", F.array()), entries)
    )
    factors = explode_last_entries(
        enriched, "attributes", *_CANDIDATE_CAUSE_KEY
    ).dropna(subset="factor_value")

    affected_spans_hash = F.bit_xor(
        F.when(F.col("hit"), F.xxhash64(*schemas.SPAN_KEY))
    ).alias("victims")
    factor_stats = factors.groupBy(*_INCIDENT_KEY, *_CANDIDATE_CAUSE_KEY).agg(
        *_observation_aggregates(), affected_spans_hash
    )
    candidates = factor_stats.filter(
        (F.col("affected") >= rule.min_affected)
        & (F.col("affected") > F.col("expected"))
    )
    breadth = F.array_position(F.lit(list(reversed(dimensions))), F.col("factor"))
    scored = candidates.withColumn("score", F.round(_log_likelihood_ratio(), 6))
    details = F.struct(
        *_CANDIDATE_CAUSE_KEY, "span_count", "affected", "expected", "score"
    )
    best_candidate = F.min_by(
        details, F.struct(-F.col("score"), -breadth, *_CANDIDATE_CAUSE_KEY)
    ).alias("best")
    return (
        scored.groupBy(*_INCIDENT_KEY, "victims")
        .agg(best_candidate)
        .select(*_INCIDENT_KEY, "best.*")
    )


def _with_outage(causes: DataFrame, rule: IncidentRule) -> DataFrame:
    """Add ``outage_id``. Versions, operations and kinds are scoped by service, as names may coincide across services."""
    service_scope = F.when(
        F.col("factor").isin("operation", "version", "kind"), F.col("service_name")
    )
    top_cause_id = F.min_by(
        stable_id("signal", service_scope, *_CANDIDATE_CAUSE_KEY), "cause_rank"
    ).over(Window.partitionBy(*_INCIDENT_KEY))
    cause_window = Window.partitionBy("prime").orderBy("first_us")
    previous_end_us = F.max("last_us").over(
        cause_window.rangeBetween(Window.unboundedPreceding, -1)
    ) + to_micros(rule.period)
    flagged = causes.withColumn("prime", top_cause_id).withColumn(
        "continues", F.col("first_us") <= previous_end_us
    )
    outage_start_us = F.max(
        F.when(~F.col("continues").eqNullSafe(True), F.col("first_us"))
    ).over(cause_window)
    return flagged.withColumn(
        "outage_id", stable_id("prime", outage_start_us, digits=12)
    )


def _observation_aggregates() -> list[Column]:
    return alias_columns(
        span_count=F.count("*"), affected=F.count_if("hit"), expected=F.sum("chance")
    )


def _log_likelihood_ratio() -> Column:
    affected = F.col("affected")
    expected = F.col("expected")
    return F.zeroifnull(affected * F.log(F.try_divide(affected, expected))) - (
        affected - expected
    )
