"""Detect and correct clock skew between instances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.operators.deliveries import parent_links
from spanloom.operators.forest import Forest
from spanloom.plans.percentiles import exact_percentiles


def skew_by_instance(deliveries: DataFrame) -> DataFrame:
    """Compute parent-to-child start offsets and the implied clock skew for each pair of instances.

    A child cannot start before its parent, so the most negative offset gives a lower bound on the skew.
    """
    links = parent_links(deliveries, "instance_name", "start_us").filter(
        "instance_name != parent.instance_name"
    )
    link_cols = alias_columns(
        parent_instance=F.col("parent.instance_name"),
        child_instance=F.col("instance_name"),
        lead_us=F.col("start_us") - F.col("parent.start_us"),
    )
    report = exact_percentiles(
        links.select(*link_cols),
        ["parent_instance", "child_instance"],
        "lead_us",
        percents={"p50_lead_us": 50, "least_lead_us": 0},
        sums={
            "handovers": F.lit(1),
            "early_handovers": (F.col("lead_us") < 0).cast("int"),
        },
    )
    return report.withColumn(
        "least_skew_us", F.greatest(-F.col("least_lead_us"), F.lit(0))
    ).drop("least_lead_us")


def skew_adjustments(deliveries: DataFrame) -> DataFrame:
    """Return the spans that must be shifted so that no child on another instance starts before its parent.

    A child's shift is ``max(floor, parent's shift + offset)``. Composing two such rules gives a rule of the same
    form, and composition is associative, so a path of any depth can be folded in any grouping.
    """
    zero = F.lit(0).cast("bigint")

    def build_shift_rule(span: Column, parent: Column) -> Column:
        same_clock = parent.isNull() | (
            span["instance_name"] == parent["instance_name"]
        )
        offset = F.when(same_clock, zero).otherwise(
            parent["start_us"] - span["start_us"]
        )
        return F.struct(*alias_columns(offset=offset, floor=zero))

    def compose_rules(ancestor: Column, descendant: Column) -> Column:
        floor = F.greatest(
            ancestor["floor"] + descendant["offset"], descendant["floor"]
        )
        return F.struct(
            *alias_columns(
                offset=ancestor["offset"] + descendant["offset"], floor=floor
            )
        )

    spans = (
        Forest.of(deliveries, "instance_name", "start_us")
        .fold_down("rule", build_shift_rule, compose_rules)
        .rows()
    )
    shift = F.greatest("rule.offset", "rule.floor")
    shifted = spans.select(
        *schemas.SPAN_KEY,
        *alias_columns(shift_us=shift, adjusted_start_us=F.col("start_us") + shift),
    )
    return shifted.filter(F.col("shift_us") > 0)
