"""Template mining for error messages, used to count failures by type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import STACKTRACE, attribute, failed, service
from spanloom.operators.deliveries import deduplicate_spans
from spanloom.plans.joins import lookup_join, salted_join
from spanloom.plans.scratch import materialize

WILDCARD = "<*>"
NO_TEXT = "<no message>"

# A token is a parameter if its support is below this fraction of the median token support in its message.
PARAMETER_RARITY = 0.3

_WORD_WITH_DIGIT = r"(?U)\b[^\W\d]*+\d\w*+(?:[.:/-]\w++)*+"
_FREE_NUMBER = r"\b(?:0x[0-9a-fA-F]+|\d+)\b"


def summarize_failures_by_template(deliveries: DataFrame) -> DataFrame:
    """Summarize failure counts, first and last occurrence, and stack traces per service and message template.

    Failures without a message fall back to the first line of their stack trace. Stack traces that differ only in
    line numbers and addresses are grouped together; ``stack_template`` is the most frequent normalized stack trace.
    """
    stack = F.nullif(
        F.trim(F.regexp_replace(attribute(STACKTRACE), _FREE_NUMBER, WILDCARD)),
        F.lit(""),
    )
    details = F.struct(service(), "start_us", "status_message", stack.alias("stack"))
    spans = deduplicate_spans(
        deliveries, F.when(failed(), details).alias("failure")
    ).dropna(subset="failure")
    message = F.nullif(F.trim("status_message"), F.lit(""))
    text = F.coalesce(message, F.substring_index("stack", "\n", 1), F.lit(NO_TEXT))
    pattern = F.trim(
        F.regexp_replace(
            F.regexp_replace(text, _WORD_WITH_DIGIT, WILDCARD), r"\s+", " "
        )
    )
    failures = materialize(
        spans.select("trace_id", "span_id", "failure.*").withColumn("pattern", pattern)
    )

    templates = materialize(learn_templates(failures.groupBy("pattern").count()))
    with_templates = lookup_join(
        failures, templates, ["pattern"], "inner", ["trace_id", "span_id"]
    )
    group_key = ["service_name", "template"]
    failure_aggs = alias_columns(
        failures=F.count("*"),
        trace_count=F.count_distinct("trace_id"),
        first_seen_ts=F.timestamp_micros(F.min("start_us")),
        last_seen_ts=F.timestamp_micros(F.max("start_us")),
        example_message=F.min("status_message"),
    )
    most_common_stack = F.min_by("stack", F.struct(-F.col("count"), "stack"))
    stacks = with_templates.dropna(subset="stack").groupBy(*group_key, "stack").count()
    stacks = stacks.groupBy(*group_key).agg(
        *alias_columns(stack_kinds=F.count("*"), stack_template=most_common_stack)
    )
    return (
        with_templates.groupBy(*group_key)
        .agg(*failure_aggs)
        .join(stacks, group_key, "left")
        .fillna(0, ["stack_kinds"])
    )


def learn_templates(patterns: DataFrame) -> DataFrame:
    """Derive a ``template`` for each ``pattern``, weighting patterns by ``count`` (based on Nagappan and Vouk, 2010).

    A template's constant tokens have similar frequencies at their positions, while its parameters are less
    frequent. Counting tokens by position separates the two without pairwise message comparisons.
    """
    tokens = F.split("pattern", " ")
    exploded = patterns.select(
        "*",
        F.array_size(tokens).alias("length"),
        F.posexplode(tokens).alias("position", "word"),
    )
    token_key = ["length", "position", "word"]
    support = exploded.groupBy(*token_key).agg(F.sum("count").alias("support"))
    with_support = salted_join(exploded, support, token_key, "inner", ["pattern"])
    pattern_stats = with_support.groupBy("pattern").agg(
        F.sort_array(F.collect_list(F.struct("position", "word", "support"))).alias(
            "words"
        ),
        F.median("support").alias("typical"),
    )
    min_support = PARAMETER_RARITY * F.col("typical")
    masked_tokens = F.transform(
        "words",
        lambda token: F.when(token["support"] < min_support, WILDCARD).otherwise(
            token["word"]
        ),
    )
    return pattern_stats.select(
        "pattern", F.array_join(masked_tokens, " ").alias("template")
    )
