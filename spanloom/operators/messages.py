"""Decoding, transforming and encoding messages.

Every step is a narrow transformation that works on batch or streaming DataFrames and needs no shuffle. Other
columns pass through unchanged, which is how a message's trace context propagates through a job's own logic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import ColumnOrName, to_column
from spanloom.functions.text import as_bytes, as_text, upper_case

Transform = Callable[[DataFrame], DataFrame]


def decode_records(messages: DataFrame) -> DataFrame:
    """Decode the key and value as strings, preserving nulls."""
    return messages.withColumns(
        {"msg_key": as_text("msg_key"), "msg_value": as_text("msg_value")}
    )


def decode_values(messages: DataFrame) -> DataFrame:
    """Decode the value as a string and drop the key and headers. Messages with a null value are filtered out."""
    with_value = messages.filter(F.col("msg_value").isNotNull())
    return with_value.withColumn("msg_value", as_text("msg_value")).drop(
        "msg_key", "headers"
    )


def serialize(
    df: DataFrame,
    topic: Column | str,
    value: ColumnOrName,
    key: ColumnOrName | None = None,
    headers: ColumnOrName | None = None,
) -> DataFrame:
    """Serialize typed rows to wire-format messages. ``topic`` is a literal topic name or a column expression.

    The key and value may be string, numeric or binary. The key and headers are null unless provided.
    """
    return df.withColumns(
        {
            "topic": F.lit(topic),
            "msg_key": as_bytes(F.lit(None) if key is None else key),
            "msg_value": as_bytes(value),
            "headers": (F.lit(None) if headers is None else to_column(headers)).cast(
                schemas.HEADERS_TYPE
            ),
        }
    )


def uppercase(records: DataFrame) -> DataFrame:
    """Convert the decoded key and value to upper case, preserving nulls."""
    return records.withColumns(
        {"msg_key": upper_case("msg_key"), "msg_value": upper_case("msg_value")}
    )


def co_flat_map(
    left_df: DataFrame, right_df: DataFrame, left_fn: Transform, right_fn: Transform
) -> DataFrame:
    """Apply a transform to each input and union the results, without joining, ordering or deduplicating.

    A transform may filter or explode, so an input row can produce any number of rows. Both must return the same
    columns and types; Spark would otherwise silently coerce one side.
    """
    left = left_df.transform(left_fn)
    right = right_df.transform(right_fn)
    if dict(left.dtypes) != dict(right.dtypes):
        raise TypeError(
            f"both functions must give rows of one type, not {left.dtypes} and {right.dtypes}"
        )
    return left.unionByName(right)


def apply_hooks(messages: DataFrame, hooks: Sequence[Transform]) -> DataFrame:
    """Run the hooks in order."""
    return reduce(DataFrame.transform, hooks, messages)


def with_interceptors(
    messages: DataFrame,
    job: Transform,
    read_hooks: Sequence[Transform] = (),
    write_hooks: Sequence[Transform] = (),
) -> DataFrame:
    """Run a job with hooks applied to the wire-format messages, before decoding and after encoding."""
    return apply_hooks(messages, [*read_hooks, job, *write_hooks])
