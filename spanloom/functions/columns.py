"""Helpers for working with column names and expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [expression.alias(name) for name, expression in expressions.items()]


def with_column_computed_once(
    df: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column through a generator so Spark does not re-evaluate it for each filter on it."""
    return df.select("*", F.inline(F.array(F.struct(expression.alias(name)))))
