"""Small building blocks for column expressions."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, when

ColumnOrName = Column | str


def to_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_match(rules: Iterable[tuple[Any, Column]], default: Any = None) -> Column:
    """Return the value of the first matching ``(value, condition)`` rule. Null conditions do not match."""
    (value, condition), *remaining_rules = rules
    case_expr = when(condition, value)
    for value, condition in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [col.alias(name) for name, col in columns.items()]


def column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    """Return the named column, or a typed null if ``df`` does not have it."""
    return F.col(name) if name in df.columns else lit(None).cast(data_type).alias(name)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression in a generator so Spark cannot inline it into downstream filters."""
    return explode(array(expr))
