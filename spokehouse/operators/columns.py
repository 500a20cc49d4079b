"""Helpers for aliasing columns and avoiding repeated evaluation of expensive ones."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def with_pushdown_barrier(df: DataFrame, *expensive_cols: str) -> DataFrame:
    """Move ``expensive_cols`` to the end of the schema and block predicate pushdown through them.

    Spark inlines a regular column's expression wherever a filter references it, which multiplies the
    cost of parsing text. Generator output is not inlined, so downstream filters reuse the computed values.
    """
    other_cols = (name for name in df.columns if name not in expensive_cols)
    return df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(expensive_cols)})))"
    )
