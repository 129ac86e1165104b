"""Prevent Spark from re-evaluating expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import quoted


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, placing them last in the schema and evaluating each once per row.

    The optimizer inlines a regular column's expression into every filter and join condition that
    references it, but never does so for generator output.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(quoted(name) for name in df.columns if name not in columns),
        F.inline(F.array(columns_struct)),
    )
