"""Output locations and I/O helpers shared by jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from panelkit.session import new_temp_path
from panelkit.sources.inputs import read_table
from panelkit.sources.tables import Layer, Output


def get_layer(spark: SparkSession, out: str | None, name: str) -> Layer:
    """Return the layer ``name`` under ``out``, defaulting to a new path in the shared directory."""
    return Layer(spark, f"{out or new_temp_path(spark)}/{name}")


def read_panel(spark: SparkSession, source: str) -> DataFrame:
    """The input of all analyses: row_id, country, month and the eight measures."""
    return read_table(spark, source, "panel_snapshot")


def single_csv_output(df: DataFrame, *sort_columns: str | Column) -> Output:
    """Build a sorted, single-file CSV output for results with at most one row per month, year or column."""
    return Output(df.repartition(1).sortWithinPartitions(*sort_columns), "csv")
