"""Fixtures that make Spark process small test tables as it would large ones."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from panelkit.session import setting


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield
