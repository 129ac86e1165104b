"""Shared pytest fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelkit.session import MAX_GROUP_ROWS_CONFIG_KEY, build_session
from panelkit.sources.filesystem import Folder
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Many tests run the same query plans on different data, so they can share the codegen cache.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the small edge-case tables and return their directory."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def editable(awkward: str, tmp_path: Path) -> str:
    return str(shutil.copytree(awkward, tmp_path / "source"))


@pytest.fixture(params=["sample", "awkward"])
def source(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def tiny_groups(spark: SparkSession) -> Iterator[int]:
    """Lower the group row limit so that even small groups are treated as too large for one task."""
    spark.conf.set(MAX_GROUP_ROWS_CONFIG_KEY, "37")
    yield 37
    spark.conf.unset(MAX_GROUP_ROWS_CONFIG_KEY)


@pytest.fixture(params=["whole", "in pieces"])
def either_way(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default group row limit and once with ``tiny_groups``."""
    if request.param == "in pieces":
        request.getfixturevalue("tiny_groups")


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that makes the next publish of a given table fail, simulating an interrupted job."""
    original_write_new = Folder.write_new

    def inject_failure(table_name: str) -> None:
        def failing_write_new(folder: Folder, name: str, text: str) -> None:
            if folder.path.endswith(f"/{table_name}"):
                monkeypatch.setattr(Folder, "write_new", original_write_new)
                raise InterruptedError(f"stopped before publishing {table_name}")
            original_write_new(folder, name, text)

        monkeypatch.setattr(Folder, "write_new", failing_write_new)

    return inject_failure
