"""Tests for table publishing, resumable runs and the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelkit import session
from panelkit.errors import EmptyResultError
from panelkit.functions.text import safe_directory_name
from panelkit.sources import csv_folders
from panelkit.sources.filesystem import Folder
from panelkit.sources.merging import make_sum_combiner, merge
from panelkit.sources.runs import resumable_run
from panelkit.sources.tables import Batch, Layer, Output, Table
from tests.compare import assert_rows_equal


@pytest.fixture
def table(spark, out):
    return Table(spark, f"{out}/numbers")


def test_replace_preserves_snapshot_for_existing_readers(spark, table):
    table.replace(Output(spark.range(2)))
    previous_df = table.read()
    previous_paths = table.data_paths()
    assert table.replace(Output(spark.range(5, 8), measures={"top": F.max("id")})) == {
        "n_rows": 3,
        "top": 7,
    }
    assert_rows_equal(table.read(), [(5,), (6,), (7,)])
    assert_rows_equal(previous_df, [(0,), (1,)])
    assert table.unused_folders() == previous_paths


def test_failed_and_empty_writes_preserve_previous_version(spark, table):
    table.replace(Output(spark.range(1)))
    with pytest.raises(Exception, match="half way"):
        table.replace(
            Output(
                spark.range(99).selectExpr(
                    "IF(id = 70, raise_error('half way'), id) AS id"
                )
            )
        )
    with pytest.raises(EmptyResultError):
        table.replace(Output(spark.range(0), required=True))
    assert_rows_equal(table.read(), [(0,)])


def test_version_file_cannot_be_overwritten(spark, table):
    table.replace(Output(spark.range(1)))
    with pytest.raises(FileExistsError):
        table.folder.write_new("version-1.json", "{}")


def test_last_batch_reflects_latest_version(spark, table):
    draft = table.draft(Output(spark.range(1)))
    assert table.last_batch("feed") is None
    for batch_id in range(20):
        table.publish(draft, Batch("feed", batch_id))
        assert table.last_batch("feed") == batch_id


def test_csv_round_trip_preserves_edge_case_strings(spark, table):
    texts = [
        "",
        " ",
        None,
        "NA",
        "null",
        " padded\t",
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
    ]
    texts += ["back\\", "#", "\0", "text", "灯", '""']
    rows = [(text, 0.1 + i / 3) for i, text in enumerate(texts)]
    table.replace(
        Output(spark.createDataFrame(rows, "text string, value double"), "csv")
    )
    assert_rows_equal(table.read(), rows, tolerance=0)


def test_partition_paths_match_spark_output_directories(spark, table):
    names = [
        "plain",
        "007",
        *(f"a{chr(code)}b" for code in range(128)),
        "é 灯",
        "",
        "..",
        "long" * 100,
    ]
    df = spark.createDataFrame(
        [(name, name) for name in names], "name string, written string"
    )
    table.replace(
        Output(
            df.withColumn("name", safe_directory_name("name")), "csv", split_by="name"
        )
    )
    assert sorted(row.written for row in table.read().collect()) == sorted(names)
    paths = dict(df.select("name", table.split_folder("name")).collect())
    assert len(set(paths.values())) == len(names) and all(
        Path(path).is_dir() for path in paths.values()
    )
    assert paths["plain"].endswith("/name=plain")


def test_partitioned_csv_is_identical_on_mounted_and_remote_filesystems(
    spark, table, monkeypatch
):
    def write_and_read_files(input_df):
        metrics = table.replace(Output(input_df, "csv", split_by="key"))
        root = Path(table.data_paths()[0])
        return metrics, sorted(
            (path.parent.name, path.read_bytes()) for path in root.glob("*/*.csv")
        )

    texts = [
        "",
        " ",
        None,
        " padded\t",
        'a,"b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\",
        "#",
        "\0",
        "灯",
        '""',
    ]
    keys = ["plain", "a/b:%=", "é x", None]
    rows = [
        (text, key, 0.1 + i / 3, text) for i, text in enumerate(texts) for key in keys
    ]
    df = spark.createDataFrame(
        rows, "`a.b, c` string, key string, value double, last string"
    ).coalesce(1)
    with session.setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        assert (
            write_and_read_files(df.filter("value < 0")) == ({"n_rows": 0}, [])
            and table.read().isEmpty()
        )
        mounted_output = write_and_read_files(df)
    assert_rows_equal(table.read(), rows, tolerance=0)
    monkeypatch.setattr(Folder, "mounted_path", lambda folder: None)
    assert write_and_read_files(df) == mounted_output


def test_task_retry_does_not_duplicate_csv_rows(spark, tmp_path):
    batch = pa.record_batch({"key": ["a", "b", "c"], "line": ["1\n", "2\n", "3\n"]})

    def yield_then_fail():
        yield batch.slice(0, 2)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        csv_folders.write_partition(yield_then_fail(), str(tmp_path), "key", "n\n", 7)
    csv_folders.write_partition([batch], str(tmp_path), "key", "n\n", 7)
    assert_rows_equal(
        spark.read.csv(str(tmp_path), header=True), [("1", "a"), ("2", "b"), ("3", "c")]
    )


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, table):
    def merge_batch(rows, batch):
        merge(
            table,
            spark.createDataFrame(rows, "year int, n long"),
            F.col("year"),
            make_sum_combiner(["year"], ["n"]),
            batch,
        )

    merge_batch([(2020, 1), (2021, 1)], Batch("feed", 0))
    unaffected_partition = table.version().parts["2020"]
    for _ in range(2):
        merge_batch([(2021, 5), (2022, 7)], Batch("feed", 1))
    merge_batch([(2020, 100)], Batch("feed", 0))
    merge_batch([], Batch("feed", 2))
    assert_rows_equal(table.read(), [(2020, 1), (2021, 6), (2022, 7)])
    assert_rows_equal(table.read([2021, 1999]), [(2021, 6)])
    assert table.version().parts["2020"] == unaffected_partition


def test_layer_can_be_queried_with_sql(spark, out):
    layer = Layer(spark, out)
    for n_rows in (2, 3):
        layer.replace("numbers", Output(spark.range(n_rows)))
        layer.register("test_layer")
        assert spark.sql("SELECT count(*) FROM test_layer.numbers").first()[0] == n_rows


def test_only_incomplete_runs_are_resumed(spark, out):
    with pytest.raises(InterruptedError), resumable_run(
        spark, out, "job"
    ) as interrupted_run:
        raise InterruptedError
    with resumable_run(spark, out, "job") as resumed_run:
        assert resumed_run == interrupted_run
    with resumable_run(spark, out, "job") as next_run:
        assert next_run != interrupted_run


def test_temp_data_is_stored_in_shared_dir(spark):
    assert session.new_temp_path(spark).startswith(session.get_shared_dir(spark))
    materialized_df = session.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        session.get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_materialized_context_cleans_up_only_its_own_temp_data(spark):
    shared_dir = Folder(spark, session.get_shared_dir(spark))
    outer_df = session.materialize(spark.range(2))
    initial_names = shared_dir.names()
    with session.materialized(spark.range(3)) as scoped_df:
        assert (
            scoped_df.count() == 3 and len(shared_dir.names()) == len(initial_names) + 1
        )
    assert shared_dir.names() == initial_names and outer_df.count() == 2


def test_cluster_requires_shared_dir_config():
    def make_cluster_session(shared_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={session.SHARED_DIR_CONFIG_KEY: shared_dir}
        )

    assert (
        session.get_shared_dir(make_cluster_session("hdfs://shared/"))
        == "hdfs://shared"
    )
    with pytest.raises(RuntimeError, match=session.SHARED_DIR_CONFIG_KEY):
        session.get_shared_dir(make_cluster_session(None))
