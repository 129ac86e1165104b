"""Tests for the table formats supported in a source directory. All files are synthetic."""

import math
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelkit.errors import DataError, MissingColumnError
from panelkit.operators.panel import MEASURES
from panelkit.plans import (
    exploration,
    exploration_sql,
    mart_layer,
    mart_layer_sql,
    time_series,
)
from panelkit.plans.workspace import get_layer
from panelkit.sources import inputs
from panelkit.sources.csv_files import LOOKUP_FILES
from panelkit.streaming import jobs
from tests.compare import assert_matches_sql, assert_rows_equal, to_tuples


def write_lake_files(root, files):
    for name, body in files.items():
        path = Path(root, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"\xff\xfe" if body is None else body.encode())
    return str(root)


def test_missing_inputs_raise_unless_optional(spark, tmp_path):
    for name in ("country_codes", "lake_files"):
        assert inputs.read_optional(spark, str(tmp_path), name) is None
        for read in (inputs.read_table, inputs.stream_table):
            with pytest.raises(DataError, match=name):
                read(spark, str(tmp_path), name)


def test_reads_lake_files_from_directory(spark, tmp_path):
    files = {"raw/distance/far é+1%.csv": "a\n1\n", "raw/unreadable.json": None}
    lake = inputs.read_table(
        spark, write_lake_files(tmp_path / "my lake", files), "lake_files"
    )
    assert_rows_equal(lake.select("path", "body"), files.items())


def test_path_filter_prunes_lake_files(spark, tmp_path):
    source = write_lake_files(
        tmp_path, {"raw/distance/far.csv": "a", "raw/other/gone.csv": "b"}
    )
    lake = inputs.read_table(spark, source, "lake_files")
    (tmp_path / "raw/other/gone.csv").unlink()
    assert_rows_equal(
        lake.filter(F.col("path").startswith("raw/distance/")).select("body"), [("a",)]
    )


def test_stream_picks_up_new_calendar_files(spark, tmp_path, out):
    calendar = '[{"date": "2024-01-01"}, {"date": "2024-01-02"}]'
    source = write_lake_files(
        tmp_path / "bucket", {LOOKUP_FILES["country_codes"]: "name,code\nAlpha,NA\n"}
    )
    for file_count, year in enumerate((2024, 2025), 1):
        write_lake_files(source, {f"raw/public_holidays/NA/{year}.json": calendar})
        counts = jobs.stream_holiday_counts(spark, source, out)
        assert_rows_equal(counts.drop("month"), [("Alpha", 2 * file_count)])


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    folder = write_lake_files(tmp_path, {"1.csv": 'a, b\r\n1,NA\r\n"2\n",\r\n'})
    assert to_tuples(
        inputs.read_csv(spark, folder).orderBy("line_no").select("a", "b")
    ) == [("1", "NA"), ("2\n", None)]
    write_lake_files(tmp_path, {"2.csv": " b,a\ny,2\n"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        inputs.read_csv(spark, folder).collect()


def test_snapshot_coerces_measures_and_validates_keys_and_columns(spark, tmp_path):
    lines = [
        f"country,month,{','.join(MEASURES)}",
        "NA,2024-01-01,x,1.5,,2.0,,,,",
        f"B,2023-01-01,1,{math.inf},,,,,,",
    ]
    source = write_lake_files(tmp_path, {"panel_snapshot.csv": "\n".join(lines)})
    snapshot_df = inputs.read_table(spark, source, "panel_snapshot")
    actual_df = snapshot_df.select(
        "country", F.year("month"), "visitor_arrivals", "gdp", "public_holiday_count"
    )
    assert_rows_equal(
        actual_df, [("NA", 2024, None, 1.5, 2), ("B", 2023, 1.0, None, None)]
    )
    for invalid_key in ("C,soon", ",2024-01-01"):
        write_lake_files(
            tmp_path,
            {
                "panel_snapshot.csv": "\n".join(
                    [*lines, f"{invalid_key},1,1,1,1,1,1,1,1"]
                )
            },
        )
        with pytest.raises(DataError, match=invalid_key.split(",")[1]):
            inputs.read_table(spark, source, "panel_snapshot")
    with pytest.raises(MissingColumnError, match="visitor_arrivals"):
        inputs.read_table(
            spark,
            write_lake_files(tmp_path, {"panel_snapshot.csv": "country,month\n"}),
            "panel_snapshot",
        )


def test_exported_snapshot_round_trips_as_input(spark, awkward, out, tmp_path):
    mart_layer.export_panel_snapshot(spark, awkward, out)
    (folder,) = (
        get_layer(spark, out, "exports")
        .table("visitor_prediction_features_snapshot")
        .data_paths()
    )
    (tmp_path / "panel_snapshot.csv").symlink_to(folder)
    assert_matches_sql(
        exploration.panel_null_profile(spark, str(tmp_path)),
        awkward,
        exploration_sql.NULL_PROFILE,
    )
    job = time_series.seasonal_naive_scores
    assert_rows_equal(job(spark, str(tmp_path)), to_tuples(job(spark, awkward)))


def test_builds_panel_from_landed_files_only(spark, awkward, tmp_path, out):
    files = dict(
        to_tuples(
            pq.read_table(f"{awkward}/lake_files.parquet", columns=["path", "body"])
        )
    )
    source = write_lake_files(tmp_path / "bucket", files)
    for name in ("country_codes", "currency_codes", "fx_metadata", "country_aliases"):
        rows = pq.read_table(f"{awkward}/{name}.parquet")
        if "line_no" in rows.column_names:
            rows = rows.sort_by("line_no").drop_columns("line_no")
        pyarrow.csv.write_csv(rows, Path(source, LOOKUP_FILES.get(name, f"{name}.csv")))
    panel = mart_layer.run_lake_to_panel(spark, source, out)
    assert_matches_sql(panel.drop("row_id"), awkward, mart_layer_sql.MART_FROM_LAKE)
