"""Test the CLI and the invariants shared by all jobs."""

import inspect

import pyarrow.parquet as pq
import pytest

from panelkit import cli
from panelkit.plans.workspace import get_layer
from tests import awkward_tables

PANEL_JOBS = [
    name
    for name, job in cli.discover_jobs().items()
    if job.__module__.rpartition(".")[2]
    in ("feature_tables", "exploration", "driver_analysis", "time_series")
]


def test_every_job_has_docstring_and_requires_only_a_source():
    for job in cli.discover_jobs().values():
        assert job.__doc__
        assert all(
            p.default is not p.empty
            for p in list(inspect.signature(job).parameters.values())[2:]
        )


def test_persists_result_of_job_without_output_tables(spark, awkward, out, capsys):
    assert (
        cli.main(
            [
                "top_countries_by_arrivals",
                "--source",
                awkward,
                "--out",
                out,
                "--show",
                "1",
            ]
        )
        == 0
    )
    assert "Crowded" in capsys.readouterr().out
    assert (
        get_layer(spark, out, "results").read("top_countries_by_arrivals").count() == 12
    )


def test_parses_parameters_using_type_of_default_value(spark, awkward, out):
    common_args = ["--source", awkward, "--out", out, "--show", "0", "--set"]
    assert cli.main(["plan_holiday_downloads", *common_args, "last_year=1976"]) == 0
    assert {
        row.year
        for row in get_layer(spark, out, "results")
        .read("plan_holiday_downloads")
        .collect()
    } == {1975, 1976}
    assert (
        cli.main(["ingest_new_holiday_files", *common_args, "first_before=2030-01-01"])
        == 0
    )
    assert {
        row.run_no
        for row in get_layer(spark, out, "raw").read("holiday_manifest").collect()
    } == {1}
    for invalid_arg in ("last_year=soon", "first_year=1976"):
        with pytest.raises(SystemExit):
            cli.main(["plan_holiday_downloads", *common_args, invalid_arg])


def test_data_error_prints_message_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert cli.main(["stage_gdp_monthly", "--source", str(tmp_path)]) == 1
    assert "has no table gdp_wide" in capsys.readouterr().err


@pytest.mark.parametrize("name", PANEL_JOBS)
def test_job_handles_empty_panel(spark, tmp_path, name):
    pq.write_table(
        awkward_tables.PANEL_SCHEMA.empty_table(), tmp_path / "panel_snapshot.parquet"
    )
    awkward_tables.save(
        tmp_path,
        arrivals_wide=awkward_tables.table("data_series _2024jan", [("Alpha", "1")]),
    )
    cli.discover_jobs()[name](spark, str(tmp_path)).collect()
