"""Parse raw API responses whose records are nested under ``result.records``."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.documents import quote_long_integers, with_parsed_json
from panelkit.functions.evaluation import with_columns_evaluated_once

ARRIVALS = "monthly_visitor_arrivals_markets"
AIRCRAFT = "monthly_aircraft_passengers"
HOTELS = "monthly_average_hotel_rates"
TRAFFIC = "average_traffic_volume_entering"
DATASETS = (ARRIVALS, AIRCRAFT, HOTELS, TRAFFIC)


def filter_response_files(lake: DataFrame, *datasets: str) -> DataFrame:
    """Return the JSON files directly under each dataset's directory."""
    path = F.col("path")
    in_dataset_dir = reduce(
        or_, (path.startswith(f"raw/{dataset}/") for dataset in datasets)
    )
    return lake.filter(in_dataset_dir & path.rlike(r"\Araw/[^/]*/[^/]*\.json\z"))


def records(files: DataFrame) -> DataFrame:
    """Return one row per response record: path, record_no, ``record`` (variant) and ``members`` (string map)."""
    quoted_df = with_columns_evaluated_once(files, quoted=quote_long_integers("body"))
    parsed_df = with_parsed_json(
        with_parsed_json(quoted_df, "body", "response"), "quoted", "exact"
    )
    record_arrays = (
        F.try_variant_get(name, "$.result.records", "array<variant>")
        for name in ("response", "exact")
    )
    field_map = F.try_variant_get(
        F.coalesce(F.get("exact", "index"), "record"), "$", "map<string,string>"
    )
    return (
        parsed_df.select("path", *record_arrays)
        .toDF("path", "elements", "exact")
        .select("path", "exact", F.posexplode("elements").alias("index", "record"))
        .select(
            "path",
            (F.col("index") + 1).alias("record_no"),
            "record",
            field_map.alias("members"),
        )
    )


def explode_record_fields(lake: DataFrame, dataset: str) -> DataFrame:
    """Return one row per field of each record, so that files can have different schemas.

    ``is_string`` distinguishes the string "5" from the number 5.
    """
    variant_values = F.map_values(
        F.try_variant_get("record", "$", "map<string,variant>")
    )
    fields = F.arrays_zip(
        F.map_keys("members"), F.map_values("members"), variant_values
    )
    is_string = (
        (F.schema_of_variant("member") == "STRING").eqNullSafe(True).alias("is_string")
    )
    return (
        records(filter_response_files(lake, dataset))
        .select("path", "record_no", F.inline(fields).alias("field", "value", "member"))
        .select(
            "path",
            "record_no",
            "field",
            F.lit(dataset).alias("dataset_name"),
            "value",
            is_string,
        )
    )
