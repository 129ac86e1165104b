"""Parsers for complete JSON and CSV documents stored in string columns."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.evaluation import with_columns_evaluated_once
from panelkit.functions.text import quoted

_END_SENTINEL = "panelkit:end-of-document"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
}

# Possessive quantifiers prevent recursion in the JVM regex engine, regardless of field length.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"
_LONG_INTEGER = r"-?[0-9]{39,}+(?![.eE])"
_UP_TO_LONG_INTEGER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|(?!{_LONG_INTEGER})[0-9.eE+-]++)*+)({_LONG_INTEGER})'


def _wrap_with_sentinel(json_column: str, sentinel: object) -> Column:
    """Build a JSON object whose ``items`` array holds the document followed by ``sentinel``.

    Spark ignores anything after the first JSON value. The sentinel is the second item only if
    the document is a single value with no trailing content.
    """
    return F.concat(
        F.lit('{"items":['), F.col(json_column), F.lit(f",{json.dumps(sentinel)}]}}")
    )


def _parse_variant(df: DataFrame, text: Column) -> Column:
    # Keeping the last value of a duplicate key can only be enabled through a session config.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text)


def with_parsed_json(df: DataFrame, json_column: str, output_column: str) -> DataFrame:
    """Parse ``json_column`` as strict JSON into a variant column, which is null for invalid documents."""
    parsed_df = with_columns_evaluated_once(
        df, marked=_parse_variant(df, _wrap_with_sentinel(json_column, _END_SENTINEL))
    )
    is_valid = F.try_variant_get("marked", "$.items[1]", "string") == _END_SENTINEL
    return parsed_df.withColumn(
        output_column,
        F.when(is_valid, F.try_variant_get("marked", "$.items[0]", "variant")),
    ).drop("marked")


def quote_long_integers(json_column: str) -> Column:
    """Quote JSON integers that would lose precision in a variant. Return null if the text has no 39-digit run."""
    return F.when(
        F.col(json_column).rlike("[0-9]{39}"),
        F.regexp_replace(json_column, _UP_TO_LONG_INTEGER, '$1"$2"'),
    )


def with_parsed_json_array(
    df: DataFrame, json_column: str, field_types: Mapping[str, str], output_column: str
) -> DataFrame:
    """Parse a strict JSON array into structs defined by ``field_types``, whose first field must be a string.

    Non-object elements become null, and the result is null if the document is not a valid array.
    ``from_json`` skips unlisted fields and is about twice as fast as building a variant, but fails
    on elements that don't match the schema. Only the documents it rejects fall back to variant parsing.
    """
    first_field = next(iter(field_types))
    fields_ddl = ", ".join(
        f"{quoted(field)}:{sql_type}" for field, sql_type in field_types.items()
    )
    wrapped_json = _wrap_with_sentinel(json_column, [{first_field: _END_SENTINEL}])
    items_schema = f"array<array<struct<{fields_ddl}>>>"
    parsed_df = with_columns_evaluated_once(
        df,
        marked=F.from_json(
            wrapped_json, f"items {items_schema}, refused string", _STRICT_JSON_OPTIONS
        ),
    )
    fallback_items = F.try_variant_get(
        _parse_variant(df, wrapped_json), "$.items", items_schema
    )
    items = F.when(F.col("marked.refused").isNull(), F.col("marked.items")).otherwise(
        fallback_items
    )
    is_valid = F.get(F.get("marked", 1), 0)[first_field] == _END_SENTINEL
    return (
        with_columns_evaluated_once(parsed_df, marked=items)
        .withColumn(output_column, F.when(is_valid, F.get("marked", 0)))
        .drop("marked")
    )


def json_scalar(variant: Column, sql_type: str) -> Column:
    """Extract a 'string' or 'boolean' from a variant. Other JSON types return null instead of being coerced."""
    return F.when(
        F.schema_of_variant(variant) == sql_type.upper(), variant.try_cast(sql_type)
    )


def json_text(variant: Column) -> Column:
    """Serialize a variant to a JSON string, mapping JSON null to SQL null."""
    return F.nullif(F.to_json(variant), F.lit("null"))


def csv_records(csv_text: Column | str) -> Column:
    """Split a CSV document into records, preserving quoted line breaks and skipping empty lines."""
    return F.regexp_extract_all(csv_text, F.lit(_RECORD), 1)


def csv_first_record(csv_text: Column | str) -> Column:
    """Extract the header record without parsing the rest. Return null for an empty document."""
    return F.nullif(F.regexp_extract(csv_text, _RECORD, 1), F.lit(""))


def split_csv_fields(record: Column) -> Column:
    """Split a CSV record into fields without unquoting them."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",", -1)
    )


def csv_unquoted(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )
