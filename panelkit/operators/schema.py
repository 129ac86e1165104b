"""Resolve and validate columns in inputs whose headers vary between deliveries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from panelkit.errors import MissingColumnError
from panelkit.functions.text import WHITESPACE, quoted


def strip_column_names(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from column names."""
    names = [name.strip(WHITESPACE) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def resolve_column_name(df: DataFrame, candidates: Sequence[str]) -> str:
    """Return the original column name for the first matching candidate, ignoring surrounding whitespace."""
    original_names = {name.strip(WHITESPACE): name for name in reversed(df.columns)}
    for candidate in candidates:
        if candidate in original_names:
            return original_names[candidate]
    raise MissingColumnError(
        f"None of the columns {list(candidates)} is among {df.columns[:20]}"
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``MissingColumnError`` listing the missing columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"The columns {missing} are not among {df.columns[:20]}"
        )
    return df


def select_header_variant(
    df: DataFrame,
    variants: Sequence[Sequence[str]],
    keep: Sequence[str] = (),
    by_position: bool = False,
) -> DataFrame:
    """Select the first header variant whose columns are all present, renaming them to ``variants[0]``.

    ``keep`` lists additional columns to pass through if present. With ``by_position``, columns are
    mapped by position when no variant matches.
    """
    df = strip_column_names(df)
    available = [name for name in df.columns if name not in keep]
    fallback = (
        [available[: len(variants[0])]]
        if by_position and len(available) >= len(variants[0])
        else []
    )
    matched = next(
        (names for names in [*variants, *fallback] if set(names) <= set(available)),
        None,
    )
    if matched is None:
        raise MissingColumnError(
            f"Expected one of the headers {list(variants)}, found {available[:20]}"
        )
    renamed = (F.col(quoted(old)).alias(new) for old, new in zip(matched, variants[0]))
    return df.select(*(name for name in keep if name in df.columns), *renamed)


def get_numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def build_keyed_schema(
    df: DataFrame, keys: Sequence[str], fields_ddl: str
) -> StructType:
    """Build a nullable schema for per-group results: the ``keys`` of ``df``, followed by ``fields_ddl``."""
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(fields_ddl)]
    ).toNullable()


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match ``schema`` exactly."""
    target_schema = StructType.fromDDL(schema)
    return require_columns(df, target_schema.names).to(target_schema)
