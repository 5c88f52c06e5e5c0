"""Column conversions applied to DataFrames on ingest and export. None of them triggers a shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructField, StructType, TimestampType

from mailwake.functions.actions import action_code, action_description
from mailwake.functions.ids import pack_id, unpack_id
from mailwake.functions.text import null_to_empty
from mailwake.functions.times import format_time, parse_provider_time

DELIMITER = "|"


def convert_ids(df: DataFrame, columns: Mapping[str, str], to: str) -> DataFrame:
    """Convert ids to ``"binary"`` or back to ``"text"``. ``columns`` maps source columns to target columns."""
    converters = {"binary": pack_id, "text": unpack_id}
    if to not in converters:
        raise ValueError(f"ids convert to 'binary' or 'text', not to {to!r}")
    return df.withColumns(
        {target: converters[to](source) for source, target in columns.items()}
    )


def normalize_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse provider time strings or epoch seconds into second-precision timestamps; invalid values become null."""
    return df.withColumns({name: parse_provider_time(name) for name in columns})


def format_feed_times(
    df: DataFrame, columns: Iterable[str], clock: str = "24h"
) -> DataFrame:
    """Format timestamp columns as 24-hour or 12-hour strings; nulls become ``''``."""
    return df.withColumns(
        {name: null_to_empty(format_time(name, clock)) for name in columns}
    )


def with_action_codes(df: DataFrame, type_column: str) -> DataFrame:
    """Add the feed's ``action_type_desc`` and ``action_type_code``. Both are null for unmapped types."""
    return df.withColumns(
        {
            "action_type_desc": action_description(type_column),
            "action_type_code": action_code(type_column),
        }
    )


def fill_export_defaults(
    df: DataFrame, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast every column to string, replacing nulls with the column's entry in ``defaults``, or ``''``."""

    def to_export_string(field: StructField) -> Column:
        is_timestamp = isinstance(field.dataType, TimestampType)
        formatted = (
            format_time(field.name) if is_timestamp else col(field.name).cast("string")
        )
        return coalesce(formatted, lit((defaults or {}).get(field.name, "")))

    return df.withColumns({field.name: to_export_string(field) for field in df.schema})


def to_delimited_lines(df: DataFrame) -> DataFrame:
    """Concatenate each row into a delimited ``line``, without quoting or escaping. Nulls become empty fields."""
    return fill_export_defaults(df).select(
        concat_ws(DELIMITER, *df.columns).alias("line")
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select exactly the columns of ``schema``, filling missing columns from ``defaults`` or with null."""
    existing_columns = set(df.columns)
    missing_columns = {
        field.name: lit((defaults or {}).get(field.name)).cast(
            field.dataType.simpleString()
        )
        for field in schema
        if field.name not in existing_columns
    }
    return df.withColumns(missing_columns).selectExpr(*schema.names)
