"""Read and write provider extracts landed as Parquet, JSON Lines or CSV. All formats yield the same rows."""

from collections.abc import Sequence
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mailwake import schemas
from mailwake.operators.events import validate_types, filter_activity_types
from mailwake.sources.delimited import LOSSLESS_CSV_OPTIONS
from mailwake.vocabulary import EVENT_TYPES

FORMAT_OPTIONS = {"parquet": {}, "json": {}, "csv": LOSSLESS_CSV_OPTIONS}

# Spark's default format would truncate timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_landed(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write an extract to a new directory. In CSV, null is an empty field and ``''`` is a quoted empty field."""
    df.write.options(
        timestampFormat=_TIME_FORMAT, **_get_format_options(file_format)
    ).save(path, file_format)


def get_read_options(file_format: str) -> dict[str, object]:
    """Return reader options that round-trip landed values exactly.

    Spark also reads a quoted empty CSV field as null unless ``nullValue`` is non-empty, so it is set to a random
    sentinel that no file contains.
    """
    return {
        **_get_format_options(file_format),
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    }


def read_landed(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read landed files with an explicit schema. A record that does not match the schema fails the job."""
    return (
        spark.read.options(**get_read_options(file_format))
        .load(path, file_format, schema)
        .selectExpr(*schema.names)
    )


def read_activity_feed(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    start: date | datetime | None = None,
    end: date | datetime | None = None,
    types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Read landed events of the given tracked types between ``start`` and ``end``, inclusive."""
    types = validate_types(types)
    feed_df = filter_activity_types(
        read_landed(spark, path, schemas.ACTIVITY_FEED, file_format), types
    )
    if start is not None:
        feed_df = feed_df.filter(col("activity_ts") >= start.isoformat())
    if end is not None:
        feed_df = feed_df.filter(col("activity_ts") <= end.isoformat())
    return feed_df


def read_delivery_feed(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read landed deliveries with their recipient arrays. CSV is unsupported because it cannot store arrays."""
    return read_landed(spark, path, schemas.DELIVERY_FEED, file_format)


def read_contact_profiles(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    ids: DataFrame | None = None,
) -> DataFrame:
    """Read landed profiles with their custom fields, optionally filtered to the ``contact_id`` values in ``ids``."""
    profiles_df = read_landed(spark, path, schemas.CONTACT_PROFILES, file_format)
    return (
        profiles_df
        if ids is None
        else profiles_df.join(
            ids.select("contact_id").distinct(), "contact_id", "left_semi"
        )
    )


def _get_format_options(file_format: str) -> dict[str, object]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {', '.join(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[file_format]
