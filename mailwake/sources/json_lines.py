"""Parsers for the provider's raw JSON Lines data. Malformed lines never fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    max_by,
    md5,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from mailwake import schemas
from mailwake.functions.text import has_value
from mailwake.operators.columns import normalize_timestamps
from mailwake.operators.contacts import pivot_contact_fields

OK = "ok"
BAD_JSON = "bad_json"
BAD_TIME = "bad_time"

# Mappings from the provider's JSON keys to column names.
ACTIVITY_KEYS = {
    "id": "activity_id",
    "activityDate": "activity_ts",
    "trackingType": "activity_type",
    "contactId": "contact_id",
    "messageId": "message_id",
    "deliveryId": "delivery_id",
    "bounceType": "bounce_type",
}
DELIVERY_KEYS = {
    "id": "delivery_id",
    "start": "start_ts",
    "messageId": "message_id",
    "type": "delivery_type",
    "status": "status",
}
PROFILE_KEYS = {"id": "contact_id", "email": "email"}

ACTIVITY_JSON_SCHEMA = schemas.build_string_schema(ACTIVITY_KEYS)
# Array elements are first read as strings, so one malformed element does not invalidate the others.
DELIVERY_JSON_SCHEMA = schemas.extend_schema(
    schemas.build_string_schema(DELIVERY_KEYS), recipients=ArrayType(schemas.STRING)
)
PROFILE_JSON_SCHEMA = schemas.extend_schema(
    schemas.build_string_schema(PROFILE_KEYS), fields=ArrayType(schemas.STRING)
)
RECIPIENT_JSON_SCHEMA = schemas.build_string_schema(["type", "id"])
FIELD_JSON_SCHEMA = schemas.build_string_schema(["fieldId", "content"])

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_activity_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each activity line into a typed row with its ``line_id``, ``body`` and ``outcome``."""
    events_df = normalize_timestamps(
        _parse_lines(lines_df, "activity", ACTIVITY_JSON_SCHEMA, ACTIVITY_KEYS),
        ["activity_ts"],
    )
    has_invalid_timestamp = (col("outcome") == OK) & isnull("activity_ts")
    return events_df.withColumn(
        "outcome", when(has_invalid_timestamp, BAD_TIME).otherwise(col("outcome"))
    )


def parse_delivery_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each delivery line into a typed row, with ``recipients`` matching the delivery feed schema."""
    deliveries_df = normalize_timestamps(
        _parse_lines(lines_df, "delivery", DELIVERY_JSON_SCHEMA, DELIVERY_KEYS),
        ["start_ts"],
    )
    return deliveries_df.withColumn(
        "recipients",
        _parse_json_entries("recipients", RECIPIENT_JSON_SCHEMA, schemas.DELIVERY_FEED),
    )


def parse_profile_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each contact line into a typed row, with ``custom_fields`` matching the contact profile schema."""
    profiles_df = _parse_lines(
        lines_df,
        "contact",
        PROFILE_JSON_SCHEMA,
        {**PROFILE_KEYS, "fields": "custom_fields"},
    )
    return profiles_df.withColumn(
        "custom_fields",
        _parse_json_entries(
            "custom_fields", FIELD_JSON_SCHEMA, schemas.CONTACT_PROFILES
        ),
    )


def explode_recipients(deliveries_df: DataFrame) -> DataFrame:
    """Explode parsed deliveries to one row per recipient, numbered from 1. A delivery with none gets one row numbered 0."""
    exploded_df = deliveries_df.select(
        "*", posexplode_outer("recipients").alias("_position", "_entry")
    )
    recipient_no = coalesce(col("_position") + 1, lit(0)).alias("recipient_no")
    return exploded_df.select(
        "line_id", recipient_no, *DELIVERY_KEYS.values(), "_entry.*"
    )


def get_latest_profiles(profiles_df: DataFrame) -> DataFrame:
    """Return the latest profile for each contact by ``line_id``, with its campaign fields as string columns."""
    pivoted_df = pivot_contact_fields(profiles_df.filter(has_value("contact_id")))
    profile_struct = struct(
        "line_id",
        "email",
        "campaign_cd",
        "cell_cd",
        col("rundate").alias("rundate_text"),
    )
    latest_df = pivoted_df.groupBy("contact_id").agg(
        max_by(profile_struct, "line_id").alias("_latest")
    )
    return latest_df.select("contact_id", "_latest.*")


def _parse_lines(
    lines_df: DataFrame, feed: str, schema: StructType, column_mapping: dict[str, str]
) -> DataFrame:
    parsed_df = lines_df.filter(col("feed") == feed).withColumn(
        "_record", _parse_json_object("body", schema)
    )
    outcome = when(isnull("_record"), BAD_JSON).otherwise(OK).alias("outcome")
    return parsed_df.select("line_id", "body", outcome, "_record.*").withColumnsRenamed(
        column_mapping
    )


def _parse_json_object(column: str, schema: StructType) -> Column:
    """Parse the column into a struct if it contains exactly one JSON object, otherwise return null.

    Spark stops parsing after the first object and ignores trailing content. Wrapping the input as the first element of
    a two-element array requires a comma right after the object, so a single pass both parses and validates it. The
    second element is a sentinel holding the input's own digest, which the input cannot forge.
    """
    digest = md5(column)
    wrapped_json = concat(lit("["), column, lit(',{"_digest":"'), digest, lit('"}]'))
    items = from_json(
        wrapped_json,
        f"array<{schemas.extend_schema(schema, _digest=schemas.STRING).simpleString()}>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_record(parsed: Column) -> Column:
        is_valid = (size(parsed) == 2) & (get(parsed, 1)["_digest"] == digest)
        return when(is_valid, parsed[0].dropFields("_digest"))

    # Passing the array through a higher-order function stops Spark from re-parsing the JSON for each reference.
    return transform(array(items), extract_record)[0]


def _parse_json_entries(
    column: str, element_schema: StructType, table_schema: StructType
) -> Column:
    """Parse an array of JSON strings to the column's type in ``table_schema``. Non-object elements get null fields."""
    parsed = transform(
        column,
        lambda json_text: from_json(
            json_text, element_schema.simpleString(), _STRICT_JSON_OPTIONS
        ),
    )
    return parsed.cast(table_schema[column].dataType.simpleString())
