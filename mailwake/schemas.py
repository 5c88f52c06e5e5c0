"""Schemas for provider feeds, warehouse tables and exported files."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
TIME = TimestampType()
DATE = DateType()
BOOLEAN = BooleanType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return build_schema(**dict.fromkeys(names, STRING))


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + build_schema(**columns).fields)


ACTIVITY_FEED = build_schema(
    seq=LONG,
    activity_id=STRING,
    activity_ts=TIME,
    activity_type=STRING,
    contact_id=STRING,
    message_id=STRING,
    delivery_id=STRING,
    bounce_type=STRING,
    received_at=TIME,
)

DELIVERY_FEED = build_schema(
    seq=LONG,
    delivery_id=STRING,
    start_ts=TIME,
    message_id=STRING,
    delivery_type=STRING,
    status=STRING,
    recipients=ArrayType(build_schema(recipient_type=STRING, recipient_id=STRING)),
    received_at=TIME,
)

CONTACT_PROFILES = build_schema(
    contact_id=STRING,
    email=STRING,
    custom_fields=ArrayType(build_schema(field_id=STRING, field_value=STRING)),
)

MESSAGES = build_schema(message_id=STRING, message_name=STRING)

LANDED_LINES = build_schema(line_id=LONG, feed=STRING, body=STRING)

# ``sent_at`` is the event timestamp for every activity type. ``id`` is the ``seq`` from the source feed.
ACTIVITIES = build_schema(
    id=LONG,
    contact_id=STRING,
    message_id=STRING,
    message_name=STRING,
    delivery_id=STRING,
    sent_at=TIME,
    opened_count=LONG,
    opened_at_first=TIME,
    opened_at_last=TIME,
    clicked_count=LONG,
    clicked_at_first=TIME,
    clicked_at_last=TIME,
    activity_type=STRING,
)

DELIVERIES = build_schema(
    delivery_id=STRING,
    start_ts=TIME,
    message_id=STRING,
    status=STRING,
    delivery_type=STRING,
    contact_id=STRING,
)

CONTACTS = build_schema(
    contact_id=STRING,
    contact_email=STRING,
    campaign_cd=STRING,
    cell_cd=STRING,
    rundate=TIME,
    first_name=STRING,
    last_name=STRING,
    status=STRING,
    msg_pref=STRING,
    contact_source=STRING,
    custom_source=STRING,
    created_at=TIME,
    soft_bounce_count=LONG,
    soft_bounce_last_date=TIME,
    hard_bounce_count=LONG,
    hard_bounce_last_date=TIME,
    is_valid=STRING,
    customer_number=STRING,
    added_at=TIME,
    modified_at=TIME,
)

MESSAGE_TOTALS = build_schema(
    contact_id=STRING,
    message_id=STRING,
    sent_at=TIME,
    bounced_at=TIME,
    opened_at=TIME,
    opened_count=LONG,
    clicked_at=TIME,
    clicked_count=LONG,
)

MAIL_TOTALS = build_schema(
    contact_id=STRING,
    message_id=STRING,
    delivery_id=STRING,
    first_sent_at=TIME,
    opened_count=LONG,
    opened_at_first=TIME,
    opened_at_last=TIME,
    clicked_count=LONG,
    clicked_at_first=TIME,
    clicked_at_last=TIME,
)

MAIL_ROLLUP = extend_schema(
    MAIL_TOTALS, last_opt_out_at=TIME, last_bounce_at=TIME, bounced=BOOLEAN
)

LEGACY_REPORTING = extend_schema(
    MESSAGE_TOTALS,
    contact_email=STRING,
    message_name=STRING,
    added_at=TIME,
    modified_at=TIME,
)

# ``message`` is the error message of a failed load. ``last_event_at`` is the load's high-water mark.
LOAD_LOG = build_schema(
    id=LONG,
    feed=STRING,
    event_type=STRING,
    window_from=DATE,
    window_to=DATE,
    last_event_at=TIME,
    total=LONG,
    message=STRING,
    started_at=TIME,
    modified_at=TIME,
    finished_at=TIME,
    export_started_at=TIME,
    export_finished_at=TIME,
)

# Response feed columns, in the order the downstream consumer expects.
RESPONSE_FEED = build_string_schema(
    [
        "contact_id",
        "contact_email",
        "campaign_cd",
        "cell_cd",
        "rundate",
        "action_type_desc",
        "action_type_code",
        "action_date",
    ]
)

# A feed row with its published and expected occurrence counts.
FEED_CORRECTIONS = extend_schema(
    RESPONSE_FEED, published_lines=LONG, current_lines=LONG
)
