"""Build the response feed, which records each contact's action on an email with its time and campaign."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    count_if,
    date_format,
    datediff,
    greatest,
    isnull,
    least,
    lit,
    when,
    xxhash64,
)

from mailwake import schemas
from mailwake.functions.times import truncate_to_month
from mailwake.operators.columns import format_feed_times, with_action_codes
from mailwake.operators.contacts import (
    LOOKUP_COLUMNS,
    attach_contacts,
    build_contact_lookup,
)
from mailwake.operators.events import accept_events, filter_load_window
from mailwake.operators.forwards import to_deliveries
from mailwake.operators.joins import KeyBloomFilter, lookup
from mailwake.periods import DateWindow
from mailwake.session import add_optimizer_barrier
from mailwake.vocabulary import BOUNCE, CAMPAIGN_FIELDS

FILE_PREFIX = "daily_response_file"


def filter_export_window(
    df: DataFrame, time_column: str, window: DateWindow
) -> DataFrame:
    """Keep the rows in a half-open window, so that adjacent exports have no overlaps or gaps."""
    return df.filter(window.holds(time_column))


def event_responses(activities: DataFrame) -> DataFrame:
    """Project stored events to responses: ``fact_table``, ``contact_id``, ``event_type`` and ``event_time``."""
    return _as_responses(activities, "activities", "activity_type", "sent_at")


def forward_responses(deliveries: DataFrame) -> DataFrame:
    """Project stored forwards to responses attributed to their recipients, with ``start_ts`` as the event time."""
    return _as_responses(deliveries, "deliveries", "delivery_type", "start_ts")


def union_responses(activities: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union event and forward responses, keeping duplicates, so that contacts are joined only once."""
    return event_responses(activities).union(forward_responses(deliveries))


def join_responses_to_contacts(
    responses: DataFrame, contacts: DataFrame, window: DateWindow
) -> DataFrame:
    """Inner join a window's responses to their contacts, dropping responses with no matching contact."""
    in_window = filter_export_window(responses, "event_time", window)
    return lookup(
        in_window, contacts.select("contact_id", *LOOKUP_COLUMNS), "contact_id"
    )


def project_response_rows(
    responses: DataFrame, *leading_columns: str, clock: str = "24h"
) -> DataFrame:
    """Format contact-enriched responses as the feed's eight string columns, preceded by any ``leading_columns``."""
    df = with_action_codes(responses, "event_type").withColumnRenamed(
        "event_time", "action_date"
    )
    df = format_feed_times(df, ["rundate", "action_date"], clock)
    return df.select(*leading_columns, *schemas.RESPONSE_FEED.names).fillna(
        "", schemas.RESPONSE_FEED.names
    )


def raw_event_responses(
    feed: DataFrame, profiles: DataFrame, window: DateWindow
) -> DataFrame:
    """Return the responses that loading a window of raw events would store."""
    accepted = accept_events(filter_load_window(feed, "activity_ts", window), profiles)
    return _as_responses(accepted, "activities", "activity_type", "activity_ts")


def response_feed(
    activity_feed: DataFrame,
    delivery_feed: DataFrame,
    profiles: DataFrame,
    contacts: DataFrame,
    window: DateWindow,
    *,
    fields: Mapping[str, str] = CAMPAIGN_FIELDS,
    clock: str = "24h",
    first_recipient_only: bool = False,
) -> DataFrame:
    """Build a window's response feed directly from raw provider data, as a single lazy plan with no writes."""
    forwards = forward_responses(
        to_deliveries(delivery_feed, window, first_recipient_only)
    )
    responses = raw_event_responses(activity_feed, profiles, window).union(forwards)
    contact_lookup = build_contact_lookup(contacts, profiles, fields)
    return project_response_rows(
        attach_contacts(responses, contact_lookup), clock=clock
    )


def hard_bounced_contacts(contacts: DataFrame) -> DataFrame:
    """Return one Hard Bounce feed row per contact with a positive ``hard_bounce_count``, dated by the last bounce."""
    bounced = contacts.filter(col("hard_bounce_count") > 0)
    return project_response_rows(
        bounced.withColumns(
            {"event_type": lit(BOUNCE), "event_time": col("hard_bounce_last_date")}
        )
    )


def diff_feeds(published: DataFrame, current: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the feeds, with ``published_lines`` and ``current_lines``.

    The feeds are scanned twice to avoid shuffling the contents of unchanged rows. The first pass sums signed checksums
    per row hash, so unchanged rows cancel out; two different rows would need a 96-bit hash collision to do so. The
    second pass groups by all columns and counts only the rows whose hash may have a nonzero sum. Both passes use
    partial aggregation, so heavily duplicated rows are combined before the shuffle.
    """
    columns = schemas.RESPONSE_FEED.names
    combined = published.selectExpr(*columns, "true AS was_sent").union(
        current.selectExpr(*columns, "false")
    )
    # Spark's hash functions skip nulls, so include a null indicator for each column.
    hash_inputs = [*columns, *map(isnull, columns)]
    hashed = combined.withColumn("line_hash", xxhash64(*hash_inputs))
    checksum = F.hash(*hash_inputs).cast("long") * 2 + 1
    net_checksum = F.sum(checksum * when(col("was_sent"), 1).otherwise(-1))
    changed_hashes = (
        hashed.groupBy("line_hash")
        .agg(net_checksum.alias("balance"))
        .filter("balance <> 0")
    )
    candidates = KeyBloomFilter(changed_hashes, ["line_hash"]).maybe_in(
        add_optimizer_barrier(hashed)
    )
    counts = count_if("was_sent").alias("published_lines"), count_if(
        ~col("was_sent")
    ).alias("current_lines")
    return (
        candidates.groupBy(*columns)
        .agg(*counts)
        .filter("published_lines <> current_lines")
    )


def slice_name(window: DateWindow, prefix: str = FILE_PREFIX) -> str:
    """Return a window's output name: the prefix followed by the start date."""
    return f"{prefix}_{window.start:%Y_%m_%d}"


def with_month_slices(
    df: DataFrame, time_column: str, window: DateWindow, prefix: str = FILE_PREFIX
) -> DataFrame:
    """Filter to a window and add the bounds, length and output name of each row's month slice."""
    month = truncate_to_month(time_column)
    start = greatest(month, lit(window.start))
    end = least(add_months(month, 1), lit(window.end))
    return filter_export_window(df, time_column, window).withColumns(
        {
            "slice_from": start,
            "slice_to": end,
            "slice_days": datediff(end, start),
            "slice_name": concat_ws("_", lit(prefix), date_format(start, "yyyy_MM_dd")),
        }
    )


def _as_responses(
    df: DataFrame, table_name: str, type_column: str, time_column: str
) -> DataFrame:
    return df.selectExpr(
        f"'{table_name}' AS fact_table",
        "contact_id",
        f"{type_column} AS event_type",
        f"{time_column} AS event_time",
    )
