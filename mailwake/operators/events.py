"""Validate, filter and normalize raw provider events into rows of the ``activities`` table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
    xxhash64,
)

from mailwake import schemas
from mailwake.functions.actions import is_activity_type, event_time_if_type
from mailwake.functions.text import has_value
from mailwake.functions.times import is_plausible_time, truncate_to_second
from mailwake.operators.joins import KeyBloomFilter, lookup
from mailwake.periods import DateWindow
from mailwake.vocabulary import (
    BOUNCE,
    CLICK,
    EVENT_TYPES,
    HARD_BOUNCE_TYPES,
    MAIL_KEY,
    OPEN,
)

# Deduplication key: stored rows that match on these columns describe the same event.
EVENT_KEY = (*MAIL_KEY, "activity_type", "sent_at")


def validate_types(
    types: Sequence[str], allowed_types: Sequence[str] = EVENT_TYPES
) -> tuple[str, ...]:
    """Return ``types`` deduplicated. Raise ``ValueError`` if it is empty or not a subset of ``allowed_types``."""
    if not types or not set(types) <= set(allowed_types):
        raise ValueError(
            f"types must be chosen from {', '.join(allowed_types)}; got {types!r}"
        )
    return tuple(dict.fromkeys(types))


def filter_activity_types(
    feed: DataFrame, types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Keep events of the given types, which default to all tracked types."""
    return feed.filter(is_activity_type(*validate_types(types)))


def filter_load_window(
    feed: DataFrame, time_column: str, window: DateWindow, inclusive_end: bool = False
) -> DataFrame:
    """Keep rows within ``window``. With ``inclusive_end``, adjacent windows overlap at their midnight boundary."""
    if inclusive_end:
        return feed.filter(
            col(time_column).between(window.start.isoformat(), window.end.isoformat())
        )
    return feed.filter(window.holds(time_column))


def validate_activities(feed: DataFrame) -> DataFrame:
    """Add ``reject_reason``, naming the event's first missing id, or null if all three ids are present."""
    return feed.withColumn("reject_reason", _missing_id_reason())


def filter_hard_bounces(
    feed: DataFrame, hard_types: Sequence[str] = HARD_BOUNCE_TYPES
) -> DataFrame:
    """Drop all bounces except hard bounces. Other events pass through unchanged."""
    return feed.filter(~_is_bounce() | col("bounce_type").isin(*hard_types))


def keep_addressable_bounces(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Drop bounces for contacts that have no email in ``profiles``. Other events pass through unchanged.

    Bounces are a small fraction of the feed, so only they are joined.
    """
    bounces = lookup(
        feed.filter(_is_bounce()),
        _contact_ids_with_email(profiles),
        "contact_id",
        "left_semi",
    )
    return feed.filter(~_is_bounce()).unionByName(bounces)


def filter_profiles_for_bounces(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Keep only the profiles needed to validate the feed's bounces, so a small batch avoids shuffling the rest."""
    return lookup(
        profiles,
        feed.filter(_is_bounce()).select("contact_id").distinct(),
        "contact_id",
        "left_semi",
    )


def prefilter_events(feed: DataFrame, types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Apply the validation rules that do not require a profile lookup."""
    return filter_hard_bounces(
        filter_activity_types(feed, types).filter(has_mail_key())
    )


def accept_events(
    feed: DataFrame, profiles: DataFrame, types: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Keep events of tracked types with all three ids. Bounces must also be hard and have a contact with an email."""
    return keep_addressable_bounces(prefilter_events(feed, types), profiles)


def get_rejected_events(feed: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the raw events that every load rejects, with the first failed rule as ``reject_reason``."""
    validated = feed.withColumn(
        "reject_reason",
        coalesce(
            _reason_if_invalid(is_activity_type(*EVENT_TYPES), "untracked_type"),
            _reason_if_invalid(is_plausible_time("activity_ts"), "bad_time"),
            _missing_id_reason(),
        ),
    )
    addressable_ids = _contact_ids_with_email(profiles).withColumn(
        "_addressable", lit(True)
    )
    bounces = lookup(
        validated.filter(_is_bounce() & isnull("reject_reason")),
        addressable_ids,
        "contact_id",
        "left",
    )
    bounce_reason = coalesce(
        _reason_if_invalid(col("_addressable"), "bounce_without_email"),
        _reason_if_invalid(
            col("bounce_type").isin(*HARD_BOUNCE_TYPES), "not_hard_bounce"
        ),
    )
    validated_bounces = bounces.withColumn("reject_reason", bounce_reason).drop(
        "_addressable"
    )
    return validated.unionByName(validated_bounces).filter(isnotnull("reject_reason"))


def attach_message_names(df: DataFrame, messages: DataFrame) -> DataFrame:
    """Add ``message_name``, which is null for messages that the provider no longer lists."""
    return lookup(
        df, messages.select("message_id", "message_name"), "message_id", "left"
    )


def normalize_activities(feed: DataFrame) -> DataFrame:
    """Map raw events one-to-one to the ``activities`` schema. ``message_name`` is kept if present."""
    df = feed.withColumns(
        {"id": col("seq"), "sent_at": truncate_to_second("activity_ts")}
    )
    for prefix, activity_type in (("opened", OPEN), ("clicked", CLICK)):
        event_time = event_time_if_type(activity_type)
        event_count = (
            when(is_activity_type(activity_type), 1).otherwise(0).cast("bigint")
        )
        df = df.withColumns(
            {
                f"{prefix}_count": event_count,
                f"{prefix}_at_first": event_time,
                f"{prefix}_at_last": event_time,
            }
        )
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(name for name in schemas.ACTIVITIES.names if name in existing_columns)
    )


def to_activities(
    feed: DataFrame, messages: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Filter to valid events, add message names and normalize to the ``activities`` schema."""
    return normalize_activities(
        attach_message_names(accept_events(feed, profiles), messages)
    )


def dedupe_activities(activities: DataFrame) -> DataFrame:
    """Deduplicate on ``EVENT_KEY``, keeping the lowest-id row and recording the row count as ``copies``.

    Genuine repeats with the same timestamp are indistinguishable from double-loaded rows and are merged too, so loads
    never deduplicate by default. Most events are unique, so key hashes are counted first and a Bloom filter limits
    the full-row shuffle to possible duplicates.
    """
    hashed = activities.withColumn("_event_hash", xxhash64(*EVENT_KEY))
    duplicate_filter = KeyBloomFilter(
        hashed.groupBy("_event_hash").count().filter("count > 1"), ["_event_hash"]
    )
    non_key_columns = [name for name in activities.columns if name not in EVENT_KEY]
    first_value_aggs = (min_by(name, "id").alias(name) for name in non_key_columns)
    deduplicated = (
        duplicate_filter.maybe_in(hashed)
        .groupBy(*EVENT_KEY)
        .agg(*first_value_aggs, count("*").alias("copies"))
    )
    unique_events = duplicate_filter.not_in(hashed).select(
        *activities.columns, lit(1).cast("long").alias("copies")
    )
    return unique_events.unionByName(deduplicated)


def has_mail_key() -> Column:
    """Return a predicate that is true when the contact, message and delivery ids are all non-empty."""
    return has_value("contact_id") & has_value("message_id") & has_value("delivery_id")


def _missing_id_reason() -> Column:
    return coalesce(
        *(_reason_if_invalid(has_value(name), f"no_{name}") for name in MAIL_KEY)
    )


def _reason_if_invalid(is_valid: Column, reason: str) -> Column:
    return when(is_valid, None).otherwise(reason)


def _is_bounce() -> Column:
    return expr(f"activity_type <=> {BOUNCE!r}")


def _contact_ids_with_email(profiles: DataFrame) -> DataFrame:
    return profiles.filter(has_value("email")).select("contact_id").distinct()
