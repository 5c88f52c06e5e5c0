"""Aggregate event-level history into engagement rollups.

Every metric is a sum, minimum or maximum, so rollups can be merged in any order and hot keys benefit from map-side
partial aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, min_by

from mailwake import schemas
from mailwake.functions.actions import is_activity_type, event_time_if_type
from mailwake.operators.contacts import attach_contacts
from mailwake.operators.upsert import MergeRule, upsert
from mailwake.vocabulary import BOUNCE, CLICK, MAIL_KEY, OPEN, SEND, UNSUBSCRIBE

MESSAGE_KEY = ("contact_id", "message_id")

ROLLUP_RULES = {
    "first_sent_at": MergeRule.LEAST,
    "opened_count": MergeRule.ADD,
    "opened_at_first": MergeRule.LEAST,
    "opened_at_last": MergeRule.GREATEST,
    "clicked_count": MergeRule.ADD,
    "clicked_at_first": MergeRule.LEAST,
    "clicked_at_last": MergeRule.GREATEST,
    "last_opt_out_at": MergeRule.GREATEST,
    "last_bounce_at": MergeRule.GREATEST,
    "bounced": MergeRule.GREATEST,
}

MESSAGE_TOTAL_RULES = {
    "sent_at": MergeRule.LEAST,
    "bounced_at": MergeRule.LEAST,
    "opened_at": MergeRule.LEAST,
    "opened_count": MergeRule.ADD,
    "clicked_at": MergeRule.LEAST,
    "clicked_count": MergeRule.ADD,
}


def first_send(activities: DataFrame, keys: Sequence[str] = MAIL_KEY) -> DataFrame:
    """Return the earliest send time for each key with at least one send."""
    return (
        activities.filter(is_activity_type(SEND)).groupBy(*keys).agg(_first_send_agg())
    )


def open_rollup(activities: DataFrame, keys: Sequence[str] = MAIL_KEY) -> DataFrame:
    """Return the open count and the first and last open times for each key with at least one open."""
    return (
        activities.filter(col("opened_count") > 0)
        .groupBy(*keys)
        .agg(*_count_first_last_aggs("opened"))
    )


def click_rollup(activities: DataFrame, keys: Sequence[str] = MAIL_KEY) -> DataFrame:
    """Return the click count and the first and last click times for each key with at least one click."""
    return (
        activities.filter(col("clicked_count") > 0)
        .groupBy(*keys)
        .agg(*_count_first_last_aggs("clicked"))
    )


def last_optout_and_bounce(
    activities: DataFrame, keys: Sequence[str] = MAIL_KEY
) -> DataFrame:
    """Return the latest opt-out and hard bounce times for each key that has either."""
    return (
        activities.filter(is_activity_type(UNSUBSCRIBE, BOUNCE))
        .groupBy(*keys)
        .agg(*_opt_out_and_bounce_aggs())
    )


def send_open_click_rollup(
    activities: DataFrame, keys: Sequence[str] = MAIL_KEY
) -> DataFrame:
    """Aggregate first send, opens and clicks per key. Also supports streaming DataFrames in update output mode."""
    return (
        activities.filter(is_activity_type(SEND, OPEN, CLICK))
        .groupBy(*keys)
        .agg(*_send_open_click_aggs())
    )


def engagement_rollup(
    activities: DataFrame, keys: Sequence[str] = MAIL_KEY
) -> DataFrame:
    """Aggregate first send, opens, clicks, opt-outs and bounces per key in a single pass."""
    return activities.groupBy(*keys).agg(
        *_send_open_click_aggs(), *_opt_out_and_bounce_aggs()
    )


def merge_engagement(
    rollup: DataFrame, activities: DataFrame, keys: Sequence[str] = MAIL_KEY
) -> DataFrame:
    """Merge new events into an engagement rollup. The events must not already be counted in it."""
    return upsert(rollup, engagement_rollup(activities, keys), keys, ROLLUP_RULES)


def merge_reading_totals(
    totals: DataFrame, activities: DataFrame, keys: Sequence[str] = MAIL_KEY
) -> DataFrame:
    """Merge new events into a :func:`send_open_click_rollup` result. The events must not already be counted in it."""
    rules = {
        name: rule for name, rule in ROLLUP_RULES.items() if name in totals.columns
    }
    return upsert(totals, send_open_click_rollup(activities, keys), keys, rules)


def engagement_summary(activities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build the reporting table: email, message name, first event times and counts per contact and message."""
    metric_aggs = (rule.fold(name) for name, rule in MESSAGE_TOTAL_RULES.items())
    first_message_name = min_by("message_name", "id").alias("message_name")
    totals = (
        _as_message_totals(activities)
        .groupBy(*MESSAGE_KEY)
        .agg(first_message_name, *metric_aggs)
    )
    return attach_contacts(totals, contacts).select(
        "contact_id",
        "contact_email",
        "message_id",
        "message_name",
        *MESSAGE_TOTAL_RULES,
    )


def merge_message_totals(totals: DataFrame, activities: DataFrame) -> DataFrame:
    """Merge new events into per-contact, per-message totals. The events must not already be counted in them."""
    existing_totals = totals.select(schemas.MESSAGE_TOTALS.names)
    return upsert(
        existing_totals,
        _as_message_totals(activities),
        MESSAGE_KEY,
        MESSAGE_TOTAL_RULES,
    )


def _as_message_totals(activities: DataFrame) -> DataFrame:
    type_by_column = {
        "sent_at": SEND,
        "bounced_at": BOUNCE,
        "opened_at": OPEN,
        "clicked_at": CLICK,
    }
    return activities.withColumns(
        {
            name: event_time_if_type(activity_type)
            for name, activity_type in type_by_column.items()
        }
    )


def _first_send_agg() -> Column:
    return F.min(event_time_if_type(SEND)).alias("first_sent_at")


def _count_first_last_aggs(prefix: str) -> list[Column]:
    agg_funcs = {
        f"{prefix}_count": F.sum,
        f"{prefix}_at_first": F.min,
        f"{prefix}_at_last": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _send_open_click_aggs() -> list[Column]:
    return [
        _first_send_agg(),
        *_count_first_last_aggs("opened"),
        *_count_first_last_aggs("clicked"),
    ]


def _opt_out_and_bounce_aggs() -> list[Column]:
    return [
        F.max(event_time_if_type(UNSUBSCRIBE)).alias("last_opt_out_at"),
        F.max(event_time_if_type(BOUNCE)).alias("last_bounce_at"),
        bool_or(is_activity_type(BOUNCE)).alias("bounced"),
    ]
