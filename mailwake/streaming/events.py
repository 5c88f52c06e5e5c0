"""Stateful transformations on a stream of raw events ordered by ``received_at``.

Relying on a watermark alone would make results depend on micro-batch boundaries, and a single event dated years ahead
would advance it past all other events. Lateness is therefore determined from each row's own timestamps, and the
watermark is only used to evict state that no on-time row can still need.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_seconds,
    window,
)

from mailwake.functions.actions import is_activity_type
from mailwake.functions.text import has_value
from mailwake.functions.times import seconds_between, shift_time, truncate_to_second
from mailwake.operators.events import (
    filter_activity_types,
    filter_hard_bounces,
    has_mail_key,
)
from mailwake.vocabulary import BOUNCE, CLICK, MAIL_KEY, SEND

# Maximum arrival delay for an event to count as on time.
MAX_DELAY = timedelta(hours=48)

# Number of salt buckets used to split a hot key. For joins, the number applies to each side.
SALT_BUCKETS = 16
JOIN_SALT_BUCKETS = 4

# Spark drops rows that fall exactly on the watermark; this margin retains events at the on-time boundary.
_WATERMARK_MARGIN = timedelta(seconds=1)


def filter_on_time_events(events: DataFrame, delay: timedelta = MAX_DELAY) -> DataFrame:
    """Keep events received no earlier than their event time and at most ``delay`` after it."""
    return events.filter(
        col("received_at").between(col("activity_ts"), shift_time("activity_ts", delay))
    )


def deduplicate_events(events: DataFrame, delay: timedelta = MAX_DELAY) -> DataFrame:
    """Deduplicate on-time events across pulls.

    A first pass deduplicates on a salted key, so that a heavily duplicated event does not overload a single task.
    """
    dedup_key = [*MAIL_KEY, "activity_type", "event_time"]
    salted_df = filter_on_time_events(events, delay).withColumns(
        {"event_time": truncate_to_second("activity_ts"), "salt": _salt()}
    )
    partially_deduped_df = _with_watermark(
        salted_df.select(*dedup_key, "salt"), "event_time", delay + _WATERMARK_MARGIN
    ).dropDuplicates()
    return partially_deduped_df.drop("salt").dropDuplicates()


def daily_totals(events: DataFrame, delay: timedelta = MAX_DELAY) -> DataFrame:
    """Compute event count and latest time per UTC day and tracked type. Append mode emits each day once it closes."""
    return (
        _with_watermark(
            filter_activity_types(filter_on_time_events(events, delay)),
            "activity_ts",
            delay,
        )
        .groupBy(window("activity_ts", "1 day"), "activity_type")
        .agg(
            count("*").alias("total"),
            truncate_to_second(F.max("activity_ts")).alias("last_event_at"),
        )
        .select(
            _utc_day("window.start").alias("event_date"),
            "activity_type",
            "total",
            "last_event_at",
        )
    )


def bounce_alerts(
    events: DataFrame,
    delay: timedelta = MAX_DELAY,
    min_sends: int = 20,
    bounce_percent: int = 5,
) -> DataFrame:
    """Count sends and hard bounces per message in six-hour windows that slide hourly. Intended for update mode.

    Only windows with a hard bounce are emitted. ``alert`` indicates whether the bounce threshold has been reached.
    """
    sends_and_bounces = filter_hard_bounces(
        filter_on_time_events(events, delay).filter(
            is_activity_type(SEND, BOUNCE) & has_value("message_id")
        )
    )
    sends = col("sends")
    bounces = col("hard_bounces")
    alert = (sends >= min_sends) & (bounces * 100 >= sends * bounce_percent)
    return (
        _with_watermark(sends_and_bounces, "activity_ts", delay)
        .groupBy("message_id", window("activity_ts", "6 hours", "1 hour"))
        .agg(
            count_if(is_activity_type(SEND)).alias("sends"),
            count_if(is_activity_type(BOUNCE)).alias("hard_bounces"),
        )
        .filter(bounces > 0)
        .select(
            "message_id",
            col("window.start").alias("window_start"),
            sends,
            bounces,
            alert.alias("alert"),
        )
    )


def join_clicks_to_sends(
    events: DataFrame,
    delay: timedelta = MAX_DELAY,
    max_gap: timedelta = timedelta(hours=24),
    spread: int = JOIN_SALT_BUCKETS,
) -> DataFrame:
    """Join each on-time click to every on-time send with the same mail key at most ``max_gap`` before it.

    Adaptive query execution does not apply to stateful joins, and hot keys are not known in advance, so every key is
    salted on a ``spread`` by ``spread`` grid. Sends are replicated across one row and clicks across one column, so each
    pair matches exactly once. State size grows by a factor of ``spread``, which must not change for a given checkpoint.
    """
    valid_df = filter_on_time_events(events, delay).filter(has_mail_key())

    def build_join_side(activity_type: str, other_type: str) -> DataFrame:
        time_column = f"{activity_type}_at"
        salted_df = valid_df.filter(is_activity_type(activity_type)).select(
            *MAIL_KEY,
            _salt(spread).alias(f"{activity_type}_salt"),
            explode(sequence(lit(0), lit(spread - 1))).alias(f"{other_type}_salt"),
            col("seq").alias(f"{activity_type}_seq"),
            col("activity_ts").alias(time_column),
        )
        return _with_watermark(salted_df, time_column, delay + _WATERMARK_MARGIN)

    in_time_range = expr(
        f"click_at >= send_at AND click_at <= send_at + INTERVAL {_format_duration(max_gap)}"
    )
    seconds_to_click = seconds_between("send_at", "click_at").alias("seconds_to_click")
    pairs = (
        build_join_side(SEND, CLICK)
        .join(build_join_side(CLICK, SEND), [*MAIL_KEY, "send_salt", "click_salt"])
        .filter(in_time_range)
    )
    return pairs.select(
        "send_seq", "click_seq", "contact_id", "message_id", seconds_to_click
    )


def _salt(num_buckets: int = SALT_BUCKETS) -> Column:
    return pmod(F.hash("seq"), lit(num_buckets))


def _utc_day(time_column: str) -> Column:
    return date_from_unix_date(
        (unix_seconds(time_column) / timedelta(days=1).total_seconds()).cast("int")
    )


def _with_watermark(df: DataFrame, time_column: str, delay: timedelta) -> DataFrame:
    return df.withWatermark(time_column, _format_duration(delay))


def _format_duration(duration: timedelta) -> str:
    return f"{duration // timedelta(seconds=1)} seconds"
