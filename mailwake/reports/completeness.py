"""Completeness checks that reconcile the load log with the stored data and the provider's feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from mailwake import schemas
from mailwake.functions.text import has_value
from mailwake.operators.audit import STALE_AFTER
from mailwake.operators.events import accept_events
from mailwake.operators.responses import union_responses
from mailwake.periods import DateWindow
from mailwake.session import create_literal_df
from mailwake.vocabulary import EVENT_TYPES

DAY_KEY = ["event_date", "event_type"]


def audit_event_days(
    load_log: DataFrame,
    activities: DataFrame,
    feed: DataFrame,
    profiles: DataFrame,
    period: DateWindow,
    as_of: datetime,
    stale_after: timedelta = STALE_AFTER,
) -> DataFrame:
    """Report ``load_state``, ``exported``, and stored and missing row counts per day and tracked event type.

    A feed row is missing if a load would accept it and its id is not stored under any date.
    """
    spine_rows = (
        {"event_date": day, "event_type": event_type}
        for day in period.days()
        for event_type in EVENT_TYPES
    )
    date_spine = create_literal_df(
        load_log.sparkSession,
        spine_rows,
        schemas.build_schema(event_date=schemas.DATE, event_type=schemas.STRING),
    )
    expected_events = accept_events(feed.filter(period.holds("activity_ts")), profiles)
    missing_events = expected_events.join(
        activities.select(col("id").alias("seq")), "seq", "left_anti"
    )
    return (
        date_spine.join(
            _daily_load_states(load_log, period, as_of - stale_after), DAY_KEY, "left"
        )
        .join(
            _count_events_per_day(
                activities.filter(period.holds("sent_at")), "sent_at", "stored_rows"
            ),
            DAY_KEY,
            "left",
        )
        .join(
            _count_events_per_day(missing_events, "activity_ts", "missing_rows"),
            DAY_KEY,
            "left",
        )
        .fillna(
            {
                "load_state": "unlogged",
                "exported": False,
                "stored_rows": 0,
                "missing_rows": 0,
            }
        )
    )


def reconcile_daily_loads(
    load_log: DataFrame, activities: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each finished single-day load with its logged ``total``, last event time and current ``stored_rows``."""
    join_keys = ["event_type", "window_from"]
    stored_counts = (
        union_responses(activities, deliveries)
        .groupBy("event_type", to_date("event_time"))
        .count()
    )
    daily_loads = load_log.filter(
        isnotnull("finished_at") & (col("window_to") == col("window_from") + 1)
    )
    return daily_loads.join(
        stored_counts.toDF(*join_keys, "stored_rows"), join_keys, "left"
    ).select(
        *join_keys,
        "total",
        "last_event_at",
        coalesce("stored_rows", lit(0)).alias("stored_rows")
    )


def _daily_load_states(
    load_log: DataFrame, period: DateWindow, stale_cutoff: datetime
) -> DataFrame:
    overlap_start = greatest("window_from", lit(period.start))
    overlap_end = least("window_to", lit(period.end))
    has_no_error = ~has_value("message")
    load_state = (
        when(bool_or(has_no_error & isnotnull("finished_at")), "loaded")
        .when(
            bool_or(
                has_no_error
                & (coalesce("modified_at", "started_at") >= lit(stale_cutoff))
            ),
            "running",
        )
        .otherwise("broken")
    )
    return (
        load_log.filter(isnotnull("window_to") & (overlap_start < overlap_end))
        .withColumn("event_date", explode(sequence(overlap_start, overlap_end - 1)))
        .groupBy(*DAY_KEY)
        .agg(
            load_state.alias("load_state"),
            bool_or(isnotnull("export_finished_at")).alias("exported"),
        )
    )


def _count_events_per_day(
    events: DataFrame, time_column: str, count_column: str
) -> DataFrame:
    return (
        events.groupBy(to_date(time_column), "activity_type")
        .count()
        .toDF(*DAY_KEY, count_column)
    )
