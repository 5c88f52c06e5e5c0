"""Timing reports: time to open, sessionization, click bursts and send frequency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    hour,
    isnull,
    max_by,
    min_by,
    posexplode,
    struct,
    try_divide,
    weekday,
    when,
)

from mailwake.functions.actions import is_activity_type
from mailwake.functions.times import (
    MICROSECOND,
    seconds_between,
    shift_time,
    time_bucket,
)
from mailwake.operators.joins import lookup
from mailwake.operators.ordering import as_of_join, sliding_sum
from mailwake.reports.mails import (
    OUTCOME_EVENT_TYPES,
    RESPONSE_WINDOW,
    funnel_times,
    mail_outcome_flags,
    filter_timestamped_events,
)
from mailwake.scratch import frees_scratch, materialize
from mailwake.vocabulary import CLICK, MAIL_KEY, OPEN, SEND

# Bucket size for the first sessionization pass, in session gaps. This is one day for the default 30-minute gap.
_GAPS_PER_BUCKET = 48


def time_to_first_open(activities: DataFrame) -> DataFrame:
    """Summarize the time from send to first open, by send weekday and hour.

    The percentiles are exact. They are computed from a histogram of whole seconds, whose size depends on the longest
    delay rather than the number of mails.
    """
    slot_columns = {
        "send_weekday": weekday("mailed_at") + 1,
        "send_hour": hour("mailed_at"),
    }
    histogram = (
        funnel_times(activities, opened_at=OPEN)
        .withColumns(
            {**slot_columns, "wait": seconds_between("mailed_at", "opened_at")}
        )
        .groupBy(*slot_columns, "wait")
        .agg(count("*").alias("sent"), count("wait").alias("waited"))
    )
    slot_window = Window.partitionBy(*slot_columns)
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum("waited").over(slot_window.orderBy("wait")),
            "in_all": F.sum("waited").over(slot_window),
        }
    )

    def percentile_agg(percentile: int) -> Column:
        reaches_percentile = col("so_far") * 100 >= col("in_all") * percentile
        return F.min(when(reaches_percentile, col("wait"))).alias(
            f"p{percentile}_seconds"
        )

    mean_seconds = try_divide(
        F.sum(col("wait").cast("double") * col("waited")), F.sum("waited")
    )
    return cumulative_histogram.groupBy(*slot_columns).agg(
        F.sum("sent").alias("mails"),
        F.sum("waited").alias("opened"),
        percentile_agg(50),
        percentile_agg(90),
        mean_seconds.alias("mean_seconds"),
    )


def engagement_sessions(
    activities: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each contact's opens and clicks, starting a new session after inactivity longer than ``gap``.

    To limit skew from very active contacts, sessions are first built per contact and time bucket (a day by default).
    Only sessions near a bucket boundary, at most two per bucket, are then merged across the contact's buckets.
    """
    bucket_size = gap * _GAPS_PER_BUCKET
    bounds_aggs = F.min("session_start").alias("session_start"), F.max(
        "session_end"
    ).alias("session_end")
    partial_sessions = (
        filter_timestamped_events(activities, OPEN, CLICK)
        .withColumns(dict.fromkeys(["session_start", "session_end"], col("sent_at")))
        .groupBy("contact_id", "message_id", time_bucket("sent_at", gap))
        .agg(
            *bounds_aggs,
            count_if(is_activity_type(OPEN)).alias("opens"),
            count_if(is_activity_type(CLICK)).alias("clicks"),
        )
    )
    count_columns = ("opens", "clicks")
    bucket_sessions = (
        _assign_session_ids(
            partial_sessions,
            time_bucket("session_start", bucket_size),
            gap,
            "message_id",
        )
        .groupBy("contact_id", "scope", "session")
        .agg(
            *bounds_aggs,
            *(F.sum(name).alias(name) for name in count_columns),
            collect_set("message_id").alias("messages"),
        )
    )
    is_inside_bucket = time_bucket(
        shift_time("session_start", -gap), bucket_size
    ) == time_bucket(shift_time("session_end", gap), bucket_size)
    deduplicated_sums = (
        F.sum(when(col("place") == 0, col(name))).alias(name) for name in count_columns
    )
    return (
        _assign_session_ids(
            bucket_sessions, when(is_inside_bucket, col("session_start")), gap
        )
        .select("*", posexplode("messages").alias("place", "message_id"))
        .groupBy("contact_id", "scope", "session")
        .agg(
            *bounds_aggs,
            *deduplicated_sums,
            count_distinct("message_id").alias("message_count"),
        )
        .drop("scope", "session")
    )


def _assign_session_ids(
    partial_sessions: DataFrame,
    partition_key: Column,
    gap: timedelta,
    *tie_breakers: str,
) -> DataFrame:
    """Assign ``session`` ids per contact and ``partition_key``, starting a new one after inactivity longer than ``gap``."""
    session_window = Window.partitionBy("contact_id", "scope").orderBy(
        "session_start", *tie_breakers
    )
    previous_end = F.max("session_end").over(
        session_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn("scope", partition_key)
        .withColumn("after_pause", col("session_start") > shift_time(previous_end, gap))
        .withColumn(
            "session",
            count_if("after_pause").over(
                session_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )


def automated_click_bursts(
    activities: DataFrame,
    burst_window: timedelta = timedelta(seconds=30),
    min_clicks: int = 5,
) -> DataFrame:
    """Find mails with at least ``min_clicks`` clicks in a sliding ``burst_window``, which indicates a link scanner."""
    clicks_per_timestamp = (
        filter_timestamped_events(activities, CLICK)
        .groupBy(*MAIL_KEY, "sent_at")
        .count()
    )
    bursts = sliding_sum(
        clicks_per_timestamp,
        MAIL_KEY,
        "sent_at",
        "count",
        (timedelta(0), burst_window),
        "burst",
    )
    return (
        bursts.groupBy(*MAIL_KEY)
        .agg(
            min_by("sent_at", struct(-col("burst"), "sent_at")).alias("peak_start"),
            F.max("burst").alias("peak_clicks"),
            F.sum("count").alias("total_clicks"),
        )
        .filter(col("peak_clicks") >= min_clicks)
    )


def opt_out_send_pressure(
    activities: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute open and opt-out rates by the number of mails sent to the contact in the ``lookback`` before each mail."""
    outcomes = ("opened", "opted_out")
    mails_per_timestamp = (
        mail_outcome_flags(activities, *outcomes)
        .groupBy("contact_id", "mailed_at")
        .agg(
            count("*").alias("mails"),
            *(count_if(name).alias(name) for name in outcomes),
        )
    )
    return (
        sliding_sum(
            mails_per_timestamp,
            ["contact_id"],
            "mailed_at",
            "mails",
            (-lookback, -MICROSECOND),
            "pressure",
        )
        .groupBy("pressure")
        .agg(*(F.sum(name).alias(name) for name in ("mails", *outcomes)))
        .withColumns(
            {
                "open_rate": try_divide("opened", "mails"),
                "opt_out_rate": try_divide("opted_out", "mails"),
            }
        )
    )


@frees_scratch
def orphan_responses(
    activities: DataFrame, within: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Find responses with no preceding stored send for the same mail.

    Each is as-of joined to the contact's latest send, looking back at most ``within``.
    """
    responses = lookup(
        filter_timestamped_events(activities, *OUTCOME_EVENT_TYPES.values()),
        mail_outcome_flags(activities),
        MAIL_KEY,
        "left",
    )
    is_orphan = isnull("mailed_at") | (col("mailed_at") > col("sent_at"))
    orphans = materialize(
        responses.filter(is_orphan).select(
            "id", "contact_id", "activity_type", "sent_at"
        )
    )
    sends = (
        lookup(
            filter_timestamped_events(activities, SEND),
            orphans.select("contact_id").distinct(),
            "contact_id",
            "left_semi",
        )
        .groupBy("contact_id", "sent_at")
        .agg(
            F.max("id").alias("prior_send_id"),
            max_by("message_id", "id").alias("prior_message_id"),
        )
    )
    return as_of_join(orphans, sends, "contact_id", "sent_at", within)
