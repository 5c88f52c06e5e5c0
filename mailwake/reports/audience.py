"""Contact-level reports: engagement, retention and identity resolution."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hour,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    to_date,
    when,
)

from mailwake.functions.actions import is_activity_type, event_time_if_type
from mailwake.functions.text import normalize_email, has_value
from mailwake.functions.times import truncate_to_week
from mailwake.operators.components import connected_components
from mailwake.operators.joins import lookup
from mailwake.periods import DateWindow
from mailwake.reports.mails import filter_timestamped_events
from mailwake.vocabulary import CLICK, OPEN, SEND

# Maps each count column to the event type it counts.
VOLUME_EVENT_TYPES = {"sends": SEND, "opens": OPEN, "clicks": CLICK}

# Maximum idle days for each recency segment. Contacts beyond the last threshold are classified as lapsed.
RECENCY_THRESHOLD_DAYS = {"active": 30, "cooling": 60}


def contact_volumes(activities: DataFrame) -> DataFrame:
    """Count sends, opens and clicks for each contact with at least one such event."""
    count_aggs = (
        count_if(is_activity_type(activity_type)).alias(name)
        for name, activity_type in VOLUME_EVENT_TYPES.items()
    )
    return (
        filter_timestamped_events(activities, *VOLUME_EVENT_TYPES.values())
        .groupBy("contact_id")
        .agg(*count_aggs)
    )


def contact_engagement_profile(
    contacts: DataFrame, activities: DataFrame, today: date
) -> DataFrame:
    """Return each stored contact's event counts, recency segment and most frequent open hour.

    Only events before ``today`` are included. Ties for the open hour go to the earliest hour.
    """
    per_hour = (
        filter_timestamped_events(activities, *VOLUME_EVENT_TYPES.values())
        .filter(col("sent_at") < today.isoformat())
        .groupBy("contact_id", hour(event_time_if_type(OPEN)).alias("open_hour"))
        .agg(
            *(
                count_if(is_activity_type(activity_type)).alias(name)
                for name, activity_type in VOLUME_EVENT_TYPES.items()
            ),
            F.max(event_time_if_type(OPEN, CLICK)).alias("last_engaged_at"),
        )
    )
    open_hour_score = col("opens") * 24 - col("open_hour")
    per_contact = per_hour.groupBy("contact_id").agg(
        *(F.sum(name).alias(name) for name in VOLUME_EVENT_TYPES),
        F.max("last_engaged_at").alias("last_engaged_at"),
        max_by("open_hour", open_hour_score).alias("usual_open_hour"),
    )
    idle_days = datediff(lit(today), "last_engaged_at")
    recency = when(idle_days.isNull(), "never")
    for name, max_idle_days in RECENCY_THRESHOLD_DAYS.items():
        recency = recency.when(idle_days <= max_idle_days, name)
    return (
        contacts.join(per_contact, "contact_id", "left")
        .select(
            "contact_id",
            *VOLUME_EVENT_TYPES,
            "last_engaged_at",
            idle_days.alias("idle_days"),
            recency.otherwise("lapsed").alias("recency"),
            "usual_open_hour",
        )
        .fillna(0, list(VOLUME_EVENT_TYPES))
    )


def rolling_active_contacts(
    activities: DataFrame, period: DateWindow, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the exact distinct count of engaged contacts in each trailing window, for every day of ``period``.

    On any date, a contact is counted only through its most recent active day, so each active day covers the dates
    until the next one. This allows exploding a small table of counts across dates instead of contact-level rows.
    """
    max_window_days = max(window_days)
    scan_period = DateWindow(
        period.start - timedelta(days=max_window_days - 1), period.end
    )
    engagements = filter_timestamped_events(activities, OPEN, CLICK).filter(
        scan_period.holds("sent_at")
    )
    next_active_day = lead("day").over(Window.partitionBy("contact_id").orderBy("day"))
    active_counts = (
        engagements.select("contact_id", to_date("sent_at").alias("day"))
        .distinct()
        .withColumn(
            "stands_for", least(datediff(next_active_day, "day"), lit(max_window_days))
        )
        .groupBy("day", "stands_for")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("stands_for") - 1)))
        .select(date_add("day", "age").alias("event_date"), "age", "count")
    )
    event_date = date_add(lit(period.start), col("id").cast("int"))
    date_spine = activities.sparkSession.range(period.length, numPartitions=1).select(
        event_date, lit(0), lit(0)
    )
    window_aggs = (
        F.sum(when(col("age") < days, col("count"))).alias(f"active_{days}d")
        for days in window_days
    )
    return (
        active_counts.filter(period.holds("event_date"))
        .union(date_spine)
        .groupBy("event_date")
        .agg(*window_aggs)
    )


def weekly_cohort_retention(activities: DataFrame) -> DataFrame:
    """Compute the share of each cohort that engaged in each week, with cohorts defined by the week of first send."""
    contact_weeks = (
        filter_timestamped_events(activities, SEND, OPEN, CLICK)
        .groupBy("contact_id", truncate_to_week("sent_at").alias("week"))
        .agg(
            bool_or(is_activity_type(SEND)).alias("mailed"),
            bool_or(is_activity_type(OPEN, CLICK)).alias("engaged"),
        )
        .withColumn(
            "cohort_week",
            F.min(when(col("mailed"), col("week"))).over(
                Window.partitionBy("contact_id")
            ),
        )
        .filter(col("week") >= col("cohort_week"))
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    weekly_counts = contact_weeks.groupBy("cohort_week", week_no).agg(
        count("*").alias("members"), count_if("engaged").alias("active_contacts")
    )
    # Every member has a row in week 0, so the maximum weekly member count is the cohort size.
    cohort_size = F.max("members").over(Window.partitionBy("cohort_week"))
    return (
        weekly_counts.select(
            "cohort_week",
            "week_no",
            cohort_size.alias("cohort_size"),
            "active_contacts",
        )
        .filter(col("active_contacts") > 0)
        .withColumn("retention", col("active_contacts") / col("cohort_size"))
    )


def contact_identity_groups(contacts: DataFrame) -> DataFrame:
    """Group contacts that are linked, directly or transitively, by email address or customer number.

    Contacts that share an identifier are linked to the smallest contact id among them rather than pairwise, which
    keeps the edge count below twice the number of contacts.
    """
    customer_number = when(has_value("customer_number"), col("customer_number"))
    identifiers = posexplode(
        array(normalize_email("contact_email"), customer_number)
    ).alias("kind", "value")
    contact_identifiers = contacts.select("contact_id", identifiers).filter(
        isnotnull("value")
    )
    identifier_stats = contact_identifiers.groupBy("kind", "value").agg(
        F.min("contact_id").alias("first_holder"), count("*").alias("n")
    )
    edges = lookup(
        contact_identifiers, identifier_stats.filter(col("n") > 1), ["kind", "value"]
    ).select("contact_id", "first_holder")
    non_root_members = connected_components(edges).toDF("contact_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    contact_groups = contacts.join(non_root_members, "contact_id", "left").select(
        "contact_id", coalesce("group_id", "contact_id").alias("group_id")
    )
    return lookup(contact_groups, group_sizes, "group_id", "left").fillna(
        {"group_size": 1}
    )
