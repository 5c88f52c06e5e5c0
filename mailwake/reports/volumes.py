"""Control totals: counts of fetched, stored, exported, missed and pending rows."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from mailwake.functions.text import EMPTY_SENTINELS
from mailwake.functions.times import (
    is_plausible_time,
    format_month,
    truncate_to_month,
    seconds_between,
    shift_time,
    truncate_to_second,
)
from mailwake.operators.contacts import known_contact_ids
from mailwake.operators.events import filter_activity_types
from mailwake.operators.joins import lookup
from mailwake.operators.responses import union_responses
from mailwake.vocabulary import MAIL_KEY, NOT_FOUND


def load_statistics(feed: DataFrame, type_column: str, time_column: str) -> DataFrame:
    """Count the rows a load would fetch, valid or not, per event type and day, along with their latest event time."""
    return (
        feed.filter(isnotnull(type_column) & isnotnull(time_column))
        .groupBy(
            col(type_column).alias("event_type"),
            to_date(time_column).alias("event_date"),
        )
        .agg(
            count("*").alias("total"),
            truncate_to_second(F.max(time_column)).alias("last_event_at"),
        )
    )


def monthly_row_counts(**tables: tuple[DataFrame, str]) -> DataFrame:
    """Count all rows and rows with a contact id per table and month, given ``name=(table, time_column)`` arguments."""
    labeled_tables = (
        table.select(
            lit(name).alias("table_name"),
            truncate_to_month(time_column).alias("event_month"),
            "contact_id",
        )
        for name, (table, time_column) in tables.items()
    )
    return (
        reduce(DataFrame.union, labeled_tables)
        .groupBy("table_name", "event_month")
        .agg(
            count("*").alias("row_count"),
            count("contact_id").alias("rows_with_contact"),
        )
        .withColumn("event_month", format_month("event_month"))
    )


def missing_contact_backlog(
    activities: DataFrame, deliveries: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Count the rows and distinct contacts that are pending a contact lookup, per fact table and month."""
    facts = union_responses(activities, deliveries)
    per_contact = facts.groupBy(
        "fact_table", truncate_to_month("event_time").alias("event_month"), "contact_id"
    ).count()
    is_missing = isnull("known")
    return (
        per_contact.join(
            known_contact_ids(contacts).withColumn("known", lit(True)),
            "contact_id",
            "left",
        )
        .groupBy("fact_table", "event_month")
        .agg(
            F.sum("count").alias("fact_rows"),
            F.sum(when(is_missing, col("count")).otherwise(0)).alias("missing_rows"),
            count_if(is_missing).alias("missing_contacts"),
        )
        .withColumn("event_month", format_month("event_month"))
    )


def export_reconciliation(
    activities: DataFrame, deliveries: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Count stored rows by export status per day and event type. The four status counts sum to ``stored_rows``."""
    email = col("contact_email")
    export_status = (
        when(email == NOT_FOUND, "not_found")
        .when(email.isin(*EMPTY_SENTINELS), "no_email")
        .otherwise("addressed")
    )
    facts = union_responses(activities, deliveries).filter(isnotnull("event_time"))
    statuses = ("addressed", "no_email", "not_found", "dropped")
    return (
        lookup(
            facts,
            contacts.select("contact_id", export_status.alias("fate")),
            "contact_id",
            "left",
        )
        .fillna({"fate": "dropped"})
        .groupBy(to_date("event_time").alias("event_date"), "event_type")
        .agg(
            count("*").alias("stored_rows"),
            *(
                count_if(col("fate") == status).alias(f"{status}_rows")
                for status in statuses
            ),
        )
    )


def filter_measurable_arrivals(feed: DataFrame) -> DataFrame:
    """Keep the tracked raw events whose lag can be measured: the event time is plausible and not after arrival."""
    return (
        filter_activity_types(feed)
        .filter(is_plausible_time("activity_ts"))
        .filter("activity_ts <= received_at")
    )


def late_event_report(
    feed: DataFrame, load_delay: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Count late-arriving events per day and activity type.

    An event is late if it first arrived after its day's load, which runs ``load_delay`` after the end of that day.
    """
    grouped_events = filter_measurable_arrivals(feed).groupBy(
        *MAIL_KEY, "activity_type", "activity_ts"
    )
    loaded_at = shift_time(
        date_add(to_date("activity_ts"), 1).cast("timestamp"), load_delay
    )
    return (
        grouped_events.agg(F.min("received_at").alias("arrived_at"))
        .groupBy(to_date("activity_ts").alias("event_date"), "activity_type")
        .agg(
            count("*").alias("events"),
            count_if(col("arrived_at") > loaded_at).alias("missed_events"),
            (count_if(col("arrived_at") > loaded_at) / count("*")).alias(
                "missed_share"
            ),
            F.max(seconds_between("activity_ts", "arrived_at")).alias(
                "max_lag_seconds"
            ),
        )
    )
