"""Compliance reports: the suppression list and sends to suppressed contacts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from mailwake.functions.actions import is_activity_type, event_time_if_type
from mailwake.functions.text import normalize_email
from mailwake.functions.times import seconds_between
from mailwake.operators.joins import lookup
from mailwake.reports.mails import filter_timestamped_events
from mailwake.vocabulary import BOUNCE, SEND, UNSUBSCRIBE


def suppression_list(activities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the email addresses for which any contact opted out or hard-bounced, with the contact count of each."""
    suppressions = (
        activities.filter(is_activity_type(UNSUBSCRIBE, BOUNCE))
        .groupBy("contact_id")
        .agg(
            bool_or(is_activity_type(UNSUBSCRIBE)).alias("opted_out"),
            bool_or(is_activity_type(BOUNCE)).alias("hard_bounced"),
            F.min("sent_at").alias("first_stop_at"),
        )
    )
    return (
        contacts.select("contact_id", normalize_email("contact_email").alias("address"))
        .join(suppressions, "contact_id", "left")
        .groupBy("address")
        .agg(
            bool_or("opted_out").alias("opted_out"),
            bool_or("hard_bounced").alias("hard_bounced"),
            F.min("first_stop_at").alias("first_stop_at"),
            count("address").alias("contact_count"),
        )
        .filter((col("opted_out") | col("hard_bounced")) & (col("contact_count") > 0))
    )


def sends_after_opt_out(activities: DataFrame) -> DataFrame:
    """Return every send after its contact's first opt-out or hard bounce. On a tie, ``stop_type`` is the opt-out."""
    first_suppressed_at = F.min("sent_at")
    suppression_type = when(
        F.min(event_time_if_type(UNSUBSCRIBE)) == first_suppressed_at, UNSUBSCRIBE
    ).otherwise(BOUNCE)
    suppressions = (
        filter_timestamped_events(activities, UNSUBSCRIBE, BOUNCE)
        .groupBy("contact_id")
        .agg(
            suppression_type.alias("stop_type"), first_suppressed_at.alias("stopped_at")
        )
    )
    sends = filter_timestamped_events(activities, SEND).select(
        "id", "contact_id", "message_id", "sent_at"
    )
    return (
        lookup(sends, suppressions, "contact_id")
        .filter(col("sent_at") > col("stopped_at"))
        .withColumn("seconds_after", seconds_between("stopped_at", "sent_at"))
    )
