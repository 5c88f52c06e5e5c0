"""Helpers at the mail grain that most reports use. A mail is a (message, delivery, contact) with a stored send."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    col,
    collect_list,
    collect_set,
    flatten,
    isnotnull,
    to_date,
    transform,
)

from mailwake.functions.actions import is_activity_type, event_time_if_type
from mailwake.functions.times import shift_time
from mailwake.operators.joins import lookup
from mailwake.vocabulary import BOUNCE, CLICK, MAIL_KEY, OPEN, SEND, UNSUBSCRIBE

# Maps each mail outcome to the event type that indicates it.
OUTCOME_EVENT_TYPES = {
    "opened": OPEN,
    "clicked": CLICK,
    "bounced": BOUNCE,
    "opted_out": UNSUBSCRIBE,
}

# Attribution window: how long after a send a response is still attributed to that mail.
RESPONSE_WINDOW = timedelta(days=7)


def filter_timestamped_events(activities: DataFrame, *event_types: str) -> DataFrame:
    """Return the stored events of the given types that have a non-null timestamp."""
    return activities.filter(is_activity_type(*event_types) & isnotnull("sent_at"))


def mail_times(activities: DataFrame, **types_by_column: Sequence[str]) -> DataFrame:
    """Return one row per mail with its earliest send (``mailed_at``) and the earliest time of each named type set."""
    types_by_column = {"mailed_at": [SEND], **types_by_column}
    events = filter_timestamped_events(
        activities,
        *(
            event_type
            for event_types in types_by_column.values()
            for event_type in event_types
        )
    )
    first_time_aggs = (
        F.min(event_time_if_type(*event_types)).alias(name)
        for name, event_types in types_by_column.items()
    )
    return (
        events.groupBy(*MAIL_KEY).agg(*first_time_aggs).filter(isnotnull("mailed_at"))
    )


def mail_outcome_flags(activities: DataFrame, *outcomes: str) -> DataFrame:
    """Return one row per mail with ``mailed_at`` and a boolean flag per outcome, regardless of when it occurred."""
    outcome_times = mail_times(
        activities, **{name: [OUTCOME_EVENT_TYPES[name]] for name in outcomes}
    )
    return outcome_times.withColumns({name: isnotnull(name) for name in outcomes})


def funnel_times(activities: DataFrame, **stages: str) -> DataFrame:
    """Return one row per mail with ``mailed_at`` and each stage's first event time at or after the previous stage.

    The events are scanned once, with no joins. For each mail and day, only the few timestamps that could be a stage's
    first event are kept, so even a mail with a very large number of events reduces to one small row per day.
    """
    stages = {"mailed_at": SEND, **stages}

    def first_at_or_after(times_column: str, start: Column) -> Column:
        return array_min(F.filter(times_column, lambda ts: ts >= start))

    grouped_by_day = filter_timestamped_events(activities, *stages.values()).groupBy(
        *MAIL_KEY, to_date("sent_at")
    )
    funnel = grouped_by_day.agg(
        *(
            collect_set(event_time_if_type(event_type)).alias(stage)
            for stage, event_type in stages.items()
        )
    )
    funnel = funnel.withColumn("mailed_at", array(array_min("mailed_at")))
    for previous_stage, stage in pairwise(stages):
        candidate_times = transform(
            previous_stage, lambda start: first_at_or_after(stage, start)
        )
        funnel = funnel.withColumn(
            stage, array_append(candidate_times, array_min(stage))
        )
    funnel = funnel.groupBy(*MAIL_KEY).agg(
        *(flatten(collect_list(stage)).alias(stage) for stage in stages)
    )
    funnel = funnel.withColumn("mailed_at", array_min("mailed_at")).filter(
        isnotnull("mailed_at")
    )
    for previous_stage, stage in pairwise(stages):
        funnel = funnel.withColumn(stage, first_at_or_after(stage, col(previous_stage)))
    return funnel


def join_responses_to_mails(
    mails: DataFrame,
    activities: DataFrame,
    *event_types: str,
    within: timedelta | None = None
) -> DataFrame:
    """Join events of the given types to ``mails``, keeping those from the send time up to ``within`` later, if set."""
    responses = lookup(
        filter_timestamped_events(activities, *event_types), mails, MAIL_KEY
    ).filter(col("sent_at") >= col("mailed_at"))
    return (
        responses
        if within is None
        else responses.filter(col("sent_at") <= shift_time("mailed_at", within))
    )
