"""Predict the probability that a contact who engaged in the last four weeks will not engage in the next four."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    datediff,
    expr,
    lit,
    log1p,
    signum,
    size,
    when,
)

from mailwake.functions.actions import is_activity_type
from mailwake.models import logistic
from mailwake.periods import DateWindow
from mailwake.reports.mails import filter_timestamped_events
from mailwake.vocabulary import BOUNCE, CLICK, EVENT_TYPES, OPEN, SEND, UNSUBSCRIBE

PERIOD = timedelta(days=28)

# The activity types that set each of a contact's daily flags.
_ACTIVITY_TYPES_BY_DAY_FLAG = {
    "mailed": (SEND,),
    "engaged": (OPEN, CLICK),
    "clicked": (CLICK,),
    "stopped": (BOUNCE, UNSUBSCRIBE),
}


def train(activities: DataFrame, today: date) -> logistic.Model:
    """Train on contacts that were engaged one period ago, whose labels are known by ``today``."""
    cutoff_date = today - PERIOD
    examples = add_lapse_label(
        build_engaged_contact_features(activities, cutoff_date), activities, cutoff_date
    )
    return logistic.fit(examples, "lapsed", len(_feature_columns()))


def score(model: logistic.Model, activities: DataFrame, today: date) -> DataFrame:
    """Return ``lapse_probability`` for each contact that opened or clicked in the period before ``today``."""
    return logistic.with_predicted_probability(
        build_engaged_contact_features(activities, today), model, "lapse_probability"
    )


def add_lapse_label(
    contacts: DataFrame, activities: DataFrame, today: date
) -> DataFrame:
    """Add the ``lapsed`` label: true if the contact has no opens or clicks in the period starting ``today``."""
    future_engagement = filter_timestamped_events(activities, OPEN, CLICK).filter(
        DateWindow(today, today + PERIOD).holds("sent_at")
    )
    retained_contacts = (
        future_engagement.select("contact_id")
        .distinct()
        .withColumn("lapsed", lit(False))
    )
    return contacts.join(retained_contacts, "contact_id", "left").fillna(
        {"lapsed": True}
    )


def build_engaged_contact_features(activities: DataFrame, today: date) -> DataFrame:
    """Build ``features`` from the full prior history of each contact that engaged in the period before ``today``.

    Features count distinct days rather than events, so repeated events and link scanners do not inflate engagement.
    This also limits each contact's aggregation state to a few sets, bounded by the number of calendar days.
    """
    days_ago = datediff(lit(today), "sent_at")
    return (
        filter_timestamped_events(activities, *EVENT_TYPES)
        .filter(col("sent_at") < today.isoformat())
        .groupBy("contact_id")
        .agg(
            *(
                collect_set(when(is_activity_type(*types), days_ago)).alias(name)
                for name, types in _ACTIVITY_TYPES_BY_DAY_FLAG.items()
            )
        )
        .withColumn("idle_days", array_min("engaged"))
        .filter(col("idle_days") <= PERIOD.days)
        .select("contact_id", array(*_feature_columns()).alias("features"))
    )


def _feature_columns() -> list[Column]:
    def log_day_count(flag: str, condition: str = "true") -> Column:
        return log1p(expr(f"size(filter({flag}, days_ago -> {condition}))"))

    in_period = f"days_ago <= {PERIOD.days}"
    return [
        log_day_count("mailed"),
        log_day_count("mailed", in_period),
        log_day_count("mailed", "days_ago < idle_days"),
        log_day_count("engaged"),
        log_day_count("engaged", in_period),
        log_day_count("clicked"),
        signum(size("stopped")),
        col("idle_days") / PERIOD.days,
    ]
