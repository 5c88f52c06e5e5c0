"""Predict the probability that a mail is opened within a week of sending, from the contact's past engagement."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

from mailwake.functions.text import is_valid_email
from mailwake.functions.times import shift_time
from mailwake.models import logistic
from mailwake.operators.joins import lookup
from mailwake.periods import DateWindow
from mailwake.reports.mails import RESPONSE_WINDOW, mail_times, join_responses_to_mails
from mailwake.vocabulary import BOUNCE, CLICK, MAIL_KEY, OPEN, UNSUBSCRIBE

# Half-life of the exponential decay applied to past mails in the recency-weighted features.
HALF_LIFE_DAYS = 21


def mail_history(activities: DataFrame) -> DataFrame:
    """Return each mail with the timestamps of its first open, click and stop (bounce or unsubscribe).

    Keeping timestamps rather than flags allows point-in-time features for any date from a single table. Both training
    and scoring read it, so it is worth materializing.
    """
    return mail_times(
        activities,
        opened_at=[OPEN],
        clicked_at=[CLICK],
        stopped_at=[BOUNCE, UNSUBSCRIBE],
    )


def train_model(
    history: DataFrame,
    contacts: DataFrame,
    today: date,
    horizon: timedelta = timedelta(days=14),
) -> logistic.Model:
    """Train on the latest mails whose response window closed by ``today``, using features from before they were sent.

    ``horizon`` is the prediction horizon, and therefore also how many days of mails serve as labelled examples.
    Features are computed from the full history before those days.
    """
    training_period = DateWindow(
        today - RESPONSE_WINDOW - horizon, today - RESPONSE_WINDOW
    )
    opened_in_window = isnotnull("opened_at") & (
        col("opened_at") <= shift_time("mailed_at", RESPONSE_WINDOW)
    )
    examples = history.filter(training_period.holds("mailed_at")).select(
        "contact_id", opened_in_window.alias("opened")
    )
    return logistic.fit(
        _with_features(examples, history, contacts, training_period.start),
        "opened",
        len(_feature_columns()),
    )


def score(
    model: logistic.Model,
    mails: DataFrame,
    history: DataFrame,
    contacts: DataFrame,
    today: date,
) -> DataFrame:
    """Add ``open_probability`` to sent or planned mails, using only history from before ``today``."""
    return logistic.with_predicted_probability(
        _with_features(mails, history, contacts, today), model, "open_probability"
    )


def with_open_label(
    history: DataFrame, activities: DataFrame, period: DateWindow
) -> DataFrame:
    """Return the mails sent in ``period``, labelled with whether each was ``opened`` within a week after sending."""
    sent = history.filter(period.holds("mailed_at")).select(*MAIL_KEY, "mailed_at")
    events = activities.filter(
        DateWindow(period.start, period.end + RESPONSE_WINDOW).holds("sent_at")
    )
    opens = (
        join_responses_to_mails(sent, events, OPEN, within=RESPONSE_WINDOW)
        .select(*MAIL_KEY)
        .distinct()
    )
    return lookup(sent, opens.withColumn("opened", lit(True)), MAIL_KEY, "left").fillna(
        {"opened": False}
    )


def _with_features(
    mails: DataFrame, history: DataFrame, contacts: DataFrame, cutoff_date: date
) -> DataFrame:
    def is_before_cutoff(time_column: str) -> Column:
        return expr(f"{time_column} < '{cutoff_date}'")

    weight = F.pow(lit(0.5), datediff(lit(cutoff_date), "mailed_at") / HALF_LIFE_DAYS)
    aggregations = {
        "past_mails": count("*"),
        "past_opens": count_if(is_before_cutoff("opened_at")),
        "past_clicks": count_if(is_before_cutoff("clicked_at")),
        "past_stops": count_if(is_before_cutoff("stopped_at")),
        "recent_mails": F.sum(weight),
        "recent_opens": F.sum(when(is_before_cutoff("opened_at"), weight)),
    }
    history_by_contact = history.filter(is_before_cutoff("mailed_at")).groupBy(
        "contact_id"
    )
    contact_stats = history_by_contact.agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    address_flags = contacts.select(
        "contact_id", is_valid_email("contact_email").cast("int").alias("has_address")
    )
    enriched_mails = lookup(
        mails,
        contact_stats.join(address_flags, "contact_id", "full"),
        "contact_id",
        "left",
    )
    features = array(*_feature_columns()).alias("features")
    return enriched_mails.fillna(0, [*aggregations, "has_address"]).select(
        *mails.columns, features
    )


def _feature_columns() -> list[Column]:
    return [
        logistic.smoothed_log_odds(
            "past_opens", "past_mails", prior=0.3, prior_tries=2
        ),
        logistic.smoothed_log_odds(
            "recent_opens", "recent_mails", prior=0.3, prior_tries=1
        ),
        logistic.smoothed_log_odds(
            "past_clicks", "past_mails", prior=0.1, prior_tries=2
        ),
        log1p("past_mails"),
        signum("past_stops"),
        col("has_address"),
    ]
