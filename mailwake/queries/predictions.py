"""Model queries, run as of a past date so that predictions can be compared with actual outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailwake.models import (
    forecast,
    lapse_risk,
    open_propensity,
    recommendations,
    segments,
)
from mailwake.periods import DateWindow
from mailwake.plans import learning
from mailwake.queries.common import (
    HISTORY_WINDOW,
    open_persistent_warehouse,
    open_tables,
)
from mailwake.reports.mails import mail_times
from mailwake.vocabulary import MAIL_KEY


def open_propensity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the open propensity model as of 2024-01-01, then score the emails sent in the next two weeks."""
    warehouse = open_persistent_warehouse(spark, folder)
    activities = warehouse.activities.read()
    scoring_window = DateWindow(date(2024, 1, 1), date(2024, 1, 15))
    model_version = learning.train_open_model(warehouse, scoring_window.start)
    mails = open_propensity.with_open_label(
        mail_times(activities), activities, scoring_window
    )
    scored = learning.score_mails(warehouse, mails, scoring_window.start, model_version)
    return scored.select(*MAIL_KEY, "opened", "open_probability")


def contact_lapse_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the lapse model as of four weeks before the history ends, and score contacts engaged on that date."""
    warehouse = open_persistent_warehouse(spark, folder)
    as_of_date = HISTORY_WINDOW.end - lapse_risk.PERIOD
    scored = learning.score_contacts(
        warehouse, as_of_date, learning.train_lapse_model(warehouse, as_of_date)
    )
    scored = lapse_risk.add_lapse_label(scored, warehouse.activities.read(), as_of_date)
    return scored.select("contact_id", "lapsed", "lapse_probability")


def engagement_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each contact to one of five segments based on send, open and click activity."""
    return segments.engagement_segments(open_tables(spark, folder).activities)


def daily_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual daily sends, opens and clicks for the last two weeks of the history window."""
    activities = open_tables(spark, folder).activities
    return forecast.daily_volume_forecast(
        activities, DateWindow(date(2024, 1, 8), HISTORY_WINDOW.end)
    )


def next_message_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three messages each contact has not yet received, ranked by likelihood of a response."""
    tables = open_tables(spark, folder)
    return recommendations.next_message_recommendations(
        tables.activities, tables.messages
    )
