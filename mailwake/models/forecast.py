"""Forecast daily event volumes as a baseline for detecting incomplete loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    lit,
    percentile,
    size,
    to_date,
)

from mailwake.periods import DateWindow
from mailwake.reports.mails import filter_timestamped_events
from mailwake.schemas import DATE, STRING, build_schema
from mailwake.session import create_literal_df
from mailwake.vocabulary import CLICK, OPEN, SEND

# Half-life of the exponential decay applied to past days. Weights are integers with a minimum of 1.
HALF_LIFE_DAYS = 182
_WEIGHT_SCALE = 1000


def daily_volume_forecast(
    activities: DataFrame,
    period: DateWindow,
    types: Sequence[str] = (SEND, OPEN, CLICK),
) -> DataFrame:
    """Return actual and forecast event counts per activity type and day of ``period``.

    Mailings have weekly seasonality, so each day is forecast from the same weekday before ``period``, weighted by
    recency. Days without events are treated as missing loads and excluded. The interquartile mean is robust to both
    partial loads and sales peaks. A weekday with no history falls back to the mean of the other weekdays.
    """
    weekday = F.weekday("event_date").alias("weekday")
    daily_counts = (
        filter_timestamped_events(activities, *types)
        .filter(col("sent_at") < period.end.isoformat())
        .groupBy("activity_type", to_date("sent_at").alias("event_date"))
        .agg(count("*").alias("actual_events"))
    )
    weight = ceil(
        _WEIGHT_SCALE
        * F.pow(0.5, datediff(lit(period.start), "event_date") / HALF_LIFE_DAYS)
    )
    iqr_values = percentile(
        "actual_events", [percent / 100 for percent in range(25, 76)], weight
    )
    weekday_baseline = (
        daily_counts.filter(col("event_date") < lit(period.start))
        .select("*", weekday)
        .groupBy("activity_type", "weekday")
        .agg(
            (
                aggregate(iqr_values, lit(0.0), lambda total, value: total + value)
                / size(iqr_values)
            ).alias("usual")
        )
    )
    calendar_rows = (
        {"activity_type": name, "event_date": day}
        for name in types
        for day in period.days()
    )
    calendar = create_literal_df(
        activities.sparkSession,
        calendar_rows,
        build_schema(activity_type=STRING, event_date=DATE),
    )
    forecast = coalesce(
        "usual", avg("usual").over(Window.partitionBy("activity_type")), lit(0.0)
    )
    return (
        calendar.select("*", weekday)
        .join(weekday_baseline, ["activity_type", "weekday"], "left")
        .join(
            daily_counts.filter(period.holds("event_date")),
            ["activity_type", "event_date"],
            "left",
        )
        .select(
            "activity_type",
            "event_date",
            "actual_events",
            forecast.alias("forecast_events"),
        )
        .fillna({"actual_events": 0})
    )
