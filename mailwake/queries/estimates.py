"""Sketch-based estimates of reach, audience overlap, arrival lag and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession

from mailwake.plans.learning import save_reach_sketches
from mailwake.queries.common import open_persistent_warehouse, open_tables
from mailwake.reports import sketches


def approx_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Save a sketch per campaign, event type and month, and estimate distinct contacts from the saved sketches."""
    return sketches.campaign_reach(
        spark.read.parquet(
            save_reach_sketches(open_persistent_warehouse(spark, folder))
        )
    )


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overlap and combined reach of engaged contacts for each pair of weeks."""
    return sketches.audience_overlap(open_tables(spark, folder).activities)


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate arrival lag percentiles, which show how long to wait for a day's late-arriving events."""
    return sketches.arrival_lag_percentiles(open_tables(spark, folder).activity_feed)


def approx_heavy_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Find contacts, such as public links and scanners, with an outsized share of a month's opens or clicks."""
    return sketches.find_heavy_hitter_contacts(open_tables(spark, folder).activities)
