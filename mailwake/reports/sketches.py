"""Approximate reports built on sketches, whose size is bounded regardless of data volume.

Distinct contacts are counted with theta sketches. Unlike HyperLogLog they support intersection, and their estimate
depends only on the set of contacts, not on input order or duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from mailwake.functions.times import (
    format_month,
    truncate_to_month,
    seconds_between,
    truncate_to_week,
)
from mailwake.reports.campaigns import contact_campaign_cells
from mailwake.reports.mails import filter_timestamped_events
from mailwake.reports.volumes import filter_measurable_arrivals
from mailwake.scratch import frees_scratch, materialize_measured
from mailwake.vocabulary import CLICK, OPEN, SEND

# A sketch retains 2**15 hashes (at most 256 KB). It is exact up to that many contacts, with a typical relative
# error of 0.55% beyond that.
SKETCH_BITS = 15

# Accuracy for percentile_approx: the relative rank error of the lag percentiles is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 2000

ALL_MONTHS = "all"


def build_reach_sketches(activities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Build an ``events`` count and a storable ``audience`` sketch per campaign, activity type and month."""
    events = filter_timestamped_events(activities, SEND, OPEN, CLICK)
    return (
        events.groupBy(
            "contact_id",
            "activity_type",
            truncate_to_month("sent_at").alias("event_month"),
        )
        .count()
        .join(contact_campaign_cells(contacts), "contact_id")
        .groupBy("campaign_cd", "activity_type", "event_month")
        .agg(F.sum("count").alias("events"), _audience_sketch())
        .withColumn("event_month", format_month("event_month"))
    )


def reach_in_months(
    reach_sketches: DataFrame, months: Sequence[str] | None = None
) -> DataFrame:
    """Estimate reach per campaign and activity type by merging the sketches of ``months`` (``yyyy-MM``, default all)."""
    selected_sketches = (
        reach_sketches
        if months is None
        else reach_sketches.filter(col("event_month").isin(*months))
    )
    estimate = theta_sketch_estimate(theta_union_agg("audience", SKETCH_BITS))
    return selected_sketches.groupBy("campaign_cd", "activity_type").agg(
        F.sum("events").alias("events"), estimate.alias("contact_estimate")
    )


def campaign_reach(reach_sketches: DataFrame) -> DataFrame:
    """Estimate reach per campaign and activity type, for each month and across all months."""
    monthly_reach = reach_sketches.withColumn(
        "contact_estimate", theta_sketch_estimate("audience")
    ).drop("audience")
    return monthly_reach.unionByName(
        reach_in_months(reach_sketches).withColumn("event_month", lit(ALL_MONTHS))
    )


@frees_scratch
def audience_overlap(activities: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of engaged contacts for every pair of weeks.

    The events are scanned once to build a sketch per week. Each week is then exploded into the Mondays that follow
    it and equi-joined on those, so the cost of the second step depends only on the number of weeks.
    """
    engagements = filter_timestamped_events(activities, OPEN, CLICK)
    audiences = engagements.groupBy(truncate_to_week("sent_at").alias("week")).agg(
        _audience_sketch()
    )
    weekly_sketches, metrics = materialize_measured(audiences, last=F.max("week"))
    candidate_week = explode(
        sequence("week_a", lit(metrics["last"]).cast("date"), expr("INTERVAL 7 DAYS"))
    )
    week_pairs = (
        weekly_sketches.toDF("week_a", "audience_a")
        .withColumn("week_b", candidate_week)
        .filter(col("week_a") < col("week_b"))
        .join(weekly_sketches.toDF("week_b", "audience_b"), "week_b")
    )
    union_size = theta_sketch_estimate(
        theta_union("audience_a", "audience_b", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("audience_a", "audience_b")
    )
    estimates = {
        "either_estimate": union_size,
        "both_estimate": least(intersection_size, union_size),
    }
    return week_pairs.withColumns(estimates).select("week_a", "week_b", *estimates)


def arrival_lag_percentiles(
    feed: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of the lag from event time to arrival, per activity type and arrival week."""
    lag_seconds = seconds_between("activity_ts", "received_at")
    lag_percentiles = percentile_approx(
        lag_seconds, [percentile / 100 for percentile in percentiles], LAG_ACCURACY
    )
    return (
        filter_measurable_arrivals(feed)
        .groupBy(
            "activity_type", truncate_to_week("received_at").alias("received_week")
        )
        .agg(
            count("*").alias("row_count"),
            *(
                lag_percentiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_contacts(
    activities: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find the contacts with more than ``1 / share_denominator`` of a month's opens or clicks, in a single pass.

    There are no false negatives, and no contact below half that share is returned. A frequent-items sketch
    overcounts by at most ``3.5 * events / capacity``, and the capacity is chosen to keep that error under a quarter
    of the threshold.
    """
    top_contacts = call_function(
        "approx_top_k",
        col("contact_id"),
        lit(2 * share_denominator),
        lit(12 * share_denominator),
    )
    return (
        filter_timestamped_events(activities, OPEN, CLICK)
        .groupBy(truncate_to_month("sent_at").alias("event_month"), "activity_type")
        .agg(top_contacts.alias("top"), count("*").alias("month_events"))
        .select(
            "event_month",
            "activity_type",
            inline("top").alias("contact_id", "event_estimate"),
            "month_events",
        )
        .filter(col("event_estimate") * share_denominator > col("month_events"))
    )


def _audience_sketch() -> Column:
    """Aggregate contact ids into a theta sketch, hashing first because sketches skip empty strings, which are valid ids."""
    return theta_sketch_agg(xxhash64("contact_id"), SKETCH_BITS).alias("audience")
