"""Jobs that quarantine invalid records unmodified, so that they can be inspected, fixed and reloaded."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, when

from mailwake.operators.events import get_rejected_events
from mailwake.scratch import materialize
from mailwake.sources import json_lines

logger = logging.getLogger(__name__)


def set_aside(rows: DataFrame, path: str, *split_by: str) -> int:
    """Write rows to a new quarantine directory, log a warning if there are any, and return the row count."""
    observation = Observation()
    rows.hint("rebalance").observe(
        observation, count("*").alias("rows")
    ).write.partitionBy(*split_by).parquet(path)
    if row_count := observation.get["rows"]:
        logger.warning("%d rows were set aside in %s", row_count, path)
    return row_count


def quarantine_events(feed: DataFrame, profiles: DataFrame, path: str) -> DataFrame:
    """Quarantine the raw events that loads reject, partitioned by reason, and return them read back from ``path``."""
    rejected_df = get_rejected_events(feed, profiles)
    set_aside(rejected_df, path, "reject_reason")
    return feed.sparkSession.read.schema(rejected_df.schema).parquet(path)


def read_activity_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse every event line into a typed row with its outcome. Invalid lines are both returned and quarantined."""
    return _parse_and_quarantine(
        json_lines.parse_activity_lines(lines), quarantine_path
    )


def read_delivery_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse valid delivery lines into one typed row per recipient. Invalid lines are quarantined."""
    deliveries = _parse_and_quarantine(
        json_lines.parse_delivery_lines(lines), quarantine_path
    )
    return json_lines.explode_recipients(
        deliveries.filter(col("outcome") == json_lines.OK)
    )


def read_profile_lines(
    lines: DataFrame, contacts: DataFrame, quarantine_path: str
) -> DataFrame:
    """Return the latest profile for each contact that is not stored yet. Invalid lines are quarantined."""
    profiles = _parse_and_quarantine(
        json_lines.parse_profile_lines(lines), quarantine_path
    )
    return json_lines.get_latest_profiles(profiles).join(
        contacts, "contact_id", "left_anti"
    )


def _parse_and_quarantine(parsed_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Materialize the parsed rows, quarantine the invalid ones and return all rows without ``body``.

    Materializing ensures that the expensive parsing runs only once. The raw body is kept only for invalid lines.
    """
    is_invalid = col("outcome") != json_lines.OK
    materialized_df = materialize(
        parsed_df.withColumn("body", when(is_invalid, col("body")))
    )
    set_aside(
        materialized_df.filter(is_invalid).select("line_id", "body", "outcome"),
        quarantine_path,
        "outcome",
    )
    return materialized_df.drop("body")
