"""Generate corrections that reconcile published response files with what the warehouse would export now."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from mailwake import schemas
from mailwake.operators.responses import diff_feeds, project_response_rows
from mailwake.periods import DateWindow, DateLike, export_window
from mailwake.plans.exports import STANDARD, FeedStyle, stored_responses
from mailwake.plans.warehouse import Warehouse
from mailwake.sources.delimited import (
    is_output_complete,
    read_delimited,
    write_response_feed,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CorrectionsOutput:
    """A written corrections output, with the number of rows the consumer should add and withdraw."""

    window: DateWindow
    path: str
    added: int
    withdrawn: int


def write_export_corrections(
    warehouse: Warehouse,
    published_paths: Sequence[str],
    start: DateLike,
    end: DateLike | None = None,
    feed_format: FeedStyle = STANDARD,
) -> CorrectionsOutput:
    """Write each row in the window whose count differs between the published outputs and a fresh export.

    The diff works for any kind of change, such as late events, deduplication or updated email addresses. Published
    outputs are never modified, and their rows outside the window are ignored. They must be complete directories, not
    single-file exports, where a pipe or line break inside a value is indistinguishable from a delimiter. If there are
    no differences, only the header is written.
    """
    spark = warehouse.spark
    window = export_window(start, end)
    if invalid_paths := [
        path for path in published_paths if not is_output_complete(spark, path)
    ]:
        raise ValueError(
            f"{invalid_paths[0]} is not a complete folder of response files"
        )
    if not published_paths:
        raise ValueError("name the published outputs")
    published = read_delimited(
        spark, sorted(set(published_paths)), schemas.RESPONSE_FEED
    ).filter(window.holds("action_date"))
    current = project_response_rows(
        stored_responses(warehouse, window), clock=feed_format.clock
    )
    path = f"{warehouse.exports}/{feed_format.prefix}_corrections_{window.start:%Y_%m_%d}_{window.end:%Y_%m_%d}"
    observation = Observation()
    count_delta = col("current_lines") - col("published_lines")
    deltas = {"added": count_delta, "withdrawn": -count_delta}
    metrics = (
        F.sum(greatest(delta, lit(0))).alias(name) for name, delta in deltas.items()
    )
    write_response_feed(
        diff_feeds(published, current).observe(observation, *metrics), path
    )
    added, withdrawn = (observation.get[name] or 0 for name in deltas)
    logger.info("%s adds %d lines and withdraws %d", path, added, withdrawn)
    return CorrectionsOutput(window, path, added, withdrawn)


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Read a corrections output, including each row's ``published_lines`` and ``current_lines`` counts."""
    return read_delimited(spark, path, schemas.FEED_CORRECTIONS)
