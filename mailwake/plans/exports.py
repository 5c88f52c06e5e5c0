"""Jobs that export the response feed, with one output per calendar month of the window."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from mailwake import schemas
from mailwake.functions.times import truncate_to_month
from mailwake.operators import responses
from mailwake.operators.contacts import attach_contacts, build_contact_lookup
from mailwake.operators.forwards import to_deliveries
from mailwake.periods import DateWindow, DateLike, export_window, load_window
from mailwake.plans.warehouse import Warehouse
from mailwake.session import cached, run_concurrently
from mailwake.sources.delimited import (
    read_delimited,
    write_response_feed,
    write_response_feeds,
    write_unescaped_file,
)
from mailwake.sources.locations import Location
from mailwake.sources.tables import ProviderTables

logger = logging.getLogger(__name__)

# Each task keeps one file open per month in its job, so longer windows are written in batches of one year.
MONTHS_PER_JOB = 12

_FACT_TABLES = ("activities", "deliveries")


@dataclass(frozen=True)
class FeedStyle:
    """Output naming and formatting options. ``single_file`` writes one unescaped ``.txt`` file instead of a folder."""

    prefix: str = responses.FILE_PREFIX
    clock: str = "24h"
    single_file: bool = False


STANDARD = FeedStyle()
LEGACY = FeedStyle(clock="12h", single_file=True)


@dataclass(frozen=True)
class FeedOutput:
    """Metadata for one written feed output, including its event and forward row counts."""

    window: DateWindow
    name: str
    path: str
    event_rows: int
    forward_rows: int


def export(
    warehouse: Warehouse,
    start: DateLike,
    end: DateLike | None = None,
    style: FeedStyle = STANDARD,
) -> list[FeedOutput]:
    """Export stored events and forwards from ``start`` to ``end``, which defaults to the end of the start month.

    Load log rows that match this window exactly are timestamped before the first write and after the last one.
    """
    window = export_window(start, end)
    is_logged = warehouse.load_log.has_window(window)
    if is_logged:
        warehouse.load_log.stamp_export(window, "started")
    outputs = write_feed_slices(
        warehouse.spark,
        partial(stored_responses, warehouse),
        warehouse.exports,
        window,
        style,
    )
    if is_logged:
        warehouse.load_log.stamp_export(window, "finished")
    return outputs


def export_next_ready(
    warehouse: Warehouse, style: FeedStyle = STANDARD
) -> list[FeedOutput]:
    """Export the oldest fully loaded window that has not been exported. Return an empty list if none is ready."""
    window = warehouse.load_log.next_ready_window()
    if window is None:
        logger.warning("no window is ready for export")
        return []
    return export(warehouse, window.start, window.end, style)


def backfill(
    warehouse: Warehouse,
    provider: ProviderTables,
    start: DateLike,
    end: DateLike,
    style: FeedStyle = STANDARD,
) -> list[FeedOutput]:
    """Backfill the feed for a long window directly from the provider's raw data, without writing any table.

    Each job scans only the events of its own months. Forwards and contacts are resolved once for the whole window.
    """
    window = load_window(start, end)
    forwards = responses.forward_responses(
        to_deliveries(provider.delivery_feed, window)
    )
    contact_lookup = build_contact_lookup(
        warehouse.contacts.read(), provider.contact_profiles, warehouse.campaign_fields
    )

    def build_raw_responses(batch_window: DateWindow) -> DataFrame:
        events = responses.raw_event_responses(
            provider.activity_feed, provider.contact_profiles, batch_window
        )
        return attach_contacts(
            events.union(forwards.filter(batch_window.holds("event_time"))),
            contact_lookup,
        )

    with cached(forwards), cached(contact_lookup):
        return write_feed_slices(
            warehouse.spark, build_raw_responses, warehouse.exports, window, style
        )


def stored_responses(warehouse: Warehouse, window: DateWindow) -> DataFrame:
    """Return the stored events and forwards in a window, joined to their contact attributes."""
    facts = responses.union_responses(
        warehouse.activities.read(window), warehouse.read_forwards(window)
    )
    return responses.join_responses_to_contacts(
        facts, warehouse.contacts.read(), window
    )


def write_feed_slices(
    spark: SparkSession,
    responses_in: Callable[[DateWindow], DataFrame],
    folder: str,
    window: DateWindow,
    style: FeedStyle = STANDARD,
) -> list[FeedOutput]:
    """Write one output per month of the window, overwriting any existing one. Empty months get a header only.

    New folders are batched into one job to avoid rereading and reshuffling the contacts for every month. Single-file
    outputs use one job per month, as do previously exported windows, since only Spark's overwrite replaces an output.
    """

    def get_output_name(month: DateWindow) -> str:
        return responses.slice_name(month, style.prefix) + (
            ".txt" if style.single_file else ""
        )

    def get_output_path(month: DateWindow) -> str:
        return f"{folder}/{get_output_name(month)}"

    def write_slices(batch: Sequence[DateWindow]) -> list[FeedOutput]:
        observation = Observation()
        counts = (
            count_if(month.holds("event_time") & (col("fact_table") == table)).alias(
                f"{table} {month.start}"
            )
            for month, table in product(batch, _FACT_TABLES)
        )
        facts = responses_in(DateWindow(batch[0].start, batch[-1].end)).observe(
            observation, *counts
        )
        facts_with_month = facts.withColumn("month", truncate_to_month("event_time"))
        feed_df = responses.project_response_rows(
            facts_with_month, "month", clock=style.clock
        )
        if len(batch) > 1:
            write_response_feeds(
                feed_df,
                "month",
                {
                    str(month.start.replace(day=1)): get_output_path(month)
                    for month in batch
                },
            )
        elif style.single_file:
            write_unescaped_file(
                feed_df.drop("month"), folder, get_output_name(batch[0])
            )
        else:
            write_response_feed(feed_df.drop("month"), get_output_path(batch[0]))
        return [summarize_output(month, observation.get) for month in batch]

    def summarize_output(month: DateWindow, counts: Mapping[str, int]) -> FeedOutput:
        event_rows, forward_rows = (
            counts[f"{table} {month.start}"] for table in _FACT_TABLES
        )
        logger.info(
            "wrote %d event rows and %d forward rows to %s",
            event_rows,
            forward_rows,
            get_output_name(month),
        )
        return FeedOutput(
            month,
            get_output_name(month),
            get_output_path(month),
            event_rows,
            forward_rows,
        )

    months = window.month_slices() or [window]
    if style.single_file or any(
        Location(spark, get_output_path(month)).exists() for month in months
    ):
        outputs_by_job = run_concurrently(
            spark, [partial(write_slices, [month]) for month in months]
        )
    else:
        outputs_by_job = [
            write_slices(batch) for batch in batched(months, MONTHS_PER_JOB)
        ]
    return [output for outputs in outputs_by_job for output in outputs]


def read_outputs(spark: SparkSession, outputs: Sequence[FeedOutput]) -> DataFrame:
    """Read standard-format outputs into one DataFrame, adding each output's ``slice_name`` and ``slice_days``."""
    slice_dfs = (
        read_delimited(spark, output.path, schemas.RESPONSE_FEED).select(
            lit(output.name).alias("slice_name"),
            lit(output.window.length).alias("slice_days"),
            "*",
        )
        for output in outputs
    )
    return reduce(DataFrame.union, slice_dfs)
