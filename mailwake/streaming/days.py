"""Streaming loads that update the load log, so streamed days reach the export queue just like batch-loaded days.

Each day has a cutoff, some time after it ends. Rows received by the cutoff determine its logged total and position, and
the first row received after it closes the day for all types in that feed. Both depend only on the data, so they are
unaffected by micro-batch boundaries and restarts, provided the feed is ordered by ``received_at``. Late rows are
still stored; ``plans.corrections`` reports them to the consumer of that day's export.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from mailwake.functions.actions import is_activity_type
from mailwake.functions.text import has_value
from mailwake.functions.times import MICROSECOND, shift_time, truncate_to_second
from mailwake.operators.events import filter_profiles_for_bounces, prefilter_events
from mailwake.operators.forwards import to_deliveries_with_pull_seq
from mailwake.operators.joins import KeyBloomFilter
from mailwake.periods import DateWindow
from mailwake.plans.contacts import insert_missing_contacts
from mailwake.plans.load_log import ACTIVITY_FEED, DELIVERY_FEED, Load
from mailwake.plans.stepping import FEED_COLUMNS
from mailwake.plans.warehouse import Warehouse
from mailwake.session import cached
from mailwake.sources.tables import ProviderTables
from mailwake.streaming.events import MAX_DELAY
from mailwake.streaming.jobs import store_event_batch
from mailwake.vocabulary import BOUNCE, EVENT_TYPES, FORWARD

# Each batch broadcasts a Bloom filter of its contacts, so cap it at a few megabytes. Later joins drop false positives.
_CONTACT_FILTER_BITS = 16


def load_event_days(
    feed: DataFrame,
    warehouse: Warehouse,
    provider: ProviderTables,
    period: DateWindow,
    delay: timedelta = MAX_DELAY,
) -> DataStreamWriter:
    """Store accepted events and their new contacts, and log each day in ``period``, closing it ``delay`` after it ends.

    Profiles are scanned once per batch and filtered to the batch's contacts for bounce validation and contact lookup.
    """

    def write_batch(batch: DataFrame) -> None:
        events = prefilter_events(batch)
        profiles = KeyBloomFilter(
            events, ["contact_id"], _CONTACT_FILTER_BITS
        ).maybe_in(provider.contact_profiles)
        bounce_profiles = filter_profiles_for_bounces(
            events, profiles.select("contact_id", "email").filter(has_value("email"))
        )
        with cached(profiles), cached(bounce_profiles):
            store_event_batch(warehouse, batch, provider.messages, bounce_profiles)
            # bounce_profiles holds exactly the contacts with accepted bounces, so bounces need no second join.
            insert_missing_contacts(
                warehouse,
                profiles,
                events.filter(~is_activity_type(BOUNCE)),
                bounce_profiles,
            )

    return _build_daily_load_writer(
        feed.drop("activity_id"),
        write_batch,
        warehouse,
        ACTIVITY_FEED,
        EVENT_TYPES,
        period,
        delay,
    )


def load_forward_days(
    feed: DataFrame,
    warehouse: Warehouse,
    provider: ProviderTables,
    period: DateWindow,
    delay: timedelta = MAX_DELAY,
) -> DataStreamWriter:
    """Like :func:`load_event_days`, for forwards. Each keeps the start time from its pull with the highest ``seq``."""

    def write_batch(batch: DataFrame) -> None:
        with cached(to_deliveries_with_pull_seq(batch)) as forwards:
            warehouse.deliveries.upsert(forwards)
            insert_missing_contacts(warehouse, provider.contact_profiles, forwards)

    return _build_daily_load_writer(
        feed, write_batch, warehouse, DELIVERY_FEED, [FORWARD], period, delay
    )


def _build_daily_load_writer(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    warehouse: Warehouse,
    feed: str,
    event_types: Sequence[str],
    period: DateWindow,
    delay: timedelta,
) -> DataStreamWriter:
    """Build a writer that first stores each batch idempotently, then logs its stats exactly once in a single commit."""
    type_column, time_column = FEED_COLUMNS[feed]
    first_open_day = to_date(shift_time("received_at", -delay - MICROSECOND))
    is_counted = (
        col(type_column).isin(*event_types)
        & period.holds(time_column)
        & (to_date(time_column) >= first_open_day)
    )

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            by_day = batch.groupBy(
                when(is_counted, col(type_column)),
                when(is_counted, to_date(time_column)),
            )
            daily_stats = by_day.agg(
                count("*"),
                truncate_to_second(F.max(time_column)),
                F.max(first_open_day),
            ).collect()
            if not daily_stats:
                return
            write_batch(batch)
        loads = [
            Load(
                event_type,
                DateWindow.of_day(day),
                position=last_event_at.astimezone(UTC),
                total=total,
            )
            for event_type, day, total, last_event_at, _ in daily_stats
            if day
        ]
        open_from = max(day or period.start for *_, day in daily_stats)
        warehouse.load_log.advance_stream(
            event_types, period, batch_id, loads, open_from
        )

    return stream_df.writeStream.foreachBatch(load_batch)
