"""Execute planned loads in incremental steps. Events are inserted by id and forwards are upserted by key."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from mailwake.functions.text import has_value
from mailwake.operators.events import (
    accept_events,
    attach_message_names,
    has_mail_key,
    normalize_activities,
    filter_profiles_for_bounces,
    validate_activities,
)
from mailwake.operators.forwards import (
    FORWARD_KEY,
    explode_recipients,
    filter_forwards,
    to_deliveries,
)
from mailwake.plans.load_log import ACTIVITY_FEED, Load
from mailwake.plans.quarantine import set_aside
from mailwake.plans.stepping import (
    StepResult,
    Pace,
    Slice,
    Step,
    StoreFn,
    slices_predicate_sql,
    count_stored_rows,
    merge_slices,
    run_feeds,
    run_steps,
    span,
    tally,
)
from mailwake.plans.warehouse import Warehouse
from mailwake.session import cached, run_concurrently
from mailwake.sources.tables import ProviderTables
from mailwake.sources.versioned import Transform, Check

# Event loads share one scan of the feed and the profiles, filtered by their time ranges, for up to STEPS_PER_SCAN
# steps. More than LOADS_PER_PASS loads are processed in multiple passes.
STEPS_PER_SCAN = 8
LOADS_PER_PASS = 100

# Number of event load steps written concurrently, so the cluster is not idle while a step is being committed.
STEPS_AT_ONCE = 3


def execute_loads(
    warehouse: Warehouse,
    provider: ProviderTables,
    loads: Sequence[Load],
    pace: Pace = Pace(),
) -> list[Load]:
    """Run each load from its current position to the end of its window, and return the loads as last logged."""

    def run_feed(feed_loads: list[Load]) -> list[Load]:
        return (
            _load_events if feed_loads[0].feed == ACTIVITY_FEED else _load_forwards
        )(warehouse, provider, feed_loads, pace)

    return run_feeds(warehouse.load_log, loads, run_feed)


def filter_pending_rows(feed: DataFrame, loads: Sequence[Load]) -> DataFrame:
    """Return the feed rows that any of the loads has yet to read, once each. The filter is pushed down to the scan."""
    return feed.filter(
        slices_predicate_sql(
            [Slice(load, load.read_from, load.window.end) for load in loads]
        )
    )


def _load_events(
    warehouse: Warehouse, provider: ProviderTables, loads: Sequence[Load], pace: Pace
) -> list[Load]:
    feed = provider.activity_feed
    messages = provider.messages
    profiles = provider.contact_profiles
    lacks_id = ~has_mail_key()
    seq_aggs = (F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))

    @contextmanager
    def prepare(slices: list[Slice]) -> Iterator[StoreFn]:
        fetched = feed.filter(slices_predicate_sql(merge_slices(slices)))
        accepted = attach_message_names(
            accept_events(fetched, filter_profiles_for_bounces(fetched, profiles)),
            messages,
        )
        with ExitStack() as cache_stack:
            with cached(fetched):
                count_accepted = partial(
                    tally, cache_stack.enter_context(cached(accepted)), slices
                )
                validate = partial(
                    _count_and_quarantine,
                    warehouse,
                    "events",
                    fetched,
                    slices,
                    lacks_id,
                    seq_aggs,
                    validate_activities,
                )
                raw_stats, accepted_stats = run_concurrently(
                    warehouse.spark, [validate, count_accepted]
                )
            yield partial(
                store,
                accepted,
                StepResult(
                    raw_stats,
                    {slice_: row.total for slice_, row in accepted_stats.items()},
                ),
            )

    def store(
        accepted: DataFrame,
        result: StepResult,
        step: Step,
        prior_slices: list[Slice],
        pre_commit_check: Check,
    ) -> StepResult:
        if step_stats := [
            result.tallies[slice_] for slice_ in step if slice_ in result.stored
        ]:
            overlapping = [
                prior for prior in prior_slices if any(map(prior.may_overlap, step))
            ]
            activities = normalize_activities(
                accepted.filter(
                    f"({slices_predicate_sql(step)}) AND NOT ({slices_predicate_sql(overlapping)})"
                )
            )
            id_range = min(row.first_seq for row in step_stats), max(
                row.last_seq for row in step_stats
            )
            warehouse.activities.add(activities, span(step), id_range, pre_commit_check)
        return result

    run_batch = partial(
        run_steps,
        warehouse.load_log,
        prepare=prepare,
        together=STEPS_PER_SCAN,
        at_once=STEPS_AT_ONCE,
    )
    return [
        load
        for batch in batched(loads, LOADS_PER_PASS)
        for load in run_batch(pace.steps(batch))
    ]


def _load_forwards(
    warehouse: Warehouse, provider: ProviderTables, loads: Sequence[Load], pace: Pace
) -> list[Load]:
    """Upsert forwards step by step. Every step uses the whole window, since finding the latest pull requires all pulls."""
    feed = provider.delivery_feed
    full_slices = [Slice(load, load.first_read_from, load.window.end) for load in loads]

    def store(step: Step, _: list[Slice], pre_commit_check: Check) -> StepResult:
        fetched = feed.filter(slices_predicate_sql(step))
        changes = (
            latest_forwards
            if step == full_slices
            else _filter_pulled_forwards(fetched, latest_forwards)
        )
        validate = partial(
            _count_and_quarantine,
            warehouse,
            "forwards",
            fetched,
            step,
            ~has_value("delivery_id"),
        )
        upsert = partial(warehouse.deliveries.upsert, changes, pre_commit_check)
        raw_stats, _ = run_concurrently(warehouse.spark, [validate, upsert])
        windows = [
            Slice(slice_.load, slice_.load.window.start, slice_.load.window.end)
            for slice_ in step
        ]
        stored_counts = count_stored_rows(
            warehouse.read_forwards(span(windows)), windows
        )
        return StepResult(
            raw_stats,
            {
                slice_: stored_counts.get(window, 0)
                for slice_, window in zip(step, windows)
            },
        )

    with cached(
        to_deliveries(feed.filter(slices_predicate_sql(full_slices)))
    ) as latest_forwards:
        return run_steps(
            warehouse.load_log, pace.steps(loads), lambda _: nullcontext(store)
        )


def _filter_pulled_forwards(pulls: DataFrame, forwards: DataFrame) -> DataFrame:
    keys = explode_recipients(filter_forwards(pulls)).select(*FORWARD_KEY).distinct()
    return forwards.join(keys, list(FORWARD_KEY), "left_semi")


def _count_and_quarantine(
    warehouse: Warehouse,
    kind: str,
    fetched: DataFrame,
    slices: list[Slice],
    lacks_id: Column,
    figures: Sequence[Column] = (),
    explain: Transform = lambda df: df,
) -> dict[Slice, Row]:
    """Count raw rows per slice and quarantine those with a missing id."""
    slice_stats = tally(fetched, slices, count_if(lacks_id).alias("skipped"), *figures)
    if any(row.skipped for row in slice_stats.values()):
        set_aside(
            explain(fetched.filter(lacks_id)),
            warehouse.quarantine_path(f"{kind}_without_ids"),
        )
    return slice_stats
