"""Process load windows in steps of a few days, checkpointing progress in the load log.

Each step's rows are staged, and published only after the log confirms that this run still owns the load. Progress is
then checkpointed. Writes must be idempotent, so that a load interrupted at any point can resume from its last
checkpoint.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import batched, zip_longest

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from mailwake.functions.times import truncate_to_second
from mailwake.periods import DateWindow
from mailwake.plans.load_log import (
    ACTIVITY_FEED,
    DELIVERY_FEED,
    Load,
    LoadLog,
    LoadOwnershipLostError,
    LoadCheckpoint,
)
from mailwake.session import run_concurrently, run_pipelined
from mailwake.sources.versioned import Check

logger = logging.getLogger(__name__)

# The (type, timestamp) column names in each raw feed and in its warehouse table.
FEED_COLUMNS = {
    ACTIVITY_FEED: ("activity_type", "activity_ts"),
    DELIVERY_FEED: ("delivery_type", "start_ts"),
}
STORED_COLUMNS = {
    ACTIVITY_FEED: ("activity_type", "sent_at"),
    DELIVERY_FEED: ("delivery_type", "start_ts"),
}


@dataclass(frozen=True)
class Pace:
    """Checkpoint intervals in days of data, and an optional limit on the number of steps per run.

    Six weeks of forwards usually have fewer rows than one week of events, so forwards are checkpointed less often.
    """

    event_days: int = 7
    forward_days: int = 42
    stop_after: int | None = None

    def __post_init__(self) -> None:
        if min(self.event_days, self.forward_days) < 1:
            raise ValueError("a load must cover at least a day between two saves")

    @classmethod
    def every(cls, days: int | None, stop_after: int | None = None) -> "Pace":
        return (
            cls(stop_after=stop_after) if days is None else cls(days, days, stop_after)
        )

    def steps(self, loads: Sequence[Load]) -> list["Step"]:
        """Split the loads into steps, where the nth step contains the nth slice of each load."""

        def split_load(load: Load) -> Step:
            interval_days = (
                self.event_days if load.feed == ACTIVITY_FEED else self.forward_days
            )
            # The date of a checkpoint timestamp depends on the time zone, so add a day as a safety margin.
            cutoff_date = (
                load.read_from.date() + timedelta(days=1)
                if isinstance(load.read_from, datetime)
                else load.read_from
            )
            end_dates = [
                *(
                    day
                    for day in load.window.days()[interval_days::interval_days]
                    if day > cutoff_date
                ),
                load.window.end,
            ]
            return [
                Slice(load, start, end)
                for start, end in zip([load.read_from, *end_dates], end_dates)
            ]

        return [
            [load_slice for load_slice in step if load_slice]
            for step in zip_longest(*map(split_load, loads))
        ][: self.stop_after]


@dataclass(frozen=True)
class Slice:
    """The part of a load's window that is processed in a single step."""

    load: Load
    start: date | datetime
    end: date

    @property
    def days(self) -> DateWindow:
        """A date window that contains the slice in any time zone."""
        is_timestamp = isinstance(self.start, datetime)
        return DateWindow(
            self.start.date() - timedelta(days=1) if is_timestamp else self.start,
            self.end,
        )

    def may_overlap(self, other: "Slice") -> bool:
        can_conflict = (
            self.load != other.load and self.load.event_type == other.load.event_type
        )
        return (
            can_conflict and self.days.start < other.end and other.days.start < self.end
        )

    def holds(self, columns: Mapping[str, tuple[str, str]] = FEED_COLUMNS) -> str:
        type_column, time_column = columns[self.load.feed]
        return f"{type_column} = '{self.load.event_type}' AND {time_column} >= '{self.start.isoformat()}' AND {time_column} < '{self.end}'"


Step = list[Slice]


@dataclass(frozen=True)
class StepResult:
    """Per-slice metrics for the fetched rows (see :func:`tally`) and counts of ``stored`` rows.

    Events are counted per slice. Forwards can move between slices, so they are counted over the whole window.
    """

    tallies: Mapping[Slice, Row]
    stored: Mapping[Slice, int] = field(default_factory=dict)


# Writes a step, given the slices of previous steps and a callback to run before publishing.
StoreFn = Callable[[Step, list[Slice], Check], StepResult]

# Returns a context manager that provides the StoreFn for the steps made up of the given slices.
PrepareFn = Callable[[list[Slice]], AbstractContextManager[StoreFn]]


def run_feeds(
    log: LoadLog, loads: Sequence[Load], run_feed: Callable[[list[Load]], list[Load]]
) -> list[Load]:
    """Claim the loads in the log, run the two feeds concurrently, and return the loads in their last logged state."""
    if not loads:
        return []
    started_loads = log.start(loads)
    loads_by_feed = [
        [load for load in started_loads if load.feed == feed] for feed in FEED_COLUMNS
    ]
    with log.kept_alive(started_loads):
        tasks = [
            partial(run_feed, feed_loads) for feed_loads in loads_by_feed if feed_loads
        ]
        return [
            load
            for executed_loads in run_concurrently(log.table.spark, tasks)
            for load in executed_loads
        ]


def run_steps(
    log: LoadLog,
    steps: list[Step],
    prepare: PrepareFn,
    together: int = 1,
    at_once: int = 1,
) -> list[Load]:
    """Write the steps, publishing and checkpointing each one in order.

    Steps are prepared in batches of ``together``, and up to ``at_once`` are written concurrently. Errors are recorded
    in the load log and re-raised, except for a loss of ownership, which is only re-raised.
    """
    loads_by_id = {
        load_slice.load.log_id: load_slice.load for step in steps for load_slice in step
    }

    def run_step(store_fn: StoreFn, step_index: int, wait_for_turn: Check) -> None:
        def before_publishing() -> None:
            wait_for_turn()
            log.confirm([load_slice.load for load_slice in step])

        step = steps[step_index]
        result = store_fn(
            step,
            [
                load_slice
                for previous_step in steps[:step_index]
                for load_slice in previous_step
            ],
            before_publishing,
        )
        wait_for_turn()
        updated_loads = [
            _advance_load(loads_by_id[load_slice.load.log_id], load_slice, result)
            for load_slice in step
        ]
        log.save([load for load in updated_loads if not load.is_through])
        log.finish([load for load in updated_loads if load.is_through])
        for load in updated_loads:
            loads_by_id[load.log_id] = load
            logger.info(
                "%s is done up to %s: %d rows fetched", load, load.read_from, load.total
            )

    try:
        for step_indices in batched(range(len(steps)), together):
            with prepare(
                [
                    load_slice
                    for step_index in step_indices
                    for load_slice in steps[step_index]
                ]
            ) as store_fn:
                run_pipelined(
                    log.table.spark,
                    [
                        partial(run_step, store_fn, step_index)
                        for step_index in step_indices
                    ],
                    at_once,
                )
    except LoadOwnershipLostError:
        raise
    except Exception as error:
        log.fail([load for load in loads_by_id.values() if not load.is_through], error)
        raise
    return list(loads_by_id.values())


def slices_predicate_sql(slices: Sequence[Slice]) -> str:
    """Build a SQL predicate that matches raw rows in any of the slices and can be pushed down to the scan."""
    return " OR ".join(load_slice.holds() for load_slice in slices) or "false"


def span(step: Step) -> DateWindow:
    return DateWindow(
        min(load_slice.days.start for load_slice in step),
        max(load_slice.end for load_slice in step),
    )


def merge_slices(slices: Sequence[Slice]) -> list[Slice]:
    """Merge each load's slices into one. The slices of a load must be contiguous and in order."""
    return [
        Slice(load, load_slices[0].start, load_slices[-1].end)
        for load, load_slices in _group_slices_by_load(slices).items()
    ]


def tally(
    fetched: DataFrame, slices: Sequence[Slice], *figures: Column
) -> dict[Slice, Row]:
    """Compute ``total``, ``last_event_at`` and the extra aggregates in ``figures`` for each slice that has raw rows."""
    _, time_column = FEED_COLUMNS[slices[0].load.feed]
    return _aggregate_by_slice(
        fetched,
        slices,
        FEED_COLUMNS,
        truncate_to_second(F.max(time_column)).alias("last_event_at"),
        *figures,
    )


def count_stored_rows(
    stored_df: DataFrame, slices: Sequence[Slice]
) -> dict[Slice, int]:
    """Count rows per slice in a DataFrame with the warehouse schema. Empty slices are omitted."""
    return {
        load_slice: row.total
        for load_slice, row in _aggregate_by_slice(
            stored_df, slices, STORED_COLUMNS
        ).items()
    }


def _group_slices_by_load(slices: Sequence[Slice]) -> dict[Load, list[Slice]]:
    slices_by_load: dict[Load, list[Slice]] = {}
    for load_slice in slices:
        slices_by_load.setdefault(load_slice.load, []).append(load_slice)
    return slices_by_load


def _aggregate_by_slice(
    df: DataFrame,
    slices: Sequence[Slice],
    columns: Mapping[str, tuple[str, str]],
    *figures: Column,
) -> dict[Slice, Row]:
    """Aggregate rows by slice. A row that falls in the slices of two loads is counted in both."""

    def build_slice_index_sql(load_slices: list[Slice]) -> str:
        return f"CASE {' '.join(f'WHEN {load_slice.holds(columns)} THEN {slices.index(load_slice)}' for load_slice in load_slices)} END"

    slice_indices_sql = ", ".join(
        map(build_slice_index_sql, _group_slices_by_load(slices).values())
    )
    grouped = (
        df.selectExpr("*", f"explode(array({slice_indices_sql})) AS slice")
        .filter("slice IS NOT NULL")
        .groupBy("slice")
    )
    return {
        slices[row.slice]: row
        for row in grouped.agg(count("*").alias("total"), *figures).collect()
    }


def _advance_load(load: Load, load_slice: Slice, result: StepResult) -> Load:
    total, position = load.total, load.position
    if metrics := result.tallies.get(load_slice):
        total = total + metrics.total
        position = metrics.last_event_at.astimezone(UTC)
    stored_rows = result.stored.get(load_slice, 0)
    if load.saves and load.feed == ACTIVITY_FEED:
        stored_rows += load.saves[-1].stored_rows
    checkpoint = LoadCheckpoint(
        load_slice.start, load_slice.end, total, position, stored_rows
    )
    return replace(
        load, total=total, position=position, saves=(*load.saves, checkpoint)
    )
