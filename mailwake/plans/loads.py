"""Load jobs. They share the same execution logic and differ only in how they select event types and windows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from mailwake.operators.audit import LoadState
from mailwake.operators.events import validate_types, filter_load_window, to_activities
from mailwake.periods import DEFAULT_LOAD_LENGTH, DateWindow, DateLike, load_window
from mailwake.plans.contacts import resolve_contacts
from mailwake.plans.fetching import execute_loads
from mailwake.plans.load_log import ACTIVITY_FEED, Load, LoadBlocked, LoadLog
from mailwake.plans.stepping import Pace
from mailwake.plans.warehouse import Warehouse
from mailwake.sources.tables import ProviderTables
from mailwake.vocabulary import EVENT_TYPES, FORWARD, LOADED_TYPES

logger = logging.getLogger(__name__)

WINDOW_STILL_OPEN = "not_over_yet"


@dataclass
class LoadReport:
    """The loads a job planned (``chosen``), completed (``finished``) and skipped (``passed_over``, with reasons)."""

    chosen: list[Load] = field(default_factory=list)
    finished: list[Load] = field(default_factory=list)
    passed_over: dict[Load, str] = field(default_factory=dict)

    def pass_over(self, load: Load, reason: str) -> None:
        logger.info("not loading %s: %s", load, reason)
        self.passed_over[load] = reason


def load_activities(
    warehouse: Warehouse,
    provider: ProviderTables,
    start: DateLike | None = None,
    end: DateLike | None = None,
    types: Sequence[str] = EVENT_TYPES,
) -> LoadReport:
    """Load events of the given types for a window, or each type's next week if no dates are given."""
    return load(warehouse, provider, start, end, validate_types(types))


def load_forwards(
    warehouse: Warehouse,
    provider: ProviderTables,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> LoadReport:
    """Load forwards for a window, or for the week after the last exported load if no dates are given."""
    return load(warehouse, provider, start, end, [FORWARD])


def load(
    warehouse: Warehouse,
    provider: ProviderTables,
    start: DateLike | None = None,
    end: DateLike | None = None,
    types: Sequence[str] = LOADED_TYPES,
    retry_failed: bool = False,
    pace: Pace = Pace(),
) -> LoadReport:
    """Load a window (one week by default) for each type. Delegates to :func:`catch_up` if no dates are given.

    Types that are already loaded are skipped, and stale loads resume from their last checkpoint. Nothing is loaded if
    a logged load with the same start is still running, has a shorter window, or failed and ``retry_failed`` is not set.
    """
    if start is None:
        if end is not None:
            raise ValueError("a window with an end needs a start")
        return catch_up(warehouse, provider, types, pace)
    window = load_window(start, end, today=warehouse.clock().date())
    requested_loads = [
        Load(event_type, window) for event_type in validate_types(types, LOADED_TYPES)
    ]
    return _execute_planned_loads(
        warehouse,
        provider,
        plan_loads(warehouse.load_log, requested_loads, retry_failed),
        pace,
    )


def plan_loads(
    log: LoadLog, requested_loads: Sequence[Load], retry_failed: bool
) -> LoadReport:
    """Check the requested loads against the log: schedule new ones, resume stale ones and skip completed ones.

    Raises :class:`LoadBlocked` for the whole request if any load is blocked by a previous attempt.
    """
    previous_attempts = log.earlier_attempts(requested_loads)
    report = LoadReport()
    for requested in requested_loads:
        attempt, state = previous_attempts.get(requested.event_type, (requested, None))
        if state in (None, LoadState.STALE_RESUMABLE):
            report.chosen.append(attempt)
        elif state is LoadState.STALE_NO_PROGRESS or (
            state is LoadState.FAILED and retry_failed
        ):
            report.chosen.append(
                attempt if attempt.saves else replace(attempt, position=None, total=0)
            )
        elif state in (LoadState.COMPLETED, LoadState.STALE_COMPLETE):
            report.pass_over(attempt, state)
        else:
            raise LoadBlocked(
                f"cannot load {requested}: log row {attempt.log_id} for {attempt.window} is {state}"
            )
    _mark_completed_loads_finished(log, report)
    return report


def load_backlog(
    warehouse: Warehouse,
    provider: ProviderTables,
    start: DateLike,
    end: DateLike,
    pace: Pace = Pace(),
) -> LoadReport:
    """Backfill all types for a long window and, once it is complete, store the new contacts from that window only."""
    report = load(warehouse, provider, start, end, pace=pace)
    if len(report.finished) == len(report.chosen):
        resolve_contacts(
            warehouse, provider.contact_profiles, DateWindow.of(start, end)
        )
    return report


def catch_up(
    warehouse: Warehouse,
    provider: ProviderTables,
    types: Sequence[str] = LOADED_TYPES,
    pace: Pace = Pace(),
) -> LoadReport:
    """For each type, load the week after its last exported load, defaulting to the first week of the current month.

    A week that has not ended, or that already has a logged load in any state, is reported as skipped.
    """
    types = validate_types(types, LOADED_TYPES)
    today = warehouse.clock().date()
    start_dates = dict.fromkeys(
        types, today.replace(day=1)
    ) | warehouse.load_log.next_starts(types)
    requested_loads = [
        Load(event_type, DateWindow(start, start + DEFAULT_LOAD_LENGTH))
        for event_type, start in start_dates.items()
    ]
    previous_attempts = warehouse.load_log.earlier_attempts(requested_loads)
    report = LoadReport()
    for requested in requested_loads:
        if requested.window.end > today:
            report.pass_over(requested, WINDOW_STILL_OPEN)
        elif requested.event_type in previous_attempts:
            report.pass_over(*previous_attempts[requested.event_type])
        else:
            report.chosen.append(requested)
    return _execute_planned_loads(warehouse, provider, report, pace)


def resume(
    warehouse: Warehouse,
    provider: ProviderTables,
    types: Sequence[str] = LOADED_TYPES,
    pace: Pace = Pace(),
) -> LoadReport:
    """Resume stale loads from their checkpoints, and mark those that already processed their last row as finished.

    Running loads, failed loads and stale loads without a checkpointed position are reported as skipped.
    """
    report = LoadReport()
    for attempt, state in warehouse.load_log.unfinished(
        validate_types(types, LOADED_TYPES)
    ):
        if state is LoadState.STALE_RESUMABLE:
            report.chosen.append(attempt)
        else:
            report.pass_over(attempt, state)
    _mark_completed_loads_finished(warehouse.load_log, report)
    return _execute_planned_loads(warehouse, provider, report, pace)


def load_missing_types(warehouse: Warehouse, provider: ProviderTables) -> LoadReport:
    """For each logged event window, load the types that were never attempted."""
    return _execute_planned_loads(
        warehouse,
        provider,
        LoadReport(warehouse.load_log.never_attempted(ACTIVITY_FEED, EVENT_TYPES)),
    )


def load_late_arrivals(
    warehouse: Warehouse,
    provider: ProviderTables,
    start: DateLike,
    end: DateLike,
    pace: Pace = Pace(),
) -> LoadReport:
    """Append late-arriving events for days that are already loaded, and store their contacts.

    The run is logged as a top-up, separately from regular loads, and is safe to repeat.
    """
    window = load_window(start, end, today=warehouse.clock().date())
    report = _execute_planned_loads(
        warehouse,
        provider,
        LoadReport(
            [Load(event_type, window, is_topup=True) for event_type in EVENT_TYPES]
        ),
        pace,
    )
    resolve_contacts(warehouse, provider.contact_profiles, window)
    return report


def reload_days(
    warehouse: Warehouse, provider: ProviderTables, start: DateLike, end: DateLike
) -> None:
    """Overwrite the stored events for a short date range with the current feed data, including late arrivals."""
    window = load_window(start, end, today=warehouse.clock().date())
    raw_events = filter_load_window(provider.activity_feed, "activity_ts", window)
    warehouse.activities.replace_window(
        to_activities(raw_events, provider.messages, provider.contact_profiles), window
    )


def _mark_completed_loads_finished(log: LoadLog, report: LoadReport) -> None:
    """Mark stale loads that already processed their last row as finished."""
    skipped = report.passed_over.items()
    log.finish(
        [attempt for attempt, state in skipped if state == LoadState.STALE_COMPLETE]
    )


def _execute_planned_loads(
    warehouse: Warehouse,
    provider: ProviderTables,
    report: LoadReport,
    pace: Pace = Pace(),
) -> LoadReport:
    report.finished = [
        executed
        for executed in execute_loads(warehouse, provider, report.chosen, pace)
        if executed.is_through
    ]
    return report
