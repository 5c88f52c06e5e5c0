"""Job-facing interface to the load log, which has one row per load of an event type and window.

Jobs plan their work from log rows collected to the driver. At most one row is collected per event type and window, so
the row count grows with the date range rather than with event volume.

In addition to the public columns, each stored row records its owning run, its checkpoints, whether it is a top-up of
previously loaded days and, for rows maintained by a stream, the last micro-batch applied to it.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, astuple, dataclass, replace
from datetime import UTC, date, datetime, timedelta
from itertools import count, product
from threading import Event, Lock
from uuid import uuid4

from pyspark import InheritableThread
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    create_map,
    expr,
    inline,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from mailwake import schemas
from mailwake.operators import audit
from mailwake.operators.audit import LoadState
from mailwake.operators.upsert import MergeRule, update_timestamp_if, upsert
from mailwake.periods import DateWindow
from mailwake.schemas import DATE, BOOLEAN, LONG, STRING, TIME
from mailwake.session import nested_literal, create_literal_df
from mailwake.sources.versioned import VersionedTable, retry_on_conflict
from mailwake.vocabulary import FORWARD

logger = logging.getLogger(__name__)

ACTIVITY_FEED = "activity"
DELIVERY_FEED = "delivery"

_CHECKPOINT_SCHEMA = schemas.build_schema(
    loaded_from=TIME, loaded_to=DATE, total=LONG, last_event_at=TIME, stored_rows=LONG
)
STORED_LOG_SCHEMA = schemas.extend_schema(
    schemas.LOAD_LOG,
    owner=STRING,
    saves=ArrayType(_CHECKPOINT_SCHEMA),
    is_topup=BOOLEAN,
    batch_id=LONG,
)

_PROGRESS_COLUMNS = (
    "last_event_at",
    "total",
    "message",
    "modified_at",
    "finished_at",
    "owner",
    "saves",
)

# Number of heartbeats a running load sends within the timeout after which it would be considered stale.
_HEARTBEATS_PER_TIMEOUT = 8

# Owner id for rows maintained by streaming jobs.
_STREAM = "stream"


class LoadBlocked(Exception):
    """Raised when another logged load must finish or be reviewed manually before this one can run."""


class LoadOwnershipLostError(LoadBlocked):
    """Raised when another run has taken over this load. The current run commits no further data or log updates."""


@dataclass(frozen=True)
class LoadCheckpoint:
    """A committed step and the load's cumulative metrics after it."""

    loaded_from: date | datetime
    loaded_to: date
    total: int
    last_event_at: datetime | None
    stored_rows: int


@dataclass(frozen=True)
class Load:
    """Load progress for one event type and window: ``total`` rows fetched, up to event time ``position``."""

    event_type: str
    window: DateWindow
    log_id: int | None = None
    position: datetime | None = None
    total: int = 0
    saves: tuple[LoadCheckpoint, ...] = ()
    owner: str | None = None
    is_topup: bool = False

    def __str__(self) -> str:
        return f"{self.event_type} {self.window}"

    @property
    def feed(self) -> str:
        return DELIVERY_FEED if self.event_type == FORWARD else ACTIVITY_FEED

    @property
    def read_from(self) -> date | datetime:
        """The earliest event time that the load has yet to fetch."""
        return (
            self.saves[-1].loaded_to
            if self.saves
            else self.position or self.window.start
        )

    @property
    def first_read_from(self) -> date | datetime:
        return self.saves[0].loaded_from if self.saves else self.read_from

    @property
    def is_through(self) -> bool:
        return self.read_from == self.window.end


class LoadLog:
    """Reads and updates the load log. A load with no update for longer than ``stale_after`` may be taken over."""

    def __init__(
        self,
        table: VersionedTable,
        clock: Callable[[], datetime],
        stale_after: timedelta,
    ):
        self.table = table
        self.clock = clock
        self.stale_after = stale_after
        self._writing = Lock()
        # Keyed by owner: the last log version the run committed, and the time it last renewed its lease.
        self._published: dict[str, int] = {}
        self._renewed: dict[str, datetime] = {}

    def read(self) -> DataFrame:
        """Return the logged loads, excluding top-ups."""
        return self._loads().select(*schemas.LOAD_LOG.names)

    def read_topups(self) -> DataFrame:
        """Return the top-up loads, which add late-arriving data to previously loaded days."""
        return self.table.read().filter("is_topup").select(*schemas.LOAD_LOG.names)

    def read_saves(self) -> DataFrame:
        """Return one row per checkpoint, with the ``id`` and ``event_type`` of its load."""
        return self._loads().select("id", "event_type", inline("saves"))

    def next_starts(self, event_types: Sequence[str]) -> dict[str, date]:
        """Return the window end of the last exported load for each event type that has one."""
        last_loads = audit.last_successful_loads(self._of_types(event_types)).select(
            "event_type", "window_to"
        )
        return dict(last_loads.dropna().collect())

    def earlier_attempts(
        self, loads: Sequence[Load]
    ) -> dict[str, tuple[Load, LoadState]]:
        """Map event types to the first logged load with the same start and its state relative to the requested end."""
        window_ends = {load.event_type: load.window.end for load in loads}
        requested_end = create_map(
            *(lit(item) for pair in window_ends.items() for item in pair)
        )[col("event_type")]
        same_start = _composite_key_isin(
            audit.LOAD_KEY, [(load.event_type, load.window.start) for load in loads]
        )
        first_attempts = audit.first_load_attempts(self._loads().filter(same_start))
        return {
            load.event_type: (load, state)
            for load, state in _collect_loads(
                first_attempts, self._state(requested_end)
            )
        }

    def unfinished(self, event_types: Sequence[str]) -> list[tuple[Load, LoadState]]:
        """Return incomplete first load attempts for these event types, oldest first, excluding open streaming days."""
        state = self._state(col("window_to"))
        is_unfinished = (state != LoadState.COMPLETED.value) & ~col("owner").eqNullSafe(
            _STREAM
        )
        return _collect_loads(
            audit.first_load_attempts(self._of_types(event_types)).filter(
                is_unfinished
            ),
            state,
        )

    def never_attempted(self, feed: str, event_types: Sequence[str]) -> list[Load]:
        """Return a new load for each of these event types missing from a logged window of the feed, oldest first."""
        rows = audit.incomplete_windows(
            self.read().filter(col("feed") == feed), event_types
        ).collect()
        return [
            Load(event_type, DateWindow(start, end))
            for start, end, event_type in sorted(rows)
        ]

    def next_ready_window(self) -> DateWindow | None:
        """Return the oldest fully loaded window that has not been exported."""
        row = audit.ready_windows(self.read()).orderBy(*audit.WINDOW_KEY).first()
        return DateWindow(*row) if row else None

    def has_window(self, window: DateWindow) -> bool:
        """Return whether any load was logged with exactly these bounds."""
        return (
            not self.read()
            .filter(_composite_key_isin(audit.WINDOW_KEY, [(window.start, window.end)]))
            .isEmpty()
        )

    def start(self, loads: Sequence[Load]) -> list[Load]:
        """Claim loads for a new run and return them with their log ids. Raise if another job claimed one first."""
        owner, started = uuid4().hex, []

        def claim(log: DataFrame) -> DataFrame:
            last_id, conflict_count = log.agg(
                F.max("id"), count_if(self._taken(loads))
            ).first()
            if conflict_count:
                raise LoadBlocked(
                    "another job has started one of these loads in the meantime"
                )
            new_ids = count((last_id or 0) + 1)
            ids = (
                next(new_ids) if load.log_id is None else load.log_id for load in loads
            )
            started[:] = (
                replace(load, log_id=log_id, owner=owner)
                for load, log_id in zip(loads, ids)
            )
            new_rows = [
                self._row(load)
                for load, original in zip(started, loads)
                if original.log_id is None
            ]
            return self._with_progress(log, started).union(
                create_literal_df(log.sparkSession, new_rows, STORED_LOG_SCHEMA)
            )

        self._renewed[owner] = self.clock()
        self._rewrite(claim, owner)
        return started

    @contextmanager
    def kept_alive(self, loads: Sequence[Load]) -> Iterator[None]:
        """Send heartbeats for a run's unfinished loads while the block runs, so slow steps do not make them stale."""
        stop_event = Event()

        def send_heartbeats() -> None:
            while not stop_event.wait(
                self.stale_after.total_seconds() / _HEARTBEATS_PER_TIMEOUT
            ):
                try:
                    self.confirm(loads)
                except LoadOwnershipLostError:
                    return
                except Exception:
                    logger.exception("could not refresh the load log")

        heartbeat_thread = InheritableThread(send_heartbeats, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()

    def confirm(self, loads: Sequence[Load]) -> None:
        """Verify that the run still owns these loads, and renew its lease if a heartbeat is due."""
        owner, now = loads[0].owner, self.clock()
        if now - self._renewed[owner] < self.stale_after / _HEARTBEATS_PER_TIMEOUT:
            with self._writing:
                self._check_owner(self.table.read, loads)
            return
        is_running = (col("owner") == owner) & isnull("finished_at")
        self._rewrite(
            lambda log: log.withColumn(
                "modified_at", update_timestamp_if(is_running, "modified_at", now)
            ),
            owner,
            loads,
        )
        self._renewed[owner] = now

    def save(
        self, loads: Sequence[Load], finished: bool = False, error: str | None = None
    ) -> None:
        """Write the totals, last event times and checkpoints of one run's loads to their log rows."""
        if loads:
            self._rewrite(
                lambda log: self._with_progress(log, loads, finished, error),
                loads[0].owner,
                loads,
            )

    def finish(self, loads: Sequence[Load]) -> None:
        """Save loads and mark them finished."""
        self.save(loads, finished=True)

    def fail(self, loads: Sequence[Load], error: Exception) -> None:
        """Record an error on the loads, which prevents them from being restarted automatically."""
        self.save(loads, error=f"{type(error).__name__}: {error}")

    def advance_stream(
        self,
        event_types: Sequence[str],
        period: DateWindow,
        batch_id: int,
        batch_loads: Sequence[Load],
        open_from: date,
    ) -> None:
        """Merge single-day ``batch_loads`` into the log, and finalize one row per type and day before ``open_from``.

        Replaying the last applied micro-batch is a no-op. Finished rows are never modified, and days covered by another
        load of the same event type are not logged.
        """
        deltas = {(load.event_type, load.window): load for load in batch_loads}
        overlaps = (col("window_from") < period.end) & (col("window_to") > period.start)
        in_scope = (
            col("event_type").isin(*event_types)
            & overlaps
            & expr("is_topup IS NOT TRUE")
        )
        is_open = in_scope & col("owner").eqNullSafe(_STREAM) & isnull("finished_at")

        def apply_batch(log: DataFrame) -> DataFrame:
            # The log is written by a single task anyway, and reading it as one partition avoids a shuffle.
            log, observation = log.coalesce(1), Observation()
            metrics = F.max("id").alias("id"), F.max(
                when(in_scope, col("batch_id"))
            ).alias("batch_id")
            state = when(is_open, LoadState.RUNNING.value).otherwise(
                LoadState.COMPLETED.value
            )
            logged_loads = _collect_loads(
                log.observe(observation, *metrics).filter(in_scope), state
            )
            last_id = observation.get["id"]
            last_batch_id = observation.get["batch_id"]
            if last_batch_id is not None and batch_id < last_batch_id:
                raise LoadBlocked("these days were streamed from another checkpoint")
            if batch_id == last_batch_id:
                return log
            running = {
                (load.event_type, load.window): load
                for load, state in logged_loads
                if state is LoadState.RUNNING
            }
            covered = {
                (load.event_type, day)
                for load, _ in logged_loads
                for day in load.window.days()
            }
            new_ids, rows = count((last_id or 0) + 1), []
            for day, event_type in product(period.days(), event_types):
                key = event_type, DateWindow.of_day(day)
                if key in running or (
                    (event_type, day) not in covered
                    and (key in deltas or day < open_from)
                ):
                    load = running.get(key) or Load(*key, next(new_ids), owner=_STREAM)
                    if delta := deltas.get(key):
                        position = max(load.position or delta.position, delta.position)
                        load = replace(
                            load, total=load.total + delta.total, position=position
                        )
                    rows.append(
                        self._row(load, finished=day < open_from)
                        | {"batch_id": batch_id}
                    )
            updates = create_literal_df(log.sparkSession, rows, STORED_LOG_SCHEMA)
            return upsert(
                log,
                updates,
                ["id"],
                dict.fromkeys((*_PROGRESS_COLUMNS, "batch_id"), MergeRule.OVERWRITE),
            )

        self._rewrite(apply_batch)

    def stamp_export(self, window: DateWindow, phase: str) -> None:
        """Set the export ``"started"`` or ``"finished"`` timestamp to now on all rows of a window."""
        self._rewrite(
            lambda log: audit.mark_exported(log, [window], phase, self.clock())
        )

    def _loads(self) -> DataFrame:
        return self.table.read().filter("is_topup IS NOT TRUE")

    def _of_types(self, event_types: Sequence[str]) -> DataFrame:
        return self._loads().filter(col("event_type").isin(*event_types))

    def _state(self, requested_end: Column) -> Column:
        return audit.load_state(requested_end, self.clock(), self.stale_after)

    def _taken(self, loads: Sequence[Load]) -> Column:
        """Match conflicting log rows. A top-up may be rerun, but not while an overlapping load of its type is running."""
        state = self._state(col("window_to"))
        is_running = state == LoadState.RUNNING.value
        new_keys = [
            (load.feed, load.event_type, *astuple(load.window))
            for load in loads
            if load.log_id is None
        ]
        topup_overlap_sql = " OR ".join(
            f"event_type = '{load.event_type}' AND window_from < '{load.window.end}' "
            f"AND window_to > '{load.window.start}'"
            for load in loads
            if load.is_topup
        )
        if topup_overlap_sql:
            return is_running & expr(topup_overlap_sql)
        already_started = _composite_key_isin(
            ["feed", "event_type", *audit.WINDOW_KEY], new_keys
        ) & expr("is_topup IS NOT TRUE")
        matches_id = col("id").isin(
            [load.log_id for load in loads if load.log_id is not None]
        )
        return already_started | (
            matches_id & (is_running | (state == LoadState.COMPLETED.value))
        )

    def _row(
        self, load: Load, finished: bool = False, error: str | None = None
    ) -> dict:
        """Build a log row. An unfinished load always gets a position, so it can resume even after an immediate crash."""
        now = self.clock()
        return {
            "id": load.log_id,
            "feed": load.feed,
            "event_type": load.event_type,
            "window_from": load.window.start,
            "window_to": load.window.end,
            "last_event_at": (
                load.position if finished else load.position or load.window.start
            ),
            "total": load.total,
            "message": error,
            "started_at": now,
            "modified_at": now,
            "finished_at": now if finished else None,
            "owner": load.owner,
            "saves": list(map(asdict, load.saves)),
            "is_topup": load.is_topup,
        }

    def _with_progress(
        self,
        log: DataFrame,
        loads: Sequence[Load],
        finished: bool = False,
        error: str | None = None,
    ) -> DataFrame:
        rows_by_id = {load.log_id: self._row(load, finished, error) for load in loads}
        update = nested_literal(
            rows_by_id, f"map<string, {STORED_LOG_SCHEMA.simpleString()}>"
        )[col("id").cast("string")]
        columns = (
            (
                f"if(new IS NULL, {name}, new.{name}) AS {name}"
                if name in _PROGRESS_COLUMNS
                else name
            )
            for name in log.columns
        )
        return log.withColumn("new", update).selectExpr(*columns)

    def _check_owner(
        self, read_log: Callable[[], DataFrame], loads: Sequence[Load]
    ) -> None:
        """Raise if another run owns any of the loads. The log is read only if it changed since this run's last commit."""
        owner = loads[0].owner
        if self.table.version() != self._published.get(owner):
            matches_id = col("id").isin([load.log_id for load in loads])
            if (
                not read_log()
                .filter(matches_id & ~col("owner").eqNullSafe(owner))
                .isEmpty()
            ):
                raise LoadOwnershipLostError(
                    f"another run has taken over the load of {loads[0].window}"
                )

    def _rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        owner: str | None = None,
        owned_loads: Sequence[Load] = (),
    ) -> None:
        """Rewrite the log with ``transform``, retrying on write conflicts with jobs that process other windows."""

        def check_and_transform(log: DataFrame) -> DataFrame:
            if owned_loads:
                self._check_owner(lambda: log, owned_loads)
            return transform(log).coalesce(1)

        with self._writing:
            version = retry_on_conflict(lambda: self.table.rewrite(check_and_transform))
            if owner:
                self._published[owner] = version


def _composite_key_isin(columns: Sequence[str], values: Sequence[tuple]) -> Column:
    return concat_ws(" ", *columns).isin(
        [" ".join(map(str, parts)) for parts in values]
    )


def _collect_loads(log: DataFrame, state: Column) -> list[tuple[Load, LoadState]]:
    """Collect log rows as loads with their states, oldest first.

    Until a row has been fetched, the log stores the window start as a placeholder position, which is read as ``None``.
    """

    def to_utc(timestamp: datetime | None) -> datetime | None:
        return timestamp and timestamp.astimezone(UTC)

    def to_load(row: Row) -> Load:
        window = DateWindow(row.window_from, row.window_to or row.window_from)
        checkpoints = tuple(
            LoadCheckpoint(
                to_utc(checkpoint.loaded_from),
                checkpoint.loaded_to,
                checkpoint.total,
                to_utc(checkpoint.last_event_at),
                checkpoint.stored_rows,
            )
            for checkpoint in row.saves or ()
        )
        return Load(
            row.event_type,
            window,
            row.id,
            to_utc(row.position),
            row.total,
            checkpoints,
            row.owner,
        )

    position = expr(
        "if(total = 0 AND last_event_at = window_from, NULL, last_event_at)"
    )
    rows = log.withColumns({"state": state, "position": position}).collect()
    return [
        (to_load(row), LoadState(row.state))
        for row in sorted(rows, key=lambda row: row.id)
    ]
