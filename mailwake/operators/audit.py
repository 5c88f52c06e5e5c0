"""Audit queries on the load log: load status, stale loads, coverage gaps and export readiness."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from mailwake import schemas
from mailwake.functions.text import has_value
from mailwake.operators.joins import lookup
from mailwake.operators.ordering import with_global_row_number
from mailwake.operators.upsert import update_timestamp_if
from mailwake.periods import DateWindow
from mailwake.session import create_literal_df
from mailwake.vocabulary import LOADED_TYPES, PROVIDER_TYPES

LOAD_KEY = ("event_type", "window_from")
WINDOW_KEY = ("window_from", "window_to")

# Heartbeat timeout: an unfinished load whose log row has not been updated for longer than this is stale.
STALE_AFTER = timedelta(seconds=7200)

# Starting point of an incremental load for an event type with no saved watermark.
INITIAL_WATERMARK = "2002-01-01 00:00:00"


class LoadState(StrEnum):
    """Status of a load, derived from its log row. States are checked in this order and the first match applies."""

    RANGE_CONFLICT = "range_conflict"
    FAILED = "failed"
    COMPLETED = "completed"
    RUNNING = "running"
    STALE_NO_PROGRESS = "stale_no_progress"
    STALE_COMPLETE = "stale_complete"
    STALE_RESUMABLE = "stale_resumable"


def load_state(
    wanted_end: Column, as_of: datetime, stale_after: timedelta = STALE_AFTER
) -> Column:
    """Return the :class:`LoadState` of a log row whose window is required to extend to ``wanted_end``."""
    window_end = col("window_to")
    conditions = {
        LoadState.RANGE_CONFLICT: window_end.isNull() | (window_end < wanted_end),
        LoadState.FAILED: has_value("message"),
        LoadState.COMPLETED: isnotnull("finished_at"),
        LoadState.RUNNING: coalesce("modified_at", "started_at")
        >= lit(as_of - stale_after),
        LoadState.STALE_NO_PROGRESS: isnull("last_event_at"),
        LoadState.STALE_COMPLETE: col("last_event_at") >= window_end,
    }
    states = (when(condition, state.value) for state, condition in conditions.items())
    return coalesce(*states, lit(LoadState.STALE_RESUMABLE.value))


def classify_loads(
    load_log: DataFrame,
    as_of: datetime,
    stale_after: timedelta = STALE_AFTER,
    wanted_end: date | None = None,
) -> DataFrame:
    """Add ``load_state`` and, for resumable loads, ``resume_from``.

    ``wanted_end`` defaults to the latest ``window_to`` logged for the same event type and window start.
    """
    if wanted_end is None:
        loads = lookup(
            load_log,
            load_log.groupBy(*LOAD_KEY).agg(F.max("window_to").alias("_wanted_end")),
            LOAD_KEY,
        )
    else:
        loads = load_log.withColumn("_wanted_end", lit(wanted_end))
    is_resumable = col("load_state") == LoadState.STALE_RESUMABLE.value
    return (
        loads.withColumn(
            "load_state", load_state(col("_wanted_end"), as_of, stale_after)
        )
        .withColumn("resume_from", when(is_resumable, col("last_event_at")))
        .drop("_wanted_end")
    )


def first_load_attempts(load_log: DataFrame) -> DataFrame:
    """Return the first (authoritative) log row per event type and window start, with the number of ``attempts``."""
    first_attempt = min_by(struct(*load_log.columns), "id").alias("_first")
    return (
        load_log.groupBy(*LOAD_KEY)
        .agg(first_attempt, count("*").alias("attempts"))
        .select("_first.*", "attempts")
    )


def find_loads(load_log: DataFrame, load_keys: DataFrame) -> DataFrame:
    """Return the first logged attempt, if any, for each ``event_type`` and ``window_from`` in ``load_keys``."""
    return first_load_attempts(load_log).join(
        load_keys.select(*LOAD_KEY).distinct(), list(LOAD_KEY), "left_semi"
    )


def last_successful_loads(load_log: DataFrame) -> DataFrame:
    """Return the exported, error-free load with the latest window end per event type. The next load starts there."""
    exported = load_log.filter(isnotnull("export_finished_at") & isnull("message"))
    latest_load = max_by(struct(*load_log.columns), struct("window_to", "id")).alias(
        "_last"
    )
    return exported.groupBy("event_type").agg(latest_load).select("_last.*")


def high_water_marks(
    load_log: DataFrame, types: Sequence[str] = PROVIDER_TYPES
) -> DataFrame:
    """Return the most recently saved watermark per event type, with the id of its log row."""
    checkpoints_by_type = load_log.filter(isnotnull("last_event_at")).groupBy(
        "event_type"
    )
    watermarks = checkpoints_by_type.agg(
        max_by("last_event_at", "id").alias("high_water_at"),
        F.max("id").alias("log_id"),
    )
    return (
        _event_types_df(load_log, types)
        .join(watermarks, "event_type", "left")
        .withColumn(
            "high_water_at",
            coalesce("high_water_at", lit(INITIAL_WATERMARK).cast("timestamp")),
        )
    )


def incomplete_windows(
    load_log: DataFrame, expected_types: Sequence[str] = LOADED_TYPES
) -> DataFrame:
    """Return one row per logged window and ``missing_type``, an expected type with no load attempt in that window."""
    windows = _windows_with_missing_types(load_log, expected_types)
    return windows.select(*WINDOW_KEY, explode("_missing").alias("missing_type"))


def ready_windows(
    load_log: DataFrame, expected_types: Sequence[str] = LOADED_TYPES
) -> DataFrame:
    """Return the windows where every expected type has a finished, error-free load whose export has not started."""
    pending_export = load_log.filter(
        isnotnull("finished_at") & isnull("message") & isnull("export_started_at")
    )
    return (
        _windows_with_missing_types(pending_export, expected_types)
        .filter(size("_missing") == 0)
        .select(*WINDOW_KEY)
    )


def exportable_windows(
    load_log: DataFrame, expected_types: Sequence[str] = LOADED_TYPES
) -> DataFrame:
    """Return the ready windows with a 1-based ``queue_no``, numbered oldest first."""
    queue = with_global_row_number(
        ready_windows(load_log, expected_types), WINDOW_KEY, "queue_no"
    )
    return queue.withColumn("queue_no", col("queue_no") + 1)


def interrupted_exports(
    load_log: DataFrame, as_of: datetime, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return the windows whose latest export is unfinished and older than ``stale_after``. They are not requeued."""
    timestamp_columns = ("export_started_at", "export_finished_at")
    latest_timestamps = (F.max(name).alias(name) for name in timestamp_columns)
    exports = (
        load_log.filter(isnotnull("window_to"))
        .groupBy(*WINDOW_KEY)
        .agg(*latest_timestamps)
    )
    started_at, finished_at = map(col, timestamp_columns)
    return exports.filter(
        (started_at < lit(as_of - stale_after))
        & (finished_at.isNull() | (finished_at < started_at))
    )


def mark_exported(
    load_log: DataFrame, windows: Sequence[DateWindow], phase: str, as_of: datetime
) -> DataFrame:
    """Set the export ``"started"`` or ``"finished"`` timestamp to ``as_of`` on every log row of ``windows``."""
    if phase not in ("started", "finished"):
        raise ValueError(f"an export has 'started' or 'finished', not {phase!r}")
    column = f"export_{phase}_at"
    in_windows = array(*WINDOW_KEY).isin(
        [lit([window.start, window.end]) for window in windows]
    )
    return load_log.withColumn(column, update_timestamp_if(in_windows, column, as_of))


def coverage_gaps(
    load_log: DataFrame, period: DateWindow, types: Sequence[str] = LOADED_TYPES
) -> DataFrame:
    """Return the maximal date ranges in ``period`` that no successful load covers, per event type.

    Loads are ordered by window start, and a gap is found wherever one starts after the running maximum of earlier
    window ends. A sentinel row at the end of the period captures the trailing gap.
    """
    successful_loads = load_log.filter(
        col("event_type").isin(*types)
        & isnotnull("finished_at")
        & ~has_value("message")
    )
    start = col("window_from")
    end = col("window_to")
    loads_by_key = successful_loads.filter(
        (start < end) & (start < lit(period.end))
    ).groupBy(*LOAD_KEY)
    sentinels = _event_types_df(load_log, types).withColumns(
        dict.fromkeys(WINDOW_KEY, lit(period.end))
    )
    preceding_window = (
        Window.partitionBy("event_type")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    covered_until = greatest(F.max(end).over(preceding_window), lit(period.start))
    return (
        loads_by_key.agg(F.max(end).alias("window_to"))
        .unionByName(sentinels)
        .select("event_type", covered_until.alias("gap_from"), start.alias("gap_to"))
        .withColumn("gap_days", datediff("gap_to", "gap_from"))
        .filter(col("gap_days") > 0)
    )


def _windows_with_missing_types(
    load_log: DataFrame, expected_types: Sequence[str]
) -> DataFrame:
    event_type = col("event_type")
    logged_types = collect_set(when(event_type.isin(*expected_types), event_type))
    missing_types = array_except(lit(list(expected_types)), logged_types).alias(
        "_missing"
    )
    return (
        load_log.filter(isnotnull("window_to")).groupBy(*WINDOW_KEY).agg(missing_types)
    )


def _event_types_df(load_log: DataFrame, types: Sequence[str]) -> DataFrame:
    rows = ({"event_type": name} for name in types)
    return create_literal_df(
        load_log.sparkSession, rows, schemas.build_string_schema(["event_type"])
    )
