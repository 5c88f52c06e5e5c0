"""Audit queries over the load log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from mailwake.operators import audit
from mailwake.operators.audit import LOAD_KEY, WINDOW_KEY
from mailwake.periods import DateWindow
from mailwake.plans.inquiries import run_report
from mailwake.queries import shared_sql as sql
from mailwake.queries.common import (
    HISTORY_WINDOW,
    NOW,
    create_scratch_warehouse,
    open_tables,
)

_GOVERNING_COLUMNS = (
    *LOAD_KEY,
    "id",
    "window_to",
    "finished_at",
    "message",
    "attempts",
)


def last_successful_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest exported, error-free load for each event type."""
    latest_loads = audit.last_successful_loads(open_tables(spark, folder).load_log)
    return latest_loads.select("event_type", "id", *WINDOW_KEY, "last_event_at")


LAST_SUCCESSFUL_LOADS_SQL = """
SELECT event_type, id, window_from, window_to, last_event_at
FROM load_log WHERE export_finished_at IS NOT NULL AND message IS NULL
QUALIFY row_number() OVER (PARTITION BY event_type ORDER BY window_to DESC NULLS LAST, id DESC) = 1
"""


def first_load_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first (authoritative) log row and the attempt count for each event type and window start."""
    return audit.first_load_attempts(open_tables(spark, folder).load_log).select(
        *_GOVERNING_COLUMNS
    )


FIRST_LOAD_PER_WINDOW_SQL = """
SELECT event_type, window_from, id, window_to, finished_at, message, count(*) OVER same AS attempts
FROM load_log WINDOW same AS (PARTITION BY event_type, window_from) QUALIFY id = min(id) OVER same
"""


def find_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first load attempt for each event type and window start date that has stored events."""
    tables = open_tables(spark, folder)
    load_keys = tables.activities.selectExpr(
        "activity_type AS event_type", "to_date(sent_at) AS window_from"
    )
    return audit.find_loads(tables.load_log, load_keys).select(*_GOVERNING_COLUMNS)


FIND_LOADS_SQL = f"""
SELECT * FROM ({FIRST_LOAD_PER_WINDOW_SQL})
SEMI JOIN activities ON activity_type = event_type AND sent_at::DATE = window_from
"""


def classify_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state of each logged load, with the resume position for stale loads that have one."""
    classified_loads = audit.classify_loads(open_tables(spark, folder).load_log, NOW)
    return classified_loads.select(
        "id", "event_type", *WINDOW_KEY, "load_state", "resume_from"
    )


CLASSIFY_LOADS_SQL = """
SELECT id, event_type, window_from, window_to,
       CASE WHEN window_to IS NULL OR window_to < wanted_end THEN 'range_conflict'
            WHEN message NOT IN ('', '0') THEN 'failed'
            WHEN finished_at IS NOT NULL THEN 'completed'
            WHEN coalesce(modified_at, started_at) >= '2024-03-04 00:00:00' THEN 'running'
            WHEN last_event_at IS NULL THEN 'stale_no_progress'
            WHEN last_event_at >= window_to THEN 'stale_complete'
            ELSE 'stale_resumable' END AS load_state,
       if(load_state = 'stale_resumable', last_event_at, NULL) AS resume_from
FROM (SELECT *, max(window_to) OVER (PARTITION BY event_type, window_from) AS wanted_end FROM load_log)
"""


def incomplete_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logged windows that are missing a load for an event type."""
    return audit.incomplete_windows(open_tables(spark, folder).load_log)


INCOMPLETE_WINDOWS_SQL = f"""
SELECT window_from, window_to, types.event_type AS missing_type
FROM load_log, {sql.LOADED_TYPES} WHERE window_to IS NOT NULL
EXCEPT
SELECT window_from, window_to, event_type FROM load_log
"""


def exportable_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queue of fully loaded windows that are pending export."""
    return audit.exportable_windows(open_tables(spark, folder).load_log)


EXPORTABLE_WINDOWS_SQL = f"""
SELECT window_from, window_to, row_number() OVER (ORDER BY window_from, window_to) AS queue_no
FROM load_log JOIN {sql.LOADED_TYPES} USING (event_type)
WHERE window_to IS NOT NULL AND finished_at IS NOT NULL AND message IS NULL AND export_started_at IS NULL
GROUP BY window_from, window_to HAVING count(DISTINCT event_type) = 6
"""


def interrupted_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return windows whose export started but never finished. These must be re-exported with explicit dates."""
    return audit.interrupted_exports(open_tables(spark, folder).load_log, NOW)


INTERRUPTED_EXPORTS_SQL = """
SELECT *
FROM (SELECT window_from, window_to, max(COLUMNS('export_.*')) FROM load_log WHERE window_to IS NOT NULL GROUP BY ALL)
WHERE export_started_at < '2024-03-04 00:00:00' AND (export_finished_at >= export_started_at) IS NOT TRUE
"""


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the high-water mark from which an incremental pull would resume for each provider event type."""
    return audit.high_water_marks(open_tables(spark, folder).load_log)


HIGH_WATER_MARKS_SQL = """
SELECT types.event_type, coalesce(last_event_at, TIMESTAMPTZ '2002-01-01 00:00:00+00') AS high_water_at, id AS log_id
FROM unnest(['send', 'open', 'view', 'click', 'conversion', 'unsubscribe', 'bounce', 'forwardtoafriend'])
     AS types(event_type)
LEFT JOIN load_log l ON l.event_type = types.event_type AND last_event_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY types.event_type ORDER BY id DESC) = 1
"""


def mark_windows_exported(spark: SparkSession, folder: str) -> DataFrame:
    """Mark three exports as started and two of them as finished, and return the updated log."""
    log = create_scratch_warehouse(
        spark, load_log=open_tables(spark, folder).load_log
    ).load_log
    bounds = [
        ("2023-11-27", "2023-12-04"),
        ("2024-01-09", "2024-01-10"),
        ("2024-01-16", "2024-01-17"),
    ]
    windows = [DateWindow.of(start, end) for start, end in bounds]
    log.table.rewrite(
        lambda log_df: audit.mark_exported(log_df, windows, "started", NOW)
    )
    log.table.rewrite(
        lambda log_df: audit.mark_exported(
            log_df, windows[:2], "finished", NOW + timedelta(minutes=10)
        )
    )
    return log.read().select(
        "id", "event_type", *WINDOW_KEY, "export_started_at", "export_finished_at"
    )


MARK_WINDOWS_EXPORTED_SQL = """
SELECT id, event_type, window_from, window_to,
       if(bounds IN ('2023-11-27 2023-12-04', '2024-01-09 2024-01-10', '2024-01-16 2024-01-17'),
          TIMESTAMPTZ '2024-03-04 02:00:00+00', export_started_at) AS export_started_at,
       if(bounds IN ('2023-11-27 2023-12-04', '2024-01-09 2024-01-10'),
          TIMESTAMPTZ '2024-03-04 02:10:00+00', export_finished_at) AS export_finished_at
FROM (SELECT *, window_from || ' ' || window_to AS bounds FROM load_log)
"""


def load_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges with no successful load for each event type, since loading began."""
    return audit.coverage_gaps(
        open_tables(spark, folder).load_log, DateWindow.of("2021-01-04", NOW.date())
    )


LOAD_COVERAGE_GAPS_SQL = f"""
WITH days AS (SELECT DATE '2021-01-04' + n::INTEGER AS day FROM range(DATE '2024-03-04' - DATE '2021-01-04') AS r(n)),
uncovered AS (
    SELECT event_type, day, day - row_number() OVER (PARTITION BY event_type ORDER BY day)::INTEGER AS stretch
    FROM days, {sql.LOADED_TYPES}
    WHERE NOT EXISTS (
        FROM load_log l
        WHERE l.event_type = types.event_type AND finished_at IS NOT NULL AND coalesce(message, '') IN ('', '0')
          AND window_from <= day AND day < window_to))
SELECT event_type, min(day) AS gap_from, max(day) + 1 AS gap_to, count(*)::INTEGER AS gap_days
FROM uncovered GROUP BY event_type, stretch
"""


def audit_event_days(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the logged load state with the stored and missing event counts for each day and event type."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(
        spark, activities=tables.activities, load_log=tables.load_log
    )
    return run_report(
        warehouse, "audit_event_days", NOW, HISTORY_WINDOW.start, NOW.date(), tables
    )


AUDIT_EVENT_DAYS_SQL = f"""
WITH {sql.ACCEPTED_CTE},
days AS (
    SELECT DATE '2023-10-01' + n::INTEGER AS event_date, event_type
    FROM range(DATE '2024-03-04' - DATE '2023-10-01') AS r(n), {sql.LOADED_TYPES}
    WHERE event_type <> 'forwardtoafriend'),
claims AS (
    SELECT event_date, d.event_type,
           CASE WHEN bool_or(sound AND finished_at IS NOT NULL) THEN 'loaded'
                WHEN bool_or(sound AND coalesce(modified_at, started_at) >= '2024-03-04 00:00:00') THEN 'running'
                WHEN count(id) > 0 THEN 'broken' ELSE 'unlogged' END AS load_state,
           count(export_finished_at) > 0 AS exported
    FROM days d LEFT JOIN (SELECT *, coalesce(message, '') IN ('', '0') AS sound FROM load_log) l
      ON l.event_type = d.event_type AND window_from <= event_date AND event_date < window_to
    GROUP BY 1, 2),
stored AS (SELECT sent_at::DATE AS event_date, activity_type AS event_type, count(*) AS n FROM activities GROUP BY ALL),
missing AS (
    SELECT sent_at::DATE AS event_date, activity_type AS event_type, count(*) AS n
    FROM accepted WHERE seq NOT IN (SELECT id FROM activities) GROUP BY ALL)
SELECT claims.*, coalesce(stored.n, 0) AS stored_rows, coalesce(missing.n, 0) AS missing_rows
FROM claims LEFT JOIN stored USING (event_date, event_type) LEFT JOIN missing USING (event_date, event_type)
"""
