"""Queries that load events and forwards into a warehouse, and resume or backfill incomplete loads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, lit

from mailwake import schemas
from mailwake.operators.forwards import FORWARD_KEY, explode_recipients, filter_forwards
from mailwake.operators.joins import lookup
from mailwake.periods import DateWindow
from mailwake.plans import loads
from mailwake.plans.adoption import import_history
from mailwake.plans.fetching import filter_pending_rows
from mailwake.plans.stepping import Pace
from mailwake.plans.warehouse import Warehouse
from mailwake.queries import shared_sql as sql
from mailwake.queries.common import (
    BACKLOG_WINDOW,
    HISTORY_WINDOW,
    NOW,
    create_scratch_warehouse,
    open_tables,
)
from mailwake.session import create_literal_df
from mailwake.sources.partitioned import PARTITION_COLUMNS
from mailwake.vocabulary import EVENT_TYPES, FORWARD, MAIL_KEY

_ADDED_COLUMNS = ("id", *MAIL_KEY, "activity_type", "sent_at")

_RESUMABLE = """resumable AS (
    SELECT * FROM (FROM load_log QUALIFY row_number() OVER (PARTITION BY event_type, window_from ORDER BY id) = 1)
    WHERE coalesce(message, '') IN ('', '0') AND finished_at IS NULL AND last_event_at < window_to
      AND coalesce(coalesce(modified_at, started_at) < '2024-03-04 00:00:00', true))"""


def load_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Load five weeks of raw events into an empty warehouse and return the event table."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    loads.load_activities(warehouse, tables, "2024-01-27", "2024-03-04")
    return warehouse.activities.read()


LOAD_ACTIVITIES_SQL = f"""
WITH {sql.ACCEPTED_CTE}
SELECT id, contact_id, message_id, message_name, delivery_id, sent_at, {sql.COUNTER_COLUMNS}, activity_type
FROM accepted LEFT JOIN messages USING (message_id)
WHERE {sql.in_window("activity_ts", "2024-01-27", "2024-03-04")}
"""


def load_forwards(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert five weeks of forwards into the deliveries table and return the full table."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(spark, deliveries=tables.deliveries)
    loads.load_forwards(warehouse, tables, "2024-01-27", "2024-03-04")
    return warehouse.deliveries.read()


LOAD_FORWARDS_SQL = f"""
WITH {sql.upserted_forwards_cte(sql.in_window("exact_start", "2024-01-27", "2024-03-04"))}
SELECT * FROM upserted
"""


def load_with_saved_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Load half of the backlog, resume and finish it in a later run, and return the checkpoints of both runs."""
    tables = open_tables(spark, folder)
    first_run = create_scratch_warehouse(spark, contacts=tables.contacts)
    loads.load_backlog(
        first_run,
        tables,
        BACKLOG_WINDOW.start,
        BACKLOG_WINDOW.end,
        Pace.every(7, stop_after=3),
    )
    second_run = Warehouse(
        spark,
        first_run.root,
        contacts=tables.contacts,
        clock=lambda: NOW + timedelta(seconds=7201),
    )
    loads.load_backlog(
        second_run, tables, BACKLOG_WINDOW.start, BACKLOG_WINDOW.end, Pace.every(7)
    )
    return second_run.load_log.read_saves().select(
        "event_type", "loaded_to", "total", "last_event_at", "stored_rows"
    )


LOAD_WITH_SAVED_PROGRESS_SQL = f"""
WITH {sql.ACCEPTED_CTE},
saves AS (
    SELECT event_type, DATE '2024-01-22' + 7 * week::INTEGER AS loaded_to FROM {sql.LOADED_TYPES}, range(1, 7) r(week)),
fetched AS (
    SELECT activity_type AS event_type, activity_ts AS moment FROM activity_feed
    UNION ALL SELECT delivery_type, start_ts FROM delivery_feed),
stored AS (
    SELECT activity_type AS event_type, activity_ts AS moment, [seq::VARCHAR] AS id FROM accepted
    UNION ALL SELECT delivery_type, start_ts, [delivery_id, entry.recipient_id]
    FROM (SELECT *, unnest(recipients) AS entry FROM delivery_feed WHERE delivery_type = 'forwardtoafriend')
    WHERE delivery_id NOT IN ('', '0') AND entry.recipient_type = 'subscriber' AND entry.recipient_id NOT IN ('', '0')),
both_kinds AS (FROM fetched UNION ALL BY NAME FROM stored)
SELECT s.event_type, loaded_to, count(moment) FILTER (id IS NULL) AS total,
       date_trunc('second', max(moment)) AS last_event_at, count(DISTINCT id) AS stored_rows
FROM saves s LEFT JOIN both_kinds b ON b.event_type = s.event_type AND moment >= '2024-01-22' AND moment < loaded_to
GROUP BY ALL
"""


def catch_up_activity_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each event type's next week based on the load log, and return the new events with their load window."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(spark, load_log=tables.load_log)
    finished = loads.load_activities(warehouse, tables).finished
    windows = create_literal_df(
        spark,
        (
            {
                "activity_type": x.event_type,
                "window_from": x.window.start,
                "window_to": x.window.end,
            }
            for x in finished
        ),
        schemas.build_schema(
            activity_type=schemas.STRING,
            window_from=schemas.DATE,
            window_to=schemas.DATE,
        ),
    )
    new_events = lookup(warehouse.activities.read(), windows, "activity_type")
    return new_events.select(*_ADDED_COLUMNS, "window_from", "window_to")


CATCH_UP_ACTIVITY_LOAD_SQL = f"""
WITH {sql.ACCEPTED_CTE},
weeks AS (
    SELECT types.event_type, coalesce(max(l.window_to), DATE '2024-03-01') AS window_from
    FROM {sql.LOADED_TYPES}
    LEFT JOIN load_log l ON l.event_type = types.event_type AND export_finished_at IS NOT NULL AND message IS NULL
    GROUP BY 1),
due AS (SELECT *, window_from + 7 AS window_to FROM weeks ANTI JOIN load_log USING (event_type, window_from))
SELECT id, contact_id, message_id, delivery_id, activity_type, sent_at, window_from, window_to
FROM accepted JOIN due ON activity_type = event_type
WHERE window_to <= '2024-03-04' AND activity_ts >= window_from AND activity_ts < window_to
"""


def resume_activity_load(spark: SparkSession, folder: str) -> DataFrame:
    """Resume interrupted event loads and return the newly inserted events."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(
        spark, activities=tables.activities, load_log=tables.load_log
    )
    loads.resume(warehouse, tables, EVENT_TYPES)
    return warehouse.activities.read_own().select(*_ADDED_COLUMNS)


RESUME_ACTIVITY_LOAD_SQL = f"""
WITH {sql.ACCEPTED_CTE}, {_RESUMABLE}
SELECT id, contact_id, message_id, delivery_id, activity_type, sent_at
FROM accepted
WHERE seq NOT IN (SELECT id FROM activities)
  AND EXISTS (
    FROM resumable WHERE event_type = activity_type AND activity_ts >= last_event_at AND activity_ts < window_to)
"""


def resume_forward_load(spark: SparkSession, folder: str) -> DataFrame:
    """Resume interrupted forward loads and return the upserted rows, flagging those that already existed."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(
        spark, deliveries=tables.deliveries, load_log=tables.load_log
    )
    resumed_loads = loads.resume(warehouse, tables, [FORWARD]).chosen
    recipients = explode_recipients(
        filter_forwards(filter_pending_rows(tables.delivery_feed, resumed_loads))
    )
    return (
        warehouse.deliveries.read()
        .join(
            recipients.select(*FORWARD_KEY).distinct(), list(FORWARD_KEY), "left_semi"
        )
        .join(
            tables.deliveries.select(*FORWARD_KEY, lit(True).alias("was_stored")),
            list(FORWARD_KEY),
            "left",
        )
        .select(*schemas.DELIVERIES.names, isnotnull("was_stored").alias("was_stored"))
    )


_IN_RESUMED_LOAD = """EXISTS (
    FROM resumable
    WHERE event_type = 'forwardtoafriend' AND exact_start >= last_event_at AND exact_start < window_to)"""

RESUME_FORWARD_LOAD_SQL = f"""
WITH {_RESUMABLE}, {sql.upserted_forwards_cte(_IN_RESUMED_LOAD)}
SELECT u.*, EXISTS (FROM deliveries d WHERE d.delivery_id = u.delivery_id AND d.contact_id = u.contact_id) AS was_stored
FROM upserted u SEMI JOIN pairs USING (delivery_id, contact_id)
"""


def load_missing_types(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the event types missing from logged load windows and return the newly inserted events."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(
        spark, activities=tables.activities, load_log=tables.load_log
    )
    loads.load_missing_types(warehouse, tables)
    return warehouse.activities.read_own().select(*_ADDED_COLUMNS)


LOAD_MISSING_TYPES_SQL = f"""
WITH {sql.ACCEPTED_CTE},
windows AS (
    SELECT window_from, window_to, list(event_type) AS logged FROM load_log WHERE feed = 'activity' GROUP BY ALL)
SELECT DISTINCT id, contact_id, message_id, delivery_id, activity_type, sent_at
FROM accepted JOIN windows ON activity_ts >= window_from AND activity_ts < window_to
WHERE NOT list_contains(logged, activity_type) AND seq NOT IN (SELECT id FROM activities)
"""


def load_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the stored history with events that arrived after their day was loaded, and return those events."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(
        spark, activities=tables.activities, contacts=tables.contacts
    )
    loads.load_late_arrivals(
        warehouse, tables, HISTORY_WINDOW.start, HISTORY_WINDOW.end, Pace.every(28)
    )
    return warehouse.activities.read_own().select(*_ADDED_COLUMNS)


LOAD_LATE_ARRIVALS_SQL = f"""
WITH {sql.ACCEPTED_CTE}
SELECT id, contact_id, message_id, delivery_id, activity_type, sent_at
FROM accepted
WHERE {sql.in_window("activity_ts", "2023-10-01", "2024-01-22")} AND seq NOT IN (SELECT id FROM activities)
"""


def partition_activity_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write all stored events partitioned by month and day, then read eight weeks back using partition pruning."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    import_history(warehouse, tables.activities)
    events = warehouse.activities.read_own(DateWindow.of("2023-11-15", "2024-01-10"))
    return events.select(
        "id", *PARTITION_COLUMNS, "sent_at", "activity_type", *MAIL_KEY
    )


PARTITION_ACTIVITY_HISTORY_SQL = f"""
SELECT id, date_trunc('month', sent_at)::DATE AS event_month, sent_at::DATE AS event_date, sent_at, activity_type,
       contact_id, message_id, delivery_id
FROM activities WHERE {sql.in_window("sent_at", "2023-11-15", "2024-01-10")}
"""


def reload_activity_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite four partially loaded daily partitions with a fresh load, then summarize all events by day and type."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    warehouse.activities.put_days(tables.activities)
    loads.reload_days(warehouse, tables, "2024-01-23", "2024-01-27")
    return (
        warehouse.activities.read_own()
        .filter(isnotnull("event_date"))
        .groupBy("event_date", "activity_type")
        .agg(
            count("*").alias("row_count"),
            count_distinct("contact_id").alias("contact_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


RELOAD_ACTIVITY_DAYS_SQL = f"""
WITH {sql.ACCEPTED_CTE},
afterwards AS (
    SELECT id, contact_id, activity_type, sent_at FROM activities
    WHERE NOT ({sql.in_window("sent_at", "2024-01-23", "2024-01-27")})
    UNION ALL
    SELECT id, contact_id, activity_type, sent_at FROM accepted
    WHERE {sql.in_window("activity_ts", "2024-01-23", "2024-01-27")})
SELECT sent_at::DATE AS event_date, activity_type, count(*) AS row_count, count(DISTINCT contact_id) AS contact_count,
       min(id) AS min_id, max(id) AS max_id
FROM afterwards GROUP BY ALL
"""
