"""Queries for the response feed's export jobs and the transformations that build its rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailwake import schemas
from mailwake.operators import columns, responses
from mailwake.periods import DateWindow
from mailwake.plans import exports
from mailwake.plans.daily import run_daily
from mailwake.plans.warehouse import Warehouse
from mailwake.queries import shared_sql as sql
from mailwake.queries.common import (
    BACKLOG_WINDOW,
    HISTORY_WINDOW,
    NOW,
    create_scratch_warehouse,
    open_tables,
)
from mailwake.scratch import new_scratch_path
from mailwake.session import create_empty_df
from mailwake.sources import delimited

_STORED = f"""{sql.FACTS_CTE}, {sql.ACTIONS_CTE},
stored AS (SELECT * FROM facts JOIN contacts USING (contact_id) LEFT JOIN actions USING (event_type))"""

_MONTH_SLICES = """
    greatest(date_trunc('month', event_time)::DATE, DATE '2023-10-10') AS slice_from,
    last_day(event_time::DATE) + 1 AS slice_to, (slice_to - slice_from)::INTEGER AS slice_days,
    'daily_response_file_' || strftime(slice_from, '%Y_%m_%d') AS slice_name"""


def _stored_feed_sql(start: object, end: object) -> str:
    return f"WITH {_STORED} SELECT {sql.feed_columns()} FROM stored WHERE {sql.in_window('event_time', start, end)}"


def _raw_feed_sql(start: object, end: object) -> str:
    return f"""
WITH {sql.ACCEPTED_CTE}, {sql.upserted_forwards_cte(sql.in_window("exact_start", start, end))}, {sql.CONTACT_LOOKUP_CTE}, {sql.ACTIONS_CTE},
responses(contact_id, event_type, event_time) AS (
    SELECT contact_id, activity_type, sent_at FROM accepted WHERE {sql.in_window("activity_ts", start, end)}
    UNION ALL
    SELECT contact_id, delivery_type, start_ts FROM pairs)
SELECT {sql.feed_columns()}
FROM responses LEFT JOIN directory USING (contact_id) JOIN actions USING (event_type)
"""


def _create_seeded_warehouse(
    spark: SparkSession, folder: str, with_log: bool = False
) -> Warehouse:
    tables = open_tables(spark, folder)
    log_kwargs = {"load_log": tables.load_log} if with_log else {}
    return create_scratch_warehouse(
        spark,
        activities=tables.activities,
        deliveries=tables.deliveries,
        contacts=tables.contacts,
        **log_kwargs,
    )


def response_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the backlog's response feed from raw events, forwards and profiles as a single lazy plan."""
    tables = open_tables(spark, folder)
    return responses.response_feed(
        tables.activity_feed,
        tables.delivery_feed,
        tables.contact_profiles,
        tables.contacts,
        BACKLOG_WINDOW,
    )


RESPONSE_FEED_SQL = _raw_feed_sql("2024-01-22", "2024-03-04")


def daily_response_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job on a warehouse seeded only with contacts, and read the previous day's response file back."""
    tables = open_tables(spark, folder)
    run = run_daily(
        create_scratch_warehouse(spark, contacts=tables.contacts), tables, NOW.date()
    )
    return delimited.read_delimited(spark, run.output.path, schemas.RESPONSE_FEED)


DAILY_RESPONSE_RUN_SQL = _raw_feed_sql("2024-03-03", "2024-03-04")


def backfill_response_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the backlog's feed month by month directly from the raw data, and read it back."""
    tables = open_tables(spark, folder)
    outputs = exports.backfill(
        create_scratch_warehouse(spark, contacts=tables.contacts),
        tables,
        BACKLOG_WINDOW.start,
        BACKLOG_WINDOW.end,
    )
    return delimited.read_delimited(
        spark, [output.path for output in outputs], schemas.RESPONSE_FEED
    )


BACKFILL_RESPONSE_FEED_SQL = RESPONSE_FEED_SQL


def export_response_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Export December's stored events and forwards, and read the file back."""
    (output,) = exports.export(
        _create_seeded_warehouse(spark, folder, with_log=True), "2023-12"
    )
    return delimited.read_delimited(spark, output.path, schemas.RESPONSE_FEED)


EXPORT_RESPONSE_FEED_SQL = _stored_feed_sql("2023-12-01", "2024-01-01")


def export_month_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Export a five-month window that crosses a year boundary, and read each month's output back."""
    return exports.read_outputs(
        spark,
        exports.export(
            _create_seeded_warehouse(spark, folder), "2023-10-10", "2024-03"
        ),
    )


EXPORT_MONTH_SLICES_SQL = f"""
WITH {_STORED}
SELECT slice_name, slice_days, {sql.feed_columns()}
FROM (SELECT *, {_MONTH_SLICES} FROM stored) WHERE {sql.in_window("event_time", "2023-10-10", "2024-03-01")}
"""


def export_next_ready_window(spark: SparkSession, folder: str) -> DataFrame:
    """Export the oldest loaded window that was never exported, and read its rows back with the window's bounds."""
    outputs = exports.export_next_ready(
        _create_seeded_warehouse(spark, folder, with_log=True)
    )
    if outputs:
        feed_df = exports.read_outputs(spark, outputs)
        start = outputs[0].window.start
        end = outputs[-1].window.end
    else:
        feed_df = create_empty_df(spark, schemas.RESPONSE_FEED)
        start = None
        end = None
    bounds = lit(start).cast("date").alias("window_from"), lit(end).cast("date").alias(
        "window_to"
    )
    return feed_df.select(*bounds, *schemas.RESPONSE_FEED.names)


EXPORT_NEXT_READY_WINDOW_SQL = f"""
WITH {_STORED},
chosen AS (
    SELECT window_from, window_to FROM load_log JOIN {sql.LOADED_TYPES} USING (event_type)
    WHERE window_to IS NOT NULL AND finished_at IS NOT NULL AND message IS NULL AND export_started_at IS NULL
    GROUP BY ALL HAVING count(DISTINCT event_type) = 6 ORDER BY ALL LIMIT 1)
SELECT window_from, window_to, {sql.feed_columns()}
FROM stored JOIN chosen ON event_time >= window_from AND event_time < window_to
"""


def legacy_format_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write January's feed as a single unescaped file with 12-hour timestamps, and return its lines.

    The lines are rebuilt rather than read back, because embedded newlines are indistinguishable from row delimiters.
    """
    warehouse = _create_seeded_warehouse(spark, folder)
    (output,) = exports.export(warehouse, "2024-01", style=exports.LEGACY)
    feed_df = responses.project_response_rows(
        exports.stored_responses(warehouse, output.window), clock="12h"
    )
    return columns.to_delimited_lines(feed_df)


LEGACY_FORMAT_FEED_SQL = f"""
WITH {_STORED}
SELECT concat_ws('|', *COLUMNS(*)) AS line
FROM (SELECT {sql.feed_columns("%I")} FROM stored WHERE {sql.in_window("event_time", "2024-01-01", "2024-02-01")})
"""


def compressed_response_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write a compressed feed for the full history window, and read it back."""
    path = new_scratch_path(spark, "compressed-feed")
    delimited.write_compressed_feed(project_response_rows(spark, folder), path)
    return delimited.read_delimited(spark, path, schemas.RESPONSE_FEED)


COMPRESSED_RESPONSE_FEED_SQL = _stored_feed_sql("2023-10-01", "2024-01-22")


def hard_bounce_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return a Hard Bounce feed row for each contact with a positive hard bounce count."""
    return responses.hard_bounced_contacts(open_tables(spark, folder).contacts)


HARD_BOUNCE_FEED_SQL = f"""
SELECT {sql.feed_columns()}
FROM (SELECT *, 'Hard Bounce' AS description, 'HB' AS code, hard_bounce_last_date AS event_time FROM contacts)
WHERE hard_bounce_count > 0
"""


def union_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Union all stored events and forwards into one table of contact ID, event type and event time."""
    tables = open_tables(spark, folder)
    return responses.union_responses(tables.activities, tables.deliveries)


UNION_RESPONSES_SQL = f"WITH {sql.FACTS_CTE} SELECT * FROM facts"


def filter_export_window(spark: SparkSession, folder: str) -> DataFrame:
    """Filter stored events to the history window, the period covered by the daily loads."""
    return responses.filter_export_window(
        open_tables(spark, folder).activities, "sent_at", HISTORY_WINDOW
    )


FILTER_EXPORT_WINDOW_SQL = f"SELECT * FROM activities WHERE {sql.in_window('sent_at', '2023-10-01', '2024-01-22')}"

_RESPONSES_OF_CONTACTS = f"""
WITH {sql.FACTS_CTE}
SELECT facts.*, contact_email, campaign_cd, cell_cd, rundate FROM facts JOIN contacts USING (contact_id)
WHERE {sql.in_window("event_time", "2023-10-01", "2024-01-22")}"""


def activity_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join the events in the history window to their contacts."""
    tables = open_tables(spark, folder)
    return responses.join_responses_to_contacts(
        responses.event_responses(tables.activities), tables.contacts, HISTORY_WINDOW
    )


ACTIVITY_RESPONSES_SQL = f"{_RESPONSES_OF_CONTACTS} AND fact_table = 'activities'"


def forward_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join the forwards in the history window to their recipients' contact rows."""
    tables = open_tables(spark, folder)
    return responses.join_responses_to_contacts(
        responses.forward_responses(tables.deliveries), tables.contacts, HISTORY_WINDOW
    )


FORWARD_RESPONSES_SQL = f"{_RESPONSES_OF_CONTACTS} AND fact_table = 'deliveries'"


def project_response_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feed rows for the full history window without writing a file."""
    contacts_df = open_tables(spark, folder).contacts
    joined_df = responses.join_responses_to_contacts(
        union_responses(spark, folder), contacts_df, HISTORY_WINDOW
    )
    return responses.project_response_rows(joined_df)


PROJECT_RESPONSE_ROWS_SQL = COMPRESSED_RESPONSE_FEED_SQL


def with_action_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Add the feed's action description and code to all stored events and forwards, based on event type."""
    return columns.with_action_codes(union_responses(spark, folder), "event_type")


WITH_ACTION_CODES_SQL = f"""
WITH {sql.FACTS_CTE}, {sql.ACTIONS_CTE}
SELECT facts.*, description AS action_type_desc, code AS action_type_code
FROM facts LEFT JOIN actions USING (event_type)
"""


def format_feed_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored events and forwards with the event time formatted as a 12-hour timestamp."""
    return columns.format_feed_times(
        union_responses(spark, folder), ["event_time"], clock="12h"
    )


FORMAT_FEED_TIMES_SQL = f"""
WITH {sql.FACTS_CTE} SELECT * REPLACE ({sql.format_timestamp("event_time", "%I")} AS event_time) FROM facts
"""


def with_month_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each event and forward in a multi-month window to its monthly export slice."""
    window = DateWindow.of("2023-10-10", "2024-03")
    return responses.with_month_slices(
        union_responses(spark, folder), "event_time", window
    )


WITH_MONTH_SLICES_SQL = f"""
WITH {sql.FACTS_CTE} SELECT *, {_MONTH_SLICES} FROM facts WHERE {sql.in_window("event_time", "2023-10-10", "2024-03-01")}
"""
