"""Row count and reconciliation queries for the raw feeds and stored tables."""

from pyspark.sql import DataFrame, SparkSession

from mailwake.queries import shared_sql as sql
from mailwake.queries.common import open_tables
from mailwake.reports import volumes


def load_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetched row count and latest event time per feed, event type and day."""
    tables = open_tables(spark, folder)
    event_stats = volumes.load_statistics(
        tables.activity_feed, "activity_type", "activity_ts"
    )
    delivery_stats = volumes.load_statistics(
        tables.delivery_feed, "delivery_type", "start_ts"
    )
    return event_stats.selectExpr("'activity' AS feed", "*").union(
        delivery_stats.selectExpr("'delivery' AS feed", "*")
    )


LOAD_STATISTICS_SQL = """
WITH fetched(feed, event_type, event_time) AS (
    SELECT 'activity', activity_type, activity_ts FROM activity_feed
    UNION ALL
    SELECT 'delivery', delivery_type, start_ts FROM delivery_feed)
SELECT feed, event_type, event_time::DATE AS event_date, count(*) AS total,
       date_trunc('second', max(event_time)) AS last_event_at
FROM fetched WHERE event_type IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""


def monthly_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total rows and rows with a contact ID per month, for the fact tables and the raw event feed."""
    tables = open_tables(spark, folder)
    return volumes.monthly_row_counts(
        activities=(tables.activities, "sent_at"),
        deliveries=(tables.deliveries, "start_ts"),
        activity_feed=(tables.activity_feed, "activity_ts"),
    )


MONTHLY_ROW_COUNTS_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT fact_table AS table_name, coalesce(strftime(event_time, '%Y-%m'), '') AS event_month, count(*) AS row_count,
       count(contact_id) AS rows_with_contact
FROM (FROM facts UNION ALL SELECT 'activity_feed', contact_id, activity_type, activity_ts FROM activity_feed)
GROUP BY ALL
"""


def missing_contact_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows and distinct contacts pending a contact lookup, per fact table and month."""
    tables = open_tables(spark, folder)
    return volumes.missing_contact_backlog(
        tables.activities, tables.deliveries, tables.contacts
    )


MISSING_CONTACT_BACKLOG_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT fact_table, coalesce(strftime(event_time, '%Y-%m'), '') AS event_month, count(*) AS fact_rows,
       count(*) FILTER (added_at IS NULL) AS missing_rows,
       count(DISTINCT contact_id) FILTER (added_at IS NULL) AS missing_contacts
FROM facts LEFT JOIN contacts USING (contact_id) GROUP BY ALL
"""


def export_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows exported with an email address, exported without one, or dropped, per day and event type."""
    tables = open_tables(spark, folder)
    return volumes.export_reconciliation(
        tables.activities, tables.deliveries, tables.contacts
    )


EXPORT_RECONCILIATION_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT event_time::DATE AS event_date, event_type, count(*) AS stored_rows,
       count(*) FILTER (contact_email NOT IN ('NOT FOUND', '', '0')) AS addressed_rows,
       count(*) FILTER (contact_email IN ('', '0')) AS no_email_rows,
       count(*) FILTER (contact_email = 'NOT FOUND') AS not_found_rows,
       count(*) FILTER (added_at IS NULL) AS dropped_rows
FROM facts LEFT JOIN contacts USING (contact_id) WHERE event_time IS NOT NULL GROUP BY ALL
"""


def late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the events that arrived after their daily load ran, per day and event type."""
    return volumes.late_event_report(open_tables(spark, folder).activity_feed)


LATE_EVENT_REPORT_SQL = f"""
WITH arrivals AS (
    SELECT contact_id, message_id, delivery_id, activity_type, activity_ts, min(received_at) AS arrived_at
    FROM activity_feed WHERE {sql.IS_TRACKED_TYPE} AND activity_ts BETWEEN '2000-01-01' AND received_at GROUP BY ALL)
SELECT activity_ts::DATE AS event_date, activity_type, count(*) AS events,
       count(*) FILTER (arrived_at > activity_ts::DATE + INTERVAL 26 HOURS) AS missed_events,
       missed_events / count(*) AS missed_share, max({sql.seconds_between("activity_ts", "arrived_at")}) AS max_lag_seconds
FROM arrivals GROUP BY 1, 2
"""
