"""Standalone queries for each step that transforms raw deliveries into stored forwards."""

from pyspark.sql import DataFrame, SparkSession

from mailwake import schemas
from mailwake.operators import forwards
from mailwake.queries import shared_sql as sql
from mailwake.queries.common import BACKLOG_WINDOW, open_tables
from mailwake.scratch import new_scratch_path
from mailwake.sources import partitioned


def filter_forwards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sent forward-to-a-friend deliveries in the backlog window, without the recipients column."""
    return forwards.filter_forwards(
        open_tables(spark, folder).delivery_feed, BACKLOG_WINDOW, ["sent"]
    ).drop("recipients")


FILTER_FORWARDS_SQL = f"""
SELECT * EXCLUDE (recipients) FROM delivery_feed
WHERE delivery_type = 'forwardtoafriend' AND delivery_id NOT IN ('', '0') AND status = 'sent'
  AND {sql.in_window("start_ts", "2024-01-22", "2024-03-04")}
"""


def explode_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per subscriber recipient for each fetched version of a forward."""
    return forwards.explode_recipients(
        forwards.filter_forwards(open_tables(spark, folder).delivery_feed)
    )


EXPLODE_RECIPIENTS_SQL = (
    f"WITH {sql.RECIPIENTS_CTE} SELECT * EXCLUDE (exact_start) FROM recipients"
)


def upsert_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of upserting the full delivery feed into the stored forwards, without writing it."""
    tables = open_tables(spark, folder)
    recipients = forwards.explode_recipients(
        forwards.filter_forwards(tables.delivery_feed)
    )
    return forwards.upsert_deliveries(tables.deliveries, recipients)


UPSERT_DELIVERIES_SQL = f"WITH {sql.upserted_forwards_cte()} SELECT * FROM upserted"


def first_recipient_forwards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per forward with only its first subscriber, for systems that key forwards by delivery ID alone."""
    return forwards.to_deliveries(
        open_tables(spark, folder).delivery_feed, first_recipient_only=True
    )


FIRST_RECIPIENT_FORWARDS_SQL = f"""
WITH {sql.RECIPIENTS_CTE}
SELECT delivery_id, first_value(start_ts) OVER (PARTITION BY delivery_id ORDER BY seq DESC) AS start_ts,
       message_id, status, delivery_type, contact_id
FROM recipients QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY seq, recipient_no) = 1
"""


def partition_forward_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write all stored forwards partitioned by month and day, then read them back."""
    path = new_scratch_path(spark, "forwards-by-day")
    partitioned.write_partitioned(
        open_tables(spark, folder).deliveries, path, "start_ts"
    )
    return partitioned.read_partitioned(spark, path, schemas.DELIVERIES)


PARTITION_FORWARD_HISTORY_SQL = """
SELECT *, date_trunc('month', start_ts)::DATE AS event_month, start_ts::DATE AS event_date FROM deliveries
"""
