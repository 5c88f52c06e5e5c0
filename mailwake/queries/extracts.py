"""Queries that export the stored tables as quoted extracts and compressed archives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailwake.operators import columns, extracts
from mailwake.plans.archives import archive_months
from mailwake.queries import shared_sql as sql
from mailwake.queries.common import create_scratch_warehouse, open_tables
from mailwake.scratch import new_scratch_path
from mailwake.sources.delimited import read_delimited, write_quoted_extract

_EVENT_RANGE = (date(2023, 10, 15), date(2024, 1, 15))
_IN_RANGE = "BETWEEN '2023-10-15' AND '2024-01-15'"


def _round_trip_extract(extract_df: DataFrame) -> DataFrame:
    path = new_scratch_path(extract_df.sparkSession, "extract")
    write_quoted_extract(extract_df, path)
    return read_delimited(extract_df.sparkSession, path, extract_df.schema)


def activity_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export events with a send, last open or last click time in a three-month range, and read the extract back."""
    tables = open_tables(spark, folder)
    return _round_trip_extract(
        extracts.activity_extract(tables.activities, tables.contacts, *_EVENT_RANGE)
    )


ACTIVITY_EXTRACT_SQL = f"""
SELECT contact_id, coalesce(contact_email, 'NOT FOUND') AS contact_email, coalesce(message_name, '') AS message_name,
       coalesce(campaign_cd, '') AS campaign_cd, coalesce(cell_cd, '') AS cell_cd,
       {sql.format_timestamp("sent_at")} AS sent_at, {sql.format_timestamp("rundate")} AS rundate,
       {sql.format_timestamp("opened_at_first")} AS opened_at_first, {sql.format_timestamp("opened_at_last")} AS opened_at_last,
       clicked_count::VARCHAR AS clicked_count,
       {sql.format_timestamp("clicked_at_first")} AS clicked_at_first, {sql.format_timestamp("clicked_at_last")} AS clicked_at_last,
       activity_type
FROM activities a LEFT JOIN contacts USING (contact_id)
WHERE a.sent_at {_IN_RANGE} OR a.opened_at_last {_IN_RANGE} OR a.clicked_at_last {_IN_RANGE}
"""


def delivery_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export forwards that started in a three-month range, and read the extract back."""
    return _round_trip_extract(
        extracts.delivery_extract(open_tables(spark, folder).deliveries, *_EVENT_RANGE)
    )


DELIVERY_EXTRACT_SQL = f"""
SELECT delivery_id AS id, {sql.format_timestamp("start_ts")} AS start, message_id, status, delivery_type AS type, contact_id
FROM deliveries WHERE start_ts {_IN_RANGE}
"""


def contact_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export contacts that signed up in a three-year range, and read the extract back."""
    contacts_df = open_tables(spark, folder).contacts
    return _round_trip_extract(
        extracts.contact_extract(contacts_df, date(2021, 1, 1), date(2024, 1, 1))
    )


CONTACT_EXTRACT_SQL = f"""
SELECT coalesce(customer_number, '') AS customer_number, contact_email, coalesce(status, '') AS status,
       {sql.format_timestamp("created_at")} AS created_at, coalesce(custom_source, contact_source, '') AS source,
       coalesce(first_name || ' ' || last_name, '') AS name,
       soft_bounce_count::VARCHAR AS soft_bounce_count, {sql.format_timestamp("soft_bounce_last_date")} AS soft_bounce_last_date,
       hard_bounce_count::VARCHAR AS hard_bounce_count, {sql.format_timestamp("hard_bounce_last_date")} AS hard_bounce_last_date,
       is_valid AS valid
FROM contacts c WHERE c.created_at BETWEEN '2021-01-01' AND '2024-01-01'
"""


def compressed_monthly_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Archive five months of event extracts, and report which were written or rejected."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(
        spark, activities=tables.activities, contacts=tables.contacts
    )
    return archive_months(warehouse, "2023-10", "2024-03")


def filter_touched_between(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contacts added or modified in a three-month range."""
    contacts_df = open_tables(spark, folder).contacts
    return extracts.filter_any_time_between(
        contacts_df, ["added_at", "modified_at"], *_EVENT_RANGE
    )


FILTER_TOUCHED_BETWEEN_SQL = (
    f"SELECT * FROM contacts WHERE added_at {_IN_RANGE} OR modified_at {_IN_RANGE}"
)


def fill_export_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Format the legacy open totals as non-null strings, filling missing email addresses with 'NOT FOUND'."""
    totals_df = open_tables(spark, folder).legacy_reporting
    open_totals_df = totals_df.select(
        "contact_id", "contact_email", "message_name", "opened_at", "opened_count"
    )
    return columns.fill_export_defaults(open_totals_df, {"contact_email": "NOT FOUND"})


FILL_EXPORT_DEFAULTS_SQL = f"""
SELECT contact_id, coalesce(contact_email, 'NOT FOUND') AS contact_email, coalesce(message_name, '') AS message_name,
       {sql.format_timestamp("opened_at")} AS opened_at, opened_count::VARCHAR AS opened_count
FROM legacy_reporting
"""


def to_delimited_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each stored forward as a pipe-delimited line."""
    return columns.to_delimited_lines(open_tables(spark, folder).deliveries)


TO_DELIMITED_LINES_SQL = f"""
SELECT concat_ws('|', delivery_id, {sql.format_timestamp("start_ts")}, message_id, status, delivery_type, contact_id) AS line
FROM deliveries
"""
