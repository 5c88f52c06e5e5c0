"""Queries that read landed provider data from files or raw JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer

from mailwake.operators import columns
from mailwake.operators.contacts import pivot_contact_fields
from mailwake.plans import quarantine
from mailwake.queries import shared_sql as sql
from mailwake.queries.common import BACKLOG_WINDOW, open_tables
from mailwake.scratch import new_scratch_path
from mailwake.sources import landed


def _lines_cte(feed: str) -> str:
    return f"""lines AS (
    SELECT line_id, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS body
    FROM landed_lines WHERE feed = '{feed}')"""


def _parse_timestamp_sql(text: str) -> str:
    time_pattern = r"[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?"
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{9,10}}') THEN to_timestamp(try_cast({text} AS BIGINT))
            WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d({time_pattern})?') AND {text} >= '0001'
            THEN date_trunc('second', try_cast({text} AS TIMESTAMPTZ)) END"""


def read_activity_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed events of the tracked types, starting at the beginning of the backlog window."""
    return landed.read_activity_feed(
        spark,
        open_tables(spark, folder).path_of("activity_feed"),
        start=BACKLOG_WINDOW.start,
    )


READ_ACTIVITY_FEED_SQL = f"SELECT * FROM activity_feed WHERE {sql.IS_TRACKED_TYPE} AND activity_ts >= '2024-01-22'"


def read_delivery_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed deliveries of all types, exploded to one row per recipient."""
    feed = landed.read_delivery_feed(
        spark, open_tables(spark, folder).path_of("delivery_feed")
    )
    return feed.select("*", inline_outer("recipients")).drop("recipients")


READ_DELIVERY_FEED_SQL = """
SELECT d.* EXCLUDE (recipients), entry.recipient_type, entry.recipient_id
FROM delivery_feed d LEFT JOIN unnest(recipients) AS listed(entry) ON true
"""


def read_contact_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Read landed profiles for the contacts in the event feed, exploded to one row per custom field."""
    tables = open_tables(spark, folder)
    profiles = landed.read_contact_profiles(
        spark, tables.path_of("contact_profiles"), ids=tables.activity_feed
    )
    return profiles.select("contact_id", "email", inline_outer("custom_fields"))


READ_CONTACT_PROFILES_SQL = """
SELECT contact_id, email, entry.field_id, entry.field_value
FROM contact_profiles LEFT JOIN unnest(custom_fields) AS listed(entry) ON true
WHERE contact_id IN (SELECT contact_id FROM activity_feed)
"""


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each profile's run date as a raw string and as a parsed timestamp (null if invalid)."""
    fields = pivot_contact_fields(open_tables(spark, folder).contact_profiles)
    raw_rundates = fields.selectExpr("contact_id", "rundate AS rundate_text", "rundate")
    return columns.normalize_timestamps(raw_rundates, ["rundate"])


NORMALIZE_TIMESTAMPS_SQL = f"""
SELECT *, {_parse_timestamp_sql("rundate_text")} AS rundate
FROM (SELECT contact_id, {sql.field("f_rundate")} AS rundate_text FROM contact_profiles)
"""


def read_activity_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw JSON event line into a typed row with its parse outcome; invalid lines are also quarantined."""
    return quarantine.read_activity_lines(
        open_tables(spark, folder).landed_lines, new_scratch_path(spark, "quarantine")
    )


READ_ACTIVITY_LINES_SQL = f"""
WITH {_lines_cte("activity")}
SELECT line_id,
       CASE WHEN body IS NULL THEN 'bad_json' WHEN activity_ts IS NULL THEN 'bad_time' ELSE 'ok' END AS outcome,
       body ->> 'id' AS activity_id, activity_ts, body ->> 'trackingType' AS activity_type,
       body ->> 'contactId' AS contact_id, body ->> 'messageId' AS message_id, body ->> 'deliveryId' AS delivery_id,
       body ->> 'bounceType' AS bounce_type
FROM (SELECT *, {_parse_timestamp_sql("(body ->> 'activityDate')")} AS activity_ts FROM lines)
"""


def read_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw JSON delivery lines into one typed row per recipient; malformed lines are quarantined."""
    return quarantine.read_delivery_lines(
        open_tables(spark, folder).landed_lines, new_scratch_path(spark, "quarantine")
    )


READ_DELIVERY_LINES_SQL = f"""
WITH {_lines_cte("delivery")},
numbered AS (
    SELECT *, unnest(if(entries > 0, range(1, entries + 1), [0])) AS recipient_no
    FROM (SELECT *, json_array_length(body, '$.recipients')::BIGINT AS entries FROM lines WHERE body IS NOT NULL))
SELECT line_id, recipient_no::INTEGER AS recipient_no, body ->> 'id' AS delivery_id,
       {_parse_timestamp_sql("(body ->> 'start')")} AS start_ts,
       body ->> 'messageId' AS message_id, body ->> 'type' AS delivery_type, body ->> 'status' AS status,
       body ->> format('/recipients/{{}}/type', recipient_no - 1) AS recipient_type,
       body ->> format('/recipients/{{}}/id', recipient_no - 1) AS recipient_id
FROM numbered
"""


def read_profile_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the latest raw JSON line for each contact not yet stored; malformed lines are quarantined."""
    tables = open_tables(spark, folder)
    return quarantine.read_profile_lines(
        tables.landed_lines, tables.contacts, new_scratch_path(spark, "quarantine")
    )


READ_PROFILE_LINES_SQL = f"""
WITH {_lines_cte("contact")},
versions AS (
    SELECT body ->> 'id' AS contact_id, line_id, body ->> 'email' AS email,
           [{{field_id: (f ->> 'fieldId'), field_value: (f ->> 'content')}} FOR f IN json_extract(body, '$.fields[*]')]
               AS custom_fields
    FROM lines)
SELECT contact_id, line_id, email, {sql.field("f_campaign")} AS campaign_cd, {sql.field("f_cell")} AS cell_cd,
       {sql.field("f_rundate")} AS rundate_text
FROM versions ANTI JOIN contacts USING (contact_id) WHERE contact_id NOT IN ('', '0')
QUALIFY line_id = max(line_id) OVER (PARTITION BY contact_id)
"""
