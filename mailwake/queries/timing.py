"""Queries for time to open, sessions, click bursts, send frequency and responses without a matching send."""

from pyspark.sql import DataFrame, SparkSession

from mailwake.queries import shared_sql as sql
from mailwake.queries.common import open_tables
from mailwake.reports import timing


def time_to_first_open(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles of the time from send to first open, by send weekday and hour."""
    return timing.time_to_first_open(open_tables(spark, folder).activities)


TIME_TO_FIRST_OPEN_SQL = f"""
WITH {sql.MAILS_CTE},
waits AS (
    SELECT mailed_at, (SELECT min({sql.seconds_between("mailed_at", "sent_at")}) FROM timed e
                       WHERE {sql.MAIL_JOIN_CONDITION} AND activity_type = 'open' AND sent_at >= mailed_at) AS wait
    FROM sent m)
SELECT isodow(mailed_at)::INTEGER AS send_weekday, hour(mailed_at)::INTEGER AS send_hour, count(*) AS mails,
       count(wait) AS opened, list(wait ORDER BY wait NULLS LAST)[(opened + 1) // 2] AS p50_seconds,
       list(wait ORDER BY wait NULLS LAST)[(9 * opened + 9) // 10] AS p90_seconds, avg(wait) AS mean_seconds
FROM waits GROUP BY 1, 2
"""


def engagement_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each contact's opens and clicks using a 30-minute inactivity gap."""
    return timing.engagement_sessions(open_tables(spark, folder).activities)


ENGAGEMENT_SESSIONS_SQL = f"""
WITH {sql.TIMESTAMPED_EVENTS_CTE},
marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY contact_id ORDER BY sent_at) + INTERVAL 1800 SECONDS AS begins
    FROM timed WHERE activity_type IN ('open', 'click')),
numbered AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY contact_id ORDER BY sent_at) AS number FROM marked)
SELECT contact_id, min(sent_at) AS session_start, max(sent_at) AS session_end,
       count(*) FILTER (activity_type = 'open') AS opens, count(*) FILTER (activity_type = 'click') AS clicks,
       count(DISTINCT message_id) AS message_count
FROM numbered GROUP BY contact_id, number
"""


def automated_click_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the emails that were clicked at least five times within 30 seconds."""
    return timing.automated_click_bursts(open_tables(spark, folder).activities)


AUTOMATED_CLICK_BURSTS_SQL = f"""
WITH {sql.TIMESTAMPED_EVENTS_CTE},
bursts AS (
    SELECT *, count(*) OVER (PARTITION BY contact_id, message_id, delivery_id ORDER BY sent_at
                             RANGE BETWEEN CURRENT ROW AND INTERVAL 30 SECONDS FOLLOWING) AS burst
    FROM timed WHERE activity_type = 'click')
SELECT contact_id, message_id, delivery_id, first(sent_at ORDER BY burst DESC, sent_at) AS peak_start,
       max(burst) AS peak_clicks, count(*) AS total_clicks
FROM bursts GROUP BY ALL HAVING peak_clicks >= 5
"""


def opt_out_send_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute open and opt-out rates by the number of emails sent to the contact in the previous seven days."""
    return timing.opt_out_send_pressure(open_tables(spark, folder).activities)


OPT_OUT_SEND_PRESSURE_SQL = f"""
WITH {sql.MAILS_CTE},
pressed AS (
    SELECT *, (SELECT count(*) FROM sent s
               WHERE s.contact_id = m.contact_id
                 AND s.mailed_at >= m.mailed_at - INTERVAL 7 DAYS AND s.mailed_at < m.mailed_at) AS pressure
    FROM mails m)
SELECT pressure, count(*) AS mails, count(*) FILTER (was_opened) AS opened,
       count(*) FILTER (led_to_opt_out) AS opted_out,
       opened / count(*) AS open_rate, opted_out / count(*) AS opt_out_rate
FROM pressed GROUP BY pressure
"""


def orphan_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return responses with no matching stored send, each with the contact's latest send in the previous seven days."""
    return timing.orphan_responses(open_tables(spark, folder).activities)


ORPHAN_RESPONSES_SQL = f"""
WITH {sql.TIMESTAMPED_EVENTS_CTE},
sends AS (FROM timed WHERE activity_type = 'send'),
orphans AS (
    FROM timed m
    WHERE activity_type IN ('open', 'click', 'bounce', 'unsubscribe')
      AND NOT EXISTS (FROM sends e WHERE {sql.MAIL_JOIN_CONDITION} AND e.sent_at <= m.sent_at))
SELECT o.id, o.contact_id, o.activity_type, o.sent_at, s.id AS prior_send_id, s.message_id AS prior_message_id
FROM orphans o
LEFT JOIN sends s ON s.contact_id = o.contact_id AND s.sent_at BETWEEN o.sent_at - INTERVAL 7 DAYS AND o.sent_at
QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY s.sent_at DESC, s.id DESC) = 1
"""
