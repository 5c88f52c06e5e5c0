"""Audience queries: engagement, identity resolution and suppression."""

from pyspark.sql import DataFrame, SparkSession

from mailwake.queries import shared_sql as sql
from mailwake.queries.common import HISTORY_WINDOW, open_tables
from mailwake.reports import audience, compliance


def contact_engagement_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each contact's event counts, recency segment and most common open hour as of the end of the history."""
    tables = open_tables(spark, folder)
    return audience.contact_engagement_profile(
        tables.contacts, tables.activities, HISTORY_WINDOW.end
    )


CONTACT_ENGAGEMENT_PROFILE_SQL = """
WITH past AS (FROM activities WHERE sent_at < '2024-01-22'),
hours AS (
    SELECT contact_id, hour(sent_at)::INTEGER AS open_hour FROM past WHERE activity_type = 'open' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY count(*) DESC, open_hour) = 1)
SELECT contact_id, count(*) FILTER (activity_type = 'send') AS sends, count(*) FILTER (activity_type = 'open') AS opens,
       count(*) FILTER (activity_type = 'click') AS clicks,
       max(sent_at) FILTER (activity_type IN ('open', 'click')) AS last_engaged_at,
       (DATE '2024-01-22' - last_engaged_at::DATE)::INTEGER AS idle_days,
       CASE WHEN idle_days > 60 THEN 'lapsed' WHEN idle_days > 30 THEN 'cooling' WHEN idle_days >= 0 THEN 'active'
            ELSE 'never' END AS recency,
       any_value(open_hour) AS usual_open_hour
FROM contacts LEFT JOIN past USING (contact_id) LEFT JOIN hours USING (contact_id) GROUP BY contact_id
"""


def rolling_active_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Count active contacts over trailing 1-, 7- and 30-day windows for each day of the stored history."""
    return audience.rolling_active_contacts(
        open_tables(spark, folder).activities, HISTORY_WINDOW
    )


ROLLING_ACTIVE_CONTACTS_SQL = """
WITH days AS (
    SELECT DATE '2023-10-01' + n::INTEGER AS event_date FROM range(DATE '2024-01-22' - DATE '2023-10-01') AS r(n)),
active AS (SELECT DISTINCT contact_id, sent_at::DATE AS day FROM activities WHERE activity_type IN ('open', 'click'))
SELECT event_date, count(DISTINCT contact_id) FILTER (day = event_date) AS active_1d,
       count(DISTINCT contact_id) FILTER (day > event_date - 7) AS active_7d, count(DISTINCT contact_id) AS active_30d
FROM days LEFT JOIN active ON day BETWEEN event_date - 29 AND event_date GROUP BY ALL
"""


def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for cohorts of contacts grouped by the week of their first send."""
    return audience.weekly_cohort_retention(open_tables(spark, folder).activities)


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH {sql.TIMESTAMPED_EVENTS_CTE},
members AS (
    SELECT contact_id, date_trunc('week', min(sent_at))::DATE AS cohort_week
    FROM timed WHERE activity_type = 'send' GROUP BY contact_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_week, ((sent_at::DATE - cohort_week) // 7)::INTEGER AS week_no, cohort_size,
       count(DISTINCT contact_id) AS active_contacts, active_contacts / cohort_size AS retention
FROM timed JOIN members USING (contact_id) JOIN sizes USING (cohort_week)
WHERE activity_type IN ('open', 'click') AND sent_at >= cohort_week GROUP BY 1, 2, 3
"""


def contact_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group contacts into connected components linked by a shared email address or customer number."""
    return audience.contact_identity_groups(open_tables(spark, folder).contacts)


CONTACT_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {sql.ADDRESSES_CTE},
holders AS (
    SELECT contact_id, 'address ' || address AS value FROM addresses
    UNION ALL
    SELECT contact_id, 'number ' || customer_number FROM contacts WHERE customer_number NOT IN ('', '0')),
links AS (SELECT DISTINCT a.contact_id AS one, b.contact_id AS other FROM holders a JOIN holders b USING (value)),
reach(contact_id, reached) AS (
    SELECT contact_id, contact_id FROM contacts
    UNION
    SELECT contact_id, other FROM reach JOIN links ON reached = one)
SELECT contact_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY contact_id
"""


def suppression_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the email addresses to suppress because of an opt-out or hard bounce."""
    tables = open_tables(spark, folder)
    return compliance.suppression_list(tables.activities, tables.contacts)


SUPPRESSION_LIST_SQL = f"""
WITH {sql.ADDRESSES_CTE}
SELECT address, bool_or(activity_type = 'unsubscribe') AS opted_out, bool_or(activity_type = 'bounce') AS hard_bounced,
       min(sent_at) AS first_stop_at, (SELECT count(*) FROM addresses o WHERE o.address = a.address) AS contact_count
FROM addresses a JOIN activities USING (contact_id) WHERE activity_type IN ('unsubscribe', 'bounce') GROUP BY address
"""


def sends_after_opt_out(spark: SparkSession, folder: str) -> DataFrame:
    """Return emails sent to contacts who had already opted out or hard-bounced."""
    return compliance.sends_after_opt_out(open_tables(spark, folder).activities)


SENDS_AFTER_OPT_OUT_SQL = f"""
WITH {sql.TIMESTAMPED_EVENTS_CTE},
stops AS (
    SELECT contact_id, activity_type AS stop_type, sent_at AS stopped_at
    FROM timed WHERE activity_type IN ('unsubscribe', 'bounce')
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY sent_at, activity_type = 'bounce') = 1)
SELECT id, contact_id, message_id, sent_at, stop_type, stopped_at,
       {sql.seconds_between("stopped_at", "sent_at")} AS seconds_after
FROM timed JOIN stops USING (contact_id) WHERE activity_type = 'send' AND sent_at > stopped_at
"""
