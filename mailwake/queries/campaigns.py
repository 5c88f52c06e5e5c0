"""Performance queries for campaigns, test cells, messages and email domains."""

from pyspark.sql import DataFrame, SparkSession

from mailwake.queries import shared_sql as sql
from mailwake.queries.common import open_tables
from mailwake.reports import attribution, campaigns

_CELL = "coalesce(campaign_cd, '') AS campaign_cd, coalesce(cell_cd, '') AS cell_cd"


def campaign_cell_response(spark: SparkSession, folder: str) -> DataFrame:
    """Count emails sent, opens, clicks, bounces and opt-outs per campaign and test cell."""
    tables = open_tables(spark, folder)
    return campaigns.campaign_cell_response(tables.activities, tables.contacts)


CAMPAIGN_CELL_RESPONSE_SQL = f"""
WITH {sql.MAILS_CTE},
cells AS (
    SELECT {_CELL}, count(*) AS mails, count(DISTINCT contact_id) AS mailed_contacts,
           count(*) FILTER (was_opened) AS opened, count(*) FILTER (was_clicked) AS clicked,
           count(*) FILTER (has_bounced) AS bounced, count(*) FILTER (led_to_opt_out) AS opted_out
    FROM mails JOIN contacts USING (contact_id) GROUP BY 1, 2)
SELECT *, opened / nullif(mails - bounced, 0) AS open_rate, clicked / nullif(mails - bounced, 0) AS click_rate,
       opted_out / nullif(mails - bounced, 0) AS opt_out_rate
FROM cells
"""


def campaign_action_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute control totals for the response feed per cell, per campaign and overall."""
    tables = open_tables(spark, folder)
    return campaigns.campaign_action_totals(
        tables.activities, tables.deliveries, tables.contacts
    )


CAMPAIGN_ACTION_TOTALS_SQL = f"""
WITH {sql.FACTS_CTE}, {sql.ACTIONS_CTE},
coded AS (
    SELECT {_CELL}, code, contact_id
    FROM facts JOIN actions USING (event_type) JOIN contacts USING (contact_id) WHERE event_time IS NOT NULL)
SELECT 'cell' AS total_level, campaign_cd, cell_cd, code AS action_type_code, count(*) AS responses,
       count(DISTINCT contact_id) AS responders
FROM coded GROUP BY ALL
UNION ALL
SELECT 'campaign', campaign_cd, '', code, count(*), count(DISTINCT contact_id) FROM coded GROUP BY ALL
UNION ALL
SELECT 'all', '', '', code, count(*), count(DISTINCT contact_id) FROM coded GROUP BY ALL
"""


def cell_lift_test(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each test cell's click rate with its campaign's largest cell using a two-proportion z-test."""
    tables = open_tables(spark, folder)
    return campaigns.cell_lift_test(tables.activities, tables.contacts)


CELL_LIFT_TEST_SQL = f"""
WITH {sql.TIMESTAMPED_EVENTS_CTE},
cells AS (
    SELECT campaign_cd, cell_cd, count(*) AS mailed,
           count(*) FILTER (contact_id IN (SELECT contact_id FROM timed WHERE activity_type = 'click')) AS clickers
    FROM contacts
    WHERE campaign_cd <> '' AND cell_cd <> ''
      AND contact_id IN (SELECT contact_id FROM timed WHERE activity_type = 'send')
    GROUP BY 1, 2),
bases AS (FROM cells QUALIFY row_number() OVER (PARTITION BY campaign_cd ORDER BY mailed DESC, cell_cd) = 1),
compared AS (
    SELECT c.*, c.clickers / c.mailed AS click_rate, b.cell_cd AS base_cell, click_rate - b.clickers / b.mailed AS lift,
           (c.clickers + b.clickers) / (c.mailed + b.mailed) AS p, 1 / c.mailed + 1 / b.mailed AS sizes
    FROM cells c JOIN bases b USING (campaign_cd))
SELECT * EXCLUDE (p, sizes), if(cell_cd = base_cell OR p IN (0, 1), NULL, lift / sqrt(p * (1 - p) * sizes)) AS z_score
FROM compared
"""


def message_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the send, open and click funnel per message, within seven days of each send."""
    tables = open_tables(spark, folder)
    return campaigns.message_funnel(tables.activities, tables.messages)


MESSAGE_FUNNEL_SQL = f"""
WITH {sql.MAILS_CTE},
with_open AS (
    SELECT *, (SELECT min(sent_at) FROM timed e
               WHERE {sql.MAIL_JOIN_CONDITION} AND activity_type = 'open'
                 AND sent_at BETWEEN mailed_at AND mailed_at + INTERVAL 7 DAYS) AS opened_at
    FROM sent m),
with_click AS (
    SELECT *, EXISTS (FROM timed e
                      WHERE {sql.MAIL_JOIN_CONDITION} AND activity_type = 'click'
                        AND sent_at BETWEEN opened_at AND mailed_at + INTERVAL 7 DAYS) AS was_clicked
    FROM with_open m)
SELECT message_id, message_name, count(*) AS mails, count(opened_at) AS opened,
       count(*) FILTER (was_clicked) AS clicked,
       opened / count(*) AS open_rate, clicked / nullif(opened, 0) AS click_to_open_rate
FROM with_click LEFT JOIN messages USING (message_id) GROUP BY 1, 2
"""


def top_messages_per_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five messages per campaign, ranked by distinct contacts who clicked."""
    tables = open_tables(spark, folder)
    return campaigns.top_messages_per_campaign(
        tables.activities, tables.contacts, tables.messages
    )


TOP_MESSAGES_PER_CAMPAIGN_SQL = f"""
WITH {sql.TIMESTAMPED_EVENTS_CTE},
clicked AS (
    SELECT coalesce(campaign_cd, '') AS campaign_cd, message_id, count(DISTINCT contact_id) AS clickers
    FROM timed JOIN contacts USING (contact_id) WHERE activity_type = 'click' GROUP BY 1, 2)
SELECT campaign_cd, row_number() OVER (PARTITION BY campaign_cd ORDER BY clickers DESC, message_id)::INTEGER AS place,
       message_id, message_name, clickers
FROM clicked LEFT JOIN messages USING (message_id) QUALIFY place <= 5
"""


def mail_domain_deliverability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bounce and open rates per email domain and month."""
    tables = open_tables(spark, folder)
    return campaigns.mail_domain_deliverability(tables.activities, tables.contacts)


MAIL_DOMAIN_DELIVERABILITY_SQL = f"""
WITH {sql.MAILS_CTE}, {sql.ADDRESSES_CTE}
SELECT coalesce(split_part(address, '@', 2), '') AS mail_domain, date_trunc('month', mailed_at)::DATE AS send_month,
       count(*) AS mails, count(*) FILTER (has_bounced) AS bounced, count(*) FILTER (was_opened) AS opened,
       bounced / count(*) AS bounce_rate, opened / count(*) AS open_rate
FROM mails LEFT JOIN addresses USING (contact_id) GROUP BY 1, 2
"""


def forward_follow_up(spark: SparkSession, folder: str) -> DataFrame:
    """Count each forwarded message's new recipients and the recipients who engaged within seven days."""
    tables = open_tables(spark, folder)
    return campaigns.forward_follow_up(tables.deliveries, tables.activities)


FORWARD_FOLLOW_UP_SQL = f"""
WITH {sql.TIMESTAMPED_EVENTS_CTE},
forwarded AS (FROM deliveries WHERE delivery_type = 'forwardtoafriend' AND start_ts IS NOT NULL),
reached AS (SELECT message_id, contact_id, min(start_ts) AS reached_at FROM forwarded GROUP BY ALL),
judged AS (
    SELECT message_id,
           NOT EXISTS (FROM timed e
                       WHERE e.contact_id = r.contact_id AND activity_type = 'send' AND sent_at < reached_at) AS is_new,
           EXISTS (FROM timed e
                   WHERE e.contact_id = r.contact_id AND activity_type IN ('open', 'click')
                     AND sent_at > reached_at AND sent_at <= reached_at + INTERVAL 7 DAYS) AS has_engaged
    FROM reached r)
SELECT message_id, (SELECT count(DISTINCT delivery_id) FROM forwarded f WHERE f.message_id = j.message_id) AS forwards,
       count(*) AS recipients, count(*) FILTER (is_new) AS new_recipients,
       count(*) FILTER (has_engaged) AS engaged_recipients
FROM judged j GROUP BY message_id
"""


def message_path_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the conversion probability that remains when each message is removed from contact journeys."""
    return attribution.message_path_attribution(
        open_tables(spark, folder).activity_feed
    )
