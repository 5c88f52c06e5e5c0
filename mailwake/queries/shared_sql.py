"""DuckDB SQL fragments (predicates, expressions and CTEs) shared by several queries."""

IS_TRACKED_TYPE = "activity_type IN ('send', 'open', 'click', 'bounce', 'unsubscribe')"
IS_HARD_BOUNCE = "bounce_type IN ('conn_perm', 'sub_perm', 'content_perm')"
HAS_IDS = "contact_id NOT IN ('', '0') AND message_id NOT IN ('', '0') AND delivery_id NOT IN ('', '0')"
HAS_EMAIL = "contact_id IN (SELECT contact_id FROM contact_profiles WHERE email NOT IN ('', '0'))"
LOADED_TYPES = "unnest(['send', 'open', 'click', 'bounce', 'unsubscribe', 'forwardtoafriend']) AS types(event_type)"
MAIL_JOIN_CONDITION = "e.contact_id = m.contact_id AND e.message_id = m.message_id AND e.delivery_id IS NOT DISTINCT FROM m.delivery_id"

ACCEPTED_CTE = f"""accepted AS (
    SELECT *, seq AS id, date_trunc('second', activity_ts) AS sent_at
    FROM activity_feed
    WHERE {IS_TRACKED_TYPE} AND {HAS_IDS} AND (activity_type <> 'bounce' OR {IS_HARD_BOUNCE} AND {HAS_EMAIL}))"""

COUNTER_COLUMNS = """
    (activity_type = 'open')::BIGINT AS opened_count,
    if(activity_type = 'open', sent_at, NULL) AS opened_at_first,
    if(activity_type = 'open', sent_at, NULL) AS opened_at_last,
    (activity_type = 'click')::BIGINT AS clicked_count,
    if(activity_type = 'click', sent_at, NULL) AS clicked_at_first,
    if(activity_type = 'click', sent_at, NULL) AS clicked_at_last"""

RECIPIENTS_CTE = """recipients AS (
    SELECT delivery_id, date_trunc('second', start_ts) AS start_ts, coalesce(message_id, '') AS message_id,
           coalesce(status, '') AS status, delivery_type, entry.recipient_id AS contact_id, seq, recipient_no,
           start_ts AS exact_start
    FROM (SELECT *, unnest(recipients) AS entry, generate_subscripts(recipients, 1) AS recipient_no FROM delivery_feed)
    WHERE delivery_type = 'forwardtoafriend' AND delivery_id NOT IN ('', '0') AND start_ts IS NOT NULL
      AND entry.recipient_type = 'subscriber' AND entry.recipient_id NOT IN ('', '0'))"""

FACTS_CTE = """facts AS (
    SELECT 'activities' AS fact_table, contact_id, activity_type AS event_type, sent_at AS event_time FROM activities
    UNION ALL
    SELECT 'deliveries', contact_id, delivery_type, start_ts FROM deliveries)"""

MISSING_CONTACTS_CTE = f"""{FACTS_CTE},
missing AS (SELECT contact_id, count(*) AS fact_rows FROM facts ANTI JOIN contacts USING (contact_id) GROUP BY ALL)"""

ACTIONS_CTE = """actions(event_type, description, code) AS (
    VALUES ('send', 'Sent', 'SE'), ('open', 'Open', 'OP'), ('click', 'Click', 'CL'), ('bounce', 'Hard Bounce', 'HB'),
           ('unsubscribe', 'Opt Out', 'OO'), ('forwardtoafriend', 'Forward', 'FR'))"""

TIMESTAMPED_EVENTS_CTE = "timed AS (SELECT * FROM activities WHERE sent_at IS NOT NULL)"

MAILS_CTE = f"""{TIMESTAMPED_EVENTS_CTE},
sent AS (
    SELECT contact_id, message_id, delivery_id, min(sent_at) AS mailed_at
    FROM timed WHERE activity_type = 'send' GROUP BY ALL),
mails AS (
    SELECT *,
           EXISTS (FROM timed e WHERE {MAIL_JOIN_CONDITION} AND activity_type = 'open') AS was_opened,
           EXISTS (FROM timed e WHERE {MAIL_JOIN_CONDITION} AND activity_type = 'click') AS was_clicked,
           EXISTS (FROM timed e WHERE {MAIL_JOIN_CONDITION} AND activity_type = 'bounce') AS has_bounced,
           EXISTS (FROM timed e WHERE {MAIL_JOIN_CONDITION} AND activity_type = 'unsubscribe') AS led_to_opt_out
    FROM sent m)"""

ADDRESSES_CTE = """addresses AS (
    SELECT contact_id, lower(trim(contact_email, ' ')) AS address
    FROM contacts WHERE regexp_full_match(trim(contact_email, ' '), '[^@]+@[^@]+'))"""


def in_window(column: str, start: object, end: object) -> str:
    """Build a predicate that checks whether a timestamp is in the half-open interval ``[start, end)``."""
    return f"{column} >= '{start}' AND {column} < '{end}'"


def format_timestamp(column: str, hour_format: str = "%H") -> str:
    """Build an expression that formats a timestamp as it appears in the export files."""
    return f"coalesce(strftime({column}, '%Y-%m-%d {hour_format}:%M:%S'), '')"


def seconds_between(start: str, end: str) -> str:
    """Build an expression for the number of whole seconds between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start})) // 1000000"


def field(field_id: str) -> str:
    """Build an expression for the last non-empty value of a custom field."""
    predicate = f"f.field_id = '{field_id}' AND f.field_value <> ''"
    return f"coalesce([f.field_value FOR f IN custom_fields IF {predicate}][-1], '')"


def feed_columns(hour_format: str = "%H") -> str:
    """Build the select list for the eight feed columns, from a response joined to its contact and ``actions``."""
    return f"""contact_id, coalesce(contact_email, 'NOT FOUND') AS contact_email,
       coalesce(campaign_cd, '') AS campaign_cd, coalesce(cell_cd, '') AS cell_cd,
       {format_timestamp("rundate", hour_format)} AS rundate,
       coalesce(description, '') AS action_type_desc, coalesce(code, '') AS action_type_code,
       {format_timestamp("event_time", hour_format)} AS action_date"""


def upserted_forwards_cte(condition: str = "true") -> str:
    """Build the CTEs ``pairs`` (deduplicated forwards matching ``condition``) and ``upserted`` (the merged table)."""
    return f"""{RECIPIENTS_CTE},
pairs AS (
    SELECT delivery_id, arg_max(start_ts, seq) AS start_ts, arg_min(message_id, seq) AS message_id,
           arg_min(status, seq) AS status, arg_min(delivery_type, seq) AS delivery_type, contact_id
    FROM recipients WHERE {condition} GROUP BY delivery_id, contact_id),
upserted AS (
    SELECT delivery_id, coalesce(p.start_ts, d.start_ts) AS start_ts,
           coalesce(d.message_id, p.message_id) AS message_id, coalesce(d.status, p.status) AS status,
           coalesce(d.delivery_type, p.delivery_type) AS delivery_type, contact_id
    FROM deliveries d FULL JOIN pairs p USING (delivery_id, contact_id))"""


PROFILE_VALUES_CTE = rf"""profile_values AS (
    SELECT DISTINCT contact_id, coalesce(email, '') AS contact_email,
           {field("f_campaign")} AS campaign_cd, {field("f_cell")} AS cell_cd,
           CASE WHEN regexp_full_match(rundate_text, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')
                 AND rundate_text >= '0001' THEN try_cast(rundate_text AS TIMESTAMPTZ) END AS rundate
    FROM (SELECT *, {field("f_rundate")} AS rundate_text FROM contact_profiles))"""

CONTACT_LOOKUP_CTE = f"""{PROFILE_VALUES_CTE},
directory AS (
    SELECT contact_id, contact_email, campaign_cd, cell_cd, rundate FROM contacts
    UNION ALL
    SELECT * FROM profile_values ANTI JOIN contacts USING (contact_id))"""
