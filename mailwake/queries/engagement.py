"""Queries that aggregate the stored events per sent email and per message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from mailwake.operators import engagement
from mailwake.operators.upsert import MergeRule, upsert
from mailwake.plans.totals import merge_batch, merge_rollup
from mailwake.queries.common import create_scratch_warehouse, open_tables

_MAIL = "contact_id, message_id, delivery_id"
_FIRST_SEND = "min(sent_at) FILTER (activity_type = 'send') AS first_sent_at"
_OPENS = """sum(opened_count)::BIGINT AS opened_count,
       min(opened_at_first) AS opened_at_first, max(opened_at_last) AS opened_at_last"""
_CLICKS = _OPENS.replace("opened", "clicked")
_STOPS = """max(sent_at) FILTER (activity_type = 'unsubscribe') AS last_opt_out_at,
       max(sent_at) FILTER (activity_type = 'bounce') AS last_bounce_at, bool_or(activity_type = 'bounce') AS bounced"""

_MESSAGE_TOTALS = """totals AS (
    SELECT contact_id, message_id, first(message_name ORDER BY id) AS message_name,
           min(a.sent_at) FILTER (activity_type = 'send') AS sent_at,
           min(a.sent_at) FILTER (activity_type = 'bounce') AS bounced_at,
           min(a.sent_at) FILTER (activity_type = 'open') AS opened_at, sum(opened_count)::BIGINT AS opened_count,
           min(a.sent_at) FILTER (activity_type = 'click') AS clicked_at, sum(clicked_count)::BIGINT AS clicked_count
    FROM activities a GROUP BY ALL)"""


def _yearly_batches(activities: DataFrame) -> dict[str, DataFrame]:
    is_before_2024 = col("sent_at") < "2024-01-01"
    return {
        "2023": activities.filter(is_before_2024),
        "2024": activities.filter(~is_before_2024 | isnull("sent_at")),
    }


def first_send(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first send time of each email."""
    return engagement.first_send(open_tables(spark, folder).activities)


FIRST_SEND_SQL = f"SELECT {_MAIL}, {_FIRST_SEND} FROM activities WHERE activity_type = 'send' GROUP BY ALL"


def open_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the open count and the first and last open times of each opened email."""
    return engagement.open_rollup(open_tables(spark, folder).activities)


OPEN_ROLLUP_SQL = (
    f"SELECT {_MAIL}, {_OPENS} FROM activities a WHERE a.opened_count > 0 GROUP BY ALL"
)


def click_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the click count and the first and last click times of each clicked email."""
    return engagement.click_rollup(open_tables(spark, folder).activities)


CLICK_ROLLUP_SQL = f"SELECT {_MAIL}, {_CLICKS} FROM activities a WHERE a.clicked_count > 0 GROUP BY ALL"


def last_optout_and_bounce(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest opt-out and hard bounce times of each email that has either event."""
    return engagement.last_optout_and_bounce(open_tables(spark, folder).activities)


LAST_OPTOUT_AND_BOUNCE_SQL = f"""
SELECT {_MAIL}, {_STOPS} FROM activities WHERE activity_type IN ('unsubscribe', 'bounce') GROUP BY ALL
"""


def engagement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all stored events into one row per contact, message and delivery."""
    return engagement.engagement_rollup(open_tables(spark, folder).activities)


ENGAGEMENT_ROLLUP_SQL = f"SELECT {_MAIL}, {_FIRST_SEND}, {_OPENS}, {_CLICKS}, {_STOPS} FROM activities GROUP BY ALL"


def merge_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally merge later events into the 2023 rollup; the result must match a full recompute."""
    batches = _yearly_batches(open_tables(spark, folder).activities)
    warehouse = create_scratch_warehouse(spark)
    for batch_name, batch_df in batches.items():
        merge_rollup(warehouse, batch_df, batch_name)
    return warehouse.mail_rollup.read()


MERGE_ENGAGEMENT_SQL = ENGAGEMENT_ROLLUP_SQL


def engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the reporting table, with one row per contact and message."""
    tables = open_tables(spark, folder)
    return engagement.engagement_summary(tables.activities, tables.contacts)


ENGAGEMENT_SUMMARY_SQL = f"""
WITH {_MESSAGE_TOTALS}
SELECT contact_id, coalesce(contact_email, 'NOT FOUND') AS contact_email, totals.* EXCLUDE (contact_id)
FROM totals LEFT JOIN contacts USING (contact_id)
"""


def merge_engagement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all stored events into the legacy totals in two batches, and return the updated table."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(spark, message_totals=tables.legacy_reporting)
    for batch_name, batch_df in _yearly_batches(tables.activities).items():
        merge_batch(warehouse, batch_df, batch_name)
    return warehouse.message_totals.read()


MERGE_ENGAGEMENT_TOTALS_SQL = f"""
WITH {_MESSAGE_TOTALS}
SELECT contact_id, message_id, least(l.sent_at, t.sent_at) AS sent_at, least(l.bounced_at, t.bounced_at) AS bounced_at,
       least(l.opened_at, t.opened_at) AS opened_at,
       coalesce(l.opened_count, 0) + coalesce(t.opened_count, 0) AS opened_count,
       least(l.clicked_at, t.clicked_at) AS clicked_at,
       coalesce(l.clicked_count, 0) + coalesce(t.clicked_count, 0) AS clicked_count
FROM legacy_reporting l FULL JOIN totals t USING (contact_id, message_id)
"""


def upsert_message_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert stored events into the legacy totals, updating message name, first/last seen times and open count."""
    tables = open_tables(spark, folder)
    seen_cols = {"first_seen_at": col("sent_at"), "last_seen_at": col("sent_at")}
    rules = {
        "message_name": MergeRule.OVERWRITE,
        "first_seen_at": MergeRule.LEAST,
        "last_seen_at": MergeRule.GREATEST,
        "opened_count": MergeRule.ADD,
    }
    target_df = tables.legacy_reporting.withColumns(seen_cols).select(
        *engagement.MESSAGE_KEY, *rules
    )
    return upsert(
        target_df,
        tables.activities.withColumns(seen_cols),
        engagement.MESSAGE_KEY,
        rules,
        order_by=["id"],
    )


UPSERT_MESSAGE_HISTORY_SQL = """
WITH batch AS (
    SELECT contact_id, message_id, last(message_name ORDER BY id) AS newest_name, min(sent_at) AS first_at,
           max(sent_at) AS last_at, sum(opened_count)::BIGINT AS opens
    FROM activities GROUP BY ALL)
SELECT contact_id, message_id, if(opens IS NULL, message_name, newest_name) AS message_name,
       least(sent_at, first_at) AS first_seen_at, greatest(sent_at, last_at) AS last_seen_at,
       coalesce(opened_count, 0) + coalesce(opens, 0) AS opened_count
FROM legacy_reporting FULL JOIN batch USING (contact_id, message_id)
"""
