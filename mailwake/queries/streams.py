"""Queries that replay a full raw feed through a streaming job in micro-batches and return the job's output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mailwake.queries import shared_sql as sql
from mailwake.queries.common import (
    BACKLOG_WINDOW,
    create_scratch_warehouse,
    open_tables,
)
from mailwake.reports.completeness import reconcile_daily_loads
from mailwake.scratch import new_scratch_path
from mailwake.streaming import days, jobs
from mailwake.streaming.running import Job, replay
from mailwake.vocabulary import MAIL_KEY

_ON_TIME = "on_time AS (FROM activity_feed WHERE received_at BETWEEN activity_ts AND activity_ts + INTERVAL 48 HOURS)"


def _replay_stream(
    feed: DataFrame, job: Job, order_by: str = "received_at", flush: bool = False
) -> None:
    replay(
        feed, order_by, job, new_scratch_path(feed.sparkSession, "stream"), flush=flush
    )


def stream_ingest_activities(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw events into an empty event table."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    _replay_stream(
        tables.activity_feed,
        partial(jobs.ingest_activities, warehouse=warehouse, provider=tables),
    )
    return warehouse.activities.read_own().select(
        *("id", "contact_id", "message_id", "message_name", "delivery_id"),
        *("activity_type", "sent_at", "event_date", "opened_count", "clicked_count"),
    )


STREAM_INGEST_ACTIVITIES_SQL = f"""
WITH {sql.ACCEPTED_CTE}
SELECT id, contact_id, message_id, message_name, delivery_id, activity_type, sent_at, sent_at::DATE AS event_date,
       (activity_type = 'open')::BIGINT AS opened_count, (activity_type = 'click')::BIGINT AS clicked_count
FROM accepted LEFT JOIN messages USING (message_id) WHERE activity_ts >= '2000-01-01'
"""


def stream_dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw events into a table of deduplicated on-time events."""
    path = new_scratch_path(spark, "distinct-events")
    _replay_stream(
        open_tables(spark, folder).activity_feed,
        partial(jobs.append_distinct_events, path=path),
    )
    return spark.read.parquet(path)


STREAM_DEDUPE_EVENTS_SQL = f"""
WITH {_ON_TIME}
SELECT DISTINCT {", ".join(MAIL_KEY)}, activity_type, date_trunc('second', activity_ts) AS event_time FROM on_time
"""


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw events into a table of daily totals, covering only days the watermark has passed."""
    path = new_scratch_path(spark, "daily-totals")
    feed = open_tables(spark, folder).activity_feed
    _replay_stream(feed, partial(jobs.append_daily_totals, path=path), flush=True)
    return spark.read.parquet(path)


STREAM_DAILY_TOTALS_SQL = f"""
WITH {_ON_TIME}, counted AS (FROM on_time WHERE {sql.IS_TRACKED_TYPE})
SELECT activity_ts::DATE AS event_date, activity_type, count(*) AS total,
       date_trunc('second', max(activity_ts)) AS last_event_at
FROM counted WHERE activity_ts::DATE + 3 <= (SELECT max(activity_ts) FROM counted) GROUP BY ALL
"""


def stream_engagement_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw events into running totals per contact, message and delivery."""
    path = new_scratch_path(spark, "engagement-totals")
    _replay_stream(
        open_tables(spark, folder).activity_feed,
        partial(jobs.update_engagement_totals, path=path),
    )
    return jobs.read_engagement_totals(spark, path)


STREAM_ENGAGEMENT_TOTALS_SQL = f"""
SELECT contact_id, message_id, delivery_id, min(moment) FILTER (activity_type = 'send') AS first_sent_at,
       count(*) FILTER (activity_type = 'open') AS opened_count,
       min(moment) FILTER (activity_type = 'open') AS opened_at_first,
       max(moment) FILTER (activity_type = 'open') AS opened_at_last,
       count(*) FILTER (activity_type = 'click') AS clicked_count,
       min(moment) FILTER (activity_type = 'click') AS clicked_at_first,
       max(moment) FILTER (activity_type = 'click') AS clicked_at_last
FROM (SELECT *, date_trunc('second', activity_ts) AS moment FROM activity_feed)
WHERE activity_type IN ('send', 'open', 'click') AND moment IS NOT NULL AND {sql.HAS_IDS} GROUP BY ALL
"""


def stream_response_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw events into the response feed, inserting new contacts as they appear."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(spark, contacts=tables.contacts)
    path = f"{warehouse.exports}/streamed"
    job = partial(
        jobs.write_response_feed, warehouse=warehouse, provider=tables, path=path
    )
    _replay_stream(tables.activity_feed, job)
    return jobs.read_response_feed(spark, path)


STREAM_RESPONSE_FEED_SQL = f"""
WITH {sql.ACCEPTED_CTE}, {sql.CONTACT_LOOKUP_CTE}, {sql.ACTIONS_CTE}
SELECT seq, event_time::DATE AS event_date, {sql.feed_columns()}
FROM (SELECT seq, contact_id, activity_type AS event_type, sent_at AS event_time FROM accepted)
LEFT JOIN directory USING (contact_id) JOIN actions USING (event_type)
WHERE event_time >= '2000-01-01'
"""


def stream_forward_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw deliveries and upsert their forwards into the deliveries table."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(spark, deliveries=tables.deliveries)
    _replay_stream(
        tables.delivery_feed,
        partial(jobs.upsert_forwards, warehouse=warehouse),
        order_by="seq",
    )
    return warehouse.deliveries.read()


STREAM_FORWARD_UPSERTS_SQL = (
    f"WITH {sql.upserted_forwards_cte()} SELECT * FROM upserted"
)


def stream_close_days(spark: SparkSession, folder: str) -> DataFrame:
    """Stream both feeds into a warehouse seeded only with contacts, and return the days finalized in its load log."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(spark, contacts=tables.contacts)
    for feed, job in (
        (tables.activity_feed, days.load_event_days),
        (tables.delivery_feed, days.load_forward_days),
    ):
        _replay_stream(
            feed,
            partial(job, warehouse=warehouse, provider=tables, period=BACKLOG_WINDOW),
        )
    fact_tables = warehouse.activities.read(BACKLOG_WINDOW), warehouse.read_forwards(
        BACKLOG_WINDOW
    )
    return reconcile_daily_loads(warehouse.load_log.read(), *fact_tables)


STREAM_CLOSE_DAYS_SQL = f"""
WITH {sql.ACCEPTED_CTE}, {sql.upserted_forwards_cte()},
fetched AS (
    SELECT false AS is_delivery, activity_type AS event_type, activity_ts AS moment, received_at FROM activity_feed
    UNION ALL SELECT true, delivery_type, start_ts, received_at FROM delivery_feed),
stored AS (
    SELECT event_type, moment::DATE AS window_from, count(*) AS stored_rows
    FROM (SELECT activity_type, sent_at FROM accepted UNION ALL SELECT delivery_type, start_ts FROM pairs)
         AS facts(event_type, moment) GROUP BY ALL),
closed AS (
    SELECT event_type, event_type = 'forwardtoafriend' AS is_delivery, DATE '2024-01-22' + day::INTEGER AS window_from
    FROM {sql.LOADED_TYPES}, range(42) days(day))
SELECT c.event_type, window_from, count(moment) AS total, date_trunc('second', max(moment)) AS last_event_at,
       coalesce(max(stored_rows), 0) AS stored_rows
FROM closed c JOIN (SELECT is_delivery, max(received_at) AS newest FROM fetched GROUP BY ALL) USING (is_delivery)
LEFT JOIN stored USING (event_type, window_from)
LEFT JOIN fetched f ON f.is_delivery = c.is_delivery AND f.event_type = c.event_type AND moment::DATE = window_from
                   AND received_at <= window_from + 3
WHERE newest > window_from + 3 GROUP BY c.event_type, window_from
"""


def stream_send_click_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw events and join each send to its clicks within the next 24 hours."""
    feed = open_tables(spark, folder).activity_feed
    path = new_scratch_path(spark, "send-click-matches")
    _replay_stream(feed, partial(jobs.append_send_click_matches, path=path))
    return spark.read.parquet(path)


STREAM_SEND_CLICK_MATCHES_SQL = f"""
WITH {_ON_TIME}
SELECT s.seq AS send_seq, c.seq AS click_seq, contact_id, message_id,
       {sql.seconds_between("s.activity_ts", "c.activity_ts")} AS seconds_to_click
FROM on_time s JOIN on_time c USING (contact_id, message_id, delivery_id)
WHERE s.activity_type = 'send' AND c.activity_type = 'click' AND {sql.HAS_IDS}
  AND c.activity_ts BETWEEN s.activity_ts AND s.activity_ts + INTERVAL 24 HOURS
"""


def stream_bounce_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw events into bounce counts per message and six-hour sliding window, alerting at a rate of 5% or more."""
    path = new_scratch_path(spark, "bounce-alerts")
    _replay_stream(
        open_tables(spark, folder).activity_feed,
        partial(jobs.update_bounce_alerts, path=path),
    )
    return jobs.bounce_alert_table(spark, path).read().drop("day")


STREAM_BOUNCE_ALERTS_SQL = f"""
WITH {_ON_TIME}
SELECT message_id, date_trunc('hour', activity_ts) - to_hours(back) AS window_start,
       count(*) FILTER (activity_type = 'send') AS sends,
       count(*) FILTER (activity_type = 'bounce' AND {sql.IS_HARD_BOUNCE}) AS hard_bounces,
       sends >= 20 AND 20 * hard_bounces >= sends AS alert
FROM on_time, range(6) AS hours(back) WHERE message_id NOT IN ('', '0') GROUP BY 1, 2 HAVING hard_bounces > 0
"""
