"""Performance reports for campaigns, test cells, messages and email domains."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    first,
    flatten,
    grouping,
    isnotnull,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from mailwake.functions.actions import action_code, is_activity_type, event_time_if_type
from mailwake.functions.text import extract_email_domain, null_to_empty
from mailwake.functions.times import truncate_to_month, shift_time, time_bucket
from mailwake.operators.events import attach_message_names
from mailwake.operators.joins import lookup
from mailwake.operators.responses import union_responses
from mailwake.reports.mails import (
    OUTCOME_EVENT_TYPES,
    RESPONSE_WINDOW,
    funnel_times,
    mail_outcome_flags,
    filter_timestamped_events,
)
from mailwake.vocabulary import ACTIONS, CLICK, FORWARD, OPEN, SEND

CELL_KEY = ("campaign_cd", "cell_cd")


def contact_campaign_cells(contacts: DataFrame) -> DataFrame:
    """Return each contact's campaign and cell, with nulls replaced by ``''``."""
    return contacts.select(
        "contact_id", *(null_to_empty(name).alias(name) for name in CELL_KEY)
    )


def campaign_cell_response(activities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Count mails and their outcomes per campaign and cell. Rate denominators exclude bounced mails."""
    per_contact = (
        mail_outcome_flags(activities, *OUTCOME_EVENT_TYPES)
        .groupBy("contact_id")
        .agg(*_mail_count_aggs(*OUTCOME_EVENT_TYPES))
    )
    cell_totals = (
        per_contact.join(contact_campaign_cells(contacts), "contact_id")
        .groupBy(*CELL_KEY)
        .agg(
            *_sum_aggs("mails"),
            count("*").alias("mailed_contacts"),
            *_sum_aggs(*OUTCOME_EVENT_TYPES),
        )
    )
    delivered = col("mails") - col("bounced")
    rate_numerators = {
        "open_rate": "opened",
        "click_rate": "clicked",
        "opt_out_rate": "opted_out",
    }
    return cell_totals.withColumns(
        {
            rate: try_divide(outcome, delivered)
            for rate, outcome in rate_numerators.items()
        }
    )


def campaign_action_totals(
    activities: DataFrame, deliveries: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Compute control totals of the feed's actions per cell, per campaign and overall.

    Each contact belongs to only one cell, so after aggregating to one row per contact and action, responder counts
    are additive and need no distinct count.
    """
    responses = union_responses(activities, deliveries)
    timestamped_actions = responses.filter(
        col("event_type").isin(*ACTIONS) & isnotnull("event_time")
    )
    per_contact = timestamped_actions.groupBy(
        "contact_id", action_code("event_type").alias("action_type_code")
    ).count()
    grouping_sets = [
        ["action_type_code", *CELL_KEY],
        ["action_type_code", "campaign_cd"],
        ["action_type_code"],
    ]
    total_level = (
        when(grouping("campaign_cd") == 1, "all")
        .when(grouping("cell_cd") == 1, "campaign")
        .otherwise("cell")
    )
    return (
        per_contact.join(contact_campaign_cells(contacts), "contact_id")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            total_level.alias("total_level"),
            F.sum("count").alias("responses"),
            count("*").alias("responders"),
        )
        .select("total_level", *CELL_KEY, "action_type_code", "responses", "responders")
        .fillna("", list(CELL_KEY))
    )


def cell_lift_test(activities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compare each cell's click rate with that of its campaign's largest cell, using a pooled two-proportion z-test."""
    mailed_contacts = (
        filter_timestamped_events(activities, SEND, CLICK)
        .groupBy("contact_id")
        .agg(
            bool_or(is_activity_type(SEND)).alias("was_mailed"),
            bool_or(is_activity_type(CLICK)).alias("has_clicked"),
        )
        .filter("was_mailed")
    )
    assigned_contacts = contacts.filter(
        (col("campaign_cd") != "") & (col("cell_cd") != "")
    )
    cell_stats = (
        mailed_contacts.join(assigned_contacts, "contact_id")
        .groupBy(*CELL_KEY)
        .agg(count("*").alias("mailed"), count_if("has_clicked").alias("clickers"))
        .withColumn("click_rate", col("clickers") / col("mailed"))
    )
    cell_size_window = Window.partitionBy("campaign_cd").orderBy(
        desc("mailed"), "cell_cd"
    )
    baseline = col("base")
    lift = col("click_rate") - baseline.click_rate
    pooled_rate = (col("clickers") + baseline.clickers) / (
        col("mailed") + baseline.mailed
    )
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / col("mailed") + 1 / baseline.mailed)
    )
    return cell_stats.withColumn(
        "base", first(struct(*cell_stats.columns)).over(cell_size_window)
    ).select(
        *cell_stats.columns,
        baseline.cell_cd.alias("base_cell"),
        lift.alias("lift"),
        when(
            col("cell_cd") != baseline.cell_cd, try_divide(lift, standard_error)
        ).alias("z_score"),
    )


def message_funnel(
    activities: DataFrame, messages: DataFrame, within: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Compute the send, open and click funnel per message, counting responses up to ``within`` after the send."""
    deadline = shift_time("mailed_at", within)
    stage_aggs = (
        count_if(col(name) <= deadline).alias(name) for name in ("opened", "clicked")
    )
    stage_times = funnel_times(activities, opened=OPEN, clicked=CLICK)
    funnel = stage_times.groupBy("message_id").agg(
        count("*").alias("mails"), *stage_aggs
    )
    return attach_message_names(funnel, messages).select(
        "message_id",
        "message_name",
        "mails",
        "opened",
        "clicked",
        try_divide("opened", "mails").alias("open_rate"),
        try_divide("clicked", "opened").alias("click_to_open_rate"),
    )


def top_messages_per_campaign(
    activities: DataFrame, contacts: DataFrame, messages: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` messages of each campaign, ranked by the number of distinct contacts that clicked."""
    unique_clicks = (
        filter_timestamped_events(activities, CLICK)
        .select("contact_id", "message_id")
        .distinct()
    )
    grouped_clicks = lookup(
        unique_clicks, contact_campaign_cells(contacts), "contact_id"
    ).groupBy("campaign_cd", "message_id")
    rank_window = Window.partitionBy("campaign_cd").orderBy(
        desc("clickers"), "message_id"
    )
    ranked = grouped_clicks.agg(count("*").alias("clickers")).withColumn(
        "place", row_number().over(rank_window)
    )
    top_messages = attach_message_names(ranked.filter(col("place") <= top_n), messages)
    return top_messages.select(
        "campaign_cd", "place", "message_id", "message_name", "clickers"
    )


def mail_domain_deliverability(activities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compute bounce and open rates per email domain and month, to detect domains that start blocking the sender."""
    per_contact = (
        mail_outcome_flags(activities, "bounced", "opened")
        .groupBy("contact_id", truncate_to_month("mailed_at").alias("send_month"))
        .agg(*_mail_count_aggs("bounced", "opened"))
    )
    domains = contacts.select(
        "contact_id", extract_email_domain("contact_email").alias("mail_domain")
    )
    return (
        per_contact.join(domains, "contact_id", "left")
        .groupBy(null_to_empty("mail_domain").alias("mail_domain"), "send_month")
        .agg(*_sum_aggs("mails", "bounced", "opened"))
        .withColumns(
            {
                "bounce_rate": try_divide("bounced", "mails"),
                "open_rate": try_divide("opened", "mails"),
            }
        )
    )


def forward_follow_up(
    deliveries: DataFrame, activities: DataFrame, within: timedelta = RESPONSE_WINDOW
) -> DataFrame:
    """Count, per forwarded message, the recipients with no prior send and those who engaged up to ``within`` later.

    Engagements are grouped into time buckets of length ``within``. The window after a forward covers the end of one
    bucket and the start of the next, so checking a contact's first and last engagement per bucket is sufficient and
    avoids a range join.
    """
    forwards = deliveries.filter(
        (col("delivery_type") == FORWARD) & isnotnull("start_ts")
    )
    engaged_at = event_time_if_type(OPEN, CLICK)
    contact_histories = (
        filter_timestamped_events(activities, SEND, OPEN, CLICK)
        .groupBy("contact_id", time_bucket(engaged_at, within))
        .agg(
            F.min(event_time_if_type(SEND)).alias("mailed_at"),
            array(F.min(engaged_at), F.max(engaged_at)).alias("ends"),
        )
        .groupBy("contact_id")
        .agg(
            F.min("mailed_at").alias("mailed_at"),
            flatten(collect_list("ends")).alias("block_ends"),
        )
    )
    reached_at = col("reached_at")
    engaged_in_window = exists(
        "block_ends",
        lambda ts: (ts > reached_at) & (ts <= shift_time(reached_at, within)),
    )
    recipient_counts = (
        forwards.groupBy("message_id", "contact_id")
        .agg(F.min("start_ts").alias("reached_at"))
        .transform(lookup, contact_histories, "contact_id", "left")
        .groupBy("message_id")
        .agg(
            count("*").alias("recipients"),
            (count("*") - count_if(col("mailed_at") < reached_at)).alias(
                "new_recipients"
            ),
            count_if(engaged_in_window).alias("engaged_recipients"),
        )
    )
    forward_counts = forwards.groupBy("message_id").agg(
        count_distinct("delivery_id").alias("forwards")
    )
    return forward_counts.join(recipient_counts, "message_id")


def _mail_count_aggs(*outcomes: str) -> list[Column]:
    return [
        count("*").alias("mails"),
        *(count_if(name).alias(name) for name in outcomes),
    ]


def _sum_aggs(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
