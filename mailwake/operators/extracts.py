"""Flat, string-typed extracts of the stored tables for consumers that need more than the response feed."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit

from mailwake.operators.columns import fill_export_defaults
from mailwake.operators.contacts import attach_contacts

# An inclusive range bound. A date is interpreted as midnight at the start of that day.
TimeBound = date | datetime | None

# The columns of the three extracts, in the order downstream consumers expect.
ACTIVITY_COLUMNS = (
    "contact_id",
    "contact_email",
    "message_name",
    "campaign_cd",
    "cell_cd",
    "sent_at",
    "rundate",
    "opened_at_first",
    "opened_at_last",
    "clicked_count",
    "clicked_at_first",
    "clicked_at_last",
    "activity_type",
)
DELIVERY_COLUMNS = ("id", "start", "message_id", "status", "type", "contact_id")
CONTACT_COLUMNS = (
    "customer_number",
    "contact_email",
    "status",
    "created_at",
    "source",
    "name",
    "soft_bounce_count",
    "soft_bounce_last_date",
    "hard_bounce_count",
    "hard_bounce_last_date",
    "valid",
)


def filter_any_time_between(
    df: DataFrame, columns: Sequence[str], start: TimeBound, end: TimeBound
) -> DataFrame:
    """Keep rows where any of ``columns`` is in the inclusive range. If either bound is missing, keep all rows."""
    if start is None or end is None:
        return df
    return df.filter(
        reduce(
            or_,
            (col(name).between(start.isoformat(), end.isoformat()) for name in columns),
        )
    )


def activity_extract(
    activities: DataFrame,
    contacts: DataFrame,
    start: TimeBound = None,
    end: TimeBound = None,
) -> DataFrame:
    """Extract events that occurred, or were last opened or clicked, in the range, even if they match no contact."""
    in_range = filter_any_time_between(
        activities, ["sent_at", "opened_at_last", "clicked_at_last"], start, end
    )
    return fill_export_defaults(
        attach_contacts(in_range, contacts).select(*ACTIVITY_COLUMNS)
    )


def delivery_extract(
    deliveries: DataFrame, start: TimeBound = None, end: TimeBound = None
) -> DataFrame:
    """Extract the forwards that started in the range."""
    in_range = filter_any_time_between(deliveries, ["start_ts"], start, end)
    renamed = in_range.withColumnsRenamed(
        {"delivery_id": "id", "start_ts": "start", "delivery_type": "type"}
    )
    return fill_export_defaults(renamed.select(*DELIVERY_COLUMNS))


def contact_extract(
    contacts: DataFrame, start: TimeBound = None, end: TimeBound = None
) -> DataFrame:
    """Extract the contacts created in the range. ``name`` is empty if either the first or the last name is null."""
    in_range = filter_any_time_between(
        contacts, ["created_at"], start, end
    ).withColumns(
        {
            "source": coalesce("custom_source", "contact_source"),
            "name": concat("first_name", lit(" "), "last_name"),
            "valid": col("is_valid"),
        }
    )
    return fill_export_defaults(in_range.select(*CONTACT_COLUMNS), {"valid": "Y"})
