"""Transform the provider's delivery feed into the ``deliveries`` table, with one row per forward and recipient."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, posexplode

from mailwake import schemas
from mailwake.functions.text import has_value, null_to_empty
from mailwake.functions.times import truncate_to_second
from mailwake.operators.upsert import MergeRule, upsert
from mailwake.periods import DateWindow
from mailwake.session import create_empty_df
from mailwake.vocabulary import FORWARD, SUBSCRIBER

FORWARD_KEY = ("delivery_id", "contact_id")
FORWARD_RULES = {"start_ts": MergeRule.OVERWRITE}

# ``pull_seq`` is the ``seq`` of the pull that supplied ``start_ts``, set when that pull may have arrived out of order.
STORED_FORWARDS_SCHEMA = schemas.extend_schema(
    schemas.DELIVERIES, pull_seq=schemas.LONG
)


def filter_forwards(
    feed: DataFrame,
    window: DateWindow | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Keep forward-to-a-friend deliveries with an id and a start time, optionally filtered by window and status."""
    forwards = feed.filter((col("delivery_type") == FORWARD) & has_value("delivery_id"))
    forwards = forwards.filter(
        window.holds("start_ts") if window else isnotnull("start_ts")
    )
    return (
        forwards if statuses is None else forwards.filter(col("status").isin(*statuses))
    )


def explode_recipients(deliveries: DataFrame) -> DataFrame:
    """Explode to one ``deliveries`` row per subscriber with an id, plus ``seq`` and ``recipient_no`` for ordering."""
    exploded = deliveries.select(
        "*", posexplode("recipients").alias("_position", "_entry")
    ).select("*", "_entry.*")
    return exploded.filter(
        (col("recipient_type") == SUBSCRIBER) & has_value("recipient_id")
    ).select(
        "delivery_id",
        truncate_to_second("start_ts").alias("start_ts"),
        *(
            null_to_empty(name).alias(name)
            for name in ("message_id", "status", "delivery_type")
        ),
        col("recipient_id").alias("contact_id"),
        "seq",
        (col("_position") + 1).alias("recipient_no"),
    )


def upsert_deliveries(
    deliveries: DataFrame, recipients: DataFrame, first_recipient_only: bool = False
) -> DataFrame:
    """Upsert exploded recipients. Pulling a forward again overwrites its ``start_ts``, even with an earlier value.

    ``first_recipient_only`` uses ``delivery_id`` alone as the key, so each delivery keeps a single recipient.
    """
    keys = ["delivery_id"] if first_recipient_only else FORWARD_KEY
    return upsert(
        deliveries, recipients, keys, FORWARD_RULES, order_by=["seq", "recipient_no"]
    )


def to_deliveries(
    feed: DataFrame,
    window: DateWindow | None = None,
    first_recipient_only: bool = False,
) -> DataFrame:
    """Build the ``deliveries`` table from a feed alone, without any stored rows."""
    recipients = explode_recipients(filter_forwards(feed, window))
    return upsert_deliveries(
        create_empty_df(feed.sparkSession, schemas.DELIVERIES),
        recipients,
        first_recipient_only,
    )


def to_deliveries_with_pull_seq(feed: DataFrame) -> DataFrame:
    """Like :func:`to_deliveries`, but add the ``pull_seq`` of the pull that supplied each row's ``start_ts``."""
    recipients = explode_recipients(filter_forwards(feed)).withColumn(
        "pull_seq", col("seq")
    )
    rules = {**FORWARD_RULES, "pull_seq": MergeRule.GREATEST}
    return upsert(
        create_empty_df(feed.sparkSession, STORED_FORWARDS_SCHEMA),
        recipients,
        FORWARD_KEY,
        rules,
        order_by=["seq"],
    )


def upsert_stored_forwards(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert rows with unique keys. ``start_ts`` is overwritten unless the stored row has a higher ``pull_seq``."""
    old, new = (
        df.selectExpr(
            *FORWARD_KEY,
            f"struct({', '.join(STORED_FORWARDS_SCHEMA.names)}) AS {alias}",
        )
        for df, alias in ((stored, "old"), (changes, "new"))
    )
    update_exprs = dict.fromkeys(
        ("start_ts", "pull_seq"),
        "if(new IS NULL OR old.pull_seq > new.pull_seq, old, new)",
    )
    return old.join(new, list(FORWARD_KEY), "full").selectExpr(
        *(
            f"{update_exprs.get(name, 'coalesce(old, new)')}.{name} AS {name}"
            for name in STORED_FORWARDS_SCHEMA.names
        )
    )
