"""Jobs that incrementally update the aggregate tables. Each takes a uniquely named batch of stored events."""

import logging

from pyspark.sql import DataFrame

from mailwake.operators.engagement import merge_engagement, merge_message_totals
from mailwake.plans.warehouse import Warehouse

logger = logging.getLogger(__name__)


def merge_batch(warehouse: Warehouse, events: DataFrame, name: str) -> bool:
    """Merge events into the totals per contact and message, unless batch ``name`` was already merged."""
    return _reported(
        warehouse.message_totals.merge(events, merge_message_totals, name), name
    )


def merge_rollup(warehouse: Warehouse, events: DataFrame, name: str) -> bool:
    """Merge events into the totals per contact, message and delivery, unless batch ``name`` was already merged."""
    return _reported(warehouse.mail_rollup.merge(events, merge_engagement, name), name)


def _reported(was_merged: bool, name: str) -> bool:
    if not was_merged:
        logger.info("the batch %r is already in the totals", name)
    return was_merged
