"""Migrate the tables of a legacy system into a warehouse."""

from functools import partial

from pyspark.sql import DataFrame

from mailwake.functions.times import is_plausible_time
from mailwake.plans.quarantine import set_aside
from mailwake.plans.warehouse import Warehouse
from mailwake.session import run_concurrently
from mailwake.sources.tables import TableFolder


def import_history(warehouse: Warehouse, activities: DataFrame) -> int:
    """Partition historical events by month and day. Return the number quarantined for a null or implausible time."""
    has_valid_time = is_plausible_time("sent_at")
    write_valid = partial(
        warehouse.activities.put_days, activities.filter(has_valid_time)
    )
    quarantine_invalid = partial(
        set_aside,
        activities.filter(~has_valid_time),
        warehouse.quarantine_path("events_without_time"),
    )
    _, quarantined_count = run_concurrently(
        warehouse.spark, [write_valid, quarantine_invalid]
    )
    return quarantined_count


def bootstrap_warehouse(warehouse: Warehouse, tables: TableFolder) -> None:
    """Populate a warehouse with no prior loads. The load log is written last so an interrupted run can be retried."""
    if not warehouse.load_log.read().isEmpty():
        raise ValueError(f"the warehouse at {warehouse.root} is already in use")
    import_history(warehouse, tables.activities)
    warehouse.deliveries.adopt(tables.deliveries)
    warehouse.contacts.rewrite(lambda _: tables.contacts)
    warehouse.load_log.table.rewrite(lambda _: tables.load_log)
