"""Compressed monthly archives of the event extract."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from mailwake import schemas
from mailwake.operators.extracts import ACTIVITY_COLUMNS, activity_extract
from mailwake.periods import DateWindow, DateLike, export_window, next_month_start
from mailwake.plans.warehouse import Warehouse
from mailwake.session import run_concurrently, create_literal_df
from mailwake.sources.delimited import (
    is_output_complete,
    read_delimited,
    write_quoted_extract,
)
from mailwake.sources.locations import Location

logger = logging.getLogger(__name__)

_ARCHIVE_SIZES_SCHEMA = schemas.build_schema(
    event_month=schemas.DATE, row_count=schemas.LONG, archive_bytes=schemas.LONG
)


def archive_months(
    warehouse: Warehouse,
    start: DateLike,
    end: DateLike | None = None,
    restart: bool = False,
) -> DataFrame:
    """Archive in full each month that overlaps the window, and return a summary with row counts read back from disk.

    A month with no events is reported as ``refused``, since a failed load is more likely than a month without
    activity. Complete archives are reused unless ``restart`` is set, in which case the existing archive of a month
    that is now empty is quarantined. Rows are compressed on write, so no uncompressed copy is created.
    """
    spark = warehouse.spark
    slices = export_window(start, end).month_slices()
    months = [
        DateWindow(window.start.replace(day=1), next_month_start(window.start))
        for window in slices
    ]
    sizes = dict(
        zip(
            months,
            run_concurrently(
                spark,
                [
                    partial(_archive_month, warehouse, month, restart)
                    for month in months
                ],
            ),
        )
    )

    size_rows = (
        {"event_month": month.start, "row_count": 0, "archive_bytes": size}
        for month, size in sizes.items()
    )
    row_count_dfs = (
        read_delimited(
            spark,
            archive_path(warehouse, month),
            schemas.build_string_schema(ACTIVITY_COLUMNS),
        ).select(lit(month.start), lit(1), lit(0))
        for month in months
        if sizes[month]
    )
    total_bytes = F.sum("archive_bytes")
    return (
        reduce(
            DataFrame.union,
            row_count_dfs,
            create_literal_df(spark, size_rows, _ARCHIVE_SIZES_SCHEMA),
        )
        .groupBy("event_month")
        .agg(
            when(total_bytes > 0, "written").otherwise("refused").alias("outcome"),
            F.sum("row_count").alias("row_count"),
            total_bytes.alias("archive_bytes"),
        )
    )


def archive_path(warehouse: Warehouse, month: DateWindow) -> str:
    """Return the directory path of a month's archive, whether or not it exists."""
    return f"{warehouse.exports}/activities_{month.start:%Y_%m}"


def _archive_month(warehouse: Warehouse, month: DateWindow, restart: bool) -> int:
    """Write the month's archive if needed and return its size in bytes, or 0 if skipped for having no events."""
    path = archive_path(warehouse, month)
    if restart or not is_output_complete(warehouse.spark, path):
        events = warehouse.activities.read(month)
        if events.isEmpty():
            logger.warning("no archive for %s, which has no events", month)
            _quarantine_archive(warehouse, Location(warehouse.spark, path))
            return 0
        write_quoted_extract(
            activity_extract(events, warehouse.contacts.read()),
            path,
            compression="gzip",
        )
    return Location(warehouse.spark, path).size()


def _quarantine_archive(warehouse: Warehouse, archive: Location) -> None:
    if archive.exists():
        quarantine_dir = Location(
            warehouse.spark, warehouse.quarantine_path("withdrawn_archives")
        )
        quarantine_dir.make_folder()
        archive.move_to(quarantine_dir / archive.hadoop_path.getName())
        logger.warning(
            "the outdated archive %s is now in %s", archive.path, quarantine_dir.path
        )
