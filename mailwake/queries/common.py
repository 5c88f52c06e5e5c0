"""Date windows and setup helpers shared by all queries."""

from datetime import UTC, date, datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from mailwake.periods import DateWindow
from mailwake.plans.warehouse import Warehouse
from mailwake.scratch import new_scratch_path, shared_folder
from mailwake.session import configure_session
from mailwake.sources.tables import TableFolder

# The stored history ends where the daily loads stopped; the raw feeds cover the backlog from then until NOW.
HISTORY_WINDOW = DateWindow(date(2023, 10, 1), date(2024, 1, 22))
NOW = datetime(2024, 3, 4, 2, tzinfo=UTC)
BACKLOG_WINDOW = DateWindow(HISTORY_WINDOW.end, NOW.date())


def open_tables(spark: SparkSession, folder: str) -> TableFolder:
    """Apply the library's session settings, including the UTC time zone, and open the tables in ``folder``."""
    return TableFolder(configure_session(spark), folder)


def create_scratch_warehouse(
    spark: SparkSession, **seed_tables: DataFrame
) -> Warehouse:
    """Create a warehouse from ``seed_tables`` in the shared scratch folder, with its clock fixed at ``NOW``."""
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), clock=lambda: NOW, **seed_tables
    )


def open_persistent_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open a table folder's persistent warehouse, where queries save artifacts for later jobs.

    The location is set by ``spark.mailwake.home`` and defaults to a path under ``homes`` in the shared folder.
    """
    tables = open_tables(spark, folder)
    default_root = f"{shared_folder(spark).rstrip('/')}/homes/{sha256(tables.path.encode()).hexdigest()[:16]}"
    root = spark.conf.get("spark.mailwake.home", default_root)
    return Warehouse(
        spark,
        root,
        clock=lambda: NOW,
        activities=tables.activities,
        contacts=tables.contacts,
    )
