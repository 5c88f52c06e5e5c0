"""Warehouse tables and output directories shared by the jobs."""

from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from mailwake import schemas
from mailwake.operators.audit import STALE_AFTER
from mailwake.operators.forwards import to_deliveries
from mailwake.periods import DateWindow
from mailwake.plans.load_log import STORED_LOG_SCHEMA, LoadLog
from mailwake.sources.catalog import BucketedTable
from mailwake.sources.forwards import ForwardTable
from mailwake.sources.partitioned import EventTable
from mailwake.sources.remote import RequestPolicy
from mailwake.sources.totals import KeyPartitioning, TotalsTable
from mailwake.sources.versioned import VersionedTable
from mailwake.vocabulary import CAMPAIGN_FIELDS


class Warehouse:
    """The tables and outputs under a single ``root`` directory on a shared file system.

    The table arguments supply existing data, which is treated as read-only. ``activities`` stays attached as history;
    the others provide their table's initial contents until its first write. ``clock`` returns the current time in the
    session time zone, ``campaign_fields`` holds the provider account's IDs for the three campaign fields, and
    ``stale_after`` is the heartbeat timeout after which a load is considered stale. ``requests`` configures calls to
    the provider's services, and ``key_groups`` sets the partitioning granularity of new totals tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        activities: DataFrame | None = None,
        deliveries: DataFrame | None = None,
        contacts: DataFrame | None = None,
        load_log: DataFrame | None = None,
        message_totals: DataFrame | None = None,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
        campaign_fields: Mapping[str, str] = CAMPAIGN_FIELDS,
        stale_after: timedelta = STALE_AFTER,
        requests: RequestPolicy = RequestPolicy(),
        key_groups: KeyPartitioning = KeyPartitioning(),
    ):
        self.spark = spark
        self.root = root = str(root).rstrip("/")
        self.clock = clock
        self.campaign_fields = campaign_fields
        self.requests = requests
        self.key_groups = key_groups
        self.activities = EventTable(spark, f"{root}/activities", activities)
        self.deliveries = ForwardTable(spark, f"{root}/deliveries", deliveries)
        self.contacts = BucketedTable(
            spark, f"{root}/contacts", schemas.CONTACTS, "contact_id", contacts
        )
        self.message_totals = TotalsTable(
            spark,
            f"{root}/message_totals",
            schemas.MESSAGE_TOTALS,
            message_totals,
            key_groups,
        )
        self.mail_rollup = TotalsTable(
            spark, f"{root}/mail_rollup", schemas.MAIL_ROLLUP, groups=key_groups
        )
        self.load_log = LoadLog(
            VersionedTable(spark, f"{root}/load_log", STORED_LOG_SCHEMA, load_log),
            clock,
            stale_after,
        )
        self.pull_log = LoadLog(
            VersionedTable(spark, f"{root}/pull_log", STORED_LOG_SCHEMA),
            clock,
            stale_after,
        )
        self.exports = f"{root}/exports"

    def quarantine_path(self, kind: str) -> str:
        """Return a unique directory path for the rows quarantined by one run."""
        return f"{self.root}/quarantine/{kind}/run={self.clock():%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"

    def read_forwards(self, window: DateWindow | None = None) -> DataFrame:
        """Read the stored forwards, scanning only the date partitions in ``window`` if one is given."""
        return self.deliveries.read(window)

    def upsert_forwards(self, delivery_feed: DataFrame) -> None:
        """Extract forwards from the raw delivery feed and upsert them."""
        self.deliveries.upsert(to_deliveries(delivery_feed))

    def compact(self, first_open_day: date) -> None:
        """Compact small files left by frequent loads in closed event partitions, contacts and the forwards index."""
        self.activities.compact(first_open_day)
        self.contacts.compact()
        self.deliveries.compact_index()

    def leftovers(self) -> list[str]:
        """List orphaned directories that no table references. The library never deletes them."""
        data_tables = (
            self.activities,
            self.deliveries,
            self.contacts,
            self.message_totals,
            self.mail_rollup,
        )
        return [
            folder
            for table in (*data_tables, self.load_log.table, self.pull_log.table)
            for folder in table.leftovers()
        ]
