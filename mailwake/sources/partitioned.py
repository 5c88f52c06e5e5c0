"""Parquet tables partitioned by event month and date, including the event table."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    expr,
    input_file_name,
    isnotnull,
    isnull,
    pmod,
    to_date,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from mailwake import schemas
from mailwake.functions.times import truncate_to_month
from mailwake.periods import DateWindow
from mailwake.schemas import DATE, LONG, STRING
from mailwake.session import nested_literal, create_empty_df
from mailwake.sources.catalog import REGISTRATION_LOCK, CatalogEntry
from mailwake.sources.locations import Location
from mailwake.sources.versioned import Check, VersionStore, number_of

PARTITION_COLUMNS = ("event_month", "event_date")
MAX_ROWS_PER_FILE = 1_000_000

_PARTITION_COLUMN_TYPES = dict.fromkeys(PARTITION_COLUMNS, DATE)


def write_partitioned(
    df: DataFrame, path: str, time_column: str, *sort_by: str
) -> None:
    """Write rows partitioned by month and date, overwriting only the partitions present in ``df``.

    Rows with a null timestamp go to the default partition, which windowed reads never include.
    """
    writer = (
        _rebalance_by_day(df, time_column)
        .sortWithinPartitions(*PARTITION_COLUMNS, *sort_by)
        .write
    )
    writer.partitionBy(*PARTITION_COLUMNS).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path)


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, window: DateWindow | None = None
) -> DataFrame:
    """Read a table, or one window of it, including both partition columns. A missing table reads as empty.

    Partitions are pruned: only the window's months are listed, and only the files for its dates are opened.
    """
    schema = schemas.extend_schema(schema, **_PARTITION_COLUMN_TYPES)
    months = set(Location(spark, path).names())
    if window:
        months &= {
            _month_partition_name(month_slice.start)
            for month_slice in window.month_slices()
        }
    if not months:
        return create_empty_df(spark, schema)
    df = (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*(f"{path}/{month}" for month in sorted(months)))
    )
    return df.filter(window.holds("event_date")) if window else df


class EventTable:
    """The ``activities`` table, registered in the Spark catalog with one partition per write and date.

    Each write is committed by a single rename, regardless of its file count. Its ``mode`` determines whether it adds
    to its dates (``append``) or supersedes their earlier data (``replace`` and ``compact``). Reads are planned from
    the catalog, which also stores the table size and the row counts of compacted dates. Swapping a date's partitions
    takes two statements and is not atomic, so a date should not be read while it is being replaced.

    ``history`` is an existing, read-only event table that is unioned with this one on read, so a new warehouse does
    not have to copy its largest table before the first load.
    """

    # Most reports filter by type and loads filter by id range. This sort order enables row group skipping for both.
    FILE_ORDER = ("activity_type", "id")

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame | None = None
    ):
        self.spark = spark
        self.history = history
        self.versions = VersionStore(spark, path)
        partition_schema = schemas.build_schema(
            version=LONG, mode=STRING, **_PARTITION_COLUMN_TYPES
        )
        self.entry = CatalogEntry(
            self.versions.location, schemas.ACTIVITIES, partition_schema
        )
        self._registered = 0
        self._own_versions: set[int] = set()

    def read(self, window: DateWindow | None = None) -> DataFrame:
        """Read all events, including attached history, optionally filtered to a window."""
        stored_df = self.read_own(window).drop(*PARTITION_COLUMNS)
        if self.history is None:
            return stored_df
        return stored_df.unionByName(
            self.history.filter(window.holds("sent_at")) if window else self.history
        )

    def read_own(self, window: DateWindow | None = None) -> DataFrame:
        """Read the events written to this table, with their month and date columns, excluding attached history."""
        if not self.register():
            return create_empty_df(
                self.spark,
                schemas.extend_schema(schemas.ACTIVITIES, **_PARTITION_COLUMN_TYPES),
            )
        df = self.entry.read().drop("version", "mode")
        return df.filter(window.holds("event_date")) if window else df

    def add(
        self,
        df: DataFrame,
        window: DateWindow | None = None,
        ids: tuple[int, int] | None = None,
        before_publishing: Check = lambda: None,
    ) -> None:
        """Append rows whose id is not already stored. This is idempotent as long as only one job writes at a time.

        ``window`` (the rows' date range) and ``ids`` (their minimum and maximum id) limit the scan for existing ids
        to a small part of the table. If ``before_publishing`` raises, nothing is committed.
        """
        existing_df = self.read_own()
        if window:
            existing_df = existing_df.filter(
                window.holds("event_date") | isnull("event_date")
            )
        existing_df = existing_df.select("id")
        if self.history is not None:
            existing_df = existing_df.union(self.history.select("id"))
        if ids:
            existing_df = existing_df.filter(col("id").between(*ids))
        new_df = _rebalance_by_day(df.join(existing_df, "id", "left_anti"), "sent_at")
        self._publish(new_df, "append", before_publishing=before_publishing)

    def put_days(self, df: DataFrame, days_to_clear: Iterable[date] = ()) -> None:
        """Overwrite every date that appears in ``df`` or is listed in ``days_to_clear``."""
        if self.history is not None:
            raise ValueError(
                "attached history cannot be changed; import it before replacing days"
            )
        self._publish(_rebalance_by_day(df, "sent_at"), "replace", days_to_clear)

    def replace_window(self, df: DataFrame, window: DateWindow) -> None:
        """Overwrite all dates in the window with ``df``. Dates with no rows in ``df`` end up empty."""
        self.put_days(df.filter(window.holds("sent_at")), window.days())

    def compact(
        self, first_open_day: date, rows_per_file: int = MAX_ROWS_PER_FILE
    ) -> list[date]:
        """Compact the dates before ``first_open_day`` that have more files than needed, and return those dates.

        The data is unchanged, and a failure at any point neither loses nor duplicates rows. The commit is rejected if
        another job has written to the table in the meantime. Superseded files written by this instance are deleted;
        the rest are reported by :meth:`leftovers`.
        """
        if not (version := self.register()):
            return []
        uncompacted_df = self.entry.partitions().filter("spec.mode <> 'compact'")
        candidates_df = uncompacted_df.selectExpr(
            "try_cast(spec.event_date AS date) AS day"
        ).filter(f"day < '{first_open_day}'")
        stats_df = self._days(
            day for (day,) in candidates_df.distinct().collect()
        ).withColumn("file", input_file_name())
        stats_df = stats_df.groupBy("event_date").agg(
            ceil(F.count("*") / rows_per_file), count_distinct("file")
        )
        if not (
            target_file_counts := {
                day: target
                for day, target, actual in stats_df.collect()
                if actual > target
            }
        ):
            return []
        file_count_map = nested_literal(
            {str(day): count for day, count in target_file_counts.items()},
            "map<string, long>",
        )
        file_bucket = pmod(
            xxhash64("id"), file_count_map[col("event_date").cast("string")]
        )
        previous_partitions = self._partition_names()
        repartitioned_df = self._days(target_file_counts).repartition(
            sum(target_file_counts.values()), "event_date", file_bucket
        )
        self._publish(repartitioned_df, "compact", after=version)
        for folder in previous_partitions - self._partition_names():
            if number_of(folder) in self._own_versions:
                (self.versions.location / folder).remove()
        self.entry.sql(
            f"ANALYZE TABLE PARTITION (version = {version + 1}) COMPUTE STATISTICS"
        )
        return sorted(target_file_counts)

    def describe_days(self) -> DataFrame:
        """Return the row count, distinct contact count, id range and file count for each stored date."""
        events_df = (
            self.read_own()
            .withColumn("file", input_file_name())
            .filter(isnotnull("event_date"))
        )
        return events_df.groupBy("event_date").agg(
            F.count("*").alias("row_count"),
            count_distinct("contact_id").alias("contact_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            count_distinct("file").alias("files"),
        )

    def leftovers(self) -> list[str]:
        """Return the directories superseded by reloads and compactions. They are unreferenced and can be deleted."""
        version = self.register()
        return (
            self.versions.unused(
                _day_partition_glob("*"), self._partition_names(), version
            )
            if version
            else []
        )

    def register(self) -> int:
        """Sync the catalog to the latest version and return that version. SQL can then query ``entry.name``."""
        with REGISTRATION_LOCK:
            latest_version = self.versions.latest()
            if latest_version not in (0, self._registered):
                self._register_up_to(latest_version)
                self._registered = latest_version
            return latest_version

    def _register_up_to(self, latest_version: int) -> None:
        """Register new versions incrementally, or recover all partitions if the catalog has no usable version."""
        self.entry.create()
        registered_version = int(self.entry.properties().get("registered_version", 0))
        if registered_version == latest_version:
            self.entry.sql("REFRESH TABLE")
            return
        if 0 < registered_version < latest_version or (
            registered_version,
            latest_version,
        ) == (0, 1):
            new_versions = range(registered_version + 1, latest_version + 1)
            new_partitions = [
                folder
                for v in new_versions
                for folder in self.versions.location.glob(_day_partition_glob(v))
            ]
            self.entry.add_partitions(new_partitions)
            if any("/mode=append/" not in folder for folder in new_partitions):
                self._drop_superseded()
        else:
            self.entry.sql("REPAIR TABLE SYNC PARTITIONS")
            self._drop_superseded()
            self.entry.sql("ANALYZE TABLE COMPUTE STATISTICS NOSCAN")
        self.entry.sql(
            f"ALTER TABLE SET TBLPROPERTIES (registered_version = {latest_version})"
        )

    def _publish(
        self,
        df: DataFrame,
        mode: str,
        days_to_clear: Iterable[date] = (),
        after: int | None = None,
        before_publishing: Check = lambda: None,
    ) -> None:
        def write_version(folder: Location) -> None:
            writer = df.sortWithinPartitions(*PARTITION_COLUMNS, *self.FILE_ORDER).write
            writer.option("maxRecordsPerFile", 0).partitionBy(
                *PARTITION_COLUMNS
            ).parquet(f"{folder.path}/mode={mode}")
            for day in days_to_clear:
                (
                    folder
                    / f"mode={mode}/{_month_partition_name(day)}/event_date={day}"
                ).make_folder()

        self._own_versions.add(
            self.versions.publish(
                write_version, after, before_publishing=before_publishing
            )
        )
        self.register()

    def _drop_superseded(self) -> None:
        version = expr("bigint(spec.version)")
        overwrite_version = when(expr("spec.mode <> 'append'"), version)
        latest_overwrite = F.max(overwrite_version).over(
            Window.partitionBy("spec.event_date")
        )
        partitions_df = self.entry.partitions().select(
            "partition", (version < latest_overwrite).alias("superseded")
        )
        self.entry.drop_partitions(
            name for name, _ in partitions_df.filter("superseded").collect()
        )

    def _partition_names(self) -> set[str]:
        return {
            row.partition
            for row in self.entry.partitions().select("partition").collect()
        }

    def _days(self, days: Iterable[date]) -> DataFrame:
        return self.read_own().filter(col("event_date").isin(list(days)))


def _rebalance_by_day(df: DataFrame, time_column: str) -> DataFrame:
    """Add the partition columns and rebalance, so small dates get one file and skewed dates are split across tasks."""
    dated_df = df.withColumns(
        {
            "event_month": truncate_to_month(time_column),
            "event_date": to_date(time_column),
        }
    )
    return dated_df.hint("rebalance", "event_date")


def _day_partition_glob(version: int | str) -> str:
    return f"version={version}/mode=*/event_month=*/event_date=*"


def _month_partition_name(day: date) -> str:
    return f"event_month={day.replace(day=1)}"
