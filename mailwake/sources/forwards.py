"""The ``deliveries`` table and the index used to prune partitions during upserts.

A re-ingested forward may already be stored under any earlier start date. To avoid a full table scan, an upsert looks
up its keys in a bucketed index that maps an 8-byte hash of each delivery ID to its partition, then reads only the
matching partitions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    substring,
    unix_seconds,
    when,
    xxhash64,
)

from mailwake import schemas
from mailwake.operators.columns import conform_to_schema
from mailwake.operators.forwards import (
    FORWARD_KEY,
    STORED_FORWARDS_SCHEMA,
    upsert_stored_forwards,
)
from mailwake.operators.joins import KeyBloomFilter
from mailwake.periods import DateWindow
from mailwake.session import MAX_PUSHDOWN_VALUES, cached, run_pipelined
from mailwake.sources.catalog import BucketedTable
from mailwake.sources.versioned import Check, VersionedTable

# Sentinel ``start_date`` for a partition that holds a full month of imported history.
WHOLE_MONTH = "all"

_PARTITION_SCHEMA = schemas.build_string_schema(["start_month", "start_date"])
_INDEX_SCHEMA = schemas.extend_schema(_PARTITION_SCHEMA, delivery_hash=schemas.LONG)

# The index is sorted, so small Parquet pages let a pushed-down IN filter read only a few kilobytes per delivery.
_INDEX_OPTIONS = {"parquet.page.row.count.limit": 256}


class ForwardTable:
    """Forwards partitioned by UTC start month and date. Reads return the ``initial`` rows until the first write.

    Imported history is partitioned by month only. A month is split into daily partitions when first upserted into.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        self.spark = spark
        self.table = VersionedTable(
            spark, path, STORED_FORWARDS_SCHEMA, initial, _PARTITION_SCHEMA
        )
        self.index = BucketedTable(
            spark,
            f"{path}_index",
            _INDEX_SCHEMA,
            "delivery_hash",
            options=_INDEX_OPTIONS,
        )

    def read(self, window: DateWindow | None = None) -> DataFrame:
        """Read all stored forwards, or those within ``window``, scanning only its daily and monthly partitions."""
        if window is None:
            return self.table.read().select(schemas.DELIVERIES.names)
        tz_margin = timedelta(
            days=self.spark.conf.get("spark.sql.session.timeZone") != "UTC"
        )
        days = DateWindow(window.start - tz_margin, window.end + tz_margin).days()
        partitions = {
            _partition_name(f"{day:%Y-%m}", date_value)
            for day in days
            for date_value in (day, WHOLE_MONTH)
        }
        return (
            self.table.read(only=partitions)
            .filter(window.holds("start_ts"))
            .select(schemas.DELIVERIES.names)
        )

    def adopt(self, history_df: DataFrame) -> None:
        """Overwrite the table with the given historical rows."""
        partitioned_df = _add_partition_columns(history_df, by_day=lit(False))
        self._add_to_index(partitioned_df)
        self.table.rewrite(lambda _: partitioned_df)

    def upsert(
        self, updates_df: DataFrame, before_publishing: Check = lambda: None
    ) -> None:
        """Upsert rows with unique keys, rewriting only their target partitions and those holding the same deliveries.

        The index is published first, so an interrupted job may leave extra index entries but never missing ones.
        """
        version = self.table.version()
        with cached(updates_df):
            updates_df = _add_partition_columns(
                conform_to_schema(updates_df, STORED_FORWARDS_SCHEMA)
            )
            partition_counts = (
                updates_df.groupBy(*_PARTITION_SCHEMA.names).count().collect()
            )
            if not version:
                affected_partitions, existing_df = set(), self.table.read(version)
                by_day, unindexed_df = (
                    _start_date_label().isin([day for _, day, _ in partition_counts]),
                    existing_df,
                )
            elif partition_counts:
                affected_partitions = {
                    _partition_name(month, date_value)
                    for month, day, _ in partition_counts
                    for date_value in (day, WHOLE_MONTH)
                }
                affected_partitions |= self._places_of(
                    updates_df,
                    is_few=sum(count for *_, count in partition_counts)
                    <= MAX_PUSHDOWN_VALUES,
                )
                affected_partitions &= self.table.partitions(version)
                existing_df = self.table.read(version, only=affected_partitions)
                by_day, unindexed_df = lit(True), existing_df.filter(
                    col("start_date") == WHOLE_MONTH
                )
            else:
                return

            def update_index(_: Check) -> None:
                self._add_to_index(
                    updates_df.unionByName(_add_partition_columns(unindexed_df, by_day))
                )

            def publish_partitions(wait_for_index: Check) -> None:
                def run_pre_publish_checks() -> None:
                    wait_for_index()
                    before_publishing()

                bloom_filter = KeyBloomFilter(updates_df, FORWARD_KEY)
                unchanged_df = bloom_filter.not_in(existing_df).select(
                    STORED_FORWARDS_SCHEMA.names
                )
                merged_df = _add_partition_columns(
                    unchanged_df.union(
                        upsert_stored_forwards(
                            bloom_filter.maybe_in(existing_df), updates_df
                        )
                    ),
                    by_day,
                )
                self.table.replace_partitions(
                    merged_df,
                    version,
                    affected_partitions,
                    before_publishing=run_pre_publish_checks,
                )

            run_pipelined(self.spark, [update_index, publish_partitions], at_once=2)

    def compact_index(self) -> None:
        """Deduplicate the index and compact the small files that each upsert adds to it."""
        self.index.compact(lambda index_df: index_df.distinct())

    def leftovers(self) -> list[str]:
        return [*self.table.leftovers(), *self.index.leftovers()]

    def _places_of(self, updates_df: DataFrame, is_few: bool) -> set[str]:
        """Look up the partitions that may contain the given deliveries.

        Small key sets are pushed down to the index scan to skip buckets and pages. Large ones use a bucketed join.
        """
        hashes_df = updates_df.select(_delivery_hash())
        index_df = self.index.read()
        if is_few:
            matched_df = index_df.filter(
                col("delivery_hash").isin({value for (value,) in hashes_df.collect()})
            )
        else:
            matched_df = index_df.join(
                self.index.aligned(hashes_df.distinct()), "delivery_hash", "left_semi"
            )
        return {
            _partition_name(*row)
            for row in matched_df.select(_PARTITION_SCHEMA.names).distinct().collect()
        }

    def _add_to_index(self, df: DataFrame) -> None:
        self.index.append(
            lambda _: df.select(*_PARTITION_SCHEMA.names, _delivery_hash()).distinct()
        )


def _delivery_hash() -> Column:
    return xxhash64("delivery_id").alias("delivery_hash")


def _start_date_label() -> Column:
    day = date_from_unix_date(
        floor(unix_seconds("start_ts") / timedelta(days=1).total_seconds()).cast("int")
    )
    return coalesce(day.cast("string"), lit("unknown"))


def _add_partition_columns(df: DataFrame, by_day: Column | None = None) -> DataFrame:
    day = (
        _start_date_label()
        if by_day is None
        else when(by_day, _start_date_label()).otherwise(WHOLE_MONTH)
    )
    return df.withColumns(
        {
            "start_month": substring(_start_date_label(), 1, len("yyyy-MM")),
            "start_date": day,
        }
    )


def _partition_name(month: str, day: object) -> str:
    return f"start_month={month}/start_date={day}"
