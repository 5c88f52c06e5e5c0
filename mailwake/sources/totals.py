"""Aggregate tables with one row per key, updated incrementally by merging batches of events."""

from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from mailwake import schemas
from mailwake.operators.joins import filter_affected_partitions
from mailwake.scratch import owned_scratch
from mailwake.session import cached
from mailwake.sources.versioned import VersionedTable


@dataclass(frozen=True)
class KeyPartitioning:
    """Hash partitioning for totals: the number of message buckets, and of contact buckets within each.

    A batch typically covers a few recent mailings but arbitrary contacts, so partition pruning during a merge comes
    mainly from the message buckets. Use more of them as the table grows.
    """

    messages: int = 64
    contacts: int = 4

    def number(self) -> Column:
        message_bucket = pmod(xxhash64("message_id"), lit(self.messages))
        return message_bucket * self.contacts + pmod(
            xxhash64("contact_id"), lit(self.contacts)
        )


class TotalsTable:
    """An aggregate table whose key includes ``contact_id`` and ``message_id``, partitioned by ``key_group``.

    Reads return the ``initial`` rows until the first merge. The ``groups`` partitioning is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        initial: DataFrame | None = None,
        groups: KeyPartitioning = KeyPartitioning(),
    ):
        self.table = VersionedTable(
            spark, path, schema, initial, schemas.build_schema(key_group=schemas.LONG)
        )
        self.groups = groups

    def read(self) -> DataFrame:
        return self.table.read().drop("key_group")

    def merge(
        self,
        events_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: str | int,
    ) -> bool:
        """Overwrite the affected partitions with ``merge_fn(existing totals, events_df)``. Others are not read.

        Counts are additive, so each batch is merged only once; returns False if it was already merged. ``batch_id``
        is either a name or an increasing streaming batch id, and is committed atomically with the data.
        """
        version = self.table.version()
        metadata = self.table.versions.note(version) or {
            "groups": astuple(self.groups),
            "names": [],
            "number": -1,
        }
        if batch_id in (*metadata["names"], metadata["number"]):
            return False
        if isinstance(batch_id, str):
            metadata["names"].append(batch_id)
        elif batch_id > metadata["number"]:
            metadata["number"] = batch_id
        else:
            raise ValueError(
                f"{self.table.versions.location.path} was filled from another checkpoint"
            )
        key_group = KeyPartitioning(*metadata["groups"]).number()
        existing_df = self.table.read(version)
        with cached(events_df), owned_scratch(events_df.sparkSession):
            if version:
                existing_df = filter_affected_partitions(
                    existing_df,
                    events_df.withColumn("key_group", key_group),
                    "key_group",
                )
            merged_df = merge_fn(existing_df.drop("key_group"), events_df)
            self.table.replace_partitions(
                merged_df.withColumn("key_group", key_group), version, note=metadata
            )
        return True

    def leftovers(self) -> list[str]:
        return self.table.leftovers()
