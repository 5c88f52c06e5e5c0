"""External Spark catalog tables over published versions, used for bucketing metadata and table statistics.

The directories are the source of truth. A session without a persistent metastore registers each table on first read.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property
from hashlib import sha256
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mailwake import schemas
from mailwake.operators.columns import conform_to_schema
from mailwake.session import add_optimizer_barrier, create_empty_df
from mailwake.sources.locations import Location
from mailwake.sources.versioned import Transform, VersionStore, retry_on_conflict

# Held while syncing a catalog entry with its directories, which takes several SQL statements.
REGISTRATION_LOCK = RLock()


class CatalogEntry:
    """An external table in the current database, named after its directory. Partition names are ``column=value/...``."""

    def __init__(
        self,
        location: Location,
        schema: StructType,
        partitions: StructType,
        bucket_clause: str = "",
    ):
        self.location = location
        self.schema = StructType(schema.fields + partitions.fields)
        self.layout = f"PARTITIONED BY ({', '.join(partitions.names)}) {bucket_clause}"

    @cached_property
    def name(self) -> str:
        digest = sha256(f"{self.location.uri} {self.layout}".encode()).hexdigest()[:16]
        return (
            f"mailwake_{re.sub('[^a-z0-9]', '_', self.location.name.lower())}_{digest}"
        )

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, inserting this table's name after the first ``TABLE`` keyword."""
        return self.location.spark.sql(
            statement.replace("TABLE", f"TABLE {self.name}", 1)
        )

    def create(self) -> None:
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in self.schema
        )
        self.location.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet {self.layout} "
            f"LOCATION {_quote_sql_string(self.location.uri)}"
        )

    def read(self) -> DataFrame:
        return self.location.spark.table(self.name)

    def properties(self) -> dict[str, str]:
        return dict(
            self.location.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        )

    def partitions(self) -> DataFrame:
        """Return each registered ``partition`` with its values as a ``spec`` map, without accessing any files."""
        partitions_df = self.location.spark.sql(f"SHOW PARTITIONS {self.name}")
        return partitions_df.selectExpr(
            "partition", "str_to_map(partition, '/', '=') AS spec"
        )

    def add_partitions(self, names: Iterable[str]) -> None:
        if specs := [
            f"{_partition_spec(name)} LOCATION {_quote_sql_string(f'{self.location.uri}/{name}')}"
            for name in names
        ]:
            self.sql(f"ALTER TABLE ADD IF NOT EXISTS {' '.join(specs)}")

    def drop_partitions(self, names: Iterable[str]) -> None:
        """Drop partitions from the catalog. The table is external, so their files are not deleted."""
        if specs := list(map(_partition_spec, names)):
            self.sql(f"ALTER TABLE DROP IF EXISTS {', '.join(specs)}")


class BucketedTable:
    """An appendable table bucketed and sorted by ``key``, so joins on that key do not shuffle it.

    Reads return the ``initial`` rows until the first write. Each full rewrite sets the bucket count to the session's
    number of shuffle partitions. ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        initial: DataFrame | None = None,
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.key = key
        self.initial = initial
        self.options = options or {}
        self.versions = VersionStore(spark, path)
        self._registered = 0

    def read(self) -> DataFrame:
        """Return a snapshot of the latest version, unaffected by later writes."""
        return self._read(self.versions.latest())

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the buckets, so Spark does not shuffle the table to match a side with more partitions."""
        num_buckets = self.versions.note(self.versions.latest()).get("buckets")
        return (
            add_optimizer_barrier(df.repartition(num_buckets, self.key))
            if num_buckets
            else df
        )

    def append(self, get_new_rows: Callable[[DataFrame], DataFrame | None]) -> None:
        """Append the rows, if any, that ``get_new_rows`` returns for the current table. Retry on a write conflict."""

        def try_append() -> None:
            version = self.versions.latest()
            existing_df = self._read(version)
            if (new_df := get_new_rows(existing_df)) is not None:
                self._publish(
                    new_df if version else existing_df.unionByName(new_df),
                    version,
                    self.versions.note(version),
                )

        retry_on_conflict(try_append)

    def rewrite(self, transform: Transform) -> None:
        """Overwrite the table with the result of applying ``transform`` to it."""
        version = self.versions.latest()
        self._publish(transform(self._read(version)), version, {})

    def compact(self, transform: Transform = lambda df: df) -> None:
        """Compact the table to one file per bucket, unless nothing was appended since the last full rewrite."""
        version = self.versions.latest()
        if self.versions.note(version).get("first", 0) < version:
            self.rewrite(transform)

    def leftovers(self) -> list[str]:
        """List the obsolete versions that precede the last full rewrite."""
        return self.versions.unused(
            "version=*", (), self.versions.note(self.versions.latest()).get("first", 0)
        )

    def _read(self, version: int) -> DataFrame:
        if not version:
            return (
                create_empty_df(self.spark, self.schema)
                if self.initial is None
                else conform_to_schema(self.initial, self.schema)
            )
        metadata = self.versions.note(version)
        bucket_clause = f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {metadata['buckets']} BUCKETS"
        entry = CatalogEntry(
            self.versions.location,
            self.schema,
            schemas.build_schema(version=schemas.LONG),
            bucket_clause,
        )
        with REGISTRATION_LOCK:
            if new_versions := range(
                max(self._registered + 1, metadata["first"]), version + 1
            ):
                entry.create()
                entry.add_partitions(f"version={number}" for number in new_versions)
                self._registered = version
        return (
            entry.read()
            .filter(col("version").between(metadata["first"], version))
            .drop("version")
        )

    def _publish(self, df: DataFrame, after: int, metadata: dict) -> None:
        metadata = metadata or {
            "first": after + 1,
            "buckets": int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        }

        def write_buckets(output_dir: Location) -> None:
            """Write through a temporary external table, because Spark only supports bucketed writes to tables."""
            staging_table = f"mailwake_staged_{uuid4().hex}"
            writer = (
                conform_to_schema(df, self.schema)
                .repartition(metadata["buckets"], self.key)
                .write.options(**self.options)
            )
            writer.bucketBy(metadata["buckets"], self.key).sortBy(self.key).saveAsTable(
                staging_table, "parquet", path=output_dir.uri
            )
            df.sparkSession.sql(f"DROP TABLE {staging_table}")

        self.versions.publish(write_buckets, after, metadata)


def _partition_spec(partition: str) -> str:
    levels = (level.partition("=") for level in partition.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_sql_string(value)}' for column, _, value in levels)})"


def _quote_sql_string(text: str) -> str:
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"
