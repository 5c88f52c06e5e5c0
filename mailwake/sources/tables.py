"""Read tables from a directory using their declared schemas."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailwake import schemas
from mailwake.sources.landed import read_landed


class ProviderTables(Protocol):
    """The raw tables extracted from the email provider."""

    activity_feed: DataFrame
    delivery_feed: DataFrame
    contact_profiles: DataFrame
    messages: DataFrame


class _TableDescriptor:
    def __init__(self, schema: StructType):
        self.schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(
        self, instance: "TableFolder | None", owner: type
    ) -> "DataFrame | _Table":
        if instance is None:
            return self
        return read_landed(
            instance.spark,
            instance.path_of(self.name),
            self.schema,
            instance.file_format,
        )


class TableFolder:
    """Exposes each ``<name>.<format>`` file or directory as an attribute that is re-read on every access.

    Tables that are never accessed need not exist.
    """

    activity_feed = _TableDescriptor(schemas.ACTIVITY_FEED)
    delivery_feed = _TableDescriptor(schemas.DELIVERY_FEED)
    contact_profiles = _TableDescriptor(schemas.CONTACT_PROFILES)
    messages = _TableDescriptor(schemas.MESSAGES)
    landed_lines = _TableDescriptor(schemas.LANDED_LINES)
    activities = _TableDescriptor(schemas.ACTIVITIES)
    deliveries = _TableDescriptor(schemas.DELIVERIES)
    contacts = _TableDescriptor(schemas.CONTACTS)
    legacy_reporting = _TableDescriptor(schemas.LEGACY_REPORTING)
    load_log = _TableDescriptor(schemas.LOAD_LOG)

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.file_format = file_format

    def path_of(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.{self.file_format}"
