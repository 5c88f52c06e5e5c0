"""Spark session configuration required by the jobs, and session-level utilities."""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from threading import Lock
from typing import TypeVar
from zipfile import ZipFile

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, spark_partition_id
from pyspark.sql.types import StructType

# Maximum size of an IN list whose values are checked individually against each Parquet page's min/max statistics.
MAX_PUSHDOWN_VALUES = 500

SQL_SETTINGS = {
    # Adaptive query execution splits partitions skewed by hot contact keys and sizes output files.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Opening a file costs more than writing a low-volume day's rows, so parallelize even small writes across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Sorting long string IDs dominates a sort-merge join; use a shuffled hash join when every partition is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The default INT96 encoding has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHDOWN_VALUES),
    # Add each new partition's size to the catalog's table statistics, which are used for join planning.
    "spark.sql.statistics.size.autoUpdate.enabled": "true",
    # Push type and timestamp filters down to the provider's page-fetch function.
    "spark.sql.python.filterPushdown.enabled": "true",
}

MAX_CONCURRENT_JOBS = 8

T = TypeVar("T")

_SHIP_LIBRARY_LOCK = Lock()


def configure_session(spark: SparkSession, time_zone: str = "UTC") -> SparkSession:
    """Apply ``SQL_SETTINGS`` to the session. ``time_zone`` controls day boundaries and timestamp formatting."""
    for name, value in {
        **SQL_SETTINGS,
        "spark.sql.session.timeZone": time_zone,
    }.items():
        spark.conf.set(name, value)
    return spark


def build_session(
    settings: Mapping[str, str] | None = None, time_zone: str = "UTC"
) -> SparkSession:
    """Get or create a configured session. The master and resources come from ``spark-submit`` or ``settings``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("mailwake").config(
        map={**defaults, **(settings or {})}
    )
    return configure_session(builder.getOrCreate(), time_zone)


def ship_library(spark: SparkSession) -> None:
    """Distribute the package source to the executors once per application, so it need not be installed there."""
    package_dir = Path(__file__).parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-source.zip"
    )
    with _SHIP_LIBRARY_LOCK:
        if package_dir.is_dir() and not archive_path.exists():
            archive_path.parent.mkdir(exist_ok=True)
            with ZipFile(archive_path, "w") as zip_file:
                for module in package_dir.rglob("*.py"):
                    zip_file.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            spark.sparkContext.addPyFile(str(archive_path))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in the block keep the overrides."""
    previous_values = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal column from nested lists and dicts, which may contain dates and timestamps."""
    json_text = json.dumps(value, default=lambda dt: dt.isoformat())
    return from_json(lit(json_text), data_type, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so reading it does not start a Python worker.

    Columns missing from a row are null.
    """
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(list(rows), f"array<{schema.simpleString()}>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_literal_df(spark, [], schema).limit(0)


def add_optimizer_barrier(rows: DataFrame) -> DataFrame:
    """Add an always-true, nondeterministic predicate that the optimizer cannot move filters or joins across."""
    return rows.filter(spark_partition_id() >= 0)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for at least the duration of the block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`cached`, but eager, so that branches of one plan do not each try to populate the cache."""
    with cached(rows):
        rows.count()
        yield rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so one action's stragglers do not leave the cluster idle.

    All actions run to completion before the first error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession,
    steps: Iterable[Callable[[Callable[[], object]], None]],
    at_once: int,
) -> None:
    """Start steps in order, running at most ``at_once`` concurrently. No new steps start once a failure is seen.

    Each step receives a callback that blocks until the previous step finishes and re-raises its error.
    """
    pool = ThreadPoolExecutor(at_once)
    wait_fns: list[Callable[[], object]] = [lambda: None]
    try:
        for step in steps:
            if len(wait_fns) > at_once:
                wait_fns[-at_once]()
            wait_fns.append(
                pool.submit(
                    copy_context().run,
                    inheritable_thread_target(spark)(step),
                    wait_fns[-1],
                ).result
            )
        for wait_fn in wait_fns:
            wait_fn()
    finally:
        pool.shutdown()
