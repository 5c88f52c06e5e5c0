"""Helpers for reading input streams and for running and replaying streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from mailwake.scratch import temporary_folder
from mailwake.session import settings
from mailwake.sources.landed import get_read_options
from mailwake.sources.locations import Location

Job = Callable[[DataFrame], DataStreamWriter]

# Keep state in RocksDB on executor disks rather than on the heap, and checkpoint only the changelog.
# These settings are skipped if the session already configures a state store provider.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Stream-stream joins use one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# On a locally mounted file system, Hadoop already writes a checksum for every file, and its default rename
# implementation spawns several processes.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def read_landed_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the files landed under ``path``, recursively, as a stream.

    By default each micro-batch reads all new files. Pulls must land atomically and in order. Set ``batch_bytes`` to
    process a backlog in batches of roughly that size. This can split a pull across batches, so use it only for
    order-independent jobs: ingest, the response feed and the engagement totals.
    """
    reader = spark.readStream.options(
        **get_read_options(file_format), recursiveFileLookup=True
    )
    if batch_bytes:
        reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.load(path, file_format, schema)


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint`` if it exists."""
    has_custom_state_store = (
        spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is not None
    )
    with settings(spark, {} if has_custom_state_store else STATE_STORE_SETTINGS):
        return writer.option("checkpointLocation", checkpoint).start()


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process all data landed since the last run, then stop."""
    start(spark, writer.trigger(availableNow=True), checkpoint).awaitTermination()


def replay(
    feed: DataFrame,
    order_by: str,
    job: Job,
    path: str,
    pulls: int = 3,
    flush: bool = False,
) -> None:
    """Replay a stored feed through a job, split into pulls of roughly equal size in ``order_by`` order.

    Use this to backfill a streaming job's output for the period before it was enabled. The pulls and the checkpoint
    are stored under ``path``, so an interrupted replay resumes on the next call. Each pull is landed only after the
    previous one is processed, so ordering does not depend on file modification times. ``flush`` appends an empty pull
    so that the job emits the windows closed by the final pull.
    """
    spark = feed.sparkSession
    base_dir = Location(spark, path)
    pending_dir = base_dir / "waiting"
    landed_dir = base_dir / "landed"
    if not pending_dir.exists():
        with temporary_folder(spark, "cutting", parent=path) as temp_dir:
            _write_pulls(feed, order_by, pulls, flush, temp_dir / "pulls")
            (temp_dir / "pulls").move_to(pending_dir)
    landed_dir.make_folder()
    with settings(spark, _replay_settings(pending_dir)):
        query = start(
            spark,
            job(read_landed_stream(spark, landed_dir.path, feed.schema)),
            (base_dir / "checkpoint").path,
        )
    try:
        query.processAllAvailable()
        for name in sorted(
            pending_dir.names(), key=lambda name: int(name.partition("=")[2])
        ):
            (pending_dir / name).move_to(landed_dir / name)
            query.processAllAvailable()
    finally:
        query.stop()


def _write_pulls(
    feed: DataFrame, order_by: str, pulls: int, flush: bool, output_dir: Location
) -> None:
    sort_key = col(order_by).cast("bigint")
    quantiles = [i / pulls for i in range(1, pulls + 1)]
    upper_bounds = (
        feed.agg(percentile_approx(sort_key, quantiles, accuracy=100)).first()[0] or []
    )
    pull_index = sum(
        ((sort_key > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    feed.withColumn("pull", pull_index).write.partitionBy("pull").parquet(
        output_dir.path
    )
    if flush or not upper_bounds:
        feed.limit(0).write.parquet((output_dir / f"pull={pulls}").path)


def _replay_settings(pulls: Location) -> dict[str, str]:
    is_mounted = pulls.file_system.getUri().getScheme() == "file"
    return {
        # No-data micro-batches are unnecessary because the next pull is always ready to advance the watermark.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        **(_MOUNTED_FOLDER_SETTINGS if is_mounted else {}),
    }
