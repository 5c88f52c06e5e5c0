"""DataFrame helpers for session configuration, materialization, size-checked broadcasts and let bindings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    lit,
    make_valid_utf8,
    transform,
)

from mailwake.scratch import materialize, materialize_measured
from mailwake.session import configure_session, settings

# Each row is a full document, so the default batch sizes would use hundreds of megabytes per task.
TEXT_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

BROADCAST_THRESHOLD_BYTES = 16 << 20


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's session settings, plus smaller batch sizes for long texts."""
    for name, value in TEXT_SETTINGS.items():
        spark.conf.set(name, value)
    return configure_session(spark)


def store(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files, which are no longer needed."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize(df, path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize like :func:`store` and also return the given aggregate metrics, which are 0 for empty input."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        materialized, metric_values = materialize_measured(df, **metrics)
    return materialized, {name: metric_values.get(name) or 0 for name in metrics}


def materialize_lookup_table(df: DataFrame, row_bytes: int | Column) -> DataFrame:
    """Materialize a narrow lookup table and broadcast it if small, so joining it to texts does not shuffle them.

    The broadcast hint is added only if the measured size is at most ``BROADCAST_THRESHOLD_BYTES``. Larger tables are
    shuffled as usual.
    """
    materialized, metrics = materialize_with_metrics(df, bytes=F.sum(lit(row_bytes)))
    return (
        broadcast(materialized)
        if metrics["bytes"] <= BROADCAST_THRESHOLD_BYTES
        else materialized
    )


def sanitize_text(column: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
