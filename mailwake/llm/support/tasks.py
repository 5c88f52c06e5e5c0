"""Run this package's Python code on executors, one Arrow batch at a time."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from mailwake.session import ship_library
from mailwake.sources.locations import Location


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow record batch of the DataFrame."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: map(func, batches), schema)


def with_batch_columns(
    df: DataFrame, func: Callable[..., pa.RecordBatch], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns that ``func`` computes from Arrow arrays of ``inputs``, with one output row per input row.

    Only the input columns are serialized to Python. Existing columns with the same name as a new one are replaced.
    """
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)

    @arrow_udf(output_schema)
    def compute_columns(*arrays: pa.Array) -> pa.Array:
        return func(*arrays).to_struct_array()

    temp_col = f"_{uuid4().hex}"
    new_columns = {name: col(temp_col)[name] for name in output_schema.names}
    return (
        df.withColumn(temp_col, compute_columns(*inputs))
        .withColumns(new_columns)
        .drop(temp_col)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it. Tasks would treat a path without a scheme as local."""
    location = Location(spark, path)
    return location.file_system.makeQualified(location.hadoop_path).toString()


def is_mounted(path: str) -> bool:
    return urlsplit(path).scheme in ("", "file")


def open_file(path: str, mapped: bool = False) -> pa.NativeFile:
    """Open a file on shared storage from a task. If ``mapped``, files on a mounted file system are memory-mapped."""
    file_system, fs_path = _resolve_filesystem(path, mapped)
    return file_system.open_input_file(fs_path)


@contextmanager
def publish_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file from a task and rename it on completion, so that retries are idempotent."""
    file_system, fs_path = _resolve_filesystem(path)
    directory = fs_path.rpartition("/")[0]
    temp_path = f"{directory}/_draft-{uuid4().hex}"
    file_system.create_dir(directory)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def _resolve_filesystem(path: str, mapped: bool = False) -> tuple[FileSystem, str]:
    if is_mounted(path):
        return LocalFileSystem(use_mmap=mapped), str(
            Path(path.removeprefix("file:")).absolute()
        )
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
