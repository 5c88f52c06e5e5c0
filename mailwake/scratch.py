"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss.

Each scratch table is scoped to the innermost :func:`owned_scratch` block active when it was written. Tables written
outside any block are left in the shared directory, because a lazily evaluated result may still depend on them.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Concatenate, ParamSpec
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from mailwake.sources.locations import Location

P = ParamSpec("P")
Operator = Callable[Concatenate[DataFrame, P], DataFrame]

_OWNED_FOLDER: ContextVar[str | None] = ContextVar("owned_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="mailwake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_OWNED_FOLDER.get() or shared_folder(spark).rstrip('/')}/{label}-{uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[Location]:
    """Create a temporary directory in ``parent`` (default: the checkpoint directory) and delete it on exit."""
    temp_dir = (
        Location(spark, parent or shared_folder(spark)) / f"{label}-{uuid4().hex}"
    )
    temp_dir.make_folder()
    try:
        yield temp_dir
    finally:
        temp_dir.remove()


@contextmanager
def owned_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch tables written in the block on exit. Write or collect results before leaving the block."""
    with temporary_folder(spark, "scratch") as scratch_dir:
        token = _OWNED_FOLDER.set(scratch_dir.path)
        try:
            yield
        finally:
            _OWNED_FOLDER.reset(token)


def frees_scratch(operator: Operator[P]) -> Operator[P]:
    """Decorate an operator to materialize its result and delete its larger intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        path = new_scratch_path(df.sparkSession, "result")
        with owned_scratch(df.sparkSession):
            return materialize(operator(df, *args, **kwargs), path)

    return wrapper


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table and read it back.

    This truncates the lineage and gives later steps column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_measured(
    df: DataFrame, path: str | None = None, **figures: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the aggregate metrics in ``figures`` in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in figures.items())
    )
    return materialize(observed_df, path), observation.get
