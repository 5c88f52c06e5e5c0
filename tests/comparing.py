"""Helpers for comparing DataFrames with DuckDB reference results and for inspecting Spark plans and task metrics."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from io import StringIO
from math import isclose
from pathlib import Path
from uuid import uuid4
from zlib import crc32

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from mailwake.session import settings


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        connection.create_function(
            "crc32", lambda text: crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def fetch_sorted_rows(folder: str, statement: str) -> list[tuple]:
    return sorted(_to_tuples(run_sql(folder, statement)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on ``df``, this is the final executed plan."""
    explain_conf = {"spark.sql.maxMetadataStringLength": "9999"}
    with redirect_stdout(StringIO()) as output, settings(df.sparkSession, explain_conf):
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def track_shuffle_rows_per_task(
    spark: SparkSession,
) -> AbstractContextManager[list[int]]:
    """Track shuffle records read per task. The yielded list is populated when the block exits."""
    return _track_task_metric(
        spark, lambda metrics: metrics.shuffleReadMetrics().recordsRead()
    )


def track_input_rows_per_task(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track records read from files per task. The yielded list is populated when the block exits."""
    return _track_task_metric(
        spark, lambda metrics: metrics.inputMetrics().recordsRead()
    )


def track_shuffle_bytes_per_task(
    spark: SparkSession,
) -> AbstractContextManager[list[int]]:
    """Track shuffle bytes written per task. The yielded list is populated when the block exits."""
    return _track_task_metric(
        spark, lambda metrics: metrics.shuffleWriteMetrics().bytesWritten()
    )


@contextmanager
def _track_task_metric(
    spark: SparkSession, figure: Callable[[object], int]
) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group = uuid4().hex
    metric_values = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metric_values
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = status_store.taskList(stage, 0, 10_000)
        metric_values += (
            figure(tasks.apply(i).taskMetrics().get()) for i in range(tasks.size())
        )


class ReadCounter:
    """Wraps a table to count how many times Spark scans it, as rows read divided by its row count."""

    def __init__(self, table: DataFrame):
        self._size = table.count()
        self._seen = rows_read = table.sparkSession.sparkContext.accumulator(0)
        self.rows = table.mapInArrow(
            lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
            table.schema,
        )

    @property
    def reads(self) -> float:
        return self._seen.value / self._size


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both have the same columns and rows, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_actual, exact_expected = (
        _to_tuples(table.drop_columns(float_columns)) for table in (actual, expected)
    )
    extra_rows = Counter(exact_actual) - Counter(exact_expected)
    missing_rows = Counter(exact_expected) - Counter(exact_actual)
    assert not (extra_rows or missing_rows), (
        f"{extra_rows.total()} rows too many, such as {list(extra_rows)[:3]}; "
        f"{missing_rows.total()} rows lacking, such as {list(missing_rows)[:3]}"
    )
    for name in float_columns:
        expected_by_row = dict(zip(exact_expected, expected[name].to_pylist()))
        for row, value in zip(exact_actual, actual[name].to_pylist()):
            both_non_null = value is not None and expected_by_row[row] is not None
            assert (
                isclose(value, expected_by_row[row], abs_tol=1e-12)
                if both_non_null
                else value == expected_by_row[row]
            ), (name, row)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
