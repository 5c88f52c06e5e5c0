"""Tests that each query with reference SQL returns the same rows as that SQL, on sample and edge-case tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from mailwake.queries.catalogue import CATALOGUE
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently in separate sessions, since one small query leaves most cores idle."""

    def run_query(name: str, folder: str) -> pa.Table:
        return CATALOGUE[name].run(spark.newSession(), folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, query in CATALOGUE.items() if query.sql]
)
@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_query_matches_reference_sql(request, results, name, tables):
    actual = results[name, tables].result()
    expected = run_sql(request.getfixturevalue(tables), CATALOGUE[name].sql)
    assert_same_rows(actual, expected)
    assert list(map(kind_of, actual.schema.types)) == list(
        map(kind_of, expected.schema.types)
    )
    assert len(actual) > 0 or tables != "sample_folder"


def kind_of(data_type: pa.DataType) -> str:
    """Normalize an Arrow type for comparison across engines.

    DuckDB widens integer sums to decimals, and its time zone names differ from Spark's.
    """
    is_integer = pa.types.is_integer(data_type) or pa.types.is_decimal(data_type)
    return "integer" if is_integer else str(data_type).partition("[")[0]
