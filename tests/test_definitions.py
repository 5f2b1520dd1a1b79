"""Check each query that has a SQL definition against that SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from sensorlake.definitions import load_definition, is_defined
from sensorlake.reports import discover_queries
from tests.support.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_sql,
)

QUERIES = {
    name: query for name, query in discover_queries().items() if is_defined(name)
}
# Physical operators that compare every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class QueryRun(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def _guard_df(df: DataFrame) -> DataFrame:
    plan = get_physical_plan(df.alias("inspected"))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan], plan
    return df


@pytest.fixture(scope="module", autouse=True)
def _guard_stored_steps(spark):
    """Check the plan of every write and checkpoint too, since materializing truncates the result's lineage."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            df_class, "checkpoint", lambda df: checkpoint(_guard_df(df))
        )
        monkeypatch.setattr(
            df_class, "write", property(lambda df: write(_guard_df(df)))
        )
        yield


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    """Run the selected queries concurrently, since query planning dominates runtime on small tables."""

    def run_query(name: str) -> QueryRun:
        result_df = _guard_df(QUERIES[name](spark.newSession(), data_dir))
        return QueryRun(result_df.columns, collect_rows(result_df))

    tests = [item for item in request.session.items if item.module is request.module]
    selected_names = {item.callspec.params["name"] for item in tests}
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_query, name) for name in QUERIES if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(runs, data_dir, name):
    expected_columns, expected_rows = run_sql(data_dir, load_definition(name))
    actual = runs[name].result()
    assert actual.columns == expected_columns
    assert_same_rows(actual.rows, expected_rows)
