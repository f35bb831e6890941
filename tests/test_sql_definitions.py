"""Test that each named query with a SQL definition returns exactly the columns and rows of that definition."""

import pytest
from pyspark.sql import DataFrameWriter

from ridemill.catalog import named_queries
from ridemill.definitions import has_sql_definition, sql_definition
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if has_sql_definition(query)
}


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of a query's intermediate writes, which do not appear in its final plan."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    return plans


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, data_dir, written_plans, name):
    result = QUERIES_WITH_SQL[name](spark, data_dir)
    plans = "".join([*written_plans, get_physical_plan(result)])
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "Python")
        if node in plans
    ]
    assert_matches_sql(result, data_dir, sql_definition(QUERIES_WITH_SQL[name]))
