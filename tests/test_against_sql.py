"""Each query with a SQL statement of its result gives the same rows in DuckDB."""

from __future__ import annotations

import pytest

from pricepulse import jobs
from pricepulse.plans import result_sql, result_sql_names
from tests.compare import as_bag, diff, duckdb_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", result_sql_names())
def test_query_matches_result_sql(spark, name, folder):
    tables_dir = data_dir(folder)
    result = getattr(jobs, name)(spark, tables_dir)
    actual = [tuple(row) for row in result.collect()]
    expected = duckdb_rows(result_sql(name), tables_dir)
    assert as_bag(actual) == as_bag(expected), diff(actual, expected)
