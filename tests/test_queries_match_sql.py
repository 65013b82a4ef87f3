"""Test that each query with reference SQL returns the same columns, types and rows as that SQL."""

import pytest

from tests.catalog import SQL
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(query_result, data_dir, name):
    assert_same_rows(query_result(name, data_dir), run_sql(SQL[name], data_dir))
