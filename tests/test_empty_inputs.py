"""Test that every query handles empty input tables."""

import pytest

from tests.builders import write_inputs
from wattledger.queries.catalog import QUERIES
from wattledger.schemas import INPUT_SCHEMAS

# Reports that return a fixed number of rows regardless of the input.
FIXED_ROW_COUNTS = {
    "abs_correlation_matrix": 144,
    "cross_validated_metrics": 16,
    "describe_facts": 12,
    "describe_facts_approx": 12,
    "exploratory_report_job": 9,
    "price_model_training_job": 5,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return str(
        write_inputs(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())
        )
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(query_result, empty_dir, name):
    assert query_result(name, empty_dir).num_rows == FIXED_ROW_COUNTS.get(name, 0)
