"""Check that `assert_same_rows`, which other tests rely on, detects differences."""

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows

ROWS = {"key": ["a", "b"], "count": [1, 2], "value": [1.0, None]}


def test_ignores_row_order_and_rounding_error():
    assert_same_rows(pa.table(ROWS), [("b", 2, None), ("a", 1, 1.0 + 1e-13)])


@pytest.mark.parametrize(
    "change",
    [
        {"key": ["a", "c"]},
        {"count": [1, 3]},
        {"count": pa.array([1, 2], pa.int32())},
        {"value": [1.00001, None]},
        {"value": [1.0, 0.0]},
        {"value": [1.0, float("nan")]},
        {"extra": [0, 0]},
    ],
)
def test_fails_on_value_or_schema_mismatch(change):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(ROWS), pa.table(ROWS | change))
