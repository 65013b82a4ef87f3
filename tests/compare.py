"""Compare tables regardless of row order, and run DuckDB SQL over a directory of input tables."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    """Convert to Arrow and drop time zones from timestamps, since all of them are in UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | pd.DataFrame | list[tuple],
    rtol: float = 1e-9,
    atol: float = 1e-9,
) -> None:
    """Assert that schemas, rows and nulls match. Pandas and tuple inputs use `actual`'s schema."""
    actual = _as_arrow(actual)
    if isinstance(expected, list):
        records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(records, actual.schema)
    elif isinstance(expected, pd.DataFrame):
        expected = pa.Table.from_pandas(expected, actual.schema, preserve_index=False)
    expected = _as_arrow(expected)
    assert list(actual.schema) == list(expected.schema)
    assert actual.num_rows == expected.num_rows

    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            np.testing.assert_array_equal(
                actual_col.is_null(), expected_col.is_null(), err_msg=field.name
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=rtol, atol=atol, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            first_mismatch = next(
                (a, b) for a, b in pairs if a[field.name] != b[field.name]
            )
            raise AssertionError(f"{field.name} differs: {first_mismatch}")
