"""Read price levels and census counts from the manually maintained lookup workbook."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from wattledger.errors import InputError
from wattledger.functions.numbers import parse_decimal, parse_integer
from wattledger.schemas import CENSUS_COUNTS
from wattledger.sources.sheets import (
    STATUS_OK,
    has_any_value,
    read_sheet_blocks,
    blocks_to_table,
)

INFLATION_SHEET = "Sheet1"
CENSUS_SHEET = "Sheet2"


def _read_required_sheet(
    workbook_df: DataFrame,
    sheet: str,
    required_cols: Sequence[str],
    header_mapper: Callable[..., Column] | None = None,
) -> DataFrame:
    sheet_df = blocks_to_table(
        read_sheet_blocks(workbook_df.select("content"), [sheet]),
        required_cols,
        header_mapper,
    )
    invalid_row = sheet_df.filter(col("status") != STATUS_OK).first()
    if invalid_row is not None:
        raise InputError(
            f"cannot use sheet {sheet} of the lookup workbook: {invalid_row.status}"
        )
    return sheet_df.filter(has_any_value(required_cols))


def read_inflation(workbook_df: DataFrame, sheet: str = INFLATION_SHEET) -> DataFrame:
    """Read the `inflation` table from a sheet with the headers 'year' and 'adj'."""
    return _read_required_sheet(workbook_df, sheet, ["year", "adj"]).select(
        parse_integer(col("year")).alias("year"), parse_decimal(col("adj")).alias("adj")
    )


def read_census(workbook_df: DataFrame, sheet: str = CENSUS_SHEET) -> DataFrame:
    """Read the `census` table from a sheet's first four columns, ignoring their header names."""
    columns = ["state", *CENSUS_COUNTS]
    sheet_df = _read_required_sheet(
        workbook_df, sheet, columns, lambda _, index: get(lit(columns), index)
    )
    return sheet_df.select(
        "state",
        *[parse_integer(col(name), "long").alias(name) for name in CENSUS_COUNTS],
    )
