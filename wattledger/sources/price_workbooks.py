"""Read raw price workbooks from retail desks, each with a price sheet and a state code sheet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, max_by, when

from wattledger.functions.numbers import parse_decimal, parse_integer
from wattledger.functions.reshape import pushdown_barrier
from wattledger.sources.sheets import (
    STATUS_OK,
    has_any_value,
    read_sheet_blocks,
    blocks_to_table,
)

# Required headers in the first row of each sheet.
SHEET_HEADERS = {
    "prices": (
        "year",
        "month",
        "stateDescription",
        "sectorName",
        "price",
        "customers",
        "revenue",
        "sales",
    ),
    "codes": ("State", "shorthand"),
}


def decode_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Decode both sheets of every workbook in one pass, as input to the functions below."""
    return read_sheet_blocks(
        workbooks_df.select("workbook_id", "file_path", "content"), list(SHEET_HEADERS)
    )


def _extract_sheet(decoded_df: DataFrame, sheet: str) -> DataFrame:
    return blocks_to_table(
        decoded_df.filter(col("sheet") == sheet), SHEET_HEADERS[sheet]
    )


def audit_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return one row per workbook and sheet with its `status`, plus its `row_count` if 'ok'.

    Other statuses are 'unreadable', 'no_sheet' and 'bad_header'.
    """
    prices_audit_df, codes_audit_df = (
        _extract_sheet(decoded_df, sheet)
        .groupBy("workbook_id", "file_path", lit(sheet).alias("sheet"), "status")
        .agg(
            when(col("status") == STATUS_OK, count_if(has_any_value(headers))).alias(
                "row_count"
            )
        )
        for sheet, headers in SHEET_HEADERS.items()
    )
    return prices_audit_df.unionByName(codes_audit_df)


def find_unusable_sheets(decoded_df: DataFrame) -> DataFrame:
    """Return the sheets that cause their workbook to be rejected, each with a `reason`."""
    invalid_df = audit_workbooks(decoded_df).filter(col("status") != STATUS_OK)
    return invalid_df.selectExpr(
        "workbook_id", "file_path", "sheet", "status AS reason"
    )


def extract_prices(decoded_df: DataFrame) -> DataFrame:
    """Return price rows in the raw price table's schema, plus `workbook_id` and `row_no`."""
    typed_cols = pushdown_barrier(
        *[parse_integer(col(name)).alias(name) for name in ("year", "month")],
        col("stateDescription").alias("state_description"),
        col("sectorName").alias("sector_name"),
        *[
            parse_decimal(col(name)).alias(name)
            for name in ("price", "customers", "revenue")
        ],
        parse_decimal(col("sales")).alias("sales_gwh"),
    )
    return _extract_sheet(decoded_df, "prices").select(
        "workbook_id", "row_no", typed_cols
    )


def extract_state_codes(decoded_df: DataFrame) -> DataFrame:
    """Return each workbook's state codes, keeping the last complete row per state name."""
    return (
        _extract_sheet(decoded_df, "codes")
        .dropna(subset=list(SHEET_HEADERS["codes"]))
        .groupBy("workbook_id", col("State").alias("state_name"))
        .agg(max_by("shorthand", "row_no").alias("shorthand"))
    )
