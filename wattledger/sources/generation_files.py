"""Read raw yearly generation files (`<year>.xlsx` or `<year>.csv`) from reporting offices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    translate,
    try_element_at,
    when,
)

from wattledger.functions.numbers import parse_decimal
from wattledger.operators.ordering import top_n_per_group
from wattledger.operators.skew import join_lookup
from wattledger.schemas import GENERATION_YEARS, MONTH_COLUMNS, MONTH_NAMES, YearRange
from wattledger.scratch import materialize
from wattledger.sources.sheets import (
    STATUS_OK,
    has_any_value,
    read_sheet_blocks,
    blocks_to_table,
)

# File layout: sheet name, header row number (below the title rows) and header aliases.
GENERATION_SHEET = "Page 1 Generation and Fuel Data"
LAST_YEAR_OF_OLD_LAYOUT = 2010
OLD_HEADER_ROW = 8
NEW_HEADER_ROW = 6
HEADER_TO_COLUMN = {
    "state": "state",
    "plant state": "state",
    "aer fuel type code": "fuel_code",
    "net generation (megawatthours)": "annual_mwh",
    **{column: column for column in MONTH_COLUMNS},
    **{f"netgen_{month}": f"netgen_{month[:3]}" for month in MONTH_NAMES},
}
LINE_COLUMNS = ("state", "fuel_code", *MONTH_COLUMNS, "annual_mwh")
_FILE_NAME_PATTERN = r"(?:\A|/)([0-9]{4})\.(?:xlsx|csv)\z"


def standard_column_name(header: Column) -> Column:
    """Map a raw header to its standard column name, or null if the column is unused."""
    normalized = regexp_replace(
        translate(lower(header), "\n", " "), r"\Anetgen +", "netgen_"
    )
    entries = ", ".join(
        f"'{text}', '{column}'" for text, column in HEADER_TO_COLUMN.items()
    )
    return try_element_at(expr(f"map({entries})"), normalized)


def get_latest_deliveries(files_df: DataFrame) -> DataFrame:
    """Return the most recently received `file_id` per path, breaking ties by highest ID."""
    deliveries_df = files_df.select("file_path", "received_at", "file_id")
    newest_first = [desc("received_at"), desc("file_id")]
    return top_n_per_group(deliveries_df, ["file_path"], newest_first, 1).select(
        "file_id"
    )


def _get_superseded_ids(files_df: DataFrame) -> DataFrame:
    """Return superseded file IDs, materialized so the planner sees the usually small table size."""
    superseded_df = files_df.select("file_id").join(
        get_latest_deliveries(files_df), "file_id", "left_anti"
    )
    return materialize(
        superseded_df.withColumn("displaced", lit("superseded")), "superseded-files"
    )


def _decode_file_blocks(
    files_df: DataFrame, years: YearRange, with_rows: bool = True
) -> DataFrame:
    """Decode files without shuffling the content of misnamed, out-of-range or superseded ones."""
    skip_reason = when(isnull("year"), "bad_name").when(
        ~years.holds("year"), "out_of_range"
    )
    content_unless_skipped = when(isnull("skipped"), col("content"))
    with_year_df = (
        files_df.select("file_id", "file_path", "received_at", "content")
        .withColumn(
            "year", regexp_extract("file_path", _FILE_NAME_PATTERN, 1).try_cast("int")
        )
        .withColumn("skipped", skip_reason)
        .withColumn("content", content_unless_skipped)
    )
    flagged_df = (
        join_lookup(with_year_df, _get_superseded_ids(files_df), "file_id", "left")
        .withColumn("skipped", coalesce("displaced", "skipped"))
        .withColumn("content", content_unless_skipped)
        .drop("displaced")
    )
    is_old_layout = col("year") <= LAST_YEAR_OF_OLD_LAYOUT
    header_row = when(is_old_layout, OLD_HEADER_ROW).otherwise(NEW_HEADER_ROW)
    is_csv = col("file_path").endswith(".csv")
    blocks_df = read_sheet_blocks(
        flagged_df, [GENERATION_SHEET], header_row, is_csv, with_rows
    )
    return blocks_df.withColumn("fault", coalesce("skipped", "fault")).drop("skipped")


def build_header_map(
    files_df: DataFrame, years: YearRange = GENERATION_YEARS
) -> DataFrame:
    """Return each header cell of each readable file with its mapped `column_name`, if any."""
    return (
        _decode_file_blocks(files_df, years, with_rows=False)
        .filter(isnull("fault"))
        .select("file_id", posexplode("header").alias("index", "raw_header"))
        .filter(col("raw_header").isNotNull())
        .select(
            "file_id",
            (col("index") + 1).alias("col_no"),
            "raw_header",
            standard_column_name(col("raw_header")).alias("column_name"),
        )
    )


def decode_files(files_df: DataFrame, years: YearRange = GENERATION_YEARS) -> DataFrame:
    """Decode each file's rows and `status` in one pass, for `file_lines` and `audit_files`."""
    return blocks_to_table(
        _decode_file_blocks(files_df, years), LINE_COLUMNS, standard_column_name
    )


def file_lines(decoded_df: DataFrame) -> DataFrame:
    """Return raw plant records from valid files, leaving monthly values as strings."""
    annual_mwh = parse_decimal(col("annual_mwh")).alias("annual_mwh")
    return decoded_df.filter(has_any_value(LINE_COLUMNS)).select(
        "file_id", "row_no", "year", "state", "fuel_code", *MONTH_COLUMNS, annual_mwh
    )


def audit_files(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with its `status`, plus its `line_count` if the status is 'ok'.

    Other statuses, in order of precedence, are 'superseded', 'bad_name', 'out_of_range',
    'unreadable', 'no_sheet' and 'bad_header'.
    """
    line_count = when(col("status") == STATUS_OK, count_if(has_any_value(LINE_COLUMNS)))
    return decoded_df.groupBy(
        "file_id", "file_path", "received_at", "year", "status"
    ).agg(line_count.alias("line_count"))
