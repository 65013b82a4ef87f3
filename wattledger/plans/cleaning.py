"""Cleaning jobs that write clean tables from raw tables, yearly files or price workbooks.

Invalid rows and unusable files never fail a run. They go to `quarantine/` intact, with a reason.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wattledger.functions.numbers import row_total
from wattledger.operators import generation, prices
from wattledger.operators.plant_lines import clean_lines, invalid_lines
from wattledger.plans.dataset import EnergyData
from wattledger.schemas import FUELS, GENERATION_YEARS, PRICE_YEARS, YearRange
from wattledger.scratch import materialize
from wattledger.sources import generation_files, price_workbooks
from wattledger.sources.inputs import check_unique_key
from wattledger.sources.sheets import STATUS_OK
from wattledger.sources.store import Store

CLEANING_INPUTS = ("generation_raw", "fuel_types", "prices_raw", "state_codes")


def _build_generation_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Build the three generation tables from a single pass over the plant lines."""
    totals_df = materialize(generation.fuel_totals(lines), "fuel-totals")
    return {
        "fuel_monthly": generation.fuel_monthly(totals_df),
        "state_annual": generation.state_annual(totals_df),
        "state_monthly": generation.state_monthly(totals_df),
    }


def clean_tables(data: EnergyData, store: Store) -> None:
    """Write `fuel_monthly`, `state_annual`, `state_monthly` and `clean_prices`."""
    data.check(*CLEANING_INPUTS)
    fuel_types = data.input("fuel_types")
    check_unique_key(fuel_types, "fuel_code")
    check_unique_key(data.input("state_codes"), "state_name")
    store.write_all(
        {
            **_build_generation_tables(data.lines),
            "clean_prices": data.prices,
            "quarantine/lines": invalid_lines(
                data.input("generation_raw"), fuel_types, data.years
            ),
            "quarantine/prices": prices.prices_with_invalid_date(
                data.input("prices_raw")
            ),
        }
    )


def summarize_clean_tables(store: Store) -> DataFrame:
    """Compute control totals for the four clean tables: row count and sum per subject and year."""
    table_specs = {
        "fuel_monthly": ("fuel_category", "year(date)", ["mwh"]),
        "state_annual": ("state", "year", FUELS),
        "state_monthly": ("state", "year(date)", FUELS),
        "clean_prices": ("state", "year(date)", ["price"]),
    }
    table_dfs = [
        store.read(name)
        .withColumn("value", row_total(value_cols))
        .selectExpr(
            f"'{name}' AS table_name",
            f"{subject} AS subject",
            f"{year} AS year",
            "value",
        )
        for name, (subject, year, value_cols) in table_specs.items()
    ]
    return (
        reduce(DataFrame.unionByName, table_dfs)
        .groupBy("table_name", "subject", "year")
        .agg(count("*").alias("row_count"), F.sum("value").alias("value_sum"))
    )


def clean_generation_files(
    files: DataFrame,
    fuel_types: DataFrame,
    store: Store,
    years: YearRange = GENERATION_YEARS,
) -> dict[str, DataFrame]:
    """Decode the yearly files once and write the generation tables and `state_fuel_share`."""
    check_unique_key(fuel_types, "fuel_code")
    decoded_df = materialize(
        generation_files.decode_files(files, years), "decoded-files"
    )
    raw_df = generation_files.file_lines(decoded_df)
    tables = _build_generation_tables(clean_lines(raw_df, fuel_types, years))
    rejected_df = generation_files.audit_files(
        decoded_df.filter(col("status") != STATUS_OK)
    ).drop("line_count")
    return store.write_all(
        {
            **tables,
            "state_fuel_share": generation.state_fuel_share(tables["state_annual"]),
            "quarantine/files": rejected_df.withColumnRenamed("status", "reason"),
            "quarantine/lines": invalid_lines(raw_df, fuel_types, years),
        }
    )


def clean_price_workbooks(
    workbooks: DataFrame, store: Store, years: YearRange = PRICE_YEARS
) -> dict[str, DataFrame]:
    """Write `clean_prices` and `unmatched_regions`, using each workbook's own state code lookup."""
    decoded_df = materialize(
        price_workbooks.decode_workbooks(workbooks), "decoded-workbooks"
    )
    rejected_df = price_workbooks.find_unusable_sheets(decoded_df)
    raw_df = price_workbooks.extract_prices(decoded_df)
    state_codes = price_workbooks.extract_state_codes(decoded_df)
    join_keys = ["workbook_id"]
    # A workbook with an unusable sheet lacks prices or codes, so none of its rows match a state.
    cleaned_df = prices.clean_prices(
        raw_df, state_codes, years, keep=[*join_keys, "row_no"], scope=join_keys
    )
    unmatched_df = prices.unmatched_regions(raw_df, state_codes, join_keys).join(
        rejected_df, join_keys, "left_anti"
    )
    return store.write_all(
        {
            "clean_prices": cleaned_df,
            "unmatched_regions": unmatched_df,
            "quarantine/workbooks": rejected_df,
        }
    )
