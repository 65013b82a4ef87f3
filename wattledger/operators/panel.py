"""Build the state-month panel (generation and population) and fact table (panel and prices)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    months_between,
)

from wattledger.functions.numbers import row_total
from wattledger.operators.generation import fuel_monthly
from wattledger.operators.skew import join_lookup
from wattledger.schemas import CENSUS_COUNTS, FUELS, MONTH_COLUMNS, STATE_MONTH, TARGETS

# Month end as a fractional year, so December maps to the start of the next year.
_MONTH_END = "(year(date) + month(date) / 12)"


def _drop_incomplete_census(census: DataFrame) -> DataFrame:
    return census.dropna(subset=list(CENSUS_COUNTS))


def _decade_interpolation_sql(start_year: int) -> str:
    """Build SQL to linearly interpolate population between `start_year` and ten years later.

    The result is later truncated, so reordering the arithmetic can cause off-by-one differences.
    """
    start_pop = f"double(pop_{start_year})"
    end_pop = f"double(pop_{start_year + 10})"
    return (
        f"({end_pop} - {start_pop}) / 10 * ({_MONTH_END} - {start_year}) + {start_pop}"
    )


def population_panel(monthly: DataFrame, census: DataFrame) -> DataFrame:
    """Add `population` per state-month, linearly interpolated or extrapolated from three censuses.

    States missing any of the three counts are dropped; see `months_without_census`.
    """
    population_sql = f"bigint(if({_MONTH_END} <= 2010, {_decade_interpolation_sql(2000)}, {_decade_interpolation_sql(2010)}))"
    with_census = join_lookup(monthly, _drop_incomplete_census(census), "state")
    return with_census.selectExpr(*monthly.columns, f"{population_sql} AS population")


def panel_states(lines: DataFrame, census: DataFrame) -> DataFrame:
    """Return the panel's distinct states from the cleaned lines, without summing generation."""
    return join_lookup(
        lines.select("state").distinct(),
        _drop_incomplete_census(census),
        "state",
        "left_semi",
    )


def panel_totals(lines: DataFrame, census: DataFrame) -> DataFrame:
    """Return `date` and fuel columns with the same totals as the panel, without building it."""
    panel_lines = join_lookup(
        lines, _drop_incomplete_census(census).select("state"), "state", "left_semi"
    )
    fuel_exprs = [
        f"if(fuel_category = '{fuel}', mwh, null) AS {fuel}" for fuel in FUELS
    ]
    return fuel_monthly(panel_lines).selectExpr("date", *fuel_exprs)


def months_without_census(monthly: DataFrame, census: DataFrame) -> DataFrame:
    """Return the state-months excluded from the panel because of missing census counts."""
    return join_lookup(monthly, _drop_incomplete_census(census), "state", "left_anti")


def states_without_census(monthly: DataFrame, census: DataFrame) -> DataFrame:
    """Return the states excluded from the panel, with their month count and total MWh."""
    return (
        months_without_census(monthly, census)
        .groupBy("state")
        .agg(count("*").alias("months"), F.sum(row_total(FUELS)).alias("mwh"))
    )


def fill_missing_with_zero(df: DataFrame) -> DataFrame:
    """Replace nulls with 0 in any fuel and price columns present."""
    return df.fillna(0.0, [name for name in (*FUELS, *TARGETS) if name in df.columns])


def join_prices(panel: DataFrame, sector_prices: DataFrame) -> DataFrame:
    """Inner join the panel to prices on state and month, leaving missing values null."""
    return panel.join(sector_prices, STATE_MONTH)


def state_month_facts(panel: DataFrame, sector_prices: DataFrame) -> DataFrame:
    """Build the price model's training table: `join_prices` with nulls filled with 0."""
    return fill_missing_with_zero(join_prices(panel, sector_prices))


def build_priced_history(panel: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join the panel to prices from either `sector_prices` or the fact table.

    Months with any price have missing prices filled with 0; otherwise all four prices are null.
    """
    return panel.join(
        fill_missing_with_zero(prices.select(*STATE_MONTH, *TARGETS)),
        STATE_MONTH,
        "left",
    )


def filter_facts(history: DataFrame) -> DataFrame:
    """Return the fact rows from `build_priced_history` output or matches with the same columns."""
    return fill_missing_with_zero(history.dropna(subset=list(TARGETS)))


def state_coverage(panel: DataFrame, sector_prices: DataFrame) -> DataFrame:
    """Count each state's months with generation only, prices only, both or neither."""
    generation_months = panel.select(*STATE_MONTH, lit(True).alias("generated"))
    price_months = sector_prices.select(*STATE_MONTH, lit(True).alias("priced"))
    expected_month_count = months_between(F.max("date"), F.min("date")).cast("long") + 1
    return (
        generation_months.join(price_months, STATE_MONTH, "full")
        .groupBy("state")
        .agg(
            count_if(col("generated") & col("priced")).alias("both_months"),
            count_if(isnull("priced")).alias("generation_only_months"),
            count_if(isnull("generated")).alias("price_only_months"),
            (expected_month_count - count("*")).alias("missing_months"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def national_state_balance(lines: DataFrame, census: DataFrame) -> DataFrame:
    """Break down MWh per year and fuel into null-state, missing-census and in-panel totals."""
    state_totals = lines.groupBy("year", "fuel_category", "state").agg(
        F.sum(row_total(MONTH_COLUMNS)).alias("mwh")
    )
    census_states = _drop_incomplete_census(census).select(
        "state", lit(True).alias("counted")
    )
    return (
        join_lookup(state_totals, census_states, "state", "left")
        .groupBy("year", "fuel_category")
        .agg(
            expr("sum(mwh) AS total_mwh"),
            expr("sum(if(state IS NULL, mwh, 0)) AS no_state_mwh"),
            expr(
                "sum(if(state IS NOT NULL AND counted IS NULL, mwh, 0)) AS no_census_mwh"
            ),
            expr("sum(if(counted, mwh, 0)) AS panel_mwh"),
        )
    )
