"""Demand metrics from retail sales: growth by sector and self-supply by state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    month,
    try_divide,
    when,
    year,
)

from wattledger.functions.numbers import aggregate_columns, row_total
from wattledger.operators.skew import join_lookup
from wattledger.schemas import (
    FUELS,
    GREEN_FUELS,
    PRICE_KEY,
    STATE_MONTH,
    TARGET_SECTORS,
)

# Customer sectors. Excludes 'all sectors', their reported total, to avoid double counting.
DEMAND_SECTORS = ("commercial", "industrial", "residential", "transportation", "other")
MWH_PER_GWH = 1000
# Deficits within this tolerance are treated as rounding error.
_DEFICIT_TOLERANCE_MWH = 0.0001
_SUM_COLUMNS = ("readings", "sales_gwh", "pairs", "change_gwh", "earlier_gwh")


def _reported_sales(prices: DataFrame, sectors: Sequence[str]) -> DataFrame:
    return prices.filter(col("sector").isin(*sectors) & (col("sales_gwh") >= 0))


def monthly_sales(
    prices: DataFrame, sectors: Sequence[str] = DEMAND_SECTORS
) -> DataFrame:
    """Deduplicate cleaned prices to one `sales_gwh` per state, month and sector; null on conflict.

    Ignores null and negative sales and does not depend on the price column. Map-side aggregation
    handles any number of duplicates per key.
    """
    min_sales = F.min("sales_gwh")
    max_sales = F.max("sales_gwh")
    unambiguous_sales = when(min_sales == max_sales, min_sales).alias("sales_gwh")
    return _reported_sales(prices, sectors).groupBy(*PRICE_KEY).agg(unambiguous_sales)


def conflicting_sales(prices: DataFrame, conflict_keys: DataFrame) -> DataFrame:
    """Return the full price rows for the `conflict_keys` from `monthly_sales`, with a `reason`."""
    conflicts = join_lookup(
        _reported_sales(prices, DEMAND_SECTORS), conflict_keys, PRICE_KEY, "left_semi"
    )
    return conflicts.withColumn("reason", lit("conflicting_sales"))


def yearly_sales(monthly: DataFrame) -> DataFrame:
    """Sum non-conflicting `monthly_sales` by state, year and sector, with year-over-year change.

    `pairs` counts the months reported in both years. Only those months contribute to `change_gwh`
    and `earlier_gwh`, so a missing month is not mistaken for a drop in demand.
    """
    same_month_window = Window.partitionBy("state", "sector", month("date")).orderBy(
        "year"
    )
    return (
        monthly.filter(isnotnull("sales_gwh"))
        # Each state has one row per month and sector. The window and groupBy reuse this shuffle.
        .repartition("state")
        .withColumn("year", year("date"))
        .withColumn(
            "earlier", F.max("sales_gwh").over(same_month_window.rangeBetween(-1, -1))
        )
        .groupBy("state", "year", "sector")
        .agg(
            count("*").alias("readings"),
            F.sum("sales_gwh").alias("sales_gwh"),
            count("earlier").alias("pairs"),
            F.sum(col("sales_gwh") - col("earlier")).alias("change_gwh"),
            F.sum("earlier").alias("earlier_gwh"),
        )
    )


def _with_growth(yearly: DataFrame, scope: str) -> DataFrame:
    prior_year_total = F.sum("earlier_gwh").over(Window.partitionBy("state", "year"))
    return yearly.select(
        lit(scope).alias("scope"),
        "state",
        "year",
        "sector",
        *_SUM_COLUMNS,
        try_divide("change_gwh", "earlier_gwh").alias("growth"),
        try_divide("change_gwh", prior_year_total).alias("contribution"),
    ).drop("earlier_gwh")


def state_demand(yearly: DataFrame) -> DataFrame:
    """Compute each sector's `growth` and `contribution` to state growth from `yearly_sales`.

    Contributions sum to the state's growth for the year. Both are null without prior-year sales.
    """
    return _with_growth(yearly, "state")


def national_demand(yearly: DataFrame) -> DataFrame:
    """Compute the `state_demand` metrics across all states, with `state` as an empty string."""
    national_totals = yearly.groupBy("year", "sector").agg(
        *aggregate_columns("sum", _SUM_COLUMNS)
    )
    return _with_growth(national_totals.withColumn("state", lit("")), "all")


def state_self_supply(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare generation with sales per state and year, using only months that have both.

    `generation` is the `state_monthly` table. `self_supply` and `green_cover` are the ratios of
    total and green generation to sales. They can exceed 1 and are null when sales are 0.
    """
    sales = (
        monthly_sales(prices, [TARGET_SECTORS["all_sectors"]])
        .filter(isnotnull("sales_gwh"))
        .select(*STATE_MONTH, (MWH_PER_GWH * col("sales_gwh")).alias("sold"))
    )
    generation_totals = generation.select(
        *STATE_MONTH,
        row_total(FUELS).alias("made"),
        row_total(GREEN_FUELS).alias("green"),
    )
    has_deficit = col("sold") - col("made") > _DEFICIT_TOLERANCE_MWH
    return (
        generation_totals.join(sales, STATE_MONTH)
        .groupBy("state", year("date").alias("year"))
        .agg(
            count("*").cast("int").alias("months"),
            F.sum("made").alias("generated_mwh"),
            F.sum("sold").alias("sold_mwh"),
            (F.sum("made") - F.sum("sold")).alias("surplus_mwh"),
            try_divide(F.sum("made"), F.sum("sold")).alias("self_supply"),
            try_divide(F.sum("green"), F.sum("sold")).alias("green_cover"),
            count_if(has_deficit).cast("int").alias("deficit_months"),
        )
    )
