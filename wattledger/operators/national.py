"""National trends from the panel: totals, seasonality and per-capita generation.

Each operator first aggregates across states, leaving a few rows per month or year. Those that need
neither state nor population also accept `panel_totals`, which is much cheaper than the full panel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    max_by,
    min_by,
    month,
    stddev_samp,
    struct,
    try_divide,
    when,
    year,
)

from wattledger.functions.numbers import (
    aggregate_columns,
    divide_if_positive,
    row_ratios,
    row_total,
)
from wattledger.operators.panel import fill_missing_with_zero
from wattledger.schemas import FEATURES, FUELS, GREEN_FUELS

KWH_PER_MWH = 1000
# Seasonality is computed from the years after this one, when all fuels are in use.
SEASONAL_CUTOFF_YEAR = 2010
# Relative tolerance for floating-point differences caused by summation order.
_SUMMATION_TOLERANCE = 1e-13


def _sum_by(
    panel: DataFrame, key: Column | str, columns: tuple[str, ...] = FUELS
) -> DataFrame:
    return (
        fill_missing_with_zero(panel)
        .groupBy(key)
        .agg(*aggregate_columns("sum", columns))
    )


def national_monthly_total(panel: DataFrame) -> DataFrame:
    """Sum MWh across all fuels by month and count the contributing states."""
    return panel.groupBy("date").agg(
        F.sum(row_total(FUELS)).alias("mwh"), count("*").alias("state_count")
    )


def annual_by_fuel(panel: DataFrame) -> DataFrame:
    """Sum MWh by calendar year, with one column per fuel."""
    return _sum_by(panel, year("date").alias("year"))


def monthly_by_fuel(panel: DataFrame) -> DataFrame:
    """Sum MWh by month and fuel, in long format."""
    return _sum_by(panel, "date").unpivot("date", list(FUELS), "fuel", "mwh")


def _seasonal_sums(panel: DataFrame, after_year: int) -> DataFrame:
    totals = _sum_by(
        panel.filter(year("date") > after_year), month("date").alias("month")
    )
    return totals.unpivot("month", list(FUELS), "fuel", "mwh").select(
        "fuel", "month", "mwh"
    )


def seasonal_profile(
    panel: DataFrame, after_year: int = SEASONAL_CUTOFF_YEAR
) -> DataFrame:
    """Sum MWh by fuel and month of year, with a z-score across each fuel's twelve months."""
    window = Window.partitionBy("fuel")
    max_mwh = F.max("mwh").over(window)
    min_mwh = F.min("mwh").over(window)
    zscore = try_divide(
        col("mwh") - avg("mwh").over(window), stddev_samp("mwh").over(window)
    )
    has_variance = max_mwh - min_mwh > _SUMMATION_TOLERANCE * F.abs(max_mwh)
    return _seasonal_sums(panel, after_year).withColumn(
        "zscore", when(has_variance, zscore)
    )


def seasonal_peak_ratio(
    panel: DataFrame, after_year: int = SEASONAL_CUTOFF_YEAR
) -> DataFrame:
    """Sum MWh by fuel and month of year, with the ratio to the fuel's peak month."""
    peak_mwh = F.max("mwh").over(Window.partitionBy("fuel"))
    return _seasonal_sums(panel, after_year).withColumn(
        "peak_ratio", try_divide("mwh", peak_mwh)
    )


def per_capita_monthly(panel: DataFrame) -> DataFrame:
    """Compute monthly per-capita generation: MWh for each fuel and kWh for the total."""
    total_kwh = try_divide(row_total(FUELS), "population") * KWH_PER_MWH
    return _sum_by(panel, "date", FEATURES).select(
        "date",
        "population",
        *row_ratios(FUELS, "population"),
        total_kwh.alias("total_kwh")
    )


def per_capita_annual(panel: DataFrame) -> DataFrame:
    """Compute the mean population and the sum of monthly per-capita kWh for each year."""
    return (
        per_capita_monthly(panel)
        .groupBy(year("date").alias("year"))
        .agg(
            avg("population").alias("population"), F.sum("total_kwh").alias("total_kwh")
        )
    )


def non_fossil_share_trend(panel: DataFrame) -> DataFrame:
    """Compute annual non-fossil and green shares, and the year-over-year non-fossil change."""
    total_mwh = row_total(FUELS)
    non_fossil_mwh = row_total(fuel for fuel in FUELS if fuel != "fossil")
    shares = annual_by_fuel(panel).select(
        "year",
        total_mwh.alias("total_mwh"),
        try_divide(non_fossil_mwh, total_mwh).alias("non_fossil_share"),
        try_divide(row_total(GREEN_FUELS), total_mwh).alias("green_share"),
    )
    # An unpartitioned window is safe here because there is only one row per year.
    prior_year_share = F.max("non_fossil_share").over(
        Window.orderBy("year").rangeBetween(-1, -1)
    )
    return shares.withColumn("share_change", col("non_fossil_share") - prior_year_share)


def fuel_peak_and_change(panel: DataFrame) -> DataFrame:
    """Find the peak year per fuel and overall; compare the last year to the peak and the first."""
    yearly = annual_by_fuel(panel).withColumn("total", row_total(FUELS))
    peak_sort_key = struct(F.round("mwh", 3), -col("year"))
    fuel_summary = (
        yearly.unpivot("year", [*FUELS, "total"], "fuel", "mwh")
        .groupBy("fuel")
        .agg(
            min_by("mwh", "year").alias("first_mwh"),
            max_by("mwh", "year").alias("last_mwh"),
            max_by("year", peak_sort_key).alias("peak_year"),
            max_by("mwh", peak_sort_key).alias("peak_mwh"),
        )
    )
    last_mwh = col("last_mwh")
    return fuel_summary.withColumns(
        {
            "change_since_first": divide_if_positive(last_mwh, col("first_mwh")) - 1,
            "change_since_peak": divide_if_positive(last_mwh, col("peak_mwh")) - 1,
        }
    )
