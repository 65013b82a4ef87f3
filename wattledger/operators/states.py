"""State-level panel metrics: fuel mix, green growth, seasonality and per-capita generation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, month, struct, try_divide, when

from wattledger.functions.dates import period_start
from wattledger.functions.numbers import (
    aggregate_columns,
    divide_if_positive,
    row_ratios,
    row_total,
)
from wattledger.functions.reshape import unpivot_column_groups
from wattledger.operators.national import KWH_PER_MWH, SEASONAL_CUTOFF_YEAR
from wattledger.operators.ordering import top_n_per_group, with_dense_rank
from wattledger.operators.panel import fill_missing_with_zero
from wattledger.schemas import FUELS, GREEN_FUELS, STATE_MONTH

PERIOD_YEARS = 5
EARLY_YEARS = range(2000, 2005)
LATE_YEARS = range(2020, 2025)


def generation_series(panel: DataFrame) -> DataFrame:
    """Unpivot the panel to MWh per fuel, state and month, filling missing fuels with 0."""
    unpivoted_df = fill_missing_with_zero(panel).unpivot(
        STATE_MONTH, list(FUELS), "fuel", "mwh"
    )
    return unpivoted_df.select("fuel", *STATE_MONTH, "mwh")


def state_mix_by_period(
    panel: DataFrame, period_years: int = PERIOD_YEARS
) -> DataFrame:
    """Compute each fuel's share of generation per state and period, or null if the total is 0."""
    return (
        fill_missing_with_zero(panel)
        .groupBy(period_start("date", period_years).alias("period"), "state")
        .agg(F.count("*").alias("months"), *aggregate_columns("sum", FUELS))
        .withColumn("total", row_total(FUELS))
        .select("period", "state", "months", *row_ratios(FUELS, "total"))
    )


def green_growth_leaders(
    panel: DataFrame, early_years: range = EARLY_YEARS, late_years: range = LATE_YEARS
) -> DataFrame:
    """Rank states by their gain in mean monthly green MWh between two periods."""
    year = F.year("date")
    green_mwh = row_total(GREEN_FUELS)
    gains_df = (
        panel.groupBy("state")
        .agg(
            avg(when(year.isin(*early_years), green_mwh)).alias("early_mwh"),
            avg(when(year.isin(*late_years), green_mwh)).alias("late_mwh"),
        )
        .withColumn("gain_mwh", col("late_mwh") - col("early_mwh"))
        .filter(col("gain_mwh").isNotNull())
    )
    ranked_df = with_dense_rank(
        gains_df, [], -F.round("gain_mwh", 6), "state", "gain_rank"
    )
    share = try_divide("gain_mwh", ranked_df.agg(F.sum("gain_mwh")).scalar())
    return ranked_df.select(*gains_df.columns, share.alias("gain_share"), "gain_rank")


def fuel_share_leaders(panel: DataFrame, count: int = 5) -> DataFrame:
    """Return the top `count` states per year and fuel by that fuel's share of state generation."""
    shares_df = (
        panel.groupBy("state", F.year("date").alias("year"))
        .agg(*aggregate_columns("sum", FUELS))
        .withColumn("total", row_total(FUELS))
        .unpivot(["state", "year", "total"], list(FUELS), "fuel", "mwh")
        .filter("mwh > 0 AND total > 0")
        .withColumn("share", col("mwh") / col("total"))
    )
    top_states_df = top_n_per_group(
        shares_df, ["year", "fuel"], [F.round("share", 9).desc(), "state"], count
    )
    return top_states_df.select("year", "fuel", "position", "state", "mwh", "share")


def state_per_capita_change(panel: DataFrame) -> DataFrame:
    """Compute annual kWh per capita by state, with ratios to the prior year and running maximum."""
    monthly_kwh = KWH_PER_MWH * row_total(FUELS) / col("population")
    annual_df = (
        panel.filter("population > 0")
        .groupBy("state", F.year("date").alias("year"))
        .agg(F.sum(monthly_kwh).alias("kwh_per_person"))
    )
    kwh = col("kwh_per_person")
    state_window = Window.partitionBy("state").orderBy("year")
    prior_year_kwh = F.max(kwh).over(state_window.rangeBetween(-1, -1))
    return annual_df.withColumns(
        {
            "ratio_to_previous": divide_if_positive(kwh, prior_year_kwh),
            "ratio_to_peak": divide_if_positive(kwh, F.max(kwh).over(state_window)),
        }
    )


def state_seasonal_peaks(
    panel: DataFrame, after_year: int = SEASONAL_CUTOFF_YEAR
) -> DataFrame:
    """Find the peak and trough calendar months for each fuel that a state generates from."""
    monthly_totals_df = (
        fill_missing_with_zero(panel.filter(F.year("date") > after_year))
        .groupBy("state", month("date").alias("month"))
        .agg(*aggregate_columns("sum", FUELS))
        .select("state", "month", unpivot_column_groups("fuel", FUELS, mwh="{}"))
        .withColumn("level", F.round("mwh", 3))
    )
    return (
        monthly_totals_df.groupBy("state", "fuel")
        .agg(
            F.max("mwh").alias("largest"),
            F.min(struct(-col("level"), "month", "mwh")).alias("peak"),
            F.min(struct("level", "month", "mwh")).alias("trough"),
        )
        .filter("largest > 0")
        .selectExpr(
            "state",
            "fuel",
            "peak.month AS peak_month",
            "trough.month AS trough_month",
            "peak.mwh AS peak_mwh",
            "try_divide(trough.mwh, peak.mwh) AS trough_ratio",
        )
    )
