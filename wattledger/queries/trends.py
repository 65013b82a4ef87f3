"""Exploratory queries: trends, seasonality, fuel mix, per capita generation and price rankings."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import changes, costs, demand, national, states
from wattledger.operators.clustering import cluster_fuel_mixes
from wattledger.operators.panel import panel_totals
from wattledger.plans.dataset import EnergyData


def _load_seasonal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    data = EnergyData.at(spark, data_dir)
    return data.panel_of(range(national.SEASONAL_CUTOFF_YEAR + 1, data.years.last + 1))


def _load_panel_totals(
    spark: SparkSession, data_dir: str, after_year: int = 0
) -> DataFrame:
    data = EnergyData.at(spark, data_dir)
    years = range(max(after_year + 1, data.years.first), data.years.last + 1)
    return panel_totals(
        data.lines.filter(data.lines["year"].isin(*years)), data.input("census")
    )


def national_monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total monthly generation across all states and fuels."""
    return national.national_monthly_total(EnergyData.at(spark, data_dir).panel)


def annual_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual generation by fuel."""
    return national.annual_by_fuel(_load_panel_totals(spark, data_dir))


def monthly_by_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly generation by fuel in long format."""
    return national.monthly_by_fuel(_load_panel_totals(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation by fuel and calendar month, with z-scores for comparison across fuels."""
    return national.seasonal_profile(
        _load_panel_totals(spark, data_dir, national.SEASONAL_CUTOFF_YEAR)
    )


def seasonal_peak_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's generation by calendar month, relative to its peak month."""
    return national.seasonal_peak_ratio(
        _load_panel_totals(spark, data_dir, national.SEASONAL_CUTOFF_YEAR)
    )


def per_capita_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly per capita generation, by fuel and in total."""
    return national.per_capita_monthly(EnergyData.at(spark, data_dir).panel)


def per_capita_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual per capita generation and mean population."""
    return national.per_capita_annual(EnergyData.at(spark, data_dir).panel)


def non_fossil_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year trend in the non-fossil and green shares of generation."""
    return national.non_fossil_share_trend(_load_panel_totals(spark, data_dir))


def fuel_peak_and_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's peak year and its change in generation since the first and peak years."""
    return national.fuel_peak_and_change(_load_panel_totals(spark, data_dir))


def generation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly generation time series for each fuel and state."""
    return states.generation_series(EnergyData.at(spark, data_dir).panel)


def state_mix_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's fuel mix by five-year period."""
    return states.state_mix_by_period(EnergyData.at(spark, data_dir).panel)


def state_mix_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each state to a fuel mix cluster for each period."""
    return cluster_fuel_mixes(state_mix_by_period(spark, data_dir))


def green_growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by green generation added between the early 2000s and the early 2020s."""
    comparison_years = [*states.EARLY_YEARS, *states.LATE_YEARS]
    return states.green_growth_leaders(
        EnergyData.at(spark, data_dir).panel_of(comparison_years)
    )


def fuel_share_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five states per fuel and year, by the fuel's share of state generation."""
    return states.fuel_share_leaders(EnergyData.at(spark, data_dir).panel)


def state_per_capita_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's annual per capita generation with its prior year and running peak."""
    return states.state_per_capita_change(EnergyData.at(spark, data_dir).panel)


def state_seasonal_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak and trough calendar months for each state and fuel."""
    return states.state_seasonal_peaks(_load_seasonal_panel(spark, data_dir))


def decade_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by mean real price per decade, for the all-sectors and residential targets."""
    return costs.decade_price_rank(EnergyData.at(spark, data_dir).facts)


def price_rank_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot state price ranks into one column per decade."""
    return costs.price_rank_matrix(decade_price_rank(spark, data_dir))


def price_rank_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price ranks for states among the cheapest or most expensive in any decade."""
    return costs.price_rank_extremes(decade_price_rank(spark, data_dir))


def sector_cost_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest and three most expensive states per year and sector."""
    return costs.sector_cost_extremes(EnergyData.at(spark, data_dir).facts)


def green_shift_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress real price on the green share of generation for each state."""
    return costs.green_shift_price_impact(EnergyData.at(spark, data_dir).facts)


def generation_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly generation by state and fuel into trend, seasonality and remainder."""
    return changes.generation_decomposition(EnergyData.at(spark, data_dir).panel)


def state_self_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's annual total and green generation with its electricity sales."""
    data = EnergyData.at(spark, data_dir)
    return demand.state_self_supply(data.state_monthly, data.prices)
