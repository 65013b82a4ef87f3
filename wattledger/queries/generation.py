"""Queries over plant lines and their aggregates by fuel, state, year and month."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import changes, generation, panel, profiling
from wattledger.operators.plant_lines import rejected_lines
from wattledger.plans.dataset import EnergyData
from wattledger.queries.support import create_scratch_store
from wattledger.schemas import MONTH_COLUMNS


def clean_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed plant lines with a fuel category, excluding pumped storage and invalid lines."""
    return EnergyData.at(spark, data_dir).lines.select(
        "line_id",
        "year",
        "state",
        "fuel_code",
        "fuel_category",
        *MONTH_COLUMNS,
        "annual_mwh"
    )


def generation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines rejected by cleaning and return each reason and offending value."""
    data = EnergyData.at(spark, data_dir)
    rejected = rejected_lines(data.input("generation_raw"), data.input("fuel_types"))
    stored = create_scratch_store(spark, "rejects").write("quarantine/lines", rejected)
    return stored.select("line_id", "year", "reason", "bad_column", "bad_value")


def generation_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the clean lines to one dated row per line and month."""
    lines = EnergyData.at(spark, data_dir).lines
    unpivoted = generation.unpivot_months(lines, "line_id", "state", "fuel_category")
    return unpivoted.select("line_id", "date", "state", "fuel_category", "mwh")


def fuel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly generation by fuel across all plant lines."""
    return generation.fuel_monthly(EnergyData.at(spark, data_dir).lines)


def state_fuel_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported annual generation by state and fuel, ranked descending within each year."""
    return generation.state_fuel_annual(EnergyData.at(spark, data_dir).lines)


def state_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported annual generation per state, with one column per fuel."""
    return generation.state_annual(EnergyData.at(spark, data_dir).lines)


def state_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly generation per state, with one column per fuel."""
    return EnergyData.at(spark, data_dir).state_monthly


def state_fuel_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fuel's share of a state's annual generation."""
    return generation.state_fuel_share(state_annual(spark, data_dir))


def annual_monthly_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reported annual totals that do not match the sum of their monthly values."""
    return generation.annual_monthly_mismatches(EnergyData.at(spark, data_dir).lines)


def national_state_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fuel's generation excluded from the panel due to missing or unknown states."""
    data = EnergyData.at(spark, data_dir)
    return panel.national_state_balance(data.lines, data.input("census"))


def plant_output_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantiles of per-line monthly output by year and fuel, to detect unit errors."""
    return profiling.plant_output_quantiles(EnergyData.at(spark, data_dir).lines)


def reporting_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct plant and state counts per fuel and year, to detect missing data."""
    return profiling.reporting_counts(EnergyData.at(spark, data_dir).lines)


def plant_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split year-over-year change per state and fuel by entering, leaving and continuing plants."""
    data = EnergyData.at(spark, data_dir)
    return changes.plant_turnover(data.lines, data.years)
