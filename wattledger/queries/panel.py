"""Queries that build, export and profile the state-month panel and fact table."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import history, panel, profiling
from wattledger.operators.ordering import preview_rows
from wattledger.plans import training
from wattledger.plans.dataset import EnergyData
from wattledger.queries.support import create_scratch_store
from wattledger.schemas import MEASURES, STATE_MONTH
from wattledger.scratch import materialize


def population_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation and population by state-month and write a report of excluded states."""
    data = EnergyData.at(spark, data_dir)
    state_monthly = materialize(data.state_monthly, "state-monthly")
    census = data.input("census")
    excluded_states = panel.states_without_census(state_monthly, census)
    create_scratch_store(spark, "panel").write("states_without_census", excluded_states)
    return panel.population_panel(state_monthly, census)


def states_without_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List states excluded for missing census data, with the months and MWh dropped for each."""
    data = EnergyData.at(spark, data_dir)
    return panel.states_without_census(data.state_monthly, data.input("census"))


def panel_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the panel to CSV and read it back."""
    store = create_scratch_store(spark, "export")
    training.export_panel(EnergyData.at(spark, data_dir).panel, store)
    return training.read_exported_panel(store)


def state_month_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation, population and real prices by state-month, with nulls filled with 0."""
    return EnergyData.at(spark, data_dir).facts


def facts_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table to CSV and read it back."""
    store = create_scratch_store(spark, "export")
    training.export_facts(EnergyData.at(spark, data_dir).facts, store)
    return training.read_exported_facts(store)


def state_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's matched and unmatched months in the generation-price join."""
    data = EnergyData.at(spark, data_dir)
    return panel.state_coverage(data.panel, data.sector_prices)


def facts_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five fact rows, ordered by state and date."""
    return preview_rows(EnergyData.at(spark, data_dir).facts, STATE_MONTH)


def describe_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fact table summary statistics with exact quartiles, before nulls are zero-filled."""
    joined_df = materialize(EnergyData.at(spark, data_dir).joined, "joined")
    return profiling.describe(joined_df, MEASURES)


def describe_facts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the `describe_facts` statistics in a single pass, with approximate quartiles."""
    return profiling.describe_approximately(
        EnergyData.at(spark, data_dir).joined, MEASURES
    )


def abs_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute pairwise correlations of the generation, population and price columns."""
    return profiling.abs_correlation_matrix(
        EnergyData.at(spark, data_dir).joined, MEASURES
    )


def typical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's mean and standard deviation by state, rounded to the nearest 1,000."""
    return history.typical_values(EnergyData.at(spark, data_dir).panel)


def standardized_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature z-scores for each state-month relative to that state's history."""
    return history.standardized_history(EnergyData.at(spark, data_dir).panel)
