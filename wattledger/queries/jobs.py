"""Queries that run the batch jobs from the input tables into a scratch store and return a summary.

To persist the outputs, call the functions in `wattledger.plans` or use the command line.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans import cleaning, estimation, refit, refresh, reports, training
from wattledger.plans.dataset import EnergyData
from wattledger.queries.support import (
    create_scratch_store,
    materialize_panel_and_facts,
    train_and_reload,
    train_and_save,
)
from wattledger.scratch import materialize
from wattledger.sources.store import run_concurrently


def energy_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four clean tables and return their control totals."""
    store = create_scratch_store(spark, "cleaning")
    cleaning.clean_tables(EnergyData.at(spark, data_dir), store)
    return cleaning.summarize_clean_tables(store)


def generation_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the generation tables from the yearly files and return `state_monthly`."""
    data = EnergyData.at(spark, data_dir)
    stored = cleaning.clean_generation_files(
        data.input("generation_files"),
        data.input("fuel_types"),
        create_scratch_store(spark, "files"),
    )
    return stored["state_monthly"]


def price_workbooks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the workbooks' state prices and unmatched regions, and return the prices."""
    workbooks = EnergyData.at(spark, data_dir).input("price_workbooks")
    stored = cleaning.clean_price_workbooks(
        workbooks, create_scratch_store(spark, "workbooks")
    )
    return stored["clean_prices"]


def price_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, write both exports and return the holdout metrics."""
    data = EnergyData.at(spark, data_dir)
    store = create_scratch_store(spark, "training")
    monthly = materialize(data.state_monthly, "state-monthly")
    lookups = data.input("census"), data.input("inflation")
    return training.train_price_model(monthly, data.prices, *lookups, store)


def exploratory_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploratory report tables from the CSV exports and return the control totals."""
    store = create_scratch_store(spark, "exploration")
    panel, facts = materialize_panel_and_facts(EnergyData.at(spark, data_dir))
    exports = [
        partial(training.export_panel, panel, store),
        partial(training.export_facts, facts, store),
    ]
    run_concurrently(spark, exports)
    panel = training.read_exported_panel(store)
    facts = training.read_exported_facts(store)
    return reports.write_exploratory_report(panel, facts, store)


def model_diagnostics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model diagnostics and return the distribution of relative errors."""
    joined = EnergyData.at(spark, data_dir).joined
    return reports.write_model_diagnostics(
        joined, create_scratch_store(spark, "diagnostics")
    )


def dashboard_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both dashboard feeds from the panel's CSV export and return them."""
    store = create_scratch_store(spark, "dashboard")
    training.export_panel(EnergyData.at(spark, data_dir).panel, store)
    return reports.write_dashboard_feeds(training.read_exported_panel(store), store)


def scenario_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate scenarios from the saved model and exports, and return one row per request."""
    data = EnergyData.at(spark, data_dir)
    store = create_scratch_store(spark, "estimation")
    trained = train_and_reload(data, store)
    return estimation.estimate_scenarios(
        data.input("scenario_requests"), trained, store
    )


def full_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning, training and estimation pipeline and return a summary per state."""
    store = create_scratch_store(spark, "refresh")
    refresh.run_refresh(EnergyData.at(spark, data_dir), store, run="first")
    return refresh.summarize_refresh(store)


def sector_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return sector contributions to annual sales growth, by state and nationally."""
    prices = EnergyData.at(spark, data_dir).prices
    return reports.write_sector_demand(prices, create_scratch_store(spark, "demand"))


def match_count_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate holdout price error for 1 to 20 similar months, using the facts' CSV export."""
    store = create_scratch_store(spark, "tuning")
    training.export_facts(EnergyData.at(spark, data_dir).facts, store)
    return reports.write_match_count_errors(training.read_exported_facts(store), store)


def revision_refit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit a saved model on the revised prices and return the shift in each scenario estimate."""
    data = EnergyData.at(spark, data_dir)
    store = create_scratch_store(spark, "refit")
    train_and_save(data, store / "trained")
    return refit.refit_with_revisions(data, store / "trained", store / "refitted")
