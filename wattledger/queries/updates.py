"""Run incremental and streaming jobs over all available input and return their final tables."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators import revisions
from wattledger.operators.panel import panel_states
from wattledger.plans import incremental
from wattledger.plans.dataset import EnergyData
from wattledger.queries.support import create_scratch_store, train_and_reload
from wattledger.schemas import FUELS
from wattledger.streaming import files, requests, state_months
from wattledger.streaming import revisions as revision_stream
from wattledger.streaming.runner import StreamRunner, await_streams


def incremental_year_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the yearly batches into the annual state table in order and return the result."""
    store = create_scratch_store(spark, "yearly-load")
    incremental.load_yearly_batches(EnergyData.at(spark, data_dir), store)
    batch_exprs = [
        "size(batch_years) AS batches",
        "array_max(batch_years) AS last_batch",
    ]
    annual_df = incremental.annual_table(store).read()
    return annual_df.selectExpr("state", "year", *FUELS, "line_count", *batch_exprs)


def upsert_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all revisions into the price table and return the result."""
    store = create_scratch_store(spark, "revisions")
    incremental.apply_price_revisions(EnergyData.at(spark, data_dir), store)
    return incremental.price_table(store).read().drop("issued_at")


def revised_fact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels changed by price revisions, to help decide whether to retrain."""
    data = EnergyData.at(spark, data_dir)
    cleaned_revisions = revisions.clean_revisions(
        data.input("price_revisions"), data.input("state_codes")
    )
    inflation = data.input("inflation")
    return revisions.revised_fact_prices(
        cleaned_revisions, inflation, data.panel, data.sector_prices
    )


def _create_stream_runner(spark: SparkSession) -> StreamRunner:
    return StreamRunner(create_scratch_store(spark, "stream"))


def stream_generation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all yearly generation files and return the monthly totals by fuel."""
    runner = _create_stream_runner(spark)
    await_streams(files.stream_generation_files(EnergyData.at(spark, data_dir), runner))
    return files.get_totals_table(runner.store).read()


def stream_state_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all plant records and return the state-month generation table."""
    runner = _create_stream_runner(spark)
    await_streams(
        state_months.stream_state_monthly(EnergyData.at(spark, data_dir), runner)
    )
    return state_months.get_monthly_table(runner.store).read()


def stream_state_month_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all plant records and prices and return the fact table."""
    runner = _create_stream_runner(spark)
    await_streams(
        state_months.stream_state_month_facts(EnergyData.at(spark, data_dir), runner)
    )
    return state_months.get_facts_table(runner.store).read()


def stream_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all revisions and return the latest revised prices."""
    runner = _create_stream_runner(spark)
    await_streams(
        revision_stream.stream_price_revisions(EnergyData.at(spark, data_dir), runner)
    )
    return revision_stream.get_revised_prices_table(runner.store).read()


def stream_scenario_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scenario requests, score them with a saved model and return the results."""
    data = EnergyData.at(spark, data_dir)
    runner = _create_stream_runner(spark)
    artifacts = train_and_reload(data, runner.store)
    await_streams(requests.stream_scenario_answers(data.folder, artifacts, runner))
    return requests.get_answers_table(runner.store).read()


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scenario requests and return hourly counts of valid and invalid requests."""
    data = EnergyData.at(spark, data_dir)
    runner = _create_stream_runner(spark)
    states = panel_states(data.lines, data.input("census"))
    await_streams(requests.stream_request_outcomes(data.folder, states, runner))
    return requests.get_outcomes_table(runner.store).read()
