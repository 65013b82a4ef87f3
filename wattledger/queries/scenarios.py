"""What-if scenario queries: request parsing, price prediction and similarity search."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.model import siting
from wattledger.model.features import assign_train_test_folds
from wattledger.model.price_model import PriceModel, fit_price_model
from wattledger.operators import scenarios, similarity
from wattledger.operators.history import standardize_scenarios, state_statistics
from wattledger.operators.panel import filter_facts, panel_states
from wattledger.plans.dataset import EnergyData
from wattledger.queries.support import create_scratch_store
from wattledger.schemas import MEASURES, TARGETS
from wattledger.scratch import materialize


def _load_valid_scenarios(data: EnergyData, history: DataFrame) -> DataFrame:
    states = history.select("state").distinct()
    return scenarios.filter_valid_scenarios(
        scenarios.parse_requests(data.input("scenario_requests"), states)
    )


def _load_search_inputs(
    spark: SparkSession, data_dir: str, with_prices: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the valid scenarios and the history to search, both materialized for reuse."""
    data = EnergyData.at(spark, data_dir)
    history = materialize(data.history if with_prices else data.panel, "history")
    return materialize(_load_valid_scenarios(data, history), "scenarios"), history


def _fit_model(history: DataFrame) -> PriceModel:
    return fit_price_model(assign_train_test_folds(filter_facts(history)))


def parse_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request into eight numeric features and a state, or a rejection reason."""
    data = EnergyData.at(spark, data_dir)
    states = materialize(panel_states(data.lines, data.input("census")), "states")
    return scenarios.parse_requests(data.input("scenario_requests"), states)


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the model, then predict the four prices for each valid scenario."""
    data = EnergyData.at(spark, data_dir)
    model_location = create_scratch_store(spark, "scoring").table("model")
    history = materialize(data.history, "history")
    _fit_model(history).save(model_location)
    return PriceModel.load(model_location).estimate(
        _load_valid_scenarios(data, history)
    )


def scenario_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature z-scores for each scenario relative to its state's history."""
    data = EnergyData.at(spark, data_dir)
    state_stats = materialize(state_statistics(data.panel), "state-statistics")
    parsed_requests = scenarios.parse_requests(
        data.input("scenario_requests"), state_stats.select("state")
    )
    return standardize_scenarios(
        scenarios.filter_valid_scenarios(parsed_requests), state_stats
    )


def nearest_population_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten months nearest in population to each scenario, within the same state."""
    return similarity.nearest_population_months(*_load_search_inputs(spark, data_dir))


def closest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five months most similar to each scenario, within the same state."""
    return similarity.closest_months(*_load_search_inputs(spark, data_dir))


def closest_months_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each scenario's five most similar months using a cheaper, approximate search."""
    return similarity.closest_months_approx(*_load_search_inputs(spark, data_dir))


def closest_months_prefiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each scenario's five most similar months among the ten nearest in population."""
    return similarity.closest_months_prefiltered(*_load_search_inputs(spark, data_dir))


def matched_month_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual generation and prices for each scenario's most similar months."""
    valid_scenarios, history = _load_search_inputs(spark, data_dir, with_prices=True)
    return filter_facts(
        similarity.closest_months(valid_scenarios, history, carry=MEASURES)
    )


def prefiltered_month_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual generation and prices for the closest months, prefiltered by population."""
    valid_scenarios, history = _load_search_inputs(spark, data_dir, with_prices=True)
    return filter_facts(
        similarity.closest_months_prefiltered(valid_scenarios, history, carry=MEASURES)
    )


def scenario_history_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each scenario's predicted prices with actual prices in its most similar months."""
    valid_scenarios, history = _load_search_inputs(spark, data_dir, with_prices=True)
    matched_months = similarity.closest_months(valid_scenarios, history, carry=TARGETS)
    return scenarios.scenario_history_gap(
        _fit_model(history).estimate(valid_scenarios), matched_months
    )


def green_siting_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by predicted revenue for a new solar or wind producer."""
    history = materialize(EnergyData.at(spark, data_dir).history, "history")
    return siting.green_siting_ranking(
        _fit_model(history), history, filter_facts(history)
    )
