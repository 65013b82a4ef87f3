"""Shared helpers for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.model.features import assign_train_test_folds
from wattledger.model.price_model import fit_price_model
from wattledger.operators.panel import filter_facts
from wattledger.plans.dataset import EnergyData
from wattledger.plans.training import Trained, save_trained
from wattledger.schemas import TARGETS
from wattledger.scratch import materialize, create_scratch_folder
from wattledger.sources.store import Store


def create_scratch_store(spark: SparkSession, purpose: str) -> Store:
    """Create an empty store in the checkpoint directory for a job's temporary output."""
    return Store(create_scratch_folder(spark, purpose))


def materialize_panel_and_facts(data: EnergyData) -> tuple[DataFrame, DataFrame]:
    """Build the panel and the fact table in a single pass over the inputs."""
    history = materialize(data.history, "history")
    return history.drop(*TARGETS), filter_facts(history)


def train_and_save(data: EnergyData, store: Store) -> None:
    """Fit the price model and save it with the panel and fact table exports."""
    panel, facts = materialize_panel_and_facts(data)
    save_trained(fit_price_model(assign_train_test_folds(facts)), panel, facts, store)


def train_and_reload(data: EnergyData, store: Store) -> Trained:
    """Run `train_and_save`, then load the saved artifacts as a downstream job would."""
    train_and_save(data, store)
    return Trained.load(store)
