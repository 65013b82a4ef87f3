"""Refit job: propagate price revisions to the facts, the model and the scenario estimates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wattledger.errors import InputError
from wattledger.functions.numbers import round_cents
from wattledger.functions.reshape import unpivot_column_groups
from wattledger.model.evaluation import holdout_metrics
from wattledger.model.features import SEED, assign_train_test_folds
from wattledger.model.price_model import PriceModel, fit_price_model
from wattledger.operators import revisions
from wattledger.operators.panel import filter_facts
from wattledger.operators.scenarios import parse_requests, filter_valid_scenarios
from wattledger.plans.dataset import EnergyData
from wattledger.plans.training import Trained, save_trained
from wattledger.schemas import TARGETS
from wattledger.scratch import materialize
from wattledger.sources.inputs import check_unique_key
from wattledger.sources.store import Store, run_concurrently

REFIT_INPUTS = ("price_revisions", "scenario_requests", "state_codes", "inflation")


def estimate_shifts(
    scenarios: DataFrame, old_model: PriceModel, new_model: PriceModel
) -> DataFrame:
    """Return both models' rounded estimates and the unrounded `shift` per scenario and target.

    The result is empty if either model had no training data.
    """
    return (
        new_model.predict(old_model.predict(scenarios, "old_"), "new_")
        .select(
            "scenario_id",
            "state",
            unpivot_column_groups("target", TARGETS, old="old_{}", new="new_{}"),
        )
        .filter(lit(old_model.weights is not None and new_model.weights is not None))
        .select(
            "scenario_id",
            "target",
            "state",
            round_cents("old").alias("old_estimate"),
            round_cents("new").alias("new_estimate"),
            (col("new") - col("old")).alias("shift"),
        )
    )


def _model_metrics(name: str, model: PriceModel, split: DataFrame) -> DataFrame:
    metrics = holdout_metrics(model.predict(split)).drop("train_rows")
    return metrics.select(lit(name).alias("model"), "*")


def refit_with_revisions(
    data: EnergyData, trained_store: Store, store: Store, seed: int = SEED
) -> DataFrame:
    """Revise the facts from `trained_store`, refit, and return the stored `estimate_shifts`.

    Writes the new model and both exports to `store` so it can serve scenario requests. Also writes
    `changed_prices` and `refit_metrics`, which scores both models on the revised test set.
    `seed` should match the previous run, and `trained_store` is only read. Duplicate or reordered
    revisions do not affect the result. If no price changes, the previous model is reused as is.
    """
    if store.folder.is_same(trained_store.folder):
        raise InputError(
            "the refit needs a folder of its own, so that the old model is kept"
        )
    data.check(*REFIT_INPUTS)
    state_codes = data.input("state_codes")
    inflation = data.input("inflation")
    check_unique_key(state_codes, "state_name")
    check_unique_key(inflation, "year")

    previous = Trained.load(trained_store)
    panel = previous.history.drop(*TARGETS)
    raw = data.input("price_revisions")
    cleaned = revisions.clean_revisions(raw, state_codes, data.price_years)
    changes = revisions.revised_fact_prices(cleaned, inflation, panel, previous.history)
    changes = store.write("changed_prices", changes)
    facts = materialize(
        filter_facts(revisions.apply_revisions_to_history(previous.history, changes)),
        "facts",
    )
    split = assign_train_test_folds(facts, seed)
    model = previous.model if changes.isEmpty() else fit_price_model(split)

    scenarios = filter_valid_scenarios(
        parse_requests(data.input("scenario_requests"), previous.states)
    )
    reports = {
        "estimate_shifts": estimate_shifts(scenarios, previous.model, model),
        "refit_metrics": _model_metrics("old", previous.model, split).union(
            _model_metrics("new", model, split)
        ),
    }
    writes = [
        partial(store.write_all, reports),
        partial(save_trained, model, panel, facts, store),
    ]
    stored, _ = run_concurrently(store.folder.spark, writes)
    return stored["estimate_shifts"]
