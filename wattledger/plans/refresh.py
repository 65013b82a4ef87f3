"""Resumable pipeline that runs cleaning, training and estimation in sequence."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_if, expr

from wattledger.model.features import assign_train_test_folds
from wattledger.model.price_model import PriceModel
from wattledger.plans import training
from wattledger.plans.cleaning import clean_tables
from wattledger.plans.dataset import EnergyData
from wattledger.plans.estimation import estimate_scenarios
from wattledger.schemas import TARGETS
from wattledger.sources.store import Store

log = logging.getLogger(__name__)

CLEANED = "cleaned"
TRAINED = "trained"
ANSWERS = "answers"


def _clean(data: EnergyData, store: Store) -> None:
    clean_tables(data, store / CLEANED)


def _train(data: EnergyData, store: Store) -> None:
    (store / CLEANED).require(["state_monthly", "clean_prices"])
    training.train_from_cleaned(replace(data, cleaned=store / CLEANED), store / TRAINED)


def _estimate(data: EnergyData, store: Store) -> None:
    data.check("scenario_requests")
    trained = training.Trained.load(store / TRAINED)
    estimate_scenarios(data.input("scenario_requests"), trained, store / ANSWERS)


STAGES = {"cleaning": _clean, "training": _train, "estimation": _estimate}


def run_refresh(data: EnergyData, store: Store, run: str) -> list[str]:
    """Run the stages not yet completed for `run` and return their names.

    Stages exchange data only through stored output. Reuse the run name to resume after an
    interruption, or pass a new name, such as the date, to refresh from new inputs.
    """
    checkpoint_dir = store.folder / "_runs" / run
    pending = [stage for stage in STAGES if not (checkpoint_dir / stage).exists()]
    for stage in pending:
        log.info("run %s: starting %s", run, stage)
        STAGES[stage](data, store)
        checkpoint_dir.mark(stage)
    return pending


def summarize_refresh(store: Store) -> DataFrame:
    """Summarize month counts, test RMSE and scenario estimates per state in the stored panel."""
    trained_store = store / TRAINED
    model = PriceModel.load(trained_store.table(training.MODEL))
    squared_errors = " + ".join(
        f"pow({target} - predicted_{target}, 2)" for target in TARGETS
    )
    panel = training.read_exported_panel(trained_store)
    month_counts = panel.groupBy("state").agg(count("*").alias("panel_months"))
    errors = (
        model.predict(
            assign_train_test_folds(training.read_exported_facts(trained_store))
        )
        .groupBy("state")
        .agg(
            count("*").alias("fact_months"),
            count_if("is_test").alias("test_months"),
            expr(
                f"sqrt(avg(if(is_test, {squared_errors}, null)) / {len(TARGETS)}) AS test_rmse"
            ),
        )
    )
    scenario_stats = (
        (store / ANSWERS)
        .read("estimates")
        .groupBy("state")
        .agg(count("*").alias("scenarios"), avg("all_sectors").alias("mean_estimate"))
    )
    joined = month_counts.join(errors, "state", "left").join(
        scenario_stats, "state", "left"
    )
    return joined.fillna(0, ["fact_months", "test_months", "scenarios"])
