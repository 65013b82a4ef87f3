"""Training job: fit, evaluate and save a model from the clean tables, with both CSV exports."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from wattledger.model.evaluation import holdout_metrics
from wattledger.model.features import SEED, assign_train_test_folds
from wattledger.model.price_model import PriceModel, fit_price_model
from wattledger.model.robust import compare_fits, fit_plain_and_robust
from wattledger.operators.panel import (
    months_without_census,
    population_panel,
    build_priced_history,
    state_month_facts,
)
from wattledger.operators.prices import (
    conflicting_prices,
    prices_without_inflation,
    sector_prices,
)
from wattledger.plans.dataset import EnergyData
from wattledger.schemas import FACTS_SCHEMA, PANEL_SCHEMA
from wattledger.scratch import materialize
from wattledger.sources.csv_exports import read_export, write_export
from wattledger.sources.inputs import check_unique_key
from wattledger.sources.store import Store, run_concurrently

MODEL = "model"
PANEL_EXPORT = "panel_csv"
FACTS_EXPORT = "facts_csv"


def export_panel(panel: DataFrame, store: Store) -> None:
    """Overwrite the store's CSV export of the panel."""
    write_export(panel, store.folder / PANEL_EXPORT, PANEL_SCHEMA)


def export_facts(facts: DataFrame, store: Store) -> None:
    """Overwrite the store's CSV export of the facts."""
    write_export(facts, store.folder / FACTS_EXPORT, FACTS_SCHEMA)


def read_exported_panel(store: Store) -> DataFrame:
    """Read the panel from the store's CSV export."""
    return read_export(store.folder / PANEL_EXPORT, PANEL_SCHEMA)


def read_exported_facts(store: Store) -> DataFrame:
    """Read the facts from the store's CSV export."""
    return read_export(store.folder / FACTS_EXPORT, FACTS_SCHEMA)


def save_trained(
    model: PriceModel, panel: DataFrame, facts: DataFrame, store: Store
) -> None:
    """Save the model and both exports so `Trained.load` can read them."""
    writes = [
        partial(model.save, store.table(MODEL)),
        partial(export_panel, panel, store),
        partial(export_facts, facts, store),
    ]
    run_concurrently(store.folder.spark, writes)


@dataclass(frozen=True)
class Trained:
    """Artifacts for scenario estimation: the model and the panel joined with the fact prices."""

    model: PriceModel
    history: DataFrame

    @classmethod
    def load(cls, store: Store) -> "Trained":
        """Load a training run's output. The exports are parsed and joined once, then reused."""
        store.require([MODEL, PANEL_EXPORT, FACTS_EXPORT])
        history = build_priced_history(
            read_exported_panel(store), read_exported_facts(store)
        )
        return cls(PriceModel.load(store.table(MODEL)), materialize(history, "history"))

    @property
    def states(self) -> DataFrame:
        """The distinct states that are valid in a scenario request."""
        return self.history.select("state").distinct()


def train_price_model(
    monthly: DataFrame,
    prices: DataFrame,
    census: DataFrame,
    inflation: DataFrame,
    store: Store,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save the model, export panel and facts, and return the stored holdout `metrics`.

    `monthly` and `prices` are the `state_monthly` and `clean_prices` tables. Rows with missing
    census data, missing inflation data or conflicting prices are written to `quarantine/`.
    """
    check_unique_key(census, "state")
    check_unique_key(inflation, "year")
    panel = population_panel(monthly, census)

    def train() -> DataFrame:
        facts = materialize(
            state_month_facts(panel, sector_prices(prices, inflation)), "facts"
        )
        split = assign_train_test_folds(facts, seed)
        model = fit_price_model(split)
        save_trained(model, panel, facts, store)
        return store.write("metrics", holdout_metrics(model.predict(split)))

    def write_quarantine() -> None:
        rejected = {
            "no_census": months_without_census(monthly, census),
            "no_inflation": prices_without_inflation(prices, inflation),
            "conflicting_prices": conflicting_prices(prices, inflation),
        }
        (store / "quarantine").write_all(rejected)

    metrics, _ = run_concurrently(store.folder.spark, [train, write_quarantine])
    return metrics


def train_from_cleaned(data: EnergyData, store: Store, seed: int = SEED) -> DataFrame:
    """Validate the lookup tables in `data`, then run `train_price_model` on its clean tables."""
    data.check("census", "inflation")
    lookups = data.input("census"), data.input("inflation")
    return train_price_model(data.state_monthly, data.prices, *lookups, store, seed)


def save_robust_model(facts: DataFrame, store: Store, seed: int = SEED) -> DataFrame:
    """Fit and save the outlier-robust model, then write and return its `gain` over the baseline."""
    split = materialize(assign_train_test_folds(facts, seed), "split")
    baseline_model, robust_model = fit_plain_and_robust(split)
    robust_model.save(store.table(MODEL))
    return store.write("gain", compare_fits(split, baseline_model, robust_model))


def train_robust_from_cleaned(
    data: EnergyData, store: Store, seed: int = SEED
) -> DataFrame:
    """Run `save_robust_model` and write both exports so the store can serve scenario requests."""
    data.check("census", "inflation")
    check_unique_key(data.input("census"), "state")
    check_unique_key(data.input("inflation"), "year")
    facts = materialize(data.facts, "facts")
    gain = save_robust_model(facts, store, seed)
    export_panel(data.panel, store)
    export_facts(facts, store)
    return gain
