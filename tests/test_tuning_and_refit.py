"""Test tuning the number of similar months to match and propagating revisions to estimates."""

import shutil
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import make_dataframe, write_inputs
from tests.catalog import SQL
from tests.compare import assert_same_rows, run_sql
from wattledger import cli
from wattledger.errors import InputError
from wattledger.model.features import assign_train_test_folds
from wattledger.model.tuning import match_count_errors
from wattledger.operators.revisions import apply_revisions_to_history
from wattledger.plans import training
from wattledger.plans.dataset import EnergyData
from wattledger.queries.support import train_and_save
from wattledger.schemas import FACTS_SCHEMA, STATE_MONTH, TARGETS
from wattledger.sources.store import Store


def fact_row(state: str, month: int, price_cents: float | None, **overrides) -> dict:
    row = {"state": state, "date": date(2010, month, 1), "population": 1000}
    return {**row, **dict.fromkeys(TARGETS, price_cents), **overrides}


@pytest.fixture
def split(spark):
    """Return synthetic facts with December held out. State B has no training months to match."""
    facts = [
        fact_row("A", 1, 10, wind=3, solar=1),
        fact_row("A", 2, 14, wind=3, solar=1),
        fact_row("A", 3, 30, wind=1, solar=3),
        fact_row("A", 4, 99, wind=3, solar=1, industrial=0),
        fact_row("A", 12, 13, wind=3, solar=1, residential=20),
        fact_row("B", 12, 5, wind=1),
    ]
    return make_dataframe(spark, FACTS_SCHEMA, facts).withColumn(
        "is_test", F.month("date") == 12
    )


def test_tie_break_prefers_earlier_month_and_smaller_match_count(split):
    errors_df = match_count_errors(split, [9, 1, 2, 3, 3])
    assert_same_rows(
        errors_df.where("target IN ('commercial', 'residential')"),
        [
            (1, "commercial", 1, 3, False),
            (2, "commercial", 1, 1, True),
            (3, "commercial", 1, 5, False),
            (9, "commercial", 1, 5, False),
            (1, "residential", 1, 10, False),
            (2, "residential", 1, 8, False),
            (3, "residential", 1, 2, True),
            (9, "residential", 1, 2, False),
        ],
    )


@pytest.mark.parametrize("counts", [[], [0, 1]])
def test_rejects_invalid_match_counts(split, counts):
    with pytest.raises(InputError):
        match_count_errors(split, counts)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_tuning_reads_lf_and_crlf_line_endings(dirty_dir, store, tmp_path, line_end):
    export_path = tmp_path / "facts.csv"
    facts = run_sql(SQL["state_month_facts"], dirty_dir).to_pandas()
    facts.to_csv(export_path, index=False, lineterminator=line_end)
    options = [
        f"--facts={export_path}",
        f"--output={store.folder.path}",
        "--counts",
        "1",
        "5",
    ]
    assert cli.main(["tune-months", *options]) == 0
    from_clause = f"FROM ({SQL['match_count_tuning_job']}) WHERE match_count IN (1, 5)"
    expected = run_sql(f"SELECT * EXCLUDE (is_best) {from_clause}", dirty_dir)
    assert expected.num_rows == 8
    assert_same_rows(store.read("match_count_errors").drop("is_best"), expected)


def test_revisions_update_insert_and_delete_facts(spark):
    history = [
        fact_row("A", 1, 8),
        fact_row("A", 2, None),
        fact_row("A", 3, 0, commercial=6),
        fact_row("A", 4, 0),
        fact_row("A", 5, None),
    ]
    revisions = [
        ("A", date(2010, 1, 1), "commercial", 9.0),
        ("A", date(2010, 1, 1), "industrial", 0.0),
        ("A", date(2010, 2, 1), "industrial", 7.0),
        ("A", date(2010, 3, 1), "commercial", 0.0),
    ]
    revisions_df = spark.createDataFrame(
        revisions, [*STATE_MONTH, "target", "new_price"]
    )
    result_df = apply_revisions_to_history(
        make_dataframe(spark, FACTS_SCHEMA, history), revisions_df
    )
    null_prices = (None,) * 4
    assert_same_rows(
        result_df.select(F.month("date"), *TARGETS),
        [
            (1, 8, 9, 0, 8),
            (2, 0, 0, 7, 0),
            (3, *null_prices),
            (4, 0, 0, 0, 0),
            (5, *null_prices),
        ],
    )


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("trained")
    train_and_save(EnergyData.at(spark, data_dir), Store.at(spark, folder))
    return folder


def refit(input_dir, trained_dir, output_dir) -> int:
    return cli.main(
        [
            "refit",
            f"--input={input_dir}",
            f"--trained={trained_dir}",
            f"--output={output_dir}",
        ]
    )


def revised_facts(data_dir: str) -> pd.DataFrame:
    facts, panel, revisions = (
        run_sql(SQL[name], data_dir).to_pandas().set_index(STATE_MONTH)
        for name in ("state_month_facts", "population_panel", "revised_fact_prices")
    )
    history = panel.join(facts[list(TARGETS)]).fillna(0)
    for revision in revisions.itertuples():
        history.loc[revision.Index, revision.target] = revision.new_price
    has_price = history[list(TARGETS)].any(axis=1)
    in_original_facts = history.index.isin(facts.index)
    return history[
        np.where(history.index.isin(revisions.index), has_price, in_original_facts)
    ].reset_index()


def test_refit_matches_reference_models_and_preserves_previous_run(
    data_dir, trained, store
):
    old_files = sorted(trained.rglob("*"))
    assert refit(data_dir, trained, f"{trained}/") == 1
    assert refit(data_dir, trained, store.folder.path) == 0
    assert sorted(trained.rglob("*")) == old_files

    facts_df = training.read_exported_facts(store)
    assert_same_rows(facts_df, revised_facts(data_dir))
    split = assign_train_test_folds(facts_df).toPandas()
    models = {
        "old": brute_force.fit_dense_model(brute_force.split_facts(data_dir)),
        "new": brute_force.fit_dense_model(split),
    }
    expected_metrics = [
        (name, *target_metrics)
        for name, model in models.items()
        for target_metrics in zip(
            TARGETS, *brute_force.rmse_and_r2(model, split[split.is_test])
        )
    ]
    metrics_df = store.read("refit_metrics").where("target != 'overall'")
    assert_same_rows(
        metrics_df.select("model", "target", "rmse", "r2"), expected_metrics, rtol=1e-6
    )
    coefficients_df = training.Trained.load(store).model.coefficients()
    assert_same_rows(coefficients_df, models["new"].table(), rtol=1e-5)

    valid_scenarios_sql = (
        f"FROM ({SQL['parse_scenarios']}) WHERE is_pass ORDER BY scenario_id"
    )
    scenarios = run_sql(valid_scenarios_sql, data_dir).to_pandas()
    old_estimates, new_estimates = (
        model.predict(scenarios).ravel() for model in models.values()
    )
    shifts = store.read("estimate_shifts").orderBy("scenario_id", "target").toPandas()
    assert (
        shifts.scenario_id.tolist()
        == scenarios.scenario_id.repeat(len(TARGETS)).tolist()
    )
    assert shifts["shift"].abs().max() > 0.001
    np.testing.assert_allclose(
        shifts["shift"], new_estimates - old_estimates, rtol=1e-5, atol=1e-6
    )
    np.testing.assert_allclose(
        shifts.old_estimate, old_estimates, rtol=1e-6, atol=0.005001
    )
    np.testing.assert_allclose(
        shifts.new_estimate, new_estimates, rtol=1e-6, atol=0.005001
    )


def test_estimates_are_unchanged_without_revisions(data_dir, trained, store, tmp_path):
    input_dir = write_inputs(tmp_path / "in", price_revisions=())
    for name in ("scenario_requests", "state_codes", "inflation"):
        source = Path(data_dir) / f"{name}.parquet"
        (shutil.copytree if source.is_dir() else shutil.copy)(
            source, input_dir / source.name
        )
    assert refit(input_dir, trained, store.folder.path) == 0
    shifts_df = store.read("estimate_shifts").selectExpr(
        "shift", "new_estimate - old_estimate"
    )
    assert_same_rows(shifts_df.distinct(), [(0, 0)])
