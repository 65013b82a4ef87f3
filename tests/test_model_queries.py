"""Test the model-based queries against a dense, single-machine reference implementation."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.catalog import SQL
from tests.compare import assert_same_rows, run_sql
from wattledger.schemas import FEATURES, TARGETS

PRICE_COLUMNS = list(TARGETS)


def parametrize_query(name: str):
    return pytest.mark.parametrize("name", [name])


@pytest.fixture
def result(query_result, name, data_dir):
    return query_result(name, data_dir)


def run_reference_sql(name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(SQL[name], data_dir).to_pandas()


@pytest.fixture(scope="module")
def facts(data_dir):
    return brute_force.split_facts(data_dir)


@pytest.fixture(scope="module")
def dense(facts):
    return brute_force.fit_dense_model(facts)


@pytest.fixture(scope="module")
def comparison(facts):
    return brute_force.compare_predictions(facts)


@pytest.fixture(scope="module")
def answers(data_dir, dense):
    """Return all parsed requests, with rounded price predictions for the valid ones."""
    parsed = run_reference_sql("parse_scenarios", data_dir)
    parsed[PRICE_COLUMNS] = dense.predict(parsed).round(2)
    return parsed


@pytest.fixture(scope="module")
def matches(data_dir, facts):
    closest_months = run_reference_sql("closest_months", data_dir).sort_values(
        ["scenario_id", "match_rank"]
    )
    return closest_months.merge(facts, on=["state", "date"], how="left")


@parametrize_query("model_coefficients")
def test_coefficients(result, dense):
    assert_same_rows(result, dense.table(), 1e-7, 1e-16)


@parametrize_query("actual_vs_predicted")
def test_actual_vs_predicted(result, comparison):
    assert_same_rows(result, comparison, rtol=0)


@parametrize_query("holdout_errors")
def test_holdout_errors(result, comparison):
    holdout = comparison[comparison.is_test]
    expected = holdout.assign(log_percent_error=2 + np.log10(holdout.relative_error))
    assert_same_rows(result, expected, atol=1e-7)


@parametrize_query("error_histograms")
def test_error_histograms(result, comparison):
    nonzero_errors = comparison[comparison.relative_error >= 1e-9]
    expected = []
    scopes = [
        ("test", nonzero_errors[nonzero_errors.is_test], 2, 20),
        ("all", nonzero_errors, 0, 50),
    ]
    for scope, rows, log_offset, num_bins in scopes:
        log_errors = np.log10(rows.relative_error) + log_offset
        edges = np.histogram_bin_edges(log_errors, num_bins)
        for target in TARGETS:
            counts = np.histogram(log_errors[rows.target == target], edges)[0]
            expected += [
                (scope, target, i + 1, *edges[i : i + 2], counts[i])
                for i in range(num_bins)
            ]
    assert_same_rows(result, expected, atol=1e-6)


@parametrize_query("error_by_price_band")
def test_error_by_price_band(result, comparison):
    rows = comparison[comparison.actual != 0]
    rows = rows.assign(
        band_start=rows.actual // 5 * 5, squared=(rows.actual - rows.predicted) ** 2
    )
    expected = rows.groupby(["target", "band_start"], as_index=False).agg(
        row_count=("actual", "size"),
        mean_actual=("actual", "mean"),
        mean_predicted=("predicted", "mean"),
        rmse=("squared", lambda squared_errors: squared_errors.mean() ** 0.5),
    )
    assert_same_rows(result, expected)


@parametrize_query("cross_validated_metrics")
def test_cross_validated_metrics(result, facts):
    expected = []
    for fold in range(4):
        train = facts[facts.fold != fold]
        test = facts[facts.fold == fold]
        scores = brute_force.rmse_and_r2(
            brute_force.DenseModel(train, facts.state), test
        )
        for target, rmse, r2 in zip(TARGETS, *scores, strict=True):
            expected.append((fold, target, len(train), len(test), rmse, r2))
    assert_same_rows(result, expected)


@parametrize_query("yearly_backtest")
def test_yearly_backtest(result, facts):
    years = pd.to_datetime(facts.date).dt.year
    expected = []
    for year in sorted(set(years[years > 2010])):
        train = facts[years < year]
        test = facts[(years == year) & facts.state.isin(train.state)]
        rmse, _ = brute_force.rmse_and_r2(
            brute_force.DenseModel(train, facts.state), test
        )
        state_means = (
            train.groupby("state")[PRICE_COLUMNS].mean().loc[test.state].to_numpy()
        )
        baseline_rmse = np.sqrt(
            ((test[PRICE_COLUMNS].to_numpy() - state_means) ** 2).mean(axis=0)
        )
        for target, *errors in zip(TARGETS, rmse, baseline_rmse, strict=True):
            expected.append((year, target, len(train), len(test), *errors))
    assert_same_rows(result, expected)


@parametrize_query("robust_price_fit")
def test_robust_fit_is_within_tolerance_of_minimum_huber_loss(result, facts, dense):
    train = facts[~facts.is_test]
    ols_residuals = train[PRICE_COLUMNS] - dense.predict(train)
    rows = list(result.to_pandas().itertuples())
    assert sorted(row.target for row in rows) == PRICE_COLUMNS
    for row in rows:
        lower_bound = brute_force.huber_lower_bound(
            dense.design(train), train[row.target].to_numpy()
        )
        assert row.train_rows == len(train)
        assert row.plain_loss == pytest.approx(
            brute_force.huber_loss(ols_residuals[row.target])
        )
        assert (
            lower_bound * (1 - 1e-9)
            <= row.robust_loss
            <= min(lower_bound * 1.001, row.plain_loss)
        )
        assert row.test_mae > 0


@parametrize_query("price_model_training_job")
def test_training_job_metrics(result, facts, dense):
    rmse, r2 = brute_force.rmse_and_r2(dense, facts[facts.is_test])
    split_sizes = (~facts.is_test).sum(), facts.is_test.sum()
    expected = [
        (target, *split_sizes, a, b)
        for target, a, b in zip(TARGETS, rmse, r2, strict=True)
    ]
    expected.append(("overall", *split_sizes, np.sqrt((rmse**2).mean()), r2.mean()))
    assert_same_rows(result, expected)


@parametrize_query("model_diagnostics_job")
def test_diagnostics_job_error_bands(result, comparison):
    labels = ["under_1", "1_to_10", "10_to_100", "over_100"]
    bands = pd.cut(
        comparison.relative_error, [0, 0.01, 0.1, 1, np.inf], right=False, labels=labels
    )
    expected = (
        comparison.assign(band=bands.astype(object).fillna("undefined"))
        .groupby(["target", "band"], as_index=False)
        .agg(row_count=("is_test", "size"), test_rows=("is_test", "sum"))
    )
    expected["share"] = expected.row_count / (len(comparison) / 4)
    assert_same_rows(result, expected)


@parametrize_query("green_siting_ranking")
def test_green_siting_ranking(result, data_dir, facts, dense):
    panel = (
        run_reference_sql("population_panel", data_dir).fillna(0).sort_values("date")
    )
    latest = panel[panel.state.isin(facts.state)].groupby("state").tail(12)
    base = latest.groupby("state", as_index=False)[list(FEATURES)].mean()
    rankings = []
    for fuel in ("solar", "wind"):
        entry_price = dense.predict(base.assign(**{fuel: base[fuel] + 10_000}))[:, 0]
        candidates = base.assign(
            fuel=fuel, base_price=dense.predict(base)[:, 0], entry_price=entry_price
        )
        rank = candidates.entry_price.round(6).rank(method="first", ascending=False)
        rankings.append(
            candidates.assign(monthly_revenue=entry_price * 100_000, position=rank)
        )
    assert_same_rows(result, pd.concat(rankings))


@parametrize_query("score_scenarios")
def test_score_scenarios(result, answers):
    assert_same_rows(result, answers[answers.is_pass])


@parametrize_query("scenario_history_gap")
def test_scenario_history_gap(result, answers, matches):
    prices = matches.melt("scenario_id", PRICE_COLUMNS, "target", "paid").replace(
        {"paid": {0: np.nan}}
    )
    history = prices.groupby(["scenario_id", "target"], as_index=False).paid.agg(
        priced_matches="count",
        history_mean="mean",
        history_min="min",
        history_max="max",
    )
    expected = answers.melt("scenario_id", PRICE_COLUMNS, "target", "predicted").merge(
        history
    )
    expected["ratio"] = expected.predicted / expected.history_mean
    assert_same_rows(result, expected)


@parametrize_query("scenario_estimate_job")
def test_scenario_estimate_job(result, data_dir, answers, matches):
    match_summary = matches.groupby("scenario_id", as_index=False).agg(
        match_dates=("date", lambda dates: ",".join(map(str, dates))),
        priced_matches=("all_sectors", "count"),
    )
    feature_means = (
        run_reference_sql("typical_values", data_dir)
        .set_index(["state", "feature"])
        .mean_value
    )
    expected = answers.merge(match_summary, how="left").merge(
        feature_means.unstack().add_prefix("typical_").reset_index(), how="left"
    )
    assert_same_rows(result, expected)


@parametrize_query("stream_scenario_answers")
def test_stream_scenario_answers(result, data_dir, answers, matches):
    request_times = run_sql(
        "SELECT DISTINCT scenario_id, requested_at FROM scenario_requests", data_dir
    )
    best_matches = matches.loc[
        matches.match_rank == 1, ["scenario_id", "date", "all_sectors"]
    ]
    best_matches.columns = ["scenario_id", "best_date", "best_price"]
    expected = answers.merge(request_times.to_pandas()).merge(best_matches, how="left")
    assert_same_rows(result, expected)


@parametrize_query("full_refresh_job")
def test_full_refresh_summary(result, data_dir, facts, comparison, answers):
    holdout = comparison[comparison.is_test]
    squared_errors = (holdout.actual - holdout.predicted) ** 2
    expected = pd.DataFrame(
        {
            "panel_months": run_reference_sql("population_panel", data_dir)
            .groupby("state")
            .size(),
            "fact_months": facts.groupby("state").size(),
            "test_months": facts.groupby("state").is_test.sum(),
            "test_rmse": squared_errors.groupby(holdout.state).mean() ** 0.5,
            "scenarios": answers.groupby("state").size(),
            "mean_estimate": answers.groupby("state").all_sectors.mean(),
        }
    ).fillna({"fact_months": 0, "test_months": 0, "scenarios": 0})
    assert_same_rows(result, expected.reset_index())
