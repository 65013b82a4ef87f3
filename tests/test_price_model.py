"""Test the price model on edge cases: noiseless, collinear, constant, tiny or empty data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from tests import brute_force
from tests.compare import assert_same_rows
from wattledger.errors import InputError
from wattledger.model import evaluation, robust, validation
from wattledger.model.features import assign_train_test_folds
from wattledger.model.price_model import PriceModel, fit_price_model
from wattledger.schemas import FEATURES, FUELS, TARGETS

SLOPES = np.linspace(-2e-5, 3e-5, len(FEATURES))


def random_facts(states: int = 6, months: int = 30, noise: float = 0.5) -> pd.DataFrame:
    """Generate synthetic state-month facts with linear prices plus Gaussian noise.

    Fuel values are whole numbers, so a sum of fuel columns is exactly collinear with its terms.
    """
    rng = np.random.default_rng(3)
    state_ids = np.repeat(np.arange(states), months)
    facts = pd.DataFrame(
        rng.uniform(0, 1e5, (len(state_ids), len(FUELS))).round(), columns=FUELS
    )
    facts["population"] = 100_000 * (state_ids + 1) + rng.integers(
        0, 5000, len(state_ids)
    )
    facts["state"] = [f"S{n}" for n in state_ids]
    facts["date"] = [
        date(2009 + m // 12, m % 12 + 1, 1) for m in range(months)
    ] * states
    facts["fold"] = (np.arange(len(state_ids)) % 4).astype("int32")
    facts["is_test"] = facts.fold == 0
    noiseless_prices = 10 + state_ids + facts[list(FEATURES)] @ SLOPES
    for target in TARGETS:
        facts[target] = noiseless_prices + rng.normal(0, noise, len(state_ids))
    return facts


def state_number(facts: pd.DataFrame) -> pd.Series:
    return facts.state.str[1:].astype(int)


EDGE_CASE_TRANSFORMS = {
    "plain": lambda df: df,
    "fuel that nobody has": lambda df: df.assign(geo=0.0),
    "feature equal everywhere": lambda df: df.assign(nuclear=1234567.1),
    "level populations": lambda df: df.assign(
        population=(state_number(df) + 1) ** 2 * 1000
    ),
    "two level features": lambda df: df.assign(
        geo=state_number(df) * 0.7, wind=state_number(df) % 2 * 3.0
    ),
    "collinear fuels": lambda df: df.assign(solar=df.wind * 2 + df.geo),
    "collinear within states": lambda df: df.assign(
        solar=df.wind / 2 + state_number(df)
    ),
    "state without training rows": lambda df: df.assign(
        is_test=df.is_test | (df.state == "S2")
    ),
    "single state": lambda df: df[df.state == "S1"],
    "fewer rows than features": lambda df: df.groupby("state").head(3),
}


@pytest.mark.parametrize("case", EDGE_CASE_TRANSFORMS)
def test_fit_matches_minimum_norm_solution(spark, case):
    facts = EDGE_CASE_TRANSFORMS[case](random_facts())
    model = fit_price_model(spark.createDataFrame(facts))
    reference_model = brute_force.ExactModel(facts[~facts.is_test], facts.state)
    assert_same_rows(model.coefficients(), reference_model.table(), 1e-7, 1e-12)


def test_fit_recovers_noiseless_linear_prices(spark):
    split_df = spark.createDataFrame(random_facts(noise=0))
    model = fit_price_model(split_df)
    np.testing.assert_allclose(model.weights[1:, 0], SLOPES, rtol=1e-9)
    assert model.state_effects.agg(F.sum("residential")).first()[0] == pytest.approx(
        0, abs=1e-9
    )
    for row in evaluation.holdout_metrics(model.predict(split_df)).collect():
        assert (row.rmse, row.r2) == pytest.approx((0, 1), abs=1e-9)


def test_fit_scales_to_more_states_than_dense_solver_supports(spark):
    model = fit_price_model(
        spark.createDataFrame(random_facts(states=5000, months=4, noise=0))
    )
    np.testing.assert_allclose(model.weights[1:, 0], SLOPES, rtol=1e-6)
    assert model.state_effects.count() == 5000


def test_constant_target_r2_is_one_only_for_exact_predictions(spark):
    facts = random_facts().assign(commercial=7.3)
    facts.loc[facts.is_test, "industrial"] = 0.0
    split_df = spark.createDataFrame(facts)
    metrics_df = evaluation.holdout_metrics(fit_price_model(split_df).predict(split_df))
    r2 = dict(metrics_df.select("target", "r2").collect())
    assert (r2["commercial"], r2["industrial"]) == (1, 0)


@pytest.mark.parametrize("is_test", [True, False])
def test_metrics_are_null_without_training_or_test_rows(spark, is_test):
    split_df = spark.createDataFrame(random_facts().assign(is_test=is_test))
    metrics_df = evaluation.holdout_metrics(fit_price_model(split_df).predict(split_df))
    split_sizes = (0, 180) if is_test else (180, 0)
    assert_same_rows(
        metrics_df,
        [(target, *split_sizes, None, None) for target in (*TARGETS, "overall")],
    )


def test_cross_validation_reports_all_folds_when_only_one_has_rows(spark):
    split_df = spark.createDataFrame(random_facts().assign(fold=2))
    expected = [
        (fold, target, *((0, 180) if fold == 2 else (180, 0)), None, None)
        for fold in range(4)
        for target in TARGETS
    ]
    assert_same_rows(validation.cross_validated_metrics(split_df), expected)


def test_save_and_load_preserves_predictions_and_feature_order(spark, store):
    split_df = spark.createDataFrame(random_facts())
    model = fit_price_model(split_df)
    model.save(store.table("model"))
    input_df = split_df.unionByName(
        split_df.withColumn("state", concat("state", lit(" unseen")))
    )
    assert_same_rows(
        PriceModel.load(store.table("model")).predict(input_df),
        model.predict(input_df),
        0,
        0,
    )
    feature_order = [
        row.feature for row in store.read("model").orderBy("slot").collect()
    ]
    assert feature_order == ["intercept", *FEATURES, *[f"state_S{n}" for n in range(6)]]


def test_model_without_training_rows_round_trips_with_no_coefficients(spark, store):
    model = fit_price_model(spark.createDataFrame(random_facts().assign(is_test=True)))
    model.save(store.table("model"))
    assert model.coefficients().isEmpty()
    assert PriceModel.load(store.table("model")).weights is None


def test_load_rejects_model_with_mismatched_features(spark, store):
    fit_price_model(spark.createDataFrame(random_facts())).save(store.table("model"))
    store.write("model", store.read("model").where("feature != 'wind'"))
    with pytest.raises(InputError, match="other features"):
        PriceModel.load(store.table("model"))


def test_split_depends_on_seed_but_not_on_other_rows(spark):
    facts_df = spark.createDataFrame(random_facts()).select("state", "date")
    single_state_df = assign_train_test_folds(
        facts_df.where("state = 'S3'").repartition(5)
    )
    assert_same_rows(
        single_state_df, assign_train_test_folds(facts_df).where("state = 'S3'")
    )
    assert (
        not assign_train_test_folds(facts_df, seed=1)
        .exceptAll(assign_train_test_folds(facts_df))
        .isEmpty()
    )


def test_identical_errors_fall_in_first_histogram_bin(spark):
    rows = [(target, False, 10.0, 11.0) for target in TARGETS]
    comparison_df = spark.createDataFrame(
        rows, ["target", "is_test", "actual", "predicted"]
    )
    expected = [
        ("all", t, n, -1.0, -1.0, int(n == 1)) for t in TARGETS for n in range(1, 51)
    ]
    assert_same_rows(evaluation.error_histograms(comparison_df), expected)


@pytest.mark.parametrize(
    ("noise", "zero_share", "case"),
    [
        (0.1, 0.0, "plain"),
        (0.5, 0.45, "collinear fuels"),
        (40.0, 0.1, "level populations"),
        (2000.0, 0.0, "state without training rows"),
    ],
)
def test_robust_fit_minimizes_huber_loss(spark, noise, zero_share, case):
    facts = EDGE_CASE_TRANSFORMS[case](random_facts(noise=noise))
    facts[list(TARGETS)] *= (
        np.random.default_rng(5).random((len(facts), 4)) >= zero_share
    )
    split_df = spark.createDataFrame(facts)
    train = facts[~facts.is_test]
    design_matrix = brute_force.fit_dense_model(facts).design(train)
    for row in robust.compare_fits(
        split_df, *robust.fit_plain_and_robust(split_df)
    ).collect():
        lower_bound = brute_force.huber_lower_bound(
            design_matrix, train[row.target].to_numpy()
        )
        assert (
            lower_bound * (1 - 1e-9)
            <= row.robust_loss
            <= min(lower_bound * 1.001, row.plain_loss)
        )


def test_robust_fit_matches_ols_on_noiseless_prices(spark):
    ols_model, robust_model = robust.fit_plain_and_robust(
        spark.createDataFrame(random_facts(noise=0))
    )
    assert_same_rows(robust_model.coefficients(), ols_model.coefficients())


def test_robust_fit_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(robust, "_TOLERANCE", -1.0)
    with pytest.raises(ArithmeticError, match="stalled"):
        robust.fit_plain_and_robust(spark.createDataFrame(random_facts()))


def test_overflow_error_includes_feature_name(spark):
    facts = random_facts()
    facts.loc[1, "hydro"] = 1e200
    with pytest.raises(InputError, match="^hydro: values too large"):
        fit_price_model(spark.createDataFrame(facts))
