"""The fitted price model: four linear models over seven fuels, population and the state."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, isnull, lit

from wattledger.errors import InputError
from wattledger.functions.numbers import round_cents
from wattledger.model.features import STATE_PREFIX, with_state_feature_index
from wattledger.model.least_squares import (
    TERMS,
    LeastSquaresFit,
    solve_fits,
    linear_sql,
    state_moments,
)
from wattledger.operators.skew import join_lookup
from wattledger.schemas import TARGETS
from wattledger.scratch import materialize
from wattledger.sources.store import StoredTable


def _linear_predictor_sql(weights: np.ndarray | None, target: str) -> str:
    if weights is None:
        return "double(null)"
    return linear_sql(
        [f"double('{weight}')" for weight in weights[:, TARGETS.index(target)]]
    )


@dataclass(frozen=True)
class PriceModel:
    """A linear model with intercepts and slopes in a matrix and state effects in a DataFrame.

    `weights` has one row per entry in `TERMS` and one column per target, or is None if the training
    set was empty. `state_effects` has one row per state and one column per target.
    """

    weights: np.ndarray | None
    state_effects: DataFrame

    def predict(self, df: DataFrame, prefix: str = "predicted_") -> DataFrame:
        """Add an unrounded `<prefix><target>` prediction per target. Unseen states get effect 0."""
        effects = self.state_effects.selectExpr(
            "state", *[f"{t} AS _effect_{t}" for t in TARGETS]
        )
        prediction_exprs = [
            f"{_linear_predictor_sql(self.weights, t)} + coalesce(_effect_{t}, 0d) AS {prefix}{t}"
            for t in TARGETS
        ]
        return join_lookup(df, effects, "state", "left").selectExpr(
            *df.columns, *prediction_exprs
        )

    def estimate(self, scenarios: DataFrame) -> DataFrame:
        """Predict each scenario's four prices, rounded to two decimals but not clipped at zero."""
        price_cols = [
            round_cents(f"predicted_{target}").alias(target) for target in TARGETS
        ]
        return self.predict(scenarios).select("scenario_id", "state", *price_cols)

    def _terms(self) -> DataFrame:
        """Return one row of weights per term. The intercept is not a feature, so its slot is -1."""
        weights = np.empty((0, len(TARGETS))) if self.weights is None else self.weights
        columns = {
            "slot": pa.array(range(-1, len(weights) - 1), pa.int32()),
            "feature": pa.array(TERMS[: len(weights)], pa.string()),
            **dict(zip(TARGETS, weights.T, strict=True)),
        }
        return self.state_effects.sparkSession.createDataFrame(
            pa.table(columns)
        ).coalesce(1)

    def coefficients(self) -> DataFrame:
        """Return one row per target and feature, including 'intercept' and the state indicators."""
        indicators = self.state_effects.selectExpr(
            f"'{STATE_PREFIX}' || state AS feature", *TARGETS
        )
        wide_df = self._terms().drop("slot").unionByName(indicators)
        long_df = wide_df.unpivot("feature", list(TARGETS), "target", "coefficient")
        return long_df.select("target", "feature", "coefficient")

    def save(self, table: StoredTable) -> None:
        """Save the model in a single write, with one row per feature and its index in `slot`."""
        indicators = with_state_feature_index(self.state_effects)
        table.replace(self._terms().unionByName(indicators, allowMissingColumns=True))

    @classmethod
    def load(cls, table: StoredTable) -> "PriceModel":
        """Read a saved model, refusing one that was fitted to other features."""
        model_df = table.read()
        terms = sorted(
            model_df.filter(isnull("state")).collect(), key=lambda term: term.slot
        )
        if terms and tuple(term.feature for term in terms) != TERMS:
            raise InputError(
                f"the model in {table.folder.path} has other features than {TERMS}"
            )
        weights = np.array([[term[target] for target in TARGETS] for term in terms])
        effects = model_df.filter(isnotnull("state")).select("state", *TARGETS)
        return cls(weights if terms else None, effects)


def fit_shared_weights(split_df: DataFrame) -> LeastSquaresFit | None:
    """Fit intercepts and slopes on rows where `is_test` is false; return None if there are none."""
    return solve_fits(
        state_moments(split_df.filter("NOT is_test"), lit(0), {0: [0]})
    ).get(0)


def add_state_effects(fit: LeastSquaresFit | None, split_df: DataFrame) -> PriceModel:
    """Add the state effects: each state's mean training residual, or 0 without training rows."""
    weights = fit.weights if fit else None
    residual_exprs = [
        f"coalesce(avg(if(is_test, null, {t} - {_linear_predictor_sql(weights, t)})), 0d) AS {t}"
        for t in TARGETS
    ]
    effects = split_df.groupBy("state").agg(*map(expr, residual_exprs))
    return PriceModel(
        weights, materialize(effects if fit else effects.limit(0), "state-effects")
    )


def fit_price_model(split_df: DataFrame) -> PriceModel:
    """Fit an ordinary least-squares model on the training rows from `assign_train_test_folds`.

    The input is scanned twice, so pass a materialized table.
    """
    return add_state_effects(fit_shared_weights(split_df), split_df)
