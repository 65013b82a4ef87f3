"""Cross-validate and backtest the price model, fitting all training subsets at once.

The facts are aggregated once per state and fold or year, and all fits and state effects are derived
from those aggregates. The facts are scanned again for evaluation, so pass a materialized
table.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, lit

from wattledger.functions.reshape import unpivot_column_groups
from wattledger.model.evaluation import target_metrics
from wattledger.model.features import FOLDS
from wattledger.model.least_squares import TERMS, solve_fits, linear_sql, state_moments
from wattledger.schemas import TARGETS
from wattledger.scratch import materialize

_FITS_SCHEMA = pa.schema(
    {"fit": pa.int32(), "train_rows": pa.int64(), "weights": pa.list_(pa.float64())}
)


def _build_fit_table(train_moments: DataFrame) -> DataFrame:
    """Return one row per fit, with the weights of all targets concatenated into one array."""
    fits = [
        {"fit": fit_id, "train_rows": fit.train_rows, "weights": fit.weights.T.ravel()}
        for fit_id, fit in solve_fits(train_moments).items()
    ]
    return train_moments.sparkSession.createDataFrame(
        pa.Table.from_pylist(fits, _FITS_SCHEMA)
    )


def _linear_predictor_sql(target: str) -> str:
    offset = TARGETS.index(target) * len(TERMS)
    return linear_sql([f"weights[{offset + i}]" for i in range(len(TERMS))])


def _predict(
    test_df: DataFrame, train_moments: DataFrame, fits: DataFrame, how: str
) -> DataFrame:
    """Add each test row's `predicted_` prices and its state's `mean_` training prices.

    An inner join drops states without training rows; a left join gives them an effect of 0.
    """
    weights = broadcast(fits)
    state_effects = train_moments.join(weights, "fit").selectExpr(
        "fit",
        "state",
        *[f"{t} - {_linear_predictor_sql(t)} AS effect_{t}" for t in TARGETS],
        *[f"{t} AS mean_{t}" for t in TARGETS],
    )
    prediction_exprs = [
        f"{_linear_predictor_sql(t)} + coalesce(effect_{t}, 0d) AS predicted_{t}"
        for t in TARGETS
    ]
    return (
        test_df.join(state_effects, ["fit", "state"], how)
        .join(weights, "fit", "left")
        .selectExpr("*", *prediction_exprs)
    )


def cross_validated_metrics(split_df: DataFrame) -> DataFrame:
    """Run k-fold cross-validation and return `rmse` and `r2` per fold and target."""
    train_folds = {fold: set(range(FOLDS)) - {fold} for fold in range(FOLDS)}
    train_moments = materialize(
        state_moments(split_df, col("fold"), train_folds), "moments"
    )
    test_df = split_df.withColumns({"fit": col("fold"), "is_test": lit(True)})
    fits = _build_fit_table(train_moments)
    metrics = target_metrics(
        _predict(test_df, train_moments, fits, "left"), "fit"
    ).drop("train_rows")
    fold_target_grid = split_df.sparkSession.range(FOLDS, numPartitions=1).select(
        col("id").cast("int").alias("fit"), explode(lit(list(TARGETS))).alias("target")
    )
    return (
        fold_target_grid.join(fits, "fit", "left")
        .join(metrics, ["fit", "target"], "left")
        .fillna(0, ["train_rows", "test_rows"])
        .selectExpr("fit AS fold", "target", "train_rows", "test_rows", "rmse", "r2")
    )


def yearly_backtest(facts: DataFrame, after_year: int = 2010) -> DataFrame:
    """Backtest each year after `after_year`, training on all earlier years (expanding window).

    Only states with training rows are evaluated. `baseline_rmse` is the error of a naive baseline
    that predicts the state's historical mean price.
    """
    last_year = facts.agg(coalesce(F.year(F.max("date")), lit(after_year))).first()[0]
    train_years = {year: range(year) for year in range(after_year + 1, last_year + 1)}
    train_moments = materialize(
        state_moments(facts, F.year("date"), train_years), "moments"
    )
    test_df = facts.withColumn("fit", F.year("date")).filter(col("fit") > after_year)
    metrics = unpivot_column_groups(
        "target",
        TARGETS,
        train_rows="max(train_rows)",
        test_rows="count(*)",
        rmse="sqrt(avg(pow({} - predicted_{}, 2)))",
        baseline_rmse="sqrt(avg(pow({} - mean_{}, 2)))",
    )
    predictions = _predict(
        test_df, train_moments, _build_fit_table(train_moments), "inner"
    )
    return predictions.groupBy(col("fit").alias("year")).agg(metrics)
