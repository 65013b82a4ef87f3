"""Summary statistics and z-scores based on each state's monthly history."""

from pyspark.sql import DataFrame

from wattledger.functions.month_matching import CONSTANT_RANGE_TOLERANCE
from wattledger.functions.numbers import aggregate_columns, round_thousands
from wattledger.functions.reshape import unpivot_column_groups
from wattledger.operators.panel import fill_missing_with_zero
from wattledger.operators.skew import join_lookup
from wattledger.schemas import FEATURES, STATE_MONTH


def state_statistics(panel: DataFrame) -> DataFrame:
    """Compute each feature's mean, sample stddev, min and max by state; null fuels count as 0."""
    return (
        fill_missing_with_zero(panel)
        .groupBy("state")
        .agg(
            *aggregate_columns("avg", FEATURES, "mean_"),
            *aggregate_columns("stddev_samp", FEATURES, "std_"),
            *aggregate_columns("min", FEATURES, "min_"),
            *aggregate_columns("max", FEATURES, "max_"),
        )
    )


def typical_values(panel: DataFrame) -> DataFrame:
    """Return mean and stddev per state and feature, rounded to thousands, to guide scenarios."""
    return (
        state_statistics(panel)
        .select(
            "state",
            unpivot_column_groups(
                "feature", FEATURES, mean_value="mean_{}", std_value="std_{}"
            ),
        )
        .withColumns(
            {name: round_thousands(name) for name in ("mean_value", "std_value")}
        )
    )


def _zscore_sql(feature: str, mean: str, std: str, span: str) -> str:
    return f"if({span} < {CONSTANT_RANGE_TOLERANCE}d, 0d, try_divide({feature} - {mean}, {std})) AS z_{feature}"


def standardized_history(panel: DataFrame) -> DataFrame:
    """Convert each state-month's features to z-scores against that state's history.

    Each state has one row per month, so window size is bounded by the months in the year range.
    """
    state_window = "OVER (PARTITION BY state)"
    zscore_exprs = [
        _zscore_sql(
            feature,
            mean=f"avg({feature}) {state_window}",
            std=f"stddev_samp({feature}) {state_window}",
            span=f"max({feature}) {state_window} - min({feature}) {state_window}",
        )
        for feature in FEATURES
    ]
    return fill_missing_with_zero(panel).selectExpr(*STATE_MONTH, *zscore_exprs)


def standardize_scenarios(scenarios: DataFrame, statistics: DataFrame) -> DataFrame:
    """Convert each scenario's features to z-scores using its state's `state_statistics`.

    `outside_count` is the number of features outside the state's historical min-max range.
    """
    zscore_exprs = [
        _zscore_sql(
            feature,
            f"mean_{feature}",
            f"std_{feature}",
            f"max_{feature} - min_{feature}",
        )
        for feature in FEATURES
    ]
    out_of_range_count = " + ".join(
        f"int(greatest(min_{feature} - {feature}, {feature} - max_{feature}) > {CONSTANT_RANGE_TOLERANCE}d)"
        for feature in FEATURES
    )
    return join_lookup(scenarios, statistics, "state").selectExpr(
        "scenario_id", "state", *zscore_exprs, f"{out_of_range_count} AS outside_count"
    )
