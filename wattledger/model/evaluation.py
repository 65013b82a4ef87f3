"""Evaluation metrics for predicted versus actual prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lit,
    log10,
    sqrt,
    when,
)

from wattledger.functions.reshape import unpivot_column_groups
from wattledger.schemas import STATE_MONTH, TARGETS

# Errors and deviations below this are rounding noise, i.e. an exact prediction or a constant price.
_EXACT_TOLERANCE = 1e-9
# Maps each relative error band to its exclusive upper bound.
ERROR_BANDS = {"under_1": 0.01, "1_to_10": 0.1, "10_to_100": 1.0}


def actual_vs_predicted(scored_df: DataFrame) -> DataFrame:
    """Unpivot scored facts to one row per state, month and target, keeping the `is_test` flag."""
    prices = unpivot_column_groups(
        "target", TARGETS, is_test="is_test", actual="{}", predicted="predicted_{}"
    )
    return scored_df.select(*STATE_MONTH, prices)


def target_metrics(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Compute row counts and test set `rmse` and `r2`, grouped by `keys` and target.

    A constant target has an `r2` of 1 if it is predicted exactly, otherwise 0.
    """
    aggregates = unpivot_column_groups(
        "target",
        TARGETS,
        train_rows="count_if(NOT is_test)",
        test_rows="count_if(is_test)",
        rmse="sqrt(avg(if(is_test, pow({} - predicted_{}, 2), null)))",
        deviation="stddev_pop(if(is_test, {}, null))",
    )
    raw_r2 = "1 - pow(try_divide(rmse, deviation), 2)"
    r2 = f"if(deviation < {_EXACT_TOLERANCE}, double(rmse < {_EXACT_TOLERANCE}), {raw_r2})"
    return (
        scored_df.groupBy(*keys)
        .agg(aggregates)
        .withColumn("r2", expr(r2))
        .drop("deviation")
    )


def holdout_metrics(scored_df: DataFrame) -> DataFrame:
    """Return `target_metrics` plus an 'overall' row with the root mean square rmse and mean r2."""
    return (
        target_metrics(scored_df)
        .rollup("target")
        .agg(
            F.max("train_rows").alias("train_rows"),
            F.max("test_rows").alias("test_rows"),
            sqrt(avg(F.pow("rmse", 2))).alias("rmse"),
            avg("r2").alias("r2"),
        )
        .fillna("overall", ["target"])
    )


def _relative_error() -> Column:
    """Return the relative error, or null for a zero-filled price."""
    return expr("try_divide(abs(actual - predicted), actual)")


def _log_error() -> Column:
    return when(_relative_error() >= _EXACT_TOLERANCE, log10(_relative_error()))


def holdout_errors(comparison_df: DataFrame) -> DataFrame:
    """Return the test rows of `actual_vs_predicted` with relative and log10 percent errors."""
    return comparison_df.filter("is_test").select(
        *STATE_MONTH,
        "target",
        "actual",
        "predicted",
        _relative_error().alias("relative_error"),
        (_log_error() + 2).alias("log_percent_error"),
    )


def error_histograms(
    comparison_df: DataFrame, test_bins: int = 20, all_bins: int = 50
) -> DataFrame:
    """Count rows per target in equal-width bins of the log error, including empty bins.

    Scope 'test' bins the log10 percent error of the test rows, and scope 'all' the log10 relative
    error of every row. All targets share a scope's bins, and the last bin includes its upper edge.
    """
    scopes = f"'test', {test_bins:d}, if(is_test, error + 2, null), 'all', {all_bins:d}, error"
    errors_df = (
        comparison_df.withColumn("error", _log_error())
        .selectExpr("target", f"stack(2, {scopes}) AS (scope, bins, value)")
        .filter("value IS NOT NULL")
    )
    # One row per scope.
    ranges_df = errors_df.groupBy("scope", "bins").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    bin_expr = "int(if(low = high, 1, least(width_bucket(value, low, high, bins), bins))) AS bin"
    counts_df = (
        errors_df.join(broadcast(ranges_df), ["scope", "bins"])
        .groupBy("scope", "target", expr(bin_expr))
        .count()
    )
    return (
        ranges_df.withColumn("target", explode(lit(list(TARGETS))))
        .withColumn("bin", expr("explode(sequence(1, bins))"))
        .join(counts_df, ["scope", "target", "bin"], "left")
        .selectExpr(
            "scope",
            "target",
            "bin",
            "low + (high - low) * (bin - 1) / bins AS lower_edge",
            "if(bin = bins, high, low + (high - low) * bin / bins) AS upper_edge",
            "coalesce(count, 0) AS row_count",
        )
    )


def error_by_price_band(comparison_df: DataFrame, band_cents: int = 5) -> DataFrame:
    """Compute mean prices and rmse by target and actual price band, skipping zero-filled prices."""
    band = floor(col("actual") / band_cents) * band_cents
    return (
        comparison_df.filter("actual != 0")
        .groupBy("target", band.alias("band_start"))
        .agg(
            count("*").alias("row_count"),
            avg("actual").alias("mean_actual"),
            avg("predicted").alias("mean_predicted"),
            expr("sqrt(avg(pow(actual - predicted, 2))) AS rmse"),
        )
    )


def error_band_shares(comparison_df: DataFrame) -> DataFrame:
    """Compute the count and share of each target's rows in each relative error band."""
    band = when(isnull("error"), "undefined")
    for name, upper_bound in ERROR_BANDS.items():
        band = band.when(col("error") < upper_bound, name)
    return (
        comparison_df.withColumn("error", _relative_error())
        .groupBy("target", band.otherwise("over_100").alias("band"))
        .agg(count("*").alias("row_count"), count_if("is_test").alias("test_rows"))
        .withColumn(
            "share", expr("row_count / sum(row_count) OVER (PARTITION BY target)")
        )
    )
