"""Profiles of numeric columns: summaries, quantiles, correlations and distinct counts."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from wattledger.functions.reshape import unpivot_column_groups
from wattledger.operators.ordering import with_running_total
from wattledger.schemas import MONTH_COLUMNS
from wattledger.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
OUTPUT_QUANTILES = {**QUARTILES, "p99": 0.99}
_SUMMARY = ("column_name", "value_count", "mean_value", "std_value", "min_value")
_YEAR_AND_FUEL = ("year", "fuel_category")
_PAIR_MOMENTS = {
    **dict.fromkeys(("low", "high", "n"), "long"),
    **dict.fromkeys(
        ("min_x", "max_x", "x", "min_y", "max_y", "y", "xx", "xy", "yy"), "double"
    ),
}

# A KLL sketch of this size has a normalized rank error of at most 0.0004 across all quantiles,
# with 99% confidence. For a single quantile, RANK_MARGIN is over ten standard errors.
_SKETCH_SIZE = 8192
RANK_MARGIN = 0.001
# A theta sketch keeps the 2**14 smallest hashes. It is exact up to that many distinct values and
# has a 0.8% standard error beyond that. Row order and duplicates do not affect the estimate.
_THETA_BITS = 14
# Sketches are large, so merge in two stages: within groups of this many tasks, then across groups.
_TASKS_PER_MERGE = 256


def _merge_group() -> Column:
    return expr(f"spark_partition_id() div {_TASKS_PER_MERGE}")


def _sketch_sql(value: str) -> str:
    return f"kll_sketch_agg_double({value}, {_SKETCH_SIZE})"


def _merged_sketch() -> Column:
    return kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch")


def _sketched_quantiles(probabilities: Iterable[float]) -> Column:
    """Return an array of quantiles from the `sketch` column, or null if the sketch is empty."""
    ranks = ", ".join(f"{probability!r}d" for probability in probabilities)
    return expr(
        "if(kll_sketch_get_n_double(sketch) > 0, "
        f"kll_sketch_get_quantile_double(sketch, array({ranks})), null)"
    )


def _array_to_columns(array_col: str, names: Iterable[str]) -> list[Column]:
    return [expr(f"{array_col}[{index}] AS {name}") for index, name in enumerate(names)]


def _cast_to_double(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` as doubles, replacing NaN with null."""
    return rows.selectExpr(
        *[f"nanvl(double({name}), null) AS {name}" for name in columns]
    )


def _summarize_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with exact moments and a quantile sketch, even for empty input."""
    statistics = unpivot_column_groups(
        "column_name",
        columns,
        n="count({})",
        mean="avg({})",
        variance="var_pop({})",
        low="min({})",
        high="max({})",
        sketch=_sketch_sql("{}"),
    )
    grouped = (
        _cast_to_double(rows, columns)
        .withColumn("part", _merge_group())
        .groupBy("part")
    )
    window = "OVER (PARTITION BY column_name)"
    sum_of_squares = "sum(n * (variance + pow(mean - overall, 2)))"
    summary_df = (
        grouped.agg(statistics)
        .withColumn(
            "overall", expr(f"try_divide(sum(n * mean) {window}, sum(n) {window})")
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("value_count"),
            F.max("overall").alias("mean_value"),
            expr(f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS std_value"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            _merged_sketch(),
        )
    )
    column_names_df = rows.sparkSession.tvf.explode(lit(list(columns))).toDF(
        "column_name"
    )
    return column_names_df.join(summary_df, "column_name", "left").fillna(
        0, ["value_count"]
    )


def describe_approximately(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate `describe` in a single pass, with quartile rank error below `RANK_MARGIN`."""
    return (
        _summarize_columns(rows, columns)
        .withColumn("quartiles", _sketched_quantiles(QUARTILES.values()))
        .select(*_SUMMARY, *_array_to_columns("quartiles", QUARTILES), "max_value")
    )


def _candidate_counts(values_df: DataFrame) -> DataFrame:
    """Count each candidate quartile value, and bucket the values outside the quartile bounds.

    `brackets` holds a lower and an upper bound for each quartile. `stretch` is the bucket index:
    the number of bounds a value has crossed, which keeps the buckets in sort order.
    """
    lower_count = " + ".join(
        f"int(value >= brackets[{2 * i}])" for i in range(len(QUARTILES))
    )
    upper_count = " + ".join(
        f"int(value > brackets[{2 * i + 1}])" for i in range(len(QUARTILES))
    )
    return values_df.groupBy(
        "column_name",
        expr(f"{lower_count} + {upper_count} AS stretch"),
        expr(f"if({lower_count} > {upper_count}, value, null) AS candidate"),
    ).agg(
        count("*").alias("copies"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.max("value_count").alias("value_count"),
    )


def _exact_quantile(probability: float) -> Column:
    """Aggregate candidate counts into an exact quantile using linear interpolation.

    The result is null if either adjacent value lies in the interior of a non-candidate bucket.
    """
    position = f"({probability!r}d * (value_count - 1))"
    lower, upper = (
        expr(
            f"max(CASE WHEN {index} = reached - copies THEN low "
            f"WHEN {index} = reached - 1 THEN high "
            f"WHEN {index} BETWEEN reached - copies AND reached - 1 THEN candidate END)"
        )
        for index in (f"floor({position})", f"ceil({position})")
    )
    return lower + (upper - lower) * expr(f"max({position} - floor({position}))")


def _quartile_bounds(margin: float) -> Column:
    """Return lower and upper bounds for each quartile, infinite for ranks outside (0, 1)."""
    ranks = [q + sign * margin for q in QUARTILES.values() for sign in (-1, 1)]
    bounds = (
        _sketched_quantiles([rank])[0] if 0 < rank < 1 else lit((rank - 0.5) * math.inf)
        for rank in ranks
    )
    return array(*bounds)


def _describe_within(
    rows: DataFrame, columns: Sequence[str], margin: float
) -> DataFrame:
    summary_df = _summarize_columns(rows, columns).withColumn(
        "brackets", _quartile_bounds(margin)
    )
    summary_df = materialize(summary_df.drop("sketch"), "summaries")
    values_df = (
        _cast_to_double(rows, columns)
        .select(unpivot_column_groups("column_name", columns, value="{}"))
        .filter(col("value").isNotNull())
        .join(broadcast(summary_df), "column_name")
    )
    cumulative_counts_df = with_running_total(
        _candidate_counts(values_df),
        ["column_name"],
        ["stretch", "candidate"],
        "copies",
        "reached",
    )
    quartiles_df = cumulative_counts_df.groupBy("column_name").agg(
        *[_exact_quantile(q).alias(name) for name, q in QUARTILES.items()]
    )
    profile_df = summary_df.join(quartiles_df, "column_name", "left")
    return profile_df.select(*_SUMMARY, *QUARTILES, "max_value")


def describe(
    rows: DataFrame, columns: Sequence[str], margin: float = RANK_MARGIN
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per column, ignoring nulls.

    Spark's exact `percentile` collects a whole column in one task. Instead, the first pass uses a
    sketch to bound each quartile by a normalized rank `margin` on either side, and the second pass
    runs a distributed sort of only the values within those bounds. If a quartile falls outside its
    bounds, both passes are retried with a wider margin. `rows` is scanned at least twice, so pass
    a materialized table.
    """
    profile = _describe_within(rows, columns, margin).toArrow()
    if any(
        profile[name].null_count > profile["min_value"].null_count for name in QUARTILES
    ):
        return describe(rows, columns, max(10 * margin, RANK_MARGIN))
    return rows.sparkSession.createDataFrame(profile)


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield central moments per batch and column pair, over rows where both are non-null."""
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        moments = []
        not_null = ~np.isnan(columns)
        for i, j in combinations_with_replacement(range(len(columns)), 2):
            if (mask := not_null[i] & not_null[j]).any():
                x, y = columns[i][mask], columns[j][mask]
                dx, dy = x - x.mean(), y - y.mean()
                column_stats = x.min(), x.max(), x.mean(), y.min(), y.max(), y.mean()
                moments.append((i, j, len(x), *column_stats, dx @ dx, dx @ dy, dy @ dy))
        if moments:
            yield pa.record_batch(
                list(map(pa.array, zip(*moments))), names=list(_PAIR_MOMENTS)
            )


def abs_correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the absolute Pearson correlation for every ordered pair of columns.

    Each pair uses the rows where both columns are non-null. The result is null if there are fewer
    than two such rows or either column is constant over them.
    """
    num_cols = len(columns)
    window = "OVER (PARTITION BY low, high)"
    mean_offsets = [
        f"{v} - sum(n * {v}) {window} / sum(n) {window} AS d{v}" for v in "xy"
    ]
    xx, xy, yy = (f"sum({a}{b} + n * d{a} * d{b})" for a, b in ("xx", "xy", "yy"))
    moments_df = (
        _cast_to_double(rows, columns)
        .mapInArrow(_pair_moments, ", ".join(map(" ".join, _PAIR_MOMENTS.items())))
        .selectExpr("*", *mean_offsets)
        .groupBy("low", "high")
        .agg(
            expr("sum(n) AS pairs"),
            expr("min(min_x) < max(max_x) AND min(min_y) < max(max_y) AS both_vary"),
            expr(f"try_divide({xy}, sqrt({xx}) * sqrt({yy})) AS r"),
        )
    )
    pairs_df = rows.sparkSession.range(num_cols * num_cols, numPartitions=1).selectExpr(
        f"int(id div {num_cols}) AS a", f"int(id % {num_cols}) AS b"
    )
    column_names = lit(list(columns))
    join_condition = expr("low = least(a, b) AND high = greatest(a, b)")
    return pairs_df.join(moments_df, join_condition, "left").select(
        column_names[col("a")].alias("column_a"),
        column_names[col("b")].alias("column_b"),
        expr("coalesce(pairs, 0) AS pair_count"),
        expr("if(both_vary, if(a = b OR abs(r) > 1, 1d, abs(r)), null) AS abs_r"),
    )


def plant_output_quantiles(lines: DataFrame) -> DataFrame:
    """Compute count, min, max and approximate quantiles of monthly MWh values per year and fuel."""
    return (
        lines.withColumn("part", _merge_group())
        .select(*_YEAR_AND_FUEL, "part", explode(array(*MONTH_COLUMNS)).alias("mwh"))
        .filter(isnotnull("mwh"))
        .groupBy(*_YEAR_AND_FUEL, "part")
        .agg(
            expr(_sketch_sql("mwh")).alias("sketch"),
            F.min("mwh").alias("min_mwh"),
            F.max("mwh").alias("max_mwh"),
        )
        .groupBy(*_YEAR_AND_FUEL)
        .agg(
            _merged_sketch(),
            F.min("min_mwh").alias("min_mwh"),
            F.max("max_mwh").alias("max_mwh"),
        )
        .withColumn("quantiles", _sketched_quantiles(OUTPUT_QUANTILES.values()))
        .select(
            *_YEAR_AND_FUEL,
            kll_sketch_get_n_double("sketch").alias("value_count"),
            "min_mwh",
            *_array_to_columns("quantiles", OUTPUT_QUANTILES),
            "max_mwh",
        )
    )


def reporting_counts(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct plants and states per year and fuel."""
    id_cols = {"plants": "plant_id", "states": "state"}
    sketches = [
        theta_sketch_agg(id_cols[name], _THETA_BITS).alias(name) for name in id_cols
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _THETA_BITS)).alias(name)
        for name in id_cols
    ]
    return (
        lines.withColumn("part", _merge_group())
        .groupBy(*_YEAR_AND_FUEL, "part")
        .agg(count("*").alias("lines"), *sketches)
        .groupBy(*_YEAR_AND_FUEL)
        .agg(F.sum("lines").alias("line_count"), *estimates)
    )
