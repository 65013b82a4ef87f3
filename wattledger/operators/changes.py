"""Decompose changes in generation by plant turnover, trend and seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    month,
    when,
    year,
)

from wattledger.functions.numbers import row_total
from wattledger.functions.reshape import unpivot_column_groups
from wattledger.operators.panel import fill_missing_with_zero
from wattledger.schemas import (
    FUELS,
    GENERATION_YEARS,
    MONTH_COLUMNS,
    STATE_MONTH,
    YearRange,
)

SERIES = (*FUELS, "total")
# Predicates that classify a plant by its MWh in two consecutive years.
_PLANT_GROUPS = {
    "entering": "plant_id IS NOT NULL AND earlier IS NULL",
    "leaving": "plant_id IS NOT NULL AND later IS NULL",
    "continuing": "plant_id IS NOT NULL AND earlier IS NOT NULL AND later IS NOT NULL",
}


def plant_turnover(
    records: DataFrame, years: YearRange = GENERATION_YEARS
) -> DataFrame:
    """Break down the year-over-year change per state and fuel by plant turnover status.

    A plant is identified by `plant_id` within a state and fuel, and is present in any year with a
    clean record, even one of 0 MWh. Records without an ID count towards `unassigned_mwh`, and those
    without a state are dropped. The first of `years` has no prior year and produces no rows.

    Each record is emitted as `later` for its own year and as `earlier` for the next. This avoids a
    self-join, and both aggregations combine map-side however skewed the states or plants are.
    """
    year_pair_expr = """inline(array(
        struct(year, double(null) AS earlier, mwh AS later),
        struct(year + 1 AS year, mwh AS earlier, double(null) AS later)))"""
    plants = (
        records.filter(isnotnull("state"))
        .withColumn("mwh", row_total(MONTH_COLUMNS))
        .selectExpr("state", "fuel_category", "plant_id", year_pair_expr)
        .filter(col("year").between(years.first + 1, years.last))
        .groupBy("state", "fuel_category", "year", "plant_id")
        .agg(F.sum("earlier").alias("earlier"), F.sum("later").alias("later"))
    )
    groups = {**_PLANT_GROUPS, "unassigned": "plant_id IS NULL"}
    delta = "coalesce(later, 0d) - coalesce(earlier, 0d)"
    count_exprs = [
        f"count_if({cond}) AS {name}_plants" for name, cond in _PLANT_GROUPS.items()
    ]
    delta_exprs = [
        f"sum(if({cond}, {delta}, 0d)) AS {name}_mwh" for name, cond in groups.items()
    ]
    return (
        plants.groupBy("state", "fuel_category", "year")
        .agg(*map(expr, count_exprs + delta_exprs))
        .withColumn("change_mwh", row_total(f"{name}_mwh" for name in groups))
    )


def generation_decomposition(panel: DataFrame) -> DataFrame:
    """Compute an additive decomposition of each state's monthly `mwh`, per fuel and in total.

    `trend` is the centred twelve-month moving average and requires six months on either side; gaps
    are not interpolated. `seasonal` is the mean detrended value per calendar month, centred so that
    the twelve values sum to 0. It is null unless every calendar month has at least one trend value.
    `adjusted_mwh` is the seasonally adjusted value, and `remainder` is that minus the trend.

    The eight series stay in wide format until the final unpivot, and every window is partitioned by
    state, so they all reuse the panel's partitioning.
    """
    components = _with_seasonality(
        _with_trend(fill_missing_with_zero(panel).withColumn("total", row_total(FUELS)))
    )
    unpivot_expr = unpivot_column_groups(
        "fuel", SERIES, mwh="{}", trend="trend_{}", seasonal="seasonal_{}"
    )
    return components.select(*STATE_MONTH, unpivot_expr).selectExpr(
        "state",
        "fuel",
        "date",
        "mwh",
        "trend",
        "seasonal",
        "mwh - seasonal AS adjusted_mwh",
        "mwh - seasonal - trend AS remainder",
    )


def _with_trend(monthly_df: DataFrame) -> DataFrame:
    """Add a 2x12 moving average. Adding the 13- and 11-month sums half-weights the endpoints."""
    time_window = Window.partitionBy("state").orderBy("month_number")
    outer = time_window.rangeBetween(-6, 6)
    inner = time_window.rangeBetween(-5, 5)
    is_complete = count("*").over(outer) == 13
    trend_cols = {
        f"trend_{name}": when(
            is_complete, F.sum(name).over(outer) + F.sum(name).over(inner)
        )
        / 24
        for name in SERIES
    }
    indexed_df = monthly_df.withColumn(
        "month_number", year("date") * 12 + month("date")
    )
    return indexed_df.withColumns(trend_cols)


def _with_seasonality(trend_df: DataFrame) -> DataFrame:
    state_window = Window.partitionBy("state")
    month_window = Window.partitionBy("state", "month")
    offset_cols = {
        f"offset_{name}": avg(col(name) - col(f"trend_{name}")).over(month_window)
        for name in SERIES
    }
    # Use one row per calendar month so that all twelve are weighted equally in the average.
    first_trend = F.min(when(isnotnull("trend_total"), col("date"))).over(month_window)
    is_first = col("date") == col("first_trend")
    seasonal_cols = {
        f"seasonal_{name}": when(
            count_if(is_first).over(state_window) == 12,
            col(f"offset_{name}")
            - avg(when(is_first, col(f"offset_{name}"))).over(state_window),
        )
        for name in SERIES
    }
    return (
        trend_df.withColumn("month", month("date"))
        .withColumns({**offset_cols, "first_trend": first_trend})
        .withColumns(seasonal_cols)
    )
