"""Aggregate generation by fuel, state, year and month.

Plant lines are aggregated in wide format (twelve month columns) before being unpivoted to one row
per month. Map-side aggregation reduces the large input, so each state shuffles at most one row
per task, year and fuel, regardless of how many plants it has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, posexplode

from wattledger.functions.numbers import row_ratios, row_total
from wattledger.functions.reshape import pivot_sum_by_fuel
from wattledger.operators.ordering import with_row_number
from wattledger.schemas import FUELS, MONTH_COLUMNS

# Reported annual totals are rounded, so they may differ from the monthly sum by up to this much.
MISMATCH_TOLERANCE_MWH = 0.5


def sum_lines(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the twelve month columns and the annual total by `group_cols`, treating nulls as 0."""
    sum_exprs = [
        f"coalesce(sum({name}), 0d) AS {name}"
        for name in (*MONTH_COLUMNS, "annual_mwh")
    ]
    return lines.groupBy(*group_cols).agg(*map(expr, sum_exprs))


def fuel_totals(lines: DataFrame) -> DataFrame:
    """Pre-aggregate by state, year and fuel; the result can replace `lines` in downstream sums.

    Jobs that write several tables compute this once. Lines with a null state are retained.
    """
    return sum_lines(lines, "state", "year", "fuel_category")


def unpivot_months(lines: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each line into twelve rows of `id_cols`, `date` and `mwh`, retaining null values."""
    exploded_months = posexplode(array(*MONTH_COLUMNS)).alias("_month", "mwh")
    return lines.select(*id_cols, col("year").alias("_year"), exploded_months).select(
        *id_cols, expr("make_date(_year, _month + 1, 1) AS date"), "mwh"
    )


def _drop_null_states(lines: DataFrame) -> DataFrame:
    return lines.filter(col("state").isNotNull())


def fuel_monthly(lines: DataFrame) -> DataFrame:
    """Sum MWh by fuel and month, including lines with a null state."""
    return unpivot_months(sum_lines(lines, "fuel_category", "year"), "fuel_category")


def state_monthly(lines: DataFrame) -> DataFrame:
    """Sum MWh by state and month, pivoted by fuel; null if a fuel has no lines that year.

    The result is partitioned by state for reuse by downstream joins, windows and aggregations.
    """
    month_array = f"array({', '.join(MONTH_COLUMNS)})"
    pivot_exprs = [
        f"first({month_array}) FILTER (WHERE fuel_category = '{f}') AS {f}"
        for f in FUELS
    ]
    month_exprs = [f"element_at({fuel}, month) AS {fuel}" for fuel in FUELS]
    return (
        fuel_totals(_drop_null_states(lines))
        .repartition("state")
        .groupBy("state", "year")
        .agg(*map(expr, pivot_exprs))
        .selectExpr("*", "explode(sequence(1, 12)) AS month")
        .selectExpr("state", "make_date(year, month, 1) AS date", *month_exprs)
    )


def state_annual(lines: DataFrame) -> DataFrame:
    """Sum reported annual MWh by state and year, pivoted by fuel; missing fuels are null."""
    return (
        _drop_null_states(lines)
        .groupBy("state", "year")
        .agg(*pivot_sum_by_fuel("coalesce(annual_mwh, 0)"))
    )


def state_fuel_annual(lines: DataFrame) -> DataFrame:
    """Sum reported annual MWh by year, state and fuel, ranked by descending MWh within a year."""
    totals = sum_lines(
        _drop_null_states(lines), "year", "state", "fuel_category"
    ).select("year", "state", "fuel_category", col("annual_mwh").alias("mwh"))
    order_by = [F.round("mwh", 3).desc(), "state", "fuel_category"]
    return with_row_number(totals, ["year"], order_by, "position")


def state_fuel_share(annual: DataFrame) -> DataFrame:
    """Compute each fuel's unclipped share of a `state_annual` row; null if the total is 0."""
    return annual.withColumn("total_mwh", row_total(FUELS)).select(
        "state", "year", "total_mwh", *row_ratios(FUELS, "total_mwh")
    )


def annual_monthly_mismatches(lines: DataFrame) -> DataFrame:
    """Return state-year-fuel groups whose reported annual total differs from the monthly sum."""
    is_mismatch = F.abs(col("annual_mwh") - col("monthly_mwh")) > MISMATCH_TOLERANCE_MWH
    total_cols = {
        "annual_mwh": row_total(["annual_mwh"]),
        "monthly_mwh": row_total(MONTH_COLUMNS),
    }
    return (
        _drop_null_states(lines)
        .withColumns(total_cols)
        .groupBy("state", "year", "fuel_category")
        .agg(
            F.sum("annual_mwh").alias("annual_mwh"),
            F.sum("monthly_mwh").alias("monthly_mwh"),
            count("*").alias("line_count"),
            count_if(is_mismatch).alias("differing_lines"),
        )
        .filter(is_mismatch)
    )
