"""Rank and compare electricity costs by state, using the real prices in the fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    broadcast,
    col,
    covar_pop,
    expr,
    sqrt,
    try_divide,
    var_pop,
    when,
    year,
)

from wattledger.functions.dates import period_start
from wattledger.functions.numbers import aggregate_columns, row_total
from wattledger.operators.ordering import top_n_per_group, with_dense_rank
from wattledger.schemas import FUELS, GREEN_FUELS, TARGETS

RANKED_TARGETS = ("all_sectors", "residential")
DECADES = (2000, 2010, 2020)
# Shares or prices whose range is below this threshold are treated as constant.
_CONSTANT_TOLERANCE = 1e-9


def decade_mean_prices(
    facts: DataFrame, targets: Sequence[str] = RANKED_TARGETS
) -> DataFrame:
    """Return the unweighted mean price per target, decade and state, including zero-filled ones."""
    return (
        facts.groupBy(period_start("date", 10).alias("decade"), "state")
        .agg(F.count("*").alias("months"), *aggregate_columns("avg", targets))
        .unpivot(["decade", "state", "months"], list(targets), "target", "mean_price")
        .select("target", "decade", "state", "months", "mean_price")
    )


def decade_price_rank(
    facts: DataFrame, targets: Sequence[str] = RANKED_TARGETS
) -> DataFrame:
    """Dense-rank states by mean price within each target and decade; rank 1 is the cheapest."""
    mean_prices = decade_mean_prices(facts, targets)
    rounded_price = F.round("mean_price", 9)
    return with_dense_rank(
        mean_prices, ["target", "decade"], rounded_price, "state", "price_rank"
    )


def _rank_columns(decades: Sequence[int]) -> list:
    return [
        expr(f"max(if(decade = {decade}, price_rank, null)) AS rank_{decade}")
        for decade in decades
    ]


def price_rank_matrix(ranks: DataFrame, decades: Sequence[int] = DECADES) -> DataFrame:
    """Pivot ranks to a row per target and state and a column per decade; null without prices."""
    return ranks.groupBy("target", "state").agg(*_rank_columns(decades))


def price_rank_extremes(
    ranks: DataFrame,
    n_lowest: int = 3,
    n_highest: int = 4,
    decades: Sequence[int] = DECADES,
) -> DataFrame:
    """Return the rank matrix for states with one of the lowest or highest ranks in any decade."""
    # Safe to broadcast: one row per target and decade, regardless of the number of states.
    max_ranks = ranks.groupBy("target", "decade").agg(
        F.max("price_rank").alias("last_rank")
    )
    rank = col("price_rank")
    is_extreme = (rank <= n_lowest) | (rank > col("last_rank") - n_highest)
    return (
        ranks.join(broadcast(max_ranks), ["target", "decade"])
        .groupBy("target", "state")
        .agg(*_rank_columns(decades), bool_or(is_extreme).alias("ever_extreme"))
        .filter("ever_extreme")
        .drop("ever_extreme")
    )


def sector_cost_extremes(facts: DataFrame, count: int = 3) -> DataFrame:
    """Return the lowest- and highest-priced states per target and year, ignoring zero fills."""
    mean_price_cols = [
        expr(f"avg(if({target} > 0, {target}, null)) AS {target}") for target in TARGETS
    ]
    candidates = (
        facts.groupBy(year("date").alias("year"), "state")
        .agg(*mean_price_cols)
        .unpivot(["year", "state"], list(TARGETS), "target", "mean_price")
        .filter(col("mean_price").isNotNull())
        .selectExpr("*", "stack(2, 'cheapest', 1, 'dearest', -1) AS (side, direction)")
    )
    order_by = [F.round("mean_price", 9) * col("direction"), "state"]
    return top_n_per_group(
        candidates, ["target", "year", "side"], order_by, count
    ).select("target", "year", "side", "position", "state", "mean_price")


def green_shift_price_impact(facts: DataFrame) -> DataFrame:
    """Regress the all-sector price on the green share of generation for each state."""
    monthly_df = facts.filter((col("all_sectors") > 0) & (row_total(FUELS) > 0)).select(
        "state",
        try_divide(row_total(GREEN_FUELS), row_total(FUELS)).alias("share"),
        col("all_sectors").alias("price"),
    )
    share_varies = F.max("share") - F.min("share") >= _CONSTANT_TOLERANCE
    price_varies = F.max("price") - F.min("price") >= _CONSTANT_TOLERANCE
    covariance = covar_pop("price", "share")
    slope = try_divide(covariance, var_pop("share"))
    correlation = try_divide(covariance, sqrt(var_pop("share") * var_pop("price")))
    return monthly_df.groupBy("state").agg(
        F.count("*").alias("months"),
        avg("share").alias("mean_green_share"),
        avg("price").alias("mean_price"),
        when(share_varies, when(price_varies, slope).otherwise(0.0)).alias("slope"),
        when(share_varies & price_varies, correlation).alias("r"),
    )
