"""Rank states by a new green producer's revenue at the predicted post-entry price."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when

from wattledger.functions.numbers import aggregate_columns
from wattledger.model.price_model import PriceModel
from wattledger.operators.ordering import top_n_per_group, with_row_number
from wattledger.operators.panel import fill_missing_with_zero
from wattledger.schemas import FEATURES

# Revenue in dollars from one MWh sold at one cent per kWh.
_DOLLARS_PER_MWH_AND_CENT = 10


def green_siting_ranking(
    model: PriceModel,
    panel: DataFrame,
    facts: DataFrame,
    fuels: Sequence[str] = ("solar", "wind"),
    added_mwh: float = 10_000.0,
    baseline_months: int = 12,
) -> DataFrame:
    """Rank the states in `facts` by predicted all-sector price after adding `added_mwh` a month.

    Each state's baseline is the mean of its latest `baseline_months` months in the panel.
    """
    latest = top_n_per_group(
        fill_missing_with_zero(panel), ["state"], [desc("date")], baseline_months
    )
    baselines = latest.groupBy("state").agg(*aggregate_columns("avg", FEATURES))
    eligible_baselines = baselines.join(
        facts.select("state").distinct(), "state", "left_semi"
    )
    post_entry_cols = {
        fuel: col(fuel) + when(col("fuel") == fuel, added_mwh).otherwise(0.0)
        for fuel in fuels
    }
    scenarios = (
        model.predict(eligible_baselines, "base_")
        .withColumn("fuel", explode(lit(list(fuels))))
        .withColumns(post_entry_cols)
    )
    revenue = col("entry_all_sectors") * (added_mwh * _DOLLARS_PER_MWH_AND_CENT)
    estimates = model.predict(scenarios, "entry_").select(
        "fuel",
        "state",
        col("base_all_sectors").alias("base_price"),
        col("entry_all_sectors").alias("entry_price"),
        revenue.alias("monthly_revenue"),
    )
    order_by = [F.round("entry_price", 6).desc(), "state"]
    ranked = with_row_number(estimates, ["fuel"], order_by, "position")
    return ranked.withColumn("position", col("position").cast("int"))
