"""Incrementally update the state-month tables from streams of plant lines and prices.

Both tables are streaming aggregations. The state store holds one fixed-size row per US state and
year or month, so it scales with the output rather than the input. Updates are emitted as complete
rows, so replays are idempotent.
"""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.reshape import unpivot_column_groups, pivot_sum_by_fuel
from wattledger.operators.generation import unpivot_months
from wattledger.operators.panel import population_panel, fill_missing_with_zero
from wattledger.operators.plant_lines import clean_lines, invalid_lines
from wattledger.operators.prices import (
    unambiguous_real_price_aggs,
    clean_prices,
    modelled_prices,
)
from wattledger.plans.dataset import EnergyData
from wattledger.schemas import FACTS_SCHEMA, FUELS, MONTH_COLUMNS, STATE_MONTH
from wattledger.sources.store import Store, StoredTable
from wattledger.streaming.runner import StreamRunner


def get_monthly_table(store: Store) -> StoredTable:
    """Return the state-month MWh table, with each year's `line_count` and `last_received_at`."""
    return store.table("state_monthly", STATE_MONTH)


def get_facts_table(store: Store) -> StoredTable:
    """Return the zero-filled state-month fact table."""
    return store.table("state_month_facts", STATE_MONTH)


def _clean_state_lines(raw_df: DataFrame, data: EnergyData) -> DataFrame:
    return clean_lines(raw_df, data.input("fuel_types"), data.years).filter(
        isnotnull("state")
    )


def stream_state_monthly(
    data: EnergyData, runner: StreamRunner
) -> list[StreamingQuery]:
    """Keep `monthly_table` current, and append faulty lines to `quarantine/lines`.

    Lines are summed by state and year, and only the years that changed are turned into months.
    """
    raw_df = runner.read(data.folder, "generation_raw")
    sums = [
        pivot_sum_by_fuel(f"coalesce({month}, 0)", f"_{month}")
        for month in MONTH_COLUMNS
    ]
    date_template = (
        f"make_date(year, int(array_position(array{MONTH_COLUMNS}, '{{}}')), 1)"
    )
    unpivot_expr = unpivot_column_groups(
        "month",
        MONTH_COLUMNS,
        date=date_template,
        **{fuel: f"{fuel}_{{}}" for fuel in FUELS},
    )
    totals_df = (
        _clean_state_lines(raw_df, data)
        .groupBy("state", "year")
        .agg(
            *chain.from_iterable(sums),
            count("*").alias("line_count"),
            F.max("received_at").alias("last_received_at"),
        )
        .select("state", unpivot_expr, "line_count", "last_received_at")
        .drop("month")
    )
    invalid_df = invalid_lines(raw_df, data.input("fuel_types"), data.years)
    return [
        runner.keep_current(totals_df, get_monthly_table(runner.store)),
        runner.append_files(invalid_df, "quarantine/lines"),
    ]


def stream_state_month_facts(
    data: EnergyData, runner: StreamRunner
) -> list[StreamingQuery]:
    """Upsert into `state_month_facts` as plant lines and prices arrive independently.

    A stream-stream join would buffer every input row indefinitely. Aggregating the union retains
    only the sums and min/max prices, and a month is emitted once it has both. The streaming state
    is keyed by month because each price affects only one month.
    """
    raw_df = runner.read(data.folder, "generation_raw")
    lines_df = unpivot_months(
        _clean_state_lines(raw_df, data), "state", "fuel_category"
    )
    prices_df = clean_prices(
        runner.read(data.folder, "prices_raw"),
        data.input("state_codes"),
        data.price_years,
    )
    labels_df = modelled_prices(prices_df, data.input("inflation"))
    monthly_df = (
        lines_df.unionByName(labels_df, allowMissingColumns=True)
        .groupBy(*STATE_MONTH)
        .agg(
            *pivot_sum_by_fuel("coalesce(mwh, 0)"),
            *unambiguous_real_price_aggs(),
            F.max("adj").alias("adj"),
        )
        .filter(coalesce(*FUELS).isNotNull() & isnotnull("adj"))
    )
    facts_df = fill_missing_with_zero(
        population_panel(monthly_df, data.input("census"))
    ).select(*FACTS_SCHEMA.names)
    return [runner.keep_current(facts_df, get_facts_table(runner.store))]
