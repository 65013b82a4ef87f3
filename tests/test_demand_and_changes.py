"""Test demand, plant turnover and seasonal decomposition against hand-calculated results."""

from datetime import date

import pytest

from tests.builders import make_dataframe, line, price
from tests.compare import assert_same_rows
from tests.dirty_tables import FUEL_TYPES
from wattledger import cli
from wattledger.operators import changes, demand
from wattledger.operators.plant_lines import clean_lines
from wattledger.operators.prices import clean_prices
from wattledger.schemas import PANEL_SCHEMA, YearRange
from wattledger.sources.store import Store


def sales_row(
    state: str, year: int, month: int, sector: str, gwh: float | None
) -> dict:
    return price(year, month, state, sector, None, sales_gwh=gwh)


@pytest.fixture
def prices_of(spark):
    state_codes_df = make_dataframe(spark, "state_codes", [("A", "A"), ("B", "B")])
    return lambda *rows: clean_prices(
        make_dataframe(spark, "prices_raw", rows), state_codes_df
    )


def test_demand_compares_only_months_reported_in_both_years(
    spark, prices_of, store, tmp_path
):
    prices_df = prices_of(
        *[sales_row("A", 2010, 1, "industrial", 100)] * 2,
        sales_row("A", 2010, 2, "industrial", 5),
        sales_row("A", 2010, 2, "industrial", 6),
        sales_row("A", 2010, 1, "residential", 300),
        sales_row("A", 2011, 1, "industrial", 80),
        sales_row("A", 2011, 1, "industrial", -1),
        sales_row("A", 2011, 2, "industrial", 70),
        sales_row("A", 2011, 1, "residential", 360),
        sales_row("A", 2011, 1, "residential", None),
        sales_row("A", 2011, 1, "all sectors", 999),
        sales_row("A", 2013, 1, "residential", 1),
        sales_row("B", 2010, 1, "industrial", 0),
        sales_row("B", 2011, 1, "industrial", 40),
    )
    Store.at(spark, tmp_path / "cleaned").write("clean_prices", prices_df)
    assert (
        cli.main(
            ["demand", f"--cleaned={tmp_path}/cleaned", "--output", store.folder.path]
        )
        == 0
    )
    assert_same_rows(
        store.read("state_demand").drop("scope"),
        [
            ("A", 2010, "industrial", 1, 100, 0, None, None, None),
            ("A", 2010, "residential", 1, 300, 0, None, None, None),
            ("A", 2011, "industrial", 2, 150, 1, -20, -0.2, -0.05),
            ("A", 2011, "residential", 1, 360, 1, 60, 0.2, 0.15),
            ("A", 2013, "residential", 1, 1, 0, None, None, None),
            ("B", 2010, "industrial", 1, 0, 0, None, None, None),
            ("B", 2011, "industrial", 1, 40, 1, 40, None, None),
        ],
    )
    assert_same_rows(
        store.read("national_demand").filter("year = 2011"),
        [
            ("all", "", 2011, "industrial", 3, 190, 2, 20, 0.2, 0.05),
            ("all", "", 2011, "residential", 1, 360, 1, 60, 0.2, 0.15),
        ],
    )
    assert_same_rows(
        store.read("quarantine/sales").select("date", "sales_gwh", "reason"),
        [(date(2010, 2, 1), gwh, "conflicting_sales") for gwh in (5, 6)],
    )


def test_self_supply_counts_months_with_generation_and_non_conflicting_sales(
    spark, prices_of
):
    generation_rows = [
        {"state": "A", "date": date(2010, 1, 1), "fossil": 1500, "wind": 500},
        {"state": "A", "date": date(2010, 2, 1), "fossil": 1100, "hydro": -100},
        {"state": "A", "date": date(2010, 3, 1), "fossil": 7},
        {"state": "B", "date": date(2010, 1, 1), "solar": 9},
    ]
    monthly_sales = [(1, 2), (1, 2), (2, 2), (3, 1), (3, 4), (4, 8)]
    prices_df = prices_of(
        *[
            sales_row("A", 2010, month, "all sectors", gwh)
            for month, gwh in monthly_sales
        ],
        sales_row("B", 2010, 1, "all sectors", 0),
    )
    assert_same_rows(
        demand.state_self_supply(
            make_dataframe(spark, PANEL_SCHEMA, generation_rows), prices_df
        ),
        [
            ("A", 2010, 2, 3000, 4000, -1000, 0.75, 0.1, 1),
            ("B", 2010, 1, 9, 0, 9, None, None, 0),
        ],
    )


def test_plant_turnover_counts_skipped_year_as_exit_and_reentry(spark):
    plants_by_year = {
        2001: [(1, "10"), (1, "10"), (2, "0"), (None, "3")],
        2002: [(1, "25"), (3, "-4")],
        2004: [(1, "6"), (None, "2")],
    }
    raw_rows = [
        line(year, "A", "WND", [mwh], plant_id=plant_id)
        for year, plants in plants_by_year.items()
        for plant_id, mwh in plants
    ]
    raw_rows.append(line(2002, None, "WND", ["99"], plant_id=1))
    lines_df = clean_lines(
        make_dataframe(spark, "generation_raw", raw_rows),
        make_dataframe(spark, "fuel_types", FUEL_TYPES),
    )
    assert_same_rows(
        changes.plant_turnover(lines_df, YearRange(2001, 2004)),
        [
            ("A", "wind", 2002, 1, 1, 1, -4, 0, 5, -3, -2),
            ("A", "wind", 2003, 0, 2, 0, 0, -21, 0, 0, -21),
            ("A", "wind", 2004, 1, 0, 0, 6, 0, 0, 2, 8),
        ],
    )


def nth_month(month_index: int) -> date:
    return date(2001 + month_index // 12, month_index % 12 + 1, 1)


def season(month_index: int) -> int:
    return {0: 30, 6: -30}.get(month_index % 12, 0)


def decompose_wind_series(spark, month_indices):
    """Decompose a wind series with a +10 MWh monthly trend, a January peak and a July trough."""
    rows = [
        {"state": "A", "date": nth_month(n), "wind": 10 * n + season(n)}
        for n in month_indices
    ]
    return changes.generation_decomposition(make_dataframe(spark, PANEL_SCHEMA, rows))


def test_decomposition_recovers_linear_trend_and_seasonality(spark):
    components_df = decompose_wind_series(spark, range(29)).filter(
        "fuel IN ('wind', 'total')"
    )
    expected = [
        (
            fuel,
            nth_month(n),
            season(n),
            10 * n,
            *((10 * n, 0) if 6 <= n <= 22 else (None, None)),
        )
        for fuel in ("wind", "total")
        for n in range(29)
    ]
    columns = "fuel", "date", "seasonal", "adjusted_mwh", "trend", "remainder"
    assert_same_rows(components_df.select(*columns), expected)


def test_missing_month_is_not_interpolated_and_can_leave_seasonality_null(spark):
    components_df = decompose_wind_series(spark, set(range(28)) - {14}).filter(
        "fuel = 'wind'"
    )
    non_null_df = components_df.filter("trend IS NOT NULL OR seasonal IS NOT NULL")
    assert_same_rows(
        non_null_df.select("trend", "seasonal"), [(60, None), (70, None), (210, None)]
    )
