"""Test the analyses on small synthetic datasets against hand-calculated results."""

from datetime import date
from math import sqrt

import pytest

from tests.builders import make_dataframe, line, price, utc
from tests.compare import assert_same_rows
from tests.dirty_tables import FUEL_TYPES
from wattledger.model import features
from wattledger.operators import (
    costs,
    history,
    national,
    ordering,
    panel,
    prices,
    revisions,
    similarity,
    states,
)
from wattledger.operators.plant_lines import clean_lines
from wattledger.schemas import FACTS_SCHEMA, FUELS, PANEL_SCHEMA, STATE_MONTH


def month(
    state: str, year: int, month_num: int = 1, population: int = 1000, **values
) -> dict:
    return {
        "state": state,
        "date": date(year, month_num, 1),
        "population": population,
        **values,
    }


@pytest.fixture
def panel_of(spark):
    return lambda *rows: make_dataframe(spark, PANEL_SCHEMA, rows)


@pytest.fixture
def facts_of(spark):
    return lambda *rows: panel.fill_missing_with_zero(
        make_dataframe(spark, FACTS_SCHEMA, rows)
    )


@pytest.fixture
def ranks(facts_of):
    """A and B tie in the 2000s, C ranks first due to a zero-filled price, the 2010s are missing."""
    facts_df = facts_of(
        month("A", 2001, all_sectors=6),
        month("A", 2009, all_sectors=10),
        month("B", 2005, all_sectors=8),
        month("C", 2005, 1, all_sectors=14),
        month("C", 2005, 2),
        month("D", 2005, all_sectors=9),
        month("E", 2005, all_sectors=20),
        month("A", 2020, all_sectors=5),
    )
    return costs.decade_price_rank(facts_df, ["all_sectors"])


def test_decade_rank_is_dense_and_includes_zero_filled_prices(ranks):
    expected = [
        (2000, "C", 2, 7, 1),
        (2000, "A", 2, 8, 2),
        (2000, "B", 1, 8, 2),
        (2000, "D", 1, 9, 3),
        (2000, "E", 1, 20, 4),
        (2020, "A", 1, 5, 1),
    ]
    assert_same_rows(ranks.drop("target"), expected)


def test_missing_decade_has_null_rank_and_extremes_match_any_decade(ranks):
    extremes = [("A", 2, None, 1), ("C", 1, None, None), ("E", 4, None, None)]
    others = [("B", 2, None, None), ("D", 3, None, None)]
    assert_same_rows(costs.price_rank_matrix(ranks).drop("target"), extremes + others)
    assert_same_rows(costs.price_rank_extremes(ranks, 1, 1).drop("target"), extremes)


def test_cost_extremes_skip_zero_filled_prices_and_break_ties_by_state(facts_of):
    facts_df = facts_of(
        month("B", 2001, industrial=4),
        month("A", 2001, industrial=4),
        month("C", 2001, 1, industrial=6),
        month("C", 2001, 2),
    )
    expected = [
        ("industrial", 2001, "cheapest", 1, "A", 4),
        ("industrial", 2001, "dearest", 1, "C", 6),
    ]
    assert_same_rows(costs.sector_cost_extremes(facts_df, count=1), expected)


def test_regresses_price_on_green_share(facts_of):
    facts_df = facts_of(
        month("A", 2001, 1, fossil=100, all_sectors=10),
        month("A", 2001, 2, fossil=50, wind=50, all_sectors=8),
        month("A", 2001, 3, solar=7),
        month("B", 2001, 1, nuclear=3, hydro=1, all_sectors=5),
        month("B", 2001, 2, nuclear=6, geo=2, all_sectors=7),
        month("C", 2001, 1, fossil=1, all_sectors=5),
        month("C", 2001, 2, wind=1, all_sectors=5),
    )
    expected = [
        ("A", 2, 0.25, 9, -4, -1),
        ("B", 2, 0.25, 6, None, None),
        ("C", 2, 0.5, 5, 0, None),
    ]
    assert_same_rows(costs.green_shift_price_impact(facts_df), expected)


def test_fuel_mix_is_ratio_of_means_not_mean_of_ratios(panel_of):
    panel_df = panel_of(
        month("A", 2001, fossil=90), month("A", 2004, wind=10), month("A", 2005)
    )
    mix_df = states.state_mix_by_period(panel_df).select(
        "period", "months", "fossil", "geo", "wind"
    )
    assert_same_rows(mix_df, [(2000, 2, 0.9, 0, 0.1), (2005, 1, None, None, None)])


def test_generation_series_fills_missing_fuels_with_zero(panel_of):
    series_df = states.generation_series(panel_of(month("A", 2001, wind=3)))
    assert_same_rows(
        series_df, [(f, "A", date(2001, 1, 1), 3 if f == "wind" else 0) for f in FUELS]
    )


def test_green_growth_requires_data_in_both_periods(panel_of):
    panel_df = panel_of(
        month("A", 2001, 1, wind=10),
        month("A", 2001, 2, fossil=999),
        month("A", 2021, solar=20, hydro=15),
        month("B", 2004),
        month("B", 2020, geo=30),
        month("C", 2002, hydro=10),
        month("C", 2023),
        month("D", 2005),
        month("D", 2021, wind=500),
    )
    expected = [
        ("A", 5, 35, 30, 0.6, 1),
        ("B", 0, 30, 30, 0.6, 1),
        ("C", 10, 0, -10, -0.2, 2),
    ]
    assert_same_rows(states.green_growth_leaders(panel_df), expected)


def test_fuel_leaders_are_ranked_by_share_not_generation(panel_of):
    panel_df = panel_of(
        month("A", 2001, fossil=900, wind=100), month("B", 2001, fossil=1, wind=3)
    )
    expected = [(2001, "fossil", 1, "A", 900, 0.9), (2001, "wind", 1, "B", 3, 0.75)]
    assert_same_rows(states.fuel_share_leaders(panel_df, count=1), expected)


def test_year_over_year_ratio_is_null_after_gap_year(panel_of):
    panel_df = panel_of(
        month("A", 2001, 1, fossil=6),
        month("A", 2001, 2, population=2000, fossil=4),
        month("A", 2002, wind=4),
        month("A", 2004, wind=6),
    )
    expected = [
        ("A", 2001, 8, None, 1),
        ("A", 2002, 4, 0.5, 0.5),
        ("A", 2004, 6, None, 0.75),
    ]
    assert_same_rows(states.state_per_capita_change(panel_df), expected)


@pytest.fixture
def seasons(panel_of):
    """After 2010, wind sums to 30 in January, 30 in February and 0 in March."""
    return panel_of(
        month("A", 2010, 3, wind=999),
        month("A", 2011, 1, wind=10),
        month("A", 2012, 1, wind=20),
        month("A", 2011, 2, wind=30),
        month("A", 2011, 3),
    )


def test_seasonal_peak_breaks_ties_by_earliest_month(seasons):
    assert_same_rows(states.state_seasonal_peaks(seasons), [("A", "wind", 1, 3, 30, 0)])


def test_seasonal_z_scores_and_peak_ratios(seasons):
    z_score = 1 / sqrt(3)
    profile_df = national.seasonal_profile(seasons)
    ratios_df = national.seasonal_peak_ratio(seasons)
    assert_same_rows(
        profile_df.dropna(),
        [
            ("wind", 1, 30, z_score),
            ("wind", 2, 30, z_score),
            ("wind", 3, 0, -2 * z_score),
        ],
    )
    assert_same_rows(
        ratios_df.dropna(), [("wind", 1, 30, 1), ("wind", 2, 30, 1), ("wind", 3, 0, 0)]
    )


@pytest.fixture
def nation(panel_of):
    """A panel with two states and no data for 2003."""
    return panel_of(
        month("A", 2001, 1, fossil=50, wind=10),
        month("B", 2001, 1, population=3000, nuclear=20),
        month("A", 2001, 2, fossil=20),
        month("A", 2002, fossil=70, wind=70),
        month("A", 2004, fossil=35, wind=35),
    )


def test_national_monthly_and_annual_totals(nation):
    dates = date(2001, 1, 1), date(2001, 2, 1), date(2002, 1, 1), date(2004, 1, 1)
    expected_totals = list(zip(dates, (80, 20, 140, 70), (2, 1, 1, 1), strict=True))
    assert_same_rows(national.national_monthly_total(nation), expected_totals)
    wind_df = national.monthly_by_fuel(nation).filter("fuel = 'wind'").drop("fuel")
    assert_same_rows(wind_df, list(zip(dates, (10, 0, 70, 35), strict=True)))
    annual_df = national.annual_by_fuel(nation).select(
        "year", "fossil", "geo", "nuclear"
    )
    assert_same_rows(annual_df, [(2001, 70, 0, 20), (2002, 70, 0, 0), (2004, 35, 0, 0)])


def test_annual_per_capita_generation_sums_monthly_values(nation):
    monthly_df = national.per_capita_monthly(nation).filter("year(date) = 2001")
    columns = "population", "fossil", "total_kwh"
    assert_same_rows(
        monthly_df.select(*columns), [(4000, 0.0125, 20), (1000, 0.02, 20)]
    )
    expected = [(2001, 2500, 40), (2002, 1000, 140), (2004, 1000, 70)]
    assert_same_rows(national.per_capita_annual(nation), expected)


def test_share_change_is_null_after_gap_year(nation):
    expected = [
        (2001, 100, 0.3, 0.1, None),
        (2002, 140, 0.5, 0.5, 0.2),
        (2004, 70, 0.5, 0.5, None),
    ]
    assert_same_rows(national.non_fossil_share_trend(nation), expected)


def test_fuel_peak_breaks_ties_by_earliest_year(nation):
    peaks_df = national.fuel_peak_and_change(nation).filter(
        "fuel IN ('fossil', 'geo', 'total')"
    )
    expected = [
        ("fossil", 70, 35, 2001, 70, -0.5, -0.5),
        ("geo", 0, 0, 2001, 0, None, None),
        ("total", 100, 70, 2002, 140, -0.3, -0.5),
    ]
    assert_same_rows(peaks_df, expected)


@pytest.fixture
def past(panel_of):
    """Fossil has mean 2500 and stddev 2500; population has mean 3500 and stddev 1500."""
    return panel_of(
        month("A", 2001, 1, population=2000),
        month("A", 2001, 2, population=3500, fossil=2500),
        month("A", 2001, 3, population=5000, fossil=5000),
    )


@pytest.fixture
def scenario(facts_of):
    request_df = facts_of(month("A", 2025, population=2750, fossil=7500, wind=1))
    return request_df.selectExpr("bigint(1) AS scenario_id", "*").drop("date")


def test_typical_values_round_half_even_to_thousands(past):
    typical_df = history.typical_values(past).filter("mean_value > 0")
    assert_same_rows(
        typical_df, [("A", "fossil", 2000, 2000), ("A", "population", 4000, 2000)]
    )


def test_constant_feature_has_zero_z_score(past, scenario):
    columns = "z_fossil", "z_wind", "z_population"
    standardized_df = history.standardized_history(past).select(*columns)
    assert_same_rows(standardized_df, [(-1, 0, -1), (0, 0, 0), (1, 0, 1)])
    z_scores_df = history.standardize_scenarios(
        scenario, history.state_statistics(past)
    )
    assert_same_rows(z_scores_df.select(*columns, "outside_count"), [(2, 0, -0.5, 2)])


def test_nearest_population_breaks_ties_by_earliest_month(past, scenario):
    expected = [
        (1, 1, "A", date(2001, 1, 1), 2000, 750),
        (1, 2, "A", date(2001, 2, 1), 3500, 750),
    ]
    assert_same_rows(
        similarity.nearest_population_months(scenario, past, count=2), expected
    )


@pytest.fixture
def codes(spark):
    return make_dataframe(spark, "state_codes", [("Aland", "A")])


@pytest.fixture
def inflation(spark):
    return make_dataframe(spark, "inflation", [(2001, 2.0)])


@pytest.fixture
def cleaned_prices(spark, codes):
    rows = [
        price(2001, 1, "Aland", s, 8)
        for s in ("commercial", "residential", "all sectors")
    ]
    return prices.clean_prices(make_dataframe(spark, "prices_raw", rows), codes)


@pytest.fixture
def raw_revisions(spark):
    """Revisions 2 and 3 share an `issued_at`; revision 9 is older despite its higher ID."""
    rows = [
        (2, 8, "Aland", 1, "commercial", 20),
        (3, 8, "Aland", 1, "commercial", 12),
        (9, 7, "Aland", 1, "commercial", 30),
        (4, 8, "Aland", 1, "industrial", 6),
        (5, 8, "Aland", 1, "residential", 0),
        (6, 8, "Nowhere", 1, "industrial", 1),
        (7, 8, "Aland", 13, "industrial", 1),
        (8, 8, "Aland", 1, None, 1),
    ]
    records = [
        price(
            2001,
            month_num,
            area,
            sector,
            cents,
            revision_id=rev_id,
            issued_at=utc(2024, issue_month, 1),
        )
        for rev_id, issue_month, area, month_num, sector, cents in rows
    ]
    return make_dataframe(spark, "price_revisions", records)


def test_revision_upsert_breaks_timestamp_ties_by_highest_id(
    raw_revisions, cleaned_prices, codes
):
    base_df = revisions.build_base_prices(cleaned_prices)
    upserts_df = revisions.get_rows_to_upsert(
        base_df, revisions.clean_revisions(raw_revisions, codes)
    )
    expected = [
        ("commercial", 12, 3, "updated"),
        ("industrial", 6, 4, "inserted"),
        ("residential", 0, 5, "updated"),
    ]
    assert_same_rows(
        upserts_df.select("sector", "price", "revision_id", "action"), expected
    )
    rejected_df = revisions.rejected_revisions(raw_revisions, codes).select(
        "revision_id", "reason"
    )
    assert_same_rows(
        rejected_df, [(6, "unknown_area"), (7, "bad_date"), (8, "no_sector")]
    )


def test_revised_labels_are_classified_as_corrected_filled_or_lost(
    raw_revisions, cleaned_prices, codes, inflation, past
):
    revisions_df = revisions.clean_revisions(raw_revisions, codes)
    labels_df = prices.sector_prices(cleaned_prices, inflation)
    changes_df = revisions.revised_fact_prices(revisions_df, inflation, past, labels_df)
    expected = [
        ("commercial", 4, 6, "corrected", 3),
        ("industrial", 0, 3, "filled", 4),
        ("residential", 4, 0, "lost", 5),
    ]
    assert_same_rows(changes_df.drop(*STATE_MONTH), expected)


def test_rejected_prices_report_first_failed_validation(spark, codes, inflation):
    rows = [
        price(2001, 13, "Aland", "Industrial", -1),
        price(2001, 1, "Aland", "Industrial", 0),
        price(2002, 1, "Aland", "Industrial", 2),
        price(2002, 1, "Aland", "industrial", 3),
        price(2001, 1, "Aland", "industrial", 4),
        price(2001, 1, "Aland", "industrial", 5),
        *[price(2001, 1, "Aland", "commercial", 6)] * 2,
        price(2001, 1, "Aland", "transportation", -7),
        price(2001, 1, "Union Total", "industrial", -8),
    ]
    rejected_df = prices.rejected_prices(
        make_dataframe(spark, "prices_raw", rows), codes, inflation
    )
    reasons = (
        "bad_date",
        "bad_price",
        "unknown_sector",
        "no_inflation",
        "conflict",
        "conflict",
    )
    expected = list(zip((-1, 0, 2, 3, 4, 5), reasons, strict=True))
    assert_same_rows(rejected_df.select("price", "reason"), expected)


def test_coverage_counts_matched_unmatched_and_missing_months(past, facts_of):
    prices_df = facts_of(month("A", 2001, 3), month("A", 2001, 7), month("B", 2002))
    expected = [
        ("A", 1, 2, 1, 3, date(2001, 1, 1), date(2001, 7, 1)),
        ("B", 0, 0, 1, 0, date(2002, 1, 1), date(2002, 1, 1)),
    ]
    assert_same_rows(panel.state_coverage(past, prices_df), expected)


def test_balance_reconciles_generation_excluded_from_panel(spark):
    state_mwh = [("A", "1"), ("B", "10"), ("C", "100"), (None, "1000")]
    raw_df = make_dataframe(
        spark,
        "generation_raw",
        [line(2001, s, "NG", [mwh, mwh]) for s, mwh in state_mwh],
    )
    generation_df = clean_lines(raw_df, make_dataframe(spark, "fuel_types", FUEL_TYPES))
    census_df = make_dataframe(spark, "census", [("A", 1, 1, 1), ("B", 1, None, 1)])
    balance_df = panel.national_state_balance(generation_df, census_df)
    assert_same_rows(balance_df, [(2001, "fossil", 2222, 2000, 220, 2)])
    annual_df = national.annual_by_fuel(panel.panel_totals(generation_df, census_df))
    assert_same_rows(annual_df, [(2001, 2, 0, 0, 0, 0, 0, 0)])


def test_one_hot_states_follow_numeric_features_in_code_point_order(facts_of):
    facts_df = facts_of(
        month("a", 2001, wind=1), month("B", 2001, fossil=2), month("AA", 2001, 1, 0)
    )
    encoded_df = features.encode_features(facts_df, features.feature_order(facts_df))
    assert_same_rows(
        encoded_df.select("state", "feature_count", "state_slot", "active_slots"),
        [("AA", 11, 8, "8"), ("B", 11, 9, "0,7,9"), ("a", 11, 10, "6,7,10")],
    )


def test_preview_sorts_by_state_then_date(facts_of):
    facts_df = facts_of(
        month("B", 2001, wind=1), month("A", 2003, wind=2), month("A", 2002, wind=3)
    )
    preview_df = ordering.preview_rows(facts_df, STATE_MONTH, count=2)
    assert_same_rows(preview_df.select("position", "wind"), [(1, 3), (2, 2)])
