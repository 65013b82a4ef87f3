"""Test physical plans for scalability: predicate pushdown, column pruning, shuffles and codegen."""

import contextlib
import io
import re

import pytest

from wattledger.operators import skew
from wattledger.operators.plant_lines import rejected_lines
from wattledger.plans.dataset import EnergyData
from wattledger.queries.catalog import QUERIES

# The JVM interprets longer methods instead of JIT-compiling them, which is over ten times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture(scope="module")
def tables(sample_tables) -> str:
    return str(sample_tables / "sf0.001")


def explain_plan(df, mode: str) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain(mode)
    return plan.getvalue()


def find_table_scans(df, table_name: str) -> list[str]:
    operators = explain_plan(df, "formatted").split("\n\n")
    return [operator for operator in operators if f"/{table_name}.parquet" in operator]


def test_facts_scan_large_tables_once_with_pushdown_and_column_pruning(spark, tables):
    facts_df = QUERIES["state_month_facts"](spark, tables)
    (generation_scan,), (price_scan,) = find_table_scans(
        facts_df, "generation_raw"
    ), find_table_scans(facts_df, "prices_raw")
    assert "GreaterThanOrEqual(year,2001)" in generation_scan
    assert not re.search("plant_name|line_id|annual_mwh|received_at", generation_scan)
    assert "In(sector_name" in price_scan
    assert not re.search("customers|revenue|sales_gwh", price_scan)


def test_seasonal_profile_pushes_down_year_filter(spark, tables):
    (generation_scan,) = find_table_scans(
        QUERIES["seasonal_profile"](spark, tables), "generation_raw"
    )
    assert "In(year, [2011," in generation_scan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_generation", 0),
        ("generation_long", 0),
        ("clean_prices", 0),
        ("fuel_monthly", 1),
        ("state_fuel_share", 1),
        ("annual_by_fuel", 2),
        ("monthly_by_fuel", 2),
        ("state_monthly", 2),
        ("typical_values", 2),
        ("standardized_history", 2),
        ("state_per_capita_change", 2),
        ("state_seasonal_peaks", 2),
        ("generation_decomposition", 2),
        ("plant_turnover", 2),
        ("state_month_facts", 4),
    ],
)
def test_number_of_shuffles(spark, tables, name, shuffles):
    plan = explain_plan(QUERIES[name](spark, tables), "simple")
    assert plan.count("- Exchange ") == shuffles
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


def test_price_series_pushes_down_state_filter(spark, tables):
    (price_scan,) = find_table_scans(
        QUERIES["price_series"](spark, tables), "prices_raw"
    )
    assert re.search(r"PushedFilters: .*\(state_description, ?\[?Velaria", price_scan)


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_file_contents_are_shuffled_once(
    spark, tables, configure, monkeypatch, broadcast_bytes
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "999",
        }
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    operators = explain_plan(
        QUERIES["generation_file_audit"](spark, tables), "formatted"
    ).split("\n\n")
    assert (
        sum(
            "Exchange\nInput" in operator and "content#" in operator
            for operator in operators
        )
        == 1
    )


def test_fuel_share_leaders_applies_group_limit_before_shuffle(spark, tables):
    plan = explain_plan(QUERIES["fuel_share_leaders"](spark, tables), "simple")
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_plant_line_codegen_stays_under_jit_limit(spark, tables, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    data = EnergyData.at(spark, tables)
    rejected_df = rejected_lines(data.input("generation_raw"), data.input("fuel_types"))
    for df in (data.lines, data.facts, rejected_df):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES
