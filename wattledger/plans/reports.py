"""Report jobs: studies of generation, demand, the model and the search, and dashboard feeds."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, isnull, lit

from wattledger.model import evaluation
from wattledger.model.features import SEED, assign_train_test_folds
from wattledger.model.price_model import fit_price_model
from wattledger.model.tuning import MATCH_COUNTS, match_count_errors
from wattledger.operators import costs, demand, national, profiling, states
from wattledger.operators.panel import fill_missing_with_zero
from wattledger.schemas import MEASURES, PRICE_KEY
from wattledger.scratch import materialize
from wattledger.sources.store import Store, run_concurrently


def _control_total(name: str, table: DataFrame, column: str) -> DataFrame:
    return table.selectExpr(
        f"'{name}' AS table_name",
        "count(*) AS row_count",
        f"coalesce(sum(double({column})), 0d) AS value_sum",
    )


def write_exploratory_report(
    panel: DataFrame, facts: DataFrame, store: Store
) -> DataFrame:
    """Store the answer table of every question, and return a control total for each table."""
    panel, ranks = run_concurrently(
        panel.sparkSession,
        [partial(materialize, panel, "panel"), partial(costs.decade_price_rank, facts)],
    )
    # Each answer, with the column that its control total adds up.
    answers = {
        "national_monthly_total": (national.national_monthly_total(panel), "mwh"),
        "annual_by_fuel": (national.annual_by_fuel(panel), "fossil"),
        "monthly_by_fuel": (national.monthly_by_fuel(panel), "mwh"),
        "seasonal_profile": (national.seasonal_profile(panel), "mwh"),
        "per_capita_monthly": (national.per_capita_monthly(panel), "total_kwh"),
        "per_capita_annual": (national.per_capita_annual(panel), "total_kwh"),
        "state_mix_by_period": (states.state_mix_by_period(panel), "wind"),
        "decade_price_rank": (ranks, "mean_price"),
        "price_rank_extremes": (costs.price_rank_extremes(ranks), "rank_2020"),
    }
    stored = store.write_all({name: table for name, (table, _) in answers.items()})
    totals = [
        _control_total(name, stored[name], column)
        for name, (_, column) in answers.items()
    ]
    return reduce(DataFrame.unionByName, totals)


def _write_profile(joined: DataFrame, store: Store) -> None:
    store.write_all(
        {
            "describe_facts": profiling.describe(joined, MEASURES),
            "abs_correlation_matrix": profiling.abs_correlation_matrix(
                joined, MEASURES
            ),
        }
    )


def _write_fit(joined: DataFrame, store: Store, seed: int) -> DataFrame:
    split = assign_train_test_folds(fill_missing_with_zero(joined), seed)
    model = fit_price_model(split)
    comparison = evaluation.actual_vs_predicted(model.predict(split))
    stored = store.write_all(
        {
            "model_coefficients": model.coefficients(),
            "actual_vs_predicted": comparison,
            "holdout_errors": evaluation.holdout_errors(comparison),
            "error_histograms": evaluation.error_histograms(comparison),
        }
    )
    return stored["actual_vs_predicted"]


def write_model_diagnostics(
    joined: DataFrame, store: Store, seed: int = SEED
) -> DataFrame:
    """Profile the facts before their zero fill, fit the model once and store its diagnostics.

    Returns how the relative errors of all rows fall into bands.
    """
    joined = materialize(joined, "joined")
    _, comparison = run_concurrently(
        joined.sparkSession,
        [
            partial(_write_profile, joined, store),
            partial(_write_fit, joined, store, seed),
        ],
    )
    return evaluation.error_band_shares(comparison)


def write_dashboard_feeds(panel: DataFrame, store: Store) -> DataFrame:
    """Store `series_feed` and `season_feed` in one common layout, and return both together."""
    series = states.generation_series(panel).selectExpr(
        "'series' AS chart",
        "fuel",
        "state",
        "left(string(date), 7) AS period",
        "mwh AS value",
    )
    season = national.seasonal_peak_ratio(panel).select(
        lit("season").alias("chart"),
        "fuel",
        lit("").alias("state"),
        format_string("%02d", "month").alias("period"),
        col("peak_ratio").alias("value"),
    )
    stored = store.write_all({"series_feed": series, "season_feed": season})
    return stored["series_feed"].unionByName(stored["season_feed"])


def write_sector_demand(prices: DataFrame, store: Store) -> DataFrame:
    """Store `state_demand` and `national_demand` from the clean prices, and return both together.

    Rows that disagree on a month's sales count in neither and go to `quarantine/sales`.
    """
    monthly = materialize(demand.monthly_sales(prices), "monthly-sales")
    # Once stored, the usual handful of disputed keys is known to be small enough to broadcast.
    disputed = materialize(
        monthly.filter(isnull("sales_gwh")).select(*PRICE_KEY), "disputed"
    )
    yearly = materialize(demand.yearly_sales(monthly), "yearly-sales")
    stored = store.write_all(
        {
            "state_demand": demand.state_demand(yearly),
            "national_demand": demand.national_demand(yearly),
            "quarantine/sales": demand.conflicting_sales(prices, disputed),
        }
    )
    return stored["state_demand"].unionByName(stored["national_demand"])


def write_match_count_errors(
    facts: DataFrame,
    store: Store,
    counts: Iterable[int] = MATCH_COUNTS,
    seed: int = SEED,
) -> DataFrame:
    """Store and return the `match_count_errors`, by which to set the what-if job's `months`."""
    errors = match_count_errors(assign_train_test_folds(facts, seed), counts)
    return store.write("match_count_errors", errors)
