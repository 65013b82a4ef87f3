"""Clean and analyze electricity data, train the price model and score what-if scenarios."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattledger.errors import InputError
from wattledger.model.features import SEED
from wattledger.model.tuning import MATCH_COUNTS
from wattledger.plans import (
    cleaning,
    estimation,
    incremental,
    refresh,
    reports,
    training,
)
from wattledger.plans.dataset import EnergyData
from wattledger.plans.refit import refit_with_revisions
from wattledger.queries.catalog import QUERIES
from wattledger.queries.prices import CUSTOMER_SECTORS, price_series
from wattledger.schemas import (
    FACTS_SCHEMA,
    GENERATION_YEARS,
    PANEL_SCHEMA,
    PRICE_YEARS,
    YearRange,
)
from wattledger.session import build_session
from wattledger.sources import lookup_workbook
from wattledger.sources.csv_exports import read_export
from wattledger.sources.folders import Folder
from wattledger.sources.inputs import (
    get_input_location,
    list_available_inputs,
    build_standard_fuel_types,
)
from wattledger.sources.sheets import read_file_folder
from wattledger.sources.store import Store, StoredTable
from wattledger.streaming import files, requests, revisions, state_months
from wattledger.streaming.runner import StreamRunner, await_streams

log = logging.getLogger(__name__)

# Maps each stream name to its start function and required input tables.
TABLE_STREAMS = {
    "files": (files.stream_generation_files, ("generation_files", "fuel_types")),
    "state-monthly": (
        state_months.stream_state_monthly,
        ("generation_raw", "fuel_types"),
    ),
    "facts": (
        state_months.stream_state_month_facts,
        (*cleaning.CLEANING_INPUTS, "census", "inflation"),
    ),
    "revisions": (
        revisions.stream_price_revisions,
        ("price_revisions", "state_codes", "inflation"),
    ),
}

OPTIONS = {
    "--input": {"required": True, "help": "folder of <name>.parquet input tables"},
    "--output": {"required": True, "help": "folder for the results"},
    "--files": {"required": True, "help": "a delivered file, or a folder of them"},
    "--fuel-types": {
        "help": "Parquet table of fuel codes; by default the built-in ones"
    },
    "--cleaned": {"required": True, "help": "output folder of a cleaning command"},
    "--trained": {"required": True, "help": "output folder of the train command"},
    "--panel": {"required": True, "help": "CSV export of the panel"},
    "--facts": {"required": True, "help": "CSV export of the facts"},
    "--table": {"required": True, "help": "folder of a stored table"},
    "--first-year": {
        "type": int,
        "default": GENERATION_YEARS.first,
        "help": "first year to keep",
    },
    "--last-year": {
        "type": int,
        "default": GENERATION_YEARS.last,
        "help": "last year to keep",
    },
    "--seed": {
        "type": int,
        "default": SEED,
        "help": "seed of the training and test split",
    },
    "--run": {"required": True, "help": "name of this run; repeat it to resume"},
    "--through": {"type": int, "help": "last year of arrival to load"},
    "--months": {
        "type": int,
        "default": estimation.SIMILAR_MONTHS,
        "help": "months to match",
    },
    "--counts": {
        "type": int,
        "nargs": "+",
        "default": MATCH_COUNTS,
        "help": "months to try",
    },
    "--every": {
        "type": int,
        "help": "keep running, with a batch every so many seconds",
    },
    "--max-files": {"type": int, "help": "most input files per batch"},
    "--sectors": {
        "nargs": "+",
        "default": CUSTOMER_SECTORS,
        "help": "as written in the prices",
    },
    "requests": {
        "nargs": "+",
        "help": "MWh of the seven fuels, population and state, as one text",
    },
    "state": {"help": "full name or code"},
    "stream": {"choices": TABLE_STREAMS},
    "query": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
}
YEAR_OPTIONS = ("--first-year", "--last-year")
TRIGGER_OPTIONS = ("--every", "--max-files")


def _load_raw_data(spark: SparkSession, args: Namespace) -> EnergyData:
    return EnergyData(
        Folder(spark, args.input), YearRange(args.first_year, args.last_year)
    )


def _load_cleaned_data(spark: SparkSession, args: Namespace) -> EnergyData:
    return EnergyData(Folder(spark, args.input), cleaned=Store.at(spark, args.cleaned))


def _build_stream_runner(spark: SparkSession, args: Namespace) -> StreamRunner:
    return StreamRunner(Store.at(spark, args.output), args.every, args.max_files)


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the four cleaned tables from raw plant records and prices."""
    store = Store.at(spark, args.output)
    cleaning.clean_tables(_load_raw_data(spark, args), store)
    return cleaning.summarize_clean_tables(store)


def clean_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the generation tables from a folder of yearly workbooks and CSV files."""
    fuel_types_df = (
        spark.read.parquet(args.fuel_types)
        if args.fuel_types
        else build_standard_fuel_types(spark)
    )
    files_df = read_file_folder(Folder(spark, args.files))
    store = Store.at(spark, args.output)
    years = YearRange(args.first_year, args.last_year)
    return cleaning.clean_generation_files(files_df, fuel_types_df, store, years)[
        "state_monthly"
    ]


def clean_workbooks(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the cleaned price table and a list of excluded regions from price workbooks."""
    files_df = read_file_folder(Folder(spark, args.files))
    workbooks_df = files_df.withColumnRenamed("file_id", "workbook_id")
    store = Store.at(spark, args.output)
    years = YearRange(PRICE_YEARS.first, args.last_year)
    return cleaning.clean_price_workbooks(workbooks_df, store, years)["clean_prices"]


def import_lookups(spark: SparkSession, args: Namespace) -> None:
    """Create the inflation and census input tables from the lookup workbook."""
    workbook_df = read_file_folder(Folder(spark, args.files))
    input_folder = Folder(spark, args.output)
    lookups = {
        "inflation": lookup_workbook.read_inflation(workbook_df),
        "census": lookup_workbook.read_census(workbook_df),
    }
    for name, df in lookups.items():
        df.write.parquet(get_input_location(input_folder, name).path)


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit, evaluate and save the price model, and export the panel and fact tables as CSV."""
    store = Store.at(spark, args.output)
    return training.train_from_cleaned(
        _load_cleaned_data(spark, args), store, args.seed
    )


def train_robust(spark: SparkSession, args: Namespace) -> DataFrame:
    """Like train, but fit a model that is less sensitive to zero-filled prices and outliers."""
    store = Store.at(spark, args.output)
    return training.train_robust_from_cleaned(
        _load_cleaned_data(spark, args), store, args.seed
    )


def explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run every exploratory analysis and write the result tables."""
    panel_df = read_export(Folder(spark, args.panel), PANEL_SCHEMA)
    facts_df = read_export(Folder(spark, args.facts), FACTS_SCHEMA)
    return reports.write_exploratory_report(
        panel_df, facts_df, Store.at(spark, args.output)
    )


def diagnose(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the training table, fit the model and write its diagnostics."""
    store = Store.at(spark, args.output)
    return reports.write_model_diagnostics(
        _load_cleaned_data(spark, args).joined, store, args.seed
    )


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the dashboard's time series and seasonality feeds."""
    panel_df = read_export(Folder(spark, args.panel), PANEL_SCHEMA)
    return reports.write_dashboard_feeds(panel_df, Store.at(spark, args.output))


def estimate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute price estimates, similar months and typical values for every what-if request."""
    data = EnergyData.at(spark, args.input)
    store = Store.at(spark, args.output)
    data.check("scenario_requests")
    artifacts = training.Trained.load(Store.at(spark, args.trained))
    requests_df = data.input("scenario_requests")
    return estimation.estimate_scenarios(requests_df, artifacts, store, args.months)


def what_if(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the what-if requests passed on the command line."""
    requests_df = spark.tvf.posexplode(lit(args.requests)).selectExpr(
        "bigint(pos + 1) AS scenario_id",
        "current_timestamp() AS requested_at",
        "col AS query_text",
    )
    artifacts = training.Trained.load(Store.at(spark, args.trained))
    return estimation.estimate_scenarios(
        requests_df, artifacts, Store.at(spark, args.output), args.months
    )


def tune_months(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the number of similar months (--months) that minimizes error on held-out prices."""
    facts_df = read_export(Folder(spark, args.facts), FACTS_SCHEMA)
    store = Store.at(spark, args.output)
    return reports.write_match_count_errors(
        facts_df, store, args.counts, args.seed
    ).filter("is_best")


def refit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refit a trained model on the revised prices and show how the what-if estimates change."""
    model_store = Store.at(spark, args.trained)
    output_store = Store.at(spark, args.output)
    return refit_with_revisions(
        _load_raw_data(spark, args), model_store, output_store, args.seed
    )


def demand(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write each customer sector's contribution to annual sales changes, by state and overall."""
    prices_df = Store.at(spark, args.cleaned).read("clean_prices")
    return reports.write_sector_demand(prices_df, Store.at(spark, args.output))


def refresh_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run cleaning, training and estimation as one resumable pipeline."""
    store = Store.at(spark, args.output)
    refresh.run_refresh(_load_raw_data(spark, args), store, args.run)
    return refresh.summarize_refresh(store)


def load_batches(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally merge new generation records into the annual state table."""
    data = _load_raw_data(spark, args)
    store = Store.at(spark, args.output)
    data.check("generation_raw", "fuel_types")
    log.info(
        "loaded batches: %s", incremental.load_yearly_batches(data, store, args.through)
    )
    return incremental.annual_table(store).read()


def apply_revisions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert price revisions into the stored price table."""
    data = _load_raw_data(spark, args)
    store = Store.at(spark, args.output)
    data.check("price_revisions", "state_codes")
    if not incremental.price_table(store).exists():
        data.check("prices_raw")
    incremental.apply_price_revisions(data, store)
    return incremental.price_table(store).read()


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as input files arrive."""
    data, (start_stream, input_tables) = (
        _load_raw_data(spark, args),
        TABLE_STREAMS[args.stream],
    )
    data.check(*input_tables)
    await_streams(start_stream(data, _build_stream_runner(spark, args)))


def follow_requests(spark: SparkSession, args: Namespace) -> None:
    """Run streaming jobs that score what-if requests and count their outcomes."""
    input_folder = Folder(spark, args.input)
    runner = _build_stream_runner(spark, args)
    EnergyData(input_folder).check("scenario_requests")
    artifacts = training.Trained.load(Store.at(spark, args.trained))
    scoring_queries = requests.stream_scenario_answers(input_folder, artifacts, runner)
    await_streams(
        scoring_queries
        + requests.stream_request_outcomes(input_folder, artifacts.states, runner)
    )


def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on the input tables and write the result under the query's name."""
    data = EnergyData.at(spark, args.input)
    data.check(*list_available_inputs(data.folder))
    return Store.at(spark, args.output).write(
        args.query, QUERIES[args.query](spark, args.input)
    )


def price_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write one state's nominal price history for the selected sectors."""
    EnergyData.at(spark, args.input).check("prices_raw", "state_codes")
    series_df = price_series(spark, args.input, args.state, args.sectors)
    return (
        Store.at(spark, args.output)
        .write("price_series", series_df)
        .orderBy("date", "sector")
    )


def superseded(spark: SparkSession, args: Namespace) -> None:
    """List the old version folders of a stored table, for a retention policy to remove."""
    for path in StoredTable(Folder(spark, args.table)).superseded():
        print(path)


COMMANDS = {
    clean: ("--input", "--output", *YEAR_OPTIONS),
    clean_files: ("--files", "--fuel-types", "--output", *YEAR_OPTIONS),
    clean_workbooks: ("--files", "--output", "--last-year"),
    import_lookups: ("--files", "--output"),
    train: ("--input", "--cleaned", "--output", "--seed"),
    train_robust: ("--input", "--cleaned", "--output", "--seed"),
    explore: ("--panel", "--facts", "--output"),
    diagnose: ("--input", "--cleaned", "--output", "--seed"),
    dashboard: ("--panel", "--output"),
    estimate: ("--input", "--trained", "--output", "--months"),
    what_if: ("requests", "--trained", "--output", "--months"),
    tune_months: ("--facts", "--output", "--counts", "--seed"),
    refit: ("--input", "--trained", "--output", "--seed", *YEAR_OPTIONS),
    demand: ("--cleaned", "--output"),
    refresh_all: ("--input", "--output", "--run", *YEAR_OPTIONS),
    load_batches: ("--input", "--output", "--through", *YEAR_OPTIONS),
    apply_revisions: ("--input", "--output", *YEAR_OPTIONS),
    follow: ("stream", "--input", "--output", *YEAR_OPTIONS, *TRIGGER_OPTIONS),
    follow_requests: ("--input", "--trained", "--output", *TRIGGER_OPTIONS),
    ask: ("query", "--input", "--output"),
    price_history: ("state", "--sectors", "--input", "--output"),
    superseded: ("--table",),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each function's name and docstring."""
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return exit code 1 on invalid input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    try:
        result_df = args.command(
            SparkSession.getActiveSession() or build_session(), args
        )
    except InputError as error:
        log.error("%s", error)
        return 1
    if result_df is not None:
        result_df.show(truncate=False)
    return 0
