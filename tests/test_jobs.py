"""Test jobs end to end through the CLI, with downstream jobs reading upstream outputs."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.builders import line, make_workbook, write_inputs
from tests.catalog import SQL
from tests.compare import assert_same_rows, run_sql
from tests.deliveries import make_yearly_file
from wattledger import cli
from wattledger.model.features import assign_train_test_folds
from wattledger.plans import refresh, training
from wattledger.plans.dataset import EnergyData
from wattledger.queries import jobs
from wattledger.schemas import MEASURES, TARGET_SECTORS
from wattledger.sources.price_workbooks import SHEET_HEADERS
from wattledger.sources.store import Store
from wattledger.streaming import requests, revisions


def run(*words, **options) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return cli.main([*words, *flags])


def assert_tables_match_their_sql(
    store: Store, data_dir: Path, table_names: list[str]
) -> None:
    for name in table_names:
        assert_same_rows(store.read(name), run_sql(SQL[name], data_dir))


@pytest.fixture(scope="module")
def cleaned(spark, dirty_dir, tmp_path_factory) -> Path:
    """Run the clean job twice so that the second run must overwrite the first run's output."""
    output_dir = tmp_path_factory.mktemp("cleaned")
    assert (
        run(
            "clean", input=dirty_dir, output=output_dir, first_year=2009, last_year=2010
        )
        == 0
    )
    years_df = (
        Store.at(spark, output_dir).read("state_annual").select("year").distinct()
    )
    assert_same_rows(years_df, [(2009,), (2010,)])
    assert run("clean", input=dirty_dir, output=output_dir) == 0
    return output_dir


@pytest.fixture(scope="module")
def trained(dirty_dir, cleaned, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("trained")
    assert run("train", input=dirty_dir, cleaned=cleaned, output=output_dir) == 0
    return output_dir


def test_cleaning_writes_four_tables_and_quarantines_invalid_rows(
    spark, dirty_dir, cleaned
):
    store = Store.at(spark, cleaned)
    table_names = ["fuel_monthly", "state_annual", "state_monthly", "clean_prices"]
    assert_tables_match_their_sql(store, dirty_dir, table_names)
    invalid_lines_sql = f"""
        SELECT g.*, reason, bad_column, bad_value
        FROM generation_raw g JOIN ({SQL["generation_rejects"]}) USING (line_id)
        WHERE reason IN ('unknown_fuel', 'bad_number')"""
    assert_same_rows(
        store.read("quarantine/lines"), run_sql(invalid_lines_sql, dirty_dir)
    )
    invalid_dates_sql = """
        SELECT *, 'bad_date' AS reason FROM prices_raw
        WHERE year IS NULL OR year < 1900 OR month IS NULL OR month NOT BETWEEN 1 AND 12"""
    assert_same_rows(
        store.read("quarantine/prices"), run_sql(invalid_dates_sql, dirty_dir)
    )


def test_lists_superseded_table_versions(cleaned, capsys):
    assert run("superseded", table=cleaned / "state_annual") == 0
    assert capsys.readouterr().out.split() == [
        str(cleaned / "state_annual" / "00000001-full")
    ]


def test_training_writes_exports_and_quarantine_tables(spark, dirty_dir, trained):
    store = Store.at(spark, trained)
    assert_same_rows(
        training.read_exported_panel(store), run_sql(SQL["population_panel"], dirty_dir)
    )
    assert_same_rows(
        training.read_exported_facts(store),
        run_sql(SQL["state_month_facts"], dirty_dir),
    )
    states_df = store.read("quarantine/no_census").select("state").distinct()
    assert_same_rows(states_df, [("HOLE",), ("VL ",), ("vl",), ("ZZ",)])
    years_df = store.read("quarantine/no_inflation").selectExpr("year(date)").distinct()
    assert_same_rows(years_df, [(1900,), (2000,), (2002,), (2009,), (2019,), (2022,)])
    rejects_sql = SQL["price_rejects"]
    conflicts_sql = (
        f"SELECT state, sector, price FROM ({rejects_sql}) WHERE reason = 'conflict'"
    )
    conflicts_df = store.read("quarantine/conflicting_prices").drop("date")
    assert_same_rows(conflicts_df, run_sql(conflicts_sql, dirty_dir))


def test_exploration_writes_nine_reports(spark, dirty_dir, trained, tmp_path):
    export_paths = {"panel": trained / "panel_csv", "facts": trained / "facts_csv"}
    assert run("explore", output=tmp_path, **export_paths) == 0
    table_names = [path.name for path in tmp_path.iterdir()]
    assert len(table_names) == 9
    assert_tables_match_their_sql(Store.at(spark, tmp_path), dirty_dir, table_names)


def test_dashboard_writes_both_feeds(dirty_dir, trained, store):
    assert run("dashboard", panel=trained / "panel_csv", output=store.folder.path) == 0
    feeds_df = store.read("series_feed").union(store.read("season_feed"))
    assert_same_rows(feeds_df, run_sql(SQL["dashboard_feed_job"], dirty_dir))


def test_diagnostics_match_saved_model(spark, dirty_dir, cleaned, trained, store):
    assert (
        run("diagnose", input=dirty_dir, cleaned=cleaned, output=store.folder.path) == 0
    )
    assert_tables_match_their_sql(
        store, dirty_dir, ["describe_facts", "abs_correlation_matrix"]
    )
    saved_model = training.Trained.load(Store.at(spark, trained)).model
    assert_same_rows(store.read("model_coefficients"), saved_model.coefficients())
    store.require(["actual_vs_predicted", "holdout_errors", "error_histograms"])


def test_estimation_writes_all_output_tables(dirty_dir, trained, store):
    assert (
        run("estimate", input=dirty_dir, trained=trained, output=store.folder.path) == 0
    )
    matched_df = store.read("matched_months")
    assert_same_rows(
        matched_df.drop(*MEASURES), run_sql(SQL["closest_months"], dirty_dir)
    )
    priced_df = matched_df.dropna(subset="all_sectors")
    assert_same_rows(priced_df, run_sql(SQL["matched_month_prices"], dirty_dir))
    parsed_sql = SQL["parse_scenarios"]
    failed_sql = f"""
        SELECT DISTINCT r.*, reason FROM scenario_requests r JOIN ({parsed_sql}) USING (scenario_id)
        WHERE NOT is_pass"""
    assert_same_rows(store.read("failed_requests"), run_sql(failed_sql, dirty_dir))
    typical_sql = f"SELECT * FROM ({SQL['typical_values']}) SEMI JOIN ({parsed_sql}) USING (state)"
    assert_same_rows(store.read("typical_values"), run_sql(typical_sql, dirty_dir))


def test_what_if_accepts_requests_as_cli_arguments(trained, store):
    scenarios = ["9000, 0, 500, 0, 20, 70, 300, 9500000, vl", "how much?"]
    assert run("what-if", *scenarios, trained=trained, output=store.folder.path) == 0
    assert_same_rows(
        store.read("estimates").select("scenario_id", "state"), [(1, "VL")]
    )
    assert store.read("matched_months").count() == 5
    assert store.read("failed_requests").first().reason == "token_count"


def test_matched_month_count_is_configurable(trained, store):
    scenario = "9000, 0, 500, 0, 20, 70, 300, 9500000, VL"
    assert (
        run("what-if", scenario, trained=trained, output=store.folder.path, months=8)
        == 0
    )
    assert store.read("matched_months").count() == 8


def test_saved_robust_model_reproduces_reported_metrics(
    spark, dirty_dir, cleaned, store
):
    assert (
        run("train-robust", input=dirty_dir, cleaned=cleaned, output=store.folder.path)
        == 0
    )
    split_df = assign_train_test_folds(training.read_exported_facts(store))
    scored_pdf = training.Trained.load(store).model.predict(split_df).toPandas()
    metrics = store.read("gain").collect()
    assert len(metrics) == 4
    for row in metrics:
        errors = scored_pdf[row.target] - scored_pdf[f"predicted_{row.target}"]
        assert row.robust_loss == pytest.approx(
            brute_force.huber_loss(errors[~scored_pdf.is_test])
        )
        assert row.test_mae == pytest.approx(errors[scored_pdf.is_test].abs().mean())
        assert row.robust_loss < row.plain_loss


def test_streaming_and_batch_inputs_train_same_model(
    spark, dirty_dir, trained, store, tmp_path
):
    ignore_generation = shutil.ignore_patterns("generation_raw.parquet")
    input_dir = shutil.copytree(dirty_dir, tmp_path / "in", ignore=ignore_generation)
    (input_dir / "generation_raw.parquet").mkdir()
    lines = pq.read_table(dirty_dir / "generation_raw.parquet")
    for batch_id in range(2):
        batch = lines.take(list(range(batch_id, len(lines), 2)))
        pq.write_table(
            batch, input_dir / "generation_raw.parquet" / f"{batch_id}.parquet"
        )
        assert (
            run("follow", "state-monthly", input=input_dir, output=store.folder.path)
            == 0
        )
    store.write("clean_prices", EnergyData.at(spark, input_dir).prices)
    assert (
        run(
            "train",
            input=input_dir,
            cleaned=store.folder.path,
            output=tmp_path / "model",
        )
        == 0
    )
    model_dfs = (
        Store.at(spark, path).read("model") for path in (tmp_path / "model", trained)
    )
    assert_same_rows(*model_dfs)


def test_quarantines_empty_input_file(store, tmp_path):
    office_dir = tmp_path / "yearly" / "north 100% office"
    office_dir.mkdir(parents=True)
    (office_dir / "2014.csv").write_bytes(
        make_yearly_file("2014.csv", [line(2014, "VL", "NG", ["1"])])
    )
    (office_dir / "2015.xlsx").touch()
    assert run("clean-files", files=office_dir.parent, output=store.folder.path) == 0
    quarantined_df = store.read("quarantine/files").select("file_path", "reason")
    assert_same_rows(quarantined_df, [(f"file:{office_dir}/2015.xlsx", "unreadable")])


@pytest.mark.parametrize(
    ("command", "table", "column"),
    [
        ("ask fuel_monthly", "generation_raw", "netgen_may"),
        ("follow state-monthly", "generation_raw", "netgen_may"),
        ("follow facts", "prices_raw", "price"),
        ("follow-requests --trained=unused", "scenario_requests", "query_text"),
        ("price-history VL", "prices_raw", "price"),
        ("apply-revisions", "prices_raw", "price"),
    ],
)
def test_rejects_missing_column(
    spark, dirty_dir, tmp_path, caplog, command, table, column
):
    input_dir = shutil.copytree(dirty_dir, tmp_path / "in")
    path = input_dir / f"{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    assert run(*command.split(), input=input_dir, output=tmp_path / "out") == 1
    assert f"{table}.{column} is missing" in caplog.text
    assert not (tmp_path / "out").exists()


def test_price_history_filters_by_state_and_sector(dirty_dir, store):
    io_paths = {"input": dirty_dir, "output": store.folder.path}
    assert run("price-history", "Côte d'Ab", sectors="residential", **io_paths) == 0
    expected_sql = f"""
        SELECT state, date, sector, price FROM ({SQL["clean_prices"]})
        WHERE state = 'AB' AND sector = 'residential'"""
    assert_same_rows(store.read("price_series"), run_sql(expected_sql, dirty_dir))


def test_refresh_resumes_after_failure(spark, dirty_dir, store):
    def fail_export(*_):
        raise RuntimeError("stopped")

    data = EnergyData.at(spark, dirty_dir)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(training, "export_facts", fail_export)
        run("refresh-all", input=dirty_dir, output=store.folder.path, run="monday")
    assert refresh.run_refresh(data, store, "monday") == ["training", "estimation"]
    assert refresh.run_refresh(data, store, "monday") == []
    assert_same_rows(
        refresh.summarize_refresh(store), jobs.full_refresh_job(spark, dirty_dir)
    )
    assert refresh.run_refresh(data, store, "tuesday") == list(refresh.STAGES)


def test_trains_model_from_raw_files_end_to_end(spark, tmp_path):
    """The model recovers the synthetic price formula: 5 cents + monthly fossil MWh / 1000."""
    price_rows = [list(SHEET_HEADERS["prices"])]
    (tmp_path / "yearly/office").mkdir(parents=True)
    for year, name in [(2010, "2010.csv"), (2011, "office/2011.xlsx")]:
        mwh = [100 * (month * year % 17) for month in range(1, 13)]
        (tmp_path / "yearly" / name).write_bytes(
            make_yearly_file(name, [line(year, "VL", "NG", mwh)])
        )
        for month, value in enumerate(mwh, 1):
            price_rows += [
                [year, month, "Velaria", s, 5 + value / 1000]
                for s in TARGET_SECTORS.values()
            ]
    sheets = {
        "prices": price_rows,
        "codes": [["State", "shorthand"], ["Velaria", "VL"]],
    }
    (tmp_path / "prices.xlsx").write_bytes(make_workbook(sheets))
    lookups = {
        "Sheet1": [["year", "adj"], [2010, 1], [2011, 1]],
        "Sheet2": [["code", 2000, 2010, 2020], ["VL", 1000, 2000, 4000]],
    }
    (tmp_path / "lookups.xlsx").write_bytes(make_workbook(lookups))

    input_dir = tmp_path / "inputs"
    clean_dir = tmp_path / "clean"
    model_dir = tmp_path / "model"
    assert run("clean-files", files=tmp_path / "yearly", output=clean_dir) == 0
    assert run("clean-workbooks", files=tmp_path / "prices.xlsx", output=clean_dir) == 0
    assert run("import-lookups", files=tmp_path / "lookups.xlsx", output=input_dir) == 0
    assert run("train", input=input_dir, cleaned=clean_dir, output=model_dir) == 0
    weights = training.Trained.load(Store.at(spark, model_dir)).model.weights
    assert list(weights[:, 0]) == pytest.approx(
        [5, 0.001, 0, 0, 0, 0, 0, 0, 0], abs=1e-9
    )


def test_incremental_streaming_and_query_commands(dirty_dir, trained, store):
    io_paths = {"input": dirty_dir, "output": store.folder.path}
    assert run("load-batches", through=2002, **io_paths) == 0
    assert run("apply-revisions", **io_paths) == 0
    assert run("follow", "revisions", **io_paths) == 0
    assert run("follow-requests", trained=trained, **io_paths) == 0
    assert run("ask", "annual_by_fuel", **io_paths) == 0
    store.require(["state_annual", "prices"])
    assert_tables_match_their_sql(store, dirty_dir, ["annual_by_fuel"])
    assert revisions.get_revised_prices_table(store).exists()
    request_count = (
        requests.get_outcomes_table(store).read().groupBy().sum("requests").first()[0]
    )
    assert request_count == requests.get_answers_table(store).read().count() == 400


def test_invalid_input_fails_job_before_writing_output(cleaned, tmp_path, caplog):
    input_dir = write_inputs(
        tmp_path / "in", census=[("VL", 1, 2, 3)] * 2, inflation=[]
    )
    assert run("clean", input=input_dir, output=tmp_path / "out") == 1
    assert run("train", input=input_dir, cleaned=cleaned, output=tmp_path / "out") == 1
    assert "generation_raw is missing" in caplog.text
    assert "state = 'VL' occurs 2 times" in caplog.text
    assert not (tmp_path / "out").exists()
