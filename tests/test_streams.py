"""Test that streams match batch results regardless of batching, ordering, restarts and replays."""

import os
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import make_arrow_table, line, utc, write_inputs
from tests.catalog import SQL
from tests.compare import assert_same_rows, run_sql
from tests.deliveries import make_yearly_file
from tests.dirty_tables import FUEL_TYPES
from wattledger.operators import skew
from wattledger.plans.dataset import EnergyData
from wattledger.queries import updates
from wattledger.queries.support import train_and_reload
from wattledger.sources.store import StoredTable
from wattledger.streaming import files, requests, revisions, state_months
from wattledger.streaming.runner import StreamRunner, await_streams

NUM_PARTS = 4


class StreamInputFolder:
    """An input folder seeded with lookup tables, to which other tables are added incrementally."""

    def __init__(self, spark, source: Path, folder: Path) -> None:
        self.source = source
        self.folder = folder
        self.data = EnergyData.at(spark, folder)
        folder.mkdir()
        for lookup in ("fuel_types", "census", "state_codes", "inflation"):
            shutil.copy(source / f"{lookup}.parquet", folder)

    def add(self, name: str, file_stem: int | str, table: pa.Table) -> None:
        (self.folder / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(table, self.folder / f"{name}.parquet" / f"{file_stem}.parquet")

    def deliver(self, name: str, *parts: int) -> None:
        table = pq.read_table(self.source / f"{name}.parquet")
        self.add(name, "empty", table.slice(0, 0))
        for part in parts:
            self.add(
                name, part, table.take(list(range(part, table.num_rows, NUM_PARTS)))
            )


@pytest.fixture
def inbox(spark, dirty_dir, tmp_path) -> StreamInputFolder:
    return StreamInputFolder(spark, dirty_dir, tmp_path / "in")


@pytest.fixture
def runner(store) -> StreamRunner:
    return StreamRunner(store)


def crash_after_write(table_name: str, start_streams) -> None:
    """Run a stream and fail its micro-batch right after it commits a write to the given table."""
    original_commit = StoredTable.commit

    def commit_then_fail(table, *args):
        path = original_commit(table, *args)
        if table.folder.path.endswith(table_name):
            raise RuntimeError("stopped")
        return path

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "commit", commit_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped"):
            await_streams(start_streams())


def stream_in_parts(
    inbox: StreamInputFolder, name: str, start_streams, crash_after_table: str
) -> None:
    inbox.deliver(name, 3, 1)
    await_streams(start_streams())
    inbox.deliver(name, 0)
    crash_after_write(crash_after_table, start_streams)
    inbox.deliver(name, 2)
    for _ in range(2):
        await_streams(start_streams())


def test_state_monthly(spark, inbox, runner, dirty_dir):
    def start_streams():
        return state_months.stream_state_monthly(inbox.data, runner)

    stream_in_parts(inbox, "generation_raw", start_streams, "state_monthly")
    stored_df = state_months.get_monthly_table(runner.store).read()
    assert_same_rows(stored_df, run_sql(SQL["stream_state_monthly"], dirty_dir))
    expected_rejects = run_sql(
        f"{SQL['generation_rejects']} AND reason IN ('unknown_fuel', 'bad_number')",
        dirty_dir,
    )
    quarantined_df = spark.read.parquet((runner.store.folder / "quarantine/lines").path)
    assert_same_rows(
        quarantined_df.select(expected_rejects.column_names), expected_rejects
    )


def test_state_monthly_keeps_one_state_store_row_per_state_and_year(inbox, runner):
    inbox.deliver("generation_raw", 0)
    streams = state_months.stream_state_monthly(inbox.data, runner)
    await_streams(streams)
    (state_operator,) = streams[0].lastProgress.stateOperators
    assert (
        12 * state_operator.numRowsTotal
        == runner.store.read("state_monthly").count()
        > 0
    )


def test_facts_are_emitted_only_after_both_join_inputs_arrive(inbox, runner, dirty_dir):
    def start_streams():
        return state_months.stream_state_month_facts(inbox.data, runner)

    facts_table = state_months.get_facts_table(runner.store)
    inbox.deliver("generation_raw")
    inbox.deliver("prices_raw", 0)
    await_streams(start_streams())
    assert facts_table.read().isEmpty()
    stream_in_parts(inbox, "generation_raw", start_streams, "state_month_facts")
    inbox.deliver("prices_raw", 1, 2, 3)
    await_streams(start_streams())
    assert_same_rows(facts_table.read(), run_sql(SQL["state_month_facts"], dirty_dir))


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_price_revisions(inbox, runner, dirty_dir, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)

    def start_streams():
        return revisions.stream_price_revisions(inbox.data, runner)

    stream_in_parts(inbox, "price_revisions", start_streams, "revised_prices")
    stored_df = revisions.get_revised_prices_table(runner.store).read()
    assert_same_rows(stored_df, run_sql(SQL["stream_price_revisions"], dirty_dir))


def test_request_outcomes_are_counted_by_utc_hour(
    spark, inbox, store, dirty_dir, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    states_df = EnergyData.at(spark, dirty_dir).panel.select("state").distinct()

    def start_streams():
        runner = StreamRunner(store, max_files_per_batch=1)
        return requests.stream_request_outcomes(inbox.data.folder, states_df, runner)

    stream_in_parts(inbox, "scenario_requests", start_streams, "request_outcomes")
    stored_df = requests.get_outcomes_table(store).read()
    assert_same_rows(stored_df, run_sql(SQL["stream_request_outcomes"], dirty_dir))


def test_each_request_is_answered_exactly_once(spark, inbox, runner, dirty_dir):
    trained = train_and_reload(EnergyData.at(spark, dirty_dir), runner.store)

    def start_streams():
        return requests.stream_scenario_answers(inbox.data.folder, trained, runner)

    stream_in_parts(inbox, "scenario_requests", start_streams, "answers")
    single_batch_df = updates.stream_scenario_answers(spark, dirty_dir)
    assert_same_rows(requests.get_answers_table(runner.store).read(), single_batch_df)


def test_running_stream_ingests_new_files_regardless_of_mtime(inbox, store, dirty_dir):
    inbox.deliver("price_revisions", 0, 1)
    (query,) = revisions.stream_price_revisions(
        inbox.data, StreamRunner(store, every_seconds=1)
    )
    try:
        query.processAllAvailable()
        # Spark ignores underscore-prefixed files, so the stream cannot read a partial write.
        late_file = inbox.folder / "price_revisions.parquet" / "_late.parquet"
        shutil.copy(dirty_dir / "price_revisions.parquet", late_file)
        os.utime(late_file, (1e9, 1e9))
        late_file.rename(late_file.with_name("late.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    stored_df = revisions.get_revised_prices_table(store).read()
    assert_same_rows(stored_df, run_sql(SQL["stream_price_revisions"], dirty_dir))


def test_redelivered_file_replaces_previous_version(spark, runner, tmp_path):
    folder = write_inputs(tmp_path / "in", fuel_types=FUEL_TYPES)
    (folder / "generation_files.parquet").mkdir()

    def deliver_file(file_id, path, day, fuel_code=None, mwh=None):
        content = (
            make_yearly_file(path, [line(0, None, fuel_code, [mwh])] * 2)
            if fuel_code
            else None
        )
        table = make_arrow_table(
            "generation_files", [(file_id, path, utc(2024, 1, day), content)]
        )
        pq.write_table(
            table, folder / "generation_files.parquet" / f"{file_id}.parquet"
        )

    def start_streams():
        return files.stream_generation_files(EnergyData.at(spark, folder), runner)

    def run_and_get_january_totals():
        await_streams(start_streams())
        totals_df = (
            files.get_totals_table(runner.store).read().filter("month(date) = 1")
        )
        return {tuple(row) for row in totals_df.drop("date").collect()}

    deliver_file(1, "a/2015.csv", 5, "NG", "10")
    deliver_file(2, "b/2015.xlsx", 5, "NG", "0.1")
    deliver_file(3, "a/2005.csv", 5, "WND", "7")
    assert run_and_get_january_totals() == {("fossil", 20.2, 2), ("wind", 14, 1)}
    deliver_file(4, "a/2015.csv", 9, "SUN", "3")
    crash_after_write("deliveries", start_streams)
    assert run_and_get_january_totals() == {
        ("fossil", 0.2, 1),
        ("solar", 6, 1),
        ("wind", 14, 1),
    }
    last_write_df = spark.read.parquet(
        files.get_totals_table(runner.store).locations()[0]
    )
    assert_same_rows(last_write_df.selectExpr("year(date)").distinct(), [(2015,)])
    deliver_file(5, "a/2015.csv", 7, "NG", "1000")
    deliver_file(6, "a/2005.csv", 5)
    assert run_and_get_january_totals() == {("fossil", 0.2, 1), ("solar", 6, 1)}
    assert_same_rows(
        files.get_unusable_files_table(runner.store).read(),
        [(6, "a/2005.csv", "unreadable")],
    )
