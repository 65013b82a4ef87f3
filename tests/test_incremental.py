"""Test incremental loads for arbitrary batching, idempotency and failure recovery."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests.builders import line, utc, write_inputs
from tests.catalog import SQL
from tests.compare import assert_same_rows, run_sql
from tests.dirty_tables import FUEL_TYPES
from wattledger.errors import InputError
from wattledger.plans import incremental
from wattledger.plans.dataset import EnergyData
from wattledger.schemas import FUELS
from wattledger.sources.store import StoredTable


def test_yearly_load_resumes_without_double_counting_batches(
    spark, dirty_dir, store, configure
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    data = EnergyData.at(spark, dirty_dir)
    table = incremental.annual_table(store)
    assert incremental.load_yearly_batches(data, store, through=2003) == [
        2001,
        2002,
        2003,
    ]

    original_upsert = StoredTable.upsert

    def upsert_then_fail(table, rows):
        original_upsert(table, rows)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(StoredTable, "upsert", upsert_then_fail)
        incremental.load_yearly_batches(data, store)
    assert incremental.loaded_batches(store) == [2001, 2002, 2003, 2004]

    assert incremental.load_yearly_batches(data, store)[0] == 2005
    written_paths = table.locations()
    assert_same_rows(
        spark.read.parquet(written_paths[0]).select("year").distinct(), [(2023,)]
    )
    assert incremental.load_yearly_batches(data, store) == []
    assert table.locations() == written_paths

    batch_exprs = [
        "size(batch_years) AS batches",
        "array_max(batch_years) AS last_batch",
    ]
    loaded_df = table.read().selectExpr(
        "state", "year", *FUELS, "line_count", *batch_exprs
    )
    assert_same_rows(loaded_df, run_sql(SQL["incremental_year_load"], dirty_dir))


DELIVERIES = [
    line(2022, "VL", "NG", annual_mwh=mwh, received_at=utc(*day))
    for mwh, day in [(100, (2023, 2, 1)), (50, (2023, 9, 1)), (7, (2024, 2, 1))]
]


def load(spark, directory, store, lines) -> list[tuple]:
    input_dir = write_inputs(directory, generation_raw=lines, fuel_types=FUEL_TYPES)
    incremental.load_yearly_batches(EnergyData.at(spark, input_dir), store)
    return (
        store.read("state_annual")
        .select("fossil", "line_count", "batch_years")
        .collect()
    )


@pytest.mark.parametrize("offer_earlier_lines", [True, False])
def test_merges_late_arriving_lines_into_loaded_year(
    spark, tmp_path, store, offer_earlier_lines
):
    expected_totals = [(100, 1, [2023]), (150, 2, [2023]), (157, 3, [2023, 2024])]
    for step, expected in enumerate(expected_totals):
        lines = DELIVERIES[0 if offer_earlier_lines else step : step + 1]
        assert load(spark, tmp_path / f"step{step}", store, lines) == [expected]
    written_paths = incremental.annual_table(store).locations()
    assert load(spark, tmp_path / "again", store, DELIVERIES) == expected_totals[-1:]
    assert incremental.annual_table(store).locations() == written_paths


def test_rejects_lines_with_null_received_at(spark, tmp_path, store):
    invalid_lines = [line(2022, "VL", "NG", received_at=None)]
    input_dir = write_inputs(
        tmp_path / "in", generation_raw=invalid_lines, fuel_types=FUEL_TYPES
    )
    with pytest.raises(InputError, match="received_at"):
        incremental.load_yearly_batches(EnergyData.at(spark, input_dir), store)


def test_failure_between_ledger_write_and_upsert_loses_no_data(spark, tmp_path, store):
    def fail_upsert(*_):
        raise RuntimeError("stopped")

    load(spark, tmp_path / "first", store, DELIVERIES[:1])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(StoredTable, "upsert", fail_upsert)
        load(spark, tmp_path / "stopped", store, DELIVERIES)
    assert load(spark, tmp_path / "resumed", store, DELIVERIES) == [
        (157, 3, [2023, 2024])
    ]


def test_price_revisions_are_order_independent_and_idempotent(
    spark, dirty_dir, store, tmp_path
):
    revisions = pq.read_table(dirty_dir / "price_revisions.parquet")
    for step, batch in enumerate(
        [revisions.slice(400), revisions.slice(0, 400), revisions]
    ):
        input_dir = shutil.copytree(dirty_dir, tmp_path / f"step{step}")
        pq.write_table(batch, input_dir / "price_revisions.parquet")
        incremental.apply_price_revisions(EnergyData.at(spark, input_dir), store)

    table = incremental.price_table(store)
    assert spark.read.parquet(table.locations()[0]).isEmpty()
    assert_same_rows(
        table.read().drop("issued_at"),
        run_sql(SQL["upsert_price_revisions"], dirty_dir),
    )
    invalid_sql = """
        SELECT * FROM price_revisions WHERE NOT coalesce(
            state_description IN (SELECT state_name FROM state_codes) AND sector_name IS NOT NULL
            AND year BETWEEN 1900 AND 2023 AND month BETWEEN 1 AND 12, false)"""
    assert_same_rows(
        store.read("quarantine/revisions").drop("reason"),
        run_sql(invalid_sql, dirty_dir),
    )
