"""Incremental jobs that upsert new data into a stored table instead of rebuilding it.

Each merge writes the changed rows atomically, and each row carries its own lineage metadata. An
interrupted run therefore loses no load state, and reprocessing the same input is idempotent.
"""

import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    xxhash64,
)

from wattledger.errors import InputError
from wattledger.functions.dates import utc_year
from wattledger.functions.reshape import pivot_sum_by_fuel
from wattledger.operators import revisions
from wattledger.operators.skew import join_lookup
from wattledger.plans.dataset import EnergyData
from wattledger.schemas import FUELS, PRICE_KEY
from wattledger.scratch import materialize
from wattledger.sources.store import Store, StoredTable, run_concurrently


def annual_table(store: Store) -> StoredTable:
    """Return the table of MWh by state and year, with `line_count`, `batch_years` and merge IDs."""
    return store.table("state_annual", ["state", "year"])


def loaded_batches(store: Store) -> list[int]:
    """Return the sorted batch years that have lines loaded into the annual table."""
    table = annual_table(store)
    if not table.exists():
        return []
    years = table.read().select(explode("batch_years")).distinct()
    return sorted(year for (year,) in years.collect())


def _add_stored_totals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the stored totals to the batch's rows. A fuel stays null if it is null on both sides."""
    fuel_exprs = [
        f"coalesce(new.{f} + old.{f}, new.{f}, old.{f}) AS {f}" for f in FUELS
    ]
    return (
        batch.alias("new")
        .join(stored.alias("old"), ["state", "year"], "left")
        .selectExpr(
            "state",
            "year",
            *fuel_exprs,
            "new.line_count + coalesce(old.line_count, 0) AS line_count",
            "array_union(coalesce(old.batch_years, array()), new.batch_years) AS batch_years",
            "concat(coalesce(old.merges, array()), new.merges) AS merges",
        )
    )


def _changed_batches(
    raw: DataFrame, receipts: StoredTable, through: int | None
) -> DataFrame:
    """Return the line count and checksum of each new or changed batch.

    Only `line_id` and `received_at` are read from the raw data.
    """
    incoming = raw.groupBy(utc_year("received_at").alias("batch")).agg(
        count("*").alias("lines"), bit_xor(xxhash64("line_id")).alias("checksum")
    )
    if through is not None:
        incoming = incoming.filter(col("batch") <= through)
    changed = incoming.subtract(receipts.read()) if receipts.exists() else incoming
    return materialize(changed, "receipts")


def _unloaded_lines(lines: DataFrame, batches: list[int], store: Store) -> DataFrame:
    """Return the lines in `batches` that are not yet loaded, each tagged with its `merge` ID.

    Lines are appended to a write-ahead log before they are merged. An entry is committed only once
    its merge ID is in the annual table, so a failure between the two writes cannot drop or
    double-count a line.
    """
    table = annual_table(store)
    write_ahead_log = store.table("loaded_lines")
    in_batches = col("batch").isin(batches)
    pending = (
        lines.filter(
            col("received_at") >= datetime(min(batches, default=1970), 1, 1, tzinfo=UTC)
        )
        .withColumn("batch", utc_year("received_at"))
        .filter(isnotnull("state") & in_batches)
        .select("line_id", "batch", "state", "year", "fuel_category", "annual_mwh")
    )
    if table.exists():
        committed = table.read().select(explode("merges").alias("merge")).distinct()
        log_entries = write_ahead_log.read().filter(in_batches)
        loaded = join_lookup(
            log_entries, materialize(committed, "merges"), "merge", "left_semi"
        )
        pending = pending.join(loaded, "line_id", "left_anti")
    merge_id = xxhash64(lit(uuid.uuid4().hex), "batch")
    pending = materialize(pending.withColumn("merge", merge_id), "pending-lines")
    write_ahead_log.append(pending.select("line_id", "batch", "merge"))
    return pending


def load_yearly_batches(
    data: EnergyData, store: Store, through: int | None = None
) -> list[int]:
    """Merge new clean lines into the annual table, one batch per UTC year of arrival, oldest first.

    Each `line_id` is counted once, whether the input is the full history or only the latest
    increment, and a year may be loaded before it is complete. Unchanged batches and batches after
    `through` are skipped. Late-arriving lines update the years they belong to; other years are not
    rewritten. Returns the batches that contained new lines.
    """
    table = annual_table(store)
    receipts = store.table("batch_receipts", ["batch"])
    changed = _changed_batches(data.input("generation_raw"), receipts, through)
    batches = [row.batch for row in changed.collect()]
    if None in batches:
        raise InputError(
            "generation_raw has lines without received_at, which belong to no batch"
        )
    if table.exists() and not batches:
        return []
    # Aggregate all pending batches in a single pass over the lines.
    totals = (
        _unloaded_lines(data.lines, batches, store)
        .groupBy("state", "year", "batch")
        .agg(
            *pivot_sum_by_fuel("coalesce(annual_mwh, 0)"),
            count("*").alias("line_count"),
            array("batch").alias("batch_years"),
            array(F.max("merge")).alias("merges"),
        )
    )
    staged = materialize(totals, "batches", "batch")
    years_by_batch = dict(staged.groupBy("batch").agg(collect_set("year")).collect())

    for batch, years in sorted(years_by_batch.items()):
        updates = staged.filter(col("batch") == batch).drop("batch")
        if table.exists():
            updates = _add_stored_totals(
                table.read().filter(col("year").isin(years)), updates
            )
        table.upsert(updates)
    if not table.exists():
        table.replace(staged.drop("batch"))
    receipts.upsert(changed)
    return sorted(years_by_batch)


def price_table(store: Store) -> StoredTable:
    """Return the price table, keyed by state, month and sector, with each row's last revision."""
    return store.table("prices", PRICE_KEY)


def apply_price_revisions(data: EnergyData, store: Store) -> None:
    """Upsert the latest revisions into the price table, initializing it from the clean prices.

    The result does not depend on how revisions are ordered or batched. Revisions without a valid
    key are written to `quarantine/revisions`.
    """
    table = price_table(store)
    raw = data.input("price_revisions")
    state_codes = data.input("state_codes")

    def upsert_revisions() -> None:
        if not table.exists():
            table.replace(revisions.build_base_prices(data.prices))
        cleaned = revisions.clean_revisions(raw, state_codes, data.price_years)
        table.upsert(revisions.get_rows_to_upsert(table.read(), cleaned))

    rejected = revisions.rejected_revisions(raw, state_codes, data.price_years)
    run_concurrently(
        raw.sparkSession,
        [upsert_revisions, partial(store.write, "quarantine/revisions", rejected)],
    )
