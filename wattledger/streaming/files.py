"""Update monthly totals by fuel as yearly generation files arrive or are redelivered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, expr, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from wattledger.operators.generation import unpivot_months, sum_lines
from wattledger.operators.plant_lines import clean_lines
from wattledger.plans.dataset import EnergyData
from wattledger.schemas import MONTH_COLUMNS
from wattledger.scratch import held_in_memory
from wattledger.sources.generation_files import (
    decode_files,
    audit_files,
    file_lines,
    get_latest_deliveries,
)
from wattledger.sources.sheets import STATUS_OK
from wattledger.sources.store import WITHDRAWN, Store, StoredTable
from wattledger.streaming.runner import StreamRunner


def get_totals_table(store: Store) -> StoredTable:
    """Return the table of MWh by fuel and month, with the source `file_count` per fuel and year."""
    return store.table("fuel_monthly", ["fuel_category", "date"])


def get_unusable_files_table(store: Store) -> StoredTable:
    """Return the quarantine table of files that failed to load, each with its `reason`."""
    return store.table("quarantine/files", ["file_id"])


def _aggregate_by_file(decoded_df: DataFrame, data: EnergyData) -> DataFrame:
    """Sum monthly MWh by file and fuel. A file with no valid lines gets one row with null fuel."""
    lines_df = clean_lines(file_lines(decoded_df), data.input("fuel_types"), data.years)
    return audit_files(decoded_df).join(
        sum_lines(lines_df, "file_id", "fuel_category"), "file_id", "left"
    )


def _compute_current_totals(deliveries_df: DataFrame) -> DataFrame:
    """Compute monthly totals by fuel from the latest delivery of each file path.

    The latest delivery supersedes earlier ones even if it is unusable. A fuel and year found only
    in superseded files is emitted as tombstones.
    """
    latest_df = get_latest_deliveries(deliveries_df).withColumn("is_latest", lit(True))
    sums = [
        expr(f"sum({month}) FILTER (WHERE is_latest) AS {month}")
        for month in MONTH_COLUMNS
    ]
    totals_df = (
        deliveries_df.filter(isnotnull("fuel_category"))
        .join(latest_df, "file_id", "left")
        .groupBy("fuel_category", "year")
        .agg(*sums, count("is_latest").alias("file_count"))
    )
    return unpivot_months(totals_df, "fuel_category", "file_count").select(
        "fuel_category",
        "date",
        "mwh",
        "file_count",
        (col("file_count") == 0).alias(WITHDRAWN),
    )


def stream_generation_files(
    data: EnergyData, runner: StreamRunner
) -> list[StreamingQuery]:
    """Upsert totals into `fuel_monthly` and record unusable files in `quarantine/files`.

    Each file is decoded once and aggregated to at most seven rows in `deliveries`. The years
    affected by a micro-batch are recomputed from those rows, so replacing a file does not
    accumulate floating-point error. Other years are neither read nor rewritten.
    """
    deliveries_table = runner.store.table(
        "deliveries", ["year", "file_id", "fuel_category"]
    )
    totals_table = get_totals_table(runner.store)
    quarantine_table = get_unusable_files_table(runner.store)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with held_in_memory(decode_files(batch_df, data.years)) as decoded_df:
            deliveries_table.upsert(_aggregate_by_file(decoded_df, data))
            unusable_df = decoded_df.filter(
                ~col("status").isin(STATUS_OK, "superseded")
            )
            quarantine_table.upsert(
                unusable_df.selectExpr(
                    "file_id", "file_path", "status AS reason"
                ).distinct()
            )
            years = (
                decoded_df.filter(data.years.holds("year"))
                .agg(collect_set("year"))
                .first()[0]
            )
        totals_table.upsert(
            _compute_current_totals(
                deliveries_table.read().filter(col("year").isin(years))
            )
        )

    files_df = runner.read(data.folder, "generation_files")
    return [runner.for_each_batch(files_df, "fuel_monthly", process_batch)]
