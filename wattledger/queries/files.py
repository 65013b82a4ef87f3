"""Queries over the source workbooks and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.plans.dataset import EnergyData
from wattledger.queries.support import create_scratch_store
from wattledger.scratch import materialize
from wattledger.sources import generation_files, price_workbooks
from wattledger.sources.sheets import read_sheet_cells


def _load_generation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return EnergyData.at(spark, data_dir).input("generation_files")


def workbook_sheet_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells of the generation sheet in each source workbook."""
    workbooks = _load_generation_files(spark, data_dir).filter(
        col("file_path").endswith(".xlsx")
    )
    return read_sheet_cells(
        workbooks.select("file_id", "content"), generation_files.GENERATION_SHEET
    )


def generation_header_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each yearly file's headers to the standard columns and show which are dropped."""
    return generation_files.build_header_map(_load_generation_files(spark, data_dir))


def generation_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and line count of each yearly source file."""
    audit = generation_files.audit_files(
        generation_files.decode_files(_load_generation_files(spark, data_dir))
    )
    return audit.select("file_id", "year", "status", "line_count")


def read_generation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid yearly files of all layouts into one stored table of raw lines."""
    lines = generation_files.file_lines(
        generation_files.decode_files(_load_generation_files(spark, data_dir))
    )
    return create_scratch_store(spark, "file-lines").write("generation_lines", lines)


def price_workbook_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each sheet in each price workbook."""
    workbooks = EnergyData.at(spark, data_dir).input("price_workbooks")
    decoded = materialize(
        price_workbooks.decode_workbooks(workbooks), "decoded-workbooks"
    )
    return price_workbooks.audit_workbooks(decoded).drop("file_path")
