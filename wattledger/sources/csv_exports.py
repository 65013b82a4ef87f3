"""CSV exports for downstream tools, in a format that round-trips losslessly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, regexp_count
from pyspark.sql.types import StructType

from wattledger.errors import InputError
from wattledger.sources.folders import Folder
from wattledger.sources.store import StoredTable

# Use RFC 4180 quoting and ISO dates, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, folder: Folder, schema: StructType) -> str:
    """Replace the export in `folder` and return the path to its CSV files."""
    writer = df.select(*schema.names).write.options(**_CSV_OPTIONS, lineSep="\n")
    return StoredTable(folder).commit(writer.csv)


def read_export(folder: Folder, schema: StructType) -> DataFrame:
    """Read the current export, or plain CSV files, from `folder` with an explicit schema.

    One header is validated eagerly. A header mismatch in any other file, or a value of the wrong
    type, fails the job that reads it. Line endings may differ between files.

    Exports consist of many files, so each is read whole in multiline mode. Plain files can be
    arbitrarily large, so they are split across tasks unless a quoted value contains a line break.
    """
    export_paths = StoredTable(folder).locations()
    paths = export_paths or [folder.existing_path()]
    lines_df = folder.spark.read.text(paths)
    first_line = lines_df.first()
    header = ",".join(schema.names)
    if first_line is not None and first_line.value != header:
        raise InputError(
            f"{folder.path} has the header {first_line.value!r}, not {header!r}"
        )
    use_multiline = bool(export_paths) or not _has_one_row_per_line(lines_df, header)
    reader = folder.spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        paths, multiLine=use_multiline, enforceSchema=False, mode="FAILFAST"
    )


def _has_one_row_per_line(lines_df: DataFrame, header: str) -> bool:
    """Whether every file has the header, and no line of it ends inside quotes."""
    has_balanced_quotes = regexp_count("value", lit('"')) % 2 == 0
    is_splittable = bool_and(has_balanced_quotes) & bool_or(col("value") == header)
    files_df = lines_df.groupBy("_metadata.file_path").agg(
        is_splittable.alias("is_simple")
    )
    return files_df.filter("NOT is_simple").isEmpty()
