"""Extract tables and cells from binary workbook and CSV content, which Spark has no reader for.

Python only parses each file into blocks of rows. Every block includes its sheet's header, so Spark
can match headers, select columns and validate files without joining rows back to their file.
"""

from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    coalesce,
    col,
    lit,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wattledger.sources.cell_codecs import (
    DECODING_ERRORS,
    SheetRow,
    parse_csv_rows,
    parse_workbook_sheets,
)
from wattledger.sources.folders import Folder

STATUS_OK = "ok"
ROWS_PER_BLOCK = 2000

_STRING_LIST_TYPE = pa.list_(pa.string())
_BLOCK_SCHEMA = pa.schema(
    {
        "sheet": pa.string(),
        "fault": pa.string(),
        "header": _STRING_LIST_TYPE,
        "block_no": pa.int32(),
        "rows": pa.list_(pa.struct({"row_no": pa.int32(), "cells": _STRING_LIST_TYPE})),
    }
)
_CELL_SCHEMA = pa.schema(
    {
        "row_no": pa.int32(),
        "col_no": pa.int32(),
        "cell_text": pa.string(),
        "is_number": pa.bool_(),
    }
)


def read_file_folder(folder: Folder) -> DataFrame:
    """Recursively read a folder's files as `file_id`, `file_path`, `received_at` and `content`.

    Spark lists empty files but does not scan them, so they are added with a null `received_at`.
    """
    reader = folder.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    scanned_df = reader.load(folder.existing_path())
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in scanned_df.inputFiles()]
    paths_df = folder.spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )
    empty_files_df = paths_df.join(scanned_df, "path", "left_anti").withColumn(
        "content", lit(b"")
    )
    return scanned_df.unionByName(empty_files_df, allowMissingColumns=True).selectExpr(
        "xxhash64(path) AS file_id",
        "path AS file_path",
        "modificationTime AS received_at",
        "content",
    )


def _map_files(
    files_df: DataFrame,
    decode: Callable[..., list[tuple]],
    input_cols: list[str],
    decoded_schema: pa.Schema,
) -> DataFrame:
    """Decode each file's `input_cols` into `decoded_schema` records, passing other columns through.

    Decoding costs far more than shuffling the compressed bytes, so files are first repartitioned by
    their first column, an ID. Spark skips the shuffle if a join has already partitioned by that ID.
    """
    passthrough_fields = [
        field for field in files_df.schema if field.name not in input_cols
    ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough = batch.drop_columns(input_cols)
            for index in range(batch.num_rows):
                records = decode(*[batch[name][index].as_py() for name in input_cols])
                if records:
                    repeated = passthrough.take(pa.repeat(index, len(records)))
                    decoded = pa.array(records, pa.struct(decoded_schema)).flatten()
                    names = passthrough.schema.names + decoded_schema.names
                    yield pa.RecordBatch.from_arrays(
                        repeated.columns + decoded, names=names
                    )

    spark = files_df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = files_df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism),
        files_df.columns[0],
    )
    return repartitioned_df.mapInArrow(
        decode_batches,
        StructType(passthrough_fields + from_arrow_schema(decoded_schema).fields),
    )


def _try_parse_sheets(
    content: bytes | None, is_csv: bool, sheets: Sequence[str]
) -> dict | None:
    """Parse the requested sheets, or return None if unreadable. A CSV is treated as `sheets[0]`."""
    if content is None:
        return None
    try:
        return (
            {sheets[0]: parse_csv_rows(content)}
            if is_csv
            else parse_workbook_sheets(content, sheets)
        )
    except DECODING_ERRORS:
        return None


def read_sheet_cells(workbooks_df: DataFrame, sheet: str) -> DataFrame:
    """Decode `content` into one row per non-empty cell of `sheet`, with its original position.

    Workbooks that are unreadable or missing the sheet produce no rows.
    """

    def decode(content: bytes | None) -> list[tuple]:
        rows = (_try_parse_sheets(content, False, [sheet]) or {}).get(sheet, [])
        return [(row_no, *cell) for row_no, cells in rows for cell in cells]

    return _map_files(workbooks_df, decode, ["content"], _CELL_SCHEMA)


def _to_dense_row(cells: list[tuple[int, str, bool]]) -> list[str | None]:
    values: list[str | None] = [None] * max(cells)[0]
    for col_no, text, _ in cells:
        values[col_no - 1] = text
    return values


def _split_into_blocks(
    sheet: str, rows: list[SheetRow], header_row: int
) -> list[tuple]:
    header = next(
        (_to_dense_row(cells) for row_no, cells in rows if row_no == header_row), []
    )
    data_rows = [
        (row_no, _to_dense_row(cells)) for row_no, cells in rows if row_no > header_row
    ]
    return [
        (
            sheet,
            None,
            header,
            start // ROWS_PER_BLOCK,
            data_rows[start : start + ROWS_PER_BLOCK],
        )
        for start in range(0, max(len(data_rows), 1), ROWS_PER_BLOCK)
    ]


def read_sheet_blocks(
    files_df: DataFrame,
    sheets: Sequence[str],
    header_row: Column | int = 1,
    is_csv: Column | bool = False,
    with_rows: bool = True,
) -> DataFrame:
    """Decode `content` into blocks of the rows below the header, at least one block per sheet.

    A sheet that cannot be read produces one block whose `fault` is 'unreadable' or 'no_sheet'. If
    `with_rows` is False, each sheet produces a single header-only block.
    """

    def decode(content: bytes | None, header_row_no: int, as_csv: bool) -> list[tuple]:
        parsed = _try_parse_sheets(content, as_csv, sheets)
        blocks = []
        for sheet in sheets:
            if parsed and sheet in parsed:
                rows = [
                    row for row in parsed[sheet] if with_rows or row[0] == header_row_no
                ]
                blocks += _split_into_blocks(sheet, rows, header_row_no)
            else:
                blocks.append(
                    (sheet, "unreadable" if parsed is None else "no_sheet", [], 0, [])
                )
        return blocks

    layout_cols = {"_header_row": lit(header_row), "_is_csv": lit(is_csv)}
    return _map_files(
        files_df.withColumns(layout_cols),
        decode,
        ["content", *layout_cols],
        _BLOCK_SCHEMA,
    )


def blocks_to_table(
    blocks_df: DataFrame,
    required_cols: Sequence[str],
    header_mapper: Callable[..., Column] | None = None,
) -> DataFrame:
    """Explode `read_sheet_blocks` output into `status`, `row_no` and string-typed `required_cols`.

    `header_mapper` maps a header's text, or its text and index, to a column name. A sheet with a
    missing or duplicate required column gets the status 'bad_header'. A sheet that is not 'ok', or
    has no rows, produces one row of nulls so that no file is silently dropped.
    """
    passthrough_cols = [
        name for name in blocks_df.columns if name not in _BLOCK_SCHEMA.names
    ]
    matched_names = array_sort(
        F.filter("names", lambda name: name.isin(*required_cols))
    )
    status = coalesce(
        "fault",
        when(matched_names == lit(sorted(required_cols)), STATUS_OK),
        lit("bad_header"),
    )
    col_indices = transform(
        lit(list(required_cols)), lambda name: array_position("names", name) - 1
    )
    cell_exprs = [
        f"get(cells, int(places[{index}])) AS `{name}`"
        for index, name in enumerate(required_cols)
    ]
    return (
        blocks_df.withColumn(
            "names",
            transform("header", header_mapper) if header_mapper else col("header"),
        )
        .select(
            *passthrough_cols,
            status.alias("status"),
            col_indices.alias("places"),
            "rows",
        )
        .selectExpr(
            *passthrough_cols,
            "status",
            "places",
            f"inline_outer(if(status = '{STATUS_OK}', rows, null))",
        )
        .selectExpr(*passthrough_cols, "status", "row_no", *cell_exprs)
    )


def has_any_value(columns: Sequence[str]) -> Column:
    """Return a predicate for `blocks_to_table` rows where any of `columns` is non-null."""
    return coalesce(*columns).isNotNull()
