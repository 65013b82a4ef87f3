"""Builders for small input rows, tables and files. All test data is synthetic."""

import csv
import io
import itertools
import zipfile
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattledger.schemas import INPUT_SCHEMAS, MONTH_COLUMNS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_ids = itertools.count(1)


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def line(
    year: int, state: str | None, code: str | None, cells: Sequence = (), **overrides
) -> dict:
    """Build a raw plant generation row. Months not covered by `cells` default to '0'."""
    return {
        "line_id": next(_ids),
        "year": year,
        "state": state,
        "fuel_code": code,
        **dict(itertools.zip_longest(MONTH_COLUMNS, cells, fillvalue="0")),
        "received_at": utc(2024, 2, 1),
        **overrides,
    }


def price(year, month, area, sector, cents, **overrides) -> dict:
    """Build a raw price row, or a price revision if `overrides` has the revision columns."""
    row = {
        "year": year,
        "month": month,
        "state_description": area,
        "sector_name": sector,
    }
    return {**row, "price": cents, **overrides}


def make_arrow_table(
    schema: str | StructType, rows: Sequence[dict | tuple]
) -> pa.Table:
    """Build an Arrow table for a schema or input table name. Missing dict keys become null."""
    schema = INPUT_SCHEMAS[schema] if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: str | StructType, rows: Sequence[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_inputs(data_dir: Path, **tables: Sequence[dict | tuple]) -> Path:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return data_dir


def _column_letters(number: int) -> str:
    return (
        _column_letters((number - 1) // 26) + chr(65 + (number - 1) % 26)
        if number
        else ""
    )


def _string_item_xml(text: str) -> str:
    """Return string item XML, splitting text over four characters into two rich text runs."""
    first, rest = (escape(part, {"\r": "&#13;"}) for part in (text[:4], text[4:]))
    if not rest:
        return f"<t>{first}</t>"
    return f"<r><rPr><b/></rPr><t>{first}</t></r><r><t>{rest}</t></r>"


def pack_workbook(
    sheet_data: dict[str, str], string_items: Sequence[str] = ()
) -> bytes:
    """Build an XLSX workbook from each sheet's row XML and the shared string XML."""
    sheets = ""
    rels = f'<Relationship Id="s" Type="{DOCUMENT_RELS_NS}/sharedStrings" Target="/xl/text.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for sheet_id, (name, rows) in enumerate(sheet_data.items(), 1):
            part = f"worksheets/sheet{len(sheet_data) + 1 - sheet_id}.xml"
            sheets += f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
            rels += f'<Relationship Id="r{sheet_id}" Type="{DOCUMENT_RELS_NS}/worksheet" Target="{part}"/>'
            sheet = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
            archive.writestr(f"xl/{part}", sheet)
        items = "".join(f"<si>{item}</si>" for item in string_items)
        archive.writestr("xl/text.xml", f'<sst xmlns="{SPREADSHEET_NS}">{items}</sst>')
        workbook = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook)
        rels_xml = f'<Relationships xmlns="{PACKAGE_RELS_NS}">{rels}</Relationships>'
        archive.writestr("xl/_rels/workbook.xml.rels", rels_xml)
    return buffer.getvalue()


def make_workbook(sheets: dict[str, list[list]], inline: bool = False) -> bytes:
    """Build an XLSX workbook from grids of text, numbers and None, omitting empty cells and rows."""
    shared_strings: dict[str, int] = {}

    def cell_xml(ref: str, value) -> str:
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{ref}"><v>{value}</v></c>'
        if inline:
            return f'<c r="{ref}" t="inlineStr"><is>{_string_item_xml(value)}</is></c>'
        return f'<c r="{ref}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def row_xml(row_no: int, values: list) -> str:
        cells = "".join(
            cell_xml(f"{_column_letters(n)}{row_no}", v)
            for n, v in enumerate(values, 1)
        )
        return cells and f'<row r="{row_no}">{cells}</row>'

    sheet_data = {
        name: "".join(itertools.starmap(row_xml, enumerate(grid, 1)))
        for name, grid in sheets.items()
    }
    return pack_workbook(
        sheet_data, [_string_item_xml(text) for text in shared_strings]
    )


def make_csv(
    grid: list[list], line_terminator: str = "\n", encoding: str = "utf-8"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(grid)
    return buffer.getvalue().encode(encoding)
