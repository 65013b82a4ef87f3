"""Parse a single `.xlsx` or `.csv` file into rows of cells. Runs on executors."""

import csv
import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

# A row number and its non-empty cells as (col_no, text, is_number). Positions are 1-based.
SheetRow = tuple[int, list[tuple[int, str, bool]]]

# Exceptions raised when decoding a truncated, corrupt, encrypted or unsupported file.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    csv.Error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Row and column limits of an XLSX sheet.
_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384
# XLSX escapes characters that are invalid in XML as UTF-16 code units (_xHHHH_). Surrogates are
# only valid in pairs.
_ESCAPE_PATTERN = re.compile(
    r"_x((?i:d[89ab][0-9a-f]{2}))__x((?i:d[c-f][0-9a-f]{2}))_|_x((?i:(?!d[89a-f])[0-9a-f]{4}))_"
)


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield elements matching `tag` in any namespace, clearing each after use to free memory."""
    tag_suffix = "}" + tag
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix) or element.tag == tag:
                yield element
                element.clear()


def _decode_escape(escape: re.Match) -> str:
    return bytes.fromhex("".join(escape.groups(""))).decode("utf-16-be")


def _unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(_decode_escape, text) if "_x" in text else text


def _runs(item: ElementTree.Element) -> str:
    """Concatenate a string item's text and rich text runs, skipping phonetic guides."""
    text = ""
    for child in item:
        tag = child.tag.rpartition("}")[2]
        if tag == "t":
            text += child.text or ""
        elif tag in ("r", "is"):
            text += _runs(child)
    return text


def _parse_column_number(cell_ref: str) -> int:
    col_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return col_no


def _iter_sheet_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[SheetRow]:
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        value_tag = row.tag.removesuffix("row") + "v"
        cells, col_no = [], 0
        for cell in row:
            col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
            if not (0 < row_no <= _LAST_ROW and 0 < col_no <= _LAST_COLUMN):
                raise ValueError("cell outside the sheet")
            cell_type = cell.get("t", "n")
            text = cell.findtext(value_tag)
            if cell_type == "inlineStr":
                text = _unescape(_runs(cell))
            elif text and cell_type != "n":
                text = (
                    shared_strings[int(text)] if cell_type == "s" else _unescape(text)
                )
            if text:
                cells.append((col_no, text, cell_type == "n"))
        if cells:
            yield row_no, cells


def parse_workbook_sheets(
    content: bytes, sheet_names: Sequence[str]
) -> dict[str, list[SheetRow]]:
    """Return the rows of each requested sheet by name, omitting sheets that do not exist."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts_by_id, shared_strings = {}, []
        for rel in _iter_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        ):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts_by_id[rel.attrib["Id"]] = part
            if rel.attrib["Type"].endswith("/sharedStrings"):
                shared_strings = [
                    _unescape(_runs(item))
                    for item in _iter_elements(archive, part, "si")
                ]
        sheets = {}
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
            attrs = {name.rpartition("}")[2]: value for name, value in sheet.items()}
            if attrs["name"] in sheet_names:
                sheets[attrs["name"]] = list(
                    _iter_sheet_rows(archive, parts_by_id[attrs["id"]], shared_strings)
                )
        return sheets


def parse_csv_rows(content: bytes) -> list[SheetRow]:
    """Parse UTF-8 CSV. Records may span lines; blank lines are skipped but count in row numbers."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    records = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [
        (
            row_no,
            [(col_no, text, False) for col_no, text in enumerate(record, 1) if text],
        )
        for row_no, record in enumerate(records, 1)
        if any(record)
    ]
