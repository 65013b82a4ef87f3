"""Test decoding of individual CSV and workbook files. The corrupt files are synthetic."""

import contextlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_csv, pack_workbook, make_workbook
from wattledger.sources.cell_codecs import (
    DECODING_ERRORS,
    parse_csv_rows,
    parse_workbook_sheets,
)

TEXTS = st.text(" \n\t\r,\"'<>&aZ09.é電𝔷", max_size=12)
VALUES = st.one_of(
    st.none(), TEXTS, st.integers(), st.floats(allow_nan=False, allow_infinity=False)
)
SMALL_WORKBOOK = make_workbook({"data": [["state", "mwh"], ["Côte d'Ab", 12.5]]})


def expected_cells(grid):
    rows = [
        [
            (col_no, str(value), not isinstance(value, str))
            for col_no, value in enumerate(row, 1)
            if value not in (None, "")
        ]
        for row in grid
    ]
    return [(row_no, cells) for row_no, cells in enumerate(rows, 1) if cells]


@settings(deadline=None)
@given(st.lists(st.lists(VALUES, max_size=30), max_size=6), st.booleans())
def test_workbook_round_trip(grid, inline_strings):
    content = make_workbook(
        {"before": [["x"]], "data": grid, "after": [[1]]}, inline_strings
    )
    assert parse_workbook_sheets(content, ["data", "absent"]) == {
        "data": expected_cells(grid)
    }


@settings(deadline=None)
@given(
    st.lists(st.lists(TEXTS, max_size=5), max_size=6),
    st.sampled_from(["utf-8", "utf-8-sig"]),
)
def test_csv_round_trip(grid, encoding):
    assert parse_csv_rows(make_csv(grid, "\r\n", encoding)) == expected_cells(grid)


def test_parses_very_long_csv_field():
    assert parse_csv_rows(b"\n" + b"x" * 200_000) == [(2, [(1, "x" * 200_000, False)])]


def test_parses_all_cell_types_and_missing_cell_references():
    rows_xml = (
        '<row><c><v>1.50</v></c><c t="b"><v>1</v></c><c t="e"><v>#REF!</v></c></row>'
        '<row r="5"><c r="AA5" t="str"><f>A1</f><v>text</v></c>'
        '<c t="s"><v>0</v></c><c s="2"/></row>'
        '<row><c t="s"><v>1</v></c></row>'
    )
    shared_strings = [
        "<t>電力</t><rPh><t>でんりょく</t></rPh>",
        "<t>a_x000A_b_x005F_x0041_</t>",
    ]
    assert parse_workbook_sheets(
        pack_workbook({"data": rows_xml}, shared_strings), ["data"]
    )["data"] == [
        (1, [(1, "1.50", True), (2, "1", False), (3, "#REF!", False)]),
        (5, [(27, "text", False), (28, "電力", False)]),
        (6, [(1, "a\nb_x0041_", False)]),
    ]


@pytest.mark.parametrize(
    "rows",
    [
        '<row r="9999999999"><c><v>1</v></c></row>',
        '<row><c t="s"><v>7</v></c></row>',
        "<row>",
    ],
)
def test_malformed_sheets_raise_decoding_errors(rows):
    with pytest.raises(DECODING_ERRORS):
        parse_workbook_sheets(pack_workbook({"data": rows}), ["data"])


def test_corruption_at_any_offset_raises_only_decoding_errors():
    for offset, byte in enumerate(SMALL_WORKBOOK):
        for replacement in (b"", b"\x00", b"\xff", b"\x0c", b"\x0e", bytes([byte ^ 1])):
            with contextlib.suppress(*DECODING_ERRORS):
                parse_workbook_sheets(
                    SMALL_WORKBOOK[:offset]
                    + replacement
                    + SMALL_WORKBOOK[offset + 1 :],
                    ["data"],
                )


def test_escaped_surrogates_are_decoded_only_in_pairs():
    shared_strings = ["<t>_xD83D__xde00_ _xD83D_ _xDE00__xD83D__x0041_</t>"]
    content = pack_workbook(
        {"data": '<row><c t="s"><v>0</v></c></row>'}, shared_strings
    )
    expected = "\U0001f600 _xD83D_ _xDE00__xD83D_A"
    assert parse_workbook_sheets(content, ["data"])["data"] == [
        (1, [(1, expected, False)])
    ]
