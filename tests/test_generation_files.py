"""Test ingestion of yearly generation files in every layout. Malformed files are synthetic."""

import html
import io
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from tests.builders import make_dataframe, line, utc, make_workbook, write_inputs
from tests.catalog import SQL
from tests.compare import assert_same_rows, run_sql
from tests.deliveries import OLD_HEADERS, make_yearly_file
from tests.dirty_tables import FUEL_TYPES
from wattledger.plans.cleaning import clean_generation_files
from wattledger.plans.dataset import EnergyData
from wattledger.queries import files, jobs, updates
from wattledger.sources import generation_files
from wattledger.sources.sheets import ROWS_PER_BLOCK, read_sheet_blocks

LINES = [
    line(0, " CA", "NG", ["100", ".", " 7 "], annual_mwh=107.5),
    {},
    {"plant_id": 3, "plant_name": "only unneeded cells"},
    line(0, None, "xx", ["W", None], annual_mwh="12f"),
]
HEADERS_WITHOUT_MAY = {
    name: text for name, text in OLD_HEADERS.items() if name != "netgen_may"
}
DUPLICATE_STATE_HEADERS = OLD_HEADERS | {"plant_id": "Plant\nSTATE"}

# Each entry is (path, arrival day, content, expected year, expected status).
DELIVERIES = [
    ("a/2010.csv", 1, make_yearly_file("2010.csv", LINES), 2010, "ok"),
    ("a/2011.xlsx", 1, make_yearly_file("2011.xlsx", LINES), 2011, "ok"),
    ("b/2012.csv", 2, make_yearly_file("2012.csv", LINES), 2012, "superseded"),
    ("b/2012.csv", 2, b"\xff\xfe", 2012, "unreadable"),
    ("b/2012.csv", 1, make_yearly_file("2012.csv", LINES), 2012, "superseded"),
    ("a/~$2003.xlsx", 1, b"lock", None, "bad_name"),
    ("2003.csv/12003.csv", 1, b"", None, "bad_name"),
    ("a/2003.csv\n", 1, b"", None, "bad_name"),
    ("2024.csv", 1, None, 2024, "out_of_range"),
    ("a/2004.xlsx", 1, None, 2004, "unreadable"),
    ("a/2005.xlsx", 1, make_yearly_file("2005.xlsx", LINES)[:-40], 2005, "unreadable"),
    ("a/2006.xlsx", 1, make_workbook({"page 1": [["x"]]}), 2006, "no_sheet"),
    (
        "a/2007.xlsx",
        1,
        make_yearly_file("2007.xlsx", LINES, HEADERS_WITHOUT_MAY),
        2007,
        "bad_header",
    ),
    (
        "a/2008.csv",
        1,
        make_yearly_file("2008.csv", LINES, DUPLICATE_STATE_HEADERS),
        2008,
        "bad_header",
    ),
    ("a/2009.csv", 1, make_yearly_file("2019.csv", []), 2009, "bad_header"),
    ("a/2013.csv", 1, b"", 2013, "bad_header"),
]


@pytest.fixture(scope="module")
def delivered(tmp_path_factory) -> str:
    rows = [(n, d[0], utc(2024, 1, d[1]), d[2]) for n, d in enumerate(DELIVERIES)]
    input_dir = tmp_path_factory.mktemp("files")
    return str(write_inputs(input_dir, generation_files=rows, fuel_types=FUEL_TYPES))


def test_file_audit_assigns_first_matching_status(spark, delivered):
    expected = [
        (n, *d[3:], 2 if d[4] == "ok" else None) for n, d in enumerate(DELIVERIES)
    ]
    assert_same_rows(files.generation_file_audit(spark, delivered), expected)


def test_preserves_raw_text_and_row_numbers_in_both_layouts(spark, delivered):
    first = (" CA", "NG", "100", ".", " 7 ", *["0"] * 9, 107.5)
    last = (None, "xx", "W", None, *["0"] * 10, None)
    expected = [
        (0, 9, 2010, *first),
        (0, 12, 2010, *last),
        (1, 7, 2011, *first),
        (1, 10, 2011, *last),
    ]
    assert_same_rows(files.read_generation_files(spark, delivered), expected)


def test_reads_headers_without_data_rows(spark):
    content = make_workbook({"data": [["name"], *[["row"]] * (ROWS_PER_BLOCK + 1)]})
    workbooks_df = make_dataframe(spark, "price_workbooks", [(1, "a.xlsx", content)])
    blocks_df = read_sheet_blocks(workbooks_df, ["data"], with_rows=False)
    assert blocks_df.select("header", "rows").collect() == [(["name"], [])]


def test_header_map_includes_valid_and_invalid_headers(spark, delivered):
    headers = {
        row[:2]: row[2:]
        for row in files.generation_header_map(spark, delivered).collect()
    }
    assert {file_id for file_id, _ in headers} == {0, 1, 12, 13}
    assert headers[1, 2] == ("Netgen \nDecember", "netgen_dec")
    assert (1, 14) not in headers
    assert headers[1, 16] == ("Operator State", None)
    assert headers[13, 1][1] == headers[13, 2][1] == "state"


def test_header_normalization_requires_full_match(spark):
    expected = [
        ("netgen_May", "netgen_may"),
        ("NETGEN   SEPTEMBER", "netgen_sep"),
        *[
            (text, None)
            for text in ("netgen sept", "netgenjan", "netgen_ jan", "netgen__jan")
        ],
        *[
            (text, None)
            for text in (" state", "state\n", "plant  state", "netgen\tjan")
        ],
    ]
    df = spark.createDataFrame([(text,) for text, _ in expected], ["header"])
    normalized_df = df.withColumn(
        "name", generation_files.standard_column_name(df.header)
    )
    assert_same_rows(normalized_df, expected)


@pytest.mark.parametrize("count", [0, ROWS_PER_BLOCK, 2 * ROWS_PER_BLOCK + 1])
def test_reads_all_rows_regardless_of_file_length(spark, count):
    content = make_yearly_file("2015.xlsx", [LINES[0]] * count)
    file_df = make_dataframe(
        spark, "generation_files", [(1, "2015.xlsx", utc(2016, 1, 1), content)]
    )
    decoded_df = generation_files.decode_files(file_df)
    assert generation_files.audit_files(decoded_df).first().line_count == count
    assert (
        generation_files.file_lines(decoded_df).select("row_no").distinct().count()
        == count
    )
    assert generation_files.build_header_map(file_df).count() == 16


def test_job_quarantines_invalid_files_and_lines(spark, delivered, store):
    data = EnergyData.at(spark, delivered)
    for _ in range(2):
        clean_generation_files(
            data.input("generation_files"), data.input("fuel_types"), store
        )
    expected_reasons = [(n, d[4]) for n, d in enumerate(DELIVERIES) if d[4] != "ok"]
    assert_same_rows(
        store.read("quarantine/files").select("file_id", "reason"), expected_reasons
    )
    invalid_lines_df = store.read("quarantine/lines").select(
        "file_id", "row_no", "reason"
    )
    assert_same_rows(
        invalid_lines_df, [(0, 12, "unknown_fuel"), (1, 10, "unknown_fuel")]
    )
    shares_df = store.read("state_fuel_share").select(
        "state", "year", "total_mwh", "fossil"
    )
    assert_same_rows(shares_df, [(" CA", 2010, 107.5, 1.0), (" CA", 2011, 107.5, 1.0)])


def test_file_and_table_inputs_produce_same_aggregates(spark, dirty_dir, tmp_path):
    by_path = {}
    for n, row in enumerate(
        pq.read_table(dirty_dir / "generation_raw.parquet").to_pylist()
    ):
        path = f"office{n % 3}/{row['year']}.{'csv' if n % 2 else 'xlsx'}"
        by_path.setdefault(path, []).append(row)
    rows = [
        (n, p, utc(2024, 1, 1), make_yearly_file(p, by_path[p]))
        for n, p in enumerate(by_path)
    ]
    input_dir = write_inputs(tmp_path, generation_files=rows, fuel_types=FUEL_TYPES)
    assert_same_rows(
        jobs.generation_files_job(spark, input_dir),
        run_sql(SQL["state_monthly"], dirty_dir),
    )
    streamed_df = updates.stream_generation_files(spark, input_dir).drop("file_count")
    assert_same_rows(streamed_df, run_sql(SQL["fuel_monthly"], dirty_dir))


def parse_cells_with_regex(content: bytes) -> list[tuple]:
    """Parse cells with regexes as a cross-check. Relies on the sample workbooks' uniform XML."""
    if not content or not zipfile.is_zipfile(io.BytesIO(content)):
        return []
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheet_match = re.search(
        f'"{generation_files.GENERATION_SHEET}" sheetId="(.)"', parts["xl/workbook.xml"]
    )
    shared_strings = re.findall(
        "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    xml = parts[f"xl/worksheets/sheet{sheet_match[1]}.xml"] if sheet_match else ""
    cells = []
    for letter, row, attrs, body in re.findall(
        r'<c r="(\D)(\d+)"(.*?)>(.*?)</c>', xml, re.DOTALL
    ):
        body = shared_strings[int(body[3:-4])] if attrs == ' t="s"' else body
        cells.append(
            (
                int(row),
                ord(letter) - 64,
                html.unescape(re.sub("<.*?>", "", body)),
                not attrs,
            )
        )
    return [cell for cell in cells if cell[2]]


def test_sample_workbook_cells_match_regex_parser(spark, sample_tables):
    input_dir = sample_tables / "sf0.1"
    expected = [
        (row["file_id"], *cell)
        for row in pq.read_table(input_dir / "generation_files.parquet").to_pylist()
        if row["file_path"].endswith(".xlsx")
        for cell in parse_cells_with_regex(row["content"])
    ]
    assert_same_rows(files.workbook_sheet_cells(spark, input_dir), expected)


def test_sample_file_aggregates_match_reference_sql(spark, sample_tables, tmp_path):
    input_dir = sample_tables / "sf0.1"
    lines_df = files.read_generation_files(spark, input_dir).withColumnRenamed(
        "file_id", "line_id"
    )
    pq.write_table(lines_df.toArrow(), tmp_path / "generation_raw.parquet")
    pq.write_table(
        pq.read_table(input_dir / "fuel_types.parquet"), tmp_path / "fuel_types.parquet"
    )
    assert_same_rows(
        jobs.generation_files_job(spark, input_dir),
        run_sql(SQL["state_monthly"], tmp_path),
    )
    fuel_sql = f"""
        SELECT fuel_category, date, sum(coalesce(mwh, 0)) AS mwh,
            count(DISTINCT line_id) AS file_count
        FROM ({SQL["generation_long"]}) GROUP BY ALL"""
    assert_same_rows(
        updates.stream_generation_files(spark, input_dir), run_sql(fuel_sql, tmp_path)
    )
