"""Build synthetic yearly generation files from plant rows."""

from tests.builders import make_csv, make_workbook
from wattledger.schemas import MONTH_COLUMNS, MONTH_NAMES
from wattledger.sources.generation_files import GENERATION_SHEET

OLD_HEADERS = {
    "plant_id": "Plant Id",
    "state": "State",
    "fuel_code": "AER Fuel Type Code",
    **{column: column.upper() for column in MONTH_COLUMNS},
    "annual_mwh": "NET GENERATION (megawatthours)",
}
NEW_HEADERS = {
    "annual_mwh": "Net Generation\n(Megawatthours)",
    **{
        f"netgen_{month[:3]}": f"Netgen \n{month.title()}"
        for month in reversed(MONTH_NAMES)
    },
    "spacer": None,
    "fuel_code": "AER\nFuel Type Code",
    "plant_name": "Operator State",
    "state": "Plant State",
}


def make_sheet_grid(
    year: int, rows: list[dict], headers: dict | None = None
) -> list[list]:
    headers = headers or (OLD_HEADERS if year <= 2010 else NEW_HEADERS)
    title_rows = [
        ["Plant output"],
        [],
        ["A dot marks\nno reading"],
        [],
        [None, "State"],
    ]
    title_rows += [[], ["By month"]] if year <= 2010 else []
    return [
        *title_rows,
        list(headers.values()),
        *[[row.get(c) for c in headers] for row in rows],
    ]


def make_yearly_file(path: str, rows: list[dict], headers: dict | None = None) -> bytes:
    """Serialize `rows`, using the file name's extension for the format and year for the layout."""
    year, extension = path.rpartition("/")[2].split(".")
    grid = make_sheet_grid(int(year), rows, headers)
    if extension == "csv":
        return make_csv(grid, "\r\n", "utf-8-sig")
    return make_workbook(
        {"Remarks": [["checked"]], GENERATION_SHEET: grid}, inline=int(year) % 2 == 0
    )
