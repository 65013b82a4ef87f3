"""Small synthetic input tables with far more data quality issues than real data."""

import itertools
import random
from datetime import timedelta
from pathlib import Path

from tests.builders import line, price, utc, write_inputs
from wattledger.schemas import FUEL_CODES, TARGET_SECTORS

NAN, INF = float("nan"), float("inf")
YEARS = (
    2000,
    2001,
    2002,
    2004,
    2009,
    2010,
    2011,
    2012,
    2015,
    2019,
    2020,
    2022,
    2023,
    2024,
)
SPECIAL_CHARS_TEXT = ' q"É,\n𝔷 '

CENSUS = [
    ("VL", 9_000_000, 9_900_000, 9_400_000),
    ("AB", 1000, 2200, 2800),
    ("LVL", 500_000, 500_000, 500_000),
    ("GONE", 9000, 3000, 0),
    ("TWIN", 70_000, 80_000, 95_000),
    ("LATE", 40_000, 41_000, 47_000),
    ("FLAT", 1200, 1200, 1200),
    ("ÉÜ", 300_000, 310_000, 350_000),
    (SPECIAL_CHARS_TEXT, 5000, 6000, 8000),
    ("HOLE", 100, None, 300),
    ("IDLE", 1, 2, 3),
]
STATE_CODES = [
    ("Velaria", "VL"),
    ("Old Velaria", "VL"),
    ("Côte d'Ab", "AB"),
    *[(f"{state.title()} Land", state) for state, *_ in CENSUS[2:]],
]
FUEL_TYPES = [
    *[(code, fuel) for fuel, codes in FUEL_CODES.items() for code in codes],
    ("HPS", "hydro"),
    ("BAT", "storage"),
]
EDGE_CASE_LEVELS = {2002: 0.0, 2009: NAN, 2019: INF, 2022: -1.0}
EDGE_CASE_CELLS = [
    ".",
    " . ",
    "",
    "  ",
    None,
    " 12 ",
    "+3",
    "-4.5",
    "1e2",
    "2.5E-1",
    "7.",
    ".5",
    "-0",
]
INVALID_CELLS = [
    "W",
    "1,204",
    "NaN",
    "12f",
    "5d",
    "Infinity",
    "1e999",
    "0x1p3",
    "1 2",
    "\t5",
    "5\n",
]
INVALID_CELLS += [
    "..",
    "-",
    "e",
    "1e",
    "-.",
    "１２",
    "\u00a05",
    "1_000",
    "--1",
    "1.2.3",
]
SEPARATORS = [",", ", ", " ", "\t", "\u00a0", " \n", "\u2003", "\u3000,", "\x1f"]


def _random_generation_rows(rng: random.Random) -> list[dict]:
    states = [state for state, *_ in CENSUS[:-1]] + [
        "VL",
        "VL",
        "VL ",
        "vl",
        "",
        None,
        "ZZ",
    ]
    codes = [
        "NG",
        "COL",
        "GEO",
        "HYC",
        "NUC",
        "WWW",
        "SUN",
        "WND",
        "HPS",
        "BAT",
        "ng",
        "",
        None,
    ]
    rows = []
    for state, year, code in itertools.product(states, YEARS, codes):
        is_before_start_year = year < 2012 and (state == "LATE" or code == "SUN")
        if state == "FLAT":
            if code in ("NG", "HYC"):
                rows.append(line(year, state, code, ["10.1"] * 12, annual_mwh=121.2))
            continue
        if is_before_start_year or rng.random() < 0.3:
            continue
        values = [
            round(rng.uniform(-2000, 30_000), rng.choice([0, 2])) for _ in range(12)
        ]
        cells = [
            rng.choice(EDGE_CASE_CELLS) if rng.random() < 0.05 else str(value)
            for value in values
        ]
        while rng.random() < 0.12:
            cells[rng.randrange(12)] = rng.choice(INVALID_CELLS)
        overrides = {
            "annual_mwh": rng.choice(
                [round(sum(values), 2)] * 6 + [None, NAN, -INF, 0.0, -5.0]
            ),
            "plant_id": rng.choice([None, rng.randrange(40)]),
            "received_at": utc(year + rng.choice([1, 1, 3]), 1, 1)
            + timedelta(minutes=rng.choice([-30, 30, 90_000])),
        }
        rows += [
            line(year, state, code, cells, **overrides)
            for _ in range(rng.choice([1, 1, 1, 2]))
        ]
    return rows


def _corrupt_price(rng: random.Random, row: dict) -> dict:
    corruptions = [
        *[{"price": value} for value in (None, NAN, INF, 0.0, -2.0, 99.0)],
        *[{"month": value} for value in (None, 0, 13)],
        *[{"year": value} for value in (None, 1899, 1900, -3, 2**31 - 1)],
        *[{"state_description": value} for value in (None, "", "VELARIA", "Velaria ")],
        *[{"sector_name": value} for value in (None, "", "Residential", "all_sectors")],
    ]
    return {**row, **rng.choice(corruptions)}


def _random_prices(rng: random.Random) -> list[dict]:
    sectors = [*TARGET_SECTORS.values(), "other", "transportation"]
    areas = [name for name, _ in STATE_CODES if name != "Twin Land"] + ["Union Total"]
    rows = []
    for area, year, month, sector in itertools.product(
        areas, YEARS, (1, 2, 6, 7, 12), sectors
    ):
        if rng.random() < (0.95 if area == "Old Velaria" else 0.06):
            continue
        cents = round(len(area) * 0.7 + rng.gauss(3, 1.2), 2)
        row = price(
            year, month, area, sector, cents, customers=rng.choice([None, NAN, 10.0])
        )
        row |= {"revenue": rng.choice([1.5, 2.5, -INF]), "sales_gwh": 4.0}
        copies = [row] * rng.choice([1] * 8 + [2, 3])
        rows += [
            _corrupt_price(rng, copy) if rng.random() < 0.08 else copy
            for copy in copies
        ]
    rows_to_copy = [row for row in rows if row["state_description"] == "Lvl Land"]
    return rows + [{**row, "state_description": "Twin Land"} for row in rows_to_copy]


def _random_revisions(rng: random.Random, prices: list[dict]) -> list[dict]:
    rows = []
    for revision_id, original in enumerate(rng.choices(rng.sample(prices, 250), k=600)):
        row = original | {
            "revision_id": revision_id,
            "issued_at": utc(2024, 7, rng.choice([1, 8, 15])),
            "price": rng.choice([original["price"], round(rng.uniform(4, 20), 2)]),
            "month": rng.choice([original["month"]] * 5 + [3]),
        }
        rows += [_corrupt_price(rng, row) if rng.random() < 0.2 else row] * rng.choice(
            [1, 1, 2]
        )
    return rows


def _random_request_text(rng: random.Random) -> str | None:
    tokens = [
        str(round(rng.uniform(-500, 60_000), rng.choice([None, 1]))) for _ in range(7)
    ]
    state, *populations = rng.choice([CENSUS[0]] * 4 + CENSUS)
    tokens += [
        str(populations[0] + rng.randrange(2000)),
        rng.choice([state, state.lower()]),
    ]
    if rng.random() < 0.3:
        tokens[rng.randrange(9)] = rng.choice(
            [*INVALID_CELLS, "", "0", "1E3", "+.5", "3e15", "ZZ"]
        )
    tokens = rng.choice([tokens] * 12 + [tokens[1:], [*tokens, ""], [*tokens, "1"]])
    text = rng.choice(SEPARATORS).join(tokens)
    return rng.choice(
        [text] * 20 + [f" {text}\u0085", None, "", "what would it cost?", text * 200]
    )


def _random_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(400):
        requested_at = utc(2025, 3, 1) + timedelta(minutes=rng.randrange(600))
        rows += [(request_id, requested_at, _random_request_text(rng))] * rng.choice(
            [1, 1, 1, 3]
        )
    return rows


def write_dirty_tables(data_dir: Path, seed: int = 7) -> Path:
    rng = random.Random(seed)
    prices = _random_prices(rng)
    tables_to_shuffle = {
        "generation_raw": _random_generation_rows(rng),
        "prices_raw": prices,
        "price_revisions": _random_revisions(rng, prices),
        "scenario_requests": _random_requests(rng),
    }
    return write_inputs(
        data_dir,
        **{
            name: rng.sample(rows, len(rows))
            for name, rows in tables_to_shuffle.items()
        },
        census=CENSUS,
        state_codes=STATE_CODES,
        fuel_types=FUEL_TYPES,
        inflation=[
            (y, EDGE_CASE_LEVELS.get(y, 1 + (y - 2010) / 50)) for y in range(2001, 2026)
        ],
    )
