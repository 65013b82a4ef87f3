"""Domain constants and schemas for inputs and exports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wattledger.errors import InputError

FUELS = ("fossil", "geo", "hydro", "nuclear", "secondary", "solar", "wind")
GREEN_FUELS = ("geo", "hydro", "solar", "wind")

# Default reporting codes per fuel category, used when no fuel table is supplied.
FUEL_CODES = {
    "fossil": ("COL", "DFO", "NG", "OOG", "PC", "RFO", "WOC", "WOO"),
    "geo": ("GEO",),
    "hydro": ("HYC",),
    "nuclear": ("NUC",),
    "secondary": ("MLG", "ORW", "OTH", "WWW"),
    "solar": ("SUN",),
    "wind": ("WND",),
}
# Pumped storage releases energy generated elsewhere, so it is excluded from generation.
PUMPED_STORAGE = "HPS"

# Maps each target price column to its sector name in the price sheets.
TARGET_SECTORS = {
    "all_sectors": "all sectors",
    "commercial": "commercial",
    "industrial": "industrial",
    "residential": "residential",
}
TARGETS = tuple(TARGET_SECTORS)
UNMODELLED_SECTORS = ("other", "transportation")

FEATURES = (*FUELS, "population")
MEASURES = (*FEATURES, *TARGETS)
PRICE_MEASURES = ("price", "customers", "revenue", "sales_gwh")
CENSUS_COUNTS = ("pop_2000", "pop_2010", "pop_2020")

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
MONTH_COLUMNS = tuple(f"netgen_{month[:3]}" for month in MONTH_NAMES)

STATE_MONTH = ["state", "date"]
PRICE_KEY = ["state", "date", "sector"]


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of calendar years from `first` to `last`."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if not 1900 <= self.first <= self.last <= 2200:
            raise InputError(
                f"{self.first} to {self.last} is not a range within 1900 to 2200"
            )

    def holds(self, column: str) -> Column:
        """Return a predicate that is true when the year in `column` is within the range."""
        return expr(f"{column} >= {self.first:d} AND {column} <= {self.last:d}")


GENERATION_YEARS = YearRange(2001, 2023)
PRICE_YEARS = YearRange(1900, 2023)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RAW_PRICE_COLUMNS = {
    "year": IntegerType(),
    "month": IntegerType(),
    "state_description": StringType(),
    "sector_name": StringType(),
    **dict.fromkeys(PRICE_MEASURES, DoubleType()),
}

INPUT_SCHEMAS = {
    "generation_raw": _schema(
        line_id=LongType(),
        year=IntegerType(),
        plant_id=LongType(),
        plant_name=StringType(),
        state=StringType(),
        fuel_code=StringType(),
        **dict.fromkeys(MONTH_COLUMNS, StringType()),
        annual_mwh=DoubleType(),
        received_at=TimestampType(),
    ),
    "generation_files": _schema(
        file_id=LongType(),
        file_path=StringType(),
        received_at=TimestampType(),
        content=BinaryType(),
    ),
    "prices_raw": _schema(**_RAW_PRICE_COLUMNS),
    "price_workbooks": _schema(
        workbook_id=LongType(), file_path=StringType(), content=BinaryType()
    ),
    "price_revisions": _schema(
        revision_id=LongType(), issued_at=TimestampType(), **_RAW_PRICE_COLUMNS
    ),
    "scenario_requests": _schema(
        scenario_id=LongType(), requested_at=TimestampType(), query_text=StringType()
    ),
    "state_codes": _schema(state_name=StringType(), shorthand=StringType()),
    "census": _schema(state=StringType(), **dict.fromkeys(CENSUS_COUNTS, LongType())),
    "inflation": _schema(year=IntegerType(), adj=DoubleType()),
    "fuel_types": _schema(fuel_code=StringType(), fuel_category=StringType()),
}

_PANEL_COLUMNS = {
    "state": StringType(),
    "date": DateType(),
    **dict.fromkeys(FUELS, DoubleType()),
    "population": LongType(),
}
PANEL_SCHEMA = _schema(**_PANEL_COLUMNS)
FACTS_SCHEMA = _schema(**_PANEL_COLUMNS, **dict.fromkeys(TARGETS, DoubleType()))
