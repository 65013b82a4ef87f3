"""The input tables in a folder and the DataFrames lazily derived from them.

generation_raw -> lines -> state_monthly -> panel ----+
                                                      +-> joined, facts, history
prices_raw -> prices -> sector_prices ----------------+
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.operators.generation import state_monthly
from wattledger.operators.panel import (
    join_prices,
    population_panel,
    build_priced_history,
    fill_missing_with_zero,
)
from wattledger.operators.plant_lines import clean_lines
from wattledger.operators.prices import clean_prices, sector_prices
from wattledger.schemas import GENERATION_YEARS, PRICE_YEARS, YearRange
from wattledger.sources.folders import Folder
from wattledger.sources.inputs import check_inputs, read_input
from wattledger.sources.store import Store


@dataclass(frozen=True)
class EnergyData:
    """A folder of `<name>.parquet` input tables and the year range to process.

    If `cleaned` is set to the store of an earlier cleaning run, monthly generation and prices are
    read from it instead of the raw tables.
    """

    folder: Folder
    years: YearRange = GENERATION_YEARS
    cleaned: Store | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "EnergyData":
        """Create a dataset from the input tables under `path`, using the default year range."""
        return cls(Folder(spark, str(path)))

    @property
    def price_years(self) -> YearRange:
        """The range from the first price year through the last generation year."""
        return YearRange(PRICE_YEARS.first, self.years.last)

    def input(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_input(self.folder, name)

    def check(self, *names: str) -> None:
        """Raise unless the named input tables exist and have their declared columns."""
        check_inputs(self.folder, names)

    @cached_property
    def lines(self) -> DataFrame:
        """The cleaned plant lines."""
        return clean_lines(
            self.input("generation_raw"), self.input("fuel_types"), self.years
        )

    @cached_property
    def state_monthly(self) -> DataFrame:
        """MWh by state and month, one column per fuel."""
        return (
            self.cleaned.read("state_monthly")
            if self.cleaned
            else state_monthly(self.lines)
        )

    @cached_property
    def panel(self) -> DataFrame:
        """`state_monthly` with each month's population."""
        return population_panel(self.state_monthly, self.input("census"))

    def panel_of(self, years: Iterable[int]) -> DataFrame:
        """Build the panel for `years` only, filtering early for predicate pushdown on raw lines."""
        lines = self.lines.filter(col("year").isin(*years))
        return population_panel(state_monthly(lines), self.input("census"))

    @cached_property
    def prices(self) -> DataFrame:
        """The cleaned nominal prices."""
        if self.cleaned:
            return self.cleaned.read("clean_prices")
        return clean_prices(
            self.input("prices_raw"), self.input("state_codes"), self.price_years
        )

    @cached_property
    def sector_prices(self) -> DataFrame:
        """Real prices by state and month, one column per target."""
        return sector_prices(self.prices, self.input("inflation"))

    @cached_property
    def joined(self) -> DataFrame:
        """The state-months with both generation and prices, with missing values left as null."""
        return join_prices(self.panel, self.sector_prices)

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table: `joined` with missing values filled with 0."""
        return fill_missing_with_zero(self.joined)

    @cached_property
    def history(self) -> DataFrame:
        """The full panel, with prices for the months that have a fact row."""
        return build_priced_history(self.panel, self.sector_prices)
