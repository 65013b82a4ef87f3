"""Retail price queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.functions.numbers import finite_or_null
from wattledger.operators import prices
from wattledger.plans.dataset import EnergyData
from wattledger.queries.support import create_scratch_store

CUSTOMER_SECTORS = ("commercial", "residential", "industrial", "transportation")


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retail prices by state code and date, excluding regional totals."""
    return EnergyData.at(spark, data_dir).prices


def price_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct area names in the price data, with state codes where available."""
    data = EnergyData.at(spark, data_dir)
    return prices.price_areas(data.input("prices_raw"), data.input("state_codes"))


def unmatched_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List area names with no matching state code, such as regions and misspelled states."""
    data = EnergyData.at(spark, data_dir)
    return prices.unmatched_regions(data.input("prices_raw"), data.input("state_codes"))


def price_series(
    spark: SparkSession,
    data_dir: str,
    state: str = "Velaria",
    sectors: Sequence[str] = CUSTOMER_SECTORS,
) -> DataFrame:
    """Return the nominal price history for a state, given its full name or code."""
    data = EnergyData.at(spark, data_dir)
    return prices.price_series(
        data.input("prices_raw"), data.input("state_codes"), state, sectors
    )


def years_without_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List years with no valid inflation factor and the number of price rows dropped for each."""
    data = EnergyData.at(spark, data_dir)
    return prices.years_without_inflation(data.prices, data.input("inflation"))


def real_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid prices in base-year cents and write a report of years without inflation data."""
    data = EnergyData.at(spark, data_dir)
    inflation = data.input("inflation")
    excluded_years = prices.years_without_inflation(data.prices, inflation)
    create_scratch_store(spark, "real-prices").write(
        "years_without_inflation", excluded_years
    )
    return prices.real_prices(data.prices, inflation)


def sector_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four real sector prices per state-month and quarantine conflicting prices."""
    data = EnergyData.at(spark, data_dir)
    conflicts = prices.conflicting_prices(data.prices, data.input("inflation"))
    create_scratch_store(spark, "sector-prices").write(
        "quarantine/conflicting_prices", conflicts
    )
    return data.sector_prices


def price_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid state price rows with all columns, and list each row's rejection reason."""
    data = EnergyData.at(spark, data_dir)
    rejected_df = prices.rejected_prices(
        data.input("prices_raw"), data.input("state_codes"), data.input("inflation")
    )
    quarantined_df = create_scratch_store(spark, "rejects").write(
        "quarantine/prices", rejected_df
    )
    sector = col("sector_name").alias("sector")
    price = finite_or_null("price").alias("price")
    return quarantined_df.select("state", "year", "month", sector, price, "reason")
