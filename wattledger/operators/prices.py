"""Transform raw retail prices by area into inflation-adjusted prices by state, month and sector."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, when, year

from wattledger.functions.dates import is_valid_month, month_start
from wattledger.functions.numbers import finite_or_null
from wattledger.operators.skew import join_lookup
from wattledger.schemas import (
    PRICE_KEY,
    PRICE_MEASURES,
    PRICE_YEARS,
    STATE_MONTH,
    TARGET_SECTORS,
    UNMODELLED_SECTORS,
    YearRange,
)
from wattledger.scratch import materialize


def with_state_code(
    raw: DataFrame,
    state_codes: DataFrame,
    how: str = "inner",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add the `state` code by exact match on `state_description`; an inner join drops regions.

    `scope` lists additional join keys present in both tables, such as a workbook identifier.
    """
    state_lookup = state_codes.selectExpr(
        *scope, "state_name AS state_description", "shorthand AS state"
    )
    return join_lookup(raw, state_lookup, [*scope, "state_description"], how)


def clean_prices(
    raw: DataFrame,
    state_codes: DataFrame,
    years: YearRange = PRICE_YEARS,
    keep: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return prices by state code, date and sector, dropping regions and invalid dates.

    NaN and infinite measures become null. Duplicate rows and the `keep` columns are retained.
    """
    return with_state_code(
        raw.filter(is_valid_month(years)), state_codes, scope=scope
    ).select(
        *keep,
        "state",
        month_start().alias("date"),
        col("sector_name").alias("sector"),
        *[finite_or_null(name).alias(name) for name in PRICE_MEASURES],
    )


def _has_invalid_date() -> Column:
    is_valid = (col("year") >= PRICE_YEARS.first) & col("month").between(1, 12)
    return ~coalesce(is_valid, lit(False))


def prices_with_invalid_date(raw: DataFrame) -> DataFrame:
    """Return the full raw rows whose year or month is null or invalid."""
    return raw.filter(_has_invalid_date()).withColumn("reason", lit("bad_date"))


def price_areas(
    raw: DataFrame, state_codes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each raw area name with its row count, year range and `state` code, if any."""
    areas = (
        raw.filter(col("state_description").isNotNull())
        .groupBy(*scope, "state_description")
        .agg(
            count("*").alias("row_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    areas_with_codes = with_state_code(areas, state_codes, "left", scope)
    return areas_with_codes.withColumnRenamed("state_description", "area_name")


def unmatched_regions(
    raw: DataFrame, state_codes: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return area names with no matching state code: regions, totals and misspelt states."""
    return (
        price_areas(raw, state_codes, scope).filter(col("state").isNull()).drop("state")
    )


def price_series(
    raw: DataFrame,
    state_codes: DataFrame,
    state: str,
    sectors: Sequence[str],
    years: YearRange = PRICE_YEARS,
) -> DataFrame:
    """Return nominal prices for `state` (full name or code), including rows under its aliases."""
    matched_code = when(col("state_name") == state, col("shorthand"))
    state_code = state_codes.agg(coalesce(F.max(matched_code), lit(state))).scalar()
    aliases = state_codes.filter(col("shorthand") == state_code)
    # A state has one name, or a few if renamed. Collect them as literals for predicate pushdown.
    matches_state = col("state_description").isin(
        [row.state_name for row in aliases.collect()]
    )
    filtered = raw.filter(matches_state & col("sector_name").isin(*sectors))
    return clean_prices(filtered, aliases, years).select(*PRICE_KEY, "price")


def with_price_level(
    prices: DataFrame, inflation: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the price level `adj` on the year of `date`, using only finite, positive levels."""
    price_levels = inflation.filter(finite_or_null("adj") > 0).selectExpr(
        "year AS _year", "adj"
    )
    with_year = prices.withColumn("_year", year("date"))
    return join_lookup(with_year, price_levels, "_year", how).drop("_year")


def _is_retail(sector_col: str) -> Column:
    return expr(f"{sector_col} IS NULL OR {sector_col} NOT IN {UNMODELLED_SECTORS}")


def is_modelled(sector_col: str) -> Column:
    """Check whether `sector_col` exactly matches one of the four modelled sectors."""
    return expr(f"{sector_col} IN {tuple(TARGET_SECTORS.values())}")


def usable_prices(prices: DataFrame) -> DataFrame:
    """Return positive cleaned prices, excluding the 'other' and 'transportation' sectors."""
    return prices.filter((col("price") > 0) & _is_retail("sector")).select(
        *PRICE_KEY, "price"
    )


def real_prices(prices: DataFrame, inflation: DataFrame) -> DataFrame:
    """Return usable prices in nominal and base-year cents, for years with a price level."""
    return with_price_level(usable_prices(prices), inflation).selectExpr(
        *PRICE_KEY, "price AS nominal_price", "price / adj AS real_price"
    )


def prices_without_inflation(prices: DataFrame, inflation: DataFrame) -> DataFrame:
    """Return usable prices that cannot be deflated because their year has no price level."""
    return with_price_level(usable_prices(prices), inflation, "left_anti")


def years_without_inflation(prices: DataFrame, inflation: DataFrame) -> DataFrame:
    """Count the usable prices dropped in each year that has no price level."""
    unmatched = prices_without_inflation(prices, inflation)
    return unmatched.groupBy(year("date").alias("year")).agg(
        count("*").alias("row_count")
    )


def modelled_prices(prices: DataFrame, inflation: DataFrame) -> DataFrame:
    """Return usable nominal prices for the four modelled sectors, with their price level `adj`."""
    return with_price_level(
        usable_prices(prices).filter(is_modelled("sector")), inflation
    )


def _price_bounds(sector: str) -> tuple[str, str]:
    """Build SQL for a sector's min and max price, used to detect conflicts in constant memory."""
    price_sql = f"if(sector = '{sector}', price, null)"
    return f"min({price_sql})", f"max({price_sql})"


def unambiguous_real_price_aggs() -> list[Column]:
    """Build aggregates over `modelled_prices` for each target's real price; null on conflict."""
    bounds = {
        target: _price_bounds(sector) for target, sector in TARGET_SECTORS.items()
    }
    return [
        expr(f"if({min_price} = {max_price}, {min_price} / max(adj), null) AS {target}")
        for target, (min_price, max_price) in bounds.items()
    ]


def sector_prices(prices: DataFrame, inflation: DataFrame) -> DataFrame:
    """Return real prices by state and month, pivoted by target; null if missing or conflicting."""
    return (
        modelled_prices(prices, inflation)
        .groupBy(*STATE_MONTH)
        .agg(*unambiguous_real_price_aggs())
    )


def _conflicting_keys(prices: DataFrame, inflation: DataFrame) -> DataFrame:
    """Return keys with conflicting prices, materialized so their (usually small) size is known."""
    bounds = {sector: _price_bounds(sector) for sector in TARGET_SECTORS.values()}
    conflict_exprs = [
        f"if({min_price} < {max_price}, '{sector}', null)"
        for sector, (min_price, max_price) in bounds.items()
    ]
    conflict_keys = (
        modelled_prices(prices, inflation)
        .groupBy(*STATE_MONTH)
        .agg(expr(f"explode(array({', '.join(conflict_exprs)})) AS sector"))
        .filter(isnotnull("sector"))
    )
    return materialize(conflict_keys, "disputed-prices")


def conflicting_prices(prices: DataFrame, inflation: DataFrame) -> DataFrame:
    """Return modelled prices with conflicting values for the same state, month and sector."""
    conflict_keys = _conflicting_keys(prices, inflation)
    return join_lookup(usable_prices(prices), conflict_keys, PRICE_KEY, "left_semi")


def rejected_prices(
    raw: DataFrame,
    state_codes: DataFrame,
    inflation: DataFrame,
    last_year: int = PRICE_YEARS.last,
) -> DataFrame:
    """Return the full raw state rows that fail model input validation, with `state` and `reason`.

    Reasons in order of precedence: 'bad_date', 'bad_price', 'unknown_sector', 'no_inflation',
    'conflict'. Regions, years after `last_year` and unmodelled sectors are skipped, not rejected.
    """
    in_scope = (col("year").isNull() | (col("year") <= last_year)) & _is_retail(
        "sector_name"
    )
    state_prices = with_state_code(raw.filter(in_scope), state_codes).withColumn(
        "date", month_start()
    )
    row_error = (
        when(_has_invalid_date(), "bad_date")
        .when(~coalesce(finite_or_null("price") > 0, lit(False)), "bad_price")
        .when(~coalesce(is_modelled("sector_name"), lit(False)), "unknown_sector")
        .when(col("adj").isNull(), "no_inflation")
    )
    validated = with_price_level(state_prices, inflation, "left").withColumn(
        "fault", row_error
    )
    cleaned = clean_prices(raw, state_codes, YearRange(PRICE_YEARS.first, last_year))
    conflict_keys = _conflicting_keys(cleaned, inflation).selectExpr(
        *STATE_MONTH, "sector AS sector_name", "'conflict' AS dispute"
    )
    return (
        join_lookup(validated, conflict_keys, [*STATE_MONTH, "sector_name"], "left")
        .select(*raw.columns, "state", coalesce("fault", "dispute").alias("reason"))
        .filter(col("reason").isNotNull())
    )
