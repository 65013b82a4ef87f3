"""Clean raw plant lines: one row per plant, fuel code and year with twelve string month columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from wattledger.functions.numbers import DECIMAL_CHARACTERS, finite_or_null
from wattledger.functions.reshape import pushdown_barrier
from wattledger.operators.skew import join_lookup
from wattledger.schemas import (
    FUELS,
    GENERATION_YEARS,
    MONTH_COLUMNS,
    PUMPED_STORAGE,
    YearRange,
)


def _parse_cell_sql(column: str) -> str:
    """Build SQL to parse a month cell: 0 for '.' (no reading), null if blank, NaN if malformed."""
    return (
        f"CASE WHEN trim({column}) = '.' THEN 0d "
        f"WHEN trim({column}) != '' THEN coalesce(try_cast({column} AS double), double('nan')) END"
    )


def _generating_fuels(fuel_types: DataFrame) -> DataFrame:
    is_generating_fuel = f"fuel_category IN {FUELS} AND fuel_code != '{PUMPED_STORAGE}'"
    return fuel_types.filter(is_generating_fuel).select("fuel_code", "fuel_category")


def clean_lines(
    raw: DataFrame, fuel_types: DataFrame, years: YearRange = GENERATION_YEARS
) -> DataFrame:
    """Parse raw lines and add `fuel_category`, dropping exactly the rows in `rejected_lines`.

    Casts month columns to double and sets empty states and non-finite annual totals to null.
    Other columns pass through and duplicates are retained. Supports streaming DataFrames.
    """
    # One regex match on the concatenated cells is much cheaper than twelve separate matches.
    concatenated_cells = f"concat_ws('', {', '.join(MONTH_COLUMNS)})"
    filtered = raw.filter(years.holds("year")).filter(
        f"{concatenated_cells} RLIKE r'{DECIMAL_CHARACTERS}'"
    )
    categorized = join_lookup(filtered, _generating_fuels(fuel_types), "fuel_code")
    parsed = categorized.select(
        *[name for name in categorized.columns if name not in MONTH_COLUMNS],
        pushdown_barrier(
            *[expr(f"{_parse_cell_sql(name)} AS {name}") for name in MONTH_COLUMNS]
        ),
    )
    abs_values = ", ".join(f"abs({name})" for name in MONTH_COLUMNS)
    return parsed.filter(f"greatest(0d, {abs_values}) < double('inf')").withColumns(
        {"state": expr("nullif(state, '')"), "annual_mwh": finite_or_null("annual_mwh")}
    )


def _passes_fast_cell_check() -> Column:
    """Build a fast-path regex check that accepts most valid lines without parsing numbers."""
    cells_sql = ", ".join(f"coalesce({name}, '')" for name in MONTH_COLUMNS)
    cell_pattern = r"(?:-?[0-9]{1,99}+(?:\.[0-9]*+)?+|\.| *+)"
    return expr(f"concat_ws(';', {cells_sql}, '')").rlike(
        rf"\A(?:{cell_pattern};){{12}}\z"
    )


def _first_invalid_cell() -> Column:
    """Return the first invalid month cell as a struct of `name` and `text`."""
    cell_structs = ", ".join(
        f"struct('{name}' AS name, {name} AS text)" for name in MONTH_COLUMNS
    )
    return expr(
        f"get(filter(array({cell_structs}), cell -> NOT cell.text RLIKE r'{DECIMAL_CHARACTERS}' "
        f"OR abs({_parse_cell_sql('cell.text')}) >= double('inf')), 0)"
    )


def rejected_lines(
    raw: DataFrame, fuel_types: DataFrame, years: YearRange = GENERATION_YEARS
) -> DataFrame:
    """Return the full raw lines dropped by cleaning, with `reason`, `bad_column` and `bad_value`.

    Reasons in order of precedence: 'out_of_range', 'excluded_fuel' (pumped storage),
    'unknown_fuel', 'bad_number'. Supports streaming DataFrames.
    """
    is_in_range = coalesce(years.holds("year"), lit(False))
    is_known_fuel = col("fuel_category").isNotNull()
    reason = (
        when(~is_in_range, "out_of_range")
        .when(col("fuel_code") == PUMPED_STORAGE, "excluded_fuel")
        .when(~is_known_fuel, "unknown_fuel")
        .otherwise("bad_number")
    )
    invalid_field = (
        when(~is_in_range, expr("struct('year' AS name, string(year) AS text)"))
        .when(~is_known_fuel, expr("struct('fuel_code' AS name, fuel_code AS text)"))
        .otherwise(_first_invalid_cell())
    )
    return (
        join_lookup(raw, _generating_fuels(fuel_types), "fuel_code", "left")
        .filter(~(is_in_range & is_known_fuel & _passes_fast_cell_check()))
        .select(
            *raw.columns,
            pushdown_barrier(reason.alias("reason"), invalid_field.alias("culprit")),
        )
        .filter(isnotnull("culprit"))
        .selectExpr(
            *raw.columns,
            "reason",
            "culprit.name AS bad_column",
            "culprit.text AS bad_value",
        )
    )


def invalid_lines(
    raw: DataFrame, fuel_types: DataFrame, years: YearRange = GENERATION_YEARS
) -> DataFrame:
    """Return the `rejected_lines` that need review: unknown fuel codes and invalid month cells."""
    in_scope = years.holds("year") & ~col("fuel_code").eqNullSafe(PUMPED_STORAGE)
    return rejected_lines(raw.filter(in_scope), fuel_types, years)
