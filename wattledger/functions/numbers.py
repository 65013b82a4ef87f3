"""Numeric expressions for strict parsing, null handling, row totals and rounding."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr, rint, when

# Spark's cast to double also accepts 'NaN', '12f', '0x1p3' and tab padding. A string containing
# only these characters casts successfully if and only if it is a plain decimal.
DECIMAL_CHARACTERS = r"\A[0-9. eE+-]*+\z"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinity with null. Relies on Spark ordering NaN above infinity."""
    return expr(f"if(abs({column}) < double('inf'), {column}, null)")


def parse_decimal(text: Column) -> Column:
    """Parse `text` as a double, or return null if it is not a finite ASCII decimal."""
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL_CHARACTERS) & (F.abs(value) < float("inf")), value)


def parse_decimal_array(texts: Column) -> Column:
    """Parse a string array as doubles. An invalid ASCII decimal yields a null array or element."""
    has_valid_chars = array_join(texts, "").rlike(DECIMAL_CHARACTERS)
    return when(has_valid_chars, texts.try_cast("array<double>"))


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse `text` as an integer, accepting forms like '2005' or '2005.0'; null if invalid."""
    value = parse_decimal(text)
    return when(value == rint(value), value.try_cast(data_type))


def row_total(columns: Iterable[str]) -> Column:
    """Sum `columns` row-wise, treating nulls as 0."""
    return expr(" + ".join(f"coalesce({name}, 0d)" for name in columns))


def row_ratios(columns: Iterable[str], divisor: str) -> list[Column]:
    """Divide each column by `divisor`, preserving its name; null where the divisor is 0."""
    return [expr(f"try_divide({name}, {divisor}) AS {name}") for name in columns]


def divide_if_positive(value: Column, divisor: Column) -> Column:
    """Return `value / divisor` if the divisor is positive, otherwise null."""
    return value / when(divisor > 0, divisor)


def round_cents(price_col: str) -> Column:
    """Round a price half-even to two decimals. Magnitudes of 1e15 or more need no rounding."""
    return expr(
        f"if(abs({price_col}) < 1e15, rint({price_col} * 100) / 100, {price_col})"
    )


def round_thousands(column: str) -> Column:
    """Truncate toward zero, then round half-even to a multiple of 1000."""
    return expr(f"bround(try_cast({column} AS bigint), -3)")


def aggregate_columns(
    agg_func: str, columns: Iterable[str], prefix: str = ""
) -> list[Column]:
    """Apply the SQL aggregate `agg_func` to each column, aliased as `prefix` + column name."""
    return [expr(f"{agg_func}({name}) AS {prefix}{name}") for name in columns]
