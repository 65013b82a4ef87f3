"""Helpers for writing the SQL statements beside the queries."""

from collections.abc import Iterable

from wattledger.schemas import FUELS, GREEN_FUELS

ALL_FUELS_SUM = f"({' + '.join(FUELS)})"
GREEN_FUELS_SUM = f"({' + '.join(GREEN_FUELS)})"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """`template` once per name, with `@` standing for the name."""
    return separator.join(template.replace("@", name) for name in names)


def union_all_sql(template: str, names: Iterable[str]) -> str:
    """The union of one `SELECT` per name."""
    return expand_template(template, names, " UNION ALL ")


def is_decimal(text: str) -> str:
    """Whether `text` is a finite ASCII decimal with optional sign, fraction and exponent."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    finite = f"coalesce(isfinite(try_cast({text} AS DOUBLE)), false)"
    return f"(regexp_full_match({text}, '{pattern}') AND {finite})"
