"""Pivot, unpivot and projection expressions that add no extra shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline, struct

from wattledger.schemas import FUELS


def unpivot_column_groups(label: str, names: Iterable[str], **templates: str) -> Column:
    """Unpivot several column groups at once, generating one row per name.

    Unlike `unpivot`, this preserves partitioning. Each template is SQL with `{}` as the name
    placeholder: `unpivot_column_groups("target", TARGETS, actual="{}", predicted="predicted_{}")`.
    """
    structs = []
    for name in names:
        fields = [
            f"{sql.replace('{}', name)} AS {field}" for field, sql in templates.items()
        ]
        structs.append(f"struct('{name}' AS {label}, {', '.join(fields)})")
    return inline(expr(f"array({', '.join(structs)})"))


def pivot_sum_by_fuel(value_expr: str, suffix: str = "") -> list[Column]:
    """Pivot `value_expr` by `fuel_category` using conditional sums; a fuel with no rows is null.

    This takes one aggregation where `pivot` takes two, and also works on streaming DataFrames.
    """
    return [
        expr(f"sum(if(fuel_category = '{f}', {value_expr}, null)) AS {f}{suffix}")
        for f in FUELS
    ]


def pushdown_barrier(*aliased_cols: Column) -> Column:
    """Project expensive expressions, blocking predicate pushdown so filters don't recompute them.

    Catalyst pushes a filter through a plain projection by inlining the projected expressions into
    it. For a dozen parsed cells that doubles the work and makes the generated method too large for
    the JIT compiler. A single-row generator acts as a projection that blocks this pushdown.
    """
    return inline(array(struct(*aliased_cols)))
