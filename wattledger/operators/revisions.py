"""Late-arriving price corrections and additions. The latest revision per key takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    struct,
    when,
)

from wattledger.functions.dates import is_valid_month
from wattledger.operators.prices import (
    clean_prices,
    is_modelled,
    with_price_level,
    with_state_code,
)
from wattledger.schemas import (
    PRICE_KEY,
    PRICE_MEASURES,
    PRICE_YEARS,
    STATE_MONTH,
    TARGET_SECTORS,
    TARGETS,
    YearRange,
)

# Real prices within this tolerance are treated as equal.
_PRICE_TOLERANCE = 1e-9


def clean_revisions(
    raw_df: DataFrame, state_codes: DataFrame, years: YearRange = PRICE_YEARS
) -> DataFrame:
    """Apply the price cleaning rules to revisions, dropping exactly the `rejected_revisions`."""
    with_sector_df = raw_df.filter(col("sector_name").isNotNull())
    return clean_prices(
        with_sector_df, state_codes, years, keep=["revision_id", "issued_at"]
    )


def rejected_revisions(
    raw_df: DataFrame, state_codes: DataFrame, years: YearRange = PRICE_YEARS
) -> DataFrame:
    """Return revisions without a valid price key, with all raw columns and a `reason`."""
    reason = (
        when(col("state").isNull(), "unknown_area")
        .when(~coalesce(is_valid_month(years), lit(False)), "bad_date")
        .when(col("sector_name").isNull(), "no_sector")
    )
    flagged_df = with_state_code(raw_df, state_codes, "left").select(
        *raw_df.columns, reason.alias("reason")
    )
    return flagged_df.filter(col("reason").isNotNull())


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision per key by `issued_at`, breaking ties by highest `revision_id`.

    `revision_count` includes duplicate rows, so deduplicate first if you need a distinct count.
    """
    latest = F.max(struct("issued_at", "revision_id", *PRICE_MEASURES))
    return (
        revisions.groupBy(*PRICE_KEY)
        .agg(latest.alias("winner"), count("*").alias("revision_count"))
        .select(*PRICE_KEY, "winner.*", "revision_count")
    )


def with_real_price(revisions: DataFrame, inflation: DataFrame) -> DataFrame:
    """Add `real_price`, which is null unless the price is positive and its year has a price level."""
    joined_df = with_price_level(revisions, inflation, "left")
    return joined_df.withColumn(
        "real_price", expr("if(price > 0, price / adj, null)")
    ).drop("adj")


def build_base_prices(prices: DataFrame) -> DataFrame:
    """Build the unrevised price table: one row per key, with conflicting measures set to null."""
    measure_exprs = [
        f"if(min({m}) = max({m}), min({m}), null) AS {m}" for m in PRICE_MEASURES
    ]
    return (
        prices.filter(col("sector").isNotNull())
        .groupBy(*PRICE_KEY)
        .agg(*map(expr, measure_exprs))
        .selectExpr(
            "*",
            "timestamp(null) AS issued_at",
            "bigint(null) AS revision_id",
            "'kept' AS action",
        )
    )


def get_rows_to_upsert(existing_df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each key that is missing or outdated in the price table.

    `action` is 'inserted' for a key that was introduced by a revision, otherwise 'updated'.
    """
    current_versions_df = existing_df.select(
        *PRICE_KEY,
        struct("issued_at", "revision_id").alias("held"),
        col("action").alias("held_action"),
    )
    is_newer = isnull("held.revision_id") | (
        struct("issued_at", "revision_id") > col("held")
    )
    action = when(col("held_action") != "inserted", "updated").otherwise("inserted")
    return (
        latest_revisions(revisions)
        .join(current_versions_df, PRICE_KEY, "left")
        .filter(is_newer)
        .withColumn("action", action)
        .select(*existing_df.columns)
    )


def revised_fact_prices(
    revisions: DataFrame,
    inflation: DataFrame,
    panel: DataFrame,
    sector_prices: DataFrame,
) -> DataFrame:
    """Return the training labels that the revisions would add, remove or correct."""
    latest_df = latest_revisions(revisions.filter(is_modelled("sector")))
    label_cases = " ".join(
        f"WHEN '{sector}' THEN struct('{target}' AS target, {target} AS price)"
        for target, sector in TARGET_SECTORS.items()
    )
    change_kind = "if(old_price = 0, 'filled', if(new_price = 0, 'lost', 'corrected'))"
    return (
        with_real_price(latest_df, inflation)
        .join(panel, STATE_MONTH, "left_semi")
        .join(sector_prices, STATE_MONTH, "left")
        .withColumn("label", expr(f"CASE sector {label_cases} END"))
        .selectExpr(
            *STATE_MONTH,
            "label.target AS target",
            "coalesce(label.price, 0d) AS old_price",
            "coalesce(real_price, 0d) AS new_price",
            f"{change_kind} AS change_kind",
            "revision_id",
        )
        .filter(F.abs(col("old_price") - col("new_price")) > _PRICE_TOLERANCE)
    )


def apply_revisions_to_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the changes from `revised_fact_prices` to the output of `build_priced_history`.

    A month that gains its first price becomes a fact row, with its other prices set to 0. A revised
    month with no positive price left has all prices set to null and is no longer a fact row.
    """
    new_prices_df = changes.groupBy(*STATE_MONTH).agg(
        *[
            expr(f"max(if(target = '{t}', new_price, null)) AS new_{t}")
            for t in TARGETS
        ],
        lit(True).alias("is_revised"),
    )
    merged = {t: coalesce(f"new_{t}", t, lit(0.0)) for t in TARGETS}
    is_unchanged = isnull("is_revised")
    has_price = greatest(*merged.values()) > 0
    prices = {t: when(is_unchanged, col(t)).when(has_price, merged[t]) for t in TARGETS}
    return (
        history.join(new_prices_df, STATE_MONTH, "left")
        .withColumns(prices)
        .select(history.columns)
    )
