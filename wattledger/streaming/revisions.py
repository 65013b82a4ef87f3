"""Track the latest revised price per key, handling duplicate and out-of-order revisions."""

from pyspark.sql.streaming import StreamingQuery

from wattledger.operators.revisions import (
    clean_revisions,
    latest_revisions,
    with_real_price,
)
from wattledger.operators.skew import deduplicate
from wattledger.plans.dataset import EnergyData
from wattledger.schemas import PRICE_KEY
from wattledger.sources.store import Store, StoredTable
from wattledger.streaming.runner import StreamRunner

_REVISED_PRICE_COLUMNS = (
    *PRICE_KEY,
    "revision_id",
    "issued_at",
    "price",
    "real_price",
    "revision_count",
)


def get_revised_prices_table(store: Store) -> StoredTable:
    """Return the table of the latest revision and revision count per state, month and sector."""
    return store.table("revised_prices", PRICE_KEY)


def stream_price_revisions(
    data: EnergyData, runner: StreamRunner
) -> list[StreamingQuery]:
    """Upsert the latest revision for each key into `revised_prices`.

    The streaming state holds the latest revision and count per key, plus all revision IDs seen so
    far. Duplicates can arrive arbitrarily late, so IDs are never evicted.
    """
    raw_df = runner.read(data.folder, "price_revisions")
    revisions_df = clean_revisions(raw_df, data.input("state_codes"), data.price_years)
    latest_df = latest_revisions(deduplicate(revisions_df, "revision_id"))
    prices_df = with_real_price(latest_df, data.input("inflation")).select(
        *_REVISED_PRICE_COLUMNS
    )
    return [runner.keep_current(prices_df, get_revised_prices_table(runner.store))]
