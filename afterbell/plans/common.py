"""Default dates and scratch warehouse setup for the built-in queries."""

from datetime import UTC, date, datetime

from afterbell.execution import new_scratch_path
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import Warehouse

REPORT_DATE = date(2026, 6, 14)
INGEST_END = date(2026, 6, 30)
HISTORY_START = date(1970, 1, 1)
BAR_TRAINING_CUTOFF = date(2026, 1, 1)
NEWS_TRAINING_CUTOFF = datetime(2026, 5, 1, tzinfo=UTC)


def create_warehouse(data: MarketData, *, seeded: bool = True) -> Warehouse:
    """Create an isolated warehouse for one query, optionally seeded from the data directory."""
    return Warehouse(
        data.spark, new_scratch_path(data.spark, "warehouse"), data if seeded else None
    )
