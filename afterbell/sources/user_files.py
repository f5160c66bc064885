"""Load a user's universe, watchlist and holdings from config files instead of tables."""

from datetime import date
from functools import cached_property
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from afterbell import schemas
from afterbell.config import SUFFIXES, ConfigError, load_document, require_keys
from afterbell.functions.text import require_ticker
from afterbell.operators import membership
from afterbell.sources import lists
from afterbell.sources.tables import MarketData

USER_PORTFOLIO_ID = 1


def _to_ticker_list(tickers: DataFrame, list_name: str, list_type: str) -> DataFrame:
    entries = tickers.withColumns(
        {"list_name": lit(list_name), "list_type": lit(list_type)}
    )
    return entries.to(schemas.TICKER_LISTS)


def _parse_holding(ticker: Any, position: Any) -> tuple[int, str, int, float]:
    require_keys(position, f"position {ticker}", required=["qty", "avg_cost"])
    return (
        USER_PORTFOLIO_ID,
        require_ticker(str(ticker)),
        int(position["qty"]),
        float(position["avg_cost"]),
    )


class ConfiguredData(MarketData):
    """Market data with ticker lists and holdings loaded from a folder of YAML or JSON files.

    ``universe`` is ``{type: static, tickers: [...]}``, or ``{type: index_constituents, index: x}``
    for the members of an index as of ``day``. ``watchlist`` is ``{tickers: [...]}`` and
    ``holdings`` is ``{positions: {ticker: {qty, avg_cost}}}``; both are optional.
    """

    def __init__(
        self, spark: SparkSession, folder: str, config: str | Path, day: date
    ) -> None:
        super().__init__(spark, folder)
        self._config = Path(config)
        self._day = day

    def _document(self, name: str) -> Any:
        paths = (self._config / f"{name}{suffix}" for suffix in SUFFIXES)
        return next((load_document(path) for path in paths if path.exists()), {})

    def _universe(self) -> DataFrame:
        match self._document("universe"):
            case {"type": lists.STATIC_TYPE, "tickers": [_, *_] as tickers}:
                return lists.create_tickers_df(self.spark, map(str, tickers))
            case {"type": lists.INDEX_TYPE, "index": str(index)}:
                membership_periods = self._stored("ticker_lists", schemas.TICKER_LISTS)
                return membership.get_members_on(membership_periods, index, self._day)
        raise ConfigError(
            f"{self._config}: the universe must list tickers or name an index"
        )

    @cached_property
    def ticker_lists(self) -> DataFrame:
        """Entries of the universe and the watchlist."""
        tickers = self._document("watchlist").get("tickers") or []
        watchlist_df = lists.create_tickers_df(self.spark, map(str, tickers))
        return _to_ticker_list(
            self._universe(), lists.UNIVERSE, lists.STATIC_TYPE
        ).union(_to_ticker_list(watchlist_df, lists.WATCHLIST, lists.WATCHLIST_TYPE))

    @cached_property
    def holdings(self) -> DataFrame:
        """The user's positions as a single portfolio."""
        positions = self._document("holdings").get("positions") or {}
        rows = [
            _parse_holding(ticker, position) for ticker, position in positions.items()
        ]
        return self.spark.createDataFrame(rows, schemas.HOLDINGS)
