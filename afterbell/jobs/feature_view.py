"""Look up the current feature values of individual tickers."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from afterbell.operators import calendar, features
from afterbell.sources import lists

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureView:
    """Feature names and values, plus the requested tickers omitted because they did not trade."""

    values: DataFrame
    not_traded: list[str]


def build_feature_view(
    prices: DataFrame,
    flows: DataFrame,
    tickers: Sequence[str] = (),
    on: date | None = None,
) -> FeatureView:
    """Return features for ``tickers`` (default: all) on the last trading day up to ``on``."""
    requested_df = (
        lists.create_tickers_df(prices.sparkSession, tickers) if tickers else None
    )
    as_of = calendar.last_trading_day(prices, on)
    values = features.unpivot_features(
        features.build_feature_snapshot(prices, flows, as_of, tickers=requested_df)
    )
    if requested_df is None:
        return FeatureView(values, [])
    not_traded_df = requested_df.join(
        features.filter_traded_on(prices, as_of), "ticker", "left_anti"
    )
    not_traded = sorted(row.ticker for row in not_traded_df.collect())
    if not_traded:
        log.warning("no trade on %s in %s", as_of, ", ".join(not_traded))
    return FeatureView(values, not_traded)
