"""Queries for the daily report and its individual sections.

Each reports as of the last trading day on or before ``on``, using a 420-day lookback window.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from afterbell.jobs import briefing, daily_close, report
from afterbell.jobs.feature_view import build_feature_view
from afterbell.operators import breadth, calendar, features, portfolio, screens
from afterbell.plans.common import INGEST_END, REPORT_DATE, create_warehouse
from afterbell.sources import lists
from afterbell.sources.tables import MarketData


class _ReportContext:
    """Market data and the as-of trading day for a report query."""

    def __init__(self, spark: SparkSession, data_dir: str, on: date) -> None:
        self.data = MarketData(spark, data_dir)
        self.as_of = calendar.last_trading_day(self.data.prices, on)

    def snapshot(
        self, feature_names: Sequence[str], list_name: str | None = None
    ) -> DataFrame:
        data = self.data
        tickers = (
            lists.get_list_members(data.ticker_lists, list_name) if list_name else None
        )
        return features.build_feature_snapshot(
            data.prices, data.flows, self.as_of, feature_names, tickers
        )

    def screen(self, screen: screens.Screen) -> DataFrame:
        return screen(
            self.snapshot(screens.get_required_features(screen), lists.UNIVERSE)
        ).drop("date")

    def valuation(self, *extra_features: str) -> DataFrame:
        data = self.data
        feature_names = [*portfolio.PRICING_FEATURES, *extra_features]
        latest_features = features.compute_latest_features(
            data.prices, data.flows, self.as_of, feature_names
        )
        return portfolio.valuation(data.holdings, latest_features, self.as_of)


def daily_report(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Write the full report; return an overview with one line per row of each section."""
    data = MarketData(spark, data_dir)
    return report.write_report(data, create_warehouse(data), on).overview()


def daily_briefing_page(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Write the briefing page; return its breadth, trust flow, gap and validation lines."""
    data = MarketData(spark, data_dir)
    return briefing.build_briefing_summary(
        briefing.write_briefing(data, create_warehouse(data), on)
    )


def daily_close_run(
    spark: SparkSession, data_dir: str, on: date = INGEST_END
) -> DataFrame:
    """Run the ingest and the report; return the day's movers, regime, P&L and ingest alerts."""
    data = MarketData(spark, data_dir)
    return daily_close.run_daily_close(data, create_warehouse(data), on).summary


def price_flow_frame(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Return the report's input: recent bars of all tracked tickers, joined with their flows."""
    context = _ReportContext(spark, data_dir, on)
    tracked_tickers = lists.get_tracked_tickers(
        context.data.ticker_lists, context.data.holdings
    )
    return features.with_flows(
        features.filter_to_lookback(
            context.data.prices, context.as_of, tracked_tickers
        ),
        features.filter_to_lookback(context.data.flows, context.as_of, tracked_tickers),
    )


def feature_snapshot(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Return all features for every ticker that traded on the as-of date."""
    return _ReportContext(spark, data_dir, on).snapshot(features.FEATURES)


def ticker_feature_view(
    spark: SparkSession,
    data_dir: str,
    on: date = REPORT_DATE,
    tickers: Sequence[str] = (),
) -> DataFrame:
    """Return features as name-value pairs for the given tickers, or for all tickers by default."""
    data = MarketData(spark, data_dir)
    return build_feature_view(data.prices, data.flows, tickers, on).values


def market_regime(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Classify the universe's regime as Bull, Neutral or Bear, with the underlying signals."""
    context = _ReportContext(spark, data_dir, on)
    return breadth.classify_snapshot_regime(
        context.snapshot(breadth.REGIME_FEATURES, lists.UNIVERSE), context.as_of
    )


def universe_breadth(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Count the universe's advancers and decliners on the as-of date."""
    context = _ReportContext(spark, data_dir, on)
    universe = lists.get_list_members(context.data.ticker_lists, lists.UNIVERSE)
    return breadth.compute_daily_breadth(
        context.data.prices.join(universe, "ticker", "left_semi"), context.as_of
    )


def top_movers(spark: SparkSession, data_dir: str, on: date = REPORT_DATE) -> DataFrame:
    """Return the universe's top five gainers and losers."""
    return _ReportContext(spark, data_dir, on).screen(screens.top_movers)


def volume_anomalies(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Return universe tickers with volume more than two standard deviations above the mean."""
    return _ReportContext(spark, data_dir, on).screen(screens.volume_anomalies)


def near_52_week_extremes(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Return universe tickers in the top or bottom 2% of their 52-week range."""
    return _ReportContext(spark, data_dir, on).screen(screens.near_52_week_extremes)


def top_institutional_flows(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Return the five largest net buys and net sells by foreign investors and by trusts."""
    return _ReportContext(spark, data_dir, on).screen(screens.top_institutional_flows)


def joint_buying(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Return the eight largest foreign buys among universe tickers that trusts are also buying."""
    return _ReportContext(spark, data_dir, on).screen(screens.joint_buying)


def active_flow_streaks(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Return universe tickers with a foreign or trust flow streak of at least three days."""
    return _ReportContext(spark, data_dir, on).screen(screens.active_flow_streaks)


def momentum_ranking(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Return the universe's top ten tickers by blended 20, 60 and 120-bar return."""
    return _ReportContext(spark, data_dir, on).screen(screens.momentum_ranking)


def mean_reversion_candidates(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Return the universe's ten most oversold tickers."""
    return _ReportContext(spark, data_dir, on).screen(screens.mean_reversion_candidates)


def watchlist_features(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Return key features of watchlist tickers that traded, including any outside the universe."""
    context = _ReportContext(spark, data_dir, on)
    return context.snapshot(screens.WATCHLIST_FEATURES, lists.WATCHLIST).drop("date")


def holdings_valuation(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Value each holding at the raw close, with price change, unrealized P&L and indicators."""
    return _ReportContext(spark, data_dir, on).valuation(*portfolio.TECHNICAL_FEATURES)


def portfolio_totals(
    spark: SparkSession, data_dir: str, on: date = REPORT_DATE
) -> DataFrame:
    """Aggregate market value and unrealized P&L by portfolio."""
    return portfolio.aggregate_portfolios(
        _ReportContext(spark, data_dir, on).valuation()
    )
