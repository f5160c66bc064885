"""The daily market report: one feature snapshot, cut into sections and written under its date."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit

from afterbell.execution import materialize
from afterbell.jobs import markdown
from afterbell.operators import (
    breadth,
    calendar,
    coverage,
    features,
    portfolio,
    screens,
)
from afterbell.sources import lists
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import FLOWS, INGEST_LOG, PRICES, Sections, Warehouse


@dataclass(frozen=True)
class SectionSpec:
    """A section's key, and the one figure that stands for a row in an overview."""

    key: tuple[str, ...]
    figure: str


SECTIONS = {
    "market_regime": SectionSpec(("as_of",), "median_ret_20"),
    "top_movers": SectionSpec(("side", "ticker"), "ret_1"),
    "volume_anomalies": SectionSpec(("ticker",), "volume_z"),
    "near_52_week_extremes": SectionSpec(("side", "ticker"), "range_pos"),
    "top_institutional_flows": SectionSpec(
        ("investor", "side", "ticker"), "net_shares"
    ),
    "joint_buying": SectionSpec(("ticker",), "foreign_net"),
    "active_flow_streaks": SectionSpec(("ticker",), "foreign_streak"),
    "momentum_ranking": SectionSpec(("ticker",), "momentum_score"),
    "mean_reversion_candidates": SectionSpec(("ticker",), "mean_reversion_score"),
    "holdings_valuation": SectionSpec(("portfolio_id", "ticker"), "unrealized_pnl"),
    "portfolio_totals": SectionSpec(("portfolio_id",), "market_value"),
    "watchlist_features": SectionSpec(("ticker",), "close"),
    "data_health": SectionSpec(("dataset",), "stale_days"),
}

_FEATURES = sorted(
    {
        *screens.get_required_features(*screens.MARKET_SCREENS),
        *screens.WATCHLIST_FEATURES,
        *breadth.REGIME_FEATURES,
        *portfolio.PRICING_FEATURES,
        *portfolio.TECHNICAL_FEATURES,
    }
)


@dataclass(frozen=True)
class Report:
    """A written report. The frames in ``sections`` read from its files."""

    as_of: date
    regime: str
    sections: Sections
    markdown_path: str

    def overview(self) -> DataFrame:
        """All sections in one frame: each row's key as text, its place and its main figure."""
        rows = self.sections.rows
        ranked = [
            name for name in SECTIONS if "place" in rows.schema[name].dataType.names
        ]
        keys = (
            f"{name}.{column}"
            for name, section in SECTIONS.items()
            for column in section.key
        )
        figures = (f"{name}.{section.figure}" for name, section in SECTIONS.items())
        return rows.filter(col("section").isin(*SECTIONS)).select(
            lit(self.as_of).alias("report_date"),
            lit(self.regime).alias("regime"),
            "section",
            concat_ws(":", *keys).alias("item"),
            coalesce(*(f"{name}.place" for name in ranked)).alias("place"),
            coalesce(*figures).alias("value"),
        )


def report_folder(as_of: date) -> str:
    """Where in a warehouse everything about one report date lies."""
    return f"reports/{as_of.isoformat()}"


def resolve_report_date(warehouse: Warehouse, on: date | None) -> date:
    """The last trading day up to ``on``; raises ``NoPricesError`` if there is none."""
    if (as_of := warehouse[PRICES].last_date(on)) is None:
        raise calendar.NoPricesError(on)
    return as_of


def read_recent_history(warehouse: Warehouse, as_of: date | None) -> list[DataFrame]:
    """The stored prices and flows that a snapshot on ``as_of`` needs, from their months only."""
    tables = warehouse[PRICES], warehouse[FLOWS]
    if as_of is None:
        return [table.read().limit(0) for table in tables]
    since = as_of - timedelta(days=features.LOOKBACK_DAYS)
    return [table.read_days(since, as_of) for table in tables]


class ReportBuilder:
    """The sections of one date, all cut from one pass over the lookback of the tracked tickers."""

    def __init__(self, data: MarketData, warehouse: Warehouse, as_of: date) -> None:
        self._warehouse, self._as_of = warehouse, as_of
        prices, flows = read_recent_history(warehouse, as_of)
        tracked = lists.get_tracked_tickers(data.ticker_lists, data.holdings)
        latest = features.compute_latest_features(
            prices, flows, as_of, _FEATURES, tracked
        )
        latest = materialize(latest.join(tracked, "ticker"))
        # One row per ticker of one day. In a single partition, no ranking needs a shuffle.
        traded = features.filter_traded_on(latest, as_of).coalesce(1)
        universe = traded.filter(lists.UNIVERSE)
        watched = traded.filter(lists.WATCHLIST)
        valued = portfolio.valuation(data.holdings, latest, as_of)
        screened = {
            one.__name__: one(universe).drop("date") for one in screens.MARKET_SCREENS
        }
        self.top_flows = screened["top_institutional_flows"]
        self.sections = screened | {
            "top_institutional_flows": self.top_flows.filter(
                col("investor") == "foreign"
            ),
            "market_regime": breadth.classify_snapshot_regime(universe, as_of),
            "watchlist_features": watched.select("ticker", *screens.WATCHLIST_FEATURES),
            "data_health": coverage.data_health(warehouse[INGEST_LOG].read(), as_of),
            "holdings_valuation": valued,
            "portfolio_totals": portfolio.aggregate_portfolios(valued),
        }

    def publish(self, portfolio_id: int | None, **further: DataFrame) -> Report:
        """Write all sections in one job, then read those of the page in another and write it.

        The page has a few rows per ticker at most: the market's sections and one portfolio.
        """
        warehouse, as_of = self._warehouse, self._as_of
        written = warehouse.publish_sections(
            report_folder(as_of), self.sections | further
        )
        owner = coalesce(
            *(f"{name}.portfolio_id" for name in markdown.PORTFOLIO_TITLES)
        )
        hidden = markdown.PORTFOLIO_TITLES if portfolio_id is None else ()
        page = {name: [] for name in self.sections | further if name not in hidden}
        for row in written.rows.filter(
            owner.isNull() | (owner == lit(portfolio_id))
        ).collect():
            page[row.section].append(row[row.section])
        page_name = f"{report_folder(as_of)}/{as_of.isoformat()}.md"
        warehouse.root.write_text(page_name, markdown.render(as_of, page))
        return Report(
            as_of, page["market_regime"][0].label, written, warehouse.root / page_name
        )


def write_report(
    data: MarketData,
    warehouse: Warehouse,
    on: date | None = None,
    portfolio_id: int | None = None,
) -> Report:
    """Write the report of the last trading day up to ``on``, replacing only that day's report.

    The page shows the market sections, which leave out tickers that are only held or watched, and
    the one portfolio that is asked for. Raises ``NoPricesError`` if there is no trading day.
    """
    return ReportBuilder(data, warehouse, resolve_report_date(warehouse, on)).publish(
        portfolio_id
    )
