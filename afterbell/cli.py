"""Run one job from the command line. The exit code is 1 if something needs attention."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from afterbell.config import DEFAULTS, require_choice, load_costs
from afterbell.jobs import (
    backtest,
    briefing,
    daily_close,
    feature_view,
    ingest,
    positions,
    rebuild,
    repair,
    report,
    research,
)
from afterbell.market import RISK_FREE_RATE, UTC_OFFSET
from afterbell.operators import coverage, trades
from afterbell.operators.calendar import NoPricesError
from afterbell.plans.catalog import discover_queries
from afterbell.session import build_session
from afterbell.sources import lists, vendor
from afterbell.sources.strategies import load_factor_strategy, load_strategies
from afterbell.sources.tables import MarketData
from afterbell.sources.user_files import USER_PORTFOLIO_ID, ConfiguredData
from afterbell.store.table import NoSuchTableError
from afterbell.store.warehouse import (
    ARCHIVE,
    INDEX_RESULTS,
    INGEST_LOG,
    PRICES,
    Warehouse,
)
from afterbell.streaming.indicators import start_indicators
from afterbell.streaming.news import start_watch
from afterbell.streaming.runner import Landing
from afterbell.streaming.vendor import start_ingest

Options = argparse.Namespace
Command = Callable[[Options, MarketData, Warehouse], bool]

_STREAM_STARTERS = {
    **{
        dataset.name: partial(start_ingest, dataset=dataset)
        for dataset in vendor.DATASETS
    },
    "indicators": start_indicators,
    "news": start_watch,
}


def _today() -> date:
    return datetime.now(timezone(UTC_OFFSET)).date()


def _show(options: Options, rows: DataFrame) -> None:
    rows.orderBy(rows.columns).show(options.rows, truncate=False)


def _ingest(options: Options, data: MarketData, warehouse: Warehouse) -> bool:
    """Load landed vendor records into the archive and the store."""
    summary = ingest.ingest(
        data,
        warehouse,
        start=options.start,
        end=options.date or _today(),
        tickers=(
            lists.create_tickers_df(data.spark, options.tickers)
            if options.tickers
            else None
        ),
        force=options.force,
        validate=not options.no_validate,
    )
    print(summary)
    if summary.n_errors:
        _show(options, summary.errors)
    if summary.validation and summary.validation.n_mismatches:
        _show(options, summary.validation.mismatches)
    return summary.n_errors == 0


def _report(options: Options, data: MarketData, warehouse: Warehouse) -> bool:
    """Write the daily report."""
    print(
        report.write_report(
            data, warehouse, options.date, options.portfolio
        ).markdown_path
    )
    return True


def _briefing(options: Options, data: MarketData, warehouse: Warehouse) -> bool:
    """Write the daily report with breadth, trust flows, gap warnings and validation."""
    print(
        briefing.write_briefing(
            data, warehouse, options.date, options.portfolio
        ).markdown_path
    )
    return True


def _close(options: Options, data: MarketData, warehouse: Warehouse) -> bool:
    """Ingest, report and summarize the day."""
    closed = daily_close.run_daily_close(
        data, warehouse, options.date or _today(), options.portfolio
    )
    print(closed.ingested, closed.report.markdown_path, sep="\n")
    _show(options, closed.summary)
    return closed.ingested.n_errors == 0


def _indicators(options: Options, _: MarketData, warehouse: Warehouse) -> bool:
    """Show the current features of some or all tickers."""
    prices, flows = report.read_recent_history(
        warehouse, warehouse[PRICES].last_date(options.date)
    )
    view = feature_view.build_feature_view(prices, flows, options.tickers, options.date)
    _show(options, view.values)
    return not view.not_traded


def _status(options: Options, _: MarketData, warehouse: Warehouse) -> bool:
    """Show how far successful ingests reach."""
    _show(options, coverage.ingest_status(warehouse[INGEST_LOG].read()))
    return True


def _validate(options: Options, data: MarketData, warehouse: Warehouse) -> bool:
    """Cross-check the latest stored closes against the exchange."""
    check = ingest.validate_closes(
        warehouse[PRICES].read(), data.exchange_months, options.sample
    )
    print(f"{check.n_mismatches} of {check.n_checked} checked closes mismatch")
    _show(options, check.mismatches)
    return check.n_mismatches == 0


def _rebuild(options: Options, _: MarketData, warehouse: Warehouse) -> bool:
    """Upsert the raw archive's prices and flows into the store."""
    loaded = rebuild.rebuild(
        options.archive or warehouse.root / ARCHIVE.name, warehouse
    ).n_loaded
    print(
        ", ".join(f"{count} rows for {table}" for table, count in loaded.items())
        or "no rows"
    )
    return True


def _repair(options: Options, data: MarketData, warehouse: Warehouse) -> bool:
    """Fill holes in the prices from the exchange, and show the months still to request."""
    _show(options, repair.repair_prices(data.exchange_months, warehouse).requests)
    return True


def _positions(options: Options, data: MarketData, warehouse: Warehouse) -> bool:
    """Replace the positions table with the holdings, and show the lines that were refused."""
    bad_lines = positions.load_positions(data.holdings, warehouse)
    _show(options, bad_lines)
    return bad_lines.isEmpty()


def _backtest(options: Options, data: MarketData, warehouse: Warehouse) -> bool:
    """Write the trades of strategies and show their results by year."""
    strategies = load_strategies(options.strategies)
    costs = load_costs(options.costs)
    overlapping = options.overlapping
    made = backtest.backtest_rules(
        strategies, data, warehouse, costs, overlapping=overlapping
    )
    _show(options, trades.build_scorecard(made))
    return True


def _factors(options: Options, data: MarketData, warehouse: Warehouse) -> bool:
    """Backtest a factor strategy and show the results of each index."""
    strategy = load_factor_strategy(options.strategy)
    costs = load_costs(options.costs)
    backtest.backtest_factors(strategy, data, warehouse, costs)
    _show(options, warehouse[INDEX_RESULTS].read())
    return True


def _score(options: Options, data: MarketData, warehouse: Warehouse) -> bool:
    """Write the performance of the runs in the trade ledger."""
    costs = load_costs(options.costs)
    _show(
        options,
        research.score_runs(data.trades, warehouse, costs, options.risk_free_rate),
    )
    return True


def _research(options: Options, data: MarketData, warehouse: Warehouse) -> bool:
    """Refresh the feature panel, the dividend-adjusted tables and the monthly review."""
    research.publish_feature_panel(warehouse)
    research.refresh_feature_store(data.dividends, warehouse)
    universe = lists.get_list_members(data.ticker_lists, lists.UNIVERSE)
    picks = research.publish_monthly_review(universe, warehouse)
    picks.orderBy(picks.review_date.desc(), "screen", "place").show(options.rows)
    return True


def _table(options: Options, _: MarketData, warehouse: Warehouse) -> bool:
    """Show a written table or report section by name."""
    _show(options, warehouse.read(options.name))
    return True


def _stream(options: Options, _: MarketData, warehouse: Warehouse) -> bool:
    """Keep tables current from the files in a landing folder."""
    landing = Landing(options.landing, options.format, interval=options.every)
    _STREAM_STARTERS[options.feed](landing, warehouse=warehouse).awaitTermination()
    return True


def _query(options: Options, data: MarketData, _: Warehouse) -> bool:
    """Run a ready-made query on the data folder, or list them all."""
    queries = discover_queries()
    if options.name is None:
        for name, query in queries.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return True
    rows = queries[require_choice(options.name, queries, "query")](
        data.spark, options.data
    )
    if options.output:
        rows.write.parquet(options.output)
    else:
        _show(options, rows)
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="afterbell", description=__doc__)
    parser.add_argument(
        "--data", required=True, help="folder of input tables; only read"
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder for everything that is written"
    )
    parser.add_argument(
        "--config", help="folder with universe, watchlist and holdings files"
    )
    parser.add_argument(
        "--portfolio", type=int, help="a portfolio to show on the report's page"
    )
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print of a table"
    )
    parser.set_defaults(date=None)
    commands = parser.add_subparsers(required=True)

    def command(run: Command, day_option: str | None = None) -> argparse.ArgumentParser:
        subparser = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        subparser.set_defaults(run=run)
        if day_option:
            subparser.add_argument(day_option, dest="date", type=date.fromisoformat)
        return subparser

    loading = command(_ingest, "--end")
    loading.add_argument(
        "--start", type=date.fromisoformat, help="default: five years before"
    )
    loading.add_argument("--tickers", nargs="+", help="instead of the universe")
    loading.add_argument("--force", action="store_true", help="ignore the ingest log")
    loading.add_argument(
        "--no-validate", action="store_true", help="skip the cross-check"
    )
    command(_report, "--date")
    command(_briefing, "--date")
    command(_close, "--date")
    command(_indicators, "--date").add_argument("tickers", nargs="*")
    command(_status)
    command(_validate).add_argument(
        "--sample",
        type=int,
        nargs="?",
        const=ingest.VALIDATION_SAMPLE,
        help="instead of all",
    )
    command(_rebuild).add_argument("--archive", help="default: the warehouse's own")
    command(_repair)
    command(_positions)
    rules = command(_backtest)
    factors = command(_factors)
    score = command(_score)
    rules.add_argument("strategies", nargs="?", default=DEFAULTS / "backtests")
    rules.add_argument("--overlapping", action="store_true", help="follow every signal")
    factors.add_argument(
        "strategy", nargs="?", default=DEFAULTS / "factor_strategy.json"
    )
    score.add_argument("--risk-free-rate", type=float, default=RISK_FREE_RATE)
    for priced in (rules, factors, score):
        priced.add_argument("--costs", default=DEFAULTS / "costs.json")
    command(_research)
    command(_table).add_argument("name", help="such as feature_panel")
    stream = command(_stream)
    stream.add_argument("feed", choices=_STREAM_STARTERS)
    stream.add_argument("landing", help="folder in which files appear")
    stream.add_argument("--format", choices=["parquet", "json"], default="parquet")
    stream.add_argument(
        "--every", help="such as '30 minutes'; default: catch up and stop"
    )
    query = command(_query)
    query.add_argument("name", nargs="?")
    query.add_argument("--output", help="new folder for the whole result, as Parquet")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run the command that the arguments name and return the exit code."""
    options = _build_parser().parse_args(arguments)
    spark = spark or build_session()
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{options.warehouse}/_scratch")
    if options.config:
        data = ConfiguredData(
            spark, options.data, options.config, options.date or _today()
        )
        options.portfolio = USER_PORTFOLIO_ID
    else:
        data = MarketData(spark, options.data)
    try:
        return (
            0
            if options.run(options, data, Warehouse(spark, options.warehouse, data))
            else 1
        )
    except (ValueError, NoPricesError, NoSuchTableError) as error:
        print(f"afterbell: {error}", file=sys.stderr)
        return 1
