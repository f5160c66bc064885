import json
from pathlib import Path

import pytest

from afterbell import schemas
from afterbell.cli import main
from afterbell.jobs import markdown
from afterbell.jobs.daily_close import run_daily_close
from afterbell.jobs.news import write_briefings
from afterbell.jobs.report import SECTIONS, write_report
from afterbell.operators import news
from afterbell.operators.calendar import NoPricesError
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import PRICES, REPORT_REGISTRY, Warehouse
from tests.builders import (
    make_bars,
    day,
    flow_record,
    make_df,
    make_ticker_list,
    price_record,
    series,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the input tables and return their directory.

    Ticker 1000 is in the universe, 2000 only in the holdings and 3000 only on the watchlist.
    """
    trade = {"run_id": 7, "ticker": "1000", "side": "buy", "qty": 1, "price": 10}
    return write_tables(
        tmp_path_factory.mktemp("store"),
        prices=[
            *make_bars([10, 10, 11]),
            *make_bars([20, 20, 40], "2000"),
            *make_bars([30, 30, 3], "3000"),
        ],
        institutional_flows=series(foreign_net_shares=[1500] * 3),
        ticker_lists=[
            *make_ticker_list("universe", "1000"),
            *make_ticker_list("watchlist", "3000"),
        ],
        holdings=[{"portfolio_id": 1, "ticker": "2000", "qty": 10, "avg_cost": 15}],
        trades=[{"trade_id": 1, "trade_date": day(0), **trade}],
        vendor_prices=[price_record(1, 22, date=day(3).isoformat())],
        vendor_flows=[flow_record(1, 1, date=None)],
    )


def test_report_writes_all_sections_and_markdown_page(spark, folder, tmp_path):
    assert main(["--data", folder, "--warehouse", str(tmp_path), "report"], spark) == 0
    assert [path.name for path in tmp_path.iterdir()] == ["reports"]
    report_dir = tmp_path / "reports" / "2024-01-03"
    for name, section in SECTIONS.items():
        columns = (
            Warehouse(spark, str(tmp_path)).read(f"reports/2024-01-03/{name}").columns
        )
        assert {*section.key, section.figure} <= set(columns)

    page = (report_dir / "2024-01-03.md").read_text()
    assert all(f"## {title}" in page for title in markdown.TITLES.values())
    assert "| gainer | 1 | 1000 | 11.00 | 10.0% | n/a |" in page
    market_sections, watchlist = page.split("## Watchlist")
    assert "2000" not in market_sections
    assert "3000" not in market_sections
    assert "| 3000 | 3.00 | -90.0% |" in watchlist


def test_report_includes_user_configured_holdings(spark, folder, tmp_path):
    (tmp_path / "universe.json").write_text('{"type": "static", "tickers": ["3000"]}')
    (tmp_path / "holdings.json").write_text(
        '{"positions": {"1000": {"qty": 61, "avg_cost": 10}}}'
    )
    path_args = [
        "--data",
        folder,
        "--warehouse",
        str(tmp_path),
        "--config",
        str(tmp_path),
    ]
    assert main([*path_args, "report"], spark) == 0
    page = (tmp_path / "reports/2024-01-03/2024-01-03.md").read_text()
    assert "| loser | 1 | 3000 |" in page
    assert "| 1000 | 61 | 10.00 | 11.00 | 10.0% | 671.00 | 61.00 | 10.0% |" in page


def test_rerun_overwrites_only_its_report_date(spark, folder, warehouse):
    data = MarketData(spark, folder)
    warehouse[PRICES].replace(data.prices)
    earlier_path = Path(write_report(data, warehouse, day(1)).markdown_path)
    earlier_text = earlier_path.read_text()
    write_report(data, warehouse, day(9))

    warehouse[PRICES].upsert(make_df(spark, schemas.PRICES, make_bars([5, 5, 6])))
    rerun = write_report(data, warehouse, day(9))
    assert values(rerun.sections["top_movers"], "close") == [6, 6]
    assert "| 1000 | 6.00 |" in Path(rerun.markdown_path).read_text()
    assert earlier_path.read_text() == earlier_text


def test_downstream_reader_sees_no_duplicate_sections_or_briefings_after_rerun(
    spark, folder, warehouse
):
    data = MarketData(spark, folder)
    warehouse[PRICES].replace(data.prices)
    for _ in range(2):
        write_report(data, warehouse)
        write_briefings(news.deduplicate_stories(data.news), data, warehouse, day(2))
    reader = Warehouse(spark, warehouse.root.path)
    assert values(reader.read("reports/2024-01-03/top_movers"), "side") == [
        "gainer",
        "loser",
    ]
    assert values(reader.read("reports/2024-01-03/briefings"), "portfolio_id") == [1]


def test_briefing_adds_breadth_trust_flows_gaps_and_validation(spark, tmp_path):
    body = json.dumps({"data": [["113/01/03", *"00000", "10.5"]]})
    data_dir = write_tables(
        tmp_path / "data",
        prices=make_bars([10, 10, 11, 1]),
        institutional_flows=series(trust_net_shares=[250]),
        ticker_lists=make_ticker_list("universe", "1000"),
        exchange_months=[
            {"payload_id": 1, "ticker": "1000", "month_start": day(0), "body": body}
        ],
    )
    args = [
        "--data",
        data_dir,
        "--warehouse",
        str(tmp_path),
        "briefing",
        "--date",
        "2024-01-03",
    ]
    assert main(args, spark) == 0
    page = (tmp_path / "reports/2024-01-03/2024-01-03.md").read_text()
    assert all(
        f"## {title}" in page
        for title in (markdown.TITLES | markdown.BRIEFING_TITLES).values()
    )
    assert {
        "| 1 | 0 | 0 |",
        "| trust | buy | 1 | 1000 | 250 | 0.25 | 25.0% | 0 |",
        "| 1000 | flows | 2 |",
        "| 0 | 1 | 0 | 0 |",
        "| 1000 | 2024-01-03 | 11.00 | 10.50 | differs |",
    } <= set(page.splitlines())


def test_report_without_prices_raises_actionable_error(spark, folder, warehouse):
    with pytest.raises(NoPricesError, match="up to 2024-01-01; run an ingest"):
        write_report(MarketData(spark, folder), warehouse, day(0))


def test_daily_close_reports_new_bars_and_adds_no_report_on_non_trading_day(
    spark, folder, warehouse
):
    data = MarketData(spark, folder)
    warehouse[PRICES].replace(data.prices)
    for run_date in (day(3), day(4)):
        assert values(
            run_daily_close(data, warehouse, run_date).summary, "kind", "item", "value"
        ) == [
            ("gainer", "1000", 1),
            ("ingest_error", "1000/flows", None),
            ("loser", "1000", 1),
            ("portfolio", "1", 250),
            ("regime", "Neutral", 0),
        ]
        assert values(warehouse[REPORT_REGISTRY].read(), "report_date") == [day(3)]


@pytest.mark.parametrize(
    ("command", "exit_code", "output"),
    [
        (
            "ingest --end 2024-01-04 --tickers 1000 --force --no-validate",
            1,
            "1 prices rows",
        ),
        ("indicators 1000 --date 2024-01-02", 0, "momentum_score"),
        ("indicators 10", 1, "not four digits"),
        ("report --date 2023-01-01", 1, "no prices up to 2023-01-01"),
        ("status", 0, "first_date"),
        ("validate --sample", 0, "0 of 0 checked"),
        ("rebuild", 0, "no rows"),
        ("repair", 0, "n_holes"),
        ("table tea_leaves", 1, "no table has been written"),
        ("factors", 0, "sharpe"),
        ("positions", 0, "problem"),
        ("backtest", 0, "win_rate"),
        ("research", 0, "previous_place"),
        ("query", 0, "wilder_rsi: Wilder's"),
        ("query price_limit_days", 0, "|down "),
        ("query tea_leaves", 1, "unknown query"),
        ("score --risk-free-rate 0", 0, "|7 "),
    ],
)
def test_cli_exit_code_and_output(
    spark, folder, tmp_path, capsys, command, exit_code, output
):
    args = ["--data", folder, "--warehouse", str(tmp_path), *command.split()]
    assert main(args, spark) == exit_code
    assert output in "".join(capsys.readouterr())
