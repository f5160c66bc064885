"""Test the built-in queries against hand-computed results on small inputs.

Day 0 is Monday, 1 January 2024. February starts on day 31 and March on day 60.
"""

import json
from datetime import UTC, date, datetime

import pytest

from afterbell.plans.catalog import discover_queries
from tests.builders import (
    make_bars,
    day,
    flow_record,
    make_ticker_list,
    price_record,
    series,
    make_sighting,
    make_index_membership,
    write_tables,
)

UNIVERSE = make_ticker_list("universe", "1000", "2000", "3000")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query and collects its rows in sorted order.

    Columns can optionally be selected by name. Doubles are rounded to six decimal places.
    """

    def round_floats(row):
        return tuple(
            round(value, 6) if isinstance(value, float) else value for value in row
        )

    def run_query(name, *columns, **tables):
        result_df = discover_queries()[name](spark, write_tables(tmp_path, **tables))
        rows = map(round_floats, result_df.select(*columns or "*").collect())
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


def make_bars_on_days(*offsets, ticker="1000", close=1):
    return [
        {"ticker": ticker, "date": day(offset), "close": close} for offset in offsets
    ]


def archived(*rows):
    key = {"source": "vendor", "dataset": "prices", "ticker": "1000", "date": day(0)}
    return [{"row_id": row_id, **key, **row} for row_id, row in enumerate(rows)]


def make_ingest_log_entry(start, end, row_count=1, status="ok", dataset="prices"):
    key = {"source": "vendor", "dataset": dataset, "ticker": "1000"}
    return {
        **key,
        "start_date": start,
        "end_date": end,
        "rows": row_count,
        "status": status,
    }


def answer(payload_id, month_start, closes):
    data = [
        [f"113/{trade_date:%m/%d}", "7", *"0000", str(close)]
        for trade_date, close in closes.items()
    ]
    body = json.dumps({"data": data})
    return {
        "payload_id": payload_id,
        "ticker": "1000",
        "month_start": month_start,
        "body": body,
    }


def make_dividend_notice(offset, cash=None, shares=None, ticker="1000", record_id=0):
    event = {"ticker": ticker, "ex_date": day(offset), "record_id": record_id}
    return {**event, "cash_dividend": cash, "stock_ratio": shares}


def make_market_bars(*close_series):
    return [
        bar
        for n, closes in enumerate(close_series, 1)
        for bar in make_bars(closes, f"{n}000")
    ]


def test_archive_inventory(run):
    overrides = (
        {"date": day(-1)},
        {"ticker": "2000"},
        {"source": "backup", "dataset": "margin"},
    )
    assert run("archive_inventory", raw_archive=archived({}, {}, *overrides)) == [
        ("backup", "margin", 1, 1, 1, 1, day(0), day(0), False),
        ("vendor", "prices", 4, 3, 2, 3, day(-1), day(0), True),
    ]


def test_archive_merge(run):
    assert run(
        "archive_merge",
        raw_archive=archived(
            {"volume": 1}, {"volume": 5}, {"date": day(1), "volume": 7}
        ),
        vendor_prices=[
            price_record(1, 1, trading_volume=70),
            price_record(2, 1, trading_volume=100, date="2024-01-03"),
        ],
        vendor_flows=[flow_record(1, 9)],
    ) == [
        ("vendor", "flows", 2024, "1000", 1, 0, 1, 0, 9),
        ("vendor", "prices", 2024, "1000", 3, 1, 1, 175, 0),
    ]


def test_upsert_prices(run):
    closes = {1: 2, 2: None, 3: 5}
    records = [price_record(n, close, date=str(day(n))) for n, close in closes.items()]
    existing_prices = series(close=[1, 2, 3], adj_close=[1, 2, 3])
    assert run(
        "upsert_prices",
        "close",
        "outcome",
        prices=existing_prices,
        vendor_prices=records,
    ) == [
        (None, "restated"),
        (1, "kept"),
        (2, "same"),
        (5, "inserted"),
    ]


def test_price_gap_repair(run):
    prices = [
        *make_bars_on_days(0, 32),
        *make_bars_on_days(1, close=None),
        *make_bars_on_days(2, 3, 31, ticker="2000"),
    ]
    payloads = [answer(1, day(0), {day(0): 9, day(1): 11, day(2): 12})]
    assert run("price_gap_repair", prices=prices, exchange_months=payloads) == [
        ("1000", day(1), True, "filled", 11, 11, 7),
        ("1000", day(2), False, "filled", 12, 12, 7),
        ("1000", day(3), False, "no_quote", None, None, None),
        ("1000", day(31), False, "to_fetch", None, None, None),
    ]


def test_ticker_list_validation(run):
    lists = [
        *make_ticker_list("a", "1000", "1000"),
        *make_ticker_list("b", "1000", "1000.TW"),
        *make_ticker_list("c", None),
    ]
    lists += [
        *make_ticker_list("d", "1000"),
        *({"list_name": name, "list_type": "watchlist"} for name in "de"),
    ]
    assert run("ticker_list_validation", ticker_lists=lists) == [
        ("a", "static", 1, 0, "ok"),
        ("b", "static", 1, 1, "bad_ticker"),
        ("c", "static", 0, 0, "empty"),
        ("d", None, 1, 0, "unknown_type"),
        ("e", "watchlist", 0, 0, "ok"),
    ]


def test_flow_restatements(run):
    records = [
        flow_record(n, buy, fetch_id=n)
        for n, buy in [(1, 10), (2, 10), (2, 10), (5, 4)]
    ]
    assert run("flow_restatements", vendor_flows=records) == [
        ("1000", day(1), 5, 2, -6, 0, 0)
    ]


def test_trading_calendar(run):
    assert run(
        "trading_calendar",
        prices=[*make_bars_on_days(0, 2), *make_bars_on_days(0, ticker="2000")],
    ) == [
        (day(0), True, 2, day(0), None),
        (day(1), False, 0, day(0), day(0)),
        (day(2), True, 1, day(2), day(0)),
    ]


def test_rebalance_dates(run):
    assert run("rebalance_dates", prices=make_bars_on_days(1, 5, 30, 31)) == [
        ("monthly", day(0), day(30), day(31), 3),
        ("monthly", day(31), day(31), None, 1),
        ("quarterly", day(0), day(31), None, 4),
        ("weekly", day(0), day(5), day(30), 2),
        ("weekly", day(28), day(31), None, 2),
    ]


def test_missing_fetch_ranges(run):
    start, end = date(1970, 1, 1), date(2026, 6, 30)
    log = [
        make_ingest_log_entry(start, day(0)),
        make_ingest_log_entry(day(1), day(2)),
        make_ingest_log_entry(day(6), end),
    ]
    log += [
        make_ingest_log_entry(day(3), day(5), status="error"),
        make_ingest_log_entry(start, end, dataset="flows"),
    ]
    assert run("missing_fetch_ranges", ingest_log=log, ticker_lists=UNIVERSE[:1]) == [
        ("1000", "prices", day(3), day(5), 3)
    ]


def test_ingest_status_and_data_health(run):
    log = [
        make_ingest_log_entry(day(0), day(2), 3),
        make_ingest_log_entry(day(5), day(6), 2),
        make_ingest_log_entry(day(7), day(9), 9, None),
    ]
    log.append(make_ingest_log_entry(day(0), day(9), None, dataset="flows"))
    assert run("ingest_status", ingest_log=log) == [
        ("vendor", "flows", "1000", day(0), day(9), None),
        ("vendor", "prices", "1000", day(0), day(6), 5),
    ]
    assert run("data_health", ingest_log=log, prices=make_bars_on_days(8)) == [
        ("flows", day(8), day(9), None, -1, False),
        ("prices", day(8), day(6), 5, 2, True),
    ]


def test_coverage_gaps(run):
    complete_bars = make_bars_on_days(0, 4, 7, 8, 9, ticker="2000")
    prices = [*make_bars_on_days(0, 8), *complete_bars]
    flows = [*make_bars_on_days(7), *complete_bars]
    assert run("coverage_gaps", prices=prices, institutional_flows=flows) == [
        ("1000", "flows", day(0), day(4), 2),
        ("1000", "flows", day(8), day(8), 1),
        ("1000", "prices", day(4), day(7), 2),
    ]


def test_close_reconciliation_history_and_exchange_month_requests(run):
    refetched_closes = {day(0): 1, day(1): 3, day(5): 1}
    payloads = [answer(1, day(0), {day(0): 9}), answer(2, day(0), refetched_closes)]
    tables = {"prices": make_bars_on_days(0, 1, 2, 60), "exchange_months": payloads}
    assert run("close_reconciliation_history", **tables) == [
        ("1000", day(0), 1, 1, 1, 1, 2)
    ]
    assert run("exchange_month_requests", **tables) == [
        ("1000", day(0), 3, 2),
        ("1000", day(31), 0, 0),
        ("1000", day(60), 1, 0),
    ]


def test_dividend_adjusted_prices(run):
    notices = [
        make_dividend_notice(1, 50),
        make_dividend_notice(1, 10, record_id=1),
        make_dividend_notice(2, shares=1),
        make_dividend_notice(3, 5),
    ]
    actual = run(
        "dividend_adjusted_prices", prices=make_bars([100, 90, 45]), dividends=notices
    )
    assert [row[2:] for row in actual] == [(100, 0.45, 45), (90, 0.5, 45), (45, 1, 45)]


def test_adjusted_close_audit(run):
    adj_closes = {
        "1000": [100, 90],
        "2000": [90, 90],
        "3000": [80, 90],
        "4000": [90, 90],
    }
    prices = [
        bar
        for ticker, adj in adj_closes.items()
        for bar in make_bars([100, 90], ticker, adj_close=adj)
    ]
    notices = [
        make_dividend_notice(1, 10, ticker=ticker)
        for ticker in ("1000", "2000", "3000")
    ]
    assert run("adjusted_close_audit", prices=prices, dividends=notices) == [
        ("1000", day(1), -0.1, 0, True, "not_adjusted"),
        ("3000", day(1), 0.125, 0, True, "other_factor"),
        ("4000", day(1), 0, -0.1, False, "no_notice"),
    ]


def test_universe_breadth_ignores_moves_with_null_or_zero_prices(run):
    prices = make_market_bars([10, 11, None], [10, 10, 0], [10, 10, 10], [1, 2, 3])
    assert run("universe_breadth", prices=prices, ticker_lists=UNIVERSE) == [
        (day(2), 3, 0, 0, 1, 0)
    ]


def test_volume_anomalies(run):
    # A single outlier among 60 values has a z-score of 59 / sqrt(60).
    last_volumes = {"1000": 900, "2000": 1, "3000": 100, "4000": 900}
    prices = [
        bar
        for ticker, last_volume in last_volumes.items()
        for bar in make_bars([5] * 60, ticker, volume=[100] * 59 + [last_volume])
    ]
    assert run("volume_anomalies", prices=prices, ticker_lists=UNIVERSE) == [
        (1, "1000", 5, 0, 7.616867)
    ]


def test_near_52_week_extremes(run):
    prices = make_market_bars(
        *([100, 200] + [150] * 249 + [last_close] for last_close in (198, 197, 101))
    )
    assert run("near_52_week_extremes", prices=prices, ticker_lists=UNIVERSE) == [
        ("high", 1, "1000", 198, 0.98),
        ("low", 1, "3000", 101, 0.01),
    ]


def test_flow_screens(run):
    tables = {
        "prices": make_market_bars([1] * 3, [1] * 3, [1] * 3),
        "ticker_lists": UNIVERSE,
        "institutional_flows": [
            *series(
                "1000", foreign_net_shares=[1, 500, None], trust_net_shares=[0, 1, 20]
            ),
            *series("2000", foreign_net_shares=[-1, -1, -2000]),
        ],
    }
    assert run("top_institutional_flows", **tables) == [
        ("foreign", "buy", 1, "1000", 500, 0.5, 0.5, 0),
        ("foreign", "buy", 2, "2000", -2000, -2, -2, -3),
        ("foreign", "sell", 1, "2000", -2000, -2, -2, -3),
        ("foreign", "sell", 2, "1000", 500, 0.5, 0.5, 0),
        ("trust", "buy", 1, "1000", 20, 0.02, 0.02, 2),
        ("trust", "sell", 1, "1000", 20, 0.02, 0.02, 2),
    ]
    assert run("joint_buying", **tables) == [(1, "1000", 500, 20)]
    assert run("active_flow_streaks", **tables) == [(1, "2000", -3, 0)]


def test_index_members_by_day_and_advance_decline(run):
    memberships = [
        make_index_membership("1000", None, day(1)),
        make_index_membership("1000", day(1), day(1)),
        make_index_membership("2000", day(1)),
    ]
    tables = {
        "prices": make_market_bars([10, 11, 12], [10, 13, 6.5]),
        "ticker_lists": memberships,
    }
    assert run("index_members_by_day", "ticker", "date", "still_member", **tables) == [
        ("1000", day(0), False),
        ("1000", day(1), False),
        ("2000", day(1), True),
        ("2000", day(2), True),
    ]
    assert run("index_advance_decline", **tables) == [
        ("index", day(0), 1, 0, 0, 0, None, 0),
        ("index", day(1), 2, 2, 0, 0, 0.2, 2),
        ("index", day(2), 1, 0, 1, 0, -0.5, 1),
    ]


def test_monthly_review(run):
    prices = make_market_bars([10] * 30 + [12] * 29 + [6], [10] * 30 + [11] * 30)
    # In February the first ticker's 20-bar mean is 11.7, against a close of 6.
    assert run("monthly_review", prices=prices, ticker_lists=UNIVERSE) == [
        (day(30), "momentum", "1000", 1, 0.2, None),
        (day(30), "momentum", "2000", 2, 0.1, None),
        (day(59), "mean_reversion", "1000", 1, 0.95, None),
        (day(59), "momentum", "1000", 2, -0.5, 1),
        (day(59), "momentum", "2000", 1, 0, 2),
    ]


def test_sma_cross_signals(run):
    assert run("sma_cross_signals", prices=make_bars([10] * 60 + [16, 4])) == [
        ("1000", day(60), "above", 16, 10.3, 10.1),
        ("1000", day(61), "below", 4, 10, 10),
    ]


def test_signal_parameter_sweep(run):
    actual = run(
        "signal_parameter_sweep", prices=make_bars([10] * 40 + [20] * 6 + [25])
    )
    assert len(actual) == 27
    assert [row for row in actual if row[3]] == [
        (fast, 40, 5, 1, 0.25, 1) for fast in (5, 10, 20)
    ]


def test_trade_costs(run):
    base_trade = {"run_id": 7, "ticker": "1000", "qty": 1000, "price": 100}
    trades = [
        {**base_trade, "trade_id": i, "side": side, "trade_date": day(i)}
        for i, side in enumerate(["buy", "sell", "short"])
    ]
    assert run("trade_costs", trades=trades, prices=make_bars_on_days(0, 1, 5)) == [
        (0, 7, 100_000, 71.25, 0, 50, 121.25, -100_121.25, day(5)),
        (1, 7, 100_000, 71.25, 300, 50, 421.25, 99_578.75, None),
    ]


def test_factor_scores(run):
    prices = make_market_bars(
        *([10] * 20 + [last_close] for last_close in (11, 12, 13))
    )
    flows = [
        row
        for n in (1, 2, 3)
        for row in series(f"{n}000", foreign_net_shares=[-n] * 21)
    ]
    columns = ("date", "ticker", "momentum_z", "volatility_z", "flow_z")
    assert run("factor_scores", *columns, prices=prices, institutional_flows=flows)[
        -4:
    ] == [
        (day(19), "3000", None, None, -1),
        (day(20), "1000", -1, -1, 1),
        (day(20), "2000", 0, 0, 0),
        (day(20), "3000", 1, 1, -1),
    ]


def test_value_quality_factors_use_point_in_time_filings(run):
    quarters = [date(2023, month, 30) for month in (3, 6, 9, 12)]

    def make_filing(ticker, quarter, earnings, publish_offset=0):
        financials = {
            "earnings": earnings,
            "book_value": 500,
            "shares_outstanding": 100,
        }
        dates = {"period_end": quarter, "published_on": day(publish_offset)}
        return {"filing_id": -publish_offset, "ticker": ticker, **dates, **financials}

    filings = [
        make_filing(ticker, quarter, 25)
        for ticker in ("1000", "2000")
        for quarter in quarters
    ]
    filings += [
        make_filing("2000", quarters[0], 125, 30),
        make_filing("1000", quarters[3], 999, 31),
    ]
    filings += [make_filing("3000", quarter, 25) for quarter in quarters[1:]]
    tables = {"prices": make_market_bars(*[[10] * 31] * 3), "company_accounts": filings}
    # A sample of two distinct values has z-scores of +/- 1 / sqrt(2).
    assert run("value_quality_factors", **tables) == [
        ("1000", day(30), 0.1, 0.5, 0, 0.2, None, -0.707107, -0.707107),
        ("2000", day(30), 0.2, 0.5, 0, 0.4, None, 0.707107, 0.707107),
        ("3000", day(30), None, 0.5, 0, None, None, None, None),
    ]


def test_portfolio_factor_exposures(run):
    prices = [
        *make_market_bars(*([10] * 20 + [last_close] for last_close in (10, 20, 30))),
        *make_bars_on_days(20, ticker="4000"),
    ]
    positions = {"1000": 1, "3000": 1, "4000": -10}
    holdings = [
        {"portfolio_id": 1, "ticker": ticker, "qty": qty}
        for ticker, qty in positions.items()
    ]
    actual = run("portfolio_factor_exposures", prices=prices, holdings=holdings)
    assert actual[:2] == [
        (1, day(20), "momentum", 2, 0.5, 0.8),
        (1, day(20), "quality", 0, None, 0),
    ]


def test_momentum_quintile_returns(run):
    prices = make_market_bars([10] * 30 + [20, 10], [10] * 30 + [5] * 29 + [6])
    assert run("momentum_quintile_returns", prices=prices) == [
        (day(30), 1, 1, -0.5, 0.2),
        (day(30), 3, 1, 1, -0.5),
    ]


def test_correlation_clusters(run):
    prices = make_market_bars([10, 11] * 35, [20, 22] * 35, [11, 10] * 35)
    assert [row[:3] for row in run("correlation_clusters", prices=prices)] == [
        ("1000", "1000", 2),
        ("2000", "1000", 2),
        ("3000", "3000", 1),
    ]


def test_news_price_reaction(run):
    labels = {"tickers": ["1000"], "category": "macro", "impact_score": 8}
    # The market closes at 05:30 UTC, so the second story is matched to the next day's bar.
    news_records = [
        make_sighting(
            hour,
            f"url{hour}",
            published_at=datetime(2024, 1, 2, hour, tzinfo=UTC),
            **labels,
        )
        for hour in (5, 6)
    ]
    assert run(
        "news_price_reaction", news=news_records, prices=make_bars([100, 110, 77])
    ) == [("macro", 8, 2, -0.1, 0.2)]
