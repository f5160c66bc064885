"""Generate a small synthetic market dataset with a high density of edge cases.

It covers ties, constant and all-null series, a month without trading, ids that are not in
chronological order, many kinds of malformed strings, and boundary values.
"""

import json
from datetime import UTC, date, datetime, time, timedelta
from itertools import count, product
from random import Random

from afterbell.schemas import FLOW_VALUE_COLUMNS, PRICE_VALUE_COLUMNS

START, END = date(2024, 3, 4), date(2026, 7, 3)
ALL_DAYS = [START + timedelta(days=offset) for offset in range((END - START).days + 1)]
TRADING_DAYS = [
    day
    for day in ALL_DAYS
    if (day.weekday() < 5 or day.day == 13) and (day.year, day.month) != (2025, 2)
]
LISTING_PERIODS = {
    **dict.fromkeys(
        ("0001", "0002", "1100", "1200", "2300", "2400", "3500", "A|1\n"), slice(None)
    ),
    "4000": slice(-70, None),
    "4100": slice(-16, None),
    "5000": slice(None, -40),
    "5100": slice(None, 200),
    "6000": slice(None, None, 9),
    "7000": slice(-16, -15),
}
CLEAN = "0001"
TWIN = "0003"
FLAT = "8000"
BLANK = "9000"
TICKERS = [*LISTING_PERIODS, TWIN, FLAT, BLANK]
UNKNOWN_TICKERS = ["9999", "0001 ", "0001\n", "０００１", "001", ""]
INVALID_DATES = [
    None,
    "",
    "2026-02-30",
    "2026-6-1",
    "2026/06/01",
    "2026-06-01\n",
    "2026-06-01 00:00",
]
INVESTOR_NAMES = [
    *("Foreign_Investor", "Foreign_Dealer_Self", "Investment_Trust", "Dealer_self"),
    *("Dealer_Hedging", "foreign_investor", "Investment_Trust ", None),
]


def _utc_timestamp(day: date, **offset: float) -> datetime:
    return datetime.combine(day, time(), UTC) + timedelta(**offset)


def _maybe_edge_case(rng: Random, default, *edge_cases, chance: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_prices(rng: Random) -> list[dict]:
    market_returns = {day: rng.gauss(0, 0.02) for day in TRADING_DAYS}
    rows = []
    for ticker, listing_period in LISTING_PERIODS.items():
        price, beta = rng.choice([20, 300, 1100]), rng.uniform(0.2, 1.6)
        error_rate = 0 if ticker == CLEAN else rng.choice([0.002, 0.03])
        for day in TRADING_DAYS[listing_period]:
            residual_return = _maybe_edge_case(
                rng, rng.gauss(0, 0.01), 0.1, -0.1, chance=0.01
            )
            price *= 1 + beta * market_returns[day] + residual_return
            multipliers = (rng.uniform(0.97, 1.03), 1, rng.choice([1, 0.98]), 1, 0.9)
            values = [
                *(round(price * multiplier, 2) for multiplier in multipliers),
                rng.randrange(10**6),
            ]
            values = [
                _maybe_edge_case(rng, value, None, 0, chance=error_rate)
                for value in values
            ]
            bar = dict(zip(PRICE_VALUE_COLUMNS, values, strict=True))
            rows.append({"ticker": ticker, "date": day, **bar})
    rows += [{**row, "ticker": TWIN} for row in rows if row["ticker"] == CLEAN]
    constant_bar = dict.fromkeys(PRICE_VALUE_COLUMNS, 50)
    rows += [{"ticker": FLAT, "date": day, **constant_bar} for day in TRADING_DAYS]
    rows += [{"ticker": BLANK, "date": day} for day in TRADING_DAYS[-100:]]
    rng.shuffle(rows)
    return rows


def _generate_flows(rng: Random) -> list[dict]:
    return [
        {"ticker": ticker, "date": day}
        | {
            name: _maybe_edge_case(rng, rng.randint(-3, 8) * 500, None)
            for name in FLOW_VALUE_COLUMNS
        }
        for ticker, day in product([*TICKERS[1:], "9999"], ALL_DAYS)
        if rng.random() < 0.85
    ]


def _generate_vendor_records(rng: Random, generate_fields) -> list[dict]:
    days = [*ALL_DAYS[-25:], *ALL_DAYS[660:672], date(1969, 12, 31), date(2019, 5, 6)]
    rows = []
    for record_id in range(-50, 3000):
        ticker = _maybe_edge_case(rng, rng.choice(TICKERS), None, *UNKNOWN_TICKERS)
        date_str = rng.choice(days).isoformat()
        allow_invalid_date = ticker in ("2300", "4000", None, "001")
        common_fields = {
            "record_id": record_id,
            "fetch_id": rng.randint(-1, 2),
            "fetched_at": _utc_timestamp(END, hours=rng.randint(-72, 0)),
            "stock_id": ticker,
            "date": (
                _maybe_edge_case(rng, date_str, *INVALID_DATES)
                if allow_invalid_date
                else date_str
            ),
        }
        rows.append(common_fields | generate_fields(rng))
    return _add_duplicates(rng, rows)


def _generate_price_fields(rng: Random) -> dict:
    numeric_columns = ("open", "max", "min", "close", "trading_volume")
    series = _maybe_edge_case(rng, rng.choice(["raw", "adjusted"]), "RAW")
    return {"series": series} | {
        name: _maybe_edge_case(rng, 50, None, 0, 51, 75) for name in numeric_columns
    }


def _generate_flow_fields(rng: Random) -> dict:
    volumes = {
        side: _maybe_edge_case(rng, rng.randrange(3) * 1000, None)
        for side in ("buy", "sell")
    }
    return {"name": rng.choice(INVESTOR_NAMES), **volumes}


def _generate_exchange_row(rng: Random, bar: dict) -> list | None:
    day = bar["date"]
    close = f"{bar.get('close') or 0:,.2f}"
    roc_date = f"{day.year - 1911}/{day.month:02d}/{day.day}"
    cells = [
        _maybe_edge_case(
            rng,
            roc_date,
            f" {roc_date}\t",
            "115/02/30",
            day.isoformat(),
            None,
            chance=0.01,
        ),
        _maybe_edge_case(rng, "1,234", "--", "", None, "+7.9", "-7.9", "　 12 "),
        *["0"] * 4,
        _maybe_edge_case(rng, close, "--", "-", None, " 1,050.5 ", ",", "-0.5"),
        *["0"] * 2,
    ]
    malformed_row = [*cells[:6], rng.choice(["halted", "1e3", "NaN", "５０"])]
    return _maybe_edge_case(
        rng,
        cells,
        cells[:6],
        cells[:7],
        [*cells, "wide"],
        malformed_row,
        None,
        chance=0.015,
    )


def _generate_exchange_months(rng: Random, prices: list[dict]) -> list[dict]:
    rows, payload_ids = [], count()
    for ticker, month, _ in product([*TICKERS, "9999"], (5, 6, 7), range(2)):
        source_ticker = CLEAN if ticker == "9999" else ticker
        bars = [
            b
            for b in prices
            if b["ticker"] == source_ticker and b["date"] >= date(2026, 5, 1)
        ]
        data = [
            _generate_exchange_row(rng, bar)
            for bar in bars
            if bar["date"].month == month
        ]
        response = {
            "stat": "OK",
            "fields": ["x"] * 9,
            "data": data + data[:2],
            "notes": {"a": [1]},
        }
        overrides = (
            {"stat": "ok"},
            {"stat": None},
            {"data": None},
            {"data": []},
            {"fields": None},
        )
        body = json.dumps(response | _maybe_edge_case(rng, {}, *overrides, chance=0.3))
        malformed_bodies = (
            None,
            "",
            body[:-1],
            f"{body} x",
            f"[{body}]",
            "null",
            "{'stat': 'OK'}",
            " {}\n",
        )
        rows.append(
            {
                "payload_id": next(payload_ids),
                "ticker": ticker,
                "month_start": date(
                    2026, _maybe_edge_case(rng, month, 1), rng.choice([1, 15])
                ),
                "fetched_at": _utc_timestamp(END),
                "body": _maybe_edge_case(rng, body, *malformed_bodies, chance=0.3),
            }
        )
    return _add_duplicates(rng, rows)


def _generate_dividends(rng: Random) -> list[dict]:
    ex_dates = [
        *ALL_DAYS[::37],
        date(2025, 2, 10),
        date(2025, 5, 31),
        END,
        date(2027, 1, 1),
        None,
    ]
    rows = [
        {
            "record_id": record_id,
            "ticker": rng.choice([*TICKERS, "9999"]),
            "ex_date": rng.choice(ex_dates),
            "cash_dividend": _maybe_edge_case(
                rng, rng.uniform(0, 2), None, -1, 50, 9999, chance=0.3
            ),
            "stock_ratio": _maybe_edge_case(rng, 0, None, -0.1, 0.25, chance=0.3),
        }
        for record_id in range(200)
    ]
    return _add_duplicates(rng, rows)


def _generate_raw_archive(rng: Random) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "source": _maybe_edge_case(
                rng, "vendor", "Vendor", "", "007", "a/b=c%20 *", "zé", chance=0.4
            ),
            "dataset": _maybe_edge_case(
                rng, rng.choice(["prices", "flows"]), "Prices", chance=0.02
            ),
            "ticker": rng.choice(TICKERS[:8]),
            "date": rng.choice([*ALL_DAYS[-6:], date(2025, 12, 31)]),
        }
        | {
            name: _maybe_edge_case(rng, rng.randrange(99), None)
            for name in (*PRICE_VALUE_COLUMNS, *FLOW_VALUE_COLUMNS)
        }
        for row_id in range(400)
    ]


def _generate_ingest_log(rng: Random) -> list[dict]:
    end_dates = [
        date(2019, 1, 1),
        date(2025, 12, 31),
        date(2026, 6, 30),
        *ALL_DAYS[560::14],
    ]
    rows_by_key = {}
    for _ in range(260):
        end_date = rng.choice(end_dates)
        key = {
            "source": _maybe_edge_case(rng, "vendor", "backup"),
            "dataset": rng.choice(["prices", "flows", "dividends"]),
            "ticker": rng.choice(TICKERS[2:]),
            "start_date": end_date
            - timedelta(days=rng.choice([-5, 0, 13, 14, 60, 25000])),
            "end_date": end_date,
        }
        outcome = {
            "rows": _maybe_edge_case(rng, 5, 0, None),
            "status": rng.choice(["ok", "ok", "OK", None]),
        }
        rows_by_key[tuple(key.values())] = key | outcome
    return list(rows_by_key.values())


def _generate_ticker_lists(rng: Random) -> list[dict]:
    undated_lists = {
        ("universe", "static"): [*TICKERS[:4], *TICKERS[5:], *UNKNOWN_TICKERS, None],
        ("watchlist", "watchlist"): ["2300", "5000", BLANK, "9999"],
        ("Universe", "static"): ["2300"],
        ("nothing", "static"): [None],
        ("ideas", "watchlist"): [None],
        ("mixed", "static"): [CLEAN],
        ("mixed", None): [TWIN],
        ("small", "watchlist"): [FLAT],
    }
    rows = [
        {"list_name": list_name, "list_type": list_type, "ticker": ticker}
        for (list_name, list_type), tickers in undated_lists.items()
        for ticker in tickers
    ]
    for _ in range(120):
        valid_from = rng.choice(ALL_DAYS)
        valid_to = valid_from + timedelta(days=rng.choice([-3, 0, 30, 200]))
        entry = {
            "list_name": rng.choice(["large", "small"]),
            "list_type": "index_constituents",
        }
        validity = {
            "valid_from": _maybe_edge_case(rng, valid_from, None),
            "valid_to": _maybe_edge_case(rng, valid_to, None),
        }
        rows.append({**entry, "ticker": rng.choice([*TICKERS, None]), **validity})
    return _add_duplicates(rng, rows)


def _generate_holdings(rng: Random) -> list[dict]:
    return [
        {
            "portfolio_id": portfolio_id,
            "ticker": ticker,
            "qty": _maybe_edge_case(rng, 1000, None, 0, -300),
            "avg_cost": _maybe_edge_case(rng, 42.5, None, 0),
        }
        for portfolio_id in (*range(-70, 70), 2**62, -(2**63))
        for ticker in rng.sample([*TICKERS, *UNKNOWN_TICKERS[:3]], rng.randint(1, 4))
    ]


def _generate_trades(rng: Random) -> list[dict]:
    dates_by_run = {
        1: ALL_DAYS,
        2: [date(2020, 1, 1), *ALL_DAYS[:30]],
        3: [*ALL_DAYS[-30:], date(2030, 1, 1)],
        4: [date(2025, 2, 3), date(2025, 2, 20)],
        5: [TRADING_DAYS[100]],
        6: ALL_DAYS[300:420],
    }
    rows = []
    for trade_id in range(900):
        run_id = rng.choice(list(dates_by_run))
        rows.append(
            {
                "trade_id": trade_id,
                "run_id": run_id,
                "ticker": rng.choice(
                    [CLEAN, CLEAN, "1100", "4000", "5100", "6000", BLANK, "9999"]
                ),
                "trade_date": rng.choice(dates_by_run[run_id]),
                "side": _maybe_edge_case(rng, rng.choice(["buy", "sell"]), "BUY", None),
                "qty": _maybe_edge_case(
                    rng, rng.choice([1000, 2000]) * (90 if run_id == 6 else 1), 0, None
                ),
                "price": _maybe_edge_case(
                    rng, round(rng.uniform(10, 90), 2), 0, -1, None
                ),
            }
        )
    return _add_duplicates(rng, rows)


def _generate_news(rng: Random) -> list[dict]:
    topics = {
        "earnings": "profit margin",
        "macro": "rates inflation",
        "Macro": "bond 景氣",
    }
    rows = []
    for news_id in range(-20, 900):
        day = _maybe_edge_case(
            rng, rng.choice(ALL_DAYS[320:]), *ALL_DAYS[-23:-19], chance=0.3
        )
        # The market closes at 05:30 UTC, and the local date rolls over at 16:00 UTC.
        published_at = _utc_timestamp(
            day, hours=rng.choice([5.5, 16]), microseconds=rng.choice([-1, 0, 1])
        )
        category = rng.choice(list(topics))
        rows.append(
            {
                "news_id": news_id,
                "published_at": _maybe_edge_case(rng, published_at, None),
                "fetched_at": published_at + timedelta(minutes=rng.choice([0, 30])),
                "source": rng.choice(["wire", None]),
                "headline": _maybe_edge_case(
                    rng, f" Made-up {topics[category]}!", None, ""
                ),
                "url": _maybe_edge_case(
                    rng, f"https://news.example/{rng.randrange(700)}", None, "", " "
                ),
                "tickers": _maybe_edge_case(
                    rng, rng.choices([*TICKERS, "7777", None], k=news_id % 5), None
                ),
                "category": _maybe_edge_case(rng, category, None),
                "impact_score": rng.choice([None, -128, 1, 6, 7, 7, 9, 127]),
            }
        )
    return _add_duplicates(rng, rows)


def _generate_company_accounts(rng: Random) -> list[dict]:
    quarters = [
        date(year, month, 30) for year in range(2023, 2027) for month in (3, 6, 9, 12)
    ]
    filing_keys = [
        key
        for key in product(TICKERS[:9], quarters)
        for _ in range(_maybe_edge_case(rng, 1, 0, 3))
    ]
    rows = [
        {
            "filing_id": filing_id,
            "ticker": ticker,
            "period_end": _maybe_edge_case(rng, period_end, None, chance=0.02),
            "published_on": _maybe_edge_case(
                rng, period_end + timedelta(rng.choice([31, 31, 60, 200])), None
            ),
            "earnings": _maybe_edge_case(rng, rng.gauss(1e6, 2e6), None, chance=0.03),
            "book_value": _maybe_edge_case(rng, rng.uniform(1e7, 1e8), None, 0, -1e6),
            "shares_outstanding": _maybe_edge_case(rng, 10**6, None, 0),
        }
        for filing_id, (ticker, period_end) in enumerate(filing_keys)
    ]
    return _add_duplicates(rng, rows)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of each input table, keyed by table name."""
    rng = Random(seed)
    prices = _generate_prices(rng)
    return {
        "prices": prices,
        "institutional_flows": _generate_flows(rng),
        "vendor_prices": _generate_vendor_records(rng, _generate_price_fields),
        "vendor_flows": _generate_vendor_records(rng, _generate_flow_fields),
        "exchange_months": _generate_exchange_months(rng, prices),
        "dividends": _generate_dividends(rng),
        "raw_archive": _generate_raw_archive(rng),
        "ingest_log": _generate_ingest_log(rng),
        "ticker_lists": _generate_ticker_lists(rng),
        "holdings": _generate_holdings(rng),
        "trades": _generate_trades(rng),
        "news": _generate_news(rng),
        "company_accounts": _generate_company_accounts(rng),
    }
