import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from afterbell import schemas
from afterbell.config import ConfigError, load_costs
from afterbell.functions import numeric, text
from afterbell.sources import exchange, vendor
from afterbell.sources.tables import MarketData, read_raw_records
from afterbell.sources.user_files import ConfiguredData
from afterbell.streaming.runner import Landing
from tests.builders import day, flow_record, make_df, price_record, values, write_tables


def apply_column_function(spark, function, inputs):
    df = make_df(
        spark, schemas.build_schema(text=schemas.STRING), ({"text": x} for x in inputs)
    )
    return dict(df.select("text", function(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("function", "readable", "unreadable"),
    [
        (
            text.iso_date,
            {"2024-02-29": day(59)},
            ["2023-02-29", "2024-2-9", "0000-01-01"],
        ),
        (
            text.era_date,
            {"113/01/02": date(2024, 1, 2)},
            ["113/13/01", "113-01-02", "x/1/2", ""],
        ),
        (
            text.number_text,
            {" 1,234.5\t": "1234.5", "n/a": "n/a"},
            ["", " - ", "--", ","],
        ),
        (
            text.decimal_number,
            {"+1.5": 1.5, "-.5": -0.5},
            ["1e3", "NaN", "1.2.3", "5d", "５"],
        ),
        (
            text.whole_number,
            {"-7.9": -7, "9007199254740993": 2**53 + 1},
            ["9" * 19, "9" * 40],
        ),
    ],
)
def test_text_parsers(spark, function, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None])
    assert apply_column_function(spark, function, expected) == expected


def test_is_ticker_accepts_only_four_ascii_digits(spark):
    invalid_tickers = ["2330.EX", "233", " 2330", "2330\n", "２３３０", "", None]
    expected = {"0050": True} | dict.fromkeys(invalid_tickers, False)
    assert apply_column_function(spark, text.is_ticker, expected) == expected


def test_thousands_to_shares_rounds_half_to_even(spark):
    expected = {"0.0025": 2, "0.0035": 4, "-1.5": -1500}
    actual = apply_column_function(
        spark, lambda col: numeric.thousands_to_shares(col.cast("double")), expected
    )
    assert actual == expected
    valid_df = vendor.get_valid_records(
        make_df(spark, schemas.VENDOR_FLOWS, [flow_record(1, 5, sell=2)])
    )
    assert values(
        vendor.to_flows(valid_df, in_thousands=True), "foreign_net_shares"
    ) == [3000]


def test_adjusted_close_is_taken_only_from_latest_fetch(spark):
    records = [
        price_record(1, 593),
        price_record(2, 583, series="adjusted"),
        price_record(3, 589, date="2024-01-03"),
        price_record(4, 579, date="2024-01-03", series="adjusted"),
        price_record(5, 590, date="2024-01-03", fetch_id=2),
        price_record(6, 570, date="2024-01-04", series="adjusted"),
    ]
    parsed_df = vendor.PRICES.parse(make_df(spark, schemas.VENDOR_PRICES, records))
    assert values(parsed_df, "date", "close", "adj_close") == [
        (day(1), 593, 583),
        (day(2), 590, 590),
    ]


def test_flows_are_deduplicated_and_aggregated_by_investor_type(spark):
    records = [
        flow_record(1, 15_000_000, sell=10_000_000),
        flow_record(2, 100_000, sell=40_000, name="Foreign_Dealer_Self"),
        flow_record(3, 2_000_000, name="Investment_Trust"),
        flow_record(4, 0, sell=100_000, name="Dealer_self"),
        flow_record(5, None, sell=9, name="Dealer_Hedging"),
        flow_record(6, 7, name="Retail", date="2024-01-03"),
    ]
    parsed_df = vendor.FLOWS.parse(make_df(spark, schemas.VENDOR_FLOWS, records * 2))
    assert values(parsed_df, "date", *schemas.FLOW_VALUE_COLUMNS) == [
        (day(1), 5_060_000, 2_000_000, -100_000),
        (day(2), 0, 0, 0),
    ]


def make_payloads_df(spark, *bodies):
    rows = (
        {"payload_id": n, "ticker": "1000", "body": body}
        for n, body in enumerate(bodies)
    )
    return make_df(spark, schemas.EXCHANGE_MONTHS, rows)


def test_exchange_closes_skip_missing_days_and_filter_by_date_range(spark):
    quotes = [
        ("113/01/02", "25,000", "1,593"),
        ("113/01/03", "--", "589"),
        ("junk", "junk", "--"),
    ]
    body = json.dumps(
        {
            "data": [
                [trade_date, volume, *"0000", close]
                for trade_date, volume, close in quotes
            ]
        }
    )
    closes_df = exchange.closes(make_payloads_df(spark, body))
    assert values(closes_df, "date", "close", "volume") == [
        (day(1), 1593, 25000),
        (day(2), 589, 0),
    ]
    assert values(
        exchange.closes(make_payloads_df(spark, body), day(2), day(2)), "date"
    ) == [day(2)]


def test_malformed_payloads_are_not_classified_as_empty(spark):
    # These response bodies are intentionally malformed.
    expected_verdicts = {
        '{"data": "soon"}': "bad_value",
        '{"data": {"rows": []}}': "bad_value",
        '{"data": ["113/01/02"]}': "bad_value",
        '{"stat": 404}': "refused",
        '{"stat": "OK"}, {"stat": "OK"}': "not_json",
        '{"stat": "OK"}]': "not_json",
        '{"stat": "OK"},{}]junk': "not_json",
        '"OK"': "not_json",
        '{"fields": "none"}': "empty",
    }
    audit_df = exchange.audit_payloads(make_payloads_df(spark, *expected_verdicts))
    assert values(audit_df, "payload_id", "verdict") == list(
        enumerate(expected_verdicts.values())
    )


@pytest.mark.parametrize(
    "drift",
    [
        lambda df: df.withColumnRenamed("max", "high"),
        lambda df: df.withColumn("close", F.col("close").cast("string")),
    ],
)
@pytest.mark.parametrize("sound_files", [0, 2])
def test_schema_drift_in_landing_zone_is_rejected(
    spark, warehouse, tmp_path, drift, sound_files
):
    path = str(tmp_path / "landed")
    valid_df = make_df(spark, schemas.VENDOR_PRICES, [price_record(1, 5)])
    for batch_df in [*[valid_df] * sound_files, drift(valid_df)]:
        batch_df.write.parquet(path, mode="append")
    with pytest.raises(schemas.SchemaError):
        read_raw_records(spark, path, schemas.VENDOR_PRICES)
    with pytest.raises(schemas.SchemaError):
        Landing(path).read(schemas.VENDOR_PRICES, warehouse, "trial")


def test_stream_can_start_on_empty_landing_zone(warehouse, tmp_path):
    assert (
        Landing(str(tmp_path))
        .read(schemas.VENDOR_PRICES, warehouse, "trial")
        .isStreaming
    )


def test_reads_json_lines_with_case_insensitive_field_names(spark, tmp_path):
    record = dict.fromkeys(schemas.VENDOR_PRICES.names) | price_record(1, 593)
    del record["trading_volume"]
    line = json.dumps(record | {"Trading_Volume": 25, "remark": "new"}, default=str)
    (tmp_path / "vendor_prices.json").write_text(line)
    parsed_df = vendor.PRICES.parse(MarketData(spark, str(tmp_path)).vendor_prices)
    assert values(parsed_df, "close", "volume") == [(593, 25)]


def test_assert_schema_rejects_reordered_columns(spark):
    reordered_df = make_df(spark, schemas.FLOWS).select(schemas.FLOWS.names[::-1])
    with pytest.raises(schemas.SchemaError, match="flows: expected"):
        schemas.assert_schema(reordered_df, schemas.FLOWS, "flows")


def make_configured_data(spark, base_dir, **configs):
    for name, config in configs.items():
        (base_dir / f"{name}.json").write_text(json.dumps(config))
    return ConfiguredData(spark, str(base_dir), base_dir, day(10))


def test_loads_ticker_lists_and_holdings_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "universe.yaml").write_text(
        'type: static\nname: big\ntickers: ["0050", 2000]'
    )
    (tmp_path / "watchlist.yaml").write_text('tickers:\n  - "3000"')
    (tmp_path / "holdings.yaml").write_text(
        'positions:\n  "2000": {qty: 61, avg_cost: 13.5}'
    )
    data = make_configured_data(spark, tmp_path)
    assert values(data.ticker_lists, "list_name", "ticker") == [
        ("universe", "0050"),
        ("universe", "2000"),
        ("watchlist", "3000"),
    ]
    assert values(data.holdings, "ticker", "qty", "avg_cost") == [("2000", 61, 13.5)]


def test_index_universe_uses_point_in_time_constituents(spark, tmp_path):
    index = {"list_name": "large", "list_type": "index_constituents"}
    memberships = [
        index | {"ticker": "1000", "valid_to": day(9)},
        index | {"ticker": "2000"},
    ]
    write_tables(tmp_path, ticker_lists=memberships)
    data = make_configured_data(
        spark, tmp_path, universe={"type": "index_constituents", "index": "large"}
    )
    assert values(data.ticker_lists, "list_name", "ticker") == [("universe", "2000")]
    assert data.holdings.isEmpty()


@pytest.mark.parametrize(
    "universe",
    [
        {"type": "static", "tickers": []},
        {"type": "dynamic"},
        {"type": "static", "tickers": ["1"]},
    ],
)
def test_invalid_universe_config_is_rejected(spark, tmp_path, universe):
    with pytest.raises(ValueError, match="universe must|not four digits"):
        make_configured_data(spark, tmp_path, universe=universe).ticker_lists.count()


def test_loads_cost_rates_from_config_file(tmp_path):
    costs = load_costs()
    assert (costs.brokerage_rate, costs.sell_rate) == pytest.approx(
        (0.0007125, 0.0042125)
    )
    (tmp_path / "costs.json").write_text('{"tax": {"sell_tax_rate": 0.003}}')
    with pytest.raises(ConfigError, match="brokerage.base_rate"):
        load_costs(tmp_path / "costs.json")
