"""Tests for the shuffles an ingest performs when counting the rows it upserts."""

from afterbell.jobs import ingest
from afterbell.sources.tables import MarketData
from afterbell.store.warehouse import ARCHIVE, FLOWS, PRICES
from tests.builders import (
    day,
    flow_record,
    make_ticker_list,
    price_record,
    values,
    write_tables,
)
from tests.shuffles import get_query_plan, shuffle_keys


def test_parsed_rows_are_counted_without_shuffling_by_key(
    spark, warehouse, tmp_path, monkeypatch
):
    def make_raw_records(make_record):
        return [
            make_record(1, 5),
            make_record(2, 7, fetch_id=2),
            make_record(3, 9, stock_id=None),
        ] * 2

    folder = write_tables(
        tmp_path / "data",
        vendor_prices=make_raw_records(price_record),
        vendor_flows=make_raw_records(flow_record),
        ticker_lists=make_ticker_list("universe", "1000", "1000", "2000", None),
    )
    fetched = ingest.fetch(
        MarketData(spark, folder), warehouse, day(0), day(9), force=True
    )
    recorded_keys = []
    original_collect = type(fetched.units).collect

    def collect_spy(df):
        recorded_keys.extend(shuffle_keys(get_query_plan(df)))
        return original_collect(df)

    with monkeypatch.context() as patch:
        patch.setattr(type(fetched.units), "collect", collect_spy)
        assert ingest.upsert_fetched_rows(fetched, warehouse) == {
            "prices": 1,
            "flows": 1,
        }
    assert sorted(recorded_keys) == [
        "_source, _dataset, _year",
        "_year, _month",
        "_year, _month",
    ]

    empty_fetch = ingest.FetchResult(
        fetched.units, {name: df.limit(0) for name, df in fetched.rows.items()}
    )
    assert ingest.upsert_fetched_rows(empty_fetch, warehouse) == {
        "prices": 0,
        "flows": 0,
    }
    assert values(warehouse[PRICES].read(), "close") == [7]
    assert values(warehouse[FLOWS].read(), "foreign_net_shares") == [7]
    assert values(warehouse[ARCHIVE].read(), "dataset") == ["flows", "prices"]
